"""Tokenize an HTML page for template detection.

An element's token is its *role*: a hash of its DOM path, built from tag names and role, class or
id values. A text block's token is a hash of its role and its text, so the same word produces
different tokens in a menu and in an article.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import batched

from xxhash import xxh64_intdigest

ROOT = 0
# Token kinds: text block, element containing text, container of other elements, and article.
TEXT, FLOW, BOX, ARTICLE = range(4)

# Unterminated markup matches to the end of the page, which keeps matching linear in time.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      |(script|style|title|textarea|noscript|iframe|template)(?=[\s>])[^>]*+(?<!/)>
          .*?(?:</\1\s*+>|\Z)
      |(/?[a-z](?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      |[!?][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncate long numeric character references: Python rejects integers with thousands of digits,
# and eight digits already exceed the maximum code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_TAG_KINDS = dict.fromkeys(
    "main section div center form table tbody tr td".split(), BOX
)
_TAG_KINDS["article"] = ARTICLE
_HEADINGS = {*"h1 h2 h3 h4 h5 h6".split()}
_BLOCK_TAGS = {
    *_TAG_KINDS,
    *_HEADINGS,
    *"nav header footer aside menu dialog fieldset details summary address".split(),
    *"p pre blockquote figure figcaption ul ol li dl dt dd caption thead tfoot th".split(),
}
_BREAK_TAGS = {"br", "hr"}
# Tags that never suppress text: void elements and document-level wrappers.
_IGNORED_TAGS = {
    *"area base col embed img input link meta source track wbr html head body".split()
}
# Open elements that a start tag implicitly closes. Paragraphs are handled separately.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= {
    name: pair for pair in ({"dt", "dd"}, {"td", "th"}) for name in pair
}

# Tags, and keywords in role, class and id attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = {
    *"nav header footer aside form menu dialog button select label svg".split()
}
_BOILERPLATE_WORDS = {
    *"nav navbar navigation menu breadcrumb breadcrumbs pagination search".split(),
    *"header masthead banner footer contentinfo sidebar complementary widget related".split(),
    *"ad ads advert advertisement sponsor sponsored promo share social".split(),
    *"notice alert cookie cookies consent newsletter subscribe popup modal dialog".split(),
    *"comment comments replies".split(),
}
# Modifier prefixes: names such as "has-sidebar" or "tag-social" do not indicate boilerplate.
_QUALIFIERS = {"has", "with", "no", "tag", "category"}


def _decode_entities(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _is_boilerplate_name(name: str) -> bool:
    words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)] or [""]
    return words[0] not in _QUALIFIERS and bool(
        {words[0], words[-1]} & _BOILERPLATE_WORDS
    )


@lru_cache(maxsize=4096)
def _parse_tag(raw_tag: str) -> tuple[str, bytes, bool]:
    """Return a tag's name, the label used in its role hash, and whether it is boilerplate."""
    (name, _), *pairs = _ATTRIBUTE.findall(raw_tag)
    name = name.lower()
    attrs = {key.lower(): value.strip("\"'") for key, value in pairs}
    names = " ".join(attrs.get(key, "") for key in ("role", "class", "id")).split()
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
        or (name not in _HEADINGS and any(map(_is_boilerplate_name, names)))
    )
    label = re.sub(r"\d+", "", names[0]) if names else ""
    can_contain_text = name not in _IGNORED_TAGS and not raw_tag.endswith("/")
    return (
        name,
        f"{name}.{label}.{is_boilerplate}".encode(),
        is_boilerplate and can_contain_text,
    )


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``furniture`` flags boilerplate and is inherited from ancestors."""

    name: str
    role: int
    parent: "Element | None"
    furniture: bool

    @property
    def kind(self) -> int:
        """The token kind for this element."""
        return _TAG_KINDS.get(self.name, FLOW)


@dataclass(slots=True)
class Block:
    """Text between block-level tags, with entities decoded and whitespace normalized."""

    element: Element
    text: str
    token: int
    prose: int


@dataclass(slots=True)
class Token:
    """A token's occurrence count and text statistics within a page.

    ``prose`` counts the characters in its subtree, excluding links and boilerplate.
    """

    token: int
    parent: int | None
    kind: int
    count: int = 0
    prose: int = 0
    headline: int = 0


class Page:
    """Parse possibly malformed HTML into ``elements`` and non-boilerplate text ``blocks``."""

    def __init__(self, html: str):
        self.elements = [Element("", ROOT, None, False)]
        self.blocks: list[Block] = []
        self._open = [self.elements[0]]
        self._open_by_name = defaultdict(list)
        self._wrappers = {self.elements[0]}
        self._texts = []
        self._link_chars = 0
        self._in_link = False
        # Inline boilerplate suppresses all text until it or its enclosing block is closed.
        self._muted_by = None
        self._muted_depth = 0
        self._muted_in = None
        for text, *markup in batched(_MARKUP.split(html), 3):
            if text and not self._muted_depth:
                self._texts.append(_decode_entities(text))
                self._link_chars += self._in_link * len(self._texts[-1])
            if markup and markup[1]:
                self._handle(markup[1][0] == "/", *_parse_tag(markup[1]))
        self._end_block()
        for element in self.elements[1:]:
            element.furniture |= element.parent.furniture
        self.blocks = [block for block in self.blocks if not block.element.furniture]

    def _handle(
        self, is_end_tag: bool, name: str, label: bytes, is_boilerplate: bool
    ) -> None:
        if name in _BLOCK_TAGS and is_end_tag:
            self._close(name)
        elif name in _BLOCK_TAGS:
            self._start(name, label, is_boilerplate)
        elif name in _BREAK_TAGS:
            self._end_block()
        elif self._muted_depth:
            self._muted_depth += (name == self._muted_by) * (-1 if is_end_tag else 1)
        elif is_boilerplate and not is_end_tag and not self._open_by_name["pre"]:
            self._muted_by, self._muted_depth, self._muted_in = name, 1, self._open[-1]
        elif name == "a":
            self._in_link = not is_end_tag

    def _start(self, name: str, label: bytes, is_boilerplate: bool) -> None:
        self._end_block()
        while self._open[-1].name == "p" or self._open[
            -1
        ].name in _IMPLIED_END_TAGS.get(name, ()):
            self._close(self._open[-1].name)
        parent = self._open[-1]
        if name == "h1" and self._open_by_name["article"]:
            # Attach the headline directly to its article, even when it is nested in a header.
            parent = self._open_by_name["article"][-1]
            self._unwrap(parent)
        element = Element(
            name, xxh64_intdigest(label, parent.role) >> 1, parent, is_boilerplate
        )
        for elements in (self.elements, self._open, self._open_by_name[name]):
            elements.append(element)
        if name == "main":
            self._unwrap(element)

    def _unwrap(self, element: Element) -> None:
        """Clear the boilerplate flag on a main-content element and all its ancestors."""
        while element not in self._wrappers:
            self._wrappers.add(element)
            element.furniture = False
            element = element.parent

    def _close(self, name: str) -> None:
        """Close the innermost open ``name`` element, if any, and its open descendants."""
        self._end_block()
        while self._open_by_name[name]:
            element = self._open.pop()
            self._open_by_name[element.name].pop()
            self._in_link = False
            if element is self._muted_in:
                self._muted_depth = 0
            if element.name == name:
                break

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1]
            prose_chars = max(len(text) - self._link_chars, 0)
            token = xxh64_intdigest(text.encode(), element.role + 1) >> 1
            self.blocks.append(Block(element, text, token, prose_chars))
        self._texts, self._link_chars = [], 0

    def tokens(self) -> dict[int, Token]:
        """Return the distinct role tokens, then the text tokens, each in document order."""
        tokens: dict[int, Token] = {}
        for element in self.elements:
            if element.role not in tokens:
                parent_role = element.parent and element.parent.role
                tokens[element.role] = Token(element.role, parent_role, element.kind)
            tokens[element.role].count += 1
        for block in self.blocks:
            token = tokens.setdefault(
                block.token, Token(block.token, block.element.role, TEXT)
            )
            token.count += 1
            token.prose += block.prose
            token.headline += len(block.text) * (block.element.name == "h1")
        for token in reversed(tokens.values()):
            if token.token != ROOT:
                tokens[token.parent].prose += token.prose
                tokens[token.parent].headline += token.headline
        return tokens
