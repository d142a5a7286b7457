"""Extract main text from web pages by inferring host templates (Arasu and Garcia-Molina, 2003).

1. A token's occurrence vector holds its count on each page of a host. Tokens with the same vector
   form an equivalence class, and a frequent class that contains markup is part of the template.
2. A class is valid if its tokens have a consistent order and it nests inside other valid classes.
3. The valid classes form a tree. Its fixed text (boilerplate) is dropped, and the remaining text
   fills slots. The element with most of the text that varies between pages is the main slot.

Inference runs once per host and again per layout, i.e. per group of pages with the same container
elements. A layout thus gets its own fixed texts and slot regardless of its share of the host.

Vectors are represented as sums of hashes, which allows map-side aggregation for hosts of any size.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hireledger.llm.frames import materialize_parquet
from hireledger.llm.html_tokens import ARTICLE, BOX, ROOT, TEXT, Page, Token
from hireledger.llm.tasks import Columns, map_batches, with_derived_columns
from hireledger.operators.skew import Lookup

MIN_PAGES = 5
MIN_SHARE = 0.2

# Minimum fraction of a class's pages on which its tokens must appear in the same order.
_MIN_ORDERED_SHARE = 0.9
# A class above this fraction of its pages' prose is a duplicated article, not a template.
_COPIED_SHARE = 0.8
# Minimum fraction of the prose to qualify as the main slot: for a container, and for an article.
_MAIN_SHARE, _ARTICLE_SHARE = 0.6, 0.25

_HOST = r"(?i)\A\s*+(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:]++)"
_TOKEN_SCHEMA = (
    "struct<token: bigint, parent: bigint, kind: int,"
    " count: bigint, prose: bigint, headline: bigint>"
)
_TEMPLATE_SCHEMA = (
    "host string, layout bigint,"
    " elements array<bigint>, fixed_texts array<bigint>, main_slot bigint"
)
# Grouping keys for template inference, and the sentinel layout for all pages of a host.
_GROUP_KEYS = ["host", "layout"]
_HOST_WIDE_LAYOUT = -1


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST, 1)), F.lit(""))
    html = F.coalesce("html", F.lit(""))
    return pages.select("page_id", "url", host.alias("host"), html.alias("html"))


def _layout_hash(page: Page) -> int:
    """Hash the roles of the page's containers, excluding those in boilerplate or in an article."""
    roles, containers = set(), {page.elements[0]}
    for element in page.elements:
        if (
            element.parent in containers
            and not element.furniture
            and element.kind >= BOX
        ):
            roles.add(element.role)
            if element.kind != ARTICLE:
                containers.add(element)
    return xxh64_intdigest(repr(sorted(roles)).encode()) >> 1


def _page_tokens(htmls: pa.Array) -> Columns:
    def to_row(token: Token) -> tuple:
        return (
            token.token,
            token.parent,
            token.kind,
            token.count,
            token.prose,
            token.headline,
        )

    pages = map(Page, htmls.to_pylist())
    return list(
        zip(
            *(
                (_layout_hash(page), list(map(to_row, page.tokens().values())))
                for page in pages
            )
        )
    )


def _build_group_lookup(df: DataFrame, row_weight_sql: str) -> Lookup:
    """Build a lookup by host and layout. Each row counts as ``row_weight_sql`` narrow rows."""
    df = materialize_parquet(df)
    return Lookup(
        df, _GROUP_KEYS, df.selectExpr(f"coalesce(sum({row_weight_sql}), 0)").first()[0]
    )


def _equivalence_classes(
    pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return ``host, layout, vector, support, tokens`` for frequent classes that contain markup.

    A group has at most ``1 / min_share`` times as many frequent tokens as its average page.
    """
    text_tokens = f"filter(tokens, token -> token.kind = {TEXT}).token"
    occurrences_df = pages.selectExpr(
        *_GROUP_KEYS,
        "page",
        "tokens",
        "tokens[0].prose AS page_prose",
        f"xxhash64({text_tokens}) AS content",
    ).selectExpr("* EXCEPT (tokens)", "inline(tokens)")
    vectors_df = occurrences_df.groupBy(*_GROUP_KEYS, "token", "parent", "kind").agg(
        F.expr("sum(shiftright(xxhash64(page, count), 24)) AS vector"),
        F.expr("count(*) AS support"),
        F.expr("min(content) != max(content) AS pages_differ"),
        *(
            F.sum(name).alias(name)
            for name in ("count", "prose", "headline", "page_prose")
        ),
    )
    group_sizes_df = pages.groupBy(*_GROUP_KEYS).agg(F.expr("count(*) AS group_pages"))
    return (
        _build_group_lookup(
            group_sizes_df.filter(F.col("group_pages") >= min_pages), "1"
        )
        .join(
            vectors_df.filter(f"support >= {min_pages:d} AND pages_differ"),
            spread="token",
        )
        .filter(F.col("support") >= min_share * F.col("group_pages"))
        .groupBy(*_GROUP_KEYS, "vector", "support")
        .agg(
            F.expr(
                "collect_list(struct(token, parent, kind, count, prose, headline)) AS tokens"
            ),
            F.expr(
                f"sum(IF(kind = {TEXT}, prose, 0)) > {_COPIED_SHARE} * max(page_prose) AS copy"
            ),
        )
        .withColumn(
            "tokens",
            F.expr(f"filter(tokens, token -> token.kind != {TEXT} OR NOT copy)"),
        )
        .filter(f"exists(tokens, token -> token.kind != {TEXT})")
        .drop("copy")
    )


def _filter_ordered_classes(classes: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep the classes whose tokens appear in the same order on nearly all their pages."""
    members_df = classes.groupBy(*_GROUP_KEYS).agg(
        F.expr("collect_list(struct(vector, tokens.token AS members)) AS classes")
    )
    order_counts_df = (
        _build_group_lookup(members_df, "size(flatten(classes.members))")
        .join(
            pages.selectExpr(*_GROUP_KEYS, "page", "tokens.token AS sequence"),
            spread="page",
        )
        .selectExpr(*_GROUP_KEYS, "sequence", "inline(classes)")
        .selectExpr(
            *_GROUP_KEYS, "vector", "array_intersect(sequence, members) AS seen"
        )
        .filter("size(seen) > 0")
        .groupBy(*_GROUP_KEYS, "vector", F.xxhash64("seen"))
        .count()
    )
    max_counts_df = order_counts_df.groupBy(*_GROUP_KEYS, "vector").agg(
        F.max("count").alias("agreeing")
    )
    return classes.join(max_counts_df, [*_GROUP_KEYS, "vector"]).filter(
        f"agreeing >= {_MIN_ORDERED_SHARE} * support"
    )


def _build_token_tree(classes: list[list[Token]]) -> dict[int, Token]:
    """Build the token tree, repeatedly pruning classes that contain an orphaned token."""
    while True:
        tree = {token.token: token for token in chain(*classes)}
        connected_classes = [
            tokens
            for tokens in classes
            if all(token.parent in tree or token.token == ROOT for token in tokens)
        ]
        if len(connected_classes) == len(classes):
            return tree
        classes = connected_classes


def _find_main_slot(tree: dict[int, Token], fixed_texts: Collection[int]) -> int:
    """Return the role of the main content element, based on the prose that isn't fixed text.

    Prefer an article element with the headline or a large share of the prose. Otherwise, use the
    innermost container that has most of the prose and leaves no paragraph or headline outside.
    """
    prose = {role: token.prose for role, token in tree.items()}
    headline = {role: token.headline for role, token in tree.items()}
    for fixed_token in (tree[token] for token in fixed_texts if token in tree):
        role = fixed_token.token
        while role is not None:
            prose[role] -= fixed_token.prose
            headline[role] -= fixed_token.headline
            role = tree[role].parent

    articles = [
        (headline[role] > 0, prose[role], role)
        for role, token in tree.items()
        if token.kind == ARTICLE
        and (headline[role] or prose[role] >= _ARTICLE_SHARE * prose[ROOT])
    ]
    if articles:
        return max(articles)[-1]
    children, slot = defaultdict(list), ROOT
    for role, token in tree.items():
        if prose[role]:
            children[token.parent].append(role)
    while children[slot] and all(tree[role].kind >= BOX for role in children[slot]):
        largest = max(children[slot], key=prose.get)
        if (
            prose[largest] < _MAIN_SHARE * prose[slot]
            or headline[largest] < headline[slot]
        ):
            break
        slot = largest
    return slot


def _build_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        rows = []
        for host, layout, classes in zip(*batch.columns):
            tree = _build_token_tree(
                [[Token(**token) for token in tokens] for tokens in classes.as_py()]
            )
            fixed_texts = sorted(
                role for role, token in tree.items() if token.kind == TEXT
            )
            if tree:
                elements = sorted(tree.keys() - set(fixed_texts))
                slot = _find_main_slot(tree, fixed_texts)
                rows.append((host.as_py(), layout.as_py(), elements, fixed_texts, slot))
        if rows:
            yield list(zip(*rows))


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Infer ``host, layout, elements, fixed_texts, main_slot`` from ``page_id, url, html`` rows.

    Pages are grouped by host and layout, and again by host alone, with ``layout`` set to -1.
    A token is frequent if it occurs on at least ``min_pages`` pages and ``min_share`` of its group.
    Groups with fewer pages, or with only duplicates of one page, get no template. Pages without
    a host or without any text are ignored.
    """
    schema = f"layout bigint, tokens array<{_TOKEN_SCHEMA}>"
    parsed_df = with_derived_columns(
        _with_host(pages).filter("host IS NOT NULL"), _page_tokens, schema, ["html"]
    )
    tokens_df = (
        materialize_parquet(
            parsed_df.selectExpr(
                *_GROUP_KEYS, "xxhash64(page_id, url) AS page", "tokens"
            )
        )
        .filter(f"array_contains(tokens.kind, {TEXT})")
        .withColumn("layout", F.explode(F.array("layout", F.lit(_HOST_WIDE_LAYOUT))))
    )
    classes_df = materialize_parquet(
        _equivalence_classes(tokens_df, min_pages, min_share)
    )
    grouped_df = (
        _filter_ordered_classes(classes_df, tokens_df)
        .groupBy(*_GROUP_KEYS)
        .agg(F.collect_list("tokens"))
    )
    return map_batches(grouped_df, _build_templates, _TEMPLATE_SCHEMA)


def _extract_slot_text(html: str, fixed_texts: set[int], slot: int | None) -> str:
    page = Page(html)
    if all(element.role != slot for element in page.elements):
        slot = _find_main_slot(page.tokens(), fixed_texts)
    slot_elements, is_article = set(), False
    for element in page.elements:
        if element.role == slot or element.parent in slot_elements:
            slot_elements.add(element)
            is_article |= element.role == slot and element.name == "article"
    return "\n".join(
        block.text
        for block in page.blocks
        if block.element in slot_elements and block.token not in fixed_texts
        # Outside an <article> slot, treat link-only blocks as navigation.
        and (
            is_article
            or block.element.name == "h1"
            or 5 * block.prose > len(block.text)
        )
    )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, templated`` for every row of ``pages``, including duplicates.

    Text comes from the main slot, excluding the template's fixed text and anything marked up as
    navigation, ads, comments or similar. Character references are decoded, whitespace within a
    block is collapsed to one space, and blocks are joined with newlines. ``<br>`` ends a block.

    Fixed texts from both the layout and host templates are removed. The main slot comes from the
    layout template, falling back to the host template if the layout has none.
    If the host is null or has no template, or the page lacks the template's main slot, the slot is
    inferred from the page's own prose by the same rule. Null or empty HTML yields an empty string.
    """

    def extract_texts(
        htmls: pa.Array, fixed_texts: pa.Array, slots: pa.Array
    ) -> Columns:
        rows = zip(htmls.to_pylist(), fixed_texts, slots.to_pylist())
        return [
            [
                _extract_slot_text(html, set(texts.as_py() or ()), slot)
                for html, texts, slot in rows
            ]
        ]

    def hash_layouts(htmls: pa.Array) -> Columns:
        return [[_layout_hash(Page(html)) for html in htmls.to_pylist()]]

    template_lookup = _build_group_lookup(
        templates.drop("elements"), "1 + size(fixed_texts)"
    )
    with_layout_df = with_derived_columns(
        _with_host(pages), hash_layouts, "layout bigint", ["html"]
    )
    layout_joined_df = (
        template_lookup.join(with_layout_df, spread="page_id, url", how="left")
        .withColumnsRenamed({"fixed_texts": "own_texts", "main_slot": "own_slot"})
        .withColumn("layout", F.lit(_HOST_WIDE_LAYOUT).cast("bigint"))
    )
    joined_df = template_lookup.join(
        layout_joined_df, spread="page_id, url", how="left"
    ).withColumns(
        {
            "fixed_texts": F.expr(
                "concat(nvl(own_texts, array()), nvl(fixed_texts, array()))"
            ),
            "main_slot": F.coalesce("own_slot", "main_slot"),
        }
    )
    extracted_df = with_derived_columns(
        joined_df, extract_texts, "text string", ["html", "fixed_texts", "main_slot"]
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "main_slot IS NOT NULL AS templated"
    )
