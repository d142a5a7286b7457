"""Incremental token counts that avoid re-encoding the whole text after an edit.

A text is split into leaves of whole pre-tokens, and a segment tree holds the character and token
counts under each node. The tree is stored with the document as two array columns. After an edit,
only the affected leaves are re-encoded, and their ancestors' sums are updated.

Leaves end only where two adjacent characters force a pre-token boundary. An edit therefore
needs one character of context on each side, and the counts are always exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.llm.frames import BROADCAST_BYTES, broadcast_if_small
from hireledger.llm.tasks import Columns, with_derived_columns
from hireledger.llm.tokenizer import ENCODE_BYTES, Tokenizer

LEAF_CHARS = 256

_TREE_SCHEMA = "n_tokens bigint, char_sums array<int>, token_sums array<int>"
_LEAF_END = regex.compile(r"\P{White_Space}(?=\p{White_Space})|\p{L}(?=\p{P})")

# The start and end offsets of the replaced characters, and the replacement text.
type Edit = tuple[int, int, str]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a segment tree: node 1 is the root, node ``n`` has children ``2n`` and ``2n + 1``."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _find_leaf(char_sums: list[int], position: int) -> tuple[int, int]:
    """Return the node index and start offset of the leaf containing or nearest to ``position``."""
    position = max(min(position, char_sums[1] - 1), 0)
    node, start = 1, 0
    while 2 * node < len(char_sums):
        node *= 2
        if position >= start + char_sums[node]:
            node, start = node + 1, start + char_sums[node]
    return node, start


def _split_into_leaves(text: str, min_chars: int) -> list[str]:
    """Split ``text`` at pre-token boundaries. Only the last leaf may be under ``min_chars``."""
    leaves, start = [], 0
    while start < len(text):
        boundary = _LEAF_END.search(text, start + min_chars - 1)
        leaves.append(text[start : boundary.end() if boundary else len(text)])
        start += len(leaves[-1])
    return leaves


def _counts(
    tokenizer: Tokenizer, leaf_groups: Sequence[list[str]]
) -> Iterator[list[int]]:
    """Return the per-leaf token counts of each group, using a single tokenizer call."""
    counts = iter(
        tokenizer.count(pa.array(chain(*leaf_groups), pa.large_string())).tolist()
    )
    return (list(islice(counts, len(leaves))) for leaves in leaf_groups)


def with_token_trees(
    docs_df: DataFrame, tokenizer: Tokenizer, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add ``n_tokens`` and the segment tree columns ``char_sums`` and ``token_sums`` for ``text``.

    Rows are processed independently, including duplicates, with no shuffle. A null or empty
    text has 0 tokens. Smaller leaves make edits cheaper and trees larger.
    """

    def build_trees(texts: pa.Array) -> Columns:
        leaf_groups = [
            _split_into_leaves(text or "", leaf_chars) for text in texts.to_pylist()
        ]
        char_sums = [_build_sum_tree(list(map(len, leaves))) for leaves in leaf_groups]
        token_sums = [
            _build_sum_tree(counts) for counts in _counts(tokenizer, leaf_groups)
        ]
        return [sums[1] for sums in token_sums], char_sums, token_sums

    return with_derived_columns(
        docs_df, build_trees, _TREE_SCHEMA, slice_bytes=ENCODE_BYTES
    )


@dataclass(slots=True)
class _Region:
    """The leaves ``first`` to ``last`` inclusive, covering the characters ``[start, stop)``."""

    first: int
    last: int
    start: int
    stop: int
    edits: list[Edit] = field(default_factory=list)

    @property
    def room(self) -> int:
        return self.last - self.first + 1

    def new_leaves(self, text: str, leaf_chars: int) -> list[str]:
        """Return the edited leaves. They grow to twice ``leaf_chars`` before any are added."""
        edited_text = _apply_text_edits(text, self.edits, self.start, self.stop)
        target_chars = max(leaf_chars, -(-len(edited_text) // self.room))
        return _split_into_leaves(
            edited_text, target_chars if target_chars <= 2 * leaf_chars else leaf_chars
        )


def _normalize_edits(edits: list[dict | None] | None, text_length: int) -> list[Edit]:
    """Sort the valid edits by start, clamp them to the text bounds and trim overlaps."""
    valid_edits = (edit for edit in edits or () if edit and edit["start"] is not None)
    normalized, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["start"] + (edit["length"] or 0), start), text_length)
        normalized.append((start, end, edit["replacement"] or ""))
    return normalized


def _apply_text_edits(text: str, edits: list[Edit], start: int, stop: int) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join(parts) + text[start:stop]


def _find_edited_regions(char_sums: list[int], edits: list[Edit]) -> list[_Region]:
    """Return the leaf ranges covering each edit plus one character of context on each side."""
    regions: list[_Region] = []
    for edit in edits:
        first, start = _find_leaf(char_sums, edit[0] - 1)
        last, last_start = _find_leaf(char_sums, edit[1])
        if not regions or first > regions[-1].last:
            regions.append(_Region(first, last, start, start))
        regions[-1].last, regions[-1].stop = last, last_start + char_sums[last]
        regions[-1].edits.append(edit)
    return regions


def _update_sum_tree(
    sums: list[int], regions: list[_Region], new_leaves: list[list[int]]
) -> list[int]:
    """Return the tree with each region's leaves replaced, rebuilding it only if they don't fit."""
    updates = list(zip(regions, new_leaves, strict=True))
    if any(len(leaves) > region.room for region, leaves in updates):
        merged, node = [], len(sums) // 2
        for region, leaves in updates:
            merged += sums[node : region.first] + leaves
            node = region.last + 1
        return _build_sum_tree([value for value in merged + sums[node:] if value])
    for region, leaves in updates:
        for node, value in enumerate(
            leaves + [0] * (region.room - len(leaves)), region.first
        ):
            delta = value - sums[node]
            while node:
                sums[node] += delta
                node //= 2
    return sums


def apply_edits(
    trees_df: DataFrame, tokenizer: Tokenizer, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply the ``edits`` column to rows from ``with_token_trees`` and update their trees.

    ``edits`` is an array of ``start, length, replacement``. Positions are zero-based code point
    offsets into the original text. The column is replaced by ``n_chars_encoded``, the number of
    characters re-encoded. The result can be stored, and edited again with the same tokenizer.

    Edits are clamped to the text bounds. Where they overlap, the one that starts first removes the
    shared characters, and every replacement is inserted; ties keep their order in the array. A
    null edit or start is skipped, and a null length or replacement is treated as empty. A null
    text is also treated as empty, and stays null if nothing is inserted.
    """

    def edit_batch(*columns: pa.Array) -> Columns:
        texts, edit_lists, char_trees, token_trees = (
            column.to_pylist() for column in columns
        )
        new_texts = []
        regions_by_row = []
        leaf_groups_by_row = []
        for text, raw_edits, char_sums in zip(texts, edit_lists, char_trees):
            old_text = text or ""
            if not char_sums or char_sums[1] != len(old_text):
                raise ValueError(
                    "a text has no tree, or was changed after its tree was built"
                )
            edits = _normalize_edits(raw_edits, len(old_text))
            edited_text = _apply_text_edits(old_text, edits, 0, len(old_text))
            new_texts.append(None if text is None and not edited_text else edited_text)
            regions_by_row.append(_find_edited_regions(char_sums, edits))
            leaf_groups_by_row.append(
                [
                    region.new_leaves(old_text, leaf_chars)
                    for region in regions_by_row[-1]
                ]
            )

        token_counts = _counts(tokenizer, list(chain(*leaf_groups_by_row)))
        n_chars_encoded = []
        for row, (regions, leaf_groups) in enumerate(
            zip(regions_by_row, leaf_groups_by_row)
        ):
            char_counts = [list(map(len, leaves)) for leaves in leaf_groups]
            char_trees[row] = _update_sum_tree(char_trees[row], regions, char_counts)
            token_trees[row] = _update_sum_tree(
                token_trees[row], regions, list(islice(token_counts, len(leaf_groups)))
            )
            n_chars_encoded.append(sum(map(sum, char_counts)))
        return (
            new_texts,
            [sums[1] for sums in token_trees],
            char_trees,
            token_trees,
            n_chars_encoded,
        )

    schema = f"text string, {_TREE_SCHEMA}, n_chars_encoded bigint"
    input_cols = ("text", "edits", "char_sums", "token_sums")
    return with_derived_columns(
        trees_df, edit_batch, schema, input_cols, ENCODE_BYTES
    ).drop("edits")


def attach_edits(
    trees_df: DataFrame, edits_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Group ``doc_id, start, length, replacement`` rows by document and join them as ``edits``.

    ``edits_df`` holds one revision, so the edits per document are bounded by the length of its old
    and new text. Rows are deduplicated, and edits with a null or unknown id are ignored. A revision
    that fits in ``broadcast_bytes`` is broadcast to avoid shuffling the texts and trees.
    """
    sorted_edits = F.sort_array(
        F.collect_set(F.struct("start", "length", "replacement"))
    )
    doc_edits_df = edits_df.groupBy("doc_id").agg(sorted_edits.alias("edits"))
    row_bytes_sql = (
        "64 + 56L * size(edits) + octet_length(array_join(edits.replacement, ''))"
    )
    revision_df = broadcast_if_small(doc_edits_df, row_bytes_sql, broadcast_bytes)
    return trees_df.drop("edits").join(revision_df, "doc_id", "left")
