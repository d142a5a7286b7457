"""Quality filtering with two fixed rules plus boosted trees trained on document statistics.

The trees have monotonic constraints on the features that only ever indicate low quality. Adding
symbols or repetition therefore can't raise a score, even if the training sample has no such example.
"""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.llm.arrays import ASCII_SPACE, Utf8, byte_mask, sigmoid
from hireledger.llm.boosted_trees import BoostingConfig, Forest
from hireledger.llm.tasks import Columns, with_derived_columns
from hireledger.llm.training import sample_binary_labelled

MAX_EXAMPLES = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_IS_WORD_BYTE = ~byte_mask(ASCII_SPACE)
_IS_LINE_BYTE = ~byte_mask(b"\n")
# Maps each character-count statistic to a mask of those characters' leading UTF-8 bytes.
_CHARACTER_MASKS = {
    "word_chars": _IS_WORD_BYTE & ~byte_mask(bytes(range(0x80, 0xC0))),
    "n_symbols": byte_mask(b"#*$%&|<>"),
    "n_punctuation": byte_mask(string.punctuation.encode()),
    "n_capitals": byte_mask(string.ascii_uppercase.encode()),
    "n_digits": byte_mask(string.digits.encode()),
}
STATISTICS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_MASKS,
)
_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)

# Model features as (numerator, denominator) statistics. A denominator of None means a raw count.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}
MONOTONE_CONSTRAINTS = {
    "distinct_share": 1,
    "repeat_share": -1,
    "dup_line_share": -1,
    "symbol_share": -1,
    "capital_share": -1,
}


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode ``values`` as dense integer codes, assigned in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _factorize(first << 32 | second)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code produced by ``_factorize``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words inside any window that occurs more than once.

    Texts must not share word codes. A window spanning two texts is then always unique, so text
    boundaries need no special handling.
    """
    windows, width = word_codes, 1
    while width < REPEAT_WINDOW:
        shift = min(width, REPEAT_WINDOW - width)
        windows = _factorize_pairs(windows[:-shift], windows[shift:])
        width = width + shift
    starts = np.flatnonzero(np.bincount(windows)[windows] > 1)
    covered = np.zeros(len(word_codes), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    text = Utf8.of(texts)
    words, word_rows = text.runs(_IS_WORD_BYTE)
    words = _factorize_pairs(word_rows, _factorize(words))
    lines, line_rows = text.runs(_IS_LINE_BYTE)
    has_word = Utf8.of(lines).count(_IS_WORD_BYTE) > 0
    lines = _factorize_pairs(line_rows, _factorize(lines))
    row_indices = {
        "n_words": word_rows,
        "n_distinct_words": word_rows[_is_first_occurrence(words)],
        "n_repeat_words": word_rows[_in_repeated_window(words)],
        "n_lines": line_rows[has_word],
        "n_dup_lines": line_rows[has_word & ~_is_first_occurrence(lines)],
    }
    statistics = {
        name: np.bincount(rows, minlength=len(texts))
        for name, rows in row_indices.items()
    }
    return statistics | {
        name: text.count(mask) for name, mask in _CHARACTER_MASKS.items()
    }


def _build_feature_matrix(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            statistics[numerator]
            / (np.maximum(statistics[denominator], 1) if denominator else 1)
            for numerator, denominator in FEATURES.values()
        ]
    )


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit trees to the 0/1 column ``label`` of ``labels`` on at most ``max_examples`` documents.

    Statistics are computed in Spark, so no text is collected to the driver.
    ``monotone_constraints`` names the ``FEATURES`` that may only raise (1) or only lower (-1) a
    score. Null and non-binary labels are ignored, and duplicate ids count once. With no training
    examples, the trees accept everything.
    """
    if unknown := monotone_constraints.keys() - FEATURES.keys():
        raise ValueError(f"no such features: {sorted(unknown)}")
    sample = sample_binary_labelled(docs, labels, label, max_examples)
    stats_df = with_derived_columns(
        sample,
        lambda texts: list(_compute_statistics(texts).values()),
        _STATISTICS_SCHEMA,
    )
    table = stats_df.drop("text").toArrow().sort_by("doc_id")
    features = _build_feature_matrix(
        {name: table[name].to_numpy() for name in STATISTICS}
    )
    signs = [monotone_constraints.get(name, 0) for name in FEATURES]
    return boosting.fit(features, table["label"].to_numpy(), signs)


def with_quality_verdict(
    docs: DataFrame, forest: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add the ``STATISTICS`` of the full ``text``, plus ``score``, ``base_failed`` and ``kept``.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words inside any repeated five-word window. ``base_failed`` means fewer than 10 words, or
    over 20% of them in such windows. Any other text is kept if it scores at least ``min_score``.

    A null or empty text has all statistics 0, so it fails. Rows are scored independently.
    """

    def score_texts(texts: pa.Array) -> Columns:
        statistics = _compute_statistics(texts)
        return *statistics.values(), sigmoid(
            forest.margins(_build_feature_matrix(statistics))
        )

    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        with_derived_columns(docs, score_texts, f"{_STATISTICS_SCHEMA}, score double")
        .withColumn("base_failed", F.expr(fails_base_rules))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
    )
