"""Detect and remove benchmark contamination in training documents using only built-in functions.

The benchmark's word windows (n-grams) are hashed and broadcast. Every document window probes that
set on the map side, and each hit is verified word by word. Only hits are shuffled.

Short benchmark items produce windows of many lengths. To avoid multiplying the scan cost, each
word is probed only with the lengths of the windows that start with it.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.frames import (
    BROADCAST_BYTES,
    broadcast_if_small,
    document_key,
    temp_column_name,
)
from hireledger.operators.frames import union_all
from hireledger.operators.skew import broadcast_if_few
from hireledger.session import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Words are delimited by non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# List all other characters explicitly, as Java matches that much faster than the negated class.
_WORD = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]++"
_WINDOW_BYTES = (
    "64 + octet_length(phrase) + octet_length(array_join(items, '')) + 16 * size(items)"
)


def _tokenize_words() -> Column:
    """Split ``text`` into words, lowercasing only ASCII letters. Null yields an empty array."""
    text = F.coalesce("text", F.lit(""))
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(translated)
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words")


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct windows as ``key``, ``first_hash``, ``length``, ``phrase``, ``items``."""
    return (
        benchmark.select(F.col("item_id").cast("string"), _tokenize_words())
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {window_words}, 0))) AS at",
        )
        .groupBy(F.expr(f"slice(words, at + 1, {window_words}) AS words"))
        .agg(F.collect_set("item_id").alias("items"))
        .selectExpr(
            "xxhash64(transform(words, word -> xxhash64(word))) AS key",
            "xxhash64(words[0]) AS first_hash",
            "size(words) AS length",
            "array_join(words, ' ') AS phrase",
            "items",
        )
    )


def _find_window_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per verified hit, and at least one row per document.

    Whole-stage codegen fuses everything from the first explode to the last select into one loop,
    so a document's arrays are not copied for each of its words.
    """
    lengths_df = windows.groupBy("first_hash").agg(
        F.collect_set("length").alias("lengths")
    )
    probes_df = (
        docs.select(document_key().alias("document"), _tokenize_words())
        .selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
        .selectExpr("*", "posexplode_outer(hashes) AS (at, first_hash)")
        .join(F.broadcast(materialize(lengths_df)), "first_hash", "left")
        .filter("lengths IS NOT NULL OR coalesce(at, 0) = 0")
        .withColumn("tried", F.explode_outer("lengths"))
        .selectExpr("*", "xxhash64(slice(hashes, at + 1, tried)) AS key")
    )
    is_exact_match = (
        "length = tried AND array_join(slice(words, at + 1, length), ' ') = phrase"
    )
    return (
        probes_df.join(F.broadcast(windows.drop("first_hash")), "key", "left")
        .filter("phrase IS NOT NULL OR coalesce(at, 0) = 0")
        .selectExpr(
            "document",
            "size(words) AS n_words",
            f"IF({is_exact_match}, struct(struct(at, length) AS span, items), NULL) AS hit",
        )
    )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Compute each document's n-gram overlap with the ``item_id, text`` rows of ``benchmark``.

    A window is ``window_words`` consecutive words of an item, or all of a shorter item. The result
    has ``doc_id``, ``n_words``, ``hit_words`` (positions of words in any matched window), ``n_hit``
    (their count), ``items`` (sorted ids of the matched items) and ``contaminated`` (there are hits
    and they cover at least ``min_hit_percent`` of the words). ``document`` is the join key.

    Null and empty texts have no words in either input. Rows with the same id and text count as one
    document. Items with a null id match but are not listed. If the benchmark's windows exceed
    ``broadcast_bytes``, they are hash-partitioned and the documents are scanned once per partition.
    """
    windows_df = materialize(_benchmark_windows(benchmark, window_words))
    size_bytes = windows_df.selectExpr(f"sum({_WINDOW_BYTES})").first()[0]
    num_partitions = (size_bytes or 0) // broadcast_bytes + 1
    *earlier_dfs, last_df = (
        _find_window_hits(docs, windows_df.filter(f"pmod(key, {num_partitions}) = {i}"))
        for i in range(num_partitions)
    )
    hit_positions = "flatten(transform(spans, span -> sequence(span.at, span.at + span.length - 1)))"
    meets_threshold = f"100 * n_hit >= {min_hit_percent} * n_words"
    return (
        union_all(*map(materialize, earlier_dfs), last_df)
        .groupBy("document", "n_words")
        .agg(
            F.collect_set("hit.span").alias("spans"),
            F.collect_set("hit.items").alias("items"),
        )
        .selectExpr(
            "document",
            "document.doc_id",
            "bigint(n_words) AS n_words",
            f"sort_array(array_distinct({hit_positions})) AS hit_words",
            "sort_array(array_distinct(flatten(items))) AS items",
        )
        .selectExpr("*", "bigint(size(hit_words)) AS n_hit")
        .withColumn("contaminated", F.expr(f"n_hit > 0 AND {meets_threshold}"))
    )


def remove_contaminated(docs: DataFrame, overlap: DataFrame) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flagged as contaminated. Others are unchanged."""
    join_key = temp_column_name(docs)
    contaminated_df = materialize(
        overlap.filter("contaminated").select(F.col("document").alias(join_key))
    )
    keyed_df = docs.select("*", document_key().alias(join_key))
    return keyed_df.join(broadcast_if_few(contaminated_df), join_key, "left_anti").drop(
        join_key
    )


def remove_hit_spans(
    docs: DataFrame, overlap: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows.

    Texts without hits are unchanged, including nulls. No other column is modified. Text is not
    shuffled if all hit positions fit within ``broadcast_bytes``.
    """
    hit_col = temp_column_name(docs)
    hits_df = overlap.filter("n_hit > 0").select(
        F.struct("document", "hit_words").alias(hit_col)
    )
    hits_df = broadcast_if_small(
        hits_df, f"128 + 5L * size({hit_col}.hit_words)", broadcast_bytes
    )
    leading_separators = F.regexp_extract("text", rf"\A[{_SEPARATORS}]*+", 0)
    tokens = F.regexp_extract_all("text", F.lit(f"{_WORD}[{_SEPARATORS}]*+"), 0)

    def drop_hit_words(words: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(words) - 1), f"{hit_col}.hit_words"
        )
        return F.array_join(F.transform(positions, lambda pos: F.get(words, pos)), "")

    cleaned_text = F.concat(
        leading_separators, F.transform(F.array(tokens), drop_hit_words)[0]
    )
    joined_df = docs.join(
        hits_df, document_key() == F.col(f"{hit_col}.document"), "left"
    )
    text = F.when(F.col(hit_col).isNotNull(), cleaned_text).otherwise(F.col("text"))
    return joined_df.withColumn("text", text).drop(hit_col)
