"""An exact similarity join at edit distance 1 that avoids all-pairs comparison within a block.

Every text gets one *deletion key* per character and one *insertion key* per character boundary,
each a hash of the prefix and suffix around that position. Two different texts share a deletion key
after a substitution, and one's deletion key equals the other's insertion key after an insertion.
Joining on these keys yields only true pairs, in time linear in the characters plus the pairs found.

A text has many keys, and most match nothing. Each text is therefore shuffled to its block's
partition as one row, and unmatched keys are dropped there. Only skewed blocks that would overload
a task are shuffled by key, which distributes them across tasks.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.operators.skew import join_group_aggregates, salted_lookup_join
from hireledger.session import materialize


def _deletion_keys(text_col: str, width: int, chunk_size: int = 256) -> Column:
    """Hash the prefix and suffix left by deleting ``width`` characters at each position."""

    # Nested so that it is pickled by value. Prefix sums give all keys of a text in linear time;
    # hashing each variant with built-in functions would be quadratic in its length.
    @F.arrow_udf("array<bigint>")
    def deletion_keys_udf(texts: pa.Array) -> pa.Array:
        def cumulative_hash(
            code_points: np.ndarray, positions: np.ndarray, multiplier: int
        ) -> np.ndarray:
            mixed = (positions << 21 | code_points).astype(np.uint64) * np.uint64(
                multiplier
            )
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(multiplier)
            return np.insert((mixed ^ mixed >> np.uint64(32)).cumsum(), 0, 0)

        def compute_keys(values: list[str]) -> pa.Array:
            code_points = np.frombuffer("".join(values).encode("utf-32-le"), np.uint32)
            lengths = np.array([len(value) for value in values])
            ends = lengths.cumsum()
            indices = np.arange(len(code_points))
            starts = ends - lengths
            # An edit preserves prefix offsets from the start and suffix offsets from the end.
            left = cumulative_hash(
                code_points, indices + 1 - starts.repeat(lengths), 0x9E3779B97F4A7C15
            )
            right = cumulative_hash(
                code_points, ends.repeat(lengths) - indices, 0xBF58476D1CE4E5B9
            )

            key_counts = lengths + 1 - width
            offsets = np.insert(key_counts.cumsum(), 0, 0)
            start = starts.repeat(key_counts)
            end = ends.repeat(key_counts)
            edit_pos = start + np.arange(offsets[-1]) - offsets[:-1].repeat(key_counts)
            hashes = left[edit_pos] - left[start] + right[end] - right[edit_pos + width]
            return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

        chunks = (
            texts[offset : offset + chunk_size]
            for offset in range(0, len(texts), chunk_size)
        )
        return pa.concat_arrays([compute_keys(chunk.to_pylist()) for chunk in chunks])

    return deletion_keys_udf(text_col)


def _partition_by_block(
    df: DataFrame, block_cols: Sequence[str], fan_out: int
) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``df`` into rows repartitioned by ``block_cols`` and skewed rows.

    Uses ``fan_out`` partitions per input partition to leave room for the exploded keys. A partition
    that would get over twice the average text size is skewed, and its rows are not repartitioned.
    """
    num_partitions = fan_out * max(df.rdd.getNumPartitions(), 1)
    partition_id = F.pmod(F.hash(*block_cols), F.lit(num_partitions))
    partition_sizes = dict(
        df.groupBy(partition_id).agg(F.expr("sum(octet_length(text) + 1)")).collect()
    )
    skew_threshold = 2 * sum(partition_sizes.values()) / num_partitions
    is_skewed = partition_id.isin(
        [index for index, size in partition_sizes.items() if size > skew_threshold]
    )
    return df.filter(~is_skewed).repartition(num_partitions, *block_cols), df.filter(
        is_skewed
    )


def _filter_shared_keys(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Keep rows whose ``keys`` occur with more than one distinct value of ``value_col``."""
    window = Window.partitionBy(*keys)
    is_shared = F.min(value_col).over(window) != F.max(value_col).over(window)
    return df.withColumn("_several", is_shared).filter("_several").drop("_several")


def _filter_by_shared_half(df: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Prefilter to candidate rows: a single edit leaves one half of the shorter text unchanged."""
    half_lengths = ("length(text) DIV 2", "(length(text) - 1) DIV 2")
    half_hashes = ", ".join(
        f"xxhash64({', '.join(block_cols)}, '{side}', {side}(text, CAST({length} AS INT)))"
        for side in ("left", "right")
        for length in half_lengths
    )
    half_key = F.expr(f"explode(array_distinct(array({half_hashes}))) AS half")
    partitioned, skewed = _partition_by_block(
        df.dropna(subset=["id", "text"]), block_cols, fan_out=4
    )
    # A row appears once per shared half, so deduplicate by keeping the lowest hash.
    candidates = (
        _filter_shared_keys(
            partitioned.select("*", half_key), ["half", *block_cols], "text"
        )
        .withColumn(
            "lowest", F.min("half").over(Window.partitionBy("text", *block_cols))
        )
        .filter("half = lowest")
        .select(*df.columns)
    )
    skewed_matches = join_group_aggregates(
        skewed.select("id", half_key), ["half"], "id"
    )
    return candidates.unionByName(skewed.join(skewed_matches, "id", "left_semi"))


def _spelling_pairs(spellings: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Return spelling pairs at edit distance 1 as ``block_cols``, ``rarer`` and ``commoner``."""

    def explode_keys(df: DataFrame, keys: Column) -> DataFrame:
        return df.select(
            "spelling", "block", "letters", F.posexplode(keys).alias("at", "cut")
        )

    def alias_spellings(alias: str) -> DataFrame:
        return spellings.selectExpr(
            f"spelling AS {alias}", f"(copies, text) AS of_{alias}", *block_cols
        )

    deletion_keys = _deletion_keys("text", 1)
    insertion_keys = _deletion_keys("text", 0)
    # Compute the keys before the shuffle, as Spark loses partitioning information at a Python UDF.
    keyed = spellings.withColumns(
        {
            "block": F.xxhash64(*block_cols),
            "letters": F.length("text"),
            "holes": deletion_keys,
            "slots": insertion_keys,
        }
    )
    partitioned, skewed = _partition_by_block(keyed, ["block"], fan_out=16)
    all_keys = F.concat("holes", "slots")
    shared = materialize(
        _filter_shared_keys(
            explode_keys(partitioned, all_keys), ["cut", "block"], "spelling"
        )
    )
    by_deletion_key = shared.filter("at < letters").unionByName(
        explode_keys(skewed, deletion_keys)
    )
    # Force a sort-merge join: Spark underestimates the exploded size and might broadcast the keys.
    by_any_key = shared.unionByName(explode_keys(skewed, all_keys)).hint("merge")
    matches = (
        by_deletion_key.selectExpr("spelling AS a", "block", "at AS at_a", "cut")
        .join(by_any_key.selectExpr("spelling AS b", "block", "cut"), ["block", "cut"])
        .filter("a != b")
    )
    # Comparing the prefix and suffix around the edit takes linear time, unlike Spark's levenshtein.
    suffix_length = "length(of_a.text) - hole - 1"
    return (
        matches.groupBy("a", "b")
        .agg(F.expr("min(at_a) AS hole"))
        .join(alias_spellings("a"), "a")
        .join(alias_spellings("b"), ["b", *block_cols])
        .filter(
            "CASE length(of_a.text) - length(of_b.text) WHEN 1 THEN true WHEN 0 THEN a < b END"
        )
        .filter("left(of_a.text, hole) = left(of_b.text, hole)")
        .filter(
            f"right(of_a.text, {suffix_length}) = right(of_b.text, {suffix_length})"
        )
        .selectExpr(
            *block_cols,
            "least(of_a, of_b).text AS rarer",
            "greatest(of_a, of_b).text AS commoner",
        )
    )


def one_edit_pairs(df: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Return ``id_a, id_b`` and ``block_cols`` for row pairs at edit distance 1 within a block.

    ``df`` must have a unique bigint ``id``, a ``text`` and the blocking columns, all non-null.
    An edit inserts, deletes or replaces one code point. Rows with equal text are deduplicated to
    one spelling before matching, and every match is verified against the full texts.
    """
    candidates = materialize(_filter_by_shared_half(materialize(df), block_cols))
    spellings = candidates.groupBy(*block_cols, "text").agg(
        F.expr("min(id) AS spelling"), F.expr("count(*) AS copies")
    )
    pairs = _spelling_pairs(materialize(spellings), block_cols)
    # Join the more frequent spelling last, so that its rows are salted and never shuffled again.
    for side in ("rarer", "commoner"):
        side_rows = candidates.selectExpr(
            f"id AS {side}_id", f"text AS {side}", *block_cols
        )
        pairs = salted_lookup_join(
            side_rows, pairs, [*block_cols, side], spread=f"{side}_id"
        )
    return pairs.selectExpr(
        "least(rarer_id, commoner_id) AS id_a",
        "greatest(rarer_id, commoner_id) AS id_b",
        *block_cols,
    )
