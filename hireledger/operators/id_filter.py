"""A blocked Bloom filter stored as a table (Putze, Sanders and Singler, WEA 2007).

Each id sets one bit in each of the eight words of one block. The filter is built by aggregation and
probed with a join, so it is never collected on a single node, regardless of the number of ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.schemas import Table

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]

# 24 ids per block cost 3 bytes each and give a false positive rate of about 1 in 5,000.
IDS_PER_BLOCK = 24

ID_FILTER = Table(
    "hire_id_filter",
    "block bigint, block_count bigint, "
    + ", ".join(f"{word} bigint" for word in _WORD_COLUMNS),
)


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, CAST(shiftright(bits, {6 * word_index}) & 63 AS INT))"


def _hash_ids(ids_df: DataFrame, block_count: int) -> DataFrame:
    return ids_df.selectExpr(
        "id", f"pmod(xxhash64(id), {block_count}L) AS block", "xxhash64(id, 1) AS bits"
    )


def build_id_filter(stored_df: DataFrame) -> DataFrame:
    """Build the ``ID_FILTER`` rows from the ``id`` column of ``stored_df``."""
    block_count = stored_df.count() // IDS_PER_BLOCK + 1
    word_exprs = (
        F.expr(f"bit_or({_bit_mask_sql(index)}) AS {word}")
        for index, word in enumerate(_WORD_COLUMNS)
    )
    blocks_df = _hash_ids(stored_df, block_count).groupBy("block").agg(*word_exprs)
    return blocks_df.selectExpr(
        "block", f"{block_count}L AS block_count", *_WORD_COLUMNS
    )


def probe_id_filter(ids_df: DataFrame, id_filter_df: DataFrame) -> DataFrame:
    """Return ``id, maybe_stored`` for each distinct id, with no false negatives."""
    first_row = id_filter_df.select("block_count").first()
    probes_df = _hash_ids(
        ids_df.select("id").distinct(), first_row.block_count if first_row else 1
    )
    all_bits_set_sql = " AND ".join(
        f"({word} & {_bit_mask_sql(index)}) != 0"
        for index, word in enumerate(_WORD_COLUMNS)
    )
    return probes_df.join(id_filter_df, "block", "left").selectExpr(
        "id", f"coalesce({all_bits_set_sql}, false) AS maybe_stored"
    )
