"""A running maximum over preceding rows, without a global window over the whole table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.session import materialize

_BLOCK_BITS = 16


def with_previous_max(points: DataFrame, position_bits: int = 64) -> DataFrame:
    """Add ``previous``: the maximum ``mark`` over all preceding rows.

    ``points`` must have a bigint ``position`` with few duplicates, and a nullable ``mark`` that
    increases with it. Rows are ordered by position, then by mark with nulls last.

    A window computes the running maximum within each block of 65,536 consecutive positions. The
    per-block maxima are then processed recursively, leaving a single block after four levels. No
    window partition is ever larger than a block, regardless of how the positions are distributed.
    """
    order_cols = ("position", F.col("mark").asc_nulls_last())
    preceding_window = Window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    if position_bits <= _BLOCK_BITS:
        return points.withColumn("previous", F.max("mark").over(preceding_window))

    blocked = points.withColumn("block", F.shiftright("position", _BLOCK_BITS))
    block_maxima = blocked.groupBy(F.expr("block AS position")).agg(
        F.expr("max(mark) AS mark")
    )
    previous_block_maxima = with_previous_max(
        materialize(block_maxima), position_bits - _BLOCK_BITS
    ).selectExpr("position AS block", "previous AS carried")
    with_local_max = blocked.withColumn(
        "previous", F.max("mark").over(preceding_window.partitionBy("block"))
    )
    return with_local_max.join(previous_block_maxima, "block").selectExpr(
        *points.columns, "coalesce(previous, carried) AS previous"
    )
