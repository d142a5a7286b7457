"""Id conflict resolution: insert-if-absent for records, and upsert for catalog exports."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.operators.skew import BROADCAST_ROWS
from hireledger.operators.validation import ID_EXISTS
from hireledger.schemas import DUPLICATE, INVALID, STORED, Catalog

_PUSHED_RANGES = 12
# Signed log-scale buckets, four per power of two: about 500 buckets cover all 64-bit ids.
_MAGNITUDE = "int(signum(id) * 4 * log2(abs(double(id)) + 1))"


def _covering_ranges_sql(ranges: list[tuple[int, int]]) -> str:
    """Build a SQL filter on ``id`` covering the sorted ``ranges``, skipping the widest gaps."""
    gaps = [(before[1], after[0]) for before, after in pairwise(ranges)]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _PUSHED_RANGES - 1]
    )
    lows = [ranges[0][0], *(gap[1] for gap in widest_gaps)]
    highs = [gap[0] for gap in widest_gaps]
    bounds = zip(lows, [*highs, ranges[-1][1]])
    return " OR ".join(f"id >= {low}L AND id <= {high}L" for low, high in bounds)


def id_range_filter(rows: DataFrame) -> Column:
    """Return a filter of a few ranges covering every ``id`` in ``rows``, computed in one scan."""
    bounds = F.min("id").alias("low"), F.max("id").alias("high")
    buckets = (
        rows.filter("id IS NOT NULL").groupBy(F.expr(_MAGNITUDE)).agg(*bounds).collect()
    )
    ranges = sorted((row.low, row.high) for row in buckets)
    return F.expr(_covering_ranges_sql(ranges)) if ranges else F.lit(False)


def candidate_stored_ids(stored: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the stored ids that may conflict with the ``id`` column of ``incoming_df``.

    The incoming id ranges are computed first and pushed down to the scan of ``stored``, which
    skips row groups outside them; an outlier id only adds its own range. A small set of ids is
    broadcast for a semi join, so a small batch never shuffles a large table.
    """
    ids_df = incoming_df.select("id").filter("id IS NOT NULL")
    agg_exprs = (
        F.min("id").alias("low"),
        F.max("id").alias("high"),
        F.count("*").alias("size"),
    )
    buckets = ids_df.groupBy(F.expr(_MAGNITUDE)).agg(*agg_exprs).collect()
    if not buckets:
        return stored.select("id").limit(0)
    candidates_df = stored.select("id").filter(
        _covering_ranges_sql(sorted((row.low, row.high) for row in buckets))
    )
    if sum(row.size for row in buckets) > BROADCAST_ROWS:
        return candidates_df
    return F.broadcast(candidates_df.join(F.broadcast(ids_df), "id", "left_semi"))


def earliest_per_new_id(
    valid_df: DataFrame,
    stored: DataFrame,
    order_cols: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``order_cols`` and ``carry`` from the earliest record per ``id`` not in ``stored``.

    This uses an aggregate instead of a window, so partial aggregation reduces a hot id to one row
    per task before the shuffle.
    """
    sort_key = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    carry_exprs = (F.min_by(name, sort_key).alias(name) for name in carry)
    earliest_df = valid_df.groupBy("id").agg(
        F.min(sort_key).alias("first"), *carry_exprs
    )
    order_cols_sql = f"first AS {order_cols[0]}" if len(order_cols) == 1 else "first.*"
    return earliest_df.join(stored, "id", "left_anti").selectExpr(
        "id", order_cols_sql, *carry
    )


def admit(
    validated_df: DataFrame, stored: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``outcome`` to validated records, as if inserted one by one in ``order_cols`` order.

    A record with a ``reason`` is invalid and does not reserve its id. The first valid record per
    id is stored unless ``stored`` has the id; the rest are marked as duplicates, with a reason.
    ``order_cols`` uniquely identify a record, so the join on them can't be skewed. ``validated_df``
    is used twice; materialize it or pass it through ``deduplicate_by`` if it is expensive.
    """
    inserts_df = earliest_per_new_id(
        validated_df.filter("reason IS NULL"), stored, order_cols
    )
    flagged_df = validated_df.join(
        inserts_df.selectExpr(*order_cols, "true AS _first"), list(order_cols), "left"
    )
    null_order_sql = " OR ".join(f"{name} IS NULL" for name in order_cols)
    return flagged_df.selectExpr(
        "* EXCEPT (reason, _first)",
        f"IF(_first, NULL, coalesce(reason, '{ID_EXISTS}')) AS reason",
        f"""CASE WHEN _first THEN '{STORED}'
                 WHEN {null_order_sql} THEN raise_error('every record needs its {order_cols[0]}')
                 WHEN reason IS NULL THEN '{DUPLICATE}'
                 ELSE '{INVALID}' END AS outcome""",
    )


def upsert(validated_df: DataFrame, stored: DataFrame, catalog: Catalog) -> DataFrame:
    """Merge validated export records into the catalog, using the last valid line per id.

    Besides ``id`` and the name, each row has ``old_name``, the number of valid lines for its id
    (``line_count``) and the ``action``: inserted, updated, unchanged or kept.
    """
    updates_df = (
        validated_df.filter("reason IS NULL")
        .groupBy("id")
        .agg(
            F.expr(f"max_by({catalog.label}, line_no) AS new_name"),
            F.expr("count(*) AS lines"),
        )
    )
    existing_df = stored.selectExpr("id", f"{catalog.label} AS old_name")
    return existing_df.join(updates_df, "id", "full").selectExpr(
        "id",
        f"coalesce(new_name, old_name) AS {catalog.label}",
        "old_name",
        "coalesce(lines, 0) AS line_count",
        """CASE WHEN old_name IS NULL THEN 'inserted'
                WHEN new_name IS NULL THEN 'kept'
                WHEN new_name = old_name THEN 'unchanged'
                ELSE 'updated' END AS action""",
    )
