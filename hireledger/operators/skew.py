"""Salted many-to-one joins for skewed join keys.

Adaptive query execution (AQE) can't split a skewed join whose other side is an aggregate on the
same key, so these joins are salted. Every row gets one of 64 salts. While the keys are aggregated
(map side first), a bitmask records which salts each key uses, and the key's row is replicated for
only those salts. A hot key is spread over 64 tasks and a rare one costs nothing extra. Both sides
of the final join are plain shuffles, which AQE can split further.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALTS = 64

# Row limit for count-based broadcasts. Assumes narrow rows.
BROADCAST_ROWS = 1_000_000


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """Broadcast materialized ``rows`` if small, using a count as Spark can only estimate size."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _with_salt(rows: DataFrame, spread: str) -> DataFrame:
    return rows.withColumn("_salt", F.expr(f"hash({spread}) & {_SALTS - 1}"))


def _aggregate_by_key(
    salted: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    return salted.groupBy(*keys).agg(
        F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"), *aggregates
    )


def _join_on_salted_keys(
    salted: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    used_salts = f"filter(sequence(0, {_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    per_salt = per_key.selectExpr(
        "* EXCEPT (_salts)", f"explode({used_salts}) AS _salt"
    )
    return salted.join(per_salt, [*keys, "_salt"], how).drop("_salt")


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``table`` with no hot keys, salting by the hash of ``spread``.

    ``spread`` should vary among rows that share a join key.
    """
    salted = _with_salt(rows, spread)
    return _join_on_salted_keys(
        salted, _aggregate_by_key(salted, keys).join(table, list(keys)), keys, how
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup ``table`` with no hot ``keys`` and at most ``size`` narrow rows."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def counted(cls, table: DataFrame, *keys: str) -> "Lookup":
        """Create a lookup from a materialized, narrow ``table``, sized by its row count."""
        return cls(table, keys, table.count())

    def join(self, rows: DataFrame, spread: str, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the table by broadcast if it is small, or by ``salted_lookup_join``."""
        if self.size <= BROADCAST_ROWS:
            return rows.join(F.broadcast(self.table), list(self.keys), how)
        return salted_lookup_join(rows, self.table, self.keys, spread, how)


def join_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread: str,
    *aggregates: Column,
    how: str = "inner",
) -> DataFrame:
    """Add ``group_size`` and ``aggregates`` to each row that shares its ``keys`` with another.

    Rows with a unique or null key are dropped, or kept with nulls if ``how`` is ``left``.
    """
    salted = _with_salt(rows, spread)
    groups = _aggregate_by_key(
        salted, keys, F.expr("count(*) AS group_size"), *aggregates
    )
    return _join_on_salted_keys(salted, groups.filter("group_size > 1"), keys, how)
