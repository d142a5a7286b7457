"""Helpers for aggregating, deduplicating and unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hireledger.schemas import Catalog, Table


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum expression per column, aliased to the column's name and defaulting to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def array_sum(array_sql: str) -> str:
    """Return a SQL expression that sums the integer array ``array_sql``."""
    return f"aggregate({array_sql}, 0L, (total, number) -> total + number)"


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an observation of ``metrics``, populated by the first job to compute it."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return df.observe(observation, *metric_exprs), observation


def deduplicate_by(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per ``keys``, assuming that rows with equal keys are identical.

    Any number of duplicates are combined before the shuffle. Each row is packed into one struct,
    which is over twice as fast as ``dropDuplicates`` and blocks filter pushdown and column pruning.
    All uses of the result in a query therefore reuse one shuffle, and ``df`` is computed once.
    """
    row_struct = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys).agg(F.first(row_struct).alias("row")).select(*keys, "row.*")
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tables(dfs_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    """Union tables with a leading ``table_name`` column, renaming catalog labels to ``name``."""

    def with_table_name(table: Table, df: DataFrame) -> DataFrame:
        if isinstance(table, Catalog):
            df = df.withColumnRenamed(table.label, "name")
        return df.selectExpr(f"'{table.name}' AS table_name", "*")

    return union_all(
        *(with_table_name(table, df) for table, df in dfs_by_table.items())
    )
