"""DataFrame helpers shared by the corpus operators."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.session import create_scratch_folder

# Broadcast size limit, in bytes, for tables with variable-width rows.
BROADCAST_BYTES = 2**27


def temp_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a temporary column name that is not in ``df.columns`` or ``reserved``."""
    used_names = {name.lower() for name in (*df.columns, *reserved)}
    return next(name for i in count() if (name := f"_spare{i}") not in used_names)


def document_key() -> Column:
    """Build a key from the id and text hash to identify documents even with null or reused ids.

    The key is never null, so it is safe as a join key. It sorts by id, with null ids last.
    """
    return F.expr("struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS digest)")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def materialize_parquet(df: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch folder, so it survives executor loss.

    Unlike a checkpoint, the result is compressed and supports column pruning. Readers load
    thousands of rows per batch, so set ``row_group_bytes`` to limit row groups for very wide rows.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'table')}/rows"
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes_sql: str, limit: int) -> DataFrame:
    """Materialize ``df`` and broadcast it if ``row_bytes_sql`` sums to at most ``limit``."""
    materialized_df = materialize_parquet(df)
    size_bytes = materialized_df.selectExpr(
        f"coalesce(sum({row_bytes_sql}), 0)"
    ).first()[0]
    return F.broadcast(materialized_df) if size_bytes <= limit else materialized_df
