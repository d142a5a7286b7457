"""Change detection between two versions of the hires table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.schemas import HIRES

DETAILS = tuple(HIRES.columns[1:])


def details_struct(alias: str) -> Column:
    """Return all hire columns except the id as a struct named ``alias``."""
    return F.expr(f"struct({', '.join(DETAILS)}) AS {alias}")


def differing(left_col: str, right_col: str) -> Column:
    """Return the comma-separated names of fields that differ in two ``details_struct`` columns."""
    diff_exprs = (
        f"IF({left_col}.{name} != {right_col}.{name}, '{name}', NULL)"
        for name in DETAILS
    )
    return F.expr(f"concat_ws(',', {', '.join(diff_exprs)})")


def changed_hires(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return ``id, before, after`` for ids whose details differ; a side missing the id is null."""
    old_df = before_df.select("id", details_struct("before"))
    new_df = after_df.select("id", details_struct("after"))
    return old_df.join(new_df, "id", "full").filter("before IS DISTINCT FROM after")
