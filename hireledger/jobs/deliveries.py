"""Deduplicate redelivered feed records across loads.

A feed consumer stores the ``seq`` of every processed record as a receipt. Receipts use a table
rather than streaming state because they must never expire, and so that any number of duplicates
of a record can be combined before the shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.operators.frames import deduplicate_by
from hireledger.schemas import Table
from hireledger.storage.store import Load


@dataclass(frozen=True)
class Delivery:
    """The ``seq`` range of a batch of feed records."""

    low: int | None
    high: int | None

    @classmethod
    def of(cls, feed: DataFrame) -> "Delivery":
        """Compute the minimum and maximum ``seq`` in ``feed``."""
        return cls(*feed.selectExpr("min(seq)", "max(seq)").first())

    def unseen(self, df: DataFrame, load: Load, receipts: Table) -> DataFrame:
        """Deduplicate this batch's ``df`` by ``seq`` and drop records already in ``receipts``.

        The caller must add the returned records to ``receipts`` in the same load. The load also
        tracks a ``seq`` high-water mark, so an in-order feed never needs to read its receipts.
        """
        progress_key = f"{receipts.name}/highest_seq"
        records = deduplicate_by(df, "seq")
        previous_max = load.progress.get(progress_key)
        if self.high is None:
            return records
        load.progress[progress_key] = (
            self.high if previous_max is None else max(previous_max, self.high)
        )
        if previous_max is None or previous_max < self.low:
            return records
        processed_seqs = load.read(receipts).filter(
            F.col("seq").between(self.low, self.high)
        )
        return records.join(processed_seqs, "seq", "left_anti")
