"""Recovery of hires from snapshots, the feed and the reject log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.jobs.ingest import FEED_RECEIPTS, ingest_feed, ingest_hire_fields
from hireledger.operators.validation import check_hires
from hireledger.schemas import DEPARTMENTS, HIRES, INVALID, JOBS, STORED, STORED_TABLES
from hireledger.sources.reject_log import parse_logged_hires
from hireledger.storage.snapshots import load_snapshot, snapshot_path
from hireledger.storage.store import Applied, Load, Store


@dataclass(frozen=True)
class RecoveryResult:
    """Restored record counts by table name, and the result of the feed replay."""

    restored: dict[str, int]
    replayed: Applied


def recover(store: Store, backup_dir: str, feed: DataFrame) -> RecoveryResult:
    """Restore all three tables from their snapshots, then replay the entire feed.

    Both steps commit atomically, so readers never see the intermediate snapshot state.
    """
    paths = {
        table: snapshot_path(store.spark, table, backup_dir) for table in STORED_TABLES
    }
    with store.load() as load:
        restored_counts = {
            table.name: load_snapshot(load, table, path)
            for table, path in paths.items()
        }
        # Clear receipts that refer to the lost tables, or the replay would skip their records.
        load.forget(FEED_RECEIPTS)
        return RecoveryResult(restored_counts, ingest_feed(load, feed))


def restore_missing_hires(load: Load, snapshot_hires: DataFrame) -> Applied:
    """Validate and reinsert the snapshot's hires that are missing from the store.

    Unlike a full restore, this preserves all inserts and updates made since the snapshot.
    """
    missing_df = snapshot_hires.join(load.read(HIRES), "id", "left_anti")
    # These ids are unique and not yet stored, so row-level validation is sufficient.
    validated_df = check_hires(missing_df, load.read(DEPARTMENTS), load.read(JOBS))
    outcome = F.expr(f"IF(reason IS NULL, '{STORED}', '{INVALID}')")
    return load.apply(
        HIRES, validated_df.withColumn("outcome", outcome), F.struct(*HIRES.columns)
    )


def retry_rejects(load: Load, log_lines: DataFrame) -> Applied:
    """Revalidate the hires in a reject log with the current checks, in log order.

    Valid hires are stored. The rest go to this load's reject log; ``log_lines`` is not modified.
    """
    records_df = parse_logged_hires(log_lines).select("line_no", *HIRES.columns)
    return ingest_hire_fields(load, records_df, ["line_no"])
