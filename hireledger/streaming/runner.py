"""Exactly-once micro-batch processing: the batch ID is committed atomically with the output.

A crash before that commit leaves no visible output, and Spark replays the batch. A crash after
it, but before Spark checkpoints the batch, also causes a replay. In that case the batch ID is
already in the store, so the batch is skipped instead of having its rows rejected as duplicates.
"""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from hireledger.storage.commits import ConcurrentChangeError
from hireledger.storage.store import Load, Store

BatchHandler = Callable[[Load, DataFrame], object]

_MAX_ATTEMPTS = 10


def create_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that does not skip old files.

    If ``batch_bytes`` is set, a backlog is processed in micro-batches of about that size, oldest
    file first. A file above the limit gets its own micro-batch.
    """
    # By default Spark ignores files a week older than the newest, which would drop old exports.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


@dataclass(frozen=True)
class StreamSink:
    """Target store, checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"1 minute"`` the query runs until it is stopped; without one
    it processes the available data and terminates. ``after_commit`` is called with the ID of each
    committed batch.
    """

    store: Store
    checkpoint_dir: str
    interval: str | None = None
    after_commit: Callable[[int], None] | None = None

    def start(self, stream_df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a query that calls ``handler`` on each micro-batch in its own load transaction."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A concurrent writer may have committed the same IDs, so retries revalidate the batch.
            for _ in range(_MAX_ATTEMPTS - 1):
                with suppress(ConcurrentChangeError):
                    return self._apply_once(batch_df, batch_id, handler)
            return self._apply_once(batch_df, batch_id, handler)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint_dir).start()

    def _apply_once(
        self, batch_df: DataFrame, batch_id: int, handler: BatchHandler
    ) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint gets a new progress key.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress_key = f"stream/{query_id or self.checkpoint_dir}"
        with self.store.load() as load:
            if load.progress.get(progress_key, -1) >= batch_id:
                return
            handler(load, batch_df)
            load.progress[progress_key] = batch_id
        if self.after_commit:
            self.after_commit(batch_id)
