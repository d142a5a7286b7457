"""Replay recorded input through a streaming query, for backfills and deployment testing.

The input is split into ordered deliveries. Each one is written to a landing directory, then the
query resumes from its checkpoint and processes all available data, as a scheduled job would.
"""

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireledger.operators.skew import broadcast_if_few
from hireledger.session import materialize, create_scratch_folder
from hireledger.sources.exports import write_csv

NUM_DELIVERIES = 3


def cut(
    df: DataFrame, order_col: Column, num_splits: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_splits`` consecutive ranges of the integer ``order_col``.

    Rows with the same ``order_col`` value stay in the same split.
    """
    fractions = [step / num_splits for step in range(1, num_splits + 1)]
    agg_exprs = (
        F.min(order_col),
        F.max(order_col),
        F.percentile_approx(order_col, fractions),
    )
    low, high, quantiles = df.select(*agg_exprs).first()
    if low == high:
        return [df]
    ends = sorted(
        {max(low, min(quantile, high - 1)) for quantile in quantiles[:-1]} | {high}
    )
    starts = [low, *(end + 1 for end in ends)]
    return [
        df.filter(order_col.between(start, end)) for start, end in zip(starts, ends)
    ]


def replay(
    deliveries: Sequence[DataFrame], start: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Feed ``deliveries`` one at a time to the streaming query launched by ``start``."""
    spark = deliveries[0].sparkSession
    schema = deliveries[0].schema
    landing_dir = create_scratch_folder(spark, "inbox")
    stream_df = spark.readStream.schema(schema).parquet(landing_dir)
    for delivery_df in deliveries:
        delivery_df.write.mode("append").parquet(landing_dir)
        start(stream_df).awaitTermination()


def replay_files(
    lines_df: DataFrame,
    start: Callable[[str], StreamingQuery],
    num_splits: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay a recorded export as CSV files through the query launched by ``start``.

    Files arrive in name order and are never split across deliveries. Each file is written to a
    numbered directory, because a recorded name may not be a valid path and a large file is
    written in parts. Returns the ``export, file_name`` mapping from those numbers to file names.
    """
    names_df = lines_df.select("file_name").distinct().orderBy("file_name")
    ids_df = materialize(
        names_df.selectExpr("monotonically_increasing_id() AS export", "file_name")
    )
    landing_dir = create_scratch_folder(lines_df.sparkSession, "drop")
    for files_df in cut(ids_df, F.col("export"), num_splits):
        delivery_df = lines_df.join(broadcast_if_few(files_df), "file_name")
        padded_df = delivery_df.withColumn("export", F.expr("lpad(export, 19, '0')"))
        write_csv(padded_df, landing_dir, split_by=("export",))
        start(landing_dir).awaitTermination()
    return ids_df


def export_number(path_col: str) -> Column:
    """Extract the ``export`` number assigned by ``replay_files`` from the path in ``path_col``."""
    return (
        F.regexp_extract(path_col, r"/export=(\d+)/[^/]+$", 1)
        .cast("bigint")
        .alias("export")
    )


class CrashInjector:
    """Simulate a crash after a batch is committed to the store but before Spark checkpoints it.

    Pass an instance to ``StreamSink`` as ``after_commit`` and start the query through ``run``. It
    raises once, after batch ``batch_id``.
    """

    _MESSAGE = "crash drill: stopping the stream on purpose"

    def __init__(self, batch_id: int):
        self.batch_id = batch_id
        self.crashed = False

    def __call__(self, batch_id: int) -> None:
        if batch_id == self.batch_id and not self.crashed:
            self.crashed = True
            raise RuntimeError(f"{self._MESSAGE} after batch {batch_id}")

    def run(self, start: Callable[[], StreamingQuery]) -> StreamingQuery:
        """Run the query and restart it after the injected crash. Other failures propagate."""
        query = start()
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if self._MESSAGE not in str(error):
                raise
            return start()
        return query
