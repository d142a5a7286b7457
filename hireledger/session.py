"""Spark session settings, shared storage for intermediate results, and parallelism helpers."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.storage.files import FileSystem

# These settings only affect performance, cleanup and console output. No result depends on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, a stream recompiles its generated code on every start.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SHARED_FOLDER_LOCK = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("hireledger")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. A cluster without it
    is refused, because files on one machine's disk are lost with that machine.
    """
    context = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        current_checkpoint_dir = context.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
        if folder is None:
            if context.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="hireledger-")
        if current_checkpoint_dir is None:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application ends."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    FileSystem(spark, folder).make_temporary_folder(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def staged(df: DataFrame, partition_by: str) -> Iterator[DataFrame]:
    """Stage ``df`` as a temporary Parquet table in the shared folder, deleting the table on exit.

    Unlike ``materialize``, this gives readers partition pruning and column pruning.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "staged")
    try:
        df.write.partitionBy(partition_by).parquet(f"{folder}/rows")
        yield spark.read.schema(df.schema).parquet(f"{folder}/rows")
    finally:
        FileSystem(spark, folder).remove_temporary_folder(folder)


def repartition_small_scan(df: DataFrame, key: str, fan_out: int = 8) -> DataFrame:
    """Repartition a small scan by its unique ``key`` to use up to ``fan_out`` cores per split.

    This helps before expensive parsing, especially since the splits of a small Parquet file often
    contain no row group. An input with at least two splits per core is returned unchanged.
    """
    num_splits = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < num_splits < 2 * num_cores:
        return df
    return df.repartition(min(num_cores, num_splits * fan_out), F.xxhash64(key))


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> dict[Item, Result]:
    """Run ``job`` concurrently for a few independent ``items``, as small jobs are latency-bound."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
