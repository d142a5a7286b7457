"""Helpers for running vectorised Python in Spark tasks on size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireledger.llm.frames import temp_column_name
from hireledger.session import create_scratch_folder
from hireledger.storage.files import FileSystem

# Vectorised code uses tens of bytes per byte of text. Small slices keep that in the CPU cache.
SLICE_BYTES = 2**19

# A batch of rows in columnar form: one list, numpy array or Arrow array per column.
type Columns = Sequence[Sequence | np.ndarray | pa.Array]

_SHIPPED_TO = WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _SHIPPED_TO or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{create_scratch_folder(spark, 'library')}/{package_dir.name}-tasks.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _SHIPPED_TO.add(spark.sparkContext)


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return row slices whose ``sizes`` sum to about ``limit``. An oversized row ends its slice."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about ``limit`` bytes each, without splitting any text."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return a DataFrame with ``schema``."""
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(map_partition, schema)


def map_column(
    column: str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF that returns ``return_type``."""
    _ship_library(SparkSession.active())
    return F.arrow_udf(func, return_type)(column)


def with_derived_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    input_cols: Sequence[Column | str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, computed by ``func`` from Arrow arrays of ``input_cols``.

    The first input must be a text column, and ``func`` receives about ``slice_bytes`` of it per
    call. Invalid UTF-8 in that column is converted to the Unicode replacement character first.
    """
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        outputs = (
            func(*(column[row_slice] for column in columns))
            for row_slice in slice_texts(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(output, arrow_schema).to_struct_array()
                for output in outputs
            ]
        )

    temp_col = temp_column_name(df, *arrow_schema.names)
    text_col = F.make_valid_utf8(input_cols[0])
    derived_df = df.select(
        "*",
        F.arrow_udf(process_batch, spark_schema)(text_col, *input_cols[1:]).alias(
            temp_col
        ),
    )
    return derived_df.withColumns(
        {name: F.col(temp_col)[name] for name in arrow_schema.names}
    ).drop(temp_col)
