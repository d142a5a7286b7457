"""Read raw text files in parallel and parse them into numbered records.

A quoted CSV field may contain line breaks, but Spark's ``multiLine`` option reads each file in a
single task. This module keeps files splittable instead. Each split is scanned for record boundaries
under both possible initial states: inside and outside quotes. One summary row per split is then
used to resolve the actual state. Only the lines of multiline records are shuffled.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hireledger.functions.csv_text import ends_in_quotes
from hireledger.operators.skew import Lookup
from hireledger.session import materialize

MAX_RECORD_BYTES = 2**27

_SPLIT_KEYS = ["file_name", "split_start"]
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_QUOTE_STATE_SCHEMA = """file_name string, split_start bigint, file_size bigint, text string, offset bigint,
    if_closed struct<ended: bigint, fragment: boolean, open: boolean>,
    if_open struct<ended: bigint, fragment: boolean, open: boolean>"""
_SPLIT_STARTS_SCHEMA = pa.schema(
    {"file_name": pa.string()}
    | dict.fromkeys(
        ["split_start", "earlier_files", "records_before", "bytes_before"], pa.int64()
    )
    | dict.fromkeys(["in_quotes", "marked", "terminated"], pa.bool_())
)


def read_physical_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read the UTF-8 files under ``path`` as LF-delimited lines with a batch or stream reader."""
    return (
        reader.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS split_start",
            "_metadata.file_size AS file_size",
            r"concat(value, '\n') AS text",
        )
    )


def _track_quote_state(steps: DataFrame) -> DataFrame:
    """Track the quote state through each split for both initial states, closed and open.

    The ``from_closed`` and ``from_open`` columns of ``steps`` indicate whether a line ends inside
    quotes when it starts outside or inside them, respectively. For each initial state, a line is
    annotated with the number of records completed earlier in its split (``ended``), whether it is
    a partial record (``fragment``), and whether it ends inside quotes (``open``).
    """

    # Nested so that it is serialized by value: executors need numpy, but not this package.
    def scan_quotes(
        lines: pa.RecordBatch, was_open: bool, prior_count: int
    ) -> tuple[pa.Array, tuple]:
        from_closed, from_open = (
            np.asarray(lines[name]) for name in ("from_closed", "from_open")
        )
        # Each line preserves the state, toggles it, or resets it regardless of the previous state.
        toggled = np.logical_xor.accumulate(from_closed & ~from_open)
        last_reset = np.maximum.accumulate(
            np.where(from_closed == from_open, np.arange(len(lines)), -1)
        )
        is_open = np.append(from_closed ^ toggled, was_open)[last_reset] ^ toggled
        record_counts = prior_count + np.cumsum(~is_open)
        fields = [
            record_counts - ~is_open,
            is_open | np.append(was_open, is_open[:-1]),
            is_open,
        ]
        result = pa.StructArray.from_arrays(fields, ["ended", "fragment", "open"])
        return result, (is_open[-1], record_counts[-1])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split = None
        for batch in batches:
            boundaries = pc.or_(
                *(pc.not_equal(batch[key][1:], batch[key][:-1]) for key in _SPLIT_KEYS)
            )
            for start, stop in pairwise(
                [0, *np.flatnonzero(boundaries) + 1, len(batch)]
            ):
                lines = batch[start:stop]
                if (
                    split := lines[:1].select(_SPLIT_KEYS).to_pylist()
                ) != current_split:
                    current_split, offset, states = split, 0, [(False, 0), (True, 0)]
                sizes = pc.binary_length(lines["text"]).to_numpy()
                end_offsets = offset + np.cumsum(sizes)
                state_arrays, states = zip(
                    *(scan_quotes(lines, *state) for state in states)
                )
                offset = end_offsets[-1]
                names = [*lines.schema.names[:4], "offset", "if_closed", "if_open"]
                yield pa.record_batch(
                    [*lines.columns[:4], end_offsets - sizes, *state_arrays], names
                )

    return materialize(steps.mapInArrow(scan_partition, _QUOTE_STATE_SCHEMA))


def _collect_split_summaries(quote_state_df: DataFrame) -> list[Row]:
    """Collect one row per split in read order, no more than Spark lists to plan the scan."""
    last_line = (
        "max(struct(offset, octet_length(text) AS size, if_closed, if_open)) AS last"
    )
    splits_df = quote_state_df.groupBy(*_SPLIT_KEYS, "file_size").agg(F.expr(last_line))
    return sorted(splits_df.select(*_SPLIT_KEYS, "file_size", "last.*").collect())


def _split_starts(summaries: list[Row]) -> Iterator[tuple]:
    """Yield a ``_SPLIT_STARTS_SCHEMA`` row with each split's initial state and file-level flags."""
    prior_file_records = 0
    for file_name, group in groupby(summaries, attrgetter("file_name")):
        splits = list(group)
        # Spark does not expose a BOM or a trailing newline, so infer both from the file size.
        size_diff = splits[0].file_size - sum(
            split.offset + split.size for split in splits
        )
        has_bom = size_diff in (2, 3)
        has_trailing_newline = size_diff not in (-1, 2)
        record_count = 0
        byte_offset = 3 * has_bom
        in_quotes = False
        for split in splits:
            start_state = prior_file_records, record_count, byte_offset, in_quotes
            yield file_name, split.split_start, *start_state, has_bom, has_trailing_newline
            end_state = split.if_open if in_quotes else split.if_closed
            record_count += end_state.ended + (not end_state.open)
            byte_offset = byte_offset + split.offset + split.size
            in_quotes = end_state.open
        prior_file_records += record_count + in_quotes


def _check_record_sizes(fragments_df: DataFrame, max_record_bytes: int) -> None:
    sizes_df = fragments_df.groupBy("file_name", "line_no").agg(
        F.expr("min(byte_offset) AS start"), F.expr("sum(octet_length(text)) AS size")
    )
    for record in (
        sizes_df.filter(F.col("size") > max_record_bytes).orderBy("line_no").take(1)
    ):
        raise ValueError(
            f"the record at byte {record.start} of {record.file_name} takes {record.size} bytes,"
            f" more than the {max_record_bytes} allowed; is a quote left open there?"
        )


def _assemble_records(steps: DataFrame, max_record_bytes: int) -> DataFrame:
    quote_state_df = _track_quote_state(steps)
    summaries = _collect_split_summaries(quote_state_df)
    starts = [
        dict(zip(_SPLIT_STARTS_SCHEMA.names, start))
        for start in _split_starts(summaries)
    ]
    starts_df = steps.sparkSession.createDataFrame(
        pa.Table.from_pylist(starts, _SPLIT_STARTS_SCHEMA)
    )
    lines_df = (
        Lookup(starts_df, _SPLIT_KEYS, len(starts))
        .join(quote_state_df, spread="offset")
        .selectExpr(
            "*",
            "IF(in_quotes, if_open, if_closed) AS actual",
            "marked AND split_start + offset = 0 AS has_mark",
        )
        .selectExpr(
            "earlier_files + records_before + actual.ended + 1 AS line_no",
            "file_name",
            "records_before + actual.ended + 1 AS record_no",
            "IF(has_mark, 0, bytes_before + offset) AS byte_offset",
            f"IF(has_mark, concat('{_BYTE_ORDER_MARK}', text), text) AS text",
            "actual.open",
            "terminated",
            "actual.fragment",
        )
    )
    fragments_df = lines_df.filter("fragment")
    if sum(split.offset + split.size for split in summaries) > max_record_bytes:
        _check_record_sizes(fragments_df, max_record_bytes)
    multiline_df = fragments_df.groupBy(
        "line_no", "file_name", "record_no", "terminated", "fragment"
    ).agg(
        F.expr("min(byte_offset) AS byte_offset"),
        F.expr(
            "array_join(sort_array(collect_list(struct(byte_offset, text))).text, '') AS text"
        ),
        F.expr("bool_and(open) AS open"),
    )
    terminator_length = (
        r"IF(open, int(NOT terminated), IF(endswith(text, '\r\n'), 2, 1))"
    )
    return (
        lines_df.filter("NOT fragment")
        .unionByName(multiline_df)
        .selectExpr(
            *lines_df.columns[:4],
            f"left(text, length(text) - {terminator_length}) AS line",
        )
    )


def parse_csv_records(
    lines_df: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Parse the output of ``read_physical_lines`` into numbered CSV records.

    Returns the columns ``line_no, file_name, record_no, byte_offset, line``. A record ends at an
    unquoted CRLF, CR or LF, and ``line`` is its raw text. ``record_no`` starts at 1 in each file,
    while ``line_no`` runs across all files in path order. An unclosed quote extends to the end of
    its file. Records are never truncated: a multiline record that exceeds ``max_record_bytes``
    raises a ``ValueError`` with its location.
    """
    split_lines = r"regexp_extract_all(text, r'[^\r\n]*+(?:\r\n?|\n)', 0)"
    has_lone_cr = r"instr(text, '\r') BETWEEN 1 AND length(text) - 2"
    exploded_df = lines_df.withColumn(
        "text", F.expr(f"explode(IF({has_lone_cr}, {split_lines}, array(text)))")
    )
    transitions = {
        "from_closed": ends_in_quotes("text"),
        "from_open": ~F.col("text").contains('"')
        | ends_in_quotes(F.concat(F.lit('"'), "text")),
    }
    return _assemble_records(exploded_df.withColumns(transitions), max_record_bytes)


def parse_line_records(lines_df: DataFrame) -> DataFrame:
    """Parse records like ``parse_csv_records``, but end a record at every LF or CRLF."""
    steps = lines_df.selectExpr("*", "false AS from_closed", "false AS from_open")
    return _assemble_records(steps, MAX_RECORD_BYTES)


def strip_byte_order_marks(records_df: DataFrame) -> DataFrame:
    """Remove the byte order mark (BOM) that some editors add before a file's first record."""
    has_bom = f"byte_offset = 0 AND startswith(line, '{_BYTE_ORDER_MARK}')"
    return records_df.withColumn(
        "line", F.expr(f"IF({has_bom}, substr(line, 2), line)")
    )
