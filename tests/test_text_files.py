"""Tests that raw file parsing matches Python's csv module, regardless of input splits."""

import csv
import gzip
import io
import random

import pytest

from hireledger import HIRES
from hireledger.functions.csv_text import csv_fields
from hireledger.sources.exports import read_csv, read_export
from hireledger.sources.reject_log import read_log
from hireledger.sources.text_files import parse_csv_records, read_physical_lines
from tests.helpers import rows, settings


def _parse_csv_records(lines_df) -> list[tuple]:
    return rows(
        lines_df.select("line_no", csv_fields("line").alias("fields")).orderBy(
            "line_no"
        )
    )


def _expected_records(*texts: str) -> list[tuple]:
    records = (
        tuple(row)
        for text in texts
        for row in csv.reader(io.StringIO(text, newline=""))
    )
    return list(enumerate(records, start=1))


@pytest.mark.parametrize("split_bytes", [23, 200, 2**27])
def test_parsed_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    # Synthetic text with randomly placed quotes, plus one field that spans many lines.
    rng = random.Random(split_bytes)
    tokens = ["a", "é", ",", ',"', '"', '""', "\n", "\n", "\r\n", "\r"]
    texts = ["".join(rng.choices(tokens, k=700)) + "end" for _ in range(3)]
    texts.append('1,"' + "no quotes here\n" * 20 + '",x\n\n2,last line without an end')
    for i, text in enumerate(texts):
        (tmp_path / f"part {i}+%.csv").write_bytes(text.encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert _parse_csv_records(read_csv(spark, str(tmp_path))) == _expected_records(
            *texts
        )


def test_unclosed_quote_extends_to_end_of_its_file(spark, tmp_path):
    (tmp_path / "a b.csv").write_text('1,"never\nclosed\n')
    (tmp_path / "b.csv").write_text("2,fine\n")
    lines = rows(read_csv(spark, str(tmp_path)).orderBy("line_no"))
    assert [
        (line_no, path.rsplit("/", 1)[1], line) for line_no, path, line in lines
    ] == [
        (1, "a b.csv", '1,"never\nclosed\n'),
        (2, "b.csv", "2,fine"),
    ]


def test_records_preserve_raw_text_and_byte_offsets(spark, tmp_path):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    (tmp_path / "a.csv").write_bytes(f'{bom}1,é\r2,"b\r"\r\n\r3,"open'.encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"4,d\r5,e\r"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 7}):
        records_df = parse_csv_records(
            read_physical_lines(spark.read, str(tmp_path))
        ).drop("file_name")
    assert sorted(rows(records_df)) == [
        *(
            (1, 1, 0, f"{bom}1,é"),
            (2, 2, 8, '2,"b\r"'),
            (3, 3, 16, ""),
            (4, 4, 17, '3,"open'),
        ),
        *((5, 1, 0, "4,d"), (6, 2, 4, "5,e")),
    ]
    assert _parse_csv_records(read_csv(spark, str(tmp_path)))[0] == (1, ("1", "é"))


def test_oversized_record_from_unclosed_quote_raises_with_location(spark, tmp_path):
    (tmp_path / "a.csv").write_text('1,fine\n2,"open\n' + "3,swallowed\n" * 500)
    with pytest.raises(
        ValueError, match="record at byte 7 of .*a.csv takes 6008 bytes"
    ):
        parse_csv_records(
            read_physical_lines(spark.read, str(tmp_path)), max_record_bytes=1000
        )


def test_log_lines_are_never_merged(spark, tmp_path):
    lines = ['"cut off', "", *(f'{{"n": {i}}}' for i in range(50))]
    (tmp_path / "rejects.log").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 64}):
        assert sorted(rows(read_log(spark, str(tmp_path)))) == list(
            enumerate(lines, start=1)
        )


def test_missing_export_raises_with_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="hired_employees.csv"):
        read_export(spark, str(tmp_path), HIRES)
