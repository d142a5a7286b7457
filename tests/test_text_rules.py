"""Tests for blank, integer, datetime and CSV rules: known cases and fuzzing against pure Python."""

import csv
import random
import sys
import unicodedata
from datetime import datetime

import pytest

from hireledger.functions.csv_text import csv_fields, file_safe
from hireledger.functions.datetimes import (
    hire_day,
    hire_time,
    is_iso,
    utc_hour,
    utc_month,
    utc_text,
    wall_day,
    wall_time,
)
from hireledger.functions.text import folded, integer_value, is_blank
from tests import hostile, plain
from tests.helpers import make_df, rows


def evaluate_rule(spark, rule, texts) -> dict:
    input_df = make_df(spark, "text string", [(text,) for text in texts]).repartition(4)
    return dict(rows(input_df.select("text", rule("text").alias("result"))))


def assert_matches_reference(spark, rule, reference_fn, texts):
    results = evaluate_rule(spark, rule, texts)
    assert len(results) == len(set(texts))
    assert {
        text: actual for text, actual in results.items() if actual != reference_fn(text)
    } == {}


def generate_mutations(seeds, alphabet: str, count: int) -> set[str]:
    """Return ``seeds`` plus variants with up to two characters inserted, deleted or replaced."""
    rng, mutations = random.Random(7), set(seeds)
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        mutations.add(text)
    return mutations


DATETIMES = [
    None,
    *generate_mutations(hostile.EDGE_CASE_DATETIMES, "0123456789:-+TZW., \n", 40_000),
]


def test_is_blank_matches_python_whitespace(spark):
    chars = [chr(code) for code in range(0xD800)]
    assert_matches_reference(
        spark, is_blank, plain.is_blank, [None, *hostile.BLANKS, " x ", *chars]
    )


def test_text_normalization_matches_python(spark):
    chars = (chr(code) for code in range(sys.maxunicode))
    uppercase = [char for char in chars if unicodedata.ucd_3_2_0.category(char) == "Lu"]
    texts = [
        *hostile.NAMES,
        *hostile.BLANKS,
        "ΟΔΟΣ ΟΔΟΣ",
        "\x1fİ\xa0\u2003x\n",
        *uppercase,
    ]
    assert_matches_reference(spark, folded, plain.folded, texts)


def test_integer_parsing_known_cases(spark):
    valid = {
        " 5 ": 5,
        "+5": 5,
        "-3": -3,
        "007": 7,
        "1_000": 1000,
        "5\n": 5,
        "0" * 40 + "1": 1,
    }
    valid |= {
        str(hostile.LOWEST): hostile.LOWEST,
        str(hostile.HIGHEST): hostile.HIGHEST,
    }
    expected = valid | dict.fromkeys([None, *hostile.BAD_INTEGERS, *hostile.BLANKS])
    assert evaluate_rule(spark, integer_value, expected) == expected


def test_integer_parsing_matches_python(spark):
    seeds = ["12", " -1_0 ", str(hostile.HIGHEST), str(hostile.LOWEST)]
    texts = generate_mutations(seeds, "0189_+-. \t\x0b\x1c\x00e", 10_000)
    assert_matches_reference(spark, integer_value, plain.integer, texts)


def test_datetime_parsing_known_cases(spark):
    expected_utc = {
        "2021-07-27T16:02:08Z": "2021-07-27 16:02:08",
        "2021-07-27": "2021-07-27 00:00:00",
        "2021-07-27 16:02": "2021-07-27 16:02:00",
        "2021-07-27T16:02:08.999999999Z": "2021-07-27 16:02:08",
        "2021-12-31T23:30:00-05:00": "2022-01-01 04:30:00",
        "2021-01-01T01:00+05:00": "2020-12-31 20:00:00",
        "2021-03-14T02:30:00": "2021-03-14 02:30:00",
        "0001-01-01T00:00+01:00": "0000-12-31 23:00:00",
        "9999-12-31T23:00-01:00": "10000-01-01 00:00:00",
    }
    valid_without_hire_time = [
        "20210727",
        "2021-W30-2",
        "2021-07-27Z",
        "2021-07-27T16:02+0530",
        "9999-W52-5",
    ]
    invalid = [
        "not-a-date",
        "",
        None,
        "2021-02-30",
        "2021-07-27T24:00",
        "2021-208",
        "9999-W52-6",
    ]
    texts = [*expected_utc, *valid_without_hire_time, *invalid]
    assert evaluate_rule(spark, is_iso, texts) == {
        text: text not in invalid for text in texts
    }
    actual_utc = evaluate_rule(spark, lambda column: utc_text(hire_time(column)), texts)
    assert actual_utc == {text: expected_utc.get(text) for text in texts}


def test_iso_validation_matches_python(spark):
    assert_matches_reference(spark, is_iso, plain.is_iso, DATETIMES)


def test_is_iso_accepts_only_valid_calendar_dates_and_weeks(spark):
    days = [f"2021-{month:02}-{day:02}" for month in range(14) for day in range(33)]
    leap_cases = [
        f"{year:04}{suffix}"
        for year in range(2500)
        for suffix in ("-02-29", "0229", "-W53")
    ]
    assert_matches_reference(spark, is_iso, plain.is_iso, days + leap_cases)


@pytest.mark.parametrize(
    ("time_rule", "day_rule", "expected"),
    [(hire_time, hire_day, plain.hire_time), (wall_time, wall_day, plain.wall_time)],
    ids=["utc", "wall"],
)
def test_datetime_parsing_matches_python(spark, time_rule, day_rule, expected):
    assert_matches_reference(spark, time_rule, expected, DATETIMES)
    assert_matches_reference(
        spark,
        day_rule,
        lambda text: expected(text) and expected(text).date(),
        DATETIMES,
    )


def test_truncation_uses_utc_for_pre_epoch_timestamps(spark):
    timestamp_df = make_df(
        spark, "at timestamp", [(datetime(1969, 12, 31, 23, 59, 59, 999_999),)]
    )
    truncated_df = timestamp_df.select(
        utc_hour("at").alias("a"), utc_month("at").alias("b"), utc_text("at")
    )
    assert rows(truncated_df) == [
        (datetime(1969, 12, 31, 23), "1969-12", "1969-12-31 23:59:59")
    ]


def test_csv_fields_match_python(spark):
    lines = generate_mutations(['1,"a, ""b""",c', '"x"y,,\\"', '","'], ',"a \\', 20_000)
    assert_matches_reference(
        spark, csv_fields, lambda line: tuple(next(csv.reader([line]))), ["", *lines]
    )


def test_csv_fields_preserve_line_breaks(spark):
    expected = {'1,"a\r\nb",c': ("1", "a\r\nb", "c"), "a\nb,c\n": ("a\nb", "c\n")}
    assert evaluate_rule(spark, csv_fields, expected) == expected


def test_file_safe_lines_round_trip_through_csv_reader(spark):
    lines = generate_mutations(['1,"a, ""b""",c', 'a,"b'], ',"a\n\r', 2_000)
    fields = evaluate_rule(spark, csv_fields, lines)
    safe_lines = evaluate_rule(spark, file_safe, lines)
    text = "".join(line + "\n" for line in safe_lines.values())
    reparsed = [tuple(record) for record in csv.reader(text.splitlines(keepends=True))]
    assert reparsed == [fields[line] for line in safe_lines]


def test_long_strings_are_parsed_without_truncation(spark):
    quotes = 'a""' * 100_000
    zeros = "0_" * 100_000 + "7"
    fraction = "1" * 200_000
    assert list(evaluate_rule(spark, csv_fields, [f'"{quotes}"']).values()) == [
        ('a"' * 100_000,)
    ]
    assert evaluate_rule(spark, integer_value, [zeros]) == {zeros: 7}
    assert list(
        evaluate_rule(spark, is_iso, [f"2021-01-01T00:00:00.{fraction}x"]).values()
    ) == [False]
