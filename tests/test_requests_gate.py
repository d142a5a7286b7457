"""Tests for JSON edge cases in structural request validation and reject log parsing.

All request bodies and log lines are synthetic, and most are intentionally malformed.
"""

import json

from hireledger import JOBS
from hireledger.sources.dataset import REJECT_LOG, REQUESTS
from hireledger.sources.reject_log import parse_logged_hires
from hireledger.sources.requests import validate_requests, extract_table_records
from tests.helpers import make_df, rows
from tests.hostile import HIGHEST, LOWEST, START

VALID_ROW_JSON = '{"id": 1, "job": "x"}'


def _make_requests_df(spark, bodies):
    return make_df(
        spark, REQUESTS, [(i, START, "jobs", body) for i, body in enumerate(bodies)]
    )


def _verdicts(spark, bodies, **options) -> dict:
    validated_df = validate_requests(
        _make_requests_df(spark, bodies), **options
    ).orderBy("request_id")
    return dict(
        zip(bodies, rows(validated_df.select("verdict", "record_count", "bad_records")))
    )


def _parse_literals(spark, column: str, literals) -> dict:
    bodies = [
        f'{{"records": [{{"id": 1, "job": "x", "{column}": {text}}}]}}'
        for text in literals
    ]
    parsed = dict(
        rows(
            extract_table_records(_make_requests_df(spark, bodies), JOBS).select(
                "request_id", column
            )
        )
    )
    return {text: parsed.get(i) for i, text in enumerate(literals)}


def test_body_must_be_a_single_complete_json_value(spark):
    valid = f'{{"records": [{VALID_ROW_JSON}]}}'
    malformed = [
        None,
        "",
        " ",
        valid[:-1],
        valid + "x",
        valid * 2,
        f"{valid},{valid}",
        valid + "]",
    ]
    malformed += [
        valid + ",1]",
        valid.replace('"', "'"),
        f'{{"records": [{VALID_ROW_JSON},]}}',
        '{"a": NaN}',
    ]
    malformed += ['{"a": 007}', '{"a": "\t"}', "\N{ZERO WIDTH NO-BREAK SPACE}" + valid]
    expected = dict.fromkeys(malformed, ("not json", None, None)) | {
        f"\n {valid}\t": ("ok", 1, 0)
    }
    assert _verdicts(spark, expected) == expected


def test_validation_rules_apply_in_order(spark):
    no_records = [
        "null",
        "5",
        '"x"',
        f"[{VALID_ROW_JSON}]",
        '{"records": "[]"}',
        f'{{"Records": [{VALID_ROW_JSON}]}}',
    ]
    expected = dict.fromkeys(no_records, ("no records", None, None)) | {
        '{"records": []}': ("empty batch", 0, 0),
        f'{{"records": [{VALID_ROW_JSON}, 1, null, [], {json.dumps(VALID_ROW_JSON)}]}}': (
            "bad record",
            5,
            4,
        ),
        '{"records": [{"ID": 1, "job": "x"}]}': ("bad record", 1, 1),
        '{"records": [1, 2, 3, 4, 5, 6]}': ("too many records", 6, 6),
        f'{{"records": [], "records": [{VALID_ROW_JSON}]}}': ("ok", 1, 0),
    }
    assert _verdicts(spark, expected, max_records=5) == expected


def test_default_batch_limit_is_1000_records(spark):
    bodies = [
        f'{{"records": [{", ".join([VALID_ROW_JSON] * size)}]}}'
        for size in (1000, 1001)
    ]
    verdicts = list(_verdicts(spark, bodies).values())
    assert verdicts == [("ok", 1000, 0), ("too many records", 1001, 0)]


def test_ids_are_coerced_only_from_integral_values(spark):
    fives = [
        "5",
        "5.0",
        "5.000",
        "5e0",
        "0.5E1",
        '"5"',
        '" 5 "',
        '"5.0"',
        '"+005.00\\n"',
    ]
    invalid = [
        "5.5",
        "null",
        '""',
        '"1e3"',
        '"5."',
        '"true"',
        "[5]",
        '{"id": 5}',
        "1e19",
        "1e400",
    ]
    invalid += [
        str(HIGHEST + 1),
        f'"{HIGHEST + 1}"',
        "9" * 60,
        "1e-1",
        "0.0000001",
        '"5.0_0"',
    ]
    expected = (
        dict.fromkeys(fives, 5)
        | dict.fromkeys(invalid)
        | {"true": 1, "false": 0, "-0.0": 0}
    )
    expected |= {
        '"1_000"': 1000,
        "1e3": 1000,
        "1.5e10": 15 * 10**9,
        "5000000000.0": 5 * 10**9,
    }
    expected |= {str(HIGHEST): HIGHEST, str(LOWEST): LOWEST, f'"{LOWEST}.0"': LOWEST}
    assert _parse_literals(spark, "id", expected) == expected


def test_ids_are_never_rounded(spark):
    invalid = [
        "1e-400",
        "5.00000000000000000001e0",
        "9.223372036854775808e18",
        "1e" + "9" * 30,
    ]
    invalid += [
        "5." + "0" * 50 + "1",
        '{"mark": 0e0, "literal": "5"}',
        "01e1",
        "1e",
        "1.e1",
    ]
    expected = dict.fromkeys(invalid) | {
        "9007199254740993e0": 9007199254740993,
        "9.223372036854775807e18": HIGHEST,
        "-92233720368547758080E-1": LOWEST,
        "5." + "0" * 2000: 5,
        "0.001e+3": 1,
        "-0e" + "9" * 30: 0,
    }
    assert _parse_literals(spark, "id", expected) == expected
    assert _parse_literals(spark, "job", ['"\\" 1e5"', "1e5"]) == {
        '"\\" 1e5"': '" 1e5',
        "1e5": None,
    }


def test_exceeding_parser_limits_is_distinguished_from_invalid_json(spark):
    def make_body(extra: str) -> str:
        return f'{{"records": [{VALID_ROW_JSON}], {extra}}}'

    nested = [
        make_body(f'"x": {"[" * depth}{"]" * depth}') for depth in (998, 999, 1100)
    ]
    oversized = [
        make_body(f'"{"k" * 60_000}": 1'),
        make_body(f'"x": "{"v" * 21_000_000}"'),
    ]
    malformed = [nested[2][:-2], make_body(f'"x": "{"[" * 60_000}",')]
    verdicts = [
        verdict
        for verdict, *_ in _verdicts(spark, nested + oversized + malformed).values()
    ]
    assert verdicts == ["ok", *["beyond limits"] * 4, *["not json"] * 2]


def test_names_are_non_empty_strings(spark):
    expected = {
        '"  "': "  ",
        '"5"': "5",
        '"\\ud842\\udfb7\\n"': "𠮷\n",
        '"null"': "null",
    }
    expected |= dict.fromkeys(['""', "5", "null", "true", '["x"]', "{}"])
    assert _parse_literals(spark, "job", expected) == expected


def test_many_unknown_keys_are_ignored(spark):
    extras = {f"{prefix}{i}": i for prefix in "aZé𠮷Ｎ" for i in range(20)}
    body = json.dumps({**extras, "records": [{**extras, "id": 3, "job": "x"}]})
    assert rows(extract_table_records(_make_requests_df(spark, [body]), JOBS)) == [
        (0, 0, 3, "x")
    ]


def test_logged_fields_are_strings_or_integer_literals(spark):
    expected = {
        '"007"': "007",
        "7": "7",
        "-7": "-7",
        "9" * 25: "9" * 25,
        "9" * 60: "9" * 60,
    }
    expected |= dict.fromkeys(
        ["7.0", "7.5", "1e3", "9" * 25 + ".0", "true", "null", "[7]", "{}"]
    )
    records = [
        template % text
        for text in expected
        for template in ("[%s]", '{"id": 1, "id": %s}')
    ]
    entry_template = '{"timestamp": "2021-01-01", "table": "hired_employees", "reason": "", "record": %s}'
    lines_df = make_df(
        spark,
        REJECT_LOG,
        [(i, entry_template % record) for i, record in enumerate(records)],
    )
    actual = rows(parse_logged_hires(lines_df).orderBy("line_no").select("id", "name"))
    assert actual == [(value, None) for value in expected.values() for _ in range(2)]
