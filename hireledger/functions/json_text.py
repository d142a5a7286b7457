"""Strict JSON parsing into VARIANT, which distinguishes ``5`` from ``"5"``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.rules import column_rule, let
from hireledger.functions.text import PADDING, SIGNED_DIGITS

_INTEGER_PATTERN = rf"\A{PADDING}{SIGNED_DIGITS}(?:\.0++)?{PADDING}\z"
_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Spark rounds numbers with an exponent or many digits to doubles, so wrap them as strings before
# parsing. This leaves the wrapper's marker as the only double, so input can't forge a wrapper.
_LONG_NUMBER_PREFIX = rf'\G((?:[^"\d-]++|{_STRING}|-?[\d.]{{1,18}}+(?![\d.eE]))*+)'
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)"
_NUMBER_WRAPPER = '$1{"mark":0e0,"literal":"$2"}'
_WRAPPED_NUMBER_SCHEMA = "OBJECT<literal: STRING, mark: DOUBLE>"

# Spark's JSON parser limits on nesting depth, key length and document size.
_MAX_DEPTH = 999
_MAX_KEY_CHARS = 50_000
_MAX_BYTES = 16_000_000


@column_rule
def _parse_document(text: Column) -> Column:
    # Spark stops reading after the first complete value and would accept `{} junk`. Parsing
    # `[text, sentinel]` and finding the sentinel at index 1 proves that text is exactly one value.
    sentinel = F.xxhash64(text)
    lossless_json = F.regexp_replace(
        text, _LONG_NUMBER_PREFIX + _NUMBER, _NUMBER_WRAPPER
    )
    pair = F.concat(
        F.lit("["), lossless_json, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        has_sentinel = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return F.when(has_sentinel, F.try_variant_get(parsed, "$[0]", "variant"))

    return let(F.try_parse_json(pair), unwrap_if_valid)


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into a ``document`` column, null unless the entire string is valid JSON.

    The result is also null for input that ``exceeds_parser_limits``. Duplicate keys resolve to the
    last value. Spark only supports this through a session setting, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn("document", _parse_document(json_col))


def exceeds_parser_limits(json_col: str) -> str:
    """Build a SQL predicate for balanced, possibly valid JSON that is too deep or long to parse."""
    brackets = rf"""regexp_replace({json_col}, r'{_STRING}|[^"\[\]{{}}]++', '')"""
    depth_delta = "IF(bracket IN ('[', '{'), 1, -1)"
    has_long_key = rf"""exists(regexp_extract_all({json_col}, r'{_STRING}\s*+:?', 0),
        quoted -> length(quoted) > {_MAX_KEY_CHARS} AND endswith(quoted, ':'))"""
    return f"""length({json_col}) > {_MAX_DEPTH} AND aggregate(split({brackets}, ''), array(0, 0),
        (depth, bracket) -> array(depth[0] + {depth_delta}, greatest(depth[0], depth[1])),
        depth -> depth[0] = 0
            AND (depth[1] > {_MAX_DEPTH} OR octet_length({json_col}) > {_MAX_BYTES} OR {has_long_key}))"""


@column_rule
def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def long_number_literal(value: Column) -> Column:
    """Return the original literal of a number with an exponent or over 18 places, else null."""
    literal = F.try_variant_get(value, "$.literal", "string")
    return F.when(F.schema_of_variant(value) == _WRAPPED_NUMBER_SCHEMA, literal)


def _parse_exact_integer(literal: Column) -> Column:
    """Parse ``literal`` without rounding; return null unless it is a 64-bit integer."""
    mantissa = F.regexp_extract(literal, r"\A[^eE]*", 0)
    digits = F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0"))
    exponent = F.regexp_extract(F.concat(literal, F.lit("e0")), r"[eE]([+-]?\d+)", 1)
    integer_length = F.length(F.substring_index(mantissa, ".", 1)) + exponent.cast(
        "double"
    )
    num_zeros = integer_length - F.length(digits)
    value = F.concat(digits, F.repeat(F.lit("0"), num_zeros.try_cast("int"))).try_cast(
        "bigint"
    )
    return F.when(digits.isin("", "-"), 0).when(num_zeros.between(0, 18), value)


def json_to_integer(value: Column) -> Column:
    """Coerce JSON to bigint: ``5``, ``5.0``, ``5e0``, ``"5"`` and ``"5.0"`` to 5, ``true`` to 1.

    Returns null for anything else, such as ``5.5``, ``"1e3"``, ``null`` or a value that overflows
    64 bits. Values are never rounded.
    """
    value_type = F.schema_of_variant(value)
    text = value.cast("string")
    digits = F.replace(F.substring_index(text, ".", 1), F.lit("_"))
    return (
        F.when(value_type.isin("BIGINT", "BOOLEAN"), value.cast("bigint"))
        .when(
            value_type == _WRAPPED_NUMBER_SCHEMA,
            let(long_number_literal(value), _parse_exact_integer),
        )
        .when(text.rlike(_INTEGER_PATTERN), digits.try_cast("bigint"))
    )
