"""Heuristic repairs for malformed fields.

Each rule returns a struct with the ``fix`` name and the repaired ``value``, or null if the field is
valid or can't be repaired safely. For example, ``18.5`` and ``78 7`` are both ambiguous ids.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireledger.functions.datetimes import is_iso, utc_text
from hireledger.functions.rules import column_rule, let
from hireledger.functions.text import integer_value, is_blank, squeezed

_OTHER_SEPARATORS = r"[;\t|]"
_DATE_LIKE = r"\A\s*(?:\d{4}[-W\d]{3}|\d{1,2}/\d{1,2}/\d{4})"
_DECORATED_INTEGER = r"\A\s*(?:[#a-zA-Z]|--)?(\d++)(?:\.0+|_)?\s*\z"
_SLASHED_DATE = r"\A\s*(\d{1,2})[/.](\d{1,2})[/.](\d{4})\b"
_ZONE_NAME = r"(?i)(?<=\d) ?(?:z|utc|gmt)\z"
_MONTH_AFTER_DAY = r"\A(\d{4})-(1[3-9]|[23]\d)-(\d\d)"
_DAY_OF_YEAR = r"\A\d{4}-(?!000)(?:[0-2]\d\d|3[0-5]\d|36[0-5])\z"
_HOUR_24 = r"\A.{11}24:00(?::00)?(?!:)"
_UNIX_TIME = r"\A1\d{9}\z"


def fix(name: str, condition: Column, value: Column) -> Column:
    """Return a fix struct of ``name`` and ``value`` where ``condition`` is true, else null."""
    return F.when(condition, F.struct(F.lit(name).alias("fix"), value.alias("value")))


@column_rule
def realignment(fields: Column) -> Column:
    """Return a fix for hire fields misaligned by a wrong delimiter or an unquoted comma."""
    resplit = F.split(F.array_join(fields, ","), _OTHER_SEPARATORS)
    wrong_sep = (F.size(fields) < 5) & (F.size(resplit) >= 5)
    shifted = (
        (F.size(fields) > 5)
        & ~fields[2].rlike(_DATE_LIKE)
        & fields[3].rlike(_DATE_LIKE)
    )
    name = F.concat_ws(",", fields[1], fields[2])
    rejoined = F.concat(F.array(fields[0], name), F.slice(fields, 4, 3))
    return F.coalesce(
        fix("other separator", wrong_sep, resplit),
        fix("unquoted comma in name", shifted, rejoined),
    )


@column_rule
def integer_fix(text: Column) -> Column:
    """Return a fix for malformed ids such as ``#56``, ``x78``, ``26.0`` or ``18_``."""
    digits = F.regexp_extract(text, _DECORATED_INTEGER, 1)
    fits_bigint = digits.try_cast("bigint").isNotNull()
    return fix("stray characters", integer_value(text).isNull() & fits_bigint, digits)


@column_rule
def day_first_vote(text: Column) -> Column:
    """Return 1 for ``25/03/2021``, -1 for ``03/25/2021``, 0 for ``03/04/2021``, else null."""

    def cannot_be_month(group: int) -> Column:
        return (F.regexp_extract(text, _SLASHED_DATE, group).try_cast("int") > 12).cast(
            "int"
        )

    return F.when(text.rlike(_SLASHED_DATE), cannot_be_month(1) - cannot_be_month(2))


def _zero_pad_date(text: Column) -> Column:
    return F.regexp_replace(text, r"-(\d)(?=[-T ]|\z)", "-0$1")


def _candidate_datetime_fixes(text: Column, day_first: Column) -> Column:
    date_order = F.when(day_first, "$3-$2-$1").otherwise("$3-$1-$2")
    ymd_text = F.regexp_replace(text, F.lit(_SLASHED_DATE), date_order)
    year_start = F.substring(text, 1, 4).try_cast("date")
    ordinal_date = F.date_add(year_start, F.substring(text, 6, 3).try_cast("int") - 1)
    next_day = F.date_add(F.substring(text, 1, 10).try_cast("date"), 1)
    utc_datetime = utc_text(F.timestamp_seconds(text.try_cast("bigint")))
    rewrites = {
        "padding": ("", text),
        "missing zeros": ("", _zero_pad_date(text)),
        "zone name": (_ZONE_NAME, F.regexp_replace(text, _ZONE_NAME, "Z")),
        "day and month": (_SLASHED_DATE, _zero_pad_date(ymd_text)),
        "swapped month": (
            _MONTH_AFTER_DAY,
            F.regexp_replace(text, _MONTH_AFTER_DAY, "$1-$3-$2"),
        ),
        "day of year": (_DAY_OF_YEAR, ordinal_date.cast("string")),
        "hour 24": (
            _HOUR_24,
            F.concat(next_day, F.lit("T00"), F.substr(text, F.lit(14))),
        ),
        "unix time": (
            _UNIX_TIME,
            F.concat(F.translate(utc_datetime, " ", "T"), F.lit("Z")),
        ),
    }
    return F.array(
        *(
            fix(name, text.rlike(pattern), value)
            for name, (pattern, value) in rewrites.items()
        )
    )


def datetime_fix(col_name: str, day_first: Column) -> Column:
    """Return the first fix that converts the malformed datetime in ``col_name`` to ISO-8601.

    ``day_first`` selects DD/MM or MM/DD order for slash-separated dates.
    """
    candidates = let(
        squeezed(col_name),
        lambda trimmed: _candidate_datetime_fixes(trimmed, day_first),
    )
    valid_fixes = F.filter(candidates, lambda candidate: is_iso(candidate["value"]))
    return F.when(~is_blank(col_name) & ~is_iso(col_name), F.get(valid_fixes, 0))
