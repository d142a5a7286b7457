"""Column functions for blank checks, integer parsing and text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireledger.functions.rules import column_rule

# Unicode's White_Space set plus the four ASCII separators U+001C to U+001F.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

# An integer is ASCII digits with optional sign, single-underscore separators and ASCII padding.
PADDING = r"[\t-\r ]*+"
SIGNED_DIGITS = r"[+-]?\d++(?:_\d++)*+"


@column_rule
def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or whitespace-only."""
    return text.isNull() | text.rlike(rf"\A{WHITE_SPACE}*+\z")


@column_rule
def integer_value(text: Column) -> Column:
    """Parse a string such as ``' 5 '``, ``'+5'``, ``'007'`` or ``'1_000'`` as a bigint.

    Returns null for anything else, including ``'5.0'``, ``'1e3'`` and values that overflow 64 bits.
    """
    well_formed = text.rlike(rf"\A{PADDING}{SIGNED_DIGITS}{PADDING}\z")
    return F.when(well_formed, F.replace(text, F.lit("_")).try_cast("bigint"))


@column_rule
def squeezed(text: Column) -> Column:
    """Trim ``text`` and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, f"{WHITE_SPACE}++", " "))


@column_rule
def folded(text: Column) -> Column:
    """Normalize whitespace and convert to Unicode lowercase for name comparison."""
    return F.lower(squeezed(text))
