"""Column functions for parsing a raw CSV record into fields.

Spark's CSV reader drops empty lines and extra fields, and treats empty fields as missing. The
reject log must preserve the original records, so fields are parsed with these rules instead: a
field that starts with a quote extends to its closing quote, ``""`` inside it is an escaped quote,
text after the closing quote is appended, and any other quote or backslash is literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireledger.functions.rules import column_rule

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_COMMA_AND_FIELD = rf',((?:"{_QUOTED_CONTENT})?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'
_UNCLOSED_QUOTE = rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'


@column_rule
def unquoted(field: Column) -> Column:
    """Unquote and unescape a raw field returned by ``written_fields``."""
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)


def _quote_field(field: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))


@column_rule
def written_fields(line: Column) -> Column:
    """Split ``line`` into raw fields, preserving quotes. An empty line yields an empty array."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD)
    )
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(line.contains('"'), quote_aware_fields)
        .otherwise(F.split(line, ","))
    )


@column_rule
def csv_fields(line: Column) -> Column:
    """Parse ``line`` into an array of unquoted, untrimmed field values."""
    return F.transform(written_fields(line), unquoted)


@column_rule
def ends_in_quotes(line: Column) -> Column:
    """Return whether ``line`` ends inside a quoted field, making the next line break literal."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE)


@column_rule
def file_safe(line: Column) -> Column:
    """Escape ``line`` so that its fields survive a round trip through a file.

    An unclosed quote or a line break would change record boundaries, and a leading byte order mark
    would be lost, so all fields in such lines are quoted. Other lines are unchanged.
    """
    needs_quoting = line.rlike(r"[\r\n\x{feff}]") | ends_in_quotes(line)
    requoted = F.array_join(F.transform(csv_fields(line), _quote_field), ",")
    return F.when(needs_quoting, requoted).otherwise(line)
