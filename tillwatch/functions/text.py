"""Column expressions for trimming strings and parsing numbers and CSV records.

Spark's casts accept surrounding whitespace, 'NaN' and type suffixes such as '1.5d'. These parsers
are stricter: strings that don't match the expected numeric format become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INFINITY = r"[+-]?(?i:inf(?:inity)?)"
_BARE_FRACTION = r"[+-]?\.[0-9]++"
_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


def strip(text: Column) -> Column:
    """Trim Unicode whitespace, with a fast path for strings with visible ASCII at both ends."""
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it overflows ``data_type``."""
    return when(matches(text, _INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional sign, fraction and exponent as a double."""
    return when(matches(text, _DECIMAL), text.try_cast("double"))


def parse_exported_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, allowing padding and the '.0' suffix common in nullable column exports."""
    return parse_integer(regexp_replace(trim(text), r"\.0*\z", ""), data_type)


def parse_exported_double(text: Column) -> Column:
    """Parse a double, allowing surrounding spaces and infinity."""
    return when(
        matches(text, f" *+(?:{_DECIMAL}|{_INFINITY}) *+"), text.try_cast("double")
    )


def parse_truncated(text: Column) -> Column:
    """Parse a decimal and truncate toward zero with full 64-bit precision; null on overflow."""
    magnitude = F.abs(parse_decimal(text))
    int_part = when(
        text.rlike("[eE]"), text.try_cast("decimal(38,18)").try_cast("bigint")
    )
    int_part = int_part.otherwise(substring_index(text, ".", 1).try_cast("bigint"))
    return when((magnitude < 1) | matches(text, _BARE_FRACTION), 0).when(
        magnitude < 1e19, int_part
    )


def split_record(line: Column) -> Column:
    """Split a CSV record into fields, returning null if its quoting violates RFC 4180."""

    def unquote(field: Column) -> Column:
        content = field.substr(lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(content, lit('""'), lit('"'))
        ).otherwise(field)

    terminated_line = concat(line, lit(","))
    fields = regexp_extract_all(terminated_line, lit(f"({_CSV_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        matches(terminated_line, f"(?:(?:{_CSV_FIELD}),)++"), transform(fields, unquote)
    )


def join_record(fields: Column) -> Column:
    """Format a string array as a CSV record, quoting every field and writing nulls as empty."""
    escaped = transform(fields, lambda field: replace(field, lit('"'), lit('""')))
    return concat(lit('"'), array_join(escaped, '","', ""), lit('"'))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether an otherwise valid CSV line ends inside a quoted field."""
    return line.contains('"') & matches(
        line, f'(?:(?:{_CSV_FIELD}),)*+"(?:[^"]++|"")*+'
    )
