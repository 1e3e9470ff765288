"""Column expressions for converting IP addresses to integers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    raise_error,
    split,
    try_add,
    try_multiply,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from tillwatch.functions.columns import column
from tillwatch.functions.text import matches, parse_decimal, strip

_DOTTED_QUAD = r"[0-9]++(?:\.[0-9]++){3}"


def truncate_to_long(number: Column) -> Column:
    """Truncate a double toward zero, returning null for NaN or signed 64-bit overflow."""
    return when((number >= -(2.0**63)) & (number < 2.0**63), number.try_cast("bigint"))


def parse_address(text: Column) -> Column:
    """Parse an IP address in decimal or dotted-quad notation, returning null if invalid.

    Surrounding whitespace is ignored. Octets are parsed as decimal even with leading zeros, and
    may exceed 255.
    """
    text = strip(text)
    octets = split(text, r"\.")
    address = lit(0).cast("bigint")
    for i in range(4):
        address = try_add(
            try_multiply(address, lit(256)), get(octets, i).try_cast("bigint")
        )
    return when(matches(text, _DOTTED_QUAD), address).otherwise(
        truncate_to_long(parse_decimal(text))
    )


def address_column(
    df: DataFrame, name: str = "ip_address", strict: bool = False
) -> Column:
    """Convert a numeric or string IP address column to BIGINT.

    Invalid addresses become null, or fail the job if ``strict`` is set.
    """
    value = column(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, StringType):
        address = parse_address(value)
    elif isinstance(data_type, IntegralType):
        address = value.cast("bigint")
    else:
        address = truncate_to_long(value.cast("double"))
    if not strict:
        return address
    value_text = coalesce(value.cast("string"), lit("null"))
    return coalesce(
        address, raise_error(concat(lit("not an IP address: "), value_text))
    )
