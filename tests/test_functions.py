"""Tests for column expressions. All malformed inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import make_df
from tillwatch.functions import addresses, columns, text, times

NO_BREAK = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC = "\N{IDEOGRAPHIC SPACE}"


def assert_column_outputs(spark, column_fn, cases, data_type="string"):
    input_df = make_df(spark, f"x {data_type}", *[(value,) for value in cases])
    assert [row[0] for row in input_df.select(column_fn(col("x"))).collect()] == list(
        cases.values()
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}a"
    cases = {
        f"\t a b{NO_BREAK}": "a b",
        f"{IDEOGRAPHIC} ": "",
        zero_width: zero_width,
        None: None,
    }
    assert_column_outputs(spark, text.strip, cases)


def test_numeric_parsers_return_null_for_invalid_input(spark):
    integer_cases = {
        "+7": 7,
        "007": 7,
        " 7": None,
        "7\n": None,
        "7.0": None,
        str(2**63): None,
    }
    assert_column_outputs(spark, text.parse_integer, integer_cases)
    decimal_cases = {
        "1.": 1.0,
        "-.5e1": -5.0,
        "1.5d": None,
        "NaN": None,
        "0x1p3": None,
        ".": None,
    }
    assert_column_outputs(spark, text.parse_decimal, decimal_cases)


def test_parse_truncated_preserves_64_bit_precision(spark):
    cases = {
        f"{2**63 - 1}.9": 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "-0.9": 0,
        "-1.9": -1,
        ".99999999999999999999": 0,
        "9.007199254740993e15": 2**53 + 1,
        "1e-999999999": 0,
        "1e999": None,
        "ten": None,
    }
    assert_column_outputs(spark, text.parse_truncated, cases)


def test_split_record_enforces_strict_quoting(spark):
    cases = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b","say ""hi""",': ["a,b", 'say "hi"', ""],
        '"",""""': ["", '"'],
        '"' + '""x' * 20_000 + '"': ['"x' * 20_000],
        '"open,b': None,
        '"a"b,c': None,
        'a"b,c': None,
    }
    assert_column_outputs(spark, text.split_record, cases)


def test_parses_string_ip_addresses(spark):
    cases = {
        "192.168.1.1": 3232235777,
        "10.0.1.1": 167772417,
        f" 167772417.5{NO_BREAK}": 167772417,
        "1.6e1": 16,
        "-1.5": -1,
        "010.0.0.300": 10 * 2**24 + 300,
        f"{2**39}.0.0.0": None,
        str(2**63): None,
        **dict.fromkeys(
            ["", "NaN", "Infinity", "1.5d", "1.2.3", "1.2.3.4:80", "::1", None]
        ),
    }
    assert_column_outputs(spark, addresses.parse_address, cases)


def test_truncates_numeric_ip_addresses_to_long(spark):
    cases = {
        16777217.9: 16777217,
        -(2.0**63): -(2**63),
        2.0**63: None,
        float("nan"): None,
    }
    assert_column_outputs(spark, addresses.truncate_to_long, cases, "double")


def test_strict_address_column_raises_on_invalid_ip(spark):
    valid_df, invalid_df = (
        make_df(spark, "ip_address string", (value,))
        for value in ("0.0.1.0", "withheld")
    )
    assert (
        valid_df.select(addresses.address_column(valid_df, strict=True)).first()[0]
        == 256
    )
    with pytest.raises(PySparkException, match="not an IP address: withheld"):
        invalid_df.select(addresses.address_column(invalid_df, strict=True)).collect()


def test_parse_timestamp_requires_valid_datetime_and_exact_format(spark):
    invalid_timestamps = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01T10:00:00",
        "2024-1-1 10:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01",
    ]
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid_timestamps),
    }
    assert_column_outputs(spark, times.parse_timestamp, cases)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    start = datetime(2024, 3, 10, 1)
    end = datetime(2024, 3, 10, 2, 30, 0, 1)
    a, b = col("a"), col("b")
    schema = "a timestamp_ntz, b timestamp_ntz"
    pairs_df = make_df(spark, schema, (start, end), (end, start), (None, end))
    assert pairs_df.select(
        times.elapsed_seconds(a, b), times.truncate_to_hour(b)
    ).collect() == [
        (5400.000001, datetime(2024, 3, 10, 2)),
        (0.0, start),
        (None, datetime(2024, 3, 10, 2)),
    ]


def test_array_literal_preserves_values(spark):
    doubles = [0.1 + 0.2, 5e-324, -1e308]
    strings = ["", 'a "b"', "Île \N{GRINNING FACE}"]
    array_cols = columns.array_literal(doubles, "double"), columns.array_literal(
        strings, "string"
    )
    assert spark.range(1).select(*array_cols).first() == (doubles, strings)
