"""Tests for CSV ingestion. All records, including the corrupt ones, are synthetic."""

from datetime import datetime

import pytest

from tests.support import examples, make_purchase, purchases, collect_sorted_rows
from tillwatch.errors import InputError
from tillwatch.models.splits import DatasetSplits, read_test_csv
from tillwatch.plans import ingest
from tillwatch.sources.csv_files import write_csv
from tillwatch.sources.schemas import PURCHASE_FILES
from tillwatch.sources.tables import read_table

HEADER = ",".join(PURCHASE_FILES)
VALID_LINE = (
    '7,2024-01-01 00:00:00,2024-02-30 00:00:00,1e2, D1 ,"a,""b""","",F,30,1.2.3.4,1'
)
REJECT_REASONS = {
    HEADER: "bad user_id",
    " ": "1 fields instead of 11",
    VALID_LINE + ",retry": "12 fields instead of 11",
    VALID_LINE.replace('""b"""', '"b'): "broken quoting",
    VALID_LINE.replace("1e2", "NaN"): "bad purchase_value",
    VALID_LINE.replace(",30,", ", 30,"): "bad age",
    VALID_LINE + "0000000000": "bad class",
}


def write_landing_files(landing_dir, **files):
    landing_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (landing_dir / f"{name}.csv").write_text("\r\n".join(lines), encoding="utf-8")
    return landing_dir


def test_every_record_is_accepted_or_quarantined(spark, tmp_path):
    landing_files = {
        "first day+1": [HEADER, VALID_LINE, "", *REJECT_REASONS, VALID_LINE],
        "next": [HEADER, "," * 10],
    }
    accepted_df = ingest.ingest_purchases(
        spark, write_landing_files(tmp_path / "in", **landing_files), tmp_path / "out"
    )
    expected_values = (
        7,
        datetime(2024, 1, 1),
        None,
        100.0,
        " D1 ",
        'a,"b"',
        None,
        "F",
        30,
        "1.2.3.4",
        1,
    )
    assert accepted_df.dtypes == [("file_name", "string"), *PURCHASE_FILES.items()]
    assert collect_sorted_rows(accepted_df) == [
        ("first day+1.csv", *expected_values)
    ] * 2 + [("next.csv", *[None] * 11)]
    quarantine_df = read_table(spark, tmp_path / "out" / "quarantine")
    assert collect_sorted_rows(quarantine_df) == sorted(
        ("first day+1.csv", *pair) for pair in REJECT_REASONS.items()
    )


def test_rejects_header_with_missing_columns(spark, tmp_path):
    incomplete_header = HEADER.replace(",age", "")
    with pytest.raises(InputError, match="lacks the columns age"):
        ingest.ingest_purchases(
            spark,
            write_landing_files(tmp_path / "one", a=[incomplete_header]),
            tmp_path / "out",
        )
    mixed_headers_dir = write_landing_files(
        tmp_path / "two", a=[HEADER, VALID_LINE, VALID_LINE], b=[incomplete_header]
    )
    with pytest.raises(InputError, match="lacks the"):
        ingest.ingest_purchases(spark, mixed_headers_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("first_line", ["foo,bar", "", VALID_LINE])
def test_every_file_must_start_with_the_header(spark, tmp_path, first_line):
    landing_dir = write_landing_files(
        tmp_path / "in",
        a=[HEADER, *[VALID_LINE] * 9],
        b=[first_line, HEADER, VALID_LINE],
    )
    for load_fn in (ingest.ingest_purchases, ingest.load_purchases):
        with pytest.raises(
            InputError, match="the first line of b.csv lacks the header"
        ):
            load_fn(spark, landing_dir, tmp_path / "out")


def test_header_check_handles_file_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    landing_dir = write_landing_files(tmp_path / "in", a=[HEADER, *[VALID_LINE] * 99])
    assert ingest.ingest_purchases(session, landing_dir, tmp_path / "out").count() == 99


@pytest.mark.parametrize("browser", ['a,"b" ', 'two\nlines, "quoted"\n\n'])
def test_csv_round_trip_preserves_newlines_and_extreme_values(spark, tmp_path, browser):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    edge_case_row = make_purchase(
        2**63 - 1,
        browser=browser,
        purchase_value=float("-inf"),
        purchase_time=dst_gap_time,
    )
    purchases_df = purchases(
        spark,
        edge_case_row,
        make_purchase(1, None, device_id="\\", ip_address=1e300, age=None),
    )
    loaded_df = ingest.load_purchases(
        spark, write_csv(purchases_df, tmp_path, "in"), tmp_path
    )
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(purchases_df)


def test_load_purchases_accepts_pandas_style_numbers_and_timestamps(spark, tmp_path):
    record = (
        "0,7.0,2024-01-01,2024-01-02T03:04:05.123456789,nan,D,Ads,L,F, 30.0,0.0.1.2,NA"
    )
    lines = [f",{HEADER}", record, record.replace("30.0", "30.5")]
    expected_times = datetime(2024, 1, 1), datetime(2024, 1, 2, 3, 4, 5, 123456)
    loaded_df = ingest.load_purchases(
        spark, write_landing_files(tmp_path / "in", a=lines), tmp_path
    )
    assert collect_sorted_rows(loaded_df) == [
        (7, *expected_times, None, "D", "Ads", "L", "F", 30, 258.0, None)
    ]
    quarantine_df = read_table(spark, tmp_path / "ingested_purchases" / "quarantine")
    assert collect_sorted_rows(quarantine_df, "reason") == [("bad age",)]


def test_load_ip_ranges_resolves_columns_by_name(spark, tmp_path):
    lines = [
        "country,upper_bound_ip_address,lower_bound_ip_address",
        '"Île, North",4.2e9,16777216.9',
        ",1,2",
        "Open,,1",
        "Huge,1e19,1",
    ]
    ranges_df = ingest.load_ip_ranges(
        spark, write_landing_files(tmp_path / "in", a=lines), tmp_path
    )
    assert collect_sorted_rows(ranges_df) == [
        (2, 1, None),
        (16777216, 4200000000, "Île, North"),
    ]


def test_schema_inference_widens_type_for_single_nonconforming_value(spark, tmp_path):
    header = 'Whole,"Huge, maybe",v.1,Padded,Empty,whole'
    lines_a = [header, "1,2,3,4,,5", "1,2"]
    lines_b = [header, f"-9,{2**63},1e3, 4,,"]
    typed_df = ingest.ingest_inferred(
        spark, write_landing_files(tmp_path / "in", a=lines_a, b=lines_b), tmp_path
    )
    assert collect_sorted_rows(read_table(spark, tmp_path / "columns")) == [
        (0, "Whole", "bigint", 2, 0, -9.0, 1.0),
        (1, "Huge, maybe", "double", 2, 0, 2.0, 2.0**63),
        (2, "v.1", "double", 2, 0, 3.0, 1000.0),
        (3, "Padded", "string", 2, 0, None, None),
        (4, "Empty", "double", 2, 2, None, None),
        (5, "whole", "bigint", 2, 1, 5.0, 5.0),
    ]
    assert collect_sorted_rows(typed_df) == [
        (-9, 2.0**63, 1000.0, " 4", None, None),
        (1, 2.0, 3.0, "4", None, 5),
    ]
    assert collect_sorted_rows(read_table(spark, tmp_path / "quarantine"), "line") == [
        ("1,2",)
    ]


def test_splits_round_trip_with_special_characters_in_feature_names(spark, tmp_path):
    feature_names = (
        "source_Ads",
        "source_ads",
        'browser_L/9.0 ("kiosk", `x`) \\',
        "country_Île",
        "sex_ ",
    )
    test_df = examples(
        spark, [[0.1 + 0.2, 5e-324, -1.7976931348623157e308, 1 / 3, 2e23]] * 2
    )
    DatasetSplits(examples(spark, [[9.0]]), examples(spark, [[9.0]]), ["stale"]).save(
        tmp_path
    )
    DatasetSplits(test_df.limit(1), test_df, feature_names).save(tmp_path)
    loaded_splits = DatasetSplits.load(spark, tmp_path)
    assert (loaded_splits.feature_names, loaded_splits.train.count()) == (
        feature_names,
        1,
    )
    assert (
        collect_sorted_rows(loaded_splits.test)
        == collect_sorted_rows(read_test_csv(spark, tmp_path))
        == collect_sorted_rows(test_df)
    )
