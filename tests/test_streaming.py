"""Streaming tests. Each query is restarted between input batches and forced to replay one."""

from datetime import datetime, timedelta

from tests.support import (
    NOON,
    brute_force_counts,
    make_df,
    collect_as_dict,
    make_purchase,
    purchases,
    ranges,
    collect_sorted_rows,
    update,
    make_updates_df,
)
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.tree_math import Node
from tillwatch.models.trees import TreeClassifier
from tillwatch.operators.velocity import DAY, HOUR
from tillwatch.sources import schemas
from tillwatch.sources.tables import read_table
from tillwatch.streaming import (
    alerts,
    country_stats,
    csv_ingest,
    enrichment,
    hourly_rates,
    velocities,
)
from tillwatch.streaming.streams import read_parquet_stream, read_text_stream


def delete_last_commit(output):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = output / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f"*{last_batch_id}.crc"),
    ]:
        path.unlink()


def run_micro_batches(spark, tmp_path, schema, start_query, batch_dfs):
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    for batch_index, batch_df in enumerate(batch_dfs):
        batch_df.coalesce(1).write.mode("append").parquet(str(landing))
        if batch_index == len(batch_dfs) - 1:
            delete_last_commit(output)
        start_query(
            read_parquet_stream(spark, landing, schema), output
        ).awaitTermination()
    return output


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    # These records are synthetic test data.
    header = ",".join(schemas.PURCHASE_FILES)
    valid_line = "1,,2024-01-02 03:04:05,9.5,D,Ads,Lumora,F,30,1.2.3.4,1"
    batches = [
        {
            "a.csv": [header, valid_line, valid_line, header, "oops"],
            "empty.csv": [header],
        },
        {
            "b.csv": [header, valid_line.replace("01-02", "13-02")],
            "headless.csv": [valid_line],
        },
    ]
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    landing.mkdir()
    for batch in batches:
        for name, lines in batch.items():
            (landing / name).write_text("\n".join(lines))
        csv_ingest.start(read_text_stream(spark, landing), output).awaitTermination()
        delete_last_commit(output)
    assert collect_sorted_rows(csv_ingest.read(spark, output)) == [
        ("a.csv", 2, 2, 2, datetime(2024, 1, 2, 3, 4, 5)),
        ("b.csv", 1, 0, 1, None),
        ("empty.csv", 0, 0, 0, None),
        ("headless.csv", 0, 1, 0, None),
    ]
    assert read_table(spark, output / "accepted").count() == 3
    assert read_table(spark, output / "quarantine").count() == 3


def test_enrichment_keeps_late_rows_and_drops_duplicates(spark, tmp_path):
    late_row = make_purchase(2, purchase_time=NOON - 700 * DAY, ip_address=None)
    batch_dfs = [
        purchases(spark, make_purchase(1), make_purchase(1)),
        purchases(spark, late_row, make_purchase(1)),
    ]

    def start_query(stream_df, output):
        return enrichment.start(stream_df, ranges(spark), output)

    output = run_micro_batches(
        spark, tmp_path, schemas.PURCHASES, start_query, batch_dfs
    )
    enriched_df = enrichment.read(spark, output)
    assert collect_sorted_rows(
        enriched_df, "txn_id", "country", "hour_of_day", "time_since_signup"
    ) == [
        (1, "Aland", 12, 777600.0),
        (2, "Unknown", 12, 0.0),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_purchases_update_previously_emitted_counts(spark, tmp_path):
    hours = [0, 24, 30, 48, 72, 100, 24, 23, 47, -1]
    rows = [
        make_purchase(n, purchase_time=NOON + hour * HOUR)
        for n, hour in enumerate(hours)
    ]
    rows.append(make_purchase(10, purchase_time=datetime.min))
    incomplete_rows = [
        make_purchase(20, user_id=None),
        make_purchase(21, purchase_time=None),
    ]
    batches = [rows[:6] + incomplete_rows[:1], incomplete_rows, rows[4:]]
    batch_dfs = [purchases(spark, *batch) for batch in batches]
    output = run_micro_batches(
        spark, tmp_path, schemas.PURCHASES, velocities.start, batch_dfs
    )
    events = [
        (row["txn_id"], row["user_id"], row["purchase_time"])
        for row in rows + incomplete_rows
    ]
    counts = collect_sorted_rows(
        velocities.read(spark, output), "txn_id", "txn_count_24h"
    )
    assert counts == list(brute_force_counts(events, DAY).items())


def test_alerts_are_emitted_exactly_once(spark, tmp_path):
    stump = Node(2, feature=0, threshold=1.0, left=Node(1, -1.0), right=Node(1, 0.0))
    model = FraudModel(TreeClassifier(("x",), (stump,)))
    batches = [[(1, 1.0), (2, 5.0)], [(2, 5.0), (3, 5.0)]]
    batch_dfs = [
        make_df(spark, schemas.EXAMPLES, *[(n, "test", 0, [x]) for n, x in batch])
        for batch in batches
    ]

    def start_query(stream_df, output):
        return alerts.start(stream_df, model, output)

    output = run_micro_batches(
        spark, tmp_path, schemas.EXAMPLES, start_query, batch_dfs
    )
    assert collect_sorted_rows(alerts.read(spark, output)) == [(2, 0.5), (3, 0.5)]


def test_late_purchases_update_hourly_rates(spark, tmp_path):
    later_time = NOON + 30 * DAY
    late_row = make_purchase(
        3, label=1, source=" Ads", purchase_time=NOON + timedelta(minutes=59)
    )
    batch_dfs = [
        purchases(
            spark,
            make_purchase(1),
            make_purchase(2, label=None, source="", purchase_time=later_time),
        ),
        purchases(spark, make_purchase(1), late_row, make_purchase(4, source=None)),
    ]
    output = run_micro_batches(
        spark, tmp_path, schemas.PURCHASES, hourly_rates.start, batch_dfs
    )
    assert collect_sorted_rows(hourly_rates.read(spark, output)) == [
        (NOON, "Ads", 2, 1, 0.5),
        (later_time, "", 1, 0, None),
    ]


def test_country_stats_exclude_superseded_versions(spark, tmp_path):
    initial_df = purchases(
        spark, make_purchase(1), make_purchase(1), make_purchase(2, ip_address=20.0)
    )
    country_update = update(2, 5, txn_id=1, ip_address=21.0, label=1)
    batch_dfs = [
        make_updates_df(spark, country_update),
        make_updates_df(
            spark,
            update(7, 1, txn_id=1),
            country_update,
            update(8, 1, 3, ip_address=0.0, label=None),
        ),
    ]

    def start_query(stream_df, output):
        return country_stats.start(initial_df, stream_df, ranges(spark), output)

    output = run_micro_batches(
        spark, tmp_path, schemas.PURCHASE_UPDATES, start_query, batch_dfs
    )
    stats_df = country_stats.read(spark, output)
    assert collect_as_dict(stats_df, "country", "total_transactions") == {
        "Borland": 2,
        "Unknown": 1,
    }
    assert collect_as_dict(stats_df, "country", "fraud_rate") == {
        "Borland": 0.5,
        "Unknown": None,
    }
