"""Test data builders, brute-force reference implementations and assertion helpers."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np

from tillwatch.frames import create_small_df
from tillwatch.queries.warehouse import Warehouse
from tillwatch.sources import schemas
from tillwatch.sources.tables import write_tables

NOON = datetime(2024, 2, 1, 12)

# Synthetic purchase record; tests override fields as needed.
DEFAULT_PURCHASE = {
    "user_id": 1,
    "signup_time": NOON - timedelta(days=9),
    "purchase_time": NOON,
    "purchase_value": 20.0,
    "device_id": "D1",
    "source": "Ads",
    "browser": "Lumora",
    "sex": "F",
    "age": 30,
    "ip_address": 15.5,
    "class": 0,
}
IP_RANGES = [(10, 19, "Aland"), (20, 29, "Borland")]


def make_df(spark, schema, *rows):
    return create_small_df(
        spark, rows, schema if isinstance(schema, str) else schemas.to_ddl(schema)
    )


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic order."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def collect_as_dict(df, key, value):
    return dict(df.select(key, value).collect())


def make_purchase(txn_id, label=0, **changes):
    return {"txn_id": txn_id, **DEFAULT_PURCHASE, "class": label, **changes}


def update(update_id, delay_hours, txn_id, **changes):
    received_at = NOON + timedelta(hours=delay_hours)
    return {
        "update_id": update_id,
        "received_at": received_at,
        **make_purchase(txn_id, **changes),
    }


def records(spark, schema, row_dicts):
    return make_df(
        spark, schema, *[[row[name] for name in schema] for row in row_dicts]
    )


def purchases(spark, *row_dicts):
    return records(spark, schemas.PURCHASES, row_dicts)


def make_updates_df(spark, *row_dicts):
    return records(spark, schemas.PURCHASE_UPDATES, row_dicts)


def ranges(spark):
    return make_df(spark, schemas.IP_RANGES, *IP_RANGES)


def warehouse(spark, folder, **tables):
    """Create a warehouse with the given tables and the two default IP ranges."""
    all_tables = {"ip_ranges": ranges(spark), **tables}
    write_tables(
        {f"{name}.parquet": df.coalesce(1) for name, df in all_tables.items()}, folder
    )
    return Warehouse(spark, str(folder))


def examples(spark, matrix, labels=None):
    """Build a DataFrame of feature vectors and class labels, with row IDs starting at 0."""
    labels = np.ones(len(matrix), int) if labels is None else np.asarray(labels, int)
    rows = zip(range(len(matrix)), labels.tolist(), np.asarray(matrix, float).tolist())
    return make_df(spark, "row_id bigint, class int, features array<double>", *rows)


def collect_as_arrays(df):
    """Collect row IDs, class labels and the feature matrix as NumPy arrays, ordered by row ID."""
    rows = df.orderBy("row_id").collect()
    return tuple(
        np.array([row[name] for row in rows])
        for name in ("row_id", "class", "features")
    )


def standardise(matrix):
    std = matrix.std(axis=0)
    return (matrix - matrix.mean(axis=0)) / np.where(std > 0, std, 1)


def pairwise_distances(matrix):
    """Return the pairwise Euclidean distance matrix, with infinity on the diagonal."""
    distances = np.array([np.linalg.norm(matrix - row, axis=1) for row in matrix])
    np.fill_diagonal(distances, np.inf)
    return distances


def brute_force_counts(rows, lookback):
    """For each (id, key, timestamp), count earlier rows with the same key in the lookback window."""

    def is_in_window(key, ts, other_key, other_ts):
        is_comparable = None not in (key, ts, other_ts) and key == other_key
        return is_comparable and other_ts < ts and ts - other_ts <= lookback

    return {
        row_id: sum(is_in_window(key, ts, k, t) for _, k, t in rows)
        for row_id, key, ts in rows
    }


def roc_auc(labels, scores):
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))


def average_precision(labels, scores):
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def collect_labels_and_scores(df):
    labels, scores = zip(*df.select("class", "score").collect())
    return np.array(labels), np.array(scores)


def fit_logistic_newton(matrix, labels):
    """Return the coefficients that minimise class-weighted, L2-regularised log loss, intercept last."""
    design = np.column_stack([matrix, np.ones(len(matrix))])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * matrix.shape[1] + [0.0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (weights * (probabilities - labels)) + penalty @ coefficients
        )
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities)) @ design
            + penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(warehouse, sql):
    """Run a DuckDB query on the warehouse tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(warehouse.folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, warehouse, sql):
    columns, expected = run_sql(warehouse, sql)
    assert df.columns == columns
    assert expected
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_same_rows(actual, expected):
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    assert [pair for pair in zip(actual, expected) if not _is_close(*pair)][:3] == []


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return True, [_sort_key(item) for item in value]
    return (False, 0) if value is None else (True, value)
