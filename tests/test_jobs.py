"""End-to-end job tests. Boosting uses few trees; the assertions don't depend on the tree count."""

import json
import logging
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    purchases,
    collect_sorted_rows,
)
from tillwatch.operators.balancing import drop_synthetic_rows
from tillwatch.queries import jobs

STAGES = ("data", "models", "report")


def read_run_ids(output_dir):
    return [
        json.loads((output_dir / stage / "_status.json").read_text()).get("run")
        for stage in STAGES
    ]


def test_preprocess_job_returns_all_clean_purchases_and_balances_train_split(
    spark, small
):
    result_pdf = jobs.preprocess_job(spark, small.folder).toPandas()
    original_pdf = result_pdf[result_pdf.txn_id.notna()]
    train_pdf = result_pdf[result_pdf.split == "train"]
    clean_df = jobs.geo_table_build(spark, small.folder)
    assert sorted(original_pdf.txn_id) == [
        txn_id for txn_id, in collect_sorted_rows(clean_df, "txn_id")
    ]
    assert (
        sum(original_pdf.split == "test")
        == len(result_pdf) - len(train_pdf)
        == math.ceil(len(original_pdf) / 5)
    )
    assert train_pdf["class"].mean() == 0.5
    scaled_features = original_pdf[original_pdf.split == "train"].iloc[:, 3:].to_numpy()
    assert scaled_features.mean(axis=0) == pytest.approx([0] * 6, abs=1e-9)
    assert scaled_features.std(axis=0) == pytest.approx([1] * 6)
