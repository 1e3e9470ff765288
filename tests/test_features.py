import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support import (
    NOON,
    collect_as_arrays,
    make_df,
    collect_as_dict,
    make_purchase,
    purchases,
    collect_sorted_rows,
)
from tillwatch.errors import InputError
from tillwatch.operators import features, velocity
from tillwatch.operators.scaling import Scaler

ONE_MICROSECOND = timedelta(microseconds=1)


def test_time_features_from_timestamps_or_strings(spark):
    signup = datetime(2020, 1, 1)
    sunday = datetime(2020, 1, 5, 10, 30)
    timestamp_df = make_df(
        spark,
        "signup_time timestamp_ntz, purchase_time timestamp_ntz",
        (signup, sunday),
    )
    string_df = make_df(
        spark, "signup_time string, purchase_time string", (str(signup), str(sunday))
    )
    for df in (timestamp_df, string_df):
        assert features.add_time_features(df).first()[2:] == (10, 6, 383400.0)


def test_time_features_reject_malformed_timestamps_but_allow_nulls(spark):
    schema = "signup_time string, purchase_time string"
    assert (
        features.add_time_features(make_df(spark, schema, (None, None))).first()
        == (None,) * 5
    )
    with pytest.raises(PySparkException, match="purchase_time is not a time: soon"):
        features.add_time_features(make_df(spark, schema, (None, "soon"))).collect()


def test_velocity_includes_window_start_and_excludes_same_timestamp(spark):
    offsets = [
        timedelta(0),
        timedelta(0),
        ONE_MICROSECOND,
        velocity.DAY,
        velocity.DAY + ONE_MICROSECOND,
    ]
    rows = [
        make_purchase(n, purchase_time=NOON + offset)
        for n, offset in enumerate(offsets)
    ]
    velocity_df = velocity.add_velocity(purchases(spark, *rows), 1, 24).orderBy(
        "txn_id"
    )
    assert [row[-2:] for row in velocity_df.collect()] == [
        (0, 0),
        (0, 0),
        (2, 2),
        (0, 3),
        (1, 2),
    ]


def test_velocity_normalises_device_ids_and_ip_addresses(spark):
    df = purchases(
        spark,
        make_purchase(1, device_id="", ip_address=7.2),
        make_purchase(
            2,
            device_id=" ",
            ip_address=7.9,
            user_id=2,
            purchase_time=NOON + ONE_MICROSECOND,
        ),
        make_purchase(
            3, device_id=None, ip_address=7.0, purchase_time=NOON + 2 * velocity.HOUR
        ),
    )
    assert collect_sorted_rows(velocity.device_and_ip_velocity(df)) == [
        (1, 0, 0, 0, 0),
        (2, 1, 1, 1, 1),
        (3, 0, 0, 0, 2),
    ]


def test_feature_vector_can_be_rebuilt_from_feature_names(spark):
    later_purchase = make_purchase(
        2, source="Mail_EU", sex="M", purchase_time=NOON + velocity.HOUR
    )
    df = features.add_numeric_features(
        purchases(spark, make_purchase(1), later_purchase)
    )
    df = df.withColumn("country", lit("Aland"))
    layout = features.FeatureLayout.fit(df)
    assert layout.names == (*features.NUMERIC_FEATURES, "source_Mail_EU", "sex_M")
    expected = {
        1: [20, 30, 777600, 12, 3, 0, 0, 0],
        2: [20, 30, 781200, 13, 3, 1, 1, 1],
    }
    assert collect_as_dict(layout.add_vector(df), "txn_id", "features") == expected
    feature_names = [
        "sex_M",
        "country_Borland",
        "age",
        "source_Mail_EU",
        "country_Aland",
    ]
    rebuilt_df = features.FeatureLayout.covering(feature_names).add_vector(
        df, feature_names
    )
    assert collect_as_dict(rebuilt_df, "txn_id", "features") == {
        1: [0, 0, 30, 0, 1],
        2: [1, 0, 30, 1, 1],
    }


@pytest.mark.parametrize("categories", [("source", "browser", "sex"), ()])
def test_compact_features_expand_to_standardised_vector(spark, categories):
    sources = ["Ads", "Mail", "Mail", None, "SEO", "Unseen in train"]
    purchase_rows = [
        make_purchase(n, source=s, age=n, sex="MMMMMF"[n])
        for n, s in enumerate(sources)
    ]
    df = features.add_numeric_features(purchases(spark, *purchase_rows))
    df = df.withColumnRenamed("txn_id", "row_id")
    layout = features.FeatureLayout.fit(df, categories)
    dense_df = layout.add_vector(df)
    compact_df = df.select("row_id", "class", layout.compact())
    expected_scaler = Scaler.fit(dense_df.filter("row_id < 5"))
    scaler = layout.fit_scaler(compact_df.filter("row_id < 5"))
    expanded_df = compact_df.withColumn(
        "features", layout.expansion(scaler)(col("features"))
    )
    assert scaler.is_close_to(expected_scaler)
    assert collect_as_arrays(expanded_df)[2] == pytest.approx(
        collect_as_arrays(expected_scaler.transform(dense_df))[2]
    )


def test_unknown_feature_raises_input_error():
    with pytest.raises(InputError, match="'basket_size' can't be built"):
        features.FeatureLayout.covering(["age", "basket_size"])
