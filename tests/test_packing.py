import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tests.support import examples, collect_sorted_rows, standardise
from tillwatch.models.splits import DatasetSplits, read_test_csv
from tillwatch.operators import neighbours
from tillwatch.operators.packing import SparseVectorCodec

NUMERIC_FEATURES = np.random.default_rng(12).normal(size=(600, 2))
WIDE_FEATURES = standardise(np.hstack([NUMERIC_FEATURES, np.tile(np.eye(60), (10, 1))]))


def test_sparse_codec_round_trip_is_lossless(spark):
    df = examples(spark, WIDE_FEATURES)
    codec = SparseVectorCodec.fit(df, 62)
    arrow_table = df.withColumn("features", codec.packed(col("features"))).toArrow()
    packed = arrow_table.sort_by("row_id")["features"]
    assert np.array_equal(codec.unpack(packed), WIDE_FEATURES)
    assert np.array_equal(
        codec.unpack(packed.combine_chunks()[5:9]), WIDE_FEATURES[5:9]
    )
    assert codec.unpack(packed[:0]).shape == (0, 62)


def test_neighbour_search_shuffles_only_non_default_values(spark, monkeypatch):
    max_packed_sizes = []
    original_visitors = neighbours._visitors

    def record_max_packed_size(routed_df):
        max_packed_sizes.append(routed_df.agg(F.max(size("features.own"))).first()[0])
        return original_visitors(routed_df)

    monkeypatch.setattr(neighbours, "_visitors", record_max_packed_size)
    assert (
        neighbours.nearest_neighbours(
            examples(spark, WIDE_FEATURES), max_block_rows=90
        ).count()
        == 3000
    )
    assert max_packed_sizes == [3]


def test_csv_export_of_wide_rows_is_smaller_than_dense_matrix(spark, tmp_path):
    df = examples(spark, WIDE_FEATURES).select("row_id", "class", "features")
    DatasetSplits(df, df, [f"f{i}" for i in range(62)]).save(tmp_path)
    assert (
        sum(file.stat().st_size for file in (tmp_path / "test_csv").iterdir())
        < WIDE_FEATURES.nbytes / 2
    )
    assert collect_sorted_rows(read_test_csv(spark, tmp_path)) == collect_sorted_rows(
        df
    )
