"""Score a stream of preprocessed rows and emit each alert exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillwatch.models.fraud_model import FraudModel
from tillwatch.operators.metrics import DEFAULT_THRESHOLD
from tillwatch.sources import files
from tillwatch.sources.tables import read_table
from tillwatch.streaming.streams import append_to_table

_TABLE = "alerts"


def start(
    features_df: DataFrame,
    model: FraudModel,
    output: str,
    every: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Append the ``row_id`` and ``score`` of flagged rows to ``alerts``.

    Deduplication runs after scoring so that the state store only holds flagged IDs.
    """
    flagged_df = model.score(features_df, threshold).filter(col("prediction") == 1)
    alerts = flagged_df.select("row_id", "score").dropDuplicates(["row_id"])
    return append_to_table(alerts, output, _TABLE, every)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts emitted so far."""
    return read_table(spark, files.join(output, _TABLE))
