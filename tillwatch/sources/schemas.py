"""Input schema definitions. Timestamps have no time zone; ``class`` is 1 for fraud."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tillwatch.errors import InputError
from tillwatch.functions.columns import column, quote_identifier

Schema = Mapping[str, str]

PURCHASE_FIELDS: Schema = {
    "user_id": "bigint",
    "signup_time": "timestamp_ntz",
    "purchase_time": "timestamp_ntz",
    "purchase_value": "double",
    "device_id": "string",
    "source": "string",
    "browser": "string",
    "sex": "string",
    "age": "int",
    "ip_address": "double",
    "class": "int",
}
PURCHASES: Schema = {"txn_id": "bigint", **PURCHASE_FIELDS}
PURCHASE_UPDATES: Schema = {
    "update_id": "bigint",
    "received_at": "timestamp_ntz",
    **PURCHASES,
}

# A shop's raw files have no transaction ID, and their IP addresses are numeric or dotted quads.
PURCHASE_FILES: Schema = {**PURCHASE_FIELDS, "ip_address": "string"}

IP_RANGES: Schema = {
    "lower_bound_ip_address": "bigint",
    "upper_bound_ip_address": "bigint",
    "country": "string",
}
EXAMPLES: Schema = {
    "row_id": "bigint",
    "split": "string",
    "class": "int",
    "features": "array<double>",
}
FEATURE_NAMES: Schema = {"feature": "string", "feature_no": "bigint"}
SCORE_LOG: Schema = {
    "txn_id": "bigint",
    "model_name": "string",
    "fold": "int",
    "score": "double",
    "class": "int",
}
TREE_NODES: Schema = {
    "node_id": "bigint",
    "tree_id": "bigint",
    "depth": "int",
    "is_leaf": "boolean",
    "feature": "string",
    "threshold": "double",
    "left_id": "bigint",
    "right_id": "bigint",
    "leaf_value": "double",
    "cover": "bigint",
    "gain": "double",
}
LINEAR_TERMS: Schema = {
    "term": "string",
    "center": "double",
    "spread": "double",
    "coefficient": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in schema.items()
    )


def require_columns(
    actual: Iterable[str], expected: Iterable[str], source_name: str
) -> None:
    """Raise ``InputError`` listing any expected columns that are missing."""
    actual = set(actual)
    missing = [name for name in expected if name not in actual]
    if missing:
        raise InputError(f"{source_name} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: Schema, source_name: str) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    require_columns(df.columns, schema, source_name)
    if df.dtypes == list(schema.items()):
        return df
    return df.select(
        [column(name).cast(data_type).alias(name) for name, data_type in schema.items()]
    )
