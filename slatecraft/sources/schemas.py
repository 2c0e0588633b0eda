"""Schema definitions for all stored tables, keyed by table name."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

_SLATE_COLUMNS = {
    "row_position": "int",
    "recommendation_list_length": "int",
    "recommended_series_list": "array<bigint>",
}
_INTERACTIONS_SCHEMA = {
    "utc_ts_milliseconds": "bigint",
    "user_id": "bigint",
    "item_id": "bigint",
    "series_id": "bigint",
    "episode_number": "int",
    "series_length": "int",
    "item_type": "int",
    "recommendation_id": "bigint",
    "interaction_type": "int",
    "vision_factor": "double",
    "explicit_rating": "double",
}
_IMPRESSIONS_SCHEMA = {"recommendation_id": "bigint", **_SLATE_COLUMNS}
_EXAMPLES_SCHEMA = {
    "timestamp": "timestamp_ntz",
    "list_id": "bigint",
    "user_idx": "bigint",
    "item_idx": "bigint",
    "target": "int",
    "user_history": "array<bigint>",
}

SCHEMAS: dict[str, Mapping[str, str]] = {
    # Raw logs and exports.
    "interactions": _INTERACTIONS_SCHEMA,
    "impressions": _IMPRESSIONS_SCHEMA,
    "impressions_unlinked": {"user_id": "bigint", **_SLATE_COLUMNS},
    "interactions_csv": dict.fromkeys(_INTERACTIONS_SCHEMA, "string"),
    "impressions_csv": dict.fromkeys(_IMPRESSIONS_SCHEMA, "string"),
    "triple_lines": {"line_id": "bigint", "line": "string"},
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    # Prepared datasets.
    "train": _EXAMPLES_SCHEMA,
    "validation": _EXAMPLES_SCHEMA,
    "user_mapper": {"user": "bigint", "user_idx": "bigint"},
    "item_mapper": {"item": "bigint", "item_idx": "bigint"},
    "last_user_histories": {"user_idx": "bigint", "user_history": "array<bigint>"},
    # Models.
    "user_factors": {"user_id": "bigint", "vec": "array<float>"},
    "item_factors": {"series_id": "bigint", "vec": "array<float>"},
    "mlp_weights": {
        "layer": "bigint",
        "unit": "bigint",
        "bias": "float",
        "weights": "array<float>",
    },
}

# Also accept double-precision vectors, which fine-tuning writes.
_COMPATIBLE_TYPES = {"array<float>": "array<double>"}
# Spark reads unsigned 64-bit integers as decimal(20,0).
_INTEGER_TYPE_PATTERN = re.compile(r"\b(tiny|small|big)?int\b|decimal\(20,0\)")


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(f"`{column}` {dtype}" for column, dtype in SCHEMAS[table].items())


def faults(
    actual_types: Mapping[str, str], table: str, any_integers: bool = False
) -> list[str]:
    """Return an error message for each declared column that is missing or has the wrong type.

    If `any_integers` is set, differences in integer width are ignored.
    """

    def normalize_type(dtype: str) -> str:
        return _INTEGER_TYPE_PATTERN.sub("integer", dtype) if any_integers else dtype

    errors = []
    for column, dtype in SCHEMAS[table].items():
        if column not in actual_types:
            errors.append(f"{column} is missing")
        elif normalize_type(actual_types[column]) not in (
            normalize_type(dtype),
            _COMPATIBLE_TYPES.get(dtype),
        ):
            errors.append(f"{column} is {actual_types[column]}, not {dtype}")
    return errors


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns, or raise `SchemaError` listing every mismatch."""
    if errors := faults(dict(df.dtypes), table):
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df if df.columns == list(SCHEMAS[table]) else df.select(*SCHEMAS[table])
