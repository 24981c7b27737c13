"""Schemas for the tables in a data directory, and readers that enforce them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from casecast.errors import SchemaError

EVENT_FIELDS = {
    "event_id": "string",
    "trace_id": "bigint",
    "activity": "string",
    "start_ts": "timestamp_ntz",
    "end_ts": "timestamp_ntz",
    "duration": "bigint",
    "variant_id": "string",
    "account_ref": "string",
    "channel": "string",
    "product": "string",
    "urgency": "string",
    "district": "string",
    "is_vip": "boolean",
    "step_cost": "double",
}

_SCORE_FIELDS = {
    "score_id": "bigint",
    "trace_id": "bigint",
    "prefix_len": "int",
    "model_version": "string",
    "scored_at": "timestamp_ntz",
}

SCHEMAS = {
    "event_log": {"event_order": "bigint", **EVENT_FIELDS},
    "live_events": {
        "event_order": "bigint",
        **EVENT_FIELDS,
        "received_at": "timestamp_ntz",
    },
    "log_updates": {
        "update_id": "bigint",
        "issued_at": "timestamp_ntz",
        "is_delete": "boolean",
        "event_order": "bigint",
        **EVENT_FIELDS,
    },
    "log_file_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "scoring_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "caller": "string",
        "payload": "string",
    },
    "time_scores": {**_SCORE_FIELDS, "predicted_remaining": "double"},
    "suffix_scores": {**_SCORE_FIELDS, "probs": "array<array<float>>"},
    "saved_activities": {"code": "bigint", "activity": "string"},
    "saved_attributes": {
        "attr_name": "string",
        "attr_label": "string",
        "code": "bigint",
    },
    "saved_weights": {"tensor": "string", "weights": "array<array<float>>"},
}

DEFAULT_BATCH_BYTES = 64 * 2**30


def as_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``SchemaError`` listing any of ``columns`` that are missing from ``df``."""
    missing = [name for name in dict.fromkeys(columns) if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{dataset_name} lacks {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def require_types(df: DataFrame, fields: Mapping[str, str], dataset_name: str) -> None:
    """Raise ``SchemaError`` listing any ``fields`` that are missing or have the wrong type."""
    require_columns(df, fields, dataset_name)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {expected_type}"
        for name, expected_type in fields.items()
        if actual_types[name] != expected_type
    ]
    if mismatches:
        raise SchemaError(f"in {dataset_name}, {'; '.join(mismatches)}")


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, verify: bool = False
) -> DataFrame:
    """Read a table with its declared schema. If ``verify``, validate the file schema first."""
    path = get_table_path(data_dir, name)
    if verify:
        require_types(spark.read.parquet(path), SCHEMAS[name], name)
    return spark.read.schema(as_ddl(SCHEMAS[name])).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a file stream, with a soft limit of ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(as_ddl(SCHEMAS[name]))
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    glob_pattern = get_table_path(data_dir, f"{{{name}}}")
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(glob_pattern)
