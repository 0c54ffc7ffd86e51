"""Declared schemas of the input tables and their readers.

Every table is read under a declared schema, so a file that lacks a required
column fails the job instead of silently producing NULLs.  Request rows may be
stored twice (same id, identical row); ``requests`` keeps one copy per id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "api_logs": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("ts", T.TimestampType()),
        T.StructField("endpoint", T.StringType()), T.StructField("method", T.StringType()),
        T.StructField("response_time_ms", T.DoubleType()), T.StructField("status_code", T.IntegerType()),
        T.StructField("payload_size", T.LongType()), T.StructField("ip_address", T.StringType()),
        T.StructField("user_id", T.StringType()), T.StructField("is_simulation", T.BooleanType()),
        T.StructField("malicious_pattern", T.StringType()), T.StructField("query_params", T.StringType()),
        T.StructField("request_count", T.LongType()), T.StructField("user_agent", T.StringType()),
        T.StructField("peer_address", T.StringType()),
        T.StructField("headers", T.ArrayType(HEADER)), T.StructField("body", T.BinaryType()),
    ]),
    "anomaly_logs": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("ts", T.TimestampType()),
        T.StructField("endpoint", T.StringType()), T.StructField("method", T.StringType()),
        T.StructField("risk_score", T.DoubleType()), T.StructField("priority", T.StringType()),
        T.StructField("failure_probability", T.DoubleType()), T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()), T.StructField("usage_cluster", T.IntegerType()),
        T.StructField("req_count", T.LongType()), T.StructField("error_rate", T.DoubleType()),
        T.StructField("avg_response_time", T.DoubleType()), T.StructField("max_response_time", T.DoubleType()),
        T.StructField("payload_mean", T.DoubleType()), T.StructField("unique_endpoints", T.LongType()),
        T.StructField("repeat_rate", T.DoubleType()), T.StructField("status_entropy", T.DoubleType()),
        T.StructField("anomaly_type", T.StringType()), T.StructField("severity", T.StringType()),
        T.StructField("duration_seconds", T.DoubleType()), T.StructField("impact_score", T.DoubleType()),
        T.StructField("is_simulation", T.BooleanType()),
    ]),
    "http_requests": T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("label_text", T.StringType()),
         T.StructField("classification", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in (
            "method", "user_agent", "pragma", "cache_control", "accept", "accept_encoding",
            "accept_charset", "language", "host", "cookie", "content_type", "connection",
            "lenght", "content", "url")]),
    "http_dumps": T.StructType([
        T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
        T.StructField("raw", T.BinaryType()),
    ]),
    "telemetry": T.StructType([
        T.StructField("service", T.StringType()), T.StructField("ts", T.TimestampType()),
        T.StructField("avg_response_time", T.DoubleType()), T.StructField("request_count", T.LongType()),
        T.StructField("error_rate", T.DoubleType()), T.StructField("five_xx_rate", T.DoubleType()),
        T.StructField("four_xx_rate", T.DoubleType()), T.StructField("payload_avg_size", T.DoubleType()),
        T.StructField("unique_ip_count", T.LongType()), T.StructField("cpu_usage", T.DoubleType()),
        T.StructField("memory_usage", T.DoubleType()), T.StructField("label", T.IntegerType()),
    ]),
    "incidents": T.StructType([
        T.StructField("incident_id", T.LongType()), T.StructField("service", T.StringType()),
        T.StructField("start_ts", T.TimestampType()), T.StructField("duration_s", T.IntegerType()),
        T.StructField("anomaly_type", T.StringType()), T.StructField("severity", T.StringType()),
    ]),
    "detections": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("ts", T.TimestampType()),
        T.StructField("endpoint", T.StringType()), T.StructField("anomaly_type", T.StringType()),
        T.StructField("detected_type", T.StringType()), T.StructField("risk_score", T.DoubleType()),
        T.StructField("priority", T.StringType()), T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("window_id", T.LongType()), T.StructField("method", T.StringType()),
        T.StructField("detection_latency_ms", T.DoubleType()),
    ]),
    "model_scores": T.StructType([
        T.StructField("row_id", T.LongType()), T.StructField("model", T.StringType()),
        T.StructField("scenario", T.StringType()), T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()),
    ]),
    "request_scores": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("ts", T.TimestampType()),
        T.StructField("ip_address", T.StringType()), T.StructField("threat_score", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()), T.StructField("is_simulation", T.BooleanType()),
    ]),
    "ip_resets": T.StructType([
        T.StructField("reset_id", T.LongType()), T.StructField("ts", T.TimestampType()),
        T.StructField("ip_address", T.StringType()), T.StructField("action", T.StringType()),
        T.StructField("engine", T.StringType()),
    ]),
    "playbook": T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("anomaly_type", T.StringType()),
        T.StructField("severity", T.StringType()), T.StructField("step", T.IntegerType()),
        T.StructField("category", T.StringType()), T.StructField("action", T.StringType()),
        T.StructField("detail", T.StringType()), T.StructField("priority", T.StringType()),
    ]),
    "catalogues": T.StructType([
        T.StructField("name", T.StringType()), T.StructField("body", T.StringType()),
    ]),
}

# Columns without which a job cannot run.
REQUIRED = {
    "api_logs": ("id", "ts", "endpoint", "method"),
    "anomaly_logs": ("id", "ts"),
    "request_scores": ("id", "ts", "ip_address"),
    "detections": ("id", "ts"),
    "telemetry": ("service", "ts"),
}


class MissingColumnError(ValueError):
    """A table lacks a column the job needs."""


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table under its declared schema.

    Columns the file lacks are checked against ``REQUIRED``: a missing
    required column raises, a missing optional one becomes a typed NULL (old
    files that predate a column are brought up to the current schema).
    """
    schema = SCHEMAS[name]
    raw = spark.read.parquet(table_path(base, name))
    present = set(raw.columns)
    missing_required = [c for c in REQUIRED.get(name, ()) if c not in present]
    if missing_required:
        raise MissingColumnError(f"{name} lacks required columns {missing_required}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def mode_of(is_simulation_col) -> F.Column:
    """'simulation' when the flag is true, else 'live' (NULL means live)."""
    return F.when(is_simulation_col, F.lit("simulation")).otherwise(F.lit("live"))


def is_live(is_simulation_col) -> F.Column:
    return ~F.coalesce(is_simulation_col, F.lit(False))


def one_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep one copy of rows stored more than once under the same id.

    Copies are identical, so any copy serves; hashing on the unique id
    spreads the work evenly however skewed other columns are.
    """
    return df.dropDuplicates([key])


def requests(spark: SparkSession, base: str, mode: str = "all", condition: F.Column | None = None) -> DataFrame:
    """Request log, one row per id, with a ``mode`` column.

    ``mode`` is 'live', 'simulation' or 'all'.  ``condition`` keeps some of
    the rows.  Both are applied before copies are removed (copies are
    identical), so they reach the scan and only kept rows are shuffled.
    """
    df = _of_mode(read_table(spark, base, "api_logs"), mode)
    if condition is not None:
        df = df.filter(condition)
    return one_per_id(df).withColumn("mode", mode_of(F.col("is_simulation")))


def _of_mode(df: DataFrame, mode: str) -> DataFrame:
    if mode == "live":
        return df.filter(is_live(F.col("is_simulation")))
    if mode == "simulation":
        return df.filter(F.col("is_simulation"))
    return df


def anomalies(spark: SparkSession, base: str, mode: str = "all") -> DataFrame:
    return _of_mode(read_table(spark, base, "anomaly_logs"), mode)
