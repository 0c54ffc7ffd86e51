"""Jobs over request windows: features per mode, hopping training windows,
attack detection with stored anomaly records, next-window labels and
blocking of clients seen in confidently flagged windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.columns import tumble_start
from trafficlens.operators import features as feat
from trafficlens.operators.rules import detect_attacks
from trafficlens.sources import store, tables

ATTACK_COLUMNS = ["window_start", "window_end", *feat.FEATURE_COLUMNS, "malicious_pattern", "sql_tokens",
                  "xss_tokens", "total_request_count", "unique_ips", "anomaly_type", "severity", "confidence",
                  "risk_score", "priority", "failure_probability", "impact_score", "all_types"]


def window_features(spark: SparkSession, base: str, window_seconds: int = 60) -> DataFrame:
    """Traffic features of every non-empty window, per mode."""
    return feat.window_features(tables.requests(spark, base), window_seconds)


def hopping_features(spark: SparkSession, base: str) -> DataFrame:
    """60 s windows every 30 s over live traffic, anchored at its first request."""
    return feat.hopping_features(tables.requests(spark, base, mode="live"))


def attack_windows(live_requests: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Flagged windows of the given requests with features, evidence and the
    primary attack."""
    df = live_requests.withColumn("window_start", tumble_start("ts", window_seconds))
    prof = feat.window_profile(df, ["window_start"])
    prof = prof.withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS"))
    return detect_attacks(prof).select(*ATTACK_COLUMNS)


def anomaly_records(flagged: DataFrame, window_seconds: int = 60, is_simulation: bool = False) -> DataFrame:
    """Flagged windows as rows of the anomaly table.

    The id is a hash of (mode, window start), so re-running a window gives
    the same id and appends can be de-duplicated.  Endpoint and method are
    NULL unless ``flagged`` names them.
    """
    def named(column: str) -> Column:
        return (F.col(column) if column in flagged.columns else F.lit(None).cast("string")).alias(column)

    return flagged.select(
        F.xxhash64(F.lit(is_simulation), F.col("window_start")).alias("id"),
        F.col("window_start").alias("ts"),
        named("endpoint"), named("method"),
        F.col("risk_score"), F.col("priority"), F.col("failure_probability"),
        F.lit(None).cast("double").alias("anomaly_score"),
        F.lit(True).alias("is_anomaly"),
        F.lit(None).cast("int").alias("usage_cluster"),
        *[F.col(c) for c in feat.FEATURE_COLUMNS],
        F.col("anomaly_type"), F.col("severity"),
        F.lit(float(window_seconds)).alias("duration_seconds"),
        F.col("impact_score"),
        F.lit(is_simulation).alias("is_simulation"),
    )


def attack_window_detection(spark: SparkSession, base: str, anomaly_table: str | None = None,
                            window_seconds: int = 60) -> DataFrame:
    """Live one-minute windows under attack, of what kind and how badly.

    When ``anomaly_table`` is given the flagged windows are appended to it as
    anomaly records.
    """
    flagged = attack_windows(tables.requests(spark, base, mode="live"), window_seconds)
    if anomaly_table:
        # one row per flagged window: small enough to keep for the write and the result
        flagged = flagged.cache()
        store.add_missing(anomaly_records(flagged, window_seconds), anomaly_table)
    return flagged


def attack_window_detection_job(spark: SparkSession, base: str) -> DataFrame:
    """The attack-window job end to end: flagged windows are appended to a
    new anomaly table under the session's checkpoint folder."""
    return attack_window_detection(spark, base, anomaly_table=store.new_path(spark, "anomaly-records"))


def next_window_labels(spark: SparkSession, base: str) -> DataFrame:
    """Failure label of each live minute window and of the window after it."""
    live = tables.requests(spark, base, mode="live")
    windows = feat.per_endpoint_series(live.withColumn("endpoint", F.lit(None).cast("string")))
    windows = windows.select("window_start", "error_rate", "avg_response_time")
    return feat.next_window_labels(windows).select("window_start", "error_rate", "avg_response_time",
                                                   "failure", "next_failure")


def confident_appearances(spark: SparkSession, base: str, min_confidence: float = 0.7,
                          window_seconds: int = 60) -> DataFrame:
    """ip_address, window_start and confidence for each client and each
    confidently flagged window it is seen in: a semi-join of live requests to
    those windows."""
    live = tables.requests(spark, base, mode="live")
    confident = (attack_windows(live, window_seconds).filter(F.col("confidence") >= min_confidence)
                 .select("window_start", "confidence"))
    seen = (live.filter(F.col("ip_address").isNotNull())
            .select("ip_address", tumble_start("ts", window_seconds).alias("window_start"))
            .distinct())
    return seen.join(confident, on="window_start", how="inner")


def block_by_confidence(spark: SparkSession, base: str, min_confidence: float = 0.7,
                        window_seconds: int = 60) -> DataFrame:
    """Every client seen in a window flagged with confidence >= 0.7, with the
    first such window, how many it appears in and the highest confidence."""
    return confident_appearances(spark, base, min_confidence, window_seconds).groupBy("ip_address").agg(
        F.min("window_start").alias("blocked_at"),
        F.count(F.lit(1)).alias("windows"),
        F.max("confidence").alias("max_confidence"),
    )
