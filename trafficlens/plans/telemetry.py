"""Jobs over service telemetry: cleaning, incident labels, scaling, audits,
profiles, correlations, drift reports and stress-test copies."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators import drift as dr
from trafficlens.operators import telemetry as tm
from trafficlens.operators.incidents import review_incidents
from trafficlens.session import checkpoint_dir
from trafficlens.sources import tables

# Samples before this instant are the training / reference half of the month.
SPLIT_AT = datetime(2025, 2, 16, tzinfo=timezone.utc)


def _telemetry(spark, base):
    return tables.read_table(spark, base, "telemetry")


def clean_telemetry(spark: SparkSession, base: str, scoring: bool = True) -> DataFrame:
    return tm.clean_telemetry(_telemetry(spark, base), scoring)


def label_by_incident(spark: SparkSession, base: str) -> DataFrame:
    samples = _telemetry(spark, base).dropDuplicates(["service", "ts"])
    return tm.label_by_incident(samples, tables.read_table(spark, base, "incidents"))


def incident_review(spark: SparkSession, base: str) -> DataFrame:
    """Recorded incidents with the failure alarms that they raised, and runs of
    alarms that no incident explains."""
    samples = _telemetry(spark, base).dropDuplicates(["service", "ts"])
    return review_incidents(samples, tables.read_table(spark, base, "incidents")).select(
        "service", "incident_id", "started_at", "status", "anomaly_type", "ended_at", "alarms", "delay_s")


def standardize(spark: SparkSession, base: str, cut: datetime = SPLIT_AT) -> DataFrame:
    rows = tm.split_by_time(tm.clean_telemetry(_telemetry(spark, base), scoring=True), cut)
    scaler = tm.fit_standard_scaler(rows.filter(F.col("split") == "train"))
    scaled = tm.apply_standard_scaler(rows.dropDuplicates(["service", "ts"]), scaler)
    return scaled.select("service", "ts", "split", *tm.FEATURES)


def data_quality(spark: SparkSession, base: str) -> DataFrame:
    return tm.data_quality(_telemetry(spark, base))


def split_audit(spark: SparkSession, base: str, cut: datetime = SPLIT_AT) -> DataFrame:
    return tm.split_audit(_telemetry(spark, base), cut)


def class_balance_audit(spark: SparkSession, base: str, contamination: float = 0.05) -> DataFrame:
    return tm.class_balance_audit(_telemetry(spark, base), contamination)


def feature_profile(spark: SparkSession, base: str) -> DataFrame:
    return tm.feature_profile(_telemetry(spark, base))


def feature_correlation(spark: SparkSession, base: str) -> DataFrame:
    return tm.feature_correlation(_telemetry(spark, base))


def stress_features(spark: SparkSession, base: str) -> DataFrame:
    """Stress-test copies of the cleaned telemetry features."""
    rows = tm.clean_telemetry(_telemetry(spark, base)).dropDuplicates(["service", "ts"])
    keyed = rows.withColumn("row_key", F.concat_ws("|", "service", F.col("ts").cast("string")))
    return tm.stress_features(keyed, "row_key").select("scenario", "service", "ts", *tm.FEATURES, "label")


def drift_report(spark: SparkSession, base: str, cut: datetime = SPLIT_AT, history_path: str | None = None) -> DataFrame:
    """Second half of the month against the first, per feature; the check
    is appended to a JSON drift history stamped with the latest sample time
    of the current half."""
    t = _telemetry(spark, base)
    ref, cur = t.filter(F.col("ts") < F.lit(cut)), t.filter(F.col("ts") >= F.lit(cut))
    report = dr.drift_report(ref, cur, tm.FEATURES)
    path = history_path or os.path.join(checkpoint_dir(spark), "tables", f"drift-history-{uuid.uuid4().hex}")
    stamp = cur.agg(F.max("ts").alias("check_time"))
    report.crossJoin(stamp).write.mode("append").json(
        path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return report


def daily_drift_checks(spark: SparkSession, base: str, cut: datetime = SPLIT_AT) -> DataFrame:
    t = _telemetry(spark, base)
    ref = dr.long_form(t.filter(F.col("ts") < F.lit(cut)), tm.FEATURES)
    cur = dr.long_form(t.filter(F.col("ts") >= F.lit(cut)).withColumn("day", F.to_date("ts")), tm.FEATURES, ["day"])
    return dr.drift_stats(ref, cur, ["day"], keep=True)


def drift_summary(spark: SparkSession, base: str, cut: datetime = SPLIT_AT) -> DataFrame:
    """Drift history of the reference half against each day of the current
    half, summarised per feature."""
    return dr.drift_summary(daily_drift_checks(spark, base, cut))


# Reference SQL (DuckDB, tables as views under their names).

CLEAN_TELEMETRY_SQL = """
SELECT service, ts, avg_response_time, request_count, error_rate, payload_avg_size, label FROM telemetry
WHERE avg_response_time IS NOT NULL AND request_count IS NOT NULL AND error_rate IS NOT NULL AND five_xx_rate IS NOT NULL
  AND four_xx_rate IS NOT NULL AND payload_avg_size IS NOT NULL AND unique_ip_count IS NOT NULL AND cpu_usage IS NOT NULL
  AND memory_usage IS NOT NULL AND avg_response_time >= 0 AND request_count >= 0 AND error_rate >= 0
  AND payload_avg_size >= 0 AND error_rate <= 1
"""

CLASS_BALANCE_AUDIT_SQL = """
WITH c AS (SELECT count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives FROM telemetry),
     s AS (SELECT *, CASE WHEN rows > 0 THEN positives / rows END AS share,
                  CASE WHEN positives > 0 THEN (rows - positives) / positives END AS imb FROM c)
SELECT rows, positives, share AS anomaly_share, abs(share - 0.05) AS gap, coalesce(abs(share - 0.05) <= 0.10, false) AS contamination_ok,
       positives >= 5 AS positives_ok, imb AS imbalance, coalesce(imb BETWEEN 2 AND 50, false) AS imbalance_ok FROM s
"""

LABEL_BY_INCIDENT_SQL = """
WITH s AS (SELECT DISTINCT service, ts FROM telemetry),
     h AS (SELECT s.service, s.ts, arg_min(i.incident_id, (i.start_ts, i.incident_id)) AS incident_id,
                  arg_min(i.anomaly_type, (i.start_ts, i.incident_id)) AS anomaly_type
           FROM s JOIN incidents i ON i.service = s.service AND i.start_ts <= s.ts
                AND s.ts < i.start_ts + to_seconds(i.duration_s) GROUP BY s.service, s.ts)
SELECT s.service, s.ts, h.incident_id, coalesce(h.anomaly_type, 'normal') AS anomaly_type,
       CAST(h.incident_id IS NOT NULL AS INTEGER) AS incident_label
FROM s LEFT JOIN h USING (service, ts)
"""
