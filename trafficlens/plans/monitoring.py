"""The monitoring run over live traffic.

Each minute is judged twice: by the attack rules and by adaptive detection
against what each endpoint usually does.  Flagged minutes become anomaly
records with the steps to take, and the confident ones alerts.  Both tables are
keyed by minute, so a run that was stopped between them, or is started again,
adds what is missing and nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.features import FEATURE_COLUMNS
from trafficlens.operators.playbook import resolve_steps
from trafficlens.operators.rules import attack_impact, failure_probability
from trafficlens.plans.detection import adaptive_detection
from trafficlens.plans.traffic_windows import anomaly_records, attack_windows, window_features
from trafficlens.session import checkpoint_dir
from trafficlens.sources import store, tables

ALERT_CONFIDENCE = 0.8
RESULT_COLUMNS = ("window_start", "source", "endpoint", "method", "anomaly_type", "severity", "confidence", "risk_score",
                  "failure_probability", "impact_score", "actions", "alert")


def choose_hits(rules: DataFrame, adaptive: DataFrame) -> DataFrame:
    """One hit for each minute that ``rules`` or ``adaptive`` flags.

    Of the endpoints that adaptive detection flags in a minute, the one with
    the highest confidence counts (then the first by name).  It replaces the
    rules' hit only if its confidence is higher.
    """
    hit = F.struct("anomaly_type", "severity", "confidence")
    by_rules = rules.select("window_start", hit.alias("ruled"))
    best = adaptive.groupBy("window_start").agg(
        F.min_by(F.struct("endpoint", hit.alias("hit")), F.struct(-F.col("confidence"), "endpoint")).alias("adapted"))
    both = by_rules.join(best, "window_start", "full_outer")
    ruled = F.col("ruled").isNotNull() & ~F.coalesce(F.col("adapted.hit.confidence") > F.col("ruled.confidence"), F.lit(False))
    return both.select("window_start", F.when(ruled, "rules").otherwise("adaptive").alias("source"),
                       F.when(~ruled, F.col("adapted.endpoint")).alias("own_endpoint"),
                       F.when(ruled, F.col("ruled")).otherwise(F.col("adapted.hit")).alias("hit")).select(
                           "window_start", "source", "own_endpoint", "hit.*")


def response_actions(hits: DataFrame, playbook: DataFrame) -> DataFrame:
    """Add ``actions``: what the playbook says for type and severity, in order."""
    keys = hits.select("anomaly_type", F.col("severity").alias("sev")).distinct()
    steps = resolve_steps(playbook, keys).groupBy("anomaly_type", F.col("sev").alias("severity")).agg(
        F.sort_array(F.collect_list(F.struct("step", "action"))).alias("steps"))
    actions = F.coalesce(F.transform("steps", lambda s: s["action"]), F.array().cast("array<string>"))
    return hits.join(steps, ["anomaly_type", "severity"], "left").withColumn("actions", actions).drop("steps")


def flagged_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Every live minute flagged by either detector, with its traffic
    features, risk, response steps and whether to alert."""
    checkpoint_dir(spark)
    # at most a row a minute, looked up in the playbook in several ways
    hits = choose_hits(attack_windows(tables.requests(spark, base, mode="live")), adaptive_detection(spark, base)).checkpoint()
    minutes = window_features(spark, base).filter("mode = 'live'").drop("mode")
    severity, confidence = F.col("severity"), F.col("confidence")
    return response_actions(hits, tables.read_table(spark, base, "playbook")).join(minutes, "window_start").withColumns({
        "endpoint": F.coalesce("own_endpoint", "endpoint"),
        "risk_score": 100.0 * confidence,
        "priority": severity,
        "failure_probability": failure_probability(severity, confidence),
        "impact_score": attack_impact(severity, F.col("req_count"), F.col("error_rate"), F.col("avg_response_time")),
        "alert": confidence >= ALERT_CONFIDENCE,
    }).select(*RESULT_COLUMNS, "priority", *FEATURE_COLUMNS)


def alert_messages(flagged: DataFrame) -> DataFrame:
    """Rows of the outbox: one message for each minute to alert about."""
    subject = F.concat(F.lit("["), F.col("severity"), F.lit("] "), F.col("anomaly_type"), F.lit(" on "),
                       F.coalesce("endpoint", F.lit("all endpoints")))
    records = anomaly_records(flagged).select("id", F.col("ts").alias("window_start"))
    return flagged.filter("alert").join(records, "window_start").select(
        "id", "window_start", subject.alias("subject"), "severity", "anomaly_type", "endpoint", "risk_score", "actions")


def live_traffic_monitor(spark: SparkSession, base: str, anomaly_table: str | None = None,
                         outbox: str | None = None) -> DataFrame:
    """Run both detectors over the live log, append anomaly records and alerts
    to the given tables (new ones without), and return the flagged minutes."""
    flagged = flagged_minutes(spark, base).checkpoint()
    store.add_missing(anomaly_records(flagged), anomaly_table or store.new_path(spark, "anomaly-records"))
    store.add_missing(alert_messages(flagged), outbox or store.new_path(spark, "alerts"))
    return flagged.select(*RESULT_COLUMNS)
