"""Detection jobs over live traffic windows: weak signals against each
endpoint's baseline, evasion patterns, adaptive detection with feedback,
and the merge of rule-based and weak-signal detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.columns import tumble_start
from trafficlens.operators import baselines as bl
from trafficlens.operators import features as feat
from trafficlens.plans.traffic_windows import attack_windows
from trafficlens.sources import tables


def endpoint_series(spark: SparkSession, base: str, window_seconds: int = 60, evasion_inputs: bool = False) -> DataFrame:
    """Per endpoint and minute of live traffic: latency, error rate, payload
    and, for evasion rules, the mean gap between requests and agent entropy."""
    live = tables.requests(spark, base, "live")
    series = feat.per_endpoint_series(live, window_seconds)
    if evasion_inputs:
        keyed = live.withColumn("window_start", tumble_start("ts", window_seconds))
        keys = ["endpoint", "window_start"]
        series = (series.join(feat.window_gap_stats(keyed, keys), keys, "left")
                  .join(feat.agent_entropy(keyed, keys), keys, "left"))
    return series


def latency_zscore(spark: SparkSession, base: str, sensitivity: str = "high") -> DataFrame:
    return bl.latency_zscore(endpoint_series(spark, base), sensitivity)


def latency_outliers(spark: SparkSession, base: str) -> DataFrame:
    return bl.latency_outliers(endpoint_series(spark, base))


def error_microspikes(spark: SparkSession, base: str, sensitivity: str = "high") -> DataFrame:
    return bl.error_microspikes(endpoint_series(spark, base), sensitivity)


def latency_trend(spark: SparkSession, base: str) -> DataFrame:
    return bl.latency_trend(endpoint_series(spark, base))


def evasion_signals(spark: SparkSession, base: str, sensitivity: str = "high") -> DataFrame:
    return bl.evasion_signals(endpoint_series(spark, base, evasion_inputs=True), sensitivity).select(
        "endpoint", "window_start", "hits")


def adaptive_detection(spark: SparkSession, base: str, sensitivity: str = "high") -> DataFrame:
    series = endpoint_series(spark, base, evasion_inputs=True)
    return bl.adaptive_detection(series, bl.evasion_signals(series, sensitivity), sensitivity)


def merge_detections(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based attack windows merged with weak-signal latency hits per
    window: either flags; the second wins only with strictly higher
    confidence."""
    rules = attack_windows(tables.requests(spark, base, "live")).select(
        "window_start", F.struct(F.col("anomaly_type").alias("t"), F.col("confidence").alias("c")).alias("_r"))
    weak = (latency_zscore(spark, base).groupBy("window_start")
            .agg(F.min_by(F.col("confidence"), F.struct((-F.col("confidence")).alias("k"), F.col("endpoint").alias("e")))
                 .alias("c"))
            .select("window_start", F.struct(F.lit("subtle_latency_deviation").alias("t"), F.col("c")).alias("_w")))
    both = rules.join(weak, "window_start", "full_outer")
    take_weak = F.col("_r").isNull() | (F.col("_w").isNotNull() & (F.col("_w.c") > F.col("_r.c")))
    return both.select(
        "window_start", F.lit(True).alias("is_anomaly"),
        F.when(take_weak, F.col("_w.t")).otherwise(F.col("_r.t")).alias("anomaly_type"),
        F.when(take_weak, F.col("_w.c")).otherwise(F.col("_r.c")).alias("confidence"),
        F.when(take_weak, F.lit("weak_signal")).otherwise(F.lit("rules")).alias("source"),
        (F.col("_r").isNotNull() & F.col("_w").isNotNull()).alias("also_flagged_by_other"))
