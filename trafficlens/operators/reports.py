"""Reports over requests, stored anomalies and detection histories:
newest records, dashboard totals, per-endpoint summaries, distributions,
rankings and accuracy of a detector.

Top-N reports use ``orderBy().limit()``, which Spark runs as a distributed
top-k (each partition keeps its best N, then one small merge); positions
are numbered after the limit, over at most N rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.columns import MONITORED_ENDPOINTS, SEVERITY_RANK, is_error, safe_div
from trafficlens.operators.ordering import running_sums, with_blocks, with_sequence


def in_period(ts_col: str, as_of: datetime, hours: float) -> Column:
    """as_of - hours <= ts <= as_of."""
    start = as_of - timedelta(hours=hours)
    return F.col(ts_col).between(F.lit(start), F.lit(as_of))


def newest(df: DataFrame, n: int, order: Sequence[str] = ("ts", "id")) -> DataFrame:
    """The ``n`` newest rows by ``order`` descending, with ``position`` 1..n."""
    top = df.orderBy(*[F.col(c).desc() for c in order]).limit(n)
    pos = Window.orderBy(*[F.col(c).desc() for c in order])
    return top.withColumn("position", F.row_number().over(pos))


def recent_records(requests: DataFrame, anomalies: DataFrame, n: int = 100) -> DataFrame:
    req = newest(requests, n).select(F.lit("request").alias("kind"), "position", "id", "ts", "endpoint",
                                     F.lit(None).cast("double").alias("risk_score"))
    ano = newest(anomalies, n).select(F.lit("anomaly").alias("kind"), "position", "id", "ts", "endpoint",
                                      "risk_score")
    return req.unionByName(ano)


def dashboard_stats(live_requests: DataFrame, live_anomalies: DataFrame, recent_n: int = 100,
                    healthy_below: float = 0.1) -> DataFrame:
    totals = live_requests.agg(F.count(F.lit(1)).alias("total_requests"),
                               F.count_if(is_error("status_code")).alias("_errors"))
    recent = newest(live_requests, recent_n).agg(F.avg("response_time_ms").alias("recent_latency"))
    prio = F.col("priority")
    ano = live_anomalies.agg(
        F.count(F.lit(1)).alias("total_anomalies"),
        *[F.count_if(prio == w).alias(w.lower()) for w in SEVERITY_RANK],
    )
    out = totals.crossJoin(ano).crossJoin(recent)
    rate = safe_div("_errors", "total_requests", 0.0)
    return out.select("total_requests", "total_anomalies", "critical", "high", "medium", "low", "recent_latency",
                      rate.alias("error_rate"), (rate < healthy_below).alias("healthy"))


def _endpoint_dimension(spark, endpoints: Sequence[str] = MONITORED_ENDPOINTS) -> DataFrame:
    """The monitored endpoints as a one-column dimension (a fixed list)."""
    return spark.createDataFrame([(e,) for e in endpoints], "endpoint string")


def recent_traffic_stats(sim_requests: DataFrame, n: int = 500) -> DataFrame:
    kept = newest(sim_requests, n)
    figures = kept.agg(safe_div(F.count_if(is_error("status_code")), F.count(F.lit(1)), 0.0).alias("error_rate"),
                       F.avg("response_time_ms").alias("avg_latency"))
    per = kept.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    dim = _endpoint_dimension(sim_requests.sparkSession)
    return (dim.join(per, on="endpoint", how="left").crossJoin(figures)
            .select("endpoint", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
                    "error_rate", "avg_latency"))


def latency_grade(c: Column, good_below: float = 200.0, slow_from: float = 500.0) -> Column:
    return F.when(c < good_below, "good").when(c < slow_from, "fair").otherwise("slow")


def endpoint_analytics(live_requests: DataFrame, live_anomalies: DataFrame, as_of: datetime,
                       hours: float = 1.0) -> DataFrame:
    dim = _endpoint_dimension(live_requests.sparkSession)
    req = live_requests.filter(in_period("ts", as_of, hours) & F.col("endpoint").isin(*MONITORED_ENDPOINTS))
    status = (req.filter(F.col("status_code").isNotNull())
              .groupBy("endpoint", "status_code").agg(F.count(F.lit(1)).alias("c"))
              .groupBy("endpoint").agg(F.map_from_entries(F.collect_list(
                  F.struct(F.col("status_code").cast("string"), F.col("c")))).alias("status_counts")))
    per = req.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"),
                                       F.count_if(is_error("status_code")).alias("errors"),
                                       F.avg("response_time_ms").alias("avg_latency"))
    ano = (live_anomalies.filter(in_period("ts", as_of, hours))
           .groupBy("endpoint").agg(F.count(F.lit(1)).alias("anomalies"),
                                    F.avg("failure_probability").alias("avg_failure_probability")))
    out = dim.join(per, "endpoint", "left").join(status, "endpoint", "left").join(ano, "endpoint", "left")
    avg_lat = F.coalesce("avg_latency", F.lit(0.0))
    return out.select(
        "endpoint",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        avg_lat.alias("avg_latency"),
        F.coalesce("status_counts", F.create_map().cast("map<string,bigint>")).alias("status_counts"),
        F.coalesce("anomalies", F.lit(0)).cast("long").alias("anomalies"),
        F.coalesce("avg_failure_probability", F.lit(0.0)).alias("avg_failure_probability"),
        latency_grade(avg_lat).alias("latency_grade"),
    )


def search_anomalies(live_anomalies: DataFrame, as_of: datetime, recent_minutes: float = 10,
                     bot_cluster: int = 2, endpoint: str = "/login", limit: int = 50, latest: int = 20,
                     priorities: Sequence[str] = ("CRITICAL", "HIGH")) -> DataFrame:
    cols = ["id", "ts", "endpoint", "priority", "risk_score"]
    order = Window.partitionBy("search").orderBy(F.col("ts").desc(), F.col("id").desc())
    high = (live_anomalies.filter(F.col("priority").isin(*priorities) & in_period("ts", as_of, recent_minutes / 60))
            .select(F.lit("high_recent").alias("search"), *cols))
    searches = [
        high.withColumn("position", F.row_number().over(order)),
        newest(live_anomalies.filter(F.col("usage_cluster") == bot_cluster), limit)
        .select(F.lit("bot_cluster").alias("search"), *cols, "position"),
        newest(live_anomalies.filter(F.col("endpoint") == endpoint), limit)
        .select(F.lit("endpoint").alias("search"), *cols, "position"),
        newest(live_anomalies, latest).select(F.lit("latest").alias("search"), *cols, "position"),
    ]
    out = searches[0]
    for s in searches[1:]:
        out = out.unionByName(s)
    return out.select("search", F.col("position").cast("int"), *cols)


def risk_timeline(anomalies: DataFrame, as_of: datetime, hours: float = 24) -> DataFrame:
    return (anomalies.filter(in_period("ts", as_of, hours))
            .select("id", "ts", "endpoint", "risk_score", "anomaly_type", "severity")
            .orderBy("ts", "id"))


def anomalies_by_endpoint(anomalies: DataFrame, as_of: datetime, hours: float = 24) -> DataFrame:
    return (anomalies.filter(in_period("ts", as_of, hours)).groupBy("endpoint")
            .agg(F.count(F.lit(1)).alias("anomalies"),
                 F.round(F.avg("risk_score"), 2).alias("mean_risk"),
                 F.round(F.avg("impact_score"), 3).alias("mean_impact"))
            .orderBy(F.col("anomalies").desc(), F.col("endpoint").asc_nulls_last()))


def type_distribution(anomalies: DataFrame, as_of: datetime, hours: float = 24) -> DataFrame:
    rows = anomalies.filter(in_period("ts", as_of, hours) & F.col("anomaly_type").isNotNull())
    counts = rows.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("count"))
    total = Window.partitionBy()
    # one row per type: the total over that small table is cheap
    return counts.withColumn("percentage", 100.0 * F.col("count") / F.sum("count").over(total))


def severity_distribution(anomalies: DataFrame, as_of: datetime, hours: float = 24) -> DataFrame:
    sev = F.coalesce(F.col("severity"), F.col("priority"))
    rows = (anomalies.filter(in_period("ts", as_of, hours)).withColumn("severity", sev)
            .filter(F.col("severity").isin(*SEVERITY_RANK)))
    counts = rows.groupBy("severity").agg(F.count(F.lit(1)).alias("count"))
    levels = anomalies.sparkSession.createDataFrame(list(SEVERITY_RANK.items()), "severity string, rank int")
    out = levels.join(counts, "severity", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    total = F.sum("count").over(Window.partitionBy())
    return (out.withColumn("percentage", F.when(total > 0, 100.0 * F.col("count") / total).otherwise(F.lit(0.0)))
            .select("severity", "rank", "count", "percentage").orderBy(F.col("rank").desc()))


def top_affected_endpoints(anomalies: DataFrame, as_of: datetime, hours: float = 24, top: int = 10) -> DataFrame:
    rows = anomalies.filter(in_period("ts", as_of, hours) & F.col("endpoint").isNotNull())
    per = rows.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("anomalies"),
        F.coalesce(F.avg("risk_score"), F.lit(0.0)).alias("avg_risk"),
        F.coalesce(F.max("risk_score"), F.lit(0.0)).alias("max_risk"),
        F.coalesce(100.0 * F.avg("impact_score"), F.lit(0.0)).alias("avg_impact"),
        F.coalesce(100.0 * F.max("impact_score"), F.lit(0.0)).alias("max_impact"),
        F.coalesce(100.0 * F.avg("failure_probability"), F.lit(0.0)).alias("avg_failure"),
    )
    comp = (0.4 * F.col("avg_risk") + 0.3 * F.col("avg_impact") + 0.3 * F.col("avg_failure")
            + F.least(F.col("anomalies") / 2.0, F.lit(3.0)))
    per = per.withColumn("composite", F.greatest(F.lit(0.0), F.least(F.lit(100.0), comp)))
    ranked = newest_by(per, [F.col("composite").desc(), F.col("endpoint").asc()], top, "rank")
    return ranked.select("rank", "endpoint", "anomalies", "avg_risk", "max_risk", "avg_impact", "max_impact",
                         "avg_failure", "composite")


def newest_by(df: DataFrame, order: Sequence[Column], n: int, pos_col: str = "position") -> DataFrame:
    """Top ``n`` rows by an explicit ordering, numbered from 1."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)))


def traffic_overview(requests: DataFrame, as_of: datetime, hours: float = 24) -> DataFrame:
    rows = requests.filter(in_period("ts", as_of, hours))
    agg = rows.rollup("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("response_time_ms").alias("avg_latency"),
        F.count_if(is_error("status_code")).alias("errors"), F.grouping("endpoint").alias("_g"))
    return agg.select("endpoint", (F.col("_g") == 1).alias("is_total"), "requests", "avg_latency", "errors",
                      (F.col("errors") / F.col("requests")).alias("error_rate"))


# ---- detection histories -------------------------------------------------

def emergency_ranking(detections: DataFrame, window: int = 1000, top: int = 10) -> DataFrame:
    recent = detections.orderBy(F.col("ts").desc(), F.col("id").desc()).limit(window)
    order = [F.col("risk_score").desc(), F.col("ts").desc(), F.col("id").desc()]
    return newest_by(recent, order, top, "rank").select("rank", "id", "ts", "endpoint", "detected_type",
                                                        "risk_score", "priority")


def endpoint_breakdown(detections: DataFrame, window: int = 100) -> DataFrame:
    recent = (detections.filter(F.col("is_anomaly")).orderBy(F.col("ts").desc(), F.col("id").desc())
              .limit(window))
    types = (recent.filter(F.col("detected_type").isNotNull()).groupBy("endpoint", "detected_type")
             .agg(F.count(F.lit(1)).alias("c"))
             .groupBy("endpoint").agg(F.map_from_entries(F.collect_list(F.struct("detected_type", "c")))
                                      .alias("type_counts")))
    per = recent.groupBy("endpoint").agg(F.count(F.lit(1)).alias("detections"),
                                         F.avg("risk_score").alias("mean_risk"),
                                         F.max("risk_score").alias("max_risk"))
    out = per.join(types, "endpoint", "left").withColumn(
        "type_counts", F.coalesce("type_counts", F.create_map().cast("map<string,bigint>")))
    rank = Window.orderBy(F.col("mean_risk").desc(), F.col("endpoint").asc())
    # at most ``window`` endpoints: a single ordered window over them is cheap
    return out.withColumn("rank_by_mean", F.row_number().over(rank))


def detection_accuracy(detections: DataFrame) -> DataFrame:
    actual = F.col("anomaly_type") != F.lit("NORMAL")
    flagged = F.col("is_anomaly")
    df = detections.withColumn("_actual", actual).withColumn("_flag", flagged)
    agg = df.groupingSets([["endpoint"], ["anomaly_type"], []], "endpoint", "anomaly_type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("_actual") == F.col("_flag")).alias("correct"),
        F.count_if(F.col("_flag") & ~F.col("_actual")).alias("false_positives"),
        F.count_if(F.col("_actual") & ~F.col("_flag")).alias("false_negatives"),
        F.grouping("endpoint").alias("_ge"), F.grouping("anomaly_type").alias("_gt"))
    level = (F.when((F.col("_ge") == 0), "endpoint").when(F.col("_gt") == 0, "type").otherwise("all"))
    group = F.when(F.col("_ge") == 0, F.col("endpoint")).when(F.col("_gt") == 0, F.col("anomaly_type"))
    return agg.select(level.alias("level"), group.alias("group"), "total", "correct",
                      (F.col("correct") / F.col("total")).alias("accuracy"), "false_positives", "false_negatives")


def detector_contribution(detections: DataFrame) -> DataFrame:
    flagged = detections.filter(F.col("is_anomaly"))
    m = F.col("method")
    totals = flagged.agg(
        F.count(F.lit(1)).alias("flagged"),
        F.count_if(F.coalesce(m.contains("+"), F.lit(False))).alias("combined"),
        F.count_if(~F.coalesce(m.contains("rules"), F.lit(False))).alias("missed_by_rules"),
        F.count_if(F.coalesce(m.contains("weak_signal"), F.lit(False))).alias("weak_signal"),
        F.count_if(F.coalesce(m.contains("adversarial"), F.lit(False))).alias("evasion"))
    by_method = (flagged.filter(m.isNotNull()).groupBy("method").agg(F.count(F.lit(1)).alias("c"))
                 .agg(F.map_from_entries(F.collect_list(F.struct("method", "c"))).alias("by_method")))
    out = totals.crossJoin(by_method)
    return out.select("flagged", F.coalesce("by_method", F.create_map().cast("map<string,bigint>")).alias("by_method"),
                      "combined", "missed_by_rules",
                      safe_div(100.0 * F.col("missed_by_rules"), "flagged", 0.0).alias("missed_pct"),
                      "weak_signal", "evasion")


def latency_percentiles(detections: DataFrame, window: int = 1000, col: str = "detection_latency_ms") -> DataFrame:
    recent = detections.orderBy(F.col("ts").desc(), F.col("id").desc()).limit(window).filter(F.col(col).isNotNull())
    return recent.agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"),
                      F.percentile(col, 0.5).alias("median"), F.percentile(col, 0.95).alias("p95"),
                      F.percentile(col, 0.99).alias("p99"), F.max(col).alias("max"))


def majority_vote(votes: DataFrame, group: str = "window_id", order: str = "id", vote: str = "is_anomaly") -> DataFrame:
    """Majority of each group's votes; a tie goes to the first voter."""
    v = F.col(vote).cast("int")
    agg = votes.groupBy(group).agg(F.count(F.lit(1)).alias("n_votes"), F.sum(v).alias("positives"),
                                   F.min_by(v, F.col(order)).alias("_first"))
    neg = F.col("n_votes") - F.col("positives")
    verdict = (F.when(F.col("positives") > neg, 1).when(F.col("positives") < neg, 0).otherwise(F.col("_first")))
    return agg.select(group, F.col("n_votes").cast("int"), F.col("positives").cast("int"),
                      verdict.cast("int").alias("verdict"),
                      (F.when(verdict == 1, F.col("positives")).otherwise(neg) / F.col("n_votes")).alias("confidence"),
                      (F.col("positives") / F.col("n_votes")).alias("failure_probability"))


def rolling_failure_rate(rows: DataFrame, flag: str = "is_anomaly", n: int = 10,
                         block_rows: int | None = None) -> DataFrame:
    """Share of positive flags among the latest ``n`` rows in (ts, id) order."""
    seq = with_sequence(rows.select("id", "ts", flag), ["ts", "id"])
    kw = {"block_rows": block_rows} if block_rows else {}
    blocks = with_blocks(seq, "seq", halo=n - 1, **kw)
    w = Window.partitionBy("_block").orderBy("seq").rowsBetween(-(n - 1), Window.currentRow)
    out = (blocks.withColumn("n", F.count(F.lit(1)).over(w).cast("int"))
           .withColumn("failure_rate", F.avg(F.col(flag).cast("double")).over(w))
           .filter(~F.col("_halo")))
    return out.select("id", "n", "failure_rate")


def anomaly_episodes(detections: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Episodes among flagged rows: a new one starts when the method changes."""
    flagged = detections.filter(F.col("is_anomaly")).select("id", "ts", "method")
    seq = with_sequence(flagged, ["ts", "id"])
    kw = {"block_rows": block_rows} if block_rows else {}
    blocks = with_blocks(seq, "seq", halo=1, **kw)
    w = Window.partitionBy("_block").orderBy("seq")
    prev = F.lag("method").over(w)
    has_prev = F.lag("seq").over(w).isNotNull()
    changed = F.when(~has_prev, F.lit(1)).when(prev.eqNullSafe(F.col("method")), F.lit(0)).otherwise(F.lit(1))
    marked = blocks.withColumn("_chg", changed).filter(~F.col("_halo")).drop("_halo", "_block")
    numbered = running_sums(marked, "seq", {"episode": F.col("_chg").cast("long")}, **kw)
    stats = numbered.groupBy("episode").agg(F.min("ts").alias("episode_start"),
                                            F.count(F.lit(1)).alias("episode_length"))
    return numbered.join(stats, "episode").select("id", "method", "episode", "episode_start", "episode_length")
