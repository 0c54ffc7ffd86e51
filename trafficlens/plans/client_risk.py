"""Client risk jobs: risk flags per scored request, blocklists with manual
resets, watchlists and summaries, and the risk profile of each IP built from
stored anomalies attributed to nearby requests."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.operators import clients as cl
from trafficlens.plans.traffic_windows import confident_appearances
from trafficlens.session import checkpoint_dir
from trafficlens.sources import store, tables

AS_OF = datetime(2025, 3, 3, tzinfo=timezone.utc)

RISK_PROFILE_SCHEMA = T.StructType([
    T.StructField("ip_address", T.StringType()), T.StructField("requests", T.LongType()),
    T.StructField("anomalies", T.LongType()), T.StructField("recent_events", T.LongType()),
    T.StructField("risk_score", T.DoubleType()), T.StructField("anomaly_rate", T.DoubleType()),
    T.StructField("mean_threat", T.DoubleType()), T.StructField("max_threat", T.DoubleType()),
    T.StructField("first_seen", T.TimestampType()), T.StructField("last_seen", T.TimestampType()),
])


def _scores(spark, base):
    return tables.read_table(spark, base, "request_scores")


def _resets(spark, base):
    return tables.read_table(spark, base, "ip_resets")


def ip_risk_flags(spark: SparkSession, base: str) -> DataFrame:
    """Each client's risk right after each of its scored requests, since the
    latest reset of the risk engine."""
    return cl.ip_risk_flags(_scores(spark, base), resets=_resets(spark, base)).select(
        "id", "ip_address", "ts", "requests", "anomalies", "risk_score", "flagged")


def block_by_average_risk(spark: SparkSession, base: str) -> DataFrame:
    return cl.average_block_profiles(_scores(spark, base), _resets(spark, base))


def gateway_profiles(spark: SparkSession, base: str) -> DataFrame:
    return cl.count_block_profiles(_scores(spark, base), _resets(spark, base))


def gateway_blocklist(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Replay scored requests with resets into anomaly-count profiles.

    When ``out_dir`` is given, writes ``decisions`` (IP, epoch, blocking
    event), ``allowed`` and ``denied`` request sets there.
    """
    prof = gateway_profiles(spark, base)
    if out_dir:
        # four outputs read the replay: cut its lineage once in the shared checkpoint folder
        checkpoint_dir(spark)
        prof = prof.checkpoint(eager=True)
        cl.block_decisions(prof).write.mode("overwrite").parquet(os.path.join(out_dir, "decisions"))
        events = prof.select("id", "allowed")
        scored = _scores(spark, base).join(events, "id")
        scored.filter(F.col("allowed")).drop("allowed").write.mode("overwrite").parquet(os.path.join(out_dir, "allowed"))
        scored.filter(~F.col("allowed")).drop("allowed").write.mode("overwrite").parquet(os.path.join(out_dir, "denied"))
    return prof.select("id", "ip_address", "ts", "epoch", "requests", "anomalies", "total_risk", "mean_risk",
                       "blocked", "allowed")


def gateway_blocklist_job(spark: SparkSession, base: str) -> DataFrame:
    """The blocklist replay, writing its decision and request tables to a new
    folder under the session's checkpoint folder."""
    return gateway_blocklist(spark, base, out_dir=store.new_path(spark, "gateway"))


def current_blocklist(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """The clients that a gateway should block now, by which engines and since when.

    Only what happened since each client's latest reset of an engine is looked
    at, also if the reset came after its last event.  The list replaces the one
    stored at ``table`` (a new one without) in one step.
    """
    scores, resets = _scores(spark, base), _resets(spark, base)
    seen = confident_appearances(spark, base)
    blocks = cl.current_blocks({
        "confidence": cl.since_latest_reset(seen, resets, "confidence", "window_start").groupBy("ip_address").agg(
            F.min("window_start").alias("ts")),
        "profile": cl.blocked_by_count(cl.since_latest_reset(scores, resets, "profile")),
        "average": cl.blocked_by_average(cl.since_latest_reset(scores, resets, "average")),
    })
    return store.replace_table(blocks, table or store.new_path(spark, "blocklist"))


def ip_history(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    scores = _scores(spark, base)
    kept = cl.top_n_per_key(scores, ["ip_address"], [F.col("ts").desc(), F.col("id").desc()], n)
    stats = kept.groupBy("ip_address").agg(F.count(F.lit(1)).alias("n"),
                                           F.count_if(F.col("is_anomaly")).alias("anomalies"))
    out = kept.join(stats, "ip_address")
    return out.select("ip_address", F.col("position").cast("int"), "id", "ts", "threat_score", "is_anomaly",
                      F.col("n").cast("int"), F.col("anomalies").cast("int"),
                      (F.col("anomalies") / F.col("n")).alias("anomaly_rate"))


def final_gateway_state(spark: SparkSession, base: str) -> DataFrame:
    prof = gateway_profiles(spark, base).drop("_block_seq", "seq")
    return cl.latest_per_key(prof)


def security_summary(spark: SparkSession, base: str) -> DataFrame:
    return cl.security_summary(_scores(spark, base), final_gateway_state(spark, base))


def ip_watchlist(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    return cl.watchlist(final_gateway_state(spark, base), top)


#: Keeps microseconds, which the default JSON format cuts off.
JSON_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def risk_events(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every request (threat 0) plus every attributed anomaly, per IP."""
    req = tables.requests(spark, base, condition=F.col("ip_address").isNotNull() & (F.col("ts") <= F.lit(as_of)))
    ano = tables.anomalies(spark, base).filter(F.col("ts") <= F.lit(as_of))
    attributed = cl.attribute_anomalies(req, ano)
    plain = req.select("ip_address", "ts", F.lit(0.0).alias("threat"), F.lit(False).alias("is_anomaly"))
    hits = attributed.select("ip_address", "ts", "threat", F.lit(True).alias("is_anomaly"))
    return plain.unionByName(hits)


def client_risk_backfill(spark: SparkSession, base: str, as_of: datetime = AS_OF, out_path: str | None = None) -> DataFrame:
    """Risk profile of each IP as of ``as_of``, written as JSON and reloaded
    under a declared schema."""
    profiles = cl.risk_profiles_as_of(risk_events(spark, base, as_of), as_of)
    path = out_path or store.new_path(spark, "ip_risk")
    profiles.write.mode("overwrite").json(path, timestampFormat=JSON_TIMES)
    return spark.read.schema(RISK_PROFILE_SCHEMA).json(path, timestampFormat=JSON_TIMES)


def high_risk_ips(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    profiles = cl.risk_profiles_as_of(risk_events(spark, base, as_of), as_of)
    return cl.high_risk_ips(profiles)


def ip_risk_stats(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    profiles = cl.risk_profiles_as_of(risk_events(spark, base, as_of), as_of)
    return cl.risk_stats(profiles)

