"""An hourly traffic history per endpoint that follows log deliveries.

Deliveries may overlap, come in any order and hold requests from days ago.  The
requests seen so far are kept by day; a delivery adds those that are new, and
the hours it touches are counted again.  Corrected hours are added to the
history with a higher version, and the latest version of an hour counts.  So a
delivery that is applied twice, or again after a stop, changes nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.columns import is_error, tumble_start
from trafficlens.sources import store
from trafficlens.sources.tables import mode_of, one_per_id

KEY = ["mode", "endpoint", "hour"]
REQUESTS = "id long, mode string, endpoint string, hour timestamp, failed boolean, ip_address string, latency double, day date"
COUNTS = "requests long, errors long, clients long, avg_latency double, p95_latency double"
HISTORY = f"mode string, endpoint string, hour timestamp, {COUNTS}, version long"


def count_hours(requests: DataFrame) -> DataFrame:
    """The history of the given requests.  An exact percentile holds the
    latencies of one hour of one endpoint at a time."""
    return requests.groupBy(*KEY).agg(
        F.count("*").alias("requests"), F.count_if("failed").alias("errors"),
        F.count_distinct("ip_address").alias("clients"), F.avg("latency").alias("avg_latency"),
        F.percentile("latency", 0.95).alias("p95_latency"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history as of the last delivery: mode, endpoint, hour and counts."""
    rows = store.read_stored(spark, f"{path}/history", HISTORY)
    counts = [c.split()[0] for c in COUNTS.split(", ")]
    latest = rows.groupBy(*KEY).agg(F.max_by(F.struct(*counts), "version").alias("latest"))
    return latest.select(*KEY, "latest.*")


def apply_delivery(delivery: DataFrame, path: str) -> None:
    """Bring the history at ``path`` up to date with delivered request logs."""
    spark = delivery.sparkSession
    hour = tumble_start("ts", 3600)
    arrived = one_per_id(delivery).select(
        "id", mode_of(F.col("is_simulation")).alias("mode"), "endpoint", hour.alias("hour"), is_error("status_code").alias("failed"),
        "ip_address", F.col("response_time_ms").alias("latency"), F.to_date(hour).alias("day")).persist()
    days = [r["day"] for r in arrived.select("day").distinct().collect()]
    seen = store.read_stored(spark, f"{path}/requests", REQUESTS).filter(F.col("day").isin(days))
    arrived.join(seen.select("id", "day"), ["id", "day"], "left_anti").select(*arrived.columns).repartition("day", F.col("id") % 16).write.mode(
        "append").partitionBy("day").parquet(f"{path}/requests")
    touched = arrived.select(*KEY).distinct()
    seen = store.read_stored(spark, f"{path}/requests", REQUESTS).filter(F.col("day").isin(days))
    counted = count_hours(seen.join(touched, KEY, "left_semi"))
    known = read_history(spark, path)
    same = [counted[c].eqNullSafe(known[c]) for c in counted.columns]
    changed = counted.join(known, [*same], "left_anti")
    version = store.read_stored(spark, f"{path}/history", HISTORY).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0] + 1
    changed.withColumn("version", F.lit(version).cast("long")).write.mode("append").parquet(f"{path}/history")
    arrived.unpersist()
