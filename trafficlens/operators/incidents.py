"""Failure alarms in telemetry against recorded incidents, and bouts of failed logins.

Both cut each key's events into episodes: runs in which every event comes soon
after the one before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.columns import MICROS, micros_between
from trafficlens.operators.ordering import running_sums, with_blocks, with_sequence


def episodes(events: DataFrame, key: str, order: Sequence[str], most_apart_s: int) -> DataFrame:
    """Add ``seq``, the place of each event of its key, and ``episode``, a
    number that is the same for events at most ``most_apart_s`` seconds apart
    from the next.  ``order`` starts with the time.  A key with many events is
    spread over tasks."""
    seq = with_sequence(events, order, [key])
    block_rows = 1 << 16
    blocks = with_blocks(seq, "seq", 1, block_rows)
    before = F.lag(order[0]).over(Window.partitionBy(key, "_block").orderBy("seq"))
    starts = (before.isNull() | (micros_between(order[0], before) > most_apart_s * MICROS)).cast("long")
    marked = blocks.withColumn("_starts", starts).filter(~F.col("_halo")).drop("_halo", "_block")
    return running_sums(marked, "seq", {"episode": F.col("_starts")}, [key], block_rows).drop("_starts")


# ---- incidents ----------------------------------------------------------------


def failure_alarms(samples: DataFrame, error_above: float = 0.3, latency_above: float = 800.0) -> DataFrame:
    """service and ts of the samples that look like a failure.  Error rates
    above 1 are percentages."""
    rate = F.when(F.col("error_rate") > 1, F.col("error_rate") / 100).otherwise(F.col("error_rate"))
    return samples.filter((rate > error_above) | (F.col("avg_response_time") > latency_above)).select("service", "ts")


def covered_alarms(alarms: DataFrame, incidents: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """service, ts and incident_id of each alarm within an incident of its
    service: joined on the hours that an incident spans."""
    hour = bucket_s * MICROS
    spans = incidents.select("incident_id", "service", F.unix_micros("start_ts").alias("_from"),
                             (F.unix_micros("start_ts") + F.col("duration_s").cast("long") * MICROS).alias("_to"))
    spans = spans.filter("_to > _from").withColumn(
        "_hour", F.explode(F.sequence(F.floor(F.col("_from") / hour), F.floor((F.col("_to") - 1) / hour))))
    at = F.unix_micros("ts")
    return (alarms.withColumn("_hour", F.floor(at / hour)).join(spans, ["service", "_hour"])
            .filter((F.col("_from") <= at) & (at < F.col("_to"))).select("service", "ts", "incident_id"))


def review_incidents(samples: DataFrame, incidents: DataFrame, most_apart_s: int = 60) -> DataFrame:
    """Which incidents raised an alarm and how soon, and which runs of alarms
    no incident explains."""
    alarms = failure_alarms(samples)
    covered = covered_alarms(alarms, incidents)
    caught = covered.groupBy("incident_id").agg(F.count("*").alias("alarms"), F.min("ts").alias("_first"))
    known = incidents.join(caught, "incident_id", "left").select(
        "service", "incident_id", F.col("start_ts").alias("started_at"),
        F.when(F.col("_first").isNull(), "missed").otherwise("caught").alias("status"), "anomaly_type",
        F.timestamp_micros(F.unix_micros("start_ts") + F.col("duration_s").cast("long") * MICROS).alias("ended_at"),
        F.coalesce("alarms", F.lit(0)).cast("long").alias("alarms"),
        (micros_between("_first", "start_ts") / MICROS).alias("delay_s"))
    explained = covered.select("service", "ts", F.lit(True).alias("_explained")).distinct()
    runs = episodes(alarms, "service", ["ts"], most_apart_s).join(explained, ["service", "ts"], "left").groupBy(
        "service", "episode").agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
                                  F.count("*").alias("alarms"), F.max("_explained").alias("_explained"))
    unknown = runs.filter(F.col("_explained").isNull()).drop("episode", "_explained").withColumn("status", F.lit("unexplained"))
    return known.unionByName(unknown, allowMissingColumns=True)


# ---- guessed passwords -----------------------------------------------------------


def login_requests(requests: DataFrame, parameters: Column) -> DataFrame:
    """Login attempts with a client address: id, ts, ip_address, account and
    whether they ``failed`` or ``succeeded``."""
    path = F.regexp_replace(F.lower(F.trim(F.substring_index("endpoint", "?", 1))), "/+$", "")
    status = F.col("status_code")
    return requests.filter(F.col("ip_address").isNotNull() & (F.upper("method") == "POST") & (path == "/login")).select(
        "id", "ts", "ip_address", F.try_element_at(parameters, F.lit("user")).alias("account"),
        F.coalesce(status.isin(401, 403), F.lit(False)).alias("failed"),
        F.coalesce(status.between(200, 299), F.lit(False)).alias("succeeded"))


def login_bouts(logins: DataFrame, least: int = 5, most_apart_s: int = 300, peak_s: int = 300, stuffing_above: int = 20,
                breach_s: int = 1800) -> DataFrame:
    """Runs of at least ``least`` failed logins of one client, the most within
    ``peak_s`` seconds, and the tried accounts that it then got into."""
    key = ["ip_address", "episode"]
    failed = episodes(logins.filter("failed"), "ip_address", ["ts", "id"], most_apart_s).select(*key, "ts", "seq", "account")
    bouts = failed.groupBy(*key).agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
                                     F.count("*").alias("failures")).filter(F.col("failures") >= least)
    at, span = F.unix_micros("ts"), peak_s * MICROS
    # the failures within peak_s after each one: those up to then, less those before it
    cells = failed.withColumn("_cell", F.floor(at / span))
    ahead = Window.partitionBy(*key, "_pair").orderBy("_at").rangeBetween(0, span)
    paired = cells.select(*key, at.alias("_at"), "_cell", F.explode(F.array(F.col("_cell") - 1, "_cell")).alias("_pair"))
    peaks = paired.withColumn("_n", F.count("*").over(ahead)).filter("_cell = _pair").groupBy(*key).agg(F.max("_n").alias("peak_failures"))
    tried = failed.filter("account is not null").select(*key, "account").distinct()
    counted = tried.groupBy(*key).agg(F.count("*").alias("accounts"))
    entered = logins.filter("succeeded and account is not null").select("ip_address", "account", F.col("ts").alias("_in"))
    until = F.col("ended_at") + F.make_dt_interval(secs=F.lit(breach_s))
    breached = (bouts.join(tried, key).join(entered, ["ip_address", "account"])
                .filter((F.col("_in") >= F.col("started_at")) & (F.col("_in") <= until))
                .groupBy(*key).agg(F.sort_array(F.collect_set("account")).alias("breached")))
    return bouts.join(peaks, key).join(counted, key, "left").join(breached, key, "left").select(
        "ip_address", "started_at", "ended_at", "failures", F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
        "peak_failures", (F.col("peak_failures") > stuffing_above).alias("stuffing"),
        F.coalesce("breached", F.array().cast("array<string>")).alias("breached"))
