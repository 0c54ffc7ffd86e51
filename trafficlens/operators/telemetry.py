"""Service telemetry: cleaning, incident labels, train-only scaling,
quality and balance audits, feature profiles and correlations, and
stress-test copies of a feature table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.columns import MICROS
from trafficlens.operators.ordering import exact_quantiles

FEATURES = ("avg_response_time", "request_count", "error_rate", "five_xx_rate", "four_xx_rate", "payload_avg_size",
            "unique_ip_count", "cpu_usage", "memory_usage")


def no_missing(features: Sequence[str] = FEATURES) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def clean_telemetry(df: DataFrame, scoring: bool = True) -> DataFrame:
    """Drop samples with a missing feature or a negative latency, count,
    error rate or payload; the scoring form also needs error rate <= 1."""
    cond = no_missing()
    for f in ("avg_response_time", "request_count", "error_rate", "payload_avg_size"):
        cond = cond & (F.col(f) >= 0)
    if scoring:
        cond = cond & (F.col("error_rate") <= 1)
    return df.filter(cond)


def label_by_incident(samples: DataFrame, incidents: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """First incident of the sample's service covering it (start <= ts <
    start + duration), else 'normal'.

    An interval join as an equi-join on (service, time bucket): each incident
    is copied into the buckets it spans, so a sample meets only incidents of
    its own bucket.
    """
    b = bucket_seconds * MICROS
    inc = incidents.select("incident_id", "service", "anomaly_type", F.unix_micros("start_ts").alias("_s"),
                           (F.unix_micros("start_ts") + F.col("duration_s").cast("long") * MICROS).alias("_e"))
    inc = inc.withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("_s") / b), F.floor((F.col("_e") - 1) / b))))
    smp = samples.withColumn("_us", F.unix_micros("ts")).withColumn("_bucket", F.floor(F.col("_us") / b))
    hits = (smp.select("service", "ts", "_us", "_bucket").join(inc, ["service", "_bucket"])
            .filter((F.col("_s") <= F.col("_us")) & (F.col("_us") < F.col("_e")))
            .groupBy("service", "ts").agg(F.min_by(F.struct("incident_id", "anomaly_type"),
                                                  F.struct("_s", "incident_id")).alias("_w")))
    out = samples.join(hits, ["service", "ts"], "left")
    return out.select("service", "ts", F.col("_w.incident_id").alias("incident_id"),
                      F.coalesce(F.col("_w.anomaly_type"), F.lit("normal")).alias("anomaly_type"),
                      F.col("_w").isNotNull().cast("int").alias("incident_label"))


def fit_standard_scaler(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row: mean and population deviation (0 replaced by 1) per feature."""
    aggs = []
    for f in features:
        sd = F.stddev_pop(F.col(f).cast("double"))
        aggs += [F.avg(F.col(f).cast("double")).alias(f"{f}__mean"),
                 F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias(f"{f}__sd")]
    return train.agg(*aggs)


def apply_standard_scaler(df: DataFrame, scaler: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    out = df.crossJoin(F.broadcast(scaler))  # one row
    for f in features:
        out = out.withColumn(f, (F.col(f).cast("double") - F.col(f"{f}__mean")) / F.col(f"{f}__sd"))
    return out.drop(*[c for c in scaler.columns])


def split_by_time(df: DataFrame, cut: datetime) -> DataFrame:
    return df.withColumn("split", F.when(F.col("ts") < F.lit(cut), "train").otherwise("test"))


def data_quality(df: DataFrame, high_error: float = 0.3, high_volume: int = 200) -> DataFrame:
    missing = sum(F.count_if(F.col(c).isNull()) for c in df.columns)
    totals = df.agg(F.count(F.lit(1)).alias("rows"), missing.alias("missing_cells"),
                    F.count_if(F.coalesce(F.col("error_rate") > high_error, F.lit(False))).alias("_he"),
                    F.count_if(F.coalesce(F.col("request_count") > high_volume, F.lit(False))).alias("_hv"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("_d"))
    out = totals.crossJoin(distinct)

    def share(c):
        return F.when(F.col("rows") > 0, F.col(c) / F.col("rows")).otherwise(F.lit(0.0))

    return out.select("rows", "missing_cells", (F.col("rows") - F.col("_d")).alias("duplicate_rows"),
                      share("_he").alias("high_error_share"), share("_hv").alias("high_volume_share"))


def split_audit(df: DataFrame, cut: datetime, features: Sequence[str] = FEATURES, label: str = "label") -> DataFrame:
    rows = split_by_time(df.filter(no_missing(features)), cut)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    combo = list(features) + [label]
    shared = train.select(*combo).intersect(test.select(*combo)).agg(F.count(F.lit(1)).alias("shared_rows"))
    scaler = fit_standard_scaler(train, features)
    scaled = apply_standard_scaler(rows, scaler, features)
    means = scaled.groupBy("split").agg(F.avg(F.col(label).cast("double")).alias("_rate"),
                                        *[F.avg(f).alias(f) for f in features])
    mean_abs = sum(F.abs(F.col(f)) for f in features) / len(features)
    per = means.select("split", "_rate", mean_abs.alias("_scaled"))
    tr = per.filter(F.col("split") == "train").select(F.col("_rate").alias("train_label_rate"),
                                                       F.col("_scaled").alias("train_scaled"))
    te = per.filter(F.col("split") == "test").select(F.col("_rate").alias("test_label_rate"),
                                                      F.col("_scaled").alias("test_scaled"))
    out = shared.crossJoin(tr).crossJoin(te)
    gap = F.abs(F.col("train_label_rate") - F.col("test_label_rate"))
    return out.select("shared_rows", "train_label_rate", "test_label_rate", gap.alias("label_gap"),
                      (gap < 0.05).alias("gap_ok"), "train_scaled", "test_scaled",
                      (F.col("train_scaled") < 0.01).alias("train_ok"), (F.col("test_scaled") < 0.5).alias("test_ok"))


def class_balance_audit(df: DataFrame, contamination: float = 0.05, label: str = "label") -> DataFrame:
    c = contamination
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives"))
    share = F.when(F.col("rows") > 0, F.col("positives") / F.col("rows"))
    gap = F.abs(share - F.lit(c))
    imb = F.when(F.col("positives") > 0, (F.col("rows") - F.col("positives")) / F.col("positives"))
    return agg.select("rows", "positives", share.alias("anomaly_share"), gap.alias("gap"),
                      (F.lit(0.01 <= c <= 0.1) & F.coalesce(gap <= 0.10, F.lit(False))).alias("contamination_ok"),
                      (F.col("positives") >= 5).alias("positives_ok"), imb.alias("imbalance"),
                      F.coalesce((imb >= 2) & (imb <= 50), F.lit(False)).alias("imbalance_ok"))


def _long_form(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.select(F.posexplode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                            for f in features])).alias("_fi", "_fv")).select(
        "_fi", F.col("_fv.feature").alias("feature"), F.col("_fv.value").alias("value"))


def feature_profile(df: DataFrame, features: Sequence[str] = FEATURES + ("label",)) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max per feature,
    in one pass over the table turned into (feature, value) rows; quartiles
    from ranked values (``exact_quantiles``).  A feature without values has
    count 0 and NULLs."""
    every = _long_form(df, features)
    long = every.filter(F.col("value").isNotNull())
    agg = every.groupBy("_fi", "feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["feature"])
    wide = qs.groupBy("feature").pivot("q_index", [0, 1, 2]).agg(F.first("q"))
    out = agg.join(wide, "feature", "left")
    return out.orderBy("_fi").select("feature", "count", "mean", "std", "min", F.col("0").alias("q25"),
                                     F.col("1").alias("q50"), F.col("2").alias("q75"), "max")


def feature_correlation(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are present;
    NULL with fewer than two rows or a constant side.

    Each row becomes one (pair, x, y) row per unordered pair with both
    values present; one grouped aggregation (combined map-side) gives every
    pair's statistics, and the pairs are mirrored afterwards.
    """
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i:]]
    cells = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"),
                               F.col(b).cast("double").alias("y")) for a, b in pairs])
    long = (df.select(F.explode(F.filter(cells, lambda c: c["x"].isNotNull() & c["y"].isNotNull())).alias("c"))
            .select("c.*"))
    agg = long.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("cov"),
                                     F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    valid = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    r = F.when(valid, F.when(F.col("a") == F.col("b"), F.lit(1.0))
               .otherwise(F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))))
    one = agg.select("a", "b", r.alias("r"))
    names = df.sparkSession.createDataFrame([(a, b) for a in features for b in features], "feature_a string, feature_b string")
    both = one.select(F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), "r").unionByName(
        one.filter(F.col("a") != F.col("b")).select(F.col("b").alias("feature_a"), F.col("a").alias("feature_b"), "r"))
    return names.join(both, ["feature_a", "feature_b"], "left")


# Stress scenarios: how each copy of a row changes its features.
STRESS_SCENARIOS = ("spike", "gradual", "subtle", "weak", "noise")


def _unit(seed: int, *cols) -> Column:
    """A reproducible number in [0, 1) from a hash of the seed and columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1_000_003)) / F.lit(1_000_003.0)


def _gauss(seed: int, *cols) -> Column:
    """A reproducible draw from the standard normal distribution."""
    radius = F.sqrt(-2.0 * F.log(F.greatest(_unit(seed, *cols), F.lit(1e-12))))
    return radius * F.cos(2 * math.pi * _unit(seed + 1, *cols))


#: Attacks on telemetry, from obvious to hard to see.
ATTACKS = ("gradual", "adversarial", "weak_signals")


def attack_factor(attack: Column, feature: str, key: Column, seed: int = 42, features: Sequence[str] = FEATURES) -> Column:
    """What an attack multiplies ``feature`` by in the row named by ``key``.

    gradual: request_count by 2 to 3.5 and error_rate by 2 to 4; adversarial:
    two or three features by 1.15 to 1.30 or its inverse; weak_signals: every
    feature by 1.10 to 1.25; noisy: a tenth of relative noise.  Anything else
    leaves the row as it is.
    """
    u = _unit(seed, key, F.lit(feature))
    draws = F.array_sort(F.array(*[F.struct(_unit(seed + 2, key, F.lit(f)).alias("u"), F.lit(f).alias("f")) for f in features]))
    chosen = F.slice(F.transform(draws, lambda d: d["f"]), F.lit(1), 2 + (_unit(seed + 3, key) * 2).cast("int"))
    slight = F.when(_unit(seed + 4, key, F.lit(feature)) < 0.5, 1.15 + 0.15 * u).otherwise(1 / (1.15 + 0.15 * u))
    most = {"request_count": 1.5, "error_rate": 2.0}
    return (F.when((attack == "gradual") & F.lit(feature in most), 2 + most.get(feature, 0.0) * u)
            .when((attack == "adversarial") & F.array_contains(chosen, F.lit(feature)), slight)
            .when(attack == "weak_signals", 1.10 + 0.15 * u)
            .when(attack == "noisy", 1 + 0.1 * _gauss(seed + 5, key, F.lit(feature)))
            .otherwise(F.lit(1.0)))


def attacked(rows: DataFrame, attack: str, key: str, seed: int = 42, features: Sequence[str] = FEATURES) -> DataFrame:
    """``rows`` with their features changed by the attack that column
    ``attack`` names; an error rate stays at most 1 in a gradual one."""
    name = F.col(attack)
    changed = {f: F.col(f).cast("double") * attack_factor(name, f, F.col(key), seed, features) for f in features}
    if "error_rate" in changed:
        changed["error_rate"] = F.when(name == "gradual", F.least(changed["error_rate"], F.lit(1.0))).otherwise(changed["error_rate"])
    return rows.withColumns(changed)


def stress_features(df: DataFrame, key: str, features: Sequence[str] = FEATURES, seed: int = 42,
                    noise: float = 0.1) -> DataFrame:
    """Stress-test copies of a feature table, one per scenario, clipped to
    each feature's observed bounds.

    spike: every feature x 2-3; gradual: x (1 + 0.5 r) with r the row's
    rank share in time; subtle: 2-3 features x 1.15-1.30 or its inverse;
    weak: every feature x 1.10-1.25; noise: x (1 + N(0, noise)) by a
    hashed Box-Muller draw.  Factors come from hashes of (seed, key,
    feature), so a rerun gives the same copies.
    """
    bounds = df.agg(*[F.min(f).alias(f"{f}__lo") for f in features], *[F.max(f).alias(f"{f}__hi") for f in features])
    span = df.agg(F.min("ts").alias("_t0"), F.max("ts").alias("_t1"))
    base = df.crossJoin(F.broadcast(bounds)).crossJoin(F.broadcast(span))
    base = base.withColumn("scenario", F.explode(F.array(*[F.lit(s) for s in STRESS_SCENARIOS])))
    t = F.try_divide(F.unix_micros("ts") - F.unix_micros("_t0"), F.unix_micros("_t1") - F.unix_micros("_t0"))
    # the features with the two or three smallest hashes of the row change in 'subtle'
    n_subtle = 2 + (_unit(seed + 1, F.col(key)) * 2).cast("int")
    draws = F.array_sort(F.array(*[F.struct(_unit(seed + 2, F.col(key), F.lit(f)).alias("u"), F.lit(f).alias("f"))
                                   for f in features]))
    base = base.withColumn("_subtle", F.transform(F.slice(draws, 1, n_subtle), lambda d: d["f"]))
    for f in features:
        u = _unit(seed, F.col(key), F.lit(f))
        subtle_on = F.array_contains("_subtle", f)
        up = _unit(seed + 3, F.col(key), F.lit(f)) < 0.5
        subtle_factor = F.when(up, 1.15 + 0.15 * u).otherwise(1.0 / (1.15 + 0.15 * u))
        u2 = _unit(seed + 4, F.col(key), F.lit(f))
        gauss = F.sqrt(-2.0 * F.log(F.greatest(u, F.lit(1e-12)))) * F.cos(2 * 3.141592653589793 * u2)
        factor = (F.when(F.col("scenario") == "spike", 2.0 + u)
                  .when(F.col("scenario") == "gradual", 1.0 + 0.5 * F.coalesce(t, F.lit(0.0)))
                  .when(F.col("scenario") == "subtle", F.when(subtle_on, subtle_factor).otherwise(F.lit(1.0)))
                  .when(F.col("scenario") == "weak", 1.10 + 0.15 * u)
                  .otherwise(1.0 + noise * gauss))
        val = F.col(f).cast("double") * factor
        base = base.withColumn(f, F.least(F.col(f"{f}__hi").cast("double"),
                                          F.greatest(F.col(f"{f}__lo").cast("double"), val)))
    drop = [f"{f}__lo" for f in features] + [f"{f}__hi" for f in features] + ["_t0", "_t1", "_subtle"]
    return base.drop(*drop)
