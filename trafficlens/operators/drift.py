"""Distribution drift between a reference sample and current samples:
two-sample Kolmogorov-Smirnov statistic and asymptotic p-value, the
Wasserstein distance (area between the empirical CDFs), and moments.

The empirical CDFs come from counts per distinct value and cumulative sums
in value order (``with_sequence`` + ``running_sums``), so no feature's
values are ever gathered in one place.  Current samples may carry group
columns (a day, a micro-batch): every group is compared with the same
reference.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.ordering import running_sums, with_sequence


def long_form(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., feature, value) rows, NULL values included."""
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return (df.select(*keep, F.explode(arr).alias("_fv"))
            .select(*keep, F.col("_fv.feature").alias("feature"), F.col("_fv.value").alias("value")))


def kolmogorov_sf(z: Column, terms: int = 12) -> Column:
    """P(K > z) for the Kolmogorov distribution (the limit of sqrt(n) D)."""
    small = F.lit(0.0)
    for k in range(1, terms + 1):
        small = small + F.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8.0 * z * z))
    cdf_small = F.lit(math.sqrt(2 * math.pi)) / z * small
    large = F.lit(0.0)
    for k in range(1, terms + 1):
        large = large + (2.0 * (-1) ** (k - 1)) * F.exp(-2.0 * k * k * z * z)
    return (F.when(z <= 0, F.lit(1.0)).when(z < 1.18, 1.0 - cdf_small)
            .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), large))))


def drift_stats(reference: DataFrame, current: DataFrame, group_cols: Sequence[str] = (),
                alpha: float = 0.05, keep: bool = False) -> DataFrame:
    """Compare long-form ``current`` (group_cols..., feature, value) with
    long-form ``reference`` (feature, value), per group and feature.  A
    feature that is NULL throughout a group gives a row without drift.

    With ``keep`` the table of distinct values, read by several passes, is
    persisted (it spills to disk); per-batch callers leave it off."""
    g = list(group_cols)
    keys = g + ["feature"]
    groups = current.select(*keys).distinct()
    reference, current = reference.filter("value IS NOT NULL"), current.filter("value IS NOT NULL")
    ref_counts = reference.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rc"))
    cur_counts = current.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cc"))
    # every group meets every reference value of its features
    ref_g = groups.join(ref_counts, "feature")
    both = ref_g.join(cur_counts, keys + ["value"], "full_outer").fillna(0, subset=["rc", "cc"])
    if keep:
        both = both.persist()
    totals = both.groupBy(*keys).agg(F.sum("rc").alias("n"), F.sum("cc").alias("m"))
    seq = with_sequence(both, ["value"], keys)
    seq = running_sums(seq, "seq", {"_cr": F.col("rc"), "_cc": F.col("cc")}, keys)
    seq = seq.join(totals, keys)
    gap = F.abs(F.try_divide(F.col("_cr"), F.col("n")) - F.try_divide(F.col("_cc"), F.col("m")))
    seq = seq.withColumn("_gap", gap)
    nxt = seq.select(*keys, (F.col("seq") - 1).alias("seq"), F.col("value").alias("_next"))
    seq = seq.join(nxt, keys + ["seq"], "left")
    per = seq.groupBy(*keys).agg(
        F.max("n").alias("reference_n"), F.max("m").alias("current_n"), F.max("_gap").alias("_d"),
        F.sum(F.coalesce((F.col("_next") - F.col("value")) * F.col("_gap"), F.lit(0.0))).alias("_w"))
    empty = (F.col("reference_n") == 0) | (F.col("current_n") == 0)
    d = F.when(empty, F.lit(0.0)).otherwise(F.col("_d"))
    en = F.col("reference_n") * F.col("current_n") / (F.col("reference_n") + F.col("current_n"))
    p = F.when(empty, F.lit(1.0)).otherwise(kolmogorov_sf(F.sqrt(en) * d))
    per = per.select(*keys, d.alias("ks_statistic"), p.alias("p_value"), (p < alpha).alias("drift"),
                     F.when(empty, F.lit(0.0)).otherwise(F.col("_w")).alias("wasserstein"),
                     "reference_n", "current_n")
    ref_m = reference.groupBy("feature").agg(F.avg("value").alias("reference_mean"),
                                             F.stddev_pop("value").alias("reference_std"))
    cur_m = current.groupBy(*keys).agg(F.avg("value").alias("current_mean"), F.stddev_pop("value").alias("current_std"))
    # neither side may have a value of a feature
    per = groups.join(per, keys, "left").fillna({"ks_statistic": 0.0, "p_value": 1.0, "drift": False, "wasserstein": 0.0,
                                                 "reference_n": 0, "current_n": 0})
    out = per.join(ref_m, "feature", "left").join(cur_m, keys, "left")
    return out.withColumn("mean_shift", F.col("current_mean") - F.col("reference_mean"))


DRIFT_COLUMNS = ["feature", "ks_statistic", "p_value", "drift", "wasserstein", "reference_mean", "current_mean",
                 "reference_std", "current_std", "mean_shift", "reference_n", "current_n"]


def drift_report(reference_rows: DataFrame, current_rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature; a feature absent from one side still gets a row
    (ks 0, p 1, wasserstein 0, NULL moments on that side)."""
    ref = long_form(reference_rows, features)
    cur = long_form(current_rows, features)
    stats = drift_stats(ref, cur, keep=True)
    names = reference_rows.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)],
                                                        "feature string, _i int")
    out = names.join(stats, "feature", "left")
    ref_n = ref.groupBy("feature").agg(F.count("value").alias("_rn"))
    out = out.join(ref_n, "feature", "left")
    ref_m = ref.groupBy("feature").agg(F.avg("value").alias("_rm"), F.stddev_pop("value").alias("_rs"))
    out = out.join(ref_m, "feature", "left")
    missing = F.col("ks_statistic").isNull()
    return out.orderBy("_i").select(
        "feature", F.coalesce("ks_statistic", F.lit(0.0)).alias("ks_statistic"),
        F.coalesce("p_value", F.lit(1.0)).alias("p_value"), F.coalesce("drift", F.lit(False)).alias("drift"),
        F.coalesce("wasserstein", F.lit(0.0)).alias("wasserstein"),
        F.when(missing, F.col("_rm")).otherwise(F.col("reference_mean")).alias("reference_mean"),
        "current_mean", F.when(missing, F.col("_rs")).otherwise(F.col("reference_std")).alias("reference_std"),
        "current_std", "mean_shift",
        F.coalesce("reference_n", "_rn", F.lit(0)).cast("long").alias("reference_n"),
        F.coalesce("current_n", F.lit(0)).cast("long").alias("current_n"))


def drift_summary(checks: DataFrame) -> DataFrame:
    """Checks, drifts and drift rate per feature; the most drifted feature
    (ties to the smallest name); the overall drift rate."""
    per = checks.groupBy("feature").agg(F.count(F.lit(1)).alias("checks"), F.count_if(F.col("drift")).alias("drifts"))
    overall = per.agg((F.sum("drifts") / F.sum("checks")).alias("overall_rate"),
                      F.min_by("feature", F.struct((-F.col("drifts")).alias("d"), F.col("feature").alias("f")))
                      .alias("_top"))
    return per.crossJoin(overall).select(
        "feature", "checks", "drifts", (F.col("drifts") / F.col("checks")).alias("drift_rate"),
        (F.col("feature") == F.col("_top")).alias("most_drifted"), "overall_rate")
