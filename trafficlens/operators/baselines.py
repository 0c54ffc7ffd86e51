"""Weak-signal and evasion detectors over per-endpoint window series.

The series has one row per (endpoint, epoch-aligned window) holding
requests, so its size grows with time span and endpoints, not with request
volume; per-endpoint frames over it are bounded by the number of windows.

History rules (rule set B) look only at earlier windows of the same
endpoint.  The latency history skips windows whose mean latency is NULL or
0: the statistics are computed over that filtered series with the current
window included, and every window then takes the statistics of the latest
valid window strictly before it (a ``last(..., ignorenulls)`` over the
full series).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.columns import SEVERITY_RANK
from trafficlens.operators.ordering import running_sums, with_blocks, with_sequence

# Per sensitivity: z threshold, micro-spike rise m, latency multiplier L and
# error threshold e.
SENSITIVITY = {
    "conservative": {"z": 3.0, "m": 0.15, "L": 4.0, "e": 0.35},
    "balanced": {"z": 2.5, "m": 0.10, "L": 2.5, "e": 0.20},
    "high": {"z": 2.0, "m": 0.08, "L": 1.8, "e": 0.12},
}


class LatencyFrame:
    """An endpoint's latest latencies, kept in order of arrival and by size, so
    that a new one costs about the same however many are remembered."""

    def __init__(self, latencies: Iterable[float] = (), size: int = 1000):
        self.size = size
        self.arrived: deque[float] = deque()
        self.sorted: list[float] = []
        for latency in latencies:
            self.add(latency)

    def __len__(self) -> int:
        return len(self.sorted)

    def add(self, latency: float) -> None:
        if len(self) == self.size:
            del self.sorted[bisect_left(self.sorted, self.arrived.popleft())]
        self.arrived.append(latency)
        insort(self.sorted, latency)

    def percentile(self, q: float) -> float:
        """With linear interpolation between the neighbouring values."""
        at = q * (len(self) - 1)
        below = self.sorted[int(at)]
        above = self.sorted[min(int(at) + 1, len(self) - 1)]
        return below + (above - below) * (at - int(at))

    def mean_of(self, newest: int, oldest: int) -> float:
        """Mean of the ``newest``-th to ``oldest``-th latest value, counted from 1."""
        return float(np.mean(list(islice(reversed(self.arrived), newest - 1, oldest))))


_PERCENTILES = "endpoint string, window_start timestamp, p95 double, p99 double"


def _latency_percentiles(valid: DataFrame, max_history: int, block_rows: int = 1 << 16) -> DataFrame:
    """The 95th and 99th percentile of the ``max_history`` latencies up to each
    window.  ``valid`` numbers each endpoint's windows as ``_r``; a long series is
    cut into blocks that start with the latencies they look back to."""
    def slide(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_r")
        frame = LatencyFrame(size=max_history)
        found = []
        for latency in pdf["avg_response_time"]:
            frame.add(latency)
            found.append((frame.percentile(0.95), frame.percentile(0.99)))
        out = pdf[["endpoint", "window_start"]].copy()
        out[["p95", "p99"]] = found
        return out[~pdf["_halo"]]

    columns = valid.select("endpoint", "window_start", "_r", "avg_response_time")
    return with_blocks(columns, "_r", max_history - 1, block_rows).groupBy("endpoint", "_block").applyInPandas(
        slide, _PERCENTILES)


def latency_history(series: DataFrame, max_history: int = 1000,
                    stats: Sequence[str] = ("n", "mean", "std", "p95", "p99", "recent", "older")) -> DataFrame:
    """Adds, per window, statistics of the endpoint's earlier valid
    latencies: ``h_n``, ``h_mean``, ``h_std`` (population), ``h_p95``,
    ``h_p99``, ``h_recent`` (mean of the 20 latest), ``h_older`` (mean of the
    50th to 31st latest).  Only the statistics named in ``stats`` (plus
    ``h_n``) are computed.

    Counts, means and deviations come from running sums (one pass) minus
    the running sums ``max_history`` rows earlier, so their cost does not
    grow with the frame; percentiles come from a frame kept sorted.  Sums are taken of differences to the endpoint's first
    latency, and a frame of equal values has a deviation of exactly 0.
    """
    lat = F.col("avg_response_time")
    valid = series.filter(lat.isNotNull() & (lat != 0))
    vw = Window.partitionBy("endpoint").orderBy("window_start")
    run = vw.rowsBetween(Window.unboundedPreceding, 0)
    valid = (valid.withColumn("_r", F.row_number().over(vw) - 1).withColumn("_first", F.first(lat).over(run))
             .withColumn("_changes", lat != F.lag(lat).over(vw)).withColumn("_d", lat - F.col("_first"))
             .withColumn("_changed", F.last(F.when(F.col("_changes"), F.col("_r")), ignorenulls=True).over(run))
             .withColumn("_c1", F.sum("_d").over(run)).withColumn("_c2", F.sum(F.col("_d") * F.col("_d")).over(run)))

    def back(c, k):
        return F.coalesce(F.lag(c, k).over(vw), F.lit(0.0))

    n = F.least(F.col("_r") + 1, F.lit(max_history))
    s1 = F.col("_c1") - back("_c1", max_history)
    s2 = F.col("_c2") - back("_c2", max_history)
    shift = s1 / n
    constant = F.col("_r") - F.coalesce("_changed", F.lit(0)) + 1 >= n
    mean = F.when(constant, lat).otherwise(F.col("_first") + shift)
    var = F.when(constant, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), s2 / n - shift * shift))
    older_n = F.least(F.col("_r") - 29, F.lit(20))
    exprs = {"n": n, "mean": mean, "std": F.sqrt(var),
             "p95": F.col("p95"), "p99": F.col("p99"),
             "recent": F.col("_first") + (F.col("_c1") - back("_c1", 20)) / F.least(F.col("_r") + 1, F.lit(20)),
             "older": F.when(older_n > 0, F.col("_first") + (back("_c1", 30) - back("_c1", 50)) / older_n)}
    names = ["n"] + [k for k in stats if k != "n"]
    if {"p95", "p99"} & set(names):
        valid = valid.join(_latency_percentiles(valid, max_history), ["endpoint", "window_start"], "left")
    stats_df = valid.select("endpoint", "window_start", F.struct(*[exprs[k].alias(k) for k in names]).alias("_st"))
    joined = series.join(stats_df, ["endpoint", "window_start"], "left")
    prev = F.last("_st", ignorenulls=True).over(vw.rowsBetween(Window.unboundedPreceding, -1))
    out = joined.withColumn("_prev", prev)
    return (out.select("*", *[F.col("_prev")[k].alias(f"h_{k}") for k in names])
            .drop("_st", "_prev")
            .withColumn("h_n", F.coalesce("h_n", F.lit(0))))


def latency_zscore(series: DataFrame, sensitivity: str = "high", min_history: int = 30) -> DataFrame:
    z_at = SENSITIVITY[sensitivity]["z"]
    h = latency_history(series, stats=("mean", "std"))
    lat = F.coalesce(F.col("avg_response_time"), F.lit(0.0))
    z = F.abs(lat - F.col("h_mean")) / F.col("h_std")
    out = h.filter((F.col("h_n") >= min_history) & (F.col("h_std") > 0)).withColumn("z", z).filter(F.col("z") > z_at)
    return out.select("endpoint", "window_start", lat.alias("latency"), F.col("h_mean").alias("baseline_mean"),
                      F.col("h_std").alias("baseline_std"), "z",
                      F.when(F.col("z") > 3, "MEDIUM").otherwise("LOW").alias("severity"),
                      F.least(F.lit(0.95), 0.5 + F.col("z") / 10.0).alias("confidence"))


def latency_outliers(series: DataFrame, min_history: int = 50) -> DataFrame:
    h = latency_history(series, stats=("p95", "p99")).filter(F.col("h_n") >= min_history)
    lat = F.coalesce(F.col("avg_response_time"), F.lit(0.0))
    kind = (F.when(lat > F.col("h_p99"), F.struct(F.lit("extreme_outlier").alias("t"), F.lit("HIGH").alias("s"),
                                                   F.lit(0.85).alias("c")))
            .when(lat > F.col("h_p95"), F.struct(F.lit("moderate_outlier").alias("t"), F.lit("MEDIUM").alias("s"),
                                                  F.lit(0.70).alias("c"))))
    out = h.withColumn("_k", kind).filter(F.col("_k").isNotNull())
    return out.select("endpoint", "window_start", lat.alias("latency"), F.col("h_p95").alias("p95"),
                      F.col("h_p99").alias("p99"), F.col("_k.t").alias("anomaly_type"), F.col("_k.s").alias("severity"),
                      F.col("_k.c").alias("confidence"))


def error_microspikes(series: DataFrame, sensitivity: str = "high", max_history: int = 100,
                      min_history: int = 20) -> DataFrame:
    m = SENSITIVITY[sensitivity]["m"]
    vw = Window.partitionBy("endpoint").orderBy("window_start")
    er = F.col("error_rate")
    h = (series.withColumn("_r", F.row_number().over(vw) - 1)
         .withColumn("_c", F.sum(er).over(vw.rowsBetween(Window.unboundedPreceding, 0))))
    n = F.least(F.col("_r"), F.lit(max_history))
    earlier = F.coalesce(F.lag("_c", 1).over(vw), F.lit(0.0)) - F.coalesce(F.lag("_c", max_history + 1).over(vw),
                                                                            F.lit(0.0))
    h = h.withColumn("_n", n).withColumn("baseline", F.when(n > 0, earlier / n))
    fired = h.filter((F.col("_n") >= min_history) & (er > F.col("baseline") * (1 + m)))
    pct = 100.0 * (er - F.col("baseline")) / (F.col("baseline") + 0.001)
    fired = fired.withColumn("pct", pct)
    return fired.select("endpoint", "window_start", "error_rate", "baseline", "pct",
                        F.when(F.col("pct") > 25, "MEDIUM").otherwise("LOW").alias("severity"),
                        F.least(F.lit(0.80), 0.55 + F.col("pct") / 200.0).alias("confidence"))


def latency_trend(series: DataFrame, min_history: int = 50, rise: float = 0.15) -> DataFrame:
    h = latency_history(series, stats=("recent", "older")).filter(F.col("h_n") >= min_history)
    fired = h.filter(F.col("h_recent") > (1 + rise) * F.col("h_older"))
    return fired.select("endpoint", "window_start", F.col("h_recent").alias("recent_mean"),
                        F.col("h_older").alias("older_mean"),
                        (100.0 * (F.col("h_recent") - F.col("h_older")) / F.col("h_older")).alias("increase_pct"),
                        F.lit("MEDIUM").alias("severity"), F.lit(0.75).alias("confidence"))


EVASION_RULES = (("bot_timing_pattern", "HIGH", 0.78), ("consistent_payload_attack", "MEDIUM", 0.72),
                 ("scanning_pattern", "HIGH", 0.82), ("threshold_evasion", "HIGH", 0.75),
                 ("low_entropy_user_agent", "MEDIUM", 0.68))


def _filtered_frame_stats(seq_df: DataFrame, value: str, keep, rows: int, name: str,
                          stats: dict) -> DataFrame:
    """For every row of a numbered series, statistics over the latest
    ``rows`` rows at or before it whose ``value`` passes ``keep``.

    The kept rows are numbered on their own, their frame statistics are
    computed per block (with the look-back copied in), and every row takes
    the statistics of the latest kept row at or before it: the number of
    kept rows up to it is a running count, which is that kept row's number
    plus one.
    """
    marked = running_sums(seq_df, "seq", {f"_{name}_k": F.when(keep, 1).otherwise(0).cast("long")})
    kept = marked.filter(keep).select(F.col(f"_{name}_k").alias("_kseq"), F.col(value).alias("_v"))
    kept = kept.withColumn("_kseq", F.col("_kseq") - 1)
    blocks = with_blocks(kept, "_kseq", halo=rows - 1)
    w = Window.partitionBy("_block").orderBy("_kseq").rowsBetween(-(rows - 1), 0)
    st = blocks.select("_kseq", "_halo", *[fn(F.col("_v")).over(w).alias(f"{name}_{k}") for k, fn in stats.items()])
    st = st.filter(~F.col("_halo")).drop("_halo")
    out = marked.withColumn("_kseq", F.col(f"_{name}_k") - 1).join(st, "_kseq", "left")
    return out.drop("_kseq", f"_{name}_k")


def evasion_signals(series: DataFrame, sensitivity: str = "high") -> DataFrame:
    """Evasion hits per window (rule set C) over one shared history of all
    endpoints' windows in (window_start, endpoint) order, the current window
    included.

    ``series`` needs avg_response_time, error_rate, payload_mean, mean_gap
    and agent_entropy.
    """
    L, e = SENSITIVITY[sensitivity]["L"], SENSITIVITY[sensitivity]["e"]
    # one row per (endpoint, window): read by several sequence passes, kept once
    seq = with_sequence(series.persist(), ["window_start", "endpoint"]).persist()
    gap_ok = F.coalesce(F.col("mean_gap") > 0, F.lit(False))
    pay_ok = F.coalesce(F.col("payload_mean") > 0, F.lit(False))
    s = _filtered_frame_stats(seq, "mean_gap", gap_ok, 100, "gap", {"n": F.count, "sd": F.stddev_pop})
    s = _filtered_frame_stats(s, "payload_mean", pay_ok, 100, "pay", {"n": F.count, "var": F.var_pop})
    blocks = with_blocks(s, "seq", halo=49)
    w = Window.partitionBy("_block").orderBy("seq").rowsBetween(-49, 0)
    s = (blocks.withColumn("err_n", F.count("error_rate").over(w))
         .withColumn("err_hi", F.count_if(F.col("error_rate") > 0.15).over(w))
         .filter(~F.col("_halo")).drop("_halo", "_block"))
    lat_ratio = F.col("avg_response_time") / (200.0 * L)
    err_ratio = F.col("error_rate") / e
    conds = {
        "bot_timing_pattern": (F.coalesce(F.col("gap_n"), F.lit(0)) >= 10) & (F.col("gap_sd") < 0.1),
        "consistent_payload_attack": (F.coalesce(F.col("pay_n"), F.lit(0)) >= 15) & (F.col("pay_var") < 100),
        "scanning_pattern": (F.col("err_n") >= 10) & (F.col("err_hi") >= 5),
        "threshold_evasion": (lat_ratio > 0.85) & (lat_ratio < 0.98) & (err_ratio > 0.85) & (err_ratio < 0.98),
        "low_entropy_user_agent": F.col("agent_entropy") < 0.8,
    }
    hits = F.filter(F.array(*[F.when(F.coalesce(conds[n], F.lit(False)), F.lit(n)) for n, _, _ in EVASION_RULES]),
                    lambda x: x.isNotNull())
    return s.withColumn("hits", hits).filter(F.size("hits") > 0)


def best_hit(hits_col, table: Sequence[tuple[str, str, float]]):
    """Among hit names, the one with the highest (severity, confidence)."""
    structs = [F.when(F.array_contains(hits_col, n), F.struct(F.lit(SEVERITY_RANK[s]).alias("rank"),
                                                              F.lit(c).alias("confidence"), F.lit(n).alias("type"),
                                                              F.lit(s).alias("severity")))
               for n, s, c in table]
    return F.array_max(F.filter(F.array(*structs), lambda x: x.isNotNull()))


ADAPTIVE_SCHEMA = T.StructType([
    T.StructField("endpoint", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("weak_type", T.StringType()), T.StructField("weak_severity", T.StringType()),
    T.StructField("weak_confidence", T.DoubleType()),
])


def weak_signal_hit(latency: float, error_rate: float, history: LatencyFrame, errors: Sequence[float],
                    z_at: float, m: float) -> tuple[str, str, float] | None:
    """The best weak signal (type, severity, confidence) of one window
    against its endpoint's baselines, or None."""
    hits = []
    if len(history) >= 30 and history.sorted[0] < history.sorted[-1]:
        values = np.fromiter(history.arrived, float, len(history))
        z = abs(latency - values.mean()) / values.std()
        if z > z_at:
            hits.append(("subtle_latency_deviation", "MEDIUM" if z > 3 else "LOW", min(0.95, 0.5 + z / 10)))
    if len(history) >= 50:
        if latency > history.percentile(0.99):
            hits.append(("extreme_outlier", "HIGH", 0.85))
        elif latency > history.percentile(0.95):
            hits.append(("moderate_outlier", "MEDIUM", 0.70))
        if history.mean_of(1, 20) > 1.15 * history.mean_of(31, 50):
            hits.append(("gradual_degradation", "MEDIUM", 0.75))
    eh = np.asarray(errors)
    if len(eh) >= 20 and error_rate > eh.mean() * (1 + m):
        pct = 100 * (error_rate - eh.mean()) / (eh.mean() + 0.001)
        hits.append(("micro_error_spike", "MEDIUM" if pct > 25 else "LOW", min(0.80, 0.55 + pct / 200)))
    return max(hits, key=lambda x: (SEVERITY_RANK[x[1]], x[2]), default=None)


def stored_window_evasion(latency: float, error_rate: float, payloads: Sequence[float], error_rates: Sequence[float],
                          sensitivity: str) -> tuple[str, str, float] | None:
    """The best evasion hit of a stored window, by the rules that its columns
    can answer (it has neither request gaps nor agents).  ``payloads`` and
    ``error_rates`` are the history, this window included."""
    cfg = SENSITIVITY[sensitivity]
    pay, recent = np.asarray(payloads[-100:]), np.asarray(error_rates[-50:])
    near = lambda share: 0.85 < share < 0.98
    fires = {"consistent_payload_attack": len(pay) >= 15 and pay.var() < 100,
             "scanning_pattern": len(recent) >= 10 and (recent > 0.15).sum() >= 5,
             "threshold_evasion": near(latency / (200.0 * cfg["L"])) and near(error_rate / cfg["e"])}
    return max((r for r in EVASION_RULES if fires.get(r[0])), key=lambda r: (SEVERITY_RANK[r[1]], r[2]), default=None)


def _adaptive_fold(pdf: pd.DataFrame, z_at: float, m: float) -> pd.DataFrame:
    """Weak signals of one endpoint's windows in time order, where only
    windows without a hit of either family enter the baselines."""
    latencies = LatencyFrame()
    errors: deque[float] = deque(maxlen=100)
    rows = []
    for r in pdf.sort_values("window_start", kind="stable").itertuples(index=False):
        latency = 0.0 if pd.isna(r.avg_response_time) else float(r.avg_response_time)
        hit = weak_signal_hit(latency, float(r.error_rate), latencies, errors, z_at, m)
        if hit:
            rows.append((r.endpoint, r.window_start, *hit))
        elif not r.evades:
            if latency != 0:
                latencies.add(latency)
            errors.append(float(r.error_rate))
    return pd.DataFrame(rows, columns=[f.name for f in ADAPTIVE_SCHEMA.fields])


def adaptive_detection(series: DataFrame, evasion: DataFrame, sensitivity: str = "high") -> DataFrame:
    """Weak-signal detection with feedback (only windows that neither family
    flags enter the baselines), combined with evasion hits.

    Whether a window enters the baseline depends on the results for earlier
    windows, so no frame expresses it: each endpoint's window series is
    folded in order by a grouped pandas function.  The best hit per family
    is chosen by (severity, confidence); between the families by confidence,
    a tie going to the weak-signal hit.
    """
    cfg = SENSITIVITY[sensitivity]
    keys = ["endpoint", "window_start"]
    ev = evasion.select(*keys, best_hit(F.col("hits"), EVASION_RULES).alias("_e"))
    flagged = (series.select(*keys, "avg_response_time", "error_rate")
               .join(ev.select(*keys, F.lit(True).alias("evades")), keys, "left").fillna(False, ["evades"]))
    weak = flagged.groupBy("endpoint").applyInPandas(lambda pdf: _adaptive_fold(pdf, cfg["z"], cfg["m"]), ADAPTIVE_SCHEMA)
    both = weak.join(ev, keys, "full_outer")
    take_weak = F.col("_e").isNull() | (F.col("weak_confidence").isNotNull()
                                        & (F.col("weak_confidence") >= F.col("_e.confidence")))
    return both.select(
        "endpoint", "window_start",
        F.when(take_weak, F.lit("weak_signal")).otherwise(F.lit("adversarial")).alias("family"),
        F.when(take_weak, F.col("weak_type")).otherwise(F.col("_e.type")).alias("anomaly_type"),
        F.when(take_weak, F.col("weak_severity")).otherwise(F.col("_e.severity")).alias("severity"),
        F.when(take_weak, F.col("weak_confidence")).otherwise(F.col("_e.confidence")).alias("confidence"),
        (F.col("weak_type").isNotNull() & F.col("_e").isNotNull()).alias("both_families"))
