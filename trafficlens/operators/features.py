"""Traffic features of request windows (counts, errors, latency, payload,
endpoint repetition, status entropy) and the attack evidence of a window.

Entropy and repetition need counts per value.  Rather than collecting a
window's rows, requests are first aggregated to one row per (window,
endpoint, method, status, tag, ip) — with map-side partial aggregation, so a
burst in one window never lands whole in one task — and a single
``groupingSets`` pass then yields the per-value counts that the final
per-window aggregation folds into features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.columns import MICROS, entropy_from_counts, is_error, safe_div, tumble_start
from trafficlens.operators.ordering import with_sequence

# Tokens whose presence in a window's query strings counts as SQL or XSS
# evidence, matched case-insensitively as substrings.
SQL_TOKENS = ("'", "or", "and", "select", "drop", "union", "--", "admin")
XSS_TOKENS = ("<script>", "<img", "javascript:", "<iframe", "onerror=", "onload=")

FEATURE_COLUMNS = ("req_count", "error_rate", "avg_response_time", "max_response_time", "payload_mean",
                   "unique_endpoints", "repeat_rate", "status_entropy")

_DIMS = ("endpoint", "method", "status_code", "malicious_pattern", "ip_address")


def window_profile(df: DataFrame, keys: Sequence[str], sql_tokens: Sequence[str] = SQL_TOKENS,
                   xss_tokens: Sequence[str] = XSS_TOKENS) -> DataFrame:
    """One row per distinct ``keys`` value with traffic features and attack
    evidence of its requests.

    Output: keys, the F8 features (``FEATURE_COLUMNS``), ``endpoint`` and
    ``method`` (commonest, ties to the smallest string, NULL not counted),
    ``malicious_pattern`` (commonest non-NULL tag), ``sql_tokens`` and
    ``xss_tokens`` (how many different tokens occur in any query string),
    ``total_request_count`` (sum of ``request_count``, NULL counting 1) and
    ``unique_ips``.
    """
    return finish_profile(profile_parts(df, keys, sql_tokens, xss_tokens), keys, len(sql_tokens), len(xss_tokens))


def profile_parts(df: DataFrame, keys: Sequence[str], sql_tokens: Sequence[str] = SQL_TOKENS,
                  xss_tokens: Sequence[str] = XSS_TOKENS) -> DataFrame:
    """First level: one row per (keys, endpoint, method, status, tag, ip)
    with partial sums.  Also usable as a streaming aggregation."""
    keys = list(keys)
    q = F.lower(F.coalesce(F.col("query_params"), F.lit("")))
    return df.groupBy(*keys, *_DIMS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_error("status_code")).alias("errors"),
        F.sum("response_time_ms").alias("lat_sum"),
        F.count("response_time_ms").alias("lat_cnt"),
        F.max("response_time_ms").alias("lat_max"),
        F.sum("payload_size").alias("pay_sum"),
        F.count("payload_size").alias("pay_cnt"),
        F.sum(F.coalesce(F.col("request_count"), F.lit(1))).alias("rc_sum"),
        *[F.max(q.contains(t).cast("int")).alias(f"sql_{i}") for i, t in enumerate(sql_tokens)],
        *[F.max(q.contains(t).cast("int")).alias(f"xss_{i}") for i, t in enumerate(xss_tokens)],
    )


def finish_profile(level1: DataFrame, keys: Sequence[str], n_sql: int = len(SQL_TOKENS),
                   n_xss: int = len(XSS_TOKENS)) -> DataFrame:
    """Fold first-level parts into one feature row per ``keys`` value."""
    keys = list(keys)
    token_cols = [f"sql_{i}" for i in range(n_sql)] + [f"xss_{i}" for i in range(n_xss)]
    sets = [keys] + [keys + [d] for d in _DIMS]
    level2 = level1.groupingSets(sets, *keys, *_DIMS).agg(
        F.sum("n").alias("cnt"),
        F.sum("errors").alias("errors"), F.sum("lat_sum").alias("lat_sum"), F.sum("lat_cnt").alias("lat_cnt"),
        F.max("lat_max").alias("lat_max"), F.sum("pay_sum").alias("pay_sum"), F.sum("pay_cnt").alias("pay_cnt"),
        F.sum("rc_sum").alias("rc_sum"), *[F.max(c).alias(c) for c in token_cols],
        *[F.grouping(d).alias(f"g_{d}") for d in _DIMS],
    )
    total = sum(F.col(f"g_{d}") for d in _DIMS) == len(_DIMS)

    def dim(d):
        return F.col(f"g_{d}") == 0

    def value_row(d):
        return dim(d) & F.col(d).isNotNull()

    c = F.col("cnt")
    commonest = {d: F.min_by(F.col(d), F.when(value_row(d), F.struct((-c).alias("k"), F.col(d).alias("v"))))
                 for d in ("endpoint", "method", "malicious_pattern")}
    out = level2.groupBy(*keys).agg(
        F.max(F.when(total, c)).alias("req_count"),
        F.max(F.when(total, F.col("errors"))).alias("_errors"),
        F.max(F.when(total, F.col("lat_sum"))).alias("_lat_sum"),
        F.max(F.when(total, F.col("lat_cnt"))).alias("_lat_cnt"),
        F.max(F.when(total, F.col("lat_max"))).alias("max_response_time"),
        F.max(F.when(total, F.col("pay_sum"))).alias("_pay_sum"),
        F.max(F.when(total, F.col("pay_cnt"))).alias("_pay_cnt"),
        F.max(F.when(total, F.col("rc_sum"))).alias("total_request_count"),
        *[F.max(F.when(total, F.col(t))).alias(t) for t in token_cols],
        F.count(F.when(value_row("endpoint"), 1)).alias("unique_endpoints"),
        F.count(F.when(value_row("endpoint") & (c > 1), 1)).alias("_repeated"),
        F.sum(F.when(value_row("status_code"), c)).alias("_status_n"),
        F.sum(F.when(value_row("status_code"), c * F.log(c.cast("double")))).alias("_status_s"),
        F.count(F.when(value_row("ip_address"), 1)).alias("unique_ips"),
        *[commonest[d].alias(d) for d in commonest],
    )
    sql_count = sum(F.coalesce(F.col(f"sql_{i}"), F.lit(0)) for i in range(n_sql))
    xss_count = sum(F.coalesce(F.col(f"xss_{i}"), F.lit(0)) for i in range(n_xss))
    return out.select(
        *keys,
        F.col("req_count").cast("long").alias("req_count"),
        (F.col("_errors") / F.col("req_count")).alias("error_rate"),
        safe_div("_lat_sum", "_lat_cnt", None).alias("avg_response_time"),
        F.col("max_response_time"),
        safe_div("_pay_sum", "_pay_cnt", None).cast("double").alias("payload_mean"),
        F.col("unique_endpoints").cast("long").alias("unique_endpoints"),
        safe_div("_repeated", "unique_endpoints", 0.0).alias("repeat_rate"),
        entropy_from_counts("_status_n", "_status_s").alias("status_entropy"),
        "endpoint", "method", "malicious_pattern",
        sql_count.cast("int").alias("sql_tokens"),
        xss_count.cast("int").alias("xss_tokens"),
        F.col("total_request_count").cast("long").alias("total_request_count"),
        F.col("unique_ips").cast("long").alias("unique_ips"),
    )


def window_features(requests: DataFrame, window_seconds: int = 60, per_endpoint: bool = False) -> DataFrame:
    """Features of every non-empty epoch-aligned window, per mode.

    ``requests`` carries a ``mode`` column.  With ``per_endpoint`` the
    windows are split by endpoint as well.
    """
    keys = ["mode", "window_start"] + (["endpoint_key"] if per_endpoint else [])
    df = requests.withColumn("window_start", tumble_start("ts", window_seconds))
    if per_endpoint:
        df = df.withColumn("endpoint_key", F.col("endpoint"))
    prof = window_profile(df, keys)
    cols = keys + list(FEATURE_COLUMNS) + ["endpoint", "method"]
    return prof.select(*cols)


def hopping_windows(requests: DataFrame, size_seconds: int = 60, slide_seconds: int = 30) -> DataFrame:
    """Assign each request to the hopping windows that hold it.

    Window k is [t0 + k*slide, t0 + k*slide + size) with t0 the earliest
    request; only windows ending at or before the latest request exist.
    Adds ``k`` and ``window_start`` (a request appears once per window).
    """
    bounds = requests.agg(F.min("ts").alias("_t0"), F.max("ts").alias("_t1"))
    size, slide = size_seconds * MICROS, slide_seconds * MICROS
    per = -(-size // slide)  # windows a request can fall in
    df = requests.crossJoin(F.broadcast(bounds))
    off = F.unix_micros("ts") - F.unix_micros("_t0")
    last_k = F.floor(off / F.lit(slide)).cast("long")
    ks = F.sequence(F.greatest(last_k - F.lit(per - 1), F.lit(0).cast("long")), last_k)
    df = df.withColumn("k", F.explode(ks))
    start_us = F.unix_micros("_t0") + F.col("k") * F.lit(slide)
    df = df.filter((off < (F.col("k") * F.lit(slide) + F.lit(size)))
                   & (start_us + F.lit(size) <= F.unix_micros("_t1")))
    return df.withColumn("window_start", F.timestamp_micros(start_us)).drop("_t0", "_t1")


def hopping_features(requests: DataFrame, size_seconds: int = 60, slide_seconds: int = 30) -> DataFrame:
    """Traffic features of hopping windows anchored at the first request."""
    df = hopping_windows(requests, size_seconds, slide_seconds)
    prof = window_profile(df, ["k", "window_start"])
    return prof.select("k", "window_start", *FEATURE_COLUMNS, "endpoint", "method")


def failure_label(error_rate="error_rate", latency="avg_response_time",
                  max_error_rate: float = 0.3, max_latency: float = 800.0):
    """1 when the error rate is above 0.3 or mean latency above 800 ms."""
    return ((F.coalesce(F.col(error_rate) > max_error_rate, F.lit(False)))
            | (F.coalesce(F.col(latency) > max_latency, F.lit(False)))).cast("int")


def next_window_labels(windows: DataFrame, order_col: str = "window_start") -> DataFrame:
    """Each window's failure label and the label of the next window in order.

    The last window has no successor and is dropped.  The order is numbered
    with ``with_sequence`` so no window function runs in a single task.
    """
    labelled = windows.withColumn("failure", failure_label())
    seq = with_sequence(labelled, [order_col], seq_col="_wseq")
    nxt = seq.select((F.col("_wseq") - 1).alias("_wseq"), F.col("failure").alias("next_failure"))
    return seq.join(nxt, on="_wseq", how="inner").drop("_wseq")


def per_endpoint_series(requests: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Per endpoint and epoch-aligned window: mean latency, error rate,
    request count, mean payload, and the window's first and last request."""
    df = requests.withColumn("window_start", tumble_start("ts", window_seconds))
    return df.groupBy("endpoint", "window_start").agg(
        F.count(F.lit(1)).alias("req_count"),
        F.avg("response_time_ms").alias("avg_response_time"),
        (F.count_if(is_error("status_code")) / F.count(F.lit(1))).alias("error_rate"),
        F.avg("payload_size").alias("payload_mean"),
    )


def window_gap_stats(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean gap in seconds between consecutive requests of a window, ordered
    by (ts, id); NULL for a window with fewer than two requests.

    The mean of consecutive gaps telescopes to (last - first) / (n - 1),
    so no per-row ordering is needed.
    """
    return requests.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"),
    ).select(*keys, F.when(F.col("_n") >= 2,
                           (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(float(MICROS))
                           / (F.col("_n") - 1)).alias("mean_gap"))


def agent_entropy(requests: DataFrame, keys: Sequence[str], agent_col: str = "user_agent",
                  null_as_value: bool = True) -> DataFrame:
    """-sum p log2 p over the user agents of each group (two-level counts)."""
    df = requests
    if not null_as_value:
        df = df.filter(F.col(agent_col).isNotNull())
    counts = df.groupBy(*keys, agent_col).agg(F.count(F.lit(1)).alias("_c"))
    agg = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"), F.sum(F.col("_c") * F.log2(F.col("_c"))).alias("_s"))
    return agg.select(*keys, entropy_from_counts("_n", "_s", log=F.log2).alias("agent_entropy"))
