"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# Severity words and their ranks, most severe first.
SEVERITY_RANK = {"CRITICAL": 4, "HIGH": 3, "MEDIUM": 2, "LOW": 1}

# The six endpoints the gateway monitors.
MONITORED_ENDPOINTS = ("/login", "/payment", "/search", "/profile", "/signup", "/logout")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tumble_start(ts, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    us = F.unix_micros(col(ts))
    size = F.lit(seconds * MICROS)
    return F.timestamp_micros(us - F.pmod(us, size))


def micros_between(later, earlier) -> Column:
    return F.unix_micros(col(later)) - F.unix_micros(col(earlier))


def seconds_between(later, earlier) -> Column:
    return micros_between(later, earlier) / F.lit(float(MICROS))


def severity_rank(c) -> Column:
    expr = F.lit(None).cast("int")
    for word, rank in SEVERITY_RANK.items():
        expr = F.when(col(c) == word, F.lit(rank)).otherwise(expr)
    return expr


def safe_div(num, den, default=0.0) -> Column:
    """num / den, or ``default`` when den is 0 or NULL."""
    d = col(den)
    return F.when(d.isNull() | (d == 0), F.lit(default)).otherwise(col(num) / d)


def clip(c, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Clip to [lo, hi], keeping NULL as NULL (``least`` alone would turn
    NULL into ``hi``)."""
    x = col(c)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.lit(lo), F.least(F.lit(hi), x)))


def is_error(status) -> Column:
    """A request failed when its status is 400 or above; NULL is no error."""
    return F.coalesce(col(status) >= 400, F.lit(False))


def entropy_from_counts(total, sum_c_log_c, log=F.log) -> Column:
    """-sum p log p given N = sum of counts and S = sum c log c:
    log N - S / N, and 0 for no counts."""
    n = col(total)
    return F.when(n.isNull() | (n <= 0), F.lit(0.0)).otherwise(log(n) - col(sum_c_log_c) / n)


def log2(c) -> Column:
    return F.log2(col(c))
