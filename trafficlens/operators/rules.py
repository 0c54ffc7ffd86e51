"""Rule-based detectors over window and behaviour features.

* ``detect_attacks``: five attack rules per traffic window (rule set A) with
  the primary hit, confidence, failure probability and impact.
* ``behaviour_rules``: weighted alerts on last-N behaviour features.
* ``heuristic_score``: four-rule score on per-client behaviour features.
* ``root_cause``: cause, confidence and conditions met of an anomaly window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.columns import clip

# Per severity: share of confidence that becomes failure probability, and
# the base impact.
FAILURE_FACTOR = {"CRITICAL": 0.85, "HIGH": 0.60, "MEDIUM": 0.35, "LOW": 0.10}
IMPACT_BASE = {"CRITICAL": 0.75, "HIGH": 0.55, "MEDIUM": 0.35, "LOW": 0.15}


def _by_severity(sev: Column, table: dict) -> Column:
    expr = F.lit(None).cast("double")
    for word, value in table.items():
        expr = F.when(sev == word, F.lit(value)).otherwise(expr)
    return expr


def failure_probability(severity: Column, confidence: Column) -> Column:
    """Chance that a window with a hit of this severity fails."""
    return confidence * _by_severity(severity, FAILURE_FACTOR)


def attack_impact(severity: Column, requests: Column, error_rate: Column, latency: Column) -> Column:
    """Impact (0 to 1) of a hit: by severity, more with volume, errors and slowness."""
    return F.least(F.lit(1.0), _by_severity(severity, IMPACT_BASE)
                   * F.least(F.lit(1.3), 1.0 + requests.cast("double") / 200.0)
                   * (1.0 + F.least(F.lit(0.3), F.coalesce(error_rate, F.lit(0.0))))
                   * (1.0 + F.least(F.lit(0.2), F.coalesce(latency, F.lit(0.0)) / 1000.0)))


def _attack_hits(tag: Column, sql_k: Column, xss_k: Column, rows: Column, ips: Column, total_rc: Column,
                 failed_logins: Column, auth_failures: Column) -> list[tuple[str, str, Column, Column]]:
    """(type, severity, fires, confidence) for each rule."""
    r = total_rc.cast("double")
    return [
        ("sql_injection", "CRITICAL", (tag == "SQL_INJECTION") | (sql_k > 3),
         F.when(tag == "SQL_INJECTION", F.lit(0.95)).otherwise(F.least(F.lit(0.85), 0.5 + 0.1 * sql_k))),
        ("ddos_attack", "CRITICAL", (r > 200) | ((rows > 100) & (ips > 50)),
         F.least(F.lit(0.95), 0.65 + 0.2 * (r / 200.0 - 1.0))),
        ("brute_force", "CRITICAL", (tag == "BRUTE_FORCE") | (failed_logins >= 5),
         F.when(tag == "BRUTE_FORCE", F.lit(0.93)).otherwise(F.least(F.lit(0.88), 0.55 + 0.07 * failed_logins))),
        ("xss_attack", "HIGH", (tag == "XSS_ATTACK") | (xss_k > 2),
         F.when(tag == "XSS_ATTACK", F.lit(0.90)).otherwise(F.least(F.lit(0.80), 0.5 + 0.15 * xss_k))),
        ("unauthorized_access", "HIGH", (tag == "UNAUTHORIZED_ACCESS") | (auth_failures >= 3),
         F.when(tag == "UNAUTHORIZED_ACCESS", F.lit(0.87)).otherwise(F.least(F.lit(0.82), 0.5 + 0.12 * auth_failures))),
    ]


def detect_attacks(windows: DataFrame, failed_logins: str | None = None, auth_failures: str | None = None,
                   flagged_only: bool = True) -> DataFrame:
    """Apply the attack rules to window profiles.

    Needs the columns of ``window_profile``.  Failed-login and auth-failure
    counts are optional columns (0 when not given).  Adds ``all_types``
    (every hit in rule order), the primary ``anomaly_type`` (first hit among
    the most severe), ``severity``, ``confidence``, ``risk_score`` (100 x
    confidence), ``priority``, ``failure_probability`` and ``impact_score``.
    A window without a hit gets LOW and zeros, and is dropped when
    ``flagged_only``.
    """
    tag = F.col("malicious_pattern")
    fl = F.col(failed_logins) if failed_logins else F.lit(0)
    af = F.col(auth_failures) if auth_failures else F.lit(0)
    hits = _attack_hits(tag, F.col("sql_tokens"), F.col("xss_tokens"), F.col("req_count"), F.col("unique_ips"),
                        F.col("total_request_count"), fl, af)
    hit_structs = [F.when(F.coalesce(fires, F.lit(False)),
                          F.struct(F.lit(name).alias("type"), F.lit(sev).alias("severity"),
                                   conf.cast("double").alias("confidence")))
                   for name, sev, fires, conf in hits]
    df = windows.withColumn("_hits", F.filter(F.array(*hit_structs), lambda h: h.isNotNull()))
    # rules are listed most severe first, so the first hit is the primary one
    primary = F.try_element_at(F.col("_hits"), F.lit(1))
    sev = F.coalesce(primary["severity"], F.lit("LOW"))
    conf = F.coalesce(primary["confidence"], F.lit(0.0))
    impact = attack_impact(sev, F.col("req_count"), F.col("error_rate"), F.col("avg_response_time"))
    out = (df.withColumn("all_types", F.transform("_hits", lambda h: h["type"]))
           .withColumn("anomaly_type", primary["type"])
           .withColumn("severity", sev)
           .withColumn("confidence", conf)
           .withColumn("risk_score", conf * 100.0)
           .withColumn("priority", sev)
           .withColumn("failure_probability", F.when(primary.isNull(), F.lit(0.0))
                       .otherwise(failure_probability(sev, conf)))
           .withColumn("impact_score", F.when(primary.isNull(), F.lit(0.0)).otherwise(impact))
           .drop("_hits"))
    if flagged_only:
        out = out.filter(F.col("anomaly_type").isNotNull())
    return out


# Behaviour alerts on last-N features, in order: (name, weight).
BEHAVIOUR_ALERTS = (("RATE_SPIKE", 0.3), ("ERROR_BURST", 0.4), ("BOT_PATTERN", 0.3),
                    ("LARGE_PAYLOAD", 0.2), ("ENDPOINT_SCAN", 0.25))


def behaviour_rules(features: DataFrame) -> DataFrame:
    """Adds ``score`` (sum of fired weights, at most 1) and ``alerts``."""
    conds = {
        "RATE_SPIKE": F.col("request_rate") > 15,
        "ERROR_BURST": F.col("error_rate") > 0.5,
        "BOT_PATTERN": (F.col("user_agent_entropy") < 0.1) & (F.col("repeated_parameter_ratio") > 0.7),
        "LARGE_PAYLOAD": F.col("avg_payload_size") > 5000,
        "ENDPOINT_SCAN": F.col("unique_endpoint_count") > 20,
    }
    fired = {name: F.coalesce(conds[name], F.lit(False)) for name, _ in BEHAVIOUR_ALERTS}
    score = sum(F.when(fired[name], F.lit(w)).otherwise(F.lit(0.0)) for name, w in BEHAVIOUR_ALERTS)
    alerts = F.filter(F.array(*[F.when(fired[name], F.lit(name)) for name, _ in BEHAVIOUR_ALERTS]),
                      lambda a: a.isNotNull())
    return features.withColumn("score", F.least(F.lit(1.0), score)).withColumn("alerts", alerts)


def heuristic_score(features: DataFrame, rate="request_rate", errors="error_rate", latency="avg_response_time",
                    endpoints="unique_endpoint_count", out: str = "score") -> DataFrame:
    """0.3 rate > 50, 0.3 errors > 0.3, 0.2 latency > 500, 0.2 fewer than 3
    endpoints; clipped to [0, 1]."""
    parts = [(F.col(rate) > 50, 0.3), (F.col(errors) > 0.3, 0.3), (F.col(latency) > 500, 0.2),
             (F.col(endpoints) < 3, 0.2)]
    score = sum(F.when(F.coalesce(c, F.lit(False)), F.lit(w)).otherwise(F.lit(0.0)) for c, w in parts)
    return features.withColumn(out, clip(score))


ROOT_CAUSE_CONDITIONS = ("latency_bottleneck", "backend_instability", "traffic_surge", "abuse_bot")


def root_cause(windows: DataFrame, bot_cluster: int = 2) -> DataFrame:
    """Root cause, confidence and the conditions met (rule set D)."""
    e = F.when(F.col("error_rate") > 1, F.col("error_rate") / 100.0).otherwise(F.col("error_rate"))
    lat = F.col("avg_response_time")
    rep = F.col("repeat_rate")
    n = F.col("req_count")
    cond = {
        "latency_bottleneck": F.coalesce((lat > 800) & (e < 0.3), F.lit(False)),
        "backend_instability": F.coalesce(e >= 0.3, F.lit(False)),
        "traffic_surge": F.coalesce(n >= 10, F.lit(False)),
        "abuse_bot": F.coalesce(rep > 0.7, F.lit(False)) | F.coalesce(F.col("usage_cluster") == bot_cluster,
                                                                        F.lit(False)),
    }
    met = F.filter(F.array(*[F.when(cond[c], F.lit(c)) for c in ROOT_CAUSE_CONDITIONS]), lambda x: x.isNotNull())
    count = sum(cond[c].cast("int") for c in ROOT_CAUSE_CONDITIONS)
    b = F.when(F.coalesce(rep > 0.7, F.lit(False)), rep).otherwise(F.lit(0.9))
    cause = (F.when(count >= 3, F.struct(F.lit("System Overload").alias("c"), F.lit(0.95).alias("p")))
             .when(cond["backend_instability"],
                   F.struct(F.lit("Backend Instability").alias("c"),
                            (0.85 + F.least(0.3 * (e - 0.3), F.lit(0.10))).alias("p")))
             .when(cond["abuse_bot"], F.struct(F.lit("Abuse/Bot Activity").alias("c"),
                                               (0.80 + F.least(0.15 * b, F.lit(0.15))).alias("p")))
             .when(cond["latency_bottleneck"], F.struct(F.lit("Latency Bottleneck").alias("c"),
                                                        (0.75 + F.least((lat - 800) / 2000.0, F.lit(0.15))).alias("p")))
             .when(cond["traffic_surge"], F.struct(F.lit("Traffic Surge").alias("c"),
                                                   (0.70 + F.least(0.05 * (n / 5.0 - 2), F.lit(0.20))).alias("p")))
             .otherwise(F.struct(F.lit("Unknown Anomaly").alias("c"), F.lit(0.50).alias("p"))))
    return (windows.withColumn("_rc", cause)
            .withColumn("root_cause", F.col("_rc.c"))
            .withColumn("confidence", F.col("_rc.p").cast("double"))
            .withColumn("conditions_met", met)
            .drop("_rc"))
