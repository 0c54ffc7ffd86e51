"""Response playbook lookups: steps for an anomaly type and severity with
fallbacks, actions for a root cause, and ranked suggestions.

The playbook is a small fixed dimension.  Fallbacks are resolved once per
distinct (type, severity) or (cause, conditions) of the input, a table
bounded by the playbook's own size, which is then joined to the anomalies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.columns import severity_rank

# Which cause each root-cause condition names.
CONDITION_CAUSE = {"latency_bottleneck": "Latency Bottleneck", "backend_instability": "Backend Instability",
                   "traffic_surge": "Traffic Surge", "abuse_bot": "Abuse/Bot Activity"}


def _clean(playbook: DataFrame) -> DataFrame:
    return playbook.dropDuplicates(["kind", "anomaly_type", "severity", "step"])


def resolve_steps(playbook: DataFrame, keys: DataFrame, max_steps: int = 5) -> DataFrame:
    """For each (anomaly_type, sev) in ``keys``: the steps with the
    fallback that produced them ('exact', 'type' or 'generic')."""
    pb = _clean(playbook)
    anomaly_rows = pb.filter(F.col("kind") == "anomaly")
    generic = pb.filter(F.col("kind") == "generic").select(F.col("severity").alias("sev"), "step", "category", "action",
                                                           "detail", "priority")
    exact = (keys.join(anomaly_rows.withColumnRenamed("severity", "sev"), ["anomaly_type", "sev"])
             .withColumn("fallback", F.lit("exact")))
    top_sev = (anomaly_rows.withColumn("_r", severity_rank("severity")).groupBy("anomaly_type")
               .agg(F.max_by("severity", "_r").alias("_top")))
    has_exact = exact.select("anomaly_type", "sev").distinct()
    need_type = keys.join(has_exact, ["anomaly_type", "sev"], "left_anti").join(top_sev, "anomaly_type")
    by_type = (need_type.join(anomaly_rows, (need_type["anomaly_type"] == anomaly_rows["anomaly_type"])
                              & (need_type["_top"] == anomaly_rows["severity"]))
               .select(need_type["anomaly_type"], need_type["sev"], "step", "category", "action", "detail", "priority")
               .withColumn("fallback", F.lit("type")))
    known = anomaly_rows.select("anomaly_type").distinct()
    need_generic = keys.join(known, "anomaly_type", "left_anti")
    by_generic = need_generic.join(generic, "sev").withColumn("fallback", F.lit("generic"))
    cols = ["anomaly_type", "sev", "step", "category", "action", "detail", "priority", "fallback"]
    allr = exact.select(*cols).unionByName(by_type.select(*cols)).unionByName(by_generic.select(*cols))
    first = Window.partitionBy("anomaly_type", "sev").orderBy("step")
    return allr.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= max_steps).drop("_n")


def attach_playbook(anomalies: DataFrame, playbook: DataFrame, max_steps: int = 5) -> DataFrame:
    rows = (anomalies.filter(F.col("anomaly_type").isNotNull())
            .withColumn("sev", F.coalesce("severity", "priority")))
    keys = rows.select("anomaly_type", "sev").distinct()
    steps = resolve_steps(playbook, keys, max_steps)
    # steps per distinct (type, severity): bounded by the playbook's size
    joined = rows.select("id", "anomaly_type", "sev").join(
        F.broadcast(steps), (rows["anomaly_type"] == steps["anomaly_type"]) & rows["sev"].eqNullSafe(steps["sev"]))
    return joined.select("id", "step", "category", "action", "detail", "priority", "fallback")


def root_cause_actions(causes: DataFrame, playbook: DataFrame) -> DataFrame:
    """Actions per anomaly for its root cause; System Overload appends the
    first action of each condition met; repeated (category, action) pairs
    keep their first position."""
    pb = _clean(playbook).filter(F.col("kind") == "root_cause").select(
        F.col("anomaly_type").alias("cause"), "step", "category", "action", "priority")
    combos = causes.select("root_cause", "conditions_met").distinct()
    base = (combos.join(pb, combos["root_cause"] == pb["cause"])
            .select("root_cause", "conditions_met", F.lit(0).alias("_grp"), "step", "category", "action", "priority"))
    first_step = (pb.withColumn("_n", F.row_number().over(Window.partitionBy("cause").orderBy("step")))
                  .filter(F.col("_n") == 1).drop("_n"))
    cond_map = F.create_map(*[x for k, v in CONDITION_CAUSE.items() for x in (F.lit(k), F.lit(v))])
    extra = (combos.filter(F.col("root_cause") == "System Overload")
             .select("root_cause", "conditions_met", F.posexplode("conditions_met").alias("_i", "_cond"))
             .withColumn("_target", F.element_at(cond_map, F.col("_cond"))))
    extra = (extra.join(first_step, extra["_target"] == first_step["cause"])
             .select("root_cause", "conditions_met", (F.col("_i") + 1).alias("_grp"), "step", "category", "action",
                     "priority"))
    allr = base.unionByName(extra)
    order = Window.partitionBy("root_cause", "conditions_met").orderBy("_grp", "step")
    dedup = Window.partitionBy("root_cause", "conditions_met", "category", "action").orderBy("_grp", "step")
    actions = (allr.withColumn("_first", F.row_number().over(dedup)).filter(F.col("_first") == 1)
               .withColumn("position", F.row_number().over(order)).drop("_first", "_grp", "step"))
    # one action list per distinct (cause, conditions): small, broadcast to the anomalies
    return (causes.select("id", "root_cause", "conditions_met")
            .join(F.broadcast(actions), ["root_cause", "conditions_met"])
            .select("id", F.col("position").cast("int"), "root_cause", "category", "action", "priority"))


def ranked_suggestions(anomalies: DataFrame, playbook: DataFrame, top: int = 50) -> DataFrame:
    """Suggestions for the ``top`` anomalies by risk.

    The template family is the playbook type contained in the anomaly's type
    (case-insensitive; the longest such name), else the generic steps.  The
    k-th anomaly of a (endpoint, severity, family) gets the family's k-th
    step, so no template repeats for an endpoint and severity; anomalies
    beyond the family's steps get none.  Ordered by priority rank, then
    risk.
    """
    ranked = (anomalies.filter(F.col("risk_score").isNotNull())
              .orderBy(F.col("risk_score").desc(), F.col("id").asc()).limit(top)
              .withColumn("sev", F.coalesce("severity", "priority")))
    pb = _clean(playbook)
    families = pb.filter(F.col("kind") == "anomaly").select(F.col("anomaly_type").alias("family")).distinct()
    matched = (ranked.join(F.broadcast(families),
                           F.lower(F.coalesce("anomaly_type", F.lit(""))).contains(F.lower("family")), "left")
               .withColumn("_len", F.length("family")))
    best = Window.partitionBy("id").orderBy(F.col("_len").desc_nulls_last(), "family")
    matched = matched.withColumn("_b", F.row_number().over(best)).filter(F.col("_b") == 1).drop("_b", "_len")
    matched = matched.withColumn("family", F.coalesce("family", F.lit("generic")))
    k = Window.partitionBy("endpoint", "sev", "family").orderBy(F.col("risk_score").desc(), "id")
    matched = matched.withColumn("_k", F.row_number().over(k))
    steps = (pb.filter(F.col("kind").isin("anomaly", "generic"))
             .withColumn("family", F.when(F.col("kind") == "generic", F.lit("generic")).otherwise(F.col("anomaly_type")))
             .withColumn("_sr", severity_rank("severity")))
    tmpl = Window.partitionBy("family").orderBy(F.col("_sr").desc_nulls_last(), "step", "action")
    steps = steps.withColumn("_k", F.row_number().over(tmpl)).select("family", "_k", "category", "action", "detail",
                                                                     F.col("priority").alias("action_priority"))
    out = matched.join(F.broadcast(steps), ["family", "_k"], "inner")
    return out.select(F.row_number().over(Window.orderBy(severity_rank("sev").desc_nulls_last(),
                                                         F.col("risk_score").desc(), "id")).alias("rank"),
                      "id", "endpoint", F.col("sev").alias("severity"), "anomaly_type", "risk_score", "family",
                      F.col("_k").alias("template"), "category", "action", "detail", "action_priority")
