"""Jobs over stored anomaly windows: root causes, playbook steps, ranked
suggestions and score combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators import playbook as pbk
from trafficlens.operators import scoring as sc
from trafficlens.operators.rules import root_cause as _root_cause
from trafficlens.sources import tables


def _anomalies(spark, base):
    return tables.one_per_id(tables.read_table(spark, base, "anomaly_logs"))


def _playbook(spark, base):
    return tables.read_table(spark, base, "playbook")


def root_cause(spark: SparkSession, base: str) -> DataFrame:
    return _root_cause(_anomalies(spark, base)).select("id", "root_cause", "confidence", "conditions_met")


def attach_playbook(spark: SparkSession, base: str) -> DataFrame:
    return pbk.attach_playbook(_anomalies(spark, base), _playbook(spark, base))


def root_cause_actions(spark: SparkSession, base: str) -> DataFrame:
    return pbk.root_cause_actions(root_cause(spark, base), _playbook(spark, base))


def ranked_suggestions(spark: SparkSession, base: str) -> DataFrame:
    return pbk.ranked_suggestions(_anomalies(spark, base), _playbook(spark, base))


def usage_risk(spark: SparkSession, base: str) -> DataFrame:
    return sc.usage_risk(_anomalies(spark, base)).select("id", "iso", "is_bot", "usage_risk", "priority")


def ensemble_threat(spark: SparkSession, base: str) -> DataFrame:
    """Stored windows as a stand-in for scored rows: failure probability as
    the forest's probability and anomaly score as the raw isolation score."""
    rows = _anomalies(spark, base).filter(F.col("anomaly_score").isNotNull() & F.col("failure_probability").isNotNull())
    rows = sc.window_heuristic(rows)
    out = sc.ensemble_threat(rows, forest="failure_probability", isolation_raw="anomaly_score")
    return out.select("id", "isolation", "heuristic", "threat", "level", "level_count")


# Reference SQL (DuckDB, tables as views under their names).

USAGE_RISK_SQL = """
WITH a AS (SELECT DISTINCT ON (id) * FROM anomaly_logs),
     s AS (SELECT id, CASE WHEN anomaly_score IS NOT NULL THEN greatest(0, least(1, 0.5 - anomaly_score)) END AS iso,
                  CASE WHEN usage_cluster = 2 THEN 1 ELSE 0 END AS is_bot, anomaly_score, failure_probability FROM a)
SELECT id, iso, CAST(is_bot AS INTEGER) AS is_bot,
       CASE WHEN anomaly_score IS NULL OR failure_probability IS NULL THEN NULL
            ELSE greatest(0, least(1, 0.45 * iso + 0.35 * failure_probability + 0.20 * is_bot)) END AS usage_risk,
       CASE WHEN anomaly_score IS NULL OR failure_probability IS NULL THEN NULL
            WHEN greatest(0, least(1, 0.45 * iso + 0.35 * failure_probability + 0.20 * is_bot)) >= 0.8 THEN 'HIGH'
            WHEN greatest(0, least(1, 0.45 * iso + 0.35 * failure_probability + 0.20 * is_bot)) >= 0.5 THEN 'MEDIUM'
            ELSE 'LOW' END AS priority FROM s
"""
