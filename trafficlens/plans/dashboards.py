"""Dashboard and history reports as jobs over the stored tables.

Every job takes the Spark session and the folder holding the tables; "now"
is an explicit ``as_of`` argument, never the clock.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import evaluation as ev
from trafficlens.operators import reports as rp
from trafficlens.sources import tables

AS_OF = datetime(2025, 3, 3, tzinfo=timezone.utc)


def recent_records(spark: SparkSession, base: str, mode: str = "live", n: int = 100) -> DataFrame:
    return rp.recent_records(tables.requests(spark, base, mode), tables.anomalies(spark, base, mode), n)


def dashboard_stats(spark: SparkSession, base: str) -> DataFrame:
    return rp.dashboard_stats(tables.requests(spark, base, "live"), tables.anomalies(spark, base, "live"))


def recent_traffic_stats(spark: SparkSession, base: str, n: int = 500) -> DataFrame:
    return rp.recent_traffic_stats(tables.requests(spark, base, "simulation"), n)


def endpoint_analytics(spark: SparkSession, base: str, as_of: datetime = AS_OF, hours: float = 1.0) -> DataFrame:
    return rp.endpoint_analytics(tables.requests(spark, base, "live", rp.in_period("ts", as_of, hours)),
                                 tables.anomalies(spark, base, "live"), as_of, hours)


def search_anomalies(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    return rp.search_anomalies(tables.anomalies(spark, base, "live"), as_of)


def risk_timeline(spark: SparkSession, base: str, as_of: datetime = AS_OF, hours: float = 24) -> DataFrame:
    return rp.risk_timeline(tables.anomalies(spark, base), as_of, hours)


def anomalies_by_endpoint(spark: SparkSession, base: str, as_of: datetime = AS_OF, hours: float = 24) -> DataFrame:
    return rp.anomalies_by_endpoint(tables.anomalies(spark, base), as_of, hours)


def type_distribution(spark: SparkSession, base: str, as_of: datetime = AS_OF, hours: float = 24) -> DataFrame:
    return rp.type_distribution(tables.anomalies(spark, base), as_of, hours)


def severity_distribution(spark: SparkSession, base: str, as_of: datetime = AS_OF, hours: float = 24) -> DataFrame:
    return rp.severity_distribution(tables.anomalies(spark, base), as_of, hours)


def top_affected_endpoints(spark: SparkSession, base: str, as_of: datetime = AS_OF, hours: float = 24) -> DataFrame:
    return rp.top_affected_endpoints(tables.anomalies(spark, base), as_of, hours)


def traffic_overview(spark: SparkSession, base: str, as_of: datetime = AS_OF, hours: float = 24) -> DataFrame:
    return rp.traffic_overview(tables.requests(spark, base, condition=rp.in_period("ts", as_of, hours)), as_of, hours)


def emergency_ranking(spark: SparkSession, base: str) -> DataFrame:
    return rp.emergency_ranking(tables.read_table(spark, base, "detections"))


def endpoint_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return rp.endpoint_breakdown(tables.read_table(spark, base, "detections"))


def detection_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return rp.detection_accuracy(tables.read_table(spark, base, "detections"))


def detector_contribution(spark: SparkSession, base: str) -> DataFrame:
    return rp.detector_contribution(tables.read_table(spark, base, "detections"))


def latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return rp.latency_percentiles(tables.read_table(spark, base, "detections"))


def anomaly_episodes(spark: SparkSession, base: str) -> DataFrame:
    return rp.anomaly_episodes(tables.read_table(spark, base, "detections"))


def majority_vote(spark: SparkSession, base: str) -> DataFrame:
    return rp.majority_vote(tables.read_table(spark, base, "detections"))


def rolling_failure_rate(spark: SparkSession, base: str) -> DataFrame:
    return rp.rolling_failure_rate(tables.read_table(spark, base, "detections"))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    return ev.classification_metrics(tables.read_table(spark, base, "model_scores"))


def roc_pr_curves(spark: SparkSession, base: str) -> DataFrame:
    return ev.roc_pr_curves(tables.read_table(spark, base, "model_scores"))


def score_distribution(spark: SparkSession, base: str) -> DataFrame:
    return ev.score_distribution(tables.read_table(spark, base, "model_scores"))


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    return ev.threshold_sweep(tables.read_table(spark, base, "model_scores"))


def scenario_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    return ev.scenario_model_comparison(tables.read_table(spark, base, "model_scores"))


# Reference SQL (DuckDB, tables as views under their names) for the reports
# above; tests compare each report with its statement.

_LIVE_REQUESTS = "(SELECT DISTINCT ON (id) * FROM api_logs WHERE is_simulation IS NOT TRUE)"
_AS_OF = "TIMESTAMPTZ '2025-03-03 00:00:00+00'"

RECENT_RECORDS_SQL = f"""
WITH r AS (SELECT 'request' AS kind, id, ts, endpoint, CAST(NULL AS DOUBLE) AS risk_score,
                  row_number() OVER (ORDER BY ts DESC, id DESC) AS position FROM {_LIVE_REQUESTS}),
     a AS (SELECT 'anomaly' AS kind, id, ts, endpoint, risk_score,
                  row_number() OVER (ORDER BY ts DESC, id DESC) AS position
           FROM anomaly_logs WHERE is_simulation IS NOT TRUE)
SELECT kind, CAST(position AS INTEGER) AS position, id, ts, endpoint, risk_score FROM r WHERE position <= 100
UNION ALL
SELECT kind, CAST(position AS INTEGER), id, ts, endpoint, risk_score FROM a WHERE position <= 100
"""

DASHBOARD_STATS_SQL = f"""
WITH r AS {_LIVE_REQUESTS}, a AS (SELECT * FROM anomaly_logs WHERE is_simulation IS NOT TRUE),
     recent AS (SELECT avg(response_time_ms) AS recent_latency FROM
                (SELECT response_time_ms FROM r ORDER BY ts DESC, id DESC LIMIT 100)),
     t AS (SELECT count(*) AS total_requests, count(*) FILTER (WHERE status_code >= 400) AS errors FROM r),
     an AS (SELECT count(*) AS total_anomalies,
                   count(*) FILTER (WHERE priority = 'CRITICAL') AS critical,
                   count(*) FILTER (WHERE priority = 'HIGH') AS high,
                   count(*) FILTER (WHERE priority = 'MEDIUM') AS medium,
                   count(*) FILTER (WHERE priority = 'LOW') AS low FROM a)
SELECT total_requests, total_anomalies, critical, high, medium, low, recent_latency,
       CASE WHEN total_requests > 0 THEN errors / total_requests ELSE 0.0 END AS error_rate,
       CASE WHEN total_requests > 0 THEN errors / total_requests ELSE 0.0 END < 0.1 AS healthy
FROM t, an, recent
"""

RISK_TIMELINE_SQL = f"""
SELECT id, ts, endpoint, risk_score, anomaly_type, severity FROM anomaly_logs
WHERE ts BETWEEN {_AS_OF} - INTERVAL 24 HOUR AND {_AS_OF} ORDER BY ts, id
"""

ANOMALIES_BY_ENDPOINT_SQL = f"""
SELECT endpoint, count(*) AS anomalies, round(avg(risk_score), 2) AS mean_risk, round(avg(impact_score), 3) AS mean_impact
FROM anomaly_logs WHERE ts BETWEEN {_AS_OF} - INTERVAL 24 HOUR AND {_AS_OF}
GROUP BY endpoint ORDER BY anomalies DESC, endpoint ASC NULLS LAST
"""

TYPE_DISTRIBUTION_SQL = f"""
SELECT anomaly_type, count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM anomaly_logs WHERE ts BETWEEN {_AS_OF} - INTERVAL 24 HOUR AND {_AS_OF} AND anomaly_type IS NOT NULL
GROUP BY anomaly_type
"""

SEVERITY_DISTRIBUTION_SQL = f"""
WITH levels(severity, rank) AS (VALUES ('CRITICAL', 4), ('HIGH', 3), ('MEDIUM', 2), ('LOW', 1)),
     c AS (SELECT coalesce(severity, priority) AS severity, count(*) AS n FROM anomaly_logs
           WHERE ts BETWEEN {_AS_OF} - INTERVAL 24 HOUR AND {_AS_OF} GROUP BY 1)
SELECT l.severity, CAST(l.rank AS INTEGER) AS rank, coalesce(c.n, 0) AS count,
       CASE WHEN sum(coalesce(c.n, 0)) OVER () > 0 THEN 100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER ()
            ELSE 0.0 END AS percentage
FROM levels l LEFT JOIN c USING (severity) ORDER BY rank DESC
"""

TOP_AFFECTED_ENDPOINTS_SQL = f"""
WITH e AS (
  SELECT endpoint, count(*) AS anomalies, coalesce(avg(risk_score), 0) AS avg_risk, coalesce(max(risk_score), 0) AS max_risk,
         coalesce(100 * avg(impact_score), 0) AS avg_impact, coalesce(100 * max(impact_score), 0) AS max_impact,
         coalesce(100 * avg(failure_probability), 0) AS avg_failure
  FROM anomaly_logs WHERE ts BETWEEN {_AS_OF} - INTERVAL 24 HOUR AND {_AS_OF} AND endpoint IS NOT NULL GROUP BY endpoint),
c AS (SELECT *, greatest(0, least(100, 0.4 * avg_risk + 0.3 * avg_impact + 0.3 * avg_failure
                                  + least(anomalies / 2.0, 3))) AS composite FROM e)
SELECT CAST(row_number() OVER (ORDER BY composite DESC, endpoint) AS INTEGER) AS rank, endpoint, anomalies, avg_risk,
       max_risk, avg_impact, max_impact, avg_failure, composite
FROM c ORDER BY composite DESC, endpoint LIMIT 10
"""

TRAFFIC_OVERVIEW_SQL = f"""
WITH r AS (SELECT DISTINCT ON (id) * FROM api_logs WHERE ts BETWEEN {_AS_OF} - INTERVAL 24 HOUR AND {_AS_OF})
SELECT endpoint, false AS is_total, count(*) AS requests, avg(response_time_ms) AS avg_latency,
       count(*) FILTER (WHERE status_code >= 400) AS errors,
       count(*) FILTER (WHERE status_code >= 400) / count(*) AS error_rate FROM r GROUP BY endpoint
UNION ALL
SELECT NULL, true, count(*), avg(response_time_ms), count(*) FILTER (WHERE status_code >= 400),
       count(*) FILTER (WHERE status_code >= 400) / count(*) FROM r HAVING count(*) > 0
"""

EMERGENCY_RANKING_SQL = """
WITH recent AS (SELECT * FROM detections ORDER BY ts DESC, id DESC LIMIT 1000)
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, ts DESC, id DESC) AS INTEGER) AS rank, id, ts, endpoint,
       detected_type, risk_score, priority
FROM recent ORDER BY risk_score DESC, ts DESC, id DESC LIMIT 10
"""

DETECTION_ACCURACY_SQL = """
WITH d AS (SELECT *, anomaly_type <> 'NORMAL' AS actual FROM detections)
SELECT 'all' AS level, CAST(NULL AS VARCHAR) AS "group", count(*) AS total, count(*) FILTER (WHERE is_anomaly = actual) AS correct,
       count(*) FILTER (WHERE is_anomaly = actual) / count(*) AS accuracy,
       count(*) FILTER (WHERE is_anomaly AND NOT actual) AS false_positives,
       count(*) FILTER (WHERE actual AND NOT is_anomaly) AS false_negatives FROM d
UNION ALL
SELECT 'endpoint', endpoint, count(*), count(*) FILTER (WHERE is_anomaly = actual), count(*) FILTER (WHERE is_anomaly = actual) / count(*),
       count(*) FILTER (WHERE is_anomaly AND NOT actual), count(*) FILTER (WHERE actual AND NOT is_anomaly) FROM d GROUP BY endpoint
UNION ALL
SELECT 'type', anomaly_type, count(*), count(*) FILTER (WHERE is_anomaly = actual), count(*) FILTER (WHERE is_anomaly = actual) / count(*),
       count(*) FILTER (WHERE is_anomaly AND NOT actual), count(*) FILTER (WHERE actual AND NOT is_anomaly) FROM d GROUP BY anomaly_type
"""

LATENCY_PERCENTILES_SQL = """
WITH recent AS (SELECT detection_latency_ms AS x FROM detections ORDER BY ts DESC, id DESC LIMIT 1000)
SELECT count(x) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.95) AS p95,
       quantile_cont(x, 0.99) AS p99, max(x) AS max FROM recent
"""

MAJORITY_VOTE_SQL = """
WITH v AS (SELECT window_id, count(*) AS n, count(*) FILTER (WHERE is_anomaly) AS pos,
                  arg_min(CAST(is_anomaly AS INTEGER), id) AS first_vote FROM detections GROUP BY window_id),
     d AS (SELECT *, CASE WHEN pos > n - pos THEN 1 WHEN pos < n - pos THEN 0 ELSE first_vote END AS verdict FROM v)
SELECT window_id, CAST(n AS INTEGER) AS n_votes, CAST(pos AS INTEGER) AS positives, CAST(verdict AS INTEGER) AS verdict,
       CASE WHEN verdict = 1 THEN pos ELSE n - pos END / n AS confidence, pos / n AS failure_probability FROM d
"""

ROLLING_FAILURE_RATE_SQL = """
SELECT id, CAST(count(*) OVER w AS INTEGER) AS n, avg(CAST(is_anomaly AS DOUBLE)) OVER w AS failure_rate
FROM detections WINDOW w AS (ORDER BY ts, id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

ANOMALY_EPISODES_SQL = """
WITH f AS (SELECT id, ts, method, lag(method) OVER (ORDER BY ts, id) AS prev,
                  row_number() OVER (ORDER BY ts, id) AS rn FROM detections WHERE is_anomaly),
     e AS (SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM method THEN 1 ELSE 0 END)
                     OVER (ORDER BY ts, id) AS episode FROM f)
SELECT id, method, episode, min(ts) OVER (PARTITION BY episode) AS episode_start,
       count(*) OVER (PARTITION BY episode) AS episode_length FROM e
"""

CLASSIFICATION_METRICS_SQL = """
WITH c AS (SELECT model, count(*) AS n, count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
                  count(*) FILTER (WHERE label <> 1 AND predicted = 1) AS fp,
                  count(*) FILTER (WHERE label <> 1 AND predicted <> 1) AS tn,
                  count(*) FILTER (WHERE label = 1 AND predicted <> 1) AS fn FROM model_scores GROUP BY model),
     m AS (SELECT *, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy,
                  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
                  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT model, n, tp, fp, tn, fn, accuracy, 1 - accuracy AS error_rate, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m
"""

THRESHOLD_SWEEP_SQL = """
WITH s AS (SELECT * FROM model_scores WHERE score IS NOT NULL),
     t0 AS (SELECT model, scenario, quantile_cont(score, [0.90, 0.95, 0.97, 0.99]) AS th FROM s GROUP BY model, scenario),
     t AS (SELECT model, scenario, unnest([90, 95, 97, 99]) AS q, unnest(th) AS threshold FROM t0),
     c AS (SELECT t.model, t.scenario, t.q, t.threshold, count(*) FILTER (WHERE s.score >= t.threshold) AS flagged,
                  count(*) FILTER (WHERE s.score >= t.threshold AND s.label = 1) AS tp,
                  count(*) FILTER (WHERE s.score < t.threshold AND s.label = 1) AS fn
           FROM t JOIN s USING (model, scenario) GROUP BY ALL),
     m AS (SELECT *, CASE WHEN flagged > 0 THEN tp / flagged ELSE 0 END AS precision,
                  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT model, scenario, CAST(q AS INTEGER) AS q, threshold, flagged, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m
"""
