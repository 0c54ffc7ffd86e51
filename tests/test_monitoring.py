"""The monitoring run: which hit counts, and two tables that survive stops and reruns."""

from datetime import datetime

import pytest

from trafficlens.plans import detection, monitoring, traffic_windows
from trafficlens.sources import store, tables

HIT = "anomaly_type string, severity string, confidence double"


def test_choice_between_the_detectors(spark):
    at = [datetime(2025, 2, 1, 0, m) for m in range(4)]
    rules = spark.createDataFrame([(at[0], "ddos_attack", "CRITICAL", 0.75), (at[1], "xss_attack", "HIGH", 0.9)],
                                  f"window_start timestamp, {HIT}")
    adaptive = spark.createDataFrame(
        [("/b", at[0], "extreme_outlier", "HIGH", 0.85), ("/a", at[0], "scanning_pattern", "HIGH", 0.82),
         ("/c", at[1], "x", "LOW", 0.9), ("/z", at[2], "late", "LOW", 0.6), ("/y", at[2], "early", "LOW", 0.6)],
        f"endpoint string, window_start timestamp, {HIT}")
    got = monitoring.choose_hits(rules, adaptive).orderBy("window_start").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("adaptive", "/b", "extreme_outlier", "HIGH", 0.85), ("rules", None, "xss_attack", "HIGH", 0.9),
        ("adaptive", "/y", "early", "LOW", 0.6)]


def _stored(spark, path):
    rows = spark.read.parquet(str(path)).collect()
    assert len({r["id"] for r in rows}) == len(rows)
    return rows


def test_a_stopped_run_is_completed_once(spark, small, tmp_path, monkeypatch):
    records, outbox = tmp_path / "records", tmp_path / "outbox"
    add_missing, calls = store.add_missing, []

    def stop_at_the_outbox(rows, path, key="id"):
        calls.append(path)
        if path == str(outbox) and len(calls) == 2:
            raise RuntimeError("stopped")
        add_missing(rows, path, key)

    monkeypatch.setattr(store, "add_missing", stop_at_the_outbox)
    with pytest.raises(RuntimeError, match="stopped"):
        monitoring.live_traffic_monitor(spark, small, str(records), str(outbox))
    assert _stored(spark, records) and not outbox.exists()
    for _ in range(2):
        flagged = monitoring.live_traffic_monitor(spark, small, str(records), str(outbox)).collect()
    assert {r["ts"] for r in _stored(spark, records)} == {r["window_start"] for r in flagged}
    assert {r["window_start"] for r in _stored(spark, outbox)} == {r["window_start"] for r in flagged if r["alert"]}
    assert len(_stored(spark, records)) == len(flagged) > sum(r["alert"] for r in flagged) > 0


def test_flagged_minutes(spark, tables_dir):
    rows = {r["window_start"]: r for r in monitoring.live_traffic_monitor(spark, tables_dir).collect()}
    ruled = {r["window_start"]: r for r in traffic_windows.attack_window_detection(spark, tables_dir).collect()}
    adapted = {}
    for r in detection.adaptive_detection(spark, tables_dir).collect():
        adapted.setdefault(r["window_start"], []).append(r)
    minutes = {r["window_start"]: r for r in traffic_windows.window_features(spark, tables_dir).filter("mode = 'live'").collect()}
    steps = {}
    for r in tables.read_table(spark, tables_dir, "playbook").filter("kind = 'anomaly'").distinct().collect():
        steps.setdefault((r["anomaly_type"], r["severity"]), {})[r["step"]] = r["action"]
    assert set(rows) == set(ruled) | set(adapted)
    for at, row in rows.items():
        best = min(adapted.get(at, []), key=lambda r: (-r["confidence"], r["endpoint"]), default=None)
        by_rules = at in ruled and not (best and best["confidence"] > ruled[at]["confidence"])
        hit = ruled[at] if by_rules else best
        assert (row["source"], row["anomaly_type"], row["severity"]) == (
            "rules" if by_rules else "adaptive", hit["anomaly_type"], hit["severity"])
        assert row["endpoint"] == (minutes[at]["endpoint"] if by_rules else best["endpoint"])
        assert row["method"] == minutes[at]["method"] and row["alert"] == (hit["confidence"] >= 0.8)
        if by_rules:
            assert [row[c] for c in ("risk_score", "failure_probability", "impact_score")] == pytest.approx(
                [hit[c] for c in ("risk_score", "failure_probability", "impact_score")])
        exact = steps.get((hit["anomaly_type"], hit["severity"]))
        if exact:
            assert row["actions"] == [a for _, a in sorted(exact.items())][:5]
