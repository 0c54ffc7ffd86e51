"""The current blocklist against a replay of every event."""

import os

import pandas as pd
from trafficlens.plans import client_risk, traffic_windows
from trafficlens.sources import store


def _replay(scores, resets, appearances):
    """engine -> {ip: since}, all events in order with the resets between them."""
    found = {"confidence": {}, "profile": {}, "average": {}}
    events = [(r.ts, 1, r.id, "score", r) for r in scores.itertuples() if not pd.isna(r.threat_score)]
    events += [(r.window_start, 1, 0, "window", r) for r in appearances.itertuples()]
    events += [(r.ts, 0, r.reset_id, "reset", r) for r in resets.itertuples()]
    anomalies, risks = {}, {}
    for ts, _, _, kind, r in sorted(events, key=lambda e: e[:3]):
        if kind == "reset":
            state = {"profile": anomalies, "average": risks}.get(r.engine, {})
            for table in (state, found.get(r.engine, {})):
                if r.action == "clear_all":
                    table.clear()
                else:
                    table.pop(r.ip_address, None)
        elif kind == "window":
            found["confidence"].setdefault(r.ip_address, ts)
        else:
            anomalies[r.ip_address] = anomalies.get(r.ip_address, 0) + (r.threat_score > 0.7)
            if anomalies[r.ip_address] >= 5:
                found["profile"].setdefault(r.ip_address, ts)
            if 0 <= r.threat_score <= 1:
                mine = risks.setdefault(r.ip_address, [])
                mine.append(r.threat_score)
                if len(mine) >= 5 and sum(mine) / len(mine) > 0.8:
                    found["average"].setdefault(r.ip_address, ts)
    return found


def _rows(blocks):
    return {r["ip_address"]: (r["engines"], r["confidence_since"], r["profile_since"], r["average_since"], r["blocked_since"])
            for r in blocks.collect()}


def _expected(found):
    out = {}
    for ip in set().union(*found.values()):
        since = [found[e].get(ip) for e in found]
        since = [s and s.to_pydatetime().replace(tzinfo=None) for s in since]
        out[ip] = ([e for e in found if ip in found[e]], *since, min(s for s in since if s))
    return out


def test_blocklist_equals_the_replay(spark, tables_dir):
    scores = pd.read_parquet(os.path.join(tables_dir, "request_scores.parquet"))
    resets = pd.read_parquet(os.path.join(tables_dir, "ip_resets.parquet"))
    seen = traffic_windows.confident_appearances(spark, tables_dir).toPandas()
    seen["window_start"] = seen["window_start"].dt.tz_localize("UTC") if len(seen) else seen["window_start"]
    for frame in (scores, resets):
        frame["ts"] = frame["ts"].dt.tz_localize("UTC") if frame["ts"].dt.tz is None else frame["ts"]
    assert _rows(client_risk.current_blocklist(spark, tables_dir)) == _expected(_replay(scores, resets, seen))


def test_a_table_is_replaced_in_one_step(spark, tmp_path):
    path = str(tmp_path / "list")
    assert store.read_table(spark, path, "id long").count() == 0
    for n in (3, 1):
        assert store.replace_table(spark.range(n), path).count() == n
    spark.range(9).write.parquet(f"{path}/unfinished")
    assert store.read_table(spark, path, "id long").count() == 1
