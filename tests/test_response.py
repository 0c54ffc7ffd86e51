"""Root causes, playbook steps and backfilled client risk against plain
Python versions of the same rules."""

import os

import numpy as np
import pandas as pd

from trafficlens.plans import client_risk as cr
from trafficlens.plans import response as rs

RANK = {"CRITICAL": 4, "HIGH": 3, "MEDIUM": 2, "LOW": 1}


def _root_cause(r):
    e = r.error_rate / 100 if r.error_rate > 1 else r.error_rate
    lat, rep, n = r.avg_response_time, r.repeat_rate, r.req_count
    conds = []
    if lat > 800 and e < 0.3:
        conds.append("latency_bottleneck")
    if e >= 0.3:
        conds.append("backend_instability")
    if n >= 10:
        conds.append("traffic_surge")
    if rep > 0.7 or (not pd.isna(r.usage_cluster) and r.usage_cluster == 2):
        conds.append("abuse_bot")
    if len(conds) >= 3:
        return "System Overload", 0.95, conds
    if "backend_instability" in conds:
        return "Backend Instability", 0.85 + min(0.3 * (e - 0.3), 0.10), conds
    if "abuse_bot" in conds:
        b = rep if rep > 0.7 else 0.9
        return "Abuse/Bot Activity", 0.80 + min(0.15 * b, 0.15), conds
    if "latency_bottleneck" in conds:
        return "Latency Bottleneck", 0.75 + min((lat - 800) / 2000, 0.15), conds
    if "traffic_surge" in conds:
        return "Traffic Surge", 0.70 + min(0.05 * (n / 5 - 2), 0.20), conds
    return "Unknown Anomaly", 0.50, conds


def test_root_cause(spark, tables_dir):
    a = pd.read_parquet(os.path.join(tables_dir, "anomaly_logs.parquet")).drop_duplicates("id")
    got = rs.root_cause(spark, tables_dir).toPandas().set_index("id")
    assert len(got) == len(a)
    for r in a.itertuples():
        cause, conf, conds = _root_cause(r)
        g = got.loc[r.id]
        assert g.root_cause == cause and abs(g.confidence - conf) < 1e-12 and list(g.conditions_met) == conds


def test_attach_playbook(spark, tables_dir):
    a = pd.read_parquet(os.path.join(tables_dir, "anomaly_logs.parquet")).drop_duplicates("id")
    pb = pd.read_parquet(os.path.join(tables_dir, "playbook.parquet")).drop_duplicates(
        ["kind", "anomaly_type", "severity", "step"])
    anomaly_rows = pb[pb.kind == "anomaly"]
    want = {}
    for r in a[a.anomaly_type.notna()].itertuples():
        sev = r.severity if isinstance(r.severity, str) else r.priority
        sev = sev if isinstance(sev, str) else None
        rows = anomaly_rows[(anomaly_rows.anomaly_type == r.anomaly_type) & (anomaly_rows.severity == sev)]
        how = "exact"
        if rows.empty:
            own = anomaly_rows[anomaly_rows.anomaly_type == r.anomaly_type]
            if not own.empty:
                top = max(own.severity.dropna(), key=lambda s: RANK.get(s, 0), default=None)
                rows, how = own[own.severity == top], "type"
            else:
                rows, how = pb[(pb.kind == "generic") & (pb.severity == sev)], "generic"
        for s in sorted(rows.step)[:5]:
            want[(r.id, s)] = how
    got = rs.attach_playbook(spark, tables_dir).toPandas()
    assert {(r.id, r.step): r.fallback for r in got.itertuples()} == want


def test_backfilled_risk(spark, tables_dir):
    as_of = pd.Timestamp("2025-03-03", tz="UTC")
    api = pd.read_parquet(os.path.join(tables_dir, "api_logs.parquet")).drop_duplicates("id")
    api = api[api.ip_address.notna() & (api.ts <= as_of)]
    ano = pd.read_parquet(os.path.join(tables_dir, "anomaly_logs.parquet"))
    ano = ano[ano.ts <= as_of]
    m = ano.merge(api[["id", "ts", "endpoint", "ip_address"]], on="endpoint", suffixes=("", "_r"))
    m = m[(m.ts_r - m.ts).abs() <= pd.Timedelta(seconds=5)].sort_values("id_r").groupby("id").first()
    threat = np.where(m.risk_score.isna() | (m.risk_score == 0), 0.5, m.risk_score / 100)
    events = pd.concat([
        pd.DataFrame({"ip": api.ip_address, "ts": api.ts, "threat": 0.0, "an": False}),
        pd.DataFrame({"ip": m.ip_address.values, "ts": pd.to_datetime(m.ts.values, utc=True), "threat": threat,
                      "an": True})])
    events["ts"] = pd.to_datetime(events.ts, utc=True)
    got = cr.client_risk_backfill(spark, tables_dir).toPandas().set_index("ip_address")
    assert set(got.index) == set(events.ip)
    for ip, g in events.groupby("ip"):
        recent = g[g.ts >= as_of - pd.Timedelta(hours=24)]
        hrs = (as_of - pd.to_datetime(recent.ts, utc=True)).dt.total_seconds() / 3600
        n, a = len(g), int(g.an.sum())
        risk = 0.0 if recent.empty else min(40, 4 * a) + 40 * (recent.threat * 0.95 ** hrs).mean() + min(20, n / 5)
        r = got.loc[ip]
        assert (r.requests, r.anomalies, r.recent_events) == (n, a, len(recent))
        assert abs(r.risk_score - risk) < 1e-9
