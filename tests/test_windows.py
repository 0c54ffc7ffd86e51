"""Window features, hopping windows and attack rules against pandas."""

import math
import os

import numpy as np
import pandas as pd

from trafficlens.plans import traffic_windows as tw

SQL = ["'", "or", "and", "select", "drop", "union", "--", "admin"]
XSS = ["<script>", "<img", "javascript:", "<iframe", "onerror=", "onload="]


def _features(g):
    n = len(g)
    vc = g.endpoint.value_counts()
    st = g.status_code.dropna().value_counts()
    p = st / st.sum() if len(st) else st
    ep = g.endpoint.dropna().value_counts()
    me = g.method.dropna().value_counts()
    return dict(req_count=n, error_rate=(g.status_code.fillna(0) >= 400).sum() / n,
                avg_response_time=g.response_time_ms.mean(), max_response_time=g.response_time_ms.max(),
                payload_mean=g.payload_size.mean(), unique_endpoints=g.endpoint.nunique(),
                repeat_rate=(vc > 1).sum() / len(vc) if len(vc) else 0.0,
                status_entropy=float(-(p * np.log(p)).sum()) if len(p) else 0.0,
                endpoint=min(ep[ep == ep.max()].index) if len(ep) else None,
                method=min(me[me == me.max()].index) if len(me) else None)


def _requests(base):
    api = pd.read_parquet(os.path.join(base, "api_logs.parquet")).drop_duplicates("id")
    api["mode"] = np.where(api.is_simulation.eq(True), "simulation", "live")
    return api


def _check(row, want):
    for k, v in want.items():
        a = row[k]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            assert a is None or pd.isna(a), k
        elif isinstance(v, str):
            assert a == v, k
        else:
            assert abs(float(a) - float(v)) <= 1e-9 * max(1.0, abs(float(v))), (k, a, v)


def test_window_features(spark, tables_dir):
    api = _requests(tables_dir)
    api["ws"] = api.ts.dt.floor("60s").dt.tz_localize(None)
    got = tw.window_features(spark, tables_dir).toPandas()
    rows = {(r["mode"], pd.Timestamp(r["window_start"])): r for r in got.to_dict("records")}
    groups = api.groupby(["mode", "ws"])
    assert len(got) == groups.ngroups
    for key, g in groups:
        _check(rows[(key[0], pd.Timestamp(key[1]))], _features(g))


def test_hopping_windows(spark, tables_dir):
    api = _requests(tables_dir)
    live = api[api["mode"] == "live"]
    t0, t1 = live.ts.min(), live.ts.max()
    got = {r["k"]: r for r in tw.hopping_features(spark, tables_dir).toPandas().to_dict("records")}
    live = live.sort_values("ts")
    ts = live.ts.dt.tz_convert("UTC").dt.tz_localize(None).to_numpy(dtype="datetime64[ns]")
    k, want = 0, {}
    while t0 + pd.Timedelta(seconds=30 * k + 60) <= t1:
        start = t0 + pd.Timedelta(seconds=30 * k)
        begin = start.tz_convert("UTC").tz_localize(None).to_datetime64()
        lo = np.searchsorted(ts, begin, "left")
        hi = np.searchsorted(ts, begin + np.timedelta64(60, "s"), "left")
        if hi > lo:
            want[k] = _features(live.iloc[lo:hi])
        k += 1
    assert set(got) == set(want)
    for k, w in want.items():
        _check(got[k], w)


def _rules(g):
    n = len(g)
    tags = g.malicious_pattern.dropna().value_counts()
    tag = min(tags[tags == tags.max()].index) if len(tags) else None
    q = " ".join(g.query_params.dropna().str.lower())
    ks = sum(any(t in s for s in g.query_params.dropna().str.lower()) for t in SQL)
    kx = sum(any(t in s for s in g.query_params.dropna().str.lower()) for t in XSS)
    del q
    r = g.request_count.fillna(1).sum()
    ips = g.ip_address.nunique()
    hits = []
    if tag == "SQL_INJECTION" or ks > 3:
        hits.append(("sql_injection", "CRITICAL", 0.95 if tag == "SQL_INJECTION" else min(0.85, 0.5 + 0.1 * ks)))
    if r > 200 or (n > 100 and ips > 50):
        hits.append(("ddos_attack", "CRITICAL", min(0.95, 0.65 + 0.2 * (r / 200 - 1))))
    if tag == "BRUTE_FORCE":
        hits.append(("brute_force", "CRITICAL", 0.93))
    if tag == "XSS_ATTACK" or kx > 2:
        hits.append(("xss_attack", "HIGH", 0.90 if tag == "XSS_ATTACK" else min(0.80, 0.5 + 0.15 * kx)))
    if tag == "UNAUTHORIZED_ACCESS":
        hits.append(("unauthorized_access", "HIGH", 0.87))
    return hits


def test_attack_windows(spark, tables_dir):
    api = _requests(tables_dir)
    live = api[api["mode"] == "live"].copy()
    live["ws"] = live.ts.dt.floor("60s").dt.tz_localize(None)
    got = tw.attack_window_detection(spark, tables_dir).toPandas().set_index("window_start")
    want = {}
    for ws, g in live.groupby("ws"):
        hits = _rules(g)
        if hits:
            f = _features(g)
            t, sev, conf = hits[0]
            base = {"CRITICAL": 0.75, "HIGH": 0.55}[sev]
            impact = min(1.0, base * min(1.3, 1 + f["req_count"] / 200) * (1 + min(0.3, f["error_rate"]))
                         * (1 + min(0.2, (0.0 if pd.isna(f["avg_response_time"]) else f["avg_response_time"]) / 1000)))
            fail = conf * {"CRITICAL": 0.85, "HIGH": 0.60}[sev]
            want[ws] = (t, conf, impact, fail, [h[0] for h in hits])
    assert set(got.index) == set(want)
    for ws, (t, conf, impact, fail, all_types) in want.items():
        g = got.loc[ws]
        assert g.anomaly_type == t and list(g.all_types) == all_types
        assert abs(g.confidence - conf) < 1e-12 and abs(g.risk_score - 100 * conf) < 1e-9
        assert abs(g.impact_score - impact) < 1e-12 and abs(g.failure_probability - fail) < 1e-12
