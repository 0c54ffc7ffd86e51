"""Client risk replays against plain Python replays of the same rules."""

import os

import pandas as pd
from pyspark.sql import functions as F
from trafficlens.plans import client_risk as cr


def _scores(base):
    rs = pd.read_parquet(os.path.join(base, "request_scores.parquet"))
    rr = pd.read_parquet(os.path.join(base, "ip_resets.parquet"))
    return rs, rr


def _epoch(rr, engine):
    r = rr[rr.engine == engine]

    def ep(ip, ts):
        own = (r.action.isin(["reset", "unblock"]) & (r.ip_address == ip) & (r.ts <= ts)).sum()
        return int(own + ((r.action == "clear_all") & (r.ts <= ts)).sum())
    return ep


def test_risk_flags(spark, tables_dir):
    rs, rr = _scores(tables_dir)
    epoch = _epoch(rr, "risk")
    ev = rs[rs.threat_score.notna()].sort_values(["ip_address", "ts", "id"])
    ev["epoch"] = [epoch(e.ip_address, e.ts) for e in ev.itertuples()]
    want = {}
    for _, g in ev.groupby(["ip_address", "epoch"]):
        g = g.reset_index(drop=True)
        flag = False
        for i in range(len(g)):
            e, upto = g.iloc[i], g.iloc[:i + 1]
            rec = upto[upto.ts >= e.ts - pd.Timedelta(hours=24)]
            hrs = (e.ts - rec.ts).dt.total_seconds() / 3600
            a, n = int(upto.is_anomaly.sum()), len(upto)
            r = min(40, 4 * a) + 40 * (rec.threat_score * 0.95 ** hrs).mean() + min(20, n / 5)
            flag = flag or r >= 70
            want[e.id] = (n, a, r, flag)
    got = cr.ip_risk_flags(spark, tables_dir).toPandas().set_index("id")
    assert len(got) == len(want)
    for i, (n, a, r, f) in want.items():
        g = got.loc[i]
        assert (g.requests, g.anomalies, bool(g.flagged)) == (n, a, f)
        assert abs(g.risk_score - r) < 1e-9


def test_count_blocks(spark, tables_dir):
    rs, rr = _scores(tables_dir)
    ep = _epoch(rr, "profile")
    ev = rs[rs.threat_score.notna()].sort_values(["ip_address", "ts", "id"])
    want = {}
    for ip, g in ev.groupby("ip_address"):
        cur, prof = None, None
        for _, e in g.iterrows():
            k = ep(ip, e.ts)
            if k != cur:
                cur, prof = k, dict(req=0, an=0, tot=0.0, blocked=False)
            if not (prof["blocked"] and e.is_simulation is not True):
                prof["req"] += 1
                prof["tot"] += e.threat_score
                prof["an"] += int(e.threat_score > 0.7)
                prof["blocked"] = prof["blocked"] or prof["an"] >= 5
            want[e.id] = (k, prof["req"], prof["an"], prof["tot"], prof["blocked"])
    got = cr.gateway_blocklist(spark, tables_dir).toPandas().set_index("id")
    assert len(got) == len(want)
    for i, (k, q, a, t, b) in want.items():
        g = got.loc[i]
        assert (g.epoch, g.requests, g.anomalies, bool(g.blocked), bool(g.allowed)) == (k, q, a, b, not b)
        assert abs(g.total_risk - t) < 1e-9


def test_average_blocks(spark, tables_dir):
    rs, rr = _scores(tables_dir)
    ep = _epoch(rr, "average")
    ev = rs[rs.threat_score.between(0, 1)].sort_values(["ip_address", "ts", "id"])
    want = {}
    for ip, g in ev.groupby("ip_address"):
        cur = None
        for _, e in g.iterrows():
            k = ep(ip, e.ts)
            if k != cur:
                cur, s, n, bl = k, 0.0, 0, False
            s, n = s + e.threat_score, n + 1
            bl = bl or (n >= 5 and s / n > 0.8)
            want[e.id] = (k, n, s / n, bl)
    got = cr.block_by_average_risk(spark, tables_dir).toPandas().set_index("id")
    assert len(got) == len(want)
    for i, (k, n, m, b) in want.items():
        g = got.loc[i]
        assert (g.epoch, g.requests, bool(g.blocked)) == (k, n, b) and abs(g.mean_risk - m) < 1e-9


def test_backfilled_profiles_keep_exact_times(spark, tables_dir):
    got = cr.client_risk_backfill(spark, tables_dir)
    events = cr.risk_events(spark, tables_dir, cr.AS_OF)
    exact = events.groupBy("ip_address").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    rows = got.join(exact, "ip_address").collect()
    assert rows and all((r["first_seen"], r["last_seen"]) == (r["first"], r["last"]) for r in rows)
