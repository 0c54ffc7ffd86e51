"""Incident reviews and login bouts against plain replays."""

import os
from datetime import timedelta

import pandas as pd
from trafficlens.plans import telemetry


def _runs(times, apart):
    runs = []
    for t in times:
        if runs and t[0] - runs[-1][-1][0] <= apart:
            runs[-1].append(t)
        else:
            runs.append([t])
    return runs


def test_incident_review(spark, tables_dir):
    samples = pd.read_parquet(os.path.join(tables_dir, "telemetry.parquet")).drop_duplicates(["service", "ts"])
    incidents = pd.read_parquet(os.path.join(tables_dir, "incidents.parquet"))
    rate = samples["error_rate"].where(~(samples["error_rate"] > 1), samples["error_rate"] / 100)
    alarms = samples[(rate > 0.3) | (samples["avg_response_time"] > 800)].sort_values("ts")
    want, explained = set(), set()
    for i in incidents.itertuples():
        end = i.start_ts + pd.Timedelta(seconds=i.duration_s)
        mine = alarms[(alarms["service"] == i.service) & (alarms["ts"] >= i.start_ts) & (alarms["ts"] < end)]["ts"]
        explained |= {(i.service, t) for t in mine}
        want.add((i.service, i.incident_id, i.start_ts, "caught" if len(mine) else "missed", i.anomaly_type, end, len(mine),
                  (mine.min() - i.start_ts).total_seconds() if len(mine) else None))
    for service, group in alarms.groupby("service"):
        for run in _runs([(t,) for t in group["ts"]], pd.Timedelta(seconds=60)):
            if not {(service, t) for t, in run} & explained:
                want.add((service, None, run[0][0], "unexplained", None, run[-1][0], len(run), None))

    def plain(row):
        return tuple(pd.Timestamp(v).tz_localize(None) if hasattr(v, "year") else v for v in row)

    got = [plain(r) for r in telemetry.incident_review(spark, tables_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == {plain(r) for r in want}


def _bouts(logins):
    """logins: rows of one client in (ts, id) order."""
    for run in _runs([(r["ts"], r["account"]) for r in logins if r["failed"]], timedelta(minutes=5)):
        if len(run) < 5:
            continue
        start, end, tried = run[0][0], run[-1][0], {a for _, a in run if a is not None}
        peak = max(sum(t <= u <= t + timedelta(minutes=5) for u, _ in run) for t, _ in run)
        entered = {r["account"] for r in logins if r["succeeded"] and start <= r["ts"] <= end + timedelta(minutes=30)}
        yield start, end, len(run), len(tried), peak, peak > 20, sorted(tried & entered)


def _check(spark, log, got):
    clients = {}
    for r in sorted(log, key=lambda r: (r["ts"], r["id"])):
        clients.setdefault(r["ip_address"], []).append(r)
    want = [(ip, *bout) for ip, rows in clients.items() for bout in _bouts(rows)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    return want
