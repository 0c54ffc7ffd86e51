"""Weak-signal detectors against a plain per-endpoint replay."""

import os

import numpy as np
import pandas as pd

from trafficlens.operators.baselines import LatencyFrame, _latency_percentiles, latency_history
from trafficlens.plans import detection as dt


def _expected(base):
    api = pd.read_parquet(os.path.join(base, "api_logs.parquet")).drop_duplicates("id")
    api = api[api.is_simulation.ne(True)].copy()
    api["ws"] = api.ts.dt.floor("60s")
    ser = api.groupby(["endpoint", "ws"]).agg(
        lat=("response_time_ms", "mean"),
        err=("status_code", lambda s: (s.fillna(0) >= 400).mean())).reset_index().sort_values(["endpoint", "ws"])
    z, o, t, m = {}, {}, {}, {}
    for ep, g in ser.groupby("endpoint"):
        hist, errs = [], []
        for r in g.itertuples():
            lat = 0.0 if pd.isna(r.lat) else r.lat
            h = np.array(hist[-1000:])
            if len(h) >= 30 and h.std() > 0 and abs(lat - h.mean()) / h.std() > 2.0:
                z[(ep, r.ws)] = abs(lat - h.mean()) / h.std()
            if len(h) >= 50:
                if lat > np.percentile(h, 99):
                    o[(ep, r.ws)] = "extreme_outlier"
                elif lat > np.percentile(h, 95):
                    o[(ep, r.ws)] = "moderate_outlier"
                if h[-20:].mean() > 1.15 * h[-50:-30].mean():
                    t[(ep, r.ws)] = h[-20:].mean()
            eh = np.array(errs[-100:])
            if len(eh) >= 20 and r.err > eh.mean() * 1.08:
                m[(ep, r.ws)] = r.err
            if not pd.isna(r.lat) and r.lat != 0:
                hist.append(r.lat)
            errs.append(r.err)
    return z, o, t, m


def _compare(got, want, col):
    g = {(r.endpoint, pd.Timestamp(r.window_start, tz="UTC")): getattr(r, col) for r in got.itertuples()}
    assert set(g) == set(want)
    for k, v in want.items():
        assert (g[k] == v) if isinstance(v, str) else abs(g[k] - v) <= 1e-6 * max(1.0, abs(v))


def test_weak_signals(spark, tables_dir):
    z, o, t, m = _expected(tables_dir)
    _compare(dt.latency_zscore(spark, tables_dir).toPandas(), z, "z")
    _compare(dt.latency_outliers(spark, tables_dir).toPandas(), o, "anomaly_type")
    _compare(dt.latency_trend(spark, tables_dir).toPandas(), t, "recent_mean")
    _compare(dt.error_microspikes(spark, tables_dir).toPandas(), m, "error_rate")


def test_constant_latency_has_no_deviation(spark):
    minutes = pd.date_range("2025-02-01", periods=120, freq="min")
    latencies = [80.3 + i % 7 for i in range(40)] + [100.1] * 79 + [100.11]
    series = spark.createDataFrame(pd.DataFrame({"endpoint": "/a", "window_start": minutes, "avg_response_time": latencies}))
    frames = latency_history(series, max_history=40, stats=("mean", "std")).orderBy("window_start").toPandas()
    for i in (30, 60, 79, 80, 119):
        history = latencies[max(0, i - 40):i]
        assert abs(frames["h_std"][i] - np.std(history)) < 1e-9 and abs(frames["h_mean"][i] - np.mean(history)) < 1e-9
    assert frames["h_std"][80] == frames["h_std"][119] == 0


def test_latency_frame_keeps_the_latest():
    rng = np.random.default_rng(5)
    latencies = [*rng.integers(1, 9, 200).astype(float), *rng.lognormal(size=200)]
    frame = LatencyFrame(size=60)
    for i, latency in enumerate(latencies, 1):
        frame.add(latency)
        latest = latencies[max(0, i - 60):i]
        assert list(frame.arrived) == latest and frame.sorted == sorted(latest)
        for q in (0, 0.5, 0.95, 0.99, 1):
            assert abs(frame.percentile(q) - np.percentile(latest, 100 * q)) < 1e-12
        if len(latest) >= 50:
            assert abs(frame.mean_of(31, 50) - np.mean(latest[-50:-30])) < 1e-12


def test_percentiles_across_blocks(spark):
    rng = np.random.default_rng(6)
    latencies = rng.lognormal(size=300)
    minutes = pd.date_range("2025-02-01", periods=300, freq="min")
    series = spark.createDataFrame(pd.DataFrame({"endpoint": "/a", "window_start": minutes, "_r": range(300),
                                                 "avg_response_time": latencies}))
    found = _latency_percentiles(series, max_history=40, block_rows=64).orderBy("window_start").toPandas()
    expected = [np.percentile(latencies[max(0, i - 39):i + 1], [95, 99]) for i in range(300)]
    assert np.abs(found[["p95", "p99"]].to_numpy() - expected).max() < 1e-12
