"""Telemetry statistics against numpy and pandas."""

import math
import os

import numpy as np
import pandas as pd

from trafficlens.operators import drift
from trafficlens.operators.telemetry import FEATURES
from trafficlens.plans import telemetry as tj


def _ks_p(z):
    if z <= 0.3:
        return 1.0
    return min(1.0, max(0.0, 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * z * z) for k in range(1, 500))))


def test_drift_report(spark, tables_dir):
    t = pd.read_parquet(os.path.join(tables_dir, "telemetry.parquet"))
    cut = pd.Timestamp("2025-02-16", tz="UTC")
    got = tj.drift_report(spark, tables_dir).toPandas().set_index("feature")
    assert list(got.index) == list(FEATURES)
    for f in FEATURES:
        a, b = t[t.ts < cut][f].dropna().values, t[t.ts >= cut][f].dropna().values
        r = got.loc[f]
        if len(a) == 0 or len(b) == 0:
            assert r.ks_statistic == 0 and r.p_value == 1 and r.wasserstein == 0
            continue
        vals = np.sort(np.unique(np.concatenate([a, b])))
        fa = np.searchsorted(np.sort(a), vals, side="right") / len(a)
        fb = np.searchsorted(np.sort(b), vals, side="right") / len(b)
        d = np.abs(fa - fb).max()
        w = (np.diff(vals) * np.abs(fa - fb)[:-1]).sum()
        en = len(a) * len(b) / (len(a) + len(b))
        assert abs(r.ks_statistic - d) < 1e-12
        assert abs(r.wasserstein - w) < 1e-6 * max(1, w)
        assert abs(r.p_value - _ks_p(math.sqrt(en) * d)) < 1e-6
        assert abs(r.current_std - b.std()) < 1e-9 * max(1, b.std())


def test_correlation_and_profile(spark, tables_dir):
    t = pd.read_parquet(os.path.join(tables_dir, "telemetry.parquet"))
    got = tj.feature_correlation(spark, tables_dir).toPandas()
    assert len(got) == len(FEATURES) ** 2
    for r in got.itertuples():
        d = t[[r.feature_a, r.feature_b]].dropna().astype(float)
        x, y = d.iloc[:, 0], d.iloc[:, 1]
        if len(d) < 2 or x.std() == 0 or y.std() == 0:
            assert pd.isna(r.r)
        else:
            want = 1.0 if r.feature_a == r.feature_b else np.corrcoef(x, y)[0, 1]
            assert abs(r.r - want) < 1e-9
    prof = tj.feature_profile(spark, tables_dir).toPandas().set_index("feature")
    for f in list(FEATURES) + ["label"]:
        v = t[f].dropna().astype(float)
        row = prof.loc[f]
        assert row["count"] == len(v)
        if len(v):
            assert abs(row["mean"] - v.mean()) < 1e-9 * max(1, abs(v.mean()))
            assert abs(row["q75"] - v.quantile(0.75)) < 1e-9 * max(1, abs(v.quantile(0.75)))


def test_standardize_fits_on_training_rows(spark, tables_dir):
    t = pd.read_parquet(os.path.join(tables_dir, "telemetry.parquet"))
    ok = t[list(FEATURES)].notna().all(axis=1)
    for f in ("avg_response_time", "request_count", "error_rate", "payload_avg_size"):
        ok &= t[f] >= 0
    clean = t[ok & (t.error_rate <= 1)]
    train = clean[clean.ts < pd.Timestamp("2025-02-16", tz="UTC")]
    got = tj.standardize(spark, tables_dir).toPandas()
    got["ts"] = pd.to_datetime(got.ts).dt.tz_localize("UTC") if got.ts.dt.tz is None else got.ts
    merged = got.merge(clean.drop_duplicates(["service", "ts"]), on=["service", "ts"], suffixes=("", "_raw"))
    assert len(merged) == len(got) == len(clean.drop_duplicates(["service", "ts"]))
    for f in FEATURES:
        sd = train[f].astype(float).std(ddof=0)
        sd = 1.0 if sd == 0 or np.isnan(sd) else sd
        want = (merged[f + "_raw"].astype(float) - train[f].astype(float).mean()) / sd
        assert np.allclose(merged[f], want, atol=1e-9)


def test_drift_of_a_feature_without_values(spark):
    schema = "day int, a double, b double, c double"
    reference = spark.createDataFrame([(0, float(i), float(i), None) for i in range(50)], schema)
    current = spark.createDataFrame([(1, float(i), None, None) for i in range(50)]
                                    + [(2, 100.0 + i, float(i), 1.0) for i in range(50)], schema)
    features = ["a", "b", "c"]
    checks = drift.drift_stats(drift.long_form(reference, features), drift.long_form(current, features, ["day"]), ["day"])
    found = {(r.day, r.feature): (r.ks_statistic, r.drift, r.reference_n, r.current_n) for r in checks.collect()}
    assert found == {(1, "a"): (0.0, False, 50, 50), (1, "b"): (0.0, False, 50, 0), (1, "c"): (0.0, False, 0, 0),
                     (2, "a"): (1.0, True, 50, 50), (2, "b"): (0.0, False, 50, 50), (2, "c"): (0.0, False, 0, 50)}
