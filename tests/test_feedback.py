"""Adaptive baselines, verdicts, stress copies and text weights."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trafficlens.operators import baselines as bl
from trafficlens.operators import telemetry as tm


def _latencies():
    """Eighty calm windows, then one slow one."""
    return [100.0 + i % 3 for i in range(80)] + [900.0]


@pytest.mark.parametrize("evades, hits", [(False, 1), (True, 0)])
def test_windows_with_evasion_hits_stay_out_of_the_baselines(evades, hits):
    times = pd.date_range("2025-02-01", periods=81, freq="min")
    series = pd.DataFrame({"endpoint": "/login", "window_start": times, "avg_response_time": _latencies(),
                           "error_rate": 0.0, "evades": evades})
    found = bl._adaptive_fold(series, 3.5, 0.1)
    assert (found.window_start == times[-1]).sum() == hits
    assert not evades or found.empty


def test_subtle_copies_change_two_or_three_features(spark):
    names = ["a", "b", "c", "d", "e", "f"]
    rows = [(i, 0.0 if i == 0 else 1000.0 if i == 1 else 10.0) for i in range(60)]
    df = spark.createDataFrame(rows, "k long, v double").select(
        "k", F.timestamp_seconds("k").alias("ts"), *[F.col("v").alias(n) for n in names])
    subtle = tm.stress_features(df, "k", names).filter("scenario = 'subtle' AND k > 1").toPandas()
    assert set((subtle[names] != 10.0).sum(axis=1)) == {2, 3}


def test_feature_without_values_keeps_its_row(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    profile = {r.feature: r for r in tm.feature_profile(df, ["a", "b"]).collect()}
    assert (profile["a"]["count"], profile["a"]["q50"]) == (2, 2.0)
    assert (profile["b"]["count"], profile["b"]["mean"]) == (0, None)
