"""The traffic history equals one count over the whole log, however it is delivered."""

import os

import pandas as pd
import pytest

from trafficlens.plans import history
from trafficlens.sources import tables


def test_deliveries_in_any_order(spark, tables_dir, tmp_path):
    log = tables.read_table(spark, tables_dir, "api_logs")
    path = str(tmp_path)
    for part in ("id % 3 = 2", "id % 3 = 0 or id % 7 = 2", "id % 3 = 2", "id % 3 = 1"):
        history.apply_delivery(log.filter(part), path)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in history.read_history(spark, path).collect()}
    requests = pd.read_parquet(os.path.join(tables_dir, "api_logs.parquet")).drop_duplicates("id")
    requests["mode"] = requests["is_simulation"].eq(True).map({True: "simulation", False: "live"})
    requests["hour"] = requests["ts"].dt.tz_localize(None).dt.floor("h") if requests["ts"].dt.tz else requests["ts"].dt.floor("h")
    groups = requests.groupby(["mode", "endpoint", "hour"])
    assert len(got) == groups.ngroups
    for key, g in groups:
        latency = g["response_time_ms"].dropna()
        want = (len(g), int((g["status_code"] >= 400).sum()), g["ip_address"].nunique(),
                latency.mean() if len(latency) else None, latency.quantile(0.95) if len(latency) else None)
        assert got[(key[0], key[1], key[2].to_pydatetime())] == pytest.approx(want)
    stored = spark.read.parquet(f"{path}/history").count()
    history.apply_delivery(log.filter("id % 3 = 1"), path)
    assert spark.read.parquet(f"{path}/history").count() == stored
