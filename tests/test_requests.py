"""Jobs over the request log read only the rows they are asked for."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from trafficlens.plans import dashboards
from trafficlens.sources import tables


def _scan_filters(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("PushedFilters: ")[1] for line in plan.splitlines() if "PushedFilters: " in line]


@pytest.mark.parametrize("job, column", [(dashboards.traffic_overview, "ts"), (dashboards.endpoint_analytics, "ts")
                                         ])
def test_filters_reach_the_scan(spark, small, job, column):
    assert any(f"({column}" in found for found in _scan_filters(job(spark, small)))


def test_overview_counts_the_last_day(spark, small):
    rows = tables.read_table(spark, small, "api_logs").dropDuplicates(["id"])
    start = dashboards.AS_OF - timedelta(hours=24)
    expected = rows.filter(F.col("ts").between(F.lit(start), F.lit(dashboards.AS_OF))).count()
    total = dashboards.traffic_overview(spark, small).filter("is_total").first()
    assert (total.requests if total else 0) == expected
