"""Plan checks: filters reach the scan, and no job evaluates Python row by row."""

from __future__ import annotations

import pytest

from fleetlens.plans import jobs

READ_ONLY_JOBS = [
    "ingest_rate", "utilization_percentiles", "hottest_gpus", "xid_errors", "power_draw",
    "power_draw_normalized", "memory_pressure", "underutilized_gpus", "thermal_throttling", "recent_points",
    "fleet_labels", "latest_per_series", "gpu_minute_wide", "fleet_inventory", "series_cardinality",
    "fleet_status_snapshot", "stale_gpus", "nvlink_bandwidth_rate", "target_scrape_health",
    "utilization_percentiles_approx", "underutilized_gpus_approx", "parse_scrapes", "keep_metrics",
    "attach_target_labels", "samples_to_metrics", "upsert_resource", "promote_columns", "validate_metrics",
    "dedupe_replays", "flatten_otlp", "flatten_otlp_gauges", "flatten_otlp_sums", "flatten_otlp_histograms",
    "flatten_otlp_exponential_histograms", "flatten_otlp_summaries", "flatten_otlp_exemplars",
    "flatten_otlp_attributes",
]

WINDOWED = ["ingest_rate", "utilization_percentiles", "hottest_gpus", "xid_errors", "power_draw",
            "memory_pressure", "underutilized_gpus", "thermal_throttling", "nvlink_bandwidth_rate"]


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", WINDOWED)
def test_time_window_reaches_the_scan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    pushed = plan.split("PushedFilters: [")[1].split("ReadSchema")[0]
    assert "GreaterThanOrEqual(time," in pushed and "LessThanOrEqual(time," in pushed
    assert "EqualTo(name," in pushed or "In(name," in pushed or "StringStartsWith(name," in pushed \
        or name == "ingest_rate"
