"""Streams that share one table: nothing lost or stored twice, whatever is repeated."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens import schema as S
from fleetlens.plans.ingest import scrape_points
from fleetlens.sources.tables import read_table
from fleetlens.streaming import shared
from fleetlens.streaming.ingest import read_landing, run_until_caught_up


S_TIME = dt.datetime(2026, 3, 1)


def run_all(spark, base, folder):
    landed = {t: read_landing(spark, base, t) for t in ("scrapes", "otlp_requests")}
    queries = shared.start_regional(landed["scrapes"], read_table(spark, base, "scrape_targets"), landed["otlp_requests"], folder,
                                    service="gpu-fleet", namespace="gpu.telemetry", available_now=True)
    for query in queries.values():
        run_until_caught_up(query)
    return queries


def view_of(spark, base):
    points = scrape_points(read_table(spark, base, "scrapes"), read_table(spark, base, "scrape_targets"), service="s", namespace="n")
    return sorted(map(repr, shared.fleet_view(shared.newest_points(points.where("reject_reason is null"))).collect()))


def test_view_of_odd_values(spark):
    rows = [("aws", "west", g, n, (S_TIME, v)) for g, n, v in (
        ("a", S.GPU_UTIL, 10.0), ("b", S.GPU_UTIL, 20.0), ("a", S.FB_USED, 0.0), ("a", S.FB_FREE, 0.0), ("b", S.FB_USED, 9.0), ("b", S.FB_FREE, 1.0),
        ("c", S.FB_USED, 9.0), ("c", S.XID_ERRORS, 13.0), ("c", S.GPU_TEMP, None), ("c", S.POWER_USAGE, float("nan")))]
    view = shared.fleet_view(spark.createDataFrame(rows + [(None, None, "d", "other", (S_TIME, 1.0))], shared.NEWEST_SCHEMA)).orderBy("cloud").collect()
    assert [tuple(r)[:5] + tuple(r)[6:8] for r in view] == [(None, None, 1, None, None, 0, 0), ("aws", "west", 3, 15.0, None, 1, 1)]
    assert view[0].kilowatts is None and view[1].kilowatts != view[1].kilowatts
