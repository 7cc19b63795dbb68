"""Hand-computed answers for the analyses on small made-up fleets."""

from __future__ import annotations

import datetime as dt
import math

from fleetlens import schema as S
from fleetlens.plans import analyses as A
from tests.helpers import AS_OF, gauge_rows, gpu, minutes_before


def test_window_bounds_are_inclusive(spark):
    pts = [
        {"name": S.GPU_UTIL, "time": AS_OF - dt.timedelta(hours=1), "value": 10.0, "labels": gpu("a")},
        {"name": S.GPU_UTIL, "time": AS_OF - dt.timedelta(hours=1, microseconds=1), "value": 20.0, "labels": gpu("a")},
        {"name": S.GPU_UTIL, "time": AS_OF, "value": 30.0, "labels": gpu("a")},
        {"name": S.GPU_UTIL, "time": AS_OF + dt.timedelta(microseconds=1), "value": 40.0, "labels": gpu("a")},
    ]
    out = A.utilization_percentiles(gauge_rows(spark, pts), as_of=AS_OF).collect()
    assert [r.samples for r in out] == [2]


def test_percentiles_interpolate(spark):
    pts = [{"name": S.GPU_UTIL, "time": minutes_before(i + 1), "value": v, "labels": gpu("a")}
           for i, v in enumerate([10.0, 20.0, 30.0, 100.0])]
    pts.append({"name": S.GPU_UTIL, "time": minutes_before(2), "value": None, "labels": gpu("b")})
    (r,) = A.utilization_percentiles(gauge_rows(spark, pts), as_of=AS_OF).collect()
    assert (r.util_p50_pct, r.samples) == (25.0, 5)
    assert math.isclose(r.util_p95_pct, 89.5) and math.isclose(r.util_p99_pct, 97.9)


def test_cloud_only_on_resource_is_a_null_group(spark):
    pts = [{"name": S.GPU_UTIL, "time": minutes_before(1), "value": 5.0, "labels": gpu("a", cloud=None, region=None),
            "resource": '{"cloud.provider":"aws"}'}]
    (r,) = A.utilization_percentiles(gauge_rows(spark, pts), as_of=AS_OF).collect()
    assert r.cloud is None and r.region is None


def test_hottest_takes_newest_and_breaks_ties(spark):
    pts = [
        {"name": S.GPU_TEMP, "time": minutes_before(4), "value": 95.0, "labels": gpu("a")},
        {"name": S.GPU_TEMP, "time": minutes_before(1), "value": 60.0, "labels": gpu("a")},
        {"name": S.GPU_TEMP, "time": minutes_before(2), "value": 70.0, "labels": gpu("b")},
        {"name": S.GPU_TEMP, "time": minutes_before(6), "value": 99.0, "labels": gpu("c")},
    ]
    out = A.hottest_gpus(gauge_rows(spark, pts), as_of=AS_OF).collect()
    assert [(r.gpu_uuid, r.temp_c) for r in out] == [("b", 70.0), ("a", 60.0)]
    ties = [{"name": S.GPU_TEMP, "time": minutes_before(1), "value": 80.0, "labels": gpu(f"g{i:02d}")}
            for i in range(11)]
    out = A.hottest_gpus(gauge_rows(spark, ties), as_of=AS_OF).collect()
    assert [r.gpu_uuid for r in out] == [f"g{i:02d}" for i in range(10)]


def test_hottest_nan_first_and_missing_uuid_is_one_gpu(spark):
    other = {"Hostname": "h9", "UUID": "x"}
    pts = [
        {"name": S.GPU_TEMP, "time": minutes_before(1), "value": float("nan"), "labels": gpu("n")},
        {"name": S.GPU_TEMP, "time": minutes_before(1), "value": 90.0, "labels": gpu("m")},
        {"name": S.GPU_TEMP, "time": minutes_before(1), "value": 50.0, "labels": other},
        {"name": S.GPU_TEMP, "time": minutes_before(2), "value": 51.0, "labels": other},
    ]
    out = A.hottest_gpus(gauge_rows(spark, pts), as_of=AS_OF).collect()
    assert math.isnan(out[0].temp_c) and out[1].temp_c == 90.0
    assert [(r.gpu_uuid, r.temp_c) for r in out[2:]] == [(None, 50.0)]


def test_xid_counts_gpus_not_errors(spark):
    pts = [{"name": S.XID_ERRORS, "time": minutes_before(i + 1), "value": v, "labels": gpu(u)}
           for i, (u, v) in enumerate([("a", 79.0), ("a", 79.0), ("a", 79.0), ("b", 13.0), ("c", 0.0)])]
    (r,) = A.xid_errors(gauge_rows(spark, pts), as_of=AS_OF).collect()
    assert (r.max_xid_seen, r.gpus_affected) == (79.0, 2)


def test_power_draw_versus_normalized(spark):
    pts = [{"name": S.POWER_USAGE, "time": AS_OF - dt.timedelta(minutes=3) + dt.timedelta(seconds=10 * i), "value": 500.0,
            "labels": gpu("a")} for i in range(6)]
    df = gauge_rows(spark, pts)
    assert [r.kilowatts for r in A.power_draw(df, as_of=AS_OF).collect()] == [3.0]
    assert [r.kilowatts for r in A.power_draw_normalized(df, as_of=AS_OF).collect()] == [0.5]


def test_memory_pressure_threshold_and_zero(spark):
    def fb(u, used, free, t_used=1, t_free=1):
        out = []
        if used is not None:
            out.append({"name": S.FB_USED, "time": minutes_before(t_used), "value": used, "labels": gpu(u)})
        if free is not None:
            out.append({"name": S.FB_FREE, "time": minutes_before(t_free), "value": free, "labels": gpu(u)})
        return out

    pts = (fb("exact", 65536.0, 16384.0) + fb("above", 65537.0, 16383.0) + fb("zero", 0.0, 0.0)
           + fb("nofree", 100.0, None) + fb("split", 90.0, 10.0, 1, 4))
    out = A.memory_pressure(gauge_rows(spark, pts), as_of=AS_OF).collect()
    assert {(r.gpu_uuid, r.pct_used) for r in out} == {("above", 80.0), ("split", 90.0)}


def test_snapshot_leaves_out_memory_of_two_hosts(spark):
    pts = [
        {"name": S.FB_USED, "time": minutes_before(1), "value": 90.0, "labels": gpu("moved", host="h1")},
        {"name": S.FB_FREE, "time": minutes_before(1), "value": 10.0, "labels": gpu("moved", host="h2")},
        {"name": S.FB_USED, "time": minutes_before(1), "value": 90.0, "labels": gpu("stays")},
        {"name": S.FB_FREE, "time": minutes_before(1), "value": 10.0, "labels": gpu("stays")},
    ]
    out = A.fleet_status_snapshot(gauge_rows(spark, pts), as_of=AS_OF).collect()
    assert {r.gpu_uuid: r.pct_used for r in out} == {"moved": None, "stays": 90.0}


def test_underutilized_needs_no_minimum_samples(spark):
    pts = [{"name": S.GPU_UTIL, "time": minutes_before(i + 1), "value": 10.0, "labels": gpu("a")} for i in range(5)]
    pts.append({"name": S.GPU_UTIL, "time": minutes_before(3), "value": 9.0, "labels": gpu("b")})
    out = A.underutilized_gpus(gauge_rows(spark, pts), as_of=AS_OF).collect()
    assert [(r.gpu_uuid, r.samples) for r in out] == [("b", 1)]


def test_thermal_throttling_cases(spark):
    def minute(u, temps, clocks):
        base = AS_OF - dt.timedelta(minutes=10)
        pts = [{"name": S.GPU_TEMP, "time": base + dt.timedelta(seconds=i), "value": t, "labels": gpu(u)}
               for i, t in enumerate(temps)]
        pts += [{"name": S.SM_CLOCK, "time": base + dt.timedelta(seconds=i), "value": c, "labels": gpu(u)}
                for i, c in enumerate(clocks)]
        return pts

    pts = minute("yes", [86.0, 80.0], [1410.0, 1410.0]) + minute("mixed", [86.0, 80.0], [1410.0, 1980.0])
    pts += minute("cool", [85.0], [1410.0]) + minute("noclock", [90.0], [])
    out = A.thermal_throttling(gauge_rows(spark, pts), as_of=AS_OF).collect()
    assert [(r.gpu_uuid, r.temp_c, r.sm_clock_mhz) for r in out] == [("yes", 86.0, 1410.0)]


def test_recent_points_only_today(spark):
    pts = [
        {"name": S.GPU_UTIL, "time": dt.datetime(2026, 3, 1, 23, 59, tzinfo=dt.timezone.utc), "value": 1.0,
         "labels": gpu("a")},
        {"name": S.GPU_UTIL, "time": dt.datetime(2026, 3, 2, 0, 1, tzinfo=dt.timezone.utc), "value": 2.0,
         "labels": gpu("a")},
    ]
    out = A.recent_points(gauge_rows(spark, pts), as_of=AS_OF).collect()
    assert [r.value for r in out] == [2.0]


def test_labels_ignore_misspelt_keys_and_bad_json(spark):
    pts = [
        {"name": S.GPU_UTIL, "time": minutes_before(1), "value": 1.0, "attrs": '{"UUID":"x","gpu":3}'},
        *[{"name": S.GPU_UTIL, "time": minutes_before(1), "value": 1.0, "attrs": a} for a in (
            "{not json", '{"uuid":"x"} junk', "{'uuid':'x'}", '{"uuid":"x"},{"uuid":"y"}', '{"uuid":"x"}]', '{"uuid":"x"}}', None)],
        {"name": S.GPU_UTIL, "time": minutes_before(1), "value": 1.0, "attrs": ' {"uuid":"}x","more":{"uuid":"y"},"gpu":4} '},
    ]
    out = sorted(A.fleet_labels(gauge_rows(spark, pts)).collect(), key=lambda r: r.record_id)
    assert [(r.gpu_uuid, r.gpu_idx) for r in out] == [(None, "3"), *[(None, None)] * 7, ("}x", "4")]


def test_stale_gpus(spark):
    pts = [
        {"name": S.GPU_TEMP, "time": minutes_before(30), "value": 1.0, "labels": gpu("quiet")},
        {"name": S.GPU_UTIL, "time": minutes_before(30), "value": 1.0, "labels": gpu("quiet")},
        {"name": S.GPU_TEMP, "time": minutes_before(1), "value": 1.0, "labels": gpu("busy")},
        {"name": S.GPU_TEMP, "time": minutes_before(60 * 25), "value": 1.0, "labels": gpu("gone")},
    ]
    out = A.stale_gpus(gauge_rows(spark, pts), as_of=AS_OF).collect()
    assert [(r.gpu_uuid, r.last_metric, r.age_seconds) for r in out] == [("quiet", S.GPU_UTIL, 1800.0)]


def test_nvlink_rate_and_reset(spark):
    readings = [(10, 1000.0), (9, 1600.0), (8, 100.0), (7, 400.0)]
    pts = [{"name": S.NVLINK_BANDWIDTH_TOTAL, "time": minutes_before(m), "value": v, "labels": gpu("a")}
           for m, v in readings]
    out = A.nvlink_bandwidth_rate(gauge_rows(spark, pts), as_of=AS_OF).orderBy("minute").collect()
    assert [r.mb_per_second for r in out] == [10.0, None, 5.0]


def test_live_clock_has_no_upper_bound(spark):
    now = dt.datetime.now(dt.timezone.utc)
    pts = [{"name": S.GPU_UTIL, "time": now - dt.timedelta(minutes=10), "value": 1.0, "labels": gpu("a")},
           {"name": S.GPU_UTIL, "time": now + dt.timedelta(hours=2), "value": 3.0, "labels": gpu("a")},
           {"name": S.GPU_UTIL, "time": now - dt.timedelta(hours=2), "value": 5.0, "labels": gpu("a")}]
    (r,) = A.utilization_percentiles(gauge_rows(spark, pts)).collect()
    assert (r.samples, r.util_p50_pct) == (2, 2.0)
