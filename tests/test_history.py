"""Histories against plain loops over made-up points with copies, ties, gaps, NaN and missing labels."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import statistics
from collections import defaultdict

import pytest

from fleetlens import schema as S
from fleetlens.plans import jobs
from tests.helpers import AS_OF, UTC, gauge_rows, gpu

MINUTE = dt.timedelta(minutes=1)
NAMES = [S.GPU_UTIL, S.GPU_TEMP, S.POWER_USAGE, S.XID_ERRORS, S.SM_CLOCK]


def made_up_points(seed: int, n: int = 900) -> list[dict]:
    draw, out = random.Random(seed), []
    for i in range(n):
        gpu = draw.choice(["busy", "busy", "busy", "a", "b", "c", "d", None])
        time = AS_OF - dt.timedelta(seconds=draw.choice([draw.randrange(0, 7200), draw.randrange(0, 90_000), draw.randrange(0, 40) * 60, -30]))
        name = draw.choice(NAMES)
        value = {S.GPU_TEMP: draw.choice([60.0, 84.5, 85.0, 85.5, 91.0]), S.XID_ERRORS: draw.choice([0.0, 0.0, 13.0, 31.0])}.get(name, draw.uniform(0, 30))
        labels = {"uuid": gpu, "Hostname": draw.choice([None, "h1", "h2"]) if gpu == "a" else "h1" if gpu in ("busy", "b") else "h2"}
        labels |= {"cloud_provider": draw.choice(["aws", None]), "cloud_region": draw.choice(["west", "east", None]) if gpu == "c" else "west"}
        out.append({"record_id": f"r{i}", "name": name, "time": draw.choice([time] * 30 + [None]), "value": draw.choice([value] * 20 + [None, math.nan]),
                    "labels": {k: v for k, v in labels.items() if v is not None}})
    return out + draw.sample(out, n // 10)


def readings(points, names, until=None, since=None):
    """{(gpu, name): {time: (highest value, largest host)}} and the points themselves."""
    kept = [p for p in points if p["name"] in names and p["time"] and p["value"] is not None and not math.isnan(p["value"]) and "uuid" in p["labels"]
            and (until is None or p["time"] <= until) and (since is None or p["time"] >= since)]
    out = defaultdict(dict)
    for p in kept:
        value, host = out[p["labels"]["uuid"], p["name"]].get(p["time"], (-math.inf, ""))
        out[p["labels"]["uuid"], p["name"]][p["time"]] = max(value, p["value"]), max(host, p["labels"].get("Hostname", ""))
    return out, kept


def same(frame, want, places=6):
    norm = lambda v: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else round(v, places) + 0.0 if isinstance(v, float) else v
    rows = lambda table: sorted((tuple(map(norm, r)) for r in table), key=repr)
    got = rows(frame.collect())
    assert got == rows(want) and got


@pytest.fixture(params=[1, 2])
def points(request):
    return made_up_points(request.param)


# -- Points with exemplars and buckets ----------------------------------------------------------


def row(record_id, time, name, **columns):
    nanos = round(time.timestamp()) * 10**9 if isinstance(time, dt.datetime) else time
    time = dt.datetime.fromtimestamp(nanos // 10**9, UTC)
    return tuple({"record_id": record_id, "time": time, "date": time.date(), "name": name, "time_unix_nano": nanos, **columns}.get(c) for c in S.METRICS_COLUMNS)


def quantile(counts, bounds, q):
    wanted, total = q * sum(counts), 0
    for i, n in enumerate(counts):
        total += n
        if n and total >= wanted:
            if i == len(bounds):
                return bounds[-1] if bounds else None
            if i == 0 and bounds[0] <= 0:
                return bounds[0]
            low = bounds[i - 1] if i else 0.0
            return low + (bounds[i] - low) * (wanted - total + n) / n


# -- Newest readings and throttling, in batch and kept current -----------------------------------


def landed(spark, tmp_path, points):
    gauge_rows(spark, points).write.parquet(f"{tmp_path}/otel_metrics.parquet")
    return str(tmp_path)


def label(point, *keys):
    return tuple(point["labels"].get(k) for k in keys)


def rank(point):
    """By time, then value: NaN above every number, NULL below."""
    value = point["value"]
    return point["time"], (0, 0.0) if value is None else (2, 0.0) if math.isnan(value) else (1, value)


@pytest.mark.parametrize("live", [False, True])
def test_hottest(spark, tmp_path, live):
    points = [p for p in made_up_points(5) if p["value"] is not None]
    newest = {}
    for p in points:
        if p["name"] == S.GPU_TEMP and p["time"] and (live or AS_OF - 5 * MINUTE <= p["time"] <= AS_OF):
            gpu = p["labels"].get("uuid")
            newest[gpu] = max(newest.get(gpu, p), p, key=rank)
    want = sorted(((rank(p)[1], g or "", p["time"].replace(tzinfo=None)) for g, p in newest.items()), key=lambda r: (-r[0][0], -r[0][1], r[1]))[:10]
    job = jobs.live_hottest_gpus if live else jobs.hottest_gpus
    got = [(rank({"time": None, "value": r.temp_c})[1], r.gpu_uuid or "", r.time) for r in job(spark, landed(spark, tmp_path, points)).collect()]
    assert got == want and len(got) > 2


@pytest.mark.parametrize("live", [False, True])
def test_throttling(spark, tmp_path, live):
    points = [p | {"value": p["value"] and p["value"] + 1965} if p["name"] == S.SM_CLOCK else p for p in made_up_points(6, 3000)]
    groups = defaultdict(lambda: ([], []))
    for p in points:
        if p["name"] in (S.GPU_TEMP, S.SM_CLOCK) and p["time"] and p["value"] is not None and (live or AS_OF - 60 * MINUTE <= p["time"] <= AS_OF):
            key = *label(p, "cloud_provider", "Hostname", "uuid"), p["time"].replace(second=0, microsecond=0)
            groups[key][p["name"] == S.SM_CLOCK].append(math.inf if math.isnan(p["value"]) else p["value"])
    want = [(*k, max(t), max(c)) for k, (t, c) in groups.items() if t and c and max(t) > 85 and max(c) < 1980]
    job = jobs.live_thermal_throttling if live else jobs.thermal_throttling
    got = [tuple(math.inf if isinstance(v, float) and math.isnan(v) else v for v in r) for r in job(spark, landed(spark, tmp_path, points)).collect()]
    assert sorted(map(repr, got)) == sorted(repr((*w[:3], w[3].replace(tzinfo=None), *w[4:])) for w in want) and got


def test_status_of_each_gpu(spark, tmp_path):
    at = lambda minutes: AS_OF - minutes * MINUTE
    rows = [(S.GPU_TEMP, 4, 90.0), (S.GPU_TEMP, 6, 99.0), (S.FB_USED, 1, 3.0), (S.FB_FREE, 2, 1.0), (S.SM_CLOCK, 4, 1500.0), (S.GPU_UTIL, 30, 50.0),
            (S.GPU_UTIL, 20, 70.0), (S.GPU_UTIL, 70, 0.0), (S.XID_ERRORS, 600, 13.0), (S.XID_ERRORS, 5, 0.0)]
    points = [{"name": n, "time": at(m), "value": v, "labels": gpu("a")} for n, m, v in rows]
    points += [{"name": S.GPU_TEMP, "time": at(30), "value": 99.0, "labels": gpu("b", cloud=None)}, {"name": S.GPU_TEMP, "time": at(1500), "value": 99.0, "labels": gpu("c")}]
    got = {r.gpu_uuid: tuple(r)[1:] for r in jobs.fleet_status_snapshot(spark, landed(spark, tmp_path, points)).collect()}
    assert got == {"a": ("h1", "aws", "us-east-1", 90.0, 75.0, 69.0, 13.0, True), "b": ("h1", None, "us-east-1", None, None, None, None, False)}
