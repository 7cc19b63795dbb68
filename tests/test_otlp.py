"""OTLP/JSON flattening on a made-up export request covering every point kind."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fleetlens import schema as S
from fleetlens.operators import otlp as O

NS = "1772427600000000001"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _kv(key, **value):
    return {"key": key, "value": value}


def _payload():
    """A made-up request: two resources, all five kinds, an exemplar, typed and nested attributes."""
    point_attrs = [_kv("uuid", stringValue="GPU-a"), _kv("gpu", intValue="3"), _kv("Hostname", stringValue="h1"),
                   _kv("ratio", doubleValue=0.5), _kv("ok", boolValue=True),
                   _kv("list", arrayValue={"values": [{"intValue": "1"}, {"stringValue": "x"}]}),
                   _kv("kv", kvlistValue={"values": [{"key": "a", "value": {"stringValue": "b"}}]})]
    exemplar = {"filteredAttributes": [_kv("span.kind", stringValue="server")], "timeUnixNano": NS,
                "asDouble": 1.5, "spanId": "a0343cd9fbf27916", "traceId": "14292c79aad3dc0cf70ed6a8d6c5aa24"}
    metrics = [
        {"name": S.GPU_TEMP, "description": "temp", "unit": "C", "gauge": {"dataPoints": [
            {"attributes": point_attrs, "timeUnixNano": NS, "startTimeUnixNano": "0", "asInt": "71",
             "exemplars": [exemplar]},
            {"attributes": [_kv("uuid", stringValue="GPU-b"), _kv("gpu", stringValue="4")], "timeUnixNano": NS,
             "asDouble": 65.5, "flags": 1}]}},
        {"name": S.NVLINK_BANDWIDTH_TOTAL, "sum": {"dataPoints": [
            {"attributes": [_kv("uuid", stringValue="GPU-a")], "timeUnixNano": NS, "startTimeUnixNano": "5",
             "asInt": "12345"}], "aggregationTemporality": 2, "isMonotonic": True}},
        {"name": "delta_sum", "sum": {"dataPoints": [{"timeUnixNano": NS, "asDouble": 2.0}],
                                      "aggregationTemporality": 1}},
        {"name": "lat", "histogram": {"dataPoints": [
            {"timeUnixNano": NS, "count": "6", "sum": 1.5, "bucketCounts": ["1", "2", "3"],
             "explicitBounds": [0.1, 0.5], "min": 0.01, "max": 0.9, "exemplars": [exemplar]}]}},
        {"name": "kern", "exponentialHistogram": {"dataPoints": [
            {"timeUnixNano": NS, "count": "5", "sum": 9.0, "scale": -2, "zeroCount": "1",
             "positive": {"offset": 3, "bucketCounts": ["2", "2"]}}], "aggregationTemporality": 1}},
        {"name": "send", "summary": {"dataPoints": [
            {"timeUnixNano": NS, "count": "4", "sum": 2.0,
             "quantileValues": [{"quantile": 0.5, "value": 0.4}, {"quantile": 0.99, "value": 0.9}]}]}},
        {"name": S.POWER_USAGE, "gauge": {"dataPoints": []}},
    ]
    return {"resourceMetrics": [
        {"resource": {"attributes": [_kv("service.name", stringValue="old"), _kv("host.cpu.cores", intValue="96")]},
         "scopeMetrics": [{"scope": {"name": "recv", "version": "1"}, "metrics": metrics}]},
        {"resource": {"attributes": [_kv("host.name", stringValue="h2")]},
         "scopeMetrics": [{"scope": {"name": "recv2"}, "metrics": [
             {"name": S.GPU_UTIL, "gauge": {"dataPoints": [{"timeUnixNano": NS, "asDouble": 50.0}]}}]}]},
    ]}


@pytest.fixture()
def requests(spark):
    at = dt.datetime(2026, 3, 2, 5, 0, tzinfo=dt.timezone.utc)
    good = json.dumps(_payload())
    rows = [(1, at, good), (2, at, good), (3, at, good[:-10])]  # 2 replays 1; 3 is truncated on purpose
    return spark.createDataFrame(rows, S.OTLP_REQUESTS_SCHEMA)


def test_flatten_every_kind(requests):
    rows = O.flatten_otlp(requests).collect()
    ok = [r for r in rows if r.reject_reason is None]
    assert len(ok) == 2 * 8
    assert [r.request_id for r in rows if r.reject_reason] == [3]
    kinds = sorted({r.metric_type for r in ok})
    assert kinds == ["exponential_histogram", "gauge", "histogram", "sum", "summary"]
    first = [r for r in ok if r.request_id == 1 and r.name == S.GPU_TEMP][0]
    assert (first.resource_service, first.scope_name, first.attribute_count) == ("old", "recv", 7)
    assert first.time_unix_nano == int(NS)


def test_gauges_and_sums(requests):
    g = sorted((r for r in O.flatten_gauges(requests).collect() if r.request_id == 1), key=lambda r: r.value)
    assert [(r.value, r.gpu_idx, r.flags, r.exemplar_count) for r in g] == [
        (50.0, None, 0, 0), (65.5, "4", 1, 0), (71.0, "3", 0, 1)]
    s = {r.name: r for r in O.flatten_sums(requests).collect() if r.request_id == 1}
    nv = s[S.NVLINK_BANDWIDTH_TOTAL]
    assert (nv.value, nv.aggregation_temporality, nv.is_monotonic, nv.start_time_unix_nano) == (
        12345.0, "CUMULATIVE", True, 5)
    assert (s["delta_sum"].aggregation_temporality, s["delta_sum"].is_monotonic) == ("DELTA", False)


def test_histograms_and_summaries(requests):
    (h,) = [r for r in O.flatten_histograms(requests).collect() if r.request_id == 1]
    assert (h["count"], h.bucket_counts, h.explicit_bounds, h.aggregation_temporality) == (
        6, [1, 2, 3], [0.1, 0.5], "UNSPECIFIED")
    assert sum(h.bucket_counts) == h["count"] and len(h.bucket_counts) == len(h.explicit_bounds) + 1
    (e,) = [r for r in O.flatten_exponential_histograms(requests).collect() if r.request_id == 1]
    assert (e.scale, e.zero_count, e.zero_threshold, e.positive_offset, e.positive_bucket_counts,
            e.negative_offset, e.negative_bucket_counts, e.aggregation_temporality) == (
        -2, 1, 0.0, 3, [2, 2], 0, [], "DELTA")
    assert e["count"] == e.zero_count + sum(e.positive_bucket_counts)
    (q,) = [r for r in O.flatten_summaries(requests).collect() if r.request_id == 1]
    assert [(v.quantile, v.value) for v in q.quantile_values] == [(0.5, 0.4), (0.99, 0.9)]


def test_exemplars_and_attributes(requests):
    ex = [r for r in O.flatten_exemplars(requests).collect() if r.request_id == 1]
    assert sorted(r.metric_type for r in ex) == ["gauge", "histogram"]
    assert all(r.span_id == "a0343cd9fbf27916" and r.filtered_attribute_count == 1 for r in ex)
    attrs = [r for r in O.flatten_attributes(requests).collect() if r.request_id == 1]
    by_key = {(r.level, r.key): r for r in attrs}
    assert by_key[("resource", "host.cpu.cores")].value_type == "int"
    assert by_key[("resource", "host.cpu.cores")].value_text == "96"
    assert by_key[("point", "ratio")].value_double == 0.5
    assert by_key[("point", "ok")].value_text == "true"
    assert (by_key[("point", "list")].value_type, by_key[("point", "list")].element_count) == ("array", 2)
    assert (by_key[("point", "kv")].value_type, by_key[("point", "kv")].element_count) == ("kvlist", 1)
    assert len([r for r in attrs if r.level == "resource"]) == 3


def test_json_round_trip_of_landed_points(spark, sf0001):
    """Render landed gauge points as OTLP/JSON requests, flatten them, and get the same points back."""
    from pyspark.sql import functions as F

    from fleetlens.sources.tables import read_table

    metrics = read_table(spark, sf0001, "otel_metrics").filter(
        F.col("gauge").isNotNull() & F.col("name").isNotNull() & F.col("time_unix_nano").isNotNull()
        & F.col("gauge.value").isNotNull() & ~F.isnan("gauge.value"))
    labels = F.coalesce(F.from_json("gauge.attributes", S.STRING_MAP), F.create_map().cast(S.STRING_MAP))
    kvs = F.transform(F.map_entries(labels), lambda e: F.struct(
        e["key"].alias("key"), F.struct(e["value"].alias("stringValue")).alias("value")))
    point = F.struct(kvs.alias("attributes"), F.col("time_unix_nano").cast("string").alias("timeUnixNano"),
                     F.col("gauge.value").alias("asDouble"))
    metric = F.struct(F.col("name").alias("name"), F.struct(F.array(point).alias("dataPoints")).alias("gauge"))
    request = F.struct(F.array(F.struct(F.array(F.struct(F.array(metric).alias("metrics"))).alias("scopeMetrics")))
                       .alias("resourceMetrics"))
    rendered = metrics.select(F.monotonically_increasing_id().alias("request_id"),
                              F.col("time").alias("received_at"), F.to_json(request).alias("payload"))
    flat = O.flatten_points(rendered).select(
        "name", O.to_long(F.col("point.timeUnixNano")).alias("t"), O.number_value(F.col("point")).alias("v"),
        O.attributes_json(F.col("point.attributes")).alias("a"))
    got = sorted((r.name, r.t, r.v, json.dumps(json.loads(r.a), sort_keys=True)) for r in flat.collect())
    want = sorted((r.name, r.time_unix_nano, r.value, json.dumps(r.labels or {}, sort_keys=True))
                  for r in metrics.select("name", "time_unix_nano", F.col("gauge.value").alias("value"),
                                          labels.alias("labels")).collect())
    assert got == want and len(got) > 100


def _within_rank_error(values, p, got, error=0.01):
    """``got`` is a value of the group whose rank is within ``error`` * n of p * n."""
    n = len(values)
    below = sum(v < got - 1e-9 for v in values)
    at_or_below = sum(v <= got + 1e-9 for v in values)
    return below <= p * n + error * n + 1 and at_or_below >= p * n - error * n - 1


def test_delivery_lag_matches_a_plain_parse(spark, sf001):
    """Brute force: parse every payload with the json module and group the lags by hand."""
    from collections import defaultdict

    from fleetlens.sources.tables import read_table

    requests = read_table(spark, sf001, "otlp_requests")
    groups = defaultdict(lambda: {"requests": set(), "lags": []})
    for r in requests.collect():
        try:
            payload = json.loads(r.payload)
        except ValueError:
            continue
        received = r.received_at if r.received_at.tzinfo else r.received_at.replace(tzinfo=dt.timezone.utc)
        received_us = (received - EPOCH) // dt.timedelta(microseconds=1)
        hour_us = received_us - received_us % 3_600_000_000
        for rm in payload.get("resourceMetrics") or []:
            res_host = next((a["value"].get("stringValue") for a in (rm.get("resource") or {}).get("attributes") or []
                             if a["key"] == "host.name"), None)
            for sm in rm.get("scopeMetrics") or []:
                for m in sm.get("metrics") or []:
                    kind = next(k for k in ("gauge", "sum", "histogram", "exponentialHistogram", "summary") if k in m)
                    for p in m[kind].get("dataPoints") or []:
                        if p.get("timeUnixNano") is None:
                            continue
                        host = next((a["value"].get("stringValue") for a in p.get("attributes") or []
                                     if a["key"] == "Hostname"), None) or res_host
                        g = groups[(host, hour_us)]
                        g["requests"].add(r.request_id)
                        g["lags"].append((received_us - int(p["timeUnixNano"]) // 1000) / 1e6)
    out = O.delivery_lag(requests).collect()
    assert len(out) == len(groups) > 0
    for row in out:
        hour_us = (row.hour.replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)
        g = groups[(row.host, hour_us)]
        assert (row.requests, row.points) == (len(g["requests"]), len(g["lags"]))
        assert abs(row.lag_max_s - max(g["lags"])) < 1e-6
        assert _within_rank_error(g["lags"], 0.5, row.lag_p50_s)
        assert _within_rank_error(g["lags"], 0.95, row.lag_p95_s)


def test_odd_numbers_keep_their_points_and_trailing_junk_is_rejected(spark):
    from fleetlens.operators.otlp import parse_requests

    # Made up for the test: a double sent as a string, flags beyond 32 bits, and broken text.
    point = '{"timeUnixNano":"1","asDouble":"1.5"},{"timeUnixNano":"2","asDouble":2,"flags":4294967295}'
    good = '{"resourceMetrics":[{"scopeMetrics":[{"metrics":[{"name":"m","gauge":{"dataPoints":[' + point + "]}}]}]}]}"
    twice = good[:-1] + ',"schemaUrl":"a","schemaUrl":"b"} '
    texts = [good, good + " junk", good + ",{}", "{", twice, good + "]", good.replace('"', "'"), ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "request_id long, payload string")
    got = {r.request_id: r for r in parse_requests(rows.selectExpr("*", "current_timestamp() as received_at")).collect()}
    assert [got[i]._malformed for i in range(len(texts))] == [False, True, True, True, False, True, True, True]
    assert got[4]._req.resourceMetrics == got[0]._req.resourceMetrics
    points = got[0]._req.resourceMetrics[0].scopeMetrics[0].metrics[0].gauge.dataPoints
    assert [p.asDouble for p in points] == [1.5, 2.0]
