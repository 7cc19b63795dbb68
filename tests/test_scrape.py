"""Scrape text parsing, filtering, target labels and point typing on made-up scrapes."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from fleetlens.operators.scrape import merge_target_labels
from fleetlens import schema as S
from fleetlens.operators import scrape as SC
from fleetlens.plans import ingest as I
from fleetlens.sources.tables import read_table

T0 = dt.datetime(2026, 3, 2, 5, 0, tzinfo=dt.timezone.utc)
T0_NANOS = int(T0.timestamp()) * 1_000_000_000

# Made-up exposition text for the test, with deliberately awkward lines.
BODY = "\n".join([
    "# HELP DCGM_FI_DEV_GPU_TEMP GPU temperature (in C).",
    "# TYPE DCGM_FI_DEV_GPU_TEMP gauge",
    'DCGM_FI_DEV_GPU_TEMP{gpu="0",uuid="GPU-a",modelName="X \\"SXM\\", rev {b}",Hostname="h1"} 71.5',
    'DCGM_FI_DEV_GPU_TEMP{gpu="1",uuid="GPU-b",path="C:\\\\tmp\\\\new",note="two\\nlines"} 1e3 1772427600123',
    "",
    "   ",
    "DCGM_FI_DEV_NO_LABELS +Inf",
    "# TYPE DCGM_FI_DEV_NVLINK_BANDWIDTH_TOTAL counter",
    'DCGM_FI_DEV_NVLINK_BANDWIDTH_TOTAL{uuid="GPU-a"} NaN',
    "# TYPE DCGM_FI_DEV_LAT histogram",
    'DCGM_FI_DEV_LAT{le="0.5"} -Inf',
    "process_open_fds 12",
    "garbage line ###",
    'DCGM_FI_DEV_DUP{k="1",k="2"} 3',
])


def _scrapes(spark):
    rows = [("h1:9400", T0, BODY), ("h1:9400", T0, None), ("h2:9400", T0, ""),
            ("h3:9400", T0, 'DCGM_FI_DEV_GPU_UTIL{cloud_provider="scraped",gpu="0"} 5')]
    return spark.createDataFrame(rows, S.SCRAPES_SCHEMA)


def _targets(spark):
    rows = [("h1:9400", "dcgm", {"cloud_provider": "aws", "cloud_region": "us-east-1"}),
            ("h2:9400", "dcgm", None),
            ("h3:9400", "dcgm", {"cloud_provider": "gcp"})]
    return spark.createDataFrame(rows, S.SCRAPE_TARGETS_SCHEMA)


def test_parse_lines(spark):
    rows = SC.parse_scrapes(_scrapes(spark)).collect()
    assert len(rows) == 9
    by_value = {r.name: r for r in rows if r.name}
    temp = [r for r in rows if r.name == S.GPU_TEMP]
    assert temp[0].labels["modelName"] == 'X "SXM", rev {b}'
    assert temp[0].description == "GPU temperature (in C)." and temp[0].type == "gauge"
    assert temp[0].time_unix_nano == T0_NANOS
    assert temp[1].labels["path"] == "C:\\tmp\\new" and temp[1].labels["note"] == "two\nlines"
    assert temp[1].value == 1000.0 and temp[1].time_unix_nano == 1772427600123 * 1_000_000
    assert by_value["DCGM_FI_DEV_NO_LABELS"].labels == {} and by_value["DCGM_FI_DEV_NO_LABELS"].value == math.inf
    assert by_value["DCGM_FI_DEV_NO_LABELS"].type is None
    assert math.isnan(by_value[S.NVLINK_BANDWIDTH_TOTAL].value)
    assert by_value[S.NVLINK_BANDWIDTH_TOTAL].type == "counter"
    assert by_value["DCGM_FI_DEV_LAT"].value == -math.inf
    assert by_value["DCGM_FI_DEV_DUP"].labels == {"k": "1"}
    bad = [r for r in rows if r.reject_reason]
    assert len(bad) == 1 and bad[0].reject_reason == "malformed_line"
    assert bad[0].name is None and bad[0].labels is None and bad[0].value is None


def test_keep_metrics_is_anchored_and_keeps_rejects(spark):
    names = [("DCGM_X",), ("xDCGM_X",), ("process_open_fds",), (None,)]
    df = spark.createDataFrame(
        [("t", 0, n, None, None, {}, 1.0, None if n else "malformed_line") for (n,) in names],
        "target string, time_unix_nano bigint, name string, description string, type string, "
        "labels map<string,string>, value double, reject_reason string",
    )
    kept = SC.keep_metrics(df).collect()
    assert sorted(str(r.name) for r in kept) == ["DCGM_X", "None"]


def test_target_labels_win_and_keep_scraped_value(spark):
    samples = SC.keep_metrics(SC.parse_scrapes(_scrapes(spark)))
    targets = _targets(spark)
    out = SC.attach_target_labels(samples, targets).collect()
    assert len(out) == samples.count()
    h3 = [r for r in out if r.target == "h3:9400"][0]
    assert h3.labels == {"gpu": "0", "exported_cloud_provider": "scraped", "cloud_provider": "gcp"}
    h1 = [r for r in out if r.target == "h1:9400" and r.name == S.GPU_TEMP][0]
    assert h1.labels["cloud_region"] == "us-east-1"
    assert [r.labels for r in out if r.reject_reason] == [None]


def test_unknown_target_passes_unchanged(spark):
    samples = SC.parse_scrapes(spark.createDataFrame([("nowhere:1", T0, 'DCGM_A{a="1"} 1')], S.SCRAPES_SCHEMA))
    out = SC.attach_target_labels(samples, _targets(spark)).collect()
    assert out[0].labels == {"a": "1"}


def test_types_become_gauges_sums_or_rejects(spark):
    samples = SC.attach_target_labels(SC.keep_metrics(SC.parse_scrapes(_scrapes(spark))), _targets(spark))
    out = {(r.name, r.reject_reason): r for r in SC.samples_to_metrics(samples).collect()}
    assert out[(S.GPU_TEMP, None)].metric_type == "gauge"
    nv = out[(S.NVLINK_BANDWIDTH_TOTAL, None)]
    assert (nv.metric_type, nv.aggregation_temporality, nv.is_monotonic) == ("sum", "CUMULATIVE", True)
    assert out[("DCGM_FI_DEV_LAT", "unsupported_type")].metric_type is None
    assert out[(None, "malformed_line")].metric_type is None


def test_pipeline_counts_outcomes(spark):
    staged = I.scrape_points(_scrapes(spark), _targets(spark), service="gpu-fleet", namespace="gpu.telemetry")
    counts = {r.outcome: r.points for r in I.ingest_counts(staged).collect()}
    assert counts == {"delivered": 6, "unsupported_type": 1, "malformed_line": 1}
    ok = staged.filter("reject_reason is null").select("record_id").distinct().count()
    assert ok == 6


def test_text_round_trip_of_landed_points(spark, sf0001):
    """Render landed gauge points as exposition text, parse it back, and get the same values and labels."""
    metrics = read_table(spark, sf0001, "otel_metrics").filter(
        F.col("gauge").isNotNull() & F.col("name").startswith("DCGM_") & F.col("time_unix_nano").isNotNull()
        & F.col("gauge.value").isNotNull() & ~F.isnan("gauge.value")
    )
    labels = F.coalesce(F.from_json(F.col("gauge.attributes"), S.STRING_MAP), F.create_map().cast(S.STRING_MAP))
    escaped = F.transform(
        F.map_entries(labels),
        lambda e: F.concat(e["key"], F.lit('="'), F.regexp_replace(
            F.regexp_replace(F.regexp_replace(e["value"], r"\\", r"\\\\"), '"', '\\\\"'), "\n", "\\\\n"),
            F.lit('"')),
    )
    millis = (F.col("time_unix_nano") / 1_000_000).cast("long")
    body = F.concat(F.col("name"), F.lit("{"), F.array_join(escaped, ","), F.lit("} "),
                    F.col("gauge.value").cast("string"), F.lit(" "), millis.cast("string"))
    rendered = metrics.select(F.lit("t").alias("target"), F.col("time").alias("scrape_time"), body.alias("body"),
                              "record_id", labels.alias("want_labels"), F.col("gauge.value").alias("want"),
                              (millis * 1_000_000).alias("want_nanos"))
    parsed = SC.parse_scrapes(rendered.select("target", "scrape_time", "body"))
    got = sorted((r.name, r.value, r.time_unix_nano, tuple(sorted(r.labels.items()))) for r in parsed.collect())
    want = sorted((r.name, r.want, r.want_nanos, tuple(sorted((r.want_labels or {}).items())))
                  for r in metrics.select("name", F.col("gauge.value").alias("want"),
                                          (millis * 1_000_000).alias("want_nanos"),
                                          labels.alias("want_labels")).collect())
    assert got == want and len(got) > 100


def test_target_may_itself_have_the_exported_label(spark):
    static = "map('k', 'target', 'exported_k', 'also target')"
    row = spark.sql(f"select map('k', 'scraped', 'x', '1') as scraped, {static} as static")
    merged = row.select(merge_target_labels(row["scraped"], row["static"]).alias("labels")).first().labels
    assert merged == {"x": "1", "k": "target", "exported_k": "also target"}
