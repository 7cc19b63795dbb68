"""The metrics table: validation, resource upsert, promotion, append, scan and insert-only merge."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.operators import resource as R
from fleetlens.sources import metrics_table as MT
from fleetlens.sources.tables import read_table
from tests.helpers import AS_OF, gauge_rows, gpu, minutes_before


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-table-")


def test_upsert_keeps_other_types(spark):
    rows = gauge_rows(spark, [
        {"name": "x", "time": minutes_before(1), "value": 1.0, "labels": {},
         "resource": '{"service.name":"old","host.cpu.cores":96,"nested":{"a":[1]}}'},
        {"name": "x", "time": minutes_before(1), "value": 1.0, "labels": {}, "resource": "{broken"},
    ])
    out = R.upsert_resource(rows, "gpu-fleet", "gpu.telemetry", cloud="aws").orderBy("record_id").collect()
    first, second = (json.loads(r.resource.attributes) for r in out)
    assert first == {"service.name": "gpu-fleet", "service.namespace": "gpu.telemetry", "host.cpu.cores": 96,
                     "nested": {"a": [1]}, "cloud.provider": "aws"}
    assert second == {"service.name": "gpu-fleet", "service.namespace": "gpu.telemetry", "cloud.provider": "aws"}


def test_promote_from_nanos_and_stable_ids(spark):
    base = {"name": "x", "value": 1.0, "labels": {"a": "1"}, "resource": '{"service.name":"svc"}'}
    rows = gauge_rows(spark, [
        {**base, "time": None, "nanos": 1704067200123456789, "record_id": "a"},
        {**base, "time": None, "nanos": 1704067200123456789, "record_id": "b"},
        {**base, "time": None, "nanos": 1704067200123456790, "record_id": "c"},
    ])
    out = R.promote_columns(rows).orderBy("time_unix_nano", "record_id").collect()
    assert out[0].time == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert out[0].date == dt.date(2024, 1, 1) and out[0].service_name == "svc"
    assert out[0].record_id == out[1].record_id != out[2].record_id


def test_append_twice_doubles_and_scan_prunes(spark, sf0001):
    location = os.path.join(_fresh(), "metrics")
    MT.create_metrics_table(spark, location)
    metrics = read_table(spark, sf0001, "otel_metrics")
    MT.write_metrics(metrics, location)
    once = {r.date: r["count"] for r in spark.read.schema(S.METRICS_SCHEMA).parquet(location).groupBy("date").count().collect()}
    MT.write_metrics(metrics, location)
    twice = {r.date: r["count"] for r in spark.read.schema(S.METRICS_SCHEMA).parquet(location).groupBy("date").count().collect()}
    assert once.keys() == twice.keys() and all(twice[d] == 2 * n for d, n in once.items())
    assert None in once or metrics.filter("date is null").count() == 0
    scan = MT.read_metrics(spark, location, names=[S.GPU_UTIL], as_of=AS_OF, lookback=dt.timedelta(hours=6))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "PushedFilters" in plan


def test_insert_only_merge_is_idempotent(spark, sf0001):
    location = os.path.join(_fresh(), "metrics")
    MT.create_metrics_table(spark, location)
    batch = read_table(spark, sf0001, "otel_metrics")
    MT.insert_new_points(batch, location)
    MT.insert_new_points(batch, location)
    MT.insert_new_points(batch.limit(50), location)
    table = spark.read.schema(S.METRICS_SCHEMA).parquet(location)
    distinct = batch.select("record_id").distinct().count()
    assert table.count() == distinct == table.select("record_id").distinct().count()
    new = gauge_rows(spark, [{"name": "x", "time": minutes_before(1), "value": 1.0, "labels": {},
                              "record_id": "brand-new"}])
    MT.insert_new_points(R.promote_columns(new).withColumn("record_id", F.lit("brand-new")), location)
    assert spark.read.schema(S.METRICS_SCHEMA).parquet(location).count() == distinct + 1


def test_create_table_in_catalog(spark):
    location = os.path.join(_fresh(), "metrics")
    MT.create_metrics_table(spark, location, "fleet_test.otel_metrics")
    table = spark.table("fleet_test.otel_metrics")
    assert set(table.columns) == set(S.METRICS_COLUMNS)
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES fleet_test.otel_metrics").collect()}
    assert props.get("fleetlens.schema.version") == MT.SCHEMA_VERSION
    parts = [r for r in spark.sql("DESCRIBE TABLE EXTENDED fleet_test.otel_metrics").collect()
             if r.col_name == "date"]
    assert parts


def test_catalog_table_shows_appended_rows(spark, sf0001):
    location, name = os.path.join(_fresh(), "metrics"), "fleet_rows.otel_metrics"
    MT.create_metrics_table(spark, location, name)
    batch = read_table(spark, sf0001, "otel_metrics")
    MT.write_metrics(batch, location, name)
    assert spark.table(name).columns == S.METRICS_COLUMNS
    assert spark.table(name).count() == batch.count()
    later = gauge_rows(spark, [{"name": "x", "time": minutes_before(-5000), "value": 1.0, "labels": {}, "record_id": "later"}])
    assert MT.insert_new_points(later, location, name) == 1
    assert spark.table(name).count() == batch.count() + 1


def test_merge_shuffles_the_batch_once_before_the_write(spark, sf0001):
    batch = read_table(spark, sf0001, "otel_metrics")
    stored = batch.select("record_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = MT.unseen(batch, stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2  # one for each side of the join


def test_counts_of_a_deduped_ingest_are_those_stored(spark, sf0001):
    from fleetlens.plans import ingest, jobs

    run, counts = jobs._scrape_run(spark, sf0001, "counted", dedupe=True)
    delivered = {r.outcome: r.points for r in counts.collect()}["delivered"]
    assert delivered == ingest.read_written(spark, run).count()


def test_report_moment_can_be_now(spark):
    from fleetlens.settings import report_as_of

    assert report_as_of(spark) == AS_OF
    spark.conf.set("spark.fleetlens.asOf", "now")
    try:
        assert abs(report_as_of(spark) - dt.datetime.now(dt.timezone.utc)) < dt.timedelta(minutes=1)
    finally:
        spark.conf.unset("spark.fleetlens.asOf")


def test_merge_feeds_keeps_every_row(spark, sf0001):
    from fleetlens.plans import jobs

    merged = jobs.merge_feeds(spark, sf0001)
    counts = {r.feed: r["count"] for r in merged.groupBy("feed").count().collect()}
    landed = read_table(spark, sf0001, "otel_metrics").count()
    assert counts["landed"] == landed
    assert counts["scrape"] == jobs.scrape_ingest(spark, sf0001).count()
    assert counts["otlp"] == jobs.otlp_ingest(spark, sf0001).count()


def test_analysis_over_pruned_scan_matches_landed_table(spark, sf001):
    from fleetlens.plans import analyses as A

    location = os.path.join(_fresh(), "metrics")
    MT.create_metrics_table(spark, location)
    landed = read_table(spark, sf001, "otel_metrics")
    MT.write_metrics(landed, location)
    scanned = MT.read_metrics(spark, location, names=[S.GPU_UTIL], as_of=AS_OF, lookback=A.HOUR)
    direct = A.utilization_percentiles(landed, as_of=AS_OF).collect()
    assert A.utilization_percentiles(scanned, as_of=AS_OF).collect() == direct and direct


def test_merge_moves_whole_points_once(spark):
    point = lambda i: {"name": "x", "time": minutes_before(i % 7), "value": float(i), "labels": {}, "record_id": f"r{i}"}
    batch = gauge_rows(spark, [point(i) for i in [*range(20), *range(10)]])
    new = MT.unseen_laid_out(batch, gauge_rows(spark, [point(i) for i in range(5, 8)]), 30)
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
    assert sorted(r.gauge.value for r in new.collect()) == [float(i) for i in range(20) if i not in range(5, 8)]
