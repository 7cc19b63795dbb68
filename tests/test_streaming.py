"""Streams equal their batch jobs, and restarts neither lose nor repeat points."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from fleetlens import sqltext
from fleetlens.plans import ingest as I
from fleetlens.plans import jobs
from fleetlens.settings import report_as_of
from fleetlens.sources.tables import read_table
from fleetlens.streaming import ingest as SI
from fleetlens.streaming import live as L
from tests.compare import assert_same_rows
from tests.helpers import gpu


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _land(df, folder: str, parts: int) -> None:
    df.repartition(parts).write.mode("append").parquet(folder)


def test_scrape_stream_equals_batch_and_survives_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-stream-")
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    scrapes = read_table(spark, sf001, "scrapes")
    first, second = scrapes.randomSplit([0.6, 0.4], seed=7)
    _land(first, landing, 2)
    pipeline = jobs.scrape_pipeline(spark, sf001)

    def run():
        landed = SI.read_landing(spark, landing, "scrapes", max_files=1, pattern="*.parquet")
        out = jobs.stream_ingest_run(landed, pipeline, state)
        return I.scrape_ingest_view(I.read_written(spark, I.IngestRun(out.metrics_location, out.rejects_location)))

    partial = run().count()
    assert run().count() == partial  # nothing new landed: the restart adds nothing
    _land(second, landing, 2)
    streamed = run()
    batch = jobs.scrape_ingest(spark, sf001)
    assert streamed.count() == batch.count() > partial
    assert _rows(streamed) == _rows(batch)


def test_otlp_stream_equals_batch(spark, sf001):
    assert _rows(jobs.otlp_stream_ingest(spark, sf001)) == _rows(jobs.otlp_ingest(spark, sf001))


def test_streamed_files_have_time_statistics(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-files-")
    landed = SI.read_landing(spark, sf0001, "scrapes")
    out = jobs.stream_ingest_run(landed, jobs.scrape_pipeline(spark, sf0001), folder)
    files = [f.removeprefix("file://") for f in spark.read.parquet(out.metrics_location).inputFiles()]
    assert files
    for file in files:
        footer = pq.ParquetFile(file)
        at = footer.schema.names.index("time")
        assert footer.schema.column(at).physical_type == "INT64"


def test_live_view_restart_keeps_results_exact(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-live-")
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    metrics = read_table(spark, sf001, "otel_metrics")
    first, second = metrics.randomSplit([0.5, 0.5], seed=3)
    _land(first, landing, 2)

    def run(name):
        stream = L.read_landing(spark, landing, "otel_metrics", max_files=1, pattern="*.parquet")
        return jobs.live_view_run(spark, stream, name, os.path.join(state, name))

    names = ["live_ingest_rate", "live_hottest_gpus", "live_memory_pressure", "live_utilization_percentiles"]
    for name in names:
        run(name)
    _land(second, landing, 2)
    stated = set(sqltext.available(L.__file__))
    for name in set(names) - stated:
        assert _rows(run(name)) == _rows(getattr(jobs, name)(spark, sf001))
    for name in set(names) & stated:
        sql = sqltext.statement(L.__file__, name, report_as_of(spark))
        assert_same_rows(run(name), sf001, sql)


def test_stream_dedupe_stores_replays_once(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-stream-dedupe-")
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    scrapes = read_table(spark, sf001, "scrapes")
    _land(scrapes, landing, 2)
    _land(scrapes, landing, 1)  # the same scrapes landed a second time
    pipeline = jobs.scrape_pipeline(spark, sf001)

    def run():
        landed = SI.read_landing(spark, landing, "scrapes", max_files=1, pattern="*.parquet")
        out = jobs.stream_ingest_run(landed, pipeline, state, dedupe=True)
        return I.scrape_ingest_view(I.read_written(spark, I.IngestRun(out.metrics_location, out.rejects_location)))

    streamed = run()
    assert run().count() == streamed.count()
    batch = jobs.scrape_ingest_deduped(spark, sf001)
    assert _rows(streamed) == _rows(batch)


def test_streams_read_a_table_that_is_a_folder(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="run-folder-")
    for table in ("scrapes", "otel_metrics", "scrape_targets"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (jobs.live_ingest_rate, jobs.scrape_stream_ingest):
        assert _rows(job(spark, scratch)) == _rows(job(spark, sf0001)) != []


def test_long_running_scrape_ingest_picks_up_new_files(spark, sf0001):
    from fleetlens.streaming import service

    scratch = tempfile.mkdtemp(prefix="run-service-")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    scrapes = read_table(spark, sf0001, "scrapes")
    _land(scrapes, landing, 1)
    query = service.start_scrape_ingest(spark, landing, read_table(spark, sf0001, "scrape_targets"), out,
                                        service="gpu-fleet", namespace="gpu.telemetry", trigger="1 second")
    try:
        query.processAllAvailable()
        first = I.read_written(spark, I.IngestRun(f"{out}/metrics", f"{out}/rejects")).count()
        _land(scrapes, landing, 1)
        query.processAllAvailable()
        second = I.read_written(spark, I.IngestRun(f"{out}/metrics", f"{out}/rejects")).count()
    finally:
        query.stop()
    assert second == 2 * first > 0
    counts = spark.read.parquet(f"{out}/counts").groupBy("outcome").sum("points").collect()
    assert {r.outcome: r["sum(points)"] for r in counts}["delivered"] == second
