"""Runnable jobs: each takes ``(spark, base_dir)`` and returns the result DataFrame.

``base_dir`` is the data folder holding the landed tables
(``otel_metrics.parquet``, ``scrapes.parquet``, ``scrape_targets.parquet``,
``otlp_requests.parquet``). Report moment, service identity and the shared
scratch folder come from the session (see :mod:`fleetlens.settings`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schema as S
from fleetlens.operators import feeds as F_
from fleetlens.operators import otlp as O
from fleetlens.operators import resource as R
from fleetlens.operators import scrape as SC
from fleetlens.operators.validate import check_schema, with_reject_reason
from fleetlens.plans import analyses as A
from fleetlens.plans import ingest as I
from fleetlens.schema import METRICS_SCHEMA
from fleetlens.settings import report_as_of, run_dir, service_identity
from fleetlens.sources import metrics_table as MT
from fleetlens.sources.tables import has_date_folders, read_or_empty, read_table, spread, table_path
from fleetlens.sources.versions import Change, Tables
from fleetlens.streaming import ingest as SI
from fleetlens.streaming import live as L


def _metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "otel_metrics")


def ingest_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows landed and distinct metric names per minute over the last 15 minutes."""
    return A.ingest_rate(_metrics(spark, base_dir), as_of=report_as_of(spark))


def utilization_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact p50/p95/p99 GPU utilization per cloud and region, last hour."""
    return A.utilization_percentiles(_metrics(spark, base_dir), as_of=report_as_of(spark))


def utilization_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based p50/p95/p99 GPU utilization per cloud and region, last hour."""
    return A.utilization_percentiles(_metrics(spark, base_dir), as_of=report_as_of(spark), approx=True)


def hottest_gpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 GPUs with the highest newest temperature in the last 5 minutes."""
    return A.hottest_gpus(_metrics(spark, base_dir), as_of=report_as_of(spark))


def xid_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest XID code and affected GPUs per cloud and region, last 24 hours."""
    return A.xid_errors(_metrics(spark, base_dir), as_of=report_as_of(spark))


def power_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of every power sample / 1000 per cloud and minute, last 6 hours."""
    return A.power_draw(_metrics(spark, base_dir), as_of=report_as_of(spark))


def power_draw_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real kilowatts per cloud and minute (per-GPU mean, summed), last 6 hours."""
    return A.power_draw_normalized(_metrics(spark, base_dir), as_of=report_as_of(spark))


def memory_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPUs whose newest framebuffer readings show more than 80% used."""
    return A.memory_pressure(_metrics(spark, base_dir), as_of=report_as_of(spark))


def underutilized_gpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPUs with exact p95 utilization below 10 over the last hour."""
    return A.underutilized_gpus(_metrics(spark, base_dir), as_of=report_as_of(spark))


def underutilized_gpus_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPUs with sketch-based p95 utilization below 10 over the last hour."""
    return A.underutilized_gpus(_metrics(spark, base_dir), as_of=report_as_of(spark), approx=True)


def thermal_throttling(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPU minutes above 85 C with every SM clock sample below 1980 MHz, last hour."""
    return A.thermal_throttling(_metrics(spark, base_dir), as_of=report_as_of(spark))


def recent_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 newest points of the report day, with fleet labels."""
    return A.recent_points(_metrics(spark, base_dir), as_of=report_as_of(spark))


def fleet_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point with its fleet labels as columns."""
    return A.fleet_labels(_metrics(spark, base_dir))


def latest_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each GPU's newest value of every exporter metric."""
    return A.latest_per_series(_metrics(spark, base_dir), as_of=report_as_of(spark))


def gpu_minute_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per GPU and minute, every exporter metric side by side."""
    return A.gpu_minute_wide(_metrics(spark, base_dir))


def fleet_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cloud/region/host/GPU/model combination with first and last sighting."""
    return A.fleet_inventory(_metrics(spark, base_dir))


def series_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per metric: GPU series, points, first and last time."""
    return A.series_cardinality(_metrics(spark, base_dir))


def fleet_status_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One status row per GPU at the report moment."""
    return A.fleet_status_snapshot(_metrics(spark, base_dir), as_of=report_as_of(spark))


def stale_gpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPUs seen in the last day whose newest exporter point is more than 5 minutes old."""
    return A.stale_gpus(_metrics(spark, base_dir), as_of=report_as_of(spark))


def nvlink_bandwidth_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per GPU and minute, NVLink throughput from the cumulative counter, last 6 hours."""
    return A.nvlink_bandwidth_rate(_metrics(spark, base_dir), as_of=report_as_of(spark))


# -- Scrape ingest ----------------------------------------------------------------------


def _scrapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "scrapes"))


def _targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scrape_targets")


def parse_scrapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sample line of every landed scrape; malformed lines as reject rows."""
    return SC.parse_scrapes(_scrapes(spark, base_dir))


def keep_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed samples whose name matches the keep pattern, plus reject rows."""
    return SC.keep_metrics(SC.parse_scrapes(_scrapes(spark, base_dir)))


def attach_target_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept samples with each target's static labels overlaid."""
    targets = _targets(spark, base_dir)
    samples = SC.keep_metrics(SC.parse_scrapes(_scrapes(spark, base_dir)))
    return SC.attach_target_labels(samples, targets)


def samples_to_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled samples as typed points (gauge, cumulative sum, or reject)."""
    return SC.samples_to_metrics(attach_target_labels(spark, base_dir))


def upsert_resource(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed points with the fleet's service name and namespace upserted on the resource."""
    service, namespace = service_identity(spark)
    out = R.upsert_resource(_metrics(spark, base_dir), service, namespace)
    return out.select("record_id", F.col("resource.attributes").alias("resource_attributes"))


def promote_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed points with time, date, service_name and record_id recomputed from the point."""
    out = R.promote_columns(_metrics(spark, base_dir))
    return out.select("record_id", "time", "date", "service_name", "name", "time_unix_nano")


def validate_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed point with the first validation rule it breaks (NULL when valid).

    Fails if the files' own columns, types or order differ from the metrics table's.
    """
    check_schema(spark.read.parquet(table_path(base_dir, "otel_metrics")), carried=())
    return with_reject_reason(_metrics(spark, base_dir)).select("record_id", "name", "metric_type", "reject_reason")


def write_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the landed points to a fresh date-partitioned table; rows per date afterwards."""
    location = f"{run_dir(spark, 'write_metrics')}/metrics"
    MT.create_metrics_table(spark, location)
    MT.write_metrics(_metrics(spark, base_dir), location)
    written = spark.read.schema(METRICS_SCHEMA).parquet(location)
    return written.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


def read_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan of the date-partitioned table: GPU utilization and temperature, last 6 hours, one service.

    A landed table without date folders is first copied into some; one that has them is scanned in place.
    """
    location = table_path(base_dir, "otel_metrics")
    if not has_date_folders(spark, location):
        location = f"{run_dir(spark, 'read_metrics')}/metrics"
        MT.create_metrics_table(spark, location)
        MT.write_metrics(_metrics(spark, base_dir), location)
    service, _ = service_identity(spark)
    rows = MT.read_metrics(
        spark, location, names=[S.GPU_UTIL, S.GPU_TEMP], as_of=report_as_of(spark),
        lookback=dt.timedelta(hours=6), service=service,
    )
    return rows.select("record_id", "time", "service_name", "name", F.col("gauge.value").alias("value"))


def _scrape_run(spark: SparkSession, base_dir: str, job: str, dedupe: bool = False):
    service, namespace = service_identity(spark)
    staged = I.scrape_points(_scrapes(spark, base_dir), _targets(spark, base_dir),
                             service=service, namespace=namespace)
    run = I.prepare_run(spark, run_dir(spark, job))
    counts, _ = I.run_ingest(staged, run, dedupe=dedupe)
    return run, counts


def ingest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points delivered and rejected (by reason) by one scrape ingest run."""
    _, counts = _scrape_run(spark, base_dir, "ingest_counts")
    return counts


def scrape_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole scrape ingest into a fresh metrics table; the points written."""
    run, _ = _scrape_run(spark, base_dir, "scrape_ingest")
    return I.scrape_ingest_view(I.read_written(spark, run))


def scrape_ingest_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scrape ingest with replay dedupe: each distinct point stored once."""
    run, _ = _scrape_run(spark, base_dir, "scrape_ingest_deduped", dedupe=True)
    return I.scrape_ingest_view(I.read_written(spark, run))


def dedupe_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct record_id of the landed points."""
    return F_.dedupe_replays(_metrics(spark, base_dir)).select(
        "record_id", "time", "name", "service_name", "metric_type", F.col("gauge.value").alias("value")
    )


def idempotent_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert-only merge of the landed points, run twice; the table holds each id once."""
    location = f"{run_dir(spark, 'idempotent_append')}/metrics"
    MT.create_metrics_table(spark, location)
    batch = _metrics(spark, base_dir)
    MT.insert_new_points(batch, location)
    MT.insert_new_points(batch, location)
    table = spark.read.schema(METRICS_SCHEMA).parquet(location)
    return table.select("record_id", "time", "name", "service_name", F.col("gauge.value").alias("value"))


def merge_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed table, the scrape ingest and the OTLP ingest combined into one metrics table.

    Each feed is parsed and written once, into folders of its own, and all show at once. The result is
    read back from the table; a row's folder tells its feed.
    """
    service, namespace = service_identity(spark)
    tables = Tables(spark, run_dir(spark, "merge_feeds"))

    feeds = {
        "landed": _metrics(spark, base_dir),
        "scrape": I.scrape_points(_scrapes(spark, base_dir), _targets(spark, base_dir), service=service, namespace=namespace),
        "otlp": I.otlp_points(_requests(spark, base_dir), service=service, namespace=namespace),
    }
    order = ("date", "time", "service_name")
    folders = {}
    for name, rows in feeds.items():
        if "reject_reason" in rows.columns:  # kept first: a filter on parsed points would parse them once for each column it needs
            rows = rows.checkpoint().where("reject_reason is null").select(*S.METRICS_COLUMNS)
        folders[name] = tables.write("metrics", rows.sortWithinPartitions(*order))
    tables.change(lambda _: Change(add={"metrics": [f for fs in folders.values() for f in fs]}))
    merged = F_.merge_feeds({name: tables.read_folders("metrics", METRICS_SCHEMA, fs) for name, fs in folders.items()})
    return merged.select(
        "feed", "time", "date", "service_name", "name", "metric_type",
        F.coalesce(F.col("gauge.value"), F.col("sum.value")).alias("value"),
    )


def target_scrape_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scrape target: scrapes, failed scrapes, samples, malformed lines and last scrape."""
    return F_.target_scrape_health(_scrapes(spark, base_dir), _targets(spark, base_dir))


# -- OTLP ingest ------------------------------------------------------------------------


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "otlp_requests"))


def flatten_otlp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every OTLP data point with metric, resource and scope fields; malformed payloads as rejects."""
    return O.flatten_otlp(_requests(spark, base_dir))


def flatten_otlp_gauges(spark: SparkSession, base_dir: str) -> DataFrame:
    """OTLP gauge points with GPU labels."""
    return O.flatten_gauges(_requests(spark, base_dir))


def flatten_otlp_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """OTLP sum points with temporality and monotonicity."""
    return O.flatten_sums(_requests(spark, base_dir))


def flatten_otlp_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """OTLP explicit-bucket histogram points."""
    return O.flatten_histograms(_requests(spark, base_dir))


def flatten_otlp_exponential_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """OTLP exponential histogram points."""
    return O.flatten_exponential_histograms(_requests(spark, base_dir))


def flatten_otlp_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """OTLP summary points."""
    return O.flatten_summaries(_requests(spark, base_dir))


def flatten_otlp_exemplars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exemplars of OTLP points, one row each."""
    return O.flatten_exemplars(_requests(spark, base_dir))


def flatten_otlp_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resource and point attributes of OTLP requests as typed key-value rows."""
    return O.flatten_attributes(_requests(spark, base_dir))


def otlp_delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host and hour of arrival, how far behind their point times OTLP requests landed."""
    return O.delivery_lag(_requests(spark, base_dir))


def _otlp_run(spark: SparkSession, base_dir: str, job: str, dedupe: bool = False) -> DataFrame:
    service, namespace = service_identity(spark)
    staged = I.otlp_points(_requests(spark, base_dir), service=service, namespace=namespace)
    run = I.prepare_run(spark, run_dir(spark, job))
    _, valid = I.run_ingest(staged, run, dedupe=dedupe)
    if dedupe:
        valid = valid.dropDuplicates(["record_id"])
    return I.otlp_ingest_view(valid)


def otlp_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole OTLP ingest into a fresh metrics table; the points written, with their request."""
    return _otlp_run(spark, base_dir, "otlp_ingest")


def otlp_ingest_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """OTLP ingest with replay dedupe: each distinct point stored once."""
    return _otlp_run(spark, base_dir, "otlp_ingest_deduped", dedupe=True)


# -- Streaming --------------------------------------------------------------------------


def scrape_pipeline(spark: SparkSession, base_dir: str):
    service, namespace = service_identity(spark)
    targets = _targets(spark, base_dir)

    def pipeline(batch: DataFrame) -> DataFrame:
        return I.scrape_points(spread(batch), targets, service=service, namespace=namespace)

    return pipeline


def otlp_pipeline(spark: SparkSession):
    service, namespace = service_identity(spark)

    def pipeline(batch: DataFrame) -> DataFrame:
        return I.otlp_points(spread(batch), service=service, namespace=namespace)

    return pipeline


def stream_ingest_run(
    landed: DataFrame, pipeline, folder: str, log_columns=(), dedupe: bool = False
) -> SI.StreamTargets:
    """Run a streaming ingest over the landed files until it has caught up; the paths it wrote.

    Re-running with the same ``folder`` resumes from its checkpoint: files
    already ingested are skipped and only newly landed ones are processed.
    """
    targets = SI.StreamTargets(
        f"{folder}/metrics", f"{folder}/rejects",
        f"{folder}/delivered" if log_columns else None, tuple(log_columns), dedupe, f"{folder}/counts",
    )
    query = SI.start_ingest(landed, pipeline, targets, f"{folder}/checkpoint", available_now=True)
    SI.run_until_caught_up(query)
    return targets


def scrape_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scrape ingest as a stream over the landed scrape files; the points it stored."""
    folder = run_dir(spark, "scrape_stream_ingest")
    landed = SI.read_landing(spark, base_dir, "scrapes")
    out = stream_ingest_run(landed, scrape_pipeline(spark, base_dir), folder)
    return I.scrape_ingest_view(I.read_written(spark, I.IngestRun(out.metrics_location, out.rejects_location)))


OTLP_LOG_COLUMNS = (*S.METRICS_COLUMNS, "request_id")


def otlp_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The OTLP ingest as a stream over the landed request files; the points it delivered."""
    folder = run_dir(spark, "otlp_stream_ingest")
    landed = SI.read_landing(spark, base_dir, "otlp_requests")
    out = stream_ingest_run(landed, otlp_pipeline(spark), folder, OTLP_LOG_COLUMNS)
    log_schema = T.StructType([*METRICS_SCHEMA.fields, T.StructField("request_id", T.LongType(), True)])
    return I.otlp_ingest_view(read_or_empty(spark, log_schema, out.log_location))


def live_view_run(spark: SparkSession, stream: DataFrame, name: str, folder: str) -> DataFrame:
    """Bring a live view up to date with every landed file, resuming from ``folder``'s checkpoint."""
    view = L.VIEWS[name]
    query = L.start_live_view(view, stream, f"{folder}/results", f"{folder}/checkpoint", available_now=True)
    SI.run_until_caught_up(query)
    return L.read_live_view(spark, view, f"{folder}/results")


def _live(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return live_view_run(spark, L.metrics_stream(spark, base_dir), name, run_dir(spark, name))


def live_ingest_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct metric names per minute, kept current as points stream in."""
    return _live(spark, base_dir, "live_ingest_rate")


def live_power_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Power per cloud and minute (sum of samples / 1000), kept current."""
    return _live(spark, base_dir, "live_power_draw")


def live_thermal_throttling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Throttled GPU minutes, kept current."""
    return _live(spark, base_dir, "live_thermal_throttling")


def live_xid_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest XID code and affected GPUs per cloud, region and day, kept current."""
    return _live(spark, base_dir, "live_xid_errors")


def live_utilization_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact utilization percentiles per cloud, region and hour, kept current."""
    return _live(spark, base_dir, "live_utilization_percentiles")


def live_hottest_gpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 GPUs by newest temperature, kept current."""
    return _live(spark, base_dir, "live_hottest_gpus")


def live_memory_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPUs with more than 80% framebuffer used, kept current."""
    return _live(spark, base_dir, "live_memory_pressure")
