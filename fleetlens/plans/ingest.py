"""Whole ingest pipelines: landed scrapes or OTLP requests -> validated points -> metrics table.

A pipeline is a chain of narrow transformations (parse, filter, tag,
convert, upsert, promote, validate); the only shuffles are the optional
replay dedupe and the range partitioning of the write. Its output carries
``reject_reason``; :func:`run_ingest` writes the valid rows to the metrics
table and the rejects to a quarantine table in one pass over the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import otlp as O
from fleetlens.operators import scrape as SC
from fleetlens.operators.resource import promote_columns, upsert_resource
from fleetlens.operators.validate import with_reject_reason
from fleetlens.schema import DEFAULT_KEEP_PATTERN, METRICS_COLUMNS, METRICS_SCHEMA, STRING_MAP
from fleetlens.sources.metrics_table import create_metrics_table, insert_new_points, write_metrics
from fleetlens.sources.tables import read_or_empty

DELIVERED = "delivered"


def scrape_points(
    scrapes: DataFrame,
    targets: DataFrame,
    *,
    service: str,
    namespace: str,
    pattern: str = DEFAULT_KEEP_PATTERN,
) -> DataFrame:
    """Landed scrapes + target labels -> metrics-table rows with ``reject_reason`` (NULL when valid)."""
    samples = SC.keep_metrics(SC.parse_scrapes(scrapes), pattern)
    labelled = SC.attach_target_labels(samples, targets)
    rows = SC.points_to_table_rows(SC.samples_to_metrics(labelled))
    rows = promote_columns(upsert_resource(rows, service, namespace))
    return with_reject_reason(rows)


@dataclass
class IngestRun:
    """Where one ingest run wrote its points and its rejects."""

    metrics_location: str
    rejects_location: str


def run_ingest(staged: DataFrame, run: IngestRun, *, dedupe: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to the metrics table and rejects to quarantine.

    ``staged`` is checkpointed first (to the shared checkpoint folder), so
    the parse runs once for both writes and for the returned frames, and a
    lost executor does not send the job back to the raw input. With
    ``dedupe`` the write is an insert-only merge on ``record_id``.

    Returns ``(counts, valid)``: points per outcome (only stored ones count as delivered), and the valid points
    with any carried columns such as ``request_id``.
    """
    staged = staged.checkpoint(eager=True)
    valid = staged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejects = staged.filter(F.col("reject_reason").isNotNull())
    counts = ingest_counts(staged)
    if dedupe:
        added = insert_new_points(valid, run.metrics_location)
        stored = F.when(F.col("outcome") == DELIVERED, F.lit(added).cast("long")).otherwise(F.col("points"))
        counts = counts.withColumn("points", stored)
    else:
        write_metrics(valid, run.metrics_location)
    rejects.write.mode("append").parquet(run.rejects_location)
    return counts, valid


def ingest_counts(staged: DataFrame) -> DataFrame:
    """Points per outcome: ``delivered`` for valid points, else the reject reason."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit(DELIVERED)).alias("outcome")
    return staged.groupBy(outcome).agg(F.count(F.lit(1)).alias("points"))


def prepare_run(spark: SparkSession, folder: str) -> IngestRun:
    """An empty metrics table and a quarantine folder under ``folder``."""
    run = IngestRun(f"{folder}/metrics", f"{folder}/rejects")
    create_metrics_table(spark, run.metrics_location)
    return run


def read_written(spark: SparkSession, run: IngestRun) -> DataFrame:
    """The points a run wrote, read back from the metrics table."""
    return read_or_empty(spark, METRICS_SCHEMA, run.metrics_location).select(*METRICS_COLUMNS)


def otlp_points(requests: DataFrame, *, service: str, namespace: str) -> DataFrame:
    """Landed OTLP/JSON requests -> metrics-table rows of all five kinds, with ``request_id``
    and ``reject_reason``; a payload that is not valid JSON gives one reject row."""
    rows = O.points_to_table_rows(O.flatten_points(requests, keep_malformed=True))
    rows = promote_columns(upsert_resource(rows, service, namespace))
    return with_reject_reason(rows)


def otlp_ingest_view(points: DataFrame) -> DataFrame:
    """Ingested OTLP points with value (gauge and sum) and count (histograms, summaries) as columns."""
    count = F.coalesce(F.col("histogram.count"), F.col("exponential_histogram.count"), F.col("summary.count"))
    return points.select(
        "record_id", "request_id", "time", "date", "service_name", "name", "description", "unit",
        "metric_type", F.coalesce(F.col("gauge.value"), F.col("sum.value")).alias("value"),
        count.alias("count"),
    )


def scrape_ingest_view(points: DataFrame) -> DataFrame:
    """Ingested scrape points with value and labels back as plain columns."""
    attrs = F.coalesce(F.col("gauge.attributes"), F.col("sum.attributes"))
    return points.select(
        "record_id", "time", "date", "service_name", "name", "description", "metric_type",
        F.coalesce(F.col("gauge.value"), F.col("sum.value")).alias("value"),
        F.from_json(attrs, STRING_MAP).alias("labels"),
    )
