"""Long-running streams: the ingest and the live views, each started with one call.

These wire the batch pipelines into Structured Streaming with the defaults
a deployment uses: a 5-second processing-time trigger, an optional cap on
files per micro-batch, and a checkpoint folder per stream under ``folder``.
Each landing folder holds one kind of file (``*.parquet`` by default).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.plans import ingest as I
from fleetlens.schema import METRICS_COLUMNS
from fleetlens.sources.tables import spread
from fleetlens.streaming import ingest as SI
from fleetlens.streaming import live as L


def start_scrape_ingest(
    spark: SparkSession,
    landing: str,
    targets: DataFrame,
    folder: str,
    *,
    service: str,
    namespace: str,
    trigger: str = SI.DEFAULT_TRIGGER,
    max_files: int | None = None,
    dedupe: bool = False,
    pattern: str = "*.parquet",
) -> StreamingQuery:
    """Ingest scrape files landing in ``landing`` into ``folder/metrics`` (rejects in ``folder/rejects``)."""

    def pipeline(batch: DataFrame) -> DataFrame:
        return I.scrape_points(spread(batch), targets, service=service, namespace=namespace)

    out = SI.StreamTargets(f"{folder}/metrics", f"{folder}/rejects", dedupe=dedupe,
                           counts_location=f"{folder}/counts")
    landed = SI.read_landing(spark, landing, "scrapes", max_files, pattern)
    return SI.start_ingest(landed, pipeline, out, f"{folder}/checkpoint", trigger=trigger,
                           name="scrape_ingest")


def start_otlp_ingest(
    spark: SparkSession,
    landing: str,
    folder: str,
    *,
    service: str,
    namespace: str,
    trigger: str = SI.DEFAULT_TRIGGER,
    max_files: int | None = None,
    dedupe: bool = False,
    pattern: str = "*.parquet",
) -> StreamingQuery:
    """Ingest OTLP/JSON request files into ``folder/metrics``, with a delivery log keeping request ids."""

    def pipeline(batch: DataFrame) -> DataFrame:
        return I.otlp_points(spread(batch), service=service, namespace=namespace)

    out = SI.StreamTargets(f"{folder}/metrics", f"{folder}/rejects", f"{folder}/delivered",
                           (*METRICS_COLUMNS, "request_id"), dedupe, f"{folder}/counts")
    landed = SI.read_landing(spark, landing, "otlp_requests", max_files, pattern)
    return SI.start_ingest(landed, pipeline, out, f"{folder}/checkpoint", trigger=trigger,
                           name="otlp_ingest")


def start_live_views(
    spark: SparkSession,
    metrics_folder: str,
    folder: str,
    names: Iterable[str] = tuple(L.VIEWS),
    *,
    trigger: str = SI.DEFAULT_TRIGGER,
    max_files: int | None = None,
) -> dict[str, StreamingQuery]:
    """Keep the named live views current over the metrics files in ``metrics_folder``.

    The folder must only ever gain files (landed point files, or a streaming
    file sink's output): files replaced in place, as a re-run ingest batch
    replaces its own, would be read again.

    Read a view's current result with ``live.read_live_view(spark, live.VIEWS[name], f"{folder}/{name}/results")``.
    """
    queries = {}
    for name in names:
        stream = L.read_landing(spark, metrics_folder, "otel_metrics", max_files, pattern="*.parquet")
        queries[name] = L.start_live_view(L.VIEWS[name], stream, f"{folder}/{name}/results",
                                          f"{folder}/{name}/checkpoint", trigger=trigger)
    return queries
