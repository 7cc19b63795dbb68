"""Continuous ingest: landed scrape or OTLP files -> metrics table, in bounded micro-batches.

Each micro-batch runs the same pipeline as the batch ingest. Its outputs are
written under the micro-batch id with dynamic partition overwrite, so a batch
that Spark re-runs after a failure or restart replaces its own earlier
output instead of adding to it: together with the source offsets in the
checkpoint, a restart neither loses nor repeats a point. Unlike a streaming
file sink, ``foreachBatch`` can sort, so the table keeps the batch layout
(range-partitioned on date and time, files ordered by time and service).

Layout of a streamed table: ``date=<d>/ingest_batch=<id>/part-*.parquet``.
Readers select the table's columns and ignore ``ingest_batch``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schema import METRICS_COLUMNS, TABLE_SCHEMAS
from fleetlens.sources.metrics_table import check_stored_schema, laid_out, timestamps_with_statistics

BATCH_COLUMN = "ingest_batch"
DEFAULT_TRIGGER = "5 seconds"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path in any store that Spark reads is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def read_landing(
    spark: SparkSession, folder: str, table: str, max_files: int | None = None, pattern: str | None = None
) -> DataFrame:
    """A file stream over ``folder`` with the table's schema, at most ``max_files`` per micro-batch.

    It picks up files matching ``pattern``. Without one it reads the table ``<table>.parquet``: the
    part files in it if that is a folder, else the files named ``<table>*.parquet``.
    """
    glob = pattern or f"{table}*.parquet"
    if pattern is None and is_folder(spark, f"{folder}/{table}.parquet"):
        folder, glob = f"{folder}/{table}.parquet", "*.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option("pathGlobFilter", glob)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def write_batch(df: DataFrame, location: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows under its id, replacing any earlier attempt of the same batch."""
    with timestamps_with_statistics(df.sparkSession):
        (
            df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by, BATCH_COLUMN)
            .parquet(location)
        )


@dataclass
class StreamTargets:
    """Where a streaming ingest writes: points, rejects, and optionally a delivery log.

    With ``dedupe`` a point whose ``record_id`` is already stored (by an
    earlier micro-batch, or earlier in the same one) is not stored again.
    ``counts_location`` receives each micro-batch's points per outcome
    (``delivered`` or the reject reason), for watching a running ingest.
    """

    metrics_location: str
    rejects_location: str
    log_location: str | None = None
    log_columns: Sequence[str] = ()
    dedupe: bool = False
    counts_location: str | None = None


def stored_before(spark: SparkSession, location: str, batch_id: int, dates: list[str | None]) -> DataFrame | None:
    """``(date, record_id)`` of points of some dates written by earlier micro-batches; None before the first write.

    The batch's own earlier attempt is left out, so a re-run batch does not
    mistake its own points for replays.
    """
    try:
        stored = spark.read.parquet(location)
    except AnalysisException:
        return None
    of_dates = F.col("date").isin([d for d in dates if d is not None])
    of_dates = of_dates | F.col("date").isNull() if None in dates else of_dates
    return stored.filter(of_dates & (F.col(BATCH_COLUMN) < batch_id)).select("date", "record_id")


def new_points(valid: DataFrame, location: str, batch_id: int) -> DataFrame:
    """The batch's points whose ``record_id`` no earlier micro-batch stored, each once.

    Only the date folders that the batch has points for are read.
    """
    fresh = valid.dropDuplicates(["record_id"])
    dates = [r.date for r in valid.select(F.col("date").cast("string")).distinct().collect()]  # one short text a day
    stored = stored_before(valid.sparkSession, location, batch_id, dates)
    if stored is None:
        return fresh
    cond = (fresh["record_id"] == stored["record_id"]) & fresh["date"].eqNullSafe(stored["date"])
    return fresh.join(stored, cond, "left_anti")


def ingest_batch_writer(
    pipeline: Callable[[DataFrame], DataFrame], targets: StreamTargets
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler running ``pipeline`` on each micro-batch and writing its outputs."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = pipeline(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = staged.filter(F.col("reject_reason").isNull())
            if targets.dedupe:
                valid = new_points(valid, targets.metrics_location, batch_id)
            write_batch(laid_out(valid.select(*METRICS_COLUMNS)), targets.metrics_location, batch_id, ["date"])
            write_batch(staged.filter(F.col("reject_reason").isNotNull()), targets.rejects_location, batch_id)
            if targets.log_location:
                write_batch(valid.select(*targets.log_columns), targets.log_location, batch_id)
            if targets.counts_location:
                outcome = F.col("reject_reason").alias("outcome")
                landed = valid.select(F.lit("delivered").alias("outcome")).unionByName(
                    staged.filter(F.col("reject_reason").isNotNull()).select(outcome))
                counts = landed.groupBy("outcome").agg(F.count(F.lit(1)).alias("points"))
                write_batch(counts, targets.counts_location, batch_id)
        finally:
            staged.unpersist()

    return handle


def start_ingest(
    landed: DataFrame,
    pipeline: Callable[[DataFrame], DataFrame],
    targets: StreamTargets,
    checkpoint: str,
    *,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream: every ``trigger`` interval, or once over all landed files (``available_now``).

    Fails if the target table has another shape.
    """
    check_stored_schema(landed.sparkSession, targets.metrics_location)
    writer = landed.writeStream.foreachBatch(ingest_batch_writer(pipeline, targets)).option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` stream to process every landed file, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
