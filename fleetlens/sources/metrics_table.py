"""The metrics table on storage: create, append, scan, and insert-only merge.

Layout: Parquet, one folder per UTC ``date`` (rows with a NULL date land in
the null-date folder), files sorted by ``time`` then ``service_name`` within
a date so that min/max statistics on ``time`` let scans skip row groups.
Timestamps are written as INT64 microseconds, which carry those statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.functions.timewin import to_utc_datetime, trailing_window, ts_literal
from fleetlens.schema import METRICS_COLUMNS, METRICS_SCHEMA, SchemaMismatch, schemas_equal
from fleetlens.sources.tables import parts_for

SCHEMA_VERSION = "v2"

# Columns that are folders rather than columns of the files; only streamed tables have the second.
FOLDER_COLUMNS = ("date", "ingest_batch")


def create_metrics_table(spark: SparkSession, location: str, table: str | None = None) -> None:
    """Create the date-partitioned metrics table at ``location``, optionally under a catalog name.

    Spark puts a table's partition columns last, so the name belongs to a view in the documented
    column order over the table ``<name>_files``.
    """
    spark.createDataFrame([], METRICS_SCHEMA).write.mode("append").partitionBy("date").parquet(location)
    if table is None:
        return
    schema_name = table.rsplit(".", 1)[0] if "." in table else None
    if schema_name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in METRICS_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table}_files ({columns}) USING parquet PARTITIONED BY (date) LOCATION '{location}'"
    )
    ordered = ", ".join(f"`{c}`" for c in METRICS_COLUMNS)
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {table} TBLPROPERTIES ('fleetlens.schema.version' = '{SCHEMA_VERSION}') "
        f"AS SELECT {ordered} FROM {table}_files"
    )
    register_dates(spark, table)


def register_dates(spark: SparkSession, table: str) -> None:
    """Make date folders that appends have added visible under the table's catalog name."""
    spark.sql(f"ALTER TABLE {table}_files RECOVER PARTITIONS")
    spark.catalog.refreshTable(f"{table}_files")


def check_stored_schema(spark: SparkSession, location: str) -> None:
    """Raise if files at ``location`` have other columns, types or order than the metrics table."""
    try:
        stored = spark.read.parquet(location).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # nothing written yet
            return
        raise
    in_files = lambda schema: StructType([f for f in schema.fields if f.name not in FOLDER_COLUMNS])
    if not schemas_equal(in_files(stored), in_files(METRICS_SCHEMA)):
        raise SchemaMismatch(f"the table at {location} has other columns: {stored.simpleString()}")


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def timestamps_with_statistics(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, Parquet files get INT64 timestamps, whose min and max let scans skip row groups."""
    return _setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def unsorted_folders(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, a task writes to up to 32 folders side by side instead of sorting all its rows by folder first."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "32")


def laid_out(metrics: DataFrame, rows: int = 0) -> DataFrame:
    """Range-partition on (date, time, record_id) and sort within partitions.

    Range partitioning splits by row count, so a busy day or a hot GPU is
    spread over many tasks instead of landing in one, and each task writes
    to one or two date folders with time-ordered files. The id splits points
    that share a time, or have none. If the number of ``rows`` is given, there
    are more tasks for more points, so that each sorts a bounded number.
    """
    return metrics.repartitionByRange(*parts_for(metrics.sparkSession, rows), "date", "time", "record_id").sortWithinPartitions("date", "time", "service_name")


def write_metrics(metrics: DataFrame, location: str, table: str | None = None) -> None:
    """Append points to the table at ``location``; no dedupe (see :func:`insert_new_points`).

    Fails if the table there has another shape. With ``table``, its catalog name, new dates are registered.
    """
    _append(laid_out(metrics.select(*METRICS_COLUMNS)), location, table)


def _append(rows: DataFrame, location: str, table: str | None) -> None:
    """Append points that are laid out already."""
    spark = rows.sparkSession
    check_stored_schema(spark, location)
    with timestamps_with_statistics(spark):
        rows.write.mode("append").partitionBy("date").parquet(location)
    if table is not None:
        register_dates(spark, table)


def read_metrics(
    spark: SparkSession,
    location: str,
    names: Sequence[str] | None = None,
    as_of=None,
    lookback: dt.timedelta | None = None,
    service: str | None = None,
) -> DataFrame:
    """Scan the table by metric names, time window and service.

    The time bound also becomes a ``date`` bound, which prunes date folders
    (Spark does not infer one from the other). The null-date folder is always
    scanned: points landed without a date still count when their time matches.
    """
    df = spark.read.schema(METRICS_SCHEMA).parquet(location).select(*METRICS_COLUMNS)
    if names is not None:
        df = df.filter(F.col("name").isin(list(names)))
    if as_of is not None:
        moment = to_utc_datetime(as_of)
        if lookback is not None:
            start = moment - lookback
            df = df.filter(trailing_window(F.col("time"), moment, lookback))
            in_days = (F.col("date") >= F.lit(start.date())) & (F.col("date") <= F.lit(moment.date()))
        else:
            df = df.filter(F.col("time") <= ts_literal(moment))
            in_days = F.col("date") <= F.lit(moment.date())
        df = df.filter(in_days | F.col("date").isNull())
    if service is not None:
        df = df.filter(F.col("service_name") == service)
    return df


def unseen(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The batch's points whose ``record_id`` isn't ``stored``, each once; both steps share one shuffle.

    Stored ids grow with the table, so they are never gathered on the driver for a broadcast.
    """
    return batch.select(*METRICS_COLUMNS).join(stored.hint("merge"), "record_id", "left_anti").dropDuplicates(["record_id"])


def unseen_laid_out(batch: DataFrame, stored: DataFrame, rows: int) -> DataFrame:
    """The points of :func:`unseen` in the table's layout, for a batch of so many ``rows``.

    Copies share date, time and service, so the shuffle and the sort that lay the points out also bring
    copies together. Stored points take part with these columns only.
    """
    keys = ("date", "time", "service_name", "record_id")
    both = batch.select(*METRICS_COLUMNS, F.lit(False).alias("_stored")).unionByName(
        stored.select(*keys, F.lit(True).alias("_stored")), allowMissingColumns=True)
    placed = both.repartitionByRange(*parts_for(batch.sparkSession, rows), "date", "time", "record_id")
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("_stored")))
    return placed.withColumn("_copy", copy).where("_copy = 1 and not _stored").select(*METRICS_COLUMNS)


def insert_new_points(batch: DataFrame, location: str, table: str | None = None) -> int:
    """Insert-only merge on ``record_id``: append the batch's points the table does not hold yet.

    Returns how many were added. New ids are found and counted first, reading only
    ids of date folders from the batch's first date to its last (equal ids have
    equal times, hence equal dates). Whole points are shuffled once, and only if
    some are new: re-running after a stop or retry finds every id already present
    and adds nothing.
    """
    spark = batch.sparkSession
    first, last, rows = batch.agg(F.min("date"), F.max("date"), F.count(F.lit(1))).first()
    in_days = F.col("date").isNull() if first is None else F.col("date").isNull() | F.col("date").between(first, last)
    existing = spark.read.schema(METRICS_SCHEMA).parquet(location).filter(in_days)
    added = unseen(batch, existing.select("record_id")).count()
    if added:
        _append(unseen_laid_out(batch, existing, rows), location, table)
    return added
