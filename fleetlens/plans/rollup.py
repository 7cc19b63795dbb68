"""Hourly history of every GPU metric, kept in a stored table that each run updates."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.labels import with_labels
from fleetlens.functions.timewin import hour_of, to_utc_datetime, utc_date_of
from fleetlens.schema import GPU_METRIC_PREFIX
from fleetlens.settings import report_as_of, run_dir
from fleetlens.sources.tables import read_table
from fleetlens.sources.versions import Change, Tables, Version

HOURS, TAKEN = "hours", "taken"
KEYS = ["hour", "cloud", "region", "host", "gpu_uuid", "name"]
_S, _D, _T = T.StringType(), T.DoubleType(), T.TimestampType()
HOURS_SCHEMA = T.StructType([
    T.StructField("hour", _T), *[T.StructField(k, _S) for k in KEYS[1:]],
    T.StructField("points", T.LongType()), T.StructField("value_min", _D), T.StructField("value_max", _D), T.StructField("value_sum", _D),
    T.StructField("last", T.StructType([T.StructField("time", _T), T.StructField("value", _D)])), T.StructField("date", T.DateType()),
])
TAKEN_SCHEMA = T.StructType([T.StructField("record_id", _S), T.StructField("date", T.DateType())])


def countable(metrics: DataFrame) -> DataFrame:
    """The exporter's gauge points that have a time and a number, with their labels and the UTC date of their time."""
    rows = metrics.where(F.col("name").startswith(GPU_METRIC_PREFIX) & F.col("time").isNotNull() & F.col("gauge.value").isNotNull() & ~F.isnan("gauge.value"))
    rows = rows.select("record_id", "time", "name", F.col("gauge.value").alias("value"), F.col("gauge.attributes").alias("_a"))
    return with_labels(rows, KEYS[1:5], attributes="_a").select(
        "record_id", "time", "value", hour_of(F.col("time")).alias("hour"), *KEYS[1:], utc_date_of(F.col("time")).alias("date"))


def _merged(hours: DataFrame) -> DataFrame:
    """Partial hours added up; least, greatest, sum and newest don't depend on the order."""
    return hours.groupBy("date", *KEYS).agg(
        F.sum("points").alias("points"), F.min("value_min").alias("value_min"), F.max("value_max").alias("value_max"),
        F.sum("value_sum").alias("value_sum"), F.max("last").alias("last")).select(*HOURS_SCHEMA.names)


def update(tables: Tables, landed: DataFrame) -> Version:
    """Take in the points of ``landed`` that no earlier run has taken; give it all there is, or only what is new.

    The ids of points taken are stored next to the hours, by date, and both change in one version. A run
    reads and rewrites only the dates that it has points for.
    """
    points = countable(landed).dropDuplicates(["record_id"])

    def make(before: Version) -> Change | None:
        dates = [r.date for r in points.select(F.col("date").cast("string")).distinct().collect()]  # one short text a day
        known = tables.read(TAKEN, TAKEN_SCHEMA, dates, before).select("record_id")
        new = points.join(known, "record_id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            dates = [r.date for r in new.select(F.col("date").cast("string")).distinct().collect()]
            if not dates:
                return None
            single = new.select(
                *KEYS, F.lit(1).cast("long").alias("points"), F.col("value").alias("value_min"), F.col("value").alias("value_max"),
                F.col("value").alias("value_sum"), F.struct("time", "value").alias("last"), "date")
            hours = _merged(single.unionByName(tables.read(HOURS, HOURS_SCHEMA, dates, before)))
            add = {HOURS: tables.write(HOURS, hours), TAKEN: tables.write(TAKEN, new.select(*TAKEN_SCHEMA.names))}
            return Change(add=add, drop={HOURS: tables.folders(HOURS, dates, before)})
        finally:
            new.unpersist()

    return tables.change(make)


def history(tables: Tables) -> DataFrame:
    """The stored hours: points, least, greatest, mean and last value of each GPU's metrics."""
    return tables.read(HOURS, HOURS_SCHEMA).select(
        *KEYS, "points", "value_min", "value_max", (F.col("value_sum") / F.col("points")).alias("value_avg"), F.col("last.value").alias("value_last"))


def metrics_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly history of every GPU metric, from a run over the days before the report day and one over all there is."""
    tables, landed = Tables(spark, run_dir(spark, "metrics_rollup")), read_table(spark, base_dir, "otel_metrics")
    midnight = to_utc_datetime(report_as_of(spark).date())
    update(tables, landed.where(F.col("time") < F.lit(midnight)))
    update(tables, landed)
    return history(tables)
