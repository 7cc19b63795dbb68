"""Ingest streams that share one set of tables in versions, and a fleet view kept by the ingest itself.

Any number of streams, in one process or several, append to the same metrics table. Each micro-batch
is parsed on its own and then published as one change: its points, its rejects, what it means for the
fleet view, and a note that it is done. A batch that Spark repeats after a failure finds this note.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schema as S
from fleetlens.functions.labels import with_labels
from fleetlens.operators.resource import point_attributes
from fleetlens.plans.ingest import otlp_points, scrape_points
from fleetlens.plans.upkeep import METRICS, REJECTS
from fleetlens.settings import run_dir, service_identity
from fleetlens.sources.metrics_table import laid_out
from fleetlens.sources.tables import read_table, spread
from fleetlens.sources.versions import Change, Tables, Version
from fleetlens.streaming.ingest import DEFAULT_TRIGGER, read_landing, run_until_caught_up

NEWEST, VIEW = "newest", "fleet_view"
SERIES = ["cloud", "region", "gpu_uuid", "name"]
_POINT = T.StructType([T.StructField("time", T.TimestampType()), T.StructField("value", T.DoubleType())])
NEWEST_SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in SERIES], T.StructField("newest", _POINT)])
VIEW_SCHEMA = T.StructType([
    T.StructField("cloud", T.StringType()), T.StructField("region", T.StringType()), T.StructField("gpus", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ("util_avg", "temp_max_c", "kilowatts")],
    T.StructField("memory_pressured", T.LongType()), T.StructField("xid_gpus", T.LongType()), T.StructField("last_time", T.TimestampType()),
])

#: Says what a batch's valid points change; gets the tables, the version to change, and the points.
Write = Callable[[Tables, Version, DataFrame], Change]


def appended(tables: Tables, before: Version, points: DataFrame) -> Change:
    """All points, copies included."""
    return Change(add={METRICS: tables.write(METRICS, laid_out(points))})


def stored_once(tables: Tables, before: Version, points: DataFrame) -> Change:
    """Points whose ``record_id`` isn't stored yet, each once.

    Equal ids have equal times, so only the stored ids of the batch's own dates are read. They grow with
    the table, so they are joined by a shuffle and never gathered on the driver for a broadcast.
    """
    dates = [r.date for r in points.select(F.col("date").cast("string")).distinct().collect()]  # one short text a day
    known = tables.read(METRICS, S.METRICS_SCHEMA, dates, before).select("record_id").hint("merge")
    return appended(tables, before, points.join(known, "record_id", "left_anti").dropDuplicates(["record_id"]).select(*S.METRICS_COLUMNS))


def newest_points(points: DataFrame) -> DataFrame:
    """Each GPU's newest point of every metric, at equal times the one with the higher value."""
    value = F.coalesce("gauge.value", "sum.value").alias("value")
    rows = with_labels(points.select("name", "time", value, point_attributes().alias("_a")), SERIES[:3], attributes="_a")
    return rows.where("gpu_uuid is not null").groupBy(*SERIES).agg(F.max(F.struct("time", "value")).alias("newest"))


def fleet_view(newest: DataFrame, threshold: float = 0.80) -> DataFrame:
    """One row per cloud and region from the newest points of its GPUs."""
    of = lambda metric: F.max(F.when(F.col("name") == metric, F.col("newest.value")))
    gpus = newest.groupBy("cloud", "region", "gpu_uuid").agg(
        of(S.GPU_UTIL).alias("util"), of(S.GPU_TEMP).alias("temp"), of(S.POWER_USAGE).alias("watts"), of(S.FB_USED).alias("used"),
        of(S.FB_FREE).alias("free"), of(S.XID_ERRORS).alias("xid"), F.max("newest.time").alias("time"))
    pressured = F.try_divide(F.col("used"), F.col("used") + F.col("free")) > threshold
    return gpus.groupBy("cloud", "region").agg(
        F.count(F.lit(1)).alias("gpus"), F.avg("util").alias("util_avg"), F.max("temp").alias("temp_max_c"), (F.sum("watts") / 1000).alias("kilowatts"),
        F.count_if(pressured).alias("memory_pressured"), F.count_if(F.col("xid") > 0).alias("xid_gpus"), F.max("time").alias("last_time"))


def appended_and_viewed(tables: Tables, before: Version, points: DataFrame) -> Change:
    """All points, and the fleet view with them.

    The newest points have one row for each series of the fleet, whatever the table's age.
    """
    change = appended(tables, before, points)
    both = newest_points(points).unionByName(tables.read(NEWEST, NEWEST_SCHEMA, version=before))
    change.add[NEWEST] = tables.write(NEWEST, both.groupBy(*SERIES).agg(F.max("newest").alias("newest")), dated=False)
    change.add[VIEW] = tables.write(VIEW, fleet_view(tables.read_folders(NEWEST, NEWEST_SCHEMA, change.add[NEWEST])), dated=False)
    change.drop = {t: tables.folders(t, version=before) for t in (NEWEST, VIEW)}
    return change


def batch_writer(location: str, pipeline: Callable[[DataFrame], DataFrame], write: Write, identity: Future[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler; ``identity`` names the stream's checkpoint."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables, stream = Tables(batch.sparkSession, location), identity.result()
        staged = pipeline(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            staged.count()  # parsed before this stream takes its turn at the tables
            points, rejects = staged.where("reject_reason is null").select(*S.METRICS_COLUMNS), staged.where("reject_reason is not null")

            def make(before: Version) -> Change | None:
                if before.done.get(stream, -1) >= batch_id:
                    return None
                change = write(tables, before, points)
                change.add[REJECTS] = tables.write(REJECTS, rejects.select(*S.METRICS_COLUMNS, "reject_reason"), dated=False)
                change.done[stream] = batch_id
                return change

            tables.change(make)
        finally:
            staged.unpersist()

    return handle


def start(
    landed: DataFrame, pipeline: Callable[[DataFrame], DataFrame], location: str, checkpoint: str, write: Write = stored_once,
    *, trigger: str = DEFAULT_TRIGGER, available_now: bool = False,
) -> StreamingQuery:
    """Start a stream into the tables at ``location``. Each stream needs a checkpoint of its own.

    With ``stored_once`` a stream may even start again from an empty checkpoint: its points are known by
    their ids. Only its rejects are then listed a second time.
    """
    identity: Future[str] = Future()
    writer = landed.writeStream.foreachBatch(batch_writer(location, pipeline, write, identity)).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()
    identity.set_result(str(query.id))  # kept in the checkpoint, so a restarted stream has the same
    return query


def regions(targets: DataFrame) -> list[str]:
    """The cloud regions that the scrape configuration names: a few dozen at most."""
    region = F.col("labels")["cloud_region"].alias("region")
    return sorted(r.region for r in targets.select(region).where("region is not null").distinct().collect())


def of_region(scrapes: DataFrame, targets: DataFrame, region: str | None) -> DataFrame:
    """Scrapes of the targets in a region; without one, those of all other targets."""
    label = F.col("labels")["cloud_region"]
    return scrapes.join(targets.where(label.isNotNull() if region is None else label == region), "target", "left_anti" if region is None else "left_semi")


def start_regional(
    scrapes: DataFrame, targets: DataFrame, requests: DataFrame, folder: str, *, service: str, namespace: str,
    trigger: str = DEFAULT_TRIGGER, available_now: bool = False,
) -> dict[str, StreamingQuery]:
    """One stream for each region's scrapes, one for all other scrapes and one for OTLP requests, into one table."""

    def scraped(region: str | None) -> Callable[[DataFrame], DataFrame]:
        return lambda batch: scrape_points(spread(of_region(batch, targets, region)), targets, service=service, namespace=namespace)

    streams = {f"scrapes-{r}": (scrapes, scraped(r)) for r in regions(targets)}
    streams["scrapes"] = scrapes, scraped(None)
    streams["otlp"] = requests, lambda batch: otlp_points(spread(batch), service=service, namespace=namespace)
    return {name: start(landed, pipeline, f"{folder}/tables", f"{folder}/checkpoints/{name}", trigger=trigger, available_now=available_now)
            for name, (landed, pipeline) in streams.items()}


def regional_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The points of one metrics table after all regional streams and the OTLP stream have caught up."""
    folder, (service, namespace) = run_dir(spark, "regional_stream_ingest"), service_identity(spark)
    landed = {t: read_landing(spark, base_dir, t) for t in ("scrapes", "otlp_requests")}
    queries = start_regional(landed["scrapes"], read_table(spark, base_dir, "scrape_targets"), landed["otlp_requests"], folder,
                             service=service, namespace=namespace, available_now=True)
    for query in queries.values():
        run_until_caught_up(query)
    rows = Tables(spark, f"{folder}/tables").read(METRICS, S.METRICS_SCHEMA).withColumn("_a", point_attributes())
    return with_labels(rows, ["cloud", "host", "gpu_uuid"], attributes="_a").select(
        "record_id", "time", "date", "service_name", "name", "metric_type", F.coalesce("gauge.value", "sum.value").alias("value"), "cloud", "host", "gpu_uuid")


def live_fleet_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fleet by cloud and region, as the scrape ingest leaves it once it has caught up."""
    folder, (service, namespace) = run_dir(spark, "live_fleet_view"), service_identity(spark)
    targets = read_table(spark, base_dir, "scrape_targets")
    pipeline = lambda batch: scrape_points(spread(batch), targets, service=service, namespace=namespace)
    query = start(read_landing(spark, base_dir, "scrapes"), pipeline, f"{folder}/tables", f"{folder}/checkpoint", appended_and_viewed, available_now=True)
    run_until_caught_up(query)
    return Tables(spark, f"{folder}/tables").read(VIEW, VIEW_SCHEMA)
