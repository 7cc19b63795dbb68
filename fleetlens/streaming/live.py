"""Live views: analysis results kept current as points stream into the metrics table.

A live view is a stateful streaming aggregation over the metrics table read
as a file stream. No watermark is set - a late point still updates its
window - so state is kept per group for the life of the query.

Each trigger runs in ``update`` mode: only groups touched by the micro-batch
are emitted and appended to a table in versions, which also notes the batch,
so that a re-run batch adds nothing. The current result is the newest
version of every group, after which the view's final step runs (a threshold
filter, a top-k, a pivot, or the aggregation to the result's own groups).
Every ``FOLD_AFTER`` batches the appended versions are folded into one row
for each group; readers see the table before or after that, never between.

Groups are kept so fine that the state of each has a fixed size: a distinct
count keeps one group for each thing it counts, an exact percentile one for
each value with its frequency. The newest row of a group is
``max(struct(time, value, ...))``, since streams have no ``row_number``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.functions.labels import with_labels
from fleetlens.functions.timewin import hour_of, minute_of, utc_date_of
from fleetlens.plans import analyses as A
from fleetlens.sources.versions import Change, Tables, Version
from fleetlens.streaming.ingest import BATCH_COLUMN, read_landing

GROUPS = "groups"
#: Micro-batches whose changed groups lie side by side before they are folded together.
FOLD_AFTER = 50


@dataclass(frozen=True)
class LiveView:
    """A streaming aggregation plus the step that turns its current state into the result."""

    name: str
    keys: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


def _points(metrics: DataFrame, names: Sequence[str] | None, labels: Sequence[str]) -> DataFrame:
    rows = metrics.filter(F.col("time").isNotNull())
    if names is not None:
        rows = rows.filter(F.col("name").isin(list(names)))
    rows = rows.select("time", "name", F.col("gauge.value").alias("value"), F.col("gauge.attributes").alias("_a"))
    return with_labels(rows, labels, attributes="_a").drop("_a")


def _ingest_rate(metrics: DataFrame) -> DataFrame:
    rows = metrics.filter(F.col("time").isNotNull())
    return rows.groupBy(minute_of(F.col("time")).alias("minute"), "name").agg(F.count(F.lit(1)).alias("rows"))


def _ingest_rate_finish(state: DataFrame) -> DataFrame:
    return state.groupBy("minute").agg(F.sum("rows").alias("rows_ingested"), F.count("name").alias("distinct_metrics"))


def _power_draw(metrics: DataFrame) -> DataFrame:
    rows = _points(metrics, [S.POWER_USAGE], ["cloud"])
    return rows.groupBy("cloud", minute_of(F.col("time")).alias("minute")).agg(
        (F.sum("value") / F.lit(1000.0)).alias("kilowatts")
    )


def _throttle(metrics: DataFrame) -> DataFrame:
    rows = _points(metrics, [S.GPU_TEMP, S.SM_CLOCK], ["host", "cloud", "gpu_uuid"])
    return A.throttle_candidates(rows)


def _throttle_finish(state: DataFrame) -> DataFrame:
    return A.throttled_minutes(state, 85.0, 1980.0).select(
        "cloud", "host", "gpu_uuid", "minute", "temp_c", "sm_clock_mhz"
    )


def _xid(metrics: DataFrame) -> DataFrame:
    rows = _points(metrics, [S.XID_ERRORS], ["cloud", "region", "gpu_uuid"]).filter(F.col("value") > 0)
    return rows.groupBy("cloud", "region", utc_date_of(F.col("time")).alias("day"), "gpu_uuid").agg(F.max("value").alias("max_xid"))


def _xid_finish(state: DataFrame) -> DataFrame:
    return state.groupBy("cloud", "region", "day").agg(
        F.max("max_xid").alias("max_xid_seen"), F.count("gpu_uuid").alias("gpus_affected"))


def _utilization(metrics: DataFrame) -> DataFrame:
    rows = _points(metrics, [S.GPU_UTIL], ["cloud", "region"])
    return rows.groupBy("cloud", "region", hour_of(F.col("time")).alias("hour"), "value").agg(F.count(F.lit(1)).alias("times"))


def _utilization_finish(state: DataFrame) -> DataFrame:
    agg = state.groupBy("cloud", "region", "hour").agg(
        F.percentile("value", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), F.col("times")).alias("_p"),
        F.sum("times").alias("samples"),
    )
    return agg.select(
        "cloud", "region", "hour",
        F.col("_p").getItem(0).alias("util_p50_pct"), F.col("_p").getItem(1).alias("util_p95_pct"),
        F.col("_p").getItem(2).alias("util_p99_pct"), "samples",
    )


def _newest(rows: DataFrame, keys: Sequence[str], carry: Sequence[str]) -> DataFrame:
    best = F.max(F.struct("time", "value", *carry)).alias("_best")
    return rows.groupBy(*keys).agg(best)


def _unpack(state: DataFrame, keys: Sequence[str], carry: Sequence[str]) -> DataFrame:
    return state.select(*keys, *[F.col("_best").getField(c).alias(c) for c in ("time", "value", *carry)])


_HOT_CARRY = ("host", "cloud", "region", "gpu_idx")


def _hottest(metrics: DataFrame) -> DataFrame:
    rows = _points(metrics, [S.GPU_TEMP], ["host", "cloud", "region", "gpu_idx", "gpu_uuid"])
    return _newest(rows, ["gpu_uuid"], _HOT_CARRY)


def _hottest_finish(state: DataFrame) -> DataFrame:
    return A.top_hottest(_unpack(state, ["gpu_uuid"], _HOT_CARRY), 10)


def _memory(metrics: DataFrame) -> DataFrame:
    rows = _points(metrics, [S.FB_USED, S.FB_FREE], ["host", "gpu_uuid"])
    return _newest(rows, ["gpu_uuid", "name"], ["host"])


def _memory_finish(state: DataFrame) -> DataFrame:
    wide = A.framebuffer_from_latest(_unpack(state, ["gpu_uuid", "name"], ["host"]), ["host", "gpu_uuid"])
    return wide.filter(F.col("_share") > F.lit(0.80)).select("host", "gpu_uuid", "used_mib", "free_mib", "pct_used")


def _as_is(state: DataFrame) -> DataFrame:
    return state


VIEWS = {
    "live_ingest_rate": LiveView("live_ingest_rate", ("minute", "name"), _ingest_rate, _ingest_rate_finish),
    "live_power_draw": LiveView("live_power_draw", ("cloud", "minute"), _power_draw, _as_is),
    "live_thermal_throttling": LiveView(
        "live_thermal_throttling", ("minute", "host", "cloud", "gpu_uuid"), _throttle, _throttle_finish),
    "live_xid_errors": LiveView("live_xid_errors", ("cloud", "region", "day", "gpu_uuid"), _xid, _xid_finish),
    "live_utilization_percentiles": LiveView(
        "live_utilization_percentiles", ("cloud", "region", "hour", "value"), _utilization, _utilization_finish),
    "live_hottest_gpus": LiveView("live_hottest_gpus", ("gpu_uuid",), _hottest, _hottest_finish),
    "live_memory_pressure": LiveView("live_memory_pressure", ("gpu_uuid", "name"), _memory, _memory_finish),
}


def start_live_view(
    view: LiveView,
    metrics_stream: DataFrame,
    results: str,
    checkpoint: str,
    *,
    trigger: str | None = "5 seconds",
    available_now: bool = False,
):
    """Start the view's stream; each trigger adds the groups it changed to the tables at ``results``.

    A stream that starts from an empty checkpoint reads all points again, so its groups replace those
    of the stream before.
    """
    identity: Future[str] = Future()

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables, stream = Tables(batch.sparkSession, results), identity.result()
        tables.change(lambda before: _changed_groups(tables, view, before, batch, stream, batch_id))

    writer = (
        view.aggregate(metrics_stream).writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint).queryName(view.name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    query = writer.start()
    identity.set_result(str(query.id))  # kept in the checkpoint
    return query


def _changed_groups(tables: Tables, view: LiveView, before: Version, batch: DataFrame, stream: str, batch_id: int) -> Change | None:
    if before.done.get(stream, -1) >= batch_id:
        return None
    old = tables.folders(GROUPS, version=before)
    new = tables.write(GROUPS, batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")), dated=False)
    done = {stream: batch_id}
    if stream not in before.done:
        return Change(add={GROUPS: new}, drop={GROUPS: old}, done=done)
    if len(old) < FOLD_AFTER:
        return Change(add={GROUPS: new}, done=done)
    versions = tables.read_folders(GROUPS, result_schema(tables.spark, view), [*old, *new])
    return Change(add={GROUPS: tables.write(GROUPS, newest_versions(versions, view), dated=False)}, drop={GROUPS: old}, done=done)


def result_schema(spark: SparkSession, view: LiveView) -> T.StructType:
    """Schema of the groups a view writes."""
    empty = spark.createDataFrame([], S.METRICS_SCHEMA)
    fields = view.aggregate(empty).schema.fields
    return T.StructType([*fields, T.StructField(BATCH_COLUMN, T.LongType(), True)])


def newest_versions(versions: DataFrame, view: LiveView) -> DataFrame:
    """The newest version of every group (NULL keys included)."""
    values = [c for c in versions.columns if c not in view.keys]
    newest = versions.groupBy(*view.keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return newest.select(*[F.col("_v").getField(c).alias(c) if c in values else F.col(c) for c in versions.columns])


def read_live_view(spark: SparkSession, view: LiveView, results: str) -> DataFrame:
    """The view's current result."""
    versions = Tables(spark, results).read(GROUPS, result_schema(spark, view))
    return view.finish(newest_versions(versions, view).drop(BATCH_COLUMN))


def metrics_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The landed metrics table read as a stream of files."""
    return read_landing(spark, folder, "otel_metrics", max_files)
