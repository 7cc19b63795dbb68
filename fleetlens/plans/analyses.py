"""Fleet analyses over the metrics table.

Each analysis is a plain ``DataFrame -> DataFrame`` function over the
long-format metrics table (one row per data point). Filters on ``name`` and
``time`` come first so they reach the Parquet scan; labels are parsed from the
JSON attribute text only for the rows that survive them.

Scale notes, shared by all of them:

* Every grouping is a hash aggregate with a partial (map-side) stage, so a
  hot key - one busy GPU or one cloud holding a third of the rows - reaches
  the shuffle as one partial row per task, never as its raw rows.
* "Newest row per key" is a ``max`` over ``struct(time, value, ...)``: an
  aggregate, so it also combines map-side, instead of a window that would
  gather a hot key's rows into one task.
* Over the date-partitioned table, feed an analysis the output of
  :func:`fleetlens.sources.metrics_table.read_metrics`, which adds the date
  bound that prunes folders; the analyses themselves filter on ``time`` only,
  so a point whose stored date disagrees with its time is still counted.
* Exact percentiles keep one counter per distinct value of a group
  (``percentile``); utilization has at most a few hundred distinct values,
  so the buffers stay small however many rows a group has. The ``*_approx``
  variants use a bounded-memory sketch for metrics without that property.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.functions.labels import json_key, with_labels
from fleetlens.operators.resource import point_attributes
from fleetlens.functions.timewin import Moment, minute_of

MINUTES_15 = dt.timedelta(minutes=15)
MINUTES_5 = dt.timedelta(minutes=5)
HOUR = dt.timedelta(hours=1)
HOURS_6 = dt.timedelta(hours=6)
HOURS_24 = dt.timedelta(hours=24)

# Wide column name -> metric name, in the column order of the wide table.
WIDE_METRICS = {
    "util": S.GPU_UTIL,
    "mem_copy_util": S.MEM_COPY_UTIL,
    "temp_c": S.GPU_TEMP,
    "power_w": S.POWER_USAGE,
    "fb_used_mib": S.FB_USED,
    "fb_free_mib": S.FB_FREE,
    "sm_clock_mhz": S.SM_CLOCK,
    "mem_clock_mhz": S.MEM_CLOCK,
    "xid": S.XID_ERRORS,
    "nvlink_total": S.NVLINK_BANDWIDTH_TOTAL,
    "gr_engine_active": S.GR_ENGINE_ACTIVE,
}


def _points(metrics: DataFrame, names: Sequence[str] | None, as_of, lookback) -> DataFrame:
    """Rows of the named metrics inside the trailing window (see :class:`Moment`)."""
    cond = F.lit(True)
    if names is not None:
        cond = F.col("name") == names[0] if len(names) == 1 else F.col("name").isin(list(names))
    if lookback is not None:
        cond = cond & Moment(as_of).window(F.col("time"), lookback)
    return metrics.filter(cond)


def _labelled(rows: DataFrame, labels: Sequence[str], *extra: str | Column) -> DataFrame:
    value, attrs = F.col("gauge.value").alias("value"), F.col("gauge.attributes").alias("_attrs")
    out = rows.select("time", "name", value, attrs, *extra)
    return with_labels(out, labels, attributes="_attrs").drop("_attrs")


def newest_per_key(rows: DataFrame, keys: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per key: the newest ``time``, at equal times the higher ``value``.

    NaN ranks above every number and NULL below, as in ``max``. The ranking is
    an aggregate, so each task sends at most one row per key to the shuffle.
    """
    best = F.max(F.struct("time", "value", *carry)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(
        *keys, *[F.col("_best").getField(c).alias(c) for c in ("time", "value", *carry)]
    )


def _percentiles(value: Column, ps: Sequence[float], approx: bool) -> Column:
    arr = F.array(*[F.lit(p) for p in ps])
    if approx:
        return F.percentile_approx(value, arr, 10000)
    return F.percentile(value, arr)


# -- Operational analyses ---------------------------------------------------------------


def ingest_rate(metrics: DataFrame, *, as_of=None, lookback: dt.timedelta = MINUTES_15) -> DataFrame:
    """Per minute, rows landed and distinct metric names in the trailing window (ingest sanity)."""
    day_before = F.date_sub(Moment(as_of).today(), 1)
    rows = _points(metrics, None, as_of, lookback).filter(F.col("date") >= day_before)
    return (
        rows.groupBy(minute_of(F.col("time")).alias("minute"))
        .agg(F.count(F.lit(1)).alias("rows_ingested"), F.countDistinct("name").alias("distinct_metrics"))
        .orderBy(F.col("minute").desc())
    )


def utilization_percentiles(
    metrics: DataFrame, *, as_of=None, lookback: dt.timedelta = HOUR, approx: bool = False
) -> DataFrame:
    """p50, p95, p99 of GPU utilization per cloud and region, weighting samples, with the sample count."""
    rows = _labelled(_points(metrics, [S.GPU_UTIL], as_of, lookback), ["cloud", "region"])
    agg = rows.groupBy("cloud", "region").agg(
        _percentiles(F.col("value"), (0.5, 0.95, 0.99), approx).alias("_p"),
        F.count(F.lit(1)).alias("samples"),
    )
    return agg.select(
        "cloud", "region",
        F.col("_p").getItem(0).alias("util_p50_pct"),
        F.col("_p").getItem(1).alias("util_p95_pct"),
        F.col("_p").getItem(2).alias("util_p99_pct"),
        "samples",
    ).orderBy(F.col("cloud").asc_nulls_first(), F.col("region").asc_nulls_first())


def hottest_gpus(metrics: DataFrame, *, as_of=None, lookback: dt.timedelta = MINUTES_5, k: int = 10) -> DataFrame:
    """Each GPU's newest temperature in the window; the k hottest (NaN first, NULL last)."""
    rows = _labelled(
        _points(metrics, [S.GPU_TEMP], as_of, lookback), ["host", "cloud", "region", "gpu_idx", "gpu_uuid"]
    )
    latest = newest_per_key(rows, ["gpu_uuid"], ["host", "cloud", "region", "gpu_idx"])
    return top_hottest(latest, k)


def top_hottest(latest: DataFrame, k: int) -> DataFrame:
    """Global top-k by temperature; ``orderBy().limit()`` plans as a take-ordered, no full sort."""
    return (
        latest.select("host", "cloud", "region", "gpu_idx", "gpu_uuid", F.col("value").alias("temp_c"), "time")
        .orderBy(F.col("temp_c").desc_nulls_last(), F.col("gpu_uuid").asc_nulls_first())
        .limit(k)
    )


def xid_errors(metrics: DataFrame, *, as_of=None, lookback: dt.timedelta = HOURS_24) -> DataFrame:
    """Per cloud and region: the highest XID code (a code, not a count) and distinct GPUs reporting one."""
    rows = _points(metrics, [S.XID_ERRORS], as_of, lookback).filter(F.col("gauge.value") > 0)
    rows = _labelled(rows, ["cloud", "region", "gpu_uuid"])
    return (
        rows.groupBy("cloud", "region")
        .agg(F.max("value").alias("max_xid_seen"), F.countDistinct("gpu_uuid").alias("gpus_affected"))
        .orderBy(
            F.col("gpus_affected").desc(), F.col("max_xid_seen").desc(),
            F.col("cloud").asc_nulls_first(), F.col("region").asc_nulls_first(),
        )
    )


def power_draw(metrics: DataFrame, *, as_of=None, lookback: dt.timedelta = HOURS_6) -> DataFrame:
    """Per cloud and minute, the sum of every power sample / 1000.

    This adds every sample of the minute, several per GPU, so it overstates
    the draw; ``power_draw_normalized`` gives the real figure.
    """
    rows = _labelled(_points(metrics, [S.POWER_USAGE], as_of, lookback), ["cloud"])
    return (
        rows.groupBy("cloud", minute_of(F.col("time")).alias("minute"))
        .agg((F.sum("value") / F.lit(1000.0)).alias("kilowatts"))
        .orderBy(F.col("minute").desc(), F.col("cloud").asc_nulls_first())
    )


def power_draw_normalized(metrics: DataFrame, *, as_of=None, lookback: dt.timedelta = HOURS_6) -> DataFrame:
    """Real kilowatts per cloud and minute: each GPU's mean draw in the minute, summed over GPUs."""
    rows = _labelled(_points(metrics, [S.POWER_USAGE], as_of, lookback), ["cloud", "gpu_uuid"])
    per_gpu = rows.groupBy("cloud", minute_of(F.col("time")).alias("minute"), "gpu_uuid").agg(
        F.avg("value").alias("watts")
    )
    return (
        per_gpu.groupBy("cloud", "minute")
        .agg((F.sum("watts") / F.lit(1000.0)).alias("kilowatts"))
        .orderBy(F.col("minute").desc(), F.col("cloud").asc_nulls_first())
    )


def _framebuffer(metrics: DataFrame, as_of, lookback) -> DataFrame:
    """Newest FB_USED and FB_FREE per GPU, side by side per (host, gpu_uuid), with the used share."""
    rows = _labelled(_points(metrics, [S.FB_USED, S.FB_FREE], as_of, lookback), ["host", "gpu_uuid"])
    return framebuffer_from_latest(newest_per_key(rows, ["gpu_uuid", "name"], ["host"]), ["host", "gpu_uuid"])


def framebuffer_from_latest(latest: DataFrame, keys: Sequence[str]) -> DataFrame:
    used = F.max(F.when(F.col("name") == S.FB_USED, F.col("value"))).alias("used_mib")
    free = F.max(F.when(F.col("name") == S.FB_FREE, F.col("value"))).alias("free_mib")
    wide = latest.groupBy(*keys).agg(used, free)
    total = F.col("used_mib") + F.col("free_mib")
    return wide.withColumns({
        "_share": F.try_divide(F.col("used_mib"), total),
        "pct_used": F.round(F.try_divide(F.col("used_mib") * F.lit(100.0), total), 1),
    })


def memory_pressure(
    metrics: DataFrame, *, as_of=None, lookback: dt.timedelta = MINUTES_5, threshold: float = 0.80
) -> DataFrame:
    """GPUs whose newest used / (used + free) is above the threshold; used and free may be from different scrapes."""
    wide = _framebuffer(metrics, as_of, lookback)
    return (
        wide.filter(F.col("_share") > F.lit(threshold))
        .select("host", "gpu_uuid", "used_mib", "free_mib", "pct_used")
        .orderBy(F.col("pct_used").desc(), F.col("gpu_uuid").asc_nulls_first())
    )


def underutilized_gpus(
    metrics: DataFrame,
    *,
    as_of=None,
    lookback: dt.timedelta = HOUR,
    p: float = 0.95,
    threshold: float = 10.0,
    approx: bool = False,
) -> DataFrame:
    """GPUs whose utilization percentile p is below the threshold: candidates for reclaiming."""
    rows = _labelled(_points(metrics, [S.GPU_UTIL], as_of, lookback), ["cloud", "region", "host", "gpu_uuid"])
    pct = F.percentile_approx("value", F.lit(p), 10000) if approx else F.percentile("value", F.lit(p))
    agg = rows.groupBy("cloud", "region", "host", "gpu_uuid").agg(
        pct.cast("double").alias("util_p95"), F.avg("value").alias("util_avg"), F.count(F.lit(1)).alias("samples")
    )
    return agg.filter(F.col("util_p95") < F.lit(threshold)).orderBy(
        F.col("util_avg").asc(), F.col("gpu_uuid").asc_nulls_first()
    )


def throttle_candidates(rows: DataFrame) -> DataFrame:
    """Per (minute, host, cloud, gpu_uuid): the largest temperature and the largest SM clock."""
    return rows.groupBy(minute_of(F.col("time")).alias("minute"), "host", "cloud", "gpu_uuid").agg(
        F.max(F.when(F.col("name") == S.GPU_TEMP, F.col("value"))).alias("temp_c"),
        F.max(F.when(F.col("name") == S.SM_CLOCK, F.col("value"))).alias("sm_clock_mhz"),
    )


def throttled_minutes(candidates: DataFrame, temp_c: float, rated_mhz: float) -> DataFrame:
    """Minutes hotter than temp_c whose every clock sample stayed below the rated clock."""
    return candidates.filter((F.col("temp_c") > F.lit(temp_c)) & (F.col("sm_clock_mhz") < F.lit(rated_mhz)))


def thermal_throttling(
    metrics: DataFrame,
    *,
    as_of=None,
    lookback: dt.timedelta = HOUR,
    temp_c: float = 85.0,
    rated_mhz: float = 1980.0,
) -> DataFrame:
    """GPU minutes above temp_c while every SM clock sample stayed below rated_mhz."""
    rows = _labelled(_points(metrics, [S.GPU_TEMP, S.SM_CLOCK], as_of, lookback), ["host", "cloud", "gpu_uuid"])
    return (
        throttled_minutes(throttle_candidates(rows), temp_c, rated_mhz)
        .select("cloud", "host", "gpu_uuid", "minute", "temp_c", "sm_clock_mhz")
        .orderBy(F.col("minute").desc(), F.col("temp_c").desc(), F.col("gpu_uuid").asc_nulls_first())
    )


def recent_points(metrics: DataFrame, *, as_of=None, n: int = 20) -> DataFrame:
    """The n newest points dated the as-of day, with fleet labels: the first check after ingest starts."""
    moment = Moment(as_of)
    rows = metrics.filter((F.col("date") == moment.today()) & moment.not_after(F.col("time")))
    rows = _labelled(rows, ["host", "cloud", "region", "gpu_idx"], "service_name")
    return (
        rows.select("time", "service_name", "name", "value", "host", "cloud", "region", "gpu_idx")
        .orderBy(
            F.col("time").desc(), F.col("name").asc_nulls_first(),
            F.col("host").asc_nulls_first(), F.col("gpu_idx").asc_nulls_first(),
        )
        .limit(n)
    )


# -- Further fleet views ----------------------------------------------------------------


def fleet_labels(metrics: DataFrame) -> DataFrame:
    """Every point with its fleet labels as plain columns: the shared first step of the analyses."""
    rows = metrics.select(
        "record_id", "time", "name", F.col("gauge.value").alias("value"), F.col("gauge.attributes").alias("_attrs")
    )
    return with_labels(rows, ["cloud", "region", "host", "gpu_idx", "gpu_uuid"], attributes="_attrs").drop("_attrs")


def latest_per_series(metrics: DataFrame, *, as_of=None) -> DataFrame:
    """The fleet's state at a moment: each GPU's newest value of every exporter metric."""
    rows = metrics.filter(
        Moment(as_of).not_after(F.col("time"))
        & F.col("name").startswith(S.GPU_METRIC_PREFIX)
        & F.col("gauge").isNotNull()
    )
    latest = newest_per_key(_labelled(rows, ["host", "gpu_uuid"]), ["gpu_uuid", "name"], ["host"])
    return latest.select("gpu_uuid", "name", "host", "value", "time")


def gpu_minute_wide(metrics: DataFrame) -> DataFrame:
    """Per GPU and minute, the largest value of each exporter metric side by side."""
    rows = metrics.filter(F.col("time").isNotNull() & F.col("name").isin(list(WIDE_METRICS.values())))
    rows = _labelled(rows, ["host", "cloud", "gpu_uuid"])
    cols = [F.max(F.when(F.col("name") == m, F.col("value"))).alias(c) for c, m in WIDE_METRICS.items()]
    return rows.groupBy(minute_of(F.col("time")).alias("minute"), "host", "cloud", "gpu_uuid").agg(*cols)


def fleet_inventory(metrics: DataFrame) -> DataFrame:
    """Every (cloud, region, host, GPU, model) seen, with first and last sighting, points and metrics."""
    rows = metrics.filter(F.col("time").isNotNull() & F.col("name").startswith(S.GPU_METRIC_PREFIX))
    rows = _labelled(rows, ["cloud", "region", "host", "gpu_uuid", "model"])
    return rows.groupBy("cloud", "region", "host", "gpu_uuid", "model").agg(
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.count(F.lit(1)).alias("points"),
        F.countDistinct("name").alias("metrics"),
    )


def series_cardinality(metrics: DataFrame) -> DataFrame:
    """Per metric name: distinct GPU series, points, and first and last time."""
    rows = metrics.filter(F.col("name").isNotNull()).select(
        "name", "time", json_key(point_attributes(), "uuid").alias("gpu_uuid")
    )
    return rows.groupBy("name").agg(
        F.countDistinct("gpu_uuid").alias("series"),
        F.count(F.lit(1)).alias("points"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
    )


def fleet_status_snapshot(
    metrics: DataFrame,
    *,
    as_of=None,
    temp_c: float = 85.0,
    rated_mhz: float = 1980.0,
    p: float = 0.95,
) -> DataFrame:
    """One status row per GPU: newest temperature, memory use, utilization p95, XID and throttling.

    One aggregation over the last 24 hours computes every per-GPU figure but
    the throttle check, which needs its own grouping by minute: a second scan,
    of the last hour, whose result (one row per throttled GPU) is joined back.
    """
    moment = Moment(as_of)
    rows = _points(metrics, None, as_of, HOURS_24).filter(F.col("name").startswith(S.GPU_METRIC_PREFIX))
    rows = _labelled(rows, ["host", "cloud", "region", "gpu_uuid"]).filter(F.col("gpu_uuid").isNotNull())

    def within(lookback: dt.timedelta) -> Column:
        return F.col("time") >= moment.minus(lookback)

    def newest(metric: str, lookback: dt.timedelta) -> Column:
        cond = (F.col("name") == metric) & within(lookback)
        return F.max(F.when(cond, F.struct("time", "value", "host")))

    is_util = (F.col("name") == S.GPU_UTIL) & within(HOUR)
    status = rows.groupBy("gpu_uuid").agg(
        F.max("host").alias("host"),
        F.max("cloud").alias("cloud"),
        F.max("region").alias("region"),
        newest(S.GPU_TEMP, MINUTES_5).getField("value").alias("temp_c"),
        newest(S.FB_USED, MINUTES_5).alias("_used"),
        newest(S.FB_FREE, MINUTES_5).alias("_free"),
        F.percentile(F.when(is_util, F.col("value")), F.lit(p)).alias("util_p95"),
        F.max(F.when(F.col("name") == S.XID_ERRORS, F.col("value"))).alias("max_xid"),
    )
    total = F.col("_used.value") + F.col("_free.value")
    share = F.round(F.try_divide(F.col("_used.value") * F.lit(100.0), total), 1)
    # Readings from different hosts don't describe one device's memory.
    status = status.withColumn("pct_used", F.when(F.col("_used.host").eqNullSafe(F.col("_free.host")), share))

    hot = rows.filter(within(HOUR) & F.col("name").isin(S.GPU_TEMP, S.SM_CLOCK))
    throttled = (
        throttled_minutes(throttle_candidates(hot), temp_c, rated_mhz)
        .select("gpu_uuid").distinct().withColumn("throttled", F.lit(True))
    )
    return status.join(throttled, "gpu_uuid", "left").select(
        "gpu_uuid", "host", "cloud", "region", "temp_c", "pct_used", "util_p95", "max_xid",
        F.coalesce(F.col("throttled"), F.lit(False)).alias("throttled"),
    )


def stale_gpus(
    metrics: DataFrame,
    *,
    as_of=None,
    threshold: dt.timedelta = MINUTES_5,
    lookback: dt.timedelta = HOURS_24,
) -> DataFrame:
    """GPUs seen in the lookback whose newest exporter point is older than ``threshold``: dead exporters.

    One aggregation per GPU (combined map-side); the newest point is
    ``max(struct(time, name))``, so at equal times the later name in sort
    order is reported.
    """
    moment = Moment(as_of)
    rows = _points(metrics, None, as_of, lookback).filter(F.col("name").startswith(S.GPU_METRIC_PREFIX))
    rows = _labelled(rows, ["host", "cloud", "region", "gpu_uuid"]).filter(F.col("gpu_uuid").isNotNull())
    per_gpu = rows.groupBy("gpu_uuid").agg(
        F.max("host").alias("host"), F.max("cloud").alias("cloud"), F.max("region").alias("region"),
        F.max(F.struct("time", "name")).alias("_last"),
    )
    last = F.col("_last.time")
    age = (F.unix_micros(moment.now()) - F.unix_micros(last)) / F.lit(1_000_000.0)
    return (
        per_gpu.select("gpu_uuid", "host", "cloud", "region", last.alias("last_seen"),
                       F.col("_last.name").alias("last_metric"), age.alias("age_seconds"))
        .filter(F.col("last_seen") < moment.minus(threshold))
        .orderBy(F.col("age_seconds").desc(), F.col("gpu_uuid").asc())
    )


def nvlink_bandwidth_rate(metrics: DataFrame, *, as_of=None, lookback: dt.timedelta = HOURS_6) -> DataFrame:
    """Per GPU and minute, NVLink throughput in MB/s from the cumulative bandwidth counter.

    The counter may arrive as a gauge or as a monotonic sum. Samples are first
    reduced to the largest reading per GPU and minute (a map-side combined
    aggregate, so a busy GPU adds at most one row per minute); the rate is the
    change from the previous minute's reading over the time between the two
    readings, using a window over those per-minute rows only. A drop (counter
    reset) gives NULL; NaN readings don't count; a GPU's first minute in the window has no rate and no row.
    """
    rows = _points(metrics, [S.NVLINK_BANDWIDTH_TOTAL], as_of, lookback)
    is_gauge = F.col("gauge").isNotNull()
    value = F.when(is_gauge, F.col("gauge.value")).otherwise(F.col("sum.value"))
    attrs = F.when(is_gauge, F.col("gauge.attributes")).otherwise(F.col("sum.attributes"))
    rows = with_labels(rows.select("time", value.alias("value"), attrs.alias("_a")), ["host", "gpu_uuid"],
                       attributes="_a").filter(F.col("gpu_uuid").isNotNull() & (F.col("value").isNull() | ~F.isnan("value")))
    per_minute = rows.groupBy("gpu_uuid", minute_of(F.col("time")).alias("minute")).agg(
        F.max("host").alias("host"), F.max("value").alias("counter_mb"), F.max("time").alias("_at"),
    )
    w = Window.partitionBy("gpu_uuid").orderBy("minute")
    with_prev = per_minute.select(
        "*", F.lag("counter_mb").over(w).alias("_prev"), F.lag("_at").over(w).alias("_prev_at")
    ).filter(F.col("_prev_at").isNotNull())
    seconds = (F.unix_micros("_at") - F.unix_micros("_prev_at")) / F.lit(1_000_000.0)
    rate = F.when((F.col("counter_mb") >= F.col("_prev")) & (seconds > 0),
                  (F.col("counter_mb") - F.col("_prev")) / seconds)
    return with_prev.select("gpu_uuid", "host", "minute", "counter_mb", rate.alias("mb_per_second"))
