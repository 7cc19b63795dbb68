"""OTLP/JSON metrics export requests -> one row per data point of every kind.

A request is parsed once with ``from_json`` against a declared schema.
64-bit integers (times, counts, ``asInt``, bucket counts) arrive as JSON
strings and are declared as strings, then cast, since a LONG field would
turn them into NULL. Attribute values that are arrays or key-value lists are
kept as raw JSON text (they may nest without limit, which a struct cannot).

All five point kinds share one superset point struct, so a metric's points
are picked with ``coalesce`` and exploded together: each payload is parsed
once and exploded once whatever mix of kinds it holds, and malformed
payloads travel through the same pass as marker rows. Everything is per-row
and narrow: no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schema as S
from fleetlens.functions.labels import one_json_value
from fleetlens.functions.timewin import nanos_to_timestamp

MALFORMED_PAYLOAD = "malformed_payload"

_S, _L, _D, _I, _B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.BooleanType()


def _st(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ANY_VALUE = _st(
    ("stringValue", _S), ("intValue", _S), ("doubleValue", _D), ("boolValue", _B),
    ("arrayValue", _S), ("kvlistValue", _S), ("bytesValue", _S),
)
KEY_VALUES = T.ArrayType(_st(("key", _S), ("value", ANY_VALUE)))
EXEMPLARS_JSON = T.ArrayType(_st(
    ("filteredAttributes", KEY_VALUES), ("timeUnixNano", _S), ("asDouble", _D), ("asInt", _S),
    ("spanId", _S), ("traceId", _S),
))
_BUCKETS = _st(("offset", _I), ("bucketCounts", T.ArrayType(_S)))
QUANTILES = T.ArrayType(_st(("quantile", _D), ("value", _D)))
# One superset struct for the data points of every kind: a field a kind does
# not have simply stays NULL, and all kinds share one type, so a metric's
# points are picked with ``coalesce`` and exploded without per-point lambdas.
DATA_POINT = _st(
    ("attributes", KEY_VALUES), ("startTimeUnixNano", _S), ("timeUnixNano", _S), ("flags", _I),
    ("asDouble", _D), ("asInt", _S), ("exemplars", EXEMPLARS_JSON),
    ("count", _S), ("sum", _D), ("bucketCounts", T.ArrayType(_S)), ("explicitBounds", T.ArrayType(_D)),
    ("min", _D), ("max", _D), ("scale", _I), ("zeroCount", _S), ("positive", _BUCKETS),
    ("negative", _BUCKETS), ("zeroThreshold", _D), ("quantileValues", QUANTILES),
)
_POINTS = T.ArrayType(DATA_POINT)
METRIC = _st(
    ("name", _S), ("description", _S), ("unit", _S), ("metadata", KEY_VALUES),
    ("gauge", _st(("dataPoints", _POINTS))),
    ("sum", _st(("dataPoints", _POINTS), ("aggregationTemporality", _S), ("isMonotonic", _B))),
    ("histogram", _st(("dataPoints", _POINTS), ("aggregationTemporality", _S))),
    ("exponentialHistogram", _st(("dataPoints", _POINTS), ("aggregationTemporality", _S))),
    ("summary", _st(("dataPoints", _POINTS))),
)
SCOPE_METRICS = _st(
    ("scope", _st(("name", _S), ("version", _S), ("attributes", KEY_VALUES), ("droppedAttributesCount", _I))),
    ("metrics", T.ArrayType(METRIC)), ("schemaUrl", _S),
)
RESOURCE_METRICS = _st(
    ("resource", _st(("attributes", KEY_VALUES), ("droppedAttributesCount", _I))),
    ("scopeMetrics", T.ArrayType(SCOPE_METRICS)), ("schemaUrl", _S),
)
EXPORT_REQUEST = _st(("resourceMetrics", T.ArrayType(RESOURCE_METRICS)), ("_corrupt_record", _S))



def _as_text(dtype: T.DataType) -> T.DataType:
    """The type with a string in place of each plain value."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in dtype.fields])
    return T.ArrayType(_as_text(dtype.elementType)) if isinstance(dtype, T.ArrayType) else _S


# JSON field of each kind -> metric_type (the table's column name).
KINDS = {
    "gauge": "gauge",
    "sum": "sum",
    "histogram": "histogram",
    "exponentialHistogram": "exponential_histogram",
    "summary": "summary",
}


# -- Scalar helpers --------------------------------------------------------------------


def to_long(text: Column) -> Column:
    """A decimal string (or JSON number text) as BIGINT; NULL when absent or not an integer."""
    return text.try_cast("long")


def number_value(p: Column) -> Column:
    """asDouble, else asInt as DOUBLE."""
    return F.coalesce(p["asDouble"], to_long(p["asInt"]).cast("double"))


def temporality(code: Column) -> Column:
    """Aggregation temporality 0/1/2 (or its enum name) -> UNSPECIFIED/DELTA/CUMULATIVE."""
    return (
        F.when(code.isin("1", "AGGREGATION_TEMPORALITY_DELTA"), F.lit("DELTA"))
        .when(code.isin("2", "AGGREGATION_TEMPORALITY_CUMULATIVE"), F.lit("CUMULATIVE"))
        .otherwise(F.lit("UNSPECIFIED"))
    )


def value_text(v: Column) -> Column:
    """An attribute value as text: a string as sent, an int's digits, 'true'/'false'; else NULL."""
    return F.coalesce(
        v["stringValue"],
        F.coalesce(to_long(v["intValue"]).cast("string"), v["intValue"]),
        F.when(v["boolValue"].isNotNull(), F.when(v["boolValue"], F.lit("true")).otherwise(F.lit("false"))),
    )


def value_type(v: Column) -> Column:
    """Which field of an attribute value is set."""
    expr = None
    for field, name in (("stringValue", "string"), ("intValue", "int"), ("doubleValue", "double"),
                        ("boolValue", "bool"), ("arrayValue", "array"), ("kvlistValue", "kvlist"),
                        ("bytesValue", "bytes")):
        cond = v[field].isNotNull()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def value_variant(v: Column) -> Column:
    """An attribute value as VARIANT, keeping its type; lists stay as their raw JSON."""
    return F.coalesce(
        v["stringValue"].cast("variant"),
        to_long(v["intValue"]).cast("variant"),
        v["doubleValue"].cast("variant"),
        v["boolValue"].cast("variant"),
        F.try_parse_json(v["arrayValue"]),
        F.try_parse_json(v["kvlistValue"]),
        v["bytesValue"].cast("variant"),
    )


def attributes_json(kvs: Column) -> Column:
    """Key-value list -> JSON object text with sorted keys; the first of repeated keys wins."""
    keys = F.transform(kvs, lambda a: a["key"])
    unique = F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), kvs
    ).otherwise(F.filter(kvs, lambda a, i: F.array_position(keys, a["key"]) == i + 1))
    entries = F.transform(F.filter(unique, lambda a: a["key"].isNotNull()),
                          lambda a: F.struct(a["key"].alias("key"), value_variant(a["value"]).alias("value")))
    return F.when(kvs.isNotNull(), F.to_json(F.to_variant_object(F.map_from_entries(entries))))


def attribute_text(kvs: Column, key: str) -> Column:
    """The first attribute named ``key`` as text (see :func:`value_text`)."""
    return value_text(F.get(F.filter(kvs, lambda a: a["key"] == key), 0)["value"])


def attribute_json_text(kvs: Column, key: str) -> Column:
    """As :func:`attribute_text`, but doubles and lists give their JSON text."""
    text = lambda v: F.coalesce(value_text(v), F.to_json(value_variant(v)))
    return F.get(F.transform(F.filter(kvs, lambda a: a["key"] == key), lambda a: text(a["value"])), 0)


# -- Parsing and flattening ------------------------------------------------------------


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each payload; ``_malformed`` marks text that is not one JSON object and nothing else.

    Values are read as text and then cast, so that one odd number costs its own field only.
    """
    options = {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}
    parsed = F.from_json("payload", _as_text(EXPORT_REQUEST), options)
    out = requests.select("request_id", "received_at", parsed.try_cast(EXPORT_REQUEST).alias("_req"), (~one_json_value(F.col("payload"))).alias("_junk"))
    return out.withColumn(
        "_malformed", F.col("_req").isNull() | F.col("_req._corrupt_record").isNotNull() | F.col("_junk")
    ).drop("_junk")


def _metric_type(m: Column) -> Column:
    expr = None
    for field, kind in KINDS.items():
        cond = m[field].isNotNull()
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def _marker(dtype: T.DataType) -> Column:
    return F.array(F.lit(None).cast(dtype))


def flatten_points(requests: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """One row per data point of every kind in every resource and scope of each parsable payload.

    Output keeps the request, resource, scope and metric fields next to a
    ``point`` struct. With ``keep_malformed``, a payload that is not valid
    JSON gives one row with ``_malformed`` set and everything else NULL, from
    the same single parse.
    """
    parsed = parse_requests(requests)
    bad = F.col("_malformed")

    def level(values: Column, dtype: T.DataType) -> Column:
        # explode_outer plus a filter, rather than explode: Spark would infer a
        # not-null filter from explode and push a second JSON parse below the
        # repartition that spreads the requests over the cores. A filter on
        # ``_malformed`` would parse them twice as well.
        return F.explode_outer(F.when(bad, _marker(dtype)).otherwise(values) if keep_malformed else F.when(~bad, values))

    def present(df: DataFrame, column: str) -> DataFrame:
        return df.filter(F.col(column).isNotNull() | bad if keep_malformed else F.col(column).isNotNull())

    rms = present(parsed.select(
        "request_id", "received_at", "_malformed",
        level(F.col("_req.resourceMetrics"), RESOURCE_METRICS).alias("rm"),
    ), "rm")
    sms = present(rms.select(
        "request_id", "received_at", "_malformed",
        F.col("rm.resource").alias("resource"), F.col("rm.schemaUrl").alias("resource_schema_url"),
        level(F.col("rm.scopeMetrics"), SCOPE_METRICS).alias("sm"),
    ), "sm")
    ms = present(sms.select(
        "request_id", "received_at", "_malformed", "resource", "resource_schema_url",
        F.col("sm.scope").alias("scope"), F.col("sm.schemaUrl").alias("metric_schema_url"),
        level(F.col("sm.metrics"), METRIC).alias("m"),
    ), "m")
    m = F.col("m")
    points = F.coalesce(*[m[field]["dataPoints"] for field in KINDS])
    temporality_code = F.coalesce(*[m[f]["aggregationTemporality"] for f in ("sum", "histogram", "exponentialHistogram")])
    kind = _metric_type(m)
    return present(ms.select(
        "request_id", "received_at", "_malformed", "resource", "resource_schema_url", "scope", "metric_schema_url",
        m["name"].alias("name"), m["description"].alias("description"), m["unit"].alias("unit"),
        m["metadata"].alias("metadata"),
        kind.alias("metric_type"),
        F.when(kind.isin("sum", "histogram", "exponential_histogram"), temporality(temporality_code))
        .alias("aggregation_temporality"),
        F.when(kind == "sum", F.coalesce(m["sum"]["isMonotonic"], F.lit(False))).alias("is_monotonic"),
        level(points, DATA_POINT).alias("point"),
    ), "point")


def _time(field: str) -> Column:
    return to_long(F.col(f"point.{field}"))


def flatten_otlp(requests: DataFrame) -> DataFrame:
    """Every data point with metric, resource and scope fields; malformed payloads as reject rows."""
    rows = flatten_points(requests, keep_malformed=True)
    bad = F.col("_malformed")
    return rows.select(
        "request_id", "name", "description", "unit", "metric_type",
        _time("timeUnixNano").alias("time_unix_nano"),
        _time("startTimeUnixNano").alias("start_time_unix_nano"),
        attribute_text(F.col("resource.attributes"), S.SERVICE_NAME_KEY).alias("resource_service"),
        F.col("scope.name").alias("scope_name"), F.col("scope.version").alias("scope_version"),
        F.when(~bad, F.coalesce(F.size("point.attributes"), F.lit(0))).cast("int").alias("attribute_count"),
        F.when(bad, F.lit(MALFORMED_PAYLOAD)).alias("reject_reason"),
    )


def _of_kind(requests: DataFrame, metric_type: str) -> DataFrame:
    return flatten_points(requests).filter(F.col("metric_type") == metric_type)


def flatten_gauges(requests: DataFrame) -> DataFrame:
    """Gauge points with integer values as doubles and the GPU labels extracted."""
    attrs = F.col("point.attributes")
    return _of_kind(requests, "gauge").select(
        "request_id", "name", _time("timeUnixNano").alias("time_unix_nano"),
        number_value(F.col("point")).alias("value"),
        F.coalesce(F.col("point.flags"), F.lit(0)).alias("flags"),
        attribute_text(attrs, "uuid").alias("gpu_uuid"),
        attribute_text(attrs, "gpu").alias("gpu_idx"),
        attribute_text(attrs, "Hostname").alias("host"),
        F.coalesce(F.size("point.exemplars"), F.lit(0)).cast("int").alias("exemplar_count"),
    )


def flatten_sums(requests: DataFrame) -> DataFrame:
    """Sum points with temporality and monotonicity."""
    return _of_kind(requests, "sum").select(
        "request_id", "name",
        _time("startTimeUnixNano").alias("start_time_unix_nano"),
        _time("timeUnixNano").alias("time_unix_nano"),
        number_value(F.col("point")).alias("value"),
        "aggregation_temporality", "is_monotonic",
        attribute_text(F.col("point.attributes"), "uuid").alias("gpu_uuid"),
    )


def _longs(texts: Column) -> Column:
    return F.coalesce(F.transform(texts, to_long), F.array().cast(T.ArrayType(_L)))


def flatten_histograms(requests: DataFrame) -> DataFrame:
    """Explicit-bucket histogram points."""
    return _of_kind(requests, "histogram").select(
        "request_id", "name", _time("timeUnixNano").alias("time_unix_nano"),
        _time("count").alias("count"), F.col("point.sum").alias("sum"),
        F.col("point.min").alias("min"), F.col("point.max").alias("max"),
        _longs(F.col("point.bucketCounts")).alias("bucket_counts"),
        F.coalesce(F.col("point.explicitBounds"), F.array().cast(T.ArrayType(_D))).alias("explicit_bounds"),
        "aggregation_temporality",
    )


def flatten_exponential_histograms(requests: DataFrame) -> DataFrame:
    """Exponential histogram points with scale, zero bucket and both bucket sets."""
    return _of_kind(requests, "exponential_histogram").select(
        "request_id", "name", _time("timeUnixNano").alias("time_unix_nano"),
        _time("count").alias("count"), F.col("point.sum").alias("sum"),
        F.col("point.scale").alias("scale"), _time("zeroCount").alias("zero_count"),
        F.coalesce(F.col("point.zeroThreshold"), F.lit(0.0)).alias("zero_threshold"),
        F.coalesce(F.col("point.positive.offset"), F.lit(0)).alias("positive_offset"),
        _longs(F.col("point.positive.bucketCounts")).alias("positive_bucket_counts"),
        F.coalesce(F.col("point.negative.offset"), F.lit(0)).alias("negative_offset"),
        _longs(F.col("point.negative.bucketCounts")).alias("negative_bucket_counts"),
        F.col("point.min").alias("min"), F.col("point.max").alias("max"),
        "aggregation_temporality",
    )


def flatten_summaries(requests: DataFrame) -> DataFrame:
    """Summary points with count, sum and quantile values in the sent order."""
    return _of_kind(requests, "summary").select(
        "request_id", "name", _time("timeUnixNano").alias("time_unix_nano"),
        _time("count").alias("count"), F.col("point.sum").alias("sum"),
        F.coalesce(F.col("point.quantileValues"), F.array().cast(QUANTILES)).alias("quantile_values"),
    )


def flatten_exemplars(requests: DataFrame) -> DataFrame:
    """One row per exemplar of any point, linking a sample to its trace and span."""
    points = flatten_points(requests).select(
        "request_id", "name", "metric_type",
        _time("timeUnixNano").alias("point_time_unix_nano"),
        F.explode("point.exemplars").alias("e"),
    )
    return points.select(
        "request_id", "name", "metric_type", "point_time_unix_nano",
        to_long(F.col("e.timeUnixNano")).alias("time_unix_nano"),
        number_value(F.col("e")).alias("value"),
        F.col("e.spanId").alias("span_id"), F.col("e.traceId").alias("trace_id"),
        F.coalesce(F.size("e.filteredAttributes"), F.lit(0)).cast("int").alias("filtered_attribute_count"),
    )


def _point_attribute_rows(metric: Column) -> Column:
    """(level, metric_name, key-value) of every attribute of every point of a metric."""
    rows = []
    for kind in KINDS:
        per_point = F.transform(F.coalesce(metric[kind]["dataPoints"], F.array()),
                                lambda p: F.coalesce(p["attributes"], F.array()))
        rows.append(F.flatten(per_point))
    kvs = F.concat(*rows)
    return F.transform(kvs, lambda a: F.struct(F.lit("point").alias("level"), metric["name"].alias("metric_name"),
                                               a.alias("kv")))


def flatten_attributes(requests: DataFrame) -> DataFrame:
    """Every resource and data-point attribute as a typed key-value row."""
    parsed = parse_requests(requests).filter(~F.col("_malformed"))
    rms = parsed.select("request_id", F.explode("_req.resourceMetrics").alias("rm"))
    resource_rows = F.transform(
        F.coalesce(F.col("rm.resource.attributes"), F.array()),
        lambda a: F.struct(F.lit("resource").alias("level"), F.lit(None).cast("string").alias("metric_name"),
                           a.alias("kv")),
    )
    point_rows = F.flatten(F.transform(
        F.coalesce(F.col("rm.scopeMetrics"), F.array()),
        lambda sm: F.flatten(F.transform(F.coalesce(sm["metrics"], F.array()), _point_attribute_rows)),
    ))
    rows = rms.select("request_id", F.explode(F.concat(resource_rows, point_rows)).alias("r"))
    v = F.col("r.kv.value")
    lists = F.coalesce(v["arrayValue"], v["kvlistValue"])
    return rows.select(
        "request_id", F.col("r.level").alias("level"), F.col("r.metric_name").alias("metric_name"),
        F.col("r.kv.key").alias("key"), value_type(v).alias("value_type"), value_text(v).alias("value_text"),
        v["doubleValue"].alias("value_double"),
        F.when(lists.isNotNull(),
               F.coalesce(F.json_array_length(F.get_json_object(lists, "$.values")), F.lit(0))
               ).cast("int").alias("element_count"),
    )


# -- Table rows -------------------------------------------------------------------------


def _exemplars_table(exemplars: Column) -> Column:
    return F.transform(exemplars, lambda e: F.struct(
        to_long(e["timeUnixNano"]).alias("time_unix_nano"), number_value(e).alias("value"),
        e["spanId"].alias("span_id"), e["traceId"].alias("trace_id"),
        attributes_json(e["filteredAttributes"]).alias("filtered_attributes"),
    ))


def points_to_table_rows(points: DataFrame, more: Mapping[str, Column] | None = None) -> DataFrame:
    """Flattened points (malformed payloads included) -> rows of the metrics table,
    plus ``request_id``, ``reject_reason`` and the columns of ``more``, taken from the flattened points."""
    p = F.col("point")
    kind = F.col("metric_type")
    attrs = attributes_json(p["attributes"])
    exemplars = _exemplars_table(p["exemplars"])
    flags = F.coalesce(p["flags"], F.lit(0))
    value = number_value(p)
    count = to_long(p["count"])
    temporality_ = F.col("aggregation_temporality")

    def side(b: Column) -> Column:
        return F.when(b.isNotNull(), F.struct(b["offset"].alias("offset"),
                                              F.transform(b["bucketCounts"], to_long).alias("bucket_counts")))

    structs = {
        "gauge": F.struct(value.alias("value"), exemplars.alias("exemplars"), attrs.alias("attributes"),
                          flags.alias("flags")),
        "sum": F.struct(value.alias("value"), exemplars.alias("exemplars"), attrs.alias("attributes"),
                        flags.alias("flags"), temporality_, F.col("is_monotonic")),
        "histogram": F.struct(
            count.alias("count"), p["sum"], F.transform(p["bucketCounts"], to_long).alias("bucket_counts"),
            p["explicitBounds"], exemplars.alias("exemplars"), attrs.alias("attributes"), flags.alias("flags"),
            p["min"], p["max"], temporality_),
        "exponential_histogram": F.struct(
            attrs.alias("attributes"), count.alias("count"), p["sum"], p["scale"],
            to_long(p["zeroCount"]).alias("zero_count"), side(p["positive"]).alias("positive_bucket"),
            side(p["negative"]).alias("negative_bucket"), flags.alias("flags"), exemplars.alias("exemplars"),
            p["min"], p["max"], p["zeroThreshold"], temporality_),
        "summary": F.struct(count.alias("count"), p["sum"], p["quantileValues"], attrs.alias("attributes"),
                            flags.alias("flags")),
    }
    nanos = to_long(p["timeUnixNano"])
    cols = {
        "record_id": F.lit(None).cast("string"),
        "time": nanos_to_timestamp(nanos),
        "date": F.lit(None).cast("date"),
        "service_name": F.lit(None).cast("string"),
        "start_time_unix_nano": to_long(p["startTimeUnixNano"]),
        "time_unix_nano": nanos,
        "name": F.col("name"),
        "description": F.col("description"),
        "unit": F.col("unit"),
        "metric_type": kind,
        **{k: F.when(kind == k, v) for k, v in structs.items()},
        "metadata": attributes_json(F.col("metadata")),
        "resource": F.when(F.col("resource").isNotNull(), F.struct(
            attributes_json(F.col("resource.attributes")).alias("attributes"),
            F.col("resource.droppedAttributesCount").alias("dropped_attributes_count"))),
        "resource_schema_url": F.col("resource_schema_url"),
        "instrumentation_scope": F.when(F.col("scope").isNotNull(), F.struct(
            F.col("scope.name").alias("name"), F.col("scope.version").alias("version"),
            attributes_json(F.col("scope.attributes")).alias("attributes"),
            F.col("scope.droppedAttributesCount").alias("dropped_attributes_count"))),
        "metric_schema_url": F.col("metric_schema_url"),
    }
    return points.select(
        *[c.cast(S.METRICS_SCHEMA[n].dataType).alias(n) for n, c in cols.items()],
        "request_id", F.when(F.col("_malformed"), F.lit(MALFORMED_PAYLOAD)).alias("reject_reason"),
        *[c.alias(n) for n, c in (more or {}).items()],
    )


def delivery_lag(requests: DataFrame) -> DataFrame:
    """Per host and hour of arrival: requests, points, and how far behind their point times they landed.

    host is the point's 'Hostname' attribute, else the resource's 'host.name'.
    The lag of a point is ``received_at`` minus its time, in seconds; every
    landed request counts, so a payload delivered again hours later shows up
    as a long lag. Lags are continuous, so an exact percentile would hold
    every distinct lag of a group in one task; the p50 and p95 come from
    Spark's bounded quantile sketch instead (at most 1% rank error), and the
    maximum is exact.
    """
    points = flatten_points(requests).select(
        "request_id", "received_at",
        F.coalesce(attribute_text(F.col("point.attributes"), "Hostname"),
                   attribute_text(F.col("resource.attributes"), "host.name")).alias("host"),
        to_long(F.col("point.timeUnixNano")).alias("_nanos"),
    ).filter(F.col("_nanos").isNotNull())
    lag = (F.unix_micros("received_at") - F.floor(F.col("_nanos").cast("decimal(20,0)") / 1000).cast("long")) / 1e6
    hour = F.timestamp_micros(F.unix_micros("received_at") - F.pmod(F.unix_micros("received_at"), F.lit(3_600_000_000)))
    agg = points.groupBy("host", hour.alias("hour")).agg(
        F.countDistinct("request_id").alias("requests"),
        F.count(F.lit(1)).alias("points"),
        F.percentile_approx(lag, F.array(F.lit(0.5), F.lit(0.95)), 10000).alias("_p"),
        F.max(lag).alias("lag_max_s"),
    )
    return agg.select(
        "host", "hour", "requests", "points",
        F.col("_p").getItem(0).alias("lag_p50_s"), F.col("_p").getItem(1).alias("lag_p95_s"), "lag_max_s",
    )
