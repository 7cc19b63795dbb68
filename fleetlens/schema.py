"""Shapes and vocabulary of the metrics table and of the landed inputs.

Sources are read with one of these declared schemas, never an inferred one, so
a drifting file can't change the types downstream. A declared schema hides a
missing or extra column, though: jobs that must notice one compare the files'
own schema with :func:`schemas_equal`.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Metric names exported by the GPU exporter (all gauges, except that the
# cumulative link counter may also arrive typed as a counter).
GPU_UTIL = "DCGM_FI_DEV_GPU_UTIL"
MEM_COPY_UTIL = "DCGM_FI_DEV_MEM_COPY_UTIL"
GPU_TEMP = "DCGM_FI_DEV_GPU_TEMP"
POWER_USAGE = "DCGM_FI_DEV_POWER_USAGE"
FB_USED = "DCGM_FI_DEV_FB_USED"
FB_FREE = "DCGM_FI_DEV_FB_FREE"
SM_CLOCK = "DCGM_FI_DEV_SM_CLOCK"
MEM_CLOCK = "DCGM_FI_DEV_MEM_CLOCK"
XID_ERRORS = "DCGM_FI_DEV_XID_ERRORS"
NVLINK_BANDWIDTH_TOTAL = "DCGM_FI_DEV_NVLINK_BANDWIDTH_TOTAL"
GR_ENGINE_ACTIVE = "DCGM_FI_PROF_GR_ENGINE_ACTIVE"

# Prefix shared by every exporter metric, and the default keep pattern.
GPU_METRIC_PREFIX = "DCGM_"
DEFAULT_KEEP_PATTERN = "DCGM_.*"

# Output column -> point label key. Keys are case-sensitive: 'UUID' is not 'uuid'.
FLEET_LABELS = {
    "cloud": "cloud_provider",
    "region": "cloud_region",
    "host": "Hostname",
    "gpu_idx": "gpu",
    "gpu_uuid": "uuid",
    "model": "modelName",
}

# Resource attribute keys written by the ingest.
SERVICE_NAME_KEY = "service.name"
SERVICE_NAMESPACE_KEY = "service.namespace"
CLOUD_PROVIDER_KEY = "cloud.provider"
CLOUD_REGION_KEY = "cloud.region"

# The five point structs of the table, in column order; exactly one is set.
POINT_KINDS = ("gauge", "sum", "histogram", "exponential_histogram", "summary")

_S, _L, _D, _I, _B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.BooleanType()


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


EXEMPLAR = T.StructType([
    _f("time_unix_nano", _L), _f("value", _D), _f("span_id", _S), _f("trace_id", _S),
    _f("filtered_attributes", _S),
])
EXEMPLARS = T.ArrayType(EXEMPLAR, True)
BUCKETS = T.StructType([_f("offset", _I), _f("bucket_counts", T.ArrayType(_L, True))])

GAUGE = T.StructType([_f("value", _D), _f("exemplars", EXEMPLARS), _f("attributes", _S), _f("flags", _I)])
SUM = T.StructType([
    _f("value", _D), _f("exemplars", EXEMPLARS), _f("attributes", _S), _f("flags", _I),
    _f("aggregation_temporality", _S), _f("is_monotonic", _B),
])
HISTOGRAM = T.StructType([
    _f("count", _L), _f("sum", _D), _f("bucket_counts", T.ArrayType(_L, True)),
    _f("explicit_bounds", T.ArrayType(_D, True)), _f("exemplars", EXEMPLARS), _f("attributes", _S),
    _f("flags", _I), _f("min", _D), _f("max", _D), _f("aggregation_temporality", _S),
])
EXPONENTIAL_HISTOGRAM = T.StructType([
    _f("attributes", _S), _f("count", _L), _f("sum", _D), _f("scale", _I), _f("zero_count", _L),
    _f("positive_bucket", BUCKETS), _f("negative_bucket", BUCKETS), _f("flags", _I),
    _f("exemplars", EXEMPLARS), _f("min", _D), _f("max", _D), _f("zero_threshold", _D),
    _f("aggregation_temporality", _S),
])
SUMMARY = T.StructType([
    _f("count", _L), _f("sum", _D),
    _f("quantile_values", T.ArrayType(T.StructType([_f("quantile", _D), _f("value", _D)]), True)),
    _f("attributes", _S), _f("flags", _I),
])
RESOURCE = T.StructType([_f("attributes", _S), _f("dropped_attributes_count", _I)])
SCOPE = T.StructType([
    _f("name", _S), _f("version", _S), _f("attributes", _S), _f("dropped_attributes_count", _I),
])

# The metrics table: one row per data point. Attribute fields hold JSON objects as text.
METRICS_SCHEMA = T.StructType([
    _f("record_id", _S),
    _f("time", T.TimestampType()),
    _f("date", T.DateType()),
    _f("service_name", _S),
    _f("start_time_unix_nano", _L),
    _f("time_unix_nano", _L),
    _f("name", _S),
    _f("description", _S),
    _f("unit", _S),
    _f("metric_type", _S),
    _f("gauge", GAUGE),
    _f("sum", SUM),
    _f("histogram", HISTOGRAM),
    _f("exponential_histogram", EXPONENTIAL_HISTOGRAM),
    _f("summary", SUMMARY),
    _f("metadata", _S),
    _f("resource", RESOURCE),
    _f("resource_schema_url", _S),
    _f("instrumentation_scope", SCOPE),
    _f("metric_schema_url", _S),
])

METRICS_COLUMNS = [f.name for f in METRICS_SCHEMA.fields]

STRING_MAP = T.MapType(_S, _S, True)

# Landed inputs.
SCRAPES_SCHEMA = T.StructType([_f("target", _S), _f("scrape_time", T.TimestampType()), _f("body", _S)])
SCRAPE_TARGETS_SCHEMA = T.StructType([
    _f("target", _S), _f("job", _S), _f("labels", T.MapType(_S, _S, True)),
])
OTLP_REQUESTS_SCHEMA = T.StructType([
    _f("request_id", _L), _f("received_at", T.TimestampType()), _f("payload", _S),
])

TABLE_SCHEMAS = {
    "otel_metrics": METRICS_SCHEMA,
    "scrapes": SCRAPES_SCHEMA,
    "scrape_targets": SCRAPE_TARGETS_SCHEMA,
    "otlp_requests": OTLP_REQUESTS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """The points do not have the metrics table's columns, types and order."""


def schemas_equal(actual: T.StructType, expected: T.StructType) -> bool:
    """Names, types and order equal; nullability is ignored (Parquet makes every column nullable)."""
    def strip(dt: T.DataType) -> T.DataType:
        if isinstance(dt, T.StructType):
            return T.StructType([T.StructField(f.name, strip(f.dataType), True) for f in dt.fields])
        if isinstance(dt, T.ArrayType):
            return T.ArrayType(strip(dt.elementType), True)
        if isinstance(dt, T.MapType):
            return T.MapType(strip(dt.keyType), strip(dt.valueType), True)
        return dt
    return strip(actual) == strip(expected)
