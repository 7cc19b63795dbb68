"""Resource attributes and promoted columns of metric points.

Attributes are JSON objects held as text. Upserting goes through Spark's
VARIANT type, so every key that is not overwritten keeps its JSON type (an
integer stays an integer, a nested object stays nested) and the output text
has its keys in sorted order, which makes it canonical for hashing.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.labels import json_key
from fleetlens.functions.timewin import nanos_to_timestamp, utc_date_of
from fleetlens.schema import (
    CLOUD_PROVIDER_KEY,
    CLOUD_REGION_KEY,
    METRICS_COLUMNS,
    SERVICE_NAME_KEY,
    SERVICE_NAMESPACE_KEY,
)

_VARIANT_MAP = "map<string,variant>"


def upsert_json_object(text: Column, values: Mapping[str, str]) -> Column:
    """Insert or overwrite string keys of a JSON object held as text; other keys keep their types.

    NULL or unparsable text becomes an object of just the upserted keys.
    """
    obj = F.try_parse_json(text).try_cast(_VARIANT_MAP)
    kept = F.map_filter(F.coalesce(obj, F.create_map().cast(_VARIANT_MAP)), lambda k, v: ~k.isin(list(values)))
    pairs = []
    for key, value in values.items():
        pairs += [F.lit(key), F.parse_json(F.lit(json.dumps(value)))]
    return F.to_json(F.to_variant_object(F.map_concat(kept, F.create_map(*pairs))))


def resource_values(
    service: str, namespace: str, cloud: str | None = None, region: str | None = None
) -> dict[str, str]:
    values = {SERVICE_NAME_KEY: service, SERVICE_NAMESPACE_KEY: namespace}
    if cloud is not None:
        values[CLOUD_PROVIDER_KEY] = cloud
    if region is not None:
        values[CLOUD_REGION_KEY] = region
    return values


def upsert_resource(
    metrics: DataFrame, service: str, namespace: str, cloud: str | None = None, region: str | None = None
) -> DataFrame:
    """Set the fleet's resource attributes on every point; all other columns are unchanged."""
    attrs = upsert_json_object(F.col("resource.attributes"), resource_values(service, namespace, cloud, region))
    resource = F.struct(attrs.alias("attributes"), F.col("resource.dropped_attributes_count"))
    return metrics.withColumn("resource", resource)


def point_attributes(prefix: str = "") -> Column:
    """Attributes of whichever point struct is set, in column order."""
    expr = None
    for kind in ("gauge", "sum", "histogram", "exponential_histogram", "summary"):
        branch = (F.col(prefix + kind).isNotNull(), F.col(f"{prefix}{kind}.attributes"))
        expr = F.when(*branch) if expr is None else expr.when(*branch)
    return expr


def record_id() -> Column:
    """Deterministic point id: SHA-256 over name, kind, nanosecond time, scope, point and resource attributes.

    A replayed or re-landed copy of a point gets the same id; any difference in
    these fields gives a different one. NULL parts hash as a marker distinct
    from every text.
    """
    parts = [
        F.col("name"),
        F.col("metric_type"),
        F.col("time_unix_nano").cast("string"),
        F.col("instrumentation_scope.name"),
        point_attributes(),
        F.col("resource.attributes"),
    ]
    marked = [F.coalesce(F.concat(F.lit("="), p), F.lit("\u0000")) for p in parts]
    return F.sha2(F.concat_ws("\u0001", *marked), 256)


def promote_columns(metrics: DataFrame) -> DataFrame:
    """Fill time and date from ``time_unix_nano``, lift ``service.name``, and set ``record_id``."""
    time = nanos_to_timestamp(F.col("time_unix_nano"))
    out = metrics.withColumns({
        "time": time,
        "date": utc_date_of(time),
        "service_name": json_key(F.col("resource.attributes"), SERVICE_NAME_KEY),
        "record_id": record_id(),
    })
    extra = [c for c in out.columns if c not in METRICS_COLUMNS]
    return out.select(*METRICS_COLUMNS, *extra)


def json_object_of(labels: Column) -> Column:
    """A map of string labels as JSON object text with sorted keys (canonical for hashing)."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(labels))))

