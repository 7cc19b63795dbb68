"""Prometheus text scrapes -> labelled samples -> metric points.

All parsing is JVM-side: the body is split into lines with ``split`` and
``posexplode``, each line is matched against the exposition grammar with
Java regular expressions, and labels are pulled out with
``regexp_extract_all`` (label values may hold commas, braces and escaped
quotes, so a naive ``str_to_map`` would be wrong). HELP and TYPE lines are
collected per body *before* the explode, so attaching them to samples needs
no join and no shuffle: the whole parse is a narrow, per-row transformation
that scales with the number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schema as S
from fleetlens.functions.timewin import nanos_to_timestamp
from fleetlens.operators.resource import json_object_of
from fleetlens.schema import DEFAULT_KEEP_PATTERN

# Exposition grammar pieces (Java regex syntax).
METRIC_NAME = r"[A-Za-z_:][A-Za-z0-9_:]*"
LABEL_NAME = r"[A-Za-z_][A-Za-z0-9_]*"
LABEL_VALUE = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
LABEL_PAIR = rf"{LABEL_NAME}[ \t]*=[ \t]*{LABEL_VALUE}"
LABEL_BLOCK = rf"\{{[ \t]*(?:{LABEL_PAIR}(?:[ \t]*,[ \t]*{LABEL_PAIR})*+[ \t]*,?)?[ \t]*\}}"
SAMPLE_VALUE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]Inf"
SAMPLE_LINE = (
    rf"(?d)^({METRIC_NAME})({LABEL_BLOCK})?[ \t]+({SAMPLE_VALUE})(?:[ \t]+(-?[0-9]+))?[ \t]*$"
)
LABEL_CAPTURE = rf'({LABEL_NAME})[ \t]*=[ \t]*"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
HELP_LINE = rf"(?md)^# HELP ({METRIC_NAME})(?:[ \t]+(.*))?$"
TYPE_LINE = rf"(?md)^# TYPE ({METRIC_NAME})[ \t]+([^ \t\n]+)[ \t]*$"
BLANK_LINE = r"^[ \t\r]*$"

MALFORMED_LINE = "malformed_line"
UNSUPPORTED_TYPE = "unsupported_type"

SAMPLES_COLUMNS = [
    "target", "time_unix_nano", "name", "description", "type", "labels", "value", "reject_reason",
]


def unescape_label_value(value: Column) -> Column:
    r"""Undo the exposition escapes ``\\``, ``\"`` and ``\n`` in one left-to-right pass.

    ``\\`` is first parked on a NUL character (which the text format cannot carry
    inside a label value), so ``\\n`` stays a backslash followed by ``n``.
    """
    parked = F.regexp_replace(value, r"\\\\", "\u0000")
    quoted = F.regexp_replace(parked, r'\\"', '"')
    newlines = F.regexp_replace(quoted, r"\\n", "\n")
    return F.regexp_replace(newlines, "\u0000", r"\\")


def _labels_map(keys: Column, raw: Column, block: Column) -> Column:
    """Label keys and raw values -> map; the first of repeated keys wins, so building the map never fails.

    Escapes are undone on all values of a line at once (joined on a control
    character, unescaped, split again), which keeps the work in generated
    code; only a value holding that character, or a repeated key, takes the
    slower per-element lambdas.
    """
    joined = F.split(unescape_label_value(F.array_join(raw, "\u0001")), "\u0001", -1)
    per_value = F.transform(raw, unescape_label_value)
    unescaped = F.when(F.size(joined) == F.size(raw), joined).otherwise(per_value)
    values = F.when(block.contains("\\"), unescaped).otherwise(raw)
    pairs = F.arrays_zip(keys.alias("k"), values.alias("v"))
    first = F.filter(pairs, lambda e, i: F.array_position(keys, e["k"]) == i + 1)
    deduped = F.map_from_entries(F.transform(first, lambda e: F.struct(e["k"], e["v"])))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.map_from_arrays(keys, values)).otherwise(deduped)


def parse_scrapes(scrapes: DataFrame) -> DataFrame:
    """One row per sample line of every landed scrape; malformed lines become reject rows.

    Input: ``target, scrape_time, body``. Blank lines and ``#`` lines give no
    row; ``# HELP`` and ``# TYPE`` set description and type for that name
    within the same body. A line's millisecond timestamp overrides the scrape time.
    """
    # Per-body lookups are built in their own projection, below the explode, so
    # they are computed once per body rather than once per line.
    bodies = scrapes.select(
        "target",
        (F.unix_micros("scrape_time") * F.lit(1000)).alias("_scrape_nanos"),
        F.regexp_extract_all("body", F.lit(HELP_LINE), 1).alias("_help_names"),
        F.regexp_extract_all("body", F.lit(HELP_LINE), 2).alias("_help_texts"),
        F.regexp_extract_all("body", F.lit(TYPE_LINE), 1).alias("_type_names"),
        F.regexp_extract_all("body", F.lit(TYPE_LINE), 2).alias("_type_values"),
        F.split("body", "\n").alias("_lines"),
    )
    # explode_outer plus the content filter below: a plain explode would make
    # Spark infer a filter on the body and run it before the input is spread.
    per_body = bodies.select("*", F.explode_outer("_lines").alias("_line")).drop("_lines")
    line = F.col("_line")
    content = per_body.filter(line.isNotNull() & ~line.rlike(BLANK_LINE) & ~line.startswith("#"))
    # Each stage is its own projection: a regex result used several times
    # below is computed once per line instead of being inlined at every use.
    checked = content.withColumn("_ok", line.rlike(SAMPLE_LINE))
    ok = F.col("_ok")

    def group(i: int) -> Column:
        return F.when(ok, F.regexp_extract(line, SAMPLE_LINE, i))

    split_up = checked.select(
        "target", "_scrape_nanos", "_help_names", "_help_texts", "_type_names", "_type_values", "_ok",
        group(1).alias("_name"), group(2).alias("_block"), group(3).alias("_value"), group(4).alias("_stamp"),
    )
    split_up = split_up.withColumns({
        "_keys": F.regexp_extract_all(F.col("_block"), F.lit(LABEL_CAPTURE), 1),
        "_raw": F.regexp_extract_all(F.col("_block"), F.lit(LABEL_CAPTURE), 2),
    })
    name = F.col("_name")

    def lookup_in(names: str, values: str) -> Column:
        pos = F.array_position(F.col(names), name).cast("int")
        return F.when(pos > 0, F.element_at(F.col(values), pos))

    stamp = F.when(F.col("_stamp") != "", F.try_multiply(F.col("_stamp").try_cast("long"), F.lit(1_000_000)))
    return split_up.select(
        "target",
        F.coalesce(stamp, F.col("_scrape_nanos")).alias("time_unix_nano"),
        name.alias("name"),
        F.when(ok, lookup_in("_help_names", "_help_texts")).alias("description"),
        F.when(ok, lookup_in("_type_names", "_type_values")).alias("type"),
        F.when(ok, _labels_map(F.col("_keys"), F.col("_raw"), F.col("_block"))).alias("labels"),
        F.col("_value").try_cast("double").alias("value"),
        F.when(~ok, F.lit(MALFORMED_LINE)).alias("reject_reason"),
    )


def keep_metrics(samples: DataFrame, pattern: str = DEFAULT_KEEP_PATTERN) -> DataFrame:
    """Keep samples whose whole name matches ``pattern`` (anchored, case-sensitive).

    Reject rows without a name stay, so malformed lines remain counted.
    """
    anchored = f"^(?:{pattern})$"
    keep = F.col("name").rlike(anchored) | (F.col("name").isNull() & F.col("reject_reason").isNotNull())
    return samples.filter(keep)


def merge_target_labels(scraped: Column, static: Column) -> Column:
    """Overlay a target's static labels; a clashing scraped value moves to ``exported_<key>``,
    unless the target has that key too."""
    static = F.coalesce(static, F.create_map().cast(T.MapType(T.StringType(), T.StringType())))
    clashing = F.map_filter(scraped, lambda k, v: F.map_contains_key(static, k))
    exported = F.transform_keys(clashing, lambda k, v: F.concat(F.lit("exported_"), k))
    exported = F.map_filter(exported, lambda k, v: ~F.map_contains_key(static, k))
    kept = F.map_filter(
        scraped, lambda k, v: ~F.map_contains_key(static, k) & ~F.map_contains_key(exported, k)
    )
    return F.map_concat(kept, exported, static)


def attach_target_labels(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's static labels (cloud, region, ...) to its samples; one row out per row in.

    ``targets`` is the scrape configuration: one row per target. Spark
    broadcasts it while it is below ``spark.sql.autoBroadcastJoinThreshold``;
    otherwise the join shuffles, and adaptive execution splits a target
    holding many scrapes.
    """
    static = targets.select(F.col("target").alias("_t"), F.col("labels").alias("_static"))
    joined = samples.join(static, samples["target"] == static["_t"], "left")
    merged = F.when(
        F.col("reject_reason").isNull() & F.col("labels").isNotNull() & (F.size("_static") > 0),
        merge_target_labels(F.col("labels"), F.col("_static")),
    ).otherwise(F.col("labels"))
    return joined.withColumn("labels", merged).select(*SAMPLES_COLUMNS)


def samples_to_metrics(samples: DataFrame) -> DataFrame:
    """Typed points: gauge/untyped/absent TYPE -> gauge, counter -> monotonic cumulative sum, else a reject."""
    t = F.col("type")
    rejected_before = F.col("reject_reason").isNotNull()
    is_gauge = t.isNull() | t.isin("gauge", "untyped")
    is_counter = t == "counter"
    metric_type = (
        F.when(rejected_before, F.lit(None).cast("string"))
        .when(is_gauge, F.lit("gauge"))
        .when(is_counter, F.lit("sum"))
    )
    reason = F.coalesce(F.col("reject_reason"), F.when(~is_gauge & ~is_counter, F.lit(UNSUPPORTED_TYPE)))
    is_sum = ~rejected_before & is_counter
    return samples.select(
        "target", "name", "description",
        metric_type.alias("metric_type"),
        "time_unix_nano",
        nanos_to_timestamp(F.col("time_unix_nano")).alias("time"),
        "value",
        F.col("labels").alias("attributes"),
        F.when(is_sum, F.lit("CUMULATIVE")).alias("aggregation_temporality"),
        F.when(is_sum, F.lit(True)).alias("is_monotonic"),
        reason.alias("reject_reason"),
    )


# Instrumentation scope stamped on points produced by the scrape ingest.
SCRAPE_SCOPE_NAME = "fleetlens/prometheus"
SCRAPE_SCOPE_VERSION = "1"


def points_to_table_rows(points: DataFrame) -> DataFrame:
    """Typed samples -> rows of the metrics table (plus ``reject_reason``).

    Labels become the point's attributes as JSON text with sorted keys; the
    struct of the other kinds is NULL; resource attributes start empty and are
    filled by :func:`fleetlens.operators.resource.upsert_resource`.
    """
    attrs = F.when(F.col("attributes").isNotNull(), json_object_of(F.col("attributes")))
    no_exemplars = F.lit(None).cast(S.EXEMPLARS)
    gauge = F.when(
        F.col("metric_type") == "gauge",
        F.struct(F.col("value"), no_exemplars.alias("exemplars"), attrs.alias("attributes"),
                 F.lit(0).alias("flags")),
    )
    total = F.when(
        F.col("metric_type") == "sum",
        F.struct(F.col("value"), no_exemplars.alias("exemplars"), attrs.alias("attributes"),
                 F.lit(0).alias("flags"), F.col("aggregation_temporality"), F.col("is_monotonic")),
    )
    cols = {
        "record_id": F.lit(None).cast("string"),
        "time": F.col("time"),
        "date": F.lit(None).cast("date"),
        "service_name": F.lit(None).cast("string"),
        "start_time_unix_nano": F.when(F.col("metric_type") == "gauge", F.lit(0).cast("long")),
        "time_unix_nano": F.col("time_unix_nano"),
        "name": F.col("name"),
        "description": F.col("description"),
        "unit": F.lit(None).cast("string"),
        "metric_type": F.col("metric_type"),
        "gauge": gauge,
        "sum": total,
        "histogram": F.lit(None).cast(S.HISTOGRAM),
        "exponential_histogram": F.lit(None).cast(S.EXPONENTIAL_HISTOGRAM),
        "summary": F.lit(None).cast(S.SUMMARY),
        "metadata": F.when(F.col("metric_type").isNotNull(),
                           F.to_json(F.create_map(F.lit("prometheus.type"), F.col("metric_type")))),
        "resource": F.struct(F.lit(None).cast("string").alias("attributes"),
                             F.lit(0).alias("dropped_attributes_count")),
        "resource_schema_url": F.lit(None).cast("string"),
        "instrumentation_scope": F.struct(
            F.lit(SCRAPE_SCOPE_NAME).alias("name"), F.lit(SCRAPE_SCOPE_VERSION).alias("version"),
            F.lit(None).cast("string").alias("attributes"), F.lit(0).alias("dropped_attributes_count")),
        "metric_schema_url": F.lit(None).cast("string"),
    }
    return points.select(*[c.cast(S.METRICS_SCHEMA[n].dataType).alias(n) for n, c in cols.items()],
                         "reject_reason")
