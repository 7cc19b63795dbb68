"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schema as S

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 2, 6, 0, tzinfo=UTC)


def gauge_rows(spark: SparkSession, points: list[dict]) -> DataFrame:
    """Metrics-table rows for gauge points given as dicts of name, time, value, labels (and extras)."""
    rows = []
    for i, p in enumerate(points):
        t = p.get("time")
        labels = p.get("labels")
        attrs = p.get("attrs", json.dumps(labels) if labels is not None else None)
        nanos = int(t.timestamp() * 1_000_000) * 1000 if t is not None else p.get("nanos")
        rows.append((
            p.get("record_id", f"r{i}"), t, t.date() if t is not None else None, p.get("service", "gpu-fleet"),
            0, nanos, p.get("name"), None, None, p.get("metric_type", "gauge"),
            (p.get("value"), None, attrs, 0) if p.get("gauge", True) else None,
            p.get("sum"), None, None, None, None,
            (p.get("resource"), 0), None, ("test", "1", None, 0), None,
        ))
    return spark.createDataFrame(rows, S.METRICS_SCHEMA)


def gpu(uuid: str, host: str = "h1", cloud: str | None = "aws", region: str | None = "us-east-1", idx="0") -> dict:
    labels = {"uuid": uuid, "Hostname": host, "gpu": idx}
    if cloud is not None:
        labels["cloud_provider"] = cloud
    if region is not None:
        labels["cloud_region"] = region
    return labels


def minutes_before(m: float) -> dt.datetime:
    return AS_OF - dt.timedelta(minutes=m)
