"""Run settings shared by the jobs: the report moment, the service identity, scratch space.

Every job function takes ``(spark, base_dir)`` and reads these from the
session, so a scheduler can set them once per run with Spark confs:

* ``spark.fleetlens.asOf`` - the report moment (ISO-8601; UTC unless an offset is given),
  or ``now`` for the moment the job starts, as live data needs.
  Unset, jobs report as of the end of the bundled sample fleet's data,
  2026-03-02 06:00 UTC, so that repeated runs over the sample are reproducible.
* ``spark.fleetlens.serviceName`` / ``spark.fleetlens.serviceNamespace`` - the resource
  identity the ingest upserts (default ``gpu-fleet`` / ``gpu.telemetry``).
* ``spark.checkpoint.dir`` - the shared folder for checkpoints, stream state and
  job output tables. It must be set on a cluster; a local session without it
  gets a fresh folder under the system temp directory.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

from fleetlens.functions.timewin import to_utc_datetime

DEFAULT_AS_OF = "2026-03-02T06:00:00+00:00"
DEFAULT_SERVICE = "gpu-fleet"
DEFAULT_NAMESPACE = "gpu.telemetry"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value if value not in (None, "") else None


def report_as_of(spark: SparkSession) -> dt.datetime:
    moment = _conf(spark, "spark.fleetlens.asOf") or DEFAULT_AS_OF
    return dt.datetime.now(dt.timezone.utc) if moment == "now" else to_utc_datetime(moment)


def service_identity(spark: SparkSession) -> tuple[str, str]:
    return (
        _conf(spark, "spark.fleetlens.serviceName") or DEFAULT_SERVICE,
        _conf(spark, "spark.fleetlens.serviceNamespace") or DEFAULT_NAMESPACE,
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a local session without one gets its own.

    ``DataFrame.checkpoint`` writes under the same folder: when the session
    names one that the SparkContext has not picked up, the context is pointed at it.
    """
    sc = spark.sparkContext
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job under the shared folder; never reused."""
    return f"{shared_dir(spark)}/fleetlens/{job}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
