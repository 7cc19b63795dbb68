"""GPU-fleet telemetry on Spark.

Landed Prometheus scrapes and OTLP/JSON export requests become one validated,
date-partitioned metrics table (batch or Structured Streaming), and plain
DataFrame functions answer operational questions over it: ingest health,
utilization percentiles, hottest devices, hardware errors, power draw,
memory pressure, idle capacity and thermal throttling.
"""

__all__ = ["schema"]
