"""Sketch-based percentiles stay within their stated error of the exact ones."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.functions.labels import with_labels
from fleetlens.functions.timewin import trailing_window
from fleetlens.plans import analyses as A
from fleetlens.sources.tables import read_table
from tests.helpers import AS_OF


def _allowed(values: list[float], p: float, got: float) -> bool:
    """Rank error at most 1% of n, or within 5% of the exact interpolated percentile."""
    n = len(values)
    below = sum(v < got for v in values)
    at_or_below = sum(v <= got for v in values)
    if got in values and below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n:
        return True
    ordered = sorted(values)
    pos = p * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    exact = ordered[lo] + (ordered[hi] - ordered[lo]) * (pos - lo)
    return abs(got - exact) <= 0.05 * abs(exact)


def _groups(spark, base, keys):
    rows = read_table(spark, base, "otel_metrics").filter(
        (F.col("name") == S.GPU_UTIL) & trailing_window(F.col("time"), AS_OF, A.HOUR))
    rows = with_labels(rows.select(F.col("gauge.value").alias("v"), "gauge.attributes"), keys,
                       attributes="attributes")
    out = defaultdict(list)
    for r in rows.collect():
        if r.v is not None and not math.isnan(r.v):
            out[tuple(r[k] for k in keys)].append(r.v)
    return out


def test_approx_utilization_percentiles(spark, sf001):
    groups = _groups(spark, sf001, ["cloud", "region"])
    out = A.utilization_percentiles(read_table(spark, sf001, "otel_metrics"), as_of=AS_OF, approx=True).collect()
    assert len(out) == len(groups) > 0
    for r in out:
        values = groups[(r.cloud, r.region)]
        for p, got in ((0.5, r.util_p50_pct), (0.95, r.util_p95_pct), (0.99, r.util_p99_pct)):
            assert _allowed(values, p, got), (r, p)


def test_approx_underutilized_lists_exactly_the_clear_cases(spark, sf001):
    keys = ["cloud", "region", "host", "gpu_uuid"]
    groups = _groups(spark, sf001, keys)
    out = A.underutilized_gpus(read_table(spark, sf001, "otel_metrics"), as_of=AS_OF, approx=True).collect()
    listed = {tuple(r[k] for k in keys) for r in out}
    for key, values in groups.items():
        allowed = [v for v in set(values) if _allowed(values, 0.95, v)]
        if allowed and all(v < 10 for v in allowed):
            assert key in listed
        if allowed and all(v >= 10 for v in allowed):
            assert key not in listed
    for r in out:
        assert r.util_p95 < 10
