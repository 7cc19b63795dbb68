"""Hard negatives: the matrix product, and the whole operator against comparing every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, extra string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 34, 35), (70, 64, 129), (200, 65, 40), (0, 64, 64), (64, 0, 64)])
@pytest.mark.parametrize("top", [1 << 8, 1 << 40, 1 << 62])
def test_product_is_exact_modulo_64_bits(shape, top):
    draw = np.random.default_rng(sum(shape))
    a, b = draw.integers(-top, top, shape[:2]), draw.integers(-top, top, shape[1:])
    assert (negatives.product(a, b) == a @ b).all()


def expected(rows, every=10, n=5):
    good = [(i, [math.floor(256 * float(np.float32(x))) for x in v], lab) for i, v, lab, _ in rows
            if lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, la in (r for r in good if r[0] % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, lab) for i, v, lab in good if i != a and len(v) == len(va))
        for p, i, _ in [s for s in scored if s[2] == la][:n]:
            window = [s for s in scored if s[2] != la and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out += [(a, i, rank, s[1], -p, -s[0]) for rank, s in enumerate(window[:n], 1)]
    return sorted(out)


def found(spark, rows, every=10):
    return sorted(map(tuple, negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0).collect()))


def test_same_as_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CANDIDATES", 100)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    monkeypatch.setattr(negatives, "AT_ONCE", 7)
    draw = np.random.default_rng(5)
    centre = draw.normal(size=8)
    rows = [(i, (centre + draw.normal(size=8) * 0.4).round(1).tolist(), int(draw.integers(3)) if i % 3 else 0, "x") for i in range(400)]
    rows += [(1000 + i, rows[i % 5][1], i % 4, None) for i in range(60)]  # repeated vectors, hence ties
    result = found(spark, rows)
    assert len(result) > 500 and result == expected(rows)


def test_odd_rows_take_no_part(spark):
    rows = [(0, [1.0, 1.0], 1, ""), (1, [1.0, 1.0], 1, ""), (2, [1.0, 0.9], 2, ""), (3, None, 1, ""), (4, [1.0, None], 2, ""),
            (5, [math.nan, 1.0], 2, ""), (6, [math.inf, 1.0], 1, ""), (7, [1.0, 1.0], None, ""), (8, [1.0], 2, ""), (9, [], 2, ""),
            (10, [-1.0, -1.0], 3, ""), (11, [1.0, -1e-19], 1, ""), (20, [], 2, "")]
    assert found(spark, rows) == expected(rows) != []
    assert found(spark, rows[3:8]) == [] == found(spark, [])


def test_rows_that_share_an_id_count_once(spark):
    rows = [(0, [1.0, 1.0], 1, ""), (1, [1.0, 1.0], 1, ""), (2, [1.0, 0.9], 2, "")]
    assert found(spark, rows + rows) == expected(rows) != []
