"""Hard negatives against scores of every pair. All vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpsight.llm import hard_negatives
from pumpsight.llm.hard_negatives import Fields, mine

SCHEMA = "vec_id long, embedding array<double>, label int, score long, cell string"


def brute_force(rows, every):
    good = [(i, [math.floor(256 * x) for x in v], l) for i, v, l, *_ in rows
            if None not in (i, v, l) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, la in {r[0]: r for r in good if r[0] % every == 0}.values():
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, l) for i, v, l in good)
        for p, positive, _ in [s for s in scored if s[2] == la and s[1] != a][:5]:
            near = [s for s in scored if s[2] != la and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(a, positive, i + 1, n, -p, -s) for i, (s, n, _) in enumerate(near)]
    return sorted(out)


def rows(scale=0.2):
    draw = np.random.default_rng(3)
    out = [(i, (draw.normal(0, scale, 8) + (i % 4 == np.arange(8)) * scale * 2).tolist(), i % 4, i, "x") for i in range(600)]
    out += [(1000 + i, out[1][1], i % 3, None, None) for i in range(120)]   # one very common vector
    out += [(2000, None, 1, 1, "x"), (2010, [0.1, None], 1, 1, "x"), (2020, [math.nan] * 8, 1, 1, "x"), (2030, [math.inf] * 8, 1, 1, "x"), (2040, [0.5] * 8, None, 1, "x"),
            (None, [0.5] * 8, 1, 1, "x"), (2050, [0.5, 0.5], 1, 1, "x"), (2060, [], 1, 1, "x"), (2070, [0.3] * 8, 9, 1, "x")]
    return [*out, out[0], out[5]]


def mined(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return sorted(tuple(r) for r in mine(df, F.col("vec_id") % 10 == 0).collect())


@pytest.mark.parametrize("scale", [0.2, 3000.0, 3e4])
def test_equals_brute_force(spark, monkeypatch, scale):
    assert mined(spark, rows(scale)) == brute_force(rows(scale), 10)
    if scale == 0.2:
        for name, value in (("ANCHORS_AT_ONCE", 20), ("BLOCK_ROWS", 37), ("SCORED_ANCHORS", 3)):
            monkeypatch.setattr(hard_negatives, name, value)
        assert mined(spark, rows()) == brute_force(rows(), 10)


def test_no_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, None, 1, 1, "x")]) == []
    assert mined(spark, [(10, [1.0], 1, 1, "x")]) == []
    with pytest.raises(ValueError, match="64-bit"):
        mined(spark, [(10, [1e12], 1, 1, "x")])


def test_packed_products_are_exact():
    draw = np.random.default_rng(1)
    for size, bias, fields in ((64, 150, 2), (3, 20, 4), (64, 10**6, 1), (64, 10**7, 1)):
        f, rows, anchors = Fields(size, bias), draw.integers(-bias, bias + 1, (101, size)), draw.integers(-bias, bias + 1, (7, size))
        assert f.count == fields
        assert (f.scores(anchors, f.pack(rows), rows.sum(axis=1)) == anchors @ rows.T).all()
