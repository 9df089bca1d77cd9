"""Hard negatives against plain sorting, and exact products."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, anchor int"


def vectors():
    rng = random.Random(13)
    rows = [(i, [rng.uniform(-0.5, 0.5) for _ in range(9)], rng.choice([0, 0, 0, 1, 2])) for i in range(400)]
    rows += [(500 + i, rows[20][1], i % 2) for i in range(90)]  # many copies of one vector
    rows += [(600, None, 1), (601, [], 1), (602, [0.5], 0), (603, [0.1, None], 0), (604, [float("nan")], 0), (605, [float("inf")], 0)]
    return rows + [(606, [1.0] * 9, None), (None, [1.0] * 9, 1), (607, [3e30] * 9, 1), (20, rows[20][1], rows[20][2]), (608, [-0.4] * 9, 3)]


def expected(rows):
    usable = {}
    for i, vector, label in rows:
        if None in (i, vector, label) or any(x is None or not math.isfinite(x) or abs(x) > 60000 for x in vector):
            continue
        scaled = [math.floor(256 * float(np.float32(x))) for x in vector]
        usable[i] = (label, scaled + [0] * (9 - len(scaled)))
    found = []
    for anchor in (i for i in usable if i % 20 == 0):
        label, own = usable[anchor]
        ranked = sorted(((-sum(a * b for a, b in zip(own, v)), i, at) for i, (at, v) in usable.items() if i != anchor))
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score][:3]
            found += [(anchor, positive, k, i, -score, -other) for k, (other, i, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [8192, 60])
def test_hard_negatives_equal_sorting_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    frame = spark.createDataFrame([(*r, "other", 1) for r in vectors()], SCHEMA)
    found = negatives.mine(frame, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == expected(vectors())


def test_tables_without_anchors_or_rows(spark):
    frame = spark.createDataFrame([(*r, "other", 1) for r in vectors()], SCHEMA)
    assert negatives.mine(frame, F.lit(False)).count() == 0
    assert negatives.mine(frame.where("vec_id < 0"), F.lit(True)).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(13)
    for shape in ((70, 65, 130), (1, 200, 5), (129, 64, 33), (40, 40, 0)):
        for most in (300, 1 << 27):
            a, b = rng.integers(-most, most, shape[:2]), rng.integers(-most, most, shape[1:])
            assert (negatives.multiply(a, b) == a @ b).all()
