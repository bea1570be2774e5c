"""Hard negatives against comparing all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegrid.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def all_pairs(rows, positives=5, negatives=3):
    valid = [(i, l, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, l, _ in rows
             if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    valid = {i: (l, v) for i, l, v in sorted(valid, reverse=True)}
    out = []
    for a, (label, v) in valid.items():
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in valid.items()
                        if i != a and len(w) == len(v))
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:negatives]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j, _) in enumerate(inside, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Invented vectors: groups around centres, many equal ones, odd components, lengths and labels, repeated rows."""
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 8))
    made = [(i, (centres[i % 6] + random.normal(size=8) * 0.4).tolist(), int(random.integers(4)), "clash") for i in range(600)]
    made += [(i, centres[0].tolist(), i % 3, None) for i in range(600, 800)]
    made += [(800, None, 1, None), (801, [float("nan")] * 8, 1, None), (802, [None] * 8, 1, None), (803, [0.5] * 8, None, None),
             (None, [0.5] * 8, 1, None), (805, [0.0] * 8, 1, None), (810, [], 1, None), (811, [], 2, None), (812, [], 1, None)]
    made += [(900 + i, [1.0, float(i)], i % 2, None) for i in range(20)]
    return made + made[:30]


def test_negatives_equal_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 64)
    found = hard_negatives.find_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    expected = all_pairs(rows)
    assert len(expected) > 1000
    assert sorted(map(tuple, found.collect())) == expected


def test_no_vectors(spark):
    assert hard_negatives.find_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_scores_beyond_double_precision():
    big = 1 << 31
    tree = hard_negatives.BoxTree(np.array([1, 2]), np.array([[big, 1], [big, 2]]))
    windows = hard_negatives.Windows(np.array([0]), np.array([1 << 62]))
    (ids, scores), = tree.search(0, np.array([big - 1, 1]), windows, 2)
    assert ids.tolist() == [2, 1] and scores.tolist() == [big * (big - 1) + 2, big * (big - 1) + 1]


@pytest.mark.parametrize("low, high, opened_at_most", [(-(1 << 62), 1 << 62, 20), (-50_000, 400_000, 80), (10**7, 10**8, 0)])
def test_searches_skip_boxes(low, high, opened_at_most):
    random = np.random.default_rng(6)
    points, anchor = random.integers(-1000, 1000, (20_000, 2)), np.array([700, 300])
    opened = []

    class CountingTree(hard_negatives.BoxTree):
        def scores(self, anchor, rows):
            opened.append(rows)
            return super().scores(anchor, rows)

    tree = CountingTree(np.arange(len(points)), points)
    (ids, scores), = tree.search(-1, anchor, hard_negatives.Windows(np.array([low]), np.array([high])), 5)
    plain = points @ anchor
    order = np.lexsort((np.arange(len(points)), -plain))
    assert ids.tolist() == [i for i in order if low <= plain[i] <= high][:5] and scores.tolist() == plain[ids].tolist()
    assert len(opened) <= opened_at_most < len(points) / hard_negatives.LEAF_ROWS
