"""Hard negatives against all scores computed one by one."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from uptake.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<double>, label int, anchor_id string, rank int, shard int"


def whole(vector):
    """floor(256 * x) of each component, or None for a vector that takes no part."""
    if not vector or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(x * 256) if abs(x) < 2 ** 40 else int(x) * 256 for x in vector]


def by_hand(rows, is_anchor):
    """Every anchor, positive and negative by comparing all rows."""
    rows = [(i, whole(v), label) for i, v, label, *_ in rows if label is not None and whole(v)]
    out = []
    for i, v, label in rows:
        if not is_anchor(i):
            continue
        scores = sorted((-max(-2 ** 63, min(2 ** 63 - 1, sum(a * b for a, b in zip(v, w)))), j, other)
                        for j, w, other in rows if j != i and len(w) == len(v))
        for top, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top][:5]
            out += [(i, positive, k + 1, j, -top, -s) for k, (s, j, _) in enumerate(near)]
    return sorted(out)


def test_hard_negatives_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hn, "SHARD_ROWS", 90)
    monkeypatch.setattr(hn, "BLOCK_ROWS", 7)
    monkeypatch.setattr(hn, "SCORES_AT_ONCE", 100)
    draw = np.random.default_rng(3)
    # Made-up vectors around four centres; many share a few coarse values, so scores tie.
    centres = draw.normal(size=(4, 11))
    rows = [(i, (np.round((centres[i % 4] + draw.normal(size=11) * 0.4) * 4) / 4).tolist(), int(draw.integers(0, 3)))
            for i in range(300)]
    rows += [(1000, None, 1), (1001, [], 1), (1002, [float("nan")] * 11, 1), (1003, [None] + [0.5] * 10, 1),
             (1004, [float("inf")] * 11, 0), (1005, rows[5][1], None), (1010, [0.0] * 11, 1), (1011, rows[10][1], 2),
             (1020, [0.5, 0.25], 1), (1021, [0.5, 0.5], 1), (1022, [0.5, 0.25], 2)]
    rows = [(*r, "x", 7, 8) for r in rows]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    expected = by_hand(rows, lambda i: i % 10 == 0)
    assert len(expected) > 200
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("size", [1e6, 2.0 ** 52, 1e300])
def test_large_components_keep_exact_scores(spark, size):
    rows = [(i, [size * (1 + i % 5), -0.3, 0.1 * i], i % 2) for i in range(12)]
    rows = [(*r, "x", 7, 8) for r in rows]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 4).collect()
    assert sorted(map(tuple, found)) == by_hand(rows, lambda i: i < 4)


def test_an_empty_table_has_no_negatives(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_subset_sums_hold_every_subset():
    anchors = np.array([[3, -5, 7, 11, 13, -17, 19, 23, 29]])
    sums = hn.subset_sums(anchors)
    for index in range(256):
        assert sums[0, 0, index] == sum(anchors[0, k] for k in range(8) if index >> k & 1)
        assert sums[0, 1, index] == 29 * (index & 1)
