"""Cosine neighbours against all pairs, and the signals built on them."""

import re

import numpy as np
import pytest

from uptake.operators import similarity as sim

VECTORS = "account_id bigint, vector array<double>"


def every_pair(rows, k):
    """(account, rank, neighbour, similarity) by comparing all accounts."""
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)
    cosines = np.floor(np.abs((vectors / norms[:, None]) @ (vectors / norms[:, None]).T) * 1e6 + 0.5 + 1e-9) / 1e6 * np.sign(
        vectors @ vectors.T)
    out = []
    for a, row in enumerate(cosines):
        order = [b for b in np.lexsort((ids, -row)) if b != a][:k]
        out += [(int(ids[a]), r + 1, int(ids[b])) for r, b in enumerate(order)]
    return sorted(out)


@pytest.mark.parametrize("pivots", [1, 12])
def test_neighbours_equal_all_pairs(spark, monkeypatch, pivots):
    """Made-up clusters, one with half of all accounts, ties and zero vectors."""
    monkeypatch.setattr(sim, "ACCOUNTS_PER_PIVOT", 400 // pivots)
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((10, 8))
    rows = [(1000 - i, (centres[i % 10 if i % 2 else 0] + 0.1 * draw.standard_normal(8)).round(1).tolist()) for i in range(380)]
    rows += [(2000 + i, [0.0] * 8) for i in range(8)] + [(3000 + i, centres[1].tolist()) for i in range(12)]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = sim.cosine_neighbors(vectors, vectors, k=7, block_rows=60).collect()
    assert sorted((r.account_id, r.rank, r.neighbor_id) for r in found) == every_pair(rows, 7)
    some = sim.cosine_neighbors(vectors.where("account_id % 50 = 0"), vectors, k=7, block_rows=60).collect()
    assert {tuple(r) for r in some} == {tuple(r) for r in found if r.account_id % 50 == 0}


def test_few_accounts_have_few_neighbours(spark):
    none = spark.createDataFrame([], VECTORS)
    one = spark.createDataFrame([(1, [1.0] * 8)], VECTORS)
    assert sim.cosine_neighbors(none, none).count() == sim.cosine_neighbors(one, one).count() == 0


def test_few_hits_are_held_while_candidates_pass():
    """Made-up vectors: 20 queries meet 30,000 candidates and hold some hundred of them."""
    draw = np.random.default_rng(3)
    units = sim._unit_rows(draw.standard_normal((30_000, 8)))
    found = sim.Nearest(np.arange(20), units[:20], 5, 6)
    for start in range(0, 30_000, 1_000):
        found.meet(np.arange(20), np.arange(start, start + 1_000), units[start:start + 1_000])
        assert found.held <= found.limit <= 2_000
    got = found.result()
    cosines = np.round(units[:20] @ units.T, 6)
    for a in range(20):
        best = [b for b in np.lexsort((np.arange(30_000), -cosines[a])) if b != a][:5]
        assert got[got["account_id"] == a]["neighbor_id"].tolist() == best


def test_no_partial_lists_are_shuffled(spark, capsys):
    """The neighbours leave the search as they are: no window ranks them again."""
    vectors = spark.createDataFrame([(i, [float(i % 7), 1.0] + [0.0] * 6) for i in range(50)], VECTORS)
    sim.cosine_neighbors(vectors, vectors, k=3, block_rows=10).explain()
    plan = capsys.readouterr().out
    assert "MapInPandas" in plan and "Window" not in plan.split("MapInPandas")[0]


def test_far_cells_are_passed_over():
    """Cells of 5 degrees around the axes: a query near one needs no other."""
    axes = np.eye(8)
    reach = sim.highest_similarity(axes, axes, np.full(8, np.radians(5)))
    assert ((reach[:, :8] > 0.9) == np.eye(8, dtype=bool)).all()


def test_neighbours_in_a_dense_cluster_equal_the_exact_search(spark):
    """Made-up vectors close to one direction, many more than a bucket's limit."""
    draw = np.random.default_rng(5)
    rows = [(i, (np.ones(8) + 0.02 * draw.standard_normal(8)).tolist()) for i in range(150)]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = sim.approx_cosine_neighbors(vectors, k=5, max_bucket=40).collect()
    exact = sim.cosine_neighbors(vectors, vectors, k=5, round_to=None).collect()
    assert sorted((r.account_id, r.rank, r.neighbor_id) for r in found) == sorted(
        (r.account_id, r.rank, r.neighbor_id) for r in exact)


def test_neighbour_adoption_by_hand(spark):
    features = spark.createDataFrame([(f"f{i:03d}",) for i in range(130)], "feature_id string")
    train = spark.createDataFrame([(2, "f000"), (2, "f129"), (3, "f129"), (3, "f063"), (3, "f064"), (4, "f001")],
                                  "account_id bigint, feature_id string")
    neighbors = spark.createDataFrame([(1, 2), (1, 3), (1, 9), (5, 9)], "account_id bigint, neighbor_id bigint")
    pool = spark.createDataFrame([(1, "f129"), (1, "f063"), (1, "f064"), (1, "f001"), (1, "f000"), (5, "f000"), (6, "f000")],
                                 "account_id bigint, feature_id string")
    rates = {(r[0], r[1]): r[2] for r in sim.neighbor_adoption(pool, neighbors, train, features).collect()}
    assert rates == {(1, "f129"): 2 / 3, (1, "f063"): 1 / 3, (1, "f064"): 1 / 3, (1, "f001"): 0, (1, "f000"): 1 / 3,
                     (5, "f000"): 0, (6, "f000"): 0}


def test_pair_signals_are_added_without_a_shuffle_by_pair(spark, capsys):
    """Signals by hand, and each pair keeps its other columns; the pairs move by account alone."""
    features = spark.createDataFrame([("a", 1, "x", 0.5, 0.2), ("b", 2, "x", 0.25, 0.4), ("c", 3, "y", 1.0, 1.0)],
                                     "feature_id string, catalog_position int, category string, avg_adoption_rate double, "
                                     "churn_reduction_score double")
    train = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b")], "account_id bigint, feature_id string")
    current = spark.createDataFrame([(1, 0.5), (2, 1.0), (3, 0.0)], "account_id bigint, churn_probability double")
    pairs = spark.createDataFrame([(1, "b", 7), (1, "c", 8), (3, "a", 9)], "account_id bigint, feature_id string, label int")
    rows = sim.with_co_adoption(pairs, train, sim.feature_jaccard(train, features), features)
    rows = sim.with_pair_signals(rows, current, features, sim.category_adoption(train, features))
    got = {(r.account_id, r.feature_id): (r.label, r.co_adoption, r.source_feature, r.adoption_gap, r.churn_boost)
           for r in rows.collect()}
    assert got == {(1, "b"): (7, 0.5, "a", -0.25, 0.2), (1, "c"): (8, 0.0, None, 1.0, 0.5), (3, "a"): (9, 0.0, None, 0.5, 0.0)}
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        rows.select("*").explain()
    finally:
        spark.conf.set(limit, before)
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(account_id#\w+, \d", plan)
    assert not re.search(r"hashpartitioning\(account_id#\w+, feature_id", plan)
