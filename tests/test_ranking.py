"""The fused serving pass against the three operators it replaces, on
small scored pools built here with ties, a flat pool and a one-row pool."""

import pandas as pd
from pyspark.sql import functions as F

from uptake.operators import ranking as rk
from uptake.operators.retrieval import ACCOUNTS_AT_ONCE, _slices

COLUMNS = ("account_id bigint, feature_id string, catalog_position int, score double, adoption_gap double, "
           "churn_boost double, neighbor_rate double, co_adoption double, source_feature string")


def _pools(spark):
    rows = []
    # Account 1: twelve candidates with a tie on score, broken by catalog position.
    for i in range(12):
        rows.append((1, f"f{i:02d}", i + 1, float(i % 7), 0.31 if i == 3 else 0.1, 0.05 * i, 0.71 if i == 5 else 0.2,
                     0.6 if i == 8 else 0.0, "f00" if i == 8 else None))
    # Account 2: a flat pool (every score equal) goes through the sigmoid.
    for i in range(4):
        rows.append((2, f"f{i:02d}", i + 1, 0.5, 0.0, 0.0, 0.0, 0.9, None))
    # Account 3: a single candidate.
    rows.append((3, "f05", 6, -1.25, 0.4, 0.35, 0.0, 0.0, None))
    return spark.createDataFrame(rows, COLUMNS)


def test_fused_pass_equals_joined_operators(spark):
    scored = _pools(spark)
    keys = ["account_id", "feature_id"]
    fused = rk.ranked_recommendations(scored, k=10).select(
        "account_id", "rank", "feature_id", "relevance_score", "reason_code")
    joined = (
        rk.top_k_ranked(scored, 10)
        .join(rk.normalize_scores(scored), keys, "left")
        .withColumn("reason_code", rk.reason_code())
        .select("account_id", "rank", "feature_id", "relevance_score", "reason_code")
    )
    got = sorted(map(tuple, fused.collect()))
    want = sorted(map(tuple, joined.collect()))
    assert got == want
    assert fused.where(F.col("account_id") == 1).count() == 10
    flat = fused.where(F.col("account_id") == 2).select("relevance_score").distinct().collect()
    assert len(flat) == 1 and 0.75 < flat[0][0] < 1.0


def test_a_task_scores_few_accounts_at_once():
    """Whatever number of accounts a batch holds, none is lost and no frame is large."""
    batches = [pd.DataFrame({"account_id": range(start, start + n)}) for start, n in ((0, 2500), (2500, 0), (2500, 3))]
    frames = list(_slices(iter(batches)))
    assert max(map(len, frames)) <= ACCOUNTS_AT_ONCE < 2500
    assert pd.concat(frames)["account_id"].tolist() == list(range(2503))
