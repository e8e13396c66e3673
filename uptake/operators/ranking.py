"""Ranking-stage operators: the ranker's input rows, scoring and top-k,
relevance normalisation, explanations and grouped NDCG."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.columns import (
    COMPLEXITY_ORDER,
    CONTRACT_ORDER,
    PLAN_ORDER,
    RISK_ORDER,
    display_name,
    ordinal,
    round_decimal_half_up,
)
from uptake.functions.frames import bounded_broadcast
from uptake.operators.accounts import with_segments

# Age of every catalog feature in months, a constant input kept so the
# ranker's input order matches saved models.
FEATURE_AGE_MONTHS = 36

ACCOUNT_INPUTS = ["plan_code", "contract_code", "tenure_days", "team_size", "mrr",
                  "churn_probability", "risk_code", "new_account"]
FEATURE_INPUTS = ["complexity_code", "plan_required_code", "churn_reduction_score",
                  "avg_adoption_rate", "feature_age_months"]
PAIR_INPUTS = ["als_score", "hybrid_score", "plan_allows", "neighbor_rate", "co_adoption",
               "churn_boost", "adoption_gap"]


def input_names(industries: list[str], categories: list[str]) -> list[str]:
    """The ranker's input columns, in model order."""
    return (
        ACCOUNT_INPUTS
        + [f"industry_{v}" for v in industries]
        + [f"category_{c}" for c in categories]
        + FEATURE_INPUTS
        + PAIR_INPUTS
    )


def account_inputs(current: DataFrame, industries: list[str]) -> DataFrame:
    seg = with_segments(current)
    return seg.select(
        "account_id",
        ordinal("plan_tier", PLAN_ORDER).cast("double").alias("plan_code"),
        ordinal("contract_type", CONTRACT_ORDER).cast("double").alias("contract_code"),
        F.col("tenure_days").cast("double").alias("tenure_days"),
        F.col("team_size").cast("double").alias("team_size"),
        F.coalesce(F.col("mrr"), F.lit(0)).cast("double").alias("mrr"),
        "churn_probability",
        ordinal("risk_tier", RISK_ORDER).cast("double").alias("risk_code"),
        F.col("new_account").cast("double").alias("new_account"),
        *[F.coalesce(F.col("industry") == v, F.lit(False)).cast("double").alias(f"industry_{v}") for v in industries],
        ordinal("plan_tier", PLAN_ORDER).alias("_plan_rank"),
    )


def feature_inputs(features: DataFrame, categories: list[str]) -> DataFrame:
    return features.select(
        "feature_id",
        "catalog_position",
        *[F.coalesce(F.col("category") == c, F.lit(False)).cast("double").alias(f"category_{c}") for c in categories],
        ordinal("complexity_tier", COMPLEXITY_ORDER).cast("double").alias("complexity_code"),
        ordinal("plan_required", PLAN_ORDER).cast("double").alias("plan_required_code"),
        "churn_reduction_score",
        "avg_adoption_rate",
        F.lit(float(FEATURE_AGE_MONTHS)).alias("feature_age_months"),
        ordinal("plan_required", PLAN_ORDER).alias("_req_rank"),
    )


PAIR_SIGNALS = ["neighbor_rate", "co_adoption", "source_feature", "adoption_gap", "churn_boost"]


def pair_features(pairs: DataFrame, current: DataFrame, features: DataFrame,
                  industries: list[str], categories: list[str]) -> DataFrame:
    """The ranker's input row for every (account, feature) pair.

    ``pairs`` carries als_score and hybrid_score (0 outside the pool) and the pair
    signals; missing ones are 0. The many inputs of the account join last, by
    account, so they are never shuffled with the pairs. The catalog side is a
    checked broadcast.
    """
    acc_in = account_inputs(current, industries)
    feat_in = bounded_broadcast(feature_inputs(features, categories))
    keys = ["account_id", "feature_id"]
    others = [c for frame in (pairs.drop(*PAIR_SIGNALS), acc_in, feat_in) for c in frame.columns if c not in keys]
    return (
        pairs.join(acc_in, "account_id", "left")
        .join(feat_in, "feature_id", "left")
        .select(*keys, *others, *PAIR_SIGNALS)
        .withColumn("plan_allows", F.coalesce(F.col("_plan_rank") >= F.col("_req_rank"), F.lit(False)).cast("double"))
        .fillna(0.0, ["als_score", "hybrid_score", "neighbor_rate", "co_adoption", "adoption_gap", "churn_boost"])
        .drop("_plan_rank", "_req_rank")
    )


class LinearScorer:
    """A fixed linear ranker: score = sum of weight x input, optionally rounded.

    Useful as a transparent heuristic ranker and wherever a deterministic
    score is wanted in place of a learned one.
    """

    def __init__(self, weights: dict[str, float], round_to: int | None = None):
        self.weights = dict(weights)
        self.round_to = round_to

    def expression(self) -> Column:
        expr = F.lit(0.0)
        for name, w in self.weights.items():
            expr = expr + F.lit(float(w)) * F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        return round_decimal_half_up(expr, self.round_to) if self.round_to is not None else expr

    def transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("score", self.expression())


def top_k_ranked(scored: DataFrame, k: int = 10) -> DataFrame:
    """Top k rows per account by score (ties to catalog order), with the
    signals rounded half up to 4 places. ``row_number <= k`` is planned as a
    partial group limit ahead of the shuffle."""
    w = Window.partitionBy("account_id").orderBy(F.col("score").desc(), F.col("catalog_position"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "account_id", F.col("rank").cast("int").alias("rank"), "feature_id", "score",
            round_decimal_half_up("adoption_gap", 4).alias("adoption_gap"),
            round_decimal_half_up("churn_boost", 4).alias("churn_boost"),
            round_decimal_half_up("neighbor_rate", 4).alias("neighbor_rate"),
            round_decimal_half_up("co_adoption", 4).alias("co_adoption"),
            "source_feature",
        )
    )


def normalize_scores(scored: DataFrame) -> DataFrame:
    """0.75 + 0.25 x min-max of the score over the account's whole pool; a
    flat pool maps through a sigmoid instead. Rounded half up to 4 places."""
    w = Window.partitionBy("account_id")
    lo, hi = F.min("score").over(w), F.max("score").over(w)
    rel = F.when(hi == lo, F.lit(0.75) + F.lit(0.25) / (F.lit(1.0) + F.exp(-F.col("score")))).otherwise(
        F.lit(0.75) + F.lit(0.25) * (F.col("score") - lo) / (hi - lo)
    )
    return scored.select("account_id", "feature_id", round_decimal_half_up(rel, 4).alias("relevance_score"))


# Explanation thresholds, checked in order; the first that holds gives the reason.
REASON_RULES = [
    ("churn_signal", "churn_boost", 0.30),
    ("similar_accounts", "neighbor_rate", 0.70),
    ("co_adoption", "co_adoption", 0.50),
    ("adoption_gap", "adoption_gap", 0.30),
]
DEFAULT_REASON = "usage_pattern"

# Call-to-action wording by complexity tier; {name} is the display name.
CALL_TO_ACTION = {
    "basic": "Start using {name} →",
    "advanced": "Set up {name} (15 min) →",
    "power": "Explore {name} with your team →",
}


def reason_code() -> Column:
    expr = F.lit(DEFAULT_REASON)
    for code, col, threshold in reversed(REASON_RULES):
        cond = F.col(col) > threshold
        if code == "co_adoption":
            cond = cond & F.col("source_feature").isNotNull()
        expr = F.when(cond, F.lit(code)).otherwise(expr)
    return expr


def call_to_action(name: Column) -> Column:
    expr = F.lit(None).cast("string")
    for tier, text in reversed(list(CALL_TO_ACTION.items())):
        before, after = text.split("{name}")
        expr = F.when(F.col("complexity_tier") == tier, F.concat(F.lit(before), name, F.lit(after))).otherwise(expr)
    return expr


def with_display(features: DataFrame) -> DataFrame:
    """Catalog with display_name and cta columns."""
    named = features.withColumn("display_name", display_name("feature_name"))
    return named.withColumn("cta", call_to_action(F.col("display_name")))


def explain_recs(ranked: DataFrame, features: DataFrame) -> DataFrame:
    """Reason code, display name and call to action per recommendation."""
    feat = bounded_broadcast(with_display(features).select("feature_id", "display_name", "cta"))
    return ranked.join(feat, "feature_id", "left").select(
        "account_id", "rank", "feature_id", reason_code().alias("reason_code"), "display_name", "cta"
    )


def ranked_recommendations(scored: DataFrame, k: int = 10) -> DataFrame:
    """Top k per account with its relevance and reason, in one pass.

    Equals joining ``top_k_ranked``, ``normalize_scores`` and the reason of
    ``explain_recs`` on (account, feature), but the pool is scored once and
    both windows share one partitioning by account: the relevance min-max is
    taken over the whole pool before the top-k cut.
    """
    pool = Window.partitionBy("account_id")
    order = Window.partitionBy("account_id").orderBy(F.col("score").desc(), F.col("catalog_position"))
    lo, hi = F.min("score").over(pool), F.max("score").over(pool)
    rel = F.when(hi == lo, F.lit(0.75) + F.lit(0.25) / (F.lit(1.0) + F.exp(-F.col("score")))).otherwise(
        F.lit(0.75) + F.lit(0.25) * (F.col("score") - lo) / (hi - lo)
    )
    top = (
        scored.select("*", rel.alias("_rel"), F.row_number().over(order).alias("_rank"))
        .where(F.col("_rank") <= k)
        .select(
            "account_id", F.col("_rank").cast("int").alias("rank"), "feature_id", "score",
            round_decimal_half_up("_rel", 4).alias("relevance_score"),
            round_decimal_half_up("adoption_gap", 4).alias("adoption_gap"),
            round_decimal_half_up("churn_boost", 4).alias("churn_boost"),
            round_decimal_half_up("neighbor_rate", 4).alias("neighbor_rate"),
            round_decimal_half_up("co_adoption", 4).alias("co_adoption"),
            "source_feature",
        )
    )
    return top.withColumn("reason_code", reason_code())


def grouped_ndcg(scored: DataFrame, features: DataFrame, k: int = 10) -> DataFrame:
    """Mean NDCG@k over accounts, each against the ideal of its own labels;
    accounts without a positive score 0."""
    pos = bounded_broadcast(features.select("feature_id", "catalog_position"))
    rows = scored.join(pos, "feature_id", "left")
    by_score = Window.partitionBy("account_id").orderBy(F.col("score").desc(), F.col("catalog_position"))
    by_label = Window.partitionBy("account_id").orderBy(F.col("label").desc(), F.col("catalog_position"))
    ranked = rows.withColumn("_r", F.row_number().over(by_score)).withColumn("_i", F.row_number().over(by_label))
    def disc(r: Column) -> Column:
        return F.lit(1.0) / F.log2(r + F.lit(1.0))

    per = ranked.groupBy("account_id").agg(
        F.sum(F.when(F.col("_r") <= k, F.col("label") * disc(F.col("_r"))).otherwise(0.0)).alias("_dcg"),
        F.sum(F.when(F.col("_i") <= k, F.col("label") * disc(F.col("_i"))).otherwise(0.0)).alias("_idcg"),
    )
    return per.agg(
        F.coalesce(
            F.avg(F.when(F.col("_idcg") > 0, F.col("_dcg") / F.col("_idcg")).otherwise(0.0)), F.lit(0.0)
        ).alias("ndcg"),
        F.count(F.lit(1)).alias("accounts"),
    )


def ranking_set(train: DataFrame, features: DataFrame, pool: DataFrame) -> DataFrame:
    """Every catalog feature for each account with train rows, labelled 1
    when the pair is in train, with the pool's retrieval scores (0 outside)."""
    accounts = train.select("account_id").distinct()
    grid = accounts.join(bounded_broadcast(features.select("feature_id")), how="cross")
    keys = ["account_id", "feature_id"]
    return (
        grid.join(train.select(*keys, F.lit(1).alias("label")), keys, "left")
        .join(pool.select(*keys, "als_score", "hybrid_score"), keys, "left")
        .select(
            *keys,
            F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label"),
            F.coalesce(F.col("als_score"), F.lit(0.0)).alias("als_score"),
            F.coalesce(F.col("hybrid_score"), F.lit(0.0)).alias("hybrid_score"),
        )
    )
