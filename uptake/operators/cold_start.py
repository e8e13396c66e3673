"""Cold-start suggestions: a plan's curated onboarding list first, then the
features most popular on the plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.columns import round_decimal_half_up
from uptake.functions.frames import bounded_broadcast
from uptake.operators.accounts import PLAN_RANK_SQL, SEGMENTS_CTE, plan_rank, with_segments
from uptake.operators.usage import (
    BASE_CTES,
    PLAN_POPULARITY_CTE,
    ROUTE_ACCOUNTS_CTE,
    with_ctes,
)


def plan_candidate_lists(onboarding: DataFrame, popularity: DataFrame, features: DataFrame) -> DataFrame:
    """Per plan, the ordered candidate list: onboarding entries by position,
    then every catalog feature by popularity (ties to catalog order), each
    feature once at its first place. Size: plans x catalog, independent of
    the number of accounts.
    """
    pos = features.select("feature_id", "catalog_position", "avg_adoption_rate", "plan_required")
    curated = onboarding.select(
        F.lower(F.trim("plan_tier")).alias("plan_tier"), "feature_id",
        F.lit(0).alias("_src"), F.col("position").cast("double").alias("_k1"), F.lit(0).alias("_k2"),
    )
    ranked = popularity.join(pos, "feature_id").select(
        "plan_tier", "feature_id", F.lit(1).alias("_src"), (-F.col("popularity")).alias("_k1"),
        F.col("catalog_position").alias("_k2"),
    )
    both = curated.unionByName(ranked)
    first = Window.partitionBy("plan_tier", "feature_id").orderBy("_src", "_k1", "_k2")
    order = Window.partitionBy("plan_tier").orderBy("_src", "_k1", "_k2", "feature_id")
    dedup = both.withColumn("_first", F.row_number().over(first)).where(F.col("_first") == 1)
    stats = popularity.groupBy("plan_tier").agg(F.max("popularity").alias("_maxpop"))
    return (
        dedup.withColumn("list_pos", F.row_number().over(order))
        .join(popularity.select("plan_tier", "feature_id", "popularity"), ["plan_tier", "feature_id"], "left")
        .join(stats, "plan_tier", "left")
        .join(pos, "feature_id", "left")
        .select("plan_tier", "list_pos", "feature_id", F.coalesce("popularity", F.lit(0.0)).alias("popularity"),
                F.coalesce("_maxpop", F.lit(0.0)).alias("maxpop"), "avg_adoption_rate", "plan_required")
    )


def cold_start_recs(cold: DataFrame, current: DataFrame, features: DataFrame, history: DataFrame,
                    onboarding: DataFrame, popularity: DataFrame, k: int = 10,
                    eligible_only: bool = False) -> DataFrame:
    """Up to k suggestions per cold account with relevance and signals.

    ``cold`` holds the account_id of the cold accounts; ``history`` holds
    the pairs that count as already used. Each plan's list is cut to k plus
    the account's number of used features before it meets the account (no
    more can survive the used-feature filter), so the rows per account stay
    bounded by k plus its own usage. The plan lists are a checked broadcast.
    """
    lists = plan_candidate_lists(onboarding, popularity, features)
    if eligible_only:
        # Eligibility depends only on the plan, so the plan's list is filtered
        # and renumbered before any account sees it.
        renumber = Window.partitionBy("plan_tier").orderBy("list_pos")
        lists = lists.where(plan_rank("plan_tier") >= plan_rank("plan_required")).withColumn(
            "list_pos", F.row_number().over(renumber)
        )
    lists = bounded_broadcast(lists)
    seg = with_segments(current).select("account_id", "plan_tier", "churn_probability", "risk_tier")
    used = history.select("account_id", "feature_id")
    n_used = used.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n_used"))
    accounts = (
        cold.select("account_id").join(seg, "account_id").join(n_used, "account_id", "left")
        .fillna(0, ["_n_used"])
    )
    cond = (accounts.plan_tier == lists.plan_tier) & (lists.list_pos <= F.lit(k) + accounts._n_used)
    cand = accounts.join(lists, cond).drop(lists.plan_tier)
    kept = cand.join(used, ["account_id", "feature_id"], "left_anti")
    w = Window.partitionBy("account_id").orderBy("list_pos")
    crs = bounded_broadcast(features.select("feature_id", "churn_reduction_score"))
    ratio = F.when(F.col("maxpop") > 0, F.col("popularity") / F.col("maxpop")).otherwise(F.col("avg_adoption_rate"))
    return (
        kept.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .join(crs, "feature_id", "left")
        .select(
            "account_id",
            F.col("rank").cast("int").alias("rank"),
            "feature_id",
            round_decimal_half_up(F.least(F.greatest(F.lit(0.75) + F.lit(0.25) * ratio, F.lit(0.0)), F.lit(1.0)), 4).alias("relevance_score"),
            round_decimal_half_up(F.col("avg_adoption_rate") - F.col("popularity"), 4).alias("adoption_gap"),
            round_decimal_half_up(F.col("popularity"), 4).alias("neighbor_rate"),
            round_decimal_half_up(F.col("churn_probability") * F.col("churn_reduction_score"), 4).alias("churn_boost"),
            "risk_tier",
        )
    )


LISTS_CTE = """lists AS (
    SELECT plan_tier, feature_id,
           row_number() OVER (PARTITION BY plan_tier ORDER BY src, k1, k2, feature_id) AS list_pos
    FROM (SELECT *, row_number() OVER (PARTITION BY plan_tier, feature_id ORDER BY src, k1, k2) AS rn
          FROM (SELECT lower(trim(plan_tier)) AS plan_tier, feature_id, 0 AS src,
                       CAST(position AS DOUBLE) AS k1, 0 AS k2
                FROM onboarding_lists
                UNION ALL
                SELECT p.plan_tier, p.feature_id, 1, -p.popularity, f.catalog_position
                FROM plan_popularity p JOIN features f USING (feature_id)))
    WHERE rn = 1)"""


def r4(expr: str) -> str:
    """Round half away from zero to 4 places on the decimal value, in SQL."""
    return f"(sign({expr}) * floor(abs({expr}) * 1e4 + 0.5 + 1e-7) / 1e4)"


def cold_recs_cte(history: str = "interactions", eligible_only: bool = False) -> str:
    eligible = (
        " AND " + PLAN_RANK_SQL.format(c="ca.plan_tier") + " >= " + PLAN_RANK_SQL.format(c="f.plan_required")
        if eligible_only else ""
    )
    return f"""cold_recs AS (
    SELECT account_id, CAST(rank AS INTEGER) AS rank, feature_id,
           {r4("least(greatest(0.75 + 0.25 * CASE WHEN maxpop > 0 THEN popularity / maxpop ELSE avg_adoption_rate END, 0), 1)")} AS relevance_score,
           {r4("avg_adoption_rate - popularity")} AS adoption_gap,
           {r4("popularity")} AS neighbor_rate,
           {r4("churn_probability * churn_reduction_score")} AS churn_boost,
           risk_tier
    FROM (SELECT r.account_id, l.feature_id,
                 row_number() OVER (PARTITION BY r.account_id ORDER BY l.list_pos) AS rank,
                 coalesce(pp.popularity, 0) AS popularity, coalesce(mx.maxpop, 0) AS maxpop,
                 f.avg_adoption_rate, f.churn_reduction_score, ca.churn_probability, s.risk_tier
          FROM route_accounts r
          JOIN current_accounts ca USING (account_id)
          JOIN segments s USING (account_id)
          JOIN lists l ON l.plan_tier = ca.plan_tier
          JOIN features f ON f.feature_id = l.feature_id
          LEFT JOIN plan_popularity pp ON pp.plan_tier = ca.plan_tier AND pp.feature_id = l.feature_id
          LEFT JOIN (SELECT plan_tier, max(popularity) AS maxpop FROM plan_popularity GROUP BY plan_tier) mx
                 ON mx.plan_tier = ca.plan_tier
          WHERE r.cold{eligible}
            AND NOT EXISTS (SELECT 1 FROM {history} h
                            WHERE h.account_id = r.account_id AND h.feature_id = l.feature_id))
    WHERE rank <= 10)"""


COLD_CTES = BASE_CTES + (SEGMENTS_CTE, PLAN_POPULARITY_CTE, ROUTE_ACCOUNTS_CTE, LISTS_CTE)

COLD_START_RECS_SQL = with_ctes(*COLD_CTES, cold_recs_cte()) + "SELECT * FROM cold_recs"

ELIGIBLE_COLD_START_RECS_SQL = with_ctes(*COLD_CTES, cold_recs_cte(eligible_only=True)) + "SELECT * FROM cold_recs"
