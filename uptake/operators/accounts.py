"""Account-side operators: the current-account universe, bands, the churn
scorecard, plan eligibility and attribute encodings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.columns import (
    COMPLEXITY_ORDER,
    CONTRACT_ORDER,
    PLAN_ORDER,
    RISK_ORDER,
    clean_label,
    ordinal,
    round_half_up,
)
from uptake.functions.frames import bounded_broadcast
from uptake.operators.usage import CURRENT_ACCOUNTS_CTE, with_ctes

ACCOUNT_COLUMNS = [
    "account_id", "signup_date", "plan_tier", "contract_type", "team_size", "mrr",
    "tenure_days", "industry", "churn_probability", "snapshot_at",
]

# Band limits, inclusive; a value in no band (null included) takes the last label.
TENURE_BANDS = [("0-90", 0, 90), ("91-365", 91, 365), ("366-730", 366, 730), ("731+", 731, None)]
TEAM_BANDS = [("1-5", 1, 5), ("6-20", 6, 20), ("21-100", 21, 100), ("101+", 101, None)]
REVENUE_BANDS = [("0-199", 0, 199), ("200-999", 200, 999), ("1000+", 1000, None)]

# Churn-risk tiers by churn probability: low below 0.20, medium up to 0.50.
RISK_LOW_BELOW = 0.20
RISK_MEDIUM_UP_TO = 0.50


def current_accounts(accounts: DataFrame) -> DataFrame:
    """One current row per account: the latest snapshot wins.

    Implemented as a hash aggregate (``max_by`` on snapshot_at), so repeated
    exports and older snapshots collapse map-side before the shuffle, and an
    account with very many snapshots never lands whole in one sort.
    """
    others = [c for c in ACCOUNT_COLUMNS if c != "account_id"]
    latest = accounts.groupBy("account_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col("snapshot_at")).alias("_row")
    )
    return latest.select(
        "account_id",
        *[
            clean_label(F.col(f"_row.{c}")).alias(c) if c in ("plan_tier", "industry")
            else F.col(f"_row.{c}").alias(c)
            for c in others
        ],
    )


def band(col: Column, bands: list[tuple]) -> Column:
    """Label of the first inclusive band holding ``col``; the last label otherwise."""
    expr = F.lit(bands[-1][0])
    for label, lo, hi in reversed(bands):
        cond = col >= F.lit(lo) if hi is None else col.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def risk_tier(col: Column) -> Column:
    return (
        F.when(col < F.lit(RISK_LOW_BELOW), F.lit("low"))
        .when(col <= F.lit(RISK_MEDIUM_UP_TO), F.lit("medium"))
        .otherwise(F.lit("high"))
    )


def with_segments(accounts: DataFrame) -> DataFrame:
    """Add tenure, team and revenue bands, risk tier and the new-account flag."""
    return accounts.withColumns(
        {
            "tenure_band": band(F.col("tenure_days"), TENURE_BANDS),
            "team_band": band(F.col("team_size"), TEAM_BANDS),
            "revenue_band": band(F.col("mrr"), REVENUE_BANDS),
            "risk_tier": risk_tier(F.col("churn_probability")),
            "new_account": (F.col("tenure_days") < 90).cast("int"),
        }
    )


def segment_accounts(current: DataFrame) -> DataFrame:
    """Bands and churn-risk tier of every current account."""
    return with_segments(current).select(
        "account_id", "tenure_band", "team_band", "revenue_band", "risk_tier", "new_account"
    )


# Additive churn scorecard: a base plus terms by contract, plan, tenure and team.
CHURN_BASE = 0.09
CHURN_CONTRACT = {"monthly": 0.11, "other": -0.02}
CHURN_PLAN = {"starter": 0.055, "growth": 0.02, "enterprise": -0.03}
CHURN_TENURE = [(90, 0.13), (365, 0.045), (None, -0.015)]  # tenure_days below the limit
CHURN_TEAM = [(5, 0.03), (20, 0.015), (None, -0.01)]  # team_size at or below the limit
CHURN_CLIP = (0.02, 0.85)


def churn_score_expr(adjustment: Column | None = None) -> Column:
    contract = F.when(F.col("contract_type") == "monthly", CHURN_CONTRACT["monthly"]).otherwise(
        CHURN_CONTRACT["other"]
    )
    plan = F.lit(0.0)
    for name, value in reversed(list(CHURN_PLAN.items())):
        plan = F.when(F.col("plan_tier") == name, F.lit(value)).otherwise(plan)
    tenure = F.lit(CHURN_TENURE[-1][1])
    for limit, value in reversed(CHURN_TENURE[:-1]):
        tenure = F.when(F.col("tenure_days") < limit, F.lit(value)).otherwise(tenure)
    team = F.lit(CHURN_TEAM[-1][1])
    for limit, value in reversed(CHURN_TEAM[:-1]):
        team = F.when(F.col("team_size") <= limit, F.lit(value)).otherwise(team)
    score = F.lit(CHURN_BASE) + contract + plan + tenure + team
    if adjustment is not None:
        score = score + F.coalesce(adjustment, F.lit(0.0))
    clipped = F.least(F.greatest(score, F.lit(CHURN_CLIP[0])), F.lit(CHURN_CLIP[1]))
    return round_half_up(clipped, 4)


def churn_risk_score(current: DataFrame, adjustments: DataFrame | None = None) -> DataFrame:
    """Scorecard churn risk per account; ``adjustments`` is an optional
    (account_id, adjustment) table, absent accounts adding 0."""
    if adjustments is not None:
        current = current.join(adjustments.select("account_id", "adjustment"), "account_id", "left")
        expr = churn_score_expr(F.col("adjustment"))
    else:
        expr = churn_score_expr()
    return current.select("account_id", expr.alias("churn_score"))


def plan_rank(col: Column | str) -> Column:
    return ordinal(col, PLAN_ORDER)


def plan_eligibility(current: DataFrame, features: DataFrame) -> DataFrame:
    """Every account x catalog feature pair with an ``eligible`` flag.

    The catalog is a dimension of fixed, checked size, so it is broadcast and
    the product is linear in the number of accounts; nothing is shuffled.
    """
    catalog = bounded_broadcast(
        features.select("feature_id", plan_rank("plan_required").alias("_req"))
    )
    pairs = current.select("account_id", plan_rank("plan_tier").alias("_plan")).join(
        catalog, how="cross"
    )
    return pairs.select(
        "account_id",
        "feature_id",
        F.coalesce(F.col("_plan") >= F.col("_req"), F.lit(False)).alias("eligible"),
    )


def _vocabulary(df: DataFrame, col: str, limit: int = 10_000) -> list[str]:
    """Distinct non-null values of a low-cardinality column, sorted.

    Used to freeze one-hot columns; the size is checked because a vocabulary
    is held by the driver and copied into the plan.
    """
    values = (
        df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).limit(limit + 1)
        .collect()
    )
    if len(values) > limit:
        raise ValueError(f"{col} has more than {limit} distinct values; not a category")
    return [r[0] for r in values]


def _long_codes(df: DataFrame, kind: str, id_col: Column, named: list[tuple[str, Column]]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), v.cast("double").alias("value")) for n, v in named])
    return df.select(
        F.lit(kind).alias("kind"), id_col.cast("string").alias("id"), F.explode(pairs).alias("_p")
    ).select("kind", "id", "_p.name", "_p.value")


def encode_attributes(current: DataFrame, features: DataFrame,
                      industries: list[str] | None = None,
                      categories: list[str] | None = None) -> DataFrame:
    """Ordinal codes and one-hot indicators in long form (kind, id, name, value).

    ``industries`` and ``categories`` freeze the one-hot vocabularies (as saved
    with a model); by default they are read from the data.
    """
    if industries is None:
        industries = _vocabulary(current, "industry")
    if categories is None:
        categories = _vocabulary(features, "category")
    seg = with_segments(current)
    account_named = [
        ("plan_code", ordinal("plan_tier", PLAN_ORDER)),
        ("contract_code", ordinal("contract_type", CONTRACT_ORDER)),
        ("risk_code", ordinal("risk_tier", RISK_ORDER)),
    ] + [(f"industry_{v}", F.coalesce(F.col("industry") == v, F.lit(False))) for v in industries]
    feature_named = [
        ("complexity_code", ordinal("complexity_tier", COMPLEXITY_ORDER)),
        ("plan_required_code", ordinal("plan_required", PLAN_ORDER)),
    ] + [(f"category_{c}", F.coalesce(F.col("category") == c, F.lit(False))) for c in categories]
    return _long_codes(seg, "account", F.col("account_id"), account_named).unionByName(
        _long_codes(features, "feature", F.col("feature_id"), feature_named)
    )


# Reference SQL (DuckDB dialect) over the raw input tables.
SEGMENTS_CTE = """segments AS (
    SELECT account_id,
      CASE WHEN tenure_days BETWEEN 0 AND 90 THEN '0-90' WHEN tenure_days BETWEEN 91 AND 365 THEN '91-365'
           WHEN tenure_days BETWEEN 366 AND 730 THEN '366-730' ELSE '731+' END AS tenure_band,
      CASE WHEN team_size BETWEEN 1 AND 5 THEN '1-5' WHEN team_size BETWEEN 6 AND 20 THEN '6-20'
           WHEN team_size BETWEEN 21 AND 100 THEN '21-100' ELSE '101+' END AS team_band,
      CASE WHEN mrr BETWEEN 0 AND 199 THEN '0-199' WHEN mrr BETWEEN 200 AND 999 THEN '200-999'
           ELSE '1000+' END AS revenue_band,
      CASE WHEN churn_probability < 0.20 THEN 'low' WHEN churn_probability <= 0.50 THEN 'medium'
           ELSE 'high' END AS risk_tier,
      CAST(tenure_days < 90 AS INTEGER) AS new_account
    FROM current_accounts)"""

SEGMENT_ACCOUNTS_SQL = with_ctes(CURRENT_ACCOUNTS_CTE, SEGMENTS_CTE) + "SELECT * FROM segments"

CHURN_RISK_SCORE_SQL = with_ctes(CURRENT_ACCOUNTS_CTE) + """
SELECT account_id, floor(least(greatest(
    0.09 + CASE WHEN contract_type = 'monthly' THEN 0.11 ELSE -0.02 END
         + CASE plan_tier WHEN 'starter' THEN 0.055 WHEN 'growth' THEN 0.02
                          WHEN 'enterprise' THEN -0.03 ELSE 0 END
         + CASE WHEN tenure_days < 90 THEN 0.13 WHEN tenure_days < 365 THEN 0.045 ELSE -0.015 END
         + CASE WHEN team_size <= 5 THEN 0.03 WHEN team_size <= 20 THEN 0.015 ELSE -0.01 END,
    0.02), 0.85) * 1e4 + 0.5 + 1e-7) / 1e4 AS churn_score
FROM current_accounts
"""

PLAN_RANK_SQL = "CASE {c} WHEN 'starter' THEN 0 WHEN 'growth' THEN 1 WHEN 'enterprise' THEN 2 END"

PLAN_ELIGIBILITY_SQL = with_ctes(CURRENT_ACCOUNTS_CTE) + f"""
SELECT a.account_id, f.feature_id,
       coalesce({PLAN_RANK_SQL.format(c='a.plan_tier')} >= {PLAN_RANK_SQL.format(c='f.plan_required')}, false) AS eligible
FROM current_accounts a CROSS JOIN features f
"""

ENCODE_ATTRIBUTES_SQL = with_ctes(CURRENT_ACCOUNTS_CTE, SEGMENTS_CTE) + f"""
SELECT 'account' AS kind, CAST(a.account_id AS VARCHAR) AS id, 'plan_code' AS name,
       CAST({PLAN_RANK_SQL.format(c='a.plan_tier')} AS DOUBLE) AS value FROM current_accounts a
UNION ALL
SELECT 'account', CAST(account_id AS VARCHAR), 'contract_code',
       CASE contract_type WHEN 'monthly' THEN 0.0 WHEN 'annual' THEN 1.0 END FROM current_accounts
UNION ALL
SELECT 'account', CAST(account_id AS VARCHAR), 'risk_code',
       CASE risk_tier WHEN 'low' THEN 0.0 WHEN 'medium' THEN 1.0 ELSE 2.0 END FROM segments
UNION ALL
SELECT 'account', CAST(a.account_id AS VARCHAR), 'industry_' || v.industry,
       CAST(coalesce(a.industry = v.industry, false) AS DOUBLE)
FROM current_accounts a
CROSS JOIN (SELECT DISTINCT industry FROM current_accounts WHERE industry IS NOT NULL) v
UNION ALL
SELECT 'feature', feature_id, 'complexity_code',
       CASE complexity_tier WHEN 'basic' THEN 0.0 WHEN 'advanced' THEN 1.0 WHEN 'power' THEN 2.0 END
FROM features
UNION ALL
SELECT 'feature', feature_id, 'plan_required_code',
       CAST({PLAN_RANK_SQL.format(c='plan_required')} AS DOUBLE) FROM features
UNION ALL
SELECT 'feature', f.feature_id, 'category_' || c.category, CAST(f.category = c.category AS DOUBLE)
FROM features f CROSS JOIN (SELECT DISTINCT category FROM features) c
"""
