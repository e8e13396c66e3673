"""Experiment analysis: arm assignment, the random control policy, lift over
observed exposure outcomes and Welch's t-test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.columns import uniform_hash
from uptake.functions.frames import bounded_broadcast
from uptake.operators.splits import HASH_SQL, SPLIT_CTES, hash_cut
from uptake.operators.usage import CURRENT_ACCOUNTS_CTE, with_ctes

TREATMENT_SHARE = 0.8
IMPACT_SCALE = 0.02


def assign_arms(current: DataFrame, treatment_share: float = TREATMENT_SHARE, seed: int = 42) -> DataFrame:
    """Exactly floor(share * n) accounts in 'treatment' by seeded hash order."""
    return hash_cut(current.select("account_id"), "arm", treatment_share, "treatment", "control", "arm", seed)


def unseen_catalog(account_ids: DataFrame, seen: DataFrame, features: DataFrame,
                   feature_cols: list[str] | None = None) -> DataFrame:
    """Every (account, catalog feature) pair the account has not used.

    Each account's used features are gathered into one set (bounded by the
    catalog size) and joined by account; the catalog itself is a checked
    broadcast. The account-by-catalog rows are generated inside each
    partition and never shuffled, and the result stays partitioned by account
    for the per-account windows that usually follow.
    """
    cols = ["feature_id", "catalog_position"] + [c for c in (feature_cols or []) if c not in ("feature_id", "catalog_position")]
    used = seen.groupBy("account_id").agg(F.collect_set("feature_id").alias("_used"))
    base = account_ids.select("account_id").join(used, "account_id", "left")
    catalog = bounded_broadcast(features.select(*cols))
    return (
        base.join(catalog, how="cross")
        .where(~F.coalesce(F.array_contains(F.col("_used"), F.col("feature_id")), F.lit(False)))
        .drop("_used")
    )


def random_baseline(current: DataFrame, features: DataFrame, train: DataFrame, k: int = 10,
                    seed: int = 42) -> DataFrame:
    """Up to k unused features per account in seeded random order."""
    pairs = unseen_catalog(current, train, features)
    draw = uniform_hash("baseline", F.concat_ws(":", F.col("account_id").cast("string"), F.col("feature_id")), seed)
    w = Window.partitionBy("account_id").orderBy(F.col("_h"), F.col("catalog_position"))
    return (
        pairs.withColumn("_h", draw)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("account_id", F.col("rank").cast("int").alias("rank"), "feature_id")
    )


def account_rates(outcomes: DataFrame, arms: DataFrame, features: DataFrame,
                  scale: float = IMPACT_SCALE) -> DataFrame:
    """Per account with a known outcome: arm, adoption rate and impact."""
    known = outcomes.dropDuplicates(["account_id", "exposed_at", "feature_id"]).where(
        F.col("adopted").isNotNull()
    )
    crs = bounded_broadcast(features.select("feature_id", "churn_reduction_score"))
    rows = known.join(crs, "feature_id", "left")
    per_account = rows.groupBy("account_id").agg(
        F.avg(F.col("adopted").cast("double")).alias("rate"),
        F.sum(
            F.when(F.col("adopted"), F.coalesce(F.col("churn_reduction_score"), F.lit(0.0)) * F.lit(scale))
            .otherwise(F.lit(0.0))
        ).alias("impact"),
    )
    return per_account.join(arms, "account_id").select("account_id", "arm", "rate", "impact")


def experiment_lift(rates: DataFrame) -> DataFrame:
    """Arm means, lift in percent and projected churn change in points."""
    s = rates.agg(
        F.coalesce(F.avg(F.when(F.col("arm") == "treatment", F.col("rate"))), F.lit(0.0)).alias("t"),
        F.coalesce(F.avg(F.when(F.col("arm") == "control", F.col("rate"))), F.lit(0.0)).alias("c"),
        F.coalesce(F.avg(F.when(F.col("arm") == "treatment", F.col("impact"))), F.lit(0.0)).alias("ti"),
        F.coalesce(F.avg(F.when(F.col("arm") == "control", F.col("impact"))), F.lit(0.0)).alias("ci"),
    )
    return s.select(
        F.col("t").alias("treatment_adoption_rate"),
        F.col("c").alias("control_adoption_rate"),
        F.when(F.col("c") == 0, F.lit(0.0))
        .otherwise(F.lit(100.0) * (F.col("t") - F.col("c")) / F.col("c"))
        .alias("adoption_lift_pct"),
        (F.lit(100.0) * (F.col("ci") - F.col("ti"))).alias("projected_churn_reduction_pp"),
    )


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t: I(df / (df + t^2); df/2, 1/2),
    through the regularised incomplete beta of the JVM's commons-math."""
    x = df / (df + t * t)
    beta = F.call_function(
        "java_method", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x.cast("double"), (df / 2.0).cast("double"), F.lit(0.5),
    )
    return beta.cast("double")


def welch_test(rates: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Unequal-variance two-sided t-test of per-account rates by arm."""
    s = rates.agg(
        F.count(F.when(F.col("arm") == "treatment", F.lit(1))).alias("nt"),
        F.count(F.when(F.col("arm") == "control", F.lit(1))).alias("nc"),
        F.avg(F.when(F.col("arm") == "treatment", F.col("rate"))).alias("mt"),
        F.avg(F.when(F.col("arm") == "control", F.col("rate"))).alias("mc"),
        F.var_samp(F.when(F.col("arm") == "treatment", F.col("rate"))).alias("vt"),
        F.var_samp(F.when(F.col("arm") == "control", F.col("rate"))).alias("vc"),
    )
    se_t = F.col("vt") / F.col("nt")
    se_c = F.col("vc") / F.col("nc")
    degenerate = (F.col("nt") < 2) | (F.col("nc") < 2) | ((F.col("vt") == 0) & (F.col("vc") == 0))
    t = F.when(degenerate, F.lit(0.0)).otherwise((F.col("mt") - F.col("mc")) / F.sqrt(se_t + se_c))
    dof = F.when(degenerate, F.lit(None).cast("double")).otherwise(
        (se_t + se_c) * (se_t + se_c)
        / (se_t * se_t / (F.col("nt") - 1) + se_c * se_c / (F.col("nc") - 1))
    )
    out = s.select(t.alias("t_stat"), dof.alias("df"), degenerate.alias("_deg"))
    p = F.when(F.col("_deg"), F.lit(1.0)).otherwise(student_t_two_sided_p(F.col("t_stat"), F.col("df")))
    return out.select("t_stat", "df", p.alias("p_value")).withColumn(
        "significant", F.col("p_value") < F.lit(alpha)
    )


ARMS_CTE = f"""arms AS (
    SELECT account_id,
           CASE WHEN row_number() OVER (ORDER BY {HASH_SQL.format(salt='arm', key='CAST(account_id AS VARCHAR)')}, account_id) - 1
                     < floor(0.8 * count(*) OVER ()) THEN 'treatment' ELSE 'control' END AS arm
    FROM current_accounts)"""

RATES_CTE = """rates AS (
    SELECT o.account_id, a.arm, avg(CAST(o.adopted AS DOUBLE)) AS rate,
           sum(CASE WHEN o.adopted THEN coalesce(f.churn_reduction_score, 0) * 0.02 ELSE 0 END) AS impact
    FROM (SELECT DISTINCT * FROM experiment_outcomes WHERE adopted IS NOT NULL) o
    JOIN arms a USING (account_id)
    LEFT JOIN features f USING (feature_id)
    GROUP BY o.account_id, a.arm)"""

ASSIGN_ARMS_SQL = with_ctes(CURRENT_ACCOUNTS_CTE, ARMS_CTE) + "SELECT * FROM arms"

RANDOM_BASELINE_SQL = with_ctes(*SPLIT_CTES) + f"""
SELECT account_id, CAST(rank AS INTEGER) AS rank, feature_id FROM (
  SELECT c.account_id, f.feature_id,
         row_number() OVER (PARTITION BY c.account_id
                            ORDER BY {HASH_SQL.format(salt='baseline', key="CAST(c.account_id AS VARCHAR) || ':' || f.feature_id")},
                                     f.catalog_position) AS rank
  FROM current_accounts c CROSS JOIN features f
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.account_id = c.account_id AND t.feature_id = f.feature_id))
WHERE rank <= 10
"""

EXPERIMENT_LIFT_SQL = with_ctes(CURRENT_ACCOUNTS_CTE, ARMS_CTE, RATES_CTE) + """
SELECT t AS treatment_adoption_rate, c AS control_adoption_rate,
       CASE WHEN c = 0 THEN 0.0 ELSE 100.0 * (t - c) / c END AS adoption_lift_pct,
       100.0 * (ci - ti) AS projected_churn_reduction_pp
FROM (SELECT coalesce(avg(rate) FILTER (WHERE arm = 'treatment'), 0) AS t,
             coalesce(avg(rate) FILTER (WHERE arm = 'control'), 0) AS c,
             coalesce(avg(impact) FILTER (WHERE arm = 'treatment'), 0) AS ti,
             coalesce(avg(impact) FILTER (WHERE arm = 'control'), 0) AS ci
      FROM rates)
"""
