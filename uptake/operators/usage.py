"""Usage-log operators: validation, the lookback window, implicit scores,
first adoptions and the profiles of the usage log and interaction matrix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.columns import parse_tag_list
from uptake.functions.frames import attach_totals, bounded_broadcast, global_ordinal

USAGE_COLUMNS = ["usage_id", "account_id", "feature_id", "usage_date", "usage_count", "ingested_at"]
DEFAULT_AS_OF = dt.date(2024, 12, 31)
DEFAULT_LOOKBACK_DAYS = 90

# Quarantine reasons, checked in this order.
UNKNOWN_ACCOUNT = "unknown_account"
UNKNOWN_FEATURE = "unknown_feature"
BAD_COUNT = "bad_count"


def parse_features(features: DataFrame) -> DataFrame:
    """The catalog with its pipe-joined tags turned into a clean list."""
    return features.select(
        "feature_id", "feature_name", "category", "complexity_tier", "plan_required",
        "avg_adoption_rate", "churn_reduction_score",
        parse_tag_list("tags").alias("tags"), "catalog_position",
    )


def check_usage(usage: DataFrame, features: DataFrame, accounts: DataFrame,
                dedupe: bool = True) -> DataFrame:
    """Usage rows with a ``reject_reason`` column (null when accepted).

    Rows sharing a usage_id are identical deliveries and are kept once. The
    account lookup is a left join on distinct account ids, which Spark
    broadcasts when small and otherwise shuffles with skew splitting; the
    catalog lookup is a checked broadcast.
    """
    rows = usage.dropDuplicates(["usage_id"]) if dedupe else usage
    known_accounts = accounts.select("account_id").distinct().withColumn("_acct", F.lit(True))
    known_features = bounded_broadcast(
        features.select("feature_id").distinct().withColumn("_feat", F.lit(True))
    )
    joined = rows.join(known_accounts, "account_id", "left").join(known_features, "feature_id", "left")
    reason = (
        F.when(F.col("_acct").isNull(), F.lit(UNKNOWN_ACCOUNT))
        .when(F.col("_feat").isNull(), F.lit(UNKNOWN_FEATURE))
        .when(F.col("usage_count").isNull() | (F.col("usage_count") < 0), F.lit(BAD_COUNT))
    )
    return joined.select(*USAGE_COLUMNS, reason.alias("reject_reason"))


def validate_usage(usage: DataFrame, features: DataFrame, accounts: DataFrame,
                   dedupe: bool = True) -> DataFrame:
    """Clean usage: each delivered row once, unknown keys and bad counts out."""
    return check_usage(usage, features, accounts, dedupe).where(
        F.col("reject_reason").isNull()
    ).select(*USAGE_COLUMNS)


def quarantined_usage(usage: DataFrame, features: DataFrame, accounts: DataFrame) -> DataFrame:
    """The rejected rows with their reason."""
    return check_usage(usage, features, accounts).where(F.col("reject_reason").isNotNull())


def recent_usage(usage: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_LOOKBACK_DAYS,
                 until=None) -> DataFrame:
    """Rows dated on or after ``as_of - days``; ``until`` adds an optional
    inclusive upper bound for backtests. The date filter reaches the Parquet
    scan as a pushed filter."""
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    out = usage.where(F.col("usage_date") >= start)
    if until is not None:
        out = out.where(F.col("usage_date") <= F.lit(until).cast("date"))
    return out


def implicit_scores(usage: DataFrame, features: DataFrame, accounts: DataFrame,
                    as_of=DEFAULT_AS_OF, days: int = DEFAULT_LOOKBACK_DAYS,
                    until=None) -> DataFrame:
    """ln(1 + summed count) per account and feature over the lookback window.

    Plan: the window filter is pushed into the scan; rows with bad counts are
    dropped row by row; then one hash shuffle by (account, feature) serves
    both the de-duplication by usage_id (copies share the pair) and the sum.
    Unknown accounts and features are removed after aggregation, on pairs,
    which are far fewer than rows.
    """
    rows = recent_usage(usage, as_of, days, until).where(
        F.col("usage_count").isNotNull() & (F.col("usage_count") >= 0)
    )
    pairs = (
        rows.select("account_id", "feature_id", "usage_id", "usage_count")
        .repartition("account_id", "feature_id")
        .dropDuplicates(["account_id", "feature_id", "usage_id"])
        .groupBy("account_id", "feature_id")
        .agg(F.sum("usage_count").alias("_total"))
        .where(F.col("_total") > 0)
    )
    return restrict_to_known(pairs, features, accounts).select(
        "account_id", "feature_id", F.log1p(F.col("_total").cast("double")).alias("score")
    )


def restrict_to_known(pairs: DataFrame, features: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep pairs whose account and feature exist.

    Written as outer joins plus a filter, not semi joins, so the optimizer
    keeps them above the aggregation that produced ``pairs``.
    """
    known_accounts = accounts.select("account_id").distinct().withColumn("_acct", F.lit(True))
    known_features = bounded_broadcast(
        features.select("feature_id").distinct().withColumn("_feat", F.lit(True))
    )
    return (
        pairs.join(known_accounts, "account_id", "left")
        .join(known_features, "feature_id", "left")
        .where(F.col("_acct") & F.col("_feat"))
        .drop("_acct", "_feat")
    )


def first_adoption(usage: DataFrame, features: DataFrame, accounts: DataFrame) -> DataFrame:
    """Earliest clean usage date per account and feature over all history.

    The minimum is unchanged by repeated deliveries, so no de-duplication
    shuffle is needed: rows are pre-aggregated map-side and validated as pairs.
    """
    rows = usage.where(F.col("usage_count").isNotNull() & (F.col("usage_count") >= 0))
    pairs = rows.groupBy("account_id", "feature_id").agg(F.min("usage_date").alias("first_date"))
    return restrict_to_known(pairs, features, accounts).select("account_id", "feature_id", "first_date")


def usage_profile(clean_usage: DataFrame, current: DataFrame, features: DataFrame) -> DataFrame:
    """Rows, distinct pairs, all-time sparsity and mean churn probability."""
    pair_stats = clean_usage.groupBy("account_id", "feature_id").agg(F.count(F.lit(1)).alias("_n"))
    usage_totals = pair_stats.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
    acct_totals = current.agg(
        F.count(F.lit(1)).alias("_n_accounts"), F.avg("churn_probability").alias("mean_churn")
    )
    feat_totals = features.agg(F.count(F.lit(1)).alias("_n_features"))
    out = attach_totals(attach_totals(usage_totals, acct_totals), feat_totals)
    return out.select(
        "n_rows",
        "n_pairs",
        (F.lit(1.0) - F.col("n_pairs") / (F.col("_n_accounts") * F.col("_n_features"))).alias("sparsity"),
        "mean_churn",
    )


def feature_adoption(interactions: DataFrame, current: DataFrame, features: DataFrame) -> DataFrame:
    """Share of all current accounts with an interaction, per catalog feature."""
    adopters = interactions.groupBy("feature_id").agg(F.count(F.lit(1)).alias("adopters"))
    n_accounts = current.agg(F.count(F.lit(1)).alias("_n_accounts"))
    out = features.select("feature_id").join(adopters, "feature_id", "left").fillna(0, ["adopters"])
    return attach_totals(out, n_accounts).select(
        "feature_id",
        F.col("adopters").cast("bigint").alias("adopters"),
        (F.col("adopters") / F.col("_n_accounts")).alias("adoption_rate"),
    )


def matrix_profile(interactions: DataFrame, current: DataFrame, features: DataFrame) -> DataFrame:
    """Shape, percent zeros, and most and least adopted feature (ties to the
    lowest catalog position)."""
    adoption = feature_adoption(interactions, current, features).join(
        features.select("feature_id", "catalog_position"), "feature_id"
    )
    n_accounts = current.agg(F.count(F.lit(1)).alias("n_accounts"))
    n_rows = interactions.agg(F.count(F.lit(1)).alias("_n_rows"))
    feat = adoption.agg(
        F.count(F.lit(1)).alias("n_features"),
        F.min_by("feature_id", F.struct(-F.col("adoption_rate"), F.col("catalog_position"))).alias("most_adopted"),
        F.min_by("feature_id", F.struct(F.col("adoption_rate"), F.col("catalog_position"))).alias("least_adopted"),
    )
    out = attach_totals(attach_totals(n_accounts, n_rows), feat)
    return out.select(
        "n_accounts",
        "n_features",
        (F.lit(100.0) * (F.lit(1.0) - F.col("_n_rows") / (F.col("n_accounts") * F.col("n_features")))).alias("pct_zero"),
        "most_adopted",
        "least_adopted",
    )


def plan_popularity(interactions: DataFrame, current: DataFrame, features: DataFrame) -> DataFrame:
    """Share of each plan's accounts using each catalog feature, zeros included."""
    plans = current.groupBy("plan_tier").agg(F.count(F.lit(1)).alias("_plan_accounts"))
    adopters = (
        interactions.join(current.select("account_id", "plan_tier"), "account_id")
        .groupBy("plan_tier", "feature_id")
        .agg(F.count(F.lit(1)).alias("adopters"))
    )
    grid = plans.join(bounded_broadcast(features.select("feature_id")), how="cross")
    return (
        grid.join(adopters, ["plan_tier", "feature_id"], "left")
        .fillna(0, ["adopters"])
        .select(
            "plan_tier",
            "feature_id",
            F.col("adopters").cast("bigint").alias("adopters"),
            (F.col("adopters") / F.col("_plan_accounts")).alias("popularity"),
        )
    )


def route_accounts(current: DataFrame, interactions: DataFrame, min_tenure: int = 30,
                   min_items: int = 3) -> DataFrame:
    """Cold when tenure is below ``min_tenure`` days or fewer than
    ``min_items`` features have an interaction."""
    counts = interactions.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_items"))
    return (
        current.select("account_id", "tenure_days")
        .join(counts, "account_id", "left")
        .select(
            "account_id",
            F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
            ((F.col("tenure_days") < min_tenure) | (F.coalesce(F.col("n_items"), F.lit(0)) < min_items)).alias("cold"),
        )
    )


def index_ids(current: DataFrame, features: DataFrame) -> DataFrame:
    """Zero-based, gap-free indexes: accounts by account_id, features by
    catalog position. Built from range partitions and per-partition offsets,
    never a single-partition window."""
    acc = global_ordinal(current.select("account_id"), [F.col("account_id")]).select(
        F.lit("account").alias("kind"), F.col("account_id").cast("string").alias("id"), "idx"
    )
    feat = global_ordinal(
        features.select("feature_id", "catalog_position"), [F.col("catalog_position"), F.col("feature_id")]
    ).select(F.lit("feature").alias("kind"), F.col("feature_id").alias("id"), "idx")
    return acc.unionByName(feat)


# Widest catalog exported as one column per feature.
WIDE_COLUMN_LIMIT = 2_000


def interaction_matrix_wide(interactions: DataFrame, current: DataFrame, features: DataFrame,
                            max_columns: int = WIDE_COLUMN_LIMIT) -> DataFrame:
    """The interaction matrix as one row per current account and one score
    column per catalog feature (in catalog order), zero where the account
    has no interaction.

    Only for bounded catalogs: the column list is read from the catalog
    after a count check, and given to ``pivot`` so Spark needs no extra job
    to find the values. The pivot is a single hash aggregation by account.
    """
    n = features.count()
    if n > max_columns:
        raise ValueError(f"{n} catalog features exceed the {max_columns}-column limit of the wide export")
    ids = [r["feature_id"] for r in features.select("feature_id", "catalog_position")
           .orderBy("catalog_position", "feature_id").collect()]
    wide = interactions.groupBy("account_id").pivot("feature_id", ids).agg(F.first("score"))
    return current.select("account_id").join(wide, "account_id", "left").fillna(0.0, subset=ids)


# Reference SQL (DuckDB dialect) over the raw input tables. The common table
# expressions restate the clean-usage and interaction rules so each query's
# SQL below is self-contained.
CURRENT_ACCOUNTS_CTE = """current_accounts AS (
    SELECT account_id, signup_date, lower(trim(plan_tier)) AS plan_tier, contract_type,
           team_size, mrr, tenure_days, lower(trim(industry)) AS industry,
           churn_probability, snapshot_at
    FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY snapshot_at DESC) AS rn
          FROM accounts)
    WHERE rn = 1)"""

CLEAN_USAGE_CTE = """clean_usage AS (
    SELECT DISTINCT usage_id, account_id, feature_id, usage_date, usage_count, ingested_at
    FROM feature_usage
    WHERE account_id IN (SELECT account_id FROM accounts)
      AND feature_id IN (SELECT feature_id FROM features)
      AND usage_count IS NOT NULL AND usage_count >= 0)"""

INTERACTIONS_CTE = """interactions AS (
    SELECT account_id, feature_id, ln(1 + sum(usage_count)) AS score
    FROM clean_usage
    WHERE usage_date >= DATE '2024-12-31' - INTERVAL 90 DAY
    GROUP BY account_id, feature_id
    HAVING sum(usage_count) > 0)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


BASE_CTES = (CURRENT_ACCOUNTS_CTE, CLEAN_USAGE_CTE, INTERACTIONS_CTE)

CURRENT_ACCOUNTS_SQL = with_ctes(CURRENT_ACCOUNTS_CTE) + "SELECT * FROM current_accounts"

CLEAN_USAGE_SQL = with_ctes(CLEAN_USAGE_CTE) + "SELECT * FROM clean_usage"

RECENT_USAGE_SQL = with_ctes(CLEAN_USAGE_CTE) + (
    "SELECT * FROM clean_usage WHERE usage_date >= DATE '2024-12-31' - INTERVAL 90 DAY"
)

INTERACTIONS_SQL = with_ctes(*BASE_CTES) + "SELECT * FROM interactions"

PARSED_FEATURES_SQL = """
SELECT feature_id, feature_name, category, complexity_tier, plan_required, avg_adoption_rate,
       churn_reduction_score, list_filter(parts, lambda x, i: list_position(parts, x) = i) AS tags,
       catalog_position
FROM (SELECT *, list_filter(list_transform(string_split(coalesce(tags, ''), '|'),
                                           lambda x: trim(x)), lambda x: x <> '') AS parts
      FROM features)
"""

FIRST_ADOPTION_SQL = with_ctes(CLEAN_USAGE_CTE) + """
SELECT account_id, feature_id, min(usage_date) AS first_date
FROM clean_usage GROUP BY account_id, feature_id
"""

USAGE_PROFILE_SQL = with_ctes(CURRENT_ACCOUNTS_CTE, CLEAN_USAGE_CTE) + """
SELECT (SELECT count(*) FROM clean_usage) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT account_id, feature_id FROM clean_usage)) AS n_pairs,
       1 - (SELECT count(*) FROM (SELECT DISTINCT account_id, feature_id FROM clean_usage))
           / ((SELECT count(*) FROM current_accounts) * (SELECT count(*) FROM features)) AS sparsity,
       (SELECT avg(churn_probability) FROM current_accounts) AS mean_churn
"""

FEATURE_ADOPTION_CTE = """feature_adoption AS (
    SELECT f.feature_id, f.catalog_position, count(i.account_id) AS adopters,
           count(i.account_id) / (SELECT count(*) FROM current_accounts) AS adoption_rate
    FROM features f LEFT JOIN interactions i USING (feature_id)
    GROUP BY f.feature_id, f.catalog_position)"""

FEATURE_ADOPTION_SQL = with_ctes(*BASE_CTES, FEATURE_ADOPTION_CTE) + (
    "SELECT feature_id, adopters, adoption_rate FROM feature_adoption"
)

MATRIX_PROFILE_SQL = with_ctes(*BASE_CTES, FEATURE_ADOPTION_CTE) + """
SELECT (SELECT count(*) FROM current_accounts) AS n_accounts,
       (SELECT count(*) FROM features) AS n_features,
       100 * (1 - (SELECT count(*) FROM interactions)
              / ((SELECT count(*) FROM current_accounts) * (SELECT count(*) FROM features))) AS pct_zero,
       (SELECT feature_id FROM feature_adoption ORDER BY adoption_rate DESC, catalog_position LIMIT 1) AS most_adopted,
       (SELECT feature_id FROM feature_adoption ORDER BY adoption_rate ASC, catalog_position LIMIT 1) AS least_adopted
"""

PLAN_POPULARITY_CTE = """plan_popularity AS (
    SELECT p.plan_tier, f.feature_id, count(a.account_id) AS adopters,
           count(a.account_id) / p.n AS popularity
    FROM (SELECT plan_tier, count(*) AS n FROM current_accounts GROUP BY plan_tier) p
    CROSS JOIN features f
    LEFT JOIN (SELECT i.feature_id, c.plan_tier, i.account_id
               FROM interactions i JOIN current_accounts c USING (account_id)) a
      ON a.plan_tier = p.plan_tier AND a.feature_id = f.feature_id
    GROUP BY p.plan_tier, f.feature_id, p.n)"""

PLAN_POPULARITY_SQL = with_ctes(*BASE_CTES, PLAN_POPULARITY_CTE) + "SELECT * FROM plan_popularity"

ROUTE_ACCOUNTS_CTE = """route_accounts AS (
    SELECT c.account_id, coalesce(n.n_items, 0) AS n_items,
           (c.tenure_days < 30 OR coalesce(n.n_items, 0) < 3) AS cold
    FROM current_accounts c
    LEFT JOIN (SELECT account_id, count(*) AS n_items FROM interactions GROUP BY account_id) n
    USING (account_id))"""

ROUTE_ACCOUNTS_SQL = with_ctes(*BASE_CTES, ROUTE_ACCOUNTS_CTE) + "SELECT * FROM route_accounts"

INDEX_IDS_SQL = with_ctes(CURRENT_ACCOUNTS_CTE) + """
SELECT 'account' AS kind, CAST(account_id AS VARCHAR) AS id,
       row_number() OVER (ORDER BY account_id) - 1 AS idx
FROM current_accounts
UNION ALL
SELECT 'feature', feature_id, row_number() OVER (ORDER BY catalog_position, feature_id) - 1
FROM features
"""


# Sketch precision of the reach estimate: 2^12 registers give a relative
# standard error near 1.6%, and small counts are held exactly in the sketch's
# list mode.
REACH_SKETCH_LG_K = 12


def reach_sketches(clean_usage: DataFrame, lg_k: int = REACH_SKETCH_LG_K) -> DataFrame:
    """One mergeable HyperLogLog sketch of adopting accounts per feature and
    month. Sketches are built map-side and merged in the shuffle, so the
    exchange carries sketches, not account ids; stored sketches of earlier
    months can be unioned with new ones without rescanning the log."""
    month = F.trunc("usage_date", "month").cast("date")
    return clean_usage.groupBy("feature_id", month.alias("month")).agg(
        F.hll_sketch_agg(F.col("account_id"), lg_k).alias("sketch")
    )


def approx_feature_reach(clean_usage: DataFrame, lg_k: int = REACH_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct accounts per feature and month with usage."""
    return reach_sketches(clean_usage, lg_k).select(
        "feature_id", "month", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("reach")
    )

# All current accounts crossed with the catalog, zero-filled, then pivoted:
# DuckDB orders the pivoted columns by feature id.
INTERACTION_MATRIX_WIDE_SQL = with_ctes(*BASE_CTES) + """,
grid AS (
    SELECT a.account_id, f.feature_id, coalesce(i.score, 0.0) AS score
    FROM current_accounts a CROSS JOIN features f
    LEFT JOIN interactions i ON i.account_id = a.account_id AND i.feature_id = f.feature_id)
PIVOT grid ON feature_id USING first(score) GROUP BY account_id
"""
