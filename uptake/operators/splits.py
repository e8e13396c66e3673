"""Temporal hold-out splits and reproducible account splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.columns import uniform_hash
from uptake.functions.frames import attach_totals, global_ordinal
from uptake.operators.usage import BASE_CTES, CLEAN_USAGE_CTE, with_ctes

HOLDOUT_FRACTION = 0.2


def temporal_holdout(first_adoption: DataFrame, fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    """Each account's latest max(1, ceil(fraction * n)) adoptions.

    The window is per account and an account's rows are bounded by the
    catalog size, so no partition grows with the log.
    """
    w = Window.partitionBy("account_id")
    ordered = w.orderBy(F.col("first_date").desc(), F.col("feature_id").desc())
    return (
        first_adoption.withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("_pos", F.row_number().over(ordered))
        .where(F.col("_pos") <= F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(fraction))))
        .select("account_id", "feature_id", "first_date")
    )


def split_interactions(interactions: DataFrame, holdout: DataFrame) -> DataFrame:
    """Train: interactions not held out. Test: held-out pairs with their
    score, or 1.0 when they have no recent interaction."""
    held = holdout.select("account_id", "feature_id", F.lit(True).alias("_held"))
    marked = interactions.join(held, ["account_id", "feature_id"], "full_outer")
    return marked.select(
        "account_id",
        "feature_id",
        F.when(F.col("_held"), F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.coalesce(F.col("score"), F.lit(1.0)).alias("score"),
    )


def train_of(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train").select("account_id", "feature_id", "score")


def test_of(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test").select("account_id", "feature_id", "score")


def ground_truth(holdout: DataFrame) -> DataFrame:
    """Held-out feature list per account, oldest first (bounded by the catalog)."""
    return holdout.groupBy("account_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("first_date", "feature_id"))), lambda s: s["feature_id"]
        ).alias("held_out"),
        F.count(F.lit(1)).alias("n_held_out"),
    )


def split_profile(split: DataFrame) -> DataFrame:
    return split.agg(
        F.count_if(F.col("split") == "train").alias("train_pairs"),
        F.count_if(F.col("split") == "test").alias("test_pairs"),
        F.count_distinct(F.when(F.col("split") == "test", F.col("account_id"))).alias("evaluated_accounts"),
    )


def hash_cut(ids: DataFrame, salt: str, share: float, first_label: str, rest_label: str,
             label_col: str, seed: int = 42, least: int = 0) -> DataFrame:
    """Label exactly the first floor(share * n) ids, ``least`` at least, in the
    order of their seeded hash, with ``first_label`` and the rest with
    ``rest_label``.

    The exact cut needs global positions; they come from range partitions and
    per-partition offsets, so no single task sees all ids.
    """
    keyed = ids.select("account_id", uniform_hash(salt, F.col("account_id"), seed).alias("_h"))
    ranked = global_ordinal(keyed, [F.col("_h"), F.col("account_id")], "_pos")
    n = ids.agg(F.count(F.lit(1)).alias("_n"))
    cut = F.greatest(F.lit(least), F.floor(F.col("_n") * F.lit(share)))
    return attach_totals(ranked, n).select(
        "account_id",
        F.when(F.col("_pos") < cut, F.lit(first_label)).otherwise(F.lit(rest_label)).alias(label_col),
    )


def ranker_user_split(train: DataFrame, fit_share: float = 0.8, seed: int = 42) -> DataFrame:
    """Accounts with train rows, split into 'fit' and 'validate' reproducibly."""
    ids = train.select("account_id").distinct()
    return hash_cut(ids, "split", fit_share, "fit", "validate", "role", seed, least=1)


FIRST_ADOPTION_CTE = """first_adoption AS (
    SELECT account_id, feature_id, min(usage_date) AS first_date
    FROM clean_usage GROUP BY account_id, feature_id)"""

HOLDOUT_CTE = """holdout AS (
    SELECT account_id, feature_id, first_date FROM (
      SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY first_date DESC, feature_id DESC) AS pos,
             count(*) OVER (PARTITION BY account_id) AS n
      FROM first_adoption)
    WHERE pos <= greatest(1, ceil(0.2 * n)))"""

SPLIT_CTE = """split AS (
    SELECT account_id, feature_id, 'train' AS split, score FROM interactions
    WHERE (account_id, feature_id) NOT IN (SELECT (account_id, feature_id) FROM holdout)
    UNION ALL
    SELECT h.account_id, h.feature_id, 'test', coalesce(i.score, 1.0)
    FROM holdout h LEFT JOIN interactions i USING (account_id, feature_id))"""

TRAIN_CTE = """train AS (SELECT account_id, feature_id, score FROM split WHERE split = 'train')"""

TRUTH_CTE = """truth AS (
    SELECT account_id, list(feature_id ORDER BY first_date, feature_id) AS held_out,
           count(*) AS n_held_out
    FROM holdout GROUP BY account_id)"""

SPLIT_CTES = BASE_CTES + (FIRST_ADOPTION_CTE, HOLDOUT_CTE, SPLIT_CTE, TRAIN_CTE, TRUTH_CTE)

HASH_SQL = "(CAST(('0x' || substr(md5('42:{salt}:' || {key}), 1, 13)) AS BIGINT) / 4503599627370496.0)"

TEMPORAL_HOLDOUT_SQL = with_ctes(CLEAN_USAGE_CTE, FIRST_ADOPTION_CTE, HOLDOUT_CTE) + "SELECT * FROM holdout"

SPLIT_INTERACTIONS_SQL = with_ctes(*SPLIT_CTES) + "SELECT * FROM split"

GROUND_TRUTH_SQL = with_ctes(*SPLIT_CTES) + "SELECT * FROM truth"

SPLIT_PROFILE_SQL = with_ctes(*SPLIT_CTES) + """
SELECT count(*) FILTER (WHERE split = 'train') AS train_pairs,
       count(*) FILTER (WHERE split = 'test') AS test_pairs,
       count(DISTINCT account_id) FILTER (WHERE split = 'test') AS evaluated_accounts
FROM split
"""

RANKER_USER_SPLIT_SQL = with_ctes(*SPLIT_CTES) + f"""
SELECT account_id, CASE WHEN pos < greatest(1, floor(0.8 * n)) THEN 'fit' ELSE 'validate' END AS role
FROM (SELECT account_id,
             row_number() OVER (ORDER BY {HASH_SQL.format(salt='split', key='CAST(account_id AS VARCHAR)')}, account_id) - 1 AS pos,
             count(*) OVER () AS n
      FROM (SELECT DISTINCT account_id FROM train))
"""
