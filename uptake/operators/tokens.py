"""Side tokens of accounts and features for the hybrid model, tag TF-IDF and
the indexed entity-by-token matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.frames import attach_totals, bounded_broadcast, global_ordinal
from uptake.operators.accounts import SEGMENTS_CTE
from uptake.operators.usage import CURRENT_ACCOUNTS_CTE, with_ctes

TAG_VOCABULARY_SIZE = 20
# A term is a maximal run of letters, digits, underscores or hyphens.
TERM_PATTERN = r"[\p{L}\p{N}_-]+"

# Churn-reduction bands of a feature: low below 0.30, med below 0.45, else high.
CHURN_REDUCTION_LOW_BELOW = 0.30
CHURN_REDUCTION_MED_BELOW = 0.45


def account_tokens(segmented: DataFrame) -> DataFrame:
    """Six categorical tokens per account, weight 1 (industry is not one)."""
    named = [
        ("plan_tier", "plan_tier"),
        ("contract_type", "contract_type"),
        ("tenure_bucket", "tenure_band"),
        ("team_size_bucket", "team_band"),
        ("churn_risk_tier", "risk_tier"),
        ("mrr_bucket", "revenue_band"),
    ]
    tokens = F.array(*[F.concat(F.lit(f"{name}:"), F.col(col)) for name, col in named])
    return segmented.select("account_id", F.explode(tokens).alias("token")).withColumn(
        "weight", F.lit(1.0)
    )


def tag_tfidf(features: DataFrame, max_terms: int = TAG_VOCABULARY_SIZE) -> DataFrame:
    """TF-IDF of tag terms over a vocabulary of the most frequent terms.

    idf = ln((1 + N) / (1 + df)) + 1; weights are L2-normalised per feature
    over vocabulary terms. The vocabulary is a small top-k of terms, then a
    checked broadcast.
    """
    doc = F.lower(F.regexp_replace(F.coalesce(F.col("tags"), F.lit("")), r"\|", " "))
    occurrences = features.select(
        "feature_id", F.explode(F.regexp_extract_all(doc, F.lit(f"({TERM_PATTERN})"), 1)).alias("term")
    )
    tf = occurrences.groupBy("feature_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    term_stats = tf.groupBy("term").agg(F.sum("tf").alias("_occ"), F.count(F.lit(1)).alias("_df"))
    vocab = term_stats.orderBy(F.col("_occ").desc(), F.col("term")).limit(max_terms)
    n_docs = features.agg(F.count(F.lit(1)).alias("_N"))
    weighted = attach_totals(tf.join(bounded_broadcast(vocab), "term"), n_docs).withColumn(
        "_w", F.col("tf") * (F.log((1 + F.col("_N")) / (1 + F.col("_df"))) + 1)
    )
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("feature_id")))
    return weighted.select(
        "feature_id", F.concat(F.lit("tag:"), F.col("term")).alias("token"), (F.col("_w") / norm).alias("weight")
    ).where(F.col("weight") > 0)


def churn_reduction_band(col):
    return (
        F.when(col < CHURN_REDUCTION_LOW_BELOW, F.lit("low"))
        .when(col < CHURN_REDUCTION_MED_BELOW, F.lit("med"))
        .otherwise(F.lit("high"))
    )


def feature_tokens(features: DataFrame, max_terms: int = TAG_VOCABULARY_SIZE) -> DataFrame:
    """Category, complexity, required plan and churn-reduction band tokens
    (weight 1) plus the feature's weighted tag tokens."""
    cats = F.array(
        F.concat(F.lit("category:"), F.col("category")),
        F.concat(F.lit("complexity_tier:"), F.col("complexity_tier")),
        F.concat(F.lit("plan_required:"), F.col("plan_required")),
        F.concat(F.lit("churn_reduction:"), churn_reduction_band(F.col("churn_reduction_score"))),
    )
    base = features.select("feature_id", F.explode(cats).alias("token")).withColumn("weight", F.lit(1.0))
    return base.unionByName(tag_tfidf(features, max_terms))


def token_matrix(account_toks: DataFrame, feature_toks: DataFrame, current: DataFrame,
                 features: DataFrame) -> DataFrame:
    """Indexed (kind, id, token, token_idx, weight) rows.

    Each entity also gets its identity token (its id as text, weight 1).
    Per kind, identity tokens take the first indexes in entity order, then the
    other distinct tokens follow in ascending text order.
    """
    def one_kind(kind, toks, entities, id_col, order_cols):
        ident = global_ordinal(entities, order_cols, "_eidx").select(
            F.col(id_col).cast("string").alias("id"),
            F.col(id_col).cast("string").alias("token"),
            F.col("_eidx").alias("token_idx"),
            F.lit(1.0).alias("weight"),
        )
        n_ent = entities.agg(F.count(F.lit(1)).alias("_n_ent"))
        side = toks.select(F.col(id_col).cast("string").alias("id"), "token", "weight")
        distinct = global_ordinal(side.select("token").distinct(), [F.col("token")], "_tidx")
        indexed = attach_totals(distinct, n_ent).select(
            "token", (F.col("_tidx") + F.col("_n_ent")).alias("token_idx")
        )
        side = side.join(indexed, "token").select("id", "token", "token_idx", "weight")
        return ident.unionByName(side).withColumn("kind", F.lit(kind))

    acc = one_kind("account", account_toks, current.select("account_id"), "account_id", [F.col("account_id")])
    feat = one_kind(
        "feature", feature_toks, features.select("feature_id", "catalog_position"), "feature_id",
        [F.col("catalog_position"), F.col("feature_id")],
    )
    return acc.unionByName(feat).select("kind", "id", "token", F.col("token_idx").cast("bigint"), "weight")


ACCOUNT_TOKENS_CTE = """account_tokens AS (
    SELECT account_id, token, 1.0 AS weight FROM (
      SELECT s.account_id, unnest([
        'plan_tier:' || c.plan_tier, 'contract_type:' || c.contract_type,
        'tenure_bucket:' || s.tenure_band, 'team_size_bucket:' || s.team_band,
        'churn_risk_tier:' || s.risk_tier, 'mrr_bucket:' || s.revenue_band]) AS token
      FROM segments s JOIN current_accounts c USING (account_id)))"""

TAG_TFIDF_CTE = """tf AS (
    SELECT feature_id, term, count(*) AS tf FROM (
      SELECT feature_id, unnest(regexp_extract_all(lower(replace(coalesce(tags, ''), '|', ' ')),
                                                   '[\\p{L}\\p{N}_-]+')) AS term
      FROM features)
    GROUP BY feature_id, term),
vocab AS (
    SELECT term, count(*) AS df FROM tf GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 20),
tag_tfidf AS (
    SELECT feature_id, 'tag:' || term AS token, w / sqrt(sum(w * w) OVER (PARTITION BY feature_id)) AS weight
    FROM (SELECT tf.feature_id, tf.term,
                 tf.tf * (ln((1 + (SELECT count(*) FROM features)) / (1 + v.df)) + 1) AS w
          FROM tf JOIN vocab v USING (term)))"""

FEATURE_TOKENS_CTE = """feature_tokens AS (
    SELECT feature_id, token, 1.0 AS weight FROM (
      SELECT feature_id, unnest(['category:' || category, 'complexity_tier:' || complexity_tier,
        'plan_required:' || plan_required,
        'churn_reduction:' || CASE WHEN churn_reduction_score < 0.30 THEN 'low'
                                   WHEN churn_reduction_score < 0.45 THEN 'med' ELSE 'high' END]) AS token
      FROM features)
    UNION ALL SELECT feature_id, token, weight FROM tag_tfidf WHERE weight > 0)"""

TOKEN_MATRIX_CTE = """token_matrix AS (
    SELECT 'account' AS kind, CAST(account_id AS VARCHAR) AS id, CAST(account_id AS VARCHAR) AS token,
           row_number() OVER (ORDER BY account_id) - 1 AS token_idx, 1.0 AS weight
    FROM current_accounts
    UNION ALL
    SELECT 'account', CAST(t.account_id AS VARCHAR), t.token,
           (SELECT count(*) FROM current_accounts) + d.r, t.weight
    FROM account_tokens t
    JOIN (SELECT token, row_number() OVER (ORDER BY token) - 1 AS r
          FROM (SELECT DISTINCT token FROM account_tokens)) d USING (token)
    UNION ALL
    SELECT 'feature', feature_id, feature_id,
           row_number() OVER (ORDER BY catalog_position, feature_id) - 1, 1.0
    FROM features
    UNION ALL
    SELECT 'feature', t.feature_id, t.token, (SELECT count(*) FROM features) + d.r, t.weight
    FROM feature_tokens t
    JOIN (SELECT token, row_number() OVER (ORDER BY token) - 1 AS r
          FROM (SELECT DISTINCT token FROM feature_tokens)) d USING (token))"""

TOKEN_CTES = (CURRENT_ACCOUNTS_CTE, SEGMENTS_CTE, ACCOUNT_TOKENS_CTE, TAG_TFIDF_CTE,
              FEATURE_TOKENS_CTE, TOKEN_MATRIX_CTE)

ACCOUNT_TOKENS_SQL = with_ctes(CURRENT_ACCOUNTS_CTE, SEGMENTS_CTE, ACCOUNT_TOKENS_CTE) + "SELECT * FROM account_tokens"
TAG_TFIDF_SQL = with_ctes(TAG_TFIDF_CTE) + "SELECT * FROM tag_tfidf WHERE weight > 0"
FEATURE_TOKENS_SQL = with_ctes(TAG_TFIDF_CTE, FEATURE_TOKENS_CTE) + "SELECT * FROM feature_tokens"
TOKEN_MATRIX_SQL = with_ctes(*TOKEN_CTES) + "SELECT * FROM token_matrix"
