"""Candidate retrieval: blocked top-n scoring of factor models, the merged
candidate pool and its fallbacks.

Account-by-feature scores are never materialised as rows and never
shuffled. Accounts stream through ``mapInPandas`` in Arrow batches; each
batch is multiplied with the (checked-size) feature matrix in NumPy, seen
features are masked, and only each account's top n leave the task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.session import ship_package

from uptake.functions.frames import BROADCAST_ROW_LIMIT, bounded_broadcast
from uptake.operators.accounts import plan_rank
from uptake.operators.experiments import unseen_catalog

# Upper bound on feature-matrix cells (features x dimensions) shipped to every
# task; the catalog is a fixed-size dimension, so this is never reached by
# design, and crossing it is an error rather than a silent slowdown.
FEATURE_MATRIX_CELL_LIMIT = 50_000_000


def feature_matrix(feature_vectors: DataFrame, features: DataFrame, dim: int,
                   with_bias: bool = False) -> dict:
    """Collect the feature-side parameters in catalog order (size-checked).

    Features without a vector get zeros, so every catalog feature is scored.
    """
    cols = [F.col("feature_id"), F.col("catalog_position"), F.col("vector")]
    if with_bias:
        cols.append(F.coalesce(F.col("bias"), F.lit(0.0)).alias("bias"))
    joined = features.select("feature_id", "catalog_position").join(
        feature_vectors, "feature_id", "left"
    ).select(*cols)
    most = FEATURE_MATRIX_CELL_LIMIT // max(dim, 1)
    pdf = joined.orderBy("catalog_position", "feature_id").limit(most + 1).toPandas()
    if len(pdf) > most:
        raise ValueError(f"a matrix of over {most} features x {dim} is too large to ship to every task")
    mat = np.zeros((len(pdf), dim), dtype=np.float64)
    for i, v in enumerate(pdf["vector"]):
        if v is not None:
            mat[i, :] = np.asarray(v, dtype=np.float64)
    return {
        "ids": pdf["feature_id"].to_numpy(dtype=object),
        "matrix": mat,
        "bias": pdf["bias"].to_numpy(dtype=np.float64) if with_bias else np.zeros(len(pdf)),
    }


def _round_half_up(x: np.ndarray, places: int | None) -> np.ndarray:
    if places is None:
        return x
    scale = 10.0 ** places
    return np.sign(x) * np.floor(np.abs(x) * scale + 0.5 + 1e-9) / scale


# Accounts that a task scores against the catalog at once.
ACCOUNTS_AT_ONCE = 1024


def _slices(batches):
    """The rows of ``batches`` in frames of bounded size, whatever a batch holds."""
    for batch in batches:
        for start in range(0, len(batch), ACCOUNTS_AT_ONCE):
            yield batch[start:start + ACCOUNTS_AT_ONCE]


def _stack(vectors: pd.Series, dim: int) -> np.ndarray:
    out = np.zeros((len(vectors), dim), dtype=np.float64)
    for i, v in enumerate(vectors):
        if v is not None and len(v):
            out[i, :] = np.asarray(v, dtype=np.float64)
    return out


def top_n_per_account(account_rows: DataFrame, fmat: dict, dim: int, n: int,
                      round_to: int | None = None) -> DataFrame:
    """Top-n unseen features per account by dot product plus biases.

    ``account_rows`` has account_id, vector (may be null), bias (may be null)
    and _used (array of used feature ids, may be null). Ties go to the lower
    catalog position because the matrix is in catalog order and the sort is
    stable.
    """
    spark = account_rows.sparkSession
    shared = spark.sparkContext.broadcast(fmat)

    def score(batches):
        f = shared.value
        ids, mat, fbias = f["ids"], f["matrix"], f["bias"]
        pos = {fid: j for j, fid in enumerate(ids)}
        for pdf in _slices(batches):
            a = _stack(pdf["vector"], dim)
            abias = pdf["bias"].fillna(0.0).to_numpy(dtype=np.float64)
            s = _round_half_up(a @ mat.T + abias[:, None] + fbias[None, :], round_to)
            valid = np.ones_like(s, dtype=bool)
            for i, used in enumerate(pdf["_used"]):
                if used is not None and len(used):
                    cols = [pos[u] for u in used if u in pos]
                    valid[i, cols] = False
            keyed = np.where(valid, -s, np.inf)
            order = np.argsort(keyed, axis=1, kind="stable")[:, :n]
            take_valid = np.take_along_axis(valid, order, axis=1)
            rows, ranks = np.nonzero(take_valid)
            cols = order[rows, ranks]
            yield pd.DataFrame(
                {
                    "account_id": pdf["account_id"].to_numpy()[rows],
                    "feature_id": ids[cols],
                    "score": s[rows, cols],
                    "rank": (ranks + 1).astype(np.int32),
                }
            )

    schema = T.StructType(
        [
            T.StructField("account_id", T.LongType()),
            T.StructField("feature_id", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("rank", T.IntegerType()),
        ]
    )
    ship_package(account_rows.sparkSession)
    return account_rows.select("account_id", "vector", "bias", "_used").mapInPandas(score, schema)


def account_rows_for_scoring(current: DataFrame, account_vectors: DataFrame, seen: DataFrame) -> DataFrame:
    """Current accounts with their vector, bias and set of used features."""
    used = seen.groupBy("account_id").agg(F.collect_set("feature_id").alias("_used"))
    vec = account_vectors.select(
        "account_id", "vector",
        (F.col("bias") if "bias" in account_vectors.columns else F.lit(0.0)).alias("bias"),
    )
    return current.select("account_id").join(vec, "account_id", "left").join(used, "account_id", "left")


def factor_candidates(current: DataFrame, features: DataFrame, account_vectors: DataFrame,
                      feature_vectors: DataFrame, train: DataFrame, n: int = 50, dim: int = 8,
                      round_to: int | None = None, with_bias: bool = False) -> DataFrame:
    """Each current account's top n unseen features by vector score.

    Used for both retrieval models: dot product of factors (ALS) or dot
    product plus biases (hybrid). Accounts without a vector score 0 for all
    features and keep catalog order.
    """
    fmat = feature_matrix(feature_vectors, features, dim, with_bias)
    rows = account_rows_for_scoring(current, account_vectors, train)
    return top_n_per_account(rows, fmat, dim, n, round_to)


def _listed_pairs(als: DataFrame, hybrid: DataFrame, train: DataFrame, pool: DataFrame | None = None) -> DataFrame:
    """Each unseen pair of the two lists with its score and rank in both, and its
    rank in ``pool``.

    The lists, the used features and the pool are shuffled together, once and by
    account, so that what follows for each account needs no further shuffle.
    """
    keys = ["account_id", "feature_id"]

    def part(rows: DataFrame, source: int, score: Column, rank: Column) -> DataFrame:
        return rows.select(*keys, F.lit(source).alias("_source"), score.cast("double").alias("_score"),
                           rank.cast("int").alias("_rank"))

    floored, nothing = F.greatest(F.col("score"), F.lit(0.0)), F.lit(None)
    rows = part(train, 0, nothing, nothing).unionByName(part(als, 1, floored, F.col("rank"))).unionByName(
        part(hybrid, 2, floored, F.col("rank")))
    if pool is not None:
        rows = rows.unionByName(part(pool, 3, nothing, F.col("rank")))

    def of(source: int, column: str) -> Column:
        return F.max(F.when(F.col("_source") == source, F.col(column)))

    return rows.repartition("account_id").groupBy(*keys).agg(
        F.min("_source").alias("_first"), of(1, "_score").alias("als_score"), of(1, "_rank").alias("_als_rank"),
        of(2, "_score").alias("hybrid_score"), of(2, "_rank").alias("_hyb_rank"), of(3, "_rank").alias("default_rank"),
    ).where(F.col("_first").isin(1, 2)).drop("_first")


def _best_listed(pairs: DataFrame, features: DataFrame, k: int) -> DataFrame:
    """The k best of an account's pairs by the larger of their two scores."""
    pos = bounded_broadcast(features.select("feature_id", "catalog_position"))
    scored = pairs.join(pos, "feature_id", "left").fillna(0.0, ["als_score", "hybrid_score"]).withColumn(
        "candidate_score", F.greatest("als_score", "hybrid_score"))
    w = Window.partitionBy("account_id").orderBy(
        F.col("candidate_score").desc(),
        F.col("_als_rank").asc_nulls_last(),
        F.col("_hyb_rank").asc_nulls_last(),
        F.col("catalog_position"),
    )
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("account_id", "feature_id", "als_score", "hybrid_score", "candidate_score",
                F.col("rank").cast("int").alias("rank"), "default_rank")
    )


def merge_candidates(als: DataFrame, hybrid: DataFrame, train: DataFrame, features: DataFrame,
                     k: int = 50) -> DataFrame:
    """One de-duplicated pool of at most k unseen features per account.

    Source scores are floored at 0 and 0 when absent; candidate_score is the
    larger; ties go to ALS rank, then hybrid rank (absent last), then catalog
    order.
    """
    return _best_listed(_listed_pairs(als, hybrid, train), features, k).drop("default_rank")


def plan_includes(pairs: DataFrame, current: DataFrame, features: DataFrame) -> DataFrame:
    """The (account, feature) pairs whose feature is part of the account's plan."""
    required = bounded_broadcast(features.select("feature_id", plan_rank("plan_required").alias("_required")))
    return pairs.join(current.select("account_id", plan_rank("plan_tier").alias("_plan")), "account_id").join(
        required, "feature_id").where(F.col("_plan") >= F.col("_required")).drop("_plan", "_required")


def plan_eligible_pool(als: DataFrame, hybrid: DataFrame, pool: DataFrame, train: DataFrame, current: DataFrame,
                       features: DataFrame, k: int = 50) -> DataFrame:
    """The merged pool of features that the account's plan includes, with each
    pair's rank in the default ``pool`` (null outside it)."""
    return _best_listed(plan_includes(_listed_pairs(als, hybrid, train, pool), current, features), features, k)


def pool_profile(pool: DataFrame, current: DataFrame, threshold: int = 10) -> DataFrame:
    """Mean pool size over all current accounts and the count below threshold."""
    sizes = pool.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"))
    per = current.select("account_id").join(sizes, "account_id", "left").fillna(0, ["_n"])
    return per.agg(
        F.avg(F.col("_n").cast("double")).alias("mean_pool_size"),
        F.count_if(F.col("_n") < threshold).alias("thin_accounts"),
    )


def fill_empty_pools(pool: DataFrame, current: DataFrame, features: DataFrame, train: DataFrame) -> DataFrame:
    """Pool rows unchanged, plus every unused catalog feature (zero scores,
    catalog order) for current accounts without any pool row."""
    empty = current.select("account_id").join(pool.select("account_id").distinct(), "account_id", "left_anti")
    fallback = unseen_catalog(empty, train, features)
    w = Window.partitionBy("account_id").orderBy("catalog_position", "feature_id")
    fallback = fallback.select(
        "account_id", "feature_id",
        F.lit(0.0).alias("als_score"), F.lit(0.0).alias("hybrid_score"), F.lit(0.0).alias("candidate_score"),
        F.row_number().over(w).cast("int").alias("rank"),
    )
    return pool.select("account_id", "feature_id", "als_score", "hybrid_score", "candidate_score", "rank").unionByName(fallback)


def entity_vectors(token_matrix: DataFrame, token_params: DataFrame, kind: str) -> DataFrame:
    """Weighted sums of token embeddings and biases per entity of ``kind``.

    ``token_params`` has (token, embedding, bias) and optionally kind. An entity's
    own token is joined by its id. The tokens that entities share are few, and a
    single one may belong to a third of them, so they are sent to every task as a
    matrix instead: no row is joined on a shared token, and no embedding but an
    entity's own is shuffled.
    """
    params = token_params
    if "kind" in params.columns:
        params = params.where(F.col("kind") == kind)
    rows = token_matrix.where(F.col("kind") == kind)
    side = rows.where(F.col("token") != F.col("id"))
    shared = params.join(side.select("token").distinct(), "token", "left_semi").select("token", "embedding", "bias").limit(
        BROADCAST_ROW_LIMIT + 1).toPandas()
    if len(shared) > BROADCAST_ROW_LIMIT:
        raise ValueError(f"over {BROADCAST_ROW_LIMIT} shared tokens are too many to send to every task")
    table = rows.sparkSession.sparkContext.broadcast(
        {t: np.append(np.asarray(e, dtype=np.float64), b) for t, e, b in zip(shared["token"], shared["embedding"], shared["bias"])})
    own = F.col("token") == F.col("id")
    entities = rows.groupBy("id").agg(
        F.max(F.when(own, F.col("weight"))).alias("_own"),
        F.array_sort(F.collect_list(F.when(~own, F.struct("token", "weight")))).alias("_side"),
    ).join(params.select(F.col("token").alias("id"), "embedding", "bias"), "id", "left")

    def add_up(batches):
        for batch in _slices(batches):
            vectors, biases = [], []
            for weight, side, embedding, bias in zip(batch["_own"], batch["_side"], batch["embedding"], batch["bias"]):
                parts = [t["weight"] * table.value[t["token"]] for t in side if t["token"] in table.value]
                if embedding is not None and weight == weight:
                    parts.append(weight * np.append(np.asarray(embedding, dtype=np.float64), bias))
                total = np.sum(parts, axis=0) if parts else None
                vectors.append(None if total is None else total[:-1])
                biases.append(0.0 if total is None else total[-1])
            yield pd.DataFrame({"id": batch["id"], "vector": vectors, "bias": biases})

    ship_package(rows.sparkSession)
    return entities.mapInPandas(add_up, "id string, vector array<double>, bias double")


def feature_audience(query_features: DataFrame, account_vectors: DataFrame, feature_vectors: DataFrame,
                     interactions: DataFrame, current: DataFrame, features: DataFrame, n: int = 100,
                     dim: int = 8, round_to: int | None = 6) -> tuple[DataFrame, DataFrame]:
    """Per queried feature, the n current accounts not using it with the
    highest score (dot product plus biases), ties to the lower account id.

    Accounts stream through in Arrow batches; each batch scores all queried
    features at once and emits only its own top n per feature, so a feature's
    final ranking window sees n rows per batch, never all accounts. Returns
    (result, rejects) where rejects are query ids outside the catalog.
    """
    if not 1 <= n <= 500:
        raise ValueError("n must be within 1..500")
    q = query_features.select("feature_id").distinct()
    rejects = q.join(features.select("feature_id"), "feature_id", "left_anti").withColumn(
        "reason", F.lit("unknown_feature")
    )
    wanted = features.join(q, "feature_id", "left_semi")
    fmat = feature_matrix(feature_vectors, wanted, dim, with_bias=True)
    rows = account_rows_for_scoring(current, account_vectors, interactions)
    shared = rows.sparkSession.sparkContext.broadcast(fmat)

    def score(batches):
        f = shared.value
        ids, mat, fbias = f["ids"], f["matrix"], f["bias"]
        pos = {fid: j for j, fid in enumerate(ids)}
        for pdf in batches:
            if pdf.empty or len(ids) == 0:
                continue
            pdf = pdf.sort_values("account_id", kind="stable")
            a = _stack(pdf["vector"], dim)
            abias = pdf["bias"].fillna(0.0).to_numpy(dtype=np.float64)
            s = _round_half_up(a @ mat.T + abias[:, None] + fbias[None, :], round_to)
            valid = np.ones_like(s, dtype=bool)
            for i, used in enumerate(pdf["_used"]):
                if used is not None and len(used):
                    cols = [pos[u] for u in used if u in pos]
                    valid[i, cols] = False
            keyed = np.where(valid, -s, np.inf)
            order = np.argsort(keyed, axis=0, kind="stable")[:n, :]
            ok = np.take_along_axis(valid, order, axis=0)
            ranks, cols = np.nonzero(ok)
            rws = order[ranks, cols]
            yield pd.DataFrame(
                {
                    "feature_id": ids[cols],
                    "account_id": pdf["account_id"].to_numpy()[rws],
                    "predicted_score": s[rws, cols],
                }
            )

    schema = T.StructType(
        [
            T.StructField("feature_id", T.StringType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("predicted_score", T.DoubleType()),
        ]
    )
    ship_package(rows.sparkSession)
    local = rows.select("account_id", "vector", "bias", "_used").mapInPandas(score, schema)
    w = Window.partitionBy("feature_id").orderBy(F.col("predicted_score").desc(), F.col("account_id"))
    top = local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    out = top.join(current.select("account_id", "plan_tier", "churn_probability"), "account_id").select(
        "feature_id", F.col("rank").cast("int").alias("rank"), "account_id", "predicted_score",
        "plan_tier", "churn_probability",
    )
    return out, rejects
