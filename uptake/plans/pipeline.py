"""The two-stage recommendation pipeline as composable, memoised DataFrames.

``Pipeline`` wires the operators together for one folder of inputs and one
set of model tables: account and feature factor vectors (the collaborative
model), token parameters (the hybrid model), neighbour vectors, and a ranker.
Attributes are DataFrames built on first use. The tables that many branches
share (the base inputs, the candidate pool, the neighbour graph, the
co-adoption and category signals) are checkpointed when first built, so
later plans read them instead of re-planning and recomputing their lineage
in every branch; the rest stay lazy. Nothing is collected except catalog-
sized matrices and vocabularies that the operators size-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.frames import bounded_broadcast
from uptake.operators import accounts as acc
from uptake.operators import cold_start as cs
from uptake.operators import ranking as rk
from uptake.operators import retrieval as rt
from uptake.operators import similarity as sim
from uptake.operators import tokens as tk
from uptake.plans.scoring import Inputs
from uptake.session import cut_lineage

POOL_SIZE = 50
TOP_K = 10
NEIGHBORS = 20


class Pipeline:
    """Retrieval, ranking and cold-start paths over one set of inputs.

    Parameters
    ----------
    inputs: the base tables (current accounts, interactions, train, ...).
    account_factors, feature_factors: (account_id, vector) and
        (feature_id, vector) of the collaborative model.
    token_params: (token, embedding, bias) of the hybrid model, optionally
        with a kind column.
    neighbor_vectors: (account_id, vector) used for the account
        neighbour graph; defaults to the account factors.
    ranker: an object with ``transform(rows) -> rows with score`` such as
        a fitted LambdaRank model or a ``LinearScorer``.
    """

    def __init__(self, inputs: Inputs, account_factors: DataFrame | None = None,
                 feature_factors: DataFrame | None = None, token_params: DataFrame | None = None,
                 ranker=None, neighbor_vectors: DataFrame | None = None, factor_dim: int = 8,
                 token_dim: int = 8, pool_size: int = POOL_SIZE, k: int = TOP_K,
                 history: str = "interactions"):
        self.i = inputs.materialize()
        self.account_factors = account_factors
        self.feature_factors = feature_factors
        self.token_params = token_params
        self.ranker = ranker
        self.neighbor_vectors = neighbor_vectors if neighbor_vectors is not None else account_factors
        self.factor_dim = factor_dim
        self.token_dim = token_dim
        self.pool_size = pool_size
        self.k = k
        self.history = history
        self._memo: dict = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # Side tokens -----------------------------------------------------------
    @property
    def account_tokens(self) -> DataFrame:
        return self._get("account_tokens", lambda: tk.account_tokens(self.i.segments))

    @property
    def feature_tokens(self) -> DataFrame:
        return self._get("feature_tokens", lambda: tk.feature_tokens(self.i.features))

    @property
    def token_matrix(self) -> DataFrame:
        return self._get(
            "token_matrix",
            lambda: cut_lineage(tk.token_matrix(
                self.account_tokens, self.feature_tokens, self.i.current, self.i.features)),
        )

    @property
    def hybrid_account_vectors(self) -> DataFrame:
        return self._get(
            "hybrid_accounts",
            lambda: rt.entity_vectors(self.token_matrix, self.token_params, "account").select(
                F.col("id").cast("bigint").alias("account_id"), "vector", "bias"
            ),
        )

    @property
    def hybrid_feature_vectors(self) -> DataFrame:
        return self._get(
            "hybrid_features",
            lambda: rt.entity_vectors(self.token_matrix, self.token_params, "feature").select(
                F.col("id").alias("feature_id"), "vector", "bias"
            ),
        )

    # Retrieval -------------------------------------------------------------
    @property
    def als_candidates(self) -> DataFrame:
        return self._get(
            "als",
            lambda: rt.factor_candidates(
                self.i.current, self.i.features, self.account_factors, self.feature_factors, self.i.train,
                n=self.pool_size, dim=self.factor_dim,
            ),
        )

    @property
    def hybrid_candidates(self) -> DataFrame:
        return self._get(
            "hybrid",
            lambda: rt.factor_candidates(
                self.i.current, self.i.features, self.hybrid_account_vectors, self.hybrid_feature_vectors,
                self.i.train, n=self.pool_size, dim=self.token_dim, round_to=6, with_bias=True,
            ),
        )

    @property
    def pool(self) -> DataFrame:
        return self._get(
            "pool",
            lambda: cut_lineage(rt.merge_candidates(
                self.als_candidates, self.hybrid_candidates, self.i.train, self.i.features, self.pool_size
            )),
        )

    @property
    def filled_pool(self) -> DataFrame:
        return self._get(
            "filled_pool",
            lambda: rt.fill_empty_pools(self.pool, self.i.current, self.i.features, self.i.train),
        )

    # Similarity signals ----------------------------------------------------
    @property
    def neighbors(self) -> DataFrame:
        return self._get(
            "neighbors",
            lambda: cut_lineage(sim.cosine_neighbors(
                self.neighbor_vectors, self.neighbor_vectors, NEIGHBORS, self.factor_dim, round_to=6
            )),
        )

    @property
    def jaccard(self) -> DataFrame:
        return self._get("jaccard", lambda: sim.feature_jaccard(self.i.train, self.i.features))

    @property
    def category_rates(self) -> DataFrame:
        return self._get("category_rates",
                         lambda: cut_lineage(sim.category_adoption(self.i.train, self.i.features)))

    @property
    def neighbor_rates(self) -> DataFrame:
        return self._get(
            "neighbor_rates", lambda: sim.neighbor_adoption(self.filled_pool, self.neighbors, self.i.train, self.i.features)
        )

    @property
    def pair_signals(self) -> DataFrame:
        return self._get(
            "pair_signals",
            lambda: sim.pair_signals(self.filled_pool, self.i.current, self.i.features, self.category_rates),
        )

    # Ranking ---------------------------------------------------------------
    @property
    def vocabularies(self) -> tuple[list[str], list[str]]:
        return self._get(
            "vocab",
            lambda: (acc._vocabulary(self.i.current, "industry"), acc._vocabulary(self.i.features, "category")),
        )

    def features_for(self, pairs: DataFrame) -> DataFrame:
        """Ranker inputs for any (account, feature, als_score, hybrid_score)
        pairs, with every signal computed for those pairs."""
        industries, categories = self.vocabularies
        rows = sim.with_co_adoption(pairs, self.i.train, self.jaccard, self.i.features)
        rows = sim.with_neighbor_rate(rows, self.neighbors, self.i.train, self.i.features)
        rows = sim.with_pair_signals(rows, self.i.current, self.i.features, self.category_rates)
        return rk.pair_features(rows, self.i.current, self.i.features, industries, categories)

    @property
    def pool_features(self) -> DataFrame:
        return self._get(
            "pool_features",
            lambda: self.features_for(self.filled_pool.select("account_id", "feature_id", "als_score", "hybrid_score")),
        )

    @property
    def scored_pool(self) -> DataFrame:
        return self._get("scored_pool", lambda: self.ranker.transform(self.pool_features))

    @property
    def ranked(self) -> DataFrame:
        return self._get("ranked", lambda: rk.top_k_ranked(self.scored_pool, self.k))

    @property
    def relevance(self) -> DataFrame:
        return self._get("relevance", lambda: rk.normalize_scores(self.scored_pool))

    @property
    def explained(self) -> DataFrame:
        return self._get("explained", lambda: rk.explain_recs(self.ranked, self.i.features))

    # Cold start and routing -----------------------------------------------
    def cold_recs(self, eligible_only: bool = False) -> DataFrame:
        history = self.i.interactions if self.history == "interactions" else self.i.train
        cold = self.i.routes.where(F.col("cold"))
        return cs.cold_start_recs(
            cold, self.i.current, self.i.features, history, self.i.raw.onboarding_lists,
            self.i.popularity, self.k, eligible_only,
        )

    @property
    def recommendations(self) -> DataFrame:
        def build():
            cold = self.cold_recs().select(
                "account_id", "rank", "feature_id", "relevance_score",
                F.lit("onboarding").alias("reason_code"), F.lit(True).alias("cold_start_used"),
            )
            # Only warm accounts are scored: their pool rows are selected
            # before the ranker inputs are built.
            warm_ids = self.i.routes.where(~F.col("cold")).select("account_id")
            warm_pool = self.filled_pool.join(warm_ids, "account_id", "left_semi")
            scored = self.ranker.transform(
                self.features_for(warm_pool.select("account_id", "feature_id", "als_score", "hybrid_score"))
            )
            warm = rk.ranked_recommendations(scored, self.k).select(
                "account_id", "rank", "feature_id", "relevance_score", "reason_code",
                F.lit(False).alias("cold_start_used"),
            )
            return cold.unionByName(warm)
        return self._get("recommendations", build)

    def feed(self, model_version: str, generated_at) -> DataFrame:
        """One nested record per account with recommendations."""
        feat = rk.with_display(self.i.features).select(
            "feature_id", "display_name", "category", "complexity_tier", "cta"
        )
        recs = self.recommendations.join(bounded_broadcast(feat), "feature_id", "left")
        item = F.struct(
            F.col("rank"), F.col("feature_id"), F.col("display_name"), F.col("category"),
            F.col("complexity_tier"), F.col("relevance_score"), F.col("reason_code"), F.col("cta"),
        )
        lists = recs.groupBy("account_id").agg(
            F.array_sort(F.collect_list(item)).alias("recommendations"),
            F.max("cold_start_used").alias("cold_start_used"),
        )
        pool_sizes = self.pool.groupBy("account_id").agg(F.count(F.lit(1)).alias("candidate_pool_size"))
        seg = self.i.segments.select(
            "account_id", "plan_tier", "churn_probability", F.col("risk_tier").alias("churn_risk_tier")
        )
        return (
            lists.join(seg, "account_id")
            .join(pool_sizes, "account_id", "left")
            .select(
                "account_id", "plan_tier", "churn_probability", "churn_risk_tier", "recommendations",
                "cold_start_used",
                F.coalesce(F.col("candidate_pool_size"), F.lit(0)).cast("bigint").alias("candidate_pool_size"),
                F.lit(model_version).alias("model_version"),
                F.lit(generated_at).cast("timestamp").alias("generated_at"),
            )
        )
