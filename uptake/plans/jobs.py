"""The end-to-end stages as Spark jobs, and the model-fitting queries.

Each stage reads its inputs, writes its tables under an output folder and
returns its main table read back from storage, so the next stage (or a lost
executor) starts from written data rather than a long lineage. The output
folder defaults to a fresh folder under the session's shared checkpoint
folder.

Stages: scoring (interactions, id indexes, profile), split (train, test,
truth), retrieval (ALS and hybrid fits, merged pool), ranking (ranking set,
LambdaRank tuning and refit), nightly recommendations, and offline
evaluation. ``rolling_backtest`` reruns split to evaluation at past
cut-off dates; ``model_bundle_roundtrip`` saves and reloads all models.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.frames import attach_totals
from uptake.models import als as als_model
from uptake.models import hybrid as hybrid_model
from uptake.models import lambdarank as lr
from uptake.models.bundle import load_bundle, save_bundle
from uptake.operators import experiments as ex
from uptake.operators import metrics as mt
from uptake.operators import ranking as rk
from uptake.operators import retrieval as rt
from uptake.operators import similarity as sim
from uptake.operators import splits as sp
from uptake.operators import usage as us
from uptake.plans.pipeline import Pipeline
from uptake.plans.scoring import Inputs
from uptake.plans.tuning import tune
from uptake.session import output_path
from uptake.sources import load_table, publish, save_table


# Scoring and split stages ----------------------------------------------------

def build_interactions(inputs: Inputs, out_dir: str) -> dict[str, str]:
    """Quarantine bad usage rows, score recent usage, write id indexes and
    the matrix profile. Returns the written paths."""
    t = inputs.raw
    paths = {n: os.path.join(out_dir, n) for n in ("quarantine", "interactions", "id_index", "matrix_profile")}
    save_table(us.quarantined_usage(t.feature_usage, t.features, t.accounts), paths["quarantine"])
    save_table(inputs.interactions, paths["interactions"])
    save_table(us.index_ids(inputs.current, inputs.features), paths["id_index"])
    written = load_table(inputs.spark, paths["interactions"])
    save_table(us.matrix_profile(written, inputs.current, inputs.features), paths["matrix_profile"])
    return paths


def build_interactions_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Scoring stage: the written interactions table (account, feature, score)."""
    paths = build_interactions(Inputs(spark, folder), output_path(spark, "interactions", out_dir))
    return load_table(spark, paths["interactions"])


def evaluation_split(inputs: Inputs, out_dir: str) -> dict[str, str]:
    """Write the split (train and test rows) and the truth lists."""
    paths = {n: os.path.join(out_dir, n) for n in ("split", "truth")}
    save_table(inputs.split, paths["split"], partition_by=["split"])
    save_table(inputs.truth, paths["truth"])
    return paths


def evaluation_split_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Split stage: train and test rows as written."""
    paths = evaluation_split(Inputs(spark, folder), output_path(spark, "split", out_dir))
    return load_table(spark, paths["split"]).select("account_id", "feature_id", "split", "score")


class WrittenInputs(Inputs):
    """Inputs whose split tables are read back from a written split stage."""

    def __init__(self, spark, folder, split_paths: dict[str, str], **kw):
        super().__init__(spark, folder, **kw)
        self._memo["split"] = load_table(spark, split_paths["split"]).select(
            "account_id", "feature_id", "split", "score")
        self._memo["truth"] = load_table(spark, split_paths["truth"])


def staged_inputs(spark: SparkSession, folder: str, out_dir: str, **kw) -> Inputs:
    paths = evaluation_split(Inputs(spark, folder, **kw), os.path.join(out_dir, "split"))
    return WrittenInputs(spark, folder, paths, **kw)


# Retrieval stage --------------------------------------------------------------

def dated_train(inputs: Inputs) -> DataFrame:
    """The train pairs with the date of their first use."""
    return inputs.train.join(inputs.first_adoption, ["account_id", "feature_id"], "left")


def fit_retrieval(inputs: Inputs, out_dir: str, als_params: als_model.AlsParams = als_model.AlsParams(),
                  hybrid_params: hybrid_model.HybridParams = hybrid_model.HybridParams()) -> Pipeline:
    """Fit both retrieval models on train, save them with their indexes and
    return a pipeline over the written model tables."""
    spark = inputs.spark
    index = us.index_ids(inputs.current, inputs.features)
    save_table(index, os.path.join(out_dir, "id_index"))
    index = load_table(spark, os.path.join(out_dir, "id_index"))
    factors = als_model.fit_factors(inputs.train, index, als_params)
    save_table(factors, os.path.join(out_dir, "als_factors"))
    factors = load_table(spark, os.path.join(out_dir, "als_factors"))
    pipe = Pipeline(inputs, als_model.account_vectors(factors), als_model.feature_vectors(factors), None,
                    None, factor_dim=als_params.rank, token_dim=hybrid_params.dim)
    save_table(pipe.token_matrix, os.path.join(out_dir, "token_matrix"))
    tokens = load_table(spark, os.path.join(out_dir, "token_matrix"))
    pipe._memo["token_matrix"] = tokens
    params = hybrid_model.fit_hybrid(dated_train(inputs), tokens, inputs.features, hybrid_params)
    save_table(params, os.path.join(out_dir, "hybrid_tokens"))
    pipe.token_params = load_table(spark, os.path.join(out_dir, "hybrid_tokens"))
    return pipe


def candidate_generation(inputs: Inputs, out_dir: str, **model_params) -> Pipeline:
    pipe = fit_retrieval(inputs, out_dir, **model_params)
    save_table(pipe.pool, os.path.join(out_dir, "pool"))
    pipe._memo["pool"] = load_table(inputs.spark, os.path.join(out_dir, "pool"))
    return pipe


def candidate_generation_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Retrieval stage: the merged candidate pool of at most 50 per account."""
    out = output_path(spark, "retrieval", out_dir)
    pipe = candidate_generation(staged_inputs(spark, folder, out), out)
    return pipe.pool


def fit_als(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """ALS factors (rank 128) of every current account and catalog feature."""
    out = output_path(spark, "als", out_dir)
    inputs = Inputs(spark, folder)
    save_table(us.index_ids(inputs.current, inputs.features), os.path.join(out, "id_index"))
    index = load_table(spark, os.path.join(out, "id_index"))
    save_table(als_model.fit_factors(inputs.train, index), os.path.join(out, "als_factors"))
    return load_table(spark, os.path.join(out, "als_factors"))


def fit_hybrid(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hybrid token embeddings and biases (128 components, WARP loss)."""
    out = output_path(spark, "hybrid", out_dir)
    inputs = Inputs(spark, folder)
    pipe = Pipeline(inputs)
    save_table(pipe.token_matrix, os.path.join(out, "token_matrix"))
    tokens = load_table(spark, os.path.join(out, "token_matrix"))
    save_table(hybrid_model.fit_hybrid(dated_train(inputs), tokens, inputs.features), os.path.join(out, "hybrid_tokens"))
    return load_table(spark, os.path.join(out, "hybrid_tokens"))


# Ranking stage ----------------------------------------------------------------

def ranker_rows(pipe: Pipeline) -> tuple[DataFrame, list[str]]:
    """The ranking set with every ranker input and the account's role."""
    rows = rk.ranking_set(pipe.i.train, pipe.i.features, pipe.pool)
    full = pipe.features_for(rows).join(sp.ranker_user_split(pipe.i.train), "account_id", "left")
    inputs = rk.input_names(*pipe.vocabularies)
    return lr.ranking_table(full, inputs), inputs


def ranker_training(pipe: Pipeline, out_dir: str, trials: int = 40, seed: int = 42) -> DataFrame:
    """Tune and refit the ranker; writes it as ``ranker`` and the log of trials,
    which is returned, as ``ranker_trials``."""
    rows, inputs = ranker_rows(pipe)
    result = tune(rows, inputs, trials=trials, seed=seed)
    result.model.save(pipe.i.spark, os.path.join(out_dir, "ranker"))
    save_table(result.trials, os.path.join(out_dir, "ranker_trials"))
    return load_table(pipe.i.spark, os.path.join(out_dir, "ranker_trials"))


def ranker_training_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ranking stage: tune LambdaRank over 40 trials and refit; returns the trial log."""
    out = output_path(spark, "ranking", out_dir)
    pipe = candidate_generation(staged_inputs(spark, folder, out), out)
    return ranker_training(pipe, out)


def default_ranker(pipe: Pipeline, params: lr.RankerParams = lr.RankerParams()) -> lr.LambdaRankModel:
    """The ranker with fixed settings, stopped by the accounts that are held back."""
    rows, inputs = ranker_rows(pipe)
    return lr.fit_lambdarank(rows, inputs, params, early_stopping=True)


# Serving and evaluation -----------------------------------------------------------

def batch_recommendations(pipe: Pipeline, out_dir: str, query_ids: DataFrame | None = None) -> DataFrame:
    """Write every current account's explained top-k list and unknown ids."""
    spark = pipe.i.spark
    if query_ids is not None:
        rejects = query_ids.select("account_id").distinct().join(
            pipe.i.current.select("account_id"), "account_id", "left_anti"
        ).withColumn("reason", F.lit("unknown_account"))
        save_table(rejects, os.path.join(out_dir, "rejects"))
    save_table(pipe.recommendations, os.path.join(out_dir, "recommendations"))
    return load_table(spark, os.path.join(out_dir, "recommendations"))


def write_feed(pipe: Pipeline, out_dir: str, model_version: str, generated_at) -> DataFrame:
    """Write one nested JSON record for each account with recommendations."""
    return publish(pipe.feed(model_version, generated_at), os.path.join(out_dir, "feed"), "json")


def write_similar_accounts(pipe: Pipeline, query_ids: DataFrame, out_dir: str, n: int = 5) -> DataFrame:
    """Write the accounts most similar to each queried one, and unknown ids."""
    found, rejects = sim.similar_accounts(query_ids, pipe.neighbor_vectors, pipe.i.interactions, pipe.i.features, n,
                                          pipe.factor_dim)
    save_table(rejects, os.path.join(out_dir, "rejects"))
    return publish(found, os.path.join(out_dir, "similar_accounts"))


def write_feature_audience(pipe: Pipeline, query_ids: DataFrame, out_dir: str, n: int = 100) -> DataFrame:
    """Write the likeliest new users of each queried feature, and unknown ids."""
    found, rejects = rt.feature_audience(query_ids, pipe.hybrid_account_vectors, pipe.hybrid_feature_vectors,
                                         pipe.i.interactions, pipe.i.current, pipe.i.features, n, pipe.token_dim)
    save_table(rejects, os.path.join(out_dir, "rejects"))
    return publish(found, os.path.join(out_dir, "feature_audience"))


def write_summary(report: DataFrame, out_dir: str) -> DataFrame:
    """Write the report's accuracy metrics by k and return its headline figures."""
    save_table(mt.metric_by_k(report), os.path.join(out_dir, "metric_by_k"))
    return publish(mt.report_summary(report), os.path.join(out_dir, "summary"))


def _serving_pipeline(spark: SparkSession, folder: str, out: str, k: int) -> Pipeline:
    pipe = candidate_generation(staged_inputs(spark, folder, out), out)
    pipe.ranker = default_ranker(pipe)
    pipe.k = k
    return pipe


def batch_recommendation_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Nightly scoring: cold accounts get onboarding lists, warm ones the
    ranked pool; one row per account and rank."""
    out = output_path(spark, "recommendations", out_dir)
    pipe = _serving_pipeline(spark, folder, out, k=10)
    recs = batch_recommendations(pipe, out, pipe.i.current.select("account_id"))
    return recs.select("account_id", "rank", "feature_id", "relevance_score", "reason_code", "cold_start_used")


def evaluate_lists(pipe: Pipeline, lists: DataFrame, out_dir: str) -> DataFrame:
    """Accuracy, beyond-accuracy, exposure, experiment and segment tables for
    recommendation lists (account_id, rank, feature_id, relevance_score)."""
    i = pipe.i
    entries = mt.evaluated_entries(lists, i.truth)
    exposure = mt.exposure_by_feature(entries, i.adoption, i.current, i.features)
    rates = ex.account_rates(i.raw.experiment_outcomes, i.arms, i.features)
    lift = ex.experiment_lift(rates)
    welch = ex.welch_test(rates)
    segments = mt.cold_warm_metrics(lists, i.truth, i.routes)
    report = mt.evaluation_report(
        mt.retrieval_metrics(pipe.pool, i.truth), mt.ranking_metrics(lists, i.truth),
        mt.catalog_coverage(entries, i.features), mt.intra_list_diversity(entries, i.features),
        mt.popularity_bias(entries, i.features), mt.novelty_serendipity(entries, i.adoption, i.current),
        lift, welch,
    )
    for name, df in (("exposure", exposure), ("experiment_rates", rates), ("experiment", lift.crossJoin(welch)),
                     ("segments", segments), ("report", report)):
        save_table(df, os.path.join(out_dir, name))
    return load_table(i.spark, os.path.join(out_dir, "report"))


def offline_evaluation_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Evaluation stage: 15 recommendations per account, then the 35-row report."""
    out = output_path(spark, "evaluation", out_dir)
    pipe = _serving_pipeline(spark, folder, out, k=15)
    lists = batch_recommendations(pipe, out)
    return evaluate_lists(pipe, lists, out).select("metric", "k", "value")


def compare_retrievers(pipe: Pipeline) -> DataFrame:
    """Recall, NDCG and hit rate at 10 and 50 of each retrieval model's list, the
    merged pool, the most-adopted features and a random order."""
    i = pipe.i
    adopters = i.train.groupBy("feature_id").agg(F.array(F.count("*").cast("double")).alias("vector"))
    everyone = i.current.select("account_id", F.array(F.lit(1.0)).alias("vector"))
    lists = {
        "als": pipe.als_candidates, "hybrid": pipe.hybrid_candidates, "pool": pipe.pool,
        "most_adopted": rt.factor_candidates(i.current, i.features, everyone, adopters, i.train, pipe.pool_size, dim=1),
        "random": ex.random_baseline(i.current, i.features, i.train, pipe.pool_size),
    }
    scored = [mt.ranking_metrics(found, i.truth, (10, 50)).where(F.col("metric").isin("recall", "ndcg", "hit_rate")).select(
        F.lit(name).alias("method"), "metric", "k", "value") for name, found in lists.items()]
    return attach_totals(reduce(DataFrame.unionByName, scored), i.truth.agg(F.count("*").alias("n_accounts")))


def retriever_comparison_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit both retrieval models and write how they compare with simple lists."""
    out = output_path(spark, "retrievers", out_dir)
    return publish(compare_retrievers(candidate_generation(staged_inputs(spark, folder, out), out)),
                   os.path.join(out, "comparison"))


# Backtests and bundles ------------------------------------------------------------

BACKTEST_CUTOFFS = (dt.date(2024, 6, 30), dt.date(2024, 9, 30), dt.date(2024, 12, 31))


def rolling_backtest(spark: SparkSession, folder: str, cutoffs=BACKTEST_CUTOFFS, out_dir: str | None = None,
                     als_params: als_model.AlsParams = als_model.AlsParams(),
                     hybrid_params: hybrid_model.HybridParams = hybrid_model.HybridParams(),
                     ranker_params: lr.RankerParams = lr.RankerParams()) -> DataFrame:
    """Split, retrieval, ranking and evaluation as of each cut-off, with usage
    after the cut-off invisible; one report row per cut-off and metric."""
    out = output_path(spark, "backtest", out_dir)
    reports = []
    for cutoff in cutoffs:
        sub = os.path.join(out, cutoff.isoformat())
        inputs = staged_inputs(spark, folder, sub, as_of=cutoff, until=cutoff)
        pipe = candidate_generation(inputs, sub, als_params=als_params, hybrid_params=hybrid_params)
        pipe.ranker = default_ranker(pipe, ranker_params)
        pipe.k = 15
        lists = batch_recommendations(pipe, sub)
        report = evaluate_lists(pipe, lists, sub)
        reports.append(report.select(F.lit(cutoff).alias("cutoff"), "metric", "k", "value"))
    out_df = reports[0]
    for r in reports[1:]:
        out_df = out_df.unionByName(r)
    return out_df


def model_bundle_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None,
                           als_params: als_model.AlsParams = als_model.AlsParams(),
                           hybrid_params: hybrid_model.HybridParams = hybrid_model.HybridParams(),
                           ranker_params: lr.RankerParams = lr.RankerParams()) -> DataFrame:
    """Fit, save one bundle, reload it and score the pool with both; returns
    (account_id, feature_id, score, reloaded_score)."""
    out = output_path(spark, "bundle", out_dir)
    pipe = candidate_generation(staged_inputs(spark, folder, out), out,
                                als_params=als_params, hybrid_params=hybrid_params)
    pipe.ranker = default_ranker(pipe, ranker_params)
    bundle_dir = os.path.join(out, "bundle")
    save_bundle(bundle_dir, pipe, {"als": als_params, "hybrid": hybrid_params, "ranker": ranker_params})
    loaded = load_bundle(spark, bundle_dir)
    again = Pipeline(pipe.i, loaded["account_factors"], loaded["feature_factors"], loaded["token_params"],
                     loaded["ranker"], factor_dim=als_params.rank, token_dim=hybrid_params.dim)
    keys = ["account_id", "feature_id"]
    first = pipe.scored_pool.select(*keys, "score")
    second = again.scored_pool.select(*keys, F.col("score").alias("reloaded_score"))
    return first.join(second, keys, "full_outer")
