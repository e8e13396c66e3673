"""Queries over the served-recommendation log and the train split: served
list accuracy, beyond-accuracy figures, co-adoption and cold-start lists.

Each function takes (spark, folder). Jobs that write tables also take the folder
for them, by default a fresh one under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import cold_start as cs
from uptake.operators import history as hs
from uptake.operators import metrics as mt
from uptake.operators import similarity as sim
from uptake.operators import tokens as tk
from uptake.plans.scoring import Inputs
from uptake.session import output_path
from uptake.sources import publish, publish_checked, save_table


def served_lists(i: Inputs) -> DataFrame:
    return i._get("served_lists", lambda: mt.latest_served_lists(i.raw.served_recommendations))


def served_entries(i: Inputs) -> DataFrame:
    return i._get("served_entries", lambda: mt.evaluated_entries(served_lists(i), i.truth))


def served_log_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the accepted rows of the served log and, beside them, those of
    malformed requests with their reason. Returns the accepted rows."""
    i = Inputs(spark, folder)
    checked = mt.check_served_log(i.raw.served_recommendations, i.features, i.raw.accounts)
    return publish_checked(checked, output_path(spark, "served_log", out_dir))[0].select(*mt.SERVED_COLUMNS)


def served_adoption_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write what followed each served recommendation, and how often each model
    version and reason led to an adoption. Returns the former."""
    i, out = Inputs(spark, folder), output_path(spark, "served_adoption", out_dir)
    served = mt.served_log_validation(i.raw.served_recommendations, i.features, i.raw.accounts)
    followed = publish(hs.served_adoption(served, i.first_adoption, i.as_of), os.path.join(out, "recommendations"))
    save_table(hs.adoption_rates(followed), os.path.join(out, "adoption_rates"))
    return followed


EXAMPLE_CUTOFFS = (dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2024, 9, 30))


def future_adoption_examples_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                                 cutoffs=EXAMPLE_CUTOFFS) -> DataFrame:
    """Write ranker training rows of several past dates, labelled by later adoptions."""
    i, out = Inputs(spark, folder).materialize(("first_adoption",)), output_path(spark, "adoption_examples", out_dir)
    parts = [publish(hs.adoption_examples(i.raw.accounts, i.features, i.raw.feature_usage, i.first_adoption, cutoff),
                     os.path.join(out, cutoff.isoformat())) for cutoff in cutoffs]
    return reduce(DataFrame.unionByName, parts)


def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return mt.ranking_metrics(served_lists(i), i.truth)


def cold_warm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return mt.cold_warm_metrics(served_lists(i), i.truth, i.routes)


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return mt.catalog_coverage(served_entries(i), i.features)


def intra_list_diversity(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return mt.intra_list_diversity(served_entries(i), i.features)


def popularity_bias(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return mt.popularity_bias(served_entries(i), i.features)


def novelty_serendipity(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return mt.novelty_serendipity(served_entries(i), i.adoption, i.current)


def exposure_by_feature(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return mt.exposure_by_feature(served_entries(i), i.adoption, i.current, i.features)


def metrics_by_model_version(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return mt.metrics_by_model_version(i.raw.served_recommendations, i.truth)


def feature_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return sim.feature_jaccard(i.train, i.features)


def co_adoption_signal(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return sim.co_adoption_signal(i.train, sim.feature_jaccard(i.train, i.features), i.features)


def category_adoption(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return sim.category_adoption(i.train, i.features)


def account_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return tk.account_tokens(Inputs(spark, folder).segments)


def tag_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return tk.tag_tfidf(Inputs(spark, folder).features)


def feature_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return tk.feature_tokens(Inputs(spark, folder).features)


def token_matrix(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return tk.token_matrix(tk.account_tokens(i.segments), tk.feature_tokens(i.features), i.current, i.features)


def cold_start_recs(spark: SparkSession, folder: str, eligible_only: bool = False) -> DataFrame:
    i = Inputs(spark, folder)
    cold = i.routes.where(F.col("cold"))
    return cs.cold_start_recs(cold, i.current, i.features, i.interactions, i.raw.onboarding_lists,
                              i.popularity, 10, eligible_only)


def eligible_cold_start_recs(spark: SparkSession, folder: str) -> DataFrame:
    return cold_start_recs(spark, folder, eligible_only=True)
