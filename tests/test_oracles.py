"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from tests.oracle import compare
from uptake.operators import accounts as acc
from uptake.operators import experiments as ex
from uptake.operators import splits as sp
from uptake.operators import usage as us
from uptake.operators import cold_start as cs
from uptake.operators import metrics as mt
from uptake.operators import similarity as sim
from uptake.operators import tokens as tk
from uptake.plans import evaluation, scoring

CASES = [
    ("current_accounts", scoring.current_accounts, us.CURRENT_ACCOUNTS_SQL),
    ("validate_usage", scoring.validate_usage, us.CLEAN_USAGE_SQL),
    ("parse_features", scoring.parse_features, us.PARSED_FEATURES_SQL),
    ("recent_usage", scoring.recent_usage, us.RECENT_USAGE_SQL),
    ("implicit_scores", scoring.implicit_scores, us.INTERACTIONS_SQL),
    ("interaction_matrix_wide", scoring.interaction_matrix_wide, us.INTERACTION_MATRIX_WIDE_SQL),
    ("first_adoption", scoring.first_adoption, us.FIRST_ADOPTION_SQL),
    ("usage_profile", scoring.usage_profile, us.USAGE_PROFILE_SQL),
    ("feature_adoption", scoring.feature_adoption, us.FEATURE_ADOPTION_SQL),
    ("matrix_profile", scoring.matrix_profile, us.MATRIX_PROFILE_SQL),
    ("plan_popularity", scoring.plan_popularity, us.PLAN_POPULARITY_SQL),
    ("route_accounts", scoring.route_accounts, us.ROUTE_ACCOUNTS_SQL),
    ("index_ids", scoring.index_ids, us.INDEX_IDS_SQL),
    ("segment_accounts", scoring.segment_accounts, acc.SEGMENT_ACCOUNTS_SQL),
    ("churn_risk_score", scoring.churn_risk_score, acc.CHURN_RISK_SCORE_SQL),
    ("plan_eligibility", scoring.plan_eligibility, acc.PLAN_ELIGIBILITY_SQL),
    ("encode_attributes", scoring.encode_attributes, acc.ENCODE_ATTRIBUTES_SQL),
    ("temporal_holdout", scoring.temporal_holdout, sp.TEMPORAL_HOLDOUT_SQL),
    ("split_interactions", scoring.split_interactions, sp.SPLIT_INTERACTIONS_SQL),
    ("ground_truth", scoring.ground_truth, sp.GROUND_TRUTH_SQL),
    ("split_profile", scoring.split_profile, sp.SPLIT_PROFILE_SQL),
    ("ranker_user_split", scoring.ranker_user_split, sp.RANKER_USER_SPLIT_SQL),
    ("assign_arms", scoring.assign_arms, ex.ASSIGN_ARMS_SQL),
    ("random_baseline", scoring.random_baseline, ex.RANDOM_BASELINE_SQL),
    ("experiment_lift", scoring.experiment_lift, ex.EXPERIMENT_LIFT_SQL),
    ("account_tokens", evaluation.account_tokens, tk.ACCOUNT_TOKENS_SQL),
    ("tag_tfidf", evaluation.tag_tfidf, tk.TAG_TFIDF_SQL),
    ("feature_tokens", evaluation.feature_tokens, tk.FEATURE_TOKENS_SQL),
    ("token_matrix", evaluation.token_matrix, tk.TOKEN_MATRIX_SQL),
    ("feature_jaccard", evaluation.feature_jaccard, sim.FEATURE_JACCARD_SQL),
    ("co_adoption_signal", evaluation.co_adoption_signal, sim.CO_ADOPTION_SIGNAL_SQL),
    ("category_adoption", evaluation.category_adoption, sim.CATEGORY_ADOPTION_SQL),
    ("cold_start_recs", evaluation.cold_start_recs, cs.COLD_START_RECS_SQL),
    ("eligible_cold_start_recs", evaluation.eligible_cold_start_recs, cs.ELIGIBLE_COLD_START_RECS_SQL),
    ("served_log_validation", evaluation.served_log_validation, mt.SERVED_LOG_VALIDATION_SQL),
    ("ranking_metrics", evaluation.ranking_metrics, mt.RANKING_METRICS_SQL),
    ("cold_warm_metrics", evaluation.cold_warm_metrics, mt.COLD_WARM_METRICS_SQL),
    ("catalog_coverage", evaluation.catalog_coverage, mt.CATALOG_COVERAGE_SQL),
    ("intra_list_diversity", evaluation.intra_list_diversity, mt.INTRA_LIST_DIVERSITY_SQL),
    ("popularity_bias", evaluation.popularity_bias, mt.POPULARITY_BIAS_SQL),
    ("novelty_serendipity", evaluation.novelty_serendipity, mt.NOVELTY_SERENDIPITY_SQL),
    ("exposure_by_feature", evaluation.exposure_by_feature, mt.EXPOSURE_BY_FEATURE_SQL),
    ("metrics_by_model_version", evaluation.metrics_by_model_version, mt.METRICS_BY_MODEL_VERSION_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, small_folder, name, query, sql):
    assert compare(query(spark, small_folder), sql, small_folder) == []
