"""Declared schemas of the input tables.

Inputs are always read with these schemas, never inferred, so a file with a
drifted type fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("plan_tier", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("team_size", T.LongType()),
        T.StructField("mrr", T.LongType()),
        T.StructField("tenure_days", T.LongType()),
        T.StructField("industry", T.StringType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("snapshot_at", T.TimestampType()),
    ]
)

FEATURES = T.StructType(
    [
        T.StructField("feature_id", T.StringType()),
        T.StructField("feature_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("complexity_tier", T.StringType()),
        T.StructField("plan_required", T.StringType()),
        T.StructField("avg_adoption_rate", T.DoubleType()),
        T.StructField("churn_reduction_score", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("catalog_position", T.IntegerType()),
    ]
)

FEATURE_USAGE = T.StructType(
    [
        T.StructField("usage_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("feature_id", T.StringType()),
        T.StructField("usage_date", T.DateType()),
        T.StructField("usage_count", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

ONBOARDING_LISTS = T.StructType(
    [
        T.StructField("plan_tier", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("feature_id", T.StringType()),
    ]
)

SERVED_RECOMMENDATIONS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("served_at", T.TimestampType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("feature_id", T.StringType()),
        T.StructField("relevance_score", T.DoubleType()),
        T.StructField("cold_start_used", T.BooleanType()),
        T.StructField("reason_code", T.StringType()),
    ]
)

EXPERIMENT_OUTCOMES = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("feature_id", T.StringType()),
        T.StructField("exposed_at", T.TimestampType()),
        T.StructField("adopted", T.BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "accounts": ACCOUNTS,
    "features": FEATURES,
    "feature_usage": FEATURE_USAGE,
    "onboarding_lists": ONBOARDING_LISTS,
    "served_recommendations": SERVED_RECOMMENDATIONS,
    "experiment_outcomes": EXPERIMENT_OUTCOMES,
}
