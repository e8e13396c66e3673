"""What accounts did over time: adoptions after a recommendation, how long
features stay in use, and what was known of an account at past dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.frames import bounded_broadcast
from uptake.operators import accounts as acc
from uptake.operators import usage as us
from uptake.operators.experiments import unseen_catalog
from uptake.operators.similarity import co_adoption_signal, feature_jaccard

WINDOW_DAYS = 90


def served_adoption(served: DataFrame, first_adoption: DataFrame, as_of=us.DEFAULT_AS_OF,
                    days: int = WINDOW_DAYS) -> DataFrame:
    """What followed each served recommendation.

    ``outcome`` is 'already_used' when the account's first use of the feature was on
    the serving day or before, 'adopted' when it came up to ``days`` days after, else
    'not_adopted'. Each adoption is credited to the last list before it that showed
    the feature: the one served latest, then of the highest request_id. A window is
    closed when all its days have passed by ``as_of``.
    """
    day = F.to_date("served_at")
    waited = F.datediff("first_date", day)
    outcome = F.when(waited <= 0, "already_used").when(waited <= days, "adopted").otherwise("not_adopted")
    last = Window.partitionBy("account_id", "feature_id", "outcome").orderBy(F.desc("served_at"), F.desc("request_id"))
    return served.join(first_adoption, ["account_id", "feature_id"], "left").withColumn("outcome", outcome).select(
        "request_id", "rank", "account_id", "feature_id", "model_version", "reason_code", "outcome",
        F.when(F.col("outcome") == "adopted", waited).alias("days_to_adoption"),
        ((F.col("outcome") == "adopted") & (F.row_number().over(last) == 1)).alias("credited"),
        (F.date_add(day, days) <= F.lit(as_of).cast("date")).alias("window_closed"))


def adoption_rates(followed: DataFrame) -> DataFrame:
    """Share of recommendations that were adopted, by model version and reason,
    among those with a closed window of features that weren't in use."""
    return followed.where(F.col("window_closed") & (F.col("outcome") != "already_used")).groupBy(
        "model_version", "reason_code").agg(
        F.count("*").alias("recommendations"), F.count_if(F.col("outcome") == "adopted").alias("adopted")).withColumn(
        "adoption_rate", F.col("adopted") / F.col("recommendations"))


def _month(date: Column) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def feature_retention(clean_usage: DataFrame, as_of=us.DEFAULT_AS_OF) -> DataFrame:
    """How many accounts still use a feature, months after they adopted it.

    A cohort is the accounts whose first month of use of a feature is the same.
    Returns a row for each feature, cohort and age in months up to the month of
    ``as_of``. Each account's months are gathered in one set, so repeated rows,
    corrections and pauses need no care, and one shuffle by account and feature is
    followed only by sums.
    """
    until = F.lit(as_of).cast("date")
    months = clean_usage.where((F.col("usage_count") > 0) & (F.col("usage_date") <= until)).groupBy(
        "account_id", "feature_id").agg(F.collect_set(_month(F.col("usage_date"))).alias("months")).withColumn(
        "cohort", F.array_min("months"))
    active = months.select("feature_id", "cohort", F.explode("months").alias("month")).groupBy(
        "feature_id", "cohort", (F.col("month") - F.col("cohort")).alias("age")).agg(F.count("*").alias("active"))
    ages = F.explode(F.sequence(F.lit(0), _month(until) - F.col("cohort"))).alias("age")
    # All accounts of a cohort are active at age 0.
    cohorts = active.where("age = 0").select("feature_id", "cohort", F.col("active").alias("cohort_size"))
    return cohorts.select("*", ages).join(active, ["feature_id", "cohort", "age"], "left").select(
        "feature_id", F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias(
            "cohort_month"),
        "age", "cohort_size", F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"))


def adoption_examples(accounts: DataFrame, features: DataFrame, usage: DataFrame, first_adoption: DataFrame,
                      cutoff: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """Training rows of what was known at ``cutoff``, labelled by what came next.

    One row for each account that adopts anything in the ``days`` days after the
    cut-off, and each catalog feature that it hasn't used by then. The label is 1
    for features adopted in those days. Every input comes from account snapshots and
    usage up to the cut-off: tenure, whether the plan includes the feature, the share
    of accounts on the plan that used it lately, and the co-adoption signal.
    """
    at = F.lit(cutoff).cast("date")
    known = acc.current_accounts(accounts.where(F.to_date("snapshot_at") <= at))
    dated = first_adoption.join(known.select("account_id"), "account_id", "left_semi")
    train = dated.where(F.col("first_date") <= at)
    following = dated.where((F.col("first_date") > at) & (F.col("first_date") <= F.date_add(at, days))).select(
        "account_id", "feature_id", F.lit(1).alias("label"))
    recent = us.implicit_scores(usage, features, known, cutoff, days, cutoff)
    popularity = us.plan_popularity(recent, known, features).select("plan_tier", "feature_id", "popularity")
    pairs = unseen_catalog(following.select("account_id").distinct(), train, features, ["plan_required"]).drop(
        "catalog_position")
    signal = co_adoption_signal(train, feature_jaccard(train, features), features, pairs)
    eligible = acc.plan_rank("plan_tier") >= acc.plan_rank("plan_required")
    return (
        pairs.join(known.select("account_id", "plan_tier", "signup_date"), "account_id")
        .join(following, ["account_id", "feature_id"], "left")
        .join(bounded_broadcast(popularity), ["plan_tier", "feature_id"], "left")
        .join(signal.select("account_id", "feature_id", "signal"), ["account_id", "feature_id"], "left")
        .select(
            at.alias("cutoff"), "account_id", "feature_id", F.coalesce("label", F.lit(0)).alias("label"),
            F.datediff(at, "signup_date").alias("tenure_days"), F.coalesce(eligible, F.lit(False)).alias("eligible"),
            F.coalesce("popularity", F.lit(0.0)).alias("popularity"),
            F.coalesce("signal", F.lit(0.0)).alias("co_adoption")))
