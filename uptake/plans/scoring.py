"""Scoring-stage queries over a folder of input tables.

Each function takes (spark, folder); nothing is collected. Those that publish a
table also take the folder to write it to, by default a fresh one under the
session's shared checkpoint folder, and return it as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import accounts as acc
from uptake.operators import experiments as ex
from uptake.operators import history as hs
from uptake.operators import splits as sp
from uptake.operators import usage as us
from uptake.session import cut_lineage, output_path
from uptake.sources import Tables, publish, publish_checked


class Inputs:
    """The derived base tables every stage needs, built once per folder."""

    def __init__(self, spark: SparkSession, folder: str, as_of=us.DEFAULT_AS_OF,
                 days: int = us.DEFAULT_LOOKBACK_DAYS, until=None):
        self.spark = spark
        self.folder = folder
        self.raw = Tables(spark, folder)
        self.as_of = as_of
        self.days = days
        self.until = until
        self._memo: dict = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    SHARED = ("current", "interactions", "split", "truth")

    def materialize(self, names: tuple = SHARED) -> "Inputs":
        """Checkpoint the shared base tables once (those not already built).

        Retrieval, ranking and serving use the current accounts, the
        interactions and the split in many branches of one plan; without this
        every branch re-plans and recomputes their lineage from the raw usage
        log. Tables already set (for example read back from a written stage)
        are kept as they are.
        """
        for name in names:
            if name not in self._memo:
                self._memo[name] = cut_lineage(getattr(self, name))
        return self

    @property
    def features(self) -> DataFrame:
        return self.raw.features

    @property
    def current(self) -> DataFrame:
        return self._get("current", lambda: acc.current_accounts(self.raw.accounts))

    @property
    def clean_usage(self) -> DataFrame:
        return self._get(
            "clean_usage",
            lambda: us.validate_usage(self.raw.feature_usage, self.raw.features, self.raw.accounts),
        )

    @property
    def interactions(self) -> DataFrame:
        return self._get(
            "interactions",
            lambda: us.implicit_scores(
                self.raw.feature_usage, self.raw.features, self.raw.accounts,
                self.as_of, self.days, self.until,
            ),
        )

    @property
    def first_adoption(self) -> DataFrame:
        def build():
            usage = self.raw.feature_usage
            if self.until is not None:
                usage = usage.where(usage.usage_date <= self.until)
            return us.first_adoption(usage, self.raw.features, self.raw.accounts)
        return self._get("first_adoption", build)

    @property
    def routes(self) -> DataFrame:
        return self._get("routes", lambda: us.route_accounts(self.current, self.interactions))

    @property
    def popularity(self) -> DataFrame:
        return self._get(
            "popularity", lambda: us.plan_popularity(self.interactions, self.current, self.features)
        )

    @property
    def holdout(self) -> DataFrame:
        return self._get("holdout", lambda: sp.temporal_holdout(self.first_adoption))

    @property
    def split(self) -> DataFrame:
        return self._get("split", lambda: sp.split_interactions(self.interactions, self.holdout))

    @property
    def train(self) -> DataFrame:
        return self._get("train", lambda: sp.train_of(self.split))

    @property
    def truth(self) -> DataFrame:
        return self._get("truth", lambda: sp.ground_truth(self.holdout))

    @property
    def segments(self) -> DataFrame:
        return self._get("segments", lambda: acc.with_segments(self.current))

    @property
    def arms(self) -> DataFrame:
        return self._get("arms", lambda: ex.assign_arms(self.current))

    @property
    def adoption(self) -> DataFrame:
        return self._get(
            "adoption", lambda: us.feature_adoption(self.interactions, self.current, self.features)
        )


def current_accounts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One current row per account (latest snapshot, cleaned labels), written."""
    return publish(Inputs(spark, folder).current, output_path(spark, "current_accounts", out_dir))


def validate_usage(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write clean usage (each delivered row once, known keys, valid counts) and,
    beside it, the rejected rows with their reason. Returns the clean rows."""
    t = Tables(spark, folder)
    return publish_checked(us.check_usage(t.feature_usage, t.features, t.accounts),
                           output_path(spark, "usage", out_dir))[0]


def parse_features(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with its tags as a clean list."""
    return us.parse_features(Tables(spark, folder).features)


def recent_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Clean usage rows inside the 90-day lookback before 2024-12-31."""
    t = Tables(spark, folder)
    return us.validate_usage(us.recent_usage(t.feature_usage), t.features, t.accounts)


def implicit_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The interactions table: ln(1 + recent usage) per account and feature."""
    return Inputs(spark, folder).interactions


def interaction_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction matrix exported wide: one row per current account, one
    zero-filled score column per catalog feature."""
    i = Inputs(spark, folder)
    return us.interaction_matrix_wide(i.interactions, i.current, i.features)


def first_adoption(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).first_adoption


def usage_profile(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return us.usage_profile(i.clean_usage, i.current, i.features)


def feature_adoption(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).adoption


def matrix_profile(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return us.matrix_profile(i.interactions, i.current, i.features)


def plan_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).popularity


def route_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).routes


def index_ids(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Zero-based indexes of accounts and features, written."""
    i = Inputs(spark, folder)
    return publish(us.index_ids(i.current, i.features), output_path(spark, "id_index", out_dir))


def segment_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return acc.segment_accounts(Inputs(spark, folder).current)


def churn_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    return acc.churn_risk_score(Inputs(spark, folder).current)


def plan_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return acc.plan_eligibility(i.current, i.features)


def encode_attributes(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return acc.encode_attributes(i.current, i.features)


def temporal_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).holdout


def split_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).split


def ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).truth


def split_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sp.split_profile(Inputs(spark, folder).split)


def ranker_user_split(spark: SparkSession, folder: str) -> DataFrame:
    return sp.ranker_user_split(Inputs(spark, folder).train)


def assign_arms(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).arms


def random_baseline(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return ex.random_baseline(i.current, i.features, i.train)


def experiment_rates(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return ex.account_rates(i.raw.experiment_outcomes, i.arms, i.features)


def experiment_lift(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Adoption by arm, from the per-account rates that are written first."""
    return ex.experiment_lift(publish(experiment_rates(spark, folder), output_path(spark, "experiment_rates", out_dir)))


def welch_test(spark: SparkSession, folder: str) -> DataFrame:
    return ex.welch_test(experiment_rates(spark, folder))


def feature_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each adoption month's accounts that still use the feature, by age."""
    return hs.feature_retention(Inputs(spark, folder).clean_usage)


def approx_feature_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct adopting accounts per feature and month."""
    return us.approx_feature_reach(Inputs(spark, folder).clean_usage)
