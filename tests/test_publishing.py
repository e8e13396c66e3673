"""Written tables: accepted rows, rejects and model versions, on made-up rows."""

import datetime as dt
import json
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from uptake.operators import metrics as mt
from uptake.operators import retrieval as rt
from uptake.operators import usage as us
from uptake.plans import jobs
from uptake.sources import publish, publish_checked


@pytest.fixture(scope="module")
def features(spark):
    return spark.createDataFrame([("a", 1, "starter"), ("b", 2, "growth"), ("c", 3, "starter")],
                                 "feature_id string, catalog_position int, plan_required string")


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame([(1, "starter", 0.1), (2, "growth", 0.2), (3, "starter", 0.3)],
                                 "account_id bigint, plan_tier string, churn_probability double")


def test_rejected_usage_keeps_its_reason(spark, features, accounts, tmp_path):
    when = dt.datetime(2024, 3, 2)
    rows = [(1, 1, "a", 5), (1, 1, "a", 5), (2, 9, "a", 5), (3, 1, "z", 5), (4, 1, "a", None), (5, 1, "a", -1), (6, 2, "b", 0)]
    usage = spark.createDataFrame([(u, a, f, when.date(), n, when) for u, a, f, n in rows],
                                  "usage_id bigint, account_id bigint, feature_id string, usage_date date, "
                                  "usage_count bigint, ingested_at timestamp")
    clean, rejected = publish_checked(us.check_usage(usage, features, accounts), str(tmp_path / "usage"))
    assert clean.columns == usage.columns
    assert sorted(r.usage_id for r in clean.collect()) == [1, 6]
    assert {r.usage_id: r.reject_reason for r in rejected.collect()} == {
        2: "unknown_account", 3: "unknown_feature", 4: "bad_count", 5: "bad_count"}
    none, _ = publish_checked(us.check_usage(usage.limit(0), features, accounts), str(tmp_path / "none"))
    assert none.count() == 0


def test_malformed_lists_are_rejected_whole(spark, features, accounts, tmp_path):
    def served(request, rank, feature, account=1):
        return request, account, dt.datetime(2024, 8, 1), "v1", rank, feature, 0.9, False, "gap"

    rows = [served(1, 1, "a"), served(1, 2, "b"), served(1, 2, "b"), served(2, 1, "a"), served(2, 3, "b"), served(3, 1, "a"),
            served(3, 2, "a"), served(4, 1, "z"), served(5, 1, "a", 9)]
    log = spark.createDataFrame(rows, "request_id bigint, account_id bigint, served_at timestamp, model_version string, rank int, "
                                "feature_id string, relevance_score double, cold_start_used boolean, reason_code string")
    good, bad = publish_checked(mt.check_served_log(log, features, accounts), str(tmp_path / "served"))
    assert sorted((r.request_id, r.rank) for r in good.collect()) == [(1, 1), (1, 2)]
    assert {r.request_id: r.reject_reason for r in bad.collect()} == {
        2: "bad_ranks", 3: "repeated_feature", 4: "unknown_feature", 5: "unknown_account"}


def test_unknown_queried_accounts_are_written(spark, features, accounts, tmp_path):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.9, 0.1]), (3, [0.0, 1.0])], "account_id bigint, vector array<double>")
    used = spark.createDataFrame([(1, "b"), (1, "a"), (2, "a"), (2, "b"), (3, "c")], "account_id bigint, feature_id string")
    pipe = SimpleNamespace(neighbor_vectors=vectors, factor_dim=2,
                           i=SimpleNamespace(interactions=used, features=features, current=accounts))
    asked = spark.createDataFrame([(1,), (77,)], "account_id bigint")
    found = jobs.write_similar_accounts(pipe, asked, str(tmp_path), n=1).collect()
    assert [(r.account_id, r.rank, r.similar_id, r.shared_features) for r in found] == [(1, 1, 2, ["a", "b"])]
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert [tuple(r) for r in rejects] == [(77, "unknown_account")]


def test_nested_records_survive_json(spark, tmp_path):
    feed = spark.createDataFrame([(1, [(1, "Étoile", 0.9)], dt.datetime(2025, 1, 1))],
                                 "account_id bigint, items array<struct<rank:int,name:string,score:double>>, at timestamp")
    assert publish(feed, str(tmp_path / "feed"), "json").collect() == feed.collect()
    line = spark.read.text(str(tmp_path / "feed")).first()[0]
    assert json.loads(line)["items"] == [{"rank": 1, "name": "Étoile", "score": 0.9}]


def test_summary_writes_metrics_by_k(spark, tmp_path):
    report = spark.createDataFrame([("ndcg", 5, 0.2), ("ndcg", 10, 0.3), ("mrr", None, 0.4), ("recall", 10, 0.5)],
                                   "metric string, k int, value double")
    assert tuple(jobs.write_summary(report, str(tmp_path)).first()) == (0.3, 0.4, 0.0, 0.0, 0.0)
    by_k = spark.read.parquet(str(tmp_path / "metric_by_k")).collect()
    assert {r.metric: (r["5"], r["10"]) for r in by_k} == {"ndcg": (0.2, 0.3), "recall": (None, 0.5)}


def test_retrievers_are_compared_by_hand(spark, features, accounts):
    def ranked(*rows):
        return spark.createDataFrame(rows, "account_id bigint, rank int, feature_id string")

    train = spark.createDataFrame([(1, "c"), (2, "c"), (3, "a")], "account_id bigint, feature_id string")
    truth = spark.createDataFrame([(1, ["a"], 1), (3, ["b", "c"], 2)],
                                  "account_id bigint, held_out array<string>, n_held_out bigint")
    pipe = SimpleNamespace(als_candidates=ranked((1, 1, "a")), hybrid_candidates=ranked((3, 11, "c")), pool=ranked((3, 1, "b")),
                           pool_size=50, i=SimpleNamespace(train=train, truth=truth, features=features, current=accounts))
    rows = {(r.method, r.metric, r.k): r.value for r in jobs.compare_retrievers(pipe).where("n_accounts = 2").collect()}
    assert len(rows) == 30
    assert [rows[m, "recall", 10] for m in ("als", "hybrid", "pool", "most_adopted", "random")] == [0.5, 0.0, 0.25, 1.0, 1.0]
    assert rows["hybrid", "recall", 50] == 0.25
    # Account 1's a comes first of a, b; account 3 has c, then b, and both are in its truth.
    assert rows["most_adopted", "ndcg", 10] == 1.0


def test_plan_eligible_pool_keeps_order(spark, features, accounts):
    def ranked(rows):
        return spark.createDataFrame(rows, "account_id bigint, feature_id string, score double, rank int")

    als = ranked([(1, "b", 3.0, 1), (1, "c", 2.0, 2), (1, "a", 1.0, 3), (2, "b", 1.0, 1), (3, "b", 9.0, 1)])
    train = spark.createDataFrame([(1, "a")], "account_id bigint, feature_id string")
    pool = rt.merge_candidates(als, ranked([]), train, features, 2)
    found = rt.plan_eligible_pool(als, ranked([]), pool, train, accounts, features, 2)
    assert sorted((r.account_id, r.feature_id, r.rank, r.default_rank) for r in found.collect()) == [(1, "c", 1, 2), (2, "b", 1, 1)]
    assert found.where(F.col("candidate_score") != F.greatest("als_score", "hybrid_score")).isEmpty()


def _pair_shuffles(rows, capsys):
    capsys.readouterr()
    rows.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning(")


def test_candidate_lists_are_shuffled_once(spark, features, capsys):
    listed = spark.range(40).selectExpr("id % 4 as account_id", "'a' as feature_id", "0.5D as score", "1 as rank")
    train = listed.select("account_id", "feature_id")
    assert _pair_shuffles(rt.merge_candidates(listed, listed, train, features), capsys) == 1


def test_plan_eligible_pool_shuffles_the_lists_once(spark, features, accounts, capsys):
    listed = spark.range(40).selectExpr("id % 4 as account_id", "'a' as feature_id", "0.5D as score", "1 as rank")
    train = listed.select("account_id", "feature_id")
    # The other shuffle is that of the accounts.
    assert _pair_shuffles(rt.plan_eligible_pool(listed, listed, listed, train, accounts, features), capsys) <= 2
