"""Hand-written histories (made up) with the expected rows worked out by hand."""

import datetime as dt

import pytest

from uptake.operators import history as hs


def day(text):
    return dt.date.fromisoformat(text)


SERVED = ("request_id bigint, account_id bigint, served_at timestamp, model_version string, rank int, feature_id string, "
          "reason_code string")
FIRST = "account_id bigint, feature_id string, first_date date"


def test_adoptions_are_credited_to_the_last_list(spark):
    def served(request, at, feature="a", account=1, version="v1"):
        return request, account, dt.datetime.fromisoformat(at), version, 1, feature, "gap"

    rows = [served(1, "2024-07-01 10:00"), served(2, "2024-07-20 09:00"), served(3, "2024-07-20 09:00", version="v2"),
            served(4, "2024-08-01 00:30"), served(5, "2024-04-01 10:00"), served(6, "2024-12-01 10:00", "b"),
            served(7, "2024-10-02 23:59", "b"), served(8, "2024-07-31 23:59", account=2)]
    first = [(1, "a", day("2024-08-01")), (2, "a", day("2024-10-30"))]
    followed = hs.served_adoption(spark.createDataFrame(rows, SERVED), spark.createDataFrame(first, FIRST))
    assert {r[0]: tuple(r)[6:] for r in followed.collect()} == {
        1: ("adopted", 31, False, True), 2: ("adopted", 12, False, True), 3: ("adopted", 12, True, True),
        4: ("already_used", None, False, True), 5: ("not_adopted", None, False, True),
        6: ("not_adopted", None, False, False), 7: ("not_adopted", None, False, True), 8: ("not_adopted", None, False, True)}
    rates = {r[0]: (r[2], r[3], r[4]) for r in hs.adoption_rates(followed).collect()}
    assert rates == {"v1": (5, 2, 0.4), "v2": (1, 1, 1.0)}


def test_retention_counts_pauses_and_returns(spark):
    rows = [(1, "a", "2024-09-01", 3), (1, "a", "2024-09-20", 1), (1, "a", "2024-11-01", 2), (2, "a", "2024-09-30", 1),
            (2, "a", "2024-10-01", 0), (3, "a", "2024-12-31", 5), (3, "a", "2025-01-01", 5), (4, "b", "2024-12-01", 0)]
    usage = spark.createDataFrame([(a, f, day(d), n) for a, f, d, n in rows],
                                  "account_id bigint, feature_id string, usage_date date, usage_count bigint")
    found = sorted(map(tuple, hs.feature_retention(usage).collect()))
    assert found == [("a", day("2024-09-01"), 0, 2, 2, 1.0), ("a", day("2024-09-01"), 1, 2, 0, 0.0),
                     ("a", day("2024-09-01"), 2, 2, 1, 0.5), ("a", day("2024-09-01"), 3, 2, 0, 0.0),
                     ("a", day("2024-12-01"), 0, 1, 1, 1.0)]


@pytest.fixture(scope="module")
def known(spark):
    """Three accounts, one of which signs up after the cut-off of 2024-06-30."""
    def snapshot(account, at, plan):
        return account, day("2024-01-01"), plan, dt.datetime.fromisoformat(at)

    accounts = spark.createDataFrame(
        [snapshot(1, "2024-03-01 00:00", " Starter"), snapshot(1, "2024-07-01 00:00", "enterprise"),
         snapshot(2, "2024-06-30 23:00", "starter"), snapshot(3, "2024-07-02 00:00", "starter")],
        "account_id bigint, signup_date date, plan_tier string, snapshot_at timestamp").selectExpr(
        "*", "'monthly' contract_type", "1L team_size", "9L mrr", "1L tenure_days", "'x' industry", "0.1D churn_probability")
    features = spark.createDataFrame([("a", "starter", 1), ("b", "growth", 2), ("c", "starter", 3)],
                                     "feature_id string, plan_required string, catalog_position int")
    return accounts, features


def test_examples_hold_only_what_was_known(spark, known):
    accounts, features = known
    rows = [(1, 1, "a", "2024-05-01", 2), (2, 2, "a", "2024-02-01", 2), (3, 2, "c", "2024-06-30", 1), (4, 1, "c", "2024-09-28", 1),
            (5, 2, "b", "2024-09-29", 4), (6, 3, "a", "2024-08-01", 4), (4, 1, "c", "2024-09-28", 1)]
    usage = spark.createDataFrame([(u, a, f, day(d), n) for u, a, f, d, n in rows],
                                  "usage_id bigint, account_id bigint, feature_id string, usage_date date, usage_count bigint")
    first = spark.createDataFrame([(a, f, day(d)) for a, f, d in {(a, f, d) for _, a, f, d, _ in rows}], FIRST)
    found = hs.adoption_examples(accounts, features, usage, first, day("2024-06-30"))
    # Account 2 adopts b a day too late; account 3 wasn't known. Both known accounts use a, one of them c too.
    assert sorted(map(tuple, found.collect())) == [
        (day("2024-06-30"), 1, "b", 0, 181, False, 0.0, 0.0), (day("2024-06-30"), 1, "c", 1, 181, True, 0.5, 0.5)]
