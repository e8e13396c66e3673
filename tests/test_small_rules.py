"""Hand-written values for small rules that compare badly with generated ones."""

from uptake.operators.experiments import assign_arms
from uptake.operators.ranking import top_k_ranked
from uptake.operators.splits import ranker_user_split


def test_one_account_is_control_but_trains_the_ranker(spark):
    one = spark.createDataFrame([(7,)], "account_id bigint")
    assert [r.arm for r in assign_arms(one).collect()] == ["control"]
    assert [r.role for r in ranker_user_split(one).collect()] == ["fit"]


def test_signals_round_half_up_on_their_decimal_value(spark):
    # 0.2145 * 0.3 is 0.06435, but its nearest double lies just below.
    row = (1, "a", 1, 0.5, 0.0, 0.2145 * 0.3, 0.0, 0.0, "b")
    scored = spark.createDataFrame([row], "account_id bigint, feature_id string, catalog_position int, score double, "
                                   "adoption_gap double, churn_boost double, neighbor_rate double, "
                                   "co_adoption double, source_feature string")
    assert top_k_ranked(scored).first().churn_boost == 0.0644
