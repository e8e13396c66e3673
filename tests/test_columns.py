"""Column helpers on small rows built here, including rounding edge cases."""

from pyspark.sql import functions as F

from uptake.functions.columns import round_decimal_half_up


def test_decimal_halves_round_up(spark):
    # 0.2145 x 0.3 is 0.06434999999999999 in binary but 0.06435 as a decimal.
    rows = [(0.2145, 0.3, 0.0644), (0.1, 0.12345, 0.0123), (-0.2145, 0.3, -0.0644),
            (0.5, 0.00005, 0.0), (0.0, 0.7, 0.0), (None, 0.3, None)]
    df = spark.createDataFrame(rows, "a double, b double, want double")
    got = df.select(round_decimal_half_up(F.col("a") * F.col("b"), 4).alias("got"), "want").collect()
    for r in got:
        assert r["got"] == r["want"] or (r["got"] is None and r["want"] is None)
