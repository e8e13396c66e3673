"""DataFrame-level building blocks: size-checked broadcasts, exact global
ordinals without a single-partition window, and one-row totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest row count we accept for a hand-broadcast dimension (the catalog,
# plan lists, vocabularies). Above it the join is left to Spark's planner,
# which chooses a shuffle join from its own size estimate.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast for ``df`` only after checking its row count.

    Dimension tables such as the feature catalog have a fixed size that does
    not grow with the usage log; the count is a cheap job over that small
    table. When the count exceeds ``limit`` the plain DataFrame is returned so
    Spark can plan a shuffle join instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (a global ``agg`` without
    grouping, so exactly one row) to every row of ``df``."""
    return df.join(F.broadcast(totals), how="cross")


def global_ordinal(df: DataFrame, order_cols: list, idx_col: str = "idx",
                   num_partitions: int | None = None) -> DataFrame:
    """Zero-based position of every row in the total order ``order_cols``.

    The order must be strict (a key at its end). Rows are range-partitioned
    on the order, numbered within each partition, and shifted by the row
    counts of the partitions before them. No step gathers all rows in one
    task; the only global step works on one row per partition.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Within a partition, monotonically_increasing_id counts rows in order in
    # its low 33 bits, so after sorting each range the local position needs
    # no second shuffle.
    ranged = (
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.col("_pid").cast("bigint") * F.lit(1 << 33),
        )
    )
    local = ranged
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).fillna(0, subset=["_off"])
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(idx_col, (F.col("_off") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_off")
    )
