"""Reading inputs and writing results.

``Tables`` reads each input once per job with its declared schema from a
folder of Parquet (or CSV) files; ``save_table`` and ``load_table`` persist
intermediate and final tables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    path = os.path.join(folder, f"{name}.{fmt}")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.format(fmt).load(path)


@dataclass
class Tables:
    """Lazy, memoised access to the input tables of one folder."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name, self.fmt)
        return self._cache[name]


def save_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
               partition_by: list[str] | None = None) -> None:
    """Write a table; list columns are pipe-joined when the format is CSV."""
    if fmt == "csv":
        cols = []
        for f in df.schema.fields:
            if f.dataType.typeName() == "array":
                cols.append(F.array_join(F.col(f.name), "|").alias(f.name))
            else:
                cols.append(F.col(f.name))
        df = df.select(*cols)
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def publish(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a table and return it as written."""
    save_table(df, path, fmt)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def publish_checked(checked: DataFrame, path: str, reason_col: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Write accepted and rejected rows in one pass, each to its own partition of
    ``status``. Rows without a reason are accepted. Returns both as written, the
    rejected ones with their reason."""
    status = F.when(F.col(reason_col).isNull(), "accepted").otherwise("rejected")
    marked = checked.withColumn("status", status)
    save_table(marked, path, partition_by=["status"])
    written = checked.sparkSession.read.schema(marked.schema).parquet(path)
    return (written.where("status = 'accepted'").drop(reason_col, "status"),
            written.where("status = 'rejected'").drop("status"))


def load_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read back a table written by ``save_table``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path)
