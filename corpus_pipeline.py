"""Preparing a corpus: from raw documents to mixed, encoded training text.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
each stage's result to the shared checkpoint folder and hands it to the next.
All stages but the last return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm.byte_bpe import encode_texts
from uptake.llm.minhash_dedup import near_duplicate_groups
from uptake.llm.quality_trees import ACCEPTED, labelled_sample, quality_score, train_quality
from uptake.llm.queries import byte_bpe_ranks
from uptake.llm.secret_scan import common_words, secrets_in, seeded_findings, train_secret_forest, without_secrets
from uptake.llm.source_mixing import mix_sources
from uptake.session import scratch_path


def _with_row_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a unique number (_row) each, written so that it stays
    the same; a doc_id may be null or occur with several texts."""
    path = scratch_path(spark, "rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    trees = train_quality(labelled_sample(docs, labels, "quality", learnable=F.lit(True)))
    return docs.where(quality_score(trees, F.col("text")) >= ACCEPTED)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of lowest doc_id of each group of near duplicates; of
    repeated rows one stays."""
    rows = _with_row_ids(spark, docs)
    groups = near_duplicate_groups(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    words = common_words(docs)
    forest = train_secret_forest(seeded_findings(docs, dictionary=words), words)
    found = docs.withColumn("_found", secrets_in(forest, F.col("text"), F.col("source")))
    return found.withColumn("text", without_secrets(F.col("text"), F.col("_found"))).withColumn(
        "n_chars", F.when(F.size("_found") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(
        *docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    rows = _with_row_ids(spark, docs)
    copies = mix_sources(rows, id_col="_row").where("copies > 0").select(
        F.col("doc_id").alias("_row"), F.col("copies").alias("_copies"))
    return rows.join(copies, "_row").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts as ids of the byte-level BPE vocabulary."""
    return encode_texts(docs, byte_bpe_ranks())


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mixing", mix_by_weight),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
