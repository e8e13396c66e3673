"""Jobs of this package over the tables of one folder.

Each function takes (spark, folder), reads the whole table it is meant for and
returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm.ball_tree_search import nearest_products
from uptake.llm.bloom_language_model import score_texts
from uptake.llm.byte_bpe import decode_tokens, encode_texts, read_ranks
from uptake.llm.embedding_dedup import near_duplicate_vectors
from uptake.llm.licence_scan import build_licence_index, licences_in
from uptake.llm.minhash_dedup import near_duplicate_groups
from uptake.llm.passage_dedup import repeated_passages
from uptake.llm.quality_trees import ACCEPTED, labelled_sample, quality_score, train_quality
from uptake.llm.secret_scan import common_words, secrets_in, seeded_findings, train_secret_forest
from uptake.llm.source_mixing import mix_sources
from uptake.llm.toxicity import toxicity_score, train_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def byte_bpe_ranks() -> dict[bytes, int]:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _fold(parts: int) -> Column:
    """Which of so many equal parts a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of near duplicates and whether it stays."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector with its near duplicates' count, group and whether it stays."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the words that the mix of all sources takes of it."""
    return mix_sources(_table(spark, folder, "documents"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document or line already holds, with offsets."""
    return repeated_passages(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document, learned from nine tenths of them."""
    return score_texts(_table(spark, folder, "documents"), training=_fold(10) != 0)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's BPE ids and of the bytes decoded from them."""
    ranks = byte_bpe_ranks()
    both = decode_tokens(encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return both.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def largest_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return nearest_products(_table(spark, folder, "embeddings"), queries=F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of quality of each document, learned from four fifths of the labels."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    trees = train_quality(labelled_sample(documents, labels, "quality", learnable=_fold(5) != 0))
    return documents.select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        quality_score(trees, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from three quarters of the labels."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = train_toxicity(labelled_sample(documents, labels, "toxic", learnable=_fold(4) != 2, rows=None))
    return documents.select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
        toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Each secret found in the documents, with its place and score."""
    documents = _table(spark, folder, "documents")
    words = common_words(documents)
    forest = train_secret_forest(seeded_findings(documents, dictionary=words), words)
    return documents.select("doc_id", F.explode(secrets_in(forest, F.col("text"), F.col("source"))).alias("found")).select(
        "doc_id", "found.*")


def licence_labels(documents: DataFrame) -> DataFrame:
    """The licences of each document, in short: how often and where it names one,
    the labels of those names, and the labels of all templates found."""
    def joined(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    scanned = documents.select("doc_id", licences_in(build_licence_index(documents), F.col("text")).alias("scan"))
    places = F.col("scan.places")
    names = F.filter(places, lambda p: p["name"])
    words = F.transform(names, lambda p: p["word"])
    return scanned.select(
        "doc_id", F.col("scan.n_words").alias("n_words"), F.size(names).cast("bigint").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        joined(names).alias("base_labels"), joined(places).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda p: p["score"])), F.lit(0.0)).alias("score"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licence_labels(_table(spark, folder, "documents"))
