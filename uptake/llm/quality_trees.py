"""Quality classifier: histogram gradient-boosted trees over text statistics.

Each text becomes a row of statistics, computed with array operations for a
whole batch. The trees are grown on binned statistics of a bounded sample of
labelled texts, and flattened into arrays: a batch of rows walks down all trees
at once by indexing, without a branch in Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.frames import bounded_broadcast
from uptake.llm.binned_trees import Binned, Trees
from uptake.llm.text_arrays import pieces, text_bytes, word_starts_and_hashes
from uptake.session import ship_package

# Labelled texts to learn from at most, those whose ids hash lowest.
SAMPLE_ROWS = 16_000
TREES, DEPTH, LEARNING_RATE, LEAF_WEIGHT = 60, 4, 0.2, 2.0
ACCEPTED = 0.3

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()", b"!", b"|", b"#$%&*@^~<>{}[]\\=+_/", b"\n",
            bytes(range(128, 256))]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text: sizes, shares of character classes and of
    repeated, distinct, capital and marked words. An empty text has zeros."""
    data, offsets = text_bytes(column)
    rows = [np.zeros((0, len(_CLASSES) + 9))]
    for lo, hi in pieces(offsets):
        part, at = data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        starts, ends, words, first = word_starts_and_hashes(part, at)
        size, count = np.diff(at), np.diff(first)

        def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
            total = np.concatenate(([0.0], np.cumsum(flags, dtype=np.float64)))
            return (total[edges[1:]] - total[edges[:-1]]) / np.maximum(np.diff(edges), 1)

        def repeats(distance: int) -> np.ndarray:
            same = np.zeros(len(words), dtype=bool)
            same[distance:] = words[distance:] == words[:-distance] if len(words) > distance else False
            return per_text(same, first)

        table = np.zeros((len(_CLASSES), 256), dtype=bool)
        for row, members in zip(table, _CLASSES):
            row[list(members)] = True
        text = np.repeat(np.arange(hi - lo), count)
        order = np.lexsort((words, text))
        fresh = np.ones(len(words), dtype=bool)
        fresh[1:] = (words[order][1:] != words[order][:-1]) | (text[1:] != text[:-1])
        rows.append(np.column_stack([
            np.log1p(size), np.log1p(count), per_text(ends - starts, first), per_text((ends - starts) > 20, first),
            repeats(1), repeats(2), per_text(fresh, first), per_text(table[0][part[starts]], first),
            per_text(~table[2][part[ends - 1]] & (part[ends - 1] < 65), first),
            *(per_text(members[part], at) for members in table)]))
    return np.concatenate(rows)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def grow_boosted_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost trees on logistic loss. Without labels of both kinds every score
    is the labels' smoothed mean."""
    mean = (labels.sum() + 1) / (len(labels) + 2)
    trees = Trees.empty(TREES, DEPTH, float(np.log(mean / (1 - mean))))
    if len(np.unique(labels)) < 2:
        return trees
    binned = Binned.of(rows)
    total = np.full(len(rows), trees.start)
    for tree in range(TREES):
        p = _logistic(total)
        total += LEARNING_RATE * trees.grow(tree, binned, labels - p, p * (1 - p), LEAF_WEIGHT)
    trees.value *= LEARNING_RATE
    return trees


def labelled_sample(documents: DataFrame, labels: DataFrame, label_col: str, learnable: Column,
                    id_col: str = "doc_id", text_col: str = "text", rows: int | None = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` texts with a label of 0 or 1, those whose ids hash lowest.
    All of them if ``rows`` is None.

    ``learnable`` is a boolean column expression over ``labels``.
    """
    chosen = labels.where(learnable & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(
        F.max(label_col).cast("int").alias("label"))
    if rows is not None:
        chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(rows)
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(bounded_broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "label")


def train_quality(sample: DataFrame) -> Trees:
    """Grow the classifier's trees on a bounded sample of (doc_id, text, label)."""
    ship_package(sample.sparkSession)
    statistics = F.arrow_udf(lambda texts: pa.array(list(text_statistics(texts)), pa.list_(pa.float64())),
                             "array<double>")
    # A repeated document counts once, and the order of rows doesn't matter.
    rows = sample.select("doc_id", "label", statistics("text").alias("row")).distinct().orderBy("doc_id", "row").toPandas()
    features = np.stack(rows["row"]) if len(rows) else np.zeros((0, len(_CLASSES) + 9))
    return grow_boosted_trees(features, rows["label"].to_numpy(dtype=np.float64))


def quality_score(trees: Trees, text: Column) -> Column:
    """Probability that a text is of quality; null counts as an empty text."""
    return F.arrow_udf(lambda texts: pa.array(_logistic(trees.sums(text_statistics(texts)))), "double")(text)
