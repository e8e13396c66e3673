"""Hard negatives for contrastive training, from exact integer products.

A hard negative is a row of another label that scores almost as high with an
anchor as one of the anchor's positives. Scores are inner products of whole
numbers, computed by table look-ups (the method of the Four Russians):

1. The rows are dealt into shards of bounded size, whatever their labels. A
   shard keeps its vectors as bit planes: for eight components at a time, one
   byte holds the same bit of each.
2. For each anchor and each eight components a table gives the sum of every
   subset of the anchor's components, 256 sums in all. The byte of a bit plane
   is thus the index of its share of the score.
3. The shares of a plane are added up, and the planes after a shift by their
   place. This gives every score in full.

A first pass finds each anchor's positives among rows of its label; a second
one scores the rows of other labels and keeps those in reach of a positive.
Between them each anchor meets each row once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.session import cut_lineage, ship_package

SCALE = 256
SHARD_ROWS, BLOCK_ROWS = 16384, 2048
# Partitions that the meetings of blocks and shards are dealt to at most.
MOST_TASKS = 10_000
# Scores held at once by a task; more anchors than that are taken in turns.
SCORES_AT_ONCE = 1 << 21

_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """The hard negatives of each anchor and positive.

    ``anchors`` is a boolean column expression over ``vectors``. An anchor's
    positives are the ``positives`` rows of its label with the highest scores.
    For each of them, the first ``negatives`` rows of other labels are returned
    whose score is at most the positive's and at least ``least_percent`` percent
    of it. Higher scores come first, then smaller ids. Components x count as
    floor(256 * x); an anchor is compared with every row whose id differs.

    Rows whose id, label or vector is null, or whose vector is empty or holds a
    null or non-finite component, take no part. Vectors meet only others of
    their length. A score outside the range of a bigint counts as its end.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.
    """
    ship_package(vectors.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector) > 0) & finite
    rows = cut_lineage(vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
        vector.alias("vector"), F.size(vector).alias("length"), F.coalesce(anchors, F.lit(False)).alias("asks")))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    planes = cut_lineage(
        rows.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards))).groupBy("length", "shard")
        .applyInPandas(_bit_planes, "length int, shard bigint, planes binary"))
    asked = rows.where("asks").dropDuplicates(["id"]).select("id", "label", "vector", "length")
    blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))

    def score(some: DataFrame, search, schema: str) -> DataFrame:
        """Let each block of anchors meet each shard."""
        packed = some.groupBy("length", "block").applyInPandas(_pack, "length int, block bigint, anchors binary")
        met = packed.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))))

        def all_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for block, shard in zip(batch["anchors"], batch["planes"]):
                    found = list(search(pickle.loads(block), pickle.loads(shard)))
                    if found:
                        columns = [np.concatenate(column) for column in zip(*found)]
                        yield pd.DataFrame(dict(zip(names, columns)))

        names = [column.split()[0] for column in schema.split(", ")]
        dealt = met.join(planes, ["length", "shard"]).select("anchors", "planes").repartition(
            min(MOST_TASKS, blocks * shards))
        return dealt.mapInPandas(all_pairs, schema)

    nothing = F.array().cast("array<bigint>")
    same = score(asked.withColumn("reach", nothing), lambda block, shard: _positives(block, shard, positives),
                 "anchor_id bigint, positive_id bigint, positive_score bigint")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = cut_lineage(same.withColumn("rank", F.row_number().over(by_score)).where(
        F.col("rank") <= positives).drop("rank"))

    reach = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("reach"))
    others = score(asked.join(reach, "id"), lambda block, shard: _negatives(block, shard, negatives, least_percent),
                   "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    in_reach = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    best = others.withColumn("rank", F.row_number().over(in_reach)).where(F.col("rank") <= negatives)
    return chosen.join(best, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _whole(vectors: pd.Series) -> np.ndarray:
    """Components as whole numbers: 64-bit ones where they are small enough."""
    scaled = np.floor(np.stack(vectors).astype(np.float64) * SCALE)
    if np.abs(scaled).max(initial=0) < 1 << 62:
        return scaled.astype(np.int64)
    # Beyond doubles, the factor is applied to the exact value.
    exact = [[int(x) * SCALE if abs(x) > 1 << 53 else int(np.floor(x * SCALE)) for x in row] for row in vectors]
    return np.array(exact, dtype=object)


def _bit_planes(rows: pd.DataFrame) -> pd.DataFrame:
    """A shard as (ids, labels, least component, planes): planes[b, g] has for
    each row the byte of bit b of the components 8 g to 8 g + 7, each less the
    least component of the shard."""
    whole = _whole(rows["vector"])
    least = int(whole.min())
    above = whole.astype(object) - least if int(whole.max()) - least >= 1 << 62 else whole - least
    bits = int(above.max()).bit_length()
    planes = np.stack([np.packbits((above >> b & 1).astype(np.uint8), axis=1, bitorder="little").T
                       for b in range(bits)]) if bits else np.zeros((0, 1, len(rows)), np.uint8)
    shard = pickle.dumps((rows["id"].to_numpy(), rows["label"].to_numpy(), least, planes))
    return pd.DataFrame({"length": rows["length"][:1], "shard": rows["shard"][:1], "planes": [shard]})


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """A block of anchors with the scores of their positives."""
    block = pickle.dumps((rows["id"].to_numpy(), rows["label"].to_numpy(), _whole(rows["vector"]),
                          [np.sort(x)[::-1] for x in rows["reach"]]))
    return pd.DataFrame({"length": rows["length"][:1], "block": rows["block"][:1], "anchors": [block]})


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each anchor and each eight of its components, the sum of every
    subset; the set bits of an index say which components are in it."""
    eights = np.zeros((len(anchors), -(-anchors.shape[1] // 8), 8), dtype=anchors.dtype)
    eights.reshape(len(anchors), -1)[:, :anchors.shape[1]] = anchors
    sums = np.zeros((*eights.shape[:2], 256), dtype=anchors.dtype)
    for k in range(8):
        sums[..., 1 << k:2 << k] = sums[..., :1 << k] + eights[..., k:k + 1]
    return sums


def plane_scores(anchors: np.ndarray, least: int, planes: np.ndarray) -> np.ndarray:
    """Inner products of each anchor with each row of a shard."""
    largest = (least.bit_length() + len(planes)) + int(np.abs(anchors).max()).bit_length()
    if largest + anchors.shape[1].bit_length() > 61:
        anchors = anchors.astype(object)
    sums = subset_sums(anchors)
    scores = np.zeros((len(anchors), planes.shape[2]), dtype=anchors.dtype)
    scores += (anchors.sum(axis=1) * least)[:, None]
    for one, tables in zip(scores, sums):
        for bit, plane in enumerate(planes):
            share = tables[0].take(plane[0])
            for table, index in zip(tables[1:], plane[1:]):
                share += table.take(index)
            one += share << bit
    return np.clip(scores, _LEAST, _MOST).astype(np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, then smallest ids."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= kth)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], ~scores[near]))[:k]]


def _meetings(block: tuple, shard: tuple, same: bool) -> Iterator[tuple]:
    """Each anchor with the ids and scores of the shard's rows of its label, or
    of all other labels."""
    names, labels, anchors, reach = block
    ids, shard_labels, least, planes = shard
    for label in pd.unique(labels):
        rows = np.flatnonzero((shard_labels == label) == same)
        if not len(rows):
            continue
        asks = np.flatnonzero(labels == label)
        some = planes[:, :, rows]
        step = max(1, SCORES_AT_ONCE // len(rows))
        for at in range(0, len(asks), step):
            part = asks[at:at + step]
            for ask, scores in zip(part, plane_scores(anchors[part], least, some)):
                yield names[ask], reach[ask], ids[rows], scores


def _positives(block: tuple, shard: tuple, k: int) -> Iterator[tuple]:
    """The shard's best rows of each anchor's label: anchor, row and score."""
    for name, _, ids, scores in _meetings(block, shard, same=True):
        other = np.flatnonzero(ids != name)
        best = other[_first(scores[other], ids[other], k)]
        yield np.full(len(best), name), ids[best], scores[best]


def _negatives(block: tuple, shard: tuple, k: int, least_percent: int) -> Iterator[tuple]:
    """The shard's best rows of other labels within reach of each positive:
    anchor, the positive's score, row and score."""
    for name, reach, ids, scores in _meetings(block, shard, same=False):
        for top in map(int, reach):
            low = -(-least_percent * top // 100)
            near = np.flatnonzero((scores >= low) & (scores <= top) & (ids != name))
            best = near[_first(scores[near], ids[near], k)]
            yield np.full(len(best), name), np.full(len(best), top), ids[best], scores[best]
