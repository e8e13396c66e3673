"""Exact largest inner products by ball trees, branch and bound.

1. The vectors are dealt into shards of bounded size, and a task builds a ball
   tree over each: nested sets of vectors, each with its centre and radius. A
   query q has no product above q . centre + |q| * radius within a ball.
2. The queries come in blocks of bounded size. Each block first searches one
   shard; its kth best scores there are a floor for the search of all others.
3. In a shard, each query visits the balls in the order of their upper bounds,
   all queries of a block side by side, and leaves when the next bound is below
   the kth score it already has.

Components x are turned into floor(256 * x), so scores are exact integers.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.session import cut_lineage, ship_package

SCALE = 256
SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 16384, 2048, 128
# Largest quantised component for which sums of products stay exact in doubles.
MOST_COMPONENT = 1 << 22

_FOUND = "query_id bigint, vec_id bigint, score bigint"


def nearest_products(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """The k largest inner products of each query with all other vectors.

    ``queries`` is a boolean column expression over ``vectors`` that picks the
    queries; a vector is compared with every row whose id differs. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    Vectors that are null, empty or hold null or non-finite components take no
    part, nor do those with a component of 2**14 or more in size, whose products
    doubles can't hold exactly. Vectors meet only others of their length.
    """
    ship_package(vectors.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    whole = F.transform(vector, lambda x: F.floor(x * SCALE).cast("double"))
    usable = F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < MOST_COMPONENT // SCALE, F.lit(False))), F.lit(False))
    rows = cut_lineage(vectors.where(usable).select(
        F.col(id_col).cast("bigint").alias("vec_id"), whole.cast("array<int>").alias("vector"),
        F.size(vector).alias("length"), F.coalesce(queries, F.lit(False)).alias("asks")))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    trees = cut_lineage(
        rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards))).groupBy("length", "shard")
        .applyInPandas(_build_tree, "length int, shard bigint, tree binary"))
    asked = rows.where("asks").select(
        F.col("vec_id").alias("query_id"), "vector", "length").dropDuplicates(["query_id"])
    blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))

    def search(some: DataFrame, shard: Column) -> DataFrame:
        """Search the given shards for blocks of queries with their floors."""
        packed = some.groupBy("length", "block").applyInPandas(_pack, "length int, block bigint, queries binary")
        met = packed.select("*", shard.alias("shard")).join(trees, ["length", "shard"])
        return met.groupBy("length", "shard", "block").applyInPandas(
            lambda pair: _search(pair["queries"][0], pair["tree"][0], k), _FOUND)

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    home = F.pmod("block", F.lit(shards))
    first = cut_lineage(search(asked.withColumn("floor", F.lit(None).cast("bigint")), home))
    floors = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("low")).select(
        "query_id", F.when(F.col("n") >= k, F.col("low")).alias("floor"))
    others = F.explode(F.filter(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint")),
                                lambda shard: shard != home))
    rest = search(asked.join(floors, "query_id", "left"), others)
    return first.unionByName(rest).withColumn("rank", F.row_number().over(by_score)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _build_tree(rows: pd.DataFrame) -> pd.DataFrame:
    """A shard as a ball tree: rows in the tree's order, and for each ball its
    centre, radius, range of rows and first child (0 for a leaf)."""
    vectors = np.stack(rows["vector"]).astype(np.float64)
    order, balls, waiting = np.arange(len(rows)), [], [(0, len(rows))]
    while len(balls) < len(waiting):
        low, high = waiting[len(balls)]
        own = vectors[order[low:high]]
        centre = own.mean(axis=0)
        away = np.linalg.norm(own - centre, axis=1)
        child = 0
        if high - low > LEAF_ROWS and away.max() > 0:
            # Halve along the line from the farthest vector to the one farthest from it.
            far = own[away.argmax()]
            line = far - own[np.linalg.norm(own - far, axis=1).argmax()]
            half = (high - low) // 2
            order[low:high] = order[low:high][np.argpartition(own @ line, half)]
            child = len(waiting)
            waiting += [(low, low + half), (low + half, high)]
        balls.append((centre, away.max(), low, high, child))
    centres, radii, lows, highs, children = map(np.array, zip(*balls))
    tree = pickle.dumps((rows["vec_id"].to_numpy()[order], vectors[order].astype(np.int32), centres, radii,
                         lows, highs, children))
    return pd.DataFrame({"length": rows["length"][:1], "shard": rows["shard"][:1], "tree": [tree]})


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """A block of queries with the scores that theirs must reach."""
    floor = rows["floor"].astype("float64").fillna(-np.inf).to_numpy()
    block = pickle.dumps((rows["query_id"].to_numpy(), np.stack(rows["vector"]), floor))
    return pd.DataFrame({"length": rows["length"][:1], "block": rows["block"][:1], "queries": [block]})


def _search(block: bytes, tree: bytes, k: int) -> pd.DataFrame:
    """The best k of a shard for each query of a block, without those below its floor."""
    asks, queries, floor = pickle.loads(block)
    names, vectors, centres, radii, lows, highs, children = pickle.loads(tree)
    queries = queries.astype(np.float64)
    norms = np.linalg.norm(queries, axis=1)
    # The bound of every ball, raised by more than its rounding error.
    bounds = queries @ centres.T + norms[:, None] * radii * (1 + 1e-9)
    bounds += 1e-9 * norms[:, None] * (np.linalg.norm(centres, axis=1) + 1) + 1e-6
    scores = np.full((len(asks), k), -np.inf)
    found = np.full((len(asks), k), np.iinfo(np.int64).max)
    waiting = [(-bounds[:, 0].max(), 0)]
    while waiting:
        _, ball = heapq.heappop(waiting)
        near = np.flatnonzero(bounds[:, ball] >= np.maximum(floor, scores[:, -1]))
        if not len(near):
            continue
        if children[ball]:
            for child in (children[ball], children[ball] + 1):
                heapq.heappush(waiting, (-bounds[near, child].max(), int(child)))
            continue
        own = slice(lows[ball], highs[ball])
        new = queries[near] @ vectors[own].T.astype(np.float64)
        new[asks[near][:, None] == names[own]] = -np.inf
        both = np.concatenate([scores[near], new], axis=1)
        ids = np.concatenate([found[near], np.broadcast_to(names[own], new.shape)], axis=1)
        best = np.lexsort((ids, -both), axis=1)[:, :k]
        scores[near], found[near] = np.take_along_axis(both, best, 1), np.take_along_axis(ids, best, 1)
    kept = (scores >= floor[:, None]) & np.isfinite(scores)
    return pd.DataFrame({"query_id": np.repeat(asks, kept.sum(axis=1)), "vec_id": found[kept],
                         "score": scores[kept].astype(np.int64)})
