"""Similarity joins: exact and approximate cosine neighbours, co-adoption
(Jaccard) between features, and the per-pair signals built on them.

None of these emits all pairs of a group as rows. Cosine neighbours compare
blocks of vectors of bounded size in NumPy, pass over those too far away, and
keep only the best so far; co-adoption counts come from per-partition incidence-matrix products that
are summed by feature pair.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.functions.frames import bounded_broadcast, global_ordinal
from uptake.operators.retrieval import _round_half_up, _stack
from uptake.operators.usage import with_ctes
from uptake.session import cut_lineage, ship_package

NEIGHBOR_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("neighbor_id", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)

DEFAULT_BLOCK_ROWS = 4096


def _unit_rows(mat: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(mat, axis=1)
    out = np.zeros_like(mat)
    nz = norms > 0
    out[nz] = mat[nz] / norms[nz, None]
    return out


def _local_top_k(q_ids, q_vecs, c_ids, c_vecs, k, round_to):
    """Top k candidates per query by cosine (self excluded by id), ties to the
    lower candidate id. Returns a pandas frame in NEIGHBOR_SCHEMA."""
    sims = _round_half_up(_unit_rows(q_vecs) @ _unit_rows(c_vecs).T, round_to)
    sims[q_ids[:, None] == c_ids[None, :]] = -np.inf
    # All that reach the kth similarity, ties included, then the first k of them.
    kth = np.partition(sims, max(0, sims.shape[1] - k), axis=1)[:, max(0, sims.shape[1] - k)]
    rows, cols = np.nonzero((sims >= kth[:, None]) & (sims > -np.inf))
    order = np.lexsort((c_ids[cols], -sims[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    rows, cols = rows[first], cols[first]
    return pd.DataFrame({"account_id": q_ids[rows], "neighbor_id": c_ids[cols], "similarity": sims[rows, cols]})


# Accounts for each pivot of the exact search, and pivots at most.
ACCOUNTS_PER_PIVOT, MOST_PIVOTS = 1024, 2048
# Queries that one task answers at most.
QUERIES_PER_TASK = 262_144


def highest_similarity(queries: np.ndarray, pivots: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """The cosine that a query can have at most with a vector around each pivot.

    Angles obey the triangle inequality: a vector within ``radii`` of a pivot is no
    nearer to the query than the pivot's angle less that radius. Zero vectors have
    a similarity of 0 with all; those among the others make up the last cell.
    """
    angles = np.arccos(np.clip(queries @ pivots.T, -1, 1)) - radii
    reach = np.column_stack([np.cos(np.maximum(angles, 0)), np.zeros(len(queries))])
    reach[~queries.any(axis=1)] = 0
    return reach


class Nearest:
    """The k most similar candidates of a set of queries, as candidates come in.

    ``floors`` holds a similarity that each query's kth neighbour has at least.
    Hits below it are dropped whenever they have doubled, which raises it.
    """

    # Similarities are compared before they are rounded.
    SLACK = 2e-6

    def __init__(self, ids: np.ndarray, units: np.ndarray, k: int, round_to: int | None):
        self.ids, self.units, self.k, self.round_to = ids, units, k, round_to
        self.floors = np.full(len(ids), -np.inf)
        self.hits, self.held, self.limit = [], 0, 2 * k * len(ids)

    def meet(self, rows: np.ndarray, ids: np.ndarray, units: np.ndarray) -> None:
        """Compare the queries at ``rows`` with some candidates."""
        for start in range(0, len(rows), 2048):
            some = rows[start:start + 2048]
            sims = self.units[some] @ units.T
            query, other = np.divmod(np.flatnonzero(sims >= (self.floors[some] - self.SLACK)[:, None]), len(ids))
            sims, query, other = sims[query, other], some[query], ids[other]
            apart = self.ids[query] != other
            self.hits.append((query[apart], other[apart], sims[apart]))
            self.held += int(apart.sum())
            if self.held > self.limit:
                self.drop()

    def _gathered(self) -> list[np.ndarray]:
        none = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return [np.concatenate(part) for part in zip(none, *self.hits)]

    def drop(self) -> None:
        query, other, sims = self._gathered()
        order = np.argsort(4.0 * query - sims)
        first = np.searchsorted(query[order], np.arange(len(self.ids) + 1))
        full = np.flatnonzero(np.diff(first) >= self.k)
        self.floors[full] = np.maximum(self.floors[full], sims[order[first[full] + self.k - 1]] - self.SLACK)
        kept = sims >= self.floors[query] - self.SLACK
        self.hits, self.held = [(query[kept], other[kept], sims[kept])], int(kept.sum())
        self.limit = 2 * max(self.held, self.k * len(self.ids))

    def result(self) -> pd.DataFrame:
        """Each query's neighbours by similarity, ties by id."""
        self.drop()
        query, other, sims = self._gathered()
        sims = _round_half_up(sims, self.round_to)
        order = np.lexsort((other, -sims, query))
        query, other, sims = query[order], other[order], sims[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
        top = rank <= self.k
        return pd.DataFrame({"account_id": self.ids[query[top]], "neighbor_id": other[top], "similarity": sims[top],
                             "rank": rank[top].astype(np.int32)})


def _packed(rows: DataFrame, keys: list[str], dim: int) -> DataFrame:
    """Rows of about 8 KB with the ids and vectors of some accounts that agree in ``keys``."""
    size = max(1, 1024 // dim)
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("_packs"))
    return rows.join(F.broadcast(sizes), keys).groupBy(*keys, F.pmod(F.xxhash64("account_id"), "_packs").alias("_pack")).agg(
        F.collect_list(F.struct("account_id", "vector")).alias("_rows")).select(
        *keys, F.col("_rows.account_id").alias("ids"), F.flatten("_rows.vector").alias("vectors"))


def cosine_neighbors(queries: DataFrame, candidates: DataFrame, k: int = 20, dim: int = 8,
                     round_to: int | None = 6, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Exact top-k cosine neighbours of each query among the candidates.

    Both sides are (account_id, vector). Each candidate belongs to the cell of its
    nearest pivot, one of a bounded number of candidates. A task holds a share of
    the queries and their best neighbours so far; the candidates pass by cell after
    cell, and a query meets only those cells that can better its kth neighbour.
    So no pair or partial list is ever shuffled, only the candidates, once for each
    task. The result equals comparing all pairs.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    # Of equal vectors only the k + 1 lowest ids can be anyone's neighbours.
    alike = Window.partitionBy("vector").orderBy("account_id")
    candidates = cut_lineage(candidates.select("account_id", "vector", F.dense_rank().over(alike).alias("_place")).where(
        F.col("_place") <= k + 1).drop("_place"))
    n = candidates.count()
    count = min(MOST_PIVOTS, max(1, n // ACCOUNTS_PER_PIVOT))
    chosen = candidates.orderBy(F.xxhash64("account_id"), "account_id").limit(count).toPandas().drop_duplicates("account_id")
    pivots = _unit_rows(_stack(chosen["vector"], dim))
    pivots = pivots[pivots.any(axis=1)]
    none = len(pivots)
    lowest = np.array([r[0] for r in candidates.select("account_id").distinct().orderBy("account_id").limit(k + 1).collect()],
                      dtype=np.int64)

    def assign(batches):
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole[start:start + 1024]
                unit = _unit_rows(_stack(batch["vector"], dim))
                near = unit @ pivots.T if none else np.zeros((len(unit), 1))
                cell = np.where(unit.any(axis=1), near.argmax(axis=1), none)
                yield pd.DataFrame({"account_id": batch["account_id"], "vector": list(unit), "cell": cell.astype(np.int32),
                                    "angle": np.arccos(np.clip(near.max(axis=1), -1, 1))})

    placed = cut_lineage(candidates.mapInPandas(assign, "account_id bigint, vector array<double>, cell int, angle double"))
    cells = placed.groupBy("cell").agg(F.max("angle").alias("radius")).toPandas().set_index("cell")
    radii = cells["radius"].reindex(range(none), fill_value=0.0).to_numpy() + 1e-7

    asked = queries.select("account_id", "vector")
    size = asked.count()
    tasks = max(1, -(-size // QUERIES_PER_TASK), min(spark.sparkContext.defaultParallelism, -(-size // block_rows)))
    zero = F.array_repeat(F.lit(0.0), dim)
    asked = asked.select("account_id", F.when(F.size("vector") > 0, F.col("vector")).otherwise(zero).alias("vector"),
                         F.pmod(F.xxhash64("account_id"), F.lit(tasks)).cast("int").alias("task"), F.lit(-1).alias("cell"))
    passing = _packed(placed.select("account_id", "vector", "cell"), ["cell"], dim).withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))

    def search(batches):
        """Queries come first (cell -1), then the candidates by cell."""
        asks, found = [], None
        for batch in batches:
            for cell, rows in batch.groupby("cell", sort=True):
                ids, vectors = np.concatenate(rows["ids"].to_list()), np.concatenate(rows["vectors"].to_list()).reshape(-1, dim)
                if cell == -1:
                    asks.append((ids, _unit_rows(vectors)))
                    continue
                if found is None:
                    if not asks:
                        break
                    ids_asked, units = map(np.concatenate, zip(*asks))
                    # A zero vector is equally similar to all.
                    some = units.any(axis=1)
                    for one in ids_asked[~some]:
                        others = lowest[lowest != one][:k]
                        yield pd.DataFrame({"account_id": one, "neighbor_id": others, "similarity": 0.0,
                                            "rank": np.arange(1, len(others) + 1, dtype=np.int32)})
                    found = Nearest(ids_asked[some], units[some], k, round_to)
                    if none > k:
                        for start in range(0, len(found.ids), 1024):
                            near = found.units[start:start + 1024] @ pivots.T
                            found.floors[start:start + 1024] = np.partition(near, none - k - 1, axis=1)[:, none - k - 1]
                if cell == none:
                    reach = np.zeros(len(found.ids))
                else:
                    reach = highest_similarity(found.units, pivots[cell:cell + 1], radii[cell:cell + 1])[:, 0]
                found.meet(np.flatnonzero(reach >= found.floors - 2 * found.SLACK), ids, vectors)
        if found is not None:
            yield found.result()

    columns = ["task", "cell", "ids", "vectors"]
    return _packed(asked, ["task", "cell"], dim).select(*columns).unionByName(passing.select(*columns)).repartitionById(
        tasks, "task").sortWithinPartitions("cell").mapInPandas(
        search, "account_id bigint, neighbor_id bigint, similarity double, rank int")


def approx_cosine_neighbors(vectors: DataFrame, k: int = 20, dim: int = 8, tables: int = 16,
                            bits: int | None = None, seed: int = 42, max_bucket: int = 2048,
                            round_to: int | None = None) -> DataFrame:
    """Approximate top-k cosine neighbours by random-hyperplane LSH.

    Each of ``tables`` hash tables signs the vectors against ``bits`` random
    hyperplanes; accounts sharing a signature in any table are compared
    exactly, inside one task per bucket, and only each bucket's local top k
    is emitted. Buckets above ``max_bucket`` are split by hash into tiles of half
    that size, and every two tiles are compared in a group of their own, so that
    no group grows with the data and no pair of a bucket is left out. Accounts left with fewer than k candidates
    (rare) are completed by an exact blocked search for those accounts only,
    so every account gets k neighbours when k others exist. Every reported
    similarity is the exact cosine.
    """
    n = vectors.count()
    if bits is None:
        bits = max(4, int(round(math.log2(max(n, 2) / 64.0))))
    rng = np.random.default_rng(seed)
    planes = rng.standard_normal((tables, bits, dim))
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast(planes)

    sig_schema = T.StructType(
        [
            T.StructField("account_id", T.LongType()),
            T.StructField("vector", T.ArrayType(T.DoubleType())),
            T.StructField("table", T.IntegerType()),
            T.StructField("bucket", T.LongType()),
        ]
    )

    def sign(batches):
        p = shared.value
        weights = (1 << np.arange(p.shape[1])).astype(np.int64)
        for pdf in batches:
            if pdf.empty:
                continue
            mat = _stack(pdf["vector"], dim)
            vec_lists = [list(map(float, row)) for row in mat]
            for t in range(p.shape[0]):
                bits_on = (mat @ p[t].T) > 0
                yield pd.DataFrame(
                    {
                        "account_id": pdf["account_id"].to_numpy(dtype=np.int64),
                        "vector": vec_lists,
                        "table": np.full(len(pdf), t, dtype=np.int32),
                        "bucket": bits_on.astype(np.int64) @ weights,
                    }
                )

    ship_package(vectors.sparkSession)
    signed = vectors.select("account_id", "vector").mapInPandas(sign, sig_schema)
    sizes = signed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("_size"))
    tiles = F.when(F.col("_size") <= max_bucket, 1).otherwise(F.ceil(F.col("_size") / max(1, max_bucket // 2)))
    tiled = (
        signed.join(sizes, ["table", "bucket"]).withColumn("_tiles", tiles.cast("long"))
        .withColumn("tile", F.pmod(F.xxhash64("account_id"), F.col("_tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_tiles") - 1)))
        .where((F.col("other") != F.col("tile")) | (F.col("_tiles") == 1))
        .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
        .select("account_id", "vector", "table", "bucket", "low", "high")
    )

    def bucket_top(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = pdf["account_id"].to_numpy(dtype=np.int64)
        mat = _stack(pdf["vector"], dim)
        return _local_top_k(ids, mat, ids, mat, k, round_to)

    local = tiled.groupBy("table", "bucket", "low", "high").applyInPandas(bucket_top, NEIGHBOR_SCHEMA)
    best = local.groupBy("account_id", "neighbor_id").agg(F.max("similarity").alias("similarity"))
    w = Window.partitionBy("account_id").orderBy(F.col("similarity").desc(), F.col("neighbor_id"))
    found = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    have = found.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"))
    short = (
        vectors.select("account_id", "vector")
        .join(have, "account_id", "left")
        .where(F.coalesce(F.col("_n"), F.lit(0)) < F.lit(min(k, n - 1)))
        .select("account_id", "vector")
    )
    if short.limit(1).count() == 0:
        return found.select("account_id", "neighbor_id", "similarity", F.col("rank").cast("int").alias("rank"))
    filled = cosine_neighbors(short, vectors.select("account_id", "vector"), k, dim, round_to)
    kept = found.join(short.select("account_id"), "account_id", "left_anti").select(
        "account_id", "neighbor_id", "similarity", F.col("rank").cast("int").alias("rank")
    )
    return kept.unionByName(filled)


def similar_accounts(query_ids: DataFrame, vectors: DataFrame, interactions: DataFrame,
                     features: DataFrame, n: int = 5, dim: int = 8) -> tuple[DataFrame, DataFrame]:
    """The n most similar other accounts of each queried account, with the
    features both use (catalog order). Returns (result, rejects): query ids
    that are not known accounts go to the rejects table."""
    if not 1 <= n <= 50:
        raise ValueError("n must be within 1..50")
    q = query_ids.select("account_id").distinct()
    rejects = q.join(vectors.select("account_id"), "account_id", "left_anti").withColumn(
        "reason", F.lit("unknown_account")
    )
    queries = vectors.join(q, "account_id", "left_semi")
    top = cosine_neighbors(queries, vectors, n, dim, round_to=6)
    used = (
        interactions.join(bounded_broadcast(features.select("feature_id", "catalog_position")), "feature_id")
        .groupBy("account_id")
        .agg(F.collect_set(F.struct("catalog_position", "feature_id")).alias("_used"))
    )
    mine = used.withColumnRenamed("_used", "_a")
    theirs = used.withColumnRenamed("account_id", "neighbor_id").withColumnRenamed("_used", "_b")
    shared = F.transform(
        F.array_sort(F.array_intersect(F.coalesce("_a", F.array()), F.coalesce("_b", F.array()))),
        lambda s: s["feature_id"],
    )
    out = (
        top.join(mine, "account_id", "left")
        .join(theirs, "neighbor_id", "left")
        .select(
            "account_id", "rank", F.col("neighbor_id").alias("similar_id"), "similarity",
            shared.cast("array<string>").alias("shared_features"),
        )
    )
    return out, rejects


def cooccurrence_counts(train: DataFrame, features: DataFrame) -> DataFrame:
    """(feature_a, feature_b, both) over accounts, the diagonal holding each
    feature's adopter count.

    Each account's features are gathered (bounded by the catalog); each task
    builds the binary account-by-feature matrix of its batch and emits the
    non-zero cells of its product X^T X, at most catalog^2 rows per batch
    whatever the number of accounts. The partial matrices are summed by pair.
    """
    ids = [r[0] for r in bounded_broadcast(features.select("feature_id")).orderBy("feature_id").collect()]
    spark = train.sparkSession
    shared = spark.sparkContext.broadcast(ids)
    ship_package(train.sparkSession)
    baskets = train.groupBy("account_id").agg(F.collect_set("feature_id").alias("_items"))
    schema = T.StructType(
        [
            T.StructField("feature_a", T.StringType()),
            T.StructField("feature_b", T.StringType()),
            T.StructField("both", T.LongType()),
        ]
    )

    def partial(batches):
        names = np.asarray(shared.value, dtype=object)
        pos = {f: i for i, f in enumerate(names)}
        total = np.zeros((len(names), len(names)), dtype=np.int64)
        for pdf in batches:
            # Counts below 2**24 are exact in single precision, whose product is fast.
            x = np.zeros((len(pdf), len(names)), dtype=np.float32)
            for r, items in enumerate(pdf["_items"]):
                cols = [pos[i] for i in items if i in pos]
                x[r, cols] = 1
            total += (x.T @ x).astype(np.int64)
        a, b = np.nonzero(total)
        if len(a):
            yield pd.DataFrame({"feature_a": names[a], "feature_b": names[b], "both": total[a, b]})

    return (
        baskets.select("_items").mapInPandas(partial, schema)
        .groupBy("feature_a", "feature_b")
        .agg(F.sum("both").alias("both"))
    )


def feature_jaccard(train: DataFrame, features: DataFrame) -> DataFrame:
    """Jaccard overlap of adopting accounts for every ordered pair of distinct
    features with at least one common account."""
    counts = cut_lineage(cooccurrence_counts(train, features))
    diag = counts.where(F.col("feature_a") == F.col("feature_b")).select(
        F.col("feature_a").alias("_f"), F.col("both").alias("_n")
    )
    pairs = counts.where(F.col("feature_a") != F.col("feature_b"))
    na = diag.withColumnRenamed("_f", "feature_a").withColumnRenamed("_n", "_na")
    nb = diag.withColumnRenamed("_f", "feature_b").withColumnRenamed("_n", "_nb")
    return (
        pairs.join(F.broadcast(na), "feature_a")
        .join(F.broadcast(nb), "feature_b")
        .select(
            "feature_a", "feature_b", F.col("both").cast("bigint").alias("both"),
            (F.col("both") / (F.col("_na") + F.col("_nb") - F.col("both"))).alias("jaccard"),
        )
    )


def adoption_bitmaps(train: DataFrame, places: DataFrame) -> DataFrame:
    """(account_id, adopted): the features an account uses as a map from word to
    64 bits. ``places`` numbers the features (feature_id, place)."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("place") % 64).cast("int"))
    words = train.join(places, "feature_id").repartition("account_id").groupBy(
        "account_id", F.floor(F.col("place") / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("account_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("adopted"))


def with_neighbor_rate(pairs: DataFrame, neighbors: DataFrame, train: DataFrame, features: DataFrame) -> DataFrame:
    """``pairs`` with neighbor_rate, the share of the account's neighbours that use
    the feature in train.

    A neighbour brings one bitmap of its features, whatever their number, and each
    pair looks up its own bit in those of the account's neighbours. The pairs are
    shuffled by account alone.
    """
    places = bounded_broadcast(global_ordinal(features.select("feature_id"), ["feature_id"], "place", 1))
    bitmaps = adoption_bitmaps(train, places).withColumnRenamed("account_id", "neighbor_id")
    around = neighbors.select("account_id", "neighbor_id").join(bitmaps, "neighbor_id", "left").groupBy("account_id").agg(
        F.count("*").alias("_n"), F.collect_list("adopted").alias("_adopted"))
    word, bit = F.floor(F.col("place") / 64).cast("int"), (F.col("place") % 64).cast("int")
    users = F.filter("_adopted", lambda adopted: F.getbit(F.coalesce(F.try_element_at(adopted, word), F.lit(0)), bit) == 1)
    return pairs.join(places, "feature_id", "left").join(around, "account_id", "left").select(
        *pairs.columns, F.coalesce(F.size(users) / F.col("_n"), F.lit(0.0)).alias("neighbor_rate"))


def neighbor_adoption(pool: DataFrame, neighbors: DataFrame, train: DataFrame, features: DataFrame) -> DataFrame:
    """Share of the account's neighbours that use the feature, for each pair of the pool."""
    return with_neighbor_rate(pool.select("account_id", "feature_id"), neighbors, train, features)


# Largest catalog whose Jaccard matrix (catalog x catalog doubles) is sent to
# every task; the catalog doesn't grow with the usage log.
JACCARD_MATRIX_LIMIT = 5_000

# Accounts whose links a task looks up at once.
ACCOUNTS_AT_ONCE = 1024


def _strongest_links(train: DataFrame, jaccard: DataFrame, features: DataFrame,
                     pairs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """One row for each account with the catalog places of the asked features, the
    signal of each and the place of its source (-1: none); and the features' places.

    The Jaccard matrix is broadcast and an account's features (at most the catalog)
    are gathered into one row; a task takes the greatest value over the used columns
    of the matrix, so no account x link rows are ever shuffled.
    """
    spark = train.sparkSession
    catalog = features.select("feature_id", "catalog_position").orderBy("catalog_position", "feature_id").limit(
        JACCARD_MATRIX_LIMIT + 1).toPandas()
    ids = catalog["feature_id"].to_numpy(dtype=object)
    if len(ids) > JACCARD_MATRIX_LIMIT:
        raise ValueError(f"a catalog of over {JACCARD_MATRIX_LIMIT} features has too many links to send to every task")
    position = {f: k for k, f in enumerate(ids)}
    links = jaccard.where(F.col("jaccard") > 0).select("feature_a", "feature_b", "jaccard").toPandas()
    links = links[links["feature_a"].isin(position) & links["feature_b"].isin(position)]
    matrix = np.zeros((len(ids), len(ids)))
    matrix[links["feature_a"].map(position).to_numpy(int), links["feature_b"].map(position).to_numpy(int)] = links["jaccard"]
    shared = spark.sparkContext.broadcast(matrix)
    index = F.broadcast(spark.createDataFrame([(f, k) for f, k in position.items()], "feature_id string, _fi int"))
    used = train.join(index, "feature_id").groupBy("account_id").agg(F.array_sort(F.collect_set("_fi")).alias("_used"))
    if pairs is None:
        asked = used.withColumn("_asked", F.lit(None).cast("array<int>"))
    else:
        asked = pairs.join(index, "feature_id").groupBy("account_id").agg(F.collect_set("_fi").alias("_asked")).join(
            used, "account_id", "left")

    def strongest(cols, rows):
        rows = np.arange(len(shared.value), dtype=np.int32) if rows is None else rows
        if cols is None:
            return rows, np.zeros(len(rows)), np.full(len(rows), -1, np.int32)
        some = shared.value[np.ix_(rows, cols)]
        pick = some.argmax(axis=1)  # first maximum: lowest catalog position
        best = some[np.arange(len(rows)), pick]
        return rows, best, np.where(best > 0, cols[pick], -1).astype(np.int32)

    def signal(batches):
        for whole in batches:
            for start in range(0, len(whole), ACCOUNTS_AT_ONCE):
                batch = whole[start:start + ACCOUNTS_AT_ONCE]
                out = [(account, *strongest(cols, rows)) for account, cols, rows in zip(
                    batch["account_id"], batch["_used"], batch["_asked"])]
                yield pd.DataFrame(out, columns=["account_id", "places", "signals", "sources"])

    ship_package(spark)
    return asked.select("account_id", "_used", "_asked").mapInPandas(
        signal, "account_id bigint, places array<int>, signals array<double>, sources array<int>"), index


def _named_source(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with source_feature in place of its catalog place _source."""
    names = index.select(F.col("_fi").alias("_source"), F.col("feature_id").alias("source_feature"))
    return rows.join(F.broadcast(names), "_source", "left").drop("_source")


def co_adoption_signal(train: DataFrame, jaccard: DataFrame, features: DataFrame,
                       pairs: DataFrame | None = None) -> DataFrame:
    """The strongest link of a feature to one that the account uses in train, and
    which one that is; (0, null) when no link is positive.

    One row for each of ``pairs`` (account_id, feature_id), or by default for each
    account with train rows and catalog feature.
    """
    found, index = _strongest_links(train, jaccard, features, pairs)
    each = found.select("account_id", F.inline(F.arrays_zip("places", "signals", "sources"))).select(
        "account_id", F.col("places").alias("_fi"), F.col("signals").alias("signal"), F.col("sources").alias("_source"))
    return _named_source(each.join(index, "_fi"), index).select("account_id", "feature_id", "signal", "source_feature")


def with_co_adoption(pairs: DataFrame, train: DataFrame, jaccard: DataFrame, features: DataFrame) -> DataFrame:
    """``pairs`` with co_adoption and source_feature as ``co_adoption_signal`` gives
    them, looked up in one row for each account."""
    found, index = _strongest_links(train, jaccard, features, pairs)
    place = F.array_position("places", F.col("_fi")).cast("int") - 1
    rows = pairs.join(index, "feature_id", "left").join(found, "account_id", "left").select(
        *pairs.columns, F.when(place >= 0, F.get("signals", place)).alias("co_adoption"),
        F.when(place >= 0, F.get("sources", place)).alias("_source"))
    return _named_source(rows, index)


def category_adoption(train: DataFrame, features: DataFrame) -> DataFrame:
    """Per account with train rows and catalog category: the share of the
    category's catalog features the account uses in train."""
    cat = bounded_broadcast(features.select("feature_id", "category"))
    sizes = features.groupBy("category").agg(F.count(F.lit(1)).alias("_size"))
    used = train.join(cat, "feature_id").groupBy("account_id", "category").agg(F.count(F.lit(1)).alias("_used"))
    grid = train.select("account_id").distinct().join(F.broadcast(sizes), how="cross")
    return grid.join(used, ["account_id", "category"], "left").select(
        "account_id", "category", (F.coalesce(F.col("_used"), F.lit(0)) / F.col("_size")).alias("rate")
    )


def with_pair_signals(pairs: DataFrame, current: DataFrame, features: DataFrame, category_rates: DataFrame,
                      how: str = "left") -> DataFrame:
    """``pairs`` with adoption_gap (declared rate minus the account's category rate)
    and churn_boost (churn probability times churn reduction). ``how`` joins the catalog."""
    feat = bounded_broadcast(features.select("feature_id", F.col("category").alias("_category"), F.col(
        "avg_adoption_rate").alias("_declared"), F.col("churn_reduction_score").alias("_reduction")))
    rates = category_rates.where(F.col("category").isNotNull()).groupBy("account_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "rate"))).alias("_rates"))
    return (
        pairs.join(feat, "feature_id", how)
        .join(current.select("account_id", F.col("churn_probability").alias("_churn")), "account_id", "left")
        .join(rates, "account_id", "left")
        .select(
            *pairs.columns,
            (F.col("_declared") - F.coalesce(F.try_element_at("_rates", F.col("_category")), F.lit(0.0))).alias("adoption_gap"),
            (F.col("_churn") * F.col("_reduction")).alias("churn_boost"),
        )
    )


def pair_signals(pairs: DataFrame, current: DataFrame, features: DataFrame,
                 category_rates: DataFrame) -> DataFrame:
    """Adoption gap and churn boost of each pair whose feature is in the catalog."""
    return with_pair_signals(pairs.select("account_id", "feature_id"), current, features, category_rates, "inner")


# Reference SQL (DuckDB dialect) over the raw input tables.
JACCARD_CTE = """jaccard AS (
    SELECT a.feature_id AS feature_a, b.feature_id AS feature_b, count(*) AS both_n,
           count(*) / (na.n + nb.n - count(*)) AS jaccard
    FROM train a JOIN train b ON a.account_id = b.account_id AND a.feature_id <> b.feature_id
    JOIN (SELECT feature_id, count(*) AS n FROM train GROUP BY feature_id) na ON na.feature_id = a.feature_id
    JOIN (SELECT feature_id, count(*) AS n FROM train GROUP BY feature_id) nb ON nb.feature_id = b.feature_id
    GROUP BY a.feature_id, b.feature_id, na.n, nb.n)"""

CATEGORY_ADOPTION_CTE = """category_adoption AS (
    SELECT a.account_id, c.category, coalesce(u.n, 0) / c.size AS rate
    FROM (SELECT DISTINCT account_id FROM train) a
    CROSS JOIN (SELECT category, count(*) AS size FROM features GROUP BY category) c
    LEFT JOIN (SELECT t.account_id, f.category, count(*) AS n
               FROM train t JOIN features f USING (feature_id) GROUP BY t.account_id, f.category) u
      ON u.account_id = a.account_id AND u.category = c.category)"""


def _sim_sql(*extra: str) -> str:
    from uptake.operators.splits import SPLIT_CTES
    return with_ctes(*SPLIT_CTES, *extra)


FEATURE_JACCARD_SQL = _sim_sql(JACCARD_CTE) + "SELECT feature_a, feature_b, both_n AS both, jaccard FROM jaccard"

CO_ADOPTION_SIGNAL_SQL = _sim_sql(JACCARD_CTE) + """
SELECT g.account_id, g.feature_id, coalesce(b.signal, 0.0) AS signal, b.source_feature
FROM (SELECT DISTINCT t.account_id, f.feature_id FROM train t CROSS JOIN features f) g
LEFT JOIN (
    SELECT account_id, feature_id, signal, source_feature FROM (
      SELECT t.account_id, j.feature_a AS feature_id, j.jaccard AS signal, j.feature_b AS source_feature,
             row_number() OVER (PARTITION BY t.account_id, j.feature_a
                                ORDER BY j.jaccard DESC, f.catalog_position) AS rn
      FROM train t JOIN jaccard j ON j.feature_b = t.feature_id
      JOIN features f ON f.feature_id = j.feature_b
      WHERE j.jaccard > 0)
    WHERE rn = 1) b USING (account_id, feature_id)
"""

CATEGORY_ADOPTION_SQL = _sim_sql(CATEGORY_ADOPTION_CTE) + "SELECT * FROM category_adoption"
