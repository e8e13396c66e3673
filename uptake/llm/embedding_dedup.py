"""Near-duplicate embeddings by random-hyperplane hashing.

Vectors with the same label are linked when their cosine is 0.98 or more.

1. Equal vectors of a label become one class with a count.
2. Several tables hash each class by the signs of its products with random
   hyperplanes. Vectors at a cosine of 0.98 differ in a sign with probability
   0.064, so they share a 10-bit bucket of one table with probability 0.52 and
   one of 16 tables with probability 0.99999.
3. A bucket is cut into tiles of bounded size, and each pair of its tiles is
   one unit of work: a matrix product in double precision. A large bucket thus
   spreads over many tasks, none of its pairs is dropped, and only links leave
   the task.
4. Links form components; counts give each vector its number of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.components import connected_components
from uptake.llm.text_arrays import mix, span_hashes, text_bytes
from uptake.session import cut_lineage, ship_package

LEAST_COSINE = 0.98
TABLES, BITS = 16, 10
TILE_ROWS = 512


def near_duplicate_vectors(embeddings: DataFrame, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link near-duplicate vectors of equal labels.

    Returns one row per row of ``embeddings``: vec_id, n_links (other rows
    linked directly, equal vectors included), component_id (smallest vec_id
    that links reach, itself included) and kept (whether it is that vector).
    Vectors that are null, empty, zero or hold null or non-finite components,
    and rows without a label, link with nothing. Vectors of different lengths
    are never compared.
    """
    ship_package(embeddings.sparkSession)
    vector = F.col(vector_col)
    usable = F.coalesce(
        F.col(label_col).isNotNull()
        & F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
        & F.exists(vector, lambda x: x != 0), F.lit(False))
    # Adding 0.0 makes -0.0 equal to 0.0, so that equal vectors hash alike.
    plain = F.transform(vector, lambda x: x + F.lit(0.0))
    rows = cut_lineage(embeddings.select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.when(usable, F.col(label_col).cast("string")).alias("label"), F.when(usable, vector).alias("vector"),
        F.when(usable, F.xxhash64(F.col(label_col).cast("string"), plain)).alias("class_id")))
    classes = cut_lineage(
        rows.where("class_id is not null").groupBy("class_id")
        .agg(F.any_value("label").alias("label"), F.any_value("vector").alias("vector"),
             F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")))
    links = cut_lineage(_links(classes))
    copies = classes.select(F.col("class_id").alias("b"), F.col("copies").alias("others"))
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(copies, "b").groupBy(F.col("a").alias("class_id")).agg(F.sum("others").alias("others"))
    named = (
        classes.select("class_id", "vec_id", "copies").join(linked, "class_id", "left")
        .join(connected_components(links), F.col("class_id") == F.col("node"), "left")
        .select("class_id", "vec_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                F.coalesce("component_id", "class_id").alias("component")))
    smallest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (
        rows.select("vec_id", "class_id")
        .join(named.drop("vec_id").join(smallest, "component"), "class_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _links(classes: DataFrame) -> DataFrame:
    """All pairs (a, b) of classes found in a common bucket with a cosine that links."""
    kind = classes.schema["vector"].dataType.simpleString()
    hashed = cut_lineage(classes.select("class_id", "label", "vector").mapInArrow(
        _buckets, f"bucket bigint, class_id bigint, vector {kind}"))
    crowded = hashed.groupBy("bucket").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles")).where("tiles > 1")
    tiled = hashed.join(crowded, "bucket", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn(
        "tile", F.pmod(F.xxhash64("class_id"), F.col("tiles")))
    # A row goes to every pair of tiles that holds its own.
    met = tiled.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))).select(
        "bucket", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile",
        "class_id", "vector")
    keys = ["bucket", "low", "high"]
    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _close_pairs, "a bigint, b bigint").distinct()


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows in double precision, scaled to length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each class with its bucket in every table; a bucket has one label and length."""
    powers = 1 << np.arange(BITS)
    for batch in batches:
        lengths = batch.column(2).value_lengths().to_numpy()
        for size in np.unique(lengths):
            part = batch.filter(pa.array(lengths == size))
            planes = np.random.default_rng(int(size)).standard_normal((int(size), TABLES * BITS))
            signs = (_matrix(part.column(2)) @ planes >= 0).reshape(len(part), TABLES, BITS)
            code = signs @ powers + (np.arange(TABLES) << BITS)
            label = _text_hashes(part.column(1)) + np.uint64(size)
            for table in range(TABLES):
                key = mix(label ^ mix(code[:, table].astype(np.uint64) + np.uint64(1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), part.column(0), part.column(2)],
                    names=["bucket", "class_id", "vector"])


def _text_hashes(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    return span_hashes(data, offsets[:-1], offsets[1:])


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each pair of tiles. Rows arrive sorted by pair of tiles, so
    only the rows of one pair need to be held."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        keys = np.stack([table.column(k).to_numpy() for k in range(3)])
        cuts = np.concatenate(([0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)) if len(
            table) else np.zeros(1, np.int64)
        yield from _tile_links(table, cuts)
        held = table.slice(int(cuts[-1])).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield from _tile_links(table, np.array([0, len(table)]))


def _tile_links(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
    found = [np.zeros((0, 2), np.int64)]
    tile, name = table.column(3).to_numpy(), table.column(4).to_numpy()
    low, high = table.column(1).to_numpy(), table.column(2).to_numpy()
    for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if last - first < 2:
            continue
        unit = _matrix(table.column(5).slice(first, last - first).combine_chunks())
        ids = name[first:last]
        if low[first] == high[first]:
            one, two = np.nonzero(np.triu(unit @ unit.T >= LEAST_COSINE, 1))
            pairs = np.stack([ids[one], ids[two]], axis=1)
        else:
            left = tile[first:last] == low[first]
            one, two = np.nonzero(unit[left] @ unit[~left].T >= LEAST_COSINE)
            pairs = np.stack([ids[left][one], ids[~left][two]], axis=1)
        found.append(np.sort(pairs, axis=1))
    links = np.concatenate(found)
    yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])
