"""Near-duplicate documents by bottom-k MinHash sketches.

A document is its set of distinct five-word shingles. Two documents are linked
when their sets have a Jaccard similarity of 0.75 or more.

1. One hash function orders all shingles; a document's sketch is its k smallest
   values. Documents with equal sets become one class and are compared once.
2. Inverted lists of the retained values name the candidates. A class enters
   only the lists of its rarest values: classes that share at least half of
   their sketches still meet in one of them, and a passage that many documents
   quote brings few of them together.
3. A list isn't expanded into all its pairs. Its most central members, those
   whose retained values the most documents share, lead it, and each member is
   compared with them; up to 17 members that is every pair. In a large group of
   copies this connects nearly all of them. The strays, which are then still
   outside the largest component of a list, are compared with all its members
   of other components, so no link that would join two components is lost.
4. The union of two sketches estimates the similarity. Pairs whose estimate is
   far too low go; the others are verified on the full shingle sets, first the
   best pair of each class, then those that are still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.components import connected_components
from uptake.llm.text_arrays import mix, pieces, shingle_sets, text_bytes, word_hashes
from uptake.session import cut_lineage, ship_package

SHINGLE_WORDS = 5
SKETCH_SIZE = 32
# Similarity from which documents are linked, as a fraction.
LINK_NUMERATOR, LINK_DENOMINATOR = 3, 4
# An estimate from 32 values has a standard error of 0.077 at 0.75; pairs
# below this value are more than four of them away.
LEAST_ESTIMATE = 0.42
LEADERS = 16

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_id bigint, sketch array<bigint>"


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group documents that near-duplicate links connect.

    Returns one row per row of ``documents``: doc_id, n_shingles,
    component_id (the smallest doc_id that links reach, itself included) and
    kept (whether it is that document). A text of one to four words has its
    whole sequence as its only shingle. Null and empty texts have no shingles
    and link with nothing. Other columns of the input are not read.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = cut_lineage(texts.mapInArrow(_sketch_batches, _SKETCH_SCHEMA))
    classes = cut_lineage(
        sketches.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n"),
             F.any_value("sketch").alias("sketch")))
    links = _linked_classes(texts, classes)
    named = classes.join(connected_components(links), F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("component_id", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(named.drop("doc_id").join(smallest, "component"), "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _linked_classes(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Verified links (a, b) between classes that connect all near duplicates."""
    postings = cut_lineage(_rare_postings(classes))
    pairs = cut_lineage(_estimated(_led_pairs(postings), classes))
    sources = _sources(pairs, classes, texts)
    best = pairs.withColumn("place", F.row_number().over(
        Window.partitionBy("b").orderBy(F.desc("estimate"), "a"))).where("place = 1")
    links = cut_lineage(_verified(best, sources))
    rest = _apart(pairs, connected_components(links))
    links = cut_lineage(links.unionByName(_verified(rest, sources)))
    strays = cut_lineage(_estimated(_stray_pairs(postings, connected_components(links)), classes))
    return links.unionByName(_verified(strays, _sources(strays, classes, texts)))


def _sources(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """One text (set_id, text) of each class that the pairs name."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    return cut_lineage(
        classes.join(named, "set_id").select("set_id", "doc_id").join(texts, "doc_id")
        .select("set_id", "text")
        .mapInArrow(_own_texts, "set_id bigint, text string").dropDuplicates(["set_id"]))


def _rare_postings(classes: DataFrame) -> DataFrame:
    """Inverted lists (value, set_id, n) of each class's rarest retained values,
    without values that one class alone retains."""
    values = classes.select("set_id", "n", F.size("sketch").alias("retained"),
                            F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("length")).where("length > 1")
    in_order = Window.partitionBy("set_id").orderBy("length", "value")
    everywhere = Window.partitionBy("set_id")
    return (
        values.join(shared, "value")
        .withColumn("centre", F.sum("length").over(everywhere))
        .withColumn("place", F.row_number().over(in_order) + F.col("retained") - F.count("*").over(everywhere))
        .where(F.col("place") <= F.col("retained") - F.floor(F.col("retained") / 2) + 1)
        .select("value", "set_id", "n", "centre")
    )


def _led_pairs(postings: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of a list's leader and member whose sizes allow a link."""
    by_centre = Window.partitionBy("value").orderBy(F.desc("centre"), "set_id")
    leaders = postings.withColumn("lead", F.row_number().over(by_centre)).where(
        F.col("lead") <= LEADERS).select("value", F.col("set_id").alias("leader"), F.col("n").alias("leader_n"))
    return postings.join(leaders, "value").where(
        (F.col("set_id") != F.col("leader")) & _sizes_allow("n", "leader_n")).select(
        F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b")).distinct()


def _sizes_allow(one: str, two: str) -> Column:
    """Whether sets of these sizes can be similar enough for a link."""
    return F.least(one, two) * LINK_DENOMINATOR >= F.greatest(one, two) * LINK_NUMERATOR


def _stray_pairs(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of different components in the lists that leaders
    didn't cover in full; one of each pair is outside the list's largest component."""
    placed = postings.join(components, F.col("set_id") == F.col("node"), "left").select(
        "value", "set_id", "n", F.coalesce("component_id", "set_id").alias("component"))
    largest = (
        placed.groupBy("value", "component").agg(F.count("*").alias("members"))
        .groupBy("value").agg(F.sum("members").alias("length"), F.count("*").alias("components"),
                              F.max_by("component", F.struct("members", "component")).alias("largest"))
        .where((F.col("length") > LEADERS + 1) & (F.col("components") > 1)).select("value", "largest"))
    members = placed.join(largest, "value")
    strays = members.where("component <> largest").select(
        "value", F.col("set_id").alias("stray"), F.col("n").alias("stray_n"), F.col("component").alias("apart"))
    return members.join(strays, "value").where(
        (F.col("component") != F.col("apart")) & _sizes_allow("n", "stray_n")).select(
        F.least("set_id", "stray").alias("a"), F.greatest("set_id", "stray").alias("b")).distinct()


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs with the similarity that the union of their sketches estimates,
    without those far below a link."""
    one = classes.select(F.col("set_id").alias("a"), F.col("sketch").alias("sketch_a"))
    two = classes.select(F.col("set_id").alias("b"), F.col("sketch").alias("sketch_b"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1,
                    F.greatest(F.size("sketch_a"), F.size("sketch_b")))
    shared = F.size(F.array_intersect("union", F.array_intersect("sketch_a", "sketch_b")))
    return (
        pairs.join(one, "a").join(two, "b").withColumn("union", union)
        .select("a", "b", (shared / F.size("union")).alias("estimate"))
        .where(F.col("estimate") >= LEAST_ESTIMATE)
    )


def _apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs that no chain of links connects yet."""
    one = components.select(F.col("node").alias("a"), F.col("component_id").alias("of_a"))
    two = components.select(F.col("node").alias("b"), F.col("component_id").alias("of_b"))
    return pairs.join(one, "a", "left").join(two, "b", "left").where(
        F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _verified(pairs: DataFrame, sources: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity of a link."""
    one = sources.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    two = sources.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(one, "a").join(two, "b").mapInArrow(_exact_links, "a bigint, b bigint")


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text, as sorted hashes."""
    data, offsets = text_bytes(column)
    for lo, hi in pieces(offsets):
        words, first = word_hashes(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        yield from shingle_sets(words, first, SHINGLE_WORDS)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, kept = [], [], []
        for shingles in _sets(batch.column(1)):
            sizes.append(len(shingles))
            names.append(_set_name(shingles))
            kept.append(shingles[:SKETCH_SIZE].view(np.int64).copy())
        at = np.cumsum([0, *map(len, kept)], dtype=np.int32)
        flat = np.concatenate([np.zeros(0, np.int64), *kept])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(names, np.uint64).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(at), pa.array(flat))],
            names=["doc_id", "n_shingles", "set_id", "sketch"])


def _set_name(shingles: np.ndarray) -> np.uint64:
    """A 64-bit name that equal sets share."""
    return mix(shingles).sum(dtype=np.uint64)


def _own_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose text has the set that set_id names: where a doc_id repeats
    with other texts, a join on it brings those too."""
    for batch in batches:
        names = np.array([_set_name(s) for s in _sets(batch.column(1))], np.uint64).view(np.int64)
        yield batch.filter(pa.array(names == batch.column(0).to_numpy()))


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for one, two in zip(_sets(batch.column(2)), _sets(batch.column(3))):
            both = np.sort(np.concatenate((one, two)))
            shared = int((both[1:] == both[:-1]).sum())
            linked.append(shared * LINK_DENOMINATOR >= (len(both) - shared) * LINK_NUMERATOR)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(
            pa.array(linked, pa.bool_()))
