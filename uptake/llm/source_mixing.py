"""Mixing sources to target weights by pivotal dependent rounding.

Each source has a target number of words. A document is first due the same
number of copies as all others of its source, target / source size; its whole
copies are certain and only the fraction is left to decide. Two documents with
open fractions meet: words move at random from one to the other, so that their
sum stays and each expectation stays, until one of the fractions is 0 or 1.
The other document carries on with what remains.

Documents meet in a reduction tree. Each chunk of neighbours in a total order
is folded in one row by a higher-order function and leaves one open document;
the next level folds these. So no task sees more than a chunk, however large a
source is, and a source's taken words differ from its target by less than one
document. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.session import cut_lineage

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
CHUNK_ROWS = 128
WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[int, ...] = WEIGHTS, seed: int = 42) -> DataFrame:
    """Decide how often each document enters a mix of the size of all documents.

    Sources in code-point order, null last, take the ``weights`` in turn. A
    target stops at three times its source's size, and the others share the
    excess by weight. Returns one row per row of ``documents``: doc_id, size
    (words of the text), source_size, target, taken (size times copies) and
    copies (0 to 3). A null text has no words; a document without words is
    never copied. The same rows and seed give the same mix, however they are
    partitioned.
    """
    rows = cut_lineage(documents.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")))
    targets = cut_lineage(_source_targets(rows, weights))
    placed, count = _in_order(rows.join(targets, rows["source"].eqNullSafe(targets["name"])).select(
        "place", "doc_id", "size", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0.0).alias("due")), seed)
    whole = F.floor("due").cast("int")
    start = placed.select("place", "at", F.struct(
        "at", "doc_id", "size", whole.alias("copies"), (F.col("due") - whole).alias("share")).alias("doc"))
    fixed = (F.col("doc.size") == 0) | (F.col("doc.share") == 0)
    decided = start.where(fixed).select("place", "doc")
    open_, span = start.where(~fixed), CHUNK_ROWS
    while True:
        folded = cut_lineage(_fold(open_, span, seed))
        decided = decided.unionByName(folded.select("place", F.explode("done").alias("doc")))
        open_ = folded.select("place", "open.at", F.col("open").alias("doc"))
        if span >= count:
            break
        span *= CHUNK_ROWS
    # What is left of a source is one document: the nearer whole number.
    last = open_.select("place", _with(F.col("doc"), F.round("doc.share")).alias("doc"))
    copies = (F.col("doc.copies") + F.col("doc.share").cast("int")).alias("copies")
    return decided.unionByName(last).select("place", "doc.doc_id", "doc.size", copies).join(targets, "place").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def _source_targets(rows: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Target words of each source: name, place, source_size and target.

    Sources are capped in the order of size over weight: the first ones reach
    three times their size at the lowest level of words per weight. The windows
    run over one row per source.
    """
    in_order = Window.orderBy(F.col("name").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = rows.groupBy(F.col("source").alias("name")).agg(F.sum("size").alias("source_size")).withColumn(
        "place", F.row_number().over(in_order)).withColumn(
        "weight", F.get(cycle, (F.col("place") - 1) % len(weights)))
    limit = (F.col("source_size") * MOST_COPIES).cast("double")
    by_limit = Window.orderBy(limit / F.col("weight"), "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / (
        F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    capped = F.col("level") * F.col("weight") > limit
    return (
        sources.withColumn("level", level)
        .withColumn("shared", F.min(F.when(~capped, F.struct(limit / F.col("weight"), "place", "level")))
                    .over(everywhere)["level"])
        .select("name", "place", "source_size",
                F.when(capped, limit).otherwise(F.least(F.col("shared") * F.col("weight"), limit)).alias("target"))
    )


def _in_order(rows: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Number the rows (at) by source, size and a seeded hash; also their count.

    Each range of the order is sorted by itself and numbered from the count of
    the ranges before it. Equal rows are interchangeable.
    """
    order = [F.col("place"), F.col("size").desc(), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(
        rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .withColumn("local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return ranged.join(F.broadcast(offsets), "part").withColumn("at", F.col("before") + F.col("local")), ranged.count()


def _with(doc: Column, share: Column) -> Column:
    return F.struct(doc["at"].alias("at"), doc["doc_id"].alias("doc_id"), doc["size"].alias("size"),
                    doc["copies"].alias("copies"), share.alias("share"))


def _snapped(share: Column) -> Column:
    """A fraction within rounding error of 0 or 1 becomes that number."""
    return F.when(share < 1e-9, 0.0).when(share > 1 - 1e-9, 1.0).otherwise(share)


def _fold(open_: DataFrame, span: int, seed: int) -> DataFrame:
    """Let the open documents of each chunk of ``span`` places meet in turn.

    Returns per chunk the documents decided on (done) and the one still open.
    """
    docs = F.array_sort(F.collect_list("doc"))

    def meet(state: Column, new: Column) -> Column:
        old = state["open"]
        have, add = old["share"] * old["size"], new["share"] * new["size"]
        up = F.least(old["size"] - have, add)  # words that may move to the old one
        down = F.least(have, new["size"] - add)
        draw = F.pmod(F.xxhash64(old["doc_id"], new["doc_id"], old["at"], F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
        moved = F.when(draw * (up + down) < down, up).otherwise(-down)
        pair = F.array(_with(old, _snapped((have + moved) / old["size"])),
                       _with(new, _snapped((add - moved) / new["size"])))
        first_done = pair[0]["share"].isin(0.0, 1.0)
        return F.struct(F.when(first_done, pair[1]).otherwise(pair[0]).alias("open"),
                        F.concat(state["done"], F.array(F.when(first_done, pair[0]).otherwise(pair[1]))).alias("done"))

    grouped = open_.groupBy("place", F.floor(F.col("at") / span).alias("chunk")).agg(docs.alias("docs"))
    begin = F.struct(F.col("docs")[0].alias("open"), F.slice("docs", 1, 0).alias("done"))
    folded = F.aggregate(F.slice("docs", 2, F.size("docs")), begin, meet)
    return grouped.select("place", folded.alias("state")).select("place", "state.open", "state.done")
