"""Removal of repeated passages by hashing stretches of their words.

1. Each text is cut into units after sentence marks and, of any eight words in
   a row, after the one of lowest hash. The same words are thus cut alike
   wherever they stand, but for a few at a passage's ends, and a repeated passage
   of 51 words or more always shares at least 20 in whole units. A unit's digest
   covers its words, with A-Z as a-z and without the white space, so that a
   passage is found again inside another line, with other spacing or wrapped at
   other places. A unit that runs over line breaks also counts by its parts in
   each line, so that a passage may begin or end with a line.
2. Digests are grouped over all documents. The earliest occurrence, by doc_id
   and position, stays.
3. Later occurrences that touch or overlap in a document form a passage. It
   goes when it has enough words; a short phrase that happens to recur stays.
   Offsets refer to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.text_arrays import mix, pieces, text_bytes, word_starts_and_hashes
from uptake.session import ship_package

LEAST_WORDS = 20
UNIT_WORDS = 8

# A place is a unit's first word and first character, a span its numbers of words
# and characters; the words are in the upper 32 bits.
_UNITS = "doc_id bigint, digests array<bigint>, places array<bigint>, spans array<bigint>"
_LOW = (1 << 32) - 1
_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[ord("."), ord("!"), ord("?")]] = True


def repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_words: int = LEAST_WORDS) -> DataFrame:
    """Find the passages to remove so that each stays in one place only.

    Returns one row per passage: doc_id, passage_start and passage_end
    (characters of the original text, the end excluded), n_words and
    first_doc_id, the document that keeps its first unit. Null and empty texts
    have no passages. Of repeated rows one keeps its text.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _units, _UNITS).withColumn("row", F.monotonically_increasing_id())
    units = texts.select("doc_id", "row", F.explode(F.arrays_zip("digests", "places", "spans")).alias("of")).select(
        "doc_id", "row", "of.*")
    # Units move once: a digest's places are read in order, and the first one is known by then.
    in_order = Window.partitionBy("digests").orderBy("doc_id", "row", "places")
    word = F.shiftright("places", 32).cast("int")
    starts = F.col("places").bitwiseAND(_LOW).cast("int")
    later = units.withColumn("first_doc_id", F.first("doc_id").over(in_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow))).withColumn("nth", F.row_number().over(in_order)).where(
        "nth > 1").select(
        "doc_id", "row", word.alias("word"), (word + F.shiftright("spans", 32)).cast("int").alias("end_word"),
        starts.alias("starts"), (starts + F.col("spans").bitwiseAND(_LOW)).cast("int").alias("ends"), "first_doc_id")
    in_text = Window.partitionBy("row").orderBy("word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    to_here = Window.partitionBy("row").orderBy("word", "end_word").rowsBetween(Window.unboundedPreceding, 0)
    return (
        later.withColumn("apart", F.coalesce(F.col("word") > F.max("end_word").over(in_text), F.lit(True)).cast("int"))
        .withColumn("run", F.sum("apart").over(to_here))
        .groupBy("row", "run").agg(
            F.any_value("doc_id").alias("doc_id"), F.min("starts").alias("passage_start"),
            F.max("ends").alias("passage_end"),
            (F.max("end_word") - F.min("word")).cast("bigint").alias("n_words"),
            F.min_by("first_doc_id", F.struct("word", "end_word")).alias("first_doc_id"))
        .where(F.col("n_words") >= least_words).drop("row", "run")
    )


def without_passages(documents: DataFrame, passages: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The documents with their passages cut out of the text; ids are unique."""
    cuts = passages.groupBy(F.col("doc_id").alias("_cut_id")).agg(
        F.array_sort(F.collect_list(F.struct("passage_start", "passage_end"))).alias("_cuts"))
    joined = documents.join(cuts, documents[id_col] == F.col("_cut_id"), "left")
    kept = F.aggregate(
        "_cuts", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, cut: F.struct(
            F.concat(done["text"], F.substring(F.col(text_col), done["at"] + 1, cut["passage_start"] - done["at"]))
            .alias("text"), cut["passage_end"].alias("at")),
        lambda done: F.concat(done["text"], F.substring(F.col(text_col), done["at"] + 1, F.length(text_col))))
    return joined.withColumn(text_col, F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(kept)).select(
        *documents.columns)


def _lowest_in_reach(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words have the lowest hash of some UNIT_WORDS words in a row of
    their text; the last one on ties."""
    picked, count = np.zeros(len(hashes), dtype=bool), len(hashes) - UNIT_WORDS + 1
    if count > 0:
        lowest, place = hashes[:count], np.arange(count)
        for ahead in range(1, UNIT_WORDS):
            other = hashes[ahead:ahead + count]
            place = np.where(other <= lowest, np.arange(ahead, ahead + count), place)
            lowest = np.minimum(other, lowest)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        picked[place[text[:count] == text[UNIT_WORDS - 1:]]] = True
    return picked


def _digests(hashes: np.ndarray, begin: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Digest of each unit, given by its first word and its number of words."""
    if not len(begin):
        return hashes[:0]
    at = np.cumsum(words) - words
    place = np.arange(at[-1] + words[-1]) - np.repeat(at, words)
    return mix(np.add.reduceat(mix(hashes[np.repeat(begin, words) + place] + place.astype(np.uint64)), at))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The units of each text: digest, place and span."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for lo, hi in pieces(offsets):
            part, at = data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
            starts, ends, hashes, first = word_starts_and_hashes(part, at)
            # A word ends its unit at a sentence mark, by its hash or as the text's last.
            closes = _ENDS_SENTENCE[part[ends - 1]] | _lowest_in_reach(hashes, first)
            closes[first[1:][first[1:] > first[:-1]] - 1] = True
            lines = np.cumsum(part == 10)
            breaks = np.zeros(len(starts), dtype=bool)
            breaks[:-1] = lines[starts[1:]] != lines[starts[:-1]]
            over = np.flatnonzero(closes)
            last = np.flatnonzero(closes | breaks)
            begin, begin_over = (np.concatenate(([0], x[:-1] + 1)) if len(x) else x for x in (last, over))
            # Besides the parts in each line, the whole units that run over line breaks.
            wrapped = np.searchsorted(last, over) > np.searchsorted(last, begin_over)
            begin, last = np.concatenate((begin, begin_over[wrapped])), np.concatenate((last, over[wrapped]))
            words = last - begin + 1
            digests = _digests(hashes, begin, words)
            order = np.argsort(begin, kind="stable")
            digests, begin, last, words = (x[order] for x in (digests, begin, last, words))
            # Characters before each byte: continuation bytes of UTF-8 don't count.
            chars = np.concatenate(([0], np.cumsum((part & 0xC0) != 0x80)))
            text = np.searchsorted(at, starts[begin], "right") - 1
            lists = pa.array(np.searchsorted(begin, first).astype(np.int32))
            start = chars[starts[begin]] - chars[at[text]]
            length = chars[ends[last]] - chars[at[text]] - start
            columns = [digests.view(np.int64), (begin - first[text]) << 32 | start, words << 32 | length]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), *(pa.ListArray.from_arrays(lists, pa.array(c)) for c in columns)],
                names=["doc_id", "digests", "places", "spans"])
