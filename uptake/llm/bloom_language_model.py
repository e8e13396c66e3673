"""A word-bigram language model in a log-frequency Bloom filter.

1. Words and bigrams are counted over all training texts in Spark.
2. A count c is quantised to the level 1 + floor(log2(c)), and the filter takes
   one entry for each level up to it (Talbot and Osborne, 2007). A worker reads a
   count back by probing level after level until one is absent.
3. Every n-gram is held, whatever its count. The filter consists of segments,
   each as large as its entries need, so that the error rate stays the same for
   any corpus. Workers get as many segments at once as a bounded broadcast holds;
   what those tell of a text is kept with it while the next ones are probed.
4. A text's probability is the product of its words' smoothed probabilities:

       P(w | h) = P0(w) * (1 - B + B * low(h, w) / (high(h) * P1(w)))

   P0 is the exact word probability with additive smoothing. low and high are
   the ends of a quantised count's range and P1 >= P0 is the word's probability
   by its high end, so that the probabilities after a word h sum to 1 at most.
   After a word that the filter doesn't hold, P(w | h) is P0(w).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.text_arrays import mix, pieces, text_bytes, word_hashes
from uptake.session import cut_lineage, ship_package

BIGRAM_WEIGHT = 0.4
SMOOTHING = 0.1
# Most bits of a segment, about; a task builds whole segments.
SEGMENT_BITS = 1 << 23
# Workers get at most so many full segments at once.
SEGMENTS = 128
PROBES, BITS_PER_ENTRY = 7, 10
# Most frequent words whose exact counts every worker gets; others are joined.
COMMON_WORDS = 200_000

_END = mix(np.array([2], dtype=np.uint64))[0]


@dataclass
class BloomCounts:
    """Quantised n-gram counts: the bits of some of the filter's segments."""

    bits: np.ndarray
    # For each segment of the filter its first bit here and its number of bits, 0 if it isn't here.
    first: np.ndarray
    size: np.ndarray

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Level of each n-gram's count, 0 where these segments don't hold it."""
        level = np.zeros(len(grams), dtype=np.uint8)
        segment = (grams % np.uint64(len(self.size))).astype(np.int64)
        left = np.flatnonzero(self.size[segment])
        while len(left):
            first, size = self.first[segment[left]], self.size[segment[left]]
            one, step = _entry_hashes(grams[left], level[left] + np.uint8(1))
            for probe in range(PROBES):
                at = first + _bit_places(one, step, probe, size)
                held = (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
                if not held.all():
                    left, first, size, one, step = (x[held] for x in (left, first, size, one, step))
            level[left] += 1
        return level


def _entry_hashes(grams: np.ndarray, level: np.ndarray | np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each n-gram at a level, from which its bits follow."""
    one = mix(grams + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return one, mix(one) | np.uint64(1)


def _bit_places(one: np.ndarray, step: np.ndarray, probe: int, size: np.ndarray | int) -> np.ndarray:
    """Place of a probe's bit in its segment of so many bits."""
    spread = (one + np.uint64(probe) * step) >> np.uint64(32)
    return ((spread * np.asarray(size).astype(np.uint64)) >> np.uint64(32)).astype(np.int64)


def score_texts(documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                segments: int = SEGMENTS) -> DataFrame:
    """Log10 probabilities of all texts under the model of the training texts.

    ``training`` is a boolean column expression over ``documents``; null counts
    as true. Returns one row per row: doc_id, held_out, n_tokens (words and one
    end), n_known (tokens that training texts hold), train_tokens, base_score
    (by P0 alone) and score. Null and empty texts consist of their end.
    ``segments`` bounds the part of the filter that workers hold at once, 1 MB
    each; a smaller one takes more passes over the texts and gives the same scores.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
        (~F.coalesce(training, F.lit(True))).alias("held_out"))
    learned = texts.where("not held_out").select("text")
    words = cut_lineage(_summed(learned.mapInArrow(_word_counts, "gram bigint, n bigint")))
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    table, parts_of_filter = _filter(learned, words, tokens, segments)
    common = words.orderBy(F.desc("n"), "gram").limit(COMMON_WORDS)
    rows = common.toPandas().sort_values("gram")
    exact = spark.sparkContext.broadcast((rows["gram"].to_numpy(), rows["n"].to_numpy()))
    scale = tokens + SMOOTHING * (kinds + 1)

    texts = texts.withColumn("levels", F.lit(None).cast("binary"))
    for part in parts_of_filter[:-1]:
        texts = _with_levels(texts, spark.sparkContext.broadcast(_gathered(table, part)))
    counts = spark.sparkContext.broadcast(_gathered(table, parts_of_filter[-1]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _score_batches(batches, counts.value, *exact.value, scale)

    parts = cut_lineage(texts.mapInArrow(scored, _PARTS)).withColumn("row", F.monotonically_increasing_id())
    rare = (
        parts.select("row", F.explode("grams").alias("grams"))
        .join(words, F.col("grams") == F.col("gram"), "left").groupBy("row").agg(
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log"), F.count("n").alias("rare_known")))
    base = (F.col("common_log") + F.coalesce("rare_log", F.lit(0.0))
            - F.col("n_tokens") * F.lit(float(np.log10(scale))))
    return parts.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("gain")).alias("score"))


_PARTS = ("doc_id bigint, held_out boolean, n_tokens bigint, common_known bigint, common_log double, "
          "gain double, grams array<bigint>")


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("gram").agg(F.sum("n").alias("n"))


def _filter(learned: DataFrame, words: DataFrame, tokens: int, at_once: int) -> tuple[DataFrame, list[np.ndarray]]:
    """The filter's segments as a table, and their sizes in bytes for each part
    that is sent at once; the sizes of other parts' segments are 0 there."""
    # A count c has c levels at most, so words and bigrams have two entries a token at most.
    segments = 1 << (2 * tokens * BITS_PER_ENTRY // SEGMENT_BITS).bit_length()
    pairs = learned.mapInArrow(_bigram_counts, "gram bigint, n bigint")
    counted = (
        pairs.unionByName(words).withColumn("segment", F.pmod("gram", F.lit(segments)))
        .repartition(max(1, segments // 4), "segment")
        .groupBy("segment", "gram").agg(F.sum("n").alias("n")))
    table = cut_lineage(counted.mapInArrow(_build_segments, "segment bigint, bits binary"))
    size = np.zeros(segments, dtype=np.int64)
    for row in table.select("segment", F.octet_length("bits").alias("size")).collect():
        size[row["segment"]] = row["size"]
    parts, begin = [], 0
    while begin < segments:
        fits = np.cumsum(size[begin:]) <= at_once * SEGMENT_BITS // 8
        end = begin + max(1, int(fits.sum()))
        parts.append(np.where((np.arange(segments) >= begin) & (np.arange(segments) < end), size, 0))
        begin = end
    return table, parts


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits of each segment from all of its n-grams and their counts."""
    rows = [[column.to_numpy() for column in batch.columns] for batch in batches]
    if not rows:
        return
    number, gram, n = (np.concatenate(columns) for columns in zip(*rows))
    for segment in np.unique(number).tolist():
        here = number == segment
        left, level = gram[here].view(np.uint64), np.frexp(n[here].astype(np.float64))[1]
        bits = np.zeros(max(1024, -(-int(level.sum()) * BITS_PER_ENTRY // 8) * 8), dtype=bool)
        for top in range(1, int(level.max()) + 1):
            left, level = left[level >= top], level[level >= top]
            one, step = _entry_hashes(left, np.uint8(top))
            for probe in range(PROBES):
                bits[_bit_places(one, step, probe, len(bits))] = True
        packed = np.packbits(bits, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array([segment], pa.int64()), pa.array([packed], pa.binary())], names=["segment", "bits"])


def _gathered(table: DataFrame, size: np.ndarray) -> BloomCounts:
    """The segments that have a size here; together they are bounded."""
    first, held = np.cumsum(size) - size, np.flatnonzero(size)
    bits = np.zeros(int(size.sum()), dtype=np.uint8)
    if len(held):
        for row in table.where(F.col("segment").between(int(held[0]), int(held[-1]))).collect():
            begin = first[row["segment"]]
            bits[begin:begin + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return BloomCounts(bits, first * 8, size * 8)


def _with_levels(texts: DataFrame, counts: Broadcast[BloomCounts]) -> DataFrame:
    """The texts with the levels that a part of the filter adds."""

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, tokens, first in _token_hashes(batch.column(1)):
                levels = _levels(tokens, counts.value, batch.column(3).slice(lo, hi - lo)).tobytes()
                ends = (2 * first).tolist()
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(lo, hi - lo) for k in range(3)),
                     pa.array([levels[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], names=batch.schema.names)

    found = cut_lineage(texts.mapInArrow(probed, texts.schema))
    counts.unpersist()
    return found


def _token_hashes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each piece of texts: its range, all tokens with an end after each
    text, and where each text's tokens begin."""
    data, offsets = text_bytes(column)
    for lo, hi in pieces(offsets):
        words, first = word_hashes(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        yield lo, hi, np.insert(words, first[1:], _END), first + np.arange(hi - lo + 1)


def _bigrams(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token and the one before it."""
    return mix(np.roll(tokens, 1) * np.uint64(3) + tokens)


def _counted(grams: np.ndarray) -> pa.RecordBatch:
    gram, n = np.unique(grams, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], names=["gram", "n"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, tokens, _ in _token_hashes(batch.column(0)):
            yield _counted(tokens)


def _bigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, tokens, first in _token_hashes(batch.column(0)):
            yield _counted(np.delete(_bigrams(tokens), first[:-1]))


def _score_batches(batches: Iterator[pa.RecordBatch], counts: BloomCounts, common: np.ndarray,
                   times: np.ndarray, scale: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, tokens, first in _token_hashes(batch.column(1)):
            begin = first[:-1]
            # Exact counts of common words; the other words leave as lists.
            place = np.minimum(np.searchsorted(common, tokens.view(np.int64)), max(0, len(common) - 1))
            known = common[place] == tokens.view(np.int64) if len(common) else np.zeros(len(tokens), bool)
            n = times[place] if len(common) else np.zeros(len(tokens))
            logs = np.where(known, np.log10(n + SMOOTHING), 0.0)
            levels = _levels(tokens, counts, batch.column(3).slice(lo, hi - lo))
            gain = np.log10(_smoothing_factor(levels, first, scale))
            rare, ends = tokens[~known].view(np.int64), np.searchsorted(np.flatnonzero(~known), first)
            lists = pa.array(ends.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo), pa.array(np.diff(first)),
                 pa.array(np.add.reduceat(known.astype(np.int64), begin)), pa.array(np.add.reduceat(logs, begin)),
                 pa.array(np.add.reduceat(gain, begin)), pa.ListArray.from_arrays(lists, pa.array(rare))],
                names=["doc_id", "held_out", "n_tokens", "common_known", "common_log", "gain", "grams"])


def _levels(tokens: np.ndarray, counts: BloomCounts, earlier: pa.Array) -> np.ndarray:
    """Levels of each token and of the bigram that it ends, added to those that
    earlier parts of the filter gave; an n-gram is in one part only."""
    levels = np.zeros((len(tokens), 2), dtype=np.uint8)
    for k, grams in enumerate((tokens, _bigrams(tokens))):
        kinds, of_kind = np.unique(grams, return_inverse=True)
        levels[:, k] = counts.levels(kinds)[of_kind]
    if earlier.null_count == 0:
        levels += np.frombuffer(b"".join(earlier.to_pylist()), dtype=np.uint8).reshape(-1, 2)
    return levels


def _smoothing_factor(levels: np.ndarray, first: np.ndarray, scale: float) -> np.ndarray:
    """P(w | h) / P0(w) for every token."""
    # A level's least count, 0 for level 0; its high end is twice that.
    low = np.where(levels > 0, np.exp2(levels - 1.0), 0.0)
    high, both = 2 * low[:, 0], low[:, 1]
    previous = np.roll(high, 1)
    previous[first[:-1]] = 0  # nothing precedes a text's first word
    factor = np.where(previous > 0, 1 - BIGRAM_WEIGHT, 1.0)
    able = np.flatnonzero((previous > 0) & (high > 0))
    factor[able] += BIGRAM_WEIGHT * both[able] / previous[able] * scale / (high[able] + SMOOTHING)
    return factor
