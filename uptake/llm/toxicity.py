"""Toxicity of texts behind leetspeak, spacing and repeated letters.

1. A word that may be disguised becomes a lattice: each character stands for one
   or more letters, or for nothing where it separates or repeats. A character
   language model of the most frequent plain words weighs the paths, and Viterbi
   decoding picks the likeliest original. Runs of single characters are read as
   one word first. Words in plain letters are their own only path.
2. The evidence is a short list of word beginnings and whole words, learned from
   all labelled texts by greedy cover: the features that explain the most toxic
   texts enter, these texts leave, and so on. Copies of a toxic text thus don't
   make its harmless words suspicious.
3. A text scores as its most toxic restored word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import log
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.text_arrays import LOWER, pieces, span_hashes, text_bytes, word_spans
from uptake.session import cut_lineage, ship_package

LEAST_TEXTS = 3
LEAST_PRECISION = 0.9
CACHED_WORDS = 300_000

# Letters that a character may stand for besides itself.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
             "!": "i", "+": "t", "|": "il"}
SEPARATORS = ".-_*~'`,:;/\\"
EDGES = ".,;:!?\"'()[]{}<>#%&*|=+-_~/"
SUBSTITUTE_COST, DROP_COST, REPEAT_COST = 1.0, 0.5, 0.7
LEAST_SPACED = 4


@dataclass
class CharacterModel:
    """Log probabilities of letter pairs, smoothed; "" marks a word's edge."""

    pairs: dict[tuple[str, str], float]
    unseen: float = -9.0
    name: str = field(default_factory=lambda: uuid4().hex)

    @classmethod
    def of(cls, words: list[str]) -> CharacterModel:
        pairs = Counter(pair for word in words for pair in zip(["", *word], [*word, ""]))
        before = Counter()
        for (left, _), n in pairs.items():
            before[left] += n
        return cls({pair: log(n / before[pair[0]]) for pair, n in pairs.items()})

    def original(self, word: str) -> str:
        """A word itself if it isn't disguised, else as restored."""
        if not is_disguised(word):
            return word
        known = _restored_words(self.name)
        if word not in known:
            if len(known) > CACHED_WORDS:
                known.clear()
            known[word] = self.restore(word)
        return known[word]

    def restore(self, word: str) -> str:
        """The likeliest letters behind a word."""
        best = {"": (0.0, "")}
        for i, seen in enumerate(word):
            options = [(letter, SUBSTITUTE_COST) for letter in DISGUISES.get(seen, "")]
            if not options or seen.isalpha():
                options.append((seen, 0.0))
            after: dict[str, tuple[float, str]] = {}
            for last, (cost, text) in best.items():
                for letter, extra in options:
                    now = cost + extra - self.pairs.get((last, letter), self.unseen)
                    if letter not in after or now < after[letter][0]:
                        after[letter] = now, text + letter
                repeated = i and seen == word[i - 1]
                if seen in SEPARATORS or repeated:
                    now = cost + (REPEAT_COST if repeated else DROP_COST)
                    if last not in after or now < after[last][0]:
                        after[last] = now, text
            best = after
        return min((cost - self.pairs.get((last, ""), self.unseen), text) for last, (cost, text) in best.items())[1]


@lru_cache(maxsize=2)
def _restored_words(model: str) -> dict[str, str]:
    """Words that a character model has restored, kept from task to task."""
    return {}


def is_disguised(word: str) -> bool:
    """Whether a word has other than plain letters or repeats a letter thrice."""
    return not word.isalpha() or any(a == b == c for a, b, c in zip(word, word[1:], word[2:]))


def features(word: str) -> list[str]:
    """The word itself, closed by a space, and its beginnings of 4 to 8 letters."""
    return [word + " ", *(word[:n] for n in range(4, min(8, len(word)) + 1))]


@dataclass
class ToxicityModel:
    """Evidence of features, the score without any, and the characters' model."""

    letters: CharacterModel
    evidence: dict[str, float] = field(default_factory=dict)
    rest: float = 0.5
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_score(self, word: str) -> float:
        word = word.strip(EDGES)
        restored = {word, self.letters.original(word)} if word else {word}
        return max((self.evidence.get(f, self.rest) for w in restored for f in features(w)), default=self.rest)

    def scores(self, column: pa.Array) -> np.ndarray:
        """The score of each text; each distinct word is decoded once."""
        known = self.known
        data, offsets = text_bytes(column)
        out = [np.zeros(0)]
        for lo, hi in pieces(offsets):
            part, at = LOWER[data[offsets[lo]:offsets[hi]]], offsets[lo:hi + 1] - offsets[lo]
            words, which, text = distinct_words(part, at)
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self.word_score(word)
            score = np.full(hi - lo, self.rest)
            np.maximum.at(score, text, np.array([known[word] for word in words])[which] if words else np.zeros(0))
            out.append(score)
        return np.concatenate(out)


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of the texts; for each occurrence its word and its text.

    A run of single characters is also an occurrence of the word that they spell.
    """
    starts, ends, first = word_spans(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    _, example, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    words = [raw[a:b].decode().lower() for a, b in zip(starts[example].tolist(), ends[example].tolist())]
    single = np.diff(np.concatenate(([0], ((ends - starts) == 1).astype(np.int8), [0])))
    spelled, spelled_in = [], []
    for a, b in zip(np.flatnonzero(single == 1).tolist(), np.flatnonzero(single == -1).tolist()):
        if b - a >= LEAST_SPACED:
            # A run may go on into the next text.
            cuts = [a, *(np.flatnonzero(np.diff(text[a:b])) + a + 1).tolist(), b]
            for begin, end in zip(cuts, cuts[1:]):
                spelled.append(len(words))
                spelled_in.append(text[begin])
                words.append(b"".join(raw[starts[i]:ends[i]] for i in range(begin, end)).decode())
    return (words, np.concatenate([which, np.array(spelled, dtype=which.dtype)]),
            np.concatenate([text, np.array(spelled_in, dtype=text.dtype)]))


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from all rows of (doc_id, text, label). A repeated doc_id counts once.

    Words are counted by the texts that have them, and only then restored, each
    once. A feature counts as often as its words do.
    """
    ship_package(labelled.sparkSession)
    words = cut_lineage(
        labelled.dropDuplicates(["doc_id"]).select("text", "label").mapInArrow(_word_counts, "word string, toxic bigint, n bigint")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    common = words.mapInArrow(_plain_words, words.schema).orderBy(F.desc("n"), "word").limit(20_000).toPandas()
    letters = CharacterModel.of(common["word"].tolist())

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [features(letters.original(word)) for word in batch.column(0).to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(own)), [len(x) for x in own]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for x in own for f in x], pa.string()), batch.column(1).take(rows), batch.column(2).take(rows)],
                names=["feature", "toxic", "n"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, which, names in _words_of_texts(batch.column(1)):
                own = [features(letters.original(word)) for word in names]
                pairs = {(t, f) for t, w in zip(text.tolist(), which.tolist()) for f in own[w]}
                rows = pa.array([t for t, _ in pairs], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), pa.array([f for _, f in pairs], pa.string())],
                                                 names=["doc_id", "feature"])

    counts = cut_lineage(
        words.mapInArrow(featured, "feature string, toxic bigint, n bigint").groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= LEAST_PRECISION * F.col("n"))))
    explained = cut_lineage(
        labelled.where("label = 1").dropDuplicates(["doc_id"]).select("doc_id", "text")
        .mapInArrow(listed, "doc_id bigint, feature string").join(counts.select("feature"), "feature"))
    evidence, left = _cover(explained, counts)
    texts, toxic = labelled.select("doc_id", "label").distinct().agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    # What remains unexplained is the share of toxic texts among those without evidence.
    left += toxic - explained.select("doc_id").distinct().count()
    rest = (left + 0.5) / (texts - toxic + left + 1) if texts else 0.0
    return ToxicityModel(letters, evidence, min(rest, 0.29))


def _cover(explained: DataFrame, counts: DataFrame) -> tuple[dict[str, float], int]:
    """The evidence of picked features, and how many texts of ``explained``
    (doc_id, feature) have none of them.

    In each round every open text votes for its feature that the most open texts
    have. Features with enough votes are picked, and their texts close.
    """
    evidence = {}
    while True:
        gains = explained.groupBy("feature").agg(F.count("*").alias("gain"))
        votes = explained.join(gains, "feature").groupBy("doc_id").agg(
            F.min_by("feature", F.struct(-F.col("gain"), "feature")).alias("feature"))
        picked = cut_lineage(votes.groupBy("feature").agg(F.count("*").alias("votes")).where(
            F.col("votes") >= LEAST_TEXTS).join(counts, "feature"))
        rows = picked.collect()
        if not rows:
            return evidence, explained.select("doc_id").distinct().count()
        evidence |= {row["feature"]: (row["toxic"] + 0.5) / (row["n"] + 1) for row in rows}
        closed = explained.join(picked.select("feature"), "feature").select("doc_id").distinct()
        explained = cut_lineage(explained.join(closed, "doc_id", "left_anti"))


def _words_of_texts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
    """Distinct pairs of a text and one of its words, without marks at its edges, as
    places in the column and in a list of words."""
    data, offsets = text_bytes(column)
    for lo, hi in pieces(offsets):
        words, which, text = distinct_words(LOWER[data[offsets[lo]:offsets[hi]]], offsets[lo:hi + 1] - offsets[lo])
        places: dict[str, int] = {}
        bare = np.array([places.setdefault(word.strip(EDGES), len(places)) for word in words], dtype=np.int64)
        text, which = np.divmod(np.unique(text.astype(np.int64) * len(places) + bare[which]), max(1, len(places)))
        if "" in places:
            named = which != places[""]
            text, which = text[named], which[named]
        yield text + lo, which, list(places)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic texts and texts at all have each word."""
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for text, which, words in _words_of_texts(batch.column(0)):
            n = np.bincount(which, minlength=len(words))
            toxic = np.bincount(which, labels[text], minlength=len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic), pa.array(n)],
                                             names=["word", "toxic", "n"]).filter(pa.array(n > 0))


def _plain_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words in plain letters."""
    for batch in batches:
        yield batch.filter(pa.array([not is_disguised(word) for word in batch.column(0).to_pylist()], pa.bool_()))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; null counts as an empty text."""
    return F.arrow_udf(lambda texts: pa.array(model.scores(texts)), "double")(text)
