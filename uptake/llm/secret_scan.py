"""Secret scan: a random forest tells credentials from strings that look alike.

Candidates are long runs of characters that credentials consist of, with a digit
among them, strings of a provider's format, and whatever is assigned to the name
of a credential. Each has its length, its transitions between kinds of characters,
the share that dictionary words cover, hints in its path and its neighbouring
words. The forest learns from labelled findings and removes false positives.

Where no one has labelled findings yet, ``seed_labels`` labels the candidates of
a sample: formats that a provider defines, and assignments of random values, are
secrets; addresses, numbers and dictionary words are not. The format itself is no
input of the forest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.binned_trees import Binned, Trees
from uptake.llm.text_arrays import pieces, text_bytes
from uptake.session import cut_lineage, ship_package

LEAST_LENGTH = 12
# Findings of each label that the forest learns from.
SAMPLE_FINDINGS = 20_000
TREES, DEPTH = 40, 5
SECRET_FROM = 0.5
# The dictionary holds the most frequent words of the documents.
DICTIONARY_WORDS, LEAST_COUNT = 50_000, 3

FINDINGS = "array<struct<start:int,end:int,secret:string,score:double>>"
# Words beside a value, and in a path, that speak for or against a credential.
NAMING = ("password", "passwd", "pwd", "secret", "token", "key", "auth", "credential", "bearer")
HARMLESS_PATHS = ("test", "example", "sample", "doc", "fixture", "mock", "lock")

_PART = np.zeros(256, dtype=bool)
_PART[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.@-")] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_KNOWN_FORMATS = re.compile(r"(AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[baprs]-[A-Za-z0-9-]{10,}")
_RANDOM_VALUE = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_-]{16,}")
_ADDRESS = re.compile(r"[^@]*@[^@]*|[0-9.+/-]+")
_PLAIN = re.compile(r"[A-Za-z]+([._/-][A-Za-z]+)*[0-9]{0,2}")
_ASSIGNS = re.compile(r"(\w+)[\"']?\s*[=:][=:\s\"']*$")
_VALUE = re.compile(rb"[=: \t]*[\"']?([^\s\"',;<>(){}\[\]&]+)")


def _named(before: str) -> bool:
    """Whether the text before a value assigns it to the name of a credential."""
    assigned = _ASSIGNS.search(before)
    return assigned is not None and any(n in assigned[1].lower() for n in NAMING)


def _assigned_values(part: np.ndarray, at: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each value that is assigned to the name of a credential."""
    marks = np.flatnonzero((part == ord("=")) | (part == ord(":")))
    text, whole, spans = np.searchsorted(at, marks, "right") - 1, part.tobytes(), [(0, 0)]
    for mark, begin, end in zip(marks.tolist(), at[text].tolist(), at[text + 1].tolist()):
        if mark >= spans[-1][1] and _named(whole[max(begin, mark - 40):mark + 1].decode(errors="ignore")):
            if value := _VALUE.match(whole, mark + 1, end):
                spans.append(value.span(1))
    return spans[1:]


def candidates(column: pa.Array) -> Iterator[list[tuple[int, int, str, str]]]:
    """For each text its candidates: start, end (characters), string and the
    text just before."""
    data, offsets = text_bytes(column)
    for lo, hi in pieces(offsets):
        part, at = data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        inside = np.zeros(len(part) + 2, dtype=np.int8)
        inside[1:-1] = _PART[part]
        change = np.diff(inside)
        cut = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(part))]
        joined = np.unique(cut[(inside[cut] == 1) & (inside[cut + 1] == 1)])
        starts = np.sort(np.concatenate((np.flatnonzero(change == 1), joined)))
        ends = np.sort(np.concatenate((np.flatnonzero(change == -1), joined)))
        digits = np.concatenate(([0], np.cumsum(_DIGIT[part])))
        long_ = (ends - starts >= LEAST_LENGTH) & (digits[ends] > digits[starts])
        # Formats of providers need no digit: keys of AWS, GitHub and Slack.
        first = np.flatnonzero(~long_ & (ends - starts >= 15))
        first = first[np.isin(part[starts[first]], list(b"Agx")) & np.isin(part[starts[first] + 1], list(b"KSho"))]
        long_[[k for k in first.tolist() if _KNOWN_FORMATS.match(part[starts[k]:ends[k]].tobytes().decode())]] = True
        starts, ends = starts[long_], ends[long_]
        if assigned := _assigned_values(part, at):
            begin, end = np.array(assigned).T
            inside_one = np.searchsorted(begin, ends, "left") > np.searchsorted(end, starts, "right")
            starts, ends = np.concatenate((starts[~inside_one], begin)), np.concatenate((ends[~inside_one], end))
            order = np.argsort(starts)
            starts, ends = starts[order], ends[order]
        chars = np.concatenate(([0], np.cumsum((part & 0xC0) != 0x80)))
        text = np.searchsorted(at, starts, "right") - 1
        found: list[list[tuple[int, int, str, str]]] = [[] for _ in range(hi - lo)]
        for t, a, b in zip(text.tolist(), starts.tolist(), ends.tolist()):
            before = part[max(int(at[t]), a - 40):a].tobytes().decode(errors="ignore")
            found[t].append((int(chars[a] - chars[at[t]]), int(chars[b] - chars[at[t]]), part[a:b].tobytes().decode(),
                             before))
        yield from found


@dataclass
class SecretForest:
    """The forest and the dictionary that coverage refers to."""

    trees: Trees
    dictionary: frozenset[str]

    def scores(self, found: list[tuple[str, str, str]]) -> np.ndarray:
        """Probability that each (string, text before, path) is a secret."""
        if not found:
            return np.zeros(0)
        return self.trees.sums(np.array([describe(*f, self.dictionary) for f in found])) / TREES


def describe(value: str, before: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """What the forest knows of a candidate."""
    kinds = [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value]
    changes = [(a, b) for a, b in zip(kinds, kinds[1:]) if a != b]
    pairs, covered, i = max(1, len(value) - 1), 0, 0
    while i < len(value):  # the longest word from each place on
        size = next((n for n in range(min(12, len(value) - i), 3, -1) if value[i:i + n].lower() in dictionary), 0)
        covered, i = covered + size, i + max(1, size)
    names = before.lower()
    return [len(value), len(changes) / pairs, sum(3 in c for c in changes) / pairs, len(set(value)) / len(value),
            *(kinds.count(k) / len(value) for k in range(4)), covered / len(value),
            float(any(n in names for n in NAMING)), float(names.rstrip(" \"'").endswith(("=", ":"))),
            float(any(p in path.lower() for p in HARMLESS_PATHS)), float(path.count("/"))]


def seed_labels(value: str, before: str, dictionary: frozenset[str] = frozenset()) -> int | None:
    """1 for a certain secret, 0 for a certain other string, else None."""
    if _KNOWN_FORMATS.fullmatch(value):
        return 1
    if _ADDRESS.fullmatch(value):
        return 0
    if not _named(before):
        return 0 if _PLAIN.fullmatch(value) else None
    if all(word in dictionary for word in re.findall("[a-z]+", value.lower())):
        return 0
    # Without a dictionary, a word may be anything.
    return 1 if _RANDOM_VALUE.fullmatch(value) or (dictionary and len(value) >= 6) else None


def common_words(documents: DataFrame, text_col: str = "text") -> frozenset[str]:
    """The most frequent words of A-Z in all documents, in lower case. What
    follows a colon or an equals sign may be a password and doesn't count."""
    apart = r"""[=:]\s*\S+|[\s,;!?.()"']+"""
    words = documents.select(F.explode(F.split(F.lower(text_col), apart)).alias("word")).where(
        F.col("word").rlike("^[a-z]{1,30}$")).groupBy("word").agg(F.count("*").alias("n"))
    rows = words.where(F.col("n") >= LEAST_COUNT).orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect()
    return frozenset(row["word"] for row in rows)


def seeded_findings(documents: DataFrame, text_col: str = "text", path_col: str = "source",
                    rows: int = SAMPLE_FINDINGS, dictionary: frozenset[str] = frozenset()) -> DataFrame:
    """Labelled findings (value, before, path, label) of all documents, at most
    ``rows`` distinct ones of each label, those that hash lowest. Secrets are rare
    beside harmless strings, so each label has a sample of its own."""
    ship_package(documents.sparkSession)
    kind = "array<struct<value:string,before:string,label:int>>"

    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[{"value": v, "before": b, "label": label} for _, _, v, b in one
                          if (label := seed_labels(v, b, dictionary)) is not None] for one in candidates(texts)],
                        pa.list_(pa.struct([("value", pa.string()), ("before", pa.string()), ("label", pa.int32())])))

    findings = cut_lineage(
        documents.select(F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
                         F.explode(F.arrow_udf(found, kind)(text_col)).alias("of"))
        .select("of.value", "of.before", "path", "of.label").distinct())
    order = [F.xxhash64("value", "before", "path"), "value", "before", "path"]
    harmless, secret = (findings.where(F.col("label") == label).orderBy(*order).limit(rows) for label in (0, 1))
    return harmless.unionByName(secret)


def train_secret_forest(findings: DataFrame, dictionary: frozenset[str] = frozenset(), seed: int = 42) -> SecretForest:
    """Grow the forest on a bounded table of labelled findings.

    Each tree sees a bootstrap sample of each label, both of equal weight however
    rare secrets are, and a third of the columns or more. With
    labels of one kind only, every candidate scores as that label; without any,
    every candidate counts as a secret.
    """
    rows = findings.select("value", "before", "path", "label").distinct().toPandas().sort_values(
        ["value", "before", "path"])
    labels = rows["label"].to_numpy(dtype=np.float64)
    if len(np.unique(labels)) < 2:
        return SecretForest(Trees.empty(TREES, DEPTH, TREES * float(labels[0] if len(labels) else 1)), dictionary)
    table = np.array([describe(v, b, p, dictionary) for v, b, p in zip(rows["value"], rows["before"], rows["path"])])
    trees, draw, binned = Trees.empty(TREES, DEPTH, 0.0), np.random.default_rng(seed), Binned.of(table)
    kinds = [np.flatnonzero(labels == label) for label in (0, 1)]
    for tree in range(TREES):
        weight = sum(np.bincount(draw.choice(kind, len(kind)), minlength=len(table)) * (len(table) / 2 / len(kind))
                     for kind in kinds)
        columns = draw.permutation(table.shape[1])[:5]
        trees.grow(tree, binned, weight * labels, weight, 1e-6, columns)
    return SecretForest(trees, dictionary)


def secrets_in(forest: SecretForest, text: Column, path: Column) -> Column:
    """The secrets of a text, as an array of start, end, secret and score; null
    and empty texts have none."""

    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        found = list(candidates(texts))
        scores = iter(forest.scores([(v, b, p or "") for one, p in zip(found, paths.to_pylist())
                                     for _, _, v, b in one]).tolist())
        fields = [("start", pa.int32()), ("end", pa.int32()), ("secret", pa.string()), ("score", pa.float64())]
        return pa.array([[{"start": a, "end": b, "secret": v, "score": s} for a, b, v, _ in one
                          if (s := next(scores)) >= SECRET_FROM] for one in found], pa.list_(pa.struct(fields)))

    return F.arrow_udf(scan, FINDINGS)(text, path.cast("string"))


def without_secrets(text: Column, found: Column, instead: str = "[secret]") -> Column:
    """The text with each of its secrets replaced."""
    done = F.aggregate(
        found, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, one: F.struct(F.concat(
            done["text"], F.substring(text, done["at"] + 1, one["start"] - done["at"]), F.lit(instead)).alias("text"),
            one["end"].alias("at")),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, done).otherwise(text)
