"""Byte-level BPE encoding and decoding of whole texts.

Pre-tokenisation works on arrays: each code point gets a class (letter, number,
white space and so on), and each class is a transition function over the few
states that a pre-token can be in. Composing such functions is associative, so
a text is cut into blocks whose functions are composed side by side; the blocks'
functions then give the state at each block's start, and a second pass finds
where pre-tokens begin. This equals matching the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

from left to right. Byte pairs are merged once for each distinct pre-token and
kept in a bounded cache. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.text_arrays import pieces, span_hashes, text_bytes
from uptake.session import ship_package

BLOCK = 256
CACHED_WORDS = 700_000

LETTER, NUMBER, OTHER, SPACES, LAST_SPACE, LAST_BREAK, SHORT_SUFFIX, LONG_SUFFIX = range(8)
# White_Space code points of Unicode.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# States: nothing open, in a run of letters, numbers, others or white space,
# after a space that joins what follows, and with two, one or no letters of an
# apostrophe's suffix to come.
NONE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, JOINING, TWO_MORE, ONE_MORE, SUFFIX = range(9)


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a pre-token begins, by class and state. The
    second half of the classes are those of a text's first code point."""
    after = np.zeros((16, 9), dtype=np.uint8)
    begins = np.ones((16, 9), dtype=bool)
    plain = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACES: IN_SPACES, LAST_SPACE: JOINING,
             LAST_BREAK: NONE, SHORT_SUFFIX: ONE_MORE, LONG_SUFFIX: TWO_MORE}
    for kind, state in plain.items():
        after[kind] = after[kind + 8] = state
    for kind, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        begins[kind, [run, JOINING]] = False
    begins[SPACES, IN_SPACES] = False
    for kind in (SHORT_SUFFIX, LONG_SUFFIX):  # inside a run of others it is one of them
        after[kind, [IN_OTHERS, JOINING]], begins[kind, [IN_OTHERS, JOINING]] = IN_OTHERS, False
    after[LETTER, TWO_MORE], after[LETTER, ONE_MORE] = ONE_MORE, SUFFIX
    begins[LETTER, [TWO_MORE, ONE_MORE]] = False
    return after, begins


AFTER, BEGINS = _transitions()


@cache
def _kinds() -> np.ndarray:
    """Letter, number, other or white space (as SPACES) for every code point."""
    first = {"L": LETTER, "N": NUMBER}
    table = np.array([first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    table[WHITE_SPACE] = SPACES
    return table


def pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where the pre-tokens of the texts begin."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    if not len(points):
        return np.zeros(0, dtype=np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(points) + 3, dtype=bool)
    first[np.searchsorted(at, offsets)] = True
    kind = _kinds()[points]
    space = kind == SPACES
    last = space.copy()
    last[:-1] &= ~space[1:] & ~first[1:len(points)]
    last[-1] = False
    kind[last] = np.where(points[last] == 32, LAST_SPACE, LAST_BREAK)
    quote = np.flatnonzero(points == 39)
    ahead = np.concatenate((points, [0, 0]))
    one = np.where(first[quote + 1], 0, ahead[quote + 1])
    two = np.where(first[quote + 1] | first[quote + 2], 0, ahead[quote + 2])
    long_ = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kind[quote[long_]] = LONG_SUFFIX
    kind[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
    kind[first[:len(points)]] += 8
    return at[_scan(kind)]


def _scan(kind: np.ndarray) -> np.ndarray:
    """Places where a pre-token begins, by a block-wise scan of transitions."""
    blocks = -(-len(kind) // BLOCK)
    steps = np.zeros(blocks * BLOCK, dtype=np.uint8)
    steps[:len(kind)] = kind
    steps = np.ascontiguousarray(steps.reshape(blocks, BLOCK).T).astype(np.intp) * AFTER.shape[1]
    after, begins = AFTER.reshape(-1), BEGINS.reshape(-1)
    composed = np.tile(np.arange(AFTER.shape[1], dtype=np.uint8), (blocks, 1))
    for step in steps:
        composed = after[step[:, None] + composed]
    state, states = 0, np.empty(blocks, dtype=np.uint8)
    for block, function in enumerate(composed.tolist()):
        states[block] = state
        state = function[state]
    found = np.empty((BLOCK, blocks), dtype=bool)
    for place, step in enumerate(steps):
        now = step + states
        found[place], states = begins[now], after[now]
    return np.flatnonzero(found.T.reshape(-1)[:len(kind)])


class PairMerger:
    """Merges byte pairs of pre-tokens: the pair of lowest rank first, the left
    one on ties. Short words are merged side by side as rows of a matrix."""

    NONE = np.iinfo(np.int32).max

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.size = ranks, max(ranks.values()) + 1
        merged = [(ranks[t[:i]] * self.size + ranks[t[i:]], rank) for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        table = np.array(sorted(merged) + [(np.iinfo(np.int64).max, self.NONE)], dtype=np.int64)
        self.pairs, self.results = table[:, 0].copy(), table[:, 1].astype(np.int32)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word; a word that is itself a token is one id."""
        out = [[self.ranks[w]] if w in self.ranks else None for w in words]
        for low, high in ((1, 8), (8, 16), (16, 32)):
            rows = [i for i, w in enumerate(words) if out[i] is None and low < len(w) <= high]
            for i, ids in zip(rows, self._merge_rows([words[i] for i in rows], high)):
                out[i] = ids
        return [self._merge_long(w) if ids is None else ids for w, ids in zip(words, out)]

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id that two ids merge into; NONE for pairs that don't merge."""
        pair = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.results[at], self.NONE)

    def _merge_rows(self, words: list[bytes], width: int) -> list[list[int]]:
        if not words:
            return []
        flat = np.frombuffer(b"".join(w.ljust(width + 1, b"\0") for w in words), dtype=np.uint8)
        ids = self.bytes[flat].reshape(len(words), width + 1)
        ids[np.arange(width + 1) >= np.array([len(w) for w in words])[:, None]] = -1
        pairs = np.full(ids.shape, self.NONE, dtype=np.int32)
        pairs[:, :-1] = self._joined(ids[:, :-1], ids[:, 1:])
        done, row, columns = np.full(ids.shape, -1, dtype=np.int32), np.arange(len(words)), np.arange(width)
        while len(row):
            at = pairs.argmin(axis=1)
            best = pairs[np.arange(len(row)), at]
            ends = best == self.NONE
            if ends.any():
                done[row[ends]] = ids[ends]
                row, ids, pairs, at, best = (x[~ends] for x in (row, ids, pairs, at, best))
            each = np.arange(len(row))
            # Close the gap that the right half of the pair leaves.
            source = columns + (columns > at[:, None])
            ids[:, :-1] = np.take_along_axis(ids, source, axis=1)
            pairs[:, :-1] = np.take_along_axis(pairs, source, axis=1)
            ids[each, at] = best
            pairs[each, at] = self._joined(best, ids[each, at + 1])
            inner = np.flatnonzero(at > 0)
            pairs[inner, at[inner] - 1] = self._joined(ids[inner, at[inner] - 1], best[inner])
        sizes = (done >= 0).sum(axis=1)
        return [ids[:n] for ids, n in zip(done.tolist(), sizes.tolist())]

    def _merge_long(self, word: bytes) -> list[int]:
        """One word, with a heap of its pairs."""
        n, ranks = len(word), self.ranks
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if middle < 0 or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, -1
            if stop < n:
                before[stop] = i
                if (rank := ranks.get(word[i:end[stop]])) is not None:
                    heapq.heappush(heap, (rank, i, end[stop]))
            if before[i] >= 0 and (rank := ranks.get(word[before[i]:stop])) is not None:
                heapq.heappush(heap, (rank, before[i], stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[word[i:end[i]]])
            i = end[i]
        return out


# What this worker last encoded with: the vocabulary, its merger and known words.
_in_use: list = [None, None, {}]


def _prepared(ranks: dict[bytes, int]) -> tuple[PairMerger, dict[bytes, list[int]]]:
    """The merger and known words of a vocabulary, kept from task to task."""
    if _in_use[0] is not ranks:
        _in_use[:] = [ranks, PairMerger(ranks), {}]
    return _in_use[1], _in_use[2]


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a .tiktoken file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Ids of every whole text: doc_id and token_ids, one row per row.

    Special tokens aren't recognised; null and empty texts have no ids. ``ranks``
    is a vocabulary of fixed size and is broadcast.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, known = _prepared(shared.value)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for lo, hi in pieces(offsets):
                ids, first = _encode(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], merger, known)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.ListArray.from_arrays(pa.array(first), pa.array(ids))],
                    names=["doc_id", "token_ids"])

    return documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encoded, "doc_id bigint, token_ids array<int>")


def _encode(data: np.ndarray, offsets: np.ndarray, merger: PairMerger,
            known: dict[bytes, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, and where each text's begin."""
    starts = pretoken_starts(data, offsets)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    _, example, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    spans = [raw[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())]
    if len(known) > CACHED_WORDS:
        known.clear()
    new = [word for word in spans if word not in known]
    known.update(zip(new, merger.merge(new)))
    words = [known[word] for word in spans]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    flat = np.array([i for w in words for i in w], dtype=np.int32)
    ids = _gathered(flat, np.cumsum(sizes) - sizes, sizes, which)
    until = np.concatenate(([0], np.cumsum(sizes[which])))
    return ids, until[np.searchsorted(starts, offsets)].astype(np.int32)


def _gathered(flat: np.ndarray, begin: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` that ``which`` names, one after another."""
    size = sizes[which]
    moved = begin[which] - (np.cumsum(size) - size)
    return flat[np.repeat(moved, size) + np.arange(size.sum())]


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add the bytes that each row's token_ids stand for, as decoded."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted(shared.value, key=shared.value.get)
        sizes = np.zeros(max(shared.value.values()) + 1, dtype=np.int64)
        sizes[[shared.value[t] for t in tokens]] = [len(t) for t in tokens]
        flat, begin = np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(sizes) - sizes
        for batch in batches:
            lists = batch.column(1)
            first = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            for lo, hi in pieces(first):
                ids = lists.slice(lo, hi - lo).flatten().to_numpy()
                until = np.concatenate(([0], np.cumsum(sizes[ids])))[first[lo:hi + 1] - first[lo]]
                texts = pa.Array.from_buffers(pa.binary(), hi - lo, [
                    None, pa.py_buffer(until.astype(np.int32)), pa.py_buffer(_gathered(flat, begin, sizes, ids))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), lists.slice(lo, hi - lo), texts],
                    names=["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(
        decoded, "doc_id bigint, token_ids array<int>, decoded binary")
