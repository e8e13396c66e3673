"""Array views of text batches.

A batch of texts arrives in a Python worker as one Arrow buffer of UTF-8
bytes. The functions here find words, hash them and build word shingles for
the whole batch with numpy, without making a Python string for each word.

Words are the runs of bytes other than space and 0x09-0x0D, and A-Z count as
a-z. Hashes are polynomials modulo 2**64 over a fixed random byte table; they
depend on the text alone, so every worker and every run agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in pieces of about this many bytes, which bounds memory.
PIECE_BYTES = 2 << 20
# Bytes hashed at once; small enough for its arrays to stay in a CPU cache.
HASH_BLOCK = 1 << 17

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, factor in enumerate((_BASE, _INVERSE)):
            table = np.full(max(n, HASH_BLOCK), factor, dtype=np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins (one offset more than
    texts). A null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes together, one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first
    word (one entry more than texts)."""
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; spans are in order and disjoint."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + HASH_BLOCK, "right")))
        hi = ends[j - 1]
        power, inverse = _power_tables(hi - lo + 1)
        total = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data[lo:hi]] * power[:hi - lo], out=total[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = mix((total[e] - total[s]) * inverse[s])
        i = j
    return out


def word_starts_and_hashes(
        data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of the texts, A-Z read as a-z, and for
    each text the index of its first word."""
    low = LOWER[data]
    starts, ends, first = word_spans(low, offsets)
    return starts, ends, span_hashes(low, starts, ends), first


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word."""
    return word_starts_and_hashes(data, offsets)[2:]


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n words that begins at a word (all texts joined)."""
    count = max(0, len(words) - n + 1)
    total = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        total = (total + words[k:k + count]) * np.uint64(_BASE)
        total ^= total >> np.uint64(29)
    return mix(total)


def shingle_sets(words: np.ndarray, first: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of n words. A text
    of fewer words has its whole sequence as one, a text without words none."""
    runs = sequence_hashes(words, n)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= n:
            run = np.sort(runs[a:b - n + 1])
            yield run[np.concatenate(([True], run[1:] != run[:-1]))]
        else:
            yield sequence_hashes(words[a:b], b - a) if b > a else words[:0]
