"""Licences that documents name or quote, found through their rarest words.

Each notice below is a template: a sequence of words, some of which form key
phrases that must be there.

1. One pass over all documents counts how many hold each licence word.
2. A file's licence words are looked up from the one of highest inverse document
   frequency. A posting says at which place of which template a word stands, so
   each occurrence says where that template would begin.
3. These beginnings are intersected with those of the template's next rarest
   words. Common words are never looked up.
4. Where beginnings agree, all key phrases are compared word by word.

Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
All steps work on a batch of texts at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.text_arrays import LOWER, pieces, span_hashes, text_bytes, word_spans
from uptake.session import ship_package

# Licences named in a few words. Square brackets enclose key phrases.
NAMES = [
    ("mit", "[mit license]"),
    ("apache", "[apache license]"),
    ("gpl", "[general public license]"),
]
# Sentences by which files put themselves under a licence.
NOTICES = [
    ("apache", "[licensed under the apache license] version 2 0 the license you may not use this file except in "
               "[compliance with the license]"),
    ("apache", "[spdx license identifier apache]"),
    ("bsd", "[redistribution and use in source and binary forms] with or without modification [are permitted provided]"),
    ("bsd", "[bsd license]"),
    ("bsd", "[spdx license identifier bsd]"),
    ("cc-by", "[creative commons attribution 4 0] international license"),
    ("cc-by", "[licensed under cc by 4 0]"),
    ("cc-by-nc", "[creative commons attribution noncommercial] 4 0 international license"),
    ("cc-by-nc", "[licensed under cc by nc]"),
    ("cc0", "[cc0 1 0] universal"),
    ("gpl", "[you can redistribute it and or modify it under the terms of the gnu general public license] as published by "
            "the [free software foundation]"),
    ("gpl", "[spdx license identifier gpl]"),
    ("isc", "[permission to use copy modify and or distribute this software for any purpose] with or without fee is "
            "[hereby granted]"),
    ("lgpl", "[gnu lesser general public license]"),
    ("mit", "[permission is hereby granted free of charge to any person obtaining a copy of this software] and associated "
            "documentation files the software [to deal in the software without restriction]"),
    ("mit", "[spdx license identifier mit]"),
    ("mpl", "[subject to the terms of the mozilla public license]"),
    ("unlicense", "[free and unencumbered software released into the public domain]"),
]

# Words of a template that are looked up, the rarest ones of its key phrases.
LOOKED_UP = 3

_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 32

_PLACES = "struct<n_words:bigint,places:array<struct<label:string,name:boolean,word:bigint,begin:bigint,end:bigint,score:double>>>"


@dataclass
class LicenceIndex:
    """Licence words by hash, and each template's words as places among them."""

    hashes: np.ndarray
    rarity: np.ndarray
    labels: list[str]
    named: list[bool]
    words: list[np.ndarray]
    # Per template the places that key phrases cover, and the rarest of these.
    keys: list[np.ndarray]
    looked_up: list[np.ndarray]


def _templates() -> Iterator[tuple[str, bool, list[str], np.ndarray]]:
    """Label, whether it is a name, words and places of key phrases."""
    for named, group in ((True, NAMES), (False, NOTICES)):
        for label, text in group:
            words, keys, inside = [], [], False
            for part in re.findall(r"[\[\]]|\w+", text):
                if part in "[]":
                    inside = part == "["
                else:
                    if inside:
                        keys.append(len(words))
                    words.append(part)
            yield label, named, words, np.array(keys)


def _hashed(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array([" ".join(words)]))
    return span_hashes(data, *word_spans(data, offsets)[:2])


_VOCABULARY = np.unique(_hashed(sorted({word for _, _, words, _ in _templates() for word in words})))
# Marks the low bits of the licence words' hashes, to pass over most other words.
_MARKED = np.zeros(1 << 16, dtype=bool)
_MARKED[_VOCABULARY & np.uint64(0xFFFF)] = True


def _licence_words(column: pa.Array) -> Iterator[tuple]:
    """For texts of bounded size together: bytes, starts and ends of all words,
    each text's first word, and the words' places in the vocabulary (-1: none)."""
    data, offsets = text_bytes(column)
    for lo, hi in pieces(offsets):
        part = _LETTERS[data[offsets[lo]:offsets[hi]]]
        starts, ends, first = word_spans(part, offsets[lo:hi + 1] - offsets[lo])
        hashes = span_hashes(part, starts, ends)
        known = np.full(len(hashes), -1, dtype=np.int32)
        near = np.flatnonzero(_MARKED[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(_VOCABULARY, hashes[near]), len(_VOCABULARY) - 1)
        known[near] = np.where(_VOCABULARY[place] == hashes[near], place, -1)
        yield part, offsets[lo:hi + 1] - offsets[lo], starts, ends, first, known


def build_licence_index(documents: DataFrame, text_col: str = "text") -> LicenceIndex:
    """Count in how many documents each licence word stands, and order each
    template's key words by that. Without documents all words are equally rare."""
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(len(_VOCABULARY), dtype=np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for _, _, _, _, first, known in _licence_words(batch.column(0)):
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                held = np.unique(text[known >= 0] * len(_VOCABULARY) + known[known >= 0])
                total += np.bincount(held % len(_VOCABULARY), minlength=len(_VOCABULARY))
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(total)), -1]), pa.array([*total.tolist(), texts])], ["word", "n"])

    counted = dict(documents.select(F.col(text_col).cast("string")).mapInArrow(count, "word bigint, n bigint").groupBy(
        "word").agg(F.sum("n")).collect())
    rarity = np.array([np.log((counted.get(-1, 0) + 2) / (counted.get(k, 0) + 1)) for k in range(len(_VOCABULARY))])
    index = LicenceIndex(_VOCABULARY, rarity, [], [], [], [], [])
    for label, named, words, keys in _templates():
        places = np.searchsorted(_VOCABULARY, _hashed(words)).astype(np.int32)
        _, once = np.unique(places[keys], return_index=True)
        rare = keys[once][np.lexsort((keys[once], -rarity[places[keys[once]]]))]
        for column, value in zip((index.labels, index.named, index.words, index.keys, index.looked_up),
                                 (label, named, places, keys, rare[:LOOKED_UP])):
            column.append(value)
    return index


def _matches(index: LicenceIndex, first: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each template that is found, its number, the words at which it begins
    and its score there: the share of its words, by rarity, that are in place."""
    leads = np.zeros(len(_VOCABULARY) + 1, dtype=bool)
    leads[[words[rare[0]] for words, rare in zip(index.words, index.looked_up)]] = True
    rare_places = np.flatnonzero(leads[known])
    for template, (words, keys, rare) in enumerate(zip(index.words, index.keys, index.looked_up)):
        begins = rare_places[known[rare_places] == words[rare[0]]] - rare[0]
        # The part from the first to the last key word lies within one text.
        text = np.searchsorted(first, begins + keys[0], "right") - 1
        begins = begins[(begins + keys[0] >= 0) & (begins + keys[-1] < first[np.minimum(text + 1, len(first) - 1)])]
        for place in (*rare[1:], *keys):
            if not len(begins):
                break
            begins = begins[known[begins + place] == words[place]]
        if len(begins):
            text = np.searchsorted(first, begins + keys[0], "right") - 1
            at = begins[:, None] + np.arange(len(words))
            inside = (at >= first[text][:, None]) & (at < first[text + 1][:, None])
            weights = index.rarity[words] + 1e-9
            found = inside & (known[np.clip(at, 0, len(known) - 1)] == words)
            yield template, begins + keys[0], (found * weights).sum(axis=1) / weights.sum()


def licences_in(index: LicenceIndex, text: Column) -> Column:
    """The licences that a text names or quotes, as a struct.

    ``n_words`` counts the text's words. ``places`` has for each template found:
    label, name (whether it is just a name), word (the number of its first key
    word, from 0), begin and end (characters of the key phrases and what stands
    between them) and score (0 to 1). Null counts as an empty text, which has none.
    """
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets, starts, ends, first, known in _licence_words(texts):
            found: dict[int, list] = {}
            for template, begins, scores in _matches(index, first, known):
                keys = index.keys[template]
                for word, score in zip(begins.tolist(), scores.tolist()):
                    text = int(np.searchsorted(first, word, "right")) - 1
                    found.setdefault(text, []).append((template, word, word + int(keys[-1] - keys[0]), score))
            for text, n_words in enumerate(np.diff(first).tolist()):
                places = []
                if text in found:
                    own = data[offsets[text]:offsets[text + 1]]
                    characters = np.concatenate(([0], np.cumsum((own & 0xC0) != 0x80)))
                    for template, word, last, score in sorted(found[text], key=lambda f: (f[1], f[0])):
                        places.append({
                            "label": index.labels[template], "name": index.named[template], "word": word - int(first[text]),
                            "begin": int(characters[starts[word] - offsets[text]]),
                            "end": int(characters[ends[last] - offsets[text]]), "score": min(1.0, score)})
                out.append({"n_words": n_words, "places": places})
        return pa.array(out, type=_ARROW)

    return F.arrow_udf(scan, _PLACES)(text)


_ARROW = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.struct([
    ("label", pa.string()), ("name", pa.bool_()), ("word", pa.int64()), ("begin", pa.int64()), ("end", pa.int64()),
    ("score", pa.float64())])))])
