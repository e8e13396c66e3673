"""Licence scan against a plain search for each template's key phrases."""

import random
import re

import pytest
from pyspark.sql import functions as F

from uptake.llm.licence_scan import NAMES, NOTICES, build_licence_index, licences_in
from uptake.llm.queries import licence_labels

SCHEMA = "doc_id bigint, text string, found string, label string, places int"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text):
    """(label, word, quoted text) of each template, comparing every place."""
    words, out = words_of(text), []
    for label, template in NAMES + NOTICES:
        parts = template.replace("[", " [ ").replace("]", " ] ").split()
        keys, at, inside = {}, 0, False
        for part in parts:
            if part in "[]":
                inside = part == "["
                continue
            if inside:
                keys[at] = part
            at += 1
        low, high = min(keys), max(keys)
        for begin in range(len(words) - (high - low)):
            if all(words[begin + k - low] == word for k, word in keys.items()):
                out.append((label, begin, words[begin:begin + high - low + 1]))
    return sorted(out)


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(6)
    sentences = [re.sub(r"[\[\]]", "", text) for _, text in NAMES + NOTICES]
    common = "license the of mit software public general apache gnu free über straße 2 0".split()
    texts = [None, "", " \n", "MIT\nLicense", "mit-license, MIT  LICENSE!", "limit license", "mit licenses", "MIT", "License mit",
             "é MIT License é", "mit license " * 3000, "x" * 300_000 + " apache license", "ſ İ mit license"]
    for _ in range(300):
        parts = []
        for _ in range(draw.randint(1, 5)):
            words = draw.choice(sentences).split() if draw.random() < 0.5 else draw.choices(common, k=12)
            if draw.random() < 0.3:
                words[draw.randrange(len(words))] = draw.choice(common)
            parts.append(draw.choice([" ", ", ", "\n * "]).join(words))
        text = ". ".join(parts)
        texts.append(text.title() if draw.random() < 0.3 else text)
    return [(i, t, "clash", "clash", 1) for i, t in enumerate(texts)] + [(3, texts[3], "", "", 0)]


def test_places_equal_a_plain_search(spark, documents):
    table = spark.createDataFrame(documents, SCHEMA).repartition(3)
    rows = table.select("text", licences_in(build_licence_index(table), F.col("text")).alias("f")).collect()
    assert len(rows) == len(documents)
    for text, found in rows:
        assert found.n_words == len(words_of(text))
        assert sorted((p.label, p.word, words_of(text[p.begin:p.end])) for p in found.places) == by_hand(text)
        assert all(0 < p.score <= 1 for p in found.places)
    assert sum(len(r.f.places) for r in rows) > 3400


def test_labels_of_documents(spark, documents):
    rows = {r.doc_id: r for r in licence_labels(spark.createDataFrame(documents, SCHEMA)).collect()}
    names = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    for i, text, *_ in documents:
        words, row = words_of(text), rows[i]
        places = [(k, label) for label, name in names.items() for k in range(len(words)) if words[k:k + len(name)] == name]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((k for k, _ in places), default=None)
        assert row.last_word == max((k for k, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert row.labels == ",".join(sorted({label for label, *_ in by_hand(text)}))
        assert (row.score > 0) == bool(row.labels)


def test_an_empty_table_has_no_licences(spark):
    assert licence_labels(spark.createDataFrame([], SCHEMA)).count() == 0
