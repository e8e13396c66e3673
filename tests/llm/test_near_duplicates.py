"""Near duplicates, repeated passages and exact search against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from uptake.llm.ball_tree_search import nearest_products
from uptake.llm.embedding_dedup import near_duplicate_vectors
from uptake.llm.minhash_dedup import near_duplicate_groups
from uptake.llm.passage_dedup import repeated_passages, without_passages

DOCUMENTS = "doc_id bigint, text string, set_id int, label string, n int"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(n, linked):
    root = list(range(n))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(n):
        for j in range(i):
            if linked(i, j):
                root[top(i)] = top(j)
    return [top(i) for i in range(n)]


def edited_texts():
    """Made-up texts: groups of near copies, a shared passage and odd rows."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(draw.choices(words, k=40))
    texts = []
    for _ in range(12):
        base = draw.choices(words, k=draw.randint(20, 120))
        for _ in range(draw.randint(1, 30)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
        texts.append(passage + " " + " ".join(draw.choices(words, k=30)))
    return texts + [None, "", "  \n", "one", "ONE", "two words", "a b c d e", "x " * 5000, texts[0], "É é", "é É"]


def test_document_groups_equal_brute_force(spark):
    texts = edited_texts()
    rows = [(1000 - i, t, 1, "x", 2) for i, t in enumerate(texts)] + [(1000, texts[0], 1, "x", 2), (7, "one", 0, "", 0)]
    sets = [shingles(r[1]) for r in rows]
    group = components(len(rows), lambda i, j: 4 * len(sets[i] & sets[j]) >= 3 * max(1, len(sets[i] | sets[j])))
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    expected = sorted((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group))
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCUMENTS))
    assert sorted(map(tuple, found.collect())) == expected


def test_copies_far_from_the_central_texts_join_their_group(spark):
    """Made-up copies of one text: many with few edits in its first half, and a
    chain that leads away from them step by step."""
    draw = random.Random(11)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(60):
        copy = list(base)
        copy[draw.randrange(60)] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(copy))
    for step in range(1, 9):
        texts.append(" ".join(base[:120 - 12 * step] + [f"y{i}" for i in range(12 * step)]))
    sets = [shingles(t) for t in texts]
    expected = components(len(texts), lambda i, j: 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j]))
    smallest = {}
    for i, top in enumerate(expected):
        smallest.setdefault(top, i)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(table).collect()}
    assert got == {i: smallest[top] for i, top in enumerate(expected)}


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((8, 12))
    rows = [(i, (centres[i % 8] + 0.08 * draw.standard_normal(12)).tolist(), i % 2) for i in range(160)]
    rows += [(200, rows[0][1], 0), (200, rows[0][1], 0), (201, None, 1), (202, [0.0] * 12, 1), (203, rows[1][1], None),
             (204, [math.nan] * 12, 1), (205, [None, *[1.0] * 11], 1), (206, [], 1), (207, [1.0, 2.0], 1)]
    usable = [v and None not in v and np.isfinite(v).all() and any(v) and x is not None for _, v, x in rows]

    def linked(i, j):
        if not (usable[i] and usable[j]) or rows[i][2] != rows[j][2] or len(rows[i][1]) != len(rows[j][1]):
            return False
        a, b = np.array(rows[i][1]), np.array(rows[j][1])
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98

    group = components(len(rows), linked)
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    links = [sum(linked(max(i, j), min(i, j)) for j in range(len(rows)) if i != j) for i in range(len(rows))]
    expected = sorted((r[0], n, least[g], r[0] == least[g]) for r, n, g in zip(rows, links, group))
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect())) == expected


def test_largest_products_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((700, 6)).round(2)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [math.inf] * 6), (1000, [])]
    whole = np.floor(vectors * 256)
    expected = []
    for i in range(0, 700, 50):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((np.arange(700), -scores)) if j != i][:5]
        expected += [(i, rank, int(j), int(scores[j])) for rank, j in enumerate(order, 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert sorted(map(tuple, nearest_products(table, F.col("vec_id") % 50 == 0).collect())) == expected


def test_repeated_passage_is_cut_once(spark):
    passage = " ".join(f"word{i}" for i in range(30)) + ". " + " ".join(f"more{i}" for i in range(30)) + "."
    rows = [(1, f"First text. {passage} It ends."), (2, f"Ünder way, and on. {passage}\nAnother end."),
            (3, "First text. It ends."), (4, None), (5, ""), (6, "Only once.")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, row string")
    found = repeated_passages(documents)
    (one,) = found.collect()
    assert (one.doc_id, one.first_doc_id) == (2, 1) and one.n_words == 60
    assert rows[1][1][one.passage_start:one.passage_end] == passage
    left = {r.doc_id: r.text for r in without_passages(documents, found).collect()}
    assert left == dict(rows) | {2: "Ünder way, and on. \nAnother end."}


def test_units_of_texts_are_shuffled_once(spark, capsys):
    """Once by digest to find the repeated ones, and those alone by text."""
    repeated_passages(spark.createDataFrame([(1, "a text")], "doc_id bigint, text string")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(digests") == 1 and plan.count("Exchange ") == 2


def test_repeated_passage_without_sentence_marks_is_always_found(spark):
    """Passages of 51 words amid other words, all made up."""
    draw = random.Random(3)
    some = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    rows = []
    for i in range(0, 400, 2):
        passage = some(51)
        rows += [(i, f"{some(20)} {passage} {some(20)}"), (i + 1, f"{some(9)} {passage} {some(30)}")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.first_doc_id) for r in found) == [(i + 1, i) for i in range(0, 400, 2)]


@pytest.mark.parametrize("width", [5, 10, 13])
def test_repeated_passage_wrapped_at_other_places_is_found(spark, width):
    """Passages of 60 words, made up, on one line and in lines of two widths."""
    draw = random.Random(width)
    some = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    wrap = lambda words, n: "\n".join(" ".join(words[i:i + n]) for i in range(0, len(words), n))
    rows = []
    for i in range(0, 300, 3):
        passage = some(60)
        rows += [(i, " ".join(some(20) + passage + some(20))), (i + 1, wrap(some(9) + passage + some(30), width)),
                 (i + 2, wrap(some(4) + passage + some(8), width + 4))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.doc_id for r in found) == [i + k for i in range(0, 300, 3) for k in (1, 2)]


@pytest.mark.parametrize("operator, schema", [
    (near_duplicate_groups, DOCUMENTS), (repeated_passages, DOCUMENTS),
    (near_duplicate_vectors, "vec_id bigint, embedding array<float>, label int"),
])
def test_empty_tables_give_empty_results(spark, operator, schema):
    assert operator(spark.createDataFrame([], schema)).count() == 0
