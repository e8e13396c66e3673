"""Language model, mixing, BPE and the classifiers on small made-up texts."""

import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from uptake.llm.bloom_language_model import score_texts
from uptake.llm.byte_bpe import decode_tokens, encode_texts, read_ranks
from uptake.llm.queries import document_toxicity
from uptake.llm.quality_trees import grow_boosted_trees, labelled_sample, quality_score, text_statistics
from uptake.llm.secret_scan import (common_words, secrets_in, seeded_findings, train_secret_forest,
                                    without_secrets)
from uptake.llm.source_mixing import mix_sources
from uptake.llm.text_arrays import text_bytes
from uptake.llm.toxicity import CharacterModel, distinct_words, toxicity_score, train_toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_equal_the_tokenizer_library_and_decode_back(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw, parts = random.Random(1), ["'", "s", "'ll", "re", " ", "  ", "\n", "\t", "é", "1", "٣", "!", "x", "\x85",
                                     "中", "🎉", "á", "'S", "\r\n", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(2000)]
    texts += [None, "", "a" * 3000, " " * 3000, "don't we're 'tis"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in decode_tokens(encode_texts(documents, ranks), ranks).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_base_score_is_exact_and_repeated_bigrams_raise_the_score(spark):
    texts = ["The cat sat on the mat"] * 40 + [f"word{i} other{i} thing{i}" for i in range(40)] + [None, ""]
    rows = [(i, t, i % 10 != 0) for i, t in enumerate(texts)]
    counts = Counter(w for _, t, learns in rows if learns for w in [*(t or "").lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    table = spark.createDataFrame(rows, "doc_id bigint, text string, learns boolean")
    found = {r.doc_id: r for r in score_texts(table, F.col("learns"), segments=4).collect()}
    assert len(found) == len(rows)
    for i, text, learns in rows:
        words = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        one = found[i]
        assert math.isclose(one.base_score, base, rel_tol=1e-9) and one.held_out == (not learns)
        assert (one.n_tokens, one.n_known, one.train_tokens) == (len(words), sum(w in counts for w in words), total)
    assert found[0].score > found[0].base_score


def test_bigrams_seen_once_count_in_a_large_corpus(spark):
    """Made-up words, more than the part of the filter that workers hold at once has room for."""
    draw = random.Random(12)
    texts = [" ".join(f"w{draw.randrange(30000)}" for _ in range(100)) for _ in range(6000)]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(10000 + i, texts[i], False) for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, learns boolean")
    small, large = ({r.doc_id: r for r in score_texts(table, F.col("learns"), segments=n).collect()} for n in (1, 64))
    assert len(small) == len(rows)
    assert all(math.isclose(small[i].score, large[i].score, rel_tol=1e-9) for i in small)
    assert all(small[10000 + i].score > small[10000 + i].base_score + 20 for i in range(50))


def test_mix_reaches_targets_and_does_not_depend_on_partitions(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(1, 30), draw.choice(["b", "a", None, "é"])) for i in range(1500)]
    rows += [(2000, None, "a"), (2001, "", "none"), (2002, "few words", "tiny")] + [(5, rows[5][1], rows[5][2])] * 3
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(table).collect()
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, mix_sources(table.repartition(3)).collect()))
    total = sum(r.size for r in mixed)
    targets = {(r.source_size, r.target) for r in mixed}
    assert math.isclose(sum(t for _, t in targets), total) and all(t <= 3 * s for s, t in targets)
    for size, target in targets:
        assert abs(sum(r.taken for r in mixed if r.source_size == size) - target) <= 30
    assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in mixed)
    assert mix_sources(table.limit(0)).count() == 0


def test_boosted_trees_tell_repeated_words_from_prose():
    draw = random.Random(3)
    prose = [" ".join(f"w{draw.randrange(500)}" for _ in range(60)) for _ in range(300)]
    junk = [" ".join([f"w{draw.randrange(500)}"] * 60) for _ in range(100)]
    rows, labels = text_statistics(pa.array(prose + junk)), np.array([1.0] * 300 + [0.0] * 100)
    learn = np.arange(400) % 3 > 0
    sums = grow_boosted_trees(rows[learn], labels[learn]).sums(rows[~learn])
    assert ((sums > 0) == labels[~learn]).mean() > 0.98
    assert np.isfinite(text_statistics(pa.array([None, "", " ", "a"]))).all()


def test_scores_without_labels_are_defined(spark):
    table = spark.createDataFrame([(1, None), (2, "a text")], "doc_id bigint, text string")
    trees = grow_boosted_trees(np.zeros((0, 17)), np.zeros(0))
    assert [r[0] for r in table.select(quality_score(trees, F.col("text"))).collect()] == [0.5, 0.5]
    model = train_toxicity(table.limit(0).withColumn("label", F.lit(1)))
    assert all(0 <= r[0] <= 0.3 for r in table.select(toxicity_score(model, F.col("text"))).collect())


def test_disguised_insults_are_restored_and_scored(spark):
    """The insults and their disguises are made up for this test."""
    plain = CharacterModel.of(["idiot", "stupid", "letter", "the", "moron", "trash"] * 3)
    assert [plain.restore(w) for w in ("1d10t", "st.u.p.1d", "moooron", "tr@sh")] == ["idiot", "stupid", "moron", "trash"]
    draw = random.Random(4)
    text = lambda: " ".join(f"word{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}" for _ in range(20))
    rows = [(i, text() + (" idiot" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)]
    model = train_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, label int"))
    texts = ["you 1d10t", "you i d i o t", "you IDIOT!", "a kind word", "", None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] >= 0.3 for r in table.select(toxicity_score(model, F.col("text"))).collect()] == [True] * 3 + [False] * 3


def test_rare_insults_of_a_large_table_are_learned(spark, tmp_path):
    """All labelled texts count. The insults are random letters made up for this test."""
    draw = random.Random(8)
    insults = ["".join(draw.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(40)]
    ids = [i for i in range(17_000) if zlib.crc32(str(i).encode()) % 4 != 2]
    texts = [f"some kind words {insults[k // 3]}" if k < 120 else "some kind words" for k in range(len(ids))]
    draw.shuffle(ids)
    rows = [*zip(ids, texts), *((-1 - k, f"you {word}") for k, word in enumerate(insults))]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(k < 120)) for k, i in enumerate(ids)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = document_toxicity(spark, str(tmp_path)).where("doc_id < 0").agg(F.sum("predicted")).first()[0]
    assert found == len(insults)


def test_secrets_are_found_and_masked(spark):
    """All credentials here are random strings made up for this test."""
    draw = random.Random(6)
    hexes = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    texts = [f"é use password={hexes(18)} now" for _ in range(30)] + [f'token = "{hexes(40)}" ends' for _ in range(30)]
    harmless = [f"mail some.body{i}@mail{i}.example.com or 192.168.100.{i} today" for i in range(60)]
    rows = [(i, t, "src/app") for i, t in enumerate([*texts, *harmless, None, ""])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    forest = train_secret_forest(seeded_findings(table))
    found = table.withColumn("found", secrets_in(forest, F.col("text"), F.col("source"))).select(
        "doc_id", "text", "found", without_secrets(F.col("text"), F.col("found")).alias("masked")).collect()
    for row in found:
        assert len(row.found) == (row.doc_id < 60)
        assert all(row.text[f.start:f.end] == f.secret for f in row.found)
        assert row.masked == (row.text.replace(row.found[0].secret, "[secret]") if row.found else row.text)


def test_rare_secrets_of_a_large_table_are_found(spark):
    """All credentials here are random strings made up for this test."""
    draw = random.Random(7)
    secrets = ["".join(draw.choices("0123456789abcdef", k=32)) for _ in range(8)]
    rows = [(i, f"mail some.body{i}@mail{i}.example.com or 192.168.100.{i} today", "src/app") for i in range(4000)]
    rows += [(5000 + i, f"use password={s} now", "src/app") for i, s in enumerate(secrets)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    forest = train_secret_forest(seeded_findings(table, rows=60))
    found = table.select(F.explode(secrets_in(forest, F.col("text"), F.col("source"))).alias("of")).select("of.secret")
    assert sorted(r.secret for r in found.collect()) == sorted(secrets)


def test_secrets_without_digits_or_of_few_characters_are_found(spark):
    """All credentials here are random strings made up for this test."""
    draw = random.Random(9)
    some = lambda kinds, n: "".join(draw.choices(kinds, k=n))
    letters, capitals = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    secrets = [some(letters, 9) for _ in range(20)] + [some(letters + "23456789", 7) + "!x" for _ in range(20)]
    keys = ["AKIA" + some(capitals + "234567" * (i % 2), 16) for i in range(20)]
    texts = [f"use password={s} now" for s in secrets] + [f"then {k} is sent" for k in keys]
    texts += ["The key: people read many letters", "mail some.body1@mail1.example.com or 192.168.100.7 today"] * 30
    texts += ["people read many letters today and then use them"] * 5
    table = spark.createDataFrame([(i, t, "src/app") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    words = common_words(table)
    assert "people" in words and not words & set(secrets)
    forest = train_secret_forest(seeded_findings(table, dictionary=words), words)
    found = table.select(F.explode(secrets_in(forest, F.col("text"), F.col("source"))).alias("of")).select("of.secret")
    assert sorted(r.secret for r in found.collect()) == sorted(secrets + keys)


def test_other_columns_of_documents_do_not_clash(spark):
    """Documents may have columns named like those of the labels."""
    documents = spark.createDataFrame([(i, "fine words. " * i, 5, "x", 0.5) for i in range(6)],
                                      "doc_id bigint, text string, label int, _id string, quality double")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "doc_id bigint, quality int")
    sample = labelled_sample(documents, labels, "quality", learnable=F.lit(True))
    assert sorted(map(tuple, sample.collect())) == [(1, "fine words. ", 0), (2, "fine words. fine words. ", 1)]


def test_spelled_words_of_long_texts_are_found_in_linear_time():
    """A megabyte of single letters, and letters at the border of two texts."""
    texts = ["a b c d xx " * 100_000, "a b c", "d e f", "g"]
    data, offsets = text_bytes(pa.array(texts))
    begin = time.perf_counter()
    words, which, text = distinct_words(data, offsets)
    assert time.perf_counter() - begin < 30
    spelled = Counter((words[w], t) for w, t in zip(which.tolist(), text.tolist()) if len(words[w]) > 2)
    assert spelled == {("abcd", 0): 100_000, ("abc", 1): 1, ("def", 2): 1}
