"""Stages of the corpus pipeline on documents that share an id or have none."""

from corpus_pipeline import keep_one_of_near_duplicates, mix_by_weight

SCHEMA = "doc_id bigint, text string, source string"
ONE, OTHER, THIRD = (" ".join(f"{word}{i}" for i in range(30)) for word in ("one", "other", "third"))


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_each_text_stays_once_whatever_its_id(spark):
    rows = [(1, ONE, "a"), (1, ONE, "a"), (2, OTHER, "a"), (2, ONE, "a"), (None, THIRD, "a"), (3, None, "a")]
    left = keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert ordered(left) == ordered([(1, ONE, "a"), (2, OTHER, "a"), (None, THIRD, "a"), (3, None, "a")])


def test_mix_of_one_source_takes_every_document_once(spark):
    rows = [(None, ONE, "a"), (None, OTHER, "a"), (2, THIRD, "a"), (2, ONE, "a")]
    assert ordered(mix_by_weight(spark, spark.createDataFrame(rows, SCHEMA), "").collect()) == ordered(rows)
