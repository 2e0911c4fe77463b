"""The pipeline's stages and the whole of it on made-up texts."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as P

SYLLABLES = ["ka", "lo", "mi", "ter", "san", "vu", "pel", "dor", "nia", "rek"]


def sentences(rng, n, words=12):
    word = lambda: "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
    return " ".join(" ".join(word() for _ in range(words)).capitalize() + "." for _ in range(n))


@pytest.fixture()
def root(spark, scratch):
    """Tables for the pipeline: good texts, poor ones, and one benchmark item."""
    rng = random.Random(21)
    item = sentences(rng, 4)
    good = [(i, sentences(rng, 12)) for i in range(60)]
    poor = [(100 + i, "click here !!! $$$ " * 40) for i in range(30)]
    held = [(200, f"{sentences(rng, 6)} {item} {sentences(rng, 6)}"), (None, f"{sentences(rng, 6)} {item} {sentences(rng, 6)}")]
    # Columns with the names that the stages add or use themselves.
    docs = spark.createDataFrame([(*d, "own", "own", "own", "own") for d in good + poor + held + good[:3]], "doc_id long, text string, _id string, row string, row_number string, removed_chars string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(i, int(i < 100), 0) for i, _ in good + poor]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages_keep_columns_and_drop_what_they_should(spark, root):
    docs = P.tables.read(spark, root, "documents")
    for _, stage in P.STAGES[:-1]:
        docs = P.tables.store(stage(spark, docs, root), "stage")
        assert docs.columns == ["doc_id", "text", "_id", "row", "row_number", "removed_chars"]
        assert docs.where("_id != 'own' OR row != 'own' OR row_number != 'own' OR removed_chars != 'own'").count() == 0
    # Repeated rows are there once, and poor texts are gone. Of the two holders of the benchmark item, one lost it as a
    # repeated passage; the other, which has no id, is gone.
    assert sorted(r.doc_id for r in docs.collect()) == [*range(60), 200]


def test_leaked_text_without_an_id_goes(spark, root):
    docs = P.tables.read(spark, root, "documents").where("doc_id IS NULL OR doc_id < 5")
    assert docs.where("doc_id IS NULL").count() == 1
    assert P.drop_leaked(spark, docs, root).where("doc_id IS NULL").count() == 0


def test_whole_pipeline_packs_what_is_left(spark, root):
    pieces = P.run(spark, root)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {*range(60), 200}
