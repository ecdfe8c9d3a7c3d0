"""The stages from documents to sequences, on documents made up for the tests."""

import random

import pytest

import corpus_pipeline

WORDS = [f"word{i}" for i in range(500)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """120 ordinary documents, of which ten are copied, and rows that must not survive the first stage."""
    rng, path = random.Random(1), tmp_path_factory.mktemp("corpus")
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(80, 200))), ("a", "b", None)[i % 3], f"q{i}", i) for i in range(120)]
    rows += [(200 + i, rows[i][1], "a", "copy", None) for i in range(10)]
    rows += [(300, None, "a", "null", 1), (301, "", "b", "empty", 2), (302, "too short", None, "short", 3), (303, "x y z " * 90, "a", "junk", 4)]
    docs = "doc_id long, text string, source string, quality string, row long"
    spark.createDataFrame(rows, docs).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 120, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_keep_columns_and_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.schema == docs.schema, name
        if name == "quality rules":
            rows = {r.doc_id: r.quality for r in kept.collect()}
            assert not rows.keys() & {300, 301, 302, 303} and len(rows) > 120
            assert all(quality == ("copy" if i >= 200 else f"q{i}") for i, quality in rows.items())
        if name == "near-duplicates":
            ids = {r.doc_id for r in kept.collect()}
            assert ids == {i for i in rows if i < 200}


def test_run_packs_every_document_that_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} <= set(range(120)) and len({p.doc_id for p in pieces}) > 60
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
