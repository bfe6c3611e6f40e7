"""The whole corpus pipeline and its stages over a small folder of invented documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

PASSAGE = "which of these rivers flows north through the old capital before it reaches the wide and shallow inland sea"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    random.seed(6)
    vocabulary = ["".join(random.choices("abcdefghiklmnoprstu", k=random.randint(3, 9))) for _ in range(600)]
    prose = lambda: " ".join(random.choices(vocabulary, k=40)).capitalize() + "."
    texts = {i: f"{prose()}\n{prose()}" for i in range(60)}
    texts |= {i: " ".join(random.choices(["$$$", "###", "BUY!!!", "|||", "***", ">>>"], k=60)) for i in range(60, 90)}
    texts[100] = texts[3]  # a copy
    texts[101] = texts[4].replace(texts[4].split()[20], "changed")  # a near copy
    texts[102] = f"{prose()} {PASSAGE} {prose()}"
    texts[103] = f"{texts[5].splitlines()[0]}\n{prose()}"  # repeats a line and has one of its own
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(90)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_run_packs_each_clean_document_once(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in packed if r.piece == 0) == [*range(60), 103]
    assert max(r.offset + r.length for r in packed) <= 2048


def test_stages_keep_the_columns_and_remove_what_they_name(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed = {
        "quality classifier": set(range(60, 90)),
        "SimHash near-dedup": {100},
        "benchmark decontamination": {102},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        ids = {r.doc_id for r in left.select("doc_id").collect()}
        gone = {r.doc_id for r in docs.select("doc_id").collect()} - ids
        assert removed.get(name, {100}) <= gone, name
        assert not gone & set(range(60)), name


def test_repeated_lines_leave_the_rest_of_their_document(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.where("doc_id = 103").first()
    after = corpus_pipeline.line_dedup_stage(spark, docs, folder).where("doc_id = 103").first()
    assert after.text.split("\n") == before.text.split("\n")[1:] and after.n_chars == len(after.text)
