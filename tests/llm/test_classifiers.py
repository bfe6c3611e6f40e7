"""Quality scores and languages on held-out documents, and on odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import language_id, quality_classifier
from tillroll.llm import on_folder


def test_held_out_quality_and_language(spark, folder_small):
    labels = spark.read.parquet(f"{folder_small}/labels.parquet")
    scored = on_folder.quality_scores(spark, folder_small).join(labels, "doc_id").where("held_out")
    right, n = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 40 and right > 0.95
    docs = spark.read.parquet(f"{folder_small}/documents.parquet").select("doc_id", "lang")
    found = on_folder.languages(spark, folder_small).join(docs, "doc_id").where("held_out")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 150 and right > 0.97


def test_missing_texts_labels_and_languages(spark):
    rows = [(1, None, None), (2, "", "en"), (3, "123 %%", "en"), (4, "some words", None), (None, "x" * 200_000, "en")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(3, 0), (4, 1), (4, None), (9, 1), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality_classifier.fit(docs, known)
        scores = [r[0] for r in docs.select(quality_classifier.quality(model, F.col("text"))).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    for some in (docs, docs.limit(0)):
        model = language_id.fit(some)
        got = [tuple(r[0]) for r in docs.select(language_id.language(model, F.col("text"))).collect()]
        assert [g[0] == "und" for g in got] == [True, True, True, not model.languages, not model.languages]


def test_votes_equal_a_plain_computation():
    rng = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    known, labels, new = rng.normal(size=(50, 6)), rng.integers(0, 2, 50), rng.normal(size=(700, 6))
    model = quality_classifier.NeighbourVote(np.ones(6), np.eye(6), unit(known), labels, 5)
    near = unit(new) @ unit(known).T
    for row, score in zip(near, model.scores(new), strict=True):
        top = np.argsort(-row)[:5]
        weight = np.maximum(row[top], 0)
        assert abs(score - (weight * labels[top]).sum() / weight.sum()) < 1e-6


def test_codewords_differ_in_several_bits():
    random.seed(0)
    for n in (2, 3, 4, 6, 7, 20):
        code = language_id.codewords(n)
        apart = min((code[i] != code[j]).sum() for i in range(n) for j in range(i))
        assert apart >= (1 if n == 2 else 2 if n == 3 else 4)


def test_signs_that_are_no_letters_and_a_rare_language(spark):
    random.seed(5)
    sounds = {"aa": ["ka", "ta", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["eau", "oix", "que"]}
    text = lambda lang: " ".join("".join(random.choices(sounds[lang], k=3)) for _ in range(20))
    rows = [(i, text("aa" if i % 2 else "bb"), "aa" if i % 2 else "bb") for i in range(600)]
    rows += [(i, text("cc"), "cc") for i in range(600, 612)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs, texts_each=40)
    assert model.languages == ["aa", "bb", "cc"]
    new = spark.createDataFrame([(text("cc"),), ("½ ² ①",), ("Ⅷ 12 _",), ("ª",)], "text string")
    got = [r[0].lang for r in new.select(language_id.language(model, F.col("text"))).collect()]
    assert got[:3] == ["cc", "und", "und"] and got[3] != "und"
