"""Texts with bytes that are no UTF-8, invented for these tests, are read as if replacement characters stood there."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll.llm import decontamination, packing, personal_data

PASSAGE = "what is the name of the longest river that flows through the northern part of the country"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [b"\xff write to ann@example.com \xc3 " + PASSAGE.encode(), b"\xf0\x9f", None, b""]
    rows = spark.createDataFrame([(i, None if t is None else bytearray(t)) for i, t in enumerate(texts)], "doc_id long, raw binary")
    return rows.select("doc_id", F.expr("cast(raw as string)").alias("text"))


def test_packing(docs):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = lambda d: sorted((r.doc_id, r.length, r.ids_crc32) for r in packing.pack(d, tokenizer).collect())
    assert ids(docs) == ids(docs.withColumn("text", F.make_valid_utf8("text"))) and len(ids(docs)) == 4


def test_decontamination(spark, docs):
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()] == [(0, 1)]
    assert {r.doc_id for r in decontamination.decontaminate(docs, benchmark).collect()} == {1, 2, 3}


def test_personal_data(docs):
    found = docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("p")).select("doc_id", "p.*")
    assert {r.doc_id: (r.n_email, r.spans) for r in found.collect()} == {0: (1, "email:11:26"), 1: (0, ""), 2: (0, ""), 3: (0, "")}
