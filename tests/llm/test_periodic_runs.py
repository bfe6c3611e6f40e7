"""Periodic runs against a search of every period, and the text that is left."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.llm.periodic_runs import find_runs, periodic_runs


def every_run(words, least):
    """Try every period: stretches of equal words `period` apart; of one stretch the smallest period counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, 2 * period):
                found.setdefault((start, at - start + period), period)
            at += at == start
    return sorted((start, period, length) for (start, length), period in found.items())


def said_once(words, runs):
    dropped = {k for start, period, length in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


@st.composite
def texts(draw):
    words = draw(st.lists(st.sampled_from("abc"), max_size=40))
    tail = draw(st.lists(st.sampled_from("abcd"), min_size=1, max_size=9))
    return words + (tail * 12)[: draw(st.integers(0, 60))] + draw(st.lists(st.sampled_from("ab"), max_size=6))


@settings(max_examples=300, deadline=None)
@given(st.lists(texts(), min_size=1, max_size=4), st.sampled_from([2, 3, 7, 12]))
def test_runs_equal_those_of_every_period(documents, least):
    words = np.array([ord(w) for d in documents for w in d], np.int64)
    document = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    expected, first = [], 0
    for d in documents:
        expected += [(start + first, period, length) for start, period, length in every_run(d, least)]
        first += len(d)
    found = find_runs(words, document, least) if len(words) else np.empty((0, 3), int)
    assert [tuple(r) for r in found[:, [0, 2, 1]].tolist()] == expected


def test_long_texts_of_few_words():
    for period in (1, 7):
        words = np.arange(200_000) % period
        assert find_runs(words, np.zeros(len(words), np.int64)).tolist() == [[0, 200_000, period]]


def test_columns_and_odd_texts(spark):
    menu = "home shop cart " * 5 + "read on"
    cases = [None, "", " \n\t", "one", menu, "x " * 30, "été été " * 12, "a b c d e f " * 2, "a b c d e " * 2]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(cases)] + [(4, menu, None)], "doc_id long, text string, runs string")
    got = docs.select("doc_id", periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.*").orderBy("doc_id").collect()
    assert len(got) == len(cases) + 1
    for row in got:
        words = [w.decode() for w in (cases[row.doc_id] or "").encode().split()]
        runs = [(r.start, r.period, r.length) for r in row.runs]
        assert runs == every_run(words, 12)
        assert row.collapsed == said_once(words, runs)
    assert got[4].collapsed == "home shop cart read on"


def test_malformed_text_and_empty_table(spark):
    broken = spark.sql("select cast(unhex(repeat('61FF20', 13)) as string) as text")
    found = broken.select(periodic_runs(F.col("text")).alias("f")).select(F.size("f.runs").alias("n"), F.hex("f.collapsed").alias("c")).first()
    assert tuple(found) == (1, "61FF")
    assert broken.limit(0).select(periodic_runs(F.col("text"))).collect() == []
