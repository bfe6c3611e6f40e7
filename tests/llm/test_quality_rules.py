"""Text statistics against plain counts, and rules learned from separable labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm import quality_rules as q


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_counts(spark):
    random.seed(8)
    texts = [None, "", " \t\n ", "a b", "a b\na b\n\n\n", "x " * 9, "x " * 8, "é# 日本 <|>", "\x0b\x0ca\x1cb  "]
    for n in range(8, 120, 3):
        words = [random.choice("abc") for _ in range(n)]
        texts.append(" ".join(words + words[: n // 2]) + "\n" + " ".join(words[:12]))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[c] for c in columns) for r in q.document_statistics(docs).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_rules_separate_labels_and_reject_nothing_without_them(spark):
    random.seed(9)
    texts = []
    for i in range(600):
        words = [random.choice(["some", "plain", "words", "here"]) for _ in range(random.randint(20, 60))]
        junk = i % 6
        texts.append((i, " ".join(w + "%%%" if junk == 0 else w.upper() if junk == 1 else w for w in words), int(junk < 2)))
    rows = spark.createDataFrame(texts, "doc_id long, text string, bad int")
    statistics = q.document_statistics(rows).join(rows.select("doc_id", "bad"), "doc_id")
    rules = q.learn_rules(statistics, F.col("bad") == 1)
    judged = q.judge(statistics, rules)
    assert judged.where((F.col("bad") == 1) != F.col("rejected_by").isNotNull()).count() <= 6
    assert q.learn_rules(statistics.limit(0), F.col("bad") == 1) == []
    assert q.judge(statistics, []).where("rejected_by is not null").count() == 0


def test_a_rule_needs_few_rows_if_all_are_bad(spark):
    random.seed(2)
    words = lambda n: " ".join(random.choice(["some", "plain", "words"]) for _ in range(n))
    texts = [(i, words(30 + i % 20) + (" %%% ### ***" if i % 14 == 0 else ""), int(i % 14 == 0)) for i in range(400)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, bad int")
    statistics = q.document_statistics(rows).join(rows.select("doc_id", "bad"), "doc_id")
    rules = q.learn_rules(statistics, F.col("bad") == 1)
    assert q.judge(statistics, rules).where((F.col("bad") == 1) != F.col("rejected_by").isNotNull()).count() == 0
    assert q._lower_end(1.0, 7) > 0.8 > q._lower_end(1.0, 3)
