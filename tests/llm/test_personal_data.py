"""Personal data spans against the plain patterns, and the word chain on invented sentences."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import personal_data as p

PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain_spans(text: str) -> list[tuple]:
    def fits(kind: int, found: str) -> bool:
        digits = [int(c) for c in found if c.isdigit()]
        if kind == 1:
            return all(int(x) <= 255 for x in found.split("."))
        if kind == 2:
            doubled = [sum(divmod(d * 2, 10)) if k % 2 else d for k, d in enumerate(digits[::-1])]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    return [(k, *m.span()) for k, pattern in enumerate(PLAIN) for m in re.finditer(pattern, text) if fits(k, m[0])]


def test_patterns_equal_plain_search():
    random.seed(1)
    # Made-up fragments that look like personal data, in any order.
    parts = ["a.b", "@", "x-1.org", ".", "1.2.3.4", "256", "+1", " (555) 010-9999", "4111 1111 1111 1111", "-", "00.0", " ", "é", "_", "%", "4000000000000002"]
    for _ in range(20_000):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 9)))
        assert p.pattern_spans(text) == plain_spans(text), text


def test_chain_finds_other_spellings_and_leaves_numbers():
    chain = p.train()
    # Made-up numbers.
    texts = ["please dial (555) 010-7788 now", "by phone, 555-010-9921.", "he paid 300 in 2011\nand 12.50 later", "nothing", "", "16 digits: 1234123412341234"]
    found = [[(p.KINDS[k], t[a:b]) for k, a, b in spans] for t, spans in zip(texts, p.chain_spans(chain, texts), strict=True)]
    assert found == [[("phone", "(555) 010-7788")], [("phone", "555-010-9921")], [], [], [], []]


def test_decoding_equals_trying_all_labellings():
    rng = np.random.default_rng(3)
    chain = p.WordChain({}, np.zeros((0, 5)), rng.normal(size=(5, 5)))
    lines = [rng.normal(size=(n, 5)) for n in (1, 4, 2, 5)]
    for scores, labels in zip(lines, chain.decode(lines), strict=True):
        value = lambda x: sum(scores[t, k] for t, k in enumerate(x)) + sum(chain.transition[a, b] for a, b in zip(x, x[1:]))
        assert tuple(labels) == max(itertools.product(range(5), repeat=len(scores)), key=value)


def test_every_row_gets_a_result(spark):
    texts = [None, "", "x" * 300_000, "1" * 300_000, "mail a@b.co", "é a@b.co, 1.2.3.4 " * 3]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r.f for r in docs.select("doc_id", p.personal_data(F.col("text")).alias("f")).collect()}
    assert got[4].spans == "email:5:11" and got[5].n_email == got[5].n_ip == 3 and got[0] == got[1] == got[2]
    assert docs.limit(0).select(p.personal_data(F.col("text"))).count() == 0
