"""SimHash groups against a direct computation over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import simhash
from tillroll.llm.components import connected_components


def plain_fingerprint(text: str | None, n: int = 3) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_all_pairs_comparison(spark):
    random.seed(5)
    base = [" ".join(random.choice("abcdefghij") * random.randint(1, 3) for _ in range(120)) for _ in range(12)]
    texts = [None, "", " \t\n", "One", "one", "one two", "É é", *base, *base[:3]]
    for t in base:
        words = t.split()
        for _ in range(4):
            words[random.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [(i + 3, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r[0]: (r[1] & (2**64 - 1), r[2]) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: p for i, (p, _) in got.items()} == prints
    assert {i: g for i, (_, g) in got.items()} == plain_groups(prints, 2)
    assert len(set(g for _, g in got.values())) < len(rows)
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in got.values()})


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_comparison_equals_bit_counts(radius):
    rng = np.random.default_rng(radius)
    blocks = rng.integers(0, 2**63, (5, 70), dtype=np.uint64)
    for k in range(1, 70):
        blocks[:, k] = blocks[:, k - 1] ^ np.uint64(1 << int(rng.integers(64))) ^ np.uint64(1 << int(rng.integers(64)))
    sizes = np.array([70, 1, 2, 64, 65])
    near = simhash.within_radius(blocks, sizes, radius)
    for b, size in enumerate(sizes):
        want = np.bitwise_count(blocks[b][:size, None] ^ blocks[b][None, :size]) <= radius
        assert (near[b][:size, :size] == want).all() and not near[b][:size, size:].any()


def test_large_buckets_are_compared_tile_by_tile(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    nodes = [(i, i ^ (i >> 1)) for i in range(200)]
    frame = spark.createDataFrame(nodes, "node long, fingerprint long")
    groups = connected_components(simhash.fingerprint_links(frame, 1))
    assert {tuple(r) for r in groups.collect()} == {(i, 0) for i in range(200)}


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 260)]
    edges = spark.createDataFrame([*path, *star, (7, 7)], "a long, b long")
    got = dict(tuple(r) for r in connected_components(edges).collect())
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 260)]}


def test_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
    assert [r.component_id for r in simhash.near_duplicate_groups(docs).orderBy("doc_id").collect()] == [1, 1, 1]
    assert simhash.one_per_group(docs).where(F.col("doc_id").isNull()).count() == 1
