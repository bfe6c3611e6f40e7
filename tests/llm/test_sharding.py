"""Shards have nearly equal sizes and gapless slots, whatever the texts."""

from __future__ import annotations

import zlib
from collections import defaultdict

from tillroll.llm.sharding import shard_documents


def test_shards_are_even_and_gapless(spark):
    texts = [None, "", "é" * 3000] + ["hot text"] * 900 + [f"text {i} " * (i % 40) for i in range(1500)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(5, "hot text", 7), (None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    got = shard_documents(docs, 10, range_rows=50).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows
    )
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    share, longest = sum(r.size for r in got) / 10, max(r.size for r in got)
    assert sorted(shards) == list(range(10))
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert abs(sum(r.size for r in members) - share) <= longest


def test_empty_table_and_single_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [tuple(r)[3:] for r in shard_documents(docs, 40).collect()] == [(0, 0)]
    assert shard_documents(docs.limit(0), 40).count() == 0
