"""Packing against tokenising whole texts, and the plan against lower bounds."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from tillroll.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids_and_lie_gapless(spark, monkeypatch):
    random.seed(2)
    texts = [None, "", " \n", "Don't STOP 123,45!", "a<|endoftext|>b <|STARTOFTEXT|> ÀÉ ß", "é́ ́x y\x1cz", "日本 語" * 50, "x" * 3000]
    texts += [" ".join(random.choice(["The", "quick,", "brÖwn", "fox's", " ", "ΣΑΣ"]) for _ in range(random.randint(1, 90))) for _ in range(150)]
    texts += ["hot text"] * 60
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    got = packing.pack(docs, TOKENIZER, capacity=64).collect()
    tokenizer, want = Tokenizer.from_file(TOKENIZER), {}
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 64):
            part = ids[k : k + 64]
            want[i, k // 64] = (k, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want and len(got) == len(want)
    rooms = defaultdict(list)
    for r in got:
        rooms[r.sequence_id].append((r.offset, r.length))
    for members in rooms.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 64
    assert len(rooms) <= 1.05 * sum(r.length for r in got) / 64 + 1
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def test_plan_places_every_piece_once_and_fills_sequences():
    random.seed(4)
    for case in range(12):
        capacity = random.choice([10, 64, 2048])
        counts = Counter(min(capacity, int(random.lognormvariate(3, case / 6)) + 1) for _ in range(3000))
        if case == 11:
            counts = {capacity // 2 + 1: 500, capacity: 20}
        fill, seen = defaultdict(list), defaultdict(list)
        for r in packing.plan(dict(counts), capacity):
            for k in range(r.count):
                fill[r.sequence + k // r.each].append((r.offset + k % r.each * r.length, r.length))
                seen[r.length].append(r.first + k)
        assert {n: sorted(x) for n, x in seen.items()} == {n: list(range(c)) for n, c in counts.items()}
        for members in fill.values():
            members.sort()
            assert all(a + n == b for (a, n), (b, _) in zip(members, members[1:])) and members[0][0] == 0
            assert sum(members[-1]) <= capacity
        bound = max(-(-sum(n * c for n, c in counts.items()) // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))
        assert len(fill) <= 1.02 * bound + 2, (case, len(fill), bound)
