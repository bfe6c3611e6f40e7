"""Benchmark passages are found with replaced words, and clean texts stay."""

from __future__ import annotations

import itertools
import random

from tillroll.llm import decontamination as d


def test_every_placement_of_replaced_words_is_found():
    for size in range(8, 25):
        masks = [sum(1 << p for p in m) << at for m in (d.MASKS if size >= 13 else d.SHORT_MASKS) for at in range(size - m[-1])]
        for replaced in itertools.combinations(range(size), size // 5):
            places = sum(1 << p for p in replaced)
            assert any(not places & m for m in masks), (size, replaced)


def test_no_fifth_of_a_long_passage_hides_it():
    masks = [sum(1 << (d.SPAN - 1 - p) for p in m) for m in d.MASKS]
    masks = [m >> shift for m in masks for shift in [(m & -m).bit_length() - 1]]
    # Fewest replaced words for each pattern of the last words, none of which leaves a mask free.
    fewest = {0: 0}
    for size in range(1, 200):
        after: dict[int, int] = {}
        for last, count in fewest.items():
            for new in (0, 1):
                now = (last << 1 | new) & ((1 << d.SPAN) - 1)
                if all(now & m or size < m.bit_length() for m in masks):
                    after[now] = min(after.get(now, size), count + new)
        fewest = after
        assert size < 13 or min(fewest.values()) > size // 5, size


def test_short_items_with_replaced_words():
    words = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen".split()
    for size in range(8, 16):
        searched = d.Benchmark([(1, " ".join(words[:size]))], 8, 13, 0.8)
        for replaced in itertools.combinations(range(size), size // 5):
            text = " ".join("other" if k in replaced else w for k, w in enumerate(words[:size]))
            assert searched.overlaps(f"before {text} after"), text
    searched = d.Benchmark([(1, "天地玄黄宇宙洪荒日月")], 8, 13, 0.8)
    assert searched.overlaps("我说天地玄黄宇宙洪水日月。") and not searched.overlaps("天地之间日月如梭")


def test_masks_tolerate_two_replaced_words_in_thirteen():
    runs = [{start + p for p in mask} for mask in d.MASKS for start in range(13 - d.SPAN + 1)]
    assert all(any(not run & set(replaced) for run in runs) for replaced in itertools.combinations(range(13), 2))


def test_passages_are_found_and_clean_documents_stay(spark):
    random.seed(6)
    words = [a + b for a in "bcdfglmnprst" for b in ("ala", "ero", "ibu", "onk", "uzz")]
    text = lambda n: [random.choice(words) for _ in range(n)]
    items = [text(n) for n in (8, 10, 13, 20, 40, 60)] + [text(3)]
    docs, dirty = [], {}
    for i, item in enumerate(items * 4):
        passage = [w + ("," if k % 5 == 0 else "") for k, w in enumerate(item)]
        if len(item) >= 13 and i >= len(items):
            for at in random.sample(range(len(item)), 2):
                passage[at] = "Replaced"
        body = text(random.randint(0, 80))
        at = random.randint(0, len(body))
        dirty |= {i: i % len(items)} if len(item) > 3 else {}
        docs.append((i, " ".join(body[:at] + [p.upper() for p in passage] + body[at:])))
    docs += [(100 + i, " ".join(text(300))) for i in range(30)] + [(200, None), (201, ""), (202, " ".join(items[5][:9]))]
    frame = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, item_id string")
    rows = [(k, " ".join(w)) for k, w in enumerate(items)] + [(90, None), (91, "")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = d.contaminated(frame, benchmark).collect()
    assert {r.doc_id: r[1] for r in found} == dirty
    assert all(r.matched >= 0.8 * r.length and r.matched >= 0.8 * min(13, len(items[r[1]])) for r in found)
    left = d.decontaminate(frame, benchmark)
    assert left.columns == frame.columns and {r.doc_id for r in left.collect()} == {r[0] for r in docs} - set(dirty)
    assert d.decontaminate(frame, benchmark.limit(0)).count() == len(docs)
    assert d.contaminated(frame.limit(0), benchmark).count() == 0
    small = d.benchmark_overlaps(benchmark, frame["text"], block_words=10)
    assert frame.select(d.F.inline(small)).count() == len(found)
