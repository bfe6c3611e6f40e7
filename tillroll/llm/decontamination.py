"""Finding benchmark passages in training documents, also where some words were replaced.

A spaced mask selects a few words of a run and ignores the rest. Two runs whose
selected words agree share a key, whatever stands at the ignored places. The
masks are chosen so that any run of 8 words or more agrees under at least one
mask, wherever up to a fifth of its words were replaced. Each hit is then extended in both directions
along the same alignment, and counts if the overlap is long and close enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places in a run that each mask selects: for overlaps of 13 words or more, and for items of 8 to 12 words.
MASKS = ((0, 1, 3, 6, 7, 9), (0, 3, 5, 7, 8, 9), (0, 1, 2, 4, 8, 9), (0, 1, 2, 4, 5, 9), (0, 1, 6, 7, 8, 9))
SHORT_MASKS = ((0, 1, 3, 4, 5), (0, 1, 2, 4, 7), (0, 3, 4, 5, 6))
LONG, SHORT, SPAN = 13, 8, 10
FIELDS = ("item_id", "start", "length", "matched")
OVERLAPS = "array<struct<item_id: bigint, start: int, length: int, matched: int>>"
# Chinese characters and kana stand without spaces, so each counts as a word.
_UNSPACED = r"\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
_MULTIPLIERS = np.array([(0x9E3779B97F4A7C15 * (2 * k + 1)) % 2**64 | 1 for k in range(SPAN)], np.uint64)


def _longest_overlap(same: np.ndarray, identity: float) -> tuple[int, int]:
    """(start, end) of the longest stretch of which at least a share of `identity` is equal."""
    gain = np.r_[0, np.cumsum(same - identity)]
    lowest = np.minimum.accumulate(gain)
    # For each end, the first start from which the gain up to there is not negative.
    starts = np.searchsorted(-lowest, -gain - 1e-9)
    end = int((np.arange(len(gain)) - starts).argmax())
    return int(starts[end]), end


class Benchmark:
    """Benchmark items with their words numbered and their masked keys sorted."""

    def __init__(self, items: list[tuple[int, str]], least_words: int, overlap: int, identity: float):
        self.overlap, self.identity = overlap, identity
        self.vocabulary: dict[str, int] = {}
        number = lambda w: self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
        texts = [(i, [number(w) for w in _WORD.findall((t or "").lower())]) for i, t in items]
        self.items = [(i, np.array(w, np.int64)) for i, w in texts if len(w) >= least_words]

    @cached_property
    def seeds(self) -> list[tuple[tuple[int, ...], np.ndarray, np.ndarray, np.ndarray]]:
        """For each mask: sorted keys, and the item and place of each. Items too short for the masks are selected whole."""
        masks = [(m, range(LONG, 1 << 31)) for m in MASKS] + [(m, range(SHORT, LONG)) for m in SHORT_MASKS]
        masks += [(tuple(range(n)), range(n, n + 1)) for n in sorted({len(w) for _, w in self.items if 0 < len(w) < SHORT})]
        found = []
        for mask, sizes in masks:
            rows = [(k, self.keys(w, mask)) for k, (_, w) in enumerate(self.items) if len(w) in sizes]
            if rows:
                keys = np.concatenate([x for _, x in rows])
                order = np.argsort(keys, kind="stable")
                item = np.repeat([k for k, _ in rows], [len(x) for _, x in rows])
                at = np.concatenate([np.arange(len(x)) for _, x in rows])
                found.append((mask, keys[order], item[order], at[order]))
        return found

    @staticmethod
    def keys(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
        """The key of the run at each place; places where a selected word is unknown get 0."""
        count = max(0, len(words) - mask[-1])
        total, known = np.zeros(count, np.uint64), np.ones(count, bool)
        for place in mask:
            part = words[place : place + count]
            known &= part > 0
            total += part.astype(np.uint64) * _MULTIPLIERS[place]
        return np.where(known, total * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1), np.uint64(0))

    def overlaps(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item, first word, words, equal words) of the longest overlap with each item found in the text."""
        words = np.fromiter((self.vocabulary.get(w, 0) for w in _WORD.findall((text or "").lower())), np.int64)
        aligned: set[tuple[int, int]] = set()
        for mask, keys, item, at in self.seeds:
            own = self.keys(words, mask)
            places = np.flatnonzero(own)
            first = np.searchsorted(keys, own[places])
            hit = first < len(keys)
            hit[hit] = keys[first[hit]] == own[places[hit]]
            for place, k in zip(places[hit], first[hit], strict=True):
                last = np.searchsorted(keys, keys[k], "right")
                aligned.update((int(i), int(place - a)) for i, a in zip(item[k:last], at[k:last], strict=True))
        best: dict[int, tuple[int, int, int, int]] = {}
        for i, shift in aligned:
            item_id, passage = self.items[i]
            begin = max(0, -shift)
            size = min(len(passage), len(words) - shift) - begin
            same = passage[begin : begin + size] == words[shift + begin : shift + begin + size]
            start, end = _longest_overlap(same, self.identity)
            row = (item_id, shift + begin + start, end - start, int(same[start:end].sum()))
            if row[2] >= min(self.overlap, len(passage)) and (i not in best or row[2:] > best[i][2:]):
                best[i] = row
        return sorted(best.values())


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, words: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about `words` words."""
    block, size = [], 0
    rows = benchmark.select(F.col(id_column).cast("long"), F.make_valid_utf8(F.col(text_column)).alias("text")).where(F.col("text").isNotNull())
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text) // 4
        if size >= words:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_overlaps(
    benchmark: DataFrame, text: Column, overlap: int = 13, identity: float = 0.8, least_words: int = 8,
    block_words: int = 1_000_000, id_column: str = "item_id", text_column: str = "text",
) -> Column:
    """For each text the list of its overlaps (item_id, start, length, matched) with benchmark items, counted in words.

    An overlap is a run of `overlap` words or more, or the whole item if that
    is shorter, of which a share of `identity` agrees without regard to case
    and punctuation. Items under `least_words` words say nothing about where a
    text comes from and are left out. The benchmark is the stated query set:
    it is sent to the executors in blocks of bounded size, and every document
    is compared with every block. Missing texts have no overlaps;
    malformed bytes count as replacement characters.
    """

    def finder(block: list[tuple[int, str]]) -> Column:
        searched = Benchmark(block, least_words, overlap, identity)

        @F.pandas_udf(OVERLAPS)
        def find(texts: pd.Series) -> pd.Series:
            return pd.Series([[dict(zip(FIELDS, o, strict=True)) for o in searched.overlaps(t)] for t in texts])

        return find.asNondeterministic()(F.make_valid_utf8(text))

    found = [finder(b) for b in _blocks(benchmark, id_column, text_column, block_words)]
    return F.concat(*found) if found else F.array().cast(OVERLAPS)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, item_id, start, length, matched): one row for each document and the benchmark item found in it. Clean documents have none."""
    found = docs.select(F.col(id_column), benchmark_overlaps(benchmark, F.col(text_column)).alias("_found"))
    return found.select(id_column, F.inline("_found"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    return docs.where(F.size(benchmark_overlaps(benchmark, F.col(text_column))) == 0)
