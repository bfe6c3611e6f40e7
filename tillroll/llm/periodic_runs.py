"""Runs of periodic words inside documents: templates, menus and loops that say the same thing over and over.

A run is a stretch of words that repeats its first `period` words at least
once more and that no neighbouring word continues. It is the same thing as a
maximal pair: two equal passages, `period` words apart, whose left neighbours
differ and whose right neighbours differ, and which are long enough to touch.
All such pairs are found in the tree of common beginnings of a text's
suffixes, from the deepest interval up; nothing is extended word by word.

Each document is searched alone and whole, in time that grows with its length
and not with the number of its repeats, so long documents and texts of a
single repeated word need no limit.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Documents are searched together up to so many words; a longer one is searched alone.
WORDS_AT_ONCE = 100_000


def _repeated(words: np.ndarray, document: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a passage of `size` words that its document has twice. Chance may add a word, never leave one out."""
    covered = np.zeros(len(words) + 1, np.int32)
    if len(words) > size:
        mixed = np.random.default_rng(size).integers(0, 1 << 63, int(words.max()) + 1, np.uint64)[words]
        prints = (document[: len(words) - size + 1].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        for k in range(size):
            prints = prints * np.uint64(0xD6E8FEB86659FD93) + mixed[k : len(words) - size + 1 + k]
        order = np.argsort(prints)
        same = prints[order[1:]] == prints[order[:-1]]
        twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + size, -1)
    return np.cumsum(covered[:-1]) > 0


def _sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of `symbols` in order, and how many symbols each shares with the one before. The last symbol must be unique."""
    n = len(symbols)
    _, rank, sizes = np.unique(symbols, return_inverse=True, return_counts=True)
    rank = (np.cumsum(sizes) - sizes)[rank]
    ranks, step = [rank], 1
    while True:
        open_ = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(open_):
            break
        key = rank[open_] * n + rank[open_ + step]
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        group = rank[open_]
        at = np.arange(len(open_))
        first_of_group = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], at, 0))
        first_of_key = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], at, 0))
        rank = rank.copy()
        rank[open_] = group + first_of_key - first_of_group
        ranks.append(rank)
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    shared = np.zeros(n, np.int64)
    before, own = suffixes[:-1].copy(), suffixes[1:].copy()
    for k in reversed(range(len(ranks))):
        equal = (ranks[k][before] == ranks[k][own]).astype(np.int64) << k
        before, own = before + equal, own + equal
    shared[1:] = own - suffixes[1:]
    return suffixes, shared


def _joined(larger: list[int], smaller: list[int], depth: int, left: dict[int, int]) -> Iterator[tuple[int, int, int]]:
    """Put `smaller` into `larger`, both in text order, and give the runs between them as (start, length, period).

    Every passage of one list shares exactly `depth` words with each of the
    other. Of the larger list only the nearest on either side can be one
    period away: a passage in between would make the period shorter.
    """
    places = [bisect_left(larger, start) for start in smaller]
    for start, place in zip(smaller, places, strict=True):
        for other in larger[max(0, place - 1) : place + 1]:
            period = abs(start - other)
            if period <= depth and left[start] != left[other]:
                yield min(start, other), depth + period, period
    if len(smaller) * 16 < len(larger):
        for start, place in zip(reversed(smaller), reversed(places), strict=True):
            larger.insert(place, start)
    else:
        larger += smaller
        larger.sort()


def _runs_of_tree(suffixes: list[int], shared: list[int], left: dict[int, int]) -> Iterator[tuple[int, int, int]]:
    """Walk the intervals of common beginnings from the deepest up; each hands its list of passages to the one around it."""
    waiting: list[tuple[int, list[int]]] = []
    for suffix, after in zip(suffixes, [*shared[1:], -1], strict=True):
        own = [suffix]
        while waiting and waiting[-1][0] >= after:
            depth, other = waiting.pop()
            larger, smaller = (own, other) if len(own) > len(other) else (other, own)
            yield from _joined(larger, smaller, depth, left)
            own = larger
        waiting.append((after, own))


def find_runs(words: np.ndarray, document: np.ndarray, least: int = 12) -> np.ndarray:
    """All runs of at least `least` words as rows of (start, length, period), sorted.

    `words` are numbers, equal for equal words; `document` numbers the
    document of each word and never falls. Runs never cross documents.
    """
    half = -(-least // 2)
    covered = np.flatnonzero(_repeated(words, document, half))
    if not len(covered):
        return np.empty((0, 3), np.int64)
    # Only passages that occur twice are sorted; a symbol of its own stands for each gap between them.
    gaps = np.flatnonzero((np.diff(covered) > 1) | (np.diff(document[covered]) > 0)) + 1
    gaps = np.r_[0, gaps, len(covered)]
    symbols = document[covered].astype(np.int64) * (int(words.max()) + 1) + words[covered]
    symbols = np.insert(symbols, gaps, -1 - np.arange(len(gaps)))
    place = np.insert(covered, gaps, -1)
    suffixes, shared = _sorted_suffixes(symbols)
    left = symbols[suffixes - 1]
    starts = np.flatnonzero(shared < half)
    ends = np.r_[starts[1:], len(suffixes)]
    # Where one word stands before all passages of an interval, each pair can be moved to the left: no run starts there.
    mixed = np.minimum.reduceat(left, starts) != np.maximum.reduceat(left, starts)
    starts, ends = starts[mixed], ends[mixed]
    two = starts[ends - starts == 2]
    first, second = np.sort(np.stack([suffixes[two], suffixes[two + 1]]), axis=0)
    period, depth = second - first, shared[two + 1]
    found = np.stack([first, depth + period, period], axis=1)[period <= depth].tolist()
    for a, b in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist(), strict=True):
        part = suffixes[a:b].tolist()
        found += _runs_of_tree(part, shared[a:b].tolist(), dict(zip(part, left[a:b].tolist(), strict=True)))
    runs = np.array(found, np.int64).reshape(-1, 3)
    runs = runs[runs[:, 1] >= least]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch of period 3 also has period 6; its first row has the smallest.
    new = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]
    runs = runs[new]
    runs[:, 0] = place[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: Sequence[bytes], least: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text, and the text without repeats."""
    split = [text.split() for text in texts]
    lengths = np.array([len(words) for words in split])
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter((numbers[w] for text in split for w in text), np.int64, lengths.sum())
    runs = find_runs(words, np.repeat(np.arange(len(split)), lengths), least)
    first = np.cumsum(lengths) - lengths
    cuts = np.searchsorted(runs[:, 0], np.r_[first, lengths.sum()])
    for k, own in enumerate(split):
        found = runs[cuts[k] : cuts[k + 1]] - [first[k], 0, 0]
        if len(found):
            inside = np.zeros(len(own) + 1, np.int64)
            np.add.at(inside, found[:, 0] + found[:, 2], 1)
            np.add.at(inside, found[:, 0] + found[:, 1], -1)
            own = compress(own, (np.cumsum(inside[:-1]) == 0).tolist())
        yield found, b" ".join(own)


def periodic_runs(text: Column, least: int = 12) -> Column:
    """A struct of `runs`, an array of (start, length, period) in words, and `collapsed`, the text with each run said once.

    Words are separated by ASCII white space and numbered from 0. Runs have at
    least `least` words and twice their period, and are sorted by start, then
    period. Of a run its first `period` words stay, unless another run drops
    them; the words left are joined by single spaces. A missing or empty text
    has no runs and collapses to an empty one. Malformed UTF-8 is kept as it is.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        found: list[tuple[np.ndarray, bytes]] = []
        waiting: list[bytes] = []
        size = 0
        for k, value in enumerate(texts, 1):
            waiting.append(value.as_py() or b"")
            size += len(waiting[-1]) // 6
            if size >= WORDS_AT_ONCE or k == len(texts):
                found += _searched(waiting, least)
                waiting, size = [], 0
        ends = np.cumsum([0, *(len(runs) for runs, _ in found)], dtype=np.int32)
        columns = np.concatenate([np.empty((0, 3), np.int64), *(runs for runs, _ in found)]).T
        rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        collapsed = pa.array([text for _, text in found], pa.binary())
        whole = pa.StringArray.from_buffers(len(collapsed), collapsed.buffers()[1], collapsed.buffers()[2])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, rows), whole], ["runs", "collapsed"])

    return search.asNondeterministic()(text.cast("binary"))
