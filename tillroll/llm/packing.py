"""Packing tokenised documents into as few fixed-length training sequences as possible.

Packing only depends on how many pieces there are of each length, and a
length is at most the sequence length. So the plan is made from that small
histogram, whatever the size of the corpus, and documents are then dealt to
the plan by their number within their length:

1. Long pieces are sorted by length and cut into groups of equal size; each
   length counts as its group's largest. With so few sizes, the best way to
   fill a sequence is searched for exactly and repeated as often as the counts
   allow.
2. The actual lengths take the places of the rounded ones, which leaves gaps.
3. Short pieces go into the smallest gap that holds them, longest first, and
   into new sequences once no gap is left.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.saved import saved

END_OF_DOCUMENT = 0
# Words remembered by a Python worker with their token ids; the memory is cleared when it is full.
KNOWN_WORDS = 400_000
WORDS_AT_ONCE = 20_000


class WordTokens:
    """Token ids of texts, for tokenizers that never join text across white space.

    Each distinct word is tokenised once and remembered, which gives the same
    ids as tokenising whole texts and is much faster on running text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        """Tokenise the words as one text and cut the ids where the words begin."""
        texts = [w.decode() for w in words]
        encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        at = np.searchsorted(np.array([o[0] for o in encoded.offsets], np.int64), starts)
        ids = np.array(encoded.ids, "<u4").tobytes()
        self.known.update((w, ids[4 * a : 4 * b]) for w, a, b in zip(words, at, at[1:], strict=False))

    def learn_missing(self, words: set[bytes]) -> None:
        """Learn those of `words` that are not known; if they no longer fit, forget the others first."""
        missing = [w for w in words if w not in self.known]
        if len(self.known) + len(missing) > KNOWN_WORDS:
            self.known.clear()
            missing = list(words)
        for i in range(0, len(missing), WORDS_AT_ONCE):
            self.learn(missing[i : i + WORDS_AT_ONCE])

    def ids(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit numbers, the end-of-document id included."""
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for text in texts:
            # Special tokens are matched in their own spelling; all other text is lower-cased by the tokenizer anyway.
            words = (text or b"").split() if b"<|" in (text or b"") else (text or b"").lower().split()
            try:
                ids = b"".join(map(self.known.__getitem__, words))
            except KeyError:
                self.learn_missing(set(words))
                ids = b"".join(map(self.known.__getitem__, words))
            yield ids + end


@cache
def _word_tokens(path: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


PIECES = "_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, tokenizer: str, capacity: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of every document: whole if it fits a sequence, else cut at every `capacity` tokens.

    Malformed bytes of a text count as replacement characters.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(tokenizer)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), tokens.ids(batch.column(1).to_pylist()), strict=True):
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            names = [c.split()[0] for c in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col(id_column).cast("long"), F.make_valid_utf8(F.col(text_column)).cast("binary")).mapInArrow(cut, PIECES)


@dataclass
class Run:
    """Pieces `first` .. `first + count - 1` of one length go into sequences from `sequence` on, `each` to a sequence, from `offset` on."""

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {n: c for n, c in counts.items() if c}
        self.next = dict.fromkeys(self.left, 0)
        self.capacity, self.sequences = capacity, 0
        self.runs: list[Run] = []
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sizes: list[int] = []

    def place(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append(Run(length, self.next[length], count, sequence, each, offset))
        self.next[length] += count
        self.left[length] -= count

    def leave(self, gap: int, sequence: int, count: int) -> None:
        """`count` sequences from `sequence` on have `gap` free tokens each."""
        if gap and count:
            if not self.gaps[gap]:
                insort(self.sizes, gap)
            self.gaps[gap].append((sequence, count))

    def take(self, length: int) -> tuple[int, int, int] | None:
        """(gap, first sequence, sequences) of the smallest gap that holds `length`."""
        at = bisect_left(self.sizes, length)
        if at == len(self.sizes):
            return None
        gap = self.sizes[at]
        sequence, count = self.gaps[gap].pop()
        if not self.gaps[gap]:
            self.sizes.pop(at)
        return gap, sequence, count


def _fullest(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """How often to take each size so that the sum comes as close to `room` as it can without passing it."""
    reached, steps = 1, []
    keep = (1 << (room + 1)) - 1
    for size, count in zip(sizes, counts, strict=True):
        steps.append(reached)
        for _ in range(min(count, room // size)):
            more = reached | (reached << size & keep)
            if more == reached:
                break
            reached = more
    total, taken = reached.bit_length() - 1, [0] * len(sizes)
    for k in reversed(range(len(sizes))):
        while not steps[k] >> total & 1:
            total -= sizes[k]
            taken[k] += 1
    return taken


def plan(counts: dict[int, int], capacity: int, groups: int = 64, small: float = 0.125) -> list[Run]:
    """Where the pieces of each length go, given how many there are of each.

    Lengths over `small` of the capacity are long. They are rounded up within
    `groups` groups of about equal size. The number of runs depends on the
    capacity and the number of groups, not on the counts.
    """
    state = _Plan(counts, capacity)
    long = sorted((n for n in state.left if n > small * capacity), reverse=True)
    total, seen, members = sum(state.left[n] for n in long), 0, defaultdict(list)
    for n in long:
        members[seen * groups // total].append(n)
        seen += state.left[n]
    classes = [m for _, m in sorted(members.items())]
    rounded = [m[0] for m in classes]
    amounts = [sum(state.left[n] for n in m) for m in classes]
    while any(amounts):
        largest = next(k for k, a in enumerate(amounts) if a)
        rest = [a - (k == largest) for k, a in enumerate(amounts)]
        taken = _fullest(rounded[largest:], rest[largest:], capacity - rounded[largest])
        taken = [0] * largest + taken
        taken[largest] += 1
        times = min(a // t for a, t in zip(amounts, taken, strict=True) if t)
        stretches = [(state.sequences, times, 0)]
        state.sequences += times
        for k, often in enumerate(taken):
            amounts[k] -= often * times
            for _ in range(often):
                cut = []
                for sequence, count, used in stretches:
                    while count:
                        length = next(n for n in classes[k] if state.left[n])
                        some = min(count, state.left[length])
                        state.place(length, some, sequence, 1, used)
                        cut.append((sequence, some, used + length))
                        sequence, count = sequence + some, count - some
                stretches = cut
        for sequence, count, used in stretches:
            state.leave(capacity - used, sequence, count)
    for length in sorted((n for n, c in state.left.items() if c), reverse=True):
        while count := state.left[length]:
            gap, sequence, free = state.take(length) or (capacity, state.sequences, -(-count // (capacity // length)))
            if sequence == state.sequences:
                state.sequences += free
            each = gap // length
            full = min(free, count // each)
            if full:
                state.place(length, full * each, sequence, each, capacity - gap)
                state.leave(gap - each * length, sequence, full)
            elif free:
                full = 1
                state.place(length, count, sequence, each, capacity - gap)
                state.leave(gap - count * length, sequence, 1)
            state.leave(gap, sequence + full, free - full)
    return state.runs


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row for each piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    `tokenizer` is the path of a tokenizers file whose pre-tokenizer splits at
    white space; every executor needs it there. `start` counts the document's
    tokens before the piece, `offset` the sequence's. A missing or empty text
    is the end-of-document token alone. Rows that repeat an id are packed like
    other documents. An empty table gives an empty result.
    """
    made = saved(pieces(docs, tokenizer, capacity, id_column, text_column))
    spark = docs.sparkSession
    counts = {r["length"]: r["count"] for r in made.groupBy("length").count().collect()}
    runs = [(r.length, r.first, r.count, r.sequence, r.each, r.offset) for r in plan(counts, capacity)]
    runs = spark.createDataFrame(runs, "length long, first long, many long, sequence long, each long, place long")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = made.withColumn("part", F.pmod(F.xxhash64("_id", "piece"), F.lit(parts)))
    inside = Window.partitionBy("length", "part").orderBy("_id", "piece", "ids_crc32")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = numbered.groupBy("length", "part").count()
    before = before.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = numbered.withColumn("number", F.row_number().over(inside) - 1).join(before, ["length", "part"])
    numbered = numbered.withColumn("number", F.col("number") + F.col("before"))
    # The plan has a few runs for each possible length, so its size is bounded by the capacity.
    dealt = numbered.join(F.broadcast(runs), "length").where("number >= first and number < first + many")
    step = F.col("number") - F.col("first")
    return dealt.select(
        F.col("_id").alias(id_column),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
        (F.col("place") + step % F.col("each") * F.col("length")).alias("offset"),
    )
