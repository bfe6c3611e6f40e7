"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of the hashes of the
text's word shingles, so texts that share most shingles differ in few bits.
Documents whose fingerprints differ in at most `radius` bits are linked, and
linked documents form groups.

Only distinct fingerprints are compared. The 64 bits are cut into radius + 2
blocks: two fingerprints within the radius agree on at least two whole
blocks, so comparing inside buckets of equal block pairs finds every link.
Inside a bucket the comparison is bit-sliced: one machine word holds the same
bit of 64 fingerprints, and the distances of all 64 are counted at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.saved import saved

BITS = 64
# A bucket with more fingerprints is compared tile by tile, each pair of tiles as a piece of work of its own.
TILE = 1024
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a UTF-8 text; texts without a word, and missing ones, have 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles: Iterable[bytes] = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint as a long) of every document.

    Words are separated by ASCII white space, letters A-Z are lower-cased, and
    a text with fewer words than a shingle counts as one shingle.
    """

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_column), of_text(F.col(text_column).cast("binary")).alias("fingerprint"))


def within_radius(blocks: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """Which fingerprints of each block are within `radius` bits of each other.

    `blocks` is (blocks, m) of unsigned 64-bit fingerprints, of which the
    first `sizes` in each row count. Returns booleans of shape (blocks, m, m).

    Bit b of all m fingerprints of a block is packed into words. Every
    fingerprint is compared with all words of its block by an exclusive or;
    the resulting difference bits go into carry-save counters, one bit of the
    count per word. After each eight bits, fingerprints whose whole block is
    out of reach are put aside.
    """
    count, m = blocks.shape
    words = -(-m // 64)
    lanes = np.zeros((count, words * 64), np.uint8)
    lanes[:, :m] = np.arange(m) >= sizes[:, None]
    lanes[:, m:] = 1
    pack = lambda bits: np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    near = np.zeros((count * m, words), np.uint64)
    row = np.arange(count * m)
    block, own = row // m, blocks.reshape(-1)
    over = pack(lanes)[block]
    digits = max(1, int(radius).bit_length())
    counters = [np.zeros_like(over) for _ in range(digits)]
    for bit in range(BITS):
        lanes[:, :m] = (blocks >> np.uint64(bit)) & np.uint64(1)
        carry = pack(lanes)[block] ^ np.where((own >> np.uint64(bit)) & np.uint64(1), _ALL, np.uint64(0))[:, None]
        for k in range(digits):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 7:
            more, same = np.zeros_like(over), np.full_like(over, _ALL)
            for k in reversed(range(digits)):
                if radius >> k & 1:
                    same &= counters[k]
                else:
                    more |= same & counters[k]
                    same &= ~counters[k]
            over |= more
            alive = (over != _ALL).any(axis=1)
            if not alive.all():
                row, block, own, over = row[alive], block[alive], own[alive], over[alive]
                counters = [c[alive] for c in counters]
    near[row] = ~over
    return np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, :m].reshape(count, m, m).astype(bool)


def _chains(near: np.ndarray) -> np.ndarray:
    """For each member of each block, the first member it reaches over any number of links."""
    label = np.broadcast_to(np.arange(near.shape[1], dtype=np.int32), near.shape[:2]).copy()
    while True:
        least = np.where(near, label[:, None, :], np.int32(near.shape[1])).min(axis=2)
        least = np.minimum(least, label)
        if (least == label).all():
            return label
        label = least


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside buckets, for rows (bucket, node, fingerprint) that arrive sorted by bucket."""
    held = [np.zeros(0, np.int64)] * 3

    def links(bucket: np.ndarray, node: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[starts, len(bucket)])
        found: list[tuple[np.ndarray, np.ndarray]] = []
        width = 2
        while len(sizes) and width < 2 * sizes.max():
            chosen = np.flatnonzero((sizes > width // 2) & (sizes <= width) & (sizes > 1))
            for some in np.array_split(chosen, max(1, -(-len(chosen) * width * width // (1 << 22)))):
                if not len(some):
                    continue
                at = np.minimum(starts[some][:, None] + np.arange(width), len(node) - 1)
                first = _chains(within_radius(prints[at].view(np.uint64), sizes[some], radius))
                linked = (first != np.arange(width)) & (np.arange(width) < sizes[some][:, None])
                found.append((node[at][linked], node[np.take_along_axis(at, first.astype(np.int64), 1)][linked]))
            width *= 2
        a, b = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        rows = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns, strict=True)]
        last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        held = [c[last:] for c in rows]
        if last:
            yield links(*(c[:last] for c in rows))
    yield links(*held)


def fingerprint_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (node, fingerprint) that connect all within `radius` bits.

    Within a bucket the links form a tree for each connected set, never all
    its pairs. A bucket with more than a tile of members is cut into tiles and
    each pair of tiles is compared on its own, so no task holds a large bucket.
    """
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(radius + 2)]
    signed = lambda x: x - (1 << BITS) if x >= 1 << (BITS - 1) else x
    keys = [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(signed(p | q))) for k, (p, q) in enumerate(combinations(masks, 2))]
    members = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    shared = members.groupBy("key").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    tiled = members.join(shared, "key").withColumn("tile", F.pmod(F.xxhash64("node"), tiles))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    pair = F.xxhash64("key", F.least("tile", "other").cast("int"), F.greatest("tile", "other").cast("int"))
    ready = tiled.select(pair.alias("bucket"), "node", "fingerprint").repartition("bucket").sortWithinPartitions("bucket")
    return ready.mapInArrow(lambda batches: _bucket_links(batches, radius), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, fingerprint as a long, component_id): the group of every document, named by its smallest id.

    Two documents are in one group if a chain of documents connects them in
    which neighbours' fingerprints differ in at most `radius` bits. Missing
    texts and texts without words have fingerprint 0 and are linked like any
    others. Rows without an id keep a fingerprint and name no group. Repeated
    rows stay repeated; an empty table gives an empty result; other columns
    are not read.
    """
    prints = saved(with_fingerprints(docs, shingle, id_column, text_column).withColumnRenamed(id_column, "_id"))
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("_id").alias("node")))
    groups = connected_components(fingerprint_links(nodes.where("node is not null"), radius))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("_id").alias(id_column), "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay when each near-duplicate group keeps the one with its smallest id.

    All columns are kept. Documents without an id stay.
    """
    groups = near_duplicate_groups(docs, shingle, radius, id_column, text_column)
    repeated = groups.where(F.col(id_column) != F.col("component_id")).select(id_column)
    return docs.join(repeated, id_column, "left_anti").select(*docs.columns)
