"""Dealing documents to shards of nearly equal size.

Records are ordered by a key, the hash of their text and then their id, so
equal texts lie next to each other and mostly share a shard, yet any group
can be split. Splitters from a size-weighted sample cut the key space into
ranges of about equal size, which are summed up exactly. A record's place in
the whole order then follows from the totals of earlier ranges and a running
sum inside its own, and its place decides its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.expressions import let, place_among
from tillroll.llm.saved import saved

RECORD_OVERHEAD = 16
SAMPLES_PER_RANGE = 32


def shard_documents(
    docs: DataFrame,
    shards: int,
    range_rows: int = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every document.

    `size` is the UTF-8 length of the text plus a fixed overhead. Each shard's
    total differs from an equal share by less than one record at either end,
    so a record longer than a share can leave later shards empty. `slot`
    numbers the records of a shard from 0. Missing texts count as empty; rows
    that repeat an id, or have none, are records like others; an empty table
    gives an empty result. `range_rows` is about how many records one task
    sorts.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = saved(
        docs.select(
            F.col(id_column).alias("_id"),
            (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("h"),
            F.xxhash64(F.col(id_column), F.lit("order")).alias("g"),
        )
    )
    rows, total = keyed.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(1))).first()
    ranges = max(4 * shards, -(-rows // range_rows))

    # A record is drawn with a chance in proportion to its size; its hash is the die.
    chance = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / total)
    drawn = keyed.where(F.pmod("g", F.lit(1 << 30)) / F.lit(1 << 30) < chance).select("h", "g").collect()
    splitters = sorted(map(tuple, drawn))[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    ranged = keyed.withColumn("range", place_among(splitters, [F.col("h"), F.col("g")]))

    # Ranges that came out too large are divided again, by id.
    sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    pieces = F.ceil(F.col("bytes") * F.lit(ranges / (2 * total))).cast("int")
    ranged = ranged.join(F.broadcast(sums.select("range", pieces.alias("pieces"))), "range")
    ranged = ranged.withColumn("part", F.pmod("g", F.col("pieces")).cast("int")).drop("pieces")

    parts = ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    parts = parts.select("range", "part", before("bytes").alias("bytes_before"), before("rows").alias("rows_before"))

    inside = Window.partitionBy("range", "part").orderBy("h", "g", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size")
    number = F.col("rows_before") + F.count(F.lit(1)).over(inside) - 1
    placed = ranged.join(F.broadcast(parts), ["range", "part"]).select(
        "_id", "size", "text_crc32", let(start, lambda s: F.floor(s * shards / total)).cast("int").alias("shard"), number.alias("number")
    )
    placed = saved(placed)
    first = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("_id").alias(id_column), "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot")
    )
