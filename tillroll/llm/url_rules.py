"""Allowing and blocking pages by rules on host and path.

A rule covers its host with all subdomains, for paths that begin with the
rule's. Written with the host's labels in reverse, as in `org.example//news`,
a rule is a prefix of the keys it covers, and all keys with one prefix lie
next to each other in sorted order. So rules and pages are sorted together,
and one sweep in key order keeps the rules that are open at the moment on a
stack; the top of the stack is the most specific one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.expressions import let, place_among

SAMPLES_PER_RANGE = 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first `://` and the path up to a query or fragment; empty for other strings."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, parts, k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, rule, verdict) of the innermost rule around each page key; rows arrive sorted by range and key, rules first."""
    names = ["_page", "host", "path", "rule", "verdict"]
    stack: list[tuple[str, str, str]] = []
    current = None
    for batch in batches:
        found: list[tuple] = []
        for part, key, page, host, path, rule, verdict in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if part != current:
                current, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule, verdict))
            elif stack:
                found.append((page, host, path, *stack[-1][1:]))
        kinds = [pa.int64(), *[pa.string()] * 4]
        columns = zip(*found, strict=True) if found else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """(id, host, path, rule, verdict) of every page.

    `rules` has the columns host, path and verdict. The longest rule that
    covers a page decides; if one rule has two verdicts, the later in
    alphabetical order does. Pages without a rule, a missing url among them,
    get `default` and no rule. Rules without a host or a verdict are ignored.
    Ids need not be unique. Empty tables are allowed on either side.
    """
    host, path = host_and_path(F.col(url_column))
    judged = pages.select(F.col(id_column).cast("long").alias("_page"), host.alias("host"), path.alias("path"))
    distinct = judged.where("host <> ''").distinct()

    # One key for the host and one for each domain above it.
    labels = F.split("host", r"\.")
    keys = let(
        labels,
        lambda x: F.transform(
            F.sequence(F.lit(1), F.size(x)),
            lambda n: F.concat(F.array_join(F.reverse(F.slice(x, F.size(x) - n + 1, n)), "."), F.lit("/"), F.col("path")),
        ),
    )
    probes = distinct.select("_page", "host", "path", F.explode(keys).alias("key"))
    probes = probes.withColumn("tie", F.xxhash64("_page", "host", "path"))

    # Ranges of about equal numbers of keys; a single very frequent key is split by its pages.
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = probes.select("key", "tie").orderBy(F.xxhash64("tie", "key")).limit(ranges * SAMPLES_PER_RANGE).collect()
    bounds = sorted(map(tuple, sample), key=lambda b: (b[0].encode(), b[1]))[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    least, most = -(1 << 63), (1 << 63) - 1

    clean = rules.select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict").where("host <> '' and verdict is not null")
    named = clean.select(
        F.concat(_reversed_host(F.translate("host", UPPER, LOWER)), F.lit("/"), "path").alias("key"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    last = F.concat("key", F.lit("\U0010ffff"))
    spans = F.sequence(place_among(bounds, [F.col("key"), F.lit(least)]), place_among(bounds, [last, F.lit(most)]))
    text = F.lit(None).cast("string")
    columns = ["part", "key", "_page", "host", "path", "rule", "verdict"]
    openings = named.withColumn("part", F.explode(spans)).select(
        "part", "key", F.lit(None).cast("long").alias("_page"), text.alias("host"), text.alias("path"), "rule", "verdict"
    )
    asked = probes.withColumn("part", place_among(bounds, [F.col("key"), F.col("tie")]))
    asked = asked.withColumn("rule", text).withColumn("verdict", text).select(*columns)
    swept = (
        openings.unionByName(asked)
        .repartition(ranges, "part")
        .sortWithinPartitions("part", "key", F.col("rule").isNull(), "verdict")
        .mapInArrow(_sweep, "_page long, host string, path string, rule string, verdict string")
    )
    best = swept.groupBy("_page", "host", "path").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
    a, b = judged.alias("a"), best.alias("b")
    same = F.col("a._page").eqNullSafe(F.col("b._page")) & (F.col("a.host") == F.col("b.host")) & (F.col("a.path") == F.col("b.path"))
    return a.join(b, same, "left").select(
        F.col("a._page").alias(id_column),
        "a.host",
        "a.path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
