"""Quantile cut points that scale with the number of values.

Exact cuts are data values: the smallest v with at least q x n values <= v.
Spark's exact percentile aggregates keep every value of a group in one
buffer, so they are not used. Instead the distinct values, with their counts,
are cut into buckets of values within a few percent of each other. A bucket's
running count is computed on its own, and the totals of lower buckets, one row
each, make it the running count of all values. A value's bucket depends on
nothing but the value, so every branch of a plan, and every retry, agrees on it.

Approximate cuts use Spark's mergeable quantile sketch (percentile_approx),
whose size depends only on the accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import RFM_QUANTILES


def _long_format(table: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return table.select(*by, F.explode(pairs).alias("kv")).select(*by, "kv.metric", "kv.value").filter(F.col("value").isNotNull())


def _bucket(value: Column) -> Column:
    """A whole number that never falls as `value` rises; about 24 for each doubling."""
    size = F.floor(F.log2(F.abs(value) + 1) * 24)
    return F.when(value < 0, -size).otherwise(size)


def exact_quantiles(
    table: DataFrame,
    metrics: Sequence[str],
    quantiles: Sequence[float] = RFM_QUANTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """(metric, q, cut): for each metric and level q, the smallest value with at least q x n values <= it.

    With `by`, the cuts are taken in each group of these columns, which come
    first in the result. NULLs are ignored; a metric without values gives no rows.
    """
    group = [*by, "metric"]
    counts = _long_format(table, metrics, by).groupBy(*group, "value").agg(F.count(F.lit(1)).alias("c"))
    ranged = counts.withColumn("_part", _bucket(F.col("value")))
    local_order = Window.partitionBy("_part", *group).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum("c").over(local_order))
    # One row per (bucket, metric): the bucket's count and the counts of all
    # lower buckets of the same metric.
    part_totals = local.groupBy("_part", *group).agg(F.sum("c").alias("_part_total"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "_part",
        *group,
        F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_part_total").over(Window.partitionBy(*group)).alias("_n"),
    )
    cumulative = local.join(F.broadcast(offsets), ["_part", *group]).withColumn(
        "_cum", F.col("_offset") + F.col("_local")
    )
    hits = F.array(
        *[
            F.when(
                (F.col("_cum") >= F.lit(q) * F.col("_n")) & (F.col("_cum") - F.col("c") < F.lit(q) * F.col("_n")),
                F.lit(float(q)),
            )
            for q in quantiles
        ]
    )
    return (
        cumulative.select(*group, "value", F.explode(hits).alias("q"))
        .filter(F.col("q").isNotNull())
        .select(*group, "q", F.col("value").alias("cut"))
    )


def approx_quantiles(
    table: DataFrame,
    metrics: Sequence[str],
    quantiles: Sequence[float] = RFM_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """(metric, q, cut) from a mergeable sketch; rank error at most n / accuracy."""
    sketches = table.agg(
        *[F.percentile_approx(F.col(m).cast("double"), list(quantiles), accuracy).alias(m) for m in metrics]
    )
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.lit(float(q)).alias("q"), F.col(m)[i].alias("cut"))
            for m in metrics
            for i, q in enumerate(quantiles)
        ]
    )
    return sketches.select(F.explode(rows).alias("r")).select("r.*").filter(F.col("cut").isNotNull())
