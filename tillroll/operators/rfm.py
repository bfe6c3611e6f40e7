"""Recency, frequency and monetary (RFM) segmentation of identified customers.

Cleaned lines -> invoice nets -> customer metrics -> quartile cuts -> tiers ->
score and segment. The reference date and the nine cuts are scalar
subqueries: each is one small aggregate that Spark evaluates once and feeds to
the main plan, so nothing passes through Python and no table is cross-joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import ANONYMOUS_CUSTOMER, MONEY_SCALE, OTHER_SEGMENT, RFM_QUANTILES, RFM_SEGMENTS
from tillroll.functions.money import exact_sum
from tillroll.functions.times import utc_date, utc_timestamp
from tillroll.operators.quantiles import approx_quantiles, exact_quantiles

METRICS = ("recency", "frequency", "monetary")
METRIC_COLUMNS = ["CustomerID", "first_purchase", "frequency", "last_purchase", "monetary", "recency"]
TIER_COLUMNS = METRIC_COLUMNS + ["R_tier", "F_tier", "M_tier"]
SEGMENT_COLUMNS = TIER_COLUMNS + ["RFM_Score", "RFM_Segment"]


def identified(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("CustomerID") != F.lit(ANONYMOUS_CUSTOMER))


def reference_date(cleaned: DataFrame) -> DataFrame:
    """One row: the latest InvoiceDate of any identified customer (sentinel included)."""
    return identified(cleaned).agg(F.max("InvoiceDate").alias("reference_date"))


def _invoice_nets(cleaned: DataFrame, scale: int) -> DataFrame:
    return (
        identified(cleaned)
        .groupBy("CustomerID", "InvoiceNo")
        .agg(
            exact_sum("SalesAmount", scale).alias("NetInvoiceAmount"),
            F.min("InvoiceDate").alias("InvoiceDate"),
            F.bool_or("IsCorrection").alias("IsCorrection"),
        )
    )


def invoice_net(cleaned: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """Per identified customer and invoice: exact net amount, earliest time, whether any line is a correction."""
    return _invoice_nets(cleaned, scale).withColumn("NetInvoiceAmount", F.col("NetInvoiceAmount").cast("double"))


def _metrics_from_nets(nets: DataFrame, as_of: Column) -> DataFrame:
    return (
        nets.groupBy("CustomerID")
        .agg(
            F.min("InvoiceDate").alias("first_purchase"),
            F.count_if(~F.col("IsCorrection") & (F.col("NetInvoiceAmount") > 0)).alias("frequency"),
            F.max("InvoiceDate").alias("last_purchase"),
            F.sum("NetInvoiceAmount").cast("double").alias("monetary"),
        )
        .withColumn("recency", F.datediff(as_of, F.to_date("last_purchase")))
        .select(*METRIC_COLUMNS)
    )


def rfm_metrics(cleaned: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """Per identified customer: first and last purchase, frequency, monetary and recency in days.

    frequency counts non-correction invoices with a positive net; monetary is
    the exact sum of all nets; recency counts days from the last purchase to the
    reference date.
    """
    ref = F.to_date(reference_date(cleaned).scalar())
    return _metrics_from_nets(_invoice_nets(cleaned, scale), ref)


def rfm_metrics_as_of(cleaned: DataFrame, as_of: dt.date, scale: int = MONEY_SCALE) -> DataFrame:
    """RFM metrics as of a date: later lines (the 2227 sentinel included) are ignored, recency counts to `as_of`."""
    day_after = as_of + dt.timedelta(days=1)
    start_of_day_after = dt.datetime(day_after.year, day_after.month, day_after.day)
    kept = cleaned.filter(F.col("InvoiceDate") < utc_timestamp(start_of_day_after))
    return _metrics_from_nets(_invoice_nets(kept, scale), utc_date(as_of))


def rfm_quartiles(metrics: DataFrame, quantiles: Sequence[float] = RFM_QUANTILES, exact: bool = True) -> DataFrame:
    """(metric, q, cut) for recency, frequency and monetary."""
    if exact:
        return exact_quantiles(metrics, METRICS, quantiles)
    return approx_quantiles(metrics, METRICS, quantiles)


def cut_fields(quantiles: Sequence[float] = RFM_QUANTILES) -> list[Column]:
    """Aggregates that put the rows (metric, q, cut) into one row of columns '<metric>_<i>'."""
    return [
        F.max(F.when((F.col("metric") == m) & (F.col("q") == F.lit(float(q))), F.col("cut"))).alias(f"{m}_{i}")
        for m in METRICS
        for i, q in enumerate(quantiles)
    ]


def cut_points(cuts: DataFrame, quantiles: Sequence[float] = RFM_QUANTILES) -> Column:
    """All cut points as one struct-valued scalar subquery (fields '<metric>_<i>'), evaluated once."""
    row = cuts.agg(*cut_fields(quantiles))
    return row.select(F.struct(*row.columns)).scalar()


def tier_columns(cut: Callable[[str], Column], quantiles: Sequence[float] = RFM_QUANTILES) -> list[Column]:
    """R_tier, F_tier and M_tier of the metric columns; `cut` gives the cut point of a name '<metric>_<i>'."""
    cuts = lambda metric: [cut(f"{metric}_{i}") for i in range(len(quantiles))]
    return [
        _tier(F.col("recency"), cuts("recency"), reverse=True).alias("R_tier"),
        _tier(F.col("frequency"), cuts("frequency"), reverse=False).alias("F_tier"),
        _tier(F.col("monetary"), cuts("monetary"), reverse=False).alias("M_tier"),
    ]


def _tier(value: Column, cuts: list[Column], reverse: bool) -> Column:
    labels = [4, 3, 2, 1] if reverse else [1, 2, 3, 4]
    expr = F.when(value <= cuts[0], F.lit(labels[0]))
    for cut, label in zip(cuts[1:], labels[1:3]):
        expr = expr.when(value <= cut, F.lit(label))
    return expr.otherwise(F.lit(labels[3]))


def rfm_tiers(metrics: DataFrame, cuts: DataFrame, quantiles: Sequence[float] = RFM_QUANTILES) -> DataFrame:
    """Tiers 1-4 from the cuts c1 <= c2 <= c3; recency is reversed. Ties go to the first rule that holds.

    A NULL metric falls through every comparison to the last tier.
    """
    points = cut_points(cuts, quantiles)
    return metrics.select(*METRIC_COLUMNS, *tier_columns(lambda name: points[name], quantiles))


def with_segments(tiers: DataFrame, labels: Mapping[str, Sequence[str]] = RFM_SEGMENTS, other: str = OTHER_SEGMENT) -> DataFrame:
    """Add RFM_Score, the three tier digits, and RFM_Segment, its label or `other` when the score is not listed."""
    score = F.concat(F.col("R_tier").cast("string"), F.col("F_tier").cast("string"), F.col("M_tier").cast("string"))
    segment = None
    for label, scores in labels.items():
        cond = F.col("RFM_Score").isin(*scores)
        segment = F.when(cond, F.lit(label)) if segment is None else segment.when(cond, F.lit(label))
    segment = F.lit(other) if segment is None else segment.otherwise(F.lit(other))
    return tiers.withColumn("RFM_Score", score).withColumn("RFM_Segment", segment)


def rfm_segments(tiers: DataFrame, labels: Mapping[str, Sequence[str]] = RFM_SEGMENTS, other: str = OTHER_SEGMENT) -> DataFrame:
    """The tier table with each customer's score and segment (see `with_segments`)."""
    return with_segments(tiers, labels, other).select(*SEGMENT_COLUMNS)


def rfm_table(cleaned: DataFrame, exact: bool = True, scale: int = MONEY_SCALE) -> DataFrame:
    """Cleaned lines to the RFM segment table, one row per identified customer; empty in, empty out."""
    metrics = rfm_metrics(cleaned, scale)
    cuts = rfm_quartiles(metrics, exact=exact)
    return rfm_segments(rfm_tiers(metrics, cuts))
