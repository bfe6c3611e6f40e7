"""Customers over time: segment changes from month to month, value over rolling years, and the risk of losing them."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import MONEY_SCALE, UNKNOWN_TIME
from tillroll.functions.money import exact_sum
from tillroll.functions.times import utc_date, utc_timestamp
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.rfm import METRICS, cut_fields, identified, tier_columns, with_segments


def _dated(cleaned: DataFrame) -> DataFrame:
    """Identified customers' lines with a known time, and the first day of their month."""
    known = identified(cleaned).filter(F.col("InvoiceDate") < utc_timestamp(UNKNOWN_TIME))
    return known.withColumn("month", F.to_date(F.trunc("InvoiceDate", "month")))


def monthly_rfm_metrics(cleaned: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """(at, month, CustomerID, recency, frequency, monetary) of every customer seen so far, at the end of each month with lines.

    The same values as `rfm_metrics_as_of` for each month's last day, from one
    pass: what changes in a month is added up per customer, and a customer's
    totals stand until their next month with lines. Months are numbered by `at`.
    """
    lines = _dated(cleaned)
    months = lines.select("month").distinct().select("month", F.row_number().over(Window.orderBy("month")).alias("at"))
    # An invoice counts as a purchase while its total so far is positive, so it can begin and cease to count.
    parts = lines.groupBy("CustomerID", "InvoiceNo", "month").agg(
        exact_sum("SalesAmount", scale).alias("net"), F.min("InvoiceDate").alias("first"), F.bool_or("IsCorrection").alias("correction")
    )
    of_invoice = Window.partitionBy("CustomerID", "InvoiceNo").orderBy("month")
    so_far = of_invoice.rowsBetween(Window.unboundedPreceding, 0)
    counts = ~F.max("correction").over(so_far) & F.coalesce(F.sum("net").over(so_far) > 0, F.lit(False))
    parts = parts.withColumn("counts", counts.cast("int")).select(
        "CustomerID",
        "month",
        "net",
        (F.col("counts") - F.lag("counts", 1, 0).over(of_invoice)).alias("purchases"),
        F.when(F.row_number().over(of_invoice) == 1, F.col("first")).alias("bought"),
    )
    changes = parts.groupBy("CustomerID", "month").agg(
        F.sum("net").alias("net"), F.sum("purchases").alias("purchases"), F.max("bought").alias("bought")
    )
    of_customer = Window.partitionBy("CustomerID").orderBy("at")
    so_far = of_customer.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("at").over(of_customer) - 1, months.agg(F.max("at")).scalar())
    totals = changes.join(months, "month").select(
        "CustomerID",
        F.sum("purchases").over(so_far).alias("frequency"),
        F.sum("net").over(so_far).cast("double").alias("monetary"),
        F.max("bought").over(so_far).alias("last_purchase"),
        F.sequence(F.col("at"), until).alias("at"),
    )
    states = totals.withColumn("at", F.explode("at"))
    recency = F.datediff(F.last_day("month"), F.to_date("last_purchase")).alias("recency")
    return states.join(months, "at").select("at", "month", "CustomerID", recency, "frequency", "monetary")


def segment_migration(cleaned: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """(sale_month, from_segment, to_segment, customers): RFM segments at the end of each month and of the one before.

    The cuts are taken anew each month over the customers seen so far. New
    customers come from no segment (NULL); those who stay are counted too.
    """
    states = monthly_rfm_metrics(cleaned, scale)
    cuts = exact_quantiles(states, METRICS, by=["at"]).groupBy("at").agg(*cut_fields())
    segments = with_segments(states.join(cuts, "at").select("at", "month", "CustomerID", *tier_columns(F.col)))
    before = F.lag("RFM_Segment").over(Window.partitionBy("CustomerID").orderBy("at"))
    moves = segments.select(F.date_format("month", "yyyy-MM").alias("sale_month"), before.alias("from_segment"), F.col("RFM_Segment").alias("to_segment"))
    return moves.groupBy("sale_month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def customer_lifetime_value(cleaned: DataFrame, months: int = 12, scale: int = MONEY_SCALE) -> DataFrame:
    """(CustomerID, window_end, net_revenue): each customer's net revenue over every `months` months in a row.

    A window is named by its last month and appears if the customer has a line
    in it, up to the latest month of the data. Each month's total is made once
    and handed to the windows it belongs to.
    """
    lines = _dated(cleaned)
    latest = lines.agg(F.max("month")).scalar()
    monthly = lines.groupBy("CustomerID", "month").agg(exact_sum("SalesAmount", scale).alias("net"))
    left = F.round(F.months_between(latest, "month")).cast("int")
    windows = monthly.select("CustomerID", "net", "month", F.explode(F.sequence(F.lit(0), F.least(F.lit(months - 1), left))).alias("k"))
    windows = windows.withColumn("end", F.add_months("month", F.col("k")))
    revenue = windows.groupBy("CustomerID", "end").agg(F.sum("net").cast("double").alias("net_revenue"))
    return revenue.select("CustomerID", F.date_format("end", "yyyy-MM").alias("window_end"), "net_revenue")


# ---------------------------------------------------------------- churn

_HABITS = ["since_last", "times", "pace", "overdue"]


def _habits(days: DataFrame, cutoff: Column) -> DataFrame:
    """How each customer bought up to the cut-off, from one row per customer and day of purchase."""
    bought = days.filter(F.col("SalesDate") <= cutoff).groupBy("CustomerID")
    seen = bought.agg(F.count(F.lit(1)).alias("n"), F.min("SalesDate").alias("first"), F.max("SalesDate").alias("last"))
    idle, known = F.datediff(cutoff, "last"), F.datediff(cutoff, "first")
    pace = (F.col("n") + 0.5) / (known + 30)
    return seen.select(
        "CustomerID",
        F.log1p(idle).alias("since_last"),
        F.log1p("n").alias("times"),
        F.log(pace).alias("pace"),
        F.log1p(idle * pace).alias("overdue"),
        idle.alias("idle"),
    )


def _bought_after(days: DataFrame, cutoff: Column, horizon: int) -> DataFrame:
    later = (F.col("SalesDate") > cutoff) & (F.col("SalesDate") <= F.date_add(cutoff, horizon))
    return days.filter(later).select("CustomerID").distinct().withColumn("again", F.lit(True))


def churn_risk(cleaned: DataFrame, cutoff: dt.date | None = None, horizon: int = 90) -> DataFrame:
    """(CustomerID, bought_again, risk) of every customer with a purchase by the cut-off.

    `risk` is the estimated chance that the customer buys nothing in the
    `horizon` days after the cut-off, by default `horizon` days before the
    latest purchase. A logistic regression learns it from how customers bought
    up to `horizon` days before the cut-off and whether they came back by it,
    so nothing after the cut-off matters. If all or none came back there is
    nothing to learn; the risk then only rises with the days since the last purchase.
    """
    bought = identified(cleaned).filter(~F.col("IsCorrection") & (F.col("InvoiceDate") < utc_timestamp(UNKNOWN_TIME)))
    days = bought.select("CustomerID", "SalesDate").distinct()
    if cutoff is None:
        latest = days.agg(F.max("SalesDate")).first()[0]
        cutoff = (latest or dt.date(1970, 1, 1)) - dt.timedelta(days=horizon)
    at, before = utc_date(cutoff), utc_date(cutoff - dt.timedelta(days=horizon))
    customers = _habits(days, at).join(_bought_after(days, at, horizon), "CustomerID", "left")
    known = _habits(days, before).join(_bought_after(days, before, horizon), "CustomerID", "left")
    known = known.withColumn("lost", F.col("again").isNull().cast("double"))
    outcomes = known.agg(F.min("lost"), F.max("lost")).first()
    if outcomes[0] == outcomes[1]:
        risk, scored = F.col("idle") / (F.col("idle") + horizon), customers
    else:
        steps = [
            VectorAssembler(inputCols=_HABITS, outputCol="habits"),
            StandardScaler(inputCol="habits", outputCol="scaled", withMean=True),
            LogisticRegression(featuresCol="scaled", labelCol="lost", regParam=0.001),
        ]
        scored = Pipeline(stages=steps).fit(known).transform(customers)
        risk = vector_to_array("probability")[1]
    return scored.select("CustomerID", F.col("again").isNotNull().alias("bought_again"), risk.alias("risk"))
