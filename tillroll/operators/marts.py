"""Reporting models over cleaned lines: customers, products, invoices, days, months, countries.

The models read the whole cleaned table (corrections, special codes,
sentinels and repeated rows included) as the published reports do. Models
that count distinct invoices first reduce the lines to one row per invoice
inside each group with a map-side combined aggregate, so the distinct count
and the sums run over invoice-grain rows rather than lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import MONEY_SCALE, UNKNOWN_INVOICE
from tillroll.functions.money import exact_sum, money
from tillroll.operators.features import line_amount_of
from tillroll.operators.rfm import rfm_table


def _invoice_grain(lines: DataFrame, keys: list[str], amount: str = "SalesAmount", scale: int = MONEY_SCALE) -> DataFrame:
    """One row per (keys, InvoiceNo): quantity, exact amount, first and last time."""
    return lines.groupBy(*keys, "InvoiceNo").agg(
        F.sum("Quantity").alias("_qty"),
        exact_sum(amount, scale).alias("_amount"),
        F.min("InvoiceDate").alias("_first"),
        F.max("InvoiceDate").alias("_last"),
    )


def product_sales(cleaned: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """Net sales amount per stock code (NULL is one group)."""
    return cleaned.groupBy("StockCode").agg(exact_sum("SalesAmount", scale).cast("double").alias("TotalProductSales"))


def customers(cleaned: DataFrame, rfm: DataFrame | None = None, scale: int = MONEY_SCALE) -> DataFrame:
    """Per customer (-1 included): distinct invoices, items, exact spend, first and last purchase, with RFM.

    The lines are aggregated before meeting the RFM table, which has one row
    per customer, so the join is customer-grain on both sides.
    """
    rfm = rfm_table(cleaned, scale=scale) if rfm is None else rfm
    per_invoice = _invoice_grain(cleaned, ["CustomerID"], scale=scale)
    totals = per_invoice.groupBy("CustomerID").agg(
        F.count("InvoiceNo").alias("total_orders"),
        F.sum("_qty").alias("total_items_purchased"),
        F.sum("_amount").cast("double").alias("total_spent"),
        F.min("_first").alias("first_purchase_date"),
        F.max("_last").alias("last_purchase_date"),
    )
    segments = rfm.select("CustomerID", "RFM_Segment", "recency", "frequency", "monetary")
    return totals.join(segments, "CustomerID", "left").select(
        "CustomerID",
        "total_orders",
        "total_items_purchased",
        "total_spent",
        "first_purchase_date",
        "last_purchase_date",
        "RFM_Segment",
        "recency",
        "frequency",
        "monetary",
    )


def products(cleaned: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """Per (stock code, description spelling): distinct invoices, quantity and exact revenue."""
    lines = cleaned.filter(F.col("StockCode").isNotNull() & F.col("Description").isNotNull())
    per_invoice = _invoice_grain(lines, ["StockCode", "Description"], scale=scale)
    return per_invoice.groupBy("StockCode", "Description").agg(
        F.count("InvoiceNo").alias("total_orders"),
        F.sum("_qty").alias("total_quantity_sold"),
        F.sum("_amount").cast("double").alias("total_revenue"),
    )


def sales(cleaned: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """Per (invoice, time, customer, country): lines with a stock code, quantity and exact total."""
    return cleaned.groupBy("InvoiceNo", "InvoiceDate", "CustomerID", "Country").agg(
        F.count("StockCode").alias("unique_items"),
        F.sum("Quantity").alias("total_items"),
        exact_sum("SalesAmount", scale).cast("double").alias("invoice_total"),
    )


def _period_table(lines: DataFrame, period, period_name: str, revenue_name: str, amount: str, scale: int) -> DataFrame:
    keyed = lines.withColumn(period_name, period)
    per_invoice = keyed.groupBy(period_name, "InvoiceNo", "CustomerID").agg(
        F.sum("Quantity").alias("_qty"),
        exact_sum(amount, scale).alias("_amount"),
    )
    return (
        per_invoice.groupBy(period_name)
        .agg(
            F.count_distinct("InvoiceNo").alias("orders_count"),
            F.count_distinct("CustomerID").alias("unique_customers"),
            F.sum("_qty").alias("items_sold"),
            F.sum("_amount").cast("double").alias(revenue_name),
        )
        .orderBy(period_name)
    )


def daily_sales(cleaned: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """Per UTC date of InvoiceDate: distinct invoices and customers, quantity, exact revenue; by date."""
    return _period_table(cleaned, F.to_date("InvoiceDate"), "sale_date", "daily_revenue", "SalesAmount", scale)


def monthly_sales(cleaned: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """Per 'yyyy-MM' month: as daily_sales, with revenue recomputed as quantity x price; by month."""
    dated = cleaned.filter(F.col("InvoiceDate").isNotNull()).withColumn(
        "_line_revenue", line_amount_of(F.col("Quantity"), F.col("UnitPrice"))
    )
    return _period_table(dated, F.date_format("InvoiceDate", "yyyy-MM"), "sale_month", "monthly_revenue", "_line_revenue", scale)


# ---------------------------------------------------------------- further reports


def country_monthly_revenue(cleaned: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """Per (country, month): exact revenue, distinct invoices and customers."""
    keyed = cleaned.withColumn("sale_month", F.date_format("InvoiceDate", "yyyy-MM"))
    per_invoice = keyed.groupBy("Country", "sale_month", "InvoiceNo", "CustomerID").agg(
        exact_sum("SalesAmount", scale).alias("_amount")
    )
    return per_invoice.groupBy("Country", "sale_month").agg(
        F.sum("_amount").cast("double").alias("revenue"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def top_products_per_month(cleaned: DataFrame, top: int = 10, scale: int = MONEY_SCALE) -> DataFrame:
    """The `top` merchandise codes by net revenue in each month, ties by code.

    Revenue is aggregated to one row per (month, code) first, so the ranking
    window sorts codes, not lines, and each month holds at most the catalogue.
    """
    lines = cleaned.filter(F.col("StockCode").isNotNull() & ~F.col("isSpecialCode"))
    per_code = (
        lines.groupBy(F.date_format("InvoiceDate", "yyyy-MM").alias("sale_month"), "StockCode")
        .agg(exact_sum("SalesAmount", scale).alias("_revenue"))
        .filter(F.col("_revenue").isNotNull())
    )
    w = Window.partitionBy("sale_month").orderBy(F.col("_revenue").desc(), F.col("StockCode").asc())
    return (
        per_code.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("sale_month", "rank", "StockCode", F.col("_revenue").cast("double").alias("revenue"))
    )


def product_return_rates(staged: DataFrame) -> DataFrame:
    """Per stock code: units sold, units returned and their ratio (NULL when nothing was sold)."""
    lines = staged.filter(F.col("StockCode").isNotNull())
    sold = F.coalesce(F.sum(F.when(~F.col("IsCorrection"), F.col("Quantity"))), F.lit(0)).cast("bigint")
    returned = F.coalesce(-F.sum(F.when(F.col("IsCorrection"), F.col("Quantity"))), F.lit(0)).cast("bigint")
    rates = lines.groupBy("StockCode").agg(sold.alias("sold_units"), returned.alias("returned_units"))
    return rates.withColumn(
        "return_rate",
        F.when(F.col("sold_units") > 0, F.col("returned_units").cast("double") / F.col("sold_units")),
    )


def customer_cohort_retention(cleaned: DataFrame) -> DataFrame:
    """Monthly cohorts by first purchase month and how many members buy in each later month.

    Lines reduce to distinct (customer, month) pairs before anything else, so
    every later step runs over customer-months.
    """
    lines = cleaned.filter(
        (F.col("CustomerID") != -1) & ~F.col("IsCorrection") & (F.year("InvoiceDate") < 2227)
    )
    active = lines.select("CustomerID", F.trunc(F.to_date("InvoiceDate"), "month").alias("month")).distinct()
    cohorts = active.groupBy("CustomerID").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (
        active.join(cohorts, "CustomerID")
        .withColumn("month_offset", F.months_between("month", "cohort").cast("int"))
        .groupBy("cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return offsets.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "month_offset", "active", "cohort_size"
    )


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: customers, exact total monetary value, mean recency and frequency."""
    return rfm.groupBy("RFM_Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(money("monetary")).cast("double").alias("total_monetary"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
    )


def customer_country_conflicts(cleaned: DataFrame) -> DataFrame:
    """Identified customers seen under two or more distinct countries, with those countries sorted.

    Lines reduce to (customer, country) counts first; the list per customer is
    bounded by the number of countries.
    """
    pairs = (
        cleaned.filter(F.col("CustomerID") != -1)
        .groupBy("CustomerID", "Country")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return (
        pairs.groupBy("CustomerID")
        .agg(
            F.sort_array(F.collect_list("Country")).alias("countries"),
            F.count("Country").alias("n_countries"),
            F.sum("_lines").alias("lines"),
        )
        .filter(F.col("n_countries") >= 2)
    )


def stock_code_variants(cleaned: DataFrame) -> DataFrame:
    """Stock codes sold under several description spellings or several unit prices."""
    lines = cleaned.filter(F.col("StockCode").isNotNull())
    spellings = (
        lines.filter(F.col("Description").isNotNull())
        .select("StockCode", "Description")
        .distinct()
        .groupBy("StockCode")
        .agg(F.sort_array(F.collect_list("Description")).alias("descriptions"))
    )
    prices = (
        lines.select("StockCode", "UnitPrice")
        .distinct()
        .groupBy("StockCode")
        .agg(
            F.count("UnitPrice").alias("n_prices"),
            F.min("UnitPrice").alias("min_price"),
            F.max("UnitPrice").alias("max_price"),
        )
    )
    joined = prices.join(spellings, "StockCode", "left").withColumn(
        "descriptions", F.coalesce("descriptions", F.array().cast("array<string>"))
    )
    return joined.select(
        "StockCode",
        "descriptions",
        F.size("descriptions").cast("bigint").alias("n_descriptions"),
        "n_prices",
        "min_price",
        "max_price",
    ).filter((F.col("n_descriptions") >= 2) | (F.col("n_prices") >= 2))


def revenue_reconciliation(cleaned: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """Total revenue of each reporting model against the exact total over all cleaned lines."""
    reference = cleaned.agg(exact_sum("SalesAmount", scale).alias("t")).scalar()
    models = {
        "sales": (sales(cleaned, scale), "invoice_total"),
        "daily_sales": (daily_sales(cleaned, scale), "daily_revenue"),
        "monthly_sales": (monthly_sales(cleaned, scale), "monthly_revenue"),
        "customers": (customers(cleaned, scale=scale), "total_spent"),
        "product_sales": (product_sales(cleaned, scale), "TotalProductSales"),
    }
    rows = None
    for name, (table, column) in models.items():
        total = table.agg(F.sum(money(column, scale)).alias("total_revenue")).select(
            F.lit(name).alias("model"), "total_revenue"
        )
        rows = total if rows is None else rows.unionByName(total)
    return rows.select(
        "model",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        reference.cast("double").alias("reference_total"),
        F.coalesce(F.col("total_revenue") == reference, (F.col("total_revenue").isNull() & reference.isNull()))
        .alias("agrees"),
    )


def sales_cube(cleaned: DataFrame, rfm: DataFrame | None = None, scale: int = MONEY_SCALE) -> DataFrame:
    """Orders, customers, units and revenue by month, country and RFM segment, with all subtotals and the grand total.

    NULL in a dimension means all its values together; the dimensions themselves
    are never NULL in cleaned lines. Anonymous sales form the segment
    'Anonymous'. Lines are summed per invoice before they are multiplied by the
    eight levels.
    """
    rfm = rfm_table(cleaned, scale=scale) if rfm is None else rfm
    months = cleaned.withColumn("sale_month", F.date_format("InvoiceDate", "yyyy-MM"))
    per_invoice = _invoice_grain(months, ["sale_month", "Country", "CustomerID"], scale=scale)
    placed = per_invoice.join(rfm.select("CustomerID", "RFM_Segment"), "CustomerID", "left")
    named = placed.withColumn("RFM_Segment", F.coalesce("RFM_Segment", F.lit("Anonymous")))
    return named.cube("sale_month", "Country", "RFM_Segment").agg(
        F.count_distinct("InvoiceNo").alias("orders"),
        F.count_distinct("CustomerID").alias("customers"),
        F.sum("_qty").alias("units"),
        F.sum("_amount").cast("double").alias("revenue"),
    )


def basket_size_distribution(cleaned: DataFrame) -> DataFrame:
    """(sale_month, Country, measure, size, baskets): how many baskets hold how many codes and units.

    A basket is what one invoice sold in one country and month, without
    corrections, special codes and lines of unknown invoices. Repeated lines add
    units but no codes; missing codes and quantities count nothing.
    """
    basket = ["InvoiceNo", "Country", "sale_month"]
    sold = ~F.col("IsCorrection") & ~F.col("isSpecialCode") & (F.col("InvoiceNo") != UNKNOWN_INVOICE)
    lines = cleaned.filter(sold).withColumn("sale_month", F.date_format("InvoiceDate", "yyyy-MM"))
    per_code = lines.groupBy(*basket, "StockCode").agg(F.sum("Quantity").alias("units"))
    sizes = per_code.groupBy(*basket).agg(F.count("StockCode").alias("codes"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    measured = sizes.unpivot(["sale_month", "Country"], ["codes", "units"], "measure", "size")
    return measured.groupBy("sale_month", "Country", "measure", "size").agg(F.count(F.lit(1)).alias("baskets"))
