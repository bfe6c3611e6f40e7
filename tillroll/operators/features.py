"""Feature stage: calendar fields and the signed line amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_amount_of(quantity: Column, price: Column) -> Column:
    """Quantity x unit price as a double: one multiplication, no rounding; NULL if either is NULL."""
    return quantity.cast("double") * price


def calendar_columns(ts: Column) -> dict[str, Column]:
    """UTC date, 'HH:mm:ss' time, month 1-12 and weekday 1 = Sunday .. 7 = Saturday."""
    return {
        "SalesDate": F.to_date(ts),
        "SalesTime": F.date_format(ts, "HH:mm:ss"),
        "SalesMonth": F.month(ts),
        "SalesDayOfWeek": F.dayofweek(ts),
    }


def calendar_features(lines: DataFrame) -> DataFrame:
    """Add SalesDate, SalesTime, SalesMonth and SalesDayOfWeek from InvoiceDate."""
    return lines.withColumns(calendar_columns(F.col("InvoiceDate")))


def line_amount(lines: DataFrame) -> DataFrame:
    """Add SalesAmount = Quantity x UnitPrice."""
    return lines.withColumn("SalesAmount", line_amount_of(F.col("Quantity"), F.col("UnitPrice")))


def add_features(lines: DataFrame) -> DataFrame:
    """Add the five feature columns, in the cleaned-table layout."""
    cal = calendar_columns(F.col("InvoiceDate"))
    return lines.select(
        *lines.columns,
        cal["SalesDate"].alias("SalesDate"),
        cal["SalesTime"].alias("SalesTime"),
        line_amount_of(F.col("Quantity"), F.col("UnitPrice")).alias("SalesAmount"),
        cal["SalesMonth"].alias("SalesMonth"),
        cal["SalesDayOfWeek"].alias("SalesDayOfWeek"),
    )
