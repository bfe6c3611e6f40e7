"""Declared schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

BUSINESS_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# Raw invoice lines as the export delivers them: every business column a string.
RAW_LINES = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS]
    + [T.StructField("ingested_at", T.TimestampType(), True)]
)

TYPED_LINES = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType(), True),
        T.StructField("StockCode", T.StringType(), True),
        T.StructField("Description", T.StringType(), True),
        T.StructField("Quantity", T.IntegerType(), True),
        T.StructField("InvoiceDate", T.TimestampType(), True),
        T.StructField("UnitPrice", T.DoubleType(), True),
        T.StructField("CustomerID", T.IntegerType(), True),
        T.StructField("Country", T.StringType(), True),
    ]
)

CLEANED_LINES = T.StructType(
    TYPED_LINES.fields
    + [
        T.StructField("isSpecialCode", T.BooleanType(), True),
        T.StructField("IsCorrection", T.BooleanType(), True),
        T.StructField("SalesDate", T.DateType(), True),
        T.StructField("SalesTime", T.StringType(), True),
        T.StructField("SalesAmount", T.DoubleType(), True),
        T.StructField("SalesMonth", T.IntegerType(), True),
        T.StructField("SalesDayOfWeek", T.IntegerType(), True),
    ]
)
CLEANED_COLUMNS = [f.name for f in CLEANED_LINES.fields]

PROBLEM_TERMS = T.StructType([T.StructField("term", T.StringType(), True)])

LOAD_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("job", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("high_water_mark", T.TimestampType(), True),
    ]
)

RFM_TABLE = T.StructType(
    [
        T.StructField("CustomerID", T.IntegerType(), True),
        T.StructField("first_purchase", T.TimestampType(), True),
        T.StructField("frequency", T.LongType(), True),
        T.StructField("last_purchase", T.TimestampType(), True),
        T.StructField("monetary", T.DoubleType(), True),
        T.StructField("recency", T.IntegerType(), True),
        T.StructField("R_tier", T.IntegerType(), True),
        T.StructField("F_tier", T.IntegerType(), True),
        T.StructField("M_tier", T.IntegerType(), True),
        T.StructField("RFM_Score", T.StringType(), True),
        T.StructField("RFM_Segment", T.StringType(), True),
    ]
)
