"""DuckDB statements stating the final results of the streaming jobs over the whole invoice_lines table."""

from __future__ import annotations

from tillroll.operators.cleaning_sql import TIME_SQL, double_sql, int_sql

_RAW = """
raw AS (SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at) FROM invoice_lines),
typed AS (
  SELECT InvoiceNo, StockCode, Description, {q} AS Quantity, {t} AS InvoiceDate, {p} AS UnitPrice,
         {c} AS CustomerID, Country, ingested_at
  FROM raw
)""".format(q=int_sql("Quantity"), t=TIME_SQL, p=double_sql("UnitPrice"), c=int_sql("CustomerID"))

_MONEY = "sum(CAST(CAST(Quantity AS DOUBLE) * UnitPrice AS DECIMAL(22,4)))"

STREAM_CLEAN_LINES = "WITH " + _RAW.strip() + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       coalesce(StockCode IN ('DOT', 'POST', 'D'), false) AS isSpecialCode,
       coalesce(starts_with(InvoiceNo, 'C'), false) AS IsCorrection,
       CAST(InvoiceDate AS DATE) AS SalesDate, strftime(InvoiceDate, '%H:%M:%S') AS SalesTime,
       CAST(Quantity AS DOUBLE) * UnitPrice AS SalesAmount, month(InvoiceDate) AS SalesMonth,
       dayofweek(InvoiceDate) + 1 AS SalesDayOfWeek, ingested_at
FROM typed"""

STREAM_DAILY_REVENUE = "WITH " + _RAW.strip() + f"""
SELECT CAST(InvoiceDate AS DATE) AS sale_date, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices,
       CAST({_MONEY} AS DOUBLE) AS revenue
FROM typed WHERE InvoiceDate IS NOT NULL GROUP BY 1"""

STREAM_HOURLY_ORDERS = "WITH " + _RAW.strip() + """
SELECT date_trunc('hour', InvoiceDate) AS window_start, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices
FROM typed WHERE InvoiceDate IS NOT NULL GROUP BY 1"""

STREAM_DEDUP_LINES = "WITH " + _RAW.strip() + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       min(ingested_at) AS ingested_at
FROM raw GROUP BY ALL"""

STREAM_RUNNING_CUSTOMER_TOTALS = "WITH " + _RAW.strip() + f"""
SELECT CustomerID, count(*) AS lines, CAST({_MONEY} AS DOUBLE) AS spend, max(InvoiceDate) AS last_invoice_time
FROM typed WHERE CustomerID IS NOT NULL GROUP BY CustomerID"""

STREAM_CUSTOMER_SESSIONS = "WITH " + _RAW.strip() + """,
dated AS (SELECT * FROM typed WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL),
times AS (SELECT DISTINCT CustomerID, InvoiceDate FROM dated),
starts AS (
  SELECT *, CASE WHEN lag(InvoiceDate) OVER w IS NULL
                   OR InvoiceDate - lag(InvoiceDate) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM times WINDOW w AS (PARTITION BY CustomerID ORDER BY InvoiceDate)
),
numbered AS (
  SELECT CustomerID, InvoiceDate, sum(s) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate) AS session FROM starts
)
SELECT d.CustomerID, min(d.InvoiceDate) AS session_start, max(d.InvoiceDate) AS session_end,
       count(*) AS lines, count(DISTINCT d.InvoiceNo) AS invoices
FROM dated d JOIN numbered n USING (CustomerID, InvoiceDate)
GROUP BY d.CustomerID, n.session"""
