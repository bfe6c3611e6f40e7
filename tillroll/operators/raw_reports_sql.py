"""DuckDB statements stating what the raw-line reports return over invoice_lines."""

from __future__ import annotations

from tillroll.operators.cleaning_sql import TIME_SQL, TYPED_CTE, double_sql, int_sql

_RAW_CTE = """
raw AS (SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at) FROM invoice_lines)"""

_BUSINESS = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"

_PARSED = (
    "CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END"
)

SCAN_TABLE = "WITH " + _RAW_CTE.strip() + "\nSELECT * FROM raw"
SCAN_INCREMENTAL = (
    "WITH " + _RAW_CTE.strip() + f"\nSELECT * FROM raw WHERE {_PARSED} > TIMESTAMP '2025-06-30 00:00:00'"
)

RAW_DUPLICATE_REPORT = "WITH " + _RAW_CTE.strip() + f"""
SELECT {_BUSINESS}, count(*) AS copies, count(DISTINCT ingested_at) AS arrivals
FROM raw GROUP BY ALL HAVING count(*) >= 2"""

DEDUPE_REDELIVERIES = "WITH " + _RAW_CTE.strip() + f"""
SELECT {_BUSINESS}, min(ingested_at) AS ingested_at FROM raw GROUP BY ALL"""

_DELAY = f"(epoch_us(ingested_at) - epoch_us({_PARSED}))"

LATE_ARRIVAL_REPORT = "WITH " + _RAW_CTE.strip() + f"""
SELECT CAST(ingested_at AS DATE) AS arrival_date, count(*) AS lines,
       count(*) FILTER (WHERE {_DELAY} > 86400000000) AS late_lines,
       count(*) FILTER (WHERE {_PARSED} IS NULL) AS undated_lines,
       max({_DELAY} / 3600000000.0) AS max_delay_hours
FROM raw GROUP BY 1"""

STREAM_LATE_LINES = "WITH " + _RAW_CTE.strip() + f"""
SELECT *, {_DELAY} / 3600000000.0 AS delay_hours FROM raw WHERE {_DELAY} > 86400000000"""

FANOUT_INVOICE_PAIRS = "WITH " + TYPED_CTE.strip() + """
SELECT InvoiceDate, CustomerID, list_sort(list(DISTINCT InvoiceNo) FILTER (WHERE InvoiceNo IS NOT NULL)) AS invoices,
       count(DISTINCT InvoiceNo) AS n_invoices, count(*) AS lines
FROM typed WHERE InvoiceDate IS NOT NULL AND CustomerID IS NOT NULL
GROUP BY InvoiceDate, CustomerID HAVING count(DISTINCT InvoiceNo) >= 2"""

QUARANTINE_RAW_LINES = "WITH " + _RAW_CTE.strip() + f""",
checked AS (
  SELECT *, list_filter([
      CASE WHEN InvoiceDate IS NOT NULL AND ({TIME_SQL}) IS NULL THEN 'bad_invoice_date' END,
      CASE WHEN Quantity IS NOT NULL AND ({int_sql('Quantity')}) IS NULL THEN 'bad_quantity' END,
      CASE WHEN UnitPrice IS NOT NULL AND ({double_sql('UnitPrice')}) IS NULL THEN 'bad_unit_price' END,
      CASE WHEN CustomerID IS NOT NULL AND ({int_sql('CustomerID')}) IS NULL THEN 'bad_customer_id' END,
      CASE WHEN InvoiceNo IS NULL THEN 'missing_invoice_no' END,
      CASE WHEN StockCode IS NULL THEN 'missing_stock_code' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM raw
)
SELECT * FROM checked WHERE len(reasons) > 0"""

# Every pair of a line and a run is tried.
MISSED_BY_REFRESH = f"""
WITH raw AS (
  SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at), {TIME_SQL} AS dated FROM invoice_lines
),
done AS (SELECT * FROM load_runs WHERE status = 'succeeded'),
runs AS (
  SELECT job, timezone('UTC', started_at) AS started_at,
         (SELECT max(timezone('UTC', e.high_water_mark)) FROM done e WHERE e.run_id < r.run_id) AS mark
  FROM done r
),
last AS (SELECT max(timezone('UTC', high_water_mark)) AS m FROM done)
SELECT raw.* EXCLUDE (dated), CASE WHEN dated IS NULL THEN 'undated' ELSE 'late' END AS reason
FROM raw, last
WHERE last.m IS NOT NULL AND (dated IS NULL OR dated <= last.m)
  AND NOT EXISTS (
    SELECT 1 FROM runs
    WHERE raw.ingested_at <= runs.started_at
      AND (runs.job = 'initial_setup' OR runs.mark IS NULL OR coalesce(raw.dated > runs.mark, false))
  )"""

REVENUE_AS_KNOWN = "WITH " + _RAW_CTE.strip() + f""",
lines AS (
  SELECT ingested_at, strftime({TIME_SQL}, '%Y-%m') AS sale_month,
         CAST(CAST({int_sql('Quantity')} AS DOUBLE) * {double_sql('UnitPrice')} AS DECIMAL(22,4)) AS amount
  FROM raw WHERE {TIME_SQL} IS NOT NULL
),
runs AS (
  SELECT run_id, timezone('UTC', started_at) AS started_at, row_number() OVER (ORDER BY started_at, run_id) AS place
  FROM load_runs WHERE status = 'succeeded'
),
known AS (
  SELECT place, run_id, sale_month, count(*) AS lines, coalesce(sum(amount), 0) AS revenue
  FROM runs JOIN lines ON ingested_at <= started_at GROUP BY 1, 2, 3
)
SELECT k.run_id, k.sale_month, k.lines, CAST(k.revenue AS DOUBLE) AS revenue,
       CAST(k.revenue - coalesce(b.revenue, 0) AS DOUBLE) AS change
FROM known k LEFT JOIN known b ON b.place = k.place - 1 AND b.sale_month = k.sale_month"""


def _profile(column: str, typed: str) -> str:
    return f"""
SELECT '{column}' AS column_name, count(*) FILTER (WHERE {column} IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match({column}, ' *')) AS blanks,
       count(*) FILTER (WHERE {column} IS NOT NULL AND {typed} IS NULL) AS unreadable,
       count(DISTINCT {column}) AS distinct_values, max(length({column})) AS max_length,
       (SELECT {column} FROM invoice_lines WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value,
       coalesce((SELECT count(*) FROM invoice_lines WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY 1 DESC LIMIT 1), 0) AS top_lines
FROM invoice_lines"""


_TYPED = {
    "InvoiceDate": TIME_SQL,
    "Quantity": int_sql("Quantity"),
    "UnitPrice": double_sql("UnitPrice"),
    "CustomerID": int_sql("CustomerID"),
}
PROFILE_RAW_LINES = "\nUNION ALL".join(_profile(c, _TYPED.get(c, c)) for c in _BUSINESS.split(", "))
