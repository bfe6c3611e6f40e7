"""DuckDB statements stating what the cleaning and feature steps return.

They read the tables registered as views under their own names
(invoice_lines, problem_terms) and spell out each step as its own CTE, in
the same order as the Spark operators, so the tests can compare the two.
"""

from __future__ import annotations

_NUMBER = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*"


def int_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '{_NUMBER}') THEN TRY_CAST("
        f"regexp_extract({column}, '^\\s*([+-]?)', 1) || "
        f"coalesce(nullif(regexp_extract({column}, '^\\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END"
    )


def double_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '{_NUMBER}') THEN TRY_CAST("
        f"regexp_extract({column}, '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))\\s*$', 1) AS DOUBLE) END"
    )


TIME_SQL = (
    "CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END"
)

TYPED_CTE = f"""
typed AS (
  SELECT InvoiceNo, StockCode, Description,
         {int_sql('Quantity')} AS Quantity,
         {TIME_SQL} AS InvoiceDate,
         {double_sql('UnitPrice')} AS UnitPrice,
         {int_sql('CustomerID')} AS CustomerID,
         Country
  FROM invoice_lines
),
flagged AS (
  SELECT *, coalesce(StockCode IN ('DOT', 'POST', 'D'), false) AS isSpecialCode FROM typed
)"""


def _fill(name: str, source: str, key: str, target: str, default: str) -> str:
    return f"""
{name} AS (
  SELECT s.* REPLACE (coalesce(s.{target}, d.v, {default}) AS {target})
  FROM {source} s
  LEFT JOIN (SELECT {key} AS k, min({target}) AS v FROM {source} WHERE {key} IS NOT NULL GROUP BY 1) d
    ON s.{key} = d.k
)"""


FILLS_CTE = (
    _fill("with_customer", "flagged", "InvoiceNo", "CustomerID", "-1")
    + ","
    + _fill("with_country", "with_customer", "CustomerID", "Country", "'Unknown'")
    + ","
    + _fill("with_date", "with_country", "InvoiceNo", "InvoiceDate", "TIMESTAMP '2227-01-01 00:00:00'")
    + ","
    + _fill("with_price", "with_date", "Description", "UnitPrice", "0.0")
)

_LINE = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, isSpecialCode"

_SUBSTRING_NOTE = "EXISTS (SELECT 1 FROM problem_terms t WHERE contains(lower(Description), t.term))"
_WHOLE_WORD_NOTE = (
    "EXISTS (SELECT 1 FROM problem_terms t WHERE regexp_matches(lower(Description), "
    "(CASE WHEN regexp_matches(t.term, '[\\p{L}\\p{Nd}]') THEN '(^|[^\\p{L}\\p{Nd}])' ELSE '' END) "
    "|| '\\Q' || t.term || '\\E' || "
    "(CASE WHEN regexp_matches(t.term, '[\\p{L}\\p{Nd}]') THEN '([^\\p{L}\\p{Nd}]|$)' ELSE '' END)))"
)


def _problem(note: str) -> str:
    return f"CASE WHEN Description IS NULL THEN NULL ELSE regexp_full_match(Description, '[0-9]+') OR {note} END"


def _repair(note: str, keep_null: bool) -> str:
    keep = "NOT p.is_problem" + (" OR p.Description IS NULL" if keep_null else "")
    return f"""
marked AS (
  SELECT *, {_problem(note)} AS is_problem,
         regexp_replace(coalesce(Description, ''), '[^0-9]', '', 'g') AS code
  FROM with_price
),
catalogue AS (
  SELECT StockCode AS cat_code, first(Description ORDER BY is_problem, Description) AS cat_description
  FROM marked
  WHERE StockCode IS NOT NULL AND Description IS NOT NULL AND NOT regexp_full_match(Description, '[0-9]+')
  GROUP BY StockCode
),
repaired AS (
  SELECT {_LINE} FROM marked p WHERE {keep}
  UNION ALL
  SELECT p.InvoiceNo, c.cat_code AS StockCode,
         CASE WHEN contains(lower(p.Description), 'came coded as') THEN NULL ELSE c.cat_description END AS Description,
         p.Quantity, p.InvoiceDate, p.UnitPrice, p.CustomerID, p.Country, p.isSpecialCode
  FROM marked p JOIN catalogue c ON p.code = c.cat_code
  WHERE p.is_problem
)"""


REPAIR_CTE = _repair(_SUBSTRING_NOTE, keep_null=False)
REPAIR_WHOLE_WORDS_CTE = _repair(_WHOLE_WORD_NOTE, keep_null=True)

DESCRIBED_CTE = _fill("described", "repaired", "StockCode", "Description", "'Unknown'")

LOOKUP_CTE = """
lookup AS (
  SELECT InvoiceNo AS lk_invoice,
         first(InvoiceDate ORDER BY InvoiceDate, CustomerID) AS lk_date,
         first(CustomerID ORDER BY InvoiceDate, CustomerID) AS lk_customer
  FROM described WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo
)"""

NUMBERED_CTE = """
numbered AS (
  SELECT d.* REPLACE (coalesce(d.InvoiceNo, l.lk_invoice, '2727272727') AS InvoiceNo)
  FROM described d LEFT JOIN lookup l ON d.InvoiceDate = l.lk_date AND d.CustomerID = l.lk_customer
)"""

NUMBERED_WITHOUT_FANOUT_CTE = """
pair_invoice AS (SELECT lk_date, lk_customer, min(lk_invoice) AS lk_invoice FROM lookup GROUP BY 1, 2),
numbered AS (
  SELECT d.* REPLACE (coalesce(d.InvoiceNo, l.lk_invoice, '2727272727') AS InvoiceNo)
  FROM described d LEFT JOIN pair_invoice l ON d.InvoiceDate = l.lk_date AND d.CustomerID = l.lk_customer
)"""

CLEAN_CTE = (
    "WITH "
    + TYPED_CTE.strip()
    + ","
    + FILLS_CTE
    + ","
    + REPAIR_CTE
    + ","
    + DESCRIBED_CTE
    + ","
    + LOOKUP_CTE
    + ","
    + NUMBERED_CTE
    + """,
cleaned AS (
  SELECT *, coalesce(starts_with(InvoiceNo, 'C'), false) AS IsCorrection FROM numbered
)"""
)

_FEATURES = """CAST(InvoiceDate AS DATE) AS SalesDate, strftime(InvoiceDate, '%H:%M:%S') AS SalesTime,
       CAST(Quantity AS DOUBLE) * UnitPrice AS SalesAmount, month(InvoiceDate) AS SalesMonth,
       dayofweek(InvoiceDate) + 1 AS SalesDayOfWeek"""

CAST_TYPES = "WITH " + TYPED_CTE.strip() + "\nSELECT * FROM typed"
FLAG_SPECIAL_CODES = "WITH " + TYPED_CTE.strip() + "\nSELECT * FROM flagged"
FILL_CUSTOMER_ID = "WITH " + TYPED_CTE.strip() + "," + FILLS_CTE + "\nSELECT * FROM with_customer"
FILL_COUNTRY = "WITH " + TYPED_CTE.strip() + "," + FILLS_CTE + "\nSELECT * FROM with_country"
FILL_INVOICE_DATE = "WITH " + TYPED_CTE.strip() + "," + FILLS_CTE + "\nSELECT * FROM with_date"
FILL_UNIT_PRICE = "WITH " + TYPED_CTE.strip() + "," + FILLS_CTE + "\nSELECT * FROM with_price"
CLASSIFY_DESCRIPTIONS = (
    "WITH " + TYPED_CTE.strip() + "\nSELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, "
    f"CustomerID, Country, {_problem(_SUBSTRING_NOTE)} AS is_problem FROM typed"
)
EXTRACT_STOCK_CODE = (
    "WITH " + TYPED_CTE.strip() + "\nSELECT *, regexp_replace(coalesce(Description, ''), '[^0-9]', '', 'g') "
    "AS extracted_code FROM typed"
)
REPAIR_DESCRIPTIONS = "WITH " + TYPED_CTE.strip() + "," + FILLS_CTE + "," + REPAIR_CTE + "\nSELECT * FROM repaired"
REPAIR_DESCRIPTIONS_WHOLE_WORDS = (
    "WITH " + TYPED_CTE.strip() + "," + FILLS_CTE + "," + REPAIR_WHOLE_WORDS_CTE + "\nSELECT * FROM repaired"
)
FILL_DESCRIPTION = (
    "WITH " + TYPED_CTE.strip() + "," + FILLS_CTE + "," + REPAIR_CTE + "," + DESCRIBED_CTE + "\nSELECT * FROM described"
)
FILL_INVOICE_NO = (
    "WITH " + TYPED_CTE.strip() + "," + FILLS_CTE + "," + REPAIR_CTE + "," + DESCRIBED_CTE + "," + LOOKUP_CTE + ","
    + NUMBERED_CTE + "\nSELECT * FROM numbered"
)
# The two fills are compared row by row.
FANOUT_IMPACT_BY_MONTH = (
    "WITH " + TYPED_CTE.strip() + "," + FILLS_CTE + "," + REPAIR_CTE + "," + DESCRIBED_CTE + "," + LOOKUP_CTE + ","
    + NUMBERED_CTE + """,
rows_of AS (
  SELECT 0 AS after, InvoiceDate, CAST(CAST(Quantity AS DOUBLE) * UnitPrice AS DECIMAL(22,4)) AS amount FROM described
  UNION ALL SELECT 1, InvoiceDate, CAST(CAST(Quantity AS DOUBLE) * UnitPrice AS DECIMAL(22,4)) FROM numbered
)
SELECT strftime(InvoiceDate, '%Y-%m') AS sale_month, count(*) FILTER (after = 0) AS lines,
       count(*) FILTER (after = 1) - count(*) FILTER (after = 0) AS added_lines,
       CAST(coalesce(sum(amount) FILTER (after = 0), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(amount) FILTER (after = 1), 0) - coalesce(sum(amount) FILTER (after = 0), 0) AS DOUBLE) AS added_revenue
FROM rows_of GROUP BY 1"""
)
FILL_INVOICE_NO_NO_FANOUT = (
    "WITH " + TYPED_CTE.strip() + "," + FILLS_CTE + "," + REPAIR_CTE + "," + DESCRIBED_CTE + "," + LOOKUP_CTE + ","
    + NUMBERED_WITHOUT_FANOUT_CTE + "\nSELECT * FROM numbered"
)
CLEAN_TRANSACTIONS = CLEAN_CTE + "\nSELECT * FROM cleaned"
FLAG_CORRECTIONS = CLEAN_TRANSACTIONS
CALENDAR_FEATURES = CLEAN_CTE + """
SELECT *, CAST(InvoiceDate AS DATE) AS SalesDate, strftime(InvoiceDate, '%H:%M:%S') AS SalesTime,
       month(InvoiceDate) AS SalesMonth, dayofweek(InvoiceDate) + 1 AS SalesDayOfWeek
FROM cleaned"""
LINE_AMOUNT = CLEAN_CTE + "\nSELECT *, CAST(Quantity AS DOUBLE) * UnitPrice AS SalesAmount FROM cleaned"
ADD_FEATURES = CLEAN_CTE + f"\nSELECT *, {_FEATURES} FROM cleaned"
CLEAN_AND_FEATURIZE = ADD_FEATURES

STOCK_CODE_CATALOGUE = f"""
WITH spellings AS (
  SELECT StockCode, Description, count(*) AS lines FROM invoice_lines
  WHERE StockCode IS NOT NULL AND Description IS NOT NULL AND NOT regexp_full_match(Description, '[0-9]+') GROUP BY 1, 2
),
marked AS (SELECT *, {_problem(_SUBSTRING_NOTE)} AS is_problem FROM spellings)
SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY is_problem, Description) = 1 AS is_chosen FROM marked"""
