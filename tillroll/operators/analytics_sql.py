"""DuckDB statements stating the frequent itemsets and association rules over cleaned_lines."""

from __future__ import annotations

from tillroll.operators.marts_sql import STAGED_CTE

_ITEMSETS = STAGED_CTE + """,
basket_items AS (SELECT DISTINCT InvoiceNo, StockCode FROM stg WHERE NOT IsCorrection AND StockCode IS NOT NULL),
n AS (SELECT count(DISTINCT InvoiceNo) AS baskets FROM basket_items),
ones AS (
  SELECT [StockCode] AS items, count(*) AS baskets FROM basket_items GROUP BY StockCode
  HAVING count(*) >= 0.01 * (SELECT baskets FROM n)
),
frequent_items AS (SELECT items[1] AS code FROM ones),
kept AS (SELECT * FROM basket_items WHERE StockCode IN (SELECT code FROM frequent_items)),
twos AS (
  SELECT [a.StockCode, b.StockCode] AS items, count(*) AS baskets
  FROM kept a JOIN kept b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode
  GROUP BY a.StockCode, b.StockCode HAVING count(*) >= 0.01 * (SELECT baskets FROM n)
),
threes AS (
  SELECT [a.StockCode, b.StockCode, c.StockCode] AS items, count(*) AS baskets
  FROM kept a JOIN kept b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode
              JOIN kept c ON a.InvoiceNo = c.InvoiceNo AND b.StockCode < c.StockCode
  GROUP BY a.StockCode, b.StockCode, c.StockCode HAVING count(*) >= 0.01 * (SELECT baskets FROM n)
),
itemsets AS (
  SELECT items, CAST(len(items) AS INTEGER) AS size, baskets, baskets / (SELECT baskets FROM n) AS support
  FROM (SELECT * FROM ones UNION ALL SELECT * FROM twos UNION ALL SELECT * FROM threes)
)"""

FREQUENT_ITEMSETS = "WITH " + _ITEMSETS.strip() + "\nSELECT * FROM itemsets"

ASSOCIATION_RULES = "WITH " + _ITEMSETS.strip() + """,
split AS (
  SELECT items, baskets, support, unnest(items) AS consequent FROM itemsets WHERE size >= 2
),
rules AS (
  SELECT list_sort(list_filter(s.items, lambda x: x <> s.consequent)) AS antecedent, s.consequent,
         s.baskets / a.baskets AS confidence, s.support
  FROM split s JOIN itemsets a ON a.items = list_sort(list_filter(s.items, lambda x: x <> s.consequent))
)
SELECT r.antecedent, r.consequent, r.confidence, r.confidence / c.support AS lift, r.support
FROM rules r JOIN itemsets c ON c.items = [r.consequent]
WHERE r.confidence >= 0.2"""
