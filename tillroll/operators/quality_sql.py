"""DuckDB statements stating what the data checks return over cleaned_lines."""

from __future__ import annotations

from tillroll.operators.rfm_sql import CLEANED_CTE

CHECK_NOT_NULL = "WITH " + CLEANED_CTE.strip() + "\nSELECT * FROM cl WHERE StockCode IS NULL"
CHECK_UNIQUE = (
    "WITH " + CLEANED_CTE.strip()
    + "\nSELECT InvoiceNo AS value, count(*) AS count FROM cl WHERE InvoiceNo IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
)
CHECK_ACCEPTED_VALUES = (
    "WITH " + CLEANED_CTE.strip()
    + "\nSELECT Country AS value, count(*) AS count FROM cl WHERE Country IS NOT NULL "
    "AND Country NOT IN ('United Kingdom', 'Germany', 'France', 'Unknown') GROUP BY 1"
)
