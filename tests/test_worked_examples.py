"""Worked examples derived by hand from the rules: cleaning to reports, returns, and edge cases.

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import rows as R
from tillroll.operators import cleaning, features, marts, returns, rfm
from tillroll.sources.tables import after_mark

JAN = "2024-01-{:02d} {}"

# Thirteen raw lines covering every cleaning rule (all invented).
EXAMPLE = [
    ("1001", "111", "RED MUG", "2", JAN.format(7, "09:00:00"), "2.50", "1", "France"),
    ("1001", "222", "BLUE BOWL", "1", None, None, None, None),
    ("1002", "222", "BLUE BOWL", "3", JAN.format(8, "10:00:00"), "4.00", "2", "Spain"),
    (None, "111", "RED MUG", "1", JAN.format(8, "10:00:00"), "2.50", "2", "Spain"),
    ("1002", "999", "came coded as 111", "1", JAN.format(8, "10:00:00"), "1.00", "2", "Spain"),
    ("1002", "998", "222", "1", JAN.format(8, "10:00:00"), "1.00", "2", "Spain"),
    ("1002", "333", "SET OF 3 TINS", "1", JAN.format(8, "10:00:00"), "6.00", "2", "Spain"),
    ("1002", "111", None, "1", JAN.format(8, "10:00:00"), "2.50", "2", "Spain"),
    ("1003", "POST", "POSTAGE", "1", None, "9.00", None, None),
    (None, "444", "GREEN JUG", "1", JAN.format(9, "11:00:00"), None, "3", "Italy"),
    ("C1004", "111", "RED MUG", "-2", JAN.format(10, "12:00:00"), "2.50", "1", "France"),
    ("1005", "111", "RED MUG", "1", JAN.format(11, "08:00:00"), "2.50", "4", "Malta"),
    ("1006", "222", "BLUE BOWL", "1", JAN.format(11, "08:00:00"), "4.00", "4", "Malta"),
]


@pytest.fixture(scope="module")
def example_cleaned(spark):
    lines = cleaning.clean_transactions(R.raw(spark, EXAMPLE), R.terms(spark))
    return features.add_features(lines).cache()


def test_cleaning_counts_and_total(spark, example_cleaned):
    assert example_cleaned.count() == 13
    assert R.total(example_cleaned, "SalesAmount") == pytest.approx(42.5)


def test_cleaning_without_fanout(spark):
    lines = features.add_features(cleaning.clean_transactions(R.raw(spark, EXAMPLE), R.terms(spark), fanout=False))
    assert lines.count() == 11
    assert R.total(lines, "SalesAmount") == pytest.approx(36.0)


def test_cleaning_rows(spark, example_cleaned):
    by_code = {
        (r["InvoiceNo"], r["StockCode"], r["Description"], r["UnitPrice"])
        for r in example_cleaned.collect()
    }
    assert ("1002", "111", "RED MUG", 1.0) in by_code  # 'came coded as' recoded, description refilled
    assert ("1002", "222", "BLUE BOWL", 1.0) in by_code  # bare number recoded, price kept
    assert ("2727272727", "444", "GREEN JUG", 0.0) in by_code  # no donor invoice, no donor price
    assert not [r for r in by_code if r[1] == "333"]  # note naming no known code is dropped
    second = example_cleaned.filter((F.col("InvoiceNo") == "1001") & (F.col("StockCode") == "222")).first()
    assert (second["CustomerID"], second["Country"], second["UnitPrice"]) == (1, "France", 4.0)
    assert second["InvoiceDate"] == dt.datetime(2024, 1, 7, 9, 0, 0)
    postage = example_cleaned.filter(F.col("StockCode") == "POST").first()
    assert (postage["CustomerID"], postage["Country"], postage["isSpecialCode"]) == (-1, "Unknown", True)
    assert postage["InvoiceDate"] == dt.datetime(2227, 1, 1)
    assert example_cleaned.filter(F.col("IsCorrection")).count() == 1
    first = example_cleaned.filter((F.col("InvoiceNo") == "1001") & (F.col("StockCode") == "111")).first()
    assert (first["SalesAmount"], first["SalesDayOfWeek"]) == (5.0, 1)


def test_rfm_example(spark, example_cleaned):
    table = {r["CustomerID"]: r for r in rfm.rfm_table(example_cleaned).collect()}
    assert sorted(table) == [1, 2, 3, 4]
    expected = {
        1: (1, 1, 4.0, "322", "Others"),
        2: (3, 1, 16.5, "124", "Churned Best Customers"),
        3: (2, 0, 0.0, "211", "Others"),
        4: (0, 2, 13.0, "443", "Low-Spending Active Loyal Customer"),
    }
    for customer, (recency, frequency, monetary, score, segment) in expected.items():
        row = table[customer]
        assert (row["recency"], row["frequency"], row["monetary"], row["RFM_Score"], row["RFM_Segment"]) == (
            recency,
            frequency,
            monetary,
            score,
            segment,
        )
    cuts = {(r["metric"], r["q"]): r["cut"] for r in rfm.rfm_quartiles(rfm.rfm_metrics(example_cleaned)).collect()}
    assert [cuts[("recency", q)] for q in (0.25, 0.5, 0.75)] == [0, 1, 2]
    assert [cuts[("frequency", q)] for q in (0.25, 0.5, 0.75)] == [0, 1, 1]
    assert [cuts[("monetary", q)] for q in (0.25, 0.5, 0.75)] == [0, 4, 13]


def test_reports_example(spark, example_cleaned):
    monthly = {r["sale_month"]: r for r in marts.monthly_sales(example_cleaned).collect()}
    jan = monthly["2024-01"]
    assert (jan["orders_count"], jan["unique_customers"], jan["items_sold"], jan["monthly_revenue"]) == (6, 4, 12, 33.5)
    sentinel = monthly["2227-01"]
    assert (sentinel["orders_count"], sentinel["unique_customers"], sentinel["items_sold"]) == (1, 1, 1)
    assert sentinel["monthly_revenue"] == 9.0
    daily = [(r["sale_date"].day, r["daily_revenue"]) for r in marts.daily_sales(example_cleaned).collect()]
    assert daily == [(7, 9.0), (8, 16.5), (9, 0.0), (10, -5.0), (11, 13.0), (1, 9.0)]
    products = {r["StockCode"]: r for r in marts.products(example_cleaned).collect()}
    assert (products["111"]["total_orders"], products["111"]["total_quantity_sold"], products["111"]["total_revenue"]) == (
        4,
        4,
        8.5,
    )
    assert (products["222"]["total_orders"], products["222"]["total_quantity_sold"], products["222"]["total_revenue"]) == (
        3,
        7,
        25.0,
    )
    customers = {r["CustomerID"]: r for r in marts.customers(example_cleaned).collect()}
    assert len(customers) == 5 and customers[-1]["RFM_Segment"] is None
    for customer in (1, 2, 3, 4):
        assert customers[customer]["total_spent"] == customers[customer]["monetary"]
    sales = {r["InvoiceNo"]: r for r in marts.sales(example_cleaned).collect()}
    assert len(sales) == 7 and sales["1002"]["unique_items"] == 4
    assert returns.stg_invoices(example_cleaned).count() == 12
    fact = returns.fct_returns_analysis(example_cleaned)
    statuses = sorted(r["transaction_status"] for r in fact.collect())
    assert statuses == ["matched_return"] + ["unmatched_return"] * 10
    clean_sales = returns.fct_clean_sales(example_cleaned)
    assert clean_sales.count() == 2 and all(r["is_return_processed"] for r in clean_sales.collect())
    assert [(r["Country"], r["total_invoices"]) for r in returns.sales_region(clean_sales).collect()] == [("France", 2)]


# ---------------------------------------------------------------- returns

RETURNS = [
    ("s1", "2001", 1, "A", 10.0),
    ("s2", "2001", 1, "B", 4.0),
    ("s3", "2002", 1, "A", 10.0),
    ("s4", "2003", 2, "C", 7.0),
    ("s5", "2004", 3, "E", 3.0),
    ("c1", "C2005", 1, "A", -10.0),
    ("c2", "C2006", 1, "B", -4.0),
    ("c3", "C2007", 4, "C", -7.0),
    ("c4", "C2008", 3, "E", -1.0),
    ("c5", "C2009", 5, "F", -2.0),
]


@pytest.fixture(scope="module")
def staged_returns(spark):
    lines = [
        {
            "InvoiceNo": invoice,
            "CustomerID": customer,
            "StockCode": code,
            "Description": name,
            "Quantity": 1 if amount > 0 else -1,
            "UnitPrice": abs(amount),
            "InvoiceDate": dt.datetime(2024, 3, 1, 9, 0, 0) + dt.timedelta(hours=i),
        }
        for i, (name, invoice, customer, code, amount) in enumerate(RETURNS)
    ]
    return returns.stg_invoices(R.cleaned(spark, lines)).cache()


def test_default_returns_pairing(staged_returns):
    fact = returns.returns_fact(returns.match_returns(staged_returns))
    statuses = [r["transaction_status"] for r in fact.collect()]
    assert len(statuses) == 8 and statuses.count("matched_return") == 3
    clean_sales = returns.clean_sales_fact(staged_returns, fact)
    names = sorted(r["Description"] for r in clean_sales.collect())
    assert names == ["s1", "s1", "s2", "s2", "s3"]


def test_one_to_one_pairing(staged_returns):
    fact = returns.match_returns_one_to_one(staged_returns)
    got = sorted((r["Description"], r["match_type"], r["transaction_status"]) for r in fact.collect())
    assert got == sorted(
        [
            ("s1", "exact_match", "matched_return"),
            ("s2", "exact_match", "matched_return"),
            ("s3", "no_match", "valid_sale"),
            ("s4", "item_match", "matched_return"),
            ("s5", "no_match", "valid_sale"),
            ("c4", "no_match", "unmatched_return"),
            ("c5", "no_match", "orphan_return"),
        ]
    )
    line_grain = returns.line_grain_sales_fact(staged_returns)
    left = sorted(r["Description"] for r in line_grain.filter(~F.col("is_return_processed")).collect())
    assert line_grain.count() == 5 and left == ["s3", "s5"]


def test_inexact_amounts_do_not_match(spark):
    lines = R.cleaned(
        spark,
        [
            {"InvoiceNo": "3001", "CustomerID": 7, "StockCode": "Z", "Quantity": 3, "UnitPrice": 0.1},
            {"InvoiceNo": "C3002", "CustomerID": 7, "StockCode": "Z", "Quantity": -1, "UnitPrice": 0.3},
        ],
    )
    matches = returns.match_returns(returns.stg_invoices(lines))
    assert [r["match_type"] for r in matches.collect()] == ["no_match", "no_match"]


# ---------------------------------------------------------------- edge cases


def test_anonymous_and_country_fills(spark):
    lines = R.raw(
        spark,
        [
            (None, "1", "A CUP", "1", "2024-01-01 10:00:00", "1", "5", None),
            (None, "1", "A CUP", "1", "2024-01-01 10:00:00", "1", None, "Norway"),
            (None, "1", "A CUP", "1", "2024-01-01 10:00:00", "1", None, None),
        ],
    )
    typed = cleaning.flag_special_codes(cleaning.cast_types(lines))
    filled = cleaning.fill_country(cleaning.fill_customer_id(typed))
    got = sorted((r["CustomerID"], r["Country"]) for r in filled.collect())
    assert got == [(-1, "Norway"), (-1, "Norway"), (5, "Unknown")]


def test_casts(spark):
    lines = R.raw(
        spark,
        [
            ("1", "1", "A", "n/a", "2024-01-01 10:00:00", "2,55", "17850.0", "X"),
            ("2", "1", "A", " 6.0", "01/12/2024 10:00", "-0.50", " 12", "X"),
            ("3", "1", "A", "2.7", "2024-01-01 10:00:00 ", "1e3", "99999999999", "X"),
            ("4", "1", "A", "", "", "3.", "-1.9", "X"),
        ],
    )
    got = {r["InvoiceNo"]: r for r in cleaning.cast_types(lines).collect()}
    assert (got["1"]["Quantity"], got["1"]["UnitPrice"], got["1"]["CustomerID"]) == (None, None, 17850)
    assert got["1"]["InvoiceDate"] == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert (got["2"]["Quantity"], got["2"]["UnitPrice"], got["2"]["CustomerID"], got["2"]["InvoiceDate"]) == (
        6,
        -0.5,
        12,
        None,
    )
    assert (got["3"]["Quantity"], got["3"]["UnitPrice"], got["3"]["CustomerID"], got["3"]["InvoiceDate"]) == (
        2,
        None,
        None,
        None,
    )
    assert (got["4"]["Quantity"], got["4"]["UnitPrice"], got["4"]["CustomerID"]) == (None, 3.0, -1)


def test_digits_and_corrections(spark):
    lines = R.raw(
        spark,
        [
            ("c1", "1", "wrong 12 and 34b", "1", None, "1", "1", "X"),
            ("C2", "1", "85123a", "1", None, "1", "1", "X"),
            (None, "1", None, "1", None, "1", "1", "X"),
        ],
    )
    typed = cleaning.extract_stock_code(cleaning.cast_types(lines))
    assert sorted(r["extracted_code"] for r in typed.collect()) == ["", "1234", "85123"]
    flags = {r["InvoiceNo"]: r["IsCorrection"] for r in cleaning.flag_corrections(cleaning.cast_types(lines)).collect()}
    assert flags == {"c1": False, "C2": True, None: False}


def test_note_words(spark):
    lines = R.raw(
        spark,
        [
            ("1", "1", d, "1", None, "1", "1", "X")
            for d in ["NOTEBOOK", "SET OF 6 CUPS", "not sold", "damaged?", "RED MUG", "12345", "１２３", None]
        ],
    )
    substring = {r["Description"]: r["is_problem"] for r in cleaning.classify_descriptions(lines, R.terms(spark)).collect()}
    assert substring == {
        "NOTEBOOK": True,
        "SET OF 6 CUPS": True,
        "not sold": True,
        "damaged?": True,
        "RED MUG": False,
        "12345": True,
        "１２３": False,
        None: None,
    }
    whole = {
        r["Description"]: r["is_problem"]
        for r in cleaning.classify_descriptions(lines, R.terms(spark), whole_words=True).collect()
    }
    assert whole["NOTEBOOK"] is False and whole["SET OF 6 CUPS"] is True and whole["not sold"] is True
    assert whole["damaged?"] is True and whole["RED MUG"] is False


def test_reference_date_with_undated_identified_line(spark):
    lines = R.cleaned(
        spark,
        [
            {"InvoiceNo": "1", "CustomerID": 1, "StockCode": "A", "Quantity": 1},
            {"InvoiceNo": "2", "CustomerID": 2, "StockCode": "A", "Quantity": 1, "InvoiceDate": dt.datetime(2227, 1, 1)},
        ],
    )
    assert rfm.reference_date(lines).first()[0] == dt.datetime(2227, 1, 1)
    as_of = {r["CustomerID"]: r["recency"] for r in rfm.rfm_metrics_as_of(lines, dt.date(2024, 1, 31)).collect()}
    assert as_of == {1: 21}


def test_null_quantities_and_identical_customers(spark):
    lines = R.cleaned(
        spark,
        [
            {"InvoiceNo": "1", "CustomerID": 1, "StockCode": "A", "Quantity": 2},
            {"InvoiceNo": "2", "CustomerID": 2, "StockCode": "A", "Quantity": 3},
            {"InvoiceNo": "3", "CustomerID": 3, "StockCode": "A", "Quantity": None},
        ],
    )
    table = {r["CustomerID"]: r for r in rfm.rfm_table(lines).collect()}
    assert (table[3]["frequency"], table[3]["monetary"], table[3]["M_tier"]) == (0, None, 4)
    same = R.cleaned(
        spark, [{"InvoiceNo": str(i), "CustomerID": i, "StockCode": "A", "Quantity": 1} for i in range(1, 5)]
    )
    assert {r["RFM_Score"] for r in rfm.rfm_table(same).collect()} == {"411"}


def test_empty_input_gives_empty_rfm(spark):
    empty = R.cleaned(spark, [{"InvoiceNo": "1", "CustomerID": -1, "StockCode": "A", "Quantity": 1}])
    assert rfm.rfm_table(empty).count() == 0


def test_incremental_mark(spark):
    lines = R.raw(
        spark,
        [
            ("1", "1", "A", "1", "2025-06-30 00:00:00", "1", "1", "X"),
            ("2", "1", "A", "1", "2025-06-30 00:00:01", "1", "1", "X"),
            ("3", "1", "A", "1", None, "1", "1", "X"),
            ("4", "1", "A", "1", "2025-07-01 10:00:00 ", "1", "1", "X"),
        ],
    )
    got = [r["InvoiceNo"] for r in after_mark(lines, dt.datetime(2025, 6, 30)).collect()]
    assert got == ["2"]
