"""Customers over time against month-by-month jobs and plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tests import rows as R
from tillroll.operators import customer_history, rfm
from tillroll.plans import on_folder


def _months(cleaned):
    known = rfm.identified(cleaned).filter(F.year("InvoiceDate") < 2227)
    found = known.select(F.date_format("InvoiceDate", "yyyy-MM").alias("m"), F.last_day("InvoiceDate").alias("d")).distinct()
    return [(r.m, r.d) for r in found.orderBy("m").collect()]


def _segments_as_of(cleaned, day):
    metrics = rfm.rfm_metrics_as_of(cleaned, day)
    table = rfm.rfm_segments(rfm.rfm_tiers(metrics, rfm.rfm_quartiles(metrics)))
    return {r.CustomerID: r.RFM_Segment for r in table.collect()}


def _moves_by_month(cleaned):
    expected, before = Counter(), {}
    for month, day in _months(cleaned):
        now = _segments_as_of(cleaned, day)
        expected.update((month, before.get(c), segment) for c, segment in now.items())
        before = now
    return expected


def _changing_lines(spark):
    """Invented invoices that span months, turn negative, or are corrected later; March has no lines."""
    random.seed(4)
    lines = []
    for k in range(260):
        month = random.choice([1, 2, 4, 5])
        lines.append({
            "InvoiceNo": random.choice(["", "", "C"]) + str(random.randint(1, 90)), "StockCode": "A",
            "CustomerID": random.choice([-1, *range(1, 13)]), "Quantity": random.choice([None, -3, 1, 2, 5]),
            "InvoiceDate": dt.datetime(2024, month, random.randint(1, 28), 9) if k % 40 else dt.datetime(2227, 1, 1),
        })
    return R.cleaned(spark, lines)


def test_segment_moves_equal_the_job_for_each_month(spark):
    cleaned = _changing_lines(spark)
    got = {tuple(r)[:3]: r.customers for r in customer_history.segment_migration(cleaned).collect()}
    assert got == _moves_by_month(cleaned)
    assert {m for m, _, _ in got} == {"2024-01", "2024-02", "2024-04", "2024-05"}


def test_monthly_metrics_equal_the_job_for_some_months(spark, folder_odd):
    cleaned = on_folder.cleaned_lines(spark, folder_odd).cache()
    monthly = customer_history.monthly_rfm_metrics(cleaned).cache()
    months = _months(cleaned)
    for month, day in (months[0], months[len(months) // 2], months[-1]):
        names = ["CustomerID", "recency", "frequency", "monetary"]
        got = monthly.filter(F.date_format("month", "yyyy-MM") == month).select(*names)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, rfm.rfm_metrics_as_of(cleaned, day).select(*names).collect()))


def test_value_of_rolling_windows(spark):
    line = lambda number, customer, amount, when: {
        "InvoiceNo": number, "CustomerID": customer, "StockCode": "A", "Quantity": amount, "InvoiceDate": when
    }
    cleaned = R.cleaned(spark, [
        line("1", 1, 5, dt.datetime(2024, 1, 31)), line("C2", 1, -7, dt.datetime(2024, 3, 1)),
        line("3", 2, None, dt.datetime(2024, 4, 30)), line("4", -1, 9, dt.datetime(2024, 6, 1)),
        line("5", 2, 1, dt.datetime(2227, 1, 1)),
    ])
    got = sorted(map(tuple, customer_history.customer_lifetime_value(cleaned, months=3).collect()))
    assert got == [(1, "2024-01", 5.0), (1, "2024-02", 5.0), (1, "2024-03", -2.0), (1, "2024-04", -7.0), (2, "2024-04", None)]


def _order(rows, value):
    """Share of pairs of a lost and a returning customer in which the lost one has the higher value, ties counting half."""
    ranked = Counter((value(r), r.bought_again) for r in rows)
    lost = sum(n for (_, again), n in ranked.items() if not again)
    back, below, won = sum(ranked.values()) - lost, 0, 0.0
    for v in sorted({v for v, _ in ranked}):
        won += ranked[v, False] * (below + ranked[v, True] / 2)
        below += ranked[v, True]
    return won / (lost * back)


def test_churn_risk_orders_better_than_recency_and_ignores_later_rows(spark, folder_small):
    cleaned = on_folder.cleaned_lines(spark, folder_small)
    cutoff = dt.date(2025, 9, 1)
    risks = {r.CustomerID: r for r in customer_history.churn_risk(cleaned, cutoff).collect()}
    last = {r.CustomerID: r.d for r in rfm.identified(cleaned).filter(~F.col("IsCorrection") & (F.col("SalesDate") <= cutoff)).groupBy("CustomerID").agg(F.max("SalesDate").alias("d")).collect()}
    assert set(risks) == set(last)
    assert all(0 <= r.risk <= 1 for r in risks.values())
    assert _order(risks.values(), lambda r: r.risk) >= _order(risks.values(), lambda r: (cutoff - last[r.CustomerID]).days)
    changed = cleaned.filter((F.col("SalesDate") <= cutoff) | (F.col("CustomerID") % 2 == 0))
    later = {r.CustomerID: r for r in customer_history.churn_risk(changed, cutoff).collect()}
    assert {c: r.risk for c, r in later.items()} == {c: r.risk for c, r in risks.items()}
    assert {c: r.bought_again for c, r in later.items()} != {c: r.bought_again for c, r in risks.items()}


def test_churn_risk_with_nothing_to_learn(spark):
    lines = [{"InvoiceNo": str(k), "CustomerID": k, "StockCode": "A", "Quantity": 1, "InvoiceDate": dt.datetime(2024, k, 1)} for k in (1, 2, 12)]
    got = {r.CustomerID: r for r in customer_history.churn_risk(R.cleaned(spark, lines)).collect()}
    assert set(got) == {1, 2} and got[1].risk > got[2].risk
    assert customer_history.churn_risk(R.cleaned(spark, lines).limit(0)).collect() == []
