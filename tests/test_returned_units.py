"""Returned units against a queue of units that are out."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, deque

from tests import rows as R
from tillroll.operators import returns


def by_queue(lines):
    """Take lines in order; each return takes the oldest units that are out."""
    out, found = {}, Counter()
    kept = [r for r in lines if r["StockCode"] is not None and r["Quantity"] and (r["Quantity"] < 0) == r["InvoiceNo"].startswith("C")]
    for r in sorted(kept, key=lambda r: (r["InvoiceDate"], r["InvoiceNo"].startswith("C"), r["InvoiceNo"])):
        key = (r["CustomerID"], r["StockCode"])
        queue = out.setdefault(key, deque())
        if r["Quantity"] > 0:
            queue.append([r["InvoiceNo"], r["Quantity"]])
            continue
        left = -r["Quantity"]
        while left and queue:
            units = min(left, queue[0][1])
            found[(*key, r["InvoiceNo"], queue[0][0])] += units
            left -= units
            queue[0][1] -= units
            if not queue[0][1]:
                queue.popleft()
        if left:
            found[(*key, r["InvoiceNo"], None)] += left
    return found


def test_units_equal_those_of_a_queue(spark):
    random.seed(6)
    lines = []
    for _ in range(3000):
        back = random.random() < 0.45
        lines.append({
            "InvoiceNo": ("C" if back else "") + str(random.randint(1, 400)),
            "StockCode": random.choice(["A", "A", "a", "B", None]),
            "CustomerID": random.choice([7, 7, 7, *range(1, 30)]),  # one customer has most lines
            "Quantity": random.choice([None, 0, 1, 2, 3, 12]) if random.random() < 0.1 else random.randint(1, 9) * (-1 if back else 1),
            "InvoiceDate": dt.datetime(2024, 1, random.randint(1, 28), random.randint(9, 11)),
        })
    lines += lines[:100]
    got = returns.allocate_returned_units(returns.stg_invoices(R.cleaned(spark, lines))).collect()
    assert {tuple(r)[:4]: r.units for r in got} == by_queue(lines)
    assert len(got) == len(by_queue(lines)) > 500


def test_partial_and_excess_returns(spark):
    line = lambda number, quantity, day: {
        "InvoiceNo": number, "CustomerID": 1, "StockCode": "A", "Quantity": quantity, "InvoiceDate": dt.datetime(2024, 1, day)
    }
    lines = [line("C0", -1, 1), line("1", 5, 2), line("2", 5, 3), line("C3", -7, 4), line("C4", -9, 5), line("5", 2, 6), line("C6", -1, 6)]
    got = returns.allocate_returned_units(returns.stg_invoices(R.cleaned(spark, lines))).collect()
    assert {tuple(r)[2:4]: r.units for r in got} == {
        ("C0", None): 1, ("C3", "1"): 5, ("C3", "2"): 2, ("C4", "2"): 3, ("C4", None): 6, ("C6", "5"): 1,
    }
