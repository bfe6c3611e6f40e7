"""The sales fact repeats a sale line for every matched row of its invoice, which can be far more rows than lines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import rows as R
from tillroll.operators import returns

LINES = 2_000


@pytest.fixture(scope="module")
def one_busy_invoice(spark):
    """An invoice with many equal sale lines, each of which matches as many equal returns: 8 billion rows of the fact."""
    sale = {"InvoiceNo": "1", "CustomerID": 7, "StockCode": "A", "Quantity": 1, "UnitPrice": 2.0, "Country": "France"}
    one_each = R.cleaned(spark, [sale, sale | {"InvoiceNo": "C2", "Quantity": -1}])
    staged = returns.stg_invoices(one_each.crossJoin(spark.range(LINES)).drop("id"))
    return returns.counted_sales_fact(staged, returns.matched_rows(staged))


def test_country_table_counts_repeats_without_making_them(one_busy_invoice):
    assert [tuple(r) for r in returns.sales_region(one_busy_invoice, "rows").collect()] == [("France", LINES**3)]


def test_rows_are_repeated_as_often_as_counted_and_in_many_tasks(spark):
    times = {"a": 1, "b": returns.REPEATS_AT_ONCE, "c": 20 * returns.REPEATS_AT_ONCE + 1}
    repeated = returns.repeated_rows(spark.createDataFrame(list(times.items()), "name string, rows long").coalesce(1))
    tasks = repeated.rdd.mapPartitions(lambda part: [Counter(r["name"] for r in part)]).collect()
    assert sum(tasks, Counter()) == times
    assert sum(1 for t in tasks if t["c"]) > 1


def test_pairs_of_one_item_are_made_by_many_tasks(spark):
    sale = {"CustomerID": 7, "StockCode": "A", "Quantity": 1, "UnitPrice": 2.0, "Country": "France"}
    lines = [sale | {"InvoiceNo": str(i)} for i in range(200)] + [sale | {"InvoiceNo": f"C{i}", "Quantity": -1} for i in range(20)]
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = returns.match_returns(returns.stg_invoices(R.cleaned(spark, lines).repartition(1)))
        made = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert sum(made) == 4_000
    assert max(made) < 2_400
