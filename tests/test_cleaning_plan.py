"""The cleaning job's plan: how often it reads the raw lines and how often it shuffles whole ones."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests import rows as R
from tillroll.functions.text import whole_word_pattern
from tillroll.operators import cleaning


def _line(code, description, **other):
    line = {"no": "1", "units": "1", "time": "2024-01-05 10:00:00", "price": "2.5", "customer": "7", "country": "France"} | other
    return (line["no"], code, description, line["units"], line["time"], line["price"], line["customer"], line["country"])


def test_complete_lines_are_shuffled_by_spelling_and_by_time_only(spark, tmp_path):
    path = str(tmp_path / "raw")
    R.raw(spark, [_line("A", "TIN")]).write.parquet(path)
    cleaned = cleaning.clean_transactions(spark.read.parquet(path), R.terms(spark))
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    whole = [cols for cols in re.findall(r"ReadSchema: (.*)", plan) if "Quantity" in cols]
    assert len(whole) == 2  # complete lines, and those that lack a customer, time or country
    assert plan.count("FileScan") <= 16


def test_recoded_lines_take_price_code_and_description_of_their_spelling(spark):
    lines = [
        _line("22", "TIN"),
        _line("22", "BOX", no="2"),
        _line("9", "came coded as 22", no="3", price=None),
        _line("9", "wrong 2 2", no="4", price=None),
        _line("9", "wrong 2 2", no="5", price="4.0"),
        _line("9", "wrong 23", no="6"),
        _line("8", None, no="7"),
    ]
    for keep, unnamed in ((False, []), (True, [("7", "8", "Unknown", 2.5)])):
        cleaned = cleaning.clean_transactions(R.raw(spark, lines), R.terms(spark), fanout=False, keep_null_descriptions=keep)
        got = sorted(tuple(r) for r in cleaned.select("InvoiceNo", "StockCode", "Description", "UnitPrice").collect())
        assert got == [
            ("1", "22", "TIN", 2.5),
            ("2", "22", "BOX", 2.5),
            ("3", "22", "BOX", 0.0),  # refilled with the smallest description of its new code
            ("4", "22", "BOX", 4.0),
            ("5", "22", "BOX", 4.0),
        ] + unnamed


def test_terms_with_letters_touch_no_letter_on_either_side(spark):
    texts = ["lost?", "lost?x", "xlost?", "a ?b", "SET OF 6", "RESET"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = {r.t for r in df.where(df.t.rlike("(?i)" + whole_word_pattern(["lost?", "set"]))).collect()}
    assert found == {"lost?", "SET OF 6"}
    assert df.where(df.t.rlike(whole_word_pattern(["?"]))).count() == 4


def test_each_description_is_searched_for_terms_once(spark, tmp_path):
    path = str(tmp_path / "raw")
    R.raw(spark, [_line("A", "TIN")]).write.parquet(path)
    raw = spark.read.parquet(path)
    for df in (cleaning.clean_transactions(raw, R.terms(spark)), cleaning.stock_code_catalogue(raw, R.terms(spark))):
        # One node a line; patterns in a node may hold line breaks of their own.
        plan = re.split(r"\n(?=[ :]*[+:]- [A-Z])", df._jdf.queryExecution().optimizedPlan().toString())
        searching = [i for i, node in enumerate(plan) if "exists(" in node]
        assert searching
        for i in searching:
            grouped = re.match(r"[ :+-]*Aggregate \[[^\]]*Description#", plan[i])
            below = next(node for node in plan[i + 1 :] if not re.match(r"[ :+-]*(Project|Filter)", node))
            assert grouped or "Aggregate" in below


@pytest.fixture
def joins_by_key(spark):
    """No broadcasts and no merged partitions, as with large tables."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _largest_share(df):
    # The largest row keeps Spark from leaving out columns, and with them the join.
    parts = df.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("rows"), F.max(F.struct("*")))
    sizes = [r["rows"] for r in parts.collect()]
    return max(sizes) / sum(sizes)


def test_lines_that_lack_nothing_do_not_gather_at_a_frequent_key(spark, joins_by_key):
    lines = [_line(str(i), "TIN", no=str(i)) for i in range(800)] + [_line("A", "TIN", no="800", country=None)]
    filled = cleaning.fill_country(cleaning.cast_types(R.raw(spark, lines)))
    assert {r.Country for r in filled.select("Country").distinct().collect()} == {"France"}
    assert _largest_share(filled) < 0.5
    unnumbered = [_line("B", "TIN", no=None)]
    numbered = cleaning.fill_invoice_no_without_fanout(cleaning.cast_types(R.raw(spark, lines + unnumbered)))
    assert [r.InvoiceNo for r in numbered.filter("StockCode = 'B'").collect()] == ["0"]
    assert _largest_share(numbered) < 0.5


def test_undated_lines_meet_the_undated_invoices_in_many_tasks(spark, joins_by_key):
    lines = [_line(str(i), "TIN", no=str(i % 20), time="2227-01-01 00:00:00") for i in range(400)]
    repeated = cleaning.fill_invoice_no(cleaning.cast_types(R.raw(spark, lines)))
    assert repeated.count() == 400 * 20
    assert _largest_share(repeated) < 0.5
