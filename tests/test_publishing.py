"""Sinks, catalog tables, composed jobs and plan shape."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import rows
from tillroll.operators import cleaning
from tillroll.plans import jobs, on_folder
from tillroll.sources import exports, sinks, tables


def test_sink_twice_keeps_one_copy(spark, folder_small):
    cleaned = on_folder.cleaned_lines(spark, folder_small)
    target = os.path.join(tempfile.mkdtemp(prefix="tillroll-sink-"), "cleaned")
    sinks.sink_parquet(cleaned, target)
    again = sinks.sink_parquet(cleaned, target)
    assert again.count() == cleaned.count()
    assert again.schema == cleaned.schema


def test_publish_folder_keeps_old_contents_when_a_write_fails(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="tillroll-publish-"), "table")
    sinks.publish_folder(spark.range(5), target)
    failing = spark.range(3).select(F.assert_true(F.col("id") < 0).alias("id"))
    with pytest.raises(Exception):
        sinks.publish_folder(failing, target)
    assert spark.read.parquet(target).count() == 5
    assert sinks.publish_folder(spark.range(7), target).count() == 7


def test_load_reads_only_parquet_files_and_replaces_the_table(spark):
    root = tempfile.mkdtemp(prefix="tillroll-load-")
    folder = os.path.join(root, "files")
    spark.range(4).write.parquet(folder)
    with open(os.path.join(folder, "NOTES.txt"), "w") as handle:
        handle.write("a marker file, not data")
    first = sinks.replace_table(sinks.read_parquet_files(spark, folder), "loaded_numbers", os.path.join(root, "t"))
    assert first.count() == 4
    spark.range(2).write.mode("overwrite").parquet(folder)
    second = sinks.replace_table(sinks.read_parquet_files(spark, folder), "loaded_numbers", os.path.join(root, "t"))
    assert second.count() == 2 and spark.table("loaded_numbers").count() == 2


def test_initial_setup_rerun_gives_same_counts(spark, folder_small):
    root = tempfile.mkdtemp(prefix="tillroll-setup-")
    raw = os.path.join(folder_small, "invoice_lines.parquet")
    terms = os.path.join(folder_small, "problem_terms.parquet")
    first = {r[0]: r[1] for r in jobs.initial_setup_job(spark, raw, terms, f"{root}/cleaned", f"{root}/rfm").collect()}
    second = {r[0]: r[1] for r in jobs.initial_setup_job(spark, raw, terms, f"{root}/cleaned", f"{root}/rfm").collect()}
    assert first == second
    assert first["raw"] == spark.read.parquet(raw).count()
    assert first["cleaned"] == spark.read.parquet(f"{root}/cleaned").count()


def test_quality_summary_reports_every_check(spark, folder_odd):
    summary = on_folder.quality_summary(spark, folder_odd).collect()
    assert len(summary) == 12
    assert all(r["passed"] == (r["failures"] == 0) for r in summary)


def test_incremental_refresh_records_its_run(spark, folder_small):
    root = tempfile.mkdtemp(prefix="tillroll-refresh-")
    runs, cleaned = f"{root}/runs", f"{root}/cleaned"
    log = spark.read.parquet(os.path.join(folder_small, "load_runs.parquet"))
    log.filter("high_water_mark < '2025-12-01'").write.parquet(runs)
    spark.read.parquet(os.path.join(folder_small, "cleaned_lines.parquet")).write.parquet(cleaned)
    before = spark.read.parquet(runs).count()
    jobs.incremental_refresh(
        spark,
        os.path.join(folder_small, "invoice_lines.parquet"),
        os.path.join(folder_small, "problem_terms.parquet"),
        runs,
        cleaned,
        now=dt.datetime(2026, 3, 1),
    )
    log = spark.read.parquet(runs)
    assert log.count() == before + 1
    latest = log.orderBy(F.col("run_id").desc()).first()
    assert (latest["job"], latest["status"]) == ("incremental_refresh", "succeeded")
    raw = tables.scan_table(spark, os.path.join(folder_small, "invoice_lines.parquet"))
    assert latest["high_water_mark"] == cleaning.cast_types(raw).agg(F.max("InvoiceDate")).first()[0]


def test_plans_stay_in_the_jvm_and_push_filters(spark, folder_small):
    cleaned = on_folder.clean_and_featurize(spark, folder_small)
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    incremental = tables.scan_incremental(spark, os.path.join(folder_small, "invoice_lines.parquet"), dt.datetime(2025, 6, 30))
    scan = incremental._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(InvoiceDate,2025-06-30 00:00:00)" in scan
    report = on_folder.daily_sales(spark, folder_small)._jdf.queryExecution().executedPlan().toString()
    read = re.search(r"ReadSchema: struct<([^>]*)>", report).group(1)
    assert {f.split(":")[0] for f in read.split(",")} == {"InvoiceNo", "InvoiceDate", "Quantity", "CustomerID", "SalesAmount"}


def test_stop_between_the_renames_is_completed(spark, tmp_path):
    path = str(tmp_path / "lines")
    sinks.publish_folder(spark.range(3), path)
    # As a job leaves it that stops after setting the old contents aside.
    spark.range(5).write.parquet(f"{path}.staging-abc")
    (tmp_path / "lines").rename(tmp_path / "lines.replaced-abc")
    sinks.restore_folder(spark, path)
    assert spark.read.parquet(path).count() == 5
    assert sinks.publish_folder(spark.range(7), path).count() == 7


def test_view_follows_its_source(spark, tmp_path, folder_small):
    path = str(tmp_path / "cleaned")
    some = spark.read.parquet(f"{folder_small}/cleaned_lines.parquet").filter("CustomerID > 0 and not isSpecialCode").limit(4)
    some.write.parquet(path)
    jobs.materialize_models(spark, path, str(tmp_path / "tables"))
    assert spark.table("stg_invoices").count() == 4
    some.write.mode("append").parquet(path)
    assert spark.table("stg_invoices").count() == 8
    sinks.publish_folder(some.limit(1), path)
    assert spark.newSession().table("stg_invoices").count() == 1


def test_tables_are_read_by_name_and_by_options(spark, folder_small):
    raw = tables.scan_table(spark, f"{folder_small}/invoice_lines.parquet")
    raw.limit(9).write.mode("overwrite").saveAsTable("raw_by_name")
    assert tables.scan_table(spark, "raw_by_name", "table").columns == raw.columns
    assert tables.scan_table(spark, "raw_by_name", "table").count() == 9
    by_option = tables.scan_table(spark, None, options={"path": f"{folder_small}/invoice_lines.parquet"})
    assert by_option.count() == raw.count()


def test_merge_replaces_whole_invoices(spark, tmp_path):
    target = str(tmp_path / "cleaned")
    line = lambda invoice, code, quantity: {"InvoiceNo": invoice, "StockCode": code, "Quantity": quantity, "CustomerID": 7}
    rows.cleaned(spark, [line("1", "A", 1), line("2", "A", 2), line("2", "B", 3)]).write.parquet(target)
    batch = rows.cleaned(spark, [line("2", "A", 5), line("3", "C", 4), line("3", "C", 4)])
    for _ in range(2):
        merged = jobs.upsert_by_invoice(target, batch)
        found = sorted((r["InvoiceNo"], r["StockCode"], r["Quantity"]) for r in merged.collect())
        assert found == [("1", "A", 1), ("2", "A", 5), ("3", "C", 4), ("3", "C", 4)]


RELATIONS = [
    "cleaned", "rfm", "stg_invoices", "fct_returns_analysis", "fct_clean_sales", "customers", "products", "sales",
    "daily_sales", "monthly_sales", "sales_region",
]


def test_warehouse_is_rebuilt_from_a_named_table_or_a_query(spark, tmp_path, folder_odd):
    spark.catalog.createTable("raw_for_rebuild", path=f"{folder_odd}/invoice_lines.parquet", source="parquet")
    args = (f"{folder_odd}/problem_terms.parquet", str(tmp_path / "tables"), str(tmp_path / "checks"))
    first = jobs.warehouse_rebuild_job(spark, "raw_for_rebuild", *args).collect()
    assert sorted(r.relation for r in first) == sorted(RELATIONS)
    assert {r.relation for r in first if r.kind == "view"} == {"stg_invoices"}
    other = spark.newSession()
    assert {name: other.table(name).count() for name in RELATIONS} == {r.relation: r.row_count for r in first}
    assert other.table("cleaned").exceptAll(on_folder.clean_and_featurize(spark, folder_odd)).count() == 0
    again = jobs.warehouse_rebuild_job(spark, "SELECT * FROM raw_for_rebuild", *args, raw_format="query").collect()
    assert sorted(again) == sorted(first)
    assert spark.read.parquet(str(tmp_path / "checks")).count() == 12
    sinks.replace_table(spark.table("cleaned").limit(3), "cleaned", str(tmp_path / "tables"))
    later = spark.newSession()
    assert later.table("stg_invoices").count() <= 3 and later.table("customers").count() > 3


def test_table_with_new_columns_replaces_the_old_one(spark, tmp_path):
    sinks.replace_table(spark.range(3), "changing", str(tmp_path))
    assert sinks.replace_table(spark.range(5).selectExpr("id", "id + 1 as more"), "changing", str(tmp_path)).count() == 5
    assert spark.newSession().table("changing").columns == ["id", "more"]
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("changing_")]


def test_stopped_switch_is_completed_by_readers(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.range(5).write.parquet(f"{path}.staging-abc")
    spark.range(3).write.parquet(f"{path}.replaced-abc")
    assert sinks.read_parquet_files(spark, path).count() == 5


@pytest.mark.parametrize(
    "fmt, options", [("csv", {}), ("csv", {"sep": "|", "header": "false"}), ("json", {"compression": "gzip"}), ("parquet", {}), ("orc", {})]
)
def test_exports_keep_everything(spark, tmp_path, fmt, options):
    texts = [None, "", " ", "  two  spaces ", 'a "quoted", text', '"', "back\\slash\\", "\\N", "\\E", "\\n", "line\nfeed\r\n", "é,|", "NULL", "\\b\\"]
    rows = [(t, k, 0.1 + 0.2 if k % 2 else -1e-17 / 3, dt.datetime(2227, 1, 1, 0, 0, 0, k), k % 2 == 0) for k, t in enumerate(texts)]
    rows += [(None, None, None, None, None)] * 2 + rows[:3]
    df = spark.createDataFrame(rows, "t string, i int, d double, at timestamp, b boolean").withColumn("day", F.to_date("at"))
    for _ in range(2):
        back = exports.export_table(df, str(tmp_path / "out"), fmt, options)
        assert back.schema.simpleString() == df.schema.simpleString()
        assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_unknown_export_formats_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot export as text"):
        exports.export_table(spark.range(1), str(tmp_path / "out"), "text")
