"""Streaming jobs stopped and restarted on one checkpoint end with the same result as one pass.

The raw table is split into files by arrival time; the first run sees half of
them, the second run (same checkpoint) the rest. The final sink must equal
the SQL statement of the job over the whole table: nothing lost, nothing twice.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import compare
from tillroll.operators import raw_reports_sql
from tillroll.schema import RAW_LINES
from tillroll.streaming import jobs as streams
from tillroll.streaming import jobs_sql
from tillroll.streaming.sinks import upsert_writer

PARTS = 6

JOBS = {
    "clean_lines": (streams.stream_clean_lines, jobs_sql.STREAM_CLEAN_LINES),
    "daily_revenue": (streams.stream_daily_revenue, jobs_sql.STREAM_DAILY_REVENUE),
    "hourly_orders": (streams.stream_hourly_orders, jobs_sql.STREAM_HOURLY_ORDERS),
    "dedup_lines": (streams.stream_dedup_lines, jobs_sql.STREAM_DEDUP_LINES),
    "late_lines": (streams.stream_late_lines, raw_reports_sql.STREAM_LATE_LINES),
    "customer_sessions": (streams.stream_customer_sessions, jobs_sql.STREAM_CUSTOMER_SESSIONS),
    "running_customer_totals": (streams.stream_running_customer_totals, jobs_sql.STREAM_RUNNING_CUSTOMER_TOTALS),
}


@pytest.fixture(scope="module")
def arrival_files(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "invoice_lines.parquet")
    folder = tempfile.mkdtemp(prefix="tillroll-arrivals-")
    raw = spark.read.schema(RAW_LINES).parquet(source)
    ranked = raw.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("ingested_at")))
    parts = []
    for part in range(1, PARTS + 1):
        path = os.path.join(folder, f"part-{part}")
        ranked.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _deliver(parts, target):
    for path in parts:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(target, f"{os.path.basename(path)}-{name}"))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_restart_gives_one_pass_result(spark, arrival_files, name):
    job, sql = JOBS[name]
    work = tempfile.mkdtemp(prefix=f"tillroll-{name}-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    _deliver(arrival_files[: PARTS // 2], inbox)
    job(spark, inbox, out, checkpoint, files_per_trigger=1)
    _deliver(arrival_files[PARTS // 2 :], inbox)
    result = job(spark, inbox, out, checkpoint, files_per_trigger=1)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW invoice_lines AS SELECT * FROM read_parquet('{inbox}/*.parquet')")
    extra, missing = compare(result, con, sql)
    assert not extra and not missing, (list(extra)[:2], list(missing)[:2])


def test_folder_named_like_a_file_and_empty_folder(spark, folder_small, tmp_path):
    source = str(tmp_path / "invoice_lines.parquet")
    raw = spark.read.parquet(f"{folder_small}/invoice_lines.parquet").limit(300)
    raw.repartition(3).write.parquet(source)
    assert streams.stream_clean_lines(spark, source, str(tmp_path / "out"), str(tmp_path / "state")).count() == 300
    (tmp_path / "none").mkdir()
    for job in (streams.stream_late_lines, streams.stream_running_customer_totals):
        name = job.__name__
        assert job(spark, str(tmp_path / "none"), str(tmp_path / name), str(tmp_path / f"{name}-state")).count() == 0


def test_repeated_batch_restores_partitions_lost_by_a_stop(spark, tmp_path):
    out, state = tmp_path / "totals", tmp_path / "state"
    frame = lambda rows: spark.createDataFrame(rows, "key int, total int, bucket int")
    schema = frame([]).schema
    write = upsert_writer(str(out), ["key"], "bucket", schema, str(state))
    write(frame([(1, 10, 0), (2, 20, 0), (3, 30, 1)]), 0)
    # As a stop in the middle of batch 1 leaves it: merged completely, but the stored partition is gone.
    frame([(1, 11, 0), (2, 20, 0)]).write.partitionBy("bucket").parquet(f"{state}_merged/1-abc")
    (out / "bucket=0").rename(tmp_path / "lost")
    write(frame([(1, 11, 0)]), 1)
    rows = lambda: {tuple(r) for r in spark.read.schema(schema).parquet(str(out)).collect()}
    assert rows() == {(1, 11, 0), (2, 20, 0), (3, 30, 1)}
    write(frame([(3, 31, 1), (4, 40, 1)]), 2)
    assert rows() == {(1, 11, 0), (2, 20, 0), (3, 31, 1), (4, 40, 1)}


def _files_by_partition(folder):
    return {part.name: len(list(part.glob("*.parquet"))) for part in folder.iterdir() if "=" in part.name}


def test_a_batch_of_many_tasks_writes_one_file_for_each_partition(spark, tmp_path):
    rows = spark.range(600).selectExpr("int(id) AS key", "1 AS total", "int(id % 30) AS bucket").repartition(8)
    write = upsert_writer(str(tmp_path / "totals"), ["key"], "bucket", rows.schema, str(tmp_path / "state"))
    write(rows, 0)
    write(rows.filter("key < 300"), 1)
    assert _files_by_partition(tmp_path / "totals") == {f"bucket={b}": 1 for b in range(30)}


def test_hourly_orders_keep_few_files_for_each_day(spark, folder_small, tmp_path):
    out = tmp_path / "out"
    streams.stream_hourly_orders(spark, f"{folder_small}/invoice_lines.parquet", str(out), str(tmp_path / "state")).collect()
    files = _files_by_partition(out / "by_invoice")
    assert len(files) > 100 and set(files.values()) == {1}


def test_streams_with_one_row_for_each_invoice_open_few_state_stores(spark, folder_small, tmp_path):
    state, most = tmp_path / "state", 2 * spark.sparkContext.defaultParallelism
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", most + 9)
    try:
        streams.stream_hourly_orders(spark, f"{folder_small}/invoice_lines.parquet", str(tmp_path / "out"), str(state))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(most + 9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len([p for p in (state / "state" / "0").iterdir() if p.name.isdigit()]) == most
