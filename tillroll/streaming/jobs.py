"""Structured Streaming jobs over arriving raw invoice lines.

Each job reads a folder of raw-line files as they land (files are taken in
arrival order), checkpoints its progress and state in a checkpoint folder,
and writes to a sink that survives restarts:

* row-local jobs append to a Parquet file sink, which commits each
  micro-batch exactly once through its own log;
* aggregating jobs keep running values in the state store (RocksDB) and
  upsert every changed key into a partitioned Parquet table.

No watermark is used: a line counts however late it arrives, which is the
point of the revenue and customer tables. State therefore grows with the keys
(days, invoices, customers), which RocksDB keeps on disk.

`run_to_end` processes everything available and stops; the same query
started again later resumes from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.config import MONEY_SCALE
from tillroll.functions.money import exact_sum
from tillroll.functions.parsing import parse_invoice_time
from tillroll.functions.times import hours_between
from tillroll.operators.cleaning import cast_types, flag_special_codes
from tillroll.operators.features import line_amount_of
from tillroll.operators.sequence import previous_within, running_total_within
from tillroll.schema import BUSINESS_COLUMNS, RAW_LINES
from tillroll.streaming.sinks import is_folder, stored_rows, upsert_writer

_DAY_MICROS = 86_400 * 1_000_000
BUCKETS = 64
# A first run over a long history takes it in micro-batches of at most this many bytes of files.
BATCH_BYTES = 128 << 30


def raw_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines as a stream from a folder of Parquet files, whatever its name, or from one file, taken from its folder."""
    reader = spark.readStream.schema(RAW_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    folder = source.rstrip("/")
    if not is_folder(spark, folder):
        reader = reader.option("pathGlobFilter", os.path.basename(folder))
        folder = os.path.dirname(folder)
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query; raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _start_append(frame: DataFrame, out: str, checkpoint: str) -> None:
    query = (
        frame.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out)
    )
    run_to_end(query)


def _start_upsert(frame: DataFrame, checkpoint: str, writer, small_state: bool = False) -> None:
    """Run an aggregating stream to its end.

    Every state partition opens, saves and uploads a store of its own in every
    micro-batch, so a stream with `small_state` (a row or so per invoice) has
    two for each core, if that is fewer than the session's shuffle partitions.
    A restarted stream keeps the number in its checkpoint.
    """
    spark = frame.sparkSession
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    if small_state:
        spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), 2 * spark.sparkContext.defaultParallelism))
    try:
        query = (
            frame.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .outputMode("update")
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(query)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


# ---------------------------------------------------------------- row-local jobs


def clean_line_columns(raw: DataFrame) -> DataFrame:
    """Row-local cleaning: typed columns, flags and features, plus ingested_at.

    Peer fills need the whole table and are left to batch cleaning, so the
    correction flag reads the raw invoice number.
    """
    typed = cast_types(raw, keep=("ingested_at",))
    flagged = flag_special_codes(typed)
    ts = F.col("InvoiceDate")
    return flagged.select(
        "InvoiceNo",
        "StockCode",
        "Description",
        "Quantity",
        "InvoiceDate",
        "UnitPrice",
        "CustomerID",
        "Country",
        "isSpecialCode",
        F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False)).alias("IsCorrection"),
        F.to_date(ts).alias("SalesDate"),
        F.date_format(ts, "HH:mm:ss").alias("SalesTime"),
        line_amount_of(F.col("Quantity"), F.col("UnitPrice")).alias("SalesAmount"),
        F.month(ts).alias("SalesMonth"),
        F.dayofweek(ts).alias("SalesDayOfWeek"),
        "ingested_at",
    )


def stream_clean_lines(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Type, flag and featurize arriving lines; each line lands in `out` exactly once across restarts."""
    cleaned = clean_line_columns(raw_stream(spark, source, files_per_trigger))
    _start_append(cleaned, out, checkpoint)
    return stored_rows(spark, out, cleaned.schema)


def stream_late_lines(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Side output of lines that arrived more than 24 hours after their invoice time."""
    raw = raw_stream(spark, source, files_per_trigger)
    ts = parse_invoice_time("InvoiceDate")
    late = raw.filter((F.unix_micros("ingested_at") - F.unix_micros(ts)) > F.lit(_DAY_MICROS)).withColumn(
        "delay_hours", hours_between(F.col("ingested_at"), ts)
    )
    _start_append(late, out, checkpoint)
    return stored_rows(spark, out, late.schema)


# ---------------------------------------------------------------- aggregating jobs


def _typed_stream(spark: SparkSession, source: str, files_per_trigger: int | None) -> DataFrame:
    raw = raw_stream(spark, source, files_per_trigger)
    return cast_types(raw).withColumn("_amount", line_amount_of(F.col("Quantity"), F.col("UnitPrice")))


_DETAIL_DAILY = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("revenue", T.DecimalType(18 + MONEY_SCALE + 10, MONEY_SCALE)),
        T.StructField("sale_date", T.DateType()),
    ]
)


def stream_daily_revenue(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Running lines, distinct invoices and exact revenue per UTC day; late lines update their own day.

    The state store keeps one running row per (day, invoice); each micro-batch
    upserts the changed ones into `out`/by_invoice, partitioned by day, and the
    daily table is that table summed per day.
    """
    typed = _typed_stream(spark, source, files_per_trigger).filter(F.col("InvoiceDate").isNotNull())
    running = typed.groupBy(F.to_date("InvoiceDate").alias("sale_date"), "InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("_amount").alias("revenue")
    )
    detail = f"{out.rstrip('/')}/by_invoice"
    _start_upsert(running, checkpoint, upsert_writer(detail, ["sale_date", "InvoiceNo"], "sale_date", _DETAIL_DAILY, checkpoint), small_state=True)
    return daily_revenue_table(stored_rows(spark, detail, _DETAIL_DAILY))


def daily_revenue_table(detail: DataFrame) -> DataFrame:
    return detail.groupBy("sale_date").agg(
        F.sum("lines").alias("lines"),
        F.count("InvoiceNo").alias("invoices"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


_DETAIL_HOURLY = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def stream_hourly_orders(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Lines and distinct invoices per tumbling one-hour window of invoice time, any lateness included."""
    typed = _typed_stream(spark, source, files_per_trigger).filter(F.col("InvoiceDate").isNotNull())
    running = (
        typed.groupBy(F.window("InvoiceDate", "1 hour").start.alias("window_start"), "InvoiceNo")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("day", F.to_date("window_start"))
    )
    detail = f"{out.rstrip('/')}/by_invoice"
    _start_upsert(running, checkpoint, upsert_writer(detail, ["window_start", "InvoiceNo"], "day", _DETAIL_HOURLY, checkpoint), small_state=True)
    return (
        stored_rows(spark, detail, _DETAIL_HOURLY)
        .groupBy("window_start")
        .agg(F.sum("lines").alias("lines"), F.count("InvoiceNo").alias("invoices"))
    )


_FIRST_ARRIVAL = T.StructType(
    [T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS]
    + [T.StructField("ingested_at", T.TimestampType()), T.StructField("bucket", T.IntegerType())]
)


def _bucket(*cols) -> F.Column:
    return F.pmod(F.xxhash64(*cols), F.lit(BUCKETS)).cast("int")


def stream_dedup_lines(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Each distinct line once, with its first arrival; later copies, however late, change nothing.

    The state store holds one row per distinct line (its earliest arrival),
    and the sink is bucketed by a hash of the line so a batch touches only the
    buckets of its lines.
    """
    raw = raw_stream(spark, source, files_per_trigger)
    first = (
        raw.groupBy(*BUSINESS_COLUMNS)
        .agg(F.min("ingested_at").alias("ingested_at"))
        .withColumn("bucket", _bucket(*[F.col(c) for c in BUSINESS_COLUMNS]))
    )
    _start_upsert(first, checkpoint, upsert_writer(out, BUSINESS_COLUMNS, "bucket", _FIRST_ARRIVAL, checkpoint))
    return stored_rows(spark, out, _FIRST_ARRIVAL).drop("bucket")


_CUSTOMER_TOTALS = T.StructType(
    [
        T.StructField("CustomerID", T.IntegerType()),
        T.StructField("lines", T.LongType()),
        T.StructField("spend", T.DecimalType(18 + MONEY_SCALE + 10, MONEY_SCALE)),
        T.StructField("last_invoice_time", T.TimestampType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def stream_running_customer_totals(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """A per-customer totals table kept current by upserting the customers each batch changed."""
    typed = _typed_stream(spark, source, files_per_trigger).filter(F.col("CustomerID").isNotNull())
    totals = (
        typed.groupBy("CustomerID")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            exact_sum("_amount").alias("spend"),
            F.max("InvoiceDate").alias("last_invoice_time"),
        )
        .withColumn("bucket", _bucket(F.col("CustomerID")))
    )
    _start_upsert(totals, checkpoint, upsert_writer(out, ["CustomerID"], "bucket", _CUSTOMER_TOTALS, checkpoint))
    table = stored_rows(spark, out, _CUSTOMER_TOTALS)
    return table.select("CustomerID", "lines", F.col("spend").cast("double").alias("spend"), "last_invoice_time")


_CUSTOMER_TIMES = T.StructType(
    [
        T.StructField("CustomerID", T.IntegerType()),
        T.StructField("InvoiceDate", T.TimestampType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def stream_customer_sessions(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Shopping sessions per identified customer: runs of lines at most 30 minutes apart.

    The stream keeps one running row per (customer, invoice time, invoice),
    which is all that sessions depend on; late lines simply add rows, and the
    sessions are derived from that compact table (see `sessions_from_times`),
    so a late line can join or merge sessions.
    """
    typed = _typed_stream(spark, source, files_per_trigger).filter(
        F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull()
    )
    times = (
        typed.groupBy("CustomerID", "InvoiceDate", "InvoiceNo")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("bucket", _bucket(F.col("CustomerID")))
    )
    detail = f"{out.rstrip('/')}/by_time"
    _start_upsert(times, checkpoint, upsert_writer(detail, ["CustomerID", "InvoiceDate", "InvoiceNo"], "bucket", _CUSTOMER_TIMES, checkpoint))
    return sessions_from_times(stored_rows(spark, detail, _CUSTOMER_TIMES))


def sessions_from_times(times: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Sessions from (CustomerID, InvoiceDate, InvoiceNo, lines) rows.

    A new session starts where a customer's time is more than the gap after
    the previous time; a running count of starts numbers the sessions. The
    previous time and the running count are computed day by day
    (tillroll.operators.sequence), so the wholesale customer's timeline is
    never sorted in one task.
    """
    per_time = times.groupBy("CustomerID", "InvoiceDate").agg(F.sum("lines").alias("lines"))
    day = F.to_date("InvoiceDate")
    with_previous = previous_within(per_time, ["CustomerID"], day, "InvoiceDate", "_previous")
    gap = F.unix_micros("InvoiceDate") - F.unix_micros("_previous")
    starts = with_previous.withColumn(
        "_start", F.when(F.col("_previous").isNull() | (gap > F.lit(gap_micros)), 1).otherwise(0)
    )
    numbered = running_total_within(starts, ["CustomerID"], day, [F.col("InvoiceDate")], F.col("_start"), "_session")
    bounds = numbered.groupBy("CustomerID", "_session").agg(
        F.min("InvoiceDate").alias("session_start"),
        F.max("InvoiceDate").alias("session_end"),
        F.sum("lines").alias("lines"),
    )
    invoices = (
        times.join(numbered.select("CustomerID", "InvoiceDate", "_session"), ["CustomerID", "InvoiceDate"])
        .groupBy("CustomerID", "_session")
        .agg(F.count_distinct("InvoiceNo").alias("invoices"))
    )
    return bounds.join(invoices, ["CustomerID", "_session"]).select(
        "CustomerID", "session_start", "session_end", "lines", "invoices"
    )
