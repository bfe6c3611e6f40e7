"""Scans of the raw and published tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parsing import parse_invoice_time
from tillroll.functions.times import utc_timestamp
from tillroll.schema import CLEANED_LINES, LOAD_RUNS, PROBLEM_TERMS, RAW_LINES


def read_table(
    spark: SparkSession,
    path: str | None,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a stored table in any Spark format, with a declared schema when one is given.

    Formats that find their data by options alone, such as a warehouse
    connector's table or query, take None as path. With the format `table`,
    `path` is the name of a catalog table, and with `query` a SQL query.

    With a declared schema a missing column reads as NULL and an extra stored
    column is ignored; nothing is inferred from the data.
    """
    if fmt in ("table", "query"):
        table = spark.table(path) if fmt == "table" else spark.sql(path)
        stored = set(table.columns)
        of = lambda f: F.col(f.name) if f.name in stored else F.lit(None).cast(f.dataType).alias(f.name)
        return table if schema is None else table.select(*map(of, schema.fields))
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def scan_table(spark: SparkSession, path: str | None, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """The whole raw invoice-line table: eight string columns as stored, plus ingested_at."""
    return read_table(spark, path, RAW_LINES, fmt, options)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned-lines table with its declared schema."""
    return read_table(spark, path, CLEANED_LINES)


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PROBLEM_TERMS)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LOAD_RUNS)


def after_mark(raw: DataFrame, mark: dt.datetime) -> DataFrame:
    """Raw lines whose invoice time parses to a time strictly after `mark` (a UTC time).

    A well-formed 'yyyy-MM-dd HH:mm:ss' string sorts like the time it names, so a
    plain string comparison with the mark's whole second is a necessary
    condition. That comparison reaches the Parquet scan as a pushed filter and
    prunes row groups by their statistics; the exact parsed test then decides.
    """
    whole_second = mark.replace(microsecond=0)
    return raw.filter(F.col("InvoiceDate") >= F.lit(whole_second.strftime("%Y-%m-%d %H:%M:%S"))).filter(
        parse_invoice_time("InvoiceDate") > utc_timestamp(mark)
    )


def scan_incremental(spark: SparkSession, path: str, mark: dt.datetime) -> DataFrame:
    """Raw lines dated strictly after the high-water mark; undated and unparseable lines are never read."""
    return after_mark(scan_table(spark, path), mark)
