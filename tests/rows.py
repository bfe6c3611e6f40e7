"""Small invented tables for tests: raw lines, cleaned lines and the note-word vocabulary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.features import add_features
from tillroll.schema import CLEANED_COLUMNS, PROBLEM_TERMS, RAW_LINES

# The note-word vocabulary, as the problem_terms table holds it.
TERMS = [
    "?", "add", "adjust", "amazon", "away", "breakage", "broken", "can't", "cant", "cargo order", "check",
    "coded", "counted", "crack", "crush", "dagamed", "damage", "did", "display", "dotcom", "ebay", "error",
    "fault", "fix", "for online", "found", "historic", "imported", "incorr", "lost", "mailout", "manual",
    "marked", "michel oops", "missing", "mix up", "mixed", "mouldy", "not", "problem", "put aside", "rusty",
    "sample", "set", "showroom", "smashed", "smell", "sold as", "test", "throw", "to push", "unsaleable",
    "wet", "wrong",
]

ARRIVAL = dt.datetime(2024, 2, 1, 0, 0, 0)


def terms(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(t,) for t in TERMS], PROBLEM_TERMS)


def raw(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw lines from 8-tuples of strings (or None); every line arrives at the same time."""
    return spark.createDataFrame([tuple(r) + (ARRIVAL,) for r in rows], RAW_LINES)


def cleaned(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Cleaned lines from dicts holding the typed columns and flags; features are derived."""
    base = [
        (
            r["InvoiceNo"],
            r.get("StockCode"),
            r.get("Description", "ITEM"),
            r.get("Quantity"),
            r.get("InvoiceDate", dt.datetime(2024, 1, 10, 9, 0, 0)),
            r.get("UnitPrice", 1.0),
            r["CustomerID"],
            r.get("Country", "France"),
            r.get("isSpecialCode", False),
            r.get("IsCorrection", r["InvoiceNo"].startswith("C")),
        )
        for r in rows
    ]
    schema = (
        "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp, "
        "UnitPrice double, CustomerID int, Country string, isSpecialCode boolean, IsCorrection boolean"
    )
    return add_features(spark.createDataFrame(base, schema)).select(*CLEANED_COLUMNS)


def as_dicts(df: DataFrame, order: list[str] | None = None) -> list[dict]:
    frame = df.orderBy(*order) if order else df
    return [r.asDict() for r in frame.collect()]


def total(df: DataFrame, column: str) -> float:
    return df.agg(F.sum(column)).first()[0]
