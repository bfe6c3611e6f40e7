"""Reports and repairs on raw lines as they land: repeats, re-deliveries, lateness, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum
from tillroll.functions.parsing import parse_decimal_double, parse_invoice_time, parse_truncated_int
from tillroll.functions.times import hours_between
from tillroll.schema import BUSINESS_COLUMNS

_DAY_MICROS = 86_400 * 1_000_000


def raw_duplicate_report(raw: DataFrame) -> DataFrame:
    """Lines held by two or more rows (the eight business columns equal, NULL equal to NULL).

    copies counts the rows, arrivals the distinct ingested_at values among them.
    """
    return (
        raw.groupBy(*BUSINESS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("ingested_at").alias("arrivals"))
        .filter(F.col("copies") >= 2)
    )


def dedupe_redeliveries(raw: DataFrame) -> DataFrame:
    """Each distinct line once, with the earliest arrival among its copies."""
    return raw.groupBy(*BUSINESS_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))


def _delay_micros(raw: DataFrame):
    parsed = parse_invoice_time("InvoiceDate")
    return parsed, F.unix_micros("ingested_at") - F.unix_micros(parsed)


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per UTC arrival day: lines, late lines, undated lines and the largest delay in hours."""
    parsed, delay = _delay_micros(raw)
    return raw.groupBy(F.to_date("ingested_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > F.lit(_DAY_MICROS)).alias("late_lines"),
        F.count_if(parsed.isNull()).alias("undated_lines"),
        F.max(hours_between(F.col("ingested_at"), parsed)).alias("max_delay_hours"),
    )


def fanout_invoice_pairs(typed: DataFrame) -> DataFrame:
    """(InvoiceDate, CustomerID) pairs shared by two or more invoice numbers, which the invoice fill repeats."""
    dated = typed.filter(F.col("InvoiceDate").isNotNull() & F.col("CustomerID").isNotNull())
    per_invoice = dated.groupBy("InvoiceDate", "CustomerID", "InvoiceNo").agg(F.count(F.lit(1)).alias("_lines"))
    return (
        per_invoice.groupBy("InvoiceDate", "CustomerID")
        .agg(
            F.sort_array(F.collect_list("InvoiceNo")).alias("invoices"),
            F.count("InvoiceNo").alias("n_invoices"),
            F.sum("_lines").alias("lines"),
        )
        .filter(F.col("n_invoices") >= 2)
    )


QUARANTINE_RULES = (
    "bad_invoice_date",
    "bad_quantity",
    "bad_unit_price",
    "bad_customer_id",
    "missing_invoice_no",
    "missing_stock_code",
)


def with_reasons(raw: DataFrame) -> DataFrame:
    """Add reasons: the validation rules the row fails, in rule order (empty when it passes)."""
    failed = {
        "bad_invoice_date": F.col("InvoiceDate").isNotNull() & parse_invoice_time("InvoiceDate").isNull(),
        "bad_quantity": F.col("Quantity").isNotNull() & parse_truncated_int("Quantity").isNull(),
        "bad_unit_price": F.col("UnitPrice").isNotNull() & parse_decimal_double("UnitPrice").isNull(),
        "bad_customer_id": F.col("CustomerID").isNotNull() & parse_truncated_int("CustomerID").isNull(),
        "missing_invoice_no": F.col("InvoiceNo").isNull(),
        "missing_stock_code": F.col("StockCode").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(failed[r], F.lit(r)) for r in QUARANTINE_RULES]))
    return raw.withColumn("reasons", reasons)


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, quarantined rows with reasons)."""
    checked = with_reasons(raw)
    accepted = checked.filter(F.size("reasons") == 0).drop("reasons")
    quarantined = checked.filter(F.size("reasons") > 0)
    return accepted, quarantined


def _lowest_marks(runs: DataFrame) -> DataFrame:
    """(day, after, until, lowest): for lines that arrived after `after` and by `until`, the lowest mark of all runs that could read them.

    Marks are microseconds; a run that reads everything has the lowest there
    is. A period has a row for each of its days, so that a line finds it by
    its day; the first period reaches back without end and is found at its last day.
    """
    earlier = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    mark = F.unix_micros(F.max("high_water_mark").over(earlier))
    everything = F.lit(-(1 << 63))
    marks = runs.select("started_at", F.when(F.col("job") == "initial_setup", everything).otherwise(F.coalesce(mark, everything)).alias("mark"))
    steps = marks.groupBy("started_at").agg(F.min("mark").alias("mark"))
    later = Window.orderBy(F.desc("started_at")).rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.select(
        F.lag("started_at").over(Window.orderBy("started_at")).alias("after"),
        F.col("started_at").alias("until"),
        F.min("mark").over(later).alias("lowest"),
    )
    return _by_day(steps)


def _by_day(periods: DataFrame) -> DataFrame:
    """Each period (after, until] once for each of its days, named `day`, so that a line finds it by its day."""
    days = F.sequence(F.to_date(F.coalesce("after", "until")), F.to_date("until"))
    return periods.select(F.explode(days).alias("day"), "*")


def _in_period(lines: DataFrame, periods: DataFrame, how: str) -> DataFrame:
    """Join lines with the period (see `_by_day`) in which they arrived; the first one reaches back without end."""
    first_day = periods.agg(F.min("day")).scalar()
    arrived = lines.withColumn("_day", F.greatest(F.to_date("ingested_at"), first_day))
    inside = (F.col("ingested_at") <= F.col("until")) & (F.col("after").isNull() | (F.col("ingested_at") > F.col("after")))
    return arrived.join(periods, (F.col("_day") == F.col("day")) & inside, how)


def missed_by_refresh(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw lines that no successful run has read and the next refresh will not read, with the reason 'late' or 'undated'.

    A refresh reads lines dated after the largest mark of the runs before it,
    an initial setup reads all, and neither reads lines that arrived after its
    start. Of the runs that started after a line arrived, the one with the
    lowest mark decides, and that mark is looked up by arrival time. Repeated
    lines stay repeated; without a successful run that left a mark nothing is missed.
    """
    done = runs.filter(F.col("status") == "succeeded")
    last = done.agg(F.unix_micros(F.max("high_water_mark"))).scalar()
    steps = _lowest_marks(done)
    dated = F.unix_micros(parse_invoice_time("InvoiceDate"))
    lines = raw.withColumn("_dated", dated).filter((last.isNotNull()) & (F.col("_dated").isNull() | (F.col("_dated") <= last)))
    looked_up = _in_period(lines, steps, "left")
    read = (F.col("lowest") == -(1 << 63)) | (F.col("_dated") > F.col("lowest"))
    missed = looked_up.filter(~F.coalesce(read, F.lit(False)))
    return missed.select(*raw.columns, F.when(F.col("_dated").isNull(), "undated").otherwise("late").alias("reason"))


def revenue_as_known(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, sale_month, lines, revenue, change): each month's figures as every successful run knew them.

    A run knows the lines that arrived by its start, whichever run read them;
    lines without a readable time are left out. Each line is counted once, at the
    first run that knows it, and running totals over the runs give the rest.
    `change` is against the run before.
    """
    order = Window.orderBy("started_at", "run_id")
    numbered = runs.filter(F.col("status") == "succeeded").select("run_id", "started_at", F.row_number().over(order).alias("place"))
    starts = numbered.groupBy(F.col("started_at").alias("until")).agg(F.min("place").alias("first"))
    periods = _by_day(starts.withColumn("after", F.lag("until").over(Window.orderBy("until"))))
    sold = raw.select(
        "ingested_at",
        F.date_format(parse_invoice_time("InvoiceDate"), "yyyy-MM").alias("sale_month"),
        (parse_truncated_int("Quantity") * parse_decimal_double("UnitPrice")).alias("amount"),
    )
    new = _in_period(sold.filter(F.col("sale_month").isNotNull()), periods, "inner").groupBy("sale_month", "first").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(exact_sum("amount"), F.lit(0)).alias("change")
    )
    by_month = Window.partitionBy("sale_month").orderBy("first")
    totals = new.select(
        "sale_month",
        "first",
        "change",
        F.sum("lines").over(by_month).alias("lines"),
        F.sum("change").over(by_month).alias("revenue"),
        F.lead("first").over(by_month).alias("next"),
    )
    last = F.coalesce(F.col("next") - 1, numbered.agg(F.max("place")).scalar())
    known = totals.withColumn("place", F.explode(F.sequence("first", last)))
    return known.join(numbered, "place").select(
        "run_id",
        "sale_month",
        "lines",
        F.col("revenue").cast("double").alias("revenue"),
        F.when(F.col("place") == F.col("first"), F.col("change").cast("double")).otherwise(0.0).alias("change"),
    )


def profile_raw_lines(raw: DataFrame) -> DataFrame:
    """One row per business column: missing, blank, unreadable and distinct values, the longest and the most frequent.

    The lines are reduced to one row per column and value first, and every
    figure is taken from those. Unreadable values are those that typing turns
    into NULL. Among equally frequent values the smallest is named; an empty
    table gives a row of zeros for each column.
    """
    counts = raw.unpivot([], BUSINESS_COLUMNS, "column_name", "value").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    columns = F.explode(F.array(*map(F.lit, BUSINESS_COLUMNS))).alias("column_name")
    none = raw.sparkSession.range(1).select(columns, F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    value, n = F.col("value"), F.col("n")
    parsers = {"InvoiceDate": parse_invoice_time, "Quantity": parse_truncated_int, "UnitPrice": parse_decimal_double, "CustomerID": parse_truncated_int}
    unreadable = F.lit(False)
    for name, parse in parsers.items():
        unreadable = unreadable | ((F.col("column_name") == name) & value.isNotNull() & parse(value).isNull())
    lines_where = lambda test: F.sum(F.when(test, n).otherwise(0))
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("fewer"), value.alias("value"))))
    figures = counts.unionByName(none).groupBy("column_name").agg(
        lines_where(value.isNull()).alias("nulls"),
        lines_where(F.trim(value) == "").alias("blanks"),
        lines_where(unreadable).alias("unreadable"),
        F.count("value").alias("distinct_values"),
        F.max(F.char_length(value)).alias("max_length"),
        top.alias("top"),
    )
    return figures.select(
        "column_name", "nulls", "blanks", "unreadable", "distinct_values", "max_length",
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.fewer"), F.lit(0)).alias("top_lines"),
    )
