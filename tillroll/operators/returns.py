"""Returns analysis: pair sale lines with correction lines and build the sales facts.

The default pairing reproduces the published models: a many-to-many full
outer join on customer, stock code, country and amount, where any unpaired
line is labelled 'no_match' / 'unmatched_return'. The one-to-one pairing and
the line-grain sales fact implement what the documentation describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import ANONYMOUS_CUSTOMER
from tillroll.operators.sequence import running_total_within

STAGED_COLUMNS = [
    "InvoiceNo",
    "InvoiceDate",
    "CustomerID",
    "Country",
    "Quantity",
    "UnitPrice",
    "StockCode",
    "Description",
    "IsCorrection",
    "SalesDate",
    "SalesTime",
    "SalesAmount",
    "SalesMonth",
    "SalesDayOfWeek",
]
SALE_LINE_COLUMNS = [
    "InvoiceNo",
    "InvoiceDate",
    "CustomerID",
    "Country",
    "Quantity",
    "UnitPrice",
    "StockCode",
    "Description",
    "SalesAmount",
    "SalesDate",
    "SalesTime",
    "SalesMonth",
    "SalesDayOfWeek",
]
MATCH_COLUMNS = [
    "original_invoice",
    "return_invoice",
    "CustomerID",
    "Country",
    "StockCode",
    "Description",
    "original_quantity",
    "returned_quantity",
    "original_amount",
    "return_amount",
    "match_type",
]
FACT_COLUMNS = [
    "transaction_id",
    "CustomerID",
    "Country",
    "StockCode",
    "Description",
    "original_quantity",
    "returned_quantity",
    "original_amount",
    "return_amount",
    "match_type",
    "transaction_status",
]


# How many copies of a row one task makes before it takes the next piece.
REPEATS_AT_ONCE = 10_000
# Parts into which the sales are dealt before they meet the returns, which are few and go to every part.
SALE_PARTS = 16


def stg_invoices(cleaned: DataFrame) -> DataFrame:
    """Identified customers' merchandise lines, in the 14-column staged layout."""
    return cleaned.filter(
        (F.col("CustomerID") != F.lit(ANONYMOUS_CUSTOMER)) & ~F.col("isSpecialCode")
    ).select(*STAGED_COLUMNS)


def stg_invoices_query(source: str) -> str:
    """SQL for the same lines of `source`, a table's name or a Parquet folder as SQL names it."""
    columns = ", ".join(STAGED_COLUMNS)
    return f"SELECT {columns} FROM {source} WHERE CustomerID <> {ANONYMOUS_CUSTOMER} AND NOT isSpecialCode"


def _sides(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    sales = staged.filter(~F.col("IsCorrection")).select(
        F.lit(True).alias("s_present"),
        *[F.col(c).alias(f"s_{c}") for c in STAGED_COLUMNS],
    )
    returns = staged.filter(F.col("IsCorrection")).select(
        F.lit(True).alias("r_present"),
        *[F.col(c).alias(f"r_{c}") for c in STAGED_COLUMNS],
    )
    return sales, returns


def _match_row(match_type: Column) -> list[Column]:
    return [
        F.col("s_InvoiceNo").alias("original_invoice"),
        F.col("r_InvoiceNo").alias("return_invoice"),
        F.coalesce("s_CustomerID", "r_CustomerID").alias("CustomerID"),
        F.coalesce("s_Country", "r_Country").alias("Country"),
        F.coalesce("s_StockCode", "r_StockCode").alias("StockCode"),
        F.coalesce("s_Description", "r_Description").alias("Description"),
        F.col("s_Quantity").alias("original_quantity"),
        F.col("r_Quantity").alias("returned_quantity"),
        F.col("s_SalesAmount").alias("original_amount"),
        F.col("r_SalesAmount").alias("return_amount"),
        match_type.alias("match_type"),
    ]


def match_returns(staged: DataFrame) -> DataFrame:
    """Many-to-many pairs of sales and returns with equal customer, code, country and |amount|, plus lone lines.

    Amounts compare exactly as doubles and NULLs never match. A left join and an
    anti join, unlike one full outer join, can be split where a key is frequent.
    Many sales and returns of one key make far more pairs than lines, so its
    sales are dealt to several tasks.
    """
    sales, returns = _sides(staged)
    cond = (
        (F.col("s_CustomerID") == F.col("r_CustomerID"))
        & (F.col("s_StockCode") == F.col("r_StockCode"))
        & (F.col("s_Country") == F.col("r_Country"))
        & (F.col("s_SalesAmount") == F.abs(F.col("r_SalesAmount")))
    )
    dealt = sales.withColumn("s_part", F.pmod(F.xxhash64(*sales.columns), F.lit(SALE_PARTS)))
    everywhere = returns.withColumn("r_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALE_PARTS - 1).cast("long"))))
    with_returns = dealt.join(everywhere, cond & (F.col("s_part") == F.col("r_part")), "left")
    lone_returns = returns.join(sales, cond, "left_anti")
    joined = with_returns.unionByName(lone_returns, allowMissingColumns=True)
    paired = F.col("s_present").isNotNull() & F.col("r_present").isNotNull()
    return joined.select(*_match_row(F.when(paired, F.lit("exact_match")).otherwise(F.lit("no_match"))))


def returns_fact(matches: DataFrame) -> DataFrame:
    """transaction_id and transaction_status for each row: a pair is a matched return, every lone line is unmatched."""
    status = F.when(F.col("match_type") == "exact_match", F.lit("matched_return")).otherwise(F.lit("unmatched_return"))
    return matches.select(
        F.coalesce("original_invoice", "return_invoice").alias("transaction_id"),
        *FACT_COLUMNS[1:10],
        status.alias("transaction_status"),
    )


def fct_returns_analysis(cleaned: DataFrame) -> DataFrame:
    """The returns fact over the staged lines of the cleaned table."""
    return returns_fact(match_returns(stg_invoices(cleaned)))


def matched_rows(staged: DataFrame) -> DataFrame:
    """(transaction_id, transaction_status, rows): how many matched rows the returns fact has for each invoice.

    Returns that match the same sales are counted before they meet a sale, so
    nothing is multiplied, however often one customer buys and returns an item.
    """
    sales, returns = _sides(staged)
    keys = ["CustomerID", "StockCode", "Country"]
    sold = sales.select(F.col("s_InvoiceNo").alias("transaction_id"), *[F.col(f"s_{k}").alias(k) for k in keys], F.col("s_SalesAmount").alias("amount"))
    sold = sold.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id", *keys, "amount").agg(F.count(F.lit(1)).alias("sold"))
    back = returns.select(*[F.col(f"r_{k}").alias(k) for k in keys], F.abs("r_SalesAmount").alias("amount"))
    back = back.groupBy(*keys, "amount").agg(F.count(F.lit(1)).alias("back"))
    pairs = sold.join(back, [*keys, "amount"]).groupBy("transaction_id").agg(F.sum(F.col("sold") * F.col("back")).alias("rows"))
    return pairs.select("transaction_id", F.lit("matched_return").alias("transaction_status"), "rows")


def kept_rows(fact: DataFrame) -> DataFrame:
    """(transaction_id, transaction_status, rows) of the rows of a returns fact that are not marked 'unmatched_return'."""
    kept = fact.filter(F.col("transaction_status") != "unmatched_return")
    return kept.groupBy("transaction_id", "transaction_status").agg(F.count(F.lit(1)).alias("rows"))


def counted_sales_fact(staged: DataFrame, kept: DataFrame) -> DataFrame:
    """The sales fact with each of its lines once and, in `rows`, how many times the fact repeats it.

    `kept` counts the kept rows of the returns fact of the same staged lines by
    invoice (see `matched_rows` and `kept_rows`). A sale line without an invoice
    number appears once with a NULL status.
    """
    sales = staged.filter(~F.col("IsCorrection")).select(*SALE_LINE_COLUMNS)
    returned = sales.join(kept, F.col("InvoiceNo") == F.col("transaction_id"))
    returned = returned.select(*SALE_LINE_COLUMNS, F.lit(True).alias("is_return_processed"), "transaction_status", "rows")
    nothing = F.lit(None).cast("string").alias("transaction_status")
    unknown = sales.filter(F.col("InvoiceNo").isNull())
    return returned.unionByName(unknown.select("*", F.lit(False).alias("is_return_processed"), nothing, F.lit(1).cast("long").alias("rows")))


def repeated_rows(counted: DataFrame) -> DataFrame:
    """Each row as often as its column `rows` says.

    Long repeats are cut into pieces and dealt to all tasks before they are
    written out, as one invoice can hold most of the result.
    """
    columns = [c for c in counted.columns if c != "rows"]
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1, F.lit(REPEATS_AT_ONCE).cast("long")))
    pieces = counted.select(*columns, "rows", starts.alias("_start"))
    pieces = pieces.select(*columns, F.least(F.lit(REPEATS_AT_ONCE), F.col("rows") - F.col("_start")).cast("int").alias("_times"))
    # A stated number of partitions stays: by their size before the repeats, Spark would join them into a few.
    dealt = pieces.repartition(int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return dealt.select(*columns, F.explode(F.array_repeat(F.lit(True), F.col("_times"))).alias("_copy")).drop("_copy")


def clean_sales_fact(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Sale lines joined to the returns fact by invoice, keeping facts not marked 'unmatched_return'.

    `fact` is the returns fact of the same staged lines, so every invoice of a
    sale has a row there. A sale line appears once per kept fact row of its
    invoice, and once with a NULL status when it has no invoice number.
    """
    return repeated_rows(counted_sales_fact(staged, kept_rows(fact)))


def fct_clean_sales(cleaned: DataFrame) -> DataFrame:
    """The sales fact over the staged lines of the cleaned table."""
    staged = stg_invoices(cleaned)
    return repeated_rows(counted_sales_fact(staged, matched_rows(staged)))


def sales_region(sales_fact: DataFrame, rows: str | None = None) -> DataFrame:
    """Rows of the sales fact with an invoice number, per country (rows, not distinct invoices).

    `rows` names the column that says how often each row counts, as in `counted_sales_fact`.
    """
    numbered = F.col("InvoiceNo").isNotNull()
    total = F.sum(F.when(numbered, F.col(rows)).otherwise(0)) if rows else F.count_if(numbered)
    return sales_fact.groupBy("Country").agg(total.alias("total_invoices"))


# ---------------------------------------------------------------- one-to-one pairing

_ORDER = ["InvoiceDate", "InvoiceNo", "Quantity", "UnitPrice", "Description", "SalesTime"]
ROUND_ONE = ["CustomerID", "StockCode", "Country", "amount"]
ROUND_TWO = ["StockCode", "amount"]


def _keyed_sides(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    sales, returns = _sides(staged)
    return (
        sales.withColumn("s_amount", F.col("s_SalesAmount")),
        returns.withColumn("r_amount", F.abs(F.col("r_SalesAmount"))),
    )


def _number(side: DataFrame, prefix: str, keys: list[str], name: str) -> DataFrame:
    """Number the lines 1, 2, ... within each key group by time, invoice and the remaining columns.

    Groups are numbered day by day (tillroll.operators.sequence), so a
    best-selling item at its list price never sorts in a single task.
    """
    order = [F.col(f"{prefix}_{c}").asc_nulls_first() for c in _ORDER + STAGED_COLUMNS]
    day = F.to_date(F.col(f"{prefix}_InvoiceDate"))
    numbered = running_total_within(side, [f"{prefix}_{k}" for k in keys], day, order, F.lit(1), name)
    return numbered.withColumn(name, F.col(name).cast("int"))


def _pair_round(sales: DataFrame, returns: DataFrame, keys: list[str], tag: str) -> tuple[DataFrame, DataFrame]:
    """Number both sides within each key group; the i-th sale pairs with the i-th return.

    A line is paired exactly when its number does not exceed the other side's
    count in its group, so each side learns its leftovers from a per-group
    count instead of an anti-join. Lines with a NULL key never pair and
    sales in groups without returns are not numbered.
    """
    s_keys = [f"s_{k}" for k in keys]
    r_keys = [f"r_{k}" for k in keys]
    r_valid = F.lit(True)
    for k in r_keys:
        r_valid = r_valid & F.col(k).isNotNull()
    r_counts = returns.filter(r_valid).groupBy(*r_keys).agg(F.count(F.lit(1)).alias(f"r_n{tag}"))
    s_counts = sales.groupBy(*s_keys).agg(F.count(F.lit(1)).alias(f"s_n{tag}"))
    s_joined = sales.join(r_counts.select(*[F.col(r).alias(s) for r, s in zip(r_keys, s_keys)], f"r_n{tag}"), s_keys, "left")
    r_joined = returns.join(s_counts.select(*[F.col(s).alias(r) for s, r in zip(s_keys, r_keys)], f"s_n{tag}"), r_keys, "left")
    s_candidates = _number(s_joined.filter(F.col(f"r_n{tag}").isNotNull()), "s", keys, f"s_rn{tag}")
    r_candidates = _number(r_joined.filter(F.col(f"s_n{tag}").isNotNull()), "r", keys, f"r_rn{tag}")
    s_out = s_candidates.unionByName(
        s_joined.filter(F.col(f"r_n{tag}").isNull()).withColumn(f"s_rn{tag}", F.lit(None).cast("int"))
    ).withColumn(f"s_paired{tag}", F.coalesce(F.col(f"s_rn{tag}") <= F.col(f"r_n{tag}"), F.lit(False)))
    r_out = r_candidates.unionByName(
        r_joined.filter(F.col(f"s_n{tag}").isNull()).withColumn(f"r_rn{tag}", F.lit(None).cast("int"))
    ).withColumn(f"r_paired{tag}", F.coalesce(F.col(f"r_rn{tag}") <= F.col(f"s_n{tag}"), F.lit(False)))
    return s_out, r_out


def _rounds(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales and returns with their pairing: round one on customer, code, country and amount, round two on code and amount."""
    sales, returns = _keyed_sides(staged)
    s1, r1 = _pair_round(sales, returns, ROUND_ONE, "1")
    s_left, r_left = s1.filter(~F.col("s_paired1")), r1.filter(~F.col("r_paired1"))
    s2, r2 = _pair_round(s_left, r_left, ROUND_TWO, "2")
    sales_out = s1.filter(F.col("s_paired1")).unionByName(s2, allowMissingColumns=True)
    returns_out = r1.filter(F.col("r_paired1")).unionByName(r2, allowMissingColumns=True)
    return sales_out, returns_out


def match_returns_one_to_one(staged: DataFrame) -> DataFrame:
    """Returns fact where each return takes back at most one sale line.

    Round one pairs within (customer, code, country, amount), round two pairs
    the leftovers within (code, amount). Lines are numbered by time, invoice
    and the remaining columns, and the i-th sale pairs with the i-th return.
    Leftover sales are 'valid_sale'; a leftover return is 'orphan_return' when
    the customer never bought the code, else 'unmatched_return'.
    """
    sales, returns = _rounds(staged)
    first = sales.filter(F.col("s_paired1")).join(
        returns.filter(F.col("r_paired1")),
        [F.col(f"s_{k}") == F.col(f"r_{k}") for k in ROUND_ONE] + [F.col("s_rn1") == F.col("r_rn1")],
    )
    second = sales.filter(F.col("s_paired2")).join(
        returns.filter(F.col("r_paired2")),
        [F.col(f"s_{k}") == F.col(f"r_{k}") for k in ROUND_TWO] + [F.col("s_rn2") == F.col("r_rn2")],
    )
    typed = [(f.name, f.dataType.simpleString()) for f in staged.schema.fields if f.name in STAGED_COLUMNS]
    empty_r = [F.lit(None).cast(t).alias(f"r_{c}") for c, t in typed]
    empty_s = [F.lit(None).cast(t).alias(f"s_{c}") for c, t in typed]
    sales_rest = sales.filter(~F.col("s_paired1") & ~F.coalesce(F.col("s_paired2"), F.lit(False)))
    returns_rest = returns.filter(~F.col("r_paired1") & ~F.coalesce(F.col("r_paired2"), F.lit(False)))
    bought = (
        staged.filter(~F.col("IsCorrection"))
        .select(F.col("CustomerID").alias("b_customer"), F.col("StockCode").alias("b_code"))
        .distinct()
        .withColumn("b_bought", F.lit(True))
    )
    orphan_check = returns_rest.join(
        bought,
        (F.col("r_CustomerID") == F.col("b_customer")) & (F.col("r_StockCode") == F.col("b_code")),
        "left",
    )
    rows = (
        first.select(*_match_row(F.lit("exact_match")), F.lit("matched_return").alias("transaction_status"))
        .unionByName(
            second.select(*_match_row(F.lit("item_match")), F.lit("matched_return").alias("transaction_status"))
        )
        .unionByName(
            sales_rest.select(*[F.col(f"s_{c}") for c, _ in typed], *empty_r).select(
                *_match_row(F.lit("no_match")), F.lit("valid_sale").alias("transaction_status")
            )
        )
        .unionByName(
            orphan_check.select(
                F.when(F.col("b_bought"), F.lit("unmatched_return")).otherwise(F.lit("orphan_return")).alias("_status"),
                *empty_s,
                *[F.col(f"r_{c}") for c, _ in typed],
            ).select(*_match_row(F.lit("no_match")), F.col("_status").alias("transaction_status"))
        )
    )
    return rows.select(
        F.coalesce("original_invoice", "return_invoice").alias("transaction_id"),
        *FACT_COLUMNS[1:],
    )


def line_grain_sales_fact(staged: DataFrame) -> DataFrame:
    """Every staged sale line exactly once, 'matched_return' when the one-to-one pairing took it back.

    Whether a sale was paired follows from its numbers and the per-group
    return counts, so no line is joined back to the pairs.
    """
    sales, _ = _rounds(staged)
    paired = F.col("s_paired1") | F.coalesce(F.col("s_paired2"), F.lit(False))
    status = F.when(paired, F.lit("matched_return")).otherwise(F.lit("valid_sale"))
    return sales.select(
        *[F.col(f"s_{c}").alias(c) for c in SALE_LINE_COLUMNS],
        paired.alias("is_return_processed"),
        status.alias("transaction_status"),
    )


def allocate_returned_units(staged: DataFrame) -> DataFrame:
    """(CustomerID, StockCode, return_invoice, sale_invoice, units): which purchase each returned unit came from.

    A customer's lines of one code are taken in order of time, sales before
    returns at equal times, then by invoice number. A return takes back the
    oldest units that are still out; units beyond those have no sale_invoice.
    Lines without a code or with a quantity of the wrong sign are ignored.

    The units that are out are a running balance that never falls below zero:
    the running total less its lowest value so far. The n-th unit taken back is
    then the n-th unit sold, so sales and returns are laid along one line of
    units, and every stretch between two ends belongs to the next sale and the
    next return that end there or later. No sale meets a return in a join.
    """
    key = ["CustomerID", "StockCode"]
    sale = ~F.col("IsCorrection")
    moved = staged.filter(F.col("StockCode").isNotNull() & F.when(sale, F.col("Quantity") > 0).otherwise(F.col("Quantity") < 0))
    lines = moved.groupBy(*key, "InvoiceDate", "IsCorrection", "InvoiceNo").agg(F.sum("Quantity").alias("change"))
    order = Window.partitionBy(*key).orderBy("InvoiceDate", "IsCorrection", "InvoiceNo")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    sold = F.sum(F.when(sale, F.col("change")).otherwise(0)).over(so_far)
    totals = lines.withColumn("total", F.sum("change").over(so_far)).withColumn("sold", sold)
    out = F.col("total") - F.least(F.lit(0), F.min("total").over(so_far))
    taken = totals.withColumn("taken", F.col("sold") - out)
    taken = taken.withColumn("own_taken", F.col("taken") - F.lag("taken", 1, 0).over(order))

    # Ends of sales and of what returns took on one line of units (known), and of what they did not find on another.
    end = lambda known, at, sold_by, returned_by: F.struct(
        F.lit(known).alias("known"), at.alias("end"), sold_by.alias("sale_invoice"), returned_by.alias("return_invoice")
    )
    number, nothing = F.col("InvoiceNo"), F.lit(None).cast("string")
    beyond = F.col("sold") - F.col("total") - F.col("taken")
    ends = F.array(
        F.when(sale, end(True, F.col("sold"), number, nothing)),
        F.when(~sale & (F.col("own_taken") > 0), end(True, F.col("taken"), nothing, number)),
        F.when(~sale & (-F.col("change") > F.col("own_taken")), end(False, beyond, nothing, number)),
    )
    marks = taken.select(*key, F.explode(F.array_compact(ends)).alias("m")).select(*key, "m.*")
    marks = marks.groupBy(*key, "known", "end").agg(F.max("sale_invoice").alias("sale_invoice"), F.max("return_invoice").alias("return_invoice"))
    backwards = Window.partitionBy(*key, "known").orderBy(F.desc("end"))
    here_or_later = backwards.rowsBetween(Window.unboundedPreceding, 0)
    stretches = marks.select(
        *key,
        F.last("return_invoice", ignorenulls=True).over(here_or_later).alias("return_invoice"),
        F.last("sale_invoice", ignorenulls=True).over(here_or_later).alias("sale_invoice"),
        (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("units"),
    )
    taken_back = stretches.filter(F.col("return_invoice").isNotNull())
    return taken_back.groupBy(*key, "return_invoice", "sale_invoice").agg(F.sum("units").alias("units"))
