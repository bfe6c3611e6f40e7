"""Cleaning stage: type raw lines, fill missing values from peer lines, repair descriptions.

The steps run in a fixed order and each reads the previous one's output:
cast_types, flag_special_codes, fill_customer_id, fill_country,
fill_invoice_date, fill_unit_price, repair_descriptions, fill_description,
fill_invoice_no, flag_corrections. The order changes the result (an anonymous
line's country, for example, is filled after its customer became -1).

Peer fills share one shape: keep a non-NULL value, else take the smallest
non-NULL value among lines with the same non-NULL key, else a sentinel. The
donor values come from a partial (map-side combined) aggregation keyed by the
fill key, joined back to the lines; a NULL key matches no donor. Keys can be
hot (all anonymous lines share customer -1), so no window is ever placed on a
fill key, and only lines that lack a value gather at their key: the others are
dealt evenly to all tasks (see `_with_donors`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import (
    ANONYMOUS_CUSTOMER,
    CAME_CODED_AS,
    SPECIAL_STOCK_CODES,
    UNKNOWN_INVOICE,
    UNKNOWN_PRICE,
    UNKNOWN_TEXT,
    UNKNOWN_TIME,
)
from tillroll.functions.money import exact_sum
from tillroll.functions.parsing import parse_decimal_double, parse_invoice_time, parse_truncated_int
from tillroll.functions.text import all_ascii_digits, ascii_digits, contains_any_term, read_terms, whole_word_pattern
from tillroll.functions.times import utc_timestamp
from tillroll.schema import TYPED_LINES

# Numbers by which lines of one key are dealt to different tasks.
PLACES = 1024
# Parts into which the undated lines are dealt before they meet the undated invoices.
UNDATED_PARTS = 64

TYPED_COLUMNS = [f.name for f in TYPED_LINES.fields]
FLAGGED_COLUMNS = TYPED_COLUMNS + ["isSpecialCode"]
CLEAN_COLUMNS = FLAGGED_COLUMNS + ["IsCorrection"]


# ---------------------------------------------------------------- typing


def cast_types(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the raw string columns; bad values become NULL, nothing fails.

    InvoiceDate must be exactly 'yyyy-MM-dd HH:mm:ss'; Quantity and CustomerID
    are decimal strings truncated toward zero ('17850.0' -> 17850); UnitPrice is a
    plain decimal ('2,55' -> NULL). Other columns (ingested_at) are dropped
    unless named in `keep`.
    """
    return raw.select(
        "InvoiceNo",
        "StockCode",
        "Description",
        parse_truncated_int("Quantity").alias("Quantity"),
        parse_invoice_time("InvoiceDate").alias("InvoiceDate"),
        parse_decimal_double("UnitPrice").alias("UnitPrice"),
        parse_truncated_int("CustomerID").alias("CustomerID"),
        "Country",
        *keep,
    )


def flag_special_codes(lines: DataFrame, codes: tuple[str, ...] = SPECIAL_STOCK_CODES) -> DataFrame:
    """isSpecialCode: the stock code is exactly one of the non-merchandise codes (NULL -> false)."""
    return lines.withColumn("isSpecialCode", F.coalesce(F.col("StockCode").isin(*codes), F.lit(False)))


def flag_corrections(lines: DataFrame) -> DataFrame:
    """IsCorrection: the invoice number starts with an upper-case 'C' (NULL -> false)."""
    return lines.withColumn("IsCorrection", F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False)))


# ---------------------------------------------------------------- peer fills


def peer_donors(source: DataFrame, key: str, targets: list[str]) -> DataFrame:
    """Per non-NULL key: the smallest non-NULL value of each target column (a map-side combined aggregate)."""
    return (
        source.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[F.min(target).alias(f"_donor_{target}") for target in targets])
    )


def _dealt(lines: DataFrame, parts: int) -> Column:
    """A number from 0 to `parts` - 1 that depends on the whole line."""
    return F.pmod(F.xxhash64(*lines.columns), F.lit(parts)).cast("int")


def _with_donors(lines: DataFrame, keys: list[str], donors: DataFrame, needed: Column) -> DataFrame:
    """All lines, those for which `needed` holds beside the donor of their keys.

    Donors are at place 0. Other lines get some place from 1 on, so they match
    nothing and do not gather in one task, however many share a key.
    """
    place = F.when(needed, F.lit(0)).otherwise(_dealt(lines, PLACES) + 1)
    # Exploded, as Spark would drop a constant from the join's keys.
    placed = donors.withColumn("_place", F.explode(F.array(F.lit(0))))
    return lines.withColumn("_place", place).join(placed, [*keys, "_place"], "left").drop("_place")


def fill_with_donors(lines: DataFrame, key: str, donors: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill NULL target columns from a donor table keyed by `key` (see `peer_donors`), else the default."""
    lacking = reduce(or_, [F.col(c).isNull() for c in defaults])
    filled = _with_donors(lines, [key], donors, lacking)
    return filled.select(
        *[
            F.coalesce(F.col(c), F.col(f"_donor_{c}"), defaults[c]).alias(c) if c in defaults else F.col(c)
            for c in lines.columns
        ]
    )


def fill_from_peers(
    lines: DataFrame,
    key: str,
    defaults: Mapping[str, Column],
    donors_from: DataFrame | None = None,
) -> DataFrame:
    """Fill NULLs of each target column from the smallest non-NULL value among lines with the same key.

    `defaults` maps each target column to the value used when no donor exists.
    `donors_from` may supply a frame holding the same key and target values as
    `lines` (for example the typed scan, before joins that leave those columns
    unchanged); it defaults to `lines` itself. Row count and all other columns
    are unchanged, and non-NULL values never change.
    """
    source = lines if donors_from is None else donors_from
    return fill_with_donors(lines, key, peer_donors(source, key, list(defaults)), defaults)


def fill_customer_id(lines: DataFrame, donors_from: DataFrame | None = None) -> DataFrame:
    """CustomerID from another line of the same invoice, else anonymous (-1)."""
    return fill_from_peers(lines, "InvoiceNo", {"CustomerID": F.lit(ANONYMOUS_CUSTOMER)}, donors_from)


def fill_country(lines: DataFrame, donors_from: DataFrame | None = None) -> DataFrame:
    """Country from another line of the same customer (-1 is one group), else 'Unknown'."""
    return fill_from_peers(lines, "CustomerID", {"Country": F.lit(UNKNOWN_TEXT)}, donors_from)


def fill_invoice_date(lines: DataFrame, donors_from: DataFrame | None = None) -> DataFrame:
    """InvoiceDate from the earliest time of the same invoice, else the year-2227 sentinel."""
    return fill_from_peers(lines, "InvoiceNo", {"InvoiceDate": utc_timestamp(UNKNOWN_TIME)}, donors_from)


def fill_unit_price(lines: DataFrame, donors_from: DataFrame | None = None) -> DataFrame:
    """UnitPrice from the smallest price of lines with the identical raw description, else 0.0."""
    return fill_from_peers(lines, "Description", {"UnitPrice": F.lit(UNKNOWN_PRICE)}, donors_from)


def fill_description(lines: DataFrame, donors_from: DataFrame | None = None) -> DataFrame:
    """Description from the smallest description of the same stock code, else 'Unknown'."""
    return fill_from_peers(lines, "StockCode", {"Description": F.lit(UNKNOWN_TEXT)}, donors_from)


# ---------------------------------------------------------------- descriptions


def note_test(terms: DataFrame, whole_words: bool = False) -> Callable[[Column], Column]:
    """The test whether a description is a note or a bare number instead of a product name; NULL for NULL.

    A description is a note when its lower-case form contains a term of the
    vocabulary (inside words too, unless `whole_words`), and a bare number when
    it is only ASCII digits. The vocabulary is read once, when this is called.
    """
    words = read_terms(terms)
    pattern = whole_word_pattern(words) if whole_words else None

    def is_note(description: Column) -> Column:
        low = F.lower(description)
        return all_ascii_digits(description) | (low.rlike(pattern) if pattern else contains_any_term(low, words))

    return is_note


def _note_test_once(is_note: Callable[[Column], Column], lines: str) -> Callable[[Column], Column]:
    """The same test for grouped descriptions, which have their number of lines in the column `lines`.

    The test searches for every term, so it must run once for each description.
    Spark drops a grouping that nothing needs below a minimum, and would then
    test every line; a test that reads the count needs the grouping.
    """
    return lambda description: F.when(F.col(lines) > 0, is_note(description))


def classify_descriptions(lines: DataFrame, terms: DataFrame, whole_words: bool = False) -> DataFrame:
    """Add is_problem (see `note_test`)."""
    return lines.withColumn("is_problem", note_test(terms, whole_words)(F.col("Description")))


def extract_stock_code(lines: DataFrame) -> DataFrame:
    """Add extracted_code: every ASCII digit of the description, in order ('' when none)."""
    return lines.withColumn("extracted_code", ascii_digits(F.col("Description")))


def description_catalogue(lines: DataFrame, is_problem: Column) -> DataFrame:
    """One description per stock code, a product name before a note: min(is_problem, Description).

    Lines with a NULL or all-digit description do not contribute.
    """
    d = F.col("Description")
    return (
        lines.filter(F.col("StockCode").isNotNull() & d.isNotNull() & ~all_ascii_digits(d))
        .select("StockCode", F.struct(is_problem.alias("p"), d.alias("d")).alias("entry"))
        .groupBy("StockCode")
        .agg(F.min("entry").alias("entry"))
        .select(F.col("StockCode").alias("_catalogue_code"), F.col("entry.d").alias("_catalogue_description"))
    )


def stock_code_catalogue(lines: DataFrame, terms: DataFrame, whole_words: bool = False) -> DataFrame:
    """(StockCode, Description, lines, is_problem, is_chosen): every spelling of every code, and the one that the repair takes.

    Lines without a code or description and those with a bare number play no
    part. Every code has one chosen spelling, also if all are notes.
    """
    d = F.col("Description")
    named = lines.filter(F.col("StockCode").isNotNull() & d.isNotNull() & ~all_ascii_digits(d))
    spellings = named.groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("lines"))
    noted = spellings.withColumn("is_problem", _note_test_once(note_test(terms, whole_words), "lines")(d))
    chosen = description_catalogue(noted, F.col("is_problem"))
    return noted.join(chosen, F.col("StockCode") == F.col("_catalogue_code")).select(
        "StockCode", "Description", "lines", "is_problem", (d == F.col("_catalogue_description")).alias("is_chosen")
    )


def repair_descriptions(
    lines: DataFrame,
    terms: DataFrame,
    catalogue_from: DataFrame | None = None,
    whole_words: bool = False,
    keep_null_descriptions: bool = False,
) -> DataFrame:
    """Keep product lines, recode note lines naming a known stock code, drop the rest.

    A problem line whose extracted digits equal a catalogue stock code takes that
    code, and the catalogue's description (or NULL when it reads 'came coded
    as', so that the description is refilled from the new code). Price and
    flags stay. NULL descriptions are dropped unless `keep_null_descriptions`.

    What becomes of a line depends on its description alone, so it is decided
    once per spelling. The spellings can be read from an earlier frame with the
    same stock codes, descriptions and known prices (`catalogue_from`), such as
    the typed scan. A missing price is filled as `fill_unit_price` does.
    """
    source = lines if catalogue_from is None else catalogue_from
    return _repair_by_spelling(lines, _spellings(source, terms, whole_words), keep_null_descriptions)


# ---------------------------------------------------------------- invoice numbers


def invoice_lookup(lines: DataFrame) -> DataFrame:
    """Per known invoice number, its (earliest InvoiceDate, then smallest CustomerID) pair."""
    return (
        lines.filter(F.col("InvoiceNo").isNotNull())
        .groupBy("InvoiceNo")
        .agg(F.min(F.struct("InvoiceDate", "CustomerID")).alias("pair"))
        .select(
            F.col("InvoiceNo").alias("_lookup_invoice"),
            F.col("pair.InvoiceDate").alias("_lookup_date"),
            F.col("pair.CustomerID").alias("_lookup_customer"),
        )
    )


def fill_invoice_no(lines: DataFrame, lookup_from: DataFrame | None = None) -> DataFrame:
    """Fill InvoiceNo from invoices with the same time and customer, repeating lines when several share both.

    Every line is paired with every lookup entry of equal (InvoiceDate,
    CustomerID): a line with k entries appears k times, keeping its own number
    when it has one. A line without entries appears once, with its own number or
    the unknown-invoice sentinel.

    All undated lines share one time, so each of a customer's meets each of its
    undated invoices. They are dealt to several parts, and every part has all
    undated invoices.
    """
    unknown = utc_timestamp(UNKNOWN_TIME)
    parts = F.when(F.col("_lookup_date") == unknown, F.sequence(F.lit(0), F.lit(UNDATED_PARTS - 1))).otherwise(F.array(F.lit(0)))
    lookup = invoice_lookup(lines if lookup_from is None else lookup_from).withColumn("_part", F.explode(parts))
    part = F.when(F.col("InvoiceDate") == unknown, _dealt(lines, UNDATED_PARTS)).otherwise(F.lit(0))
    joined = lines.withColumn("_line_part", part).join(
        lookup,
        (F.col("InvoiceDate") == F.col("_lookup_date"))
        & (F.col("CustomerID") == F.col("_lookup_customer"))
        & (F.col("_line_part") == F.col("_part")),
        "left",
    )
    return joined.select(
        *[
            F.coalesce(F.col("InvoiceNo"), F.col("_lookup_invoice"), F.lit(UNKNOWN_INVOICE)).alias(c)
            if c == "InvoiceNo"
            else F.col(c)
            for c in lines.columns
        ]
    )


def fill_invoice_no_without_fanout(lines: DataFrame, lookup_from: DataFrame | None = None) -> DataFrame:
    """Fill InvoiceNo with the smallest invoice number whose lookup pair equals the line's; rows are never repeated."""
    lookup = (
        invoice_lookup(lines if lookup_from is None else lookup_from)
        .groupBy(F.col("_lookup_date").alias("InvoiceDate"), F.col("_lookup_customer").alias("CustomerID"))
        .agg(F.min("_lookup_invoice").alias("_lookup_invoice"))
    )
    joined = _with_donors(lines, ["InvoiceDate", "CustomerID"], lookup, F.col("InvoiceNo").isNull())
    return joined.select(
        *[
            F.coalesce(F.col("InvoiceNo"), F.col("_lookup_invoice"), F.lit(UNKNOWN_INVOICE)).alias(c)
            if c == "InvoiceNo"
            else F.col(c)
            for c in lines.columns
        ]
    )


def fanout_impact_by_month(lines: DataFrame, lookup_from: DataFrame | None = None) -> DataFrame:
    """(sale_month, lines, added_lines, revenue, added_revenue): what `fill_invoice_no` adds by repeating lines.

    A line appears once for each invoice with its time and customer. So the
    added rows follow from two counts per time and customer, lines and
    invoices, and no line is repeated to count it.
    """
    key = ["InvoiceDate", "CustomerID"]
    amount = F.coalesce(exact_sum(F.col("Quantity") * F.col("UnitPrice")), F.lit(0)).cast("decimal(26,4)")
    totals = lines.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), amount.alias("amount"))
    lookup = invoice_lookup(lines if lookup_from is None else lookup_from)
    invoices = lookup.groupBy(F.col("_lookup_date").alias(key[0]), F.col("_lookup_customer").alias(key[1])).agg(F.count(F.lit(1)).alias("invoices"))
    more = F.greatest(F.coalesce("invoices", F.lit(1)) - 1, F.lit(0))
    counted = totals.join(invoices, key, "left").withColumn("more", more)
    return counted.groupBy(F.date_format("InvoiceDate", "yyyy-MM").alias("sale_month")).agg(
        F.sum("n").alias("lines"),
        F.sum(F.col("n") * F.col("more")).alias("added_lines"),
        F.sum("amount").cast("double").alias("revenue"),
        F.sum(F.col("amount") * F.col("more").cast("decimal(11,0)")).cast("double").alias("added_revenue"),
    )


# ---------------------------------------------------------------- the whole stage


def _invoice_defaults() -> dict[str, Column]:
    return {"CustomerID": F.lit(ANONYMOUS_CUSTOMER), "InvoiceDate": utc_timestamp(UNKNOWN_TIME)}


def _country_donors(marked: DataFrame, invoice_donors: DataFrame) -> DataFrame:
    """(CustomerID after the customer fill, Country) pairs, without joining the lines.

    Lines that have a customer keep it. Lines without one take their invoice's
    donor customer or -1; their countries are first reduced to the smallest per
    invoice number, so only one row per invoice meets the invoice donors.
    """
    known = marked.filter(F.col("CustomerID").isNotNull()).select("CustomerID", "Country")
    unknown = (
        marked.filter(F.col("CustomerID").isNull())
        .groupBy("InvoiceNo")
        .agg(F.min("Country").alias("Country"))
        .join(invoice_donors.select("InvoiceNo", "_donor_CustomerID"), "InvoiceNo", "left")
        .select(
            F.coalesce(F.col("_donor_CustomerID"), F.lit(ANONYMOUS_CUSTOMER)).alias("CustomerID"),
            "Country",
        )
    )
    return known.unionByName(unknown)


def _with_notes(lines: DataFrame, is_note: Callable[[Column], Column]) -> DataFrame:
    """Add _is_problem, whether the description is a note, and _code, its digits."""
    d = F.col("Description")
    return lines.withColumn("_is_problem", is_note(d)).withColumn("_code", ascii_digits(d))


def _description_donors(pairs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(StockCode, Description) donor pairs of the repaired lines, from the distinct pairs and the catalogue.

    Product lines keep their pair; recoded note lines carry their new code with
    the catalogue's description of that code (those reading 'came coded as'
    carry none). The note flag is used only inside aggregates, so Catalyst
    cannot push a filter on it below the distinct pairs onto the lines.
    """
    products = pairs.groupBy("StockCode").agg(
        F.min(F.when(~F.col("_is_problem"), F.col("Description"))).alias("Description")
    )
    recoding = F.col("_is_problem") & ~F.lower("Description").contains(CAME_CODED_AS)
    codes = (
        pairs.groupBy("_code")
        .agg(F.bool_or(recoding).alias("_recodes"))
        .filter(F.col("_recodes"))
        .select("_code")
    )
    recoded = codes.join(catalogue, F.col("_code") == F.col("_catalogue_code")).select(
        F.col("_catalogue_code").alias("StockCode"), F.col("_catalogue_description").alias("Description")
    )
    return products.unionByName(recoded)


def _spellings(typed: DataFrame, terms: DataFrame, whole_words: bool) -> DataFrame:
    """One row per description: all that the price fill, the repair and the description fill need to know of it.

    _price is the smallest known price; _stays whether its lines survive the
    repair; _new_code the stock code that its lines are moved to, if any;
    _new_description the catalogue's description of that code, NULL when the note
    reads 'came coded as'; _refill what the description fill puts there then.
    """
    is_note = note_test(terms, whole_words)
    counted = typed.groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("_lines"))
    pairs = _with_notes(counted, _note_test_once(is_note, "_lines"))
    catalogue = description_catalogue(pairs, F.col("_is_problem"))
    refills = peer_donors(_description_donors(pairs, catalogue), "StockCode", ["Description"])
    entries = catalogue.join(refills, F.col("_catalogue_code") == F.col("StockCode"), "left").drop("StockCode")
    prices = typed.filter(F.col("Description").isNotNull()).groupBy("Description").agg(F.min("UnitPrice").alias("_price"))
    noted = _with_notes(prices, is_note)
    named = F.when(F.col("_is_problem"), F.col("_code")) == F.col("_catalogue_code")
    coded_as = F.lower("Description").contains(CAME_CODED_AS)
    return noted.join(entries, named, "left").select(
        F.col("Description").alias("_spelling"),
        "_price",
        (~F.col("_is_problem") | F.col("_catalogue_code").isNotNull()).alias("_stays"),
        F.col("_catalogue_code").alias("_new_code"),
        F.when(~coded_as, F.col("_catalogue_description")).alias("_new_description"),
        F.coalesce("_donor_Description", F.lit(UNKNOWN_TEXT)).alias("_refill"),
    )


def _surviving(lines: DataFrame, spellings: DataFrame, keep_null: bool) -> DataFrame:
    """Lines that the repair keeps, beside the row of their spelling; NULL descriptions only if `keep_null`."""
    joined = lines.join(spellings, lines["Description"] == spellings["_spelling"], "left")
    return joined.filter(F.coalesce("_stays", F.lit(keep_null)))


def _repair_by_spelling(lines: DataFrame, spellings: DataFrame, keep_null: bool, refill: bool = False) -> DataFrame:
    """Fill prices, drop notes and move recoded lines to their new code, in one join on the description.

    With `refill`, a recoded line without a new description takes the one that the
    description fill finds for its new code.
    """
    new_description = F.coalesce("_new_description", "_refill") if refill else F.col("_new_description")
    changed = {
        "StockCode": F.coalesce("_new_code", "StockCode"),
        "Description": F.when(F.col("_new_code").isNotNull(), new_description).otherwise(F.col("Description")),
        "UnitPrice": F.coalesce("UnitPrice", "_price", F.lit(UNKNOWN_PRICE)),
    }
    kept = _surviving(lines, spellings, keep_null)
    return kept.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in lines.columns])


def _fill_incomplete(typed: DataFrame, invoice_donors: DataFrame) -> DataFrame:
    """Fill customer, invoice time and country; lines that have all three pass by without a shuffle.

    Customer and time are both filled by invoice number. Country, which is filled
    in between, neither reads nor changes the time, so one join serves both.
    """
    complete = F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull() & F.col("Country").isNotNull()
    by_invoice = fill_with_donors(typed.filter(~complete), "InvoiceNo", invoice_donors, _invoice_defaults())
    countries = _country_donors(typed, invoice_donors)
    filled = fill_from_peers(by_invoice, "CustomerID", {"Country": F.lit(UNKNOWN_TEXT)}, donors_from=countries)
    return typed.filter(complete).unionByName(filled)


def _surviving_invoices(typed: DataFrame, spellings: DataFrame, invoice_donors: DataFrame, keep_null: bool) -> DataFrame:
    """(InvoiceNo, InvoiceDate, CustomerID), filled, of the numbered lines that the repair keeps."""
    columns = ["InvoiceNo", "InvoiceDate", "CustomerID"]
    numbered = typed.filter(F.col("InvoiceNo").isNotNull()).select(*columns, "Description")
    kept = _surviving(numbered, spellings.select("_spelling", "_stays"), keep_null).select(*columns)
    return fill_with_donors(kept, "InvoiceNo", invoice_donors, _invoice_defaults())


def repaired_transactions(
    raw: DataFrame,
    terms: DataFrame,
    refill: bool = True,
    whole_words: bool = False,
    keep_null_descriptions: bool = False,
) -> DataFrame:
    """Raw lines through every step up to the description fill, or up to the repair without `refill`."""
    typed = flag_special_codes(cast_types(raw))
    invoice_donors = peer_donors(typed, "InvoiceNo", ["CustomerID", "InvoiceDate"])
    return _repaired(typed, invoice_donors, _spellings(typed, terms, whole_words), refill, keep_null_descriptions)


def _repaired(typed: DataFrame, invoice_donors: DataFrame, spellings: DataFrame, refill: bool, keep_null: bool) -> DataFrame:
    repaired = _repair_by_spelling(_fill_incomplete(typed, invoice_donors), spellings, keep_null, refill)
    # Lines kept without a description have no spelling; they look for one among the lines of their stock code.
    return fill_description(repaired) if refill and keep_null else repaired


def numbered_transactions(
    raw: DataFrame,
    terms: DataFrame,
    fanout: bool = True,
    whole_words: bool = False,
    keep_null_descriptions: bool = False,
) -> DataFrame:
    """Raw lines through every step up to the invoice-number fill.

    The result equals chaining the steps one by one. The plan differs: whole
    lines meet one row per description, which holds their price, note flag and
    new code, and then the invoices of their time and customer. Only lines that
    lack a customer, time or country are joined by invoice number and customer.
    Donor tables come from column-pruned scans of the typed lines with partial
    aggregates, because the columns a donor reads keep their typed values until
    its own step.
    """
    typed = flag_special_codes(cast_types(raw))
    invoice_donors = peer_donors(typed, "InvoiceNo", ["CustomerID", "InvoiceDate"])
    spellings = _spellings(typed, terms, whole_words)
    described = _repaired(typed, invoice_donors, spellings, True, keep_null_descriptions)
    invoices = _surviving_invoices(typed, spellings, invoice_donors, keep_null_descriptions)
    fill = fill_invoice_no if fanout else fill_invoice_no_without_fanout
    return fill(described, lookup_from=invoices)


def clean_transactions(
    raw: DataFrame,
    terms: DataFrame,
    fanout: bool = True,
    whole_words: bool = False,
    keep_null_descriptions: bool = False,
) -> DataFrame:
    """Raw lines to cleaned lines: every cleaning step, in order (see `numbered_transactions` for the plan).

    The options select the corrections of the documented behaviour: no invoice
    fan-out, whole-word note matching, keeping NULL descriptions for filling.
    """
    numbered = numbered_transactions(raw, terms, fanout, whole_words, keep_null_descriptions)
    return flag_corrections(numbered).select(*CLEAN_COLUMNS)
