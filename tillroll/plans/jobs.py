"""End-to-end jobs: full historical setup, warehouse loading, model builds, incremental refresh.

Each job reads and writes paths and catalog names it is given. Published
folders and tables are replaced as one switch (see tillroll.sources.sinks),
so a job that stops leaves earlier contents published and can simply rerun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_invoice_time
from tillroll.functions.times import from_epoch_micros, utc_timestamp
from tillroll.operators import marts, quality, returns
from tillroll.operators.rfm import rfm_table
from tillroll.plans.stages import fitted_cleaning_job
from tillroll.schema import CLEANED_COLUMNS, LOAD_RUNS
from tillroll.session import run_dir
from tillroll.sources.sinks import publish_folder, publish_view, read_parquet_files, replace_table, restore_folder, row_counts, sink_parquet
from tillroll.sources.tables import after_mark, read_cleaned, read_runs, scan_table


def initial_setup_job(
    spark: SparkSession,
    raw_path: str,
    terms_path: str,
    cleaned_path: str,
    rfm_path: str,
) -> DataFrame:
    """Full historical run: raw lines -> cleaned lines folder -> RFM segments folder.

    The cleaned lines are written once and read back; the segments are built
    from what was written, never from a recomputation, so both folders always
    agree. Returns (artifact, row_count) for 'raw', 'cleaned' and 'rfm'.
    """
    raw = scan_table(spark, raw_path)
    cleaned = fitted_cleaning_job(spark, terms_path).transform(raw)
    written = publish_folder(cleaned, cleaned_path)
    segments = publish_folder(rfm_table(written), rfm_path)
    return row_counts({"raw": raw, "cleaned": written, "rfm": segments}, "artifact")


def load_warehouse_tables(
    spark: SparkSession,
    cleaned_folder: str,
    rfm_folder: str,
    location_root: str,
    cleaned_table: str = "cleaned",
    rfm_table_name: str = "rfm",
) -> DataFrame:
    """Load the published cleaned and segment folders (*.parquet files only) into catalog tables.

    Each table switches to its fully written new contents in one catalog step;
    a rerun after a stop brings both into step. Returns (table_name, row_count).
    """
    cleaned = replace_table(read_parquet_files(spark, cleaned_folder), cleaned_table, location_root)
    rfm = replace_table(read_parquet_files(spark, rfm_folder), rfm_table_name, location_root)
    return row_counts({"cleaned": cleaned, "rfm": rfm}, "table_name")


def reporting_models(
    cleaned: DataFrame,
    rfm: DataFrame | None = None,
    written: Callable[[DataFrame], DataFrame] = lambda fact: fact,
    repeated: Callable[[DataFrame], DataFrame] = returns.repeated_rows,
) -> dict[str, DataFrame]:
    """All reporting models over the cleaned lines, by name, in dependency order.

    `written` may store the returns fact, which later models read, and return it read back.
    `repeated` makes the sales fact from its counted form; readers that can count by its column `rows` may leave it as it is.
    """
    rfm = rfm_table(cleaned) if rfm is None else rfm
    staged = returns.stg_invoices(cleaned)
    fact = written(returns.returns_fact(returns.match_returns(staged)))
    counted_sales = returns.counted_sales_fact(staged, returns.kept_rows(fact))
    return {
        "stg_invoices": staged,
        "fct_returns_analysis": fact,
        "fct_clean_sales": repeated(counted_sales),
        "customers": marts.customers(cleaned, rfm),
        "products": marts.products(cleaned),
        "sales": marts.sales(cleaned),
        "daily_sales": marts.daily_sales(cleaned),
        "monthly_sales": marts.monthly_sales(cleaned),
        "sales_region": returns.sales_region(counted_sales, "rows"),
    }


VIEW_MODELS = ("stg_invoices",)


def materialize_models(
    spark: SparkSession, cleaned_path: str, location_root: str, rfm: DataFrame | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Publish stg_invoices as a view of the cleaned table's folder and the eight other models as rebuilt tables.

    Tables are built from the published fact tables where a later model reads
    an earlier one (the sales fact and the country table read the returns fact),
    so each model is computed once. Returns (model,
    kind, row_count) read back from the published relations, and the relations.
    """
    restore_folder(spark, cleaned_path)
    source = "parquet.`" + cleaned_path.replace("`", "``") + "`"
    return _publish_models(spark, read_cleaned(spark, cleaned_path), source, location_root, rfm)


def _publish_models(
    spark: SparkSession, cleaned: DataFrame, source: str, location_root: str, rfm: DataFrame | None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Publish the models of `cleaned`, which SQL reads as `source`."""
    models = reporting_models(cleaned, rfm)
    published: dict[str, DataFrame] = {}
    published["stg_invoices"] = publish_view(spark, "stg_invoices", returns.stg_invoices_query(source))
    published["fct_returns_analysis"] = replace_table(models["fct_returns_analysis"], "fct_returns_analysis", location_root)
    counted_sales = returns.counted_sales_fact(published["stg_invoices"], returns.kept_rows(published["fct_returns_analysis"]))
    published["fct_clean_sales"] = replace_table(returns.repeated_rows(counted_sales), "fct_clean_sales", location_root)
    for name in ("customers", "products", "sales", "daily_sales", "monthly_sales"):
        published[name] = replace_table(models[name], name, location_root)
    published["sales_region"] = replace_table(returns.sales_region(counted_sales, "rows"), "sales_region", location_root)
    report = None
    for name, relation in published.items():
        kind = "view" if name in VIEW_MODELS else "table"
        row = relation.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), F.lit(kind).alias("kind"), "row_count"
        )
        report = row if report is None else report.unionByName(row)
    return report, published


def build_reporting_models(spark: SparkSession, cleaned_path: str, location_root: str, summary_path: str) -> DataFrame:
    """Rebuild and publish every model, then run the declared checks and write their summary.

    A failing check is reported in the summary; it does not stop publishing.
    """
    report, published = materialize_models(spark, cleaned_path, location_root)
    publish_folder(quality.quality_summary(published), summary_path)
    return report


def warehouse_rebuild_job(
    spark: SparkSession, raw: str, terms_path: str, location_root: str, summary_path: str, raw_format: str = "table"
) -> DataFrame:
    """Rebuild the whole warehouse from a named raw table: cleaned lines, customer segments and all reporting models.

    `raw` is a catalog table's name or, with `raw_format` 'query', a SQL query.
    `cleaned` and `rfm` become tables, and everything after them is built from
    the tables as published. Every table switches to complete new contents, so
    a stop leaves each one old or new, and a rerun brings all into step. The
    declared checks write their summary to `summary_path` and stop nothing.
    Returns (relation, kind, row_count) of the eleven relations as read back.
    """
    lines = fitted_cleaning_job(spark, terms_path).transform(scan_table(spark, raw, raw_format))
    cleaned = replace_table(lines, "cleaned", location_root)
    segments = replace_table(rfm_table(cleaned), "rfm", location_root)
    report, published = _publish_models(spark, cleaned, "cleaned", location_root, segments)
    publish_folder(quality.quality_summary(published), summary_path)
    first = row_counts({"cleaned": cleaned, "rfm": segments}, "relation").withColumn("kind", F.lit("table"))
    return first.select("relation", "kind", "row_count").union(report)


# ---------------------------------------------------------------- incremental refresh


def last_success_mark(runs: DataFrame) -> dt.datetime | None:
    """The largest high-water mark of a succeeded run; failed and running runs are ignored."""
    row = runs.filter(F.col("status") == "succeeded").agg(F.unix_micros(F.max("high_water_mark")).alias("m")).first()
    return from_epoch_micros(row["m"])


def upsert_by_invoice(target_path: str, batch: DataFrame) -> DataFrame:
    """Replace every invoice of `batch` in the cleaned table at `target_path`, then read it back.

    Result: the target's rows whose InvoiceNo is not in the batch, plus the
    whole batch. The merged table is written completely before it replaces the
    target, so applying a batch twice equals applying it once.
    """
    spark = batch.sparkSession
    restore_folder(spark, target_path)
    target = spark.read.parquet(target_path).select(*CLEANED_COLUMNS)
    invoices = batch.select("InvoiceNo").distinct()
    kept = target.join(invoices, target["InvoiceNo"].eqNullSafe(invoices["InvoiceNo"]), "left_anti")
    merged = kept.unionByName(batch.select(*CLEANED_COLUMNS))
    return publish_folder(merged, target_path)


def incremental_refresh(
    spark: SparkSession,
    raw_path: str,
    terms_path: str,
    runs_path: str,
    cleaned_path: str,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Clean the raw lines dated after the last successful run and merge them into the cleaned table.

    The mark comes from the run log, so a run that stopped before recording its
    success is simply redone from the same mark. The merge replaces whole
    invoices, so redoing it gives the same table. Finally one 'succeeded' run
    is appended with the largest date read (the old mark when nothing was new).
    Returns the new raw rows.
    """
    started = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    runs = read_runs(spark, runs_path)
    mark = last_success_mark(runs)
    raw = scan_table(spark, raw_path)
    fresh = raw if mark is None else after_mark(raw, mark)
    # The merge reads the batch twice, so it is cleaned once and kept.
    batch = f"{run_dir(spark, 'batch')}/cleaned"
    upsert_by_invoice(cleaned_path, sink_parquet(fitted_cleaning_job(spark, terms_path).transform(fresh), batch))
    newest = from_epoch_micros(fresh.agg(F.unix_micros(F.max(parse_invoice_time("InvoiceDate")))).first()[0])
    high_water = newest if newest is not None else mark
    next_id = runs.agg(F.max("run_id")).first()[0]
    run = spark.range(1).select(
        F.lit((next_id or 0) + 1).cast("bigint").alias("run_id"),
        F.lit("incremental_refresh").alias("job"),
        utc_timestamp(started).alias("started_at"),
        F.current_timestamp().alias("finished_at"),
        F.lit("succeeded").alias("status"),
        (utc_timestamp(high_water) if high_water is not None else F.lit(None).cast("timestamp")).alias("high_water_mark"),
    )
    run.select(*[F.col(f.name).cast(f.dataType) for f in LOAD_RUNS.fields]).write.mode("append").parquet(runs_path)
    return fresh
