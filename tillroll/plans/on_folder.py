"""Every job as a function of (spark, data folder).

The folder holds the retail tables as Parquet files named after them
(invoice_lines.parquet, cleaned_lines.parquet, problem_terms.parquet,
load_runs.parquet). Each function reads the whole tables it needs and returns
the job's result as a DataFrame; jobs that publish write into a new folder of
their own under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import ACCEPTED_COUNTRIES
from tillroll.operators import analytics, cleaning, customer_history, features, marts, quality, raw_reports, returns, rfm
from tillroll.plans import jobs
from tillroll.plans.stages import fitted_cleaning_job, save_and_reload
from tillroll.session import prepare, run_dir
from tillroll.sources import exports, sinks, tables
from tillroll.streaming import jobs as streams


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return tables.scan_table(spark, _path(folder, "invoice_lines"))


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return tables.read_cleaned(spark, _path(folder, "cleaned_lines"))


def problem_terms(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_terms(spark, _path(folder, "problem_terms"))


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cast_types(raw_lines(spark, folder))


# ---------------------------------------------------------------- sources and sinks


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    return raw_lines(spark, folder)


def scan_incremental(spark: SparkSession, folder: str, mark: dt.datetime = dt.datetime(2025, 6, 30)) -> DataFrame:
    prepare(spark)
    return tables.scan_incremental(spark, _path(folder, "invoice_lines"), mark)


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    target = f"{run_dir(spark, 'sink_parquet')}/cleaned"
    cleaned = cleaned_lines(spark, folder)
    sinks.sink_parquet(cleaned, target)
    return sinks.sink_parquet(cleaned, target)


def export_cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned lines as CSV, read back."""
    return exports.export_table(cleaned_lines(spark, folder), f"{run_dir(spark, 'export')}/cleaned", "csv")


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    work = run_dir(spark, "load_table")
    sinks.sink_parquet(cleaned_lines(spark, folder), f"{work}/cleaned_files")
    return sinks.replace_table(sinks.read_parquet_files(spark, f"{work}/cleaned_files"), "cleaned", f"{work}/tables")


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    names = ["invoice_lines", "cleaned_lines", "problem_terms", "load_runs"]
    return sinks.row_counts({n: spark.read.parquet(_path(folder, n)) for n in names})


def materialize_models(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    report, _ = jobs.materialize_models(spark, _path(folder, "cleaned_lines"), f"{run_dir(spark, 'models')}/tables")
    return report


# ---------------------------------------------------------------- cleaning steps


def cast_types(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder)


def flag_special_codes(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.flag_special_codes(_typed(spark, folder))


def fill_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_customer_id(flag_special_codes(spark, folder))


def fill_country(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_country(fill_customer_id(spark, folder))


def fill_invoice_date(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_invoice_date(fill_country(spark, folder), donors_from=_typed(spark, folder))


def fill_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_unit_price(fill_invoice_date(spark, folder), donors_from=_typed(spark, folder))


def classify_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.classify_descriptions(_typed(spark, folder), problem_terms(spark, folder))


def extract_stock_code(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.extract_stock_code(_typed(spark, folder))


def stock_code_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.stock_code_catalogue(raw_lines(spark, folder), problem_terms(spark, folder))


def repair_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.repaired_transactions(raw_lines(spark, folder), problem_terms(spark, folder), refill=False)


def repair_descriptions_whole_words(spark: SparkSession, folder: str) -> DataFrame:
    raw, terms = raw_lines(spark, folder), problem_terms(spark, folder)
    return cleaning.repaired_transactions(raw, terms, refill=False, whole_words=True, keep_null_descriptions=True)


def fill_description(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.repaired_transactions(raw_lines(spark, folder), problem_terms(spark, folder))


def fill_invoice_no(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.numbered_transactions(raw_lines(spark, folder), problem_terms(spark, folder))


def fill_invoice_no_no_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.numbered_transactions(raw_lines(spark, folder), problem_terms(spark, folder), fanout=False)


def fanout_impact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fanout_impact_by_month(fill_description(spark, folder))


def flag_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.flag_corrections(fill_invoice_no(spark, folder))


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_transactions(raw_lines(spark, folder), problem_terms(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.calendar_features(clean_transactions(spark, folder))


def line_amount(spark: SparkSession, folder: str) -> DataFrame:
    return features.line_amount(clean_transactions(spark, folder))


def add_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.add_features(clean_transactions(spark, folder))


def clean_and_featurize(spark: SparkSession, folder: str) -> DataFrame:
    """The two-stage job, saved and reloaded before it runs."""
    prepare(spark)
    model = fitted_cleaning_job(spark, _path(folder, "problem_terms"))
    reloaded = save_and_reload(model, f"{run_dir(spark, 'cleaning_job')}/job")
    return reloaded.transform(raw_lines(spark, folder))


# ---------------------------------------------------------------- RFM


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.product_sales(cleaned_lines(spark, folder))


def rfm_reference_date(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.reference_date(cleaned_lines(spark, folder))


def rfm_invoice_net(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.invoice_net(cleaned_lines(spark, folder))


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_metrics(cleaned_lines(spark, folder))


def rfm_metrics_as_of(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    return rfm.rfm_metrics_as_of(cleaned_lines(spark, folder), as_of)


def rfm_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_quartiles(rfm_metrics(spark, folder))


def rfm_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_quartiles(rfm_metrics(spark, folder), exact=False)


def rfm_tiers(spark: SparkSession, folder: str) -> DataFrame:
    metrics = rfm_metrics(spark, folder)
    return rfm.rfm_tiers(metrics, rfm.rfm_quartiles(metrics))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segments(rfm_tiers(spark, folder))


def rfm_table(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_table(cleaned_lines(spark, folder))


def rfm_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.rfm_segment_summary(rfm_table(spark, folder))


def rfm_kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rfm_kmeans_clusters(rfm_table(spark, folder))


# ---------------------------------------------------------------- returns and models


def stg_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return returns.stg_invoices(cleaned_lines(spark, folder))


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.match_returns(stg_invoices(spark, folder))


def fct_returns_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return returns.fct_returns_analysis(cleaned_lines(spark, folder))


def fct_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return returns.fct_clean_sales(cleaned_lines(spark, folder))


def match_returns_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    return returns.match_returns_one_to_one(stg_invoices(spark, folder))


def allocate_returned_units(spark: SparkSession, folder: str) -> DataFrame:
    return returns.allocate_returned_units(stg_invoices(spark, folder))


def fct_clean_sales_line_grain(spark: SparkSession, folder: str) -> DataFrame:
    return returns.line_grain_sales_fact(stg_invoices(spark, folder))


def sales_region(spark: SparkSession, folder: str) -> DataFrame:
    staged = stg_invoices(spark, folder)
    return returns.sales_region(returns.counted_sales_fact(staged, returns.matched_rows(staged)), "rows")


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return marts.customers(cleaned_lines(spark, folder))


def products(spark: SparkSession, folder: str) -> DataFrame:
    return marts.products(cleaned_lines(spark, folder))


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales(cleaned_lines(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_cube(cleaned_lines(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return marts.basket_size_distribution(cleaned_lines(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_sales(cleaned_lines(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.monthly_sales(cleaned_lines(spark, folder))


def country_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return marts.country_monthly_revenue(cleaned_lines(spark, folder))


def top_products_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_products_per_month(cleaned_lines(spark, folder))


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    return marts.product_return_rates(stg_invoices(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return marts.customer_cohort_retention(cleaned_lines(spark, folder))


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return marts.customer_country_conflicts(cleaned_lines(spark, folder))


def stock_code_variants(spark: SparkSession, folder: str) -> DataFrame:
    return marts.stock_code_variants(cleaned_lines(spark, folder))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return marts.revenue_reconciliation(cleaned_lines(spark, folder))


# ---------------------------------------------------------------- customers over time


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history.segment_migration(cleaned_lines(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history.customer_lifetime_value(cleaned_lines(spark, folder))


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history.churn_risk(cleaned_lines(spark, folder))


# ---------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(cleaned_lines(spark, folder), "StockCode")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(cleaned_lines(spark, folder), "InvoiceNo")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(cleaned_lines(spark, folder), "Country", ACCEPTED_COUNTRIES)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The declared model checks over models built from the cleaned lines; the summary is also written."""
    work = run_dir(spark, "quality")
    written = lambda fact: sinks.sink_parquet(fact, f"{work}/fct_returns_analysis")
    models = jobs.reporting_models(cleaned_lines(spark, folder), written=written, repeated=lambda counted: counted)
    summary = quality.quality_summary(models, counted={"fct_clean_sales": "rows"})
    return sinks.publish_folder(summary, f"{work}/summary")


# ---------------------------------------------------------------- raw-line reports


def raw_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.raw_duplicate_report(raw_lines(spark, folder))


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.dedupe_redeliveries(raw_lines(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.late_arrival_report(raw_lines(spark, folder))


def missed_by_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.missed_by_refresh(raw_lines(spark, folder), tables.read_runs(spark, _path(folder, "load_runs")))


def revenue_as_known(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.revenue_as_known(raw_lines(spark, folder), tables.read_runs(spark, _path(folder, "load_runs")))


def profile_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.profile_raw_lines(raw_lines(spark, folder))


def fanout_invoice_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.fanout_invoice_pairs(_typed(spark, folder))


def quarantine_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw lines into accepted and quarantined folders; returns the quarantine as written."""
    accepted, quarantined = raw_reports.split_quarantine(raw_lines(spark, folder))
    work = run_dir(spark, "quarantine")
    sinks.sink_parquet(accepted, f"{work}/accepted")
    return sinks.sink_parquet(quarantined, f"{work}/quarantined")


# ---------------------------------------------------------------- analytics


def approx_daily_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_daily_unique_customers(cleaned_lines(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_top_products(cleaned_lines(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.frequent_itemsets(stg_invoices(spark, folder))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.association_rules(frequent_itemsets(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_recommendations(cleaned_lines(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.demand_forecast(cleaned_lines(spark, folder))


# ---------------------------------------------------------------- composed jobs


def initial_setup_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, "initial_setup")
    return jobs.initial_setup_job(
        spark, _path(folder, "invoice_lines"), _path(folder, "problem_terms"), f"{work}/cleaned", f"{work}/rfm"
    )


def load_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cleaned lines and their segments as folders, then load both into catalog tables."""
    work = run_dir(spark, "warehouse")
    cleaned = cleaned_lines(spark, folder)
    sinks.sink_parquet(cleaned, f"{work}/cleaned")
    sinks.sink_parquet(rfm.rfm_table(spark.read.parquet(f"{work}/cleaned")), f"{work}/rfm")
    return jobs.load_warehouse_tables(spark, f"{work}/cleaned", f"{work}/rfm", f"{work}/tables")


def build_reporting_models(spark: SparkSession, folder: str) -> DataFrame:
    work = run_dir(spark, "reporting")
    prepare(spark)
    return jobs.build_reporting_models(spark, _path(folder, "cleaned_lines"), f"{work}/tables", f"{work}/checks")


# ---------------------------------------------------------------- streams


def _stream(job, spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    work = run_dir(spark, job.__name__)
    return job(spark, _path(folder, "invoice_lines"), f"{work}/out", f"{work}/checkpoint")


def stream_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(streams.stream_clean_lines, spark, folder)


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(streams.stream_daily_revenue, spark, folder)


def stream_hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(streams.stream_hourly_orders, spark, folder)


def stream_dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(streams.stream_dedup_lines, spark, folder)


def stream_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(streams.stream_late_lines, spark, folder)


def stream_customer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(streams.stream_customer_sessions, spark, folder)


def stream_running_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(streams.stream_running_customer_totals, spark, folder)


def flagship(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines to customer segments in one plan: clean, featurize, RFM."""
    cleaned = features.add_features(clean_transactions(spark, folder))
    return rfm.rfm_table(cleaned)

