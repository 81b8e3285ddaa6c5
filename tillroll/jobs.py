"""Runnable jobs: one function per job, each taking ``(spark, folder)``.

``folder`` holds the Parquet tables described in :mod:`tillroll.sources.tables`.
Every job reads whole tables and returns a lazy DataFrame; jobs that write
(loads, logs, layouts, streams) write below the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import constraints
from tillroll.plans import admin, calendar, cleansing, fact_upkeep, kpis, loads, pipeline, prices, quality, reports, returns
from tillroll.plans.dictionary import data_dictionary as describe_columns
from tillroll.plans.forecast import demand_forecast as forecast_units
from tillroll.plans.guarded import guarded_sales_load as load_guarded
from tillroll.plans.refresh import refresh_monthly_report
from tillroll.session import new_workspace
from tillroll.sources import staging
from tillroll.sources.store import adopt_folder
from tillroll.sources.tables import (
    STAGE_TABLES, Staging, read_check_log, read_staging, read_table, read_warehouse, table_path,
)


# Reports -------------------------------------------------------------------

def sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales measures by calendar, store, product and sale attributes."""
    return reports.sales_monthly(read_warehouse(spark, folder))


def sales_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by category and state against the same month a year earlier."""
    return reports.sales_yoy(read_warehouse(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, margins, price range and revenue rank for every product."""
    return reports.product_performance(read_warehouse(spark, folder))


def store_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and floor productivity per store and financial year, idle stores included."""
    return reports.store_performance(read_warehouse(spark, folder))


def seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month, day type, category and channel with a three-row moving average."""
    return reports.seasonality(read_warehouse(spark, folder))


def seasonality_true_3m(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by category and channel with a three-calendar-month average."""
    return reports.seasonality_true_3m(read_warehouse(spark, folder))


def supplier_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, cost, margin, risk band and lead-time band for every supplier."""
    return reports.supplier_analysis(read_warehouse(spark, folder))


# KPIs ----------------------------------------------------------------------

def rolling_30d_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar day and over it and the 29 days before."""
    return kpis.rolling_30d_revenue(read_warehouse(spark, folder))


def eofy_vs_prior_year(spark: SparkSession, folder: str) -> DataFrame:
    """June revenue per financial year against the prior financial year."""
    return kpis.eofy_vs_prior_year(read_warehouse(spark, folder))


def weighted_supplier_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Cost-weighted supplier risk per supplier country and overall."""
    return kpis.weighted_supplier_risk(read_warehouse(spark, folder))


def revenue_per_sqm_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per square metre of floor area per state."""
    return kpis.revenue_per_sqm_by_state(read_warehouse(spark, folder))


def approx_monthly_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct transactions per month and store."""
    return kpis.approx_monthly_transactions(read_warehouse(spark, folder))


def approx_selling_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate selling-price quartiles per product category."""
    return kpis.approx_selling_price_quartiles(read_warehouse(spark, folder))


# Data quality --------------------------------------------------------------

def dq_null_critical(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with a null sale id, key, revenue or quantity."""
    return quality.dq_null_critical(read_warehouse(spark, folder))


def dq_duplicate_sale_id(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids held by two or more fact rows."""
    return quality.dq_duplicate_sale_id(read_warehouse(spark, folder))


def dq_orphan_date(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose date_key has no calendar row."""
    return quality.dq_orphan_date(read_warehouse(spark, folder))


def dq_orphan_product(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose product_key has no product row."""
    return quality.dq_orphan_product(read_warehouse(spark, folder))


def dq_negative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with negative revenue."""
    return quality.dq_negative_revenue(read_warehouse(spark, folder))


def dq_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with zero or negative quantity."""
    return quality.dq_quantity(read_warehouse(spark, folder))


def dq_discount_range(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose discount lies outside 0 to 100."""
    return quality.dq_discount_range(read_warehouse(spark, folder))


def dq_cost_below_price(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose unit cost is not below unit price (a warning)."""
    return quality.dq_cost_below_price(read_warehouse(spark, folder))


def dq_date_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows against the days between its first and last date."""
    return quality.dq_date_completeness(read_warehouse(spark, folder))


def dq_reliability_range(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers whose reliability score lies outside 0 to 1."""
    return quality.dq_reliability_range(read_warehouse(spark, folder))


def dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    """PASS/FAIL/WARN counts over the last ten seconds of the check log."""
    return quality.dq_summary(read_check_log(spark, folder))


def dq_latest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Check-log rows of the latest run time, with the failure percentage."""
    return quality.dq_latest_results(read_check_log(spark, folder))


def dq_pass_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of checks passing and records failed per check run."""
    return quality.dq_pass_rate(read_check_log(spark, folder))


# Loads ---------------------------------------------------------------------

def _staged_run_ts(staging: Staging) -> datetime:
    """Default run time of a load: the latest staged delivery (reproducible reruns)."""
    latest = [df.agg(F.max("load_datetime")).first()[0]
              for df in (staging.date, staging.supplier, staging.product, staging.store,
                         staging.sale)]
    known = [t for t in latest if t is not None]
    return max(known) if known else _now()


def _write_step(spark: SparkSession, result: loads.LoadResult, purpose: str) -> DataFrame:
    """Write a step's table and rejects to a fresh workspace; return the written table."""
    ws = new_workspace(spark, purpose)
    result.table.write.mode("overwrite").parquet(f"{ws}/{result.step}")
    result.rejects.write.mode("overwrite").parquet(f"{ws}/rejects")
    return spark.read.parquet(f"{ws}/{result.step}")


def load_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """New calendar: every current day plus accepted staged days."""
    result = loads.load_dim_date(read_table(spark, folder, "stage_date"),
                                 read_table(spark, folder, "wh_date"))
    return _write_step(spark, result, "load-dim-date").select(*loads.DATE_COLUMNS)


def load_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier dimension after the staged upserts."""
    staging = read_staging(spark, folder)
    result = loads.load_dim_supplier(staging.supplier, read_table(spark, folder, "wh_supplier"),
                                     _staged_run_ts(staging))
    return _write_step(spark, result, "load-dim-supplier").select(
        "supplier_key", *loads.supplier_spec().columns)


def load_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension after the staged upserts, with catalogue margin."""
    staging = read_staging(spark, folder)
    result = loads.load_dim_product(staging.product, read_table(spark, folder, "wh_product"),
                                    _staged_run_ts(staging))
    cols = loads.product_spec().columns
    return _write_step(spark, result, "load-dim-product").select(
        "product_key", *cols[:8], "margin_pct", *cols[8:])


def load_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store dimension after the staged upserts."""
    staging = read_staging(spark, folder)
    result = loads.load_dim_store(staging.store, read_table(spark, folder, "wh_store"),
                                  _staged_run_ts(staging))
    return _write_step(spark, result, "load-dim-store").select(
        "store_key", *loads.store_spec().columns)


def _fact_result(spark: SparkSession, folder: str) -> loads.LoadResult:
    staging = read_staging(spark, folder)
    wh = read_warehouse(spark, folder)
    return loads.load_fact_sales(staging.sale, wh.sale, wh.date, wh.product, wh.store,
                                 _staged_run_ts(staging))


def load_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows appended by the fact load against the current dimensions."""
    return _write_step(spark, _fact_result(spark, folder), "load-fact-sales").drop(
        "dw_insert_datetime")


def fact_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sale lines the fact load does not append, with the first reason."""
    return _fact_result(spark, folder).rejects


def fact_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: loaded + skipped + rejected = distinct staged lines."""
    return loads.reconcile_fact_load(_fact_result(spark, folder).extra["lines"])


def full_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every staged delivery to the warehouse; rows per table before and after."""
    store = adopt_folder(spark, folder, new_workspace(spark, "warehouse"))
    staging = read_staging(spark, folder)
    return pipeline.full_warehouse_load(spark, staging, store, _staged_run_ts(staging))


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted and updated per load step of a full warehouse load."""
    summary = full_warehouse_load(spark, folder)
    per_action = summary.select(
        F.col("table_name").alias("step"),
        F.inline(F.array(
            F.struct(F.lit("insert").alias("action"), F.col("inserted").alias("rows")),
            F.struct(F.lit("update").alias("action"), F.col("updated").alias("rows")))))
    # The calendar is insert-only and the fact append-only: they have no update action.
    return per_action.where(~((F.col("action") == "update")
                              & F.col("step").isin("dim_date", "fact_sales")))


# Typing and validation ---------------------------------------------------------

def lenient_cast_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sale lines typed leniently (bad numbers become null)."""
    return cleansing.lenient_cast_sales(read_table(spark, folder, "stage_sale"))


def strict_cast_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Staged values that a strict cast rejects."""
    return cleansing.strict_cast_violations(read_table(spark, folder, "stage_sale"),
                                            read_table(spark, folder, "stage_date"))


def yn_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Raw Y/N flag values of the staging tables and their parsed booleans."""
    return cleansing.yn_flags({t: read_table(spark, folder, t) for t in cleansing.FLAG_COLUMNS})


def parseable_products(spark: SparkSession, folder: str) -> DataFrame:
    """Staged product lines split into accepted lines and rejects with a reason."""
    return cleansing.parseable_products(read_table(spark, folder, "stage_product"))


def catalogue_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue margin of every product."""
    return cleansing.catalogue_margin(read_table(spark, folder, "wh_product"))


def collated_key_match(spark: SparkSession, folder: str) -> DataFrame:
    """Staged product and store ids resolved to surrogate keys."""
    return cleansing.collated_key_match(read_table(spark, folder, "stage_sale"),
                                        read_table(spark, folder, "wh_product"),
                                        read_table(spark, folder, "wh_store"))


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse to a new place, or the rules whose violation had the write refused.

    One row per broken not-null, key, reference or length rule; nothing is written then.
    """
    names = ["wh_sale", "wh_product", "wh_store", "wh_supplier", "wh_date"]
    target = new_workspace(spark, "checked-copy")
    try:
        constraints.write_checked({n: read_table(spark, folder, n) for n in names}, {n: f"{target}/{n}" for n in names})
    except constraints.ConstraintViolation as refused:
        return spark.createDataFrame(refused.broken, constraints.VIOLATIONS)
    return spark.createDataFrame([], constraints.VIOLATIONS)


# Housekeeping ----------------------------------------------------------------

def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five warehouse tables."""
    return admin.row_counts({"fact_sales": read_table(spark, folder, "wh_sale"),
                             "dim_product": read_table(spark, folder, "wh_product"),
                             "dim_store": read_table(spark, folder, "wh_store"),
                             "dim_date": read_table(spark, folder, "wh_date"),
                             "dim_supplier": read_table(spark, folder, "wh_supplier")})


def staging_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five staging tables."""
    return admin.row_counts({f"staging.{t}": read_table(spark, folder, name)
                             for t, name in STAGE_TABLES.items()})


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Create the namespaces and the eleven empty tables in a fresh location."""
    return admin.warehouse_init(spark, new_workspace(spark, "warehouse-init"))


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the six reports and the latest-results view for SQL."""
    return admin.register_views(spark, read_warehouse(spark, folder),
                                read_check_log(spark, folder))


def fact_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rewritten partitioned by year and month."""
    return admin.fact_layout(spark, read_table(spark, folder, "wh_sale"),
                             f"{new_workspace(spark, 'fact-layout')}/fact_sales")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of existing products and new keys for new staged products."""
    return admin.surrogate_keys(read_table(spark, folder, "stage_product"),
                                read_table(spark, folder, "wh_product"))


def dedupe_staging(spark: SparkSession, folder: str) -> DataFrame:
    """One staged sale line per sale id, from the latest delivery."""
    return admin.dedupe_staging(read_table(spark, folder, "stage_sale"))


def audit_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Staged product ids inserted with declared defaults."""
    staged = read_table(spark, folder, "stage_product")
    return admin.audit_defaults(staged, _staged_run_ts(read_staging(spark, folder)))


def staging_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Replay sale deliveries into a staging table, each replacing the previous one."""
    staged = read_table(spark, folder, "stage_sale")
    path = f"{new_workspace(spark, 'staging-reload')}/fact_sales"
    return staging.replay_deliveries(staged, path)


# Data-quality runs and fault injection -------------------------------------------

def _now() -> datetime:
    return datetime.now().replace(microsecond=0)


def dq_run_and_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ten checks once and append them to the warehouse's check log."""
    store = adopt_folder(spark, folder, new_workspace(spark, "check-run"))
    return pipeline.run_and_log_checks(spark, store, _now())


def _inject(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    store = adopt_folder(spark, folder, new_workspace(spark, "inject"))
    prefix, first, overrides = admin.injection(kind)
    rows = admin.injected_copies(store.warehouse().sale, prefix, first, overrides, _now())
    added = pipeline.append_facts(spark, store, rows, kind)
    return added.drop("sale_key", "dw_insert_datetime")


def inject_negative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of the first 50 facts as BAD1.. with revenue negated."""
    return _inject(spark, folder, "negative_revenue")


def inject_zero_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of the first 30 facts as ZQT1.. with quantity 0."""
    return _inject(spark, folder, "zero_quantity")


def inject_bad_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of the first 20 facts as DSC1.. with discount 150."""
    return _inject(spark, folder, "bad_discount")


def fault_injection_drill(spark: SparkSession, folder: str) -> DataFrame:
    """Inject the three faults, run and log the checks, read the latest results."""
    store = adopt_folder(spark, folder, new_workspace(spark, "fault-drill"))
    ts = _now()
    for kind in ("negative_revenue", "zero_quantity", "bad_discount"):
        prefix, first, overrides = admin.injection(kind)
        rows = admin.injected_copies(store.warehouse().sale, prefix, first, overrides, ts)
        pipeline.append_facts(spark, store, rows, kind)
    pipeline.run_and_log_checks(spark, store, ts)
    log = store.read("check_log")
    return quality.dq_latest_results(log).drop("run_datetime")


# Added measures -----------------------------------------------------------------

def dq_orphan_store(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose store_key has no store row."""
    return quality.dq_orphan_store(read_warehouse(spark, folder))


def channel_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue share per canonical sales channel."""
    return kpis.channel_revenue_share(read_warehouse(spark, folder))


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar rebuilt from its rules over the span of the warehouse calendar."""
    return calendar.calendar_for_span(read_table(spark, folder, "wh_date"))


def price_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue price changes each staged product delivery would make."""
    return cleansing.price_change_audit(read_table(spark, folder, "stage_product"),
                                        read_table(spark, folder, "wh_product"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale delivery: lines dated more than 30 days before it arrived."""
    return cleansing.late_arrivals(read_table(spark, folder, "stage_sale"))


# Prices, returns and planning ---------------------------------------------------

def sales_for_period(spark: SparkSession, folder: str, first: date = date(2023, 11, 15),
                     last: date = date(2024, 2, 14)) -> DataFrame:
    """The monthly sales report for a range of days, from a fact stored by month."""
    store = adopt_folder(spark, folder, new_workspace(spark, "by-month"))
    fact_upkeep.store_by_month(store)
    by_month = store.fact(store.paths()["fact_sales"])
    return reports.sales_for_period(store.warehouse().with_tables(sale=by_month), first, last)


def compact_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged deliveries one by one, then merge the small files that they leave."""
    store = adopt_folder(spark, folder, new_workspace(spark, "compact"))
    fact_upkeep.store_by_month(store)
    staging = read_staging(spark, folder)
    fact_upkeep.load_deliveries(spark, store, staging.sale, _staged_run_ts(staging))
    return fact_upkeep.compact_fact(spark, store)


def withdraw_sales_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged deliveries, then take the second one back out of the fact."""
    store = adopt_folder(spark, folder, new_workspace(spark, "withdraw"))
    staging = read_staging(spark, folder)
    run_ts = _staged_run_ts(staging)
    loaded = fact_upkeep.load_deliveries(spark, store, staging.sale, run_ts)
    if len(loaded) < 2:
        return spark.createDataFrame(
            [], "sale_id string, revenue_aud decimal(12,2), replaced_by timestamp_ntz, new_revenue_aud decimal(12,2)")
    delivery, batch = sorted(loaded.items())[1]
    return fact_upkeep.withdraw_delivery(spark, store, staging.sale, delivery, batch, run_ts)


def load_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """The price history after the staged product deliveries, written beside the new products."""
    product = read_table(spark, folder, "wh_product")
    path = new_workspace(spark, "price-history")
    result = loads.load_dim_product(read_table(spark, folder, "stage_product"), product,
                                    _staged_run_ts(read_staging(spark, folder)))
    result.table.write.parquet(f"{path}/products")
    products = spark.read.parquet(f"{path}/products")
    prices.price_history(result.extra["accepted"], products, read_table(spark, folder, "wh_price")).write.parquet(
        f"{path}/prices")
    return prices.with_product_ids(spark.read.parquet(f"{path}/prices"), products)


def margin_at_time_of_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly margin per category at the product costs in force on the day of sale."""
    wh = read_warehouse(spark, folder)
    return prices.margin_at_time_of_sale(wh.sale, wh.date, wh.product, read_table(spark, folder, "wh_price"))


def returns_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Returned sales and sales with negative revenue; rejected return lines are written apart."""
    path = new_workspace(spark, "returns")
    lines = returns.classified_returns(read_table(spark, folder, "stage_return"))
    lines.where("reject_reason is not null").drop("refund").write.parquet(f"{path}/rejects")
    return returns.reconcile_returns(lines, read_table(spark, folder, "wh_sale"))


def guarded_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sale deliveries, each appended whole or refused whole."""
    staging = read_staging(spark, folder)
    store = adopt_folder(spark, folder, new_workspace(spark, "guarded"))
    return load_guarded(spark, staging.sale, store, _staged_run_ts(staging))


def monthly_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the monthly report, load the staged deliveries, and rewrite the months that changed."""
    root = new_workspace(spark, "report-refresh")
    store = adopt_folder(spark, folder, root)
    refresh_monthly_report(spark, store.warehouse(), f"{root}/sales_monthly")
    staging = read_staging(spark, folder)
    pipeline.full_warehouse_load(spark, staging, store, _staged_run_ts(staging))
    return refresh_monthly_report(spark, store.warehouse(), f"{root}/sales_monthly")


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units per subcategory for the next three months, and for the last three as a test."""
    wh = read_warehouse(spark, folder)
    return forecast_units(wh.sale, wh.date, wh.product)


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Meaning, type, null and distinct values, and range of every warehouse column."""
    names = ["wh_date", "wh_supplier", "wh_product", "wh_store", "wh_sale", "check_log"]
    return describe_columns({n: read_table(spark, folder, n) for n in names})
