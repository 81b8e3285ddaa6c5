"""Warehouse housekeeping: namespaces and empty tables, SQL views, row counts,
the fact's physical layout, key assignment, staging replacement, insert
defaults and fault injection for drills.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.parse import natural_key, ntz_micros, time_literal
from tillroll.operators.keys import max_key, number_rows
from tillroll.plans import quality, reports
from tillroll.sources.tables import Warehouse

NAMESPACES = ["staging", "dw", "report"]


def warehouse_init(spark: SparkSession, location: str, reset: bool = False) -> DataFrame:
    """Create the staging, dw and report namespaces and the eleven empty tables.

    Tables are Parquet tables at ``location/<namespace>/<table>`` with their
    declared schemas.  Existing tables are kept unless ``reset`` is true.
    Returns one row per table: namespace, table name and column count.
    """
    tables = {("staging", n): s for n, s in schemas.STAGING.items()}
    tables.update({("dw", n): s for n, s in schemas.WAREHOUSE.items()})
    tables[("dw", "dq_log")] = schemas.CHECK_LOG
    for ns in NAMESPACES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{location}/{ns}'")
    rows = []
    for (ns, name), schema in tables.items():
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {ns}.{name}")
        if not spark.catalog.tableExists(f"{ns}.{name}"):
            (spark.createDataFrame([], schema).write.format("parquet")
             .option("path", f"{location}/{ns}/{name}").saveAsTable(f"{ns}.{name}"))
        rows.append((ns, name, len(schema.fields)))
    return spark.createDataFrame(rows, "namespace string, table_name string, columns int")


REPORTS = {
    "vw_sales_monthly": reports.sales_monthly,
    "vw_sales_yoy": partial(reports.sales_yoy, materialize=False),
    "vw_product_performance": partial(reports.product_performance, materialize=False),
    "vw_store_performance": reports.store_performance,
    "vw_seasonality": reports.seasonality,
    "vw_supplier_analysis": reports.supplier_analysis,
}


def register_views(spark: SparkSession, wh: Warehouse, log: DataFrame) -> DataFrame:
    """Register the six reports and the latest check results as SQL views.

    The views are lazy: querying ``vw_sales_yoy`` by name runs the report's plan.
    Returns one row per view with its name and column count.
    """
    views = {name: build(wh) for name, build in REPORTS.items()}
    views["vw_dq_latest_results"] = quality.dq_latest_results(log)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    rows = [(name, len(spark.table(name).columns)) for name in views]
    return spark.createDataFrame(rows, "view_name string, columns int")


def row_counts(tables: dict[str, DataFrame], column: str = "tbl") -> DataFrame:
    """Row count of each named table (Parquet footers answer these without a scan)."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows"))
             .select(F.lit(name).alias(column), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def fact_layout(spark: SparkSession, sale: DataFrame, path: str) -> DataFrame:
    """Rewrite the fact partitioned by ``year_month`` and sorted for lookups.

    Within a month, rows are range-clustered on date, store and product so that
    Parquet min/max statistics let filters on those columns skip row groups; a
    filter on ``year_month`` or ``date_key`` prunes whole folders.
    """
    shaped = sale.withColumn("year_month", F.floor(F.col("date_key") / 100).cast("int"))
    (shaped.repartitionByRange("year_month", "date_key", "store_key")
     .sortWithinPartitions("year_month", "date_key", "store_key", "product_key")
     .write.mode("overwrite").partitionBy("year_month").parquet(path))
    return spark.read.parquet(path)


def sales_between(laid_out: DataFrame, first_key: int, last_key: int) -> DataFrame:
    """Fact rows dated ``first_key``..``last_key`` (yyyyMMdd) from the year_month layout.

    The date range is also stated on ``year_month``, so whole month folders outside it
    are pruned before any file is opened; within a month, the date-sorted files let
    Parquet statistics skip row groups.
    """
    return laid_out.where(
        F.col("year_month").between(first_key // 100, last_key // 100)
        & F.col("date_key").between(first_key, last_key))


def surrogate_keys(staged_product: DataFrame, product: DataFrame) -> DataFrame:
    """Existing products keep their keys; new staged products get dense new keys."""
    existing = product.select("product_id", "product_key", F.lit(False).alias("is_new"))
    known = product.select(natural_key("product_id").alias("product_id"))
    new = (staged_product.where(F.col("product_id").isNotNull())
           .select(natural_key("product_id").alias("product_id")).distinct()
           .join(known, "product_id", "left_anti"))
    new = number_rows(new, ["product_id"], "product_key", base=max_key(product, "product_key"))
    return existing.unionByName(new.select("product_id", "product_key",
                                           F.lit(True).alias("is_new")))


def dedupe_staging(staged_sale: DataFrame) -> DataFrame:
    """One staged sale line per sale id (trailing spaces ignored), latest delivery first.

    Among different lines of the latest delivery the smallest, comparing columns in
    staged order with nulls first, is kept.  One aggregate, no window.
    """
    cols = schemas.STAGE_COLUMNS["fact_sales"]
    key = F.rtrim("sale_id")
    pick = F.min(F.struct((-ntz_micros("load_datetime")).alias("_newest"), *cols,
                          "load_datetime"))
    grouped = (staged_sale.where(F.col("sale_id").isNotNull() & (key != ""))
               .groupBy(key.alias("_sid"))
               .agg(pick.alias("_row"), F.count(F.lit(1)).cast("long").alias("lines")))
    return grouped.select(*[F.col("_row")[c].alias(c) for c in cols + ["load_datetime"]],
                          "lines")


def audit_defaults(staged_product: DataFrame, run_ts: datetime) -> DataFrame:
    """Products inserted with only their id: omitted columns take declared defaults."""
    ids = (staged_product.where(F.col("product_id").isNotNull())
           .select(natural_key("product_id").alias("product_id")).distinct())
    return with_defaults(ids, "dim_product", run_ts).select(
        "product_id", "is_active", "dw_insert_datetime")


# Declared defaults for columns a writer may omit.
INSERT_DEFAULTS = {
    "dim_product": {"is_active": True},
    "dim_store": {"is_active": True},
    "dim_supplier": {"is_preferred": False},
    "fact_sales": {"discount_pct": 0},
}


def with_defaults(df: DataFrame, table: str, run_ts: datetime) -> DataFrame:
    """Add omitted columns with their defaults and the insert time.

    Columns present in ``df`` are kept as supplied, explicit nulls included.
    """
    schema = schemas.WAREHOUSE[table]
    out = df
    for name, value in INSERT_DEFAULTS.get(table, {}).items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(value).cast(schema[name].dataType))
    if "dw_insert_datetime" not in out.columns:
        out = out.withColumn("dw_insert_datetime",
                             time_literal(run_ts))
    return out


def injection(kind: str) -> tuple[str, int, dict]:
    """Fault-injection recipe: sale id prefix, how many first facts to copy, overrides."""
    recipes = {
        "negative_revenue": ("BAD", 50, {"revenue_aud": -F.col("revenue_aud")}),
        "zero_quantity": ("ZQT", 30, {"quantity": F.lit(0)}),
        "bad_discount": ("DSC", 20, {"discount_pct": F.lit(150)}),
    }
    return recipes[kind]


def injected_copies(sale: DataFrame, prefix: str, first_keys: int, overrides: dict,
                    run_ts: datetime) -> DataFrame:
    """Copies of the facts with ``sale_key <= first_keys`` as new sales ``prefix1, prefix2, ...``.

    The i-th copy in sale_key order gets sale id prefix + i, the overridden columns,
    a new sale key above every existing key and the run time as insert time.
    """
    picked = sale.where(F.col("sale_key") <= first_keys)
    numbered = number_rows(picked.withColumnRenamed("sale_key", "_old_key"), ["_old_key"],
                           "_i", base=0)
    top = max_key(sale, "sale_key")
    out = numbered.withColumn("sale_id", F.concat(F.lit(prefix), F.col("_i").cast("string")))
    out = out.withColumn("sale_key", F.lit(top) + F.col("_i"))
    for col, expr in overrides.items():
        out = out.withColumn(col, expr.cast(schemas.FACT_SALES[col].dataType))
    out = out.withColumn("dw_insert_datetime", time_literal(run_ts))
    return out.select(*[f.name for f in schemas.FACT_SALES.fields])
