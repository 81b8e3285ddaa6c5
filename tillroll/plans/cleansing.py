"""Typing and validating staged text: the building blocks of the loads, exposed
as their own jobs so a data team can inspect a delivery before loading it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parse import (
    INT_LITERAL, ISO_DATE, int_literal, natural_key, plain_decimal, yn_flag,
)
from tillroll.functions.decimals import round_ratio
from tillroll.operators.joins import bounded_broadcast
from tillroll.plans.reports import catalogue_margin_expr
from tillroll.schemas import FACT_MONEY, STAGE_COLUMNS


def lenient_cast_sales(staged: DataFrame) -> DataFrame:
    """Staged sale lines typed leniently: text that does not parse becomes null."""
    return staged.select(
        "sale_id", int_literal("date_id").alias("date_key"), "product_id", "store_id", "channel",
        int_literal("quantity").alias("quantity"),
        *[plain_decimal(c, t).alias(c) for c, t in FACT_MONEY.items()],
        "payment_method", "load_datetime")


def _violations(df: DataFrame, table: str, checks: dict[str, object]) -> DataFrame:
    """Distinct (column, value) pairs failing a strict parse, with occurrences."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 ok.alias("_ok")) for c, ok in checks.items()])))
    return (stacked.where(F.col("value").isNotNull() & ~F.col("_ok"))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), "column_name", "value",
                    F.col("occurrences").cast("long")))


def _strict_int(col: str) -> object:
    t = F.trim(F.col(col))
    return F.coalesce(t.rlike(INT_LITERAL) & t.try_cast("int").isNotNull(), F.lit(False))


def _strict_date(col: str) -> object:
    t = F.trim(F.col(col))
    return F.coalesce(t.rlike(ISO_DATE) & F.try_to_date(t, "yyyy-MM-dd").isNotNull(),
                      F.lit(False))


def strict_cast_violations(stage_sale: DataFrame, stage_date: DataFrame) -> DataFrame:
    """Staged values a strict cast would reject, failing the load."""
    sale = _violations(stage_sale, "stage_sale",
                       {"date_id": _strict_int("date_id"), "quantity": _strict_int("quantity")})
    used_days = stage_date.where(int_literal("date_id").isNotNull())
    date = _violations(used_days, "stage_date",
                       {"day": _strict_int("day"), "month": _strict_int("month"),
                        "year": _strict_int("year"), "week_of_year": _strict_int("week_of_year"),
                        "date": _strict_date("date")})
    return sale.unionByName(date)


FLAG_COLUMNS = {
    "stage_product": ["is_active"],
    "stage_store": ["is_active"],
    "stage_supplier": ["is_preferred"],
    "stage_date": ["is_weekend", "is_public_holiday", "is_eofy_month"],
}


def yn_flags(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw flag value per staged flag column with its parsed boolean."""
    parts = []
    for table, cols in FLAG_COLUMNS.items():
        stacked = tables[table].select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
            for c in cols])))
        parts.append(stacked.groupBy("column_name", "raw_value")
                     .agg(F.count(F.lit(1)).alias("occurrences"))
                     .select(F.lit(table).alias("table_name"), "column_name", "raw_value",
                             yn_flag("raw_value").alias("flag"),
                             F.col("occurrences").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def parseable_products(staged: DataFrame) -> DataFrame:
    """Staged product lines marked accepted, or with the reason they are rejected."""
    money = T.DecimalType(10, 2)
    cost_ok = plain_decimal("unit_cost_aud", money).isNotNull()
    price_ok = plain_decimal("unit_price_aud", money).isNotNull()
    reason = (F.when(F.col("product_id").isNull(), F.lit("missing_key"))
              .when(~cost_ok, F.lit("bad_cost")).when(~price_ok, F.lit("bad_price")))
    return staged.select(*STAGE_COLUMNS["dim_product"], "load_datetime",
                         reason.isNull().alias("accepted"), reason.alias("reason"))


def catalogue_margin(product: DataFrame) -> DataFrame:
    """Catalogue margin percentage of every product."""
    return product.select("product_id", "unit_cost_aud", "unit_price_aud",
                          catalogue_margin_expr(F.col("unit_cost_aud"),
                                                F.col("unit_price_aud")).alias("margin_pct"))


def collated_key_match(stage_sale: DataFrame, product: DataFrame, store: DataFrame) -> DataFrame:
    """Staged (product_id, store_id) pairs resolved to surrogate keys, ignoring case and
    trailing spaces."""
    pairs = stage_sale.groupBy("product_id", "store_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"))
    products = product.select(natural_key("product_id").alias("_np"), "product_key")
    stores = store.select(natural_key("store_id").alias("_ns"), "store_key")
    return (pairs.withColumn("_np", natural_key("product_id"))
            .withColumn("_ns", natural_key("store_id"))
            .join(bounded_broadcast(products), "_np", "left")
            .join(bounded_broadcast(stores), "_ns", "left")
            .select("product_id", "store_id", "product_key", "store_key", "lines"))


def price_change_audit(staged_product: DataFrame, product: DataFrame) -> DataFrame:
    """Catalogue price changes the staged product deliveries make, per product and delivery.

    Follows the product load: lines without a key, cost or price are left out, and so is a
    product with two different lines in one delivery.  Each delivery is compared with the
    price that the one before it left, the first with the warehouse.  Returns the old and
    new price, the change and the change in percent of the old price (null when that is 0).
    """
    money = T.DecimalType(10, 2)
    other = [F.col(c) for c in STAGE_COLUMNS["dim_product"] if c != "product_id"]
    staged = (staged_product
              .select(natural_key("product_id").alias("_nk"), "load_datetime", F.struct(*other).alias("_line"),
                      plain_decimal("unit_cost_aud", money).alias("_cost"),
                      plain_decimal("unit_price_aud", money).alias("new_price_aud"))
              .where(F.col("_nk").isNotNull() & F.col("_cost").isNotNull()
                     & F.col("new_price_aud").isNotNull())
              .groupBy("_nk", "load_datetime")
              .agg(F.count_distinct("_line").alias("_variants"), F.max("new_price_aud").alias("new_price_aud"))
              .where("_variants = 1"))
    before = F.lag("new_price_aud").over(Window.partitionBy("_nk").orderBy("load_datetime"))
    current = product.select(natural_key("product_id").alias("_nk"), "product_id", "unit_price_aud")
    changed = (staged.withColumn("_before", before).join(bounded_broadcast(current), "_nk")
               .withColumn("old_price_aud", F.coalesce("_before", "unit_price_aud"))
               .where(~F.col("new_price_aud").eqNullSafe(F.col("old_price_aud"))))
    change = (F.col("new_price_aud") - F.col("old_price_aud")).cast(T.DecimalType(11, 2))
    return changed.select(
        "product_id", "load_datetime", "old_price_aud", "new_price_aud",
        change.alias("change_aud"),
        round_ratio(change, F.col("old_price_aud"), multiplier=100,
                    out_type=T.DecimalType(20, 2)).alias("change_pct"))


def late_arrivals(staged_sale: DataFrame, late_days: int = 30) -> DataFrame:
    """Per delivery: sale lines dated more than ``late_days`` before the delivery.

    Counts lines with a parseable yyyyMMdd date: all of them, the late ones, and the
    oldest sale date seen, to size back-dated corrections per delivery.
    """
    dated = staged_sale.select(
        "load_datetime",
        F.try_to_date(F.trim(F.col("date_id")), "yyyyMMdd").alias("_day"))
    dated = dated.where(F.col("_day").isNotNull() & F.trim("date_id").rlike("^[0-9]{8}$"))
    lag = F.datediff(F.to_date("load_datetime"), F.col("_day"))
    return dated.groupBy("load_datetime").agg(
        F.count(F.lit(1)).cast("long").alias("dated_lines"),
        F.count_if(lag > late_days).cast("long").alias("late_lines"),
        F.min("_day").alias("oldest_sale_date"))
