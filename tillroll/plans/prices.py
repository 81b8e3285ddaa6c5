"""Product prices over time: their history from staged deliveries, and margins at past costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.decimals import round_ratio
from tillroll.functions.parse import natural_key
from tillroll.operators.joins import bounded_broadcast
from tillroll.operators.keys import max_key, number_rows
from tillroll.plans.reports import MONEY

PRICE_COLUMNS = ["price_key", "product_key", "valid_from", "valid_to", "unit_cost_aud", "unit_price_aud"]


def price_history(accepted: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """The price history after some product deliveries.

    ``accepted`` holds the lines that the product load accepts (``product_id``,
    ``load_datetime``, ``unit_cost_aud``, ``unit_price_aud``), ``products`` the loaded product
    table, and ``prices`` the history so far.  A delivery that changes a product's cost or
    price ends the range in force on the day before and starts a new one.  A range that starts
    on the day of the delivery or later takes the new cost and price itself.  A product without
    a range in force gets one.  The range in force is the latest without an end; all others stay
    as they are, and existing rows keep their ``price_key``.

    After a line, the range in force always has the line's cost and price.  So it is enough to
    compare each line with the one before, without going through deliveries one by one.
    """
    latest = Window.partitionBy("product_key", F.col("valid_to").isNull()).orderBy(
        F.desc("valid_from"), F.desc("price_key"))
    ranked = prices.select(*PRICE_COLUMNS).withColumn("_place", F.row_number().over(latest))
    in_force = F.col("valid_to").isNull() & (F.col("_place") == 1)
    current = ranked.where(in_force).drop("_place", "valid_to")

    keys = products.select("product_key", natural_key("product_id").alias("_id"))
    lines = (accepted.select(natural_key("product_id").alias("_id"), "load_datetime", "unit_cost_aud", "unit_price_aud")
             .join(bounded_broadcast(keys), "_id").drop("_id")
             .join(current.select("product_key", F.col("valid_from").alias("_since"),
                                  F.struct("unit_cost_aud", "unit_price_aud").alias("_old")), "product_key", "left"))
    values = F.struct("unit_cost_aud", "unit_price_aud")
    before = F.lag(values).over(Window.partitionBy("product_key").orderBy("load_datetime"))
    changes = (lines.withColumn("_before", F.coalesce(before, "_old"))
               .where(~values.eqNullSafe(F.col("_before")))
               .select("product_key", F.greatest(F.to_date("load_datetime"), "_since").alias("valid_from"),
                       "load_datetime", values.alias("_values"), F.lit(None).cast("long").alias("price_key")))
    # The range in force counts as the first change, so that it is ended or altered like the others.
    starts = changes.unionByName(current.select(
        "product_key", "valid_from", F.lit("0001-01-01 00:00:00").cast(T.TimestampNTZType()).alias("load_datetime"),
        values.alias("_values"), "price_key"))
    following = F.lead("valid_from").over(Window.partitionBy("product_key").orderBy("valid_from"))
    ranges = (starts.groupBy("product_key", "valid_from")
              .agg(F.max_by("_values", "load_datetime").alias("_values"), F.max("price_key").alias("price_key"))
              .select("price_key", "product_key", "valid_from", F.date_sub(following, 1).alias("valid_to"), "_values.*"))
    added = number_rows(ranges.where("price_key is null").drop("price_key"), ["valid_from", "product_key"],
                        "price_key", base=max_key(prices, "price_key"))
    return (ranked.where(~in_force).drop("_place")
            .unionByName(ranges.where("price_key is not null")).unionByName(added).select(*PRICE_COLUMNS))


def with_product_ids(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Price ranges under the natural id of their product, null for an unknown key."""
    ids = products.groupBy("product_key").agg(F.min("product_id").alias("product_id"))
    return prices.join(bounded_broadcast(ids), "product_key", "left").select("product_id", *PRICE_COLUMNS[2:])


def margin_at_time_of_sale(sale: DataFrame, date: DataFrame, product: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly margin per category at the product costs in force on the day of sale.

    Of several ranges in force the latest start counts, then the highest ``price_key``.  Sales
    without a range in force are counted apart and take no part in the sums.  The fact is summed
    per product and day first, so ranges meet at most one row per product and day.
    """
    daily = (sale.where("revenue_aud is not null and quantity is not null").groupBy("product_key", "date_key")
             .agg(F.sum("revenue_aud").alias("revenue"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("rows"))
             .join(bounded_broadcast(date.select("date_key", "full_date", "year", "month")), "date_key")
             .join(bounded_broadcast(product.select("product_key", "category")), "product_key"))
    ranges = prices.select("product_key", "valid_from", "valid_to", "price_key", "unit_cost_aud")
    costs = (daily.select("product_key", "full_date").distinct().join(ranges, "product_key")
             .where("valid_from <= full_date and (valid_to is null or valid_to >= full_date)")
             .groupBy("product_key", "full_date")
             .agg(F.max_by("unit_cost_aud", F.struct("valid_from", "price_key")).alias("cost")))
    priced = F.col("cost").isNotNull()
    monthly = (daily.join(costs, ["product_key", "full_date"], "left").groupBy("year", "month", "category")
               .agg(F.sum(F.when(priced, F.col("revenue"))).cast(MONEY).alias("revenue_aud"),
                    F.sum(F.col("units").cast("decimal(18,0)") * F.col("cost")).cast(MONEY).alias("cost_at_sale_aud"),
                    F.coalesce(F.sum(F.when(~priced, F.col("rows"))), F.lit(0)).cast("long").alias("unpriced_rows")))
    profit = F.col("revenue_aud") - F.col("cost_at_sale_aud")
    return monthly.select(
        "year", "month", "category", "revenue_aud", "cost_at_sale_aud",
        round_ratio(profit, F.col("revenue_aud"), multiplier=100, out_type=T.DecimalType(20, 2)).alias("margin_pct"),
        "unpriced_rows")
