"""Dashboard measures over the star: rolling revenue, EOFY comparison, supplier
risk and floor productivity, plus approximate aggregates for large facts.

The fact is always reduced first (per day, per product, per store) and the small
result is combined with the dimensions; windows run over days, never over fact
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.decimals import round_ratio
from tillroll.operators.joins import bounded_broadcast
from tillroll.plans.reports import MONEY, supplier_totals
from tillroll.session import checkpoint_root
from tillroll.sources.tables import Warehouse


def rolling_30d_revenue(wh: Warehouse) -> DataFrame:
    """Per calendar day: that day's revenue and the revenue of it and the 29 days before.

    Fact rows dated on a day missing from the calendar still count towards the
    rolling sums of the calendar days that follow it.
    """
    daily = (wh.sale.groupBy("date_key").agg(F.sum("revenue_aud").alias("_rev"))
             .withColumn("_day", F.try_to_date(F.col("date_key").cast("string"), "yyyyMMdd"))
             .where(F.col("_day").isNotNull()))
    days = wh.date.select("date_key", "full_date")
    timeline = (days.select(F.col("full_date").alias("_day"), F.lit(True).alias("_cal"))
                .unionByName(daily.select("_day", F.lit(False).alias("_cal")))
                .groupBy("_day").agg(F.max("_cal").alias("_cal"))
                .join(daily.select("_day", "_rev"), "_day", "left"))
    frame = Window.orderBy(F.unix_date("_day")).rangeBetween(-29, 0)
    rolled = timeline.select(
        "_day", "_cal", "_rev",
        F.coalesce(F.sum("_rev").over(frame), F.lit(0)).cast(MONEY).alias("rolling_30d_revenue"))
    return (days.join(rolled.where("_cal"), days.full_date == rolled._day, "left")
            .select("full_date", "date_key",
                    F.coalesce("_rev", F.lit(0)).cast(MONEY).alias("daily_revenue"),
                    F.coalesce("rolling_30d_revenue", F.lit(0)).cast(MONEY)
                    .alias("rolling_30d_revenue")))


def _fy_start(fy):
    """Start year of a financial year label such as FY2023/24."""
    return F.regexp_extract(fy, r"^FY([0-9]{4})", 1).try_cast("int")


def eofy_vs_prior_year(wh: Warehouse) -> DataFrame:
    """June (end of financial year) revenue per financial year against the year before."""
    eofy_days = wh.date.where(F.col("is_eofy_month")).select("date_key", "financial_year")
    per_fy = (wh.sale.select("date_key", "revenue_aud")
              .join(bounded_broadcast(eofy_days), "date_key")
              .groupBy("financial_year")
              .agg(F.sum("revenue_aud").cast(MONEY).alias("eofy_revenue"))
              .withColumn("_start", _fy_start(F.col("financial_year"))))
    # One row per financial year, read twice: written once instead of aggregating twice.
    checkpoint_root(wh.sale.sparkSession)
    per_fy = per_fy.checkpoint(eager=True)
    prior = per_fy.select((F.col("_start") + 1).alias("_next"),
                          F.col("eofy_revenue").alias("prior_eofy_revenue"))
    out = per_fy.join(prior, per_fy._start == prior._next, "left")
    variance = (F.col("eofy_revenue") - F.col("prior_eofy_revenue")).cast(T.DecimalType(23, 2))
    return out.select(
        "financial_year", "eofy_revenue", "prior_eofy_revenue", variance.alias("variance"),
        round_ratio(variance, F.col("prior_eofy_revenue"), multiplier=100,
                    out_type=T.DecimalType(30, 2)).alias("growth_pct"))


def weighted_supplier_risk(wh: Warehouse) -> DataFrame:
    """Cost-weighted supplier risk (1 - reliability) per supplier country and overall."""
    totals = supplier_totals(wh).select("supplier_id", "total_cost_aud")
    suppliers = (wh.supplier.select("supplier_id", "country", "reliability_score")
                 .join(totals, "supplier_id")
                 .where(F.col("total_cost_aud").isNotNull()
                        & F.col("reliability_score").isNotNull())
                 .withColumn("_weighted", F.col("total_cost_aud")
                             * (F.lit(1) - F.col("reliability_score"))))
    rolled = suppliers.rollup("country").agg(
        F.grouping("country").alias("_total"),
        F.count(F.lit(1)).alias("suppliers"),
        F.sum("total_cost_aud").cast(MONEY).alias("total_cost_aud"),
        F.sum("_weighted").alias("_wsum"))
    return rolled.select(
        "country", (F.col("_total") == 1).alias("is_total"),
        F.col("suppliers").cast("long"), "total_cost_aud",
        round_ratio(F.col("_wsum"), F.col("total_cost_aud"), num_scale=4, den_scale=2,
                    out_scale=4, out_type=T.DecimalType(20, 4)).alias("weighted_risk"))


def revenue_per_sqm_by_state(wh: Warehouse) -> DataFrame:
    """Revenue per square metre of floor area per state, counting each store's area once."""
    per_store = wh.sale.groupBy("store_key").agg(F.sum("revenue_aud").alias("_rev"))
    stores = (wh.store.select("store_key", F.rtrim("state").alias("state"), "floor_area_sqm")
              .join(per_store, "store_key", "left"))
    per_state = stores.groupBy("state").agg(
        F.count(F.lit(1)).alias("stores"),
        F.sum("_rev").cast(MONEY).alias("revenue"),
        F.sum("floor_area_sqm").cast("long").alias("floor_area_sqm"))
    area = F.col("floor_area_sqm")
    return per_state.select(
        "state", "stores", "revenue", "floor_area_sqm",
        F.when(area != 0, round_ratio(F.col("revenue"), area, den_scale=0,
                                      out_type=T.DecimalType(30, 2))).alias("revenue_per_sqm"))


def approx_monthly_transactions(wh: Warehouse, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct transactions (HyperLogLog++) and exact revenue per month and store.

    One pass with map-side partial sketches: no shuffle of sale ids.
    """
    rows = (wh.sale.select("date_key", "store_key", "sale_id", "revenue_aud")
            .join(bounded_broadcast(wh.date.select("date_key", "year", "month")), "date_key")
            .join(bounded_broadcast(wh.store.select("store_key", "store_id")), "store_key"))
    return rows.groupBy("year", "month", "store_id").agg(
        F.approx_count_distinct("sale_id", rsd=relative_sd).cast("long")
        .alias("approx_transactions"),
        F.sum("revenue_aud").cast(MONEY).alias("revenue_aud"))


def approx_selling_price_quartiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of selling price per product category.

    Uses mergeable quantile sketches (rank error about 1 / accuracy of the rows).
    """
    rows = (wh.sale.select("product_key", "net_unit_price")
            .where(F.col("net_unit_price").isNotNull())
            .join(bounded_broadcast(wh.product.select("product_key", "category")),
                  "product_key"))
    q = F.percentile_approx("net_unit_price", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    price = T.DecimalType(10, 2)
    return agg.select("category", F.col("rows").cast("long"),
                      F.col("_q")[0].cast(price).alias("p25"),
                      F.col("_q")[1].cast(price).alias("p50"),
                      F.col("_q")[2].cast(price).alias("p75"))


# Canonical sales channels, keyed by the channel text lower-cased with everything
# but letters removed (so "ONLINE ", "Click&Collect" and "In Store" fold together).
CANONICAL_CHANNELS = {
    "instore": "In-Store",
    "online": "Online",
    "clickcollect": "Click & Collect",
    "phone": "Phone",
}


def canonical_channel(channel):
    """The canonical channel name; unknown spellings keep their trimmed text."""
    folded = F.lower(F.regexp_replace(channel, "[^A-Za-z]", ""))
    mapping = F.create_map(*[F.lit(x) for kv in CANONICAL_CHANNELS.items() for x in kv])
    return F.coalesce(mapping[folded], F.trim(channel))


def channel_revenue_share(wh: Warehouse) -> DataFrame:
    """Monthly revenue per canonical channel and its share of the month's revenue."""
    rows = (wh.sale.select("date_key", "channel", "revenue_aud")
            .join(bounded_broadcast(wh.date.select("date_key", "year", "month")), "date_key")
            .withColumn("channel", canonical_channel(F.col("channel"))))
    monthly = rows.groupBy("year", "month", "channel").agg(
        F.sum("revenue_aud").cast(MONEY).alias("revenue_aud"),
        F.count(F.lit(1)).cast("long").alias("sales"))
    month_total = F.sum("revenue_aud").over(Window.partitionBy("year", "month"))
    return monthly.select(
        "year", "month", "channel", "revenue_aud", "sales",
        round_ratio(F.col("revenue_aud"), month_total, multiplier=100,
                    out_type=T.DecimalType(20, 2)).alias("revenue_share_pct"))
