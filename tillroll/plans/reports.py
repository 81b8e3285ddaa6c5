"""The six warehouse reports.

Each report is a lazy DataFrame over the star schema; nothing is stored.  None
filters on ``is_active``.  Sums skip nulls and are null when every value is
null; averages and margins are rounded to two places, halves away from zero,
exactly (see :mod:`tillroll.functions.decimals`).

Scale notes: dimensions are joined to the fact with bounded broadcasts (the
calendar and store tables are small by nature; the product table is checked),
so the fact is never shuffled for a join.  Reports that keep every dimension
row (products, stores, suppliers) aggregate the fact by key first and then
left-join the small aggregate to the dimension.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.decimals import margin_pct, round_mean, round_ratio
from tillroll.operators.joins import bounded_broadcast
from tillroll.operators.keys import number_rows
from tillroll.operators.ranking import dense_rank_desc
from tillroll.session import checkpoint_root
from tillroll.sources.tables import Warehouse

MONEY = T.DecimalType(22, 2)


def _sum(col: str, dtype: T.DataType = MONEY) -> Column:
    return F.sum(col).cast(dtype)


def _with_transactions(rows: DataFrame, keys: list[str], name: str, aggs: list[Column]) -> DataFrame:
    """Aggregate per ``keys``, with the number of distinct sales first.

    Sale ids are nearly unique, so counting them beside the sums would shuffle the measures of
    every row.  Here only keys and ids are shuffled per row, and the sums combine before theirs.
    """
    sums = rows.groupBy(*keys).agg(*aggs)
    ids = rows.select(*keys, "sale_id").distinct().groupBy(*keys).agg(F.count("sale_id").alias(name))
    # Every group has one row of each kind, which meet without a join on keys that may be null.
    measures = [c for c in sums.columns if c not in keys]
    return ids.unionByName(sums, allowMissingColumns=True).groupBy(*keys).agg(*[F.max(c).alias(c) for c in (name, *measures)])


def star(wh: Warehouse, date_cols: list[str], store_cols: list[str], product_cols: list[str],
         fact_cols: list[str]) -> DataFrame:
    """Fact rows inner-joined to the listed attributes of date, store and product."""
    fact = wh.sale.select("date_key", "store_key", "product_key", *fact_cols)
    out = fact
    if date_cols:
        out = out.join(bounded_broadcast(wh.date.select("date_key", *date_cols)), "date_key")
    if store_cols:
        out = out.join(bounded_broadcast(wh.store.select("store_key", *store_cols)), "store_key")
    if product_cols:
        out = out.join(bounded_broadcast(wh.product.select("product_key", *product_cols)),
                       "product_key")
    return out


def _numbered(dimension: DataFrame, key: str, cols: list[str], number: str) -> tuple[DataFrame, DataFrame]:
    """Number the distinct combinations of some attributes of a dimension.

    Returns the number of each dimension row beside its ``key``, and the attributes of each number.
    """
    combinations = bounded_broadcast(number_rows(dimension.select(*cols).distinct(), cols, number))
    named = combinations.select(number, *[F.col(c).alias(f"_{c}") for c in cols])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cols])
    return dimension.select(key, *cols).join(named, same).select(key, number), combinations


SALES_MONTHLY_ATTRIBUTES = {
    "date": ["year", "month", "month_name", "financial_year", "quarter", "season"],
    "store": ["state", "city", "store_type"],
    "product": ["category", "subcategory", "brand"],
}
SALES_MONTHLY_KEYS = [*chain.from_iterable(SALES_MONTHLY_ATTRIBUTES.values()), "channel", "payment_method"]


def sales_monthly(wh: Warehouse) -> DataFrame:
    """Monthly sales measures by calendar, store, product and sale attributes.

    There may be nearly as many groups as sales, so sales are grouped by three numbers in place of
    twelve attributes, which a task would hold once per group.
    """
    numbers, attributes = {}, {}
    for name, cols in SALES_MONTHLY_ATTRIBUTES.items():
        numbers[name], attributes[name] = _numbered(getattr(wh, name), f"{name}_key", cols, f"_{name}_no")
    keys = [f"_{name}_no" for name in attributes]
    rows = star(wh.with_tables(**numbers), *[[key] for key in keys],
                ["channel", "payment_method", "sale_id", "quantity", "revenue_aud", "cost_aud",
                 "gross_profit_aud", "gst_aud", "discount_pct", "net_unit_price"])
    agg = _with_transactions(rows, [*keys, "channel", "payment_method"], "transaction_count", [
        F.sum("quantity").cast("long").alias("units_sold"),
        _sum("revenue_aud").alias("total_revenue_aud"),
        _sum("cost_aud").alias("total_cost_aud"),
        _sum("gross_profit_aud").alias("total_gross_profit_aud"),
        _sum("gst_aud", T.DecimalType(20, 2)).alias("total_gst_aud"),
        F.sum("discount_pct").alias("_disc_sum"), F.count("discount_pct").alias("_disc_n"),
        F.sum("net_unit_price").alias("_price_sum"), F.count("net_unit_price").alias("_price_n"),
    ])
    for key, named in zip(keys, attributes.values(), strict=True):
        agg = agg.join(named, key)
    return agg.select(
        *SALES_MONTHLY_KEYS, "transaction_count", "units_sold", "total_revenue_aud",
        "total_cost_aud", "total_gross_profit_aud", "total_gst_aud",
        round_mean(F.col("_disc_sum"), F.col("_disc_n"), out_type=T.DecimalType(15, 2))
        .alias("avg_discount_pct"),
        round_mean(F.col("_price_sum"), F.col("_price_n"), out_type=T.DecimalType(20, 2))
        .alias("avg_selling_price"),
        margin_pct(F.col("total_gross_profit_aud"), F.col("total_revenue_aud"))
        .alias("gross_margin_pct"),
    )


def sales_for_period(wh: Warehouse, first: date, last: date) -> DataFrame:
    """``sales_monthly`` over the sales of the days ``first`` to ``last``, both included.

    ``wh.sale`` is laid out by ``year_month``.  Only the folders of months with a day in the
    period are read; the calendar decides which those are, a few values at most per year.
    """
    days = wh.date.where(F.col("full_date").between(F.lit(first), F.lit(last)))
    months = [r[0] for r in days.select(F.floor(F.col("date_key") / 100).cast("int")).distinct().collect()]
    return sales_monthly(wh.with_tables(date=days, sale=wh.sale.where(F.col("year_month").isin(months))))


def sales_yoy(wh: Warehouse, materialize: bool = True) -> DataFrame:
    """Monthly revenue by category and state against the same month one year earlier.

    With ``materialize`` the small monthly aggregate is written once and self-joined
    (the fact is read once); without it the report stays fully lazy, as a SQL view
    must, and Spark aggregates the fact for each side of the self-join.
    """
    rows = star(wh, ["year", "month", "month_name"], ["state"], ["category"],
                ["sale_id", "revenue_aud", "gross_profit_aud"])
    monthly = _with_transactions(
        rows, ["year", "month", "month_name", "category", "state"], "current_transactions",
        [_sum("revenue_aud").alias("current_revenue"),
         _sum("gross_profit_aud").alias("current_gp")])
    # The monthly aggregate is small and read twice (this year, last year): write it
    # once so the fact is not scanned and aggregated a second time.
    if materialize:
        checkpoint_root(wh.sale.sparkSession)
        monthly = monthly.checkpoint(eager=True)
    prior = monthly.select(
        (F.col("year") + 1).cast("smallint").alias("_next_year"), F.col("month").alias("_m"),
        F.col("category").alias("_c"), F.col("state").alias("_s"),
        F.col("current_revenue").alias("prior_year_revenue"))
    # Plain equality: a null category or state never matches its prior year.
    joined = monthly.join(
        prior,
        (monthly.year == prior._next_year) & (monthly.month == prior._m)
        & (monthly.category == prior._c) & (monthly.state == prior._s),
        "left")
    variance = (F.col("current_revenue") - F.col("prior_year_revenue")).cast(T.DecimalType(23, 2))
    return joined.select(
        "year", "month", "month_name", "category", "state", "current_revenue",
        "prior_year_revenue", variance.alias("revenue_variance"),
        round_ratio(variance, F.col("prior_year_revenue"), multiplier=100,
                    out_type=T.DecimalType(30, 2)).alias("revenue_growth_pct"),
        "current_gp", "current_transactions")


def catalogue_margin_expr(cost: Column, price: Column) -> Column:
    """Catalogue margin: round((price - cost) / price * 100, 2) as decimal(5,2).

    Null when price is 0 or null, cost is null, or the value does not fit.
    """
    value = round_ratio(price - cost, price, multiplier=100, out_type=T.DecimalType(38, 2))
    return value.try_cast(T.DecimalType(5, 2))


def _product_sales(wh: Warehouse) -> DataFrame:
    return _with_transactions(wh.sale, ["product_key"], "total_transactions", [
        F.sum("quantity").cast("long").alias("total_units_sold"),
        _sum("revenue_aud").alias("total_revenue_aud"),
        _sum("gross_profit_aud").alias("total_gross_profit_aud"),
        F.sum("discount_pct").alias("_disc_sum"), F.count("discount_pct").alias("_disc_n"),
        F.min("net_unit_price").alias("min_selling_price"),
        F.max("net_unit_price").alias("max_selling_price"),
    ])


def product_performance(wh: Warehouse, materialize: bool = True) -> DataFrame:
    """Sales, margins, price range and revenue rank for every product, sold or not.

    With ``materialize`` the sales per product are written once, and both the rank and the
    report read them.  Without it nothing runs until the report is read, as a SQL view must.
    """
    sales = _product_sales(wh)
    if materialize:
        checkpoint_root(wh.sale.sparkSession)
        sales = sales.checkpoint(eager=True)
    supplier = wh.supplier.select(
        F.col("supplier_id").alias("_sid"), "supplier_name",
        F.col("country").alias("supplier_country"), "lead_time_days", "reliability_score")
    products = wh.product.join(sales, "product_key", "left")
    products = products.join(bounded_broadcast(supplier),
                             products.supplier_id == supplier._sid, "left")
    ranked = dense_rank_desc(products, "total_revenue_aud", "revenue_rank", lazy=not materialize)
    return ranked.select(
        "product_id", "product_name", "category", "subcategory", "brand", "unit_cost_aud",
        "unit_price_aud",
        catalogue_margin_expr(F.col("unit_cost_aud"), F.col("unit_price_aud"))
        .alias("catalogue_margin_pct"),
        "country_of_origin", "supplier_name", "supplier_country", "lead_time_days",
        "reliability_score",
        F.coalesce("total_transactions", F.lit(0)).cast("long").alias("total_transactions"),
        "total_units_sold", "total_revenue_aud", "total_gross_profit_aud",
        margin_pct(F.col("total_gross_profit_aud"), F.col("total_revenue_aud"))
        .alias("actual_margin_pct"),
        round_mean(F.col("_disc_sum"), F.col("_disc_n"), out_type=T.DecimalType(15, 2))
        .alias("avg_discount_pct"),
        "min_selling_price", "max_selling_price", F.col("revenue_rank").cast("int"))


def store_performance(wh: Warehouse) -> DataFrame:
    """Sales and floor productivity per store and financial year, idle stores included."""
    fy = wh.sale.select("store_key", "date_key", "sale_id", "quantity", "revenue_aud",
                        "gross_profit_aud").join(
        bounded_broadcast(wh.date.select("date_key", "financial_year")), "date_key", "left")
    per_store = _with_transactions(fy, ["store_key", "financial_year"], "total_transactions", [
        F.sum("quantity").cast("long").alias("total_units_sold"),
        _sum("revenue_aud").alias("total_revenue_aud"),
        _sum("gross_profit_aud").alias("total_gross_profit_aud"),
        F.sum("revenue_aud").alias("_rev_sum"), F.count("revenue_aud").alias("_rev_n"),
    ])
    stores = wh.store.join(per_store, "store_key", "left")
    area = F.col("floor_area_sqm")
    return stores.select(
        "store_id", "store_name", "city", "state", "store_type", "floor_area_sqm", "open_date",
        "financial_year",
        F.coalesce("total_transactions", F.lit(0)).cast("long").alias("total_transactions"),
        "total_units_sold", "total_revenue_aud", "total_gross_profit_aud",
        F.when(area != 0, round_ratio(F.col("total_revenue_aud"), area, den_scale=0,
                                      out_type=T.DecimalType(30, 2))).alias("revenue_per_sqm"),
        round_mean(F.col("_rev_sum"), F.col("_rev_n"), out_type=T.DecimalType(20, 2))
        .alias("avg_transaction_value"),
        margin_pct(F.col("total_gross_profit_aud"), F.col("total_revenue_aud"))
        .alias("gross_margin_pct"))


SEASONALITY_KEYS = ["year", "month", "month_name", "season", "is_public_holiday", "is_weekend",
                    "is_eofy_month", "category", "channel"]


def seasonality(wh: Warehouse) -> DataFrame:
    """Sales by month, day type, category and channel with a three-row moving average.

    The moving average spans this row and the two before it within a category and
    channel, ordered by year, month and the three day-type flags; it is a row
    frame, not three calendar months (see :func:`seasonality_true_3m`).
    """
    rows = star(wh, ["year", "month", "month_name", "season", "is_public_holiday", "is_weekend",
                     "is_eofy_month"], [], ["category"],
                ["channel", "sale_id", "revenue_aud", "quantity"])
    agg = _with_transactions(rows, SEASONALITY_KEYS, "transactions", [
        _sum("revenue_aud").alias("revenue_aud"),
        F.sum("revenue_aud").alias("_rev_sum"), F.count("revenue_aud").alias("_rev_n"),
        F.sum("quantity").cast("long").alias("units_sold"),
    ])
    frame = (Window.partitionBy("category", "channel")
             .orderBy("year", "month", "is_public_holiday", "is_weekend", "is_eofy_month")
             .rowsBetween(-2, 0))
    return agg.select(
        *SEASONALITY_KEYS, "transactions", "revenue_aud",
        round_mean(F.col("_rev_sum"), F.col("_rev_n"), out_type=T.DecimalType(20, 2))
        .alias("avg_basket_size"),
        "units_sold",
        round_mean(F.sum("revenue_aud").over(frame), F.count("revenue_aud").over(frame),
                   out_type=T.DecimalType(26, 2)).alias("rolling_3m_avg_revenue"))


def seasonality_true_3m(wh: Warehouse) -> DataFrame:
    """Monthly revenue by category and channel with a three-calendar-month moving average."""
    rows = star(wh, ["year", "month"], [], ["category"], ["channel", "revenue_aud"])
    monthly = rows.groupBy("year", "month", "category", "channel").agg(
        _sum("revenue_aud").alias("revenue_aud"))
    month_index = F.col("year").cast("int") * 12 + F.col("month").cast("int")
    frame = (Window.partitionBy("category", "channel").orderBy(month_index)
             .rangeBetween(-2, 0))
    return monthly.select(
        "year", "month", "category", "channel", "revenue_aud",
        round_mean(F.sum("revenue_aud").over(frame), F.count("revenue_aud").over(frame),
                   out_type=T.DecimalType(26, 2)).alias("rolling_3m_avg_revenue"))


def risk_band(score: Column) -> Column:
    """Supplier risk from reliability: Low at 0.95 or above, Medium at 0.85, else High."""
    return (F.when(score >= 0.95, "Low Risk").when(score >= 0.85, "Medium Risk")
            .otherwise("High Risk"))


def lead_time_band(days: Column) -> Column:
    """Lead-time band: Fast up to 14 days, Standard up to 30, else Long Lead."""
    return (F.when(days <= 14, "Fast (<= 14 days)").when(days <= 30, "Standard (15-30 days)")
            .otherwise("Long Lead (> 30 days)"))


def supplier_totals(wh: Warehouse) -> DataFrame:
    """Per supplier_id: distinct products and the sums of their fact rows."""
    per_product = wh.sale.groupBy("product_key").agg(
        F.sum("quantity").alias("_qty"), F.sum("cost_aud").alias("_cost"),
        F.sum("gross_profit_aud").alias("_gp"), F.sum("revenue_aud").alias("_rev"))
    products = wh.product.select("product_key", "product_id", "supplier_id").join(
        per_product, "product_key", "left")
    return products.groupBy("supplier_id").agg(
        F.count_distinct("product_id").alias("product_count"),
        F.sum("_qty").cast("long").alias("total_units_ordered"),
        F.sum("_cost").cast(MONEY).alias("total_cost_aud"),
        F.sum("_gp").cast(MONEY).alias("_gp"), F.sum("_rev").cast(MONEY).alias("_rev"))


def supplier_analysis(wh: Warehouse) -> DataFrame:
    """Volume, cost, margin, risk band and lead-time band for every supplier."""
    totals = supplier_totals(wh)
    out = wh.supplier.join(totals, "supplier_id", "left")
    return out.select(
        "supplier_id", "supplier_name", "country", "category", "lead_time_days",
        "reliability_score", "payment_terms_days", "is_preferred",
        F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"),
        "total_units_ordered", "total_cost_aud",
        margin_pct(F.col("_gp"), F.col("_rev")).alias("avg_margin_pct"),
        risk_band(F.col("reliability_score")).alias("risk_category"),
        lead_time_band(F.col("lead_time_days")).alias("lead_time_band"))
