"""Demand per subcategory for the coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import bounded_broadcast

SCHEMA = "category string, subcategory string, month date, actual_units bigint, forecast_units double"


def demand_forecast(sale: DataFrame, date: DataFrame, product: DataFrame, months: int = 3) -> DataFrame:
    """Units per subcategory for the next ``months`` months, and for the latest ones as a test.

    The units of all subcategories in the same month a year earlier, times their growth from
    year to year, give the month's total; a subcategory gets its share of the last twelve
    months.  Single subcategories are too small for a season of their own.  Forecasts of the
    latest months use only the sales before them.
    """
    number = F.year("full_date") * 12 + F.month("full_date") - 1
    monthly = (sale.groupBy("date_key", "product_key").agg(F.sum("quantity").alias("units"))
               .join(bounded_broadcast(date.select("date_key", number.alias("month"))), "date_key")
               .join(bounded_broadcast(product.select("product_key", "category", "subcategory")), "product_key")
               .groupBy("category", "subcategory", "month").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units")))
    # One row per month.
    totals = {r[0]: r[1] for r in monthly.groupBy("month").agg(F.sum("units")).collect()}
    if not totals:
        return sale.sparkSession.createDataFrame([], SCHEMA)
    first, last = min(totals), max(totals)

    def year_before(cut: int) -> int:
        return sum(totals.get(m, 0) for m in range(cut - 12, cut))

    rows, sums = [], []
    for month in range(last - months + 1, last + months + 1):
        cut = last + 1 if month > last else last - months + 1
        year, before = year_before(cut), year_before(cut - 12)
        growth = year / before if first <= cut - 24 and before > 0 else 1.0
        factor = max(0.0, totals.get(month - 12, 0) * growth / year) if year > 0 else 0.0
        sums += [F.sum(F.when(F.col("month").between(cut - 12, cut - 1), F.col("units")).otherwise(0)).alias(f"year_{month}"),
                 F.sum(F.when(F.col("month") == month, F.col("units")).otherwise(0)).alias(f"units_{month}")]
        rows.append(F.struct(
            F.make_date(F.lit(month // 12), F.lit(month % 12 + 1), F.lit(1)).alias("month"),
            (F.col(f"units_{month}") if month <= last else F.lit(None)).cast("long").alias("actual_units"),
            (F.greatest(F.col(f"year_{month}"), F.lit(0)) * F.lit(factor)).cast("double").alias("forecast_units")))
    return monthly.groupBy("category", "subcategory").agg(*sums).select(
        "category", "subcategory", F.inline(F.array(*rows)))
