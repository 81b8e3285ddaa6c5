"""The data dictionary: what every warehouse column means and holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Meanings of columns, for every table that has them.
MEANINGS = {
    "date_key": "calendar day as yyyyMMdd", "full_date": "calendar day", "day": "day of the month",
    "month": "month of the year, 1 to 12", "month_name": "English name of the month",
    "quarter": "calendar quarter, Q1 to Q4", "year": "calendar year",
    "financial_year": "Australian financial year, July to June", "week_of_year": "ISO week number",
    "day_of_week": "English name of the weekday", "is_weekend": "whether the day is a Saturday or Sunday",
    "is_public_holiday": "whether the day is a public holiday",
    "is_eofy_month": "whether the day lies in June, the last month of the financial year",
    "season": "season of the southern hemisphere",
    "supplier_key": "key of the supplier in the warehouse", "supplier_id": "supplier number of the source system",
    "supplier_name": "name of the supplier", "country": "country that the supplier delivers from",
    "lead_time_days": "days from order to delivery", "reliability_score": "share of deliveries as agreed, 0 to 1",
    "contract_start": "first day of the supplier's contract", "payment_terms_days": "days until an invoice is due",
    "is_preferred": "whether buyers prefer the supplier",
    "product_key": "key of the product in the warehouse", "product_id": "product number of the source system",
    "product_name": "name of the product", "category": "product category", "subcategory": "division of the category",
    "brand": "brand of the product", "unit_cost_aud": "catalogue cost of one unit in AUD",
    "unit_price_aud": "catalogue price of one unit in AUD", "weight_kg": "weight of one unit in kilograms",
    "country_of_origin": "country where the product is made", "is_active": "whether it is still in use",
    "store_key": "key of the store in the warehouse", "store_id": "store number of the source system",
    "store_name": "name of the store", "city": "city of the store", "state": "state or territory of the store",
    "postcode": "postcode of the store", "store_type": "kind of store", "open_date": "day on which the store opened",
    "floor_area_sqm": "sales floor in square metres",
    "sale_key": "key of the sale line in the warehouse, in load order", "sale_id": "sale number of the source system",
    "channel": "channel of the sale, such as Online", "quantity": "units sold",
    "discount_pct": "discount in percent of the price", "net_unit_price": "price of one unit after discount in AUD",
    "revenue_aud": "revenue of the line in AUD", "cost_aud": "cost of the units sold in AUD",
    "gross_profit_aud": "revenue less cost in AUD", "gst_aud": "goods and services tax in AUD",
    "payment_method": "how the customer paid", "dw_insert_datetime": "time when the row was loaded",
    "log_id": "key of the log row", "check_name": "name of the data-quality check",
    "table_name": "table that was checked", "check_type": "kind of check", "status": "PASS, FAIL or WARN",
    "records_checked": "rows that the check read", "records_failed": "rows that broke the rule",
    "details": "finding in words", "run_datetime": "time of the check run",
}
# Columns that mean something else in one table.
TABLE_MEANINGS = {("wh_supplier", "category"): "material that the supplier delivers",
                  ("wh_sale", "unit_price_aud"): "price of one unit before discount in AUD"}


def data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: place, type, meaning, null and distinct values, and range as text.

    Every column is grouped by value on its own.  Its scan reads that column alone, and values
    combine before the shuffle, which counting all distinct values in one aggregate would not do.
    """
    parts = []
    for table, df in tables.items():
        for place, field in enumerate(df.schema.fields, 1):
            name = field.name
            meaning = TABLE_MEANINGS.get((table, name)) or MEANINGS.get(name) or name.replace("_", " ")
            value = F.col(f"`{name}`").alias("value")
            parts.append(df.groupBy(value).agg(F.count(F.lit(1)).alias("n")).agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                F.count("value").alias("distinct_count"), F.min("value").cast("string").alias("min_value"),
                F.max("value").cast("string").alias("max_value"),
            ).select(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.lit(place).alias("position"),
                     F.lit(field.dataType.simpleString()).alias("data_type"), F.lit(meaning).alias("description"),
                     "row_count", "null_count", "distinct_count", "min_value", "max_value"))
    return reduce(DataFrame.unionByName, parts)
