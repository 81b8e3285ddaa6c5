"""Declared schemas of the staging, warehouse and log tables.

Staging tables hold every field as nullable text plus ``load_datetime``; the
warehouse is typed.  Money is decimal and never passes through a double.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S, True) for n in names]


STAGE_COLUMNS = {
    "dim_date": ["date_id", "date", "day", "month", "month_name", "quarter", "year", "financial_year",
                 "week_of_year", "day_of_week", "is_weekend", "is_public_holiday", "is_eofy_month",
                 "season"],
    "dim_supplier": ["supplier_id", "supplier_name", "country", "category", "lead_time_days",
                     "reliability_score", "contract_start", "payment_terms_days", "is_preferred"],
    "dim_product": ["product_id", "product_name", "category", "subcategory", "brand", "supplier_id",
                    "unit_cost_aud", "unit_price_aud", "weight_kg", "country_of_origin", "is_active"],
    "dim_store": ["store_id", "store_name", "city", "state", "postcode", "store_type", "open_date",
                  "floor_area_sqm", "is_active"],
    "fact_sales": ["sale_id", "date_id", "product_id", "store_id", "channel", "quantity",
                   "unit_price_aud", "discount_pct", "net_unit_price", "revenue_aud", "cost_aud",
                   "gross_profit_aud", "gst_aud", "payment_method"],
}

STAGING = {
    name: T.StructType(_text(*cols) + [T.StructField("load_datetime", TS, True)])
    for name, cols in STAGE_COLUMNS.items()
}


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


DIM_DATE = T.StructType([
    _f("date_key", T.IntegerType(), False), _f("full_date", T.DateType(), False),
    _f("day", T.ShortType(), False), _f("month", T.ShortType(), False),
    _f("month_name", S, False), _f("quarter", S, False), _f("year", T.ShortType(), False),
    _f("financial_year", S, False), _f("week_of_year", T.ShortType(), False),
    _f("day_of_week", S, False), _f("is_weekend", T.BooleanType(), False),
    _f("is_public_holiday", T.BooleanType(), False), _f("is_eofy_month", T.BooleanType(), False),
    _f("season", S, False),
])

DIM_SUPPLIER = T.StructType([
    _f("supplier_key", T.LongType(), False), _f("supplier_id", S, False),
    _f("supplier_name", S, False), _f("country", S), _f("category", S),
    _f("lead_time_days", T.IntegerType()), _f("reliability_score", T.DecimalType(4, 2)),
    _f("contract_start", T.DateType()), _f("payment_terms_days", T.IntegerType()),
    _f("is_preferred", T.BooleanType(), False), _f("dw_insert_datetime", TS),
])

DIM_PRODUCT = T.StructType([
    _f("product_key", T.LongType(), False), _f("product_id", S, False),
    _f("product_name", S, False), _f("category", S, False), _f("subcategory", S, False),
    _f("brand", S), _f("supplier_id", S), _f("unit_cost_aud", T.DecimalType(10, 2), False),
    _f("unit_price_aud", T.DecimalType(10, 2), False), _f("weight_kg", T.DecimalType(5, 2)),
    _f("country_of_origin", S), _f("is_active", T.BooleanType(), False),
    _f("dw_insert_datetime", TS),
])

DIM_STORE = T.StructType([
    _f("store_key", T.LongType(), False), _f("store_id", S, False), _f("store_name", S, False),
    _f("city", S, False), _f("state", S, False), _f("postcode", S), _f("store_type", S),
    _f("open_date", T.DateType()), _f("floor_area_sqm", T.IntegerType()),
    _f("is_active", T.BooleanType(), False), _f("dw_insert_datetime", TS),
])

FACT_SALES = T.StructType([
    _f("sale_key", T.LongType(), False), _f("sale_id", S, False),
    _f("date_key", T.IntegerType(), False), _f("product_key", T.LongType(), False),
    _f("store_key", T.LongType(), False), _f("channel", S, False),
    _f("quantity", T.IntegerType(), False), _f("unit_price_aud", T.DecimalType(10, 2), False),
    _f("discount_pct", T.DecimalType(5, 2), False), _f("net_unit_price", T.DecimalType(10, 2), False),
    _f("revenue_aud", T.DecimalType(12, 2), False), _f("cost_aud", T.DecimalType(12, 2), False),
    _f("gross_profit_aud", T.DecimalType(12, 2), False), _f("gst_aud", T.DecimalType(10, 2), False),
    _f("payment_method", S), _f("dw_insert_datetime", TS),
])

CHECK_LOG = T.StructType([
    _f("log_id", T.LongType(), False), _f("check_name", S, False), _f("table_name", S, False),
    _f("check_type", S, False), _f("status", S, False), _f("records_checked", T.LongType()),
    _f("records_failed", T.LongType()), _f("details", S), _f("run_datetime", TS, False),
])

WAREHOUSE = {
    "dim_date": DIM_DATE,
    "dim_supplier": DIM_SUPPLIER,
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "fact_sales": FACT_SALES,
}

# Money columns of the fact with their declared decimal types.
FACT_MONEY = {
    "unit_price_aud": T.DecimalType(10, 2),
    "discount_pct": T.DecimalType(5, 2),
    "net_unit_price": T.DecimalType(10, 2),
    "revenue_aud": T.DecimalType(12, 2),
    "cost_aud": T.DecimalType(12, 2),
    "gross_profit_aud": T.DecimalType(12, 2),
    "gst_aud": T.DecimalType(10, 2),
}


def nullable(schema: T.StructType) -> T.StructType:
    """The same columns with every field nullable, as dirty tables are read."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
