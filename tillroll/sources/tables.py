"""Reading the warehouse and staging tables from a folder of Parquet tables.

A folder holds one Parquet table per name: ``stage_date``, ``stage_supplier``,
``stage_product``, ``stage_store``, ``stage_sale`` (raw deliveries as text),
``wh_date``, ``wh_supplier``, ``wh_product``, ``wh_store``, ``wh_sale`` (the
current star schema) and ``check_log``.  Reads are lazy; column pruning and
filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

STAGE_TABLES = {
    "dim_date": "stage_date",
    "dim_supplier": "stage_supplier",
    "dim_product": "stage_product",
    "dim_store": "stage_store",
    "fact_sales": "stage_sale",
}
WAREHOUSE_TABLES = {
    "dim_date": "wh_date",
    "dim_supplier": "wh_supplier",
    "dim_product": "wh_product",
    "dim_store": "wh_store",
    "fact_sales": "wh_sale",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder, by name."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Warehouse:
    """The star schema: four dimensions and the sales fact."""

    date: DataFrame
    supplier: DataFrame
    product: DataFrame
    store: DataFrame
    sale: DataFrame

    def with_tables(self, **changes: DataFrame) -> "Warehouse":
        return replace(self, **changes)

    def as_dict(self) -> dict[str, DataFrame]:
        return {f"dim_{f.name}" if f.name != "sale" else "fact_sales": getattr(self, f.name)
                for f in fields(self)}


@dataclass(frozen=True)
class Staging:
    """The five staging tables: every delivery received, as text."""

    date: DataFrame
    supplier: DataFrame
    product: DataFrame
    store: DataFrame
    sale: DataFrame


def read_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(*(read_table(spark, folder, WAREHOUSE_TABLES[t])
                       for t in ("dim_date", "dim_supplier", "dim_product", "dim_store",
                                 "fact_sales")))


def read_staging(spark: SparkSession, folder: str) -> Staging:
    return Staging(*(read_table(spark, folder, STAGE_TABLES[t])
                     for t in ("dim_date", "dim_supplier", "dim_product", "dim_store",
                               "fact_sales")))


def read_check_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "check_log")
