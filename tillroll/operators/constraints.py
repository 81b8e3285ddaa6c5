"""Declared table rules checked before a write.

Spark writes Parquet without checking NOT NULL, keys or references, so the
rules are evaluated as aggregates and anti-joins first, and a write that
would break one is refused.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """A write was refused because a table rule is broken.

    ``broken`` has (table, rule, column, rows that break it) for each such rule.
    """

    def __init__(self, message: str, broken: list[tuple[str, str, str, int]] | None = None):
        super().__init__(message)
        self.broken = broken or []


def require_unique(df: DataFrame, cols: list[Column | str], table: str) -> None:
    """Raise when two rows share the key ``cols``."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    dup = (df.groupBy(*exprs).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").limit(1)
           .count())
    if dup:
        raise ConstraintViolation(f"{table}: duplicate key {cols}")


def rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking the declared not-null, unique, foreign-key and length rules.

    One row per (table_name, rule, column_name) with violations > 0.  Tables are
    keyed by their warehouse names: wh_sale, wh_product, wh_store, wh_supplier,
    wh_date.  Row rules of a table are fused into one aggregate; unique rules
    count the rows whose value occurs more than once; foreign keys aggregate the
    fact by key before the anti-join.
    """
    sale, product, store = tables["wh_sale"], tables["wh_product"], tables["wh_store"]
    supplier, date = tables["wh_supplier"], tables["wh_date"]
    money = ["unit_price_aud", "discount_pct", "net_unit_price", "revenue_aud", "cost_aud",
             "gross_profit_aud", "gst_aud"]
    row_rules: dict[str, list[tuple[str, str, Column]]] = {
        "wh_sale": [("not_null", c, F.col(c).isNull())
                    for c in ["sale_id", "date_key", "product_key", "store_key", "channel",
                              "quantity", *money]]
        + [("length", "sale_id", F.length("sale_id") > 20)],
        "wh_product": [("length", "product_name", F.length("product_name") > 200)],
        "wh_store": [("length", "store_name", F.length("store_name") > 200),
                     ("length", "state", F.length("state") > 3)],
    }
    parts: list[DataFrame] = []
    for name, rules in row_rules.items():
        agg = tables[name].agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"_v{i}")
                                 for i, (_, _, p) in enumerate(rules)])
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(r).alias("rule"),
                     F.lit(c).alias("column_name"), F.col(f"_v{i}").alias("violations"))
            for i, (r, c, _) in enumerate(rules)]))))
    uniques = [("wh_sale", sale, "sale_id"), ("wh_product", product, "product_id"),
               ("wh_store", store, "store_id"), ("wh_supplier", supplier, "supplier_id"),
               ("wh_date", date, "date_key")]
    for name, df, col in uniques:
        parts.append(df.where(F.col(col).isNotNull()).groupBy(col)
                     .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                     .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
                     .select(F.lit(name).alias("table_name"), F.lit("unique").alias("rule"),
                             F.lit(col).alias("column_name"), "violations"))
    for col, parent in [("date_key", date), ("product_key", product), ("store_key", store)]:
        per_key = sale.where(F.col(col).isNotNull()).groupBy(col).agg(
            F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.join(parent.select(col).distinct(), col, "left_anti")
                     .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
                     .select(F.lit("wh_sale").alias("table_name"),
                             F.lit("foreign_key").alias("rule"),
                             F.lit(col).alias("column_name"), "violations"))
    out = reduce(DataFrame.unionByName, parts)
    return out.where(F.col("violations") > 0).select(
        "table_name", "rule", "column_name", F.col("violations").cast("long"))


VIOLATIONS = "table_name string, rule string, column_name string, violations bigint"


def enforce(tables: dict[str, DataFrame], before: dict[str, DataFrame] | None = None,
            waived: frozenset[tuple[str, str, str]] = frozenset()) -> None:
    """Refuse a write when it breaks a declared rule.

    ``before`` has the tables as they are now.  A rule then counts as broken only if more rows
    break it than before, so old faults do not stop a load.  ``waived`` rules are not checked.
    """
    known = {tuple(r)[:3]: r.violations for r in rule_violations(before).collect()} if before else {}
    broken = [tuple(r) for r in rule_violations(tables).collect()
              if r.violations > known.get(tuple(r)[:3], 0) and tuple(r)[:3] not in waived]
    if broken:
        raise ConstraintViolation("; ".join(f"{table}.{column} breaks {rule} in {rows} rows" for table, rule, column, rows in sorted(broken)), broken)


def write_checked(tables: dict[str, DataFrame], paths: dict[str, str]) -> None:
    """Write warehouse tables only if none breaks a declared rule.

    ``tables`` are keyed by warehouse name (wh_sale, wh_product, ...); ``paths`` gives
    the Parquet folder for each name to write.  All rules are evaluated first, so a
    violation leaves every target untouched.
    """
    enforce(tables)
    for name, path in paths.items():
        tables[name].write.mode("overwrite").parquet(path)
