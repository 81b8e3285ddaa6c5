"""Staged returns against loaded sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parse import natural_key, plain_decimal
from tillroll.plans.reports import MONEY
from tillroll.schemas import FACT_MONEY


def classified_returns(staged: DataFrame) -> DataFrame:
    """Distinct return lines with the parsed ``refund`` and the ``reject_reason``, null for used lines.

    Lines that differ only in their delivery count once.
    """
    refund = plain_decimal("refund_aud", FACT_MONEY["revenue_aud"])
    return staged.drop("load_datetime").distinct().withColumn("refund", refund).withColumn(
        "reject_reason",
        F.when(F.coalesce(F.trim("sale_id"), F.lit("")) == "", "missing_sale_id")
        .when(F.col("refund").isNull(), "bad_refund")
        .when(F.col("refund") <= 0, "refund_not_positive"))


def reconcile_returns(returns: DataFrame, sale: DataFrame) -> DataFrame:
    """Sales that are returned or have negative revenue, and whether the two agree.

    ``returns`` comes from ``classified_returns``.  Negative revenue without a return is an
    error, and a booked return when refunds make up for it exactly.  One narrow shuffle of the
    fact's id and revenue serves both the sums and the join.
    """
    refunds = (returns.where("reject_reason is null").groupBy(natural_key("sale_id").alias("sale_id"))
               .agg(F.sum("refund").alias("refund")))
    revenue = F.col("revenue_aud")
    sold = sale.groupBy(natural_key("sale_id").alias("sale_id")).agg(
        F.sum(F.when(revenue >= 0, revenue)).alias("sold"), F.sum(F.when(revenue < 0, revenue)).alias("negative"),
        F.lit(True).alias("loaded"))
    both = sold.join(refunds, "sale_id", "full_outer").where("refund is not null or negative is not null")
    amount = {c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY) for c in ("sold", "negative", "refund")}
    status = (F.when(F.col("loaded").isNull(), "unknown_sale")
              .when(F.col("refund").isNull(), "error")
              .when(amount["negative"] + amount["refund"] == 0, "booked_return")
              .when(F.col("negative").isNotNull(), "mismatch")
              .when(amount["refund"] > amount["sold"], "over_refunded")
              .otherwise("returned"))
    return both.select("sale_id", amount["sold"].alias("sold_aud"), amount["negative"].alias("negative_aud"),
                       amount["refund"].alias("refund_aud"), status.alias("status"))
