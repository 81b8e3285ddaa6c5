"""A stored monthly sales report that follows the warehouse."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.reports import MONEY, sales_monthly
from tillroll.session import new_workspace
from tillroll.sources.tables import Warehouse

MONTH = ["year", "month"]


def _digests(report: DataFrame) -> DataFrame:
    """Per month: report rows, revenue, and a digest of all rows in any order."""
    columns = sorted(set(report.columns) - set(MONTH))
    # The hash skips nulls, so their places are hashed too.
    line = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
    return report.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("report_rows"), F.sum("total_revenue_aud").cast(MONEY).alias("total_revenue_aud"),
        F.sum(line).alias("digest"))


def refresh_monthly_report(spark: SparkSession, wh: Warehouse, path: str) -> DataFrame:
    """Make the report stored at ``path`` equal ``sales_monthly`` over ``wh``.

    The report is stored by year and month, and only months with a new, missing or different
    row are written again.  Returns one row per month: its rows, revenue and whether it changed.
    Loads only add rows, so a stored month never empties; should one do so, nothing is written.
    """
    fresh_path = f"{new_workspace(spark, 'monthly-report')}/fresh"
    sales_monthly(wh).write.parquet(fresh_path)
    fresh = spark.read.parquet(fresh_path)
    try:
        stored = spark.read.schema(fresh.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = fresh.limit(0)
    old = _digests(stored).select(*MONTH, F.col("report_rows").alias("old_rows"), F.col("digest").alias("old_digest"))
    # One row per month, read before the stored report changes.
    months = _digests(fresh).join(old, MONTH, "full_outer").withColumn(
        "changed", ~(F.col("report_rows").eqNullSafe(F.col("old_rows")) & F.col("digest").eqNullSafe(F.col("old_digest"))))
    found = months.select(*MONTH, "report_rows", "total_revenue_aud", "changed").collect()
    if any(r.report_rows is None for r in found):
        raise ValueError("a stored month has no sales left; the warehouse is not the one that the report was built from")
    result = spark.createDataFrame(
        found, "year smallint, month smallint, report_rows bigint, total_revenue_aud decimal(22,2), changed boolean")
    changed = result.where("changed").select(*MONTH)
    # A large month is split over tasks, so no task grows with the sales of a month.
    (fresh.join(F.broadcast(changed), MONTH, "left_semi").hint("rebalance", *MONTH)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*MONTH).parquet(path))
    return result
