"""Staging tables: each load replaces the table with one delivery.

A staging table holds only the latest delivery received; earlier deliveries
disappear when a new one is staged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parse import time_literal
from tillroll.sources.store import WarehouseStore


# Name of the one table in the manifest of a staging folder.
STAGED = "staged"


def stage_delivery(delivery: DataFrame, path: str, load_ts: datetime | None = None) -> DataFrame:
    """Replace the staging table at ``path`` with ``delivery``; returns the new content.

    ``load_ts`` stamps ``load_datetime`` when the delivery does not carry one.  The delivery
    is written to a folder of its own, and only then does the table point at it: a stopped
    write leaves the earlier delivery in place.
    """
    if load_ts is not None:
        delivery = delivery.withColumn("load_datetime",
                                       time_literal(load_ts))
    table = WarehouseStore(delivery.sparkSession, path)
    folder = f"{path}/delivery-{table.version() + 1}"
    delivery.write.mode("overwrite").parquet(folder)
    table.publish({STAGED: [folder]})
    return table.read(STAGED)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """The delivery that the staging table at ``path`` holds."""
    return WarehouseStore(spark, path).read(STAGED)


def replay_deliveries(staged: DataFrame, path: str) -> DataFrame:
    """Stage each delivery of ``staged`` in ``load_datetime`` order, each replacing the last.

    The list of delivery times is small (one value per batch); each delivery is
    written by a distributed job.  Returns the final staging content; no deliveries, no rows.
    """
    times = [r[0] for r in staged.select("load_datetime").distinct()
             .orderBy("load_datetime").collect()]
    current = staged.limit(0)
    for ts in times:
        current = stage_delivery(staged.where(F.col("load_datetime") == time_literal(ts)), path)
    return current
