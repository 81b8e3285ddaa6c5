"""Sales deliveries that are appended whole or not at all."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parse import time_literal
from tillroll.operators.keys import max_key, number_rows
from tillroll.plans.loads import DELIVERY, FACT_COLUMNS, loaded_sale_ids, resolve_sale_lines
from tillroll.plans.pipeline import append_facts
from tillroll.schemas import FACT_MONEY
from tillroll.session import new_workspace
from tillroll.sources.store import WarehouseStore

# Longest text that the fact takes, trailing spaces aside.
LONGEST = {"sale_id": 20, "channel": 50, "payment_method": 50}
SCHEMA = ("load_datetime timestamp_ntz, candidates bigint, unfilled_lines bigint, repeated_lines bigint, "
          "too_long_lines bigint, accepted boolean, appended bigint")


def guarded_sales_load(spark: SparkSession, staged: DataFrame, store: WarehouseStore, run_ts: datetime) -> DataFrame:
    """Append each delivery to the fact, or refuse it whole if one of its rows breaks a rule.

    Lines that a load skips anyway (no id, unknown date, product or store, already loaded) do
    not count.  The rest must have all required values, an id of its own in the delivery, and
    texts that fit.  Deliveries apply in time order, and a refused one does not stop later ones.
    Returns one row per delivery with the broken rules and the rows appended.

    Lines are resolved once, for all deliveries; each delivery then costs one small aggregate,
    as its outcome decides which sales the next one may skip.
    """
    wh = store.warehouse()
    folder = new_workspace(spark, "guarded-load")
    resolved = resolve_sale_lines(staged, wh.date, wh.product, wh.store).where("_pre_ok")
    empty = reduce(lambda a, b: a | b, [F.col(f"_m_{c}").isNull() for c in FACT_MONEY])
    long = reduce(lambda a, b: a | b, [
        F.coalesce(F.length(F.rtrim(c)) > size, F.lit(False)) for c, size in LONGEST.items()])
    (resolved.join(loaded_sale_ids(wh.sale, resolved), "_nsid", "left_anti")
     .withColumn("_unfilled", F.col("channel").isNull() | F.col("_qty").isNull() | empty)
     .withColumn("_long", long).write.parquet(f"{folder}/lines"))
    lines = spark.read.parquet(f"{folder}/lines")

    out, accepted = [], []
    # One row per delivery; their order matters.
    for (delivery,) in staged.select(DELIVERY).distinct().orderBy(DELIVERY).collect():
        # Every candidate id of an accepted delivery is in the fact by now.
        done = lines.where(F.col(DELIVERY).isin([time_literal(d) for d in accepted])) if accepted else lines.limit(0)
        rows = lines.where(F.col(DELIVERY) == time_literal(delivery)).join(done.select("_nsid"), "_nsid", "left_anti")
        found = (rows.groupBy("_nsid").agg(F.count(F.lit(1)).alias("n"), F.count_if("_unfilled").alias("unfilled"),
                                           F.count_if("_long").alias("long"))
                 .agg(F.sum("n"), F.sum("unfilled"), F.sum(F.when(F.col("n") > 1, F.col("n"))), F.sum("long")).first())
        count, *broken = (int(n or 0) for n in found)
        whole = not any(broken)
        if whole:
            accepted.append(delivery)
        if whole and count:
            added = rows.select("sale_id", "_nsid", "date_key", "product_key", "store_key", "channel",
                                F.col("_qty").alias("quantity"), *[F.col(f"_m_{c}").alias(c) for c in FACT_MONEY],
                                "payment_method")
            added = number_rows(added, ["_nsid"], "sale_key", base=max_key(store.read("fact_sales"), "sale_key"))
            append_facts(spark, store, added.select(*FACT_COLUMNS, time_literal(run_ts).alias("dw_insert_datetime")),
                         f"delivery-{delivery:%Y%m%dT%H%M%S%f}")
        out.append((delivery, count, *broken, whole, count if whole else 0))
    return spark.createDataFrame(out, SCHEMA)
