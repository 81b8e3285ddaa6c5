"""Upkeep of the stored sales fact: its layout by month, small files, and faulty deliveries.

Nothing here changes a file that a reader may hold.  New files are written first, and then one
manifest version names them in place of the old ones.  ``superseded_paths`` lists what older
versions alone name, for the storage's own retention rule to remove.
"""

from __future__ import annotations

import re
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parse import natural_key, time_literal
from tillroll.plans import loads
from tillroll.plans.loads import DELIVERY
from tillroll.plans.pipeline import append_facts
from tillroll.sources.store import FACT, WITHDRAWN, WarehouseStore

FILE_BYTES = 128 << 20


def month_of(path: str) -> int | None:
    """The ``year_month`` of a stored month; null for sales without a date."""
    month = re.search(r"/year_month=(-?\d+)$", path)
    return int(month[1]) if month else None


def store_by_month(store: WarehouseStore) -> None:
    """Rewrite parts of the fact that were adopted as they are, so that all of it lies by month."""
    paths = store.paths()
    adopted = [p for p in paths[FACT] if not store.by_month(p)]
    if adopted:
        months = store.write_fact(store.fact(adopted).drop("year_month"), f"v{store.version() + 1}-by-month")
        store.publish(paths | {FACT: [*months, *(p for p in paths[FACT] if store.by_month(p))]})


def load_deliveries(spark: SparkSession, store: WarehouseStore, staged: DataFrame, run_ts: datetime) -> dict[datetime, str]:
    """Append each staged delivery by itself, in time order; returns the batch that each became.

    Withdrawn deliveries stay out.
    """
    wh, batches = store.warehouse(), {}
    # One row per delivery.
    for (delivery,) in staged.select(DELIVERY).distinct().where(F.col(DELIVERY).isNotNull()).orderBy(DELIVERY).collect():
        paths = store.paths()
        if delivery.isoformat() in paths.get(WITHDRAWN, []):
            continue
        lines = staged.where(F.col(DELIVERY) == time_literal(delivery))
        known = store.loaded_ids(paths)
        loaded = loads.load_fact_sales(lines, wh.sale, wh.date, wh.product, wh.store, run_ts, known)
        batches[delivery] = f"v{store.version() + 1}-delivery"
        append_facts(spark, store, loaded.table, "delivery", known)
    return batches


def compact_fact(spark: SparkSession, store: WarehouseStore, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of months that have more than their size calls for.

    Returns per month its rows, revenue, and files before and after.  Months with few enough files
    are not touched, so a second run changes nothing.  Parts not stored by month are left alone.
    """
    paths = store.paths()
    fact = store.fact([p for p in paths[FACT] if store.by_month(p)])
    files = fact.groupBy("year_month", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("revenue_aud").alias("revenue"))
    # One row per month.
    months = files.groupBy("year_month").agg(
        F.sum("rows").alias("rows"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"), F.count(F.lit(1)).alias("files"),
        F.greatest(F.lit(1), F.ceil(F.sum("bytes") / file_bytes)).cast("long").alias("wanted")).collect()
    crowded = {m.year_month: m.wanted for m in months if m.files > m.wanted}
    after = {m.year_month: m.files for m in months}
    if crowded:
        merged = [p for p in paths[FACT] if store.by_month(p) and month_of(p) in crowded]
        # Each file of the result is written by one task, which reads its share of the month's files: no row is shuffled.
        whole = [store.fact([p for p in merged if month_of(p) == month]).drop("year_month").coalesce(wanted)
                 .sortWithinPartitions("date_key", "store_key") for month, wanted in crowded.items()]
        batch = f"v{store.version() + 1}-merged"
        written = store.write_fact(reduce(DataFrame.unionByName, whole), batch, spread=False)
        names = store.fact(written).inputFiles()
        for path in written:
            after[month_of(path)] = sum(f"/batch={batch}/{path.rpartition('/')[2]}/" in name for name in names)
        gone = set(merged)
        store.publish(paths | {FACT: [*(p for p in paths[FACT] if p not in gone), *written]})
    return spark.createDataFrame([(m.year_month, m.rows, m.revenue, m.files, after[m.year_month]) for m in months],
                                 "year_month int, fact_rows bigint, revenue_aud decimal(22,2), files_before bigint, files_after bigint")


def withdraw_delivery(spark: SparkSession, store: WarehouseStore, staged: DataFrame, delivery: datetime, batch: str,
                      run_ts: datetime) -> DataFrame:
    """Take the sales of a delivery, stored as ``batch``, out of the fact as if it had never come.

    Lines of later deliveries that it had kept out load now, and it will not load again.  Returns
    the removed sales, and for each the delivery and revenue of the line that replaces it.
    The batch must lie as it was loaded: withdraw before files are merged.
    """
    paths = store.paths()
    removed = [p for p in paths[FACT] if p.startswith(f"{store.fact_dir}/batch={batch}/")]
    known = store.loaded_ids(paths)
    if batch not in known.batches:
        raise ValueError(f"the fact holds no batch {batch}")
    known.batches = [b for b in known.batches if b != batch]
    store.publish_fact(paths | {WITHDRAWN: [*paths.get(WITHDRAWN, []), delivery.isoformat()]},
                       [p for p in paths[FACT] if p not in removed], known)
    later = load_deliveries(spark, store, staged.where(F.col(DELIVERY) > time_literal(delivery)), run_ts)
    new = spark.createDataFrame([], "_nsid string, replaced_by timestamp_ntz, new_revenue_aud decimal(12,2)")
    for time, name in later.items():
        loaded = store.fact(store.months_of(name))
        new = new.unionByName(loaded.select(natural_key("sale_id").alias("_nsid"), time_literal(time).alias("replaced_by"),
                                            F.col("revenue_aud").alias("new_revenue_aud")))
    old = store.fact(removed).select("sale_id", "revenue_aud", natural_key("sale_id").alias("_nsid"))
    return old.join(new, "_nsid", "left").drop("_nsid")


def superseded_paths(store: WarehouseStore, keep: int = 1) -> DataFrame:
    """Paths that only versions before the last ``keep`` name, with the last version to do so."""
    named = store.spark.read.json(store.manifest_dir).where("path like '%/%'")
    return named.groupBy("path").agg(F.max("version").cast("int").alias("last_version")).where(
        F.col("last_version") <= store.version() - keep)
