"""A warehouse kept as Parquet snapshots with a versioned table pointer.

Plain Parquet has no multi-table transactions, so each table is a list of
Parquet paths (a dimension snapshot, or the months of each batch of the fact)
and a manifest version records the lists.  Batches of the fact are stored by
month, so a month can be read, merged or replaced without touching others.
The manifest also names the batches of the table of loaded sale ids, the largest
sale key, and the staging that the warehouse reflects.  Writers put new data in fresh
folders and then publish one new manifest version; readers always see a
complete version.  Manifests are tiny JSON datasets written through Spark, so
they live on the same shared storage as the data.  One writer at a time.
"""

from __future__ import annotations

import re
import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parse import natural_key
from tillroll.operators.keys import max_key
from tillroll.schemas import CHECK_LOG, FACT_SALES, nullable
from tillroll.sources.loaded_ids import LoadedIds
from tillroll.sources.tables import WAREHOUSE_TABLES, Warehouse, table_path

MANIFEST_SCHEMA = "table string, position int, path string"

FACT = "fact_sales"
YEAR_MONTH = "int(floor(date_key / 100))"
# Entries beside the tables: the table of loaded ids, its batches and the largest sale key; applied staging;
# and sales deliveries that were withdrawn.
ID_TABLE, ID_BATCHES, APPLIED, WITHDRAWN = "loaded_ids", "loaded_id_batches", "applied_staging", "withdrawn_deliveries"


@dataclass
class WarehouseStore:
    spark: SparkSession
    root: str

    @property
    def manifest_dir(self) -> str:
        return f"{self.root}/_manifest"

    def version(self) -> int:
        """Latest published manifest version, 0 when nothing is published.

        Versions are listed by file name; no manifest is read.
        """
        try:
            files = self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest_dir).inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # No manifest folder yet.
            return 0
        return max((int(n) for f in files for n in re.findall(r"/version=(\d+)/", f)), default=0)

    def paths(self, version: int | None = None) -> dict[str, list[str]]:
        """Table name -> Parquet paths of a manifest version (the latest by default)."""
        version = self.version() if version is None else version
        rows = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.manifest_dir}/version={version}").collect()
        out: dict[str, list[str]] = {}
        for row in sorted(rows, key=lambda r: (r["table"], r["position"])):
            out.setdefault(row["table"], []).append(row["path"])
        return out

    def publish(self, tables: dict[str, list[str]]) -> int:
        """Write the next manifest version; returns it."""
        version = self.version() + 1
        rows = [(t, i, p) for t, paths in tables.items() for i, p in enumerate(paths)]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
         .coalesce(1).write.mode("overwrite")
         .json(f"{self.manifest_dir}/version={version}"))
        return version

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A table of a version.  The check log is read with its declared schema, so log
        files written with 32-bit counts and files with 64-bit counts read together."""
        paths = self.paths(version)[table]
        if table == FACT:
            return self.fact(paths).drop("year_month")
        if table == "check_log":
            return self.spark.read.schema(nullable(CHECK_LOG)).parquet(*paths)
        return self.spark.read.parquet(*paths)

    def warehouse(self, version: int | None = None) -> Warehouse:
        paths = self.paths(version)
        tables = [self.spark.read.parquet(*paths[t]) for t in ("dim_date", "dim_supplier", "dim_product", "dim_store")]
        return Warehouse(*tables, self.fact(paths[FACT]).drop("year_month"))

    # The fact -----------------------------------------------------------------

    @property
    def fact_dir(self) -> str:
        return f"{self.root}/{FACT}"

    def by_month(self, path: str) -> bool:
        """Whether a path of the fact is a month that this store wrote; others were adopted as they are."""
        return path.startswith(f"{self.fact_dir}/batch=")

    def fact(self, paths: list[str]) -> DataFrame:
        """Fact rows of some paths with their ``year_month``; a filter on it skips whole folders."""
        months = [p for p in paths if self.by_month(p)]
        adopted = [p for p in paths if not self.by_month(p)]
        parts = []
        if adopted:
            parts.append(self.spark.read.parquet(*adopted).withColumn("year_month", F.expr(YEAR_MONTH)))
        if months:
            stored = self.spark.read.schema(nullable(FACT_SALES)).option("basePath", self.fact_dir).parquet(*months)
            parts.append(stored.drop("batch").withColumn("year_month", F.col("year_month").cast("int")))
        if not parts:
            return self.spark.createDataFrame([], nullable(FACT_SALES)).withColumn("year_month", F.expr(YEAR_MONTH))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def write_fact(self, rows: DataFrame, batch: str, spread: bool = True) -> list[str]:
        """Write fact rows as a batch stored by month; returns its paths, which are not published yet.

        Small months get one file each, and a large month is split over tasks.  Without ``spread``
        the rows stay in the partitions that they are in.
        """
        rows = rows.withColumn("year_month", F.expr(YEAR_MONTH))
        ((rows.hint("rebalance", "year_month") if spread else rows)
         .write.mode("overwrite").partitionBy("year_month").parquet(f"{self.fact_dir}/batch={batch}"))
        return self.months_of(batch)

    def months_of(self, batch: str) -> list[str]:
        """The months of a written batch, as paths."""
        folder = f"{self.fact_dir}/batch={batch}"
        files = self.spark.read.schema(nullable(FACT_SALES)).parquet(folder).inputFiles()
        return [f"{folder}/{month}" for month in sorted({m for f in files for m in re.findall(r"/(year_month=[^/]+)/", f)})]

    def loaded_ids(self, paths: dict[str, list[str]]) -> LoadedIds:
        """The table of loaded sale ids of a version; built from the fact where there is none yet."""
        if ID_TABLE in paths:
            path, last_key, buckets = paths[ID_TABLE]
            return LoadedIds(self.spark, path, paths.get(ID_BATCHES, []), int(last_key), int(buckets))
        fact = self.fact(paths[FACT])
        # A new folder each time, as a warehouse that loses sales builds the table anew.
        return LoadedIds(self.spark, f"{self.root}/loaded_ids/{time.time_ns()}", []).with_batch(
            fact.select(natural_key("sale_id").alias("_nsid")), "base", max_key(fact, "sale_key"))

    def publish_fact(self, paths: dict[str, list[str]], fact: list[str], ids: LoadedIds | None = None,
                     applied: str | None = None) -> int:
        """Publish a version with other fact paths.

        ``ids`` must hold the ids of all its sales; without it the next load builds that table
        anew.  ``applied`` names the staging that the version reflects.
        """
        other = {name: held for name, held in paths.items() if name not in (FACT, ID_TABLE, ID_BATCHES, APPLIED)}
        if ids:
            other |= {ID_TABLE: [ids.path, str(ids.last_key), str(ids.buckets)], ID_BATCHES: ids.batches}
        if applied:
            other[APPLIED] = [applied]
        return self.publish(other | {FACT: fact})


def adopt_folder(spark: SparkSession, folder: str, root: str) -> WarehouseStore:
    """Start a store at ``root`` whose first version is the tables of ``folder``.

    The folder's files are referenced, not copied, and never written.
    """
    store = WarehouseStore(spark, root.rstrip("/"))
    if store.version() == 0:
        tables = {t: [table_path(folder, WAREHOUSE_TABLES[t])] for t in WAREHOUSE_TABLES}
        tables["check_log"] = [table_path(folder, "check_log")]
        store.publish(tables)
    return store
