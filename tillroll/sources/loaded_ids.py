"""The ids of all loaded sales, kept so that a load finds repeats without moving them.

The ids lie in hash buckets.  A load deals its own few ids to the same buckets and joins bucket by
bucket: the stored side is neither sorted into new partitions nor is the fact read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class LoadedIds:
    """A bucketed table below ``path`` with one partition per batch of sales.

    Only ``batches`` count, so a batch becomes visible when a reader is told of it.  A batch that is
    written twice after a crash does no harm, as ids are only looked up.
    """

    def __init__(self, spark: SparkSession, path: str, batches: list[str], last_key: int = 0, buckets: int = 0):
        self.spark, self.path, self.batches, self.last_key = spark, path, batches, last_key
        # A new table gets a bucket per shuffle partition, and keeps that number.
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = "loaded_ids_" + hashlib.sha1(self.path.encode()).hexdigest()[:16]
        if not spark.catalog.tableExists(self.name):
            spark.sql(f"CREATE TABLE {self.name} (_nsid STRING, batch STRING) USING parquet PARTITIONED BY (batch) "
                      f"CLUSTERED BY (_nsid) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")
            if batches:
                # Other sessions wrote them.
                spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def with_batch(self, ids: DataFrame, batch: str, last_key: int) -> LoadedIds:
        """Store the ids (column ``_nsid``) of a batch; returns the table that counts it."""
        (ids.where("_nsid is not null").select("_nsid", F.lit(batch).alias("batch"))
         .repartition(self.buckets, "_nsid").write.insertInto(self.name))
        return LoadedIds(self.spark, self.path, [*self.batches, batch], max(last_key, self.last_key), self.buckets)

    def among(self, candidates: DataFrame) -> DataFrame:
        """The distinct ids of ``candidates`` (column ``_nsid``) that are loaded."""
        asked = candidates.select("_nsid").repartition(self.buckets, "_nsid").distinct()
        stored = self.spark.table(self.name).where(F.col("batch").isin(self.batches)).select("_nsid")
        return asked.join(stored, "_nsid", "left_semi")
