"""Streaming fact ingest and a daily store revenue table kept current per micro-batch.

Sale deliveries land as Parquet files in a landing folder.  A file stream reads
all that have landed as one micro-batch, so deliveries stay whole, and ``foreachBatch``
applies the fact load's rules (:func:`tillroll.plans.loads.load_fact_sales`) to
each batch against the fact as it stands after the earlier batches.

Restarts: progress lives in the stream checkpoint.  Each batch writes its rows
to a folder named by its batch id with an overwrite, and a batch only ever
reads the rows of batches with smaller ids, so a batch replayed after a crash
recomputes exactly the same rows and replaces its own partial output: no sale
is appended twice and none is lost.

The daily table (revenue and row count per store key and day) is a new
snapshot per batch: the previous snapshot merged with the batch's daily sums.
No day is ever closed, so late-dated lines update their own day.  Its size is
bounded by stores times days, not by the number of sales.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans import loads
from tillroll.schemas import STAGING

INGEST_COLUMNS = ["sale_id", "date_key", "product_key", "store_key", "channel", "quantity",
                  "revenue_aud", "cost_aud", "gross_profit_aud", "payment_method"]
MONEY = "decimal(22,2)"


@dataclass
class IngestResult:
    appended: DataFrame
    rejects: DataFrame
    daily: DataFrame


class FactIngest:
    """Streams landed sale deliveries into the fact below ``root``."""

    def __init__(self, spark: SparkSession, base_fact: list[str], dates: DataFrame,
                 products: DataFrame, stores: DataFrame, root: str, run_ts: datetime):
        self.spark = spark
        self.base_fact = base_fact
        self.dates, self.products, self.stores = dates, products, stores
        self.root = root.rstrip("/")
        self.run_ts = run_ts

    @property
    def appended_dir(self) -> str:
        return f"{self.root}/appended"

    def _batches_before(self, folder: str, batch_id: int) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(folder)
        except AnalysisException:
            # Nothing written yet.
            return None
        return df.where(F.col("batch") < batch_id).drop("batch")

    def fact_before(self, batch_id: int) -> DataFrame:
        """The fact as it stands before batch ``batch_id``: base plus earlier batches."""
        base = self.spark.read.parquet(*self.base_fact)
        earlier = self._batches_before(self.appended_dir, batch_id)
        if earlier is None:
            return base
        return base.unionByName(earlier.select(*base.columns))

    def _daily_before(self, batch_id: int) -> DataFrame:
        try:
            versions = self.spark.read.parquet(f"{self.root}/daily")
        except AnalysisException:
            versions = None
        if versions is not None:
            latest = versions.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
            if latest is not None:
                return versions.where(F.col("batch") == latest).drop("batch")
        return daily_sums(self.spark.read.parquet(*self.base_fact))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of staged lines (idempotent for a given batch id)."""
        result = loads.load_fact_sales(batch, self.fact_before(batch_id), self.dates,
                                       self.products, self.stores, self.run_ts)
        out = f"{self.appended_dir}/batch={batch_id}"
        result.table.write.mode("overwrite").parquet(out)
        result.rejects.write.mode("overwrite").parquet(f"{self.root}/rejects/batch={batch_id}")
        merged = merge_daily(self._daily_before(batch_id),
                             daily_sums(self.spark.read.parquet(out)))
        merged.write.mode("overwrite").parquet(f"{self.root}/daily/batch={batch_id}")

    def start(self, landing: str) -> StreamingQuery:
        """Process every delivery landed so far, then stop (restartable).

        All files form one batch: the load sees each delivery whole, however many files it
        has, and takes deliveries in order of their load time.
        """
        stream = (self.spark.readStream.schema(STAGING["fact_sales"])
                  .parquet(f"{landing.rstrip('/')}/*/"))
        return (stream.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", f"{self.root}/_checkpoint")
                .trigger(availableNow=True).start())

    def result(self) -> IngestResult:
        """Appended rows, rejects and the latest daily table (store ids resolved)."""
        appended = self.spark.read.parquet(self.appended_dir).drop("batch")
        rejects = self.spark.read.parquet(f"{self.root}/rejects").drop("batch")
        versions = self.spark.read.parquet(f"{self.root}/daily")
        latest = versions.agg(F.max("batch")).scalar()
        daily = versions.where(F.col("batch") == latest).drop("batch")
        named = daily.join(self.stores.select("store_key", "store_id"), "store_key").select(
            "store_id", "date_key", F.col("revenue_aud").cast(MONEY), "sales")
        return IngestResult(appended, rejects, named)


def daily_sums(fact: DataFrame) -> DataFrame:
    """Revenue (nulls skipped, null if all null) and row count per store key and day."""
    return fact.groupBy("store_key", "date_key").agg(
        F.sum("revenue_aud").cast(MONEY).alias("revenue_aud"),
        F.count(F.lit(1)).cast("long").alias("sales"))


def merge_daily(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's daily sums to the previous daily table."""
    p, b = previous.alias("p"), batch.alias("b")
    key = ((F.col("p.store_key").eqNullSafe(F.col("b.store_key")))
           & (F.col("p.date_key").eqNullSafe(F.col("b.date_key"))))
    rev_p, rev_b = F.col("p.revenue_aud"), F.col("b.revenue_aud")
    return p.join(b, key, "full_outer").select(
        F.coalesce("p.store_key", "b.store_key").alias("store_key"),
        F.coalesce("p.date_key", "b.date_key").alias("date_key"),
        F.when(rev_p.isNull(), rev_b).when(rev_b.isNull(), rev_p).otherwise(rev_p + rev_b)
        .cast(MONEY).alias("revenue_aud"),
        (F.coalesce("p.sales", F.lit(0)) + F.coalesce("b.sales", F.lit(0))).alias("sales"))
