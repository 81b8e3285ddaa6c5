"""Extendible hashing of documents into shards of bounded size.

A directory maps prefixes of a 64-bit hash to shards.  All rows start in one bucket;
a bucket over the byte limit splits on its next hash bit, all others stay as they are.
The upper 32 bits come from the key, so a document keeps its place between runs; the
lower 32 come from the row number, so rows that repeat one key can still be parted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_workspace

# Hash bits that one pass looks at; only buckets that are still too large get another pass.
BITS_PER_PASS = 16
_BITS = 64


def _prefix(depth: str) -> str:
    """The first ``depth`` bits of the hash as text of 0 and 1."""
    return f"left(lpad(bin(hash), {_BITS}, '0'), cast({depth} as int))"


def shard_directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Split ``rows`` (``hash``, ``n_bytes``) until each bucket holds at most ``max_bytes``.

    Returns ``shard`` (the bucket's hash prefix as bits), ``depth`` and ``shard_bytes``.
    A bucket over the limit remains only if it holds a single row.
    """
    spark = rows.sparkSession
    folder = new_workspace(spark, "directory")
    open_rows, done = rows, None
    for start in range(0, _BITS, BITS_PER_PASS):
        end = start + BITS_PER_PASS
        # Sizes at the deepest prefix of this pass; the shorter prefixes add these up.
        cells = open_rows.groupBy(F.expr(_prefix(str(end))).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n_rows"))
        buckets = cells.select(
            F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth"), "cell", "n_bytes", "n_rows"
        ).groupBy("depth", F.expr("left(cell, depth)").alias("shard")).agg(
            F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("n_rows"))
        buckets.write.parquet(f"{folder}/{start}")
        buckets = spark.read.parquet(f"{folder}/{start}")
        fits = F.expr(f"shard_bytes <= {max_bytes} or n_rows = 1")
        # A bucket is final when it fits and its parent does not (or the pass began with it).
        parents = buckets.where(~fits).select(F.col("depth").alias("up"), F.col("shard").alias("parent"))
        final = buckets.where(fits).join(
            parents, F.expr("depth = up + 1 and left(shard, depth - 1) = parent"), "left_semi")
        if start == 0:
            final = final.union(buckets.where(fits & (F.col("depth") == 0)))
        final = final.select("shard", "depth", "shard_bytes")
        done = final if done is None else done.union(final)
        large = buckets.where(~fits & (F.col("depth") == end)).select("shard")
        if end == _BITS:
            return done.union(buckets.where(~fits & (F.col("depth") == end)).select("shard", "depth", "shard_bytes"))
        if large.isEmpty():
            return done
        open_rows = open_rows.join(large, F.expr(_prefix(str(end))) == F.col("shard"), "left_semi")
    return done


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Assign every row of ``docs`` to a shard of at most ``max_bytes`` of text.

    Returns the columns ``keep`` (all by default) plus ``n_bytes`` (UTF-8 bytes of the
    text, 0 for null), ``shard`` (its hash prefix as bits; empty text when everything fits
    into one shard), ``depth`` and ``shard_bytes``.  A text larger than the limit gets a
    shard of its own.  Rows with a null or repeated key are spread like all others.
    Columns of ``docs`` with the names of added ones are replaced.  An empty table gives
    no rows.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "shards")
    added = ["n_bytes", "shard", "depth", "shard_bytes"]
    kept = F.struct(*[F.col(c) for c in keep or docs.columns if c not in added])
    # Written once, so that row numbers stay the same when a task runs again.
    docs.select(
        kept.alias("row"), F.coalesce(F.octet_length(text).cast("long"), F.lit(0)).alias("n_bytes"),
        F.xxhash64(key).alias("of_key"), F.xxhash64(F.monotonically_increasing_id()).alias("of_row")
    ).select("row", "n_bytes", F.expr(
        "shiftleft(shiftrightunsigned(of_key, 32), 32) | shiftrightunsigned(of_row, 32)").alias("hash")
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    shard_directory(rows.select("hash", "n_bytes"), max_bytes).write.parquet(f"{folder}/directory")
    directory = spark.read.parquet(f"{folder}/directory")
    depths = [r[0] for r in directory.select("depth").distinct().orderBy("depth").collect()]
    if not depths:
        return rows.select("row.*", "n_bytes", F.lit("").alias("shard"), F.lit(0).alias("depth"),
                           F.col("n_bytes").alias("shard_bytes"))
    # A row belongs to the one directory entry that is a prefix of its hash.
    prefixes = F.explode(F.array(*[F.expr(_prefix(str(d))) for d in depths]))
    found = rows.select("hash", prefixes.alias("shard")).distinct().join(directory, "shard")
    return rows.join(found, "hash").select("row.*", *added)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard below ``path``."""
    assigned.repartition("shard").write.partitionBy("shard").parquet(path)
