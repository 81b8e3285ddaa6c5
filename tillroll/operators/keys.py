"""Surrogate keys: dense, ordered numbering without a single-partition window.

``number_rows`` gives each row ``base + 1, base + 2, ...`` in the order of
``order_cols`` (which must be unique per row).  When the rows are proven few
(at most ``SMALL_ROWS``) one task numbers them with ``row_number()``.  Beyond
that a global ``row_number()`` would pull every row into one task; instead rows
are range-partitioned on the order,
each range is sorted and its rows get their place in it, and the (small) table of
row counts becomes per-range offsets.  Ranges and places are fixed by writing them once,
so a retried task renumbers identically, and the rows move only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import has_at_most
from tillroll.session import written_once

_PART = "_range_part"
_PLACE = "_range_place"
# monotonically_increasing_id() has the partition above these bits and the row's place below.
_PLACE_BITS = 33
SMALL_ROWS = 200_000


def number_rows(df: DataFrame, order_cols: list[Column | str], key: str,
                base: Column | int = 0, parts: int | None = None,
                small_rows: int = SMALL_ROWS) -> DataFrame:
    """Append ``key`` = base + position of the row in ``order_cols`` order (from 1)."""
    spark = df.sparkSession
    ordered = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    base_col = base if isinstance(base, Column) else F.lit(base).cast("long")
    if has_at_most(df, small_rows):
        return df.withColumn(key, (base_col + F.row_number().over(Window.orderBy(*ordered)))
                             .cast("long"))
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *ordered).sortWithinPartitions(*ordered)
              .withColumn(_PLACE, F.monotonically_increasing_id()))
    ranged = written_once(ranged, "numbered-ranges").withColumn(_PART, F.shiftright(_PLACE, _PLACE_BITS))
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (ranged.join(F.broadcast(offsets), _PART)
            .withColumn(key, (base_col + F.coalesce(F.col("_offset"), F.lit(0))
                              + F.col(_PLACE).bitwiseAND((1 << _PLACE_BITS) - 1) + 1).cast("long"))
            .drop(_PART, _PLACE, "_offset"))


def max_key(df: DataFrame, key: str) -> int:
    """Largest existing key, 0 for an empty table (one small aggregate)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)
