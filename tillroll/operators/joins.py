"""Join helpers that keep broadcasts bounded.

A side is broadcast only after a cheap check proves it has at most
``max_rows`` rows; beyond that the join is left to Spark (sort-merge or
shuffle-hash, re-planned by AQE at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold.  Dimension rows are narrow (a key and a few
# attributes), so this stays far below executor memory.
BROADCAST_MAX_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if its row count is proven small."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
