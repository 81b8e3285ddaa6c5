"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of this remainder are never trained on, so that they can measure accuracy.
HELD_OUT = "crc32(cast({key} as string)) % 3 = 1"


def held_out(key: str = "doc_id") -> Column:
    """True for documents kept apart from training; false for a null key."""
    return F.coalesce(F.expr(HELD_OUT.format(key=key)), F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Whole texts (as bytes) with their label, about ``per_class`` for each of 0 and 1 at most.

    Only documents that are not held out count.  Null or other labels are left out, and so
    are keys with both labels.
    """
    known = labels.where(~held_out(key) & F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(
        F.min(label).alias("label"), F.max(label).alias("most")).where("label = most").drop("most")
    share = {r[0]: min(1.0, per_class / r[1]) for r in known.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    drawn = known.where((F.col("label") == 0) & (draw < share.get(0, 0)) | (F.col("label") == 1) & (draw < share.get(1, 0)))
    # At most about twice per_class rows of a key and a label.
    return docs.join(F.broadcast(drawn), key).select(F.col("label").cast("int"), F.col(text).cast("binary").alias("text"))
