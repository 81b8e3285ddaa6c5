"""Mix sources to target weights by fitting each source's word budget exactly.

Documents are counted by source and exact length.  A budget beyond one copy of the whole
source repeats all of it; the rest is a subset-sum problem on the length counts: an even
share of every length first, then a bounded-knapsack dynamic programme for what remains.
Seeded hashes decide which documents of a length are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import bounded_broadcast
from tillroll.session import new_workspace

# Parts of each (source, length) group, so that no task ranks a large group alone.
PARTS = 64


def fit_budget(sizes: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many documents of each size to take so that their sizes add up to ``budget``.

    Takes the nearest reachable sum below the budget if no subset meets it exactly.
    """
    sizes, counts = [int(s) for s in sizes], [int(c) for c in counts]
    total = sum(s * c for s, c in zip(sizes, counts, strict=True))
    if budget >= total or not total:
        return counts
    shares = [divmod(c * budget, total) for c in counts]
    taken = [whole for whole, _ in shares]
    left = budget - sum(s * t for s, t in zip(sizes, taken, strict=True))
    reserve = max(sizes)
    # Largest remainders first; ties in scattered order, so that no length is favoured and
    # sizes of every kind stay free for the last step.
    for i in sorted(range(len(sizes)), key=lambda i: (-shares[i][1], sizes[i] * 0x9E3779B1 % (1 << 32))):
        if left - sizes[i] < reserve:
            break
        if taken[i] < counts[i]:
            taken[i] += 1
            left -= sizes[i]
    # via[s]: the first part that completes the sum s; a part is some copies of one size.
    via = np.full(left + 1, -1, np.int64)
    via[0] = 0
    parts = [(0, 0)]
    for i in sorted(range(len(sizes)), key=sizes.__getitem__):
        free, copies = counts[i] - taken[i], 1
        while free > 0 and via[left] < 0 and sizes[i] and sizes[i] <= left:
            copies = min(copies, free)
            step = copies * sizes[i]
            if step > left:
                break
            fresh = np.flatnonzero((via[:left + 1 - step] >= 0) & (via[step:] < 0)) + step
            via[fresh] = len(parts)
            parts.append((i, copies))
            free, copies = free - copies, copies * 2
    at = int(np.flatnonzero(via >= 0)[-1])
    while at:
        i, copies = parts[via[at]]
        taken[i] += copies
        at -= copies * sizes[i]
    return taken


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Targets of sources (``source``, ``source_size``) that share the sum of all sizes.

    Sources in code-point order, null last, take the weights in turn.  No target exceeds
    ``max_repeats`` times its source; what is cut off goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("source_no", F.row_number().over(order) - 1).withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * max_repeats))
    # With sources in order of cap per weight, the level is the highest share that results
    # from holding the sources before each one at their caps.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")))
            .select("source", "source_no", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 0,
                text: str = "text", source: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Decide how often each document enters a mix of as many words as all documents have.

    Returns the columns ``keep`` (all by default) plus ``size`` (runs of anything but white
    space; 0 for null or blank text), ``source_size``, ``target`` (of its source), ``times``
    (0 to ``max_repeats``) and ``taken`` (words the mix takes from it).  Columns of ``docs``
    with these names are replaced.  A null source is a source of its own.  Repeated rows are
    documents of their own.  Reruns over the same rows agree.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "mix")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    added = ["size", "source_size", "target", "times", "taken"]
    columns = [F.col(c) for c in keep or docs.columns if c not in added]
    sized = docs.select(
        F.struct(*columns).alias("row"), F.col(source).alias("source"), F.xxhash64(F.lit(seed), *columns).alias("draw"),
        F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
    sized = sized.withColumn("part", F.pmod("draw", F.lit(PARTS)))
    cells = written(sized.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("held")), "cells")
    targets = written(source_targets(cells.groupBy("source").agg(
        F.sum(F.col("size") * F.col("held")).alias("source_size")), weights, max_repeats), "targets")
    named = bounded_broadcast(targets)

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        return lengths[["source_no", "size"]].assign(
            picked=fit_budget(lengths["size"], lengths["held"], int(lengths["rest"].iloc[0])))

    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")).otherwise(0)
    plan = targets.withColumn("whole", whole).withColumn("rest", budget - F.col("whole") * F.col("source_size"))
    numbered = cells.join(named, cells["source"].eqNullSafe(named["source"])).select("source_no", "size", "part", "held")
    picked = (numbered.groupBy("source_no", "size").agg(F.sum("held").alias("held"))
              .join(plan.select("source_no", "rest"), "source_no")
              .groupBy("source_no").applyInPandas(fit, "source_no int, size long, picked long"))
    # The parts of a length are used up in turn, so only one of them is taken in part.
    earlier = Window.partitionBy("source_no", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quota = written(numbered.join(picked, ["source_no", "size"]).select(
        "source_no", "size", "part",
        (F.col("picked") - F.coalesce(F.sum("held").over(earlier), F.lit(0))).alias("quota")), "quota")
    rank = F.row_number().over(Window.partitionBy("source_no", "size", "part").orderBy("draw"))
    full = sized.join(bounded_broadcast(plan).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return (full.join(quota, ["source_no", "size", "part"])
            .withColumn("times", (F.col("whole") + (rank <= F.col("quota")).cast("int")).cast("int"))
            .select("row.*", "size", "source_size", "target", "times", (F.col("size") * F.col("times")).alias("taken")))
