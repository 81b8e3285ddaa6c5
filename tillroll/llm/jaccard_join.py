"""Near-duplicate groups: an exact Jaccard join over sets of word shingles.

Two texts link when the overlap of their shingle sets reaches a percentage of the
union.  The join keeps the work close to the number of links:

1. Texts with equal sets become one class, however many copies there are.
2. Each class sends the shingles with the smallest hashes, a prefix long enough that
   partners must share several of them.  A class whose prefix meets too few shingles
   of other classes has no partner and is finished.
3. The rest orders its shingles from rare to common.  Classes that share a shingle of
   their shortest sufficient prefix fall into one neighbourhood.
4. Inside a neighbourhood every class picks its own prefix length: a longer prefix
   costs more look-ups but demands more shared shingles before a pair is verified.
   Only links that join two groups are kept, so a group of N copies yields at most
   N links, and pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import in_parts
from tillroll.llm.components import connected_components
from tillroll.llm.hashing import WHITE_SPACE, mix, words_of_texts
from tillroll.operators.joins import bounded_broadcast
from tillroll.session import new_workspace

# Shingles that one local join holds; larger neighbourhoods are joined block by block.
CELL_SHINGLES = 1_000_000
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``width`` words; fewer words make one run."""
    run = min(width, len(words))
    if not run:
        return words
    last = len(words) - run + 1
    total = np.full(last, run, np.uint64)
    for i in range(run):
        total = total * _STEP + words[i:i + last]
    total = np.sort(mix(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def required_overlap(size, percent: int):
    """Least overlap with any partner of a set of ``size`` at a Jaccard of ``percent`` %."""
    return -(-percent * size // 100)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def shingled(docs: DataFrame, key: str, text: str, width: int, percent: int, whole: bool) -> DataFrame:
    """Per row: its key, set size, 64-bit id of the set, and its shingles or their prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sizes, ids, parts = [], [], []
            for _, words in words_of_texts(batch.column(1).to_pylist(), WHITE_SPACE):
                found = shingle_set(words, width)
                size = len(found)
                sizes.append(size)
                ids.append(mix(found + np.uint64(size)).sum(dtype=np.uint64))
                # A tenth of the set beyond the shortest prefix: partners share as much more.
                keep = size if whole else min(size, size - required_overlap(size, percent) + 1 + size // 10)
                parts.append(found[:keep])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(np.array(ids, np.uint64).view(np.int64)), _lists(parts)],
                ["key", "n_shingles", "set_id", "shingles"])

    schema = T.StructType([
        T.StructField("key", docs.schema[key].dataType), T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.LongType()), T.StructField("shingles", T.ArrayType(T.LongType()))])
    return docs.select(F.col(key), F.col(text).cast("binary")).mapInArrow(run, schema)


def _find(parent: np.ndarray, at: int) -> int:
    while parent[at] != at:
        parent[at] = parent[parent[at]]
        at = parent[at]
    return at


def prefix_lengths(counts: np.ndarray, size: int, need: int) -> tuple[int, int]:
    """Choose (shared shingles to demand, prefix length) for one set.

    ``counts`` holds how many sets have each shingle, rare ones first.  A prefix of
    ``size - need + m`` shingles meets every partner at least ``m`` times, so at most
    (look-ups / m) sets remain to be verified, each at the cost of the set's size.
    """
    choices = np.unique(np.minimum([1, 2, 3, 4, 6, 8, 12, 16, 24, 32], need))
    lookups = np.cumsum(counts)[size - need + choices - 1]
    best = int(np.argmin(lookups + size * (lookups / choices)))
    return int(choices[best]), int(size - need + choices[best])


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group sets that reach one another by links; returns an index of the group per set."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    _, token, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True,
                                 return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    counts = np.sort(counts)
    rows = [np.sort(r) for r in np.split(rank[token], np.cumsum(sizes)[:-1])]
    demands, prefixes = np.zeros(len(rows), np.int64), []
    for i, row in enumerate(rows):
        demands[i], length = prefix_lengths(counts[row], len(row), int(required_overlap(len(row), percent)))
        prefixes.append(row[:length])
    owner = np.repeat(np.arange(len(rows)), [len(p) for p in prefixes])
    tokens = np.concatenate(prefixes)
    by_token = np.argsort(tokens, kind="stable")
    posting = owner[by_token]
    edges = np.searchsorted(tokens[by_token], np.arange(len(counts) + 1))
    parent = np.arange(len(rows))
    for i, prefix in enumerate(prefixes):
        prefix = prefix[counts[prefix] > 1]
        if not len(prefix):
            continue
        met = np.concatenate([posting[edges[t]:edges[t + 1]] for t in prefix])
        # Each pair is met from its larger side; smaller sets must still be large enough.
        met = met[(met < i) & (100 * sizes[met] >= percent * sizes[i])]
        if not len(met):
            continue
        shared = np.bincount(met, minlength=i)
        partners = np.flatnonzero(shared >= np.minimum(demands[:len(shared)], demands[i]).clip(1))
        for j in partners[np.argsort(-shared[partners], kind="stable")]:
            if _find(parent, i) == _find(parent, j):
                continue
            both = len(np.intersect1d(rows[i], rows[j], assume_unique=True))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                high, low = sorted((_find(parent, i), _find(parent, j)), reverse=True)
                parent[high] = low
    groups = np.empty(len(rows), np.int64)
    groups[order] = order[[_find(parent, i) for i in range(len(rows))]]
    return groups


def _candidates(signed: DataFrame) -> DataFrame:
    """Classes whose prefix meets enough shingles of other classes, each with one of its keys."""
    classes = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("key").alias("key"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("shingles").alias("shingles"))
    same = Window.partitionBy("shingle")
    met = (classes.select("set_id", "key", "n_shingles", F.explode("shingles").alias("shingle"))
           .withColumn("low", F.min("set_id").over(same)).withColumn("high", F.max("set_id").over(same))
           .where("low < high"))
    return (met.groupBy("set_id", "key", "n_shingles").agg(F.count(F.lit(1)).alias("met"))
            .where("met >= 1 + n_shingles div 10").select("set_id", "key"))


def _neighbourhoods(sets: DataFrame, percent: int) -> DataFrame:
    """Label classes that share a shingle of their shortest sufficient rare-first prefix."""
    same = Window.partitionBy("shingle")
    tokens = (sets.select("set_id", "n_shingles", F.explode("shingles").alias("shingle"))
              .withColumn("held", F.count(F.lit(1)).over(same)).where("held > 1"))
    free = f"n_shingles - cast(ceil({percent} * n_shingles / 100) as bigint) + 1"
    rare = (tokens.groupBy("set_id", "n_shingles")
            .agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("common"))
            # Shingles that no other class has come first in the order and match nothing.
            .withColumn("length", F.expr(f"{free} - (n_shingles - size(common))"))
            .where("length > 0")
            .select("set_id", F.explode(F.expr("slice(common, 1, cast(length as int))")).alias("c"))
            .select("set_id", "c.shingle"))
    edges = rare.withColumn("low", F.min("set_id").over(same)).select(
        F.col("set_id").alias("src"), F.col("low").alias("dst"))
    return connected_components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("area"))


def _links(sets: DataFrame, areas: DataFrame, percent: int, cell_shingles: int) -> DataFrame:
    """Verified links between classes of one neighbourhood, at most one per class and cell."""
    sized = areas.join(sets.select("set_id", "n_shingles"), "set_id")
    total = sized.groupBy("area").agg(F.ceil(F.sum("n_shingles") / cell_shingles).alias("blocks"),
                                      F.sum("n_shingles").alias("weight"))
    bins = max(1, int((total.agg(F.sum("weight")).first()[0] or 0) * 4 // cell_shingles))
    placed = areas.join(total, "area").withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)"))
    # Small neighbourhoods share a cell; a large one gets a cell for each pair of its blocks.
    cells = placed.select(
        "set_id", F.when(F.col("blocks") == 1, F.expr(f"pmod(xxhash64(area), {bins})")).otherwise(F.col("area")).alias("area"),
        F.explode(F.expr("""if(blocks = 1, array(named_struct('a', -1L, 'b', -1L)),
            transform(filter(sequence(0L, blocks - 1), o -> o <> block),
                      o -> named_struct('a', least(o, block), 'b', greatest(o, block))))""")).alias("cell"))

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        groups = link_sets(list(cell["shingles"]), percent)
        least = cell["set_id"].groupby(groups).transform("min")
        return pd.DataFrame({"src": cell["set_id"], "dst": least})[cell["set_id"] != least]

    return (sets.select("set_id", "shingles").join(cells, "set_id")
            .groupBy("area", "cell.a", "cell.b").applyInPandas(run, "src long, dst long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80, cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """Group texts whose shingle sets overlap by ``percent`` % of their union or more.

    Words are runs of anything but white space, with A-Z in lower case.  Returns one row
    per row of ``docs``: the key, ``n_shingles`` and ``component_id``, the smallest key
    reachable by links.  A text of fewer than ``width`` words is one shingle.  Null and
    blank texts have no shingles and link with nothing.  Rows with a null key get a null
    component.  Repeated rows are copies of each other.  No other column is read.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "jaccard")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = written(shingled(docs, key, text, width, percent, whole=False), "prefixes")
    left = written(_candidates(signed.where("key is not null")), "candidates")
    again = docs.join(bounded_broadcast(left.select(F.col("key").alias(key)).distinct()), key, "left_semi")
    sets = written(shingled(again, key, text, width, percent, whole=True)
                   .join(left.select("set_id"), "set_id", "left_semi").drop("key")
                   .dropDuplicates(["set_id"]), "sets")
    links = written(_links(sets, _neighbourhoods(sets, percent), percent, cell_shingles), "links")
    groups = connected_components(links).select(F.col("node").alias("set_id"), "component")
    classes = (signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("key").alias("first"))
               .join(groups, "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    named = classes.select("set_id", F.min("first").over(Window.partitionBy("component")).alias("component_id"))
    return (signed.join(named, "set_id", "left")
            .select(F.col("key").alias(key), "n_shingles",
                    F.when(F.col("key").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id"))
                           .otherwise(F.col("key"))).alias("component_id")))
