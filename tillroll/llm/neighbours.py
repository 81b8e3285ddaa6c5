"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed in one of its leaves.  A
query visits leaves best first: a priority queue holds the open branches by distance.  How
many leaves a query visits is calibrated against exact results for some queries, widening
until the wanted recall is reached.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import new_workspace

SAMPLE_VECTORS = 65_536     # vectors that the tree is fitted on, at most
SAMPLE_NUMBERS = 1 << 23    # and components of all of them together
LEAF_VECTORS = 200          # aimed at per leaf, as far as the sample allows
LEAST_SAMPLE_PER_LEAF = 16
CALIBRATION_QUERIES = 256   # queries searched exactly to set the number of visits
BRANCHES = 8
# Vectors on a shelf, which holds neighbouring leaves or a part of a fuller one; and queries
# that are compared with a shelf at once.
SHELF_ROWS = 4096


@dataclass
class Tree:
    """Nodes in one list: centres, and the range of children (none for a leaf)."""

    centres: np.ndarray
    children: list[tuple[int, int]]
    longest: float

    def lift(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Add a coordinate that turns the largest inner product into the least distance."""
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.column_stack([vectors, np.zeros(len(vectors)) if query else np.sqrt(rest)])

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest child on every level."""
        lifted, nodes = self.lift(vectors, query=False), np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            low, high = self.children[node]
            if low == high or not len(rows):
                nodes[rows] = node
                continue
            nearest = _distances(lifted[rows], self.centres[low:high]).argmin(axis=1)
            waiting += [(low + i, rows[nearest == i]) for i in range(high - low)]
        return nodes

    def visits(self, vectors: np.ndarray, sizes: dict[int, int], leaves: int, vectors_wanted: int) -> Iterator[list[int]]:
        """Per query, the first ``leaves`` leaves, best first; more while they hold too few vectors."""
        far = _distances(self.lift(vectors, query=True), self.centres)
        for row in far:
            queue, found, held = [(0.0, 0)], [], 0
            while queue and (len(found) < leaves or held < vectors_wanted):
                _, node = heapq.heappop(queue)
                low, high = self.children[node]
                if low == high:
                    if sizes.get(node):
                        found.append(node)
                        held += sizes[node]
                    continue
                for child in range(low, high):
                    heapq.heappush(queue, (row[child], child))
            yield found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(axis=1)[:, None] - 2 * a @ b.T + (b ** 2).sum(axis=1)


def fit_tree(sample: np.ndarray, leaf_rows: int, seed: int = 0) -> Tree:
    """Split the sample by k-means until a node holds at most ``leaf_rows`` of its rows."""
    longest = float(np.sqrt((sample ** 2).sum(axis=1).max())) if len(sample) else 0.0
    tree = Tree(np.zeros((1, sample.shape[1] + 1)), [(0, 0)], longest)
    lifted, random = tree.lift(sample, query=False), np.random.default_rng(seed)
    centres, children, waiting = [np.zeros(lifted.shape[1])], [(0, 0)], [(0, np.arange(len(lifted)))]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= leaf_rows:
            continue
        points = lifted[rows]
        means = points[random.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
        for _ in range(8):
            near = _distances(points, means).argmin(axis=1)
            means = np.stack([points[near == i].mean(axis=0) if (near == i).any() else means[i] for i in range(len(means))])
        near = _distances(points, means).argmin(axis=1)
        parts = [rows[near == i] for i in range(len(means)) if (near == i).any()]
        if len(parts) < 2:
            continue
        children[node] = (len(children), len(children) + len(parts))
        waiting += [(len(children) + i, part) for i, part in enumerate(parts)]
        centres += [lifted[part].mean(axis=0) for part in parts]
        children += [(0, 0)] * len(parts)
    return Tree(np.stack(centres), children, longest)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _best(rough: np.ndarray, query: np.ndarray, held: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact scores of the best vectors, equal ones by smaller id.

    ``rough`` has scores that may be off by rounding, and minus infinity for what is not compared.
    """
    some = np.flatnonzero(rough > -np.inf)
    if len(some) > count:
        least = np.partition(rough[some], len(some) - count)[len(some) - count]
        slack = 1e-12 * np.abs(query).sum() * np.abs(held).max()
        some = some[rough[some] >= least - slack]
    scores = (held[some] * query).sum(axis=1)
    order = np.lexsort((ids[some], -scores))[:count]
    return some[order], scores[order]


def _search(queries: pd.DataFrame, vectors: pd.DataFrame, count: int) -> pd.DataFrame:
    """The best ``count`` vectors for each query in the leaves that it visits, or in all."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(vectors):
        wanted, held, ids = _matrix(queries["vector"]), _matrix(vectors["vector"]), vectors["id"].to_numpy()
        in_leaf = vectors.groupby("leaf").indices
        for at in range(0, len(wanted), 256):
            some = wanted[at:at + 256]
            if "leaves" in queries:
                rough = np.full((len(some), len(held)), -np.inf)
                visits = queries["leaves"].iloc[at:at + 256].explode().reset_index(drop=True)
                rows = np.repeat(np.arange(len(some)), queries["leaves"].iloc[at:at + 256].str.len())
                for leaf, places in visits.groupby(visits).indices.items():
                    if leaf in in_leaf:
                        rough[np.ix_(rows[places], in_leaf[leaf])] = some[rows[places]] @ held[in_leaf[leaf]].T
            else:
                rough = some @ held.T
            for i, row in enumerate(rough):
                best, scores = _best(row, some[i], held, ids, count)
                found.append((np.full(len(best), at + i), best, scores))
    rows, best, scores = (np.concatenate(part) for part in zip(*found, strict=True))
    return pd.DataFrame({"query": queries["query"].to_numpy()[rows], "code": vectors["code"].to_numpy()[best],
                         "id": vectors["id"].to_numpy()[best], "score": scores}).astype({"query": "int64", "code": "int64", "id": "int64"})


def _shelves(sizes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """The first shelf of each leaf and the number of shelves that it takes."""
    places, shelf, room = {}, -1, 0
    for leaf, size in sorted(sizes.items()):
        count = -(-size // SHELF_ROWS)
        if count > 1 or size > room:
            shelf, room = shelf + 1, SHELF_ROWS
        places[leaf] = (shelf, count)
        shelf, room = (shelf + count - 1, 0) if count > 1 else (shelf, room - size)
    return places


def nearest_neighbours(vectors: DataFrame, is_query: str, count: int = 20, recall: float = 0.97,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Find the ``count`` rows with the largest inner product for each query row.

    ``is_query`` is a SQL condition on the rows of ``vectors``.  Returns ``query_id``,
    ``rank`` (from 1), the key and ``score``, ties by smaller key; fewer rows if there are
    fewer candidates.  Vectors that are null, zero, of another length than most, or that
    hold null or non-finite components take no part; neither do null keys.  Rows with equal
    vectors are searched once and all returned.  Rows that repeat a key count once per vector.
    An empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_workspace(spark, "neighbours")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    usable = vectors.select(F.col(key).cast("long").alias("id"), F.expr(is_query).alias("asks"), F.col(vector).alias("vector")).where(
        "id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(x) < double('infinity'))")
    length = usable.groupBy(F.size("vector")).count().orderBy(F.desc("count"), F.desc("size(vector)")).first()
    result = "query_id long, rank int, {} long, score double".format(key)
    if length is None:
        return spark.createDataFrame([], result)
    usable = usable.where(F.size("vector") == length[0]).dropDuplicates(["id", "vector"])
    # Of equal vectors only the first ids can be among the results of a query.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = written(usable.select("id", "vector").withColumn("place", place).where(f"place <= {count + 1}")
                       .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                       .withColumn("code", F.xxhash64("vector", "ids")), "distinct")
    wanted = max(1, min(SAMPLE_VECTORS, SAMPLE_NUMBERS // length[0]))
    share = min(1.0, wanted / distinct.count())
    picked = F.pmod(F.xxhash64("code"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = distinct.where(picked).select("vector").limit(2 * wanted).toPandas()["vector"]
    tree = fit_tree(_matrix(sample), max(LEAST_SAMPLE_PER_LEAF, int(LEAF_VECTORS * share))) if len(sample) else Tree(
        np.zeros((1, length[0] + 1)), [(0, 0)], 0.0)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaf_of(_matrix(batch["vector"])))

    kind = vectors.schema[vector].dataType.simpleString()
    filed = written(distinct.select("code", "ids", "vector").mapInPandas(
        file, f"code long, ids array<long>, vector {kind}, leaf long"), "filed")
    # One row per leaf; their number is bounded by the sample.
    sizes = {r[0]: r[1] for r in filed.groupBy("leaf").count().collect()}
    asked = written(usable.where("asks").select("id", "vector").join(filed.select("vector", "code"), "vector"), "asked")
    queries = asked.groupBy("code").agg(F.any_value("vector").alias("vector"), F.count(F.lit(1)).alias("held"))
    visits = _calibrate(filed, queries, tree, sizes, count, recall)

    shelves = _shelves(sizes)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.iloc[at:at + 256]
                rows = []
                for query, leaves in zip(some["query"], tree.visits(_matrix(some["vector"]), sizes, visits, count + 1), strict=True):
                    on_shelf = defaultdict(list)
                    for leaf in leaves:
                        first, shelf_count = shelves[leaf]
                        for shelf in range(first, first + shelf_count):
                            on_shelf[shelf].append(leaf)
                    rows += [(query, shelf, held) for shelf, held in on_shelf.items()]
                yield pd.DataFrame(rows, columns=["query", "shelf", "leaves"])

    # Ids and leaves only; vectors of queries join where they are compared.
    probes = written(queries.select(F.col("code").alias("query"), "vector").mapInPandas(
        probe, "query long, shelf long, leaves array<long>"), "probes")
    chunks = F.broadcast(probes.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / SHELF_ROWS).alias("chunks")))
    places = F.broadcast(spark.createDataFrame([(leaf, *place) for leaf, place in shelves.items()], "leaf long, first long, parts long"))
    held = (filed.join(places, "leaf").withColumn("shelf", F.expr("first + pmod(xxhash64(code), parts)")).join(chunks, "shelf")
            .select("shelf", F.explode(F.expr("sequence(0L, chunks - 1)")).alias("chunk"), "leaf", "code", F.col("ids")[0].alias("id"), "vector"))
    tried = (probes.join(chunks, "shelf").join(queries.select(F.col("code").alias("query"), "vector"), "query")
             .select("shelf", F.expr("pmod(xxhash64(query), chunks)").alias("chunk"), "query", "leaves", "vector"))
    found = tried.groupBy("shelf", "chunk").cogroup(held.groupBy("shelf", "chunk")).applyInPandas(
        lambda q, v: _search(q, v, count + 1), "query long, code long, id long, score double")
    # The smallest id stands for equal vectors: one that falls behind here has none in the result.
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id", "code"))
    top = found.withColumn("place", place).where(f"place <= {count + 1}").drop("place", "id")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    listed = (top.join(filed.select("code", "ids"), "code").select("query", F.explode("ids").alias("id"), "score")
              .withColumn("place", F.row_number().over(order)).where(f"place <= {count + 1}"))
    own = Window.partitionBy("query_id", "code").orderBy(F.desc("score"), "id")
    return (asked.select(F.col("id").alias("query_id"), "code").join(listed.withColumnRenamed("query", "code"), "code")
            .where("id <> query_id").withColumn("rank", F.row_number().over(own)).where(f"rank <= {count}")
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def _calibrate(filed: DataFrame, queries: DataFrame, tree: Tree, sizes: dict[int, int], count: int, recall: float) -> int:
    """The least number of leaf visits that finds ``recall`` of the exact results."""
    some = queries.orderBy(F.xxhash64("code", F.lit(1))).limit(CALIBRATION_QUERIES).select(
        F.col("code").alias("query"), "vector").toPandas()
    if some.empty:
        return 1

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = batch.set_index("code")["leaf"]
                best = _search(some, batch, count + 1)
                yield best.assign(leaf=leaves.loc[best["code"]].to_numpy())

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    true = (filed.select("code", F.col("ids")[0].alias("id"), "vector", "leaf").mapInPandas(exact, "query long, code long, id long, score double, leaf long")
            .withColumn("place", F.row_number().over(order)).where(f"place <= {count + 1}").toPandas())
    wanted = true.groupby("query")["leaf"].apply(list).to_dict()
    needed = []
    for query, leaves in zip(some["query"], tree.visits(_matrix(some["vector"]), sizes, len(sizes), 0), strict=True):
        place = {leaf: i for i, leaf in enumerate(leaves, 1)}
        needed += [place[leaf] for leaf in wanted[query]]
    needed.sort()
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]
