"""Approximate nearest neighbours by inner product: a hierarchical k-means tree with best-bin-first
search.

The tree is fitted on a bounded sample and sent to all tasks; every vector is then filed under its
leaf. A query walks the tree through a priority queue, nearest branch first, and visits as many
leaves as a calibration on the sample asks for. Queries and vectors meet leaf by leaf in Spark.

One more component makes all vectors equally long, so that the largest inner product becomes the
smallest distance, for vectors of any length.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.sources.tables import read_table

SAMPLE = 20_000  # vectors that the tree is fitted on, at most
BRANCHES = 8
LEAF = 150  # sample vectors in a leaf, at most
CALIBRATION = 300  # sample vectors whose true neighbours set the number of visits
RECALL = 0.97  # asked for on the sample, to be safely above 0.9 on all vectors
CELL_ROWS = 20_000  # vectors of one leaf that a task holds at a time


@dataclass
class Node:
    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


class Tree:
    """A k-means tree; leaves are numbered from 0."""

    def __init__(self, vectors: np.ndarray):
        self.random, self.leaves, self.visits = np.random.RandomState(11), 0, 1
        self.top = self._grow(vectors)

    def _grow(self, vectors: np.ndarray) -> Node:
        centres = np.unique(vectors[self.random.permutation(len(vectors))[:BRANCHES]], axis=0)
        for _ in range(8 if len(vectors) > LEAF else 0):
            near = _nearest(vectors, centres)
            centres = np.stack([vectors[near == i].mean(axis=0) for i in np.unique(near)])
        near = _nearest(vectors, centres) if len(vectors) > LEAF else None
        if near is None or len(np.unique(near)) < 2:  # small enough, or all alike
            self.leaves += 1
            return Node(leaf=self.leaves - 1)
        used = np.unique(near)
        return Node(centres[used], [self._grow(vectors[near == i]) for i in used])

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        out = np.zeros(len(vectors), np.int64)
        waiting = [(self.top, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if node.leaf >= 0:
                out[rows] = node.leaf
            elif len(rows):
                near = _nearest(vectors[rows], node.centres)
                waiting += [(child, rows[near == i]) for i, child in enumerate(node.children)]
        return out

    def search(self, query: np.ndarray):
        """Leaves in best-bin-first order."""
        queue, number = [(0.0, 0, self.top)], 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if node.leaf >= 0:
                yield node.leaf
                continue
            for away, child in zip(((node.centres - query) ** 2).sum(axis=1).tolist(), node.children):
                number += 1
                heapq.heappush(queue, (away, number, child))

    def calibrate(self, vectors: np.ndarray, k: int) -> None:
        """Set the number of leaves to visit to the smallest with the asked recall on the sample."""
        leaf, needed, original = self.file(vectors), [], vectors[:, :-1]
        chosen = self.random.permutation(len(vectors))[:CALIBRATION]
        for i, query in zip(chosen, _directions(original[chosen], float(np.linalg.norm(vectors[0])))):
            near = original @ original[i]
            near[i] = -np.inf
            order = {x: n + 1 for n, x in enumerate(self.search(query))}
            needed += [order[x] for x in leaf[np.argsort(-near)[:k]]]
        self.visits = int(np.quantile(needed, RECALL, method="higher")) if needed else 1


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all the length ``longest``."""
    return np.c_[vectors, np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))]


def _directions(queries: np.ndarray, longest: float) -> np.ndarray:
    """Queries as points among the lengthened vectors: only their direction decides who is near."""
    return np.c_[queries / np.linalg.norm(queries, axis=1, keepdims=True) * longest, np.zeros(len(queries))]


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``key``, ``vector`` and ``norm`` of the rows that can take part: a key, and a vector of
    finite numbers that aren't all zero."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    return (rows.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("key").isNotNull() & (F.size("vector") > 0) & F.forall("vector", fine))
            .withColumn("norm", norm).where("norm > 0"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query: ``query_id``, ``rank``
    from 1, ``vec_id``, ``score``. Both tables come from :func:`usable_vectors`; a query's own key is
    no neighbour. Ties go to the smaller key. Each query gets ``k`` neighbours, or all others where there are
    fewer: leaves are visited until they hold enough. Vectors have one length; repeated keys count
    as several vectors."""
    spark = vectors.sparkSession
    size, longest = vectors.agg(F.count("*"), F.max("norm")).first()
    if not size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, SAMPLE / size)
    sample = vectors.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000).select("vector").limit(2 * SAMPLE).toPandas()
    points = _lengthened(_matrix(sample["vector"] if len(sample) else vectors.select("vector").limit(1).toPandas()["vector"]), longest)
    tree = Tree(points)
    tree.calibrate(points, k)
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("int")
    def leaf_of(column: pd.Series) -> pd.Series:
        return pd.Series(shared.value.file(_lengthened(_matrix(column), longest)))

    filed = vectors.select("key", "vector", leaf_of("vector").alias("leaf")).checkpoint()
    held = {row["leaf"]: row["count"] for row in filed.groupBy("leaf").count().collect()}  # one row for each leaf

    @F.pandas_udf("array<int>")
    def leaves_for(column: pd.Series) -> pd.Series:
        out = []
        for query in _directions(_matrix(column), longest):
            visited, rows = [], 0
            for leaf in shared.value.search(query):
                if len(visited) >= shared.value.visits and rows > k:
                    break
                visited.append(leaf)
                rows += held.get(leaf, 0)
            out.append(visited)
        return pd.Series(out)

    cells = F.create_map(*[F.lit(x) for leaf, n in held.items() for x in (leaf, -(-n // CELL_ROWS))])
    asked = queries.select("key", "vector", F.explode(leaves_for("vector")).alias("leaf")).where(cells[F.col("leaf")].isNotNull())
    asked = asked.withColumn("cell", F.explode(F.sequence(F.lit(0), cells[F.col("leaf")] - 1)))
    filed = filed.withColumn("cell", F.pmod(F.xxhash64("key", F.lit(1)), cells[F.col("leaf")]).cast("int"))

    def compare(asking: pd.DataFrame, filed_here: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(filed_here):
            keys, points = filed_here["key"].to_numpy(), _matrix(filed_here["vector"])
            for key, query in zip(asking["key"], _matrix(asking["vector"])):
                rough = np.where(keys == key, -np.inf, points @ query)
                last = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                near = np.flatnonzero((rough >= last - 1e-9 * abs(last) if np.isfinite(last) else rough > -np.inf) & (keys != key))
                score = (points[near] * query).sum(axis=1)  # the same sum for equal vectors, wherever they stand
                best = np.lexsort((keys[near], -score))[:k]
                out.append(pd.DataFrame({"query_id": key, "vec_id": keys[near][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = asked.groupBy("leaf", "cell").cogroup(filed.groupBy("leaf", "cell")).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = usable_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("key") % 20 == 0))
