"""Nearest neighbours by a hierarchical k-means tree with best-bin-first search.

The tree is fitted on a bounded sample, and every vector is filed under the
leaf it descends to. A query keeps the branches it has passed in a priority
queue and goes on with the nearest, leaf after leaf. How many leaves it visits
is calibrated: the number is raised until, on queries held out of the sample,
the neighbours found there reach the wanted recall. Queries and vectors then
meet by leaf over the cluster and are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellflow.llm.groups import group_starts, whole_groups
from wellflow.llm.lattice import is_usable
from wellflow.session import materialize

#: Vectors the tree is fitted on, and queries that calibrate the search.
SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 200
BRANCHES = 12
#: Sampled vectors below which a node is a leaf.
LEAF_ROWS = 100
RECALL = 0.98
#: Vectors of a leaf compared in one task.
BLOCK_ROWS = 20_000
#: Neighbours that a task gathers from its leaves before it keeps each query's nearest.
GATHERED_ROWS = 500_000


@dataclass
class Tree:
    """Each node's children and their centres; a node without children is a leaf."""

    children: list[np.ndarray]
    centres: list[np.ndarray]
    visits: int = 1

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row descends to."""
        at = np.zeros(len(x), np.int64)
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            if not len(self.children[node]):
                at[rows] = node
            elif len(rows):
                child = _distances(x[rows], self.centres[node]).argmin(axis=1)
                waiting += [(int(c), rows[child == i]) for i, c in enumerate(self.children[node])]
        return at

    def leaves_by_distance(self, q: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first search from the root."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while len(self.children[node]):
                far = ((self.centres[node] - q) ** 2).sum(axis=1)
                order = far.argsort()
                for i in order[1:]:
                    heapq.heappush(queue, (float(far[i]), int(self.children[node][i])))
                node = int(self.children[node][order[0]])
            yield node

    def visited(self, q: np.ndarray, sizes: dict[int, int], wanted: int) -> list[int]:
        """The filled leaves to search for ``q``: as many as calibrated, and on until they hold the wanted number of vectors."""
        leaves, held = [], 0
        for place, leaf in enumerate(self.leaves_by_distance(q)):
            if place >= self.visits and held >= wanted:
                break
            if leaf in sizes:
                leaves.append(leaf)
                held += sizes[leaf]
        return leaves


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows, up to rounding."""
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def grow(x: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_ROWS) -> Tree:
    """A tree over sampled vectors, by k-means within each node."""
    random = np.random.default_rng(11)
    tree = Tree([np.zeros(0, np.int64)], [np.zeros((0, x.shape[1]))])
    waiting = [(0, np.arange(len(x)))]
    while waiting:
        node, rows = waiting.pop()
        own = np.unique(x[rows], axis=0) if len(rows) > leaf_rows else x[:0]
        if len(own) <= branches:
            continue
        centres = own[random.choice(len(own), branches, replace=False)]
        for _ in range(8):
            label = _distances(x[rows], centres).argmin(axis=1)
            used = np.unique(label)
            centres = np.stack([x[rows[label == k]].mean(axis=0) for k in used])
        label = _distances(x[rows], centres).argmin(axis=1)
        if len(centres) < 2 or np.bincount(label).max() == len(rows):
            continue
        first = len(tree.children)
        tree.children[node], tree.centres[node] = np.arange(first, first + len(centres)), centres
        for k in range(len(centres)):
            tree.children.append(np.zeros(0, np.int64))
            tree.centres.append(np.zeros((0, x.shape[1])))
            waiting.append((first + k, rows[label == k]))
    return tree


def calibrate(tree: Tree, x: np.ndarray, queries: np.ndarray, k: int, recall: float) -> Tree:
    """Widens the search until it finds the wanted share of the queries' true neighbours in ``x``."""
    leaf = tree.leaf_of(x)
    true = np.argsort(_distances(queries, x), axis=1)[:, :k]
    place = [{n: i for i, n in enumerate(tree.leaves_by_distance(q))} for q in queries]
    needed = np.sort([places[leaf[i]] + 1 for places, near in zip(place, true, strict=True) for i in near])
    tree.visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]) if len(needed) else 1
    return tree


def fit(vectors: DataFrame, k: int = 10, recall: float = RECALL) -> Tree:
    """A calibrated tree from at most ``SAMPLE_ROWS`` rows of ``vec_id`` and ``vector``, picked by checksum."""
    rows = vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(SAMPLE_ROWS).select("vector").collect()
    x = np.array([r["vector"] for r in rows], np.float64)
    held = min(CALIBRATION_QUERIES, len(x) // 5)
    return calibrate(grow(x[held:]), x[held:], x[:held], k, recall)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def nearest(embeddings: DataFrame, is_query: str, k: int = 10, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest vectors found for each query.

    ``is_query`` is a SQL condition on ``vec_id``. ``score`` is the Euclidean
    distance in double precision; ties go to the smaller id. Vectors that are
    null, zero or hold null or non-finite components take no part, and a query
    only meets vectors with as many components. Repeated rows count once. Of
    equal vectors only the k + 1 with the smallest ids can be anyone's
    neighbours, and only those are compared.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(F.col("vec_id").isNotNull() & is_usable(vector))
    lengths = usable.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()
    if not lengths:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    alike = [_nearest_alike(usable.where(F.size("vector") == r["n"]), is_query, k, recall) for r in lengths]
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (reduce(DataFrame.union, alike).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))


def _nearest_alike(usable: DataFrame, is_query: str, k: int, recall: float) -> DataFrame:
    """Candidates for the nearest vectors of each query, with their distances, among vectors of one length."""
    usable = usable.dropDuplicates(["vec_id", "vector"])
    same = Window.partitionBy(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).orderBy("vec_id")
    points = materialize(usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"), "tree_points")
    tree = fit(points, k, recall)

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(tree.leaf_of(_matrix(batch["vector"]))), *batch.columns], ["leaf", "vec_id", "vector"])

    schema = "leaf long, vec_id long, vector array<double>"
    filed = materialize(points.mapInArrow(file, schema), "tree_leaves")
    leaves = filed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
    sizes = {r["leaf"]: r["n"] for r in leaves.collect()}  # at most as many as the tree has leaves

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tree.visited(q, sizes, k + 1) for q in _matrix(batch["vector"])] if batch.num_rows else []
            rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
            own = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([n for x in found for n in x], pa.int64()), *own.columns], ["leaf", "vec_id", "vector"])

    blocks = leaves.select("leaf", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    asked = (usable.where(is_query).mapInArrow(visit, schema).join(blocks, "leaf")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    stored = filed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    columns = ["leaf", "block", "asks", "vec_id", "vector"]
    met = stored.withColumn("asks", F.lit(False)).select(columns).union(asked.withColumn("asks", F.lit(True)).select(columns))

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for table in whole_groups(batches, ["leaf", "block"]):
            starts, x = group_starts(table, ["leaf", "block"]), _matrix(table["vector"])
            ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                own, queries = a + np.flatnonzero(~asks[a:b]), a + np.flatnonzero(asks[a:b])
                for at in range(0, len(queries) if len(own) else 0, 256):
                    held.append(_nearest_rows(x, ids, queries[at:at + 256], own, k))
                    rows += len(held[-1][0])
                    if rows > GATHERED_ROWS:
                        held = [_best(held, k)]
                        rows = len(held[0][0])
                        if rows > GATHERED_ROWS // 2:  # many queries: nothing more to gain by holding them
                            yield _batch(held[0])
                            held, rows = [], 0
        if held:
            yield _batch(_best(held, k))

    return (met.repartition("leaf", "block").sortWithinPartitions("leaf", "block")
            .mapInArrow(rank, "query_id long, vec_id long, score double"))


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest of each query among (query, neighbour, distance) rows."""
    query, near, score = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((near, score, query))
    query, near, score = query[order], near[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], near[best], score[best]


def _batch(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in rows], ["query_id", "vec_id", "score"])


def _nearest_rows(x: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The best ``k`` of ``own`` for each query: fast distances choose, exact ones rank."""
    rough = _distances(x[queries], x[own])
    rough[ids[queries][:, None] == ids[own][None, :]] = np.inf
    cut = np.partition(rough, min(k, len(own)) - 1, axis=1)[:, min(k, len(own)) - 1]
    slack = 1e-9 * (1 + (x[queries] ** 2).sum(axis=1) + np.where(np.isfinite(cut), np.abs(cut), 0))
    q, p = np.nonzero((rough <= (cut + slack)[:, None]) & np.isfinite(rough))
    exact = np.sqrt(((x[queries[q]] - x[own[p]]) ** 2).sum(axis=1))
    return _best([(ids[queries[q]], ids[own[p]], exact)], k)
