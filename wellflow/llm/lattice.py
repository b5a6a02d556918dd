"""Near-duplicate embeddings by lattice hashing.

Each hash table projects the unit vectors at random to eight dimensions and
decodes them to the nearest point of the E8 lattice. A vector is filed under
that point's cell and under the neighbouring cells it lies closest to, so that
near vectors on two sides of a border still meet. Within a cell the cosine
decides. The links found connect groups of near vectors, and in each group
every pair is then compared in blocks, which gives each vector's exact number
of links to its group without listing the pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellflow.llm.groups import deal_in_blocks, group_starts, spanning_links, whole_groups
from wellflow.operators.components import connected_components
from wellflow.session import materialize

TABLES = 4
#: Neighbouring cells that a vector is filed under besides its own.
PROBES = 3
#: Size of the lattice against the unit sphere.
SCALE = 0.2
#: Vectors compared in one task; larger cells and groups are split.
BLOCK_ROWS = 4_000


def _roots() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead to a cell's neighbours."""
    whole = [(i, a, j, b) for i, j in combinations(range(8), 2) for a in (-1, 1) for b in (-1, 1)]
    out = np.zeros((len(whole), 8))
    for row, (i, a, j, b) in zip(out, whole, strict=True):
        row[i], row[j] = a, b
    signs = 1 - 2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return np.concatenate([out, signs[(signs < 0).sum(axis=1) % 2 == 0] / 2])


ROOTS = _roots()


def _even(x: np.ndarray) -> np.ndarray:
    """Nearest points whose coordinates are whole and have an even sum."""
    near = np.rint(x)
    odd = near.sum(axis=1) % 2 != 0
    off = x - near
    worst = np.abs(off).argmax(axis=1)
    rows = np.flatnonzero(odd)
    near[rows, worst[rows]] += np.where(off[rows, worst[rows]] < 0, -1, 1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each row of eight numbers."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(vectors: np.ndarray, table: int, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """Cell numbers (vector, 1 + probes) of unit vectors in one table, their own cell first."""
    axes, _ = np.linalg.qr(np.random.default_rng([7, table]).standard_normal((vectors.shape[1], 8)))
    x = vectors @ axes * (np.sqrt(vectors.shape[1] / 64) / scale)
    home = nearest_e8(x)
    nearest = np.argpartition(-(x - home) @ ROOTS.T, probes - 1, axis=1)[:, :probes]
    points = np.concatenate([home[:, None], home[:, None] + ROOTS[nearest]], axis=1)
    doubled = np.rint(points * 2).astype(np.int64)
    number = np.full(doubled.shape[:2], table, np.int64)
    for i in range(8):
        number = number * np.int64(1_000_003) + doubled[:, :, i]
    return number


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, every component finite, not all zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column as a matrix of unit vectors in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _file(classes: DataFrame, tables: int) -> DataFrame:
    """Each vector once for each cell it is filed under."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = unit_rows(batch["vector"])
                for t in range(tables):
                    number = cells(units, t)
                    rows = np.repeat(np.arange(len(units)), number.shape[1])
                    own = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([pa.array(number.ravel()), *own.columns], ["cell", "node", "vector"])

    return classes.select("node", "vector").mapInArrow(run, "cell long, node string, vector array<float>")


def _links(filed: DataFrame, cosine: float) -> DataFrame:
    keys = ["cell", "lo", "hi"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            starts, nodes = group_starts(table, keys), table["node"].combine_chunks()
            units = unit_rows(table["vector"])
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                if b - a > 1:
                    own = units[a:b]
                    left, right = spanning_links(b - a, lambda i, j, own=own: own[i] @ own[j].T >= cosine)
                    if len(left):
                        yield pa.RecordBatch.from_arrays([nodes.take(pa.array(left + a)), nodes.take(pa.array(right + a))], ["src", "dst"])

    return (deal_in_blocks(filed, "cell", "node", BLOCK_ROWS).select(*keys, "node", "vector")
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "src string, dst string"))


def _link_counts(grouped: DataFrame, cosine: float) -> DataFrame:
    """How many vectors of other classes each class links with, by comparing all pairs of a group in blocks."""
    keys = ["component", "lo", "hi"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            starts, units = group_starts(table, keys), unit_rows(table["vector"])
            copies, own = table["copies"].to_numpy(), table["own"].to_numpy()
            lo, hi = table["lo"].to_numpy(), table["hi"].to_numpy()
            links = np.zeros(len(units), np.int64)
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                for i in range(a, b, 512):
                    now = slice(i, min(b, i + 512))
                    near = units[now] @ units[a:b].T >= cosine
                    if lo[a] != hi[a]:  # pairs within one block belong to that block's own job
                        near &= own[now, None] != own[None, a:b]
                    near[np.arange(near.shape[0]), np.arange(now.start - a, now.stop - a)] = False
                    links[now] = near @ copies[a:b]
            yield pa.RecordBatch.from_arrays([table["node"].combine_chunks(), pa.array(links)], ["node", "links"])

    return (deal_in_blocks(grouped, "component", "node", BLOCK_ROWS).select(*keys, "own", "node", "copies", "vector")
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "node string, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))


def near_vectors(embeddings: DataFrame, cosine: float = 0.95, tables: int = TABLES) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine, in double precision, is at least
    ``cosine``. ``component_id`` is the smallest id reachable by links. Vectors
    without a direction (null, zero, or with a null or non-finite component)
    link with nothing. Equal vectors are compared once and counted each.
    """
    vector = F.col("embedding").cast("array<float>")
    node = F.concat(F.hex(F.xxhash64(vector)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), vector)))
    rows = embeddings.select(F.col("vec_id").cast("long"), F.when(is_usable(vector), node).alias("node"), vector.alias("vector"))
    classes = materialize(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("smallest"), F.any_value("vector").alias("vector")), "vector_classes")
    groups = materialize(connected_components(_links(_file(classes, tables), cosine)), "vector_groups")
    grouped = classes.join(groups, "node")
    counts = _link_counts(grouped.select("component", "node", "copies", "vector"), cosine)
    named = (grouped.select("node", "component").join(grouped.groupBy("component").agg(F.min("smallest").alias("component_id")), "component")
             .join(counts, "node").select("node", "component_id", "links"))
    found = classes.select("node", "copies", "smallest").join(named, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "smallest").alias("component_id"))
    return (rows.select("vec_id", "node").join(found, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
