"""Helpers shared by the operators that compare rows within groups.

Rows are dealt to tasks by their group, sorted, and handed to numpy in Arrow
batches that never cut a group. A group larger than a block is split, and its
pairs of blocks are compared in different tasks, so no task ever has to hold
a whole large group and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Re-cuts batches sorted by ``keys`` into tables that hold whole groups only."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        last = np.ones(table.num_rows, bool)
        for k in keys:
            values = table[k].to_numpy()
            last &= values == values[-1]
        cut = int(table.num_rows - np.argmin(last[::-1])) if not last.all() else 0
        same = bool(held) and all(held[-1][k][-1].as_py() == table[k][0].as_py() for k in keys)
        if held and not same:
            yield pa.concat_tables(held)
            held = []
        if cut:
            yield pa.concat_tables([*held, table.slice(0, cut)]).combine_chunks()
            held = []
        held.append(table.slice(cut))
    if held:
        yield pa.concat_tables(held).combine_chunks()


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of each group of a sorted table, followed by its number of rows."""
    change = np.zeros(table.num_rows, bool)
    change[:1] = True
    for k in keys:
        values = table[k].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(change), table.num_rows)


def deal_in_blocks(rows: DataFrame, key: str, item: str, block_rows: int) -> DataFrame:
    """Adds ``lo`` and ``hi`` so that each (key, lo, hi) is a bounded comparison job.

    Groups of up to ``block_rows`` rows stay whole (lo = hi = 0). A larger
    group is hashed on ``item`` into blocks, and a row is copied once for each
    block it must meet: every pair of rows shares at least one (lo, hi).
    """
    large = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("group_rows"))
             .where(F.col("group_rows") > block_rows)
             .select(key, F.ceil(F.col("group_rows") / block_rows).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64(item), F.col("blocks")).cast("int")
    return (rows.join(large, key, "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("lo", F.least("own", "other")).withColumn("hi", F.greatest("own", "other"))
            .drop("blocks", "other"))


def spanning_links(n: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray],
                   step: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same items as all near pairs do, at most n - 1 of them.

    ``near(a, b)`` says for each of items ``a`` (rows) and ``b`` (columns)
    whether they are near. A breadth-first search compares every item with
    all that are still unreached, so chains are followed to their end.
    """
    left, right = [], []
    rest = np.arange(n)
    while len(rest) > 1:
        frontier, rest = rest[:1], rest[1:]
        while len(frontier) and len(rest):
            now, frontier = frontier[:step], frontier[step:]
            hits = near(now, rest)
            found = hits.any(axis=0)
            if found.any():
                left.append(now[hits[:, found].argmax(axis=0)])
                right.append(rest[found])
                frontier = np.concatenate([frontier, rest[found]])
                rest = rest[~found]
    empty = np.zeros(0, np.int64)
    return (np.concatenate(left), np.concatenate(right)) if left else (empty, empty)
