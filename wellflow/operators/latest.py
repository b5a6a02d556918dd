"""Latest version per key, and merging batches into a keyed table.

The latest row of a key is chosen with one ``max(struct(...))`` aggregate:
the ordering columns come first in the struct (nulls sort lowest), the rest
of the row follows as a deterministic tie-break. The aggregate is combined
map-side before the shuffle, so a key that is repeated many times moves at
most one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellflow.session import hadoop_path, staged


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (nulls lowest).

    Remaining ties are broken by the other columns in their table order, so
    the result never depends on arrival order or partitioning.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return out.select(*keys, *[F.col("_latest")[c].alias(c) for c in order + rest]).select(*df.columns)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet dataset has been committed at ``path``.

    Writes with dynamic partition overwrite stage their files and move them
    into place on commit, and leave no ``_SUCCESS`` marker, so the folder's
    existence is the test.
    """
    files, folder = hadoop_path(spark, path)
    return files.exists(folder)


def only_partitions(table: DataFrame, batch: DataFrame, partition_col: str) -> DataFrame:
    """The rows of ``table`` in partitions that ``batch`` touches, found by their listed values
    (one a month, say), so that no other partition is read."""
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    return table.where(F.col(partition_col).isin(touched))


def merge_latest(spark: SparkSession, batch: DataFrame, target: str, keys: Sequence[str],
                 order: Sequence[str], partition_col: str) -> None:
    """Merges ``batch`` into the Parquet table at ``target``, keeping the latest row per key.

    The table is partitioned by ``partition_col``, which must be one of the
    keys. Only partitions the batch touches are read, merged and rewritten
    (dynamic partition overwrite), so a merge costs the size of the batch's
    partitions, not of the table. The merge is idempotent and commutative:
    re-running a batch, or applying batches in another order or grouping,
    leaves the same table. The merged rows are written to the shared
    checkpoint folder before the overwrite, so the write never reads the
    files it replaces; a job stopped midway is finished by running the same
    batch again.
    """
    if partition_col not in keys:
        raise ValueError("the partition column must be part of the key")
    combined = batch.select(*batch.columns)
    if table_exists(spark, target):
        current = only_partitions(spark.read.parquet(target), batch, partition_col)
        combined = current.select(*batch.columns).unionByName(combined)
    with staged(latest_per_key(combined, keys, order), "merge") as merged:
        (merged.repartition(partition_col)
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col)
         .parquet(target))
