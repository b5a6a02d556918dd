"""Session defaults and the shared working folder jobs write to.

Jobs that publish tables, stage files or keep streaming progress write under
one run folder inside the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), so every executor can reach it and nothing lands
on a machine-local disk.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

#: Setting that says after how many hours intermediate results may be deleted, and its default.
KEEP_HOURS = ("spark.wellflow.keepHours", "168")

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wellflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution and UTC time.

    The defaults fill in only what the launcher (``spark-submit --conf``,
    ``spark-defaults.conf``) left unset; ``conf`` given here always applies.
    """
    from pyspark import SparkConf
    launched = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in DEFAULT_CONF.items():
        if not launched.contains(k):
            builder = builder.config(k, v)
    for k, v in (conf or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if none is configured."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that stage or publish data need a "
            "shared folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/wellflow/{name}-{uuid.uuid4().hex[:12]}"


def warehouse_database(spark: SparkSession, name: str) -> str:
    """Creates (if needed) a database in the configured warehouse folder (``spark.sql.warehouse.dir``).

    A new database gets a folder of its own: without a lasting metastore, an
    earlier session's tables may still lie where its namesake was.
    """
    if not spark.catalog.databaseExists(name):
        home = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{home}/{name}-{uuid.uuid4().hex[:8]}.db'")
    return name


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path as one of its objects."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


#: Folders of intermediate results that this process wrote: when, and the file system and path of each.
_intermediate: list[tuple[float, tuple]] = []


def _delete_older_than(seconds: float) -> None:
    while _intermediate and time.time() - _intermediate[0][0] >= seconds:
        _, (files, path) = _intermediate.pop(0)
        files.delete(path, True)


@atexit.register
def _delete_all() -> None:
    try:
        _delete_older_than(0)
    except (Py4JError, OSError):
        pass  # the session's JVM has ended already


def run_together(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Runs independent Spark jobs side by side, so that none leaves the cluster idle at its end; returns their results."""
    with ThreadPoolExecutor(len(jobs) or 1) as threads:
        return [job.result() for job in [threads.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Writes ``df`` once as Parquet under the shared checkpoint folder and reads it back.

    This cuts the lineage the way a reliable checkpoint does, so a lost
    executor never forces a rerun of the plan behind it, but in a single
    columnar write instead of computing the plan a second time.

    The files stay readable for as many hours as the setting ``KEEP_HOURS``
    says, or until the process ends, which then deletes them.
    """
    spark = df.sparkSession
    _delete_older_than(3600 * float(spark.conf.get(*KEEP_HOURS)))
    path = run_dir(spark, name)
    df.write.parquet(path)
    _intermediate.append((time.time(), hadoop_path(spark, path)))
    return spark.read.parquet(path)


@contextmanager
def staged(df: DataFrame, name: str = "stage") -> Iterator[DataFrame]:
    """Like ``materialize``, for use within one step: the staging folder this
    call wrote is deleted when the block ends (after whatever consumed it).

    Merges that run once per batch or micro-batch use it, so a long-running
    job leaves no staging folders behind.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        files, folder = hadoop_path(spark, path)
        files.delete(folder, True)


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the executors, once a session, for clusters where it is not installed."""
    context = spark.sparkContext
    if not any(f.startswith("wellflow-") for f in context._python_includes):
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        name = os.path.join(tempfile.mkdtemp(), f"wellflow-{uuid.uuid4().hex[:8]}")
        context.addPyFile(shutil.make_archive(name, "zip", root, "wellflow"))
