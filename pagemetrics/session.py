"""Session-level helpers: job folders, size-checked broadcasts, code shipping."""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast to every task; larger
# ones are joined by shuffle.
BROADCAST_MAX_ROWS = 2_000_000


def ship_code() -> None:
    """Send this package's functions to Python workers by value, so executors
    need no installed copy of the package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["pagemetrics"])


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the tables one job run writes, under the shared
    checkpoint folder. Each call gives a different folder."""
    return f"{checkpoint_root(spark)}/pagemetrics/{name}-{uuid.uuid4().hex[:16]}"


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small.

    Counts the rows (a cheap job on a dimension table); above ``max_rows`` the
    frame is returned unmarked and the join falls back to a shuffle.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def spark_path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any file system that Spark can reach; for use
    outside of tasks."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def path_exists(path: str) -> bool:
    """Whether a file or folder exists on a local, mounted or URI-addressed
    file system."""
    from pyarrow import fs as pafs

    filesystem, base = _filesystem(path)
    return filesystem.get_file_info(base).type != pafs.FileType.NotFound


def _filesystem(path: str):
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under ``path`` unless an earlier attempt completed it, and
    read the completed copy.

    Each attempt writes its own ``attempt-<id>`` folder and nothing is
    overwritten, so an attempt stopped half-way leaves files that are simply
    never read.
    """
    from pyarrow import fs as pafs

    spark = df.sparkSession
    filesystem, base = _filesystem(path)
    done = []
    if filesystem.get_file_info(base).type == pafs.FileType.Directory:
        for info in filesystem.get_file_info(pafs.FileSelector(base)):
            if info.base_name.startswith("attempt-") and path_exists(f"{info.path}/_SUCCESS"):
                done.append(info.base_name)
    if done:
        return spark.read.parquet(f"{path}/{sorted(done)[0]}")
    target = f"{path}/attempt-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def completed_batches(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """What ``write_once`` completed in the ``batch=<n>`` folders of ``folder``, of
    the batches ``before`` a number if one is given; null if there is nothing."""
    from pyarrow import fs as pafs

    filesystem, base = _filesystem(folder)
    if filesystem.get_file_info(base).type != pafs.FileType.Directory:
        return None
    found = {}
    for info in sorted(filesystem.get_file_info(pafs.FileSelector(base, recursive=True)), key=lambda i: i.path, reverse=True):
        if info.base_name == "_SUCCESS":
            batch, attempt = info.path.split("/")[-3:-1]
            if before is None or int(batch.split("=")[1]) < before:
                found[batch] = f"{folder}/{batch}/{attempt}"
    return spark.read.parquet(*found.values()) if found else None
