"""Writing date-partitioned Parquet outputs that are safe to rerun."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Folder name of the partition that holds rows without a day.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def hadoop_path(spark: SparkSession, path: str):
    """``path`` as a Hadoop path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet write to ``path`` was committed."""
    mark, fs = hadoop_path(spark, f"{path}/_SUCCESS")
    return fs.exists(mark)


def move_into_place(spark: SparkSession, source: str, target: str) -> bool:
    """Move the finished folder ``source`` to ``target`` on the same file system; False if that exists."""
    (old, fs), (new, _) = hadoop_path(spark, source), hadoop_path(spark, target)
    if fs.exists(new):
        return False
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")
    return True


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` that have a ``column=value`` folder under ``path`` (listing only)."""
    root, fs = hadoop_path(spark, path)
    if not fs.exists(root):
        return []
    prefix = f"{column}="
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    return [unquote(name[len(prefix):]) for name in names if name.startswith(prefix)]


def newest_run(spark: SparkSession, path: str) -> int | None:
    """The highest number of a complete folder ``run=<number>`` under ``path``."""
    runs = sorted(map(int, partition_values(spark, path, "run")), reverse=True)
    return next((run for run in runs if is_complete(spark, f"{path}/run={run}")), None)


def dealt_by(rows: DataFrame, column: str, order: Sequence[str] = ()) -> DataFrame:
    """``rows`` dealt for a write partitioned by ``column``, sorted by ``order`` within a file.

    Without this every task writes a file for each day it meets. Rebalancing brings a
    day's rows together and lets adaptive execution split a large day, so the number of
    files follows the size of the data. Sorted files let readers skip row groups by the
    smallest and largest value of the leading column of ``order``.
    """
    return rows.hint("rebalance", F.col(column)).sortWithinPartitions(column, *order)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    emptied: Iterable[str] = (),
    order: Sequence[str] = (),
    dealt: bool = False,
) -> None:
    """Replace under ``path`` the partitions that ``rows`` has, and leave those ``emptied`` without rows.

    ``emptied`` holds values as folder names state them. All other partitions are neither
    read nor written. Repeating an interrupted call with the same rows repairs it, so
    ``rows`` must not be read from ``path`` itself. ``dealt`` rows come from files that were
    written by ``column``; they are not shuffled again.
    """
    sorted_rows = rows.sortWithinPartitions(column, *order) if dealt else dealt_by(rows, column, order)
    written = sorted_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    written.partitionBy(column).parquet(path)
    nothing = rows.sparkSession.createDataFrame([], T.StructType([f for f in rows.schema.fields if f.name != column]))
    for value in emptied:
        nothing.write.mode("overwrite").parquet(f"{path}/{column}={value}")


def replace_partitions_since(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    column: str,
    since: dt.date,
    schema: T.StructType,
    scratch: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Make the days ``>= since`` under ``path`` equal ``rows``; keep earlier days. Returns the new rows.

    ``rows`` is first written, partitioned, to ``scratch`` (a folder of this run),
    which fixes its content and tells which days were produced. These are swapped
    in with a dynamic partition overwrite, and existing days ``>= since`` that are no
    longer produced lose their rows. Rows without a day count as being on or after
    ``since``. Earlier days are never read or written, and a rerun with the same input
    repairs an interrupted one.
    """
    new_path = f"{scratch}/new"
    dealt_by(rows, column).write.partitionBy(column).parquet(new_path)
    produced = set(partition_values(spark, new_path, column))
    stale = [d for d in partition_values(spark, path, column) if d >= since.isoformat() and d not in produced]
    new = spark.read.schema(schema).parquet(new_path)
    overwrite_partitions(new, path, column, stale, order, dealt=True)
    return new
