"""Reading the landed raw tables: one Parquet dataset per source under a data folder.

``order_log`` holds the order export as rows, ``order_feed`` the later JSON lines,
``merchants`` and ``consumers`` the CSV exports with every column as text, and
``assignment_archives`` the assignment archives as binary rows. Only the columns a job
selects are read: Parquet column pruning and filter pushdown apply to every job.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from liftlens.sources.schemas import (
    ARCHIVE_SCHEMA,
    CONSUMER_COLUMNS,
    FEED_SCHEMA,
    MERCHANT_COLUMNS,
    ORDER_COLUMNS,
)

SOURCE_COLUMNS = {
    "order_log": ORDER_COLUMNS,
    "order_feed": [f.name for f in FEED_SCHEMA.fields],
    "merchants": MERCHANT_COLUMNS,
    "consumers": CONSUMER_COLUMNS,
    "assignment_archives": [f.name for f in ARCHIVE_SCHEMA.fields],
}


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed source table with its declared columns, in declared order."""
    df = spark.read.parquet(source_path(data_dir, name))
    cols = SOURCE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, where = file_system(spark, path)
    return fs.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of files rather than one file; it must exist."""
    fs, where = file_system(spark, path)
    return fs.getFileStatus(where).isDirectory()


def publish(spark: SparkSession, made: str, lasting: str) -> None:
    """Give a complete folder its lasting name. If another run was first, its folder stays."""
    fs, where = file_system(spark, made)
    _, target = file_system(spark, lasting)
    fs.mkdirs(target.getParent())
    if not fs.exists(target) and not fs.rename(where, target):
        raise OSError(f"cannot rename {made} to {lasting}")


def table_files(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of each of a table's data files."""
    fs, where = file_system(spark, path)
    files, seen = fs.listFiles(where, True), []
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            seen.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return sorted(seen)


def table_version(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of a table's files."""
    return hashlib.sha1("\n".join(table_files(spark, path)).encode()).hexdigest()
