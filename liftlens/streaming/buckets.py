"""Tables of which a batch rewrites only the parts it touches.

Rows are dealt to a fixed number of buckets by a hash of their key. Batch N writes the new
content of the buckets it touches to ``batch=N/bucket=K``, and a bucket's current content is
that of its latest batch. Nothing is replaced in place: a batch that is repeated after a
failure starts from the buckets as they were before it and gives the same files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftlens.sources.tables import file_system

#: For large tables raise this until a bucket is a few gigabytes; a table keeps its number.
BUCKETS = 32


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")


def touched_buckets(rows: DataFrame, key: str) -> list[int]:
    """Buckets that hold keys of ``rows``: at most ``BUCKETS`` numbers."""
    return sorted(r.bucket for r in rows.select(bucket_of(key)).distinct().collect())


def bucket_versions(spark: SparkSession, folder: str) -> dict[int, list[int]]:
    """The batches that wrote each bucket, in order."""
    fs, where = file_system(spark, f"{folder}/batch=*/bucket=*")
    found: dict[int, list[int]] = {}
    for status in fs.globStatus(where) or ():
        batch, bucket = map(int, re.findall(r"(?:batch|bucket)=(\d+)", status.getPath().toString())[-2:])
        found.setdefault(bucket, []).append(batch)
    return {bucket: sorted(batches) for bucket, batches in found.items()}


def read_buckets(spark: SparkSession, folder: str, schema: StructType, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
    """Current rows of all or some buckets, or those before a batch."""
    paths = []
    for bucket, batches in bucket_versions(spark, folder).items():
        past = [b for b in batches if before is None or b < before]
        if past and (buckets is None or bucket in buckets):
            paths.append(f"{folder}/batch={past[-1]}/bucket={bucket}")
    # The limit tells the optimizer that there are no rows, so joins with them are left out.
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema).limit(0)


def write_buckets(rows: DataFrame, key: str, folder: str, batch: int, buckets: list[int]) -> None:
    """Make ``rows`` the content of ``buckets``; their keys must belong to these.

    Rows of a bucket are brought together before writing, and a large bucket is split into
    several files. Ids of random digits take half the space with zstd.
    """
    spark, path = rows.sparkSession, f"{folder}/batch={batch}"
    rows.withColumn("bucket", bucket_of(key)).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path, compression="zstd")
    for bucket in buckets:  # one that lost all of its rows has no files, but a folder
        fs, where = file_system(spark, f"{path}/bucket={bucket}")
        fs.mkdirs(where)


def drop_superseded(spark: SparkSession, folder: str, batch: int, written: list[int]) -> None:
    """Delete what batches ``written`` in this run left in buckets that a later batch before
    ``batch`` wrote again. The state before ``batch`` stays, so it can still be repeated."""
    for bucket, batches in bucket_versions(spark, folder).items():
        for old in [b for b in batches if b < batch][:-1]:
            if old in written:
                fs, where = file_system(spark, f"{folder}/batch={old}/bucket={bucket}")
                fs.delete(where, True)
