"""Raw file readers and the named-table catalog.

The exports arrive as gzip JSON lines (orders), gzip CSV with a header (restaurants,
customers) and gzip tar archives of CSV members (experiment assignments). Each reader
takes a Hadoop path or glob, so local files, HDFS and object stores all work, and each
uses a declared schema instead of an inference pass.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.sources.archives import read_tar_csv
from liftlens.sources.schemas import CONSUMER_SCHEMA, MERCHANT_SCHEMA, ORDER_SCHEMA


def read_json_lines(spark: SparkSession, path: str, schema=ORDER_SCHEMA) -> DataFrame:
    """JSON-lines files (gzip or plain) under a declared schema."""
    return spark.read.schema(schema).json(path)


#: How exports write and read CSV: a quote within quotes is doubled, spaces stay, an empty
#: field is NULL and a quoted empty one is empty text.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_text(spark: SparkSession, path: str, schema=None, distinct: bool = True) -> DataFrame:
    """CSV files with a header row, every column read as text, repeated lines removed.

    Values come back as they were written, with quotes, commas, line breaks and spaces. Two
    lines are repeats only when every column is equal, NULLs equal to NULLs; no value is
    trimmed or converted. Files may end lines with LF or CRLF.
    """
    # The parser reports both kinds of empty field with one value unless the quoted one has
    # a name of its own; a fresh name cannot occur in the data.
    empty = f"empty-{uuid.uuid4().hex}"
    reader = spark.read.options(**CSV_FORMAT, multiLine=True, emptyValue=empty, inferSchema=False)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    df = reader.csv(path)
    df = df.select(*[F.when(df[c] == empty, "").otherwise(df[c]).alias(c) for c in df.columns])
    return df.distinct() if distinct else df


# Known export formats by file suffix; the longest matching suffix wins.
FORMAT_SUFFIXES = {
    ".json.gz": "json",
    ".json": "json",
    ".csv.gz": "csv",
    ".csv": "csv",
    ".tar.gz": "tar_csv",
    ".tgz": "tar_csv",
}


def table_name_of(path: str) -> str:
    """Table name of an export: its base name up to the first dot."""
    return os.path.basename(path.rstrip("/")).split(".")[0]


def format_of(path: str) -> str:
    """Reader for a path by its longest known suffix; unknown formats raise."""
    lowered = path.lower()
    for suffix in sorted(FORMAT_SUFFIXES, key=len, reverse=True):
        if lowered.endswith(suffix):
            return FORMAT_SUFFIXES[suffix]
    raise ValueError(f"unknown export format: {path}")


def load_datasets(spark: SparkSession, paths: list[str], schemas: dict | None = None) -> dict:
    """Read every export, keyed by table name (base name up to the first dot)."""
    schemas = schemas or {"restaurant": MERCHANT_SCHEMA, "consumer": CONSUMER_SCHEMA}
    out = {}
    for path in paths:
        name = table_name_of(path)
        kind = format_of(path)
        if kind == "json":
            out[name] = read_json_lines(spark, path, schemas.get(name, ORDER_SCHEMA))
        elif kind == "csv":
            out[name] = read_csv_text(spark, path, schemas.get(name))
        else:
            out[name] = read_tar_csv(spark, path)
    return out


def register_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Register each table as a temporary view under its name, replacing any existing one."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
