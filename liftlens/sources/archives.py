"""Experiment assignments delivered as gzip tar archives of Latin-1 CSV members.

Each input row holds one archive (``path, modification_time, length, content``), the
shape Spark's ``binaryFile`` source produces. Archives are unpacked inside executor tasks
with ``mapInArrow``; nothing is sent through the Spark driver. Work is parallel across
archives. A task decompresses members line by line and emits bounded Arrow batches, so it
holds the compressed archive but never an unpacked member, however large.

Member rules:

* directories, members whose file name starts with ``._`` (resource-fork sidecars),
  zero-byte members and members with a header but no data line add no rows;
* columns are matched by header name, not by position; a member lacking
  ``customer_id`` or ``is_target`` gives NULL there;
* values stay text exactly as written; an empty field is NULL; LF and CRLF end lines;
* a record is one line. Fields may be quoted, but a quote that is not closed on its line is
  an ordinary character, so it never swallows the lines that follow.
"""

from __future__ import annotations

import csv
import io
import tarfile
from collections.abc import Callable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from liftlens.sources.schemas import ASSIGNMENT_SCHEMA

MEMBER_INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("member", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("size", T.LongType(), True),
        T.StructField("n_lines", T.LongType(), True),
    ]
)


def _fields(line: str) -> list[str]:
    if '"' in line:
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            pass
    return line.split(",")


def _lines(tar: tarfile.TarFile, member: tarfile.TarInfo, encoding: str) -> Iterator[str]:
    """The header line and all non-empty lines after it, decompressed as they are read."""
    with io.TextIOWrapper(tar.extractfile(member), encoding, newline="\n") as text:
        for n, line in enumerate(text):
            line = line.removesuffix("\n").removesuffix("\r")
            if line or not n:
                yield line


def _opened(tar: tarfile.TarFile, member: tarfile.TarInfo, encoding: str) -> tuple[str, list[str], Iterator[str]]:
    """A member's kind, header and data lines."""
    if member.isdir():
        return "directory", [], iter(())
    if member.name.rsplit("/", 1)[-1].startswith("._"):
        return "sidecar", [], iter(())
    if member.size == 0 or not member.isfile():
        return "empty", [], iter(())
    lines = _lines(tar, member, encoding)
    header = [h.strip() for h in _fields(next(lines))]
    first = next(lines, None)
    return ("header_only", header, lines) if first is None else ("csv", header, chain([first], lines))


def archive_rows(tar: tarfile.TarFile, columns: list[str], encoding: str) -> Iterator[tuple]:
    """``columns`` of every data line of an open archive's CSV members."""
    for member in tar:
        kind, header, lines = _opened(tar, member, encoding)
        if kind == "csv":
            picks = [header.index(c) if c in header else len(header) for c in columns]
            for line in lines:
                values = _fields(line)
                yield tuple((values[i] or None) if i < min(len(values), len(header)) else None for i in picks)


def archive_members(tar: tarfile.TarFile, path: str, encoding: str) -> Iterator[tuple]:
    """What ``archive_member_inventory`` tells of every member of an open archive."""
    for member in tar:
        kind, _, lines = _opened(tar, member, encoding)
        yield path, member.name, kind, int(member.size), sum(1 for _ in lines) if kind == "csv" else None


def _unpacked(archives: DataFrame, rows: Callable[[tarfile.TarFile, str], Iterator[tuple]], schema: T.StructType, batch_rows: int = 50_000) -> DataFrame:
    """``rows`` of every archive, in batches of ``batch_rows``."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if content.is_valid:
                    with tarfile.open(fileobj=pa.BufferReader(content.as_buffer()), mode="r:*") as tar:
                        found = rows(tar, path)
                        while part := list(islice(found, batch_rows)):
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)

    return archives.select("path", "content").mapInArrow(run, schema)


def scan_archive_rows(
    archives: DataFrame,
    columns: tuple[str, ...] = ("customer_id", "is_target"),
    encoding: str = "latin-1",
    batch_rows: int = 50_000,
    distinct: bool = True,
) -> DataFrame:
    """All CSV data rows of all archive members, as text columns ``columns``.

    With ``distinct`` (the default) repeated rows across members and archives collapse
    into one, so a customer listed twice with one label appears once.
    """
    schema = (
        ASSIGNMENT_SCHEMA
        if tuple(columns) == ("customer_id", "is_target")
        else T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    )
    rows = _unpacked(archives, lambda tar, _: archive_rows(tar, list(columns), encoding), schema, batch_rows)
    return rows.distinct() if distinct else rows


def archive_member_inventory(archives: DataFrame, encoding: str = "latin-1") -> DataFrame:
    """One row per archive member: its kind (directory, sidecar, empty, header_only, csv),
    byte size, and for CSV members the number of non-empty data lines."""
    return _unpacked(archives, lambda tar, path: archive_members(tar, path, encoding), MEMBER_INVENTORY_SCHEMA)


def read_tar_csv(spark: SparkSession, path: str, columns=("customer_id", "is_target"), encoding="latin-1", in_pieces: bool = False) -> DataFrame:
    """Distinct rows of the ``.tar.gz`` archives of CSV members at a path.

    By default Spark reads each archive whole, from any Hadoop path or glob; an archive may
    then have up to 2 GB. With ``in_pieces`` tasks read the files themselves, a few kilobytes
    at a time, so archives of any size fit. ``path`` must then be a file or folder that
    Arrow's file systems reach (local, HDFS, S3 or GCS).
    """
    if not in_pieces:
        return scan_archive_rows(spark.read.format("binaryFile").load(path), columns=columns, encoding=encoding)
    spark.dataSource.register(ArchiveSource)
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.format(ArchiveSource.name()).schema(schema).option("encoding", encoding).load(path).distinct()


class ArchiveSource(DataSource):
    """Rows of tar archives of CSV members, one partition for each archive."""

    @classmethod
    def name(cls) -> str:
        return "tar_csv"

    def schema(self) -> T.StructType:
        return ASSIGNMENT_SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _ArchiveReader(self.options["path"], schema.names, self.options.get("encoding", "latin-1"))


class _ArchiveReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str], encoding: str) -> None:
        self.path, self.columns, self.encoding = path, columns, encoding

    def partitions(self) -> list[InputPartition]:
        files, where = FileSystem.from_uri(self.path)
        found = files.get_file_info(where)
        if found.type == FileType.Directory:
            found = [f for f in files.get_file_info(FileSelector(where, recursive=True)) if f.is_file and not f.base_name.startswith(("_", "."))]
        else:
            found = [found]
        return [InputPartition(f.path) for f in found]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        files, _ = FileSystem.from_uri(self.path)
        with files.open_input_file(partition.value) as file, tarfile.open(fileobj=file, mode="r:*") as tar:
            yield from archive_rows(tar, self.columns, self.encoding)


__all__ = ["ArchiveSource", "scan_archive_rows", "archive_member_inventory", "read_tar_csv"]
