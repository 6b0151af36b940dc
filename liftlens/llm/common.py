"""Helpers shared by the corpus operators: staging tables and reading texts in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from liftlens.session import fresh_work_path

BATCH_BYTES = 8 << 20


class WordMemory(dict):
    """What an operator remembers of frequent words in a Python worker.

    Spark reuses a worker for later jobs. ``ready`` empties the memory of the operator that
    ran there before, so a chain of operators never holds more than one.
    """

    _active: WordMemory | None = None

    def ready(self) -> WordMemory:
        if WordMemory._active is not self:
            if WordMemory._active is not None:
                WordMemory._active.clear()
                pa.default_memory_pool().release_unused()
            WordMemory._active = self
        return self


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the table read back.

    Later readers start from the written table, so a lost executor never repeats the work
    behind it. zstd keeps tables of hashes and registers small.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: str | Column) -> Column:
    """A text column as UTF-8 bytes, null as empty: bytes lower-case A-Z alone and split on
    ASCII white space alone, and they reach Python without being decoded."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def small_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES``, however long single texts are."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * BATCH_BYTES / max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(df: DataFrame, text: str, fields: Callable[[list[bytes]], dict[str, list]], schema: str) -> DataFrame:
    """Append columns computed from ``text`` in batches; the text itself is dropped.

    ``fields`` takes the texts of a batch and returns one list for each new column of
    ``schema`` (a DDL string), in order.
    """
    kept = [c for c in df.columns if c != text]
    out = df.select(*kept).schema
    for field in _parse_datatype_string(schema).fields:
        out.add(field)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            made = fields(batch.column(text).to_pylist())
            arrays = [batch.column(c).cast(arrow.field(c).type) for c in kept]
            arrays += [pa.array(made[f.name], type=f.type) for f in list(arrow)[len(kept):]]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, out)

