"""Exact deduplication of texts in two passes over a Bloom filter of repeated digests.

The first pass counts how many rows fall on each cell of a bit table and keeps the cells
that at least two rows share. The second pass looks every row up in that table: a row with
a cell of its own is the only one with its text and passes straight through. Only the
others, the copies and the few rows that share cells by chance, are shuffled and compared
by SHA-256. A false positive costs a shuffled row and never changes a result.

Texts are equal when they are identical after each run of ASCII white space is replaced by
one space. A null text counts as empty, so null and empty texts are copies of each other.
Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.llm.common import stage

CELLS_PER_ROW = 16
MIN_FILTER_BITS = 1 << 15
MAX_FILTER_BITS = 1 << 29


def normalised_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty.

    Single spaces are already right, so the pattern skips them.
    """
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the normalised text in UTF-8."""
    return F.sha2(normalised_text(text), 256)


def _cells(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(probe)), F.lit(bits)) + 1 for probe in (1, 2)]


def repeated_cells(digests: DataFrame, bits: int) -> DataFrame:
    """The filter: for each block of 32,768 cells, the bitmap of those that two or more
    probes hit. Its size is at most ``bits`` / 8 bytes whatever the number of rows."""
    cells = digests.select(F.explode(F.array(*_cells(F.col("digest"), bits))).alias("cell"))
    return _bitmaps(cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))


def bit_table(keys: DataFrame, key: str, bits: int) -> DataFrame:
    """Like ``repeated_cells``, with every cell that any key hits."""
    return _bitmaps(keys.select(F.explode(F.array(*_cells(F.col(key), bits))).alias("cell")))


def _bitmaps(cells: DataFrame) -> DataFrame:
    return cells.groupBy(F.bitmap_bucket_number("cell").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap"))


def table_bits(rows: int, most: int = MAX_FILTER_BITS) -> int:
    """A power of two with room for ``rows`` keys, at most ``most``."""
    return min(most, 1 << (max(MIN_FILTER_BITS, CELLS_PER_ROW * rows) - 1).bit_length())


def flag_hits(rows: DataFrame, table: DataFrame, key: Column, bits: int, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether all cells of ``key`` are set in ``table``, which is
    broadcast."""
    flagged, hit = rows, F.lit(True)
    for k, cell in enumerate(_cells(key, bits)):
        blocks = table.select(F.col("block").alias(f"_block{k}"), F.col("bitmap").alias(f"_bitmap{k}"))
        flagged = flagged.join(F.broadcast(blocks), F.bitmap_bucket_number(cell) == F.col(f"_block{k}"), "left")
        place = F.bitmap_bit_position(cell)
        byte = F.conv(F.hex(F.substring(f"_bitmap{k}", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        hit = hit & F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return flagged.select(*[F.col(c) for c in rows.columns], hit.alias(flag))


def flag_possible_repeats(rows: DataFrame, digests: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """``rows`` with ``maybe_repeated``: false only where no other row has the same digest.

    ``digests`` holds the column ``digest`` of all rows and is read twice, so pass a written
    table. The filter grows with the rows up to ``max_filter_bits`` (64 MB by default),
    which bounds the broadcast. Beyond that size more rows are flagged; raise it where the
    executors have memory to spare.
    """
    bits = table_bits(digests.count(), max_filter_bits)
    return flag_hits(rows, stage(repeated_cells(digests, bits), "repeated-cells"), F.col("digest"), bits, "maybe_repeated")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row: ``doc_id``, ``keep_id`` (smallest id with the same text),
    ``group_size``, ``kept`` and ``text_sha256``.

    Rows that repeat both id and text are all marked alike. A null id is never the smallest
    where another row of the group has an id. Other columns are ignored.
    """
    digests = stage(docs.select(F.col(id_column).alias("doc_id"), text_digest(F.col(text_column)).alias("digest")), "text-digests")
    flagged = flag_possible_repeats(digests, digests.select("digest"))
    alone = flagged.filter(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    some = flagged.filter("maybe_repeated").select("doc_id", "digest")
    groups = _groups(some)
    # The groups are keyed by the binary digest and joined by its text: both sides are then
    # dealt anew for the join, which lets adaptive execution split a text with many copies.
    resolved = some.join(groups, F.col("digest") == F.lower(F.hex("key"))).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
    return alone.unionByName(resolved)


def _groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.unhex("digest").alias("key")).agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def first_of_equal(rows: DataFrame, id_column: Column, digest: Column) -> DataFrame:
    """One row of ``rows`` for each distinct ``digest``: the one with the smallest id.

    All columns come back unchanged. Rows whose digest occurs once never move. Of rows that
    repeat both digest and id, any one stays.
    """
    keyed = rows.select(F.struct("*").alias("row"), id_column.alias("doc_id"), digest.alias("digest"))
    digests = stage(keyed.select("doc_id", "digest"), "row-digests")
    flagged = flag_possible_repeats(keyed, digests.select("digest"))
    alone = flagged.filter(~F.col("maybe_repeated")).select("row")
    first = _groups(digests).select(F.lower(F.hex("key")).alias("_digest"), "keep_id")
    some = flagged.filter("maybe_repeated")
    kept = some.join(first, (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("keep_id")))
    one = kept.groupBy(F.unhex("digest").alias("key")).agg(F.first("row").alias("row")).select("row")
    return alone.unionByName(one).select("row.*")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the later copies of equal texts; every column is kept."""
    return first_of_equal(docs, F.col(id_column), text_digest(F.col(text_column)))
