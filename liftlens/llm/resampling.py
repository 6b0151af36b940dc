"""Importance resampling towards a target distribution.

Documents are drawn in proportion to how much likelier their features are in a target
corpus than in their own. Features are runs of words, hashed into buckets; a bucket's gain
is the log ratio of its shares in both corpora, and a document's weight is the sum of its
features' gains. Adding Gumbel noise to the weights and keeping the highest scores draws
without replacement.

Buckets are CRC-32 checksums, computed for all features of a batch at once. A checksum is
linear: it is the exclusive or of what each byte contributes, by its value and its distance
from the end, and of a constant for the length. A table holds the contributions for the
last ``SPAN`` distances; longer features are folded block by block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.llm.common import small_batches, stage, utf8
from liftlens.llm.numbering import number_rows

SPAN = 64
BUCKETS = 10_000


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte contributes by its distance from the end, and the constant of each
    length up to ``SPAN``."""
    lengths = np.array([zlib.crc32(bytes(n)) for n in range(SPAN + 1)], "u4")
    given = [[zlib.crc32(bytes([value]) + bytes(distance)) for value in range(256)] for distance in range(SPAN)]
    return np.array(given, "u4") ^ lengths[1:, None], lengths


CONTRIBUTIONS, LENGTHS = _tables()
#: What CRC-32 starts from and adds at the end.
FLIP = np.uint32(0xFFFFFFFF)


def _shifted(register: np.ndarray) -> np.ndarray:
    """Checksum registers after ``SPAN`` zero bytes more: a register acts like four bytes at
    the start of what follows."""
    parts = np.ascontiguousarray(register, "<u4").view("u1").reshape(-1, 4)
    return np.bitwise_xor.reduce(CONTRIBUTIONS[SPAN - 1 - np.arange(4), parts], axis=1)


def crc32_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every span of ``data`` (bytes as uint8); spans may overlap but not be empty."""
    sums = np.empty(len(starts), "u4")
    short = lengths <= SPAN
    sums[short] = _contributed(data, starts[short], lengths[short]) ^ LENGTHS[lengths[short]]
    rest = np.flatnonzero(~short)
    if len(rest):
        at, left = starts[rest], lengths[rest]
        head = (left - 1) % SPAN + 1  # then only whole blocks remain
        register = _contributed(data, at, head) ^ LENGTHS[head] ^ FLIP
        at, left = at + head, left - head
        while len(rest):
            register = _shifted(register) ^ _contributed(data, at, np.full(len(at), SPAN))
            at, left = at + SPAN, left - SPAN
            done = left == 0
            sums[rest[done]] = register[done] ^ FLIP
            rest, at, left, register = rest[~done], at[~done], left[~done], register[~done]
    return sums


def _contributed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exclusive or of the table's entries for the bytes of each span."""
    if not len(starts):
        return np.empty(0, "u4")
    ends = np.cumsum(lengths)
    firsts = ends - lengths
    place = np.arange(ends[-1])
    bytes_ = data[place + np.repeat(starts - firsts, lengths)]
    return np.bitwise_xor.reduceat(CONTRIBUTIONS[np.repeat(ends, lengths) - 1 - place, bytes_], firsts)


#: Bytes of words, in lower case; all others are zero. Bytes above 127 belong to letters and
#: marks outside ASCII.
_WORD = np.zeros(256, "u1")
for _first, _last in ("09", "az"):
    _WORD[ord(_first):ord(_last) + 1] = range(ord(_first), ord(_last) + 1)
_WORD[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)
_WORD[128:] = range(128, 256)


def features(texts: pa.Array, sizes: tuple[int, int], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a batch of UTF-8 texts (a binary array without nulls): the text and the bucket of
    every feature, and the number of words of every text."""
    texts = texts.cast(pa.binary())
    offsets = np.frombuffer(texts.buffers()[1], "<i4")[texts.offset:texts.offset + len(texts) + 1].astype("i8")
    raw = np.frombuffer(texts.buffers()[2] or b"", "u1")[offsets[0]:offsets[-1]]
    # A separator after each text keeps words of neighbouring texts apart.
    data = np.insert(_WORD[raw], offsets[1:] - offsets[0], 0) if len(texts) else np.zeros(0, "u1")
    text_ends = offsets[1:] - offsets[0] + np.arange(1, len(texts) + 1)
    inside = data != 0
    kept = inside | np.concatenate([[False], inside[:-1]])  # words and the separator after each
    word_ends = np.flatnonzero(kept & ~inside)
    owner = np.searchsorted(text_ends, word_ends, "right")
    joined = data[kept]
    joined[joined == 0] = ord(" ")
    ends = np.flatnonzero(~inside[kept])
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    texts_of, sums = [], []
    for size in range(sizes[0], sizes[1] + 1):
        last = np.arange(size - 1, len(ends))
        first = last - size + 1
        whole = owner[first] == owner[last]
        first, last = first[whole], last[whole]
        texts_of.append(owner[first])
        sums.append(crc32_spans(joined, starts[first], ends[last] - starts[first]) % buckets)
    return np.concatenate(texts_of), np.concatenate(sums), np.bincount(owner, minlength=len(texts))


def bucket_counts(docs: DataFrame, text_column: str = "text", sizes: tuple[int, int] = (1, 1), buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and ``n``: how many features of all texts fall into each bucket that has any.

    Each task adds up its own texts first and sends at most one row for each bucket.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "i8")
        for batch in small_batches(batches, "text"):
            total += np.bincount(features(batch.column("text"), sizes, buckets)[1], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], names=["bucket", "n"])

    counted = docs.select(utf8(text_column).alias("text")).mapInArrow(run, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(source: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and ``gain`` for every bucket: 1000 times the log ratio of its shares in the
    target and in the source, each bucket counted once more than it occurs, rounded down."""
    spark = source.sparkSession
    every = spark.range(buckets).select(F.col("id").alias("bucket"))
    counts = every.join(source.select("bucket", F.col("n").alias("s")), "bucket", "left").join(target.select("bucket", F.col("n").alias("t")), "bucket", "left").na.fill(0, ["s", "t"])
    totals = counts.agg(F.sum("s").cast("double").alias("all_s"), F.sum("t").cast("double").alias("all_t"))
    ratio = (F.col("t") + 1.0) * (F.col("all_s") + buckets) / ((F.col("s") + 1.0) * (F.col("all_t") + buckets))
    return counts.crossJoin(F.broadcast(totals)).select("bucket", F.floor(1000 * F.log(ratio)).alias("gain"))


def weigh_documents(docs: DataFrame, gains: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    sizes: tuple[int, int] = (1, 1)) -> DataFrame:
    """``id_column``, ``n_words``, ``n_features`` and ``weight`` (the sum of its features' gains)
    for every document. ``gains`` has one row for each bucket and is sent to every task."""
    rows = gains.collect()
    table = np.zeros(len(rows), "i8")
    table[[r["bucket"] for r in rows]] = [r["gain"] for r in rows]
    sent = docs.sparkSession.sparkContext.broadcast(table)
    schema = docs.select(F.col(id_column)).schema
    for name in ("n_words", "n_features", "weight"):
        schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = sent.value
        for batch in small_batches(batches, "_text"):
            text, bucket, words = features(batch.column("_text"), sizes, len(gain))
            n = np.bincount(text, minlength=batch.num_rows)
            weight = np.zeros(batch.num_rows, "i8")
            np.add.at(weight, text, gain[bucket])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, n, weight))], names=schema.names)

    return docs.select(id_column, utf8(text_column).alias("_text")).mapInArrow(run, schema)


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 10,
             least_words: int = 20, sizes: tuple[int, int] = (1, 1), buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words so that they
    resemble ``target`` (a table with the same text column).

    Returns ``id_column``, ``n_features``, ``weight``, ``score`` and ``rank`` for every document: 1,
    2, 3, ... by falling score for drawn ones, else null. Noise comes from the seed and the
    id, so a repeated run draws the same. Equal scores go to the smaller id. Null and empty
    texts have no features and weight 0. Rows with the same id have the same noise, and null
    ids count as the text ``null``. Other columns are left out.
    """
    rows = docs.select(F.col(id_column), F.col(text_column).alias("_text"))
    gains = bucket_gains(bucket_counts(rows, "_text", sizes, buckets), bucket_counts(target, text_column, sizes, buckets), buckets)
    weighed = weigh_documents(rows, gains, id_column, "_text", sizes)
    scored = weighed.select("*", (F.col("weight") + gumbel_noise(F.col(id_column), seed)).alias("score"), (F.col("n_words") >= least_words).alias("_long"))
    placed = number_rows(stage(scored, "scores"), "_long", F.col("score").desc(), F.col(id_column).asc())
    drawn = F.col("_long") & (F.col("position") < F.floor(F.col("group_size") * percent / 100))
    return placed.select(id_column, "n_features", "weight", "score", F.when(drawn, F.col("position") + 1).alias("rank"))


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a Gumbel variate made from a key and a seed, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("null")))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))
