"""A content-addressed web archive: WARC records with every payload stored once.

``write_archive`` keeps two tables. ``payloads`` holds each distinct payload once under its
SHA-256. ``headers`` holds, for every record, the exact bytes that precede the payload (the
WARC header block and the HTTP response head). ``read_archive`` joins the two, checks each
payload against its digest and rebuilds the original records byte for byte.

Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
smallest id is a ``response`` and the others are ``revisit`` records that refer to it.
Smaller payloads are always ``response`` records.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.llm.common import stage, utf8
from liftlens.llm.exact_dedup import first_of_equal

MIN_REVISIT_BYTES = 100
#: The profile that the format names for records that leave out an equal payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"


def _line(name: str, value: Column) -> Column:
    """One header line, left out where the value is null; line breaks in it are escaped."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(CRLF)), F.lit(""))


def _head(date: Column) -> Column:
    """The exact text before the payload of a record."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                    _line("Content-Length", F.col("payload_bytes")), F.lit(CRLF))
    body = F.when(F.col("record_type") == "response", F.col("payload_bytes")).otherwise(0)
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"), _line("WARC-Type", F.col("record_type")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("record_id").cast("string"), F.lit(">"))),
        _line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        _line("WARC-Profile", F.when(F.col("record_type") == "revisit", F.lit(REVISIT_PROFILE))),
        _line("WARC-Target-URI", F.col("uri")), _line("WARC-Date", date),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}"),
        _line("Content-Length", F.octet_length(http) + body), F.lit(CRLF), http)


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", uri_column: str = "url",
                  payload_column: str = "html", captured_at: str | None = None,
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record for each row of ``pages`` to a new archive folder ``path``.

    A null payload is empty. A null URI leaves its header line out. Rows that repeat id and
    payload become equal records. Other columns are ignored. ``captured_at`` dates all records
    (like 2024-05-01T12:00:00Z; by default the time of writing).
    """
    captured_at = captured_at or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    named = pages.select(F.col(id_column).alias("record_id"), F.col(uri_column).alias("uri"), utf8(payload_column).alias("payload"))
    digested = named.withColumn("digest", F.sha2("payload", 256))
    records = stage(digested.select("record_id", "uri", "digest", F.octet_length("payload").cast("long").alias("payload_bytes")), "records")
    firsts = records.groupBy(F.unhex("digest").alias("key")).agg(F.min("record_id").alias("first_id"))
    repeat = (F.col("payload_bytes") >= min_revisit_bytes) & ~F.col("record_id").eqNullSafe(F.col("first_id"))
    typed = (records.join(firsts, F.col("digest") == F.lower(F.hex("key")))
             .withColumn("record_type", F.when(repeat, "revisit").otherwise("response"))
             .withColumn("refers_to", F.when(repeat, F.col("first_id"))))
    typed.select("record_id", "record_type", "refers_to", "digest", _head(F.lit(captured_at)).cast("binary").alias("head")).write.parquet(f"{path}/headers")
    payloads = first_of_equal(digested.select("record_id", "digest", "payload"), F.col("record_id"), F.col("digest"))
    payloads.select("digest", "payload").write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: ``record_id``, ``record_type`` and ``refers_to`` as its
    header states them, ``record`` (the original bytes), the full ``payload`` (that of the
    record referred to for a revisit), ``payload_bytes``, ``payload_digest`` (computed from
    the stored bytes) and ``verified`` (it equals the digest in the header, and the rebuilt
    record is as long as its header says).

    Select only the columns you need: without ``record`` and ``payload``, no payload is
    shuffled.
    """
    headers = spark.read.parquet(f"{path}/headers")
    stored = spark.read.parquet(f"{path}/payloads").select(
        F.col("digest").alias("_digest"), "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"))

    def field(name: str) -> Column:
        value = F.regexp_extract(F.col("head").cast("string"), rf"(?:^|\n){name}: (?:<urn:page:|sha256:)?([^>\r]*)", 1)
        return F.nullif(value, F.lit(""))

    kind = headers.schema["record_id"].dataType
    record = F.when(field("WARC-Type") == "revisit", F.col("head")).otherwise(F.concat("head", "payload"))
    block = F.octet_length(record) - F.octet_length(F.substring_index(F.col("head").cast("string"), CRLF * 2, 1)) - 4
    whole = (F.col("payload_digest") == field("WARC-Payload-Digest")) & (block == field("Content-Length").cast("long"))
    return headers.join(stored, F.col("digest") == F.col("_digest"), "left").select(
        field("WARC-Record-ID").cast(kind).alias("record_id"), field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To").cast(kind).alias("refers_to"),
        record.alias("record"),
        "payload", "payload_bytes", "payload_digest",
        F.coalesce(whole, F.lit(False)).alias("verified"))


def export_warc(archive: DataFrame, path: str) -> None:
    """Write the records of ``read_archive`` as gzip WARC files, for payloads in UTF-8."""
    archive.select(F.col("record").cast("string")).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)
