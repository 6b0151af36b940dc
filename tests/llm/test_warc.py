"""Archives give back every record and payload as written."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from liftlens.llm.warc import export_warc, read_archive, write_archive


def compare(spark, pages, path):
    write_archive(pages, path)
    rows = read_archive(spark, path).collect()
    texts = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    first = defaultdict(list)
    for page_id, payload in texts:
        first[payload].append(page_id)
    want = []
    for page_id, payload in texts:
        least = min((p for p in first[payload] if p is not None), default=None)
        again = len(payload) >= 100 and page_id != least
        want.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", least if again else None))
    got = [(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    for r in rows:
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        length = int(head.split(b"\r\nContent-Length: ")[1].split(b"\r\n")[0])
        assert r.verified and len(body) == length
        assert (b"\r\nWARC-Profile: " in head) == (r.record_type == "revisit")
        assert body.endswith(bytes(r.payload)) if r.record_type == "response" else body.endswith(b"\r\n\r\n")
    assert spark.read.parquet(f"{path}/payloads").count() == len({p for _, p in texts})


def test_landed_pages(spark, sf001, scratch):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    copies = pages.filter("page_id % 7 = 0").withColumn("page_id", F.col("page_id") + 100_000)
    compare(spark, pages.unionByName(copies), f"{scratch}/archive")


def test_odd_pages(spark, scratch):
    rows = [(1, None, None, "d"), (2, "u", "", "d"), (3, "u\r\nX: y", "é" * 60, "d"), (4, "u", "é" * 60, "d"), (5, "u", "short", None), (6, "u", "short", None), (7, "u", "z" * 300_000, "d"), (3, "u", "é" * 60, "d")]
    compare(spark, spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), f"{scratch}/odd")
    compare(spark, spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/empty")


def test_exported_files_hold_the_records(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a.org/", "<p>one</p>"), (2, "http://b.org/", "two\r\n\r\nparts")], "page_id long, url string, html string")
    write_archive(pages, f"{scratch}/a")
    archive = read_archive(spark, f"{scratch}/a")
    export_warc(archive.coalesce(1), f"{scratch}/files")
    text = "".join(r.value for r in spark.read.text(f"{scratch}/files", wholetext=True).collect())
    assert sorted(text.split("WARC/1.1")[1:]) == sorted(bytes(r.record).decode().removeprefix("WARC/1.1") + "\r\n\r\n" for r in archive.collect())
