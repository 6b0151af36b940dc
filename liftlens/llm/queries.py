"""The corpus operators applied to whole landed tables.

Each function takes a session and the folder that holds the tables and returns the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.llm import decontaminate, exact_dedup, licenses, near_dedup, packing, pii, pii_examples, prefix_tokens, quality, resampling, url_filter, warc
from liftlens.session import fresh_work_path
from liftlens.sources.tables import source_path

#: Words that gambling, adult, drug, piracy and scam sites carry in their addresses.
JUNK_WORDS = """adult betting bingo blackjack bonuses camgirls casino casinos cialis cracked escort escorts
gambling hentai jackpot keygen levitra loans malware nude payday phishing pills poker porn porno roulette
slots spam sportsbook steroids torrent torrents tramadol viagra warez xanax xxx""".split()

#: Registry rules first; the patterns block login and script paths and junk words.
URL_RULES = [
    url_filter.UrlRule("org/", "allow"),
    url_filter.UrlRule("example.org/es/", "block"),
    url_filter.UrlRule("example.org/en/1", "block"),
    url_filter.UrlRule("com/fr/", "allow"),
    url_filter.UrlRule("com/de/", "block"),
    *(url_filter.UrlRule(f"*{part}*", "block", glob=True) for part in ("/wp-login.", "/cgi-bin/", *(f"^{word}^" for word in JUNK_WORDS))),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(data_dir, name))


def held_out() -> Column:
    """Whether a document's label is kept from training: a third of all, by the checksum of
    the id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document. Held-out labels are not trained on."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, data_dir, "labels").filter(~held_out()))
    scored = quality.score_quality(docs, model, score_column="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licences(_table(spark, data_dir, "documents")).drop("matches")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of at most 4096.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, data_dir, "documents"), path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent or more."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), size=3, percent=85)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    judged = url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a web archive and read back from it, with the digest of each
    rebuilt record."""
    path = fresh_work_path(spark, "web-archive")
    warc.write_archive(_table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "verified",
        F.sha2("record", 256).alias("record_sha256"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return decontaminate.find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the rules' spans, and all
    spans as ``kind:first:last``."""
    docs = _table(spark, data_dir, "documents")
    found = pii.find_personal_data(docs, pii.train_tagger(pii_examples.example_table(spark)))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in pii.KINDS], F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document and whether they exceed ``limit``, read from its prefix counts.

    ``tokenizer_path`` defaults as in ``packed_sequences``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    total = prefix_tokens.total_tokens(F.col("prefix_tokens")).cast("long")
    counted = prefix_tokens.count_prefixes(docs, path).select("doc_id", "n_bytes", total.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed as in the benchmark."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
