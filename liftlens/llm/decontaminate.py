"""Finds benchmark passages in documents by fingerprints of item-sized windows.

1. Documents and benchmark items become hashes of five-word shingles (words are runs of
   letters and digits, lower-cased). A window can only resemble an item if they share a
   shingle, so windows are laid where a shared shingle stands at its place in the item.
   This filter reads every document and loses nothing.
2. Each window gets a 128-bit SimHash. Items are filed under each 16-bit block of their own
   fingerprint with up to three bits changed: two fingerprints that differ in at most 31
   bits agree so in at least one of eight blocks. A window meets only items of the size it
   was laid for.
3. Candidates are verified on the shingles themselves by the larger of two Jaccard
   similarities: the plain one, and one in which a shingle that several items share weighs
   less and a shingle foreign to the item weighs as much as the item's average one.

Passages at a similarity of exactly 0.8 stay within the radius with a chance above 99.8
percent, closer ones practically always. Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.llm.common import stage
from liftlens.llm.components import join_skewed
from liftlens.llm.lookup import join_chosen
from liftlens.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
BLOCK_BITS, BLOCKS, CHANGED_BITS = 16, 8, 3
RADIUS = BLOCKS * (CHANGED_BITS + 1) - 1
LEAST_SIMILARITY = 0.8


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def shingle_hashes(text: Column) -> Column:
    """Hash of every run of five words, in order; empty for shorter or null texts."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def runs(codes: Column) -> Column:
        at = F.sequence(F.lit(1), F.size(codes) - (SHINGLE_WORDS - 1))
        made = F.transform(at, lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(-1, SHINGLE_WORDS - 1)]))
        return F.when(F.size(codes) >= SHINGLE_WORDS, made).otherwise(F.array().cast("array<bigint>"))

    return _bind(F.transform(words, lambda w: F.xxhash64(w)), runs)


def simhash(hashes: Column) -> Column:
    """Two longs: each bit is the majority of that bit over all shingle hashes."""

    def half(seed: int) -> Column:
        def bits(codes: Column) -> Column:
            def bit(b: Column) -> Column:
                ones = F.size(F.filter(codes, lambda h: F.getbit(h, b) == 1))
                return F.when(ones * 2 > F.size(codes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

            return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda all_, b: all_.bitwiseOR(bit(b)))

        return _bind(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(seed))), bits)

    return F.array(half(1), half(2))


def _blocks(fingerprint: Column) -> Column:
    """The eight blocks of a fingerprint, each numbered above its bits."""
    return F.array(*[
        F.shiftrightunsigned(F.get(fingerprint, F.lit(k // 4)), BLOCK_BITS * (k % 4)).bitwiseAND(F.lit(0xFFFF)) + (k << BLOCK_BITS)
        for k in range(BLOCKS)])


def _items(benchmark: DataFrame, item_column: str, text_column: str) -> DataFrame:
    """``item_id``, ``hashes``, ``weights`` (distinct shingle -> 1 / number of items with it)
    and ``fingerprint``. Equal texts under several ids stay several items."""
    named = benchmark.select(F.col(item_column).alias("item_id"), shingle_hashes(F.col(text_column)).alias("hashes")).filter("size(hashes) > 0").distinct()
    each = named.select("item_id", F.explode(F.array_distinct("hashes")).alias("hash"))
    weighed = join_skewed(each, each.groupBy("hash").agg((1 / F.countDistinct("item_id")).alias("weight")), "hash")
    weights = weighed.groupBy("item_id").agg(F.map_from_entries(F.collect_set(F.struct("hash", "weight"))).alias("weights"))
    return stage(named.join(weights, "item_id").withColumn("fingerprint", simhash(F.col("hashes"))), "benchmark-items")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text",
                            least: float = LEAST_SIMILARITY) -> DataFrame:
    """One row for each document and item it holds: ``doc_id``, ``item_id``, ``similarity``,
    ``first_word`` and ``n_words`` of the best window, ``distance`` of the fingerprints.

    Items of fewer than five words, and rows with a null item id, match nothing. An item id
    with several texts is matched by any of them. A null text holds nothing. Documents
    without a passage have no row.
    """
    items = _items(benchmark.filter(F.col(item_column).isNotNull()), item_column, item_text_column)
    places = items.select(F.size("hashes").alias("size"), F.posexplode("hashes").alias("place", "hash")).distinct()
    text = F.col(text_column)
    named = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    shingled = named.select("text_key", F.posexplode(shingle_hashes(F.col("text"))).alias("at", "hash"))
    shared = shingled.join(broadcast_if_small(places), "hash").select("text_key", "size", (F.col("at") - F.col("place")).alias("start"))
    laid = stage(shared.groupBy("text_key").agg(F.collect_set(F.struct("start", "size")).alias("windows")), "windows")

    n_windows = laid.agg(F.sum(F.size("windows"))).first()[0] or 0
    found = join_chosen(named, laid, "text_key", values=n_windows).select("doc_id", "windows", shingle_hashes(F.col("text")).alias("all"))

    def cut(window: Column) -> Column:
        start = F.greatest(window["start"], F.lit(0))
        own = F.slice("all", start + 1, F.greatest(window["size"] + window["start"] - start, F.lit(0)))
        return F.struct(start.alias("first_word"), own.alias("own"), window["size"].alias("size"))

    cuts = found.select("doc_id", F.explode(F.array_distinct(F.transform("windows", cut))).alias("w")).select("doc_id", "w.*")
    windows = stage(cuts.filter("size(own) > 0").withColumn("print", simhash(F.col("own"))), "fingerprints")

    prints = windows.select("print", "size").distinct()
    changes = F.lit([m for m in range(1 << BLOCK_BITS) if m.bit_count() <= CHANGED_BITS]).cast("array<bigint>")
    sized = items.withColumn("size", F.size("hashes"))
    filed = sized.select("fingerprint", "size", F.explode(_blocks(F.col("fingerprint"))).alias("block")).distinct()
    filed = filed.select("fingerprint", "size", F.explode(changes).alias("change"), "block").select("fingerprint", "size", F.col("block").bitwiseXOR(F.col("change")).alias("block"))
    # Filing makes thousands of rows of each item, which size estimates do not see: no broadcast.
    met = prints.select("print", "size", F.explode(_blocks(F.col("print"))).alias("block")).join(filed.hint("merge"), ["block", "size"])
    distance = sum(F.bit_count(F.get("print", F.lit(k)).bitwiseXOR(F.get("fingerprint", F.lit(k)))) for k in (0, 1))
    near = met.select("print", "size", "fingerprint", distance.alias("distance")).filter(F.col("distance") <= RADIUS).distinct()

    pairs = windows.join(near, ["print", "size"]).join(sized, ["fingerprint", "size"])

    def total(keys: Column) -> Column:
        return F.aggregate(keys, F.lit(0.0), lambda sum_, h: sum_ + F.element_at("weights", h))

    own, known = F.array_distinct("own"), F.array_distinct("hashes")
    common = F.array_intersect(own, known)
    union = F.size(known) + F.size(own) - F.size(common)
    weighted = total(common) / (total(known) * union / F.size(known))
    similarity = F.greatest(F.size(common) / union, weighted)
    best = F.struct(similarity.alias("similarity"), (-F.col("first_word")).alias("place"), (F.size("own") + SHINGLE_WORDS - 1).alias("n_words"), "distance")
    verified = pairs.select("doc_id", "item_id", best.alias("best")).filter(F.col("best.similarity") >= least)
    return verified.groupBy("doc_id", "item_id").agg(F.max("best").alias("best")).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.place")).alias("first_word"), "best.n_words", "best.distance")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; every column is kept.

    Rows with a null id are never dropped.
    """
    found = find_benchmark_passages(docs, benchmark, id_column, text_column, **options)
    dropped = stage(found.select(F.col("doc_id").alias(id_column)).distinct(), "contaminated")
    return join_chosen(docs, dropped, id_column, "left_anti")
