"""Near-duplicate documents by SetSketch registers, checked on whole shingle sets.

1. Each text becomes the set of its distinct word shingles and a SetSketch: for each of 150
   hash functions, the smallest exponential variate of the set on a logarithmic scale with
   truncated ends. Sketches of two sets merge by taking the larger register.
2. Texts with equal sets form a class; only its smallest id goes on.
3. Bands of registers (five at a threshold of 70 percent or more) file similar classes in common buckets. Each class is compared
   with the smallest of its bucket: a joint likelihood over all registers estimates their
   similarity, and classes that are not clearly unlike end in one family. The classes of a
   bucket that its smallest one does not closely resemble are compared with each other, so
   that copies meet however many half-similar texts share their buckets.
4. Within each family the intersections of all whole sets are counted exactly, large
   families in blocks over many tasks. Only a spanning forest of the links leaves a task.

Two sets at a similarity of 0.85 miss every common band with a chance below 1 in 10 million
(0.8: below 1 in 100,000).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.common import WordMemory, map_texts, stage, utf8
from liftlens.llm.components import connected_components, join_skewed
from liftlens.llm.lookup import join_chosen

REGISTERS = 150
#: Bands hold as many registers as keep the chance of missing a pair at the threshold below this.
BAND_REGISTERS, MISS_CHANCE = (5, 3, 2, 1), 0.01
LEAST_PERCENT = 30
BASE, RATE, TOP = 1.001, 20.0, 65534
SURELY_UNLIKE = 0.4
#: Sketches misjudge a similarity by more than this with a chance below 1 in 100 million.
ERROR = 0.25
BLOCK_SKETCHES = 2048
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1 << 21
CACHED_WORDS = 300_000
_random = np.random.default_rng(2024)
_FACTORS = _random.integers(1, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)


class _WordHashes(WordMemory):
    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = code
        return code


_WORDS = _WordHashes()


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, A-Z lower-cased, words
    split at ASCII white space. A shorter text is one shingle, one without words has none."""
    words = text.lower().split()
    codes = np.fromiter(map(_WORDS.ready().__getitem__, words), np.uint64, len(words))
    if not words:
        return codes
    length = min(size, len(words))
    mixed = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        mixed = (mixed ^ codes[k:len(words) - length + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch of a non-empty set as 16-bit registers."""
    low = (hashes >> np.uint64(16)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 1024):
        np.minimum(least, (low[start:start + 1024] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1), out=least)
    variates = -np.log1p(-(least + 0.5) / 4294967296.0) / RATE
    return np.clip(np.floor(1 - np.log(variates) / np.log(BASE)), 0, TOP).astype(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of sketches, given the set sizes."""
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def log_above(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    p, q = log_above(u - v * grid), log_above(v - u * grid)
    same = np.maximum(1 - p - q, 1e-12)
    likelihood = more * np.log(np.maximum(p, 1e-12)) + less * np.log(np.maximum(q, 1e-12)) + (a.shape[1] - more - less) * np.log(same)
    return np.take_along_axis(grid, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def sketch(docs: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_digest`` (equal for equal sets) and ``sketch``."""

    def made(texts: list[bytes]) -> dict[str, list]:
        sets = [shingles(t, size) for t in texts]
        return {"n_shingles": [len(s) for s in sets], "set_digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "sketch": [registers(s).tobytes() if len(s) else None for s in sets]}

    named = docs.select(F.col(id_column).alias("doc_id"), utf8(text_column).alias("text"))
    return map_texts(named, "text", made, "n_shingles long, set_digest binary, sketch binary")


def band_registers(percent: int) -> int:
    """Registers in a band for a threshold of ``percent``."""
    return next(n for n in BAND_REGISTERS if (1 - (percent / 100) ** n) ** (REGISTERS // n) < MISS_CHANCE)


def unlike(percent: int) -> float:
    """The estimate below which two sets are surely not linked at a threshold of ``percent``."""
    return min(SURELY_UNLIKE, percent / 100 - ERROR)


def bucket_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """Each class with the smallest one of any of its buckets (``hub``) and the ``keys`` of the
    buckets that this one leads."""
    registers_ = band_registers(percent)
    width = 2 * registers_
    keys = F.array(*[F.xxhash64(F.lit(k), F.substring("sketch", k * width + 1, width)) for k in range(REGISTERS // registers_)])
    filed = classes.select("rep", F.explode(keys).alias("key"))
    hubs = filed.groupBy("key").agg(F.min("rep").alias("hub"), F.max("rep").alias("other")).filter("hub <> other").drop("other")
    return join_skewed(filed, hubs, "key").filter("rep <> hub").groupBy("rep", "hub").agg(F.collect_list("key").alias("keys"))


def estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """``pairs`` with the similarity that their sketches suggest (``alike``)."""
    own = classes.select("rep", "sketch", "n_shingles")
    hub = classes.select(F.col("rep").alias("hub"), F.col("sketch").alias("hub_sketch"), F.col("n_shingles").alias("hub_n"))
    joined = join_skewed(join_skewed(pairs, hub, "hub"), own, "rep")
    schema = pairs.select("rep", "hub", "keys", F.lit(0.0).alias("alike")).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("sketch", "hub_sketch"))
                n, m = (batch.column(c).to_numpy() for c in ("n_shingles", "hub_n"))
                kept = [batch.column(c) for c in ("rep", "hub", "keys")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(similarity(a, b, n, m))], names=["rep", "hub", "keys", "alike"])

    return joined.select("rep", "hub", "keys", "sketch", "hub_sketch", "n_shingles", "hub_n").mapInArrow(judge, schema)


def agreeing(sketches: np.ndarray, least: float) -> list[tuple[int, int]]:
    """A spanning forest of the pairs that agree in a share of ``least`` of their registers."""
    forest, new = [], np.arange(len(sketches))
    while len(new) > 1:
        open_, new, rest = [new[0]], new[1:], sketches[new[1:]]
        while open_ and len(new):
            x = open_.pop()
            near = np.count_nonzero(rest == sketches[x], axis=1) >= least * REGISTERS
            if near.any():
                forest += [(int(x), int(y)) for y in new[near]]
                open_ += list(new[near])
                new, rest = new[~near], rest[~near]
    return forest


def in_block_pairs(rows: DataFrame, whole: str, groups: int) -> DataFrame:
    """``rows`` dealt to tasks (``task_group``, ``low``, ``high``) so that any two with the same
    ``whole`` meet. Small wholes share a task; a ``block`` of a large one, which has several
    ``blocks``, meets each other block in one."""
    other = F.explode(F.when(F.col("blocks") > 1, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(F.lit(0).cast("long"))))
    group = F.when(F.col("blocks") > 1, F.xxhash64(whole)).otherwise(F.pmod(F.xxhash64(whole), F.lit(groups)))
    return rows.select("*", other.alias("other")).select(
        *[c for c in rows.columns if c not in ("block", "blocks")],
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), group.alias("task_group"))


def links_by_whole(table: pa.Table, id_column: str, whole: str, content: str, link: Callable[[list[bytes]], list[tuple[int, int]]]) -> pa.Table:
    """The edges that ``link`` finds among the contents of each whole, as ids ``a`` and ``b``."""
    ids, wholes, contents = (table.column(c).to_pylist() for c in (id_column, whole, content))
    members: dict = {}
    for i, w in enumerate(wholes):
        members.setdefault(w, []).append(i)
    pairs = [(ids[rows[x]], ids[rows[y]]) for rows in members.values() for x, y in link([contents[i] for i in rows])]
    kind = table.schema.field(id_column).type
    return pa.table({"a": pa.array([x for x, _ in pairs], kind), "b": pa.array([y for _, y in pairs], kind)})


def links_among_rest(met: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Edges that connect likely copies among the classes of a bucket that its smallest one
    does not closely resemble.

    A class that it does resemble needs no more: copies of that class are still similar
    enough to the smallest one to be in its family.
    """
    settled = unlike(percent) + 1 - percent / 100 + ERROR
    rest = met.filter(F.col("alike") < settled).select("rep", F.explode("keys").alias("key"))
    blocks = rest.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key", F.ceil(F.col("n") / BLOCK_SKETCHES).alias("blocks"))
    dealt = stage(join_skewed(rest, blocks, "key").select("rep", "key", "blocks", F.pmod(F.xxhash64("rep", F.lit(1)), F.col("blocks")).alias("block")), "bucket-rest")
    groups = max(1, dealt.count() // (4 * BLOCK_SKETCHES))
    placed = in_block_pairs(join_skewed(dealt, classes.select("rep", "sketch"), "rep"), "key", groups)
    schema = placed.select(F.col("rep").alias("a"), F.col("rep").alias("b")).schema

    def link(sketches: list[bytes]) -> list[tuple[int, int]]:
        return agreeing(np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, REGISTERS), percent / 100 - ERROR)

    return placed.groupBy("task_group", "low", "high").applyInArrow(lambda table: links_by_whole(table, "rep", "key", "sketch", link), schema)


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs with 100 * intersection >= ``percent`` * union."""
    sizes = np.array([len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), count[place] > 1
    column = np.cumsum(count > 1)[place[shared]] - 1
    owner = owner[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = max(256, (1 << 22) // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, (start, start + width))
        held = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        held[owner[lo:hi], column[lo:hi] - start] = 1
        common += held @ held.T
    alike = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    forest, new = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        open_ = [root] if new[root] else []
        new[root] = False
        while open_:
            x = open_.pop()
            for y in np.flatnonzero(alike[x] & new):
                new[y] = False
                forest.append((x, int(y)))
                open_.append(int(y))
    return forest


def exact_links(docs: DataFrame, families: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges that connect exactly the classes that links within their family connect.

    ``docs`` has ``doc_id`` and ``text``; ``families`` gives ``node`` and ``component``.
    """
    members = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())
    sized = join_skewed(members.withColumnRenamed("node", "rep"), classes.select("rep", "n_shingles"), "rep")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = stage(join_skewed(sized, blocks, "component").select(
        F.col("rep").alias("doc_id"), "n_shingles", "component", "blocks", F.pmod(F.xxhash64("rep", F.lit(1)), F.col("blocks")).alias("block")), "families")
    n, n_shingles = dealt.agg(F.count(F.lit(1)), F.sum("n_shingles")).first()
    groups = max(1, n // 256, (n_shingles or 0) // BLOCK_SHINGLES)
    texts = join_chosen(docs, dealt.drop("n_shingles"), "doc_id")
    sets = map_texts(texts, "text", lambda batch: {"hashes": [shingles(t, size).tobytes() for t in batch]}, "hashes binary")
    placed = in_block_pairs(sets, "component", groups)
    schema = placed.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).schema

    def link(hashes: list[bytes]) -> list[tuple[int, int]]:
        return linked([np.frombuffer(h, np.uint64) for h in hashes], percent)

    return placed.groupBy("task_group", "low", "high").applyInArrow(lambda table: links_by_whole(table, "doc_id", "component", "hashes", link), schema)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    size: int = 5, percent: int = 80) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over
    links, itself included) and ``kept`` (it is that id).

    Documents are linked if 100 * intersection >= ``percent`` * union of their shingle sets;
    ``percent`` is 30 to 100. Fewer registers to a band find less similar pairs at more work.
    Texts without words are linked with nothing. Rows that share an id count as one
    document; rows with a null id are never linked and always kept.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be {LEAST_PERCENT} to 100, not {percent}")
    sketches = stage(sketch(docs, id_column, text_column, size), "sketches")
    usable = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = stage(usable.groupBy("set_digest").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "classes")
    met = stage(estimated(bucket_pairs(classes, percent), classes), "bucket-pairs")
    likely = met.filter(F.col("alike") >= unlike(percent)).select(F.col("rep").alias("a"), F.col("hub").alias("b"))
    families = connected_components(likely.unionByName(links_among_rest(met, classes, percent)))
    named = docs.select(F.col(id_column).alias("doc_id"), utf8(text_column).alias("text"))
    links = connected_components(exact_links(named, families, classes, size, percent))
    heads = classes.select("set_digest", "rep").join(
        links.select(F.col("node").alias("rep"), "component"), "rep", "left").select(
        "set_digest", F.coalesce("component", "rep").alias("head"))
    found = join_skewed(sketches.select("doc_id", "n_shingles", "set_digest"), heads, "set_digest", "left")
    own = F.when((F.col("n_shingles") == 0) | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("head"))
    return found.select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; every column is kept."""
    found = near_duplicates(docs, id_column, text_column, size, percent)
    dropped = stage(found.filter(~F.col("kept")).select(F.col("doc_id").alias(id_column)).distinct(), "near-copies")
    return join_chosen(docs, dropped, id_column, "left_anti")
