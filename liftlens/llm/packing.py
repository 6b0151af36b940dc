"""Packing tokenised texts into training sequences of near-equal fill.

A text's tokens, with an end token, are cut into full sequences and a rest of shorter
pieces. The pieces of a task are packed in groups by multiway differencing
(Karmarkar-Karp): the two partial partitions with the largest imbalance are merged, the
fullest sequence of one with the emptiest of the other, until one partition is left. If a
sequence of it exceeds the capacity, the group is partitioned again into one sequence more.

Packing needs no shuffle: each task packs what it reads, so a lost task is repeated alone
and gives the same sequences.
"""

from __future__ import annotations

import heapq
import re
import zlib
from array import array
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import PreTokenizer

from liftlens.llm.common import WordMemory, small_batches

CAPACITY = 4096
PIECE = 1024
GROUP = 1024
CACHED_WORDS = 300_000
#: Latin letters that stay single code points in lower case (all but U+0130), then ASCII marks
#: but no apostrophe.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:-@\[-`{-~]*)")


def partition(lengths: list[int], ways: int) -> list[list[int]]:
    """Indexes of ``lengths`` in at most ``ways`` sets of near-equal sums, by multiway
    differencing. Sums are kept relative to the emptiest set, and empty sets are left out."""
    heap = [(-length, i, [(length, (i,))]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    for order in range(len(lengths), 2 * len(lengths) - 1):
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        both = max(0, len(a) + len(b) - ways)
        kept, met = len(a) - both, len(b) - both
        merged = a[:kept] + b[:met] + [(x + y, (i, j)) for (x, i), (y, j) in zip(a[kept:], reversed(b[met:]), strict=True)]
        merged.sort(key=itemgetter(0), reverse=True)
        if len(merged) == ways and merged[-1][0]:
            least = merged[-1][0]
            merged = [(x - least, i) for x, i in merged]
        heapq.heappush(heap, (-merged[0][0], order, merged))
    return [_leaves(members) for _, members in heap[0][2]] if heap else []


def _leaves(members: tuple) -> list[int]:
    out, open_ = [], [members]
    while open_:
        x = open_.pop()
        if isinstance(x, int):
            out.append(x)
        else:
            open_.extend(x)
    return out


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Sets of indexes whose lengths sum to at most ``capacity`` each, near-equally full.

    Every length must be at most ``capacity``.
    """
    ways = max(1, -(-sum(lengths) // capacity))
    while True:
        sets = partition(lengths, ways)
        if all(sum(lengths[i] for i in s) <= capacity for s in sets):
            return sets
        ways += 1


class _Letters(dict):
    """Letter -> the characters by which the tokenizer's model knows it."""

    def __init__(self, split: PreTokenizer) -> None:
        super().__init__()
        self.split = split

    def __missing__(self, letter: str) -> str:
        self[letter] = "".join(part for part, _ in self.split.pre_tokenize_str(letter))
        return self[letter]


class TokenBytes(WordMemory):
    """Word between white space -> its token ids as little-endian 32-bit bytes.

    Words keep their ids from text to text, so only new ones meet the tokenizer. If the
    tokenizer lower-cases and splits letters from marks, as checked once here, a word of
    Latin letters with trailing marks is looked up in two parts, and its letters go straight
    to the tokenizer's model.
    """

    def __init__(self, definition: bytes) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition.decode())
        norm, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.separate = bool(norm and split) and [p for p, _ in split.pre_tokenize_str(norm.normalize_str("Abc,"))] == ["abc", ","]
        self.letters = _Letters(split)

    def __missing__(self, word: str) -> bytes:
        parts = _PLAIN.fullmatch(word) if self.separate else None
        if parts and parts[2]:
            ids = self[parts[1]] + self[parts[2]]
        else:
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, word.lower())))] if parts
                           else self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text. No token spans a space or a line break."""
        return b"".join(map(self.ready().__getitem__, text.replace("\n", " ").split(" ")))


_TOKENS: dict[int, TokenBytes] = {}


def cut(total: int, capacity: int = CAPACITY, piece: int = PIECE) -> list[tuple[int, int]]:
    """(start, length) of full sequences, then of pieces of at most ``piece`` tokens."""
    full = total // capacity * capacity
    return [(s, capacity) for s in range(0, full, capacity)] + [(s, min(piece, total - s)) for s in range(full, total, piece)]


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   end_token: int = 2, capacity: int = CAPACITY, piece: int = PIECE, keep_ids: bool = False) -> DataFrame:
    """One row for each piece: ``doc_id``, ``start`` and ``length`` in its text's tokens,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in its sequence; with
    ``keep_ids`` also the piece's ``token_ids``.

    Every token of every text is in exactly one piece. A null or empty text is its end token
    alone. Repeated rows are packed each for itself. ``tokenizer_path`` is read by the Spark
    driver and sent to the tasks.
    """
    with open(tokenizer_path, "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())
    name = zlib.crc32(data.value)
    named = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    out = named.select("doc_id").schema
    for column in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"):
        out.add(column, "long")
    if keep_ids:
        out.add("token_ids", ArrayType(IntegerType()))
    arrow = to_arrow_schema(out)

    def rows(pieces: list[tuple], sets: list[list[int]], first: int) -> pa.RecordBatch:
        made: list[list] = [[] for _ in arrow]
        for number, members in enumerate(sets):
            offset = 0
            for i in members:
                doc_id, start, length, crc, total, ids = pieces[i]
                values = (doc_id, start, length, crc, total, first + number, offset) + ((np.frombuffer(ids, "<i4"),) if keep_ids else ())
                for column, value in zip(made, values, strict=True):
                    column.append(value)
                offset += length
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(made, arrow, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _TOKENS:
            _TOKENS[name] = TokenBytes(data.value)
        encode, end = _TOKENS[name].encode, np.array([end_token], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        rest: list[tuple] = []
        for batch in small_batches(batches, "text"):
            full: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encode(text) + end
                total = len(ids) // 4
                for start, length in cut(total, capacity, piece):
                    own = ids[4 * start:4 * (start + length)]
                    (full if length == capacity else rest).append((doc_id, start, length, zlib.crc32(own), total, own if keep_ids else b""))
            if full:
                yield rows(full, [[i] for i in range(len(full))], sequence)
                sequence += len(full)
            while len(rest) >= 2 * GROUP:
                group, rest = rest[:GROUP], rest[GROUP:]
                sets = pack([p[2] for p in group], capacity)
                yield rows(group, sets, sequence)
                sequence += len(sets)
        if rest:
            yield rows(rest, pack([p[2] for p in rest], capacity), sequence)

    return named.mapInArrow(run, out)
