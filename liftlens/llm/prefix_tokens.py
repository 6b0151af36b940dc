"""Exact token counts at every prefix of a text.

``count_prefixes`` stores how many tokens the first 1, 2, 3, ... characters of a text have.
Truncation and budget questions are then array look-ups: no text is encoded again.

The counts come from dynamic programming over prefixes. Byte-pair encoding has the property
that a chain of tokens is a text's encoding if and only if each two neighbours are the
encoding of their own characters. So the encoding of a prefix is that of a shorter prefix
and one token that fits its last one, and only the last token and the count of each shorter
prefix need to be known.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from itertools import accumulate
from operator import sub
from unicodedata import is_normalized

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liftlens.llm.common import WordMemory, map_texts

CACHED_WORDS = 300_000
CACHED_PAIRS = 500_000
CACHED_PREFIXES = 300_000
NEVER = 1 << 60
#: Unicode's white space, at which no token continues.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Latin letters that stay single code points in lower case (all but U+0130), then ASCII marks
#: but no apostrophe.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:-@\[-`{-~]*)")


#: What is known of a prefix: its last open token, its number of tokens if the last one stays
#: open and if it closes the word, the longest end of it that a token starts with, and the
#: state of the prefix that is one character shorter.
State = tuple[str, int, int, str, "State | None"]
START: State = ("", 0, 0, "", None)


class PiecePrefixes:
    """Counts for pieces of text that the tokenizer's merges see as one word.

    ``end`` is the suffix of tokens that close a word. A prefix is a word of its own, so its
    last token is a closing one, while the tokens that longer prefixes build on are open.
    """

    def __init__(self, merges: list[tuple[str, str]], vocabulary: dict[str, int], end: str) -> None:
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.vocabulary, self.end = vocabulary, end
        self.starts = {t[:n] for t in vocabulary for n in range(1, len(t) + 1)}
        self.longest = max(map(len, vocabulary))
        #: What tokens start with -> the open and the closing tokens it ends with, longest first,
        #: each with the number of characters before its last one.
        self.ends: dict[str, tuple[list[tuple[str, int]], list[tuple[str, int]]]] = {}
        #: Token -> the parts it grows from at its first and at its last character, each with
        #: the rank of the merge that takes the part in.
        self.heads = {t: [(t, NEVER)] for t in vocabulary}
        self.tails = {t: [(t, NEVER)] for t in vocabulary}
        for rank, (a, b) in enumerate(merges):
            self.heads[a + b] = [*self.heads[a][:-1], (a, rank), (a + b, NEVER)]
            self.tails[a + b] = [*self.tails[b][:-1], (b, rank), (a + b, NEVER)]
        self.known: dict[tuple[str, str], bool] = {}
        self.states: dict[str, State] = {}

    def fits(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens are the encoding of their own characters: no merge
        joins a part of one with a part of the other while both parts exist."""
        if len(self.known) >= CACHED_PAIRS:
            self.known.clear()
        fits = self.known[left, right] = not left or self._fits(self.tails[left], self.heads[right])
        return fits

    def _fits(self, tails: list[tuple[str, int]], heads: list[tuple[str, int]]) -> bool:
        i = j = 0
        while True:
            (tail, grows), (head, taken) = tails[i], heads[j]
            joined = self.ranks.get((tail, head), NEVER)
            if joined < grows and (joined < taken or joined == taken < NEVER):  # of equal merges the leftmost is first
                return False
            if grows == taken == NEVER:
                return True
            if grows <= taken:
                i += 1
            else:
                j += 1

    def counts(self, piece: str) -> list[int]:
        """Tokens of each prefix of ``piece``, from one character on."""
        stop, state = min(len(piece), self.longest), None
        while stop and not (state := self.states.get(piece[:stop])):
            stop -= 1
        state = state or START
        if len(self.states) >= CACHED_PREFIXES:
            self.states.clear()
        for letter in piece[stop:]:
            state = self.extend(state, letter)
            stop += 1
            if stop <= self.longest:
                self.states[piece[:stop]] = state
        counts = []
        while state is not START:
            counts.append(state[2])
            state = state[4]
        counts.reverse()
        return counts

    def extend(self, state: State, letter: str) -> State:
        """The state after one more character."""
        tail = state[3] + letter
        while tail not in self.starts:
            tail = tail[1:]
        open_, closing = self.ends.get(tail) or self.tokens_ending(tail)
        return (*self.last(state, open_), self.last(state, closing)[1], tail, state)

    def last(self, state: State, tokens: list[tuple[str, int]]) -> tuple[str, int]:
        """The one of ``tokens`` that is last after the next character, and the number of
        tokens then."""
        known = self.known
        for token, back in tokens:
            before = state
            for _ in range(back):
                before = before[4]
            fits = known.get((before[0], token))
            if fits or (fits is None and self.fits(before[0], token)):
                break
        return token, before[1] + 1

    def tokens_ending(self, tail: str) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
        ends = [(tail[i:], len(tail) - i - 1) for i in range(len(tail))]
        self.ends[tail] = ([(t, n) for t, n in ends if t in self.vocabulary], [(t + self.end, n) for t, n in ends if t + self.end in self.vocabulary])
        return self.ends[tail]


class PrefixCounts(WordMemory):
    """Word between white space -> how the count changes with each of its characters, as
    little-endian 32-bit bytes."""

    def __init__(self, definition: bytes) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition.decode())
        told = json.loads(definition)
        model, steps = told["model"], told["normalizer"] or {"type": None}
        if not model.get("end_of_word_suffix") or not {s["type"] for s in [steps, *steps.get("normalizers", [])]} <= {"Sequence", "NFC", "Replace", "Lowercase"}:
            raise ValueError("prefix counts need a byte-pair tokenizer whose tokens mark word ends and never hold white space")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.pieces = PiecePrefixes(merges, model["vocab"], model["end_of_word_suffix"])
        self.spelling: dict[str, str] = {}
        special = "|".join(re.escape(t["content"]) for t in told["added_tokens"]) or r"(?!)"
        self.special = re.compile(f"({special})")

    def __missing__(self, word: str) -> bytes:
        parts = _PLAIN.fullmatch(word)
        if parts and parts[2]:
            changes = self[parts[1]] + self[parts[2]]
        else:
            counts = self.letters(word.lower()) if parts else self.any_word(word)
            changes = array("i", map(sub, counts, [0, *counts])).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = changes
        return changes

    def letters(self, word: str) -> list[int]:
        """Tokens of each prefix of a word of lower-case Latin letters, all of one piece."""
        if word.isascii():
            return self.pieces.counts(word)
        spelled = [self.spelling.get(c) or self.spell(c) for c in word]
        own = self.pieces.counts("".join(spelled))
        return [own[n - 1] for n in accumulate(map(len, spelled))]

    def spell(self, letter: str) -> str:
        """The characters by which the tokenizer's merges know a letter."""
        self.spelling[letter] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))
        return self.spelling[letter]

    def any_word(self, word: str) -> list[int]:
        """Tokens of each prefix of a word that may hold special tokens."""
        counts, base = [], 0
        parts = [*self.special.split(word), ""]
        for text, special in zip(parts[::2], parts[1::2], strict=True):
            own = self.ordinary(text + special[:-1])  # an unfinished special token is ordinary text
            counts += [base + n for n in own]
            base += own[len(text) - 1] if text else 0
            if special:
                base += 1
                counts.append(base)
        return counts

    def ordinary(self, text: str) -> list[int]:
        """Tokens of each prefix of a text without white space and special tokens."""
        normal = self.tokenizer.normalizer.normalize_str
        letters = list(text) if is_normalized("NFC", text) else regex.findall(r"\X", text)
        made = list(map(normal, letters))
        whole = "".join(made)
        table, firsts = self.normalised(whole)
        counts = []
        for letter, end in zip(letters, accumulate(map(len, made)), strict=True):
            for cut in range(1, len(letter)):  # a letter without its last marks is another letter
                before = end - len(normal(letter))
                first = firsts[max(0, before - 2)] if before else 0
                counts.append(table[first] + self.total(whole[first:before] + normal(letter[:cut])))
            counts.append(table[end])
        return counts

    def normalised(self, text: str) -> tuple[list[int], list[int]]:
        """Tokens of the first 0, 1, 2, ... characters of normalised text, and for each
        character where its piece starts."""
        table, firsts = [0], []
        for piece, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            base = table[-1]
            if end - start <= 3:  # perhaps a contraction, whose prefixes are split otherwise
                table += [base + self.total(text[start:stop]) for stop in range(start + 1, end + 1)]
            else:
                own = self.pieces.counts(piece)
                table += [base + own[n - 1] for n in accumulate(len(c.encode()) for c in text[start:end])]
            firsts += [start] * (end - start)
        return table, firsts

    def total(self, normal: str) -> int:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        return sum(len(self.tokenizer.model.tokenize(piece)) for piece, _ in pieces)

    def count(self, text: str) -> np.ndarray:
        """Tokens of each prefix of a whole text."""
        changes = b"\0\0\0\0".join(map(self.ready().__getitem__, _SPACE.split(text)))
        return np.frombuffer(changes, "<i4").cumsum(dtype=np.int32)


_COUNTS: dict[int, PrefixCounts] = {}


def count_prefixes(docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` without the text but with ``prefix_tokens``: element i is the exact number of
    tokens that the first i + 1 characters have, encoded on their own without added tokens.

    Null and empty texts give an empty array. The array takes four bytes a character. A column
    that is already called ``prefix_tokens`` is replaced. ``tokenizer_path`` is read by the
    Spark driver and sent to the tasks; a tokenizer whose tokens may hold white space raises
    ``ValueError`` there.
    """
    with open(tokenizer_path, "rb") as file:
        definition = file.read()
    PrefixCounts(definition)
    data = docs.sparkSession.sparkContext.broadcast(definition)
    name = zlib.crc32(definition)

    def fields(texts: list[str]) -> dict[str, list]:
        if name not in _COUNTS:
            _COUNTS[name] = PrefixCounts(data.value)
        return {"prefix_tokens": [_COUNTS[name].count(text) if text else [] for text in texts]}

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    kept = [c for c in docs.columns if c not in (text_column, "prefix_tokens")]
    return map_texts(docs.select(*kept, text.alias("_text")), "_text", fields, "prefix_tokens array<int>")


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.get(prefix_tokens, F.size(prefix_tokens) - 1), F.lit(0))


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """The most characters from the start that have at most ``budget`` tokens. A longer prefix
    can have fewer tokens than a shorter one, so this is not where the count first exceeds it."""
    ends = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1))
    return F.coalesce(F.array_max(ends), F.lit(0))
