"""Personal data by rules and a linear-chain conditional random field.

Rules find e-mail addresses, IP addresses, card and phone numbers that pass their checks.
The random field reads each run of neighbouring words that hold a digit or ``@``, knows
them by their shape and context, and adds spans the rules leave out, such as a phone number
without its country code. It is trained on a small labelled table (``pii_examples``) and
decoded by Viterbi over whole batches of runs of one length. A span it adds must pass the
check of its kind, like those of the rules.
"""

from __future__ import annotations

import ipaddress
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.common import map_texts, utf8

KINDS = ("email", "ip", "card", "phone")
STATES = 1 + 2 * len(KINDS)  # outside, then begin and inside of each kind
FEATURES = 1 << 14
MAX_LABELLED = 3000
# Possessive repeats and the look-behinds leave each match as it is and keep long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DATA = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_SHAPES = ((re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"[0-9a-f]{24,}|[0-9]{20,}"), "H"))
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        else:
            done = max(done, at + 1)
        at = text.find("@", max(done, at + 1))


def matches(text: str) -> Iterator[tuple[Span, bool]]:
    """Every rule match and whether it passes its check, by kind as listed, then place."""
    for span in _emails(text):
        yield span, True
    for m in _IP.finditer(text):
        yield ("ip", *m.span()), all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() < 64 else ""
        yield ("card", *m.span()), 13 <= len(digits) <= 19 and luhn(digits)
    for m in _PHONE.finditer(text):
        yield ("phone", *m.span()), 9 <= sum(c.isdigit() for c in m[0]) <= 15


def base_spans(text: str) -> list[Span]:
    """What the rules find, by kind as listed, then place."""
    return [span for span, passes in matches(text) if passes] if _DATA.search(text) else []


@dataclass
class Run:
    """Neighbouring words with a digit or @: their spans without outer marks, and features."""

    spans: list[tuple[int, int]]
    features: np.ndarray


def _shape(word: str) -> str:
    for pattern, new in reversed(_SHAPES):
        word = pattern.sub(new, word)
    return re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 20)}", word)[:40]


def runs(text: str) -> list[Run]:
    if not _DATA.search(text):
        return []
    out: list[Run] = []
    words: list[re.Match] = []
    before = ""
    last = ""

    def close(after: str) -> None:
        shapes = [_shape(w[0][:200].strip(".,;:!?\"'|*%&$#")) for w in words]
        around = ["^" + before.lower()[:20], *shapes, "$" + re.sub(r"\W", "", after.lower())[:20]]
        forms = [re.sub("[0-9]+", "9", word) for word in around]
        digits = min(sum(c.isdigit() for w in words for c in w[0]), 20)
        whole = re.sub("[9a]+", "x", " ".join(forms[1:-1])[:80])
        rows = [[f"b{forms[i]}", f"p{forms[i - 1]}|{forms[i]}", f"n{forms[i]}|{forms[i + 1]}", f"w{whole}", f"d{digits}|{len(words)}", f"t{digits}", f"c{around[0]}", ""]
                for i in range(1, len(around) - 1)]
        spans = []
        for w in words:
            lead = len(w[0]) - len(w[0].lstrip(".,;:!?\"'|*%&$#"))
            spans.append((w.start() + lead, max(w.start() + lead, w.start() + len(w[0].rstrip(".,;:!?\"'|*%&$#")))))
        out.append(Run(spans, np.array([[_code(f) for f in row] for row in rows], np.int32)))

    for word in _WORD.finditer(text):
        if _DATA.search(word[0]):
            if not words:
                before = last
            words.append(word)
        elif words:
            close(word[0])
            words = []
        last = word[0]
    if words:
        close("")
    return out


def _code(feature: str) -> int:
    return zlib.crc32(feature.encode()) % FEATURES


def run_labels(run: Run, spans: list[Span]) -> list[int]:
    """The state of each word of a run under labelled spans."""
    labels, previous = [], None
    for start, end in run.spans:
        span = next((s for s in spans if s[1] < end and start < s[2]), None)
        labels.append(0 if span is None else 1 + 2 * KINDS.index(span[0]) + (span == previous))
        previous = span
    return labels


@dataclass
class Tagger:
    """Weights of features and of moves between states."""

    emit: np.ndarray
    move: np.ndarray

    def scores(self, batch: np.ndarray) -> np.ndarray:
        """Batch of feature codes (runs, words, features) -> scores (runs, words, states)."""
        return self.emit[batch].sum(axis=2)

    def decode(self, batch: np.ndarray) -> np.ndarray:
        """Viterbi: the best states of each run of a batch of equal length."""
        scores = self.scores(batch)
        best, back = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.move[None]
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        path = [best.argmax(axis=1)]
        for step in reversed(back):
            path.append(step[np.arange(len(step)), path[-1]])
        return np.stack(path[::-1], axis=1)

    def gradient(self, batch: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected minus seen: (runs, words, states) for features, (states, states) for moves."""
        scores = self.scores(batch)
        length = scores.shape[1]
        ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, length):
            ahead.append(_log_sum(ahead[-1][:, :, None] + self.move[None], 1) + scores[:, t])
            behind.append(_log_sum(self.move[None] + (scores[:, length - t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)[:, None]
        seen = np.eye(STATES)[labels]
        emit = np.stack([np.exp(a + b - total) for a, b in zip(ahead, behind, strict=True)], axis=1) - seen
        move = np.zeros((STATES, STATES))
        for t in range(1, length):
            both = ahead[t - 1][:, :, None] + self.move[None] + (scores[:, t] + behind[t])[:, None, :] - total[:, :, None]
            move += np.exp(both).sum(axis=0) - np.einsum("ni,nj->ij", seen[:, t - 1], seen[:, t])
        return emit, move


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit_tagger(labelled: list[tuple[np.ndarray, np.ndarray]], rounds: int = 60, step: float = 0.3) -> Tagger:
    """Train on (feature codes, states) of labelled runs by adaptive gradient steps."""
    tagger = Tagger(np.zeros((FEATURES, STATES)), np.zeros((STATES, STATES)))
    by_length: dict[int, list] = {}
    for features, labels in labelled:
        by_length.setdefault(len(labels), []).append((features, labels))
    batches = [(np.stack([f for f, _ in rows]), np.array([y for _, y in rows])) for _, rows in sorted(by_length.items())]
    square_emit, square_move = np.full_like(tagger.emit, 1e-6), np.full_like(tagger.move, 1e-6)
    for _ in range(rounds):
        emit, move = 1e-3 * tagger.emit, 1e-3 * tagger.move
        for batch, labels in batches:
            by_state, moves = tagger.gradient(batch, labels)
            np.add.at(emit, batch, np.broadcast_to(by_state[:, :, None], (*batch.shape, STATES)))
            move += moves
        square_emit += emit ** 2
        square_move += move ** 2
        tagger.emit -= step * emit / np.sqrt(square_emit)
        tagger.move -= step * move / np.sqrt(square_move)
    return tagger


def rule_labels(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """A labelled table (``text``, ``spans``) of what the rules find in ``docs``."""
    def label(texts: list[bytes]) -> dict[str, list]:
        return {"spans": [[{"kind": k, "first": a, "last": b} for k, a, b in base_spans(t.decode("utf-8", "replace"))] for t in texts]}

    text = docs.select(utf8(text_column).alias("raw"), F.col(text_column).alias("text"))
    return map_texts(text, "raw", label, "spans array<struct<kind: string, first: int, last: int>>")


def train_tagger(labelled: DataFrame, max_runs: int = MAX_LABELLED) -> Tagger:
    """Train on a labelled table: ``text`` and its ``spans`` (kind, first, last).

    It learns from at most ``max_runs`` runs of up to 16 words, chosen by a hash. Pass a table of
    bounded size, since every task sends that many.
    """
    def features(texts: list[bytes]) -> dict[str, list]:
        return {"words": [[{"spans": [{"first": a, "last": b} for a, b in r.spans], "codes": r.features.ravel().tolist()} for r in runs(t.decode("utf-8", "replace"))] for t in texts]}

    named = labelled.select(F.col("spans").alias("labels"), utf8("text").alias("text"))
    made = map_texts(named, "text", features, "words array<struct<spans: array<struct<first: int, last: int>>, codes: array<int>>>")
    each = made.select("labels", F.explode("words").alias("run")).filter("size(run.spans) <= 16")
    near = F.filter("labels", lambda s: (s["first"] < F.element_at("run.spans", -1)["last"]) & (s["last"] > F.get("run.spans", F.lit(0))["first"]))
    rows = each.select(near.alias("labels"), "run").orderBy(F.xxhash64("run.codes"), "run.codes").limit(max_runs).collect()
    table = []
    for row in rows:
        run = Run([(s["first"], s["last"]) for s in row["run"]["spans"]], np.array(row["run"]["codes"], np.int32).reshape(len(row["run"]["spans"]), -1))
        table.append((run.features, np.array(run_labels(run, [(s["kind"], s["first"], s["last"]) for s in row["labels"] or []]))))
    return fit_tagger(table)


def plausible(kind: str, value: str) -> bool:
    """Whether text in a form of its own passes the check of its kind."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    if kind == "email":
        return 0 < value.find("@") < len(value) - 1
    try:
        return bool(ipaddress.ip_address(value))
    except ValueError:
        return False


def added_spans(text: str, tagger: Tagger, base: list[Span]) -> list[Span]:
    """Plausible spans of the random field that touch none of the rules' spans."""
    by_length: dict[int, list[Run]] = {}
    for run in runs(text):
        by_length.setdefault(len(run.spans), []).append(run)
    found = []
    for own in by_length.values():
        for run, states in zip(own, tagger.decode(np.stack([r.features for r in own])), strict=True):
            spans: list[Span] = []
            for (start, end), state in zip(run.spans, states.tolist(), strict=True):
                kind = KINDS[(state - 1) // 2] if state else ""
                if state and state % 2 == 0 and spans and spans[-1][0] == kind and spans[-1][2] >= 0:
                    spans[-1] = (kind, spans[-1][1], end)
                else:
                    spans.append((kind, start, end) if state else ("", -1, -1))
            found += [s for s in spans if s[0] and plausible(s[0], text[s[1]:s[2]]) and not any(s[1] < b and a < s[2] for _, a, b in base)]
    return found


def find_personal_data(docs: DataFrame, tagger: Tagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row: ``doc_id``, ``base`` (spans of the rules) and ``spans`` (with those of
    the random field), each by kind as in ``KINDS``, then place: kind, first, last (code
    points, the end exclusive). A null text holds none; repeated rows are read one by one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tagger)

    def find(texts: list[bytes]) -> dict[str, list]:
        out: dict[str, list] = {"base": [], "spans": []}
        for raw in texts:
            text = raw.decode("utf-8", "replace")
            base = base_spans(text)
            spans = sorted(base + added_spans(text, sent.value, base), key=lambda s: (KINDS.index(s[0]), s[1], s[2]))
            for name, own in (("base", base), ("spans", spans)):
                out[name].append([{"kind": k, "first": a, "last": b} for k, a, b in own])
        return out

    kind = "array<struct<kind: string, first: int, last: int>>"
    return map_texts(docs.select(F.col(id_column).alias("doc_id"), utf8(text_column).alias("text")), "text", find, f"base {kind}, spans {kind}")
