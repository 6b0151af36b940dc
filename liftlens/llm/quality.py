"""Quality scores from a support vector machine on naive Bayes features.

A text is described by which n-grams it holds: its words, and runs of one to three word
shapes (``Aa`` for a capitalised word, ``A!``, ``a#``, ...), with repeats of one word marked.
Each indicator is scaled by its log-count ratio between good and bad texts, then a linear
hinge-loss model is fitted by dual coordinate descent. A logistic curve fitted on texts that
the model was not trained on turns its margin into a score from 0 to 1.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.common import WordMemory, map_texts, utf8

FEATURES = 1 << 18
MAX_TRAINING_ROWS = 8000
CACHED_WORDS = 200_000
#: Lower case and characters beyond ASCII become "a", upper case "A", digits "9".
_KINDS = bytes(65 if 65 <= c <= 90 else 57 if 48 <= c <= 57 else 97 if 97 <= c <= 122 or c >= 128 else c for c in range(256))
_RUN = re.compile(rb"(.)\1+")


class _Codes(WordMemory):
    """word -> (hash of the word) << 32 | hash of its shape, kept for frequent reuse."""

    def __missing__(self, word: bytes) -> int:
        shape = _RUN.sub(rb"\1", word.translate(_KINDS))
        code = zlib.crc32(word.lower()) << 32 | zlib.crc32(shape)
        if len(self) < CACHED_WORDS:
            self[word] = code
        return code


_CODES = _Codes()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x >> np.uint64(64 - FEATURES.bit_length() + 1)


def indicators(text: bytes) -> np.ndarray:
    """Numbers of the distinct n-grams of a text; an empty text has only the constant 0."""
    words = text.split()
    codes = np.fromiter(map(_CODES.ready().__getitem__, words), np.uint64, len(words))
    word, shape = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
    same = np.zeros(len(words), np.uint64)
    same[1:] = word[1:] == word[:-1]
    unit = shape * np.uint64(2) + same
    two = unit[:-1] * np.uint64(0x100000001B3) + unit[1:]
    three = two[:-1] * np.uint64(0x100000001B3) + unit[2:]
    grams = np.concatenate([word * np.uint64(8), unit * np.uint64(8) + np.uint64(1), two * np.uint64(8) + np.uint64(2), three * np.uint64(8) + np.uint64(3)])
    return np.unique(np.append(_mix(grams), np.uint64(0))).astype(np.int32)


@dataclass
class QualityModel:
    """Weights by feature (log-count ratio times hinge weight) and the logistic curve."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(len(features)))

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(indicators(text)) + self.offset, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """log of (smoothed share of a feature among good texts / among bad texts)."""
    good, bad = np.ones(FEATURES), np.ones(FEATURES)
    for features, label in zip(rows, labels, strict=True):
        (good if label else bad)[features] += 1
    return np.log(good / good.sum()) - np.log(bad / bad.sum())


def fit_hinge(rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Dual coordinate descent for the L1-loss linear machine on rows of unit-length scaled
    indicators; returns weights that already hold the ratios. Both classes weigh alike."""
    sign = np.where(labels == 1, 1.0, -1.0)
    share = max(labels.mean(), 1e-9), max(1 - labels.mean(), 1e-9)
    limit = np.where(labels == 1, 0.5 / share[0], 0.5 / share[1]) * cost
    values = [ratios[f] / np.sqrt(len(f)) for f in rows]
    square = np.array([v @ v for v in values])
    weights, alpha, rng = np.zeros(FEATURES), np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            if square[i] > 0:
                gradient = sign[i] * (weights[rows[i]] @ values[i]) - 1
                new = min(max(alpha[i] - gradient / square[i], 0), limit[i])
                if new != alpha[i]:
                    weights[rows[i]] += (new - alpha[i]) * sign[i] * values[i]
                    alpha[i] = new
    return weights * ratios


def _fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve by gradient steps; the slope stays positive."""
    slope, offset = 1.0, 0.0
    scale = max(margins.std(), 1e-9)
    x = margins / scale
    weight = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    for _ in range(2000):
        error = (1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30))) - labels) * weight
        slope, offset = max(slope - 2 * (error @ x) - 0.001 * slope, 0.1), offset - 2 * error.sum()
    return slope / scale, offset


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Train on at most ``max_rows`` labelled rows, chosen by a hash of their id; only those
    rows' features reach the Spark driver.

    Null labels are ignored. With no rows, or one class only, every text scores the same.
    """
    chosen = (labels.filter(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text")).join(F.broadcast(chosen), "id")
    made = map_texts(texts, "text", lambda batch: {"features": [indicators(t) for t in batch]}, "features array<int>")
    table = made.orderBy("id").toArrow()
    y = np.array(table.column("label").to_pylist(), dtype=float)
    rows = [np.asarray(x.values) for x in table.column("features")]
    if len(set(y)) < 2:
        return QualityModel(np.zeros(FEATURES), 1.0, 0.0 if not len(y) else (2.0 if y[0] else -2.0))
    held = np.arange(len(rows)) % 5 == 0
    train = [r for r, h in zip(rows, held, strict=True) if not h]
    model = QualityModel(fit_hinge(train, log_count_ratios(train, y[~held]), y[~held]))
    model.slope, model.offset = _fit_curve(np.array([model.margin(r) for r, h in zip(rows, held, strict=True) if h]), y[held])
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "quality_score") -> DataFrame:
    """``docs`` with every whole text replaced by its score; null texts score as empty. A
    column of ``docs`` named ``score_column`` is replaced."""
    used = np.flatnonzero(model.weights).astype(np.int32)
    packed = docs.sparkSession.sparkContext.broadcast((used, model.weights[used].astype(np.float32), model.slope, model.offset))

    def scores(batch: list[bytes]) -> dict[str, list]:
        places, values, slope, offset = packed.value
        weights = np.zeros(FEATURES)
        weights[places] = values
        own = QualityModel(weights, slope, offset)
        return {score_column: [own.score(t) for t in batch]}

    named = docs.select(*[c for c in docs.columns if c not in (text_column, score_column)], utf8(text_column).alias(text_column))
    return map_texts(named, text_column, scores, f"`{score_column}` double")


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` without the texts that score below ``least``; every column is kept.

    Trains on ``labels`` first. The texts pass through Python once, beside their score.
    """
    model = fit_quality(docs, labels, id_column, text_column)
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return score_quality(rows, model, score_column="score").filter(F.col("score") >= least).select("row.*")
