"""Text quality scores from random-indexing vectors and a small neural network.

Every unit of text has a sparse random index vector derived from its hash.
The vector of a unit is its own index vector plus those of its neighbours over
the training texts. Frequent words are units of their own; any other word
counts as its shape, and a word repeated at once as a repeat. The units'
vectors are averaged over a document and scored by a network with one hidden
layer, whose output is divided by a temperature fitted on documents kept out
of training.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import (HELD_OUT_FOLD, LABEL_FOLDS, fold, labelled_sample,
                                  read_documents, read_labels)

DIMENSIONS, ONES = 64, 6
WINDOW = 2
HIDDEN = 32
EPOCHS = 60
# A word needs this many occurrences in the training texts to be a unit.
MIN_COUNT = 30
# Longer runs of characters are read as several words of this length.
WORD_LENGTH = 24
THRESHOLD = 0.7
MAX_REMEMBERED = 400_000
REPEAT, UNKNOWN, EDGE = "<repeat>", "<unknown>", "<edge>"
RUN = re.compile(r"(.)\1+", re.DOTALL)


class _Signs(dict):
    """The sign that stands for a character in a shape."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = ("X" if char.isupper() else "w" if char.isalpha() else
                      "0" if char.isdigit() else char)
        return self[code]


SIGNS = _Signs()


def shape(word: str) -> str:
    """A word's form: signs for letters and digits, runs of a sign written twice."""
    return "~" + RUN.sub(r"\1\1", word.translate(SIGNS))


def words_of(text: str | None) -> list[str]:
    """The words of a whole text, long ones in parts: some scripts put no spaces between words."""
    words = text.split() if text else []
    if words and len(max(words, key=len)) > WORD_LENGTH:
        return [w[i:i + WORD_LENGTH] for w in words for i in range(0, len(w), WORD_LENGTH)]
    return words


def index_vectors(units: list[str]) -> np.ndarray:
    """Sparse vectors of +1 and -1 seeded by each unit's hash."""
    out = np.zeros((len(units), DIMENSIONS), np.float32)
    for row, unit in enumerate(units):
        draw = np.random.default_rng(zlib.crc32(unit.encode("utf-8", "surrogatepass")))
        out[row, draw.choice(DIMENSIONS, ONES, replace=False)] = draw.choice([-1, 1], ONES)
    return out


@dataclass
class QualityModel:
    """Units with their vectors, the network's weights, and the temperature."""
    units: dict[str, int]
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0


class DocumentPooler:
    """Averages unit vectors over texts; remembers the units of words."""

    def __init__(self, units: dict[str, int], vectors: np.ndarray):
        self.units, self.vectors = units, vectors
        self.known: dict[str, int] = {}
        self.unit_of = np.zeros(0, np.int32)

    def codes(self, text: str | None) -> np.ndarray:
        """The unit of every word of a text, in order."""
        words = words_of(text)
        new = list({w: None for w in words if w not in self.known})
        if new:
            unknown = self.units[UNKNOWN]
            found = [self.units[w] if w in self.units else self.units.get(shape(w), unknown)
                     for w in new]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            if len(self.known) > len(self.unit_of):
                self.unit_of = np.append(self.unit_of, np.zeros(len(self.known) + 100_000, np.int32))
            self.unit_of[len(self.known) - len(new):len(self.known)] = found
        words = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        out = self.unit_of[words]
        out[1:][words[1:] == words[:-1]] = self.units[REPEAT]
        if len(self.known) > MAX_REMEMBERED:
            self.known = {}
        return out

    def pool(self, texts: list[str | None]) -> np.ndarray:
        """One row per text; empty texts have the zero vector."""
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        for row, text in enumerate(texts):
            codes = self.codes(text)
            if len(codes):
                out[row] = self.vectors[codes].mean(axis=0)
        return out


def unit_vectors(texts: list[str | None]) -> tuple[dict[str, int], np.ndarray]:
    """The units of the training texts and their random-indexing vectors."""
    counts: dict[str, int] = {}
    for text in texts:
        for word in words_of(text):
            counts[word] = counts.get(word, 0) + 1
    shapes: dict[str, int] = {}
    for word, n in counts.items():
        if n < MIN_COUNT:
            form = shape(word)
            shapes[form] = shapes.get(form, 0) + n
    words = sorted((w for w, n in counts.items() if n >= MIN_COUNT), key=lambda w: (-counts[w], w))
    forms = sorted((s for s, n in shapes.items() if n >= MIN_COUNT), key=lambda s: (-shapes[s], s))
    units = {u: i for i, u in enumerate(
        dict.fromkeys([REPEAT, UNKNOWN, EDGE, *forms, *words]))}
    index = index_vectors(list(units))
    index[units[EDGE]] = 0
    pooler, edge = DocumentPooler(units, index), np.full(WINDOW, units[EDGE])
    codes = np.concatenate([edge, *[part for t in texts for part in (pooler.codes(t), edge)]])
    context = np.zeros_like(index)
    for gap in range(1, WINDOW + 1):
        for here, there in ((codes[gap:], codes[:-gap]), (codes[:-gap], codes[gap:])):
            for i in range(DIMENSIONS):
                context[:, i] += np.bincount(here, index[there, i], len(units))
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)
    return units, index / np.sqrt(ONES) + context


def _logits(x: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
    mean, scale, w1, b1, w2, b2 = layers
    return np.tanh((x - mean) / scale @ w1 + b1) @ w2 + b2


def fit_network(x: np.ndarray, y: np.ndarray, seed: int = 7) -> list[np.ndarray]:
    """Train the network with Adam on the cross entropy."""
    draw = np.random.default_rng(seed)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    weights = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
               draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    x = (x - mean) / scale
    first, second, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // 64)):
            w1, b1, w2, b2 = weights
            hidden = np.tanh(x[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * w2 * (1 - hidden ** 2)
            slopes = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0),
                      hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                rate = 0.003 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                weights[i] = weights[i] - rate * first[i] / (np.sqrt(second[i]) + 1e-8)
    return [mean, scale, *weights]


def train(texts: list[str | None], labels: np.ndarray) -> QualityModel:
    """Fit a model; every fifth text is kept for the temperature."""
    y = np.asarray(labels, float)
    units, vectors = unit_vectors(texts)
    x = DocumentPooler(units, vectors).pool(texts)
    kept = np.arange(len(y)) % 5 == 4
    if len(y) - kept.sum() < 2:
        layers = [np.zeros(DIMENSIONS), np.ones(DIMENSIONS), np.zeros((DIMENSIONS, HIDDEN)),
                  np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        return QualityModel(units, vectors, layers)
    model = QualityModel(units, vectors, fit_network(x[~kept], y[~kept]))
    if kept.any():
        logits = _logits(x[kept], model.layers)
        choices = np.geomspace(0.25, 16, 61)
        losses = [np.logaddexp(0, -np.where(y[kept] > 0, 1, -1) * logits / t).mean()
                  for t in choices]
        model.temperature = float(choices[int(np.argmin(losses))])
    return model


def quality(text: Column, model: QualityModel) -> Column:
    """The probability that a text is of good quality; null and empty texts get one too."""
    poolers = {}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        pooler = poolers.setdefault("one", DocumentPooler(model.units, model.vectors))
        logits = _logits(pooler.pool(texts.tolist()), model.layers) / model.temperature
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))), dtype="float64")

    return score(text)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents: doc_id, held_out, score, predicted."""
    docs = read_documents(spark, tables_dir)
    sample = labelled_sample(docs, read_labels(spark, tables_dir), "quality")
    model = train(sample["text"].tolist(), sample["label"].to_numpy())
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), LABEL_FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        quality(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
