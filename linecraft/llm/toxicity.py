"""Toxicity scores from a string-kernel support vector machine.

The kernel of two words counts the three-character subsequences they share,
gaps included, each weighted by DECAY to the power of its span. An insult
thus stays similar to itself with characters inserted or left out, and words
share what their stems share. Letters spaced out one by one are read as one
word too.

Training sees labelled documents only, so an insult has to be found in its
document: the machine is fitted on the words that speak most for toxicity in
each document, which it then chooses anew. Words are mapped to Nyström
features, their kernel values with a set of landmark words. Since the kernel
is a product of explicit subsequence counts, the fitted machine folds into
one weight per subsequence, which scores any word without the landmarks.
The highest word scores of a document give its probability by logistic
regression on documents kept out of the fit.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import (HELD_OUT_FOLD, LABEL_FOLDS, fold, labelled_sample,
                                  read_documents, read_labels)

DECAY = 0.7
SPAN = 5
FEATURE_BITS = 16
LANDMARKS = 256
THRESHOLD = 0.3
TOP_WORDS = 3
NOTHING = -3.0
SPACED_OUT = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")
MARKS = re.compile(r"[\W_]+")
MAX_REMEMBERED = 400_000
# Rows and words that are worked on at once, which bounds the memory of training.
BLOCK_ROWS, BLOCK_WORDS = 2000, 5000


def words_of(text: str | None) -> list[str]:
    """Lower-case words, and words spelled with spaces between their letters."""
    if not text:
        return []
    text = text.lower()
    return text.split() + [m.group().replace(" ", "") for m in SPACED_OUT.finditer(text)]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three-character subsequences of all words: word index, hashed feature, weight.

    The weights of a word's subsequences have norm 1.
    """
    marked = [f"^{MARKS.sub('', word)}$" for word in words]
    gap = "\0" * (SPAN - 1)
    chars = np.frombuffer(gap.join([*marked, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    of_word = np.repeat(np.arange(len(words)), [len(m) + SPAN - 1 for m in marked])
    owner, feature, weight = [], [], []
    for last in range(2, SPAN):
        inside = np.flatnonzero((chars[:-last] > 0) & (chars[last:] > 0))
        for middle in range(1, last):
            code = chars[inside] * np.uint32(0x9E3779B1) + chars[inside + middle]
            code = (code * np.uint32(0x85EBCA6B) + chars[inside + last]) * np.uint32(0xC2B2AE35)
            owner.append(of_word[inside])
            feature.append(code >> np.uint32(32 - FEATURE_BITS))
            weight.append(np.full(len(inside), DECAY ** (last + 1), np.float32))
    owner, feature, weight = map(np.concatenate, (owner, feature, weight))
    norm = np.sqrt(np.bincount(owner, weight * weight, len(words)))
    return owner, feature, weight / np.maximum(norm, 1e-9)[owner]


@dataclass
class ToxicityModel:
    """Weights of the subsequences, a bias, and the calibration of document scores."""
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def score_words(self, words: list[str]) -> np.ndarray:
        """The machine's decision value for each word."""
        out = np.zeros(len(words), np.float32)
        for i in range(0, len(words), BLOCK_WORDS):
            part = words[i:i + BLOCK_WORDS]
            owner, feature, weight = subsequences(part)
            out[i:i + len(part)] = np.bincount(
                owner, weight * self.weights[feature], len(part)) + self.bias
        return out


class DocumentScorer:
    """Applies a model to texts; remembers the scores of words."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.known: dict[str, int] = {}
        self.scores = np.zeros(0, np.float32)

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text its highest scores of distinct words, in descending order."""
        out = np.full((len(texts), TOP_WORDS), NOTHING)
        for i in range(0, len(texts), 1000):
            lists = [words_of(t) for t in texts[i:i + 1000]]
            if len(self.known) > MAX_REMEMBERED:
                self.known, self.scores = {}, self.scores[:0]
            new = list({w for words in lists for w in words if w not in self.known})
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.append(self.scores, self.model.score_words(new))
            for row, words in enumerate(lists):
                if words:
                    codes = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
                    top = np.sort(self.scores[np.unique(codes)])[::-1][:TOP_WORDS]
                    out[i + row, :len(top)] = np.maximum(top, NOTHING)
        return out

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        return _logistic(self.features(texts), self.model.calibration)


def _logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def _newton(x: np.ndarray, step, ridge: float, rounds: int) -> np.ndarray:
    """Minimise a convex loss of x @ w; ``step`` gives its first and second derivatives."""
    w = np.zeros(x.shape[1] + 1)
    for _ in range(rounds):
        first, second = step(x @ w[:-1] + w[-1])
        slope, hessian = ridge * w, ridge * np.eye(len(w))
        for i in range(0, len(x), BLOCK_ROWS):
            rows = slice(i, i + BLOCK_ROWS)
            part = np.column_stack([x[rows], np.ones(len(x[rows]))]).astype(np.float64)
            slope += part.T @ first[rows]
            hessian += (part * second[rows, None]).T @ part
        w = w - np.linalg.solve(hessian, slope)
    return w


def fit_machine(positive: list[str], negative: list[str]) -> tuple[np.ndarray, float]:
    """Fit the support vector machine on words; returns feature weights and a bias."""
    landmarks = list(dict.fromkeys(positive))[:LANDMARKS // 2]
    landmarks += [w for w in dict.fromkeys(negative) if w not in landmarks]
    landmarks = landmarks[:LANDMARKS]
    table = np.zeros((1 << FEATURE_BITS, len(landmarks)), np.float32)
    owner, feature, weight = subsequences(landmarks)
    np.add.at(table, (feature, owner), weight)

    def kernel(words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(landmarks)))
        owner, feature, weight = subsequences(words)
        order = np.argsort(owner, kind="stable")
        begins = np.flatnonzero(np.diff(owner[order], prepend=-1))
        out[owner[order][begins]] = np.add.reduceat(
            table[feature[order]] * weight[order, None], begins)
        return out

    values, vectors = np.linalg.eigh(kernel(landmarks))
    good = values > 1e-6 * values.max()
    nystrom = vectors[:, good] / np.sqrt(values[good])
    words = positive + negative
    x = np.empty((len(words), nystrom.shape[1]), np.float32)
    for i in range(0, len(words), LANDMARKS):
        x[i:i + LANDMARKS] = kernel(words[i:i + LANDMARKS]) @ nystrom
    y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    cost = np.repeat([0.5 / len(positive), 0.5 / len(negative)], [len(positive), len(negative)])

    def squared_hinge(z):
        slack = np.maximum(0, 1 - y * z)
        return -2 * cost * y * slack, 2 * cost * (slack > 0)

    w = _newton(x, squared_hinge, ridge=1e-3, rounds=12)
    return table @ (nystrom @ w[:-1]).astype(np.float32), float(w[-1])


def train(texts: list[str | None], labels: np.ndarray, rounds: int = 3) -> ToxicityModel:
    """Fit a model on labelled texts; every fourth one is kept for the calibration.

    Without texts of both labels the model gives every text the same score.
    """
    labels = np.asarray(labels).astype(int)
    kept = np.arange(len(texts)) % 4 == 3
    if len(set(labels[~kept])) < 2 or len(set(labels[kept])) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        constant = np.append(np.zeros(TOP_WORDS), np.log(share / (1 - share)))
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0, constant)
    # Documents share the strings of equal words.
    same: dict[str, str] = {}
    documents = ((dict.fromkeys(words_of(t)), y) for t, y, k in zip(texts, labels, kept) if not k)
    fitted = [([same.setdefault(w, w) for w in words], y) for words, y in documents if words]
    del same
    # At first a subsequence weighs as much as its share of toxic documents exceeds the rest's.
    seen = np.ones((2, 1 << FEATURE_BITS))
    for words, y in fitted:
        seen[y][np.unique(subsequences(words)[1])] += 1
    totals = np.bincount([y for _, y in fitted], minlength=2) + 2
    weights = np.log(seen[1] / totals[1]) - np.log(seen[0] / totals[0])
    model = ToxicityModel(weights.astype(np.float32), 0.0, np.zeros(TOP_WORDS + 1))
    for _ in range(rounds):
        positive, negative = {}, {}
        for words, y in fitted:
            best = np.argsort(-model.score_words(words))[:2 + 2 * (1 - y)].tolist()
            chosen = positive if y else negative
            for i in best + ([] if y else list(range(0, len(words), 1 + len(words) // 4))):
                chosen[words[i]] = chosen.get(words[i], 0) + 1
        # Words that clean documents hold too are no evidence.
        ranked = sorted((w for w in positive if w not in negative), key=lambda w: -positive[w])
        others = sorted(negative, key=lambda w: -negative[w])
        if not ranked:
            break
        model.weights, model.bias = fit_machine(
            [w for w in ranked for _ in range(min(positive[w], 5))], others)
    x = DocumentScorer(model).features([t for t, k in zip(texts, kept) if k])
    y = labels[kept]

    def log_loss(z):
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return p - y, np.maximum(p * (1 - p), 1e-6)

    model.calibration = _newton(x, log_loss, ridge=0.1, rounds=25)
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; null and empty texts get one as well."""
    scorers = {}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scorer = scorers.setdefault("one", DocumentScorer(model))
        return pd.Series(scorer.probabilities(texts.tolist()), dtype="float64")

    return score(text)


def fitted_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model trained on a bounded sample of the labelled documents."""
    sample = labelled_sample(docs, labels, "toxic")
    return train(sample["text"].tolist(), sample["label"].to_numpy())


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The input without the documents that a model trained on it finds toxic."""
    return docs.filter(toxicity(F.col("text"), fitted_model(docs, labels)) < THRESHOLD)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents: doc_id, held_out, score, predicted."""
    docs = read_documents(spark, tables_dir)
    model = fitted_model(docs, read_labels(spark, tables_dir))
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), LABEL_FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
