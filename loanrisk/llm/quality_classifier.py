"""Text quality by random-indexing word vectors and a small neural network.

Each word of the training sample has a sparse random index vector. Its word
vector is the sum of the index vectors around it. A text is the mean of its
word vectors, and a two-layer network with a calibrated temperature turns
that into a probability.
"""

from __future__ import annotations

import operator
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm import texts

#: Words and runs of punctuation are tokens of their own.
TOKEN = re.compile(r"\w+|[^\w\s]+")


def _shape(token: str) -> str:
    """What a rare token counts as."""
    if token.islower():
        return "<lower>"
    if token.isupper():
        return "<upper>" if len(token) > 1 else "<initial>"
    if token.istitle():
        return "<title>"
    return "<number>" if token.isdigit() else "<mixed>" if token.isalnum() else "<marks>"


SHAPES = ("<lower>", "<upper>", "<initial>", "<title>", "<number>", "<mixed>", "<marks>", "<again>")


def token_rows(text: str | None, rows: dict[str, int]) -> np.ndarray:
    """The vector of each token: its own, that of its shape, or ``<again>`` if it repeats the token before."""
    tokens = TOKEN.findall(text or "")
    found = np.array([rows[t] if t in rows else rows[_shape(t)] for t in tokens], np.int64)
    found[1:][np.fromiter(map(operator.eq, tokens[1:], tokens), bool, max(0, len(tokens) - 1))] = rows["<again>"]
    return found


@dataclass
class QualityModel:
    """Word vectors by token, and the network's weights."""

    rows: dict[str, int]
    vectors: np.ndarray
    hidden: tuple[np.ndarray, np.ndarray]
    output: tuple[np.ndarray, float]
    temperature: float = 1.0

    def pooled(self, text: str | None) -> np.ndarray:
        """The mean word vector; zeros for a text without tokens."""
        found = token_rows(text, self.rows)
        counts = np.bincount(found, minlength=0)
        used = np.flatnonzero(counts)
        return counts[used] @ self.vectors[used] / max(1, len(found))

    def margins(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden[0] + self.hidden[1]) @ self.output[0] + self.output[1]

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(pooled) / self.temperature, -30, 30)))


def _add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each of ``values`` to its row of ``total``; rows may repeat."""
    if len(rows):
        order = np.argsort(rows, kind="stable")
        used, first = np.unique(rows[order], return_index=True)
        total[used] += np.add.reduceat(values[order], first)


def word_vectors(sample: list[str], rng: np.random.Generator, dims: int, min_count: int, window: int = 2) -> tuple[dict[str, int], np.ndarray]:
    """Random-indexing vectors of all tokens seen ``min_count`` times, and of the shapes of the others."""
    counts = Counter(t for text in sample for t in TOKEN.findall(text))
    rows = {t: i for i, t in enumerate([*SHAPES, *sorted(t for t, n in counts.items() if n >= min_count)])}
    index = rng.choice([-1.0, 0.0, 1.0], (len(rows), dims), p=[0.1, 0.8, 0.1])
    context = np.zeros((len(rows), dims))
    for text in sample:
        found = token_rows(text, rows)
        for apart in range(1, window + 1):
            _add_rows(context, found[:-apart], index[found[apart:]])
            _add_rows(context, found[apart:], index[found[:-apart]])
    length = np.linalg.norm(context, axis=1, keepdims=True)
    return rows, context / np.maximum(length, 1e-9) + 0.5 * index / np.sqrt(0.2 * dims)


def fit(sample: list[str], labels: np.ndarray, dims: int = 64, hidden: int = 32, min_count: int = 5, rounds: int = 600, seed: int = 42) -> QualityModel:
    """Train on four fifths of the sample and set the temperature on the rest.

    Labels that do not hold both classes tell no texts apart: every text then scores 0.5.
    """
    rng = np.random.default_rng(seed)
    rows, vectors = word_vectors(sample, rng, dims, min_count)
    model = QualityModel(rows, vectors, (np.zeros((dims, hidden)), np.zeros(hidden)), (np.zeros(hidden), 0.0))
    if len(np.unique(labels)) < 2:
        return model
    x = np.array([model.pooled(t) for t in sample]).reshape(len(sample), dims)
    mean, spread = x.mean(0), x.std(0) + 1e-6
    x, y = (x - mean) / spread, labels.astype(float)
    held = rng.random(len(y)) < 0.2
    weights = [rng.normal(0, dims**-0.5, (dims, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    train, truth = x[~held], y[~held]
    for step in range(1, rounds + 1):
        active = np.tanh(train @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(active @ weights[2] + weights[3], -30, 30))) - truth) / max(1, len(truth))
        back = error[:, None] * weights[2] * (1 - active**2)
        slopes = [train.T @ back, back.sum(0), active.T @ error, error.sum(keepdims=True)]
        for w, g, m, v in zip(weights, slopes, first, second):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.hidden = (weights[0] / spread[:, None], weights[1] - (mean / spread) @ weights[0])
    model.output = (weights[2], float(weights[3][0]))
    if held.any():
        margins = model.margins(x[held] * spread + mean)
        loss = lambda t: np.logaddexp(0, -np.where(y[held] > 0, 1, -1) * margins / t).mean()
        model.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return model


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = 3000, seed: int = 42) -> QualityModel:
    """Fit the classifier on a seeded sample of at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``; null labels, and documents with a null text, are left out. Without
    labelled documents of both classes every text scores 0.5.
    """
    labels = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    chosen = labels.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "quality").limit(rows)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    found = sample.select("doc_id", "text", "quality").toPandas().sort_values(["doc_id", "quality", "text"])
    return fit(list(found.text), found.quality.to_numpy())


def quality_score(text: Column, model: QualityModel, spark: SparkSession) -> Column:
    """The probability that a text is of good quality; null and empty texts score like a text without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        model = shared.value
        return pd.Series(model.probabilities(np.array([model.pooled(t) for t in text]).reshape(len(text), -1)))

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document, by the CRC-32 of its id, is never trained on."""
    return texts.in_fold(F.col(doc_id), 5, 0)


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside the held-out fold."""
    docs = texts.read(spark, tables_dir, "documents")
    model = train_quality(docs, texts.read(spark, tables_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
