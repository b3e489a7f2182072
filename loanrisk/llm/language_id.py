"""Language of a text by string kernels.

Two texts are alike by the byte n-grams that both contain (a blended
spectrum kernel on presence). Some training texts serve as Nyström landmarks;
ridge regression on the similarities to them, one language against the rest,
gives the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm import texts

#: Two-byte n-grams have a place each; longer ones share the places above.
PLACES = (1 << 16) + (1 << 18)


def grams(text: str) -> np.ndarray:
    """Places of the n-grams of two, three and four bytes that a text contains, each once."""
    b = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    two = b[:-1] << 8 | b[1:]
    three = two[:-1] << 8 | b[2:]
    four = three[:-1] << 8 | b[3:]
    present = np.zeros(PLACES, bool)
    present[two] = True
    for longer, salt in ((three, 0x9E3779B1), (four, 0x85EBCA77)):
        present[(1 << 16) + (longer * np.uint32(salt) >> np.uint32(14))] = True
    return np.flatnonzero(present)


@dataclass
class LanguageModel:
    """One weight per n-gram and language: the landmarks and their coefficients multiplied out."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, batch: list[np.ndarray]) -> np.ndarray:
        """Scores (texts x languages) from the product of the normalised presence matrix and the weights."""
        if not batch:
            return np.zeros((0, len(self.languages)))
        lengths = np.array([len(g) for g in batch])
        sums = np.add.reduceat(self.weights[np.concatenate(batch)], np.concatenate([[0], lengths.cumsum()[:-1]]))
        return sums / np.sqrt(lengths)[:, None]


def fit(sample: list[str], labels: list[str], landmarks: int = 200, ridge: float = 0.1, seed: int = 42) -> LanguageModel:
    """Kernel ridge regression in the space that the landmarks span."""
    languages = sorted(set(labels))
    found = [grams(t) for t in sample]
    chosen = np.random.default_rng(seed).permutation(len(found))[:landmarks]
    marks = np.zeros((len(chosen), PLACES), np.float32)
    for row, i in zip(marks, chosen):
        row[found[i]] = len(found[i]) ** -0.5
    kernel = np.array([marks[:, g].sum(1) / len(g) ** 0.5 for g in found], float)
    among = kernel[chosen]
    size, axes = np.linalg.eigh((among + among.T) / 2)
    useful = size > 1e-6 * size.max()
    root = axes[:, useful] / np.sqrt(size[useful])
    features = kernel @ root
    targets = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets)
    return LanguageModel(languages, marks.T @ (root @ solved).astype(np.float32))


def train_language_id(docs: DataFrame, per_language: int = 400, seed: int = 42) -> LanguageModel | None:
    """Fit on a seeded sample of at most ``per_language`` texts with a letter of each ``lang``; None without any."""
    usable = docs.select("doc_id", "lang").where("lang is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    chosen = usable.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("doc_id").distinct()
    sample = docs.where(has_letter(F.col("text")) & F.col("lang").isNotNull()).join(F.broadcast(chosen), "doc_id")
    found = sample.select("doc_id", "lang", "text").toPandas().sort_values(["doc_id", "lang", "text"])
    return fit(list(found.text), list(found.lang)) if len(found) else None


def has_letter(text: Column) -> Column:
    """Whether a text has any letter of any script; false for null."""
    return F.coalesce(text.rlike("\\p{L}"), F.lit(False))


def language(text: Column, model: LanguageModel | None, spark: SparkSession) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1); a text that is null or has no letter is ``und`` with score 0."""
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        model, parts = shared.value, []
        for start in range(0, len(text), 256):
            parts.append(model.scores([grams(t or "") for t in text[start : start + 256]]))
        scores = np.concatenate(parts) if parts else np.zeros((0, len(model.languages)))
        best = scores.argmax(1)
        share = np.clip((scores[np.arange(len(best)), best] + 1) / 2, 0, 1)
        return pd.DataFrame({"lang": [model.languages[i] for i in best], "score": share})

    return F.when(has_letter(text), predict(text)).otherwise(unknown)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; every fourth, by the CRC-32 of its id, is never trained on."""
    docs = texts.read(spark, tables_dir, "documents")
    held_out = texts.in_fold(F.col("doc_id"), 4, 2)
    model = train_language_id(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
