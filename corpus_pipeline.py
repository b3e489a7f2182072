"""Turn raw documents into a training corpus, one stage after another.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents that stay, with their columns. The
last one returns the mix, in which a document may appear twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm import decontamination, near_duplicates, personal_data, quality_classifier, source_mix, texts


def _edited(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keep the column ``n_chars``, if there is one, true to edited texts."""
    return after.withColumn("n_chars", F.length("text").cast(before.schema["n_chars"].dataType)) if "n_chars" in before.columns else after


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_classifier.train_quality(docs, texts.read(spark, tables_dir, "labels"))
    return docs.where(quality_classifier.quality_score(F.col("text"), model, spark) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle=3, max_distance=2)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items, and drop documents that are mostly such passages."""
    return _edited(docs, decontamination.remove_leaks(docs, texts.read(spark, tables_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _edited(docs, personal_data.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents from each source up to its target."""
    return source_mix.mixed(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data masking", mask_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each result stored before the next stage reads it."""
    docs = texts.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = texts.stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
