"""Merging borrower records that stand for one borrower."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.joins import BORROWER_FEATURES
from loanrisk.operators.quality import normal_code
from loanrisk.operators.skew import join_splitting_hot_keys


def merged_borrowers(borrowers: DataFrame) -> DataFrame:
    """One row per normal form of the borrower code, under the smallest id.

    Each attribute is its latest known value (an unknown ``created_at`` is the earliest, ties go to the highest id).
    ``records`` counts the merged rows.
    """
    latest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("created_at", "borrower_id", c))).getField(c).alias(c) for c in BORROWER_FEATURES
    ]
    return borrowers.groupBy(normal_code("borrower_code").alias("code")).agg(
        F.min("borrower_id").alias("kept_id"), *latest, F.max("created_at").alias("latest"), F.count(F.lit(1)).alias("records")
    ).select(
        F.col("kept_id").alias("borrower_id"), F.col("code").alias("borrower_code"), *BORROWER_FEATURES,
        F.col("latest").alias("created_at"), "records",
    )


def moved_ids(borrowers: DataFrame, merged: DataFrame) -> DataFrame:
    """``borrower_id`` and ``kept_id`` of the records that are merged into another one."""
    kept = merged.filter(F.col("records") > 1).select(F.col("borrower_code").alias("code"), F.col("borrower_id").alias("kept_id"))
    ids = borrowers.select("borrower_id", normal_code("borrower_code").alias("code"))
    return ids.join(kept, "code").filter("borrower_id != kept_id").select("borrower_id", "kept_id")


def repointed_loans(loans: DataFrame, moved: DataFrame) -> DataFrame:
    """``loans`` with every merged borrower's loans under its kept id."""
    joined = join_splitting_hot_keys(loans, moved, "borrower_id", "left")
    return joined.withColumn("borrower_id", F.coalesce("kept_id", "borrower_id")).select(*loans.columns)


def remaining_predictions(predictions: DataFrame, merged: DataFrame) -> DataFrame:
    """The newest prediction of each borrower under its normal code; those of unknown borrowers stay unchanged."""
    coded = predictions.withColumn("code", normal_code("borrower_code"))
    newest = coded.groupBy("code").agg(F.max("pred_id").alias("newest"))
    known = merged.select(F.col("borrower_code").alias("code")).join(newest, "code")
    joined = coded.join(known, "code", "left").filter(F.col("newest").isNull() | (F.col("pred_id") == F.col("newest")))
    code = F.when(F.col("newest").isNull(), F.col("borrower_code")).otherwise(F.col("code"))
    return joined.withColumn("borrower_code", code).select(*predictions.columns)


def merge_report(merged: DataFrame, loans: DataFrame, predictions: DataFrame) -> DataFrame:
    """Merged borrowers with their number of loans and their prediction, from the tables after the merge."""
    held = loans.groupBy("borrower_id").agg(F.count(F.lit(1)).alias("loans"))
    scored = predictions.select("borrower_code", "pred_id")
    return merged.join(held, "borrower_id", "left").join(scored, "borrower_code", "left").select(
        "borrower_id", "borrower_code", *BORROWER_FEATURES, "records", F.coalesce("loans", F.lit(0)).cast("long").alias("loans"), "pred_id"
    )
