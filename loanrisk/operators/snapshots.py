"""Stored ECL history: de-duplicated snapshots, stage migration and provision movement."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ECL_COLUMNS = [
    "ecl_id", "loan_id", "calc_date", "ifrs9_stage", "pd_12m", "pd_lifetime",
    "lgd", "ead", "ecl_amount", "created_at",
]


def dedupe_ecl_snapshots(ecl: DataFrame) -> DataFrame:
    """One row per (loan_id, calc_date): the latest re-run, ties to the highest ``ecl_id``.

    Rows without a ``loan_id`` cannot be superseded and are all kept. The
    choice is an aggregate of ``max(struct(created_at, ecl_id, ...))``, which
    combines map-side and never gathers a key's rows in one place.
    """
    keyed = ecl.filter(F.col("loan_id").isNotNull())
    rest = [c for c in ECL_COLUMNS if c not in ("loan_id", "calc_date", "created_at", "ecl_id")]
    best = F.max(F.struct("created_at", "ecl_id", *rest)).alias("best")
    kept = keyed.groupBy("loan_id", "calc_date").agg(best).select(
        "loan_id", "calc_date", *[F.col(f"best.{c}").alias(c) for c in ["created_at", "ecl_id", *rest]]
    )
    loose = ecl.filter(F.col("loan_id").isNull())
    return kept.select(*ECL_COLUMNS).unionByName(loose.select(*ECL_COLUMNS))


def latest_calc_date(ecl: DataFrame) -> Column:
    """Scalar subquery: the most recent ``calc_date`` in the history."""
    return ecl.select(F.max("calc_date")).scalar()


def _date_column(calc_date, ecl: DataFrame) -> Column:
    if calc_date is None:
        return latest_calc_date(ecl)
    if isinstance(calc_date, Column):
        return calc_date
    if isinstance(calc_date, str):
        calc_date = _dt.date.fromisoformat(calc_date)
    return F.lit(calc_date)


def snapshot(ecl: DataFrame, calc_date=None) -> DataFrame:
    """The de-duplicated ECL rows of one calculation date (default: the latest).

    The date filter sits on a grouping key, so it is applied before the
    de-duplication and reaches the scan (partition pruning when the history is
    stored partitioned by ``calc_date``).
    """
    return dedupe_ecl_snapshots(ecl.filter(F.col("calc_date") == _date_column(calc_date, ecl)))


def stage_migration(ecl: DataFrame, from_date="2025-10-31", to_date="2025-11-30") -> DataFrame:
    """Loans present in both snapshots, counted per (from_stage, to_stage) with EAD and ECL."""
    a = snapshot(ecl, from_date).filter(F.col("loan_id").isNotNull()).select(
        "loan_id", F.col("ifrs9_stage").alias("from_stage"),
        F.col("ead").alias("ead_from"), F.col("ecl_amount").alias("ecl_from"),
    )
    b = snapshot(ecl, to_date).filter(F.col("loan_id").isNotNull()).select(
        "loan_id", F.col("ifrs9_stage").alias("to_stage"),
        F.col("ead").alias("ead_to"), F.col("ecl_amount").alias("ecl_to"),
    )
    return (
        a.join(b, "loan_id")
        .groupBy("from_stage", "to_stage")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("ead_from").alias("ead_from"), F.sum("ead_to").alias("ead_to"),
            F.sum("ecl_from").alias("ecl_from"), F.sum("ecl_to").alias("ecl_to"),
        )
    )


def ecl_movement(ecl: DataFrame, from_date="2025-10-31", to_date="2025-11-30") -> DataFrame:
    """Change in total provision split into new, derecognised, re-staged and same-stage loans."""
    a = snapshot(ecl, from_date).filter(F.col("loan_id").isNotNull()).select(
        "loan_id", F.col("ifrs9_stage").alias("stage_a"), F.col("ecl_amount").alias("ecl_a"), F.lit(True).alias("in_a")
    )
    b = snapshot(ecl, to_date).filter(F.col("loan_id").isNotNull()).select(
        "loan_id", F.col("ifrs9_stage").alias("stage_b"), F.col("ecl_amount").alias("ecl_b"), F.lit(True).alias("in_b")
    )
    both = a.join(b, "loan_id", "full_outer")
    movement = (
        F.when(F.col("in_a").isNull(), F.lit("new"))
        .when(F.col("in_b").isNull(), F.lit("derecognised"))
        .when(F.col("stage_a").eqNullSafe(F.col("stage_b")), F.lit("same_stage"))
        .otherwise(F.lit("stage_change"))
    )
    zero = F.lit(0).cast("decimal(12,2)")
    return (
        both.withColumn("movement", movement)
        .groupBy("movement")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.coalesce(F.sum("ecl_a"), zero).cast("decimal(22,2)").alias("ecl_from"),
            F.coalesce(F.sum("ecl_b"), zero).cast("decimal(22,2)").alias("ecl_to"),
        )
    )
