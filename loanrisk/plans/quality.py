"""Data-quality jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators import quality
from loanrisk.sources import storage
from loanrisk.sources.tables import Tables

STORED = ["borrowers", "loans", "predictions", "ecl_history", "feature_iv", "macro_credit"]


def _stored(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {name: getattr(t, name) for name in STORED}


def check_row_count(spark: SparkSession, tables_dir: str, minimum: int = 2000) -> DataFrame:
    """The loan portfolio holds at least ``minimum`` loans."""
    return quality.check_row_count(Tables(spark, tables_dir).loans, "loans", minimum)


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored PDs outside [0, 1] and points outside [300, 850]."""
    return quality.check_ranges(Tables(spark, tables_dir).predictions)


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in required columns and over-long strings per stored table."""
    return quality.check_required(_stored(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary, business and composite keys."""
    return quality.check_unique(_stored(spark, tables_dir))


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign keys that name no parent row."""
    return quality.check_references(_stored(spark, tables_dir))


def check_score_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problem lines of a delivered scoring run."""
    t = Tables(spark, tables_dir)
    return quality.check_score_batch(t.score_batch, t.borrowers)


def borrower_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borrower codes differing only in case or surrounding white space."""
    t = Tables(spark, tables_dir)
    return quality.borrower_code_variants(t.borrowers, t.predictions)


def quality_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None, minimum: int = 2000) -> DataFrame:
    """Run every check and write the uniform report table; returns the stored report."""
    output_dir = output_dir or storage.new_run_dir(spark, "quality_report")
    report = quality.quality_report(_stored(spark, tables_dir), minimum)
    return storage.write_version(report, f"{output_dir}/quality_report")
