"""Reporting jobs over stored predictions, ECL snapshots and the loan book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions import risk
from loanrisk.operators import joins, reports, snapshots
from loanrisk.sources.tables import Tables


def dedupe_ecl_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ECL history reduced to the latest re-run per loan and date."""
    return snapshots.dedupe_ecl_snapshots(Tables(spark, tables_dir).ecl_history)


def portfolio_overview(spark: SparkSession, tables_dir: str, calc_date=None) -> DataFrame:
    """Wide per-loan view with borrower, current scores and one snapshot's provision."""
    t = Tables(spark, tables_dir)
    snap = snapshots.snapshot(t.ecl_history, calc_date)
    return joins.portfolio_overview(t.loans, t.borrowers, t.predictions, snap)


def impaired_exposures(spark: SparkSession, tables_dir: str, calc_date=None) -> DataFrame:
    """Stored stage 2 and 3 provisions of one snapshot with loan and borrower."""
    t = Tables(spark, tables_dir)
    snap = snapshots.snapshot(t.ecl_history, calc_date)
    return joins.impaired_exposures(snap, t.loans, t.borrowers, t.predictions)


def ecl_summary(spark: SparkSession, tables_dir: str, calc_date=None) -> DataFrame:
    """Executive per-stage summary of one stored snapshot."""
    t = Tables(spark, tables_dir)
    return reports.ecl_summary(snapshots.snapshot(t.ecl_history, calc_date))


def scorecard_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions per scorecard band."""
    return reports.scorecard_distribution(Tables(spark, tables_dir).predictions)


def top_impaired_loans(spark: SparkSession, tables_dir: str, calc_date=None) -> DataFrame:
    """The 50 largest stored impaired provisions of a snapshot."""
    return reports.top_impaired_loans(impaired_exposures(spark, tables_dir, calc_date))


def feature_iv_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored information values, ranked."""
    return reports.feature_iv_rankings(Tables(spark, tables_dir).feature_iv)


def staging_heatmap(spark: SparkSession, tables_dir: str, segment: str = "employment_status", calc_date=None) -> DataFrame:
    """Loans, EAD and ECL by segment and stage for the dashboard heatmap."""
    return reports.staging_heatmap(portfolio_overview(spark, tables_dir, calc_date), segment)


def stage_migration(spark: SparkSession, tables_dir: str, from_date="2025-10-31", to_date="2025-11-30") -> DataFrame:
    """Stage transitions between two stored snapshots."""
    return snapshots.stage_migration(Tables(spark, tables_dir).ecl_history, from_date, to_date)


def ecl_movement(spark: SparkSession, tables_dir: str, from_date="2025-10-31", to_date="2025-11-30") -> DataFrame:
    """Provision change between two snapshots by movement type."""
    return snapshots.ecl_movement(Tables(spark, tables_dir).ecl_history, from_date, to_date)


def vintage_default_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rates and volumes per origination quarter."""
    return reports.vintage_default_rates(Tables(spark, tables_dir).loans)


def delinquency_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan book per days-past-due bucket."""
    return reports.delinquency_buckets(Tables(spark, tables_dir).loans)


def borrower_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposure, worst delinquency and defaults per borrower."""
    t = Tables(spark, tables_dir)
    return reports.borrower_exposure(t.loans, t.borrowers)


def top_borrower_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest borrower exposures and their share of the book."""
    t = Tables(spark, tables_dir)
    return reports.top_borrower_exposures(t.loans, t.borrowers)


def lifetime_pd(spark: SparkSession, tables_dir: str, years=3) -> DataFrame:
    """Lifetime PD over a fixed horizon from each stored 12-month PD."""
    p = Tables(spark, tables_dir).predictions
    return p.select("pred_id", "pd_12m", risk.lifetime_pd("pd_12m", years).alias("pd_lifetime"))


def scorecard_points(spark: SparkSession, tables_dir: str, target_score=600, target_odds=50, pts_double=20) -> DataFrame:
    """Integer scorecard points from each stored 12-month PD."""
    p = Tables(spark, tables_dir).predictions
    points = risk.scorecard_points("pd_12m", target_score, target_odds, pts_double)
    return p.select("pred_id", "pd_12m", points.alias("scorecard_points"))


def approx_distinct_borrowers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct borrowers per origination year (HyperLogLog++ sketch).

    The sketch has a fixed size per group, so the estimate costs the same
    memory whatever the number of loans; ``rsd`` is its relative standard
    deviation.
    """
    loans = Tables(spark, tables_dir).loans
    return loans.groupBy(F.year("origination_date").alias("origination_year")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.approx_count_distinct("borrower_id", rsd).alias("distinct_borrowers"),
    )


def macro_vintage_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vintage default rates beside the quarter-end macro series."""
    t = Tables(spark, tables_dir)
    return reports.macro_vintage_overlay(t.loans, t.macro_credit)


def stage_transition_rates(spark: SparkSession, tables_dir: str, from_date="2025-10-31", to_date="2025-11-30") -> DataFrame:
    """Stage migration between two snapshots as transition rates with the provision change."""
    return reports.stage_transition_rates(snapshots.stage_migration(Tables(spark, tables_dir).ecl_history, from_date, to_date))
