"""Provisioning jobs: inputs, staging, LGD, ECL and the workbook tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions import risk
from loanrisk.operators import capital, impairment, joins, reports
from loanrisk.sources import storage
from loanrisk.sources.tables import Tables


def ecl_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One provisioning input row per scored loan."""
    t = Tables(spark, tables_dir)
    return joins.ecl_inputs(t.loans, t.borrowers, t.predictions)


def unscored_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans of known borrowers that provisioning leaves out for lack of a score."""
    t = Tables(spark, tables_dir)
    return joins.unscored_loans(t.loans, t.borrowers, t.predictions)


def default_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 90-days-past-due default flag beside the stored flag."""
    loans = Tables(spark, tables_dir).loans
    return loans.select("loan_id", "days_past_due", risk.default_flag("days_past_due").alias("default_flag"), "is_defaulted")


def loss_given_default(spark: SparkSession, tables_dir: str, haircut: float = risk.DEFAULT_HAIRCUT) -> DataFrame:
    """EAD and unrounded collateral-adjusted LGD for every loan."""
    loans = Tables(spark, tables_dir).loans
    return loans.select(
        "loan_id", F.col("current_balance").alias("ead"),
        risk.loss_given_default("current_balance", "collateral_value", haircut).alias("lgd"),
    )


def ifrs9_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IFRS 9 stage and stage name of every scored loan."""
    inputs = ecl_inputs(spark, tables_dir)
    return inputs.select(
        "loan_id", "days_past_due", "is_defaulted", "pd_12m",
        risk.ifrs9_stage().alias("ifrs9_stage"),
    ).withColumn("ifrs9_stage_name", risk.stage_label("ifrs9_stage"))


def provisioned_loans(spark: SparkSession, tables_dir: str, as_of="2025-12-31", haircut=risk.DEFAULT_HAIRCUT) -> DataFrame:
    """All provisioning columns of this run, before they are stored."""
    return impairment.provision(ecl_inputs(spark, tables_dir), as_of=as_of, haircut=haircut)


def provision_ecl(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of="2025-12-31",
    haircut=risk.DEFAULT_HAIRCUT,
) -> DataFrame:
    """Provision every scored loan and replace the stored ECL table with this snapshot.

    Under ``output_dir``, this run's snapshot takes the place of the table
    ``ecl_impairment`` (partitioned by ``calc_date``), so a rerun leaves one
    snapshot. ``staging_report`` and ``top_exposures_report`` are replaced the
    same way. The provisioned rows are written once and both workbook tables
    are computed from that copy. Returns the snapshot.
    """
    output_dir = output_dir or storage.new_run_dir(spark, "provision_ecl")
    provisioned = provisioned_loans(spark, tables_dir, as_of=as_of, haircut=haircut)
    stored = storage.write_version(provisioned, f"{output_dir}/_provisioned")
    snapshot = storage.write_version(
        impairment.ecl_snapshot(stored), f"{output_dir}/ecl_impairment", partition_by=["calc_date"]
    )
    storage.write_version(impairment.staging_report(impairment.staging_summary(stored)), f"{output_dir}/staging_report")
    storage.write_version(impairment.top_exposures_report(stored), f"{output_dir}/top_exposures_report")
    return snapshot.select(*impairment.SNAPSHOT_COLUMNS)


def staging_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded per-stage totals and means of this run's provisions."""
    return impairment.staging_summary(provisioned_loans(spark, tables_dir))


def staging_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook staging sheet of this run."""
    return impairment.staging_report(staging_summary(spark, tables_dir))


def top_exposures_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook sheet of this run's 50 largest impaired provisions."""
    return impairment.top_exposures_report(provisioned_loans(spark, tables_dir))


def haircut_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provision per stage for haircuts from 0 to 0.5."""
    return impairment.haircut_sensitivity(ecl_inputs(spark, tables_dir))


def calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against observed default rates per points band."""
    return reports.calibration_table(ecl_inputs(spark, tables_dir))


def pd_backtest(spark: SparkSession, tables_dir: str, z: float = 1.96) -> DataFrame:
    """Observed defaults per points band against the interval the stored PDs imply."""
    return reports.pd_backtest(ecl_inputs(spark, tables_dir), z)


def regulatory_capital(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Capital, risk-weighted assets and expected loss of every provisioned loan; writes the table."""
    output_dir = output_dir or storage.new_run_dir(spark, "regulatory_capital")
    result = capital.regulatory_capital(provisioned_loans(spark, tables_dir))
    return storage.write_version(result, f"{output_dir}/regulatory_capital")
