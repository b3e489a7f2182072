"""IFRS 9 provisioning: stage, LGD and ECL per loan, and the stage summaries.

The whole flow is one lazy plan over ``joins.ecl_inputs``: a projection of
built-in expressions (whole-stage code generation), then small aggregates.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions import risk

SNAPSHOT_COLUMNS = ["ecl_id", "loan_id", "calc_date", "ifrs9_stage", "pd_12m", "pd_lifetime", "lgd", "ead", "ecl_amount"]

# Collateral haircuts of the sensitivity table.
SENSITIVITY_HAIRCUTS = ["0.0", "0.1", "0.2", "0.3", "0.4", "0.5"]


def _as_date(value):
    if isinstance(value, str):
        return _dt.date.fromisoformat(value)
    return value


def provision(inputs: DataFrame, as_of="2025-12-31", haircut=risk.DEFAULT_HAIRCUT) -> DataFrame:
    """Stage every input loan, compute LGD and ECL, and stamp the run date.

    Adds ``ead``, ``loss_amount``, ``lgd`` (stored, 4 decimals), ``lgd_exact``
    (unrounded), ``ifrs9_stage``, ``ecl_amount``, ``calc_date`` and ``ecl_id``.
    Each input row is one loan, so the loan id doubles as the snapshot row id.
    """
    ead = risk.exposure_at_default("current_balance")
    return (
        inputs.withColumn("ead", ead)
        .withColumn("loss_amount", risk.loss_amount("ead", "collateral_value", haircut))
        .withColumn("lgd", risk.stored_lgd("ead", "collateral_value", haircut))
        .withColumn("lgd_exact", risk.loss_given_default("ead", "collateral_value", haircut))
        .withColumn("ifrs9_stage", risk.ifrs9_stage("is_defaulted", "days_past_due", "pd_12m"))
        .withColumn("ecl_amount", risk.expected_credit_loss("ifrs9_stage", "pd_12m", "pd_lifetime", "loss_amount"))
        .withColumn("calc_date", F.lit(_as_date(as_of)))
        .withColumn("ecl_id", F.col("loan_id"))
    )


def ecl_snapshot(provisioned: DataFrame) -> DataFrame:
    """The stored ECL columns of a provisioning run."""
    return provisioned.select(*SNAPSHOT_COLUMNS)


def staging_summary(provisioned: DataFrame) -> DataFrame:
    """Per stage: loans, EAD, ECL, mean PD, mean unrounded LGD and coverage in percent."""
    agg = provisioned.groupBy("ifrs9_stage").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("ead").alias("total_ead"),
        F.sum("ecl_amount").alias("total_ecl"),
        F.avg(F.col("pd_12m").cast("double")).alias("avg_pd_12m"),
        F.avg("lgd_exact").alias("avg_lgd"),
    )
    coverage = F.try_divide(F.col("total_ecl").cast("double"), F.col("total_ead").cast("double")) * 100.0
    return agg.withColumn(
        "coverage_ratio_pct", F.when(F.col("total_ead") != 0, coverage)
    )


def staging_report(summary: DataFrame) -> DataFrame:
    """Workbook staging sheet: stage label, totals, means and coverage as a fraction."""
    coverage = F.try_divide(F.col("total_ecl").cast("double"), F.col("total_ead").cast("double"))
    return summary.select(
        risk.short_stage_label("ifrs9_stage").alias("stage_label"),
        "loan_count", "total_ead", "total_ecl", "avg_pd_12m", "avg_lgd",
        F.when(F.col("total_ead") != 0, coverage).alias("coverage_ratio"),
    )


def top_exposures_report(provisioned: DataFrame, n: int = 50) -> DataFrame:
    """Workbook sheet of the run's ``n`` largest stage 2 and 3 provisions.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its best ``n``
    rows and only those reach the final merge.
    """
    return (
        provisioned.filter(F.col("ifrs9_stage") > 1)
        .orderBy(F.col("ecl_amount").desc_nulls_last(), F.col("loan_code").asc())
        .limit(n)
        .select(
            "loan_code", "borrower_code", risk.short_stage_label("ifrs9_stage").alias("stage_label"),
            "days_past_due", "scorecard_points", "ead", F.col("pd_12m").cast("double").alias("pd_12m"),
            F.col("lgd_exact").alias("lgd"), "ecl_amount",
        )
    )


def haircut_sensitivity(inputs: DataFrame, haircuts=SENSITIVITY_HAIRCUTS) -> DataFrame:
    """Total provision per (haircut, stage) for a range of collateral haircuts.

    One scan: each loan is repeated once per haircut with ``explode`` and
    summed with partial aggregation, so the shuffle carries only the
    (haircut, stage) totals of each task.
    """
    grid = F.array(*[F.lit(Decimal(h)).cast("decimal(3,2)") for h in haircuts])
    staged = inputs.withColumn("ifrs9_stage", risk.ifrs9_stage()).withColumn("ead", F.col("current_balance"))
    spread = staged.select("ifrs9_stage", "ead", "collateral_value", "pd_12m", "pd_lifetime", F.explode(grid).alias("haircut"))
    loss = risk.loss_amount("ead", "collateral_value", F.col("haircut"))
    ecl = risk.expected_credit_loss("ifrs9_stage", "pd_12m", "pd_lifetime", loss)
    return (
        spread.withColumn("ecl_amount", ecl)
        .groupBy("haircut", "ifrs9_stage")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("ecl_amount").cast("decimal(22,2)").alias("total_ecl"))
    )

