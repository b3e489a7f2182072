"""Reporting tables over loans, predictions and stored ECL snapshots.

Every report is an aggregate with partial (map-side) aggregation, so the
shuffle carries one row per group and task however skewed the keys are.
Top-k reports use ``orderBy().limit()``, which plans as a bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions import risk
from loanrisk.functions.numeric import mean_half_up, ratio_half_up


def ecl_summary(snapshot: DataFrame) -> DataFrame:
    """Executive view of one snapshot per stage, with rounded means and coverage."""
    agg = snapshot.groupBy("ifrs9_stage").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("ead").alias("total_ead"),
        F.sum("ecl_amount").alias("total_ecl"),
        mean_half_up(F.col("pd_12m"), 6, scale=6).alias("avg_pd_12m"),
        mean_half_up(F.col("lgd"), 4, scale=4).alias("avg_lgd"),
        ratio_half_up(F.sum("ecl_amount") * 100, F.sum("ead"), 4, num_scale=2, den_scale=2).alias("coverage_ratio_pct"),
    )
    return agg.select(
        "ifrs9_stage", risk.stage_label("ifrs9_stage").alias("ifrs9_stage_name"), "loan_count", "total_ead",
        "total_ecl", "avg_pd_12m", "avg_lgd", "coverage_ratio_pct",
    ).orderBy(F.col("ifrs9_stage").asc_nulls_last())


def scorecard_distribution(predictions: DataFrame) -> DataFrame:
    """Stored predictions per points band: count, mean PD in percent, mean points."""
    return (
        predictions.withColumn("score_band", risk.score_band("scorecard_points"))
        .groupBy("score_band")
        .agg(
            F.count(F.lit(1)).alias("borrower_count"),
            ratio_half_up(F.sum("pd_12m") * 100, F.count("pd_12m"), 2, num_scale=6).alias("avg_pd_12m_pct"),
            mean_half_up(F.col("scorecard_points"), 0).alias("avg_scorecard_points"),
        )
        .orderBy("score_band")
    )


def top_impaired_loans(impaired: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` largest stored impaired provisions, PD and LGD in percent."""
    return (
        impaired.orderBy(F.col("ecl_amount").desc_nulls_last(), F.col("loan_code").asc())
        .limit(n)
        .select(
            "loan_code", "borrower_code", "employment_status", "ifrs9_stage", "days_past_due",
            "scorecard_points", "ead",
            F.round(F.col("pd_12m") * 100, 2).cast("double").alias("pd_12m_pct"),
            F.round(F.col("lgd") * 100, 2).cast("double").alias("lgd_pct"),
            "ecl_amount",
        )
    )


def feature_iv_rankings(feature_iv: DataFrame) -> DataFrame:
    """Stored features by information value, with a four-decimal display value."""
    return feature_iv.select(
        "iv_id", "feature_name", "information_value", "predictive_power",
        F.round("information_value", 4).cast("decimal(8,4)").alias("iv_formatted"),
    ).orderBy(F.col("information_value").desc(), F.col("feature_name").asc())


def calibration_table(inputs: DataFrame) -> DataFrame:
    """Mean predicted PD against the observed default rate per points band."""
    scored = inputs.filter(F.col("pd_12m").isNotNull())
    return (
        scored.withColumn("score_band", risk.score_band("scorecard_points"))
        .groupBy("score_band")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.avg(F.col("pd_12m").cast("double")).alias("mean_pd_12m"),
            F.count_if(F.col("is_defaulted") == 1).alias("defaults"),
            F.count("is_defaulted").alias("_labelled"),
        )
        .select(
            "score_band", "loans", "mean_pd_12m", "defaults",
            F.try_divide(F.col("defaults").cast("double"), F.col("_labelled").cast("double")).alias("observed_default_rate"),
        )
    )


def staging_heatmap(overview: DataFrame, segment: str = "employment_status") -> DataFrame:
    """Loans, live EAD and stored ECL per segment value and stage 1 to 3.

    Conditional aggregates give all nine cells in one pass; rows of another
    or NULL stage keep their segment but fill no cell.
    """
    zero = F.lit(0).cast("decimal(22,2)")
    cells = []
    for n in (1, 2, 3):
        cells.append(F.count_if(F.col("ifrs9_stage") == n).alias(f"loans_stage_{n}"))
    for n in (1, 2, 3):
        cells.append(F.coalesce(F.sum(F.when(F.col("ifrs9_stage") == n, F.col("ead"))), zero).cast("decimal(22,2)").alias(f"ead_stage_{n}"))
    for n in (1, 2, 3):
        cells.append(F.coalesce(F.sum(F.when(F.col("ifrs9_stage") == n, F.col("ecl_amount"))), zero).cast("decimal(22,2)").alias(f"ecl_stage_{n}"))
    return overview.groupBy(F.col(segment).cast("string").alias("segment")).agg(*cells)


def vintage_default_rates(loans: DataFrame) -> DataFrame:
    """Default rate and volume per origination quarter."""
    return (
        loans.groupBy(
            F.year("origination_date").alias("origination_year"),
            F.quarter("origination_date").alias("origination_quarter"),
        )
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(F.col("is_defaulted") == 1).alias("defaulted"),
            F.count("is_defaulted").alias("_labelled"),
            F.sum("loan_amount").alias("total_amount"),
            F.sum("current_balance").alias("total_balance"),
        )
        .select(
            "origination_year", "origination_quarter", "loans", "defaulted",
            F.try_divide(F.col("defaulted").cast("double"), F.col("_labelled").cast("double")).alias("default_rate"),
            "total_amount", "total_balance",
        )
    )


def dpd_bucket(dpd="days_past_due"):
    """Days-past-due bucket at the staging thresholds 30 and 90."""
    dpd = F.col(dpd)
    return (
        F.when(dpd.isNull(), F.lit("unknown"))
        .when(dpd <= 0, F.lit("current"))
        .when(dpd < risk.SICR_DPD, F.lit("1-29"))
        .when(dpd < risk.DEFAULT_DPD, F.lit("30-89"))
        .otherwise(F.lit("90+"))
    )


def delinquency_buckets(loans: DataFrame) -> DataFrame:
    """Loans, balance and default flags per days-past-due bucket."""
    return loans.groupBy(dpd_bucket().alias("dpd_bucket")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("current_balance").alias("total_balance"),
        F.count_if(F.col("is_defaulted") == 1).alias("defaulted"),
    )


def borrower_exposure(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Per borrower id in the loan book: loans, exposure, worst DPD and defaults.

    Loans are aggregated before the join, so a borrower holding a large share
    of the book costs one pre-aggregated row per task, and the join to
    borrowers sees one row per borrower.
    """
    per_borrower = (
        loans.filter(F.col("borrower_id").isNotNull())
        .groupBy("borrower_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("loan_amount").alias("total_amount"),
            F.sum("current_balance").alias("total_balance"),
            F.max("days_past_due").alias("max_days_past_due"),
            F.count_if(F.col("is_defaulted") == 1).alias("defaulted_loans"),
        )
    )
    b = borrowers.select("borrower_id", "borrower_code", "credit_score_bureau")
    return per_borrower.join(b, "borrower_id", "left").select(
        "borrower_id", "borrower_code", "credit_score_bureau", "loans", "total_amount",
        "total_balance", "max_days_past_due", "defaulted_loans",
    )


def top_borrower_exposures(loans: DataFrame, borrowers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` borrowers with the largest balance and their share of the whole book."""
    book = loans.select(F.sum("current_balance")).scalar()
    top = (
        borrower_exposure(loans, borrowers)
        .orderBy(F.col("total_balance").desc_nulls_last(), F.col("borrower_id").asc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("total_balance").desc_nulls_last(), F.col("borrower_id").asc()))
    return top.select(
        rank.cast("int").alias("exposure_rank"), "borrower_id", "borrower_code", "loans", "total_balance",
        F.try_divide(F.col("total_balance").cast("double"), book.cast("double")).alias("share_of_book"),
    )


def macro_vintage_overlay(loans: DataFrame, macro: DataFrame) -> DataFrame:
    """Per origination quarter: default rate and volume beside the quarter-end macro values.

    The vintage table has one row per quarter and the macro series one row per
    month, so the join is between two tables bounded by the calendar.
    """
    vintages = vintage_default_rates(loans).select("origination_year", "origination_quarter", "loans", "default_rate", "total_amount")
    quarter_end = macro.filter(F.month("record_date") % 3 == 0).select(
        F.year("record_date").alias("origination_year"),
        (F.month("record_date") / 3).cast("int").alias("origination_quarter"),
        F.col("gdp_growth_pct").cast("double").alias("gdp_growth"),
        F.col("unemployment_rate_pct").cast("double").alias("unemployment_rate"),
        F.col("ecb_refi_rate_pct").cast("double").alias("refi_rate"),
    )
    return vintages.join(F.broadcast(quarter_end), ["origination_year", "origination_quarter"], "left")


def pd_backtest(inputs: DataFrame, z: float = 1.96) -> DataFrame:
    """Per points band: observed defaults against the interval the stored PDs imply.

    With independent defaults, the number of defaults in a band has mean
    ``sum(pd)`` and variance ``sum(pd * (1 - pd))``; the band passes when the
    observed count lies within ``z`` standard deviations of the mean.
    """
    labelled = inputs.filter(F.col("pd_12m").isNotNull() & F.col("is_defaulted").isin(0, 1))
    pd = F.col("pd_12m").cast("double")
    agg = labelled.groupBy(risk.score_band("scorecard_points").alias("score_band")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(pd).alias("expected_defaults"),
        F.count_if(F.col("is_defaulted") == 1).alias("observed_defaults"),
        F.sum(pd * (F.lit(1.0) - pd)).alias("_var"),
    )
    spread = F.lit(float(z)) * F.sqrt(F.greatest(F.col("_var"), F.lit(0.0)))
    return agg.select(
        "score_band", "loans", "expected_defaults", "observed_defaults",
        (F.col("expected_defaults") - spread).alias("lower_bound"),
        (F.col("expected_defaults") + spread).alias("upper_bound"),
        F.col("observed_defaults").between(F.col("expected_defaults") - spread, F.col("expected_defaults") + spread).alias("within_interval"),
    )


def stage_transition_rates(migration: DataFrame) -> DataFrame:
    """Stage migration as the share of each starting stage's loans, with the provision change.

    ``migration`` has one row per (from_stage, to_stage); the per-stage totals
    window covers those few rows.
    """
    per_from = Window.partitionBy("from_stage")
    return migration.select(
        "from_stage", "to_stage", "loans",
        (F.col("loans") / F.sum("loans").over(per_from)).alias("transition_rate"),
        (F.col("ecl_to") - F.col("ecl_from")).cast("decimal(23,2)").alias("ecl_change"),
    )
