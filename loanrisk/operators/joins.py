"""Loan-level joins of loans, borrowers, predictions and ECL snapshots.

Borrower-level tables (borrowers, current predictions) are joined with each
other first, so the loan-sized side is shuffled once, by ``borrower_id``,
instead of once per dimension key. The join to borrowers is a shuffle join:
the borrower table grows with the loan book, so it is never force-broadcast
(Catalyst broadcasts it only when its size estimate is under the threshold).
One dealer borrower may hold a large share of all loans; adaptive execution
splits that skewed join partition (``spark.sql.adaptive.skewJoin.enabled``),
and with the session setting ``loanrisk.hotKeyShare`` the loan join also
splits hot borrowers explicitly (``skew.join_splitting_hot_keys``).
Predictions are first reduced to one row per exact borrower code with an
aggregate (partial aggregation, no hot-key window), so no join multiplies
loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions import risk
from loanrisk.operators.skew import join_splitting_hot_keys

BORROWER_FEATURES = ["age", "employment_status", "annual_income", "debt_to_income_ratio", "credit_score_bureau"]
LOAN_FEATURES = ["loan_amount", "interest_rate_pct"]


def training_set(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Loan-level modelling table: code, seven candidate drivers and the default label.

    Loans with a NULL or unknown ``borrower_id`` drop out of the inner join.
    """
    b = borrowers.select("borrower_id", "borrower_code", *BORROWER_FEATURES)
    l = loans.select("loan_id", "borrower_id", *LOAN_FEATURES, "is_defaulted")
    return join_splitting_hot_keys(l, b, "borrower_id").select(
        "loan_id", "borrower_code", *BORROWER_FEATURES, *LOAN_FEATURES, "is_defaulted"
    )


def current_predictions(predictions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One prediction per exact borrower code: the row with the highest ``pred_id``."""
    columns = columns or ["pd_12m", "pd_lifetime", "scorecard_points"]
    best = F.max(F.struct("pred_id", *columns)).alias("best")
    return (
        predictions.groupBy("borrower_code")
        .agg(best)
        .select("borrower_code", *[F.col(f"best.{c}").alias(c) for c in ["pred_id", *columns]])
    )


def ecl_inputs(loans: DataFrame, borrowers: DataFrame, predictions: DataFrame, loan_columns: tuple[str, ...] = ()) -> DataFrame:
    """One provisioning input row per scored loan; unscored loans are dropped.

    ``loan_columns`` names further loan columns to carry along.
    """
    b = borrowers.select("borrower_id", "borrower_code", "annual_income", "credit_score_bureau")
    l = loans.select(
        "loan_id", "loan_code", "borrower_id", "loan_amount", "current_balance",
        "collateral_value", "days_past_due", "is_defaulted", *loan_columns,
    )
    scored = b.join(current_predictions(predictions), "borrower_code")
    return (
        join_splitting_hot_keys(l, scored, "borrower_id")
        .select(
            "loan_id", "loan_code", "borrower_code", "annual_income", "credit_score_bureau",
            "loan_amount", "current_balance", "collateral_value", "days_past_due", "is_defaulted",
            "pd_12m", "pd_lifetime", "scorecard_points", *loan_columns,
        )
    )


def unscored_loans(loans: DataFrame, borrowers: DataFrame, predictions: DataFrame) -> DataFrame:
    """Loans with a known borrower whose code has no stored prediction."""
    b = borrowers.select("borrower_id", "borrower_code")
    l = loans.select("loan_id", "loan_code", "borrower_id", "current_balance")
    unscored = b.join(predictions.select("borrower_code"), "borrower_code", "left_anti")
    return join_splitting_hot_keys(l, unscored, "borrower_id").select(
        "loan_id", "loan_code", "borrower_id", "borrower_code", "current_balance")


def portfolio_overview(loans: DataFrame, borrowers: DataFrame, predictions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One wide row per loan with a known borrower, its current scores and its stored provision.

    ``snapshot`` holds one ECL row per loan (see ``snapshots.snapshot``). EAD is
    the live balance; stage, LGD and ECL come from the snapshot row.
    """
    b = borrowers.select("borrower_id", "borrower_code", *BORROWER_FEATURES)
    l = loans.select(
        "loan_id", "loan_code", "borrower_id", *LOAN_FEATURES, "term_months", "collateral_value",
        F.col("current_balance").alias("ead"), "days_past_due", "is_defaulted",
    )
    scored = b.join(current_predictions(predictions), "borrower_code", "left")
    e = snapshot.filter(F.col("loan_id").isNotNull()).select("loan_id", "ifrs9_stage", "lgd", "ecl_amount")
    return (
        join_splitting_hot_keys(l, scored, "borrower_id")
        .join(e, "loan_id", "left")
        .select(
            "loan_id", "loan_code", "borrower_code", *BORROWER_FEATURES, *LOAN_FEATURES, "term_months",
            "collateral_value", "ead", "days_past_due", "is_defaulted", "pd_12m", "pd_lifetime",
            "scorecard_points", "ifrs9_stage", "lgd", "ecl_amount",
            risk.stage_label("ifrs9_stage").alias("ifrs9_stage_name"),
        )
    )


def impaired_exposures(snapshot: DataFrame, loans: DataFrame, borrowers: DataFrame, predictions: DataFrame) -> DataFrame:
    """Stored stage 2 and 3 provisions of one snapshot with loan, borrower and current score."""
    e = snapshot.filter(F.col("ifrs9_stage") > 1).select(
        "loan_id", "ifrs9_stage", "ead", "pd_12m", "lgd", "ecl_amount"
    )
    l = loans.select("loan_id", "loan_code", "borrower_id", "days_past_due")
    b = borrowers.select("borrower_id", "borrower_code", "employment_status")
    p = current_predictions(predictions, ["scorecard_points"]).select("borrower_code", "scorecard_points")
    scored = b.join(p, "borrower_code", "left")
    return (
        join_splitting_hot_keys(e.join(l, "loan_id"), scored, "borrower_id")
        .select(
            "loan_id", "loan_code", "borrower_code", "employment_status", "ifrs9_stage",
            "days_past_due", "scorecard_points", "ead", "pd_12m", "lgd", "ecl_amount",
        )
    )
