"""Dated versions of loans whose balance, collateral and delinquency are restated by deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.operators import intake

STATE_VALUES = ["current_balance", "collateral_value", "days_past_due", "is_defaulted"]


def states(rows: DataFrame) -> DataFrame:
    """What each row says about its loan at ``created_at``: one state per loan code and time.

    Of rows for the same code and time the largest counts, by the values in
    order, NULL lowest, so neither repeated lines nor their order matter.
    """
    largest = F.max(F.struct(*STATE_VALUES)).alias("state")
    return rows.groupBy("loan_code", "created_at").agg(largest).select("loan_code", "created_at", "state.*")


def delivered_states(classified: DataFrame, load_time=intake.DEFAULT_LOAD_TIME) -> DataFrame:
    """States from the delivered lines that are not rejected (see ``intake.classify``)."""
    return intake.conform(classified.filter(F.col("reason").isNull()), load_time).select("loan_code", "created_at", *STATE_VALUES)


def versions(loan_states: DataFrame) -> DataFrame:
    """Validity intervals: a state opens a new version unless it equals the one before it.

    Versions of a loan follow each other without gaps; the last one is open.
    """
    by_time = Window.partitionBy("loan_code").orderBy("created_at")
    value = F.struct(*STATE_VALUES)
    changed = loan_states.withColumn("_before", F.lag(value).over(by_time)).withColumn("_first", F.row_number().over(by_time) == 1)
    same = [F.col(f"_before.{c}").eqNullSafe(F.col(c)) for c in STATE_VALUES]
    unchanged = same[0] & same[1] & same[2] & same[3]
    opened = changed.filter(F.col("_first") | ~unchanged)
    return opened.select(
        "loan_code", F.row_number().over(by_time).alias("version"), F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(by_time).alias("valid_to"), *STATE_VALUES,
    )
