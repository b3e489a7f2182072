"""Provisions looked at over time: macro forecast scenarios and the monthly run-off of the book."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions import risk
from loanrisk.operators.simulation import bounded_pd

# Change of the log-odds of default per unit of each indicator.
SENSITIVITIES = {"gdp_growth_pct": -10.0, "unemployment_rate_pct": 15.0, "ecb_refi_rate_pct": 5.0}


def latest_value(macro: DataFrame, name: str, as_of: dt.date) -> F.Column:
    """The indicator's latest known value up to ``as_of``; NULL if there is none."""
    known = macro.filter((F.col("record_date") <= F.lit(as_of)) & F.col(name).isNotNull())
    return known.agg(F.max_by(name, F.struct("record_date", "macro_id"))).scalar().cast("double")


def scenario_shifts(scenarios: DataFrame, macro: DataFrame, as_of: dt.date, sensitivities=SENSITIVITIES) -> DataFrame:
    """``weight`` and log-odds ``shift`` of each scenario in the latest round published by ``as_of``.

    Weights are rescaled to sum to 1, as a round may lack a scenario. The shift compares an indicator's mean
    forecast for the next twelve months with its latest known value; an indicator that misses either adds nothing.
    """
    day = F.lit(as_of)
    known = scenarios.filter(F.col("published_on") <= day)
    latest = known.agg(F.max("published_on")).scalar()
    current = known.filter(F.col("published_on") == latest)
    total = current.agg(F.sum("weight")).scalar()
    ahead = F.filter("path", lambda p: (p.forecast_date > day) & (p.forecast_date <= F.add_months(day, 12)))
    shift = F.lit(0.0)
    for name, sensitivity in sensitivities.items():
        values = F.filter(F.transform("ahead", lambda p: p[name].cast("double")), lambda v: v.isNotNull())
        mean = F.try_divide(F.aggregate(values, F.lit(0.0), lambda s, v: s + v), F.size(values))
        last = latest_value(macro, name, as_of)
        shift = shift + F.coalesce(F.lit(float(sensitivity)) * (mean - last), F.lit(0.0))
    return current.withColumn("ahead", ahead).select((F.col("weight").cast("double") / total.cast("double")).alias("weight"), shift.alias("shift"))


def forward_looking(provisioned: DataFrame, shifts: list[tuple[float, float]]) -> DataFrame:
    """Scenario-weighted 12-month PD and expected credit loss of every provisioned loan, unrounded.

    ``shifts`` holds (weight, shift) per scenario. Stage 1 loses by the scenario's 12-month PD, stage 2 by its
    PD over three years, stage 3 in full. Both results are NULL without scenarios.
    """
    q = bounded_pd("pd_12m")
    odds = F.when(F.col("pd_12m").isNotNull(), F.log(q / (1 - q)))
    forward, ecl = F.lit(None).cast("double"), F.lit(None).cast("double")
    for i, (weight, shift) in enumerate(shifts):
        pd_12m = 1 / (1 + F.exp(-(odds + F.lit(shift))))
        p = F.when(F.col("ifrs9_stage") == 1, pd_12m).when(F.col("ifrs9_stage") == 2, risk.lifetime_pd(pd_12m)).otherwise(F.lit(1.0))
        forward = F.lit(weight) * pd_12m + (forward if i else F.lit(0.0))
        ecl = F.lit(weight) * p * F.col("loss_amount").cast("double") + (ecl if i else F.lit(0.0))
    return provisioned.select("loan_id", "ifrs9_stage", forward.alias("pd_12m_forward"), ecl.alias("ecl_forward"))


def loss_runoff(provisioned: DataFrame, as_of: dt.date, haircut=risk.DEFAULT_HAIRCUT, months_if_overdue: int = 36) -> DataFrame:
    """Exposure and expected losses of the performing book in every month until its last loan is repaid.

    ``provisioned`` also needs ``origination_date``, ``term_months`` and ``interest_rate_pct``. A loan is repaid in
    equal monthly instalments over its remaining term (``months_if_overdue`` if that has passed) and survives each
    month with its 12-month PD. Each loan's months are summed where they are made, so only totals are shuffled.
    """
    ended = F.year("origination_date") * 12 + F.month("origination_date") + F.col("term_months") - (as_of.year * 12 + as_of.month)
    performing = provisioned.filter(
        F.col("ifrs9_stage").isin(1, 2) & (F.col("ead") > 0) & F.col("collateral_value").isNotNull()
        & F.col("interest_rate_pct").isNotNull() & F.col("pd_12m").isNotNull()
    )
    loans = performing.select(
        "ifrs9_stage", F.col("ead").cast("double").alias("ead"), F.col("collateral_value").cast("double").alias("collateral_value"),
        (1 - F.least(F.greatest(F.col("pd_12m").cast("double"), F.lit(0.0)), F.lit(1.0))).alias("survival"),
        (F.col("interest_rate_pct").cast("double") / 12).alias("r"), F.when(ended < 1, F.lit(months_if_overdue)).otherwise(ended).alias("n"),
    )
    monthly = loans.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n"))))
    left, growth = F.col("n") - F.col("k") + 1, F.log1p("r")
    # present value of the instalments left, as a share of that of all
    share = F.when(F.col("r") == 0, left / F.col("n")).otherwise(F.expm1(-left * growth) / F.expm1(-F.col("n") * growth))
    monthly = monthly.withColumn("owed", F.col("ead") * share)
    before, after = (F.pow("survival", (F.col("k") - i) / 12) for i in (1, 0))
    loss = (before - after) * risk.loss_amount("owed", "collateral_value", haircut).cast("double")
    totals = monthly.select("ifrs9_stage", "k", (F.col("owed") * before).alias("exposure"), loss.alias("loss"), "r").groupBy("k", "ifrs9_stage").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("exposure").alias("exposure"), F.sum("loss").alias("expected_loss"),
        F.sum(F.col("loss") / F.pow(1 + F.col("r"), F.col("k"))).alias("discounted_loss"),
    )
    month_end = F.last_day(F.add_months(F.trunc(F.lit(as_of), "month"), F.col("k")))
    return totals.select(month_end.alias("month_end"), "ifrs9_stage", "loans", "exposure", "expected_loss", "discounted_loss")
