"""How defaults respond to the economy: a logistic regression beside the PDs that are already known."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.simulation import bounded_pd

INDICATORS = ["gdp_growth_pct", "unemployment_rate_pct", "ecb_refi_rate_pct"]


def year_after(macro: DataFrame) -> DataFrame:
    """Per calendar ``month``, each indicator's mean over the twelve months that follow it, in percent."""
    month = F.explode(F.transform(F.sequence(F.lit(1), F.lit(12)), lambda k: F.add_months(F.trunc("record_date", "month"), -k)))
    means = [(F.avg(F.col(c).cast("double")) * 100).alias(c) for c in INDICATORS]
    return macro.select(month.alias("month"), *INDICATORS).groupBy("month").agg(*means)


def observations(inputs: DataFrame, macro: DataFrame) -> DataFrame:
    """``odds`` (log-odds of the stored PD), the indicators and ``y`` of every scored loan with a known outcome."""
    q = bounded_pd("pd_12m")
    loans = inputs.filter(F.col("pd_12m").isNotNull() & F.col("is_defaulted").isin(0, 1)).select(
        F.log(q / (1 - q)).alias("odds"), F.col("is_defaulted").cast("double").alias("y"), F.trunc("origination_date", "month").alias("month")
    )
    # one row per month of the macro series, however many loans there are
    return loans.join(F.broadcast(year_after(macro).dropna()), "month").select("odds", "y", *INDICATORS)


def fit_sensitivities(rows: DataFrame, tolerance: float = 1e-10) -> tuple[np.ndarray, int] | None:
    """Coefficients of the indicators and the intercept, and the number of rows; None without both outcomes.

    Minimises ``0.5 * |w|^2`` plus the summed log loss by Newton's method. Each step is one aggregate over the rows
    and only its sums reach the driver. A step that makes things worse is halved.
    """
    x = [F.col(c) for c in INDICATORS] + [F.lit(1.0)]
    n, defaults = rows.agg(F.count(F.lit(1)), F.sum("y")).first()
    if not n or defaults in (0, n):
        return None
    penalty = np.diag([1.0] * len(INDICATORS) + [0.0])
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]

    def derivatives(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        odds = F.col("odds")
        for b, value in zip(beta, x):
            odds = odds + F.lit(float(b)) * value
        scored = rows.withColumn("z", odds).withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
        p, z = F.col("p"), F.col("z")
        loss = F.greatest(z, F.lit(0.0)) - z * F.col("y") + F.log1p(F.exp(-F.abs(z)))
        sums = scored.agg(
            F.sum(loss), *(F.sum((p - F.col("y")) * v) for v in x), *(F.sum(p * (1 - p) * x[i] * x[j]) for i, j in pairs)
        ).first()
        curvature = np.zeros((len(x), len(x)))
        for (i, j), value in zip(pairs, sums[1 + len(x) :]):
            curvature[i, j] = curvature[j, i] = value
        return sums[0] + beta @ penalty @ beta / 2, np.array(sums[1 : 1 + len(x)]) + penalty @ beta, curvature + penalty

    beta = np.zeros(len(x))
    value, slope, curvature = derivatives(beta)
    step = np.linalg.solve(curvature, slope)
    while slope @ step > tolerance and np.abs(step).max() > 1e-14:
        new_value, new_slope, new_curvature = derivatives(beta - step)
        if new_value > value + 1e-12 * abs(value):
            step = step / 2
            continue
        beta, value, slope, curvature = beta - step, new_value, new_slope, new_curvature
        step = np.linalg.solve(curvature, slope)
    return beta - step, n
