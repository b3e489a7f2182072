"""Break-even interest rates of loans that are repaid in equal monthly instalments."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loanrisk.functions import risk
from loanrisk.operators.simulation import bounded_pd

STEPS_PER_UNIT = 10_000
# A rate of 2^19 steps (52 a year) repays any loan whose PD is at most 0.9999.
HALVINGS = 19
CELLS = 1 << 20


def loan_value(rate: np.ndarray, amount: np.ndarray, months: int, collateral: np.ndarray, survival: np.ndarray, funding: float) -> np.ndarray:
    """Present value of what a loan at yearly ``rate`` pays back, on expectation.

    ``survival`` is the share that survives a year, ``collateral`` what its sale brings. A loan that defaults
    before an instalment brings the principal still owed less the loss given default.
    """
    k = np.arange(1, months + 1)
    growth = np.log1p(rate / 12)[:, None]
    with np.errstate(invalid="ignore", divide="ignore"):
        share = np.where(growth > 0, np.expm1(-(months - k + 1) * growth) / np.expm1(-months * growth), (months - k + 1) / months)
        instalment = np.where(rate > 0, amount * rate / 12 / -np.expm1(-months * growth[:, 0]), amount / months)
    owed = amount[:, None] * share
    floor, cap = float(risk.LGD_FLOOR), float(risk.LGD_CAP)
    loss = np.minimum(np.maximum(owed - collateral[:, None], floor * owed), cap * owed)
    alive, before = survival[:, None] ** (k / 12), survival[:, None] ** ((k - 1) / 12)
    return ((alive * instalment[:, None] + (before - alive) * (owed - loss)) / (1 + funding / 12) ** k).sum(axis=1)


def _smallest_rates(amount: np.ndarray, months: int, collateral: np.ndarray, survival: np.ndarray, funding: float) -> np.ndarray:
    """Smallest rate, in steps, at which each loan is worth its amount; the value never falls as the rate rises."""
    low, high = np.full(len(amount), -1), np.full(len(amount), 1 << HALVINGS)
    while (high - low > 1).any():
        middle = (low + high) // 2
        enough = loan_value(middle / STEPS_PER_UNIT, amount, months, collateral, survival, funding) >= amount
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)
    return high


@F.pandas_udf(LongType())
def _break_even_steps(amount: pd.Series, months: pd.Series, collateral: pd.Series, survival: pd.Series, funding: pd.Series) -> pd.Series:
    steps = np.zeros(len(amount), np.int64)
    values = [s.to_numpy(float) for s in (amount, collateral, survival)]
    for n in months.unique():
        rows = np.flatnonzero(months == n)
        for part in np.array_split(rows, -(-len(rows) * int(n) // CELLS)):
            if len(part):
                a, c, s = (v[part] for v in values)
                steps[part] = _smallest_rates(a, int(n), c, s, float(funding.iloc[0]))
    return pd.Series(steps)


def price_loans(loans: DataFrame, funding_rate: F.Column, haircut=risk.DEFAULT_HAIRCUT) -> DataFrame:
    """Break-even rate of each loan, and whether its own rate is lower.

    ``loans`` needs ``loan_code``, ``loan_amount``, ``term_months``, ``collateral_value``, ``interest_rate_pct`` and
    ``pd_12m``. Loans without a PD, a positive amount or a term of a month are left out.
    """
    priced = loans.filter(F.col("pd_12m").isNotNull() & (F.col("loan_amount") > 0) & (F.col("term_months") >= 1))
    steps = _break_even_steps(
        F.col("loan_amount").cast("double"), "term_months", F.col("collateral_value").cast("double") * (1 - float(haircut)),
        1 - bounded_pd("pd_12m"), funding_rate,
    )
    rate = (F.col("steps").cast("decimal(10,0)") / STEPS_PER_UNIT).cast("decimal(10,4)")
    return priced.withColumn("steps", steps).select("loan_code", "interest_rate_pct", rate.alias("break_even_rate")).withColumn(
        "underpriced", F.col("interest_rate_pct") < F.col("break_even_rate")
    )
