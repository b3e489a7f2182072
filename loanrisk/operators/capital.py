"""Regulatory capital of retail loans under the Basel internal-ratings approach."""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# The rules of the class "other retail".
PD_FLOOR = 0.0005
CORRELATIONS = (0.03, 0.16)
CORRELATION_DECAY = 35.0
CONFIDENCE = 0.999
ASSETS_PER_CAPITAL = 12.5


def capital_per_loss(pd_12m: float) -> float:
    """Share of the loss at default to hold as capital: the default rate of a 1-in-1000 year beyond the expected one."""
    p = min(max(pd_12m, PD_FLOOR), 1.0)
    if p == 1.0:
        return 0.0
    normal = NormalDist()
    low, high = CORRELATIONS
    weight = math.expm1(-CORRELATION_DECAY * p) / math.expm1(-CORRELATION_DECAY)
    correlation = low * weight + high * (1 - weight)
    stressed = (normal.inv_cdf(p) + math.sqrt(correlation) * normal.inv_cdf(CONFIDENCE)) / math.sqrt(1 - correlation)
    return normal.cdf(stressed) - p


@F.pandas_udf(DoubleType())
def _capital_rate(pd_12m: pd.Series) -> pd.Series:
    # stored PDs have six decimals, so a batch repeats many of them
    return pd_12m.map({p: capital_per_loss(p) for p in pd_12m.dropna().unique()}).astype(float)


def regulatory_capital(provisioned: DataFrame) -> DataFrame:
    """Capital, risk-weighted assets and expected loss of every provisioned loan beside its provision, unrounded.

    A defaulted loan (stage 3) needs no capital, as its whole loss is expected. All three are NULL for a loan
    without a known loss, or, outside stage 3, without a PD.
    """
    loss, defaulted = F.col("loss_amount").cast("double"), F.col("ifrs9_stage") == 3
    p = F.when(F.col("pd_12m").isNotNull(), F.least(F.greatest(F.col("pd_12m").cast("double"), F.lit(PD_FLOOR)), F.lit(1.0)))
    rated = provisioned.withColumn("rate", _capital_rate(F.col("pd_12m").cast("double")))
    capital = loss * F.when(defaulted, F.lit(0.0)).otherwise(F.col("rate"))
    return rated.select(
        "loan_id", "ifrs9_stage", capital.alias("capital"), (capital * ASSETS_PER_CAPITAL).alias("risk_weighted_assets"),
        (loss * F.when(defaulted, F.lit(1.0)).otherwise(p)).alias("expected_loss"), "ecl_amount",
    )
