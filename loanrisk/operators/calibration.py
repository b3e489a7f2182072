"""A calibration curve from stored PDs to the default rates observed at them.

The curve is the non-decreasing step function that fits the observed defaults
best (isotonic regression), drawn as straight lines between neighbouring PDs.
Loans are first counted per PD, so the fit pools distinct PDs, not loans.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_curve(rows: DataFrame, score: str = "pd_12m", label: str = "is_defaulted") -> IsotonicRegressionModel | None:
    """Fit default rates by ``score`` on rows with a score and a label of 0 or 1; None if there are none."""
    rates = rows.filter(F.col(score).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(score).cast("double").alias("score")).agg(
        F.avg(F.col(label).cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("loans")
    )
    if rates.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="loans", isotonic=True).fit(rates)


def apply_curve(model: IsotonicRegressionModel | None, rows: DataFrame, score: str = "pd_12m", name: str = "pd_calibrated") -> DataFrame:
    """``rows`` plus the calibrated score; NULL for a NULL score, and everywhere without a curve."""
    if model is None:
        return rows.withColumn(name, F.lit(None).cast("double"))
    known = F.coalesce(F.col(score).cast("double"), F.lit(0.0))
    applied = model.copy({model.featuresCol: "_score", model.predictionCol: "_rate"}).transform(rows.withColumn("_score", known))
    return applied.withColumn(name, F.when(F.col(score).isNotNull(), F.col("_rate"))).drop("_score", "_rate")
