"""The logistic PD model as a points scorecard, and a loan's score as points per risk driver."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.models import default_probability


def _point_terms(model: LogisticRegressionModel, features: list[str], target_score: float, target_odds: float, pts_double: float):
    """Points that every feature starts from, and points per unit of WoE of each feature."""
    factor = pts_double / math.log(2.0)
    base = (target_score - factor * math.log(target_odds) - factor * float(model.intercept)) / len(features)
    return base, {f: -factor * float(w) for f, w in zip(features, model.coefficients.toArray())}


def points_scorecard(bins: DataFrame, model: LogisticRegressionModel, features: list[str], target_score: float = 600,
                     target_odds: float = 50, pts_double: float = 20) -> DataFrame:
    """The fitted bins of the model's features, each with its points."""
    base, slopes = _point_terms(model, features, target_score, target_odds, pts_double)
    slope = F.create_map(*[F.lit(x) for f, s in slopes.items() for x in (f.removesuffix("_woe"), s)])[F.col("feature")]
    return bins.filter(slope.isNotNull()).withColumn("points", F.lit(base) + slope * F.col("woe"))


def explain_scores(model: LogisticRegressionModel, woe_rows: DataFrame, features: list[str], target_score: float = 600,
                   target_odds: float = 50, pts_double: float = 20) -> DataFrame:
    """One row per loan and feature: its points, the points lost against the best loan, and their rank.

    A loan's points add up to its score before bounds and truncation. Ranks are
    found within the loan's own row, so nothing is shuffled.
    """
    base, slopes = _point_terms(model, features, target_score, target_odds, pts_double)
    points = {f: F.lit(base) + F.lit(s) * F.col(f) for f, s in slopes.items()}
    # one row with the most points of each feature
    best = woe_rows.agg(*[F.max(p).alias(f) for f, p in points.items()]).first()
    reasons = F.array(*[
        F.struct(
            (p - F.lit(best[f])).alias("order"), F.lit(f.removesuffix("_woe")).alias("feature"), F.col(f).alias("woe"),
            p.alias("points"), (F.lit(best[f]) - p).alias("points_lost"),
        ) for f, p in points.items()
    ])
    scored = default_probability(model, woe_rows, features)
    ranked = scored.select("loan_id", F.col("probability_of_default").alias("pd_12m"), F.posexplode(F.sort_array(reasons)).alias("at", "reason"))
    return ranked.select(
        "loan_id", "reason.feature", "reason.woe", "reason.points", "reason.points_lost", (F.col("at") + 1).alias("reason_rank"), "pd_12m"
    )
