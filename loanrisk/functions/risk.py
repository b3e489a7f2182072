"""Credit-risk column expressions.

All of these are built-in Spark expressions, so they compile into whole-stage
code and run next to the scan. Money stays in decimals until the final
rounding; statistics are doubles.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanrisk.sources.schemas import MONEY, PROB, RATE

# Names of the IFRS 9 stages as the reports print them.
STAGE_NAMES = {1: "Stage 1 (Performing)", 2: "Stage 2 (SICR)", 3: "Stage 3 (Defaulted)"}

# Scorecard point bands of the score distribution report, in report order.
SCORE_BANDS = ["1. Poor (< 500)", "2. Fair (500-599)", "3. Good (600-699)", "4. Excellent (700+)"]

# Information-value strength labels and their upper limits (the last is open).
IV_STRENGTH = [
    ("Not Predictive", 0.02),
    ("Weak", 0.10),
    ("Medium", 0.30),
    ("Strong", 0.50),
    ("Suspiciously High", None),
]

# IFRS 9 staging thresholds: days past due for default and for a significant
# increase in credit risk, and the 12-month PD that also signals SICR.
DEFAULT_DPD = 90
SICR_DPD = 30
SICR_PD = Decimal("0.10")

# LGD bounds and the default collateral haircut.
LGD_FLOOR = Decimal("0.05")
LGD_CAP = Decimal("0.90")
DEFAULT_HAIRCUT = 0.20

MODEL_TYPE = "Logistic_Regression_WoE"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dec(value) -> Column:
    return F.lit(Decimal(str(value)))


def nan_to_null(c) -> Column:
    """A floating-point NaN becomes NULL; other values pass."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def default_flag(dpd="days_past_due", threshold: int = DEFAULT_DPD) -> Column:
    """1 when days past due reach the default threshold, 0 below it, NULL if unknown."""
    dpd = _col(dpd)
    return F.when(dpd >= threshold, F.lit(1)).when(dpd.isNotNull(), F.lit(0))


def exposure_at_default(balance="current_balance") -> Column:
    """EAD is the current balance, with no conversion factor or accrued interest."""
    return _col(balance)


def loss_amount(ead="ead", collateral="collateral_value", haircut=DEFAULT_HAIRCUT) -> Column:
    """Loss if the loan defaults, ``lgd * ead`` computed without a division.

    ``ead - collateral * (1 - haircut)`` bounded to [0.05 * ead, 0.90 * ead].
    A non-positive EAD loses nothing; a NULL EAD or collateral gives NULL.
    ``haircut`` may be a number or a decimal column.
    """
    ead, collateral = _col(ead), _col(collateral)
    keep = (F.lit(Decimal(1)) - _dec(haircut)) if not isinstance(haircut, Column) else (F.lit(Decimal(1)) - haircut)
    raw = ead - collateral * keep
    bounded = F.least(F.greatest(raw, ead * LGD_FLOOR), ead * LGD_CAP)
    return (
        F.when(ead.isNull() | collateral.isNull(), F.lit(None))
        .when(ead <= 0, F.lit(Decimal("0")))
        .otherwise(bounded)
    )


def loss_given_default(ead="ead", collateral="collateral_value", haircut=DEFAULT_HAIRCUT) -> Column:
    """Unrounded LGD as a double: loss / EAD, 0.05 where EAD <= 0, NULL on NULL input."""
    ead, collateral = _col(ead), _col(collateral)
    ratio = F.try_divide(loss_amount(ead, collateral, haircut), ead).cast("double")
    return (
        F.when(ead.isNull() | collateral.isNull(), F.lit(None).cast("double"))
        .when(ead <= 0, F.lit(float(LGD_FLOOR)))
        .otherwise(ratio)
    )


def stored_lgd(ead="ead", collateral="collateral_value", haircut=DEFAULT_HAIRCUT) -> Column:
    """LGD as stored: loss / EAD rounded half up to 4 decimals, decimal(6,4)."""
    ead, collateral = _col(ead), _col(collateral)
    ratio = F.round(F.try_divide(loss_amount(ead, collateral, haircut), ead), 4)
    return (
        F.when(ead.isNull() | collateral.isNull(), F.lit(None))
        .when(ead <= 0, F.lit(LGD_FLOOR))
        .otherwise(ratio)
        .cast(RATE)
    )


def ifrs9_stage(is_defaulted="is_defaulted", dpd="days_past_due", pd_12m="pd_12m") -> Column:
    """IFRS 9 stage, first match wins; a NULL input fails only its own test.

    3 if flagged defaulted or DPD >= 90; 2 if DPD >= 30 or 12-month PD >= 0.10;
    otherwise 1.
    """
    flag, dpd, pd_12m = _col(is_defaulted), _col(dpd), _col(pd_12m)
    return (
        F.when((flag == 1) | (dpd >= DEFAULT_DPD), F.lit(3))
        .when((dpd >= SICR_DPD) | (pd_12m >= F.lit(SICR_PD)), F.lit(2))
        .otherwise(F.lit(1))
    )


def stage_probability(stage="ifrs9_stage", pd_12m="pd_12m", pd_lifetime="pd_lifetime") -> Column:
    """PD applied to a stage: 12-month, lifetime, or 1 for a defaulted loan."""
    stage = _col(stage)
    return (
        F.when(stage == 1, _col(pd_12m).cast(PROB))
        .when(stage == 2, _col(pd_lifetime).cast(PROB))
        .when(stage == 3, F.lit(Decimal("1.000000")).cast(PROB))
    )


def expected_credit_loss(stage="ifrs9_stage", pd_12m="pd_12m", pd_lifetime="pd_lifetime", loss="loss_amount") -> Column:
    """ECL = stage PD * loss, exact in decimals, rounded half away from zero to cents."""
    product = stage_probability(stage, pd_12m, pd_lifetime) * _col(loss)
    return F.round(product, 2).cast(MONEY)


def lifetime_pd(pd_12m="pd_12m", years=3) -> Column:
    """Lifetime PD over ``years`` (a number or a column): 1 - (1 - PD)^years, as a double."""
    years_col = years if isinstance(years, Column) else F.lit(float(years))
    return F.lit(1.0) - F.pow(F.lit(1.0) - _col(pd_12m).cast("double"), years_col)


def scorecard_points(pd_12m="pd_12m", target_score: float = 600, target_odds: float = 50, pts_double: float = 20) -> Column:
    """Integer scorecard points from a 12-month PD.

    PD is bounded to [0.0001, 0.9999]; points are
    ``target_score + pts_double / ln 2 * ln(((1 - p) / p) / target_odds)``,
    bounded to [300, 850] and truncated toward zero. NULL PD gives NULL.
    """
    pd = _col(pd_12m).cast("double")
    p = F.least(F.greatest(pd, F.lit(0.0001)), F.lit(0.9999))
    factor = pts_double / math.log(2.0)
    score = F.lit(float(target_score)) + F.lit(factor) * F.log((F.lit(1.0) - p) / p / F.lit(float(target_odds)))
    bounded = F.least(F.greatest(score, F.lit(300.0)), F.lit(850.0))
    return F.when(pd.isNotNull(), F.floor(bounded).cast("int"))


def stage_label(stage="ifrs9_stage") -> Column:
    """Long stage name for stages 1 to 3, NULL for anything else."""
    stage = _col(stage)
    expr = None
    for number, name in STAGE_NAMES.items():
        expr = (F.when if expr is None else expr.when)(stage == number, F.lit(name))
    return expr


def short_stage_label(stage="ifrs9_stage") -> Column:
    """'Stage n' as the workbook sheets print it."""
    return F.concat(F.lit("Stage "), _col(stage).cast("string"))


def score_band(points="scorecard_points") -> Column:
    """Scorecard band; anything not below 700 or NULL is '4. Excellent (700+)'."""
    points = _col(points)
    return (
        F.when(points < 500, F.lit(SCORE_BANDS[0]))
        .when(points.between(500, 599), F.lit(SCORE_BANDS[1]))
        .when(points.between(600, 699), F.lit(SCORE_BANDS[2]))
        .otherwise(F.lit(SCORE_BANDS[3]))
    )


def iv_strength(iv="information_value") -> Column:
    """Predictive-power label of an information value; NULL stays NULL."""
    iv = _col(iv)
    expr = F.when(iv.isNull(), F.lit(None).cast("string"))
    for label, upper in IV_STRENGTH:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        elif label == "Strong":
            expr = expr.when(iv <= upper, F.lit(label))
        else:
            expr = expr.when(iv < upper, F.lit(label))
    return expr
