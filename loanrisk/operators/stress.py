"""Reverse stress test: the worsening of default probabilities at which provisions reach a given level."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions import risk
from loanrisk.operators.simulation import bounded_pd

STEPS_PER_UNIT = 10_000
# Every bounded PD is 1 in double precision when its log-odds have risen by this much.
LARGEST_STRESS = 50


def exposure_groups(provisioned: DataFrame) -> DataFrame:
    """``stage``, ``odds`` (log-odds of default), ``loss`` and ``loans`` of loans that share stage and PD.

    Stored PDs have six decimals, so there are at most a few million groups however many loans there are.
    """
    known = provisioned.filter(F.col("loss_amount").isNotNull() & ((F.col("ifrs9_stage") == 3) | F.col("pd_12m").isNotNull()))
    q = F.when(F.col("ifrs9_stage") < 3, bounded_pd("pd_12m"))
    groups = known.groupBy(F.col("ifrs9_stage").alias("stage"), q.alias("q"))
    totals = groups.agg(F.sum("loss_amount").cast("double").alias("loss"), F.count(F.lit(1)).alias("loans"))
    return totals.select("stage", F.log(F.col("q") / (1 - F.col("q"))).alias("odds"), "loss", "loans")


def totals_under_stress(groups: DataFrame, steps: list[int]) -> dict[int, tuple[float, int]]:
    """Total provision and number of stage 2 loans when the log-odds rise by each of ``steps`` / 10,000."""
    stressed = groups.withColumn("step", F.explode(F.array(*map(F.lit, steps))))
    pd_12m = 1 / (1 + F.exp(-(F.col("odds") + F.col("step") / STEPS_PER_UNIT)))
    second = (F.col("stage") == 2) | (F.col("stage") == 1) & (F.col("pd") >= float(risk.SICR_PD))
    p = F.when(F.col("stage") == 3, F.lit(1.0)).when(second, risk.lifetime_pd("pd")).otherwise(F.col("pd"))
    totals = stressed.withColumn("pd", pd_12m).groupBy("step").agg(
        F.sum(p * F.col("loss")).alias("total"), F.sum(F.when(second, F.col("loans")).otherwise(0)).alias("second")
    )
    found = {r.step: (r.total, r.second) for r in totals.collect()}  # one row per step
    return {step: found.get(step, (0.0, 0)) for step in steps}


def reverse_stress(groups: DataFrame, multiples: list[str], points: int = 80) -> DataFrame:
    """Per multiple of today's total provision, the smallest stress that reaches it.

    The total never falls as stress rises, so each pass over ``groups`` tries ``points`` values between the
    largest one known to be too small and the smallest one known to suffice.
    """
    last = LARGEST_STRESS * STEPS_PER_UNIT
    known = totals_under_stress(groups, [0, last])
    target = {m: float(m) * known[0][0] for m in multiples}

    def bracket(m: str) -> tuple[int, int]:
        enough = min(step for step, (total, _) in known.items() if total >= target[m])
        return max((step for step in known if step < enough), default=enough), enough

    reached = [m for m in multiples if known[last][0] >= target[m]]
    while True:
        tries = set()
        for low, high in map(bracket, reached):
            tries |= set(range(low, high, max(1, (high - low) // points)))
        tries -= known.keys()
        if not tries:
            break
        known |= totals_under_stress(groups, sorted(tries))
    rows = []
    for m in multiples:
        step = bracket(m)[1] if m in reached else None
        rows.append((Decimal(m), None, None, None) if step is None else (Decimal(m), Decimal(step) / STEPS_PER_UNIT, *known[step]))
    schema = "multiple decimal(4,2), stress decimal(8,4), total_ecl double, stage_2_loans bigint"
    return groups.sparkSession.createDataFrame(rows, schema)
