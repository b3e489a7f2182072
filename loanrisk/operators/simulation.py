"""Simulated one-year credit losses of a portfolio whose defaults are correlated.

Every borrower draws from a random stream of its own, seeded by its code, and
losses are summed as integers, so the result depends on the seed alone and not
on how the borrowers are partitioned. A task adds up the losses of its
borrowers per simulated year; only these totals are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Losses are exact to a hundredth of a cent.
UNITS = 10_000
# Bounds that keep a default neither impossible nor certain.
PD_BOUNDS = (0.0001, 0.9999)


def bounded_pd(pd_12m) -> F.Column:
    return F.least(F.greatest(F.col(pd_12m).cast("double"), F.lit(PD_BOUNDS[0])), F.lit(PD_BOUNDS[1]))


def borrower_losses(provisioned: DataFrame) -> DataFrame:
    """Per exact borrower code with performing loans: default probability and loss, in ``UNITS``, if it defaults."""
    performing = provisioned.filter(F.col("ifrs9_stage").isin(1, 2) & F.col("pd_12m").isNotNull() & F.col("loss_amount").isNotNull())
    units = F.sum((F.col("loss_amount") * UNITS).cast("decimal(38,0)")).cast("long")
    return performing.groupBy("borrower_code").agg(F.max(bounded_pd("pd_12m")).alias("p"), units.alias("loss"))


def simulate_years(borrowers: DataFrame, years: int = 10_000, correlation: float = 0.15, seed: int = 42) -> DataFrame:
    """``year`` and total ``loss`` in ``UNITS`` of every simulated year.

    In each year a borrower defaults if ``sqrt(R) * Z + sqrt(1 - R) * E`` is below the standard normal quantile
    of its PD; Z is drawn per year and E per borrower and year.
    """

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = np.random.Generator(np.random.Philox(key=[seed, 0])).standard_normal(years)
        shared = math.sqrt(correlation / (1 - correlation)) * common
        losses = np.zeros(years, np.int64)
        for batch in batches:
            for stream, p, loss in zip(batch["stream"].to_numpy(np.uint64), batch["p"], batch["loss"]):
                own = np.random.Generator(np.random.Philox(key=np.array([seed, stream], np.uint64), counter=1)).standard_normal(years)
                losses[own + shared < NormalDist().inv_cdf(p) / math.sqrt(1 - correlation)] += loss
        yield pd.DataFrame({"year": np.arange(years), "loss": losses})

    drawn = borrowers.select(F.xxhash64("borrower_code").alias("stream"), "p", "loss").mapInPandas(totals, "year long, loss long")
    every = borrowers.sparkSession.range(years).select(F.col("id").alias("year"), F.lit(0).cast("long").alias("loss"))
    return every.union(drawn).groupBy("year").agg(F.sum(F.col("loss").cast("decimal(38,0)")).alias("loss"))


def loss_measures(years: DataFrame, borrowers: DataFrame, confidences=(0.9, 0.99, 0.999)) -> DataFrame:
    """Per confidence: expected loss, loss quantile (value at risk) and mean of the losses not below it.

    The losses of all years, a number set by the caller, are sorted as one array.
    """
    expected = borrowers.agg(F.sum(F.col("p").cast("decimal(8,6)") * F.col("loss"))).scalar()
    ordered = years.agg(F.sort_array(F.collect_list("loss")).alias("losses"))
    each = ordered.select("losses", F.explode(F.array(*[F.lit(float(c)) for c in confidences])).alias("confidence"))
    # the tiny deduction keeps 0.9 * 10 from being rounded up to rank 10
    rank = F.greatest(F.ceil(F.col("confidence") * F.size("losses") - 1e-9), F.lit(1)).cast("int")
    each = each.withColumn("quantile", F.element_at("losses", rank))
    worst = F.filter("losses", lambda x: x >= F.col("quantile"))
    total = F.aggregate(worst, F.lit(0).cast("decimal(38,0)"), lambda s, x: (s + x).cast("decimal(38,0)"))
    return each.select(
        "confidence", (F.coalesce(expected, F.lit(0)).cast("double") / UNITS).alias("expected_loss"),
        (F.col("quantile").cast("double") / UNITS).alias("value_at_risk"),
        (total.cast("double") / F.size(worst) / UNITS).alias("expected_shortfall"),
    )
