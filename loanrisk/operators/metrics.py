"""Rank-quality metrics of PD scores: AUC, Gini and Kolmogorov-Smirnov.

Rows are first grouped by score, so ties cost nothing and the ranking runs
over distinct scores only. The exact metrics need running totals of good and
bad counts in score order (``ordering.with_running_totals``, range
partitioned). The approximate metrics use a histogram over at most ``bins``
quantile ranges, whose size is fixed in advance.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.operators.ordering import with_running_totals

METRIC_COLUMNS = ["n_rows", "n_bad", "auc", "gini", "ks"]


def _labelled(rows: DataFrame, score: str, label: str) -> DataFrame:
    return rows.filter(F.col(score).isNotNull() & F.col(label).isin(0, 1))


def _counts_by(rows: DataFrame, key, label: str) -> DataFrame:
    return rows.groupBy(key.alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("bad"),
        F.count_if(F.col(label) == 0).alias("good"),
    )


def _summarise(cum: DataFrame) -> DataFrame:
    """One metrics row from per-score rows with ``good, bad, cum_good, cum_bad``."""
    g_total = cum.agg(F.sum("good")).scalar()
    b_total = cum.agg(F.sum("bad")).scalar()
    g, b = g_total.cast("double"), b_total.cast("double")
    below = (F.col("cum_good") - F.col("good")).cast("double")
    summary = cum.agg(
        F.sum("good").alias("G"),
        F.sum("bad").alias("B"),
        # a bad row outranks every good row scored lower; a tie counts one half
        F.sum(F.col("bad").cast("double") * (below + F.col("good").cast("double") / 2.0)).alias("wins"),
        F.max(F.abs(F.try_divide(F.col("cum_bad").cast("double"), b) - F.try_divide(F.col("cum_good").cast("double"), g))).alias("ks_raw"),
    )
    valid = (F.col("G") > 0) & (F.col("B") > 0)
    auc = F.when(valid, F.try_divide(F.col("wins"), F.col("G").cast("double") * F.col("B").cast("double")))
    return summary.select(
        (F.coalesce(F.col("G"), F.lit(0)) + F.coalesce(F.col("B"), F.lit(0))).cast("long").alias("n_rows"),
        F.coalesce(F.col("B"), F.lit(0)).cast("long").alias("n_bad"),
        auc.alias("auc"),
        (F.lit(2.0) * auc - F.lit(1.0)).alias("gini"),
        F.when(valid, F.col("ks_raw")).alias("ks"),
    )


def rank_metrics(rows: DataFrame, score: str = "pd_12m", label: str = "is_defaulted") -> DataFrame:
    """Exact AUC, Gini and KS of ``score`` against ``label`` (1 bad, 0 good); one row.

    All three are NULL when a class is empty. The result does not depend on
    row order or partitioning.
    """
    counts = _counts_by(_labelled(rows, score, label), F.col(score), label)
    return _summarise(with_running_totals(counts, "score", ["good", "bad"]))


def approx_rank_metrics(
    rows: DataFrame, score: str = "pd_12m", label: str = "is_defaulted", bins: int = 1000, accuracy: int = 10000
) -> DataFrame:
    """AUC, Gini and KS from a histogram of at most about ``2 * bins`` score ranges.

    Range edges are approximate quantiles, so each range holds about
    ``1 / bins`` of the rows; a score value at an edge gets a range of its own,
    so a heavily tied score never merges with its neighbours. Rows sharing a
    range count as tied, which bounds the AUC error by about ``1 / (2 * bins)``
    and the KS error by about ``1 / bins``.
    """
    labelled = _labelled(rows, score, label).withColumn("_score", F.col(score).cast("double"))
    probs = [i / bins for i in range(1, bins)]
    edges = labelled.agg(F.percentile_approx("_score", probs, accuracy).alias("e")).first()["e"] or []
    points = sorted({e for e in edges} | {math.nextafter(e, math.inf) for e in edges})
    splits = [-math.inf, *(points or [0.0]), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="_score", outputCol="_bin", handleInvalid="keep").transform(labelled)
    hist = _counts_by(bucketed, F.col("_bin"), label)
    # the histogram has at most len(splits) rows, so one ordered window is bounded
    upto = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum_good", F.sum("good").over(upto)).withColumn("cum_bad", F.sum("bad").over(upto))
    return _summarise(cum)
