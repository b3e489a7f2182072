"""Joining a fact table to a dimension when a few keys hold a large share of the facts.

A key that holds a third of the loans puts a third of the join into one task
of a shuffle join. Adaptive execution splits such a partition at run time;
this operator does the same split explicitly, which also works when adaptive
skew handling is switched off or its thresholds are not reached.

Hot keys are the keys holding at least ``min_share`` of the fact rows, found
with one aggregate over the key column (partial aggregation, one row per key
and task). There are at most ``1 / min_share`` of them, so their list and
their dimension rows (one per key, the dimension being unique on the key)
have a proven size bound and are broadcast. Facts with a hot key join by
broadcast; all other facts take the ordinary shuffle join, which no longer
carries the hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETTING = "loanrisk.hotKeyShare"


def hot_keys(facts: DataFrame, key: str, min_share: float) -> list:
    """Keys holding at least ``min_share`` of the rows (at most ``1 / min_share`` keys)."""
    total = facts.agg(F.count(F.lit(1))).scalar()
    counts = facts.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [r[key] for r in counts.filter(F.col("n") >= F.lit(min_share) * total).select(key).collect()]


def join_splitting_hot_keys(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                            min_share: float | None = None) -> DataFrame:
    """``facts.join(dim, key, how)`` with hot keys joined by broadcast.

    ``dim`` must hold at most one row per key. ``how`` is ``inner`` or
    ``left``. Without ``min_share`` the session setting ``loanrisk.hotKeyShare``
    is used; when neither is set this is the plain join (adaptive execution
    then handles skew).
    """
    if min_share is None:
        setting = facts.sparkSession.conf.get(SETTING, None)
        min_share = float(setting) if setting else None
    if not min_share:
        return facts.join(dim, key, how)
    keys = hot_keys(facts, key, min_share)
    if not keys:
        return facts.join(dim, key, how)
    is_hot = F.col(key).isin(keys)
    hot = facts.filter(is_hot).join(F.broadcast(dim.filter(is_hot)), key, how)
    cold = facts.filter(~is_hot | F.col(key).isNull()).join(dim, key, how)
    return hot.unionByName(cold)
