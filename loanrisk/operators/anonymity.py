"""Groups of borrowers that what outsiders may know cannot tell apart.

Outsiders may know a borrower's employment status, age and income. Borrowers
of one status are cut again and again, between two ages or two incomes, as
long as both parts keep enough borrowers. Equal borrowers are counted first,
so a value that most of them share is one row. Large groups are cut by
aggregates at their medians; each one that is small enough is finished in one
task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.sources import storage

#: Stands for an unknown age or income, which counts as the lowest.
UNKNOWN = -(1 << 60)
OTHER = "Other"


def _common_statuses(borrowers: DataFrame, least: int) -> DataFrame:
    """``borrowers`` with rare statuses as ``Other``, and ``released``: whether enough borrowers hold the resulting status."""
    statuses = borrowers.groupBy(F.col("employment_status").alias("held")).agg(F.count(F.lit(1)).alias("n"))
    rare = (F.col("n") < least) | F.col("held").eqNullSafe(OTHER)
    others = F.coalesce(statuses.filter(rare).agg(F.sum("n")).scalar(), F.lit(0))
    statuses = statuses.select("held", F.when(rare, OTHER).otherwise(F.col("held")).alias("status"), (~rare | (others >= least)).alias("released"))
    return borrowers.join(statuses, F.col("employment_status").eqNullSafe(F.col("held"))).drop("held")


def _cut_large_groups(points: DataFrame, most: int, output_dir: str) -> DataFrame:
    """``points`` with ``part``, a number of groups per status of at most ``most`` points each.

    Points differ in age or income, so one of the two medians always leaves a good share of them on both sides.
    """
    points, done, step = points.withColumn("part", F.lit("")), [], 0
    while True:
        points = storage.write_parquet(points, f"{output_dir}/points_{step}")
        middle = [F.percentile_approx(c, 0.5).alias(f"middle_{c}") for c in ("age", "income")]
        sizes = points.groupBy("status", "part").agg(F.count(F.lit(1)).alias("points"), *middle)
        sizes = storage.write_parquet(sizes, f"{output_dir}/sizes_{step}")
        same = F.col("p.status").eqNullSafe(F.col("s.status")) & (F.col("p.part") == F.col("s.part"))
        joined = points.alias("p").join(sizes.alias("s"), same).select("p.*", "points", "middle_age", "middle_income")
        done.append(joined.filter(F.col("points") <= most).select(*points.columns))
        if sizes.filter(F.col("points") > most).isEmpty():
            return _union(done)
        large = joined.filter(F.col("points") > most)
        lower = [F.col("age") < F.col("middle_age"), F.col("age") <= F.col("middle_age"),
                 F.col("income") < F.col("middle_income"), F.col("income") <= F.col("middle_income")]
        smaller = [F.struct(F.least(F.count_if(side), F.count_if(~side)).alias("points"), F.lit(i).alias("cut")) for i, side in enumerate(lower)]
        cuts = large.groupBy("status", "part").agg(F.greatest(*smaller).getField("cut").alias("cut"))
        same = F.col("p.status").eqNullSafe(F.col("c.status")) & (F.col("p.part") == F.col("c.part"))
        side = F.element_at(F.array(*lower), F.col("cut") + 1)
        cut = large.alias("p").join(cuts.alias("c"), same).select("p.*", "cut")
        points = cut.withColumn("part", F.concat("part", F.when(side, "0").otherwise("1"))).select(*points.columns)
        step += 1


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def smallest_groups(values: np.ndarray, counts: np.ndarray, least: int) -> list[np.ndarray]:
    """Row numbers of each group when no further cut leaves ``least`` on both sides; ``values`` has a column per attribute."""
    groups, open_groups = [], [np.arange(len(values))]
    while open_groups:
        rows = open_groups.pop()
        best, halves = least - 1, None
        for column in values.T:
            ordered = rows[np.argsort(column[rows], kind="stable")]
            below = np.cumsum(counts[ordered])
            between = np.flatnonzero(np.diff(column[ordered]))
            smaller = np.minimum(below[between], below[-1] - below[between])
            if len(between) and smaller.max() > best:
                best, at = smaller.max(), between[smaller.argmax()] + 1
                halves = [ordered[:at], ordered[at:]]
        if halves:
            open_groups += halves
        else:
            groups.append(rows)
    return groups


def _known(value: str) -> Column:
    return F.when(F.col(value) != UNKNOWN, F.col(value))


def anonymous_borrowers(borrowers: DataFrame, output_dir: str, least: int = 10, most: int = 20_000) -> DataFrame:
    """Each borrower's status and the age and income range of its group of ``least`` borrowers or more.

    Statuses that fewer hold become ``Other``; if that has too few as well, its borrowers are not released and have
    nulls. An unknown age or income counts as the lowest, so a range with one starts at null. Up to ``most`` different
    pairs of age and income (at least 100) are grouped in one task. Steps are stored under ``output_dir``.
    """
    if most < 100 or most < 10 * least:
        raise ValueError("groups cut by their medians must be large enough to leave both parts enough borrowers")
    known = _common_statuses(borrowers.select("borrower_id", "employment_status", "age", "annual_income"), least).select(
        "borrower_id", "released", "status", F.coalesce(F.col("age").cast("long"), F.lit(UNKNOWN)).alias("age"),
        F.coalesce((F.col("annual_income") * 100).cast("long"), F.lit(UNKNOWN)).alias("income"),
    )
    known = storage.write_parquet(known, f"{output_dir}/known")
    points = known.filter("released").groupBy("status", "age", "income").agg(F.count(F.lit(1)).alias("n"))

    def grouped(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows[["age", "income"]].to_numpy()
        ranges = np.empty((len(rows), 4), np.int64)
        for group in smallest_groups(values, rows["n"].to_numpy(), least):
            ranges[group] = np.stack([values[group].min(axis=0), values[group].max(axis=0)], axis=1).ravel()
        return rows[["status", "age", "income"]].assign(**dict(zip(("age_from", "age_to", "income_from", "income_to"), ranges.T)))

    groups = _cut_large_groups(points, most, output_dir).groupBy("status", "part").applyInPandas(
        grouped, "status string, age long, income long, age_from long, age_to long, income_from long, income_to long"
    )
    same = F.col("k.status").eqNullSafe(F.col("g.status")) & (F.col("k.age") == F.col("g.age")) & (F.col("k.income") == F.col("g.income"))
    return known.alias("k").join(groups.alias("g"), same & F.col("k.released"), "left").select(
        "borrower_id", "released", F.when(F.col("released"), F.col("k.status")).alias("employment_status"),
        *(_known(c).cast("int").alias(c) for c in ("age_from", "age_to")),
        *((_known(c).cast("decimal(14,0)") / 100).cast("decimal(12,2)").alias(c) for c in ("income_from", "income_to")),
    )
