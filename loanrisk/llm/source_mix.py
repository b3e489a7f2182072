"""Mix sources to target weights by choosing whole documents that fill each source's budget.

Documents are counted by exact length. A bounded knapsack over these counts
says how many documents of each length to take, and a seeded draw says which.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm import texts

WEIGHTS = (5.0, 2.0, 1.0)
#: The knapsack fills what is left below this many words; a seeded pass over the lengths takes the rest.
KNAPSACK_WORDS = 1 << 16


def n_words(text: Column) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> list[float]:
    """Targets by repeating weights that add up to ``share`` of all sizes, none above ``most`` times its size."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weight[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def fill(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many of the ``counts`` documents of each size to take so that their words come to ``budget`` or just below."""
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.minimum(np.floor(counts * (budget / total)).astype(np.int64), counts)
    left = budget - int((sizes * taken).sum())
    for i in np.random.default_rng(seed).permutation(len(sizes)):
        if left > KNAPSACK_WORDS and 0 < sizes[i] <= left and taken[i] < counts[i]:
            taken[i] += 1
            left -= int(sizes[i])
    packs = []  # (length, documents): powers of two, so that every count up to the rest can be made
    for i in np.flatnonzero((sizes > 0) & (sizes <= left) & (taken < counts)):
        rest, pack = min(int(counts[i] - taken[i]), left // int(sizes[i])), 1
        while rest:
            packs.append((i, min(pack, rest)))
            rest -= packs[-1][1]
            pack *= 2
    reached, before = 1, []  # bit w is set if some choice has w words
    for i, pack in packs:
        if reached >> left & 1:
            break
        before.append(reached)
        reached |= reached << (int(sizes[i]) * pack) & ((1 << left + 1) - 1)
    words = reached.bit_length() - 1
    for (i, pack), earlier in reversed(list(zip(packs, before))):
        if not earlier >> words & 1:
            taken[i] += pack
            words -= int(sizes[i]) * pack
    return taken


def _kth_draws(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``k``-th smallest ``draw`` of each (source, size) in ``wanted``.

    Counts over 1,024 ranges of draws find the range it lies in, and only that range is put in order.
    """
    key = ["source", "size"]
    rows = rows.withColumn("part", F.shiftright("draw", 54))
    parts = rows.groupBy(*key, "part").agg(F.count("*").alias("here"))
    upto = F.sum("here").over(Window.partitionBy(*key).orderBy("part"))
    parts = parts.withColumn("upto", upto).join(wanted, key)
    edge = parts.where("upto >= k and upto - here < k").select(*key, "part", (F.col("k") - F.col("upto") + F.col("here")).alias("nth"))
    order = F.row_number().over(Window.partitionBy(*key, "part").orderBy("draw"))
    return rows.join(edge, [*key, "part"]).withColumn("order", order).where("order = nth").select(*key, F.col("draw").alias("last_draw"))


def mix_plan(rows: DataFrame, seed: int = 42) -> DataFrame:
    """What the mix takes of each (``source``, ``size``), from rows with ``source``, ``size`` and ``draw``.

    Columns: ``source``, ``size``, ``source_size``, ``target``, ``copies`` (of every document) and ``last_draw``
    (one more copy of documents up to this draw). One row per source passes the driver.
    """
    spark = rows.sparkSession
    totals = rows.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    targets = [(r.source, r["size"], t) for r, t in zip(totals, share_out([r["size"] for r in totals]))]
    targets = spark.createDataFrame(targets, "source string, source_size long, target double")
    lengths = rows.groupBy("source", "size").agg(F.count("*").alias("n")).alias("l")
    lengths = lengths.join(targets.alias("t"), F.col("l.source").eqNullSafe(F.col("t.source"))).select("l.*", "source_size", "target")

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        whole, target = int(lengths.source_size.iloc[0]), float(lengths.target.iloc[0])
        copies = int(target // whole) if whole else 0
        taken = fill(lengths["size"].to_numpy(), lengths.n.to_numpy(), round(target - copies * whole), seed)
        return lengths.assign(copies=copies, k=taken)

    schema = "source string, size long, n long, source_size long, target double, copies int, k long"
    plan = texts.stored(lengths.groupBy("source").applyInPandas(choose, schema), "mix_lengths")
    # a null source must find its rows again
    named = lambda df: df.withColumn("source", F.to_json(F.struct("source")))
    part = _kth_draws(named(rows), named(plan.where("0 < k and k < n")).select("source", "size", "k")).alias("d")
    joined = plan.alias("p").join(part, (F.to_json(F.struct("p.source")) == F.col("d.source")) & (F.col("p.size") == F.col("d.size")), "left")
    last = F.when(F.col("k") == F.col("n"), F.lit(2**63 - 1)).otherwise(F.col("last_draw"))
    return joined.select("p.source", "p.size", "source_size", "target", "copies", last.alias("last_draw"))


def with_copies(docs: DataFrame, id_col: str = "doc_id", source: str = "source", text: str = "text", seed: int = 42) -> DataFrame:
    """Documents with a column ``mix`` (replacing one of that name): ``size``, ``source_size``, ``target``, ``copies``.

    Sources in code point order, null last, weigh 5, 2, 1, repeating, and share 150 % of all words; no document is
    taken more than twice. ``copies`` says how often the mix takes it. A rerun draws the same documents; rows with
    the same id and length are drawn together. Null and empty texts have size 0.
    """
    draw = F.xxhash64(F.col(id_col), F.lit(seed))
    docs = docs.withColumn("mix", F.struct(F.col(source).cast("string").alias("source"), n_words(F.col(text)).alias("size"), draw.alias("draw")))
    plan = texts.stored(mix_plan(texts.stored(docs.select("mix.*"), "mix_sizes"), seed), "mix_plan").alias("plan")
    joined = docs.alias("docs").join(plan, F.col("mix.source").eqNullSafe(F.col("plan.source")) & (F.col("mix.size") == F.col("plan.size")), "left")
    extra = F.coalesce(F.col("mix.draw") <= F.col("plan.last_draw"), F.lit(False)).cast("int")
    mix = F.struct("mix.size", "plan.source_size", "plan.target", (F.col("plan.copies") + extra).alias("copies"))
    return joined.select(*(F.col(f"docs.`{c}`") for c in docs.columns if c != "mix"), mix.alias("mix"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken."""
    times = F.explode(F.sequence(F.lit(1), F.col("mix.copies")))
    return with_copies(docs, **options).where("mix.copies > 0").select(*(F.col(f"`{c}`") for c in docs.columns), times.alias("copy")).drop("copy")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    docs = texts.read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return with_copies(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )
