"""Exact similarity join of documents by the Jaccard distance of their word shingles.

Two similar sets differ in few shingles. If the range of hashes is cut into more parts than that, the sets agree in
a whole part. So all sets that share a part form a region, named by the first of them; most documents share none.
Within a region, sketches stand for the sets: they never differ more than the sets do, and their distances obey the
triangle inequality. Every set of a large region goes to the cell of its nearest pivot and, near a boundary, to those
of all pivots not much further away. Only pairs with close sketches are compared by their shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.llm import texts
from loanrisk.llm.components import connected_components
from loanrisk.sources import storage

SKETCH_BITS = 1024
#: Bits that mark the texts to compare; every task gets them all (4 MB).
MARKS = 1 << 25


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a text of fewer words is one shingle, one without words none."""
    words = texts.words(text)
    if not words:
        return np.empty(0, np.int64)
    hashed = [xxhash.xxh3_64_intdigest(b" ".join(s)) for s in zip(*(words[i:] for i in range(min(size, len(words)))))]
    return np.unique(np.array(hashed, np.uint64)).view(np.int64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _size_classes(percent: int) -> np.ndarray:
    """Rows of least size, greatest size and number of parts; both sets of a linked pair belong to some class.

    A class holds the sizes of a range and those that sets linked to them may have. It has one part more than
    such a pair has different shingles. Classes of one part are left out, since their linked sets are equal.
    """
    classes, least = [], 1
    while least < 1 << 31:
        last = least * 3 // 2
        most = 100 * last // percent
        classes.append((least, most, (last + most) * (100 - percent) // (100 + percent) + 1))
        least = last + 1
    return np.array([c for c in classes if c[2] > 1], np.int64).reshape(-1, 3)


def set_parts(shingles: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """One hash for what the set holds in each part, for every class of its size."""
    hashes, n = shingles.view(np.uint64), len(shingles)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(hashes), dtype=np.uint64)])
    found = [np.empty(0, np.uint64)]
    for least, _, parts in classes[(classes[:, 0] <= n) & (n <= classes[:, 1])]:
        number = np.arange(parts + 1, dtype=np.uint64)
        ends = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), number)
        found.append(_mixed(sums[ends[1:]] - sums[ends[:-1]] + _mixed(number[1:] + np.uint64(least << 32))))
    return np.concatenate(found).view(np.int64)


def set_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each value of the hashes' last bits, whether an odd number of shingles has it, as 64-bit numbers."""
    odd = np.bincount(shingles & (SKETCH_BITS - 1), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _described(text: Column, size: int, percent: int) -> Column:
    """``n`` shingles, a ``digest`` of the set, its ``parts`` and its ``sketch``."""
    classes = _size_classes(percent)

    @F.pandas_udf("n int, digest binary, parts array<long>, sketch array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(value, size) for value in batch]
            rows = [(len(s), xxhash.xxh128_digest(s.tobytes()), set_parts(s, classes), set_sketch(s)) for s in sets]
            yield pd.DataFrame(rows, columns=["n", "digest", "parts", "sketch"])

    return of(text)


def _regions(distinct: DataFrame) -> DataFrame:
    """``region`` and ``set_id``: all sets that share a part, named by the first of them."""
    same = Window.partitionBy("part")
    parts = distinct.select("set_id", F.explode("parts").alias("part"))
    parts = parts.select("set_id", F.min("set_id").over(same).alias("region"), F.max("set_id").over(same).alias("last"))
    return parts.where("region < last").select("region", "set_id").distinct()


def _differences(a: str, b: str) -> Column:
    """In how many bits two sketches differ."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))


def _near(differences: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles that differ in at least so many may be linked."""
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (differences * (100 + percent) <= (n + m) * (100 - percent))


def _measured(regions: DataFrame, sets: DataFrame, pivots: int, level: int) -> DataFrame:
    """Every set of a region with its distance to each of the region's pivots, one per class of a hash."""
    group = F.pmod(F.xxhash64("set_id", F.lit(level)), F.lit(pivots))
    chosen = regions.groupBy("region", group.alias("group")).agg(F.min("set_id").alias("pivot")).drop("group")
    other = sets.select(F.col("set_id").alias("pivot"), F.col("n").alias("m"), F.col("sketch").alias("pivot_sketch"))
    pairs = regions.join(sets, "set_id").join(chosen.join(other, "pivot"), "region")
    return pairs.select("region", "set_id", "pivot", "n", "m", _differences("sketch", "pivot_sketch").alias("distance"))


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links, "shingle_links").select(F.col("node").alias("set_id"), "component").distinct()


def _close_pairs(cells: DataFrame, sets: DataFrame, percent: int, pivots: int) -> DataFrame:
    """Pairs of one cell with close sketches that are not connected yet.

    Of two unconnected sets at most one belongs to the cell's largest component, so only the others look for
    partners. Pairs whose distances to a pivot differ by more than they may themselves are too far apart.
    """
    largest = cells.groupBy("cell", "component").agg(F.count("*").alias("sets")).groupBy("cell").agg(
        F.max_by("component", F.struct("sets", "component")).alias("largest"), F.count("*").alias("components")
    )
    rows = cells.join(largest.where("components > 1"), "cell").join(sets.select("set_id", "n", "sketch"), "set_id")
    a, b = rows.where("component != largest").alias("a"), rows.alias("b")
    n, m = F.col("a.n"), F.col("b.n")
    close = (F.col("a.cell") == F.col("b.cell")) & (F.col("a.component") != F.col("b.component"))
    for i in range(pivots):
        close &= F.coalesce(_near(F.abs(F.get("a.distances", F.lit(i)) - F.get("b.distances", F.lit(i))), n, m, percent), F.lit(True))
    close &= _near(_differences("a.sketch", "b.sketch"), n, m, percent)
    return a.join(b, close).select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b"))


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``text_key`` of all rows whose key is ``wanted``, and of few others.

    One bit for each wanted key, of a fixed number of bits, goes to every task. So the other texts are never shuffled,
    however many keys there are.
    """
    at = F.pmod("text_key", F.lit(MARKS)).cast("int")
    block, bit = F.shiftright(at, 15), at.bitwiseAND(F.lit((1 << 15) - 1))  # a bitmap of Spark has 2^15 bits
    marks = wanted.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit.cast("long")).alias("marks"))
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).withColumn("block", block)
    byte = F.conv(F.hex(F.substring("marks", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0
    return keyed.join(F.broadcast(marks), "block").where(marked).select("doc_id", "text", "text_key")


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose shingles share ``percent`` of their union; only their texts are cut again."""
    with storage.passing_steps(docs.sparkSession, "comparison_steps") as steps:
        pairs = texts.stored(pairs.distinct(), f"{steps}/close_pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        wanted = texts.stored(sets.join(ids, "set_id", "left_semi").select("set_id", "digest", F.col("doc_id").alias("of"), "text_key"), f"{steps}/compared_sets")
        found = _marked(docs, wanted).join(wanted, "text_key").where(F.col("doc_id").eqNullSafe(F.col("of")))
        shingles = texts.stored(_shingles(found, size), f"{steps}/compared_shingles")
        a, b = (shingles.select(F.col("set_id").alias(c), F.col("shingles").alias(f"{c}_shingles")) for c in "ab")
        shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
        union = F.size("a_shingles") + F.size("b_shingles") - shared
        return texts.stored(pairs.join(a, "a").join(b, "b").where(100 * shared >= percent * union).select("a", "b"), "linked_pairs")


def similar_sets(sets: DataFrame, regions: DataFrame, percent: int, linked: Callable[[DataFrame], DataFrame],
                 cell_size: int = 1000, pivots: int = 4) -> DataFrame:
    """``set_id`` and ``component`` of the sets linked to others, where all links run within the ``regions``.

    ``sets`` has the size ``n`` and the ``sketch`` of each ``set_id``; ``linked`` keeps those pairs that share
    ``percent`` of their union. A cell with more than ``cell_size`` sets is divided by new pivots, unless one part
    would keep over two thirds of it. Sets already connected through others are not compared, so links that would
    join nothing are not listed.
    """
    links, cells, level = None, None, 0
    while True:
        measured = texts.stored(_measured(regions, sets, pivots, level), "pivot_distances")
        near = linked(measured.where((F.col("set_id") != F.col("pivot")) & _near(F.col("distance"), F.col("n"), F.col("m"), percent)).select(
            F.least("set_id", "pivot").alias("a"), F.greatest("set_id", "pivot").alias("b")
        ))
        links = near if links is None else links.union(near)
        components = texts.stored(_components(links), "set_components")

        # pivots have been compared with the whole region
        done = measured.where("set_id = pivot").select("region", "set_id")
        rest = measured.groupBy("region", "set_id").agg(
            F.sort_array(F.collect_list(F.struct("pivot", "distance"))).alias("pivots"), F.min("distance").alias("nearest"), F.first("n").alias("n")
        ).join(done, ["region", "set_id"], "left_anti")
        rest = rest.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        state = rest.groupBy("region").agg(F.count("*").alias("sets"), (F.min("component") != F.max("component")).alias("open")).where("open")
        rest = texts.stored(rest.join(state.drop("open"), "region"), "open_regions")

        parts = rest.where(F.col("sets") > cell_size).withColumn("at", F.explode("pivots"))
        # linked sets differ in at most this share of either one's size, and the nearest pivots of both in twice that
        parts = parts.where(percent * (F.col("at.distance") - F.col("nearest")) <= 2 * (100 - percent) * F.col("n"))
        sizes = parts.groupBy("region", "at.pivot").agg(F.count("*").alias("part"), F.first("sets").alias("sets"))
        divided = sizes.groupBy("region").agg((3 * F.max("part") <= 2 * F.first("sets")).alias("divided")).where("divided").select("region")
        whole = rest.join(divided, "region", "left_anti").select(
            F.concat_ws(":", F.lit(level), "region").alias("cell"), "set_id", F.col("pivots.distance").alias("distances")
        )
        cells = whole if cells is None else cells.union(whole)
        regions = texts.stored(
            parts.join(divided, "region").select(F.xxhash64("region", "at.pivot").alias("region"), "set_id"), "divided_regions"
        )
        level += 1
        if regions.isEmpty():
            break
    cells = cells.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    return _components(links.union(linked(_close_pairs(cells, sets, percent, pivots))))


def similar_documents(docs: DataFrame, size: int = 3, percent: int = 90, **options) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents are linked if the sets of their distinct shingles of ``size`` words share at least ``percent`` of
    their union; ``component_id`` is the smallest id among all that links reach, the row's own included. Equal
    sets are compared once. A null or empty text has no shingles and is linked with nothing. A row without an id
    belongs to the group of its text. Other columns of ``docs`` do not matter.
    """
    with texts.shuffles_removed(docs.sparkSession):
        return _grouped(docs, size, percent, **options)


def _grouped(docs: DataFrame, size: int, percent: int, **options) -> DataFrame:
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _described(F.col("text"), size, percent).alias("set"))
    rows = texts.stored(rows.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text_key", "set.*"), "shingle_parts")
    groups = texts.stored(
        rows.where("n > 0").groupBy("digest").agg(F.min("row_id").alias("set_id"), F.min("doc_id").alias("first_id")), "equal_sets"
    )
    copies = texts.stored(rows.select("row_id", "digest").join(groups, "digest").where("row_id != set_id").select("row_id"), "repeated_sets")
    distinct = rows.join(copies, "row_id", "left_anti").withColumnRenamed("row_id", "set_id")
    regions = texts.stored(_regions(distinct), "regions")
    sets = texts.stored(distinct.drop("parts").join(regions.select("set_id").distinct(), "set_id", "left_semi"), "region_sets")
    linked = similar_sets(sets, regions, percent, lambda pairs: _linked(pairs, sets, docs, size, percent), **options)

    groups = groups.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(first, "component").select("digest", "component_id")
    alone = rows.where("n = 0").select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return rows.where("n > 0").join(named, "digest").select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id").union(alone)


def _shingles(found: DataFrame, size: int) -> DataFrame:
    """``set_id`` and ``shingles`` of the rows whose text has the wanted digest, each set once."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, shingle_set(text, size)) for i, text in zip(batch["set_id"], batch["text"])]
            right = [xxhash.xxh128_digest(s.tobytes()) == d for (_, s), d in zip(rows, batch["digest"])]
            yield pd.DataFrame(rows, columns=["set_id", "shingles"])[right]

    schema = T.StructType([T.StructField("set_id", T.LongType()), T.StructField("shingles", T.ArrayType(T.LongType()))])
    return found.select("set_id", "text", "digest").mapInPandas(of, schema).groupBy("set_id").agg(F.first("shingles").alias("shingles"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles have a Jaccard similarity of 0.9 or more."""
    return similar_documents(texts.read(spark, tables_dir, "documents"), size=3, percent=90)
