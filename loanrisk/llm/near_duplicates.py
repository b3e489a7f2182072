"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments. Two fingerprints within the allowed
distance agree in some segment up to a few bits, so each one looks up the
small Hamming ball around each of its segments in a table of all segments
and the full distance is checked for what it finds.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm import texts
from loanrisk.llm.components import connected_components

BITS = 64
SEED = 42


def simhash(words: list[bytes], shingle: int) -> int:
    """Bits set in more than half the hashes of the word shingles, as a signed 64-bit number; 0 without words."""
    if not words:
        return 0
    size = min(shingle, len(words))
    digests = [xxhash.xxh64_digest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(size)))]
    total = np.zeros(BITS, np.int64)
    for start in range(0, len(digests), 255 * 64):
        part = np.unpackbits(np.frombuffer(b"".join(digests[start : start + 255 * 64]), np.uint8)).reshape(-1, BITS)
        full = len(part) // 255 * 255
        total += part[:full].reshape(-1, 255, BITS).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        total += part[full:].sum(0, dtype=np.uint8)
    return int(np.packbits(2 * total > len(digests)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text over shingles of ``shingle`` words (a shorter text is one shingle)."""

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series([simhash(texts.words(t), shingle) for t in text], dtype="int64")

    return of(text)


def segments(max_distance: int) -> list[tuple[int, int, int]]:
    """(lowest bit, bits, radius) of each segment.

    If every segment differs in more bits than its radius, the whole differs in more than ``max_distance``. Two
    segments of 32 bits do for small distances, so few unrelated fingerprints share one.
    """
    count = max(2, (max_distance + 2) // 2)
    edges = [BITS * i // count for i in range(count + 1)]
    wide = max_distance % count + 1
    radius = [max_distance // count - (i >= wide) for i in range(count)]
    return [(low, high - low, r) for low, high, r in zip(edges, edges[1:], radius) if r >= 0]


def similar_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct values of column ``fingerprint`` that differ in at most ``max_distance`` bits."""
    table, probes = [], []
    for i, (low, bits, radius) in enumerate(segments(max_distance)):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << bits) - 1 if bits < BITS else -1)
        ball = [sum(1 << b for b in flipped) for r in range(radius + 1) for flipped in itertools.combinations(range(bits), r)]
        table.append(F.struct(F.lit(i).alias("segment"), value.alias("value")))
        probes += [F.struct(F.lit(i).alias("segment"), value.bitwiseXOR(F.lit(flip).cast("long")).alias("value")) for flip in ball]
    b = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*table)).alias("key"))
    a = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*probes)).alias("key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return a.join(b, (a.key == b.key) & (F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (64-bit number) and ``component_id`` of every row.

    Two documents are linked if their fingerprints differ in at most ``max_distance`` bits; ``component_id`` is
    the smallest id among all that links reach. Copies share a fingerprint and are compared once. Null and empty
    texts have fingerprint 0. A row without an id joins the group of its fingerprint.
    """
    prints = texts.stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    groups = texts.stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint_groups")
    links = connected_components(similar_fingerprints(groups, max_distance), "fingerprint_links")
    linked = groups.join(links, groups.fingerprint == links.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(linked.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows that share an id stay or go together; rows without an id stay.
    """
    groups = near_duplicates(docs, id_col, **options)
    extra = groups.where("doc_id != component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(extra, id_col, "left_anti")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash over 3-word shingles differs in at most 2 bits."""
    groups = near_duplicates(texts.read(spark, tables_dir, "documents"), shingle=3, max_distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
