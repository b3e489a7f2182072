"""What the text operators share: words, folds, stored intermediate tables and cutting spans out of a text."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.sources import storage, tables


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, with the columns it has."""
    return spark.read.parquet(tables.table_path(tables_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in the session's shared work folder and read it back.

    Later steps start from the stored table, also after a lost executor.
    """
    return storage.write_parquet(df, storage.new_run_dir(df.sparkSession, job))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a query's shuffle files as soon as its result is stored."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the CRC-32 of its id; a null id belongs to none."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[bytes]:
    """Words between white space, A-Z in lower case, as UTF-8; none for a null text."""
    return text.encode().lower().split() if text else []


def without_spans(text: Column, bounds: Column) -> Column:
    """``text`` without the ranges that ``bounds`` lists as start, end, start, end, ... in code points."""
    edges = F.concat(F.array(F.lit(0)), bounds, F.array(F.length(text)))
    kept = F.transform(
        F.sequence(F.lit(0), (F.size(bounds) / 2).cast("int")),
        lambda i: F.substring(text, edges[2 * i] + 1, edges[2 * i + 1] - edges[2 * i]),
    )
    return F.when(F.size(bounds) > 0, F.array_join(kept, "")).otherwise(text)
