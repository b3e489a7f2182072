"""Shared pieces of the streaming jobs.

Micro-batch outputs are written to ``<root>/epoch=<id>``. A micro-batch that
is replayed after a stop reads the same input files (the file source logs
them per batch), so its output is the same: a committed epoch is skipped and
an interrupted one written again, and every epoch is applied exactly once.
Readers treat the folder as a log and reduce it with an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.sources import storage

def epoch_path(root: str, epoch_id: int) -> str:
    return f"{root.rstrip('/')}/epoch={int(epoch_id)}"


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Write one micro-batch's rows; the epoch is carried by the folder name.

    A replayed epoch that was already committed is skipped (its content is the
    same); an uncommitted folder of the same epoch, left by an interrupted
    attempt of this stream, is written over.
    """
    path = epoch_path(root, epoch_id)
    if storage.path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    df.drop("epoch").write.mode("overwrite").parquet(path)


def read_log(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The committed epochs of a log folder, ``epoch`` included, or those ``before`` one (an empty frame when none)."""
    epochs = storage.committed_versions(spark, root, prefix="epoch=")
    paths = [epoch_path(root, e) for e in epochs if before is None or e < before]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


def highest_id(log: DataFrame, stored: int) -> int:
    """The largest id given so far: by the log's earlier epochs or in the stored table."""
    return max(stored, log.agg(F.max("candidate_id")).first()[0] or 0)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder of delivery files, or over one file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not storage.is_directory(spark, path):
        # a one-file glob: the file source takes a plain path as a folder
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Block until an ``availableNow`` query has processed everything, then stop it."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
