"""Output folders, versioned tables and CSV exchange files.

Every job writes into the shared folder named by the session's
``spark.checkpoint.dir`` (the cluster-wide location for lineage cuts and
intermediate tables). Each run gets its own sub-folder by default. A table
that a job leaves behind is a folder with one visible version, ``v=<n>``, so a
plain read finds exactly the current rows. A rerun writes the next version
beside it and then takes its place; superseded and unfinished versions keep
their files under names that begin with ``_``, which readers skip.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"(?:v=|_v)([0-9]+)")


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder.

    Uses ``spark.checkpoint.dir`` when the cluster sets it; otherwise a folder
    in the user's home on the cluster's default file system.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        file_system = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem
        home = file_system.get(spark.sparkContext._jsc.hadoopConfiguration()).getHomeDirectory()
        root = f"{home.toString()}/loanrisk_work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, keeping a directory already set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/_checkpoints")


def new_run_dir(spark: SparkSession, job: str, parent: str | None = None) -> str:
    """A fresh folder for one run of ``job``, under ``parent`` or else the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    parent = parent.rstrip("/") if parent else f"{shared_root(spark)}/loanrisk"
    return f"{parent}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


@contextmanager
def passing_steps(spark: SparkSession, job: str) -> Iterator[str]:
    """A job name for tables that only later steps of the same run need; its folder, new each time, is removed at the end."""
    name = f"{job}/{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        fs, path = _fs_and_path(spark, f"{shared_root(spark)}/loanrisk/{name}")
        fs.delete(path, True)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it read back.

    The write is one committed job output and fails if ``path`` exists.
    Reading back cuts the lineage: later steps start from the stored table.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``root`` by ``df`` and return it read back.

    The rows are written in full under a hidden name first. Then the version
    shown so far is hidden and the new one shown, so a stop at any point leaves
    no mixture and the next run goes on past whatever it finds. A DataFrame
    over the former version has to be used before.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    fs, jpath = _fs_and_path(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []
    number = 1 + max((int(m[1]) for m in map(_VERSION.fullmatch, names) if m), default=0)
    write_parquet(df, f"{root}/_v{number}", partition_by)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    shown = [name for name in names if name.startswith("v=")]
    moves = [(name, f"_v{name.removeprefix('v=')}") for name in shown] + [(f"_v{number}", f"v={number}")]
    for old, new in moves:
        if not fs.rename(path(f"{root}/{old}"), path(f"{root}/{new}")):
            raise OSError(f"could not rename {root}/{old} to {new}")
    return spark.read.schema(df.schema).parquet(f"{root}/v={number}").select(*df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files with no row index; fails if ``path`` exists.

    Strings keep their leading and trailing white space.
    """
    keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("errorifexists").option("header", True).options(**keep_spaces).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with an explicit schema; fail if it is missing."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"dataset not found: {path}")
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def committed_versions(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers of the committed ``<root>/<prefix><n>`` folders (with ``_SUCCESS``)."""
    fs, jpath = _fs_and_path(spark, root)
    if not fs.exists(jpath):
        return []
    versions = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            try:
                number = int(name[len(prefix):])
            except ValueError:
                continue
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                versions.append(number)
    return sorted(versions)
