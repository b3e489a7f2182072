"""Reading stored and delivered tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a known table from ``tables_dir`` with its explicit schema.

    The schema is applied at the scan, so column pruning and filter pushdown
    reach the Parquet reader and no inference pass runs over the files.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).loans``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
