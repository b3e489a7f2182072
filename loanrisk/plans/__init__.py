"""End-to-end jobs: each reads a folder of tables and returns a DataFrame.

Every job has the form ``job(spark, tables_dir, **parameters)``. Where a job
has a plain SQL statement of what it returns, that statement sits beside the
job as ``<name>.sql`` (DuckDB dialect, over views named like the tables) and
``reference_sql(name)`` returns it; the tests compare both.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL statement stored beside the jobs as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all reference SQL statements."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
