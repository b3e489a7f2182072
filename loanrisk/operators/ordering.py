"""Exact global positions and running totals without a single-task window.

A window with no ``partitionBy`` moves every row into one task. Instead, the
rows are range-partitioned on the ordering columns (sampling picks balanced
boundaries), each range is numbered or summed inside its own task, and the
per-range totals (one row per range, so their size is bounded by the number
of ranges) are turned into offsets and broadcast back.

The ranged rows are checkpointed to the session's checkpoint directory before
they are counted, so the range assignment is computed once and both passes
see the same rows in the same ranges, even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.sources.storage import ensure_checkpoint_dir

_BUCKET = "_range_bucket"
_SEQ = "_range_seq"


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order_cols: list, ranges: int | None) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(_range_count(df, ranges), *order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.withColumn(_BUCKET, F.spark_partition_id()).withColumn(_SEQ, F.monotonically_increasing_id())
    return tagged.checkpoint(eager=True)


def _offsets(tagged: DataFrame, value_cols: dict) -> DataFrame:
    """Exclusive prefix sums of per-range totals; one row per range."""
    totals = tagged.groupBy(_BUCKET).agg(*[F.sum(expr).alias(name) for name, expr in value_cols.items()])
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        _BUCKET, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_off_{name}") for name in value_cols]
    )


def with_positions(df: DataFrame, order_cols: list, name: str = "position", ranges: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending ``order_cols`` order.

    Rows tied on ``order_cols`` get distinct consecutive positions in an
    arbitrary order; pass a unique ordering for a deterministic result.
    """
    tagged = _ranged(df, order_cols, ranges)
    offsets = _offsets(tagged, {"rows": F.lit(1)})
    within = F.col(_SEQ) - F.shiftleft(F.col(_BUCKET).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _BUCKET)
        .withColumn(name, F.col("_off_rows") + within + 1)
        .drop(_BUCKET, _SEQ, "_off_rows")
    )


def with_running_totals(df: DataFrame, order_col: str, value_cols: list[str], prefix: str = "cum_", ranges: int | None = None) -> DataFrame:
    """Add ``<prefix><col>``: the inclusive running sum of each value column in ``order_col`` order.

    ``order_col`` should be unique (for example, a grouped score) so the
    running sum at each row is well defined.
    """
    tagged = _ranged(df, [order_col], ranges)
    offsets = _offsets(tagged, {c: F.col(c) for c in value_cols})
    upto = Window.partitionBy(_BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(offsets), _BUCKET)
    for c in value_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_off_{c}") + F.sum(c).over(upto))
    return out.drop(_BUCKET, _SEQ, *[f"_off_{c}" for c in value_cols])
