"""Spark settings the jobs are designed for.

The jobs rely on adaptive query execution for three things: splitting the
skewed join partition of a borrower that holds a large share of the loans
(``loanrisk.hotKeyShare`` also splits such borrowers out explicitly),
coalescing small shuffle partitions after selective filters, and switching
to a broadcast join when a side turns out small at run time. Streaming jobs
keep per-key state, which the RocksDB state store holds off-heap with
incremental checkpoints.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # borrowers holding 1 % or more of the loans join by broadcast (at most 100 keys)
    "loanrisk.hotKeyShare": "0.01",
}


def builder(app_name: str = "loanrisk", shuffle_partitions: int | None = None, **extra: str) -> SparkSession.Builder:
    """A session builder with the recommended settings.

    ``shuffle_partitions`` is the initial partition count of shuffles; size it
    so one partition of the largest shuffle holds about 128 MB (adaptive
    execution coalesces it downwards, never upwards). Settings already given
    on the cluster (such as ``spark.checkpoint.dir``) are kept.
    """
    b = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        b = b.config(key, value)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
