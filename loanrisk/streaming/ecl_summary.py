"""Per-date, per-stage provision totals maintained while ECL rows stream in.

Each micro-batch is reduced to the row that wins per loan and calculation date
(latest ``created_at``, then highest ``ecl_id``) and appended to a log under
its epoch. The same reduction over the log gives the rows that count, whatever
their arrival order, so a late re-run replaces the row it supersedes and a
replayed batch adds nothing. Rows without a loan id are never superseded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.sources import schemas, storage
from loanrisk.sources.tables import table_path
from loanrisk.streaming.common import file_stream, read_log, run_to_end, write_epoch

_KEY = ["loan_id", "calc_date", "loose_id"]
_LAST = ["created_at", "ecl_id", "ifrs9_stage", "ead", "ecl_amount"]
_LOG_SCHEMA = T.StructType([
    schemas.ECL_HISTORY["loan_id"], schemas.ECL_HISTORY["calc_date"], T.StructField("loose_id", T.LongType()),
    T.StructField("last", T.StructType([schemas.ECL_HISTORY[c] for c in _LAST])), T.StructField("epoch", T.IntegerType()),
])


class EclSummaryStream:
    """A restartable stream of ECL rows into per-date, per-stage totals."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.log_dir = f"{self.work_dir}/ecl_log"

    def _process(self, batch: DataFrame, epoch_id: int) -> None:
        keyed = batch.withColumn("loose_id", F.when(F.col("loan_id").isNull(), F.col("ecl_id")))
        write_epoch(keyed.groupBy(*_KEY).agg(F.max(F.struct(*_LAST)).alias("last")), self.log_dir, epoch_id)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file now in ``source_path`` and stop (``availableNow`` trigger)."""
        query = (
            file_stream(self.spark, source_path, schemas.ECL_HISTORY, max_files_per_trigger)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.work_dir}/checkpoint")
            .trigger(availableNow=True).start()
        )
        run_to_end(query)

    def summary(self) -> DataFrame:
        """The totals after every committed micro-batch."""
        rows = read_log(self.spark, self.log_dir, _LOG_SCHEMA).groupBy(*_KEY).agg(F.max("last").alias("last"))
        return rows.groupBy("calc_date", F.col("last.ifrs9_stage").alias("ifrs9_stage")).agg(
            F.count(F.lit(1)).alias("loan_count"), F.sum("last.ead").cast("decimal(22,2)").alias("total_ead"),
            F.sum("last.ecl_amount").cast("decimal(22,2)").alias("total_ecl"),
        )


def streaming_ecl_summary(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          source_path: str | None = None) -> DataFrame:
    """Stream the ECL history and return the maintained per-date, per-stage totals."""
    job = EclSummaryStream(spark, work_dir or storage.new_run_dir(spark, "streaming_ecl_summary"))
    job.run(source_path or table_path(tables_dir, "ecl_history"))
    return job.summary()
