"""Continuous loading of loan deliveries.

Lines stream in from files in any order. Each micro-batch classifies its
lines (stream-static join to borrower codes), appends the rejected lines to
the quarantine log and, for valid codes not yet stored, appends the batch's
first line per code with a candidate id to the intake log. The loans table is
the stored loans plus, per new code, the earliest line over the whole log and
the id from the epoch that first saw the code. The result equals a one-shot
load of all lines, except that ids are only distinct and above the stored
ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.operators import intake
from loanrisk.operators.ordering import with_positions
from loanrisk.sources import schemas, storage
from loanrisk.sources.tables import read_table, table_path
from loanrisk.streaming.common import file_stream, highest_id, read_log, run_to_end, write_epoch

_LOG_SCHEMA = T.StructType(
    [*schemas.LOAN_BATCH.fields, T.StructField("borrower_id", T.LongType()),
     T.StructField("candidate_id", T.LongType()), T.StructField("epoch", T.IntegerType())]
)
_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("loan_code", T.StringType()), T.StructField("borrower_code", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("reason", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
])


class LoanIntake:
    """A restartable stream of loan lines into the loans table.

    ``work_dir`` holds the stream checkpoint and both logs; reuse it to
    resume after a stop.
    """

    def __init__(self, spark: SparkSession, loans: DataFrame, borrowers: DataFrame, work_dir: str,
                 load_time=intake.DEFAULT_LOAD_TIME):
        self.spark, self.loans, self.borrowers = spark, loans, borrowers
        self.work_dir, self.load_time = work_dir.rstrip("/"), load_time
        self.log_dir = f"{self.work_dir}/intake_log"
        self.quarantine_dir = f"{self.work_dir}/quarantine_log"
        self.base_id = loans.agg(F.max("loan_id")).first()[0] or 0

    def _process(self, batch: DataFrame, epoch_id: int) -> None:
        classified = intake.classify(batch, self.borrowers)
        write_epoch(intake.quarantine(classified).withColumn("epoch", F.lit(int(epoch_id))), self.quarantine_dir, epoch_id)
        valid = classified.filter(F.col("reason").isNull()).drop("reason")
        fresh = valid.join(self.loans.select("loan_code"), "loan_code", "left_anti")
        first = intake.first_line_per_code(fresh)
        ranked = with_positions(first, ["loan_code"], name="_rank")
        earlier = read_log(self.spark, self.log_dir, _LOG_SCHEMA, before=epoch_id)
        candidate = F.lit(highest_id(earlier, self.base_id)) + F.col("_rank")
        log = ranked.withColumn("candidate_id", candidate.cast("long")).withColumn("epoch", F.lit(int(epoch_id)))
        write_epoch(log.select(*_LOG_SCHEMA.names), self.log_dir, epoch_id)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file now in ``source_path`` and stop (``availableNow`` trigger)."""
        storage.ensure_checkpoint_dir(self.spark)
        query = (
            file_stream(self.spark, source_path, schemas.LOAN_BATCH, max_files_per_trigger)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.work_dir}/checkpoint")
            .trigger(availableNow=True).start()
        )
        run_to_end(query)

    def quarantined(self) -> DataFrame:
        return read_log(self.spark, self.quarantine_dir, _QUARANTINE_SCHEMA).drop("epoch")

    def loans_table(self) -> DataFrame:
        """Stored loans plus one row per new valid code seen so far.

        A code of the log that is stored by now, because an earlier result was
        published as the loans table, is not added again.
        """
        log = read_log(self.spark, self.log_dir, _LOG_SCHEMA).join(self.loans.select("loan_code"), "loan_code", "left_anti")
        rest = [c for c in schemas.LOAN_BATCH.names if c not in ("loan_code", "created_at")] + ["borrower_id"]
        best = F.min(F.struct(F.col("created_at").isNull().alias("_late"), "created_at", *rest)).alias("line")
        first_id = F.min(F.struct("epoch", "candidate_id")).alias("first")
        per_code = log.groupBy("loan_code").agg(best, first_id).select(
            "loan_code", "line.created_at", *[f"line.{c}" for c in rest], F.col("first.candidate_id").alias("loan_id")
        )
        added = intake.conform(per_code, self.load_time).select(*schemas.LOANS.names)
        return self.loans.select(*schemas.LOANS.names).unionByName(added)


def streaming_loan_intake(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          source_path: str | None = None) -> DataFrame:
    """Stream the loan delivery into the loans table and return the final table."""
    work_dir = work_dir or storage.new_run_dir(spark, "streaming_loan_intake")
    job = LoanIntake(spark, read_table(spark, tables_dir, "loans"), read_table(spark, tables_dir, "borrowers"), work_dir)
    job.run(source_path or table_path(tables_dir, "loan_batch"))
    return job.loans_table()
