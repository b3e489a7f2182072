"""Continuous merge of scoring deliveries into the stored predictions.

Each micro-batch reduces its lines to the best line per exact borrower code
(latest ``scored_at``, then largest PD with NULL and NaN lowest) and appends
it to a log, with a candidate id for codes that have no stored row. Taking
the maximum of the same ordering over the whole log gives the best line of
all deliveries, whatever their arrival order, so a late older score never
replaces a newer one. The merged table equals a one-shot upsert of all lines,
except that ids of new codes are only distinct and above the stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.functions.numeric import to_decimal
from loanrisk.operators import merges
from loanrisk.operators.ordering import with_positions
from loanrisk.sources import schemas, storage
from loanrisk.sources.tables import read_table, table_path
from loanrisk.streaming.common import file_stream, highest_id, read_log, run_to_end, write_epoch

_BEST = T.StructType([
    T.StructField("scored_at", T.TimestampNTZType()), T.StructField("_has_pd", T.BooleanType()),
    T.StructField("_pd", T.DoubleType()), T.StructField("pd_lifetime", T.DoubleType()),
    T.StructField("scorecard_points", T.IntegerType()), T.StructField("model_type", T.StringType()),
])
_LOG_SCHEMA = T.StructType([
    T.StructField("borrower_code", T.StringType()), T.StructField("b", _BEST),
    T.StructField("candidate_id", T.LongType()), T.StructField("epoch", T.IntegerType()),
])


def _best_line(df: DataFrame) -> F.Column:
    pd = merges.nan_to_null("pd_12m")
    return F.struct(
        F.col("scored_at"), pd.isNotNull().alias("_has_pd"), pd.alias("_pd"),
        merges.nan_to_null("pd_lifetime").alias("pd_lifetime"), F.col("scorecard_points"), F.col("model_type"),
    )


class ScoreMerge:
    """A restartable stream of scoring lines merged into the predictions."""

    def __init__(self, spark: SparkSession, predictions: DataFrame, work_dir: str, run_date=merges.DEFAULT_RUN_DATE):
        self.spark, self.predictions, self.run_date = spark, predictions, run_date
        self.work_dir = work_dir.rstrip("/")
        self.log_dir = f"{self.work_dir}/score_log"
        self.base_id = predictions.agg(F.max("pred_id")).first()[0] or 0

    def _process(self, batch: DataFrame, epoch_id: int) -> None:
        best = batch.groupBy("borrower_code").agg(F.max(_best_line(batch)).alias("b"))
        fresh = best.join(self.predictions.select("borrower_code").distinct().withColumn("_stored", F.lit(True)), "borrower_code", "left")
        new_codes = with_positions(fresh.filter(F.col("_stored").isNull()).select("borrower_code"), ["borrower_code"], "_rank")
        earlier = read_log(self.spark, self.log_dir, _LOG_SCHEMA, before=epoch_id)
        candidate = (F.lit(highest_id(earlier, self.base_id)) + F.col("_rank")).cast("long")
        log = fresh.join(new_codes.select("borrower_code", candidate.alias("candidate_id")), "borrower_code", "left")
        write_epoch(log.select("borrower_code", "b", "candidate_id"), self.log_dir, epoch_id)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        storage.ensure_checkpoint_dir(self.spark)
        query = (
            file_stream(self.spark, source_path, schemas.SCORE_BATCH, max_files_per_trigger)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.work_dir}/checkpoint")
            .trigger(availableNow=True).start()
        )
        run_to_end(query)

    def predictions_table(self) -> DataFrame:
        """Stored predictions with every delivered score merged so far; each new code is added once."""
        log = read_log(self.spark, self.log_dir, _LOG_SCHEMA)
        per_code = log.groupBy("borrower_code").agg(
            F.max("b").alias("b"), F.min(F.struct("epoch", "candidate_id")).alias("first")
        )
        source = per_code.select(
            "borrower_code",
            to_decimal("b._pd", 6, schemas.PROB).alias("pd_12m"),
            to_decimal("b.pd_lifetime", 6, schemas.PROB).alias("pd_lifetime"),
            F.col("b.scorecard_points").alias("scorecard_points"), F.col("b.model_type").alias("model_type"),
            F.col("first.candidate_id").alias("candidate_id"),
        )
        src = source.select(
            "borrower_code", *[F.col(c).alias(f"_new_{c}") for c in ("pd_12m", "pd_lifetime", "scorecard_points", "model_type")],
            F.lit(True).alias("_matched"),
        )
        updated = self.predictions.join(src, "borrower_code", "left").select(
            "pred_id", "borrower_code",
            *[F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
              for c in ("pd_12m", "pd_lifetime", "scorecard_points", "model_type")],
            "calc_date",
        )
        fresh = source.filter(F.col("candidate_id").isNotNull()).join(self.predictions.select("borrower_code"), "borrower_code", "left_anti")
        inserted = fresh.select(
            F.col("candidate_id").alias("pred_id"), "borrower_code", "pd_12m", "pd_lifetime", "scorecard_points",
            "model_type", F.lit(self.run_date).alias("calc_date"),
        )
        return updated.select(*merges.PREDICTION_COLUMNS).unionByName(inserted.select(*merges.PREDICTION_COLUMNS))


def streaming_score_merge(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          source_path: str | None = None) -> DataFrame:
    """Stream the scoring delivery into the predictions and return the merged table."""
    work_dir = work_dir or storage.new_run_dir(spark, "streaming_score_merge")
    job = ScoreMerge(spark, read_table(spark, tables_dir, "predictions"), work_dir)
    job.run(source_path or table_path(tables_dir, "score_batch"))
    return job.predictions_table()
