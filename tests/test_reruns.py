"""Stops, reruns and values at the edge of what a table can store."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from loanrisk.operators import metrics, woe
from loanrisk.plans import provisioning, quality, scorecard
from loanrisk.sources import storage
from loanrisk.sources.tables import read_table
from loanrisk.streaming.loan_intake import LoanIntake
from loanrisk.streaming.score_merge import ScoreMerge


def test_a_table_can_be_replaced_after_a_stop(spark, out_dir):
    root = f"{out_dir}/table"
    storage.write_version(spark.range(3), root)
    os.makedirs(f"{root}/_v2")  # what a write leaves that was stopped
    storage.write_version(spark.range(5), root)
    assert spark.read.parquet(root).count() == 5


@pytest.mark.parametrize("job", [
    
    provisioning.provision_ecl, quality.quality_report, scorecard.fit_woe_bins,
])
def test_writing_jobs_can_run_again(spark, sf0001, out_dir, job):
    first = sorted(map(str, job(spark, sf0001, output_dir=out_dir).collect()))
    assert sorted(map(str, job(spark, sf0001, output_dir=out_dir).collect())) == first


def _rows(spark, values, n=1000):
    row = F.struct(*(F.lit(1.0).alias(f) for f in woe.NUMERIC_FEATURES if f != "age"), F.lit("Employed").alias("employment_status"))
    return spark.range(n).select("id", values.cast("double").alias("age"), (F.col("id") % 7 == 0).cast("int").alias("is_defaulted"), row.alias("r")).select(
        "id", "age", "is_defaulted", "r.*")


def test_constant_feature_has_no_information(spark):
    rows = _rows(spark, F.lit(3))
    assert {r.information_value for r in woe.information_value(rows, ["age", "loan_amount"]).collect()} == {0.0}


def test_approximate_metrics_without_scores_are_null(spark):
    empty = spark.createDataFrame([], "pd_12m double, is_defaulted int")
    assert tuple(metrics.approx_rank_metrics(empty).first()) == (0, 0, None, None, None)


def test_streams_resume_on_their_published_tables(spark, sf0001, out_dir):
    borrowers = read_table(spark, sf0001, "borrowers")
    for table, delivery, run, code, number in (
        ("loans", "loan_batch", lambda t, w: LoanIntake(spark, t, borrowers, w), "loan_code", "loan_id"),
        ("predictions", "score_batch", lambda t, w: ScoreMerge(spark, t, w), "borrower_code", "pred_id"),
    ):
        incoming, work = f"{out_dir}/{delivery}", f"{out_dir}/work_{delivery}"
        os.makedirs(incoming)
        lines = read_table(spark, sf0001, delivery)
        for i in range(2):
            lines.where(F.pmod(F.xxhash64("*"), F.lit(2)) == i).coalesce(1).write.parquet(f"{out_dir}/{delivery}_{i}")

        def deliver(i):
            for name in os.listdir(f"{out_dir}/{delivery}_{i}"):
                if name.endswith(".parquet"):
                    shutil.copy(f"{out_dir}/{delivery}_{i}/{name}", incoming)

        stored = read_table(spark, sf0001, table)
        result = lambda job: job.loans_table() if table == "loans" else job.predictions_table()
        deliver(0)
        job = run(stored, work)
        job.run(incoming)
        published = storage.write_version(result(job), f"{out_dir}/{table}")
        deliver(1)
        job = run(published, work)
        job.run(incoming)
        rows, before = result(job).select(code, number).collect(), stored.select(code, number).collect()
        added = {r[0] for r in rows} - {r[0] for r in before}
        assert added and len(rows) == len(before) + len(added)
        assert len({r[1] for r in rows}) == len(rows)
