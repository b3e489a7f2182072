"""The model jobs as a whole: comparison, challenger and merged predictions."""

import pytest
from pyspark.sql import functions as F
from loanrisk.plans import quality, scorecard
from loanrisk.sources.tables import read_table


def test_model_comparison(spark, sf0001):
    rows = scorecard.train_pd_models(spark, sf0001, trees=5).collect()
    assert len({(r.n_train, r.n_holdout) for r in rows}) == 1 and len(rows) == 2
    for r in rows:
        assert abs(r.gini - (2 * r.auc - 1)) < 1e-12 and 0.5 < r.auc <= 1 and 0 <= r.ks <= 1


def test_boosted_model_scores_the_holdout(spark, sf0001):
    rows = scorecard.boosted_pd_model(spark, sf0001, trees=5).collect()
    holdout = scorecard.stratified_split(spark, sf0001).where("in_holdout").select("loan_id").collect()
    assert {r.loan_id for r in rows} == {r.loan_id for r in holdout}
    good, bad = ([r.probability for r in rows if r.is_defaulted == k] for k in (0, 1))
    wins = sum((b > g) + 0.5 * (b == g) for b in bad for g in good)
    assert all(0 <= r.probability <= 1 for r in rows) and wins > 0.6 * len(good) * len(bad)


def test_merged_predictions_hold_every_scored_code(spark, sf0001):
    merged = scorecard.score_and_upsert_predictions(spark, sf0001)
    codes = scorecard.training_set(spark, sf0001).where("is_defaulted is not null").select("borrower_code").distinct()
    assert codes.join(merged, "borrower_code", "left_anti").count() == 0
    stored = read_table(spark, sf0001, "predictions")
    assert stored.select("pred_id", "borrower_code", "calc_date").subtract(merged.select("pred_id", "borrower_code", "calc_date")).count() == 0
    assert merged.select("pred_id").distinct().count() == merged.count()
    new = merged.join(codes, "borrower_code")
    assert new.where(~F.col("pd_12m").between(0, 1) | ~F.col("scorecard_points").between(300, 850)).count() == 0


def test_quality_report_counts_every_check(spark, odd):
    report = quality.quality_report(spark, odd)
    assert {r.check for r in report.select("check").distinct().collect()} >= {"row_count", "range", "unique", "reference"}
    assert report.where("violations < 0 or violations is null").count() == 0


def test_models_read_the_dataset_parsed_once(spark, sf0001):
    flow = scorecard._flow_with_dataset(spark, sf0001, None)
    parts = flow.train_and_holdout()
    assert not any(file.endswith(".csv") for part in parts for file in part.inputFiles())
    assert sum(part.count() for part in parts) == flow.dataset().count()


def test_bins_are_fitted_on_rows_stored_once(spark, sf0001):
    flow = scorecard._flow_with_dataset(spark, sf0001, None)
    stored = spark.read.parquet(f"{flow.output_dir}/fit_rows")
    assert stored.exceptAll(flow.fit_rows()).isEmpty() and stored.count() == flow.fit_rows().count()
