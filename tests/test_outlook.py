"""Calibrated PDs, simulated losses, versions, run-off, out-of-time tests and score explanations."""

import datetime as dt
import math
import os
import shutil
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.operators import outlook, simulation, validation
from loanrisk.plans import provisioning, scorecard
from loanrisk.plans import outlook as jobs
from loanrisk.sources.tables import read_table


def _isotonic(points):
    """Least-squares non-decreasing values at sorted (x, rate, weight): the largest least mean over ranges around x."""
    sums = np.cumsum([[0, 0], *[[rate * n, n] for _, rate, n in points]], axis=0)
    k = len(points)
    mean = lambda a, b: (sums[b + 1][0] - sums[a][0]) / (sums[b + 1][1] - sums[a][1])
    return [max(min(mean(a, b) for b in range(i, k)) for a in range(i + 1)) for i in range(k)]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_calibrated_pds_are_the_best_non_decreasing_fit(spark, request, folder, out_dir):
    tables_dir = request.getfixturevalue(folder)
    rows = provisioning.ecl_inputs(spark, tables_dir).where("pd_12m IS NOT NULL AND is_defaulted IN (0, 1)")
    rows = rows.select(F.col("pd_12m").cast("double").alias("x"), "is_defaulted").toPandas()
    rates = rows.groupby("x")["is_defaulted"].agg(["mean", "count"]).reset_index()
    fitted = _isotonic(rates.to_numpy().tolist()) if len(rates) <= 400 else None
    found = jobs.recalibrate_pds(spark, tables_dir, out_dir).toPandas()
    stored = found[found.pd_12m.notna()]
    assert found[found.pd_12m.isna()].pd_calibrated.isna().all() and len(found) == read_table(spark, tables_dir, "predictions").count()
    x = stored.pd_12m.astype(float).to_numpy()
    order = np.argsort(x, kind="stable")
    curve = stored.pd_calibrated.to_numpy()[order]
    assert (np.diff(curve) >= -1e-15).all() and curve.min() >= 0 and curve.max() <= 1
    at_loans = np.interp(rows.x, x[order], curve)
    assert math.isclose(at_loans.mean(), rows.is_defaulted.mean(), abs_tol=1e-9)
    if fitted:
        assert np.allclose(stored.pd_calibrated, np.interp(x, rates.x, fitted), atol=1e-9)


def test_saved_curve_is_applied_unchanged(spark, sf0001, odd, out_dir):
    first = jobs.recalibrate_pds(spark, sf0001, out_dir).collect()
    again = f"{out_dir}/other_loans"
    os.makedirs(again)
    for name, source in (("predictions", sf0001), ("borrowers", odd), ("loans", odd)):
        shutil.copy(f"{source}/{name}.parquet", f"{again}/{name}.parquet")
    assert sorted(first) == sorted(jobs.recalibrate_pds(spark, again, curve_dir=f"{out_dir}/calibration_curve").collect())


def test_simulated_losses_match_an_independent_simulation(spark):
    rng = np.random.default_rng(3)
    p, loss = rng.uniform(0.001, 0.3, 60), rng.integers(1, 50, 60)
    rows = [(f"B{i}", float(a), int(b) * simulation.UNITS) for i, (a, b) in enumerate(zip(p, loss))]
    borrowers = spark.createDataFrame(rows, "borrower_code string, p double, loss long")
    years, correlation, n = 4000, 0.15, 200_000
    result = simulation.loss_measures(simulation.simulate_years(borrowers, years, correlation, 7), borrowers).collect()
    cut = np.array([NormalDist().inv_cdf(float(a)) for a in p])
    common = rng.standard_normal((n, 1))
    defaults = math.sqrt(correlation) * common + math.sqrt(1 - correlation) * rng.standard_normal((n, 60)) < cut
    expected = np.sort(defaults @ loss)
    for r in result:
        d = 4 * math.sqrt(r.confidence * (1 - r.confidence) / years)
        low, high = (expected[min(max(int(c * n), 0), n - 1)] for c in (r.confidence - d, r.confidence + d))
        assert low <= r.value_at_risk <= high
        tail = expected[expected >= np.quantile(expected, r.confidence)].mean()
        assert math.isclose(r.expected_shortfall, tail, rel_tol=0.2)
        assert math.isclose(r.expected_loss, float(np.round(p, 6) @ loss), rel_tol=1e-4)


def test_simulation_depends_on_the_seed_alone(spark):
    borrowers = spark.createDataFrame([(f"B{i}", 0.1, i) for i in range(50)], "borrower_code string, p double, loss long")
    run = lambda rows, seed: sorted(simulation.simulate_years(rows, 300, 0.15, seed).collect())
    assert run(borrowers.repartition(1), 1) == run(borrowers.orderBy(F.desc("loss")).repartition(7), 1) != run(borrowers, 2)
    assert {r.loss for r in simulation.simulate_years(borrowers.limit(0), 10).collect()} == {0}


def test_first_month_of_the_runoff_is_the_whole_exposure(spark, sf001):
    book = provisioning.provisioned_loans(spark, sf001).join(read_table(spark, sf001, "loans").select("loan_id", "interest_rate_pct"), "loan_id")
    book = book.where("ifrs9_stage < 3 AND ead > 0 AND collateral_value IS NOT NULL AND interest_rate_pct IS NOT NULL AND pd_12m IS NOT NULL")
    first = jobs.project_loss_runoff(spark, sf001).where("month_end = DATE '2026-01-31'").agg(F.sum("exposure"), F.sum("loans")).first()
    assert math.isclose(first[0], float(book.agg(F.sum("ead")).first()[0]), rel_tol=1e-9) and first[1] == book.count()


def test_a_missing_scenario_is_made_up_for_by_the_others(spark, sf001):
    scenarios, macro = (read_table(spark, sf001, name) for name in ("macro_scenarios", "macro_credit"))
    whole = outlook.scenario_shifts(scenarios, macro, dt.date(2025, 12, 31)).collect()
    less = outlook.scenario_shifts(scenarios.where("scenario != 'Upside'"), macro, dt.date(2025, 12, 31)).collect()
    assert len(less) == len(whole) - 1 and all(math.isclose(sum(r.weight for r in rows), 1) for rows in (whole, less))
    assert outlook.scenario_shifts(scenarios, macro, dt.date(2020, 1, 1)).count() == 0


def test_later_loans_do_not_change_earlier_years(spark, sf0001):
    loans = read_table(spark, sf0001, "loans").select("loan_id", "origination_date")
    rows = scorecard.training_set(spark, sf0001).join(loans, "loan_id").where("origination_date < DATE '2022-01-01'").cache()
    changed = rows.withColumn("is_defaulted", F.when(F.year("origination_date") == 2021, 0).otherwise(F.col("is_defaulted")))
    before, after = (validation.out_of_time(r).orderBy("test_year").collect() for r in (rows, changed))
    assert [r.test_year for r in before] == [2020, 2021] and before[0] == after[0]
    assert before[1].n_train == before[0].n_train + before[0].n_test
    assert after[1].auc is None and after[1].mean_pd_12m is not None and after[1].default_rate == 0
    one_class = validation.out_of_time(rows.where("origination_date < DATE '2021-01-01'").withColumn("is_defaulted", F.lit(0))).first()
    assert one_class.mean_pd_12m is None and one_class.n_test > 0


def test_points_explain_the_score(spark, sf0001, out_dir):
    rows = scorecard.explain_loan_scores(spark, sf0001, out_dir).toPandas()
    factor = 20 / math.log(2)
    total = rows.groupby("loan_id").agg({"points": "sum", "pd_12m": "first", "reason_rank": ["min", "max", "count"]})
    pd_12m = total["pd_12m"]["first"]
    assert np.allclose(total["points"]["sum"], 600 + factor * np.log((1 - pd_12m) / pd_12m / 50))
    assert (total["reason_rank"]["min"] == 1).all() and (total["reason_rank"]["max"] == total["reason_rank"]["count"]).all()
    assert (rows.points_lost >= 0).all() and (rows.groupby("feature").points_lost.min() == 0).all()
    ranked = rows.sort_values(["loan_id", "reason_rank"])
    assert (ranked.groupby("loan_id").points_lost.diff().dropna() <= 0).all()
    (card,) = [f"{path}/points_scorecard" for path, names, _ in os.walk(out_dir) if "points_scorecard" in names]
    # a missing value in a feature that had none when the bins were fitted has no bin, and a WoE of 0
    rows = rows[rows.woe != 0]
    by_bin = {(r.feature, round(r.woe, 9)): r.points for r in spark.read.parquet(card).collect()}
    assert all(math.isclose(by_bin[r.feature, round(r.woe, 9)], r.points) for r in rows.itertuples())
