"""Jobs over the stored tables: laws the results must obey, reruns and restarts."""

import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.operators import woe
from loanrisk.plans import provisioning, reporting, scorecard
from loanrisk.plans.run import VIEW_NAMES, publish_reporting_views
from loanrisk.sources import storage
from loanrisk.sources.tables import read_table
from loanrisk.streaming.ecl_summary import EclSummaryStream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


def test_provision_rerun_leaves_one_snapshot(spark, sf001, out_dir):
    a = _rows(provisioning.provision_ecl(spark, sf001, out_dir))
    b = provisioning.provision_ecl(spark, sf001, out_dir)
    assert a == _rows(b)
    assert spark.read.parquet(f"{out_dir}/ecl_impairment").count() == len(a)
    assert spark.read.parquet(f"{out_dir}/staging_report").count() == 3
    assert spark.read.parquet(f"{out_dir}/top_exposures_report").count() == 50
    assert b.select("ecl_id").distinct().count() == len(a)


def test_stratified_split_matches_brute_force(spark, sf001):
    split = {r.loan_id: r.in_holdout for r in scorecard.stratified_split(spark, sf001).collect()}
    rows = woe.labelled_training_set(read_table(spark, sf001, "loans"), read_table(spark, sf001, "borrowers"))
    hashed = rows.select("loan_id", "is_defaulted", F.xxhash64(F.lit(42), "loan_id").alias("h")).collect()
    want = {}
    for cls in (0, 1):
        members = sorted((r.h, r.loan_id) for r in hashed if r.is_defaulted == cls)
        k = int(0.2 * len(members) + 0.5)
        want.update({lid: i < k for i, (_, lid) in enumerate(members)})
    assert split == want


def test_haircut_sensitivity_laws(spark, sf001):
    rows = provisioning.haircut_sensitivity(spark, sf001).collect()
    by_stage = {}
    for r in rows:
        by_stage.setdefault(r.ifrs9_stage, []).append((r.haircut, r.total_ecl))
    for values in by_stage.values():
        totals = [t for _, t in sorted(values)]
        assert totals == sorted(totals)
    summary = {r.ifrs9_stage: r.total_ecl for r in provisioning.staging_summary(spark, sf001).collect()}
    assert {r.ifrs9_stage: r.total_ecl for r in rows if float(r.haircut) == 0.2} == summary


def test_ecl_movement_adds_up(spark, sf001):
    moves = reporting.ecl_movement(spark, sf001).collect()
    snap = reporting.dedupe_ecl_snapshots(spark, sf001).filter(
        (F.col("calc_date") == "2025-11-30") & F.col("loan_id").isNotNull())
    assert sum(r.ecl_to for r in moves) == snap.agg(F.sum("ecl_amount")).first()[0]


@pytest.fixture(scope="module")
def flow(spark, sf001):
    rows = woe.labelled_training_set(read_table(spark, sf001, "loans"), read_table(spark, sf001, "borrowers"))
    flow = scorecard.ScorecardFlow(spark, rows, tempfile.mkdtemp(prefix="flow-"))
    with pytest.raises(FileNotFoundError):
        flow.dataset()
    flow.write_dataset()
    return flow


def _check_bin_laws(bins, total_rows):
    by_feature = {}
    for r in bins:
        by_feature.setdefault(r.feature, []).append(r)
    for feature, rows in by_feature.items():
        assert len(rows) <= 8
        regular = sorted((r for r in rows if not r.is_missing), key=lambda r: r.bin_id)
        assert all(r.n >= 0.05 * total_rows for r in regular)
        if feature in woe.NUMERIC_FEATURES:
            assert regular[0].lower is None and regular[-1].upper is None
            assert all(a.upper == b.lower for a, b in zip(regular, regular[1:]))
        else:
            levels = [lv for r in regular for lv in r.levels]
            assert len(levels) == len(set(levels))
    return by_feature


def test_fitted_bins_obey_laws(spark, flow):
    train = flow.fit_rows()
    total = train.count()
    by_feature = _check_bin_laws(flow.bins.table.collect(), total)
    for feature, rows in by_feature.items():
        assert sum(r.n for r in rows) == total
    cuts = [r.lower for r in by_feature["credit_score_bureau"] if r.lower is not None]
    assert any(abs(c - 550) <= 15 for c in cuts) and any(abs(c - 680) <= 15 for c in cuts)


def test_monotonic_bins(spark, sf001):
    bins = scorecard.woe_bin_monotonic(spark, sf001).collect()
    by_feature = _check_bin_laws(bins, 0)
    for feature in woe.NUMERIC_FEATURES:
        w = [r.woe for r in sorted(by_feature.get(feature, []), key=lambda r: r.bin_id) if not r.is_missing]
        d = np.diff(w)
        assert np.all(d >= 0) or np.all(d <= 0)


def test_woe_dataset_and_logistic_gradient(spark, flow):
    data = flow.dataset()
    rows = {r.loan_id: r for r in data.collect()}
    assert {k: r.borrower_code for k, r in rows.items()} == {r.loan_id: r.borrower_code for r in flow.rows.collect()}
    model, features = flow.logistic()
    train, _ = flow.train_and_holdout()
    x = np.array([[r[f] for f in features] for r in train.collect()])
    y = np.array([r.is_defaulted for r in train.collect()], dtype=float)
    w, b = model.coefficients.toArray(), model.intercept
    p = 1.0 / (1.0 + np.exp(-(x @ w + b)))
    grad_w = w + (x.T @ (p - y))
    grad_b = np.sum(p - y)
    n = len(y)
    assert np.all(np.abs(grad_w) < 1e-6 * n) and abs(grad_b) < 1e-6 * n


def test_views_are_published(spark, sf001):
    counts = {r.view_name: r.row_count for r in publish_reporting_views(spark, sf001).collect()}
    assert set(counts) == set(VIEW_NAMES)
    assert counts["vw_top_impaired_loans"] == 50
    assert spark.sql("SELECT count(*) FROM vw_credit_portfolio_overview").first()[0] == counts["vw_credit_portfolio_overview"]


def _split_files(spark, src, n, folder):
    # spread the delivery over n files in shuffled order so lines arrive out of order
    df = spark.read.parquet(src).withColumn("_part", (F.abs(F.xxhash64("*")) % n).cast("int"))
    for i in range(n):
        df.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    return [f"{folder}/part{i:02d}" for i in range(n)]


def _stage_files(parts, incoming, upto):
    for i, part in enumerate(parts[:upto]):
        for f in os.listdir(part):
            if f.endswith(".parquet") and not os.path.exists(f"{incoming}/{i:02d}-{f}"):
                shutil.copy(f"{part}/{f}", f"{incoming}/{i:02d}-{f}")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_streaming_ecl_summary_survives_restart(spark, request, folder, out_dir):
    tables_dir = request.getfixturevalue(folder)
    parts = _split_files(spark, f"{tables_dir}/ecl_history.parquet", 4, f"{out_dir}/parts")
    incoming = f"{out_dir}/incoming"
    os.makedirs(incoming)
    _stage_files(parts, incoming, 2)
    EclSummaryStream(spark, f"{out_dir}/work").run(incoming, max_files_per_trigger=1)
    _stage_files(parts, incoming, 4)
    job = EclSummaryStream(spark, f"{out_dir}/work")
    job.run(incoming, max_files_per_trigger=1)
    expected = reporting.dedupe_ecl_snapshots(spark, tables_dir).groupBy("calc_date", "ifrs9_stage").agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum("ead").alias("total_ead"), F.sum("ecl_amount").alias("total_ecl"))
    assert _rows(job.summary()) == _rows(expected)


def test_approximate_quantiles_within_rank_bound(spark, sf001):
    rows = scorecard.training_set(spark, sf001)
    got = scorecard.approx_feature_quantiles(spark, sf001).collect()
    values = {f: sorted(float(r[f]) for r in rows.select(f).collect() if r[f] is not None) for f in woe.NUMERIC_FEATURES}
    last = {}
    for r in got:
        vs = values[r.feature]
        n = len(vs)
        target = int(np.ceil(r.q * n))
        lo = vs.index(r.value) + 1
        hi = n - vs[::-1].index(r.value)
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
        assert r.value >= last.get(r.feature, -np.inf)
        last[r.feature] = r.value
    assert len(got) == 6 * 49


def test_approximate_distinct_borrowers(spark, sf001):
    loans = read_table(spark, sf001, "loans")
    exact = {r.y: r.n for r in loans.groupBy(F.year("origination_date").alias("y")).agg(F.countDistinct("borrower_id").alias("n")).collect()}
    for r in reporting.approx_distinct_borrowers(spark, sf001).collect():
        assert abs(r.distinct_borrowers - exact[r.origination_year]) <= 0.05 * exact[r.origination_year]


def test_full_run_writes_consistent_tables(spark, sf0001, out_dir):
    from loanrisk.plans.run import credit_risk_run

    counts = {r.table_name: r.row_count for r in credit_risk_run(spark, sf0001, out_dir, trees=10).collect()}
    assert counts["staging_report"] == len({r.ifrs9_stage for r in spark.read.parquet(f"{out_dir}/ecl_impairment").collect()})
    assert counts["model_comparison"] == 2
    report = spark.read.parquet(f"{out_dir}/quality_report")
    unique = {(r.table_name, r.columns): r.violations for r in report.filter("check = 'unique'").collect()}
    for key in [("loans", "loan_id"), ("loans", "loan_code"), ("predictions", "pred_id"), ("predictions", "borrower_code"),
                ("ecl_history", "loan_id,calc_date"), ("feature_iv", "iv_id"), ("feature_iv", "feature_name")]:
        assert unique[key] == 0, key
    loans = spark.read.parquet(f"{out_dir}/loans")
    assert loans.count() == counts["loans"] > read_table(spark, sf0001, "loans").count()
