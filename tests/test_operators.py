"""Operators against brute force and their laws, on small rows built here."""

import itertools
import random

import pytest

from loanrisk.operators import metrics, ordering, woe


def _brute_auc_ks(bads, goods):
    wins = sum(1.0 if b > g else 0.5 if b == g else 0.0 for b in bads for g in goods)
    auc = wins / (len(bads) * len(goods))
    ts = sorted(set(bads) | set(goods))
    ks = max(abs(sum(b <= t for b in bads) / len(bads) - sum(g <= t for g in goods) / len(goods)) for t in ts)
    return auc, ks


def _rows(bads, goods):
    return [(s, 1) for s in bads] + [(s, 0) for s in goods]


def test_rank_metrics_example(spark):
    df = spark.createDataFrame(_rows([0.9, 0.6, 0.4], [0.6, 0.3, 0.2, 0.1]), "pd_12m double, is_defaulted int")
    r = metrics.rank_metrics(df).first()
    assert (r.n_rows, r.n_bad) == (7, 3)
    assert r.auc == pytest.approx(0.875) and r.gini == pytest.approx(0.75) and r.ks == pytest.approx(0.75)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rank_metrics_brute_force_with_ties(spark, seed):
    rnd = random.Random(seed)
    bads = [rnd.choice([0.1, 0.2, 0.3, 0.5, 0.7]) for _ in range(40)] + [rnd.random() for _ in range(20)]
    goods = [rnd.choice([0.1, 0.2, 0.3, 0.5]) for _ in range(90)] + [rnd.random() for _ in range(50)]
    rows = _rows(bads, goods) + [(None, 1), (0.4, None), (0.4, 2)]  # made-up odd rows: no score, no label, bad label
    df = spark.createDataFrame(rows, "pd_12m double, is_defaulted int").repartition(7)
    exact = metrics.rank_metrics(df).first()
    auc, ks = _brute_auc_ks(bads, goods)
    assert exact.auc == pytest.approx(auc, abs=1e-12) and exact.ks == pytest.approx(ks, abs=1e-12)
    approx = metrics.approx_rank_metrics(df).first()
    assert abs(approx.auc - auc) < 0.005 and abs(approx.ks - ks) < 0.01
    assert approx.gini == pytest.approx(2 * approx.auc - 1)


def test_rank_metrics_empty_class(spark):
    df = spark.createDataFrame([(0.2, 0), (0.3, 0)], "pd_12m double, is_defaulted int")
    r = metrics.rank_metrics(df).first()
    assert (r.n_rows, r.n_bad, r.auc, r.gini, r.ks) == (2, 0, None, None, None)


def test_positions_are_exact_and_partition_free(spark):
    keys = [f"K{i:05d}" for i in random.Random(5).sample(range(100000), 3000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    want = {k: i + 1 for i, k in enumerate(sorted(keys))}
    for parts in (1, 5, 13):
        got = {r.k: r.position for r in ordering.with_positions(df.repartition(parts), ["k"], ranges=parts + 2).collect()}
        assert got == want


def test_running_totals(spark):
    rows = [(float(i), i % 3, 1) for i in range(500)]
    df = spark.createDataFrame(rows, "s double, a long, b long").repartition(4)
    out = sorted(ordering.with_running_totals(df, "s", ["a", "b"], ranges=6).collect(), key=lambda r: r.s)
    assert [r.cum_b for r in out] == list(range(1, 501))
    assert [r.cum_a for r in out] == list(itertools.accumulate(i % 3 for i in range(500)))


def test_information_value_example(spark):
    rows = [("x", 0)] * 10 + [("x", 1)] * 10 + [("y", 0)] * 30 + [("y", 1)] * 10 + [("z", 0)] * 60
    df = spark.createDataFrame(rows, "f string, is_defaulted int")
    iv = woe.information_value(df, ["f"]).first().information_value
    assert iv == pytest.approx(2.075238, abs=1e-6)


def test_conform_table_rounds_and_fills(spark):
    import datetime as dt
    from decimal import Decimal

    from loanrisk.sources.conform import conform_table

    rows = spark.createDataFrame(
        [("L1", 1.005, None, None), ("L2", -2.675, 5, 1)],
        "loan_code string, loan_amount double, days_past_due int, is_defaulted int",
    )
    out = {r.loan_code: r for r in conform_table(rows, "loans", dt.datetime(2025, 12, 31)).collect()}
    assert out["L1"].loan_amount == Decimal("1.01") and out["L2"].loan_amount == Decimal("-2.68")
    assert (out["L1"].days_past_due, out["L1"].is_defaulted) == (0, 0)
    assert (out["L2"].days_past_due, out["L2"].is_defaulted) == (5, 1)
    assert out["L1"].created_at == dt.datetime(2025, 12, 31) and out["L1"].loan_id is None
