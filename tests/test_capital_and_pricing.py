"""Regulatory capital, reverse stress test, macro sensitivities, merged borrowers and break-even rates against plain Python."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.operators import capital, sensitivity, stress
from loanrisk.plans import outlook, provisioning
from loanrisk.sources.tables import read_table


def test_capital_of_known_loans(spark):
    rows = [(1, 1, 0.01, 45000.0, 0.0), (2, 2, 1.0, 100.0, 0.0), (3, 3, None, 70.0, 0.0), (4, 1, None, 70.0, 0.0), (5, 3, 0.5, None, 0.0), (6, 1, 0.0, 100.0, 0.0)]
    book = spark.createDataFrame(rows, "loan_id long, ifrs9_stage int, pd_12m double, loss_amount double, ecl_amount double")
    found = {r.loan_id: r for r in capital.regulatory_capital(book).collect()}
    assert math.isclose(found[1].risk_weighted_assets, 45770, rel_tol=1e-4) and math.isclose(found[1].expected_loss, 450)
    assert (found[2].capital, found[2].expected_loss) == (0, 100) and (found[3].capital, found[3].expected_loss) == (0, 70)
    assert found[4].capital is found[4].expected_loss is found[5].capital is found[5].expected_loss is None
    assert found[6].capital > 0 and math.isclose(found[6].expected_loss, 0.05)


def test_no_capital_is_negative(spark, odd, out_dir):
    result = provisioning.regulatory_capital(spark, odd, out_dir)
    assert result.count() == provisioning.ecl_inputs(spark, odd).count() and result.where("capital < 0").count() == 0
    assert min(capital.capital_per_loss(i / 5000) for i in range(5001)) >= 0


def _total(book, s):
    q = book.pd_12m.astype(float).clip(0.0001, 0.9999)
    p = 1 / (1 + np.exp(-(np.log(q / (1 - q)) + s)))
    second = (book.ifrs9_stage == 2) | (book.ifrs9_stage == 1) & (p >= 0.10)
    p = np.where(book.ifrs9_stage == 3, 1, np.where(second, 1 - (1 - p) ** 3, p))
    return (p * book.loss_amount.astype(float)).sum(), second.sum()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stress_is_the_smallest_that_reaches_each_multiple(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    book = provisioning.provisioned_loans(spark, tables_dir).where("loss_amount IS NOT NULL AND (ifrs9_stage = 3 OR pd_12m IS NOT NULL)")
    book = book.select("ifrs9_stage", "pd_12m", "loss_amount").toPandas()
    today, most = _total(book, 0)[0], _total(book, 50)[0]
    for r in outlook.reverse_stress_test(spark, tables_dir).collect():
        target = float(r.multiple) * today
        if r.stress is None:
            assert most < target
            continue
        total, second = _total(book, float(r.stress))
        assert math.isclose(total, r.total_ecl) and second == r.stage_2_loans and r.total_ecl >= target
        assert _total(book, float(r.stress) - 0.0001)[0] < target


def test_stress_of_a_book_without_loans_or_out_of_reach(spark):
    schema = "ifrs9_stage int, pd_12m double, loss_amount double"
    for rows, expected in (([], (0, 0.0, 0)), ([(3, None, 5.0)], (None, None, None))):
        groups = stress.exposure_groups(spark.createDataFrame(rows, schema))
        assert [tuple(r)[1:] for r in stress.reverse_stress(groups, ["2"]).collect()] == [expected]


def test_sensitivities_leave_no_slope(spark, sf001, out_dir):
    found = {r.term: r for r in outlook.fit_macro_sensitivities(spark, sf001, out_dir).collect()}
    macro = read_table(spark, sf001, "macro_credit").toPandas()
    inputs = provisioning.ecl_inputs(spark, sf001).join(read_table(spark, sf001, "loans").select("loan_id", "origination_date"), "loan_id")
    loans = inputs.where("pd_12m IS NOT NULL AND is_defaulted IN (0, 1)").select("pd_12m", "is_defaulted", "origination_date").toPandas()
    number = lambda d: d.year * 12 + d.month
    months, ahead = macro.record_date.map(number), {}
    for month in set(loans.origination_date.map(number)):
        year = macro[(months > month) & (months <= month + 12)][sensitivity.INDICATORS].astype(float)
        ahead[month] = (year.mean() * 100).tolist()
    x = np.array([ahead[number(d)] for d in loans.origination_date])
    known = ~np.isnan(x).any(axis=1)
    x, y, q = x[known], loans.is_defaulted[known].to_numpy(), loans.pd_12m[known].astype(float).clip(0.0001, 0.9999).to_numpy()
    w = np.array([found[c].coefficient for c in sensitivity.INDICATORS])
    p = 1 / (1 + np.exp(-(np.log(q / (1 - q)) + found["intercept"].coefficient + x @ w)))
    assert {r.n_rows for r in found.values()} == {known.sum()}
    assert math.isclose(p.sum(), y.sum(), rel_tol=1e-9) and np.abs(w + (p - y) @ x).max() < 1e-6 * len(y)
    (stored,) = [path for path, names, _ in os.walk(out_dir) if path.endswith("macro_sensitivities")]
    assert {r.term: r.sensitivity for r in spark.read.parquet(stored).collect()} == {c: 100 * v for c, v in zip(sensitivity.INDICATORS, w)}
    assumed, fitted = (outlook.forward_looking_ecl(spark, sf001, sensitivities_dir=d).agg(F.sum("ecl_forward")).first()[0] for d in (None, stored))
    assert assumed != fitted


def test_one_outcome_has_no_sensitivities(spark):
    rows = spark.createDataFrame([(0.1, 0.0, 1.0, 2.0, 3.0)], "odds double, y double, gdp_growth_pct double, unemployment_rate_pct double, ecb_refi_rate_pct double")
    assert sensitivity.fit_sensitivities(rows) is None and sensitivity.fit_sensitivities(rows.limit(0)) is None


def _value(rate, amount, n, recovered, p, funding):
    """Month by month: the principal owed shrinks by each instalment less interest."""
    i, total, owed = rate / 12, 0.0, amount
    instalment = amount / n if not rate else amount * i / (1 - (1 + i) ** -n)
    for k in range(1, n + 1):
        alive, before = (1 - p) ** (k / 12), (1 - p) ** ((k - 1) / 12)
        loss = min(max(owed - recovered, 0.05 * owed), 0.90 * owed)
        total += (alive * instalment + (before - alive) * (owed - loss)) / (1 + funding / 12) ** k
        owed -= instalment - owed * i
    return total
