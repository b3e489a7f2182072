"""Laws that the groups of released borrowers keep."""

import glob
import random
from decimal import Decimal

import pytest

from loanrisk.operators import anonymity
from loanrisk.plans import scorecard
from loanrisk.sources.tables import read_table


def _check(borrowers, released, least=10):
    """``borrowers`` maps ids to status, age and income; an unknown value counts as -1."""
    assert len(released) == len(borrowers) and {r.borrower_id for r in released} == set(borrowers)
    held = [status for status, _, _ in borrowers.values()]
    common = {s for s in set(held) if held.count(s) >= least and s != "Other"}
    enough = sum(s not in common for s in held) >= least
    groups, low = {}, lambda v: -1 if v is None else v
    for r in released:
        status, age, income = borrowers[r.borrower_id]
        status = status if status in common else "Other"
        assert r.released == (status in common or enough)
        if not r.released:
            assert tuple(r)[2:] == (None,) * 5
            continue
        assert r.employment_status == status
        groups.setdefault((status, *map(low, tuple(r)[3:])), []).append((low(age), low(income)))
    for (_, *ranges), members in groups.items():
        assert len(members) >= least
        for values, bounds in zip(zip(*members), (ranges[:2], ranges[2:])):
            assert [min(values), max(values)] == bounds
            for v in set(values) - {min(values)}:
                assert min(sum(x < v for x in values), sum(x >= v for x in values)) < least
    keys = sorted(groups, key=str)
    for i, (status, a, b, c, d) in enumerate(keys):
        for other, e, f, g, h in keys[i + 1 :]:
            assert status != other or b < e or f < a or d < g or h < c
    return groups


def test_groups_of_many_equal_unknown_and_rare_values(spark, out_dir):
    rng = random.Random(5)
    statuses = ["Employed"] * 20 + [None, "Retired", "Retired ", "Other"]
    people = {i: (rng.choice(statuses), rng.choice([None, *range(18, 70)]), rng.choice([None, Decimal("0.00"), Decimal(rng.randrange(10**6)) / 100])) for i in range(1500)}
    people |= {i: ("Employed", 40, None) for i in range(1500, 2200)} | {9000 + i: (f"rare {i}", 30, None) for i in range(4)}
    schema = "borrower_id long, employment_status string, age int, annual_income decimal(12,2)"
    rows = spark.createDataFrame([(i, *p) for i, p in people.items()], schema)
    whole = _check(people, anonymity.anonymous_borrowers(rows, f"{out_dir}/whole").collect())
    cut = _check(people, anonymity.anonymous_borrowers(rows, f"{out_dir}/cut", most=100).collect())
    assert len(whole) > 50 and len(cut) > 50
    few = {i: ("Employed" if i > 8 else "x", 20, None) for i in range(30)}
    _check(few, anonymity.anonymous_borrowers(spark.createDataFrame([(i, *p) for i, p in few.items()], schema), f"{out_dir}/few").collect())
    assert anonymity.anonymous_borrowers(spark.createDataFrame([], schema), f"{out_dir}/none").count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_release_of_the_loan_book(spark, request, folder, out_dir):
    tables_dir = request.getfixturevalue(folder)
    released = scorecard.release_anonymous_loans(spark, tables_dir, out_dir)
    loans = read_table(spark, tables_dir, "loans")
    holders = read_table(spark, tables_dir, "borrowers").join(loans, "borrower_id", "left_semi").collect()
    _check({b.borrower_id: (b.employment_status, b.age, b.annual_income) for b in holders}, released.collect())
    (path,) = glob.glob(f"{out_dir}/release_anonymous_loans/*/research_loans")
    written = spark.read.parquet(path)
    assert written.count() == loans.join(released.where("released"), "borrower_id").count()
    assert not {"loan_id", "borrower_id", "borrower_code", "age", "annual_income"} & set(written.columns)
