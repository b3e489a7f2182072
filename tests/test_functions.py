"""Column expressions at their boundaries."""

from decimal import Decimal

from loanrisk.functions import risk


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_scorecard_points_examples(spark):
    pds = [0.0, 0.0001, 0.01, 0.10, 0.50, 0.999, 1.0, None]
    got = _one(spark, [(p,) for p in pds], "pd double", risk.scorecard_points("pd"))
    assert got == [752, 752, 619, 550, 487, 300, 300, None]


def test_scorecard_points_never_rise_with_pd(spark):
    pds = [i / 1000 for i in range(0, 1001)]
    got = _one(spark, [(p,) for p in pds], "pd double", risk.scorecard_points("pd"))
    assert all(a >= b for a, b in zip(got, got[1:]))


def test_stage_boundaries(spark):
    rows = [
        (0, 29, Decimal("0.099999")), (0, 30, Decimal("0.01")), (0, 89, Decimal("0.01")), (0, 90, Decimal("0.01")),
        (1, 0, None), (None, None, None), (0, None, Decimal("0.10")), (None, 10, Decimal("0.05")),
    ]
    got = _one(spark, rows, "f int, dpd int, pd decimal(8,6)", risk.ifrs9_stage("f", "dpd", "pd"))
    assert got == [1, 2, 2, 3, 3, 1, 2, 1]


def test_lgd_limits_and_haircut(spark):
    rows = [
        (Decimal("100.00"), Decimal("0.00")), (Decimal("0.00"), Decimal("50.00")), (Decimal("-5.00"), Decimal("1.00")),
        (None, Decimal("1.00")), (Decimal("100.00"), None), (Decimal("100.00"), Decimal("1000.00")),
        (Decimal("100.00"), Decimal("50.00")),
    ]
    schema = "ead decimal(12,2), coll decimal(12,2)"
    got = _one(spark, rows, schema, risk.loss_given_default("ead", "coll", 0.20))
    assert got[:5] == [0.90, 0.05, 0.05, None, None]
    assert got[5] == 0.05
    assert abs(got[6] - 0.60) < 1e-12
    for a, b in zip(_one(spark, rows, schema, risk.loss_given_default("ead", "coll", 0.1)),
                    _one(spark, rows, schema, risk.loss_given_default("ead", "coll", 0.3))):
        assert a is None or a <= b


def test_ecl_within_exposure(spark):
    rows = [(s, Decimal(e), Decimal(c), Decimal(p), Decimal(q))
            for s in (1, 2, 3) for e in ("0.01", "1000.00", "25000.55") for c in ("0.00", "500.00", "99999.99")
            for p in ("0.000000", "0.5", "1.000000") for q in ("0.2", "1.0")]
    df = spark.createDataFrame(rows, "s int, ead decimal(12,2), coll decimal(12,2), p decimal(8,6), q decimal(8,6)")
    out = df.select("ead", risk.expected_credit_loss("s", "p", "q", risk.loss_amount("ead", "coll")).alias("ecl")).collect()
    assert all(Decimal(0) <= r.ecl <= r.ead for r in out)


def test_ecl_rounds_half_away_from_zero(spark):
    # 0.5 * 0.01 * 1.01 = 0.00505 exactly -> 0.01
    rows = [(1, Decimal("0.500000"), Decimal("0.0101"))]
    got = _one(spark, rows, "s int, p decimal(8,6), loss decimal(16,4)", risk.expected_credit_loss("s", "p", "p", "loss"))
    assert got == [Decimal("0.01")]


def test_labels_and_bands(spark):
    got = _one(spark, [(p,) for p in (None, 499, 500, 599, 600, 699, 700)], "p int", risk.score_band("p"))
    assert got == ["4. Excellent (700+)", "1. Poor (< 500)", "2. Fair (500-599)", "2. Fair (500-599)",
                   "3. Good (600-699)", "3. Good (600-699)", "4. Excellent (700+)"]
    ivs = [0.019, 0.02, 0.0999, 0.10, 0.2999, 0.30, 0.50, 0.5001, None]
    got = _one(spark, [(v,) for v in ivs], "v double", risk.iv_strength("v"))
    assert got == ["Not Predictive", "Weak", "Weak", "Medium", "Medium", "Strong", "Strong", "Suspiciously High", None]
    got = _one(spark, [(s,) for s in (1, 2, 3, 0, None)], "s int", risk.stage_label("s"))
    assert got == ["Stage 1 (Performing)", "Stage 2 (SICR)", "Stage 3 (Defaulted)", None, None]


def test_lifetime_pd_at_least_12m(spark):
    got = spark.createDataFrame([(i / 100,) for i in range(101)], "p double").select(
        "p", risk.lifetime_pd("p", 3).alias("lt")).collect()
    assert all(r.lt >= r.p - 1e-15 for r in got)
