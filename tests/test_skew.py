"""A borrower holding a third of the loans: the loan join is split, aggregates combine map-side."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanrisk.operators import joins, reports


@pytest.fixture()
def skewed(spark):
    # made-up book: borrower 1 holds a third of 30,000 loans, the rest are spread over 5,000 borrowers
    loans = spark.range(30000).select(
        (F.col("id") + 1).alias("loan_id"),
        F.format_string("LOAN_%010d", F.col("id") + 1).alias("loan_code"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5000 + 2).cast("long").alias("borrower_id"),
        F.lit(Decimal("1000.00")).cast("decimal(12,2)").alias("loan_amount"),
        F.lit(Decimal("800.00")).cast("decimal(12,2)").alias("current_balance"),
        F.lit(Decimal("400.00")).cast("decimal(12,2)").alias("collateral_value"),
        (F.col("id") % 120).cast("int").alias("days_past_due"),
        (F.col("id") % 17 == 0).cast("int").alias("is_defaulted"),
    )
    borrowers = spark.range(1, 5003).select(
        F.col("id").alias("borrower_id"),
        F.format_string("BORR_%010d", F.col("id")).alias("borrower_code"),
        F.lit(Decimal("50000.00")).cast("decimal(12,2)").alias("annual_income"),
        (F.col("id") % 400 + 450).cast("int").alias("credit_score_bureau"),
    )
    predictions = borrowers.select(
        F.col("borrower_id").alias("pred_id"), "borrower_code",
        F.lit(Decimal("0.050000")).cast("decimal(8,6)").alias("pd_12m"),
        F.lit(Decimal("0.140000")).cast("decimal(8,6)").alias("pd_lifetime"),
        F.lit(600).alias("scorecard_points"),
    )
    return loans, borrowers, predictions


def test_hot_borrower_join_is_split(spark, skewed):
    loans, borrowers, predictions = skewed
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = joins.ecl_inputs(loans, borrowers, predictions)
        assert len(df.collect()) == 30000
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        assert "skew=true" in plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_borrower_aggregate_is_exact(spark, skewed):
    loans, borrowers, _ = skewed
    rows = {r.borrower_id: r for r in reports.borrower_exposure(loans, borrowers).collect()}
    assert rows[1].loans == 10000 and rows[1].total_balance == Decimal("8000000.00")
    assert sum(r.loans for r in rows.values()) == 30000


def test_explicit_hot_key_split_gives_the_same_rows(spark, skewed):
    from loanrisk.operators import skew

    loans, borrowers, predictions = skewed
    assert skew.hot_keys(loans, "borrower_id", 0.05) == [1]
    plain = sorted(tuple(r) for r in joins.ecl_inputs(loans, borrowers, predictions).collect())
    spark.conf.set(skew.SETTING, "0.05")
    try:
        split = joins.ecl_inputs(loans, borrowers, predictions)
        assert "BroadcastHashJoin" in split._jdf.queryExecution().executedPlan().toString()
        assert sorted(tuple(r) for r in split.collect()) == plain
    finally:
        spark.conf.unset(skew.SETTING)
