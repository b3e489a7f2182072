"""Out-of-time validation: fit on the loans of earlier years, test on those of the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators import metrics, models
from loanrisk.operators.binning import WoeBinning

VALIDATION_SCHEMA = (
    "test_year int, n_train long, n_test long, default_rate double, mean_pd_12m double, auc double, gini double, ks double"
)


def _test_year(train: DataFrame, test: DataFrame) -> tuple:
    """Mean predicted PD, AUC, Gini and KS of a model fitted on ``train`` over the rows of ``test``."""
    bins = WoeBinning().fit(train)
    coded = bins.transform(train).persist()
    features = models.woe_columns(coded)
    model = models.fit_logistic(coded, features)
    coded.unpersist()
    scored = models.default_probability(model, bins.transform(test), features).select("is_defaulted", "probability_of_default").persist()
    mean = scored.agg(F.avg("probability_of_default")).first()[0]
    ranked = metrics.rank_metrics(scored, "probability_of_default").first()
    scored.unpersist()
    return mean, ranked.auc, ranked.gini, ranked.ks


def out_of_time(rows: DataFrame) -> DataFrame:
    """One row per origination year but the first, over labelled rows with an ``origination_date``.

    Bins and model are fitted anew on all rows originated before the year. Without both classes among them there
    is no model, and its columns are NULL. Years are few, so they are run one after the other.
    """
    rows = rows.filter(F.col("is_defaulted").isin(0, 1))
    years = rows.groupBy(F.year("origination_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_defaulted").alias("bad")
    ).orderBy("year").collect()
    table, n_train, bad_train = [], 0, 0
    for y in years:
        if n_train:
            start = F.lit(dt.date(y.year, 1, 1))
            test = rows.filter((F.col("origination_date") >= start) & (F.year("origination_date") == y.year))
            result = _test_year(rows.filter(F.col("origination_date") < start), test) if 0 < bad_train < n_train else (None,) * 4
            table.append((y.year, n_train, y.n, y.bad / y.n, *result))
        n_train, bad_train = n_train + y.n, bad_train + y.bad
    return rows.sparkSession.createDataFrame(table, VALIDATION_SCHEMA)
