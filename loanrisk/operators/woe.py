"""Information value and weight-of-evidence (WoE) binning.

Definitions (good = ``is_defaulted`` 0, bad = 1): a group's good share is its
good count over the feature's total good count, likewise for bad; a zero
count is taken as 0.99 before the totals are formed. WoE = ln(good share /
bad share); a group's IV contribution is (good share - bad share) * WoE and a
feature's IV is the sum over its groups.

Every pass over loan rows is a Spark aggregate over a long (feature, value)
form of the rows. Only bounded results reach the driver or a single task:
fine cut points (49 per feature) and histograms of about 50 rows per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.operators.joins import training_set

ZERO_COUNT = 0.99
RAW_FEATURES = [
    "borrower_code", "age", "employment_status", "annual_income", "debt_to_income_ratio",
    "credit_score_bureau", "loan_amount", "interest_rate_pct",
]
NUMERIC_FEATURES = ["age", "annual_income", "debt_to_income_ratio", "credit_score_bureau", "loan_amount", "interest_rate_pct"]
CATEGORICAL_FEATURES = ["employment_status"]
MODEL_FEATURES = ["age", "employment_status", "annual_income", "debt_to_income_ratio", "credit_score_bureau", "loan_amount", "interest_rate_pct"]

# Default cut points of the fixed-cut WoE table.
DEFAULT_CUTS = {
    "age": [30, 40, 50, 60],
    "annual_income": [25000, 40000, 60000],
    "debt_to_income_ratio": [0.2, 0.3, 0.4, 0.5],
    "credit_score_bureau": [550, 680],
    "loan_amount": [25000, 50000, 100000],
    "interest_rate_pct": [0.05, 0.075, 0.10],
}

# Quantiles 2 %, 4 %, ..., 98 % that give the fine cut points of binning.
FINE_QUANTILES = [round(0.02 * i, 2) for i in range(1, 50)]

BIN_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("bin_id", T.IntegerType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("levels", T.ArrayType(T.StringType())),
    T.StructField("is_missing", T.BooleanType()),
    T.StructField("n", T.LongType()),
    T.StructField("good", T.LongType()),
    T.StructField("bad", T.LongType()),
    T.StructField("woe", T.DoubleType()),
    T.StructField("bin_iv", T.DoubleType()),
    T.StructField("total_iv", T.DoubleType()),
])


def labelled_training_set(loans: DataFrame, borrowers: DataFrame, label: str = "is_defaulted") -> DataFrame:
    """Training-set rows whose label is 0 (good) or 1 (bad)."""
    return training_set(loans, borrowers).filter(F.col(label).isin(0, 1))


def _long_form(rows: DataFrame, features: list[str], label: str, value_expr) -> DataFrame:
    """One row per (row, feature): feature name, a value column and the bad flag."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), value_expr(f).alias("value")) for f in features])
    return rows.select((F.col(label) == 1).alias("is_bad"), F.explode(cells).alias("c")).select("c.feature", "c.value", "is_bad")


def _smoothed(c: str) -> F.Column:
    return F.when(F.col(c) == 0, F.lit(ZERO_COUNT)).otherwise(F.col(c).cast("double"))


def information_value(rows: DataFrame, features: list[str] = RAW_FEATURES, label: str = "is_defaulted") -> DataFrame:
    """IV of each raw feature, every distinct value (and NULL) forming a group.

    Uses IV = sum(g * ln(g / b)) / G - sum(b * ln(g / b)) / B, which equals the
    share form because shares sum to one; so one aggregate over the group
    counts gives every feature's IV without joining totals back.
    """
    long = _long_form(rows, features, label, lambda f: F.col(f).cast("string"))
    groups = long.groupBy("feature", "value").agg(
        F.count_if(~F.col("is_bad")).alias("good"), F.count_if(F.col("is_bad")).alias("bad")
    )
    g, b = _smoothed("good"), _smoothed("bad")
    log_ratio = F.log(g) - F.log(b)
    per_feature = groups.groupBy("feature").agg(
        F.sum(g).alias("G"), F.sum(b).alias("B"),
        F.sum(g * log_ratio).alias("good_log_sum"), F.sum(b * log_ratio).alias("bad_log_sum"),
    )
    return per_feature.select(
        F.col("feature").alias("feature_name"),
        # an IV is never negative; the difference of two equal sums can be, by rounding
        F.greatest(F.col("good_log_sum") / F.col("G") - F.col("bad_log_sum") / F.col("B"), F.lit(0.0)).alias("information_value"),
    )


def _with_woe(bins: DataFrame) -> DataFrame:
    """Add woe, bin_iv and total_iv to per-bin counts (small table, windows per feature)."""
    per_feature = Window.partitionBy("feature")
    g, b = _smoothed("good"), _smoothed("bad")
    shares = bins.withColumn("_gs", g / F.sum(g).over(per_feature)).withColumn("_bs", b / F.sum(b).over(per_feature))
    return (
        shares.withColumn("woe", F.log(F.col("_gs") / F.col("_bs")))
        .withColumn("bin_iv", (F.col("_gs") - F.col("_bs")) * F.col("woe"))
        .withColumn("total_iv", F.sum("bin_iv").over(per_feature))
        .drop("_gs", "_bs")
    )


def _interval_index(value: F.Column, cuts: list[float]) -> F.Column:
    """Index of the [lower, upper) interval of ``value`` among sorted ``cuts`` (0 = below the first)."""
    expr = F.lit(0)
    for c in cuts:
        expr = expr + (value >= F.lit(float(c))).cast("int")
    return expr


def woe_table(rows: DataFrame, cuts: dict[str, list[float]] = DEFAULT_CUTS, categorical: list[str] = CATEGORICAL_FEATURES,
              label: str = "is_defaulted") -> DataFrame:
    """Counts, default rate inputs, WoE and IV per bin for fixed cut points.

    Numeric bins are [lower, upper) between consecutive cuts with open outer
    edges; each exact string of a categorical feature is a bin; NULL is bin 0.
    Non-empty bins are numbered 1, 2, ... by ascending lower edge or level.
    """
    cuts = {f: sorted(float(c) for c in cs) for f, cs in cuts.items()}
    cells = []
    for f, cs in cuts.items():
        v = F.col(f).cast("double")
        cells.append(F.struct(F.lit(f).alias("feature"), F.when(v.isNotNull(), _interval_index(v, cs)).alias("idx"),
                              F.lit(None).cast("string").alias("level"), v.isNull().alias("is_missing")))
    for f in categorical:
        cells.append(F.struct(F.lit(f).alias("feature"), F.lit(None).cast("int").alias("idx"),
                              F.col(f).alias("level"), F.col(f).isNull().alias("is_missing")))
    long = rows.select((F.col(label) == 1).alias("is_bad"), F.explode(F.array(*cells)).alias("c")).select("c.*", "is_bad")
    counts = long.groupBy("feature", "idx", "level", "is_missing").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("is_bad")).alias("good"), F.count_if(F.col("is_bad")).alias("bad")
    )
    lowers = F.create_map(*[x for f, cs in cuts.items() for x in (F.lit(f), F.array(F.lit(None).cast("double"), *[F.lit(c) for c in cs]))])
    uppers = F.create_map(*[x for f, cs in cuts.items() for x in (F.lit(f), F.array(*[F.lit(c) for c in cs], F.lit(None).cast("double")))])
    order = Window.partitionBy("feature", "is_missing").orderBy(F.col("idx").asc_nulls_first(), F.col("level").asc_nulls_first())
    numbered = counts.withColumn("bin_id", F.when(F.col("is_missing"), F.lit(0)).otherwise(F.dense_rank().over(order)).cast("int"))
    edges = numbered.withColumn(
        "lower", F.when(~F.col("is_missing"), F.element_at(lowers[F.col("feature")], F.col("idx") + 1))
    ).withColumn(
        "upper", F.when(~F.col("is_missing"), F.element_at(uppers[F.col("feature")], F.col("idx") + 1))
    )
    return _with_woe(edges).select(
        "feature", "bin_id", "lower", "upper", "level", "is_missing", "n", "good", "bad", "woe", "bin_iv", "total_iv"
    )


def iv_feature_selection(woe: DataFrame, min_iv: float = 0.02) -> DataFrame:
    """Binned IV per feature and whether it reaches ``min_iv``."""
    return woe.groupBy("feature").agg(F.first("total_iv").alias("total_iv")).withColumn(
        "selected", F.col("total_iv") >= F.lit(float(min_iv))
    )


def fine_cut_points(rows: DataFrame, features: list[str] = NUMERIC_FEATURES, quantiles=FINE_QUANTILES,
                    accuracy: int = 10000) -> dict[str, list[float]]:
    """Approximate quantiles of each numeric feature, in one aggregate pass.

    With ``accuracy`` 10000 the rank of each returned value is within
    0.0001 * n of the exact quantile's rank. Returns at most
    ``len(quantiles)`` values per feature.
    """
    aggs = [F.percentile_approx(F.col(f).cast("double"), list(quantiles), accuracy).alias(f) for f in features]
    row = rows.agg(*aggs).first()
    return {f: list(row[f] or []) for f in features}


def approx_feature_quantiles(rows: DataFrame, features: list[str] = NUMERIC_FEATURES, quantiles=FINE_QUANTILES,
                             accuracy: int = 10000) -> DataFrame:
    """Rows (feature, q, value) of approximate quantiles of each numeric feature."""
    aggs = [F.percentile_approx(F.col(f).cast("double"), list(quantiles), accuracy).alias(f) for f in features]
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    wide = rows.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("values")) for f in features])
    return (
        wide.select(F.explode(cells).alias("c"))
        .select("c.feature", F.arrays_zip(qs.alias("q"), F.col("c.values").alias("value")).alias("z"))
        .select("feature", F.explode("z").alias("p"))
        .select("feature", F.col("p.q").alias("q"), F.col("p.value").alias("value"))
        .filter(F.col("value").isNotNull())
    )
