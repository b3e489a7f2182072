"""Scorecard jobs: risk-driver ranking, WoE binning, PD models and scoring.

The modelling flow is: labelled training set -> seeded stratified split ->
WoE bins fitted on the training rows -> WoE dataset of all rows (written as a
headed CSV) -> logistic and boosted models fitted on the training rows of the
dataset read back with its schema -> scores of every loan.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.functions import risk
from loanrisk.operators import anonymity, explanations, joins, merges, metrics, models, validation, woe
from loanrisk.operators.binning import WoeBinning, WoeBins, WoeTransformer
from loanrisk.operators.skew import join_splitting_hot_keys
from loanrisk.sources import storage
from loanrisk.sources.tables import Tables

WOE_DATASET_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("borrower_code", T.StringType()),
        T.StructField("is_defaulted", T.IntegerType()),
        *[T.StructField(f"{f}_woe", T.DoubleType()) for f in woe.MODEL_FEATURES],
    ]
)


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan-level modelling table: code, seven candidate drivers and the label."""
    t = Tables(spark, tables_dir)
    return joins.training_set(t.loans, t.borrowers)


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return woe.labelled_training_set(t.loans, t.borrowers)


def information_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw information value of each candidate feature."""
    return woe.information_value(_labelled(spark, tables_dir))


def woe_table(spark: SparkSession, tables_dir: str, cuts=woe.DEFAULT_CUTS) -> DataFrame:
    """Per-bin counts, WoE and IV for fixed cut points."""
    return woe.woe_table(_labelled(spark, tables_dir), cuts)


def iv_feature_selection(spark: SparkSession, tables_dir: str, min_iv: float = 0.02) -> DataFrame:
    """Features whose binned IV reaches ``min_iv``."""
    return woe.iv_feature_selection(woe_table(spark, tables_dir), min_iv)


def stratified_split(spark: SparkSession, tables_dir: str, test_size: float = 0.20, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of the labelled loans, stratified by class."""
    return models.stratified_split(_labelled(spark, tables_dir), test_size, seed)


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 2 % to 98 % quantiles of each numeric driver."""
    return woe.approx_feature_quantiles(training_set(spark, tables_dir))


def _stored_score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return joins.ecl_inputs(t.loans, t.borrowers, t.predictions)


def rank_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC, Gini and KS of stored PDs against default."""
    return metrics.rank_metrics(_stored_score_rows(spark, tables_dir))


def approx_rank_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC, Gini and KS of stored PDs from a bounded score histogram."""
    return metrics.approx_rank_metrics(_stored_score_rows(spark, tables_dir))


def score_stability_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability index of the points-band mix: stored versus a new run."""
    t = Tables(spark, tables_dir)
    expected = t.predictions.groupBy(risk.score_band("scorecard_points").alias("score_band")).agg(
        F.count(F.lit(1)).alias("expected_count"))
    actual = merges.latest_scores(t.score_batch).groupBy(risk.score_band("scorecard_points").alias("score_band")).agg(
        F.count(F.lit(1)).alias("actual_count"))
    bands = spark.createDataFrame([(b,) for b in risk.SCORE_BANDS], "score_band string")
    counts = bands.join(expected, "score_band", "left").join(actual, "score_band", "left").select(
        "score_band",
        F.coalesce("expected_count", F.lit(0)).cast("long").alias("expected_count"),
        F.coalesce("actual_count", F.lit(0)).cast("long").alias("actual_count"),
    )
    e = F.when(F.col("expected_count") == 0, F.lit(woe.ZERO_COUNT)).otherwise(F.col("expected_count").cast("double"))
    a = F.when(F.col("actual_count") == 0, F.lit(woe.ZERO_COUNT)).otherwise(F.col("actual_count").cast("double"))
    # four bands, so the totals window covers four rows
    everything = Window.partitionBy()
    shares = counts.withColumn("_e", e / F.sum(e).over(everything)).withColumn("_a", a / F.sum(a).over(everything))
    psi = (F.col("_a") - F.col("_e")) * F.log(F.col("_a") / F.col("_e"))
    return (
        shares.withColumn("psi_contribution", psi)
        .withColumn("psi_total", F.sum("psi_contribution").over(everything))
        .select("score_band", "expected_count", "actual_count", "psi_contribution", "psi_total")
    )


class ScorecardFlow:
    """One modelling run: split, bins, WoE dataset, models and scores.

    Everything is written to a new folder, ``self.output_dir``, under the
    ``output_dir`` given, so a run can be repeated.
    """

    def __init__(self, spark: SparkSession, rows: DataFrame, output_dir: str | None = None, seed: int = 42,
                 test_size: float = 0.20, fit_on: str = "train", monotonic: bool = False):
        """``rows`` are labelled training-set rows (``woe.labelled_training_set``)."""
        self.spark, self.seed, self.test_size = spark, seed, test_size
        self.fit_on, self.monotonic = fit_on, monotonic
        self.output_dir = storage.new_run_dir(spark, "scorecard", output_dir)
        # split, bins, dataset and models all read this copy, not the join behind it
        self.rows = storage.write_parquet(rows, f"{self.output_dir}/labelled_rows")
        self._split = None
        self._bins = None
        self._flagged = None
        self._models = {}

    @property
    def split(self) -> DataFrame:
        if self._split is None:
            split = models.stratified_split(self.rows, self.test_size, self.seed)
            self._split = storage.write_parquet(split, f"{self.output_dir}/split")
        return self._split

    def fit_rows(self) -> DataFrame:
        if self.fit_on == "all":
            return self.rows
        train_ids = self.split.filter(~F.col("in_holdout")).select("loan_id")
        return self.rows.join(train_ids, "loan_id", "left_semi")

    @property
    def bins(self) -> WoeBins:
        if self._bins is None:
            rows = self.fit_rows()
            if self.fit_on != "all":
                # fitting passes over the rows several times
                rows = storage.write_parquet(rows, f"{self.output_dir}/fit_rows")
            fitted = WoeBinning(monotonic=self.monotonic).fit(rows)
            path = f"{self.output_dir}/woe_bins"
            fitted.save(path)
            self._bins = WoeBins.load(self.spark, path)
        return self._bins

    def write_dataset(self) -> str:
        """Write the WoE dataset of every labelled loan as headed CSV; returns its path."""
        path = f"{self.output_dir}/woe_dataset_csv"
        data = self.bins.transform(self.rows)
        storage.write_csv(data, path)
        return path

    def dataset(self) -> DataFrame:
        """The WoE dataset read back with its schema; fails if ``write_dataset`` has not written it."""
        path = f"{self.output_dir}/woe_dataset_csv"
        fields = [f for f in WOE_DATASET_SCHEMA.fields if f.name in self._dataset_columns()]
        return storage.read_csv(self.spark, path, T.StructType(fields))

    def _dataset_columns(self) -> list[str]:
        return ["loan_id", "borrower_code", "is_defaulted", *[f"{f}_woe" for f in self.bins.features()]]

    def train_and_holdout(self):
        """Training and holdout rows of the WoE dataset, which is parsed and joined with the split once per flow."""
        if self._flagged is None:
            flagged = self.dataset().join(self.split.select("loan_id", "in_holdout"), "loan_id")
            self._flagged = storage.write_parquet(flagged, f"{self.output_dir}/flagged_dataset")
        flagged = self._flagged
        return flagged.filter(~F.col("in_holdout")).drop("in_holdout"), flagged.filter(F.col("in_holdout")).drop("in_holdout")

    def logistic(self):
        """The production model, fitted once per flow and saved under ``models/logistic``."""
        if "logistic" not in self._models:
            train, _ = self.train_and_holdout()
            features = models.woe_columns(train)
            model = models.fit_logistic(train, features)
            model.save(f"{self.output_dir}/models/logistic")
            self._models["logistic"] = (model, features)
        return self._models["logistic"]

    def scoring_pipeline(self):
        """Bins, feature assembly and the production model as one saved ``PipelineModel``.

        Saved under ``models/scoring_pipeline``; ``PipelineModel.load`` of that
        folder scores raw training-set rows (``probability``) with no other input.
        """
        model, features = self.logistic()
        assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
        pipeline = PipelineModel(stages=[WoeTransformer.from_bins(self.bins), assembler, model])
        pipeline.save(f"{self.output_dir}/models/scoring_pipeline")
        return pipeline

    def boosted(self, trees: int = 100):
        """The challenger, fitted once per flow and saved under ``models/boosted``."""
        if "boosted" not in self._models:
            train, _ = self.train_and_holdout()
            features = models.woe_columns(train)
            model = models.fit_boosted(train, features, trees=trees, seed=self.seed)
            model.save(f"{self.output_dir}/models/boosted")
            self._models["boosted"] = (model, features)
        return self._models["boosted"]


def fit_woe_bins(spark: SparkSession, tables_dir: str, fit_on: str = "train", output_dir: str | None = None) -> DataFrame:
    """Supervised WoE bins of the seven drivers, fitted on the training rows and saved."""
    return ScorecardFlow(spark, _labelled(spark, tables_dir), output_dir, fit_on=fit_on).bins.table


def woe_bin_monotonic(spark: SparkSession, tables_dir: str, fit_on: str = "train", output_dir: str | None = None) -> DataFrame:
    """WoE bins whose WoE is monotone across each numeric feature's bins."""
    return ScorecardFlow(spark, _labelled(spark, tables_dir), output_dir, fit_on=fit_on, monotonic=True).bins.table


def _flow_with_dataset(spark: SparkSession, tables_dir: str, output_dir: str | None) -> ScorecardFlow:
    flow = ScorecardFlow(spark, _labelled(spark, tables_dir), output_dir)
    flow.write_dataset()
    return flow


def fit_woe_scorecard(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit bins, write the WoE-coded dataset as headed CSV and return it as read back."""
    return _flow_with_dataset(spark, tables_dir, output_dir).dataset()


def logistic_pd_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Coefficients of the production logistic PD model, which is saved."""
    flow = _flow_with_dataset(spark, tables_dir, output_dir)
    model, features = flow.logistic()
    return models.coefficients(model, features, spark)


def boosted_pd_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None, trees: int = 100) -> DataFrame:
    """Holdout default probabilities of the boosted challenger, which is saved."""
    flow = _flow_with_dataset(spark, tables_dir, output_dir)
    model, features = flow.boosted(trees)
    _, holdout = flow.train_and_holdout()
    scored = models.default_probability(model, holdout, features)
    return scored.select("loan_id", "is_defaulted", F.col("probability_of_default").alias("probability"))


def train_pd_models(spark: SparkSession, tables_dir: str, output_dir: str | None = None, trees: int = 100) -> DataFrame:
    """Fit both models on the training rows and compare them on the holdout; writes the table."""
    flow = _flow_with_dataset(spark, tables_dir, output_dir)
    train, holdout = flow.train_and_holdout()
    n_train, n_holdout = train.count(), holdout.count()
    frames = []
    for name, (model, features) in ((models.LOGISTIC, flow.logistic()), (models.BOOSTED, flow.boosted(trees))):
        scored = models.default_probability(model, holdout, features)
        m = metrics.rank_metrics(scored, score="probability_of_default")
        frames.append(m.select(F.lit(name).alias("model_type"), F.lit(n_train).cast("long").alias("n_train"),
                               F.lit(n_holdout).cast("long").alias("n_holdout"), "auc", "gini", "ks"))
    table = frames[0].unionByName(frames[1])
    return storage.write_parquet(table, f"{flow.output_dir}/model_comparison")


def score_portfolio(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """PDs and points of every modelled loan from the production model."""
    flow = _flow_with_dataset(spark, tables_dir, output_dir)
    model, features = flow.logistic()
    return models.score_portfolio(model, flow.dataset(), features)


def score_and_upsert_predictions(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                                 run_date=merges.DEFAULT_RUN_DATE) -> DataFrame:
    """Score every loan, keep each borrower's highest PD and merge it into the predictions."""
    flow = _flow_with_dataset(spark, tables_dir, output_dir)
    model, features = flow.logistic()
    scores = models.score_portfolio(model, flow.dataset(), features)
    source = storage.write_parquet(models.highest_pd_per_borrower(scores), f"{flow.output_dir}/borrower_scores")
    merged = merges.upsert_predictions(Tables(spark, tables_dir).predictions, source, run_date)
    return storage.write_parquet(merged, f"{flow.output_dir}/predictions")


def out_of_time_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production model fitted on earlier loans only and tested on each following origination year."""
    t = Tables(spark, tables_dir)
    rows = _labelled(spark, tables_dir).join(t.loans.select("loan_id", "origination_date"), "loan_id")
    return validation.out_of_time(storage.write_parquet(rows, storage.new_run_dir(spark, "dated_rows")))


def explain_loan_scores(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every loan's score as points per risk driver, ranked as reasons; writes the points scorecard."""
    flow = _flow_with_dataset(spark, tables_dir, output_dir)
    model, features = flow.logistic()
    card = explanations.points_scorecard(flow.bins.table, model, features)
    storage.write_parquet(card, f"{flow.output_dir}/points_scorecard")
    return explanations.explain_scores(model, flow.dataset(), features)


def release_anonymous_loans(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """What is released of each borrower with a loan, so that outsiders' knowledge always fits at least ten of them.

    Writes the modelling table for outside research: the loans of released borrowers with ranges in place of age and
    income, without ids and codes.
    """
    t = Tables(spark, tables_dir)
    output_dir = storage.new_run_dir(spark, "release_anonymous_loans", output_dir)
    holders = t.borrowers.join(t.loans.select("borrower_id").distinct(), "borrower_id", "left_semi")
    released = storage.write_parquet(anonymity.anonymous_borrowers(holders, f"{output_dir}/_steps"), f"{output_dir}/borrower_groups")
    others = t.borrowers.select("borrower_id", "debt_to_income_ratio", "credit_score_bureau")
    known = released.filter("released").drop("released").join(others, "borrower_id")
    loans = t.loans.select("borrower_id", *joins.LOAN_FEATURES, "is_defaulted")
    storage.write_parquet(join_splitting_hot_keys(loans, known, "borrower_id").drop("borrower_id"), f"{output_dir}/research_loans")
    return released
