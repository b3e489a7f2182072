"""The whole credit-risk flow in one Spark application, and the published views.

Steps: load the loan delivery; rank the raw drivers by IV and merge the IV
table; fit WoE bins and write the WoE dataset; fit and compare the logistic
and boosted PD models; score every loan and merge the predictions; provision
ECL and replace the ECL table; publish the reporting views; run the quality
checks. Each step reads the tables the previous step wrote, so lineage stays
short and a failed step can be rerun from stored inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators import impairment, intake, joins, merges, metrics, models, quality, reports, snapshots, woe
from loanrisk.plans.scorecard import ScorecardFlow
from loanrisk.sources import storage
from loanrisk.sources.tables import Tables

VIEW_NAMES = [
    "vw_credit_portfolio_overview",
    "vw_ifrs9_ecl_summary",
    "vw_scorecard_distribution",
    "vw_top_impaired_loans",
    "vw_feature_iv_rankings",
]


def register_views(loans: DataFrame, borrowers: DataFrame, predictions: DataFrame, ecl: DataFrame,
                   feature_iv: DataFrame, calc_date=None) -> list[str]:
    """Publish the five reporting views as temporary views for SQL users.

    Views are lazy plans: a query against them is optimised together with the
    view definition. Callers sort their own results; a view's order is not
    kept by later queries.
    """
    snap = snapshots.snapshot(ecl, calc_date)
    views = {
        "vw_credit_portfolio_overview": joins.portfolio_overview(loans, borrowers, predictions, snap),
        "vw_ifrs9_ecl_summary": reports.ecl_summary(snap),
        "vw_scorecard_distribution": reports.scorecard_distribution(predictions),
        "vw_top_impaired_loans": reports.top_impaired_loans(joins.impaired_exposures(snap, loans, borrowers, predictions)),
        "vw_feature_iv_rankings": reports.feature_iv_rankings(feature_iv),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def _view_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    frames = [
        spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}")
        for n in names
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def publish_reporting_views(spark: SparkSession, tables_dir: str, calc_date=None) -> DataFrame:
    """Register the reporting views over the stored tables; returns each view's row count."""
    t = Tables(spark, tables_dir)
    names = register_views(t.loans, t.borrowers, t.predictions, t.ecl_history, t.feature_iv, calc_date)
    return _view_counts(spark, names)


def credit_risk_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None, as_of="2025-12-31",
                    trees: int = 100) -> DataFrame:
    """Run every stage from the loan delivery to the reports; returns one row per written table."""
    out = output_dir or storage.new_run_dir(spark, "credit_risk_run")
    t = Tables(spark, tables_dir)
    written: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame, partition_by=None) -> DataFrame:
        written[name] = storage.write_version(df, f"{out}/{name}", partition_by)
        return written[name]

    keep("loan_quarantine", intake.quarantine(intake.classify(t.loan_batch, t.borrowers)))
    loans = keep("loans", intake.load(t.loans, t.loan_batch, t.borrowers))
    borrowers = t.borrowers

    rows = woe.labelled_training_set(loans, borrowers)
    feature_iv = keep("feature_iv", merges.merge_information_values(t.feature_iv, keep("_raw_information_values", woe.information_value(rows))))

    flow = ScorecardFlow(spark, rows, f"{out}/scorecard")
    flow.write_dataset()
    keep("woe_bins", flow.bins.table)
    _, holdout = flow.train_and_holdout()
    logistic, features = flow.logistic()
    flow.scoring_pipeline()
    boosted, _ = flow.boosted(trees)
    comparison = []
    for name, model in ((models.LOGISTIC, logistic), (models.BOOSTED, boosted)):
        scored = models.default_probability(model, holdout, features)
        comparison.append(metrics.rank_metrics(scored, score="probability_of_default").select(F.lit(name).alias("model_type"), "*"))
    keep("model_comparison", comparison[0].unionByName(comparison[1]))

    scores = models.score_portfolio(logistic, flow.dataset(), features)
    best = keep("_borrower_scores", models.highest_pd_per_borrower(scores))
    predictions = keep("predictions", merges.upsert_predictions(t.predictions, best))

    provisioned = keep("_provisioned", impairment.provision(joins.ecl_inputs(loans, borrowers, predictions), as_of=as_of))
    ecl = keep("ecl_impairment", impairment.ecl_snapshot(provisioned), ["calc_date"])
    keep("staging_report", impairment.staging_report(impairment.staging_summary(provisioned)))
    keep("top_exposures_report", impairment.top_exposures_report(provisioned))

    ecl_history = ecl.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    register_views(loans, borrowers, predictions, ecl_history, feature_iv)
    stored = {"borrowers": borrowers, "loans": loans, "predictions": predictions, "ecl_history": ecl_history,
              "feature_iv": feature_iv, "macro_credit": t.macro_credit}
    keep("quality_report", quality.quality_report(stored))

    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in written.items() if not name.startswith("_")
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)
