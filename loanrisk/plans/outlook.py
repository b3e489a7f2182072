"""Jobs that look ahead: calibrated PDs, simulated losses, macro scenarios and the run-off of the book."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession

from loanrisk.functions import risk
from loanrisk.operators import calibration, impairment, joins, outlook, sensitivity, simulation, stress
from loanrisk.plans import provisioning
from loanrisk.sources import storage
from loanrisk.sources.tables import Tables

AS_OF = dt.date(2025, 12, 31)


def recalibrate_pds(spark: SparkSession, tables_dir: str, output_dir: str | None = None, curve_dir: str | None = None) -> DataFrame:
    """Every stored PD with its calibrated value.

    Fits the curve on the loan book and saves it under ``output_dir``, or
    applies the curve that an earlier run saved as ``curve_dir``.
    """
    output_dir = output_dir or storage.new_run_dir(spark, "recalibrate_pds")
    if curve_dir:
        curve = IsotonicRegressionModel.load(curve_dir)
    else:
        curve = calibration.fit_curve(provisioning.ecl_inputs(spark, tables_dir))
        if curve is not None:
            curve.save(f"{output_dir}/calibration_curve")
    stored = Tables(spark, tables_dir).predictions.select("pred_id", "pd_12m")
    return calibration.apply_curve(curve, stored)


def simulate_portfolio_losses(
    spark: SparkSession, tables_dir: str, years: int = 10_000, correlation: float = 0.15, seed: int = 42
) -> DataFrame:
    """Expected loss, value at risk and expected shortfall of the performing book over one year."""
    losses = simulation.borrower_losses(provisioning.provisioned_loans(spark, tables_dir))
    borrowers = storage.write_parquet(losses, storage.new_run_dir(spark, "borrower_losses"))
    simulated = storage.write_parquet(
        simulation.simulate_years(borrowers, years, correlation, seed), storage.new_run_dir(spark, "simulated_years")
    )
    return simulation.loss_measures(simulated, borrowers)


def forward_looking_ecl(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, as_of: dt.date = AS_OF, sensitivities_dir: str | None = None
) -> DataFrame:
    """PD and provision of every scored loan, weighted over the current macro scenarios; writes the table.

    ``sensitivities_dir`` names the table ``macro_sensitivities`` that ``fit_macro_sensitivities`` wrote; without
    it, the assumed sensitivities apply.
    """
    t = Tables(spark, tables_dir)
    output_dir = output_dir or storage.new_run_dir(spark, "forward_looking_ecl")
    fitted = spark.read.parquet(sensitivities_dir).collect() if sensitivities_dir else []  # one row per indicator
    sensitivities = {r.term: r.sensitivity for r in fitted} or outlook.SENSITIVITIES
    # one row per scenario of one forecast round
    shifts = [(r.weight, r.shift) for r in outlook.scenario_shifts(t.macro_scenarios, t.macro_credit, as_of, sensitivities).collect()]
    provisioned = provisioning.provisioned_loans(spark, tables_dir, as_of=as_of)
    return storage.write_version(outlook.forward_looking(provisioned, sorted(shifts)), f"{output_dir}/forward_looking_ecl")


def project_loss_runoff(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, haircut=risk.DEFAULT_HAIRCUT) -> DataFrame:
    """Monthly exposure and expected losses of the performing book until it is repaid."""
    t = Tables(spark, tables_dir)
    inputs = joins.ecl_inputs(t.loans, t.borrowers, t.predictions, ("origination_date", "term_months", "interest_rate_pct"))
    return outlook.loss_runoff(impairment.provision(inputs, as_of, haircut), as_of, haircut)


def reverse_stress_test(spark: SparkSession, tables_dir: str, multiples: tuple[str, ...] = ("1.25", "1.5", "2", "3")) -> DataFrame:
    """The smallest rise in the log-odds of default at which total provisions reach each multiple of today's."""
    groups = stress.exposure_groups(provisioning.provisioned_loans(spark, tables_dir))
    return stress.reverse_stress(storage.write_parquet(groups, storage.new_run_dir(spark, "exposure_groups")), list(multiples))


def fit_macro_sensitivities(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """How defaults respond to each macro indicator, beyond the stored PDs.

    Also writes the table ``macro_sensitivities`` for ``forward_looking_ecl``, whose indicators are fractions.
    """
    t = Tables(spark, tables_dir)
    output_dir = output_dir or storage.new_run_dir(spark, "fit_macro_sensitivities")
    inputs = joins.ecl_inputs(t.loans, t.borrowers, t.predictions, ("origination_date",))
    rows = storage.write_parquet(sensitivity.observations(inputs, t.macro_credit), storage.new_run_dir(spark, "macro_observations"))
    fitted = sensitivity.fit_sensitivities(rows)
    terms = []
    if fitted:
        coefficients, n = fitted
        terms = [(name, float(w), n) for name, w in zip([*sensitivity.INDICATORS, "intercept"], coefficients)]
        per_unit = [(name, 100 * w) for name, w, _ in terms[:-1]]
        storage.write_version(spark.createDataFrame(per_unit, "term string, sensitivity double"), f"{output_dir}/macro_sensitivities")
    return spark.createDataFrame(terms, "term string, coefficient double, n_rows bigint")
