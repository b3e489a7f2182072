"""Merges of delivered rows into stored tables, and cascading deletes.

Parquet tables have no MERGE statement, so a merge is a join that returns the
whole new table; the caller writes it to a new location. Delivered rows are
first reduced to one per business key with an aggregate, which combines
map-side and keeps a repeated key from multiplying stored rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions import risk
from loanrisk.functions.numeric import to_decimal
from loanrisk.functions.risk import nan_to_null
from loanrisk.operators.keys import assign_ids
from loanrisk.sources.schemas import PROB

DEFAULT_RUN_DATE = _dt.date(2025, 12, 31)
PREDICTION_COLUMNS = ["pred_id", "borrower_code", "pd_12m", "pd_lifetime", "scorecard_points", "model_type", "calc_date"]
IV_COLUMNS = ["iv_id", "feature_name", "information_value", "predictive_power"]


def latest_scores(score_batch: DataFrame) -> DataFrame:
    """One scoring line per exact borrower code, as stored values.

    The latest ``scored_at`` wins; among lines tied on it the largest PD wins,
    NULL and NaN counting lowest. PDs become decimals rounded half away from
    zero to 6 places (NaN becomes NULL; a value too large for the column fails
    the run, so that no score is lost unseen).
    """
    pd = nan_to_null("pd_12m")
    key = F.struct(
        F.col("scored_at"), pd.isNotNull().alias("_has_pd"), pd.alias("_pd"),
        nan_to_null("pd_lifetime").alias("pd_lifetime"), F.col("scorecard_points"), F.col("model_type"),
    )
    best = score_batch.groupBy("borrower_code").agg(F.max(key).alias("b"))
    return best.select(
        "borrower_code",
        to_decimal("b._pd", 6, PROB).alias("pd_12m"),
        to_decimal("b.pd_lifetime", 6, PROB).alias("pd_lifetime"),
        F.col("b.scorecard_points").alias("scorecard_points"),
        F.col("b.model_type").alias("model_type"),
    )


def upsert_predictions(predictions: DataFrame, source: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Merge one-row-per-code ``source`` scores into the stored predictions.

    Stored rows whose code matches take the new PDs, points and model type and
    keep ``pred_id`` and ``calc_date`` (all stored rows sharing the code do).
    New codes get ``pred_id`` = largest stored id + code rank and ``calc_date``
    = ``run_date``. Other rows are unchanged, so a second merge of the same
    source gives the same table.
    """
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    src = source.select(
        "borrower_code",
        *[F.col(c).alias(f"_new_{c}") for c in ("pd_12m", "pd_lifetime", "scorecard_points", "model_type")],
        F.lit(True).alias("_matched"),
    )
    stored = predictions.join(src, "borrower_code", "left")
    updated = stored.select(
        "pred_id", "borrower_code",
        *[
            F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            for c in ("pd_12m", "pd_lifetime", "scorecard_points", "model_type")
        ],
        "calc_date",
    )
    fresh = source.join(predictions.select("borrower_code"), "borrower_code", "left_anti")
    ids = assign_ids(fresh.select("borrower_code"), "borrower_code", predictions, "pred_id")
    inserted = fresh.join(ids, "borrower_code").select(
        "pred_id", "borrower_code", "pd_12m", "pd_lifetime", "scorecard_points", "model_type",
        F.lit(run_date).alias("calc_date"),
    )
    return updated.select(*PREDICTION_COLUMNS).unionByName(inserted.select(*PREDICTION_COLUMNS))


def merge_information_values(feature_iv: DataFrame, computed: DataFrame) -> DataFrame:
    """Merge computed ``(feature_name, information_value)`` rows into the stored IV table.

    Matched names (exact, case counts) keep ``iv_id``; the value is stored half
    up to 6 decimals and the label comes from the unrounded value. New names
    get ``iv_id`` = largest stored id + name rank. Unmatched stored rows pass.
    """
    src = computed.select(
        "feature_name",
        F.round(F.col("information_value"), 6).try_cast(PROB).alias("_iv"),
        risk.iv_strength("information_value").alias("_power"),
        F.lit(True).alias("_matched"),
    )
    stored = feature_iv.join(src, "feature_name", "left").select(
        "iv_id", "feature_name",
        F.when(F.col("_matched"), F.col("_iv")).otherwise(F.col("information_value")).alias("information_value"),
        F.when(F.col("_matched"), F.col("_power")).otherwise(F.col("predictive_power")).alias("predictive_power"),
    )
    fresh = src.join(feature_iv.select("feature_name"), "feature_name", "left_anti")
    ids = assign_ids(fresh.select("feature_name"), "feature_name", feature_iv, "iv_id")
    inserted = fresh.join(ids, "feature_name").select(
        "iv_id", "feature_name", F.col("_iv").alias("information_value"), F.col("_power").alias("predictive_power")
    )
    return stored.select(*IV_COLUMNS).unionByName(inserted.select(*IV_COLUMNS))


def cascade_delete(borrowers: DataFrame, loans: DataFrame, ecl: DataFrame, borrower_ids: Iterable[int]) -> dict[str, DataFrame]:
    """Remove the given borrowers, their loans and those loans' ECL rows.

    ``borrower_ids`` are the ids a caller lists, so they are few and broadcast:
    loans are filtered where they lie, however many belong to one borrower.
    Loans without a borrower and ECL rows without a loan stay; predictions are
    not touched.
    """
    ids = F.broadcast(borrowers.sparkSession.createDataFrame([(int(i),) for i in set(borrower_ids)], "borrower_id bigint"))
    kept_borrowers = borrowers.join(ids, "borrower_id", "left_anti")
    removed_loans = loans.join(ids, "borrower_id", "left_semi").select("loan_id")
    kept_loans = loans.join(ids, "borrower_id", "left_anti")
    kept_ecl = ecl.join(removed_loans, "loan_id", "left_anti")
    return {"borrowers": kept_borrowers, "loans": kept_loans, "ecl_history": kept_ecl}
