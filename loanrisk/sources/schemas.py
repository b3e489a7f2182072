"""Explicit schemas of the stored and delivered tables.

Money is decimal(12,2), rates and ratios are fractions, PDs and IVs carry six
decimals and audit timestamps have no time zone. Reading with these schemas
instead of inferring keeps types stable between deliveries.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(6, 4)
RATIO = T.DecimalType(5, 4)
PROB = T.DecimalType(8, 6)
TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BORROWERS = _schema(
    ("borrower_id", T.LongType()),
    ("borrower_code", T.StringType()),
    ("age", T.IntegerType()),
    ("employment_status", T.StringType()),
    ("annual_income", MONEY),
    ("debt_to_income_ratio", RATIO),
    ("credit_score_bureau", T.IntegerType()),
    ("created_at", TS),
)

LOANS = _schema(
    ("loan_id", T.LongType()),
    ("loan_code", T.StringType()),
    ("borrower_id", T.LongType()),
    ("origination_date", T.DateType()),
    ("loan_amount", MONEY),
    ("interest_rate_pct", RATE),
    ("term_months", T.IntegerType()),
    ("collateral_value", MONEY),
    ("current_balance", MONEY),
    ("days_past_due", T.IntegerType()),
    ("is_defaulted", T.IntegerType()),
    ("created_at", TS),
)

LOAN_BATCH = _schema(
    ("loan_code", T.StringType()),
    ("borrower_code", T.StringType()),
    ("origination_date", T.DateType()),
    ("loan_amount", T.DoubleType()),
    ("interest_rate_pct", T.DoubleType()),
    ("term_months", T.IntegerType()),
    ("collateral_value", T.DoubleType()),
    ("current_balance", T.DoubleType()),
    ("days_past_due", T.IntegerType()),
    ("is_defaulted", T.IntegerType()),
    ("created_at", TS),
)

PREDICTIONS = _schema(
    ("pred_id", T.LongType()),
    ("borrower_code", T.StringType()),
    ("pd_12m", PROB),
    ("pd_lifetime", PROB),
    ("scorecard_points", T.IntegerType()),
    ("model_type", T.StringType()),
    ("calc_date", T.DateType()),
    ("created_at", TS),
)

SCORE_BATCH = _schema(
    ("borrower_code", T.StringType()),
    ("pd_12m", T.DoubleType()),
    ("pd_lifetime", T.DoubleType()),
    ("scorecard_points", T.IntegerType()),
    ("model_type", T.StringType()),
    ("scored_at", TS),
)

ECL_HISTORY = _schema(
    ("ecl_id", T.LongType()),
    ("loan_id", T.LongType()),
    ("calc_date", T.DateType()),
    ("ifrs9_stage", T.IntegerType()),
    ("pd_12m", PROB),
    ("pd_lifetime", PROB),
    ("lgd", RATE),
    ("ead", MONEY),
    ("ecl_amount", MONEY),
    ("created_at", TS),
)

FEATURE_IV = _schema(
    ("iv_id", T.LongType()),
    ("feature_name", T.StringType()),
    ("information_value", PROB),
    ("predictive_power", T.StringType()),
    ("created_at", TS),
)

MACRO_CREDIT = _schema(
    ("macro_id", T.LongType()),
    ("record_date", T.DateType()),
    ("gdp_growth_pct", RATE),
    ("unemployment_rate_pct", RATE),
    ("ecb_refi_rate_pct", RATE),
)

_FORECAST = T.StructType([T.StructField("forecast_date", T.DateType()), *MACRO_CREDIT.fields[2:]])

MACRO_SCENARIOS = _schema(
    ("scenario_id", T.LongType()),
    ("published_on", T.DateType()),
    ("scenario", T.StringType()),
    ("weight", T.DecimalType(5, 4)),
    ("path", T.ArrayType(_FORECAST)),
)

TABLES = {
    "borrowers": BORROWERS,
    "loans": LOANS,
    "loan_batch": LOAN_BATCH,
    "predictions": PREDICTIONS,
    "score_batch": SCORE_BATCH,
    "ecl_history": ECL_HISTORY,
    "feature_iv": FEATURE_IV,
    "macro_credit": MACRO_CREDIT,
    "macro_scenarios": MACRO_SCENARIOS,
}

# Declared constraints of the stored tables: required (NOT NULL) columns,
# maximum string lengths in characters, and unique keys.
REQUIRED = {
    "borrowers": [c for c in BORROWERS.names if c != "created_at"],
    "loans": [c for c in LOANS.names if c not in ("borrower_id", "created_at")],
    "predictions": [c for c in PREDICTIONS.names if c != "created_at"],
    "ecl_history": [c for c in ECL_HISTORY.names if c not in ("loan_id", "created_at")],
    "feature_iv": ["iv_id", "feature_name", "information_value", "predictive_power"],
    "macro_credit": list(MACRO_CREDIT.names),
}

MAX_LENGTH = {
    "borrowers": {"borrower_code": 20, "employment_status": 50},
    "loans": {"loan_code": 20},
    "predictions": {"borrower_code": 20, "model_type": 50},
    "feature_iv": {"feature_name": 100, "predictive_power": 50},
}

UNIQUE_KEYS = {
    "borrowers": [["borrower_id"], ["borrower_code"]],
    "loans": [["loan_id"], ["loan_code"]],
    "predictions": [["pred_id"], ["borrower_code"]],
    "ecl_history": [["ecl_id"], ["loan_id", "calc_date"]],
    "feature_iv": [["iv_id"], ["feature_name"]],
    "macro_credit": [["macro_id"], ["record_date"]],
}

FOREIGN_KEYS = [
    ("loans", "borrower_id", "borrowers", "borrower_id"),
    ("ecl_history", "loan_id", "loans", "loan_id"),
]
