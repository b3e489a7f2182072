"""Casting incoming rows to a stored table's declared types.

Values are rounded half away from zero to each decimal column's scale (a
value too large for the column becomes NULL instead of failing the load),
declared defaults are filled, and a column the rows lack is added as NULL or
its default. Strings pass unchanged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.sources import schemas

# Declared column defaults of the stored tables: days past due and the default
# flag are 0, audit timestamps are the load time, a first scoring date is the
# load date.
DEFAULTS = {
    ("loans", "days_past_due"): 0,
    ("loans", "is_defaulted"): 0,
    ("predictions", "calc_date"): "load_date",
}


def conform_table(rows: DataFrame, table: str, load_time: _dt.datetime) -> DataFrame:
    """``rows`` with exactly the columns and types of stored ``table``."""
    out = []
    for field in schemas.TABLES[table].fields:
        value = F.col(field.name) if field.name in rows.columns else F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, T.DecimalType):
            value = F.round(value, field.dataType.scale).try_cast(field.dataType)
        else:
            value = value.try_cast(field.dataType)
        default = DEFAULTS.get((table, field.name))
        if field.name == "created_at":
            default = load_time
        elif default == "load_date":
            default = load_time.date()
        if default is not None:
            value = F.coalesce(value, F.lit(default).cast(field.dataType))
        out.append(value.alias(field.name))
    return rows.select(*out)
