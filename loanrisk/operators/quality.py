"""Data-quality checks of the stored tables.

Declared constraints (NOT NULL, string lengths, unique and foreign keys) are
not enforced by Parquet, so they are checked as jobs that count violations.
Each check is one aggregate per table; key checks aggregate the keys first,
so a key held by many rows costs one row per task in the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.sources import schemas


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stack(agg_row: DataFrame, entries: list[tuple], schema_cols: list[str]) -> DataFrame:
    """Turn one wide aggregate row into one row per entry (label values..., count column)."""
    rows = [F.struct(*[F.lit(v).alias(c) for v, c in zip(labels, schema_cols)], F.col(col).alias("violations")) for *labels, col in entries]
    return agg_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def check_row_count(table: DataFrame, table_name: str = "loans", minimum: int = 2000) -> DataFrame:
    """The table holds at least ``minimum`` rows (repeated rows counted)."""
    return table.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count",
        F.lit(minimum).cast("long").alias("minimum"),
        (F.col("row_count") >= minimum).alias("passed"),
    )


# Value bounds of the stored predictions.
PREDICTION_BOUNDS = [("pd_12m", 0.0, 1.0), ("pd_lifetime", 0.0, 1.0), ("scorecard_points", 300.0, 850.0)]


def check_ranges(table: DataFrame, bounds=PREDICTION_BOUNDS, table_name: str = "predictions") -> DataFrame:
    """Non-NULL values outside their closed bounds, per column; one pass."""
    aggs = [F.count_if(~F.col(c).cast("double").between(lo, hi)).alias(f"v{i}") for i, (c, lo, hi) in enumerate(bounds)]
    wide = table.agg(*aggs)
    rows = [
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit(float(lo)).alias("lower_bound"), F.lit(float(hi)).alias("upper_bound"),
                 F.col(f"v{i}").cast("long").alias("violations"))
        for i, (c, lo, hi) in enumerate(bounds)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*").withColumn("passed", F.col("violations") == 0)


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs in required columns and over-long strings, one row per (table, column, rule)."""
    frames = []
    for name, df in tables.items():
        entries, aggs = [], []
        for c in schemas.REQUIRED.get(name, []):
            key = f"n_{c}"
            aggs.append(F.count_if(F.col(c).isNull()).alias(key))
            entries.append((name, c, "not_null", key))
        for c, limit in schemas.MAX_LENGTH.get(name, {}).items():
            key = f"l_{c}"
            aggs.append(F.count_if(F.char_length(c) > limit).alias(key))
            entries.append((name, c, "max_length", key))
        if aggs:
            frames.append(_stack(df.agg(*aggs), entries, ["table_name", "column_name", "rule"]))
    return _union(frames).withColumn("violations", F.col("violations").cast("long"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared key: key values held by several rows, and the rows holding them.

    All keys of one table are counted in a single pass with grouping sets
    (one shuffle per table, not per key); rows with a NULL in a key column are
    left out of that key's groups.
    """
    frames = []
    for name, df in tables.items():
        keys = schemas.UNIQUE_KEYS.get(name, [])
        if not keys:
            continue
        columns = list(dict.fromkeys(c for key in keys for c in key))
        sets = [[F.col(c) for c in key] for key in keys]
        counted = df.groupingSets(sets, *columns).agg(
            F.count(F.lit(1)).alias("n"), F.grouping_id(*columns).alias("_gid")
        )
        per_key = []
        for key in keys:
            gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in key)
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
            repeated = (F.col("_gid") == gid) & present & (F.col("n") > 1)
            per_key.append(F.struct(
                F.lit(",".join(key)).alias("key_columns"),
                F.count_if(repeated).alias("duplicate_keys"),
                F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).alias("duplicate_rows"),
            ))
        wide = counted.agg(F.array(*per_key).alias("keys"))
        frames.append(
            wide.select(F.explode("keys").alias("k")).select(
                F.lit(name).alias("table_name"), "k.key_columns",
                F.col("k.duplicate_keys").cast("long").alias("duplicate_keys"),
                F.col("k.duplicate_rows").cast("long").alias("duplicate_rows"),
            )
        )
    return _union(frames)


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL foreign key names no parent row, and NULL keys.

    Child keys are counted first, so the join to the parent keys sees one row
    per distinct key however many children share it.
    """
    frames = []
    for child, ckey, parent, pkey in schemas.FOREIGN_KEYS:
        counts = tables[child].groupBy(F.col(ckey).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parents = tables[parent].select(F.col(pkey).alias("k")).distinct().withColumn("has_parent", F.lit(True))
        flagged = counts.join(parents, "k", "left")
        frames.append(
            flagged.agg(
                F.coalesce(F.sum(F.when(F.col("k").isNotNull() & F.col("has_parent").isNull(), F.col("n"))), F.lit(0)).alias("orphan_rows"),
                F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
            ).select(
                F.lit(f"{child}.{ckey}").alias("child"), F.lit(f"{parent}.{pkey}").alias("parent"),
                F.col("orphan_rows").cast("long"), F.col("null_rows").cast("long"),
            )
        )
    return _union(frames)


def check_score_batch(score_batch: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Problem lines of a delivered scoring run, one row per rule."""
    pd = F.col("pd_12m")
    per_code = score_batch.groupBy("borrower_code").agg(F.count(F.lit(1)).alias("n"))
    known = borrowers.select("borrower_code").distinct().withColumn("known", F.lit(True))
    code_rules = per_code.join(known, "borrower_code", "left").agg(
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("unknown_borrower"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeated_code"),
    )
    distinct_lines = score_batch.distinct().agg(F.count(F.lit(1))).scalar()
    wide = score_batch.agg(
        F.count_if(pd.isNull() | F.isnan(pd)).alias("pd_missing"),
        F.count_if(~F.isnan(pd) & ((pd < 0) | (pd > 1))).alias("pd_out_of_range"),
        F.count_if(~F.col("scorecard_points").between(300, 850)).alias("points_out_of_range"),
        (F.count(F.lit(1)) - distinct_lines).alias("exact_repeat"),
    ).select(
        "*",
        code_rules.select("unknown_borrower").scalar().alias("unknown_borrower"),
        code_rules.select("repeated_code").scalar().alias("repeated_code"),
    )
    rules = ["pd_missing", "pd_out_of_range", "points_out_of_range", "unknown_borrower", "repeated_code", "exact_repeat"]
    rows = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def normal_code(code) -> F.Column:
    """Borrower code with surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(F.col(code) if isinstance(code, str) else code, r"^\s+|\s+$", ""))


def borrower_code_variants(borrowers: DataFrame, predictions: DataFrame) -> DataFrame:
    """Normal forms held by two or more distinct exact codes across both tables."""
    b = borrowers.groupBy("borrower_code").agg(F.count(F.lit(1)).alias("nb"))
    p = predictions.groupBy("borrower_code").agg(F.count(F.lit(1)).alias("np"))
    codes = b.join(p, "borrower_code", "full_outer").filter(F.col("borrower_code").isNotNull())
    return (
        codes.groupBy(normal_code("borrower_code").alias("normal_code"))
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.coalesce(F.sum("nb"), F.lit(0)).cast("long").alias("in_borrowers"),
            F.coalesce(F.sum("np"), F.lit(0)).cast("long").alias("in_predictions"),
        )
        .filter(F.col("variants") >= 2)
    )


def quality_report(tables: dict[str, DataFrame], minimum: int = 2000) -> DataFrame:
    """Every check in one uniform table: check, table, columns, violations, passed."""
    rc = check_row_count(tables["loans"], "loans", minimum).select(
        F.lit("row_count").alias("check"), "table_name", F.lit("").alias("columns"),
        F.greatest(F.lit(0).cast("long"), F.lit(minimum).cast("long") - F.col("row_count")).alias("violations"),
    )
    rg = check_ranges(tables["predictions"]).select(
        F.lit("range").alias("check"), "table_name", F.col("column_name").alias("columns"), "violations"
    )
    rq = check_required(tables).select(
        F.col("rule").alias("check"), "table_name", F.col("column_name").alias("columns"), "violations"
    )
    uq = check_unique(tables).select(
        F.lit("unique").alias("check"), "table_name", F.col("key_columns").alias("columns"),
        F.col("duplicate_rows").alias("violations"),
    )
    rf = check_references(tables).select(
        F.lit("reference").alias("check"), F.split("child", r"\.").getItem(0).alias("table_name"),
        F.split("child", r"\.").getItem(1).alias("columns"), F.col("orphan_rows").alias("violations"),
    )
    return _union([rc, rg, rq, uq, rf]).withColumn("passed", F.col("violations") == 0)
