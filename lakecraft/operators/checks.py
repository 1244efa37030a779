"""Declarative data-quality checks evaluated with shared aggregations.

A check names a table, the text of the check as written in the suite, a
metric and the conditions that make it fail (or warn).  All scalar metrics
of one table are computed in a single aggregation (one scan per table);
duplicate metrics need their own group-by on the key.  The result is a small
DataFrame ``(table_name, check, value, outcome)`` with outcome ``pass``,
``warn``, ``fail`` or ``error`` (the value could not be measured).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Predicate = Callable[[Column], Column]

# A present e-mail address: local part of letters, digits and ._%+-, an @,
# dot-separated domain labels and a final label of two or more letters.
# Letters and digits are Unicode classes, so accented names are valid.
EMAIL_PATTERN = r"^[\p{L}\p{Nd}._%+-]+@([\p{L}\p{Nd}-]+\.)+\p{L}{2,}\z"


def is_missing(c: Column, dtype: str) -> Column:
    """NULL, or empty text for string columns."""
    return (c.isNull() | (c == "")) if dtype == "string" else c.isNull()


@dataclass
class Metric:
    """How to measure one value over a table.

    ``scalar`` builds an aggregate expression (given the table); ``grouped``
    builds a one-row DataFrame with column ``value`` for metrics that need
    their own aggregation (duplicates, references); ``static`` computes the
    value from the schema alone, without a scan (NULL when unknown).
    """
    scalar: Callable[[DataFrame], Column] | None = None
    grouped: Callable[[DataFrame], DataFrame] | None = None
    static: Callable[[DataFrame], float | None] | None = None


@dataclass
class Check:
    """One check: where, as written, what to measure and when it fails or warns.

    ``requires_column`` names a column the metric reads; when the table lacks
    it, the value is NULL and the outcome ``error`` instead of a failed query.
    """
    table: str
    check: str
    metric: Metric
    fail_if: Predicate
    warn_if: Predicate | None = None
    requires_column: str | None = None


# Metric builders -----------------------------------------------------------

def row_count() -> Metric:
    return Metric(scalar=lambda df: F.count(F.lit(1)))


def missing_count(col: str) -> Metric:
    return Metric(scalar=lambda df: F.count_if(is_missing(F.col(col), dict(df.dtypes)[col])))


def missing_percent(col: str) -> Metric:
    return Metric(scalar=lambda df: F.try_divide(
        F.lit(100.0) * F.count_if(is_missing(F.col(col), dict(df.dtypes)[col])), F.count(F.lit(1))))


def invalid_count(col: str, valid: Sequence[str] | None = None, pattern: str | None = None) -> Metric:
    def expr(df: DataFrame) -> Column:
        return F.count_if(_invalid(df, col, valid, pattern))
    return Metric(scalar=expr)


def invalid_percent(col: str, valid: Sequence[str] | None = None, pattern: str | None = None) -> Metric:
    def expr(df: DataFrame) -> Column:
        return F.try_divide(F.lit(100.0) * F.count_if(_invalid(df, col, valid, pattern)), F.count(F.lit(1)))
    return Metric(scalar=expr)


def _invalid(df: DataFrame, col: str, valid, pattern) -> Column:
    c = F.col(col)
    present = ~is_missing(c, dict(df.dtypes)[col])
    ok = c.isin(list(valid)) if valid is not None else c.rlike(pattern)
    return present & ~ok


def stat(name: str, col: str) -> Metric:
    funcs = {"min": F.min, "max": F.max, "avg": F.avg, "stddev": F.stddev_samp}
    return Metric(scalar=lambda df: funcs[name](F.col(col)).cast("double"))


def duplicate_count(*cols: str) -> Metric:
    """Distinct non-NULL key values that occur twice or more."""
    def grouped(df: DataFrame) -> DataFrame:
        keyed = df.where(F.col(cols[0]).isNotNull()) if len(cols) == 1 else df
        counts = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        return counts.agg(F.count_if(F.col("n") > 1).cast("double").alias("value"))
    return Metric(grouped=grouped)


def duplicate_percent(*cols: str) -> Metric:
    """100 x distinct key tuples occurring twice or more / rows."""
    def grouped(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        return counts.agg(F.try_divide(F.lit(100.0) * F.count_if(F.col("n") > 1),
                                       F.sum("n")).alias("value"))
    return Metric(grouped=grouped)


def failed_rows(predicate: Callable[[], Column]) -> Metric:
    return Metric(scalar=lambda df: F.count_if(predicate()))


def reference_count(col: str, parent: Callable[[], DataFrame], key: str) -> Metric:
    """Non-NULL values of ``col`` with no parent row (anti join)."""
    def grouped(df: DataFrame) -> DataFrame:
        keys = parent().select(F.col(key).alias(col)).distinct()
        orphans = df.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        return orphans.agg(F.count(F.lit(1)).cast("double").alias("value"))
    return Metric(grouped=grouped)


def missing_columns(required: Sequence[str]) -> Metric:
    """Required columns absent from the schema (names compared case-insensitively)."""
    def static(df: DataFrame) -> float:
        have = {c.lower() for c in df.columns}
        return float(sum(1 for c in required if c.lower() not in have))
    return Metric(static=static)


def freshness_hours(col: str, now: Callable[[], Column]) -> Metric:
    """Hours since the newest value of ``col`` (pair it with ``requires_column``)."""
    def scalar(df: DataFrame) -> Column:
        return (F.unix_micros(now().cast("timestamp")) - F.unix_micros(F.max(col).cast("timestamp"))) / 3.6e9
    return Metric(scalar=scalar)


# Conditions ------------------------------------------------------------------

def must(op: str, bound: float, upper: float | None = None) -> Predicate:
    """Fail predicate of a condition that must hold (``value op bound``)."""
    ops = {
        ">": lambda v: v > bound, ">=": lambda v: v >= bound, "<": lambda v: v < bound,
        "<=": lambda v: v <= bound, "=": lambda v: v == bound,
        "between": lambda v: v.between(bound, upper),
    }
    holds = ops[op]
    return lambda v: ~holds(v)


def when_value(op: str, bound: float) -> Predicate:
    """Predicate that is true when ``value op bound`` (for fail/warn levels)."""
    return lambda v: ~must(op, bound)(v)


# Evaluation ------------------------------------------------------------------

def _grade(check: Check, value: Column) -> Column:
    graded = F.when(value.isNull(), F.lit("error")).when(check.fail_if(value), F.lit("fail"))
    if check.warn_if is not None:
        graded = graded.when(check.warn_if(value), F.lit("warn"))
    return graded.otherwise(F.lit("pass"))


def run_checks(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Measure and grade every check; one row per check in suite order."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Check]]] = {}
    for i, chk in enumerate(checks):
        by_table.setdefault(chk.table, []).append((i, chk))
    for table, items in by_table.items():
        df = tables[table]
        scalar_cols = []
        for i, chk in items:
            m = chk.metric
            if _absent(df, chk):
                scalar_cols.append(_row(i, chk, F.lit(None).cast("double")))
            elif m.static is not None:
                scalar_cols.append(_row(i, chk, F.lit(m.static(df)).cast("double")))
            elif m.scalar is not None:
                scalar_cols.append(_row(i, chk, m.scalar(df).cast("double")))
            else:
                one = m.grouped(df)
                parts.append(one.select(_row(i, chk, F.col("value").cast("double")).alias("r")))
        if scalar_cols:
            parts.append(df.agg(F.array(*scalar_cols).alias("rows"))
                         .select(F.explode("rows").alias("r")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("r.*").orderBy("_order").drop("_order")


def _absent(df: DataFrame, chk: Check) -> bool:
    col = chk.requires_column
    return col is not None and col.lower() not in {c.lower() for c in df.columns}


def _row(order: int, chk: Check, value: Column) -> Column:
    return F.struct(F.lit(order).alias("_order"), F.lit(chk.table).alias("table_name"),
                    F.lit(chk.check).alias("check"), value.alias("value"),
                    _grade(chk, value).alias("outcome"))
