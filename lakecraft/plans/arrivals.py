"""Watching what arrives: daily volumes against their season, and value drift between loads."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.parsing import parse_decimal
from lakecraft.operators.current_state import LOAD_ORDER
from lakecraft.sources.commits import Commits

# Days before a day that tell its usual level, and how many of them must exist.
SEASON_DAYS, LEAST_DAYS = 84, 28
# Median distance times this is a standard deviation when values are normal.
NORMAL = 1.4826
WARN, FAIL = 2, 3

# Size of the quantile sketches: a rank is off by about 0.3 percent.
SKETCH_SIZE = 1000
# Distributions are compared by so many quantiles of either load.
PROBES = 500


def daily_counts(days: DataFrame, name: str) -> DataFrame:
    """``row_count`` per ``day`` from the first to the last, days without rows included; null days are left out."""
    counted = days.where("day IS NOT NULL").groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    span = counted.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    return span.select(F.explode(F.sequence("first", "last")).alias("day")).join(counted, "day", "left").select(
        F.lit(name).alias("table_name"), "day", F.coalesce("n", F.lit(0)).alias("row_count"))


def seasonal_volume(counts: DataFrame) -> DataFrame:
    """Each day's ``row_count`` graded against the same weekday in the weeks before.

    ``expected`` is the median of that weekday, ``spread`` the scaled median
    distance of all days before from their own weekday's median, so neither a
    regular weekend dip nor a few bad days hide or raise an alarm.  Works on one
    row per table and day.
    """
    weekday, table_day = F.weekday("past.day"), ["table_name", "day"]
    ahead = F.explode(F.sequence(F.lit(1), F.lit(SEASON_DAYS)))
    past = counts.select("table_name", F.struct("day", "row_count").alias("past"), ahead.alias("later")).select(
        "table_name", F.date_add("past.day", F.col("later")).alias("day"), "past")
    seen = past.join(counts.select(*table_day), table_day).withColumn(
        "usual", F.median("past.row_count").over(Window.partitionBy(*table_day, weekday)))
    levels = seen.groupBy(*table_day).agg(
        F.count(F.lit(1)).alias("days"), F.max(F.when(weekday == F.weekday("day"), F.col("usual"))).alias("expected"),
        F.greatest(F.median(F.abs(F.col("past.row_count") - F.col("usual"))) * NORMAL, F.lit(1.0)).alias("spread")).where(
        F.col("days") >= LEAST_DAYS)
    off = F.abs(F.col("row_count") - F.col("expected")) / F.col("spread")
    return counts.join(levels, table_day, "left").select(
        *table_day, "row_count", "expected", "spread",
        F.when(off > FAIL, "fail").when(off > WARN, "warn").otherwise("pass").alias("outcome"))


def measured_columns() -> dict[str, dict[str, Column]]:
    """Numbers whose distribution is followed, per raw table."""
    sessions = ("session_duration", "energy_consumed_kWh", "charging_rate", "cost")
    return {"charging_sessions": {name: F.col(name) for name in sessions},
            "vehicle_sales": {"sale_price": parse_decimal(F.col("sale_price"))},
            "product_reviews": {"Rating": F.col("Rating").cast("double")}}


def load_summaries(table: DataFrame, name: str, columns: dict[str, Column]) -> DataFrame:
    """One mergeable quantile sketch and the exact count per column and load, from one pass over ``table``."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in columns.items()]))
    return table.select(*LOAD_ORDER, values.alias("v")).where("v.value IS NOT NULL").groupBy("v.column_name", *LOAD_ORDER).agg(
        F.count(F.lit(1)).alias("value_count"), F.kll_sketch_agg_double("v.value", SKETCH_SIZE).alias("sketch")).select(
        F.lit(name).alias("table_name"), "column_name", F.col("_load_id").alias("load_id"), F.col("_loaded_at").alias("loaded_at"),
        "value_count", "sketch")


def farthest(now: pd.Series, before: pd.Series) -> pd.Series:
    """Largest difference between the shares of two sets of ``PROBES`` quantiles up to any value."""
    def apart(a: np.ndarray, b: np.ndarray | None) -> float | None:
        if b is None:
            return None
        values = np.concatenate([a, b])
        return float(np.abs(np.searchsorted(a, values, "right") - np.searchsorted(b, values, "right")).max() / len(a))

    return pd.Series([apart(a, b) for a, b in zip(now, before)], dtype=float)


def load_drift(summaries: DataFrame) -> DataFrame:
    """Largest difference between the distributions of each load and the one before it.

    Only the summaries are read, one row per load and column.
    """
    shares = F.array(*[F.lit((k + 0.5) / PROBES) for k in range(PROBES)])
    before = F.lag("quantiles").over(Window.partitionBy("table_name", "column_name").orderBy("loaded_at", "load_id"))
    pairs = summaries.withColumn("quantiles", F.kll_sketch_get_quantile_double("sketch", shares)).withColumn("before", before)
    drift = F.pandas_udf(farthest, "double")("quantiles", "before")
    return pairs.select("table_name", "column_name", "load_id", "value_count", F.when(F.col("before").isNotNull(), drift).alias("drift"))


class LoadSummaries:
    """Summaries of all loads, stored under ``root``; each load is read once."""

    def __init__(self, spark: SparkSession, root: str):
        self.stored = Commits(spark, root, "summaries")

    def update(self, tables: dict[str, DataFrame]) -> DataFrame:
        """Summarise loads that are not stored yet and return the summaries of all."""
        known, waiting = self.stored.read(), {}
        for name, columns in measured_columns().items():
            table = tables[name]
            if known is not None:
                seen = known.where(F.col("table_name") == name).select(F.col("load_id").alias("_load_id")).distinct()
                table = table.join(seen, "_load_id", "left_anti")
            if not table.isEmpty():
                waiting[name] = load_summaries(table, name, columns)
        if waiting or known is None:
            empty = load_summaries(tables[name].limit(0), name, columns)
            self.stored.commit({"": reduce(DataFrame.unionByName, waiting.values(), empty).write})
        return self.stored.read()
