"""Distinct ids over any period, from stored summaries.

Each summary is a mergeable sketch of the ids seen in one hour or day.  Merged
sketches count an id once, however often it appears, so every longer period is
answered without the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.plans.reports import TIME_GRAINS
from lakecraft.sources.commits import Commits

# 2^14 places: counts are off by 0.8 percent on average.
PLACES_LOG2 = 14


def summarise(ids: DataFrame, measure: str, grain: str) -> DataFrame:
    """One sketch per ``grain`` of the distinct ``id`` values; rows without an id or time ``at`` are left out."""
    return ids.where("id IS NOT NULL AND at IS NOT NULL").groupBy(
        F.lit(measure).alias("measure"), F.lit(grain).alias("finest"),
        F.date_trunc(grain, "at").cast("timestamp_ntz").alias("bucket")).agg(F.hll_sketch_agg("id", PLACES_LOG2).alias("sketch"))


def count_distinct(summaries: DataFrame, *groups: str) -> DataFrame:
    """``distinct_count`` per group of summaries, in whole ids."""
    return summaries.groupBy(*groups).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_count"))


def by_period(summaries: DataFrame) -> DataFrame:
    """Distinct ids per measure for each grain from the stored one up to years."""
    parts = []
    for number, grain in enumerate(TIME_GRAINS):
        stored = summaries.where(F.col("finest").isin(*TIME_GRAINS[:number + 1]))
        parts.append(count_distinct(stored.withColumns({
            "grain": F.lit(grain), "bucket_start": F.date_trunc(grain, "bucket").cast("timestamp_ntz")}), "measure", "grain", "bucket_start"))
    return reduce(DataFrame.unionByName, parts)


def in_span(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Distinct ids per measure from ``first_day`` to ``last_day``, both included."""
    return count_distinct(summaries.where(F.to_date("bucket").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))), "measure")


def store_summaries(spark: SparkSession, root: str, sales: DataFrame, sessions: DataFrame) -> DataFrame:
    """Store and read back the summaries of buyers per day and used stations per hour."""
    stored = Commits(spark, root, "summaries")
    buyers = summarise(sales.select(F.col("customer_id").alias("id"), F.col("sale_date").alias("at")), "buyers", "day")
    stations = summarise(sessions.select(F.col("station_id").alias("id"), F.col("start_time").alias("at")), "stations", "hour")
    stored.commit({"": buyers.unionByName(stations).write})
    return stored.read_newest()
