"""Version-read jobs over the stations table and the load log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakecraft.jobs.context import lakehouse
from lakecraft.plans import versions
from lakecraft.session import new_run_dir

# Fixed points in time the history jobs read at (UTC wall clock).
TIME_TRAVEL_AT = dt.datetime(2023, 7, 1)
DIFF_SINCE = dt.datetime(2023, 1, 1)
LOAD_ORDINAL = 100


def table_at_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stations as they stood right after the 100th main load (or the last)."""
    return versions.stations_versions(lakehouse(spark, folder).bronze).at_load_ordinal(LOAD_ORDINAL)


def table_at_time(spark: SparkSession, folder: str) -> DataFrame:
    """Stations on main as of 2023-07-01."""
    return versions.stations_versions(lakehouse(spark, folder).bronze).at_time(TIME_TRAVEL_AT)


def table_at_ref(spark: SparkSession, folder: str) -> DataFrame:
    """Stations as the dev branch sees them: dev loads overlaid on main."""
    return versions.stations_versions(lakehouse(spark, folder).bronze).at_ref("dev")


def table_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every load with rows written and its head flag."""
    return versions.table_history(lakehouse(spark, folder).bronze)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Stations added, removed or changed on main since 2023-01-01."""
    return versions.snapshot_diff(versions.stations_versions(lakehouse(spark, folder).bronze), DIFF_SINCE)


def restore_load(spark: SparkSession, folder: str) -> DataFrame:
    """Restore main stations to their 2023-07-01 state as a new load."""
    bronze = lakehouse(spark, folder).bronze
    return versions.restore(spark, bronze, new_run_dir(spark, "restore"), TIME_TRAVEL_AT)
