"""Catalogue jobs: list the bronze schema and preview a query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.jobs.context import lakehouse
from lakecraft.sources import discovery
from lakecraft.sources.tables import RAW_TABLES

# Station previewed by the preview_query job (the network's hub).
PREVIEW_STATION = 10001


def discover_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze table's columns, positions and types."""
    return discovery.discover_schema(spark, lakehouse(spark, folder).bronze, RAW_TABLES)


def preview_query(spark: SparkSession, folder: str) -> DataFrame:
    """First twenty sessions of the hub station with the total match count."""
    sessions = lakehouse(spark, folder).bronze.charging_sessions
    matching = sessions.where(F.col("station_id") == PREVIEW_STATION)
    shown = discovery.preview(matching, [F.col("id"), F.col("_load_id"), F.col("_loaded_at")])
    return shown.select("id", "station_id", "start_time", "energy_consumed_kWh", "total_rows")
