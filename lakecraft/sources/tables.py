"""Access to the raw (bronze) tables of one lakehouse folder.

Each raw table is a Parquet dataset ``<folder>/<name>.parquet`` (a file or a
folder), or a Parquet folder ``<folder>/<name>``.  Reads are
lazy, so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakecraft.sources.paths import exists

# The raw tables that arrive from the business systems.
RAW_TABLES = (
    "customers", "vehicle_sales", "vehicles", "product_reviews", "stations",
    "charging_sessions", "vehicle_health", "raw_files", "load_log",
)

# Business key of each raw table (vehicle_health readings have no key; the
# vehicle code is what identifies the reporting vehicle).
RAW_KEYS = {
    "customers": "id",
    "vehicle_sales": "id",
    "vehicles": "id",
    "product_reviews": "ReviewID",
    "stations": "id",
    "charging_sessions": "id",
    "vehicle_health": "VehicleID",
    "raw_files": "path",
    "load_log": "load_id",
}


class Bronze:
    """The raw tables stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        suffixed = os.path.join(self.folder, f"{name}.parquet")
        plain = os.path.join(self.folder, name)
        if exists(self.spark, suffixed) or not exists(self.spark, plain):
            return suffixed
        return plain

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
