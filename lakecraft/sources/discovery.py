"""Catalogue discovery and bounded previews for people and tools writing queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.sources.tables import Bronze

SCHEMA_COLUMNS = "table_name string, position int, column_name string, data_type string"


def discover_schema(spark: SparkSession, bronze: Bronze, tables: Sequence[str]) -> DataFrame:
    """One row per table and column, from the Parquet footers only.

    No data rows are read.  A table that cannot be read is listed with
    position 0 and a NULL column instead of stopping the listing.
    """
    rows = []
    for name in tables:
        try:
            schema = spark.read.parquet(bronze.path(name)).schema
        except Exception:
            rows.append((name, 0, None, None))
            continue
        for i, field in enumerate(schema.fields, start=1):
            rows.append((name, i, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, SCHEMA_COLUMNS)


def preview(df: DataFrame, order: Sequence[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order`` plus the total row count on every row.

    The rows come from a per-task top-n (no full sort); the total is a
    scalar subquery, so nothing but ``n`` rows ever reaches the driver.
    """
    total = df.agg(F.count(F.lit(1)).alias("total_rows")).scalar()
    return df.orderBy(*order).limit(n).withColumn("total_rows", total)
