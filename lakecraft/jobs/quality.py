"""Data-quality jobs: check suites, rule breakers and load-volume grading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.jobs.context import lakehouse
from lakecraft.operators.checks import run_checks
from lakecraft.plans import arrivals, quality
from lakecraft.session import new_run_dir


def silver_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The 23 silver checks with measured values and outcomes."""
    return quality.run_silver_suite(lakehouse(spark, folder).silver)


def gold_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 gold checks with measured values and outcomes."""
    return quality.run_gold_suite(lakehouse(spark, folder).gold)


def schema_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 schema tests of the silver and gold models with their failures."""
    lh = lakehouse(spark, folder)
    return quality.run_schema_tests(lh.silver, lh.gold)


def failing_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Six checks that must fail on real data, with the number that failed."""
    return quality.run_failing_suite(lakehouse(spark, folder).silver)


def sales_volume_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle-sales load graded by its row count against earlier loads."""
    lh = lakehouse(spark, folder)
    return quality.volume_anomaly(lh.bronze.vehicle_sales, lh.bronze.load_log, "vehicle_sales")


def demo_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness, schema, anomaly, reference, statistics and percentage checks."""
    lh = lakehouse(spark, folder)
    anomaly = quality.volume_anomaly(lh.bronze.vehicle_sales, lh.bronze.load_log, "vehicle_sales")
    return run_checks(quality.silver_tables(lh.silver), quality.demo_checks(lh.silver, anomaly))


def short_five_star_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Five-star reviews with fewer than ten characters of text."""
    return quality.short_five_star_reviews(lakehouse(spark, folder).silver.product_reviews)


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that reference no known customer."""
    lh = lakehouse(spark, folder)
    return quality.orphan_sales(lh.silver.sales, lh.silver.customers)


def seasonal_volume_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's sales, reviews and sessions graded against the usual level of its weekday."""
    silver = lakehouse(spark, folder).silver
    days = {"sales": silver.sales.select(F.col("sale_date").alias("day")),
            "product_reviews": silver.product_reviews.select(F.col("review_date").alias("day")),
            "charging_sessions": silver.charging_sessions.select(F.to_date("start_time").alias("day"))}
    counts = reduce(DataFrame.unionByName, [arrivals.daily_counts(df, name) for name, df in days.items()])
    return arrivals.seasonal_volume(counts)


def load_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the values of each load lie from those of the load before."""
    bronze = lakehouse(spark, folder).bronze
    summaries = arrivals.LoadSummaries(spark, new_run_dir(spark, "load-summaries"))
    return arrivals.load_drift(summaries.update({name: bronze.table(name) for name in arrivals.measured_columns()}))
