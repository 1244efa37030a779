"""Jobs returning one silver model or gold mart, computed from raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecraft.jobs.context import lakehouse
from lakecraft.operators.current_state import record_history


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers, nine business columns."""
    return lakehouse(spark, folder).silver.customers


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer record with its period of validity."""
    return record_history(lakehouse(spark, folder).bronze.customers, "id", [
        "first_name", "last_name", "email", "phone", "address", "city", "state", "country"])


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Current sales with parsed dates and prices."""
    return lakehouse(spark, folder).silver.sales


def silver_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle catalogue."""
    return lakehouse(spark, folder).silver.vehicles


def silver_product_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Current reviews in snake case with typed dates."""
    return lakehouse(spark, folder).silver.product_reviews


def silver_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Current stations on main."""
    return lakehouse(spark, folder).silver.stations


def silver_charging_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Current charging sessions."""
    return lakehouse(spark, folder).silver.charging_sessions


def silver_vehicle_health_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every fleet-health reading."""
    return lakehouse(spark, folder).silver.vehicle_health_logs


def customers_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Customer mart with country code and location."""
    return lakehouse(spark, folder).gold.customers_gold


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, purchases and mean purchase per customer."""
    return lakehouse(spark, folder).gold.customer_lifetime_value


def customer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Location, purchases and models bought per customer."""
    return lakehouse(spark, folder).gold.customer_segmentation


def enriched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with buyer name and model name."""
    return lakehouse(spark, folder).gold.enriched_sales


def vehicle_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Sales figure and model rating per vehicle."""
    return lakehouse(spark, folder).gold.vehicle_usage


def charging_station_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, duration and energy per station."""
    return lakehouse(spark, folder).gold.charging_station_utilization


def vehicle_health_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Health status of every fleet reading."""
    return lakehouse(spark, folder).gold.vehicle_health_analysis


def customer_vehicle_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Spend beside location and preferred models."""
    return lakehouse(spark, folder).gold.customer_vehicle_insights


def sales_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Sales beside model rating, repeated per vehicle of the model."""
    return lakehouse(spark, folder).gold.sales_with_ratings


def station_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Active stations with energy per session."""
    return lakehouse(spark, folder).gold.station_performance
