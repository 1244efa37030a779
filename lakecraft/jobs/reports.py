"""Dashboard jobs over the gold marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecraft.jobs.context import lakehouse
from lakecraft.plans import demand, distinct_counts, maintenance, next_models, reports
from lakecraft.session import new_run_dir
from lakecraft.sources.tables import RAW_KEYS, RAW_TABLES


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest lifetime spend."""
    return reports.top_customers(lakehouse(spark, folder).gold.customer_lifetime_value)


def top_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vehicles with the highest sales figure."""
    return reports.top_vehicles(lakehouse(spark, folder).gold.vehicle_usage)


def busiest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stations with the most sessions."""
    return reports.busiest_stations(lakehouse(spark, folder).gold.charging_station_utilization)


def revenue_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue, customers, paying customers and mean transaction value."""
    return reports.revenue_kpis(lakehouse(spark, folder).gold.customer_lifetime_value)


def fleet_health_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and share per health status."""
    return reports.fleet_health_counts(lakehouse(spark, folder).gold.vehicle_health_analysis)


def spend_by_first_name(spark: SparkSession, folder: str) -> DataFrame:
    """The ten first names with the highest summed spend."""
    return reports.spend_by_first_name(lakehouse(spark, folder).gold.customer_lifetime_value)


def sales_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, revenue and mean price per payment method."""
    return reports.sales_by_payment_method(lakehouse(spark, folder).gold.enriched_sales)


def sessions_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Stations and sessions per station city."""
    return reports.sessions_by_city(lakehouse(spark, folder).gold.charging_station_utilization)


def energy_by_station_type(spark: SparkSession, folder: str) -> DataFrame:
    """Stations, sessions and energy per station type."""
    return reports.energy_by_station_type(lakehouse(spark, folder).gold.charging_station_utilization)


def customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per state and per country."""
    return reports.customers_by_region(lakehouse(spark, folder).gold.customer_segmentation)


def sales_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue per model name."""
    return reports.sales_by_model(lakehouse(spark, folder).gold.enriched_sales)


def vehicles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and distinct vehicles per manufacturing year."""
    return reports.vehicles_by_year(lakehouse(spark, folder).gold.vehicle_health_analysis)


def vehicles_needing_attention(spark: SparkSession, folder: str) -> DataFrame:
    """Readings flagged as needing attention."""
    return reports.vehicles_needing_attention(lakehouse(spark, folder).gold.vehicle_health_analysis)


def common_health_issues(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent alert codes."""
    return reports.common_health_issues(lakehouse(spark, folder).silver.vehicle_health_logs)


def price_vs_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price and rating per model and their correlation."""
    gold = lakehouse(spark, folder).gold
    return reports.price_vs_rating(gold.enriched_sales, gold.vehicle_usage)


def session_time_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, energy and mean duration per time bucket and grain."""
    return reports.time_grain_rollup(lakehouse(spark, folder).silver.charging_sessions, "start_time")


def row_count_census(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct keys of every raw table."""
    bronze = lakehouse(spark, folder).bronze
    return reports.row_count_census({t: bronze.table(t) for t in RAW_TABLES}, RAW_KEYS)


# Dashboard filter applied by the dashboard_filter job: country in these values.
DASHBOARD_FILTER_COLUMN = "country"
DASHBOARD_FILTER_VALUES = ("Canada", "canada")


def dashboard_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the ten gold datasets before and after a country filter."""
    gold = lakehouse(spark, folder).gold
    return reports.dashboard_filter({n: gold.table(n) for n in gold.names()},
                                    DASHBOARD_FILTER_COLUMN, DASHBOARD_FILTER_VALUES)


def maintenance_cost_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Service events, vehicles and cost per model and service type."""
    return reports.maintenance_cost_by_service(lakehouse(spark, folder).silver.vehicle_health_logs)


def station_weekday_hour_load(spark: SparkSession, folder: str) -> DataFrame:
    """Charging load per station type, weekday and hour."""
    silver = lakehouse(spark, folder).silver
    return reports.station_weekday_hour_load(silver.charging_sessions, silver.stations)


def session_data_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Suspicious session records per station."""
    return reports.session_data_anomalies(lakehouse(spark, folder).silver.charging_sessions)


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days between purchase days per repeat customer."""
    return reports.repeat_purchase_interval(lakehouse(spark, folder).silver.sales)


def station_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Most simultaneous sessions per station and minutes above its chargers."""
    silver = lakehouse(spark, folder).silver
    return reports.station_peak_load(silver.stations, silver.charging_sessions)


def distinct_counts_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers and used stations per hour up to year, from summaries stored on the way."""
    silver = lakehouse(spark, folder).silver
    return distinct_counts.by_period(distinct_counts.store_summaries(
        spark, new_run_dir(spark, "distinct-counts"), silver.sales, silver.charging_sessions))


def next_model_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Models that buyers go on to choose after the ones they already bought."""
    silver = lakehouse(spark, folder).silver
    return next_models.next_model_sequences(next_models.purchase_histories(silver.customers, silver.sales, silver.vehicles))


def station_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy per station for the next four weeks, and for the latest four beside what was delivered."""
    silver = lakehouse(spark, folder).silver
    return demand.station_demand_forecast(silver.charging_sessions, silver.stations)


def maintenance_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each fleet vehicle needs attention within 90 days, and the outcome."""
    return maintenance.maintenance_prediction(lakehouse(spark, folder).bronze.vehicle_health)
