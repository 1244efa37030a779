"""Silver models: the current state of each raw table, cleaned and typed.

Every model keeps one row per business key (the newest load wins, exact
repeats collapse), projects the business columns and drops the ingestion
metadata.  Fleet-health readings have no key and are kept row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.functions.parsing import (parse_decimal, parse_iso_date_prefix,
                                         parse_mdy_date, trim_blanks)
from lakecraft.operators.current_state import latest_per_key, loads_of

CUSTOMER_COLUMNS = ("id", "first_name", "last_name", "email", "phone", "address",
                    "city", "state", "country")
STATION_COLUMNS = ("id", "address", "city", "state", "country", "station_type",
                   "number_of_chargers", "operational_status")
VEHICLE_COLUMNS = ("id", "model_name", "model_type", "color", "year", "range",
                   "battery_capacity", "charging_time")
SESSION_COLUMNS = ("id", "station_id", "session_duration", "energy_consumed_kwh",
                   "charging_rate", "cost", "start_time", "end_time")


def silver_customers(customers: DataFrame) -> DataFrame:
    """Current customers, nine business columns copied unchanged."""
    return latest_per_key(customers, "id").select(*CUSTOMER_COLUMNS)


def silver_sales(vehicle_sales: DataFrame) -> DataFrame:
    """Current sales with a parsed sale date and a numeric price."""
    current = latest_per_key(vehicle_sales, "id")
    return current.select(
        "id", "customer_id", "vehicle_id",
        parse_mdy_date(F.col("sale_date")).alias("sale_date"),
        parse_decimal(F.col("sale_price")).alias("sale_price"),
        "payment_method",
    )


def silver_vehicles(vehicles: DataFrame) -> DataFrame:
    """The vehicle catalogue, eight columns, NULLs kept."""
    return vehicles.select(*VEHICLE_COLUMNS)


def silver_product_reviews(product_reviews: DataFrame) -> DataFrame:
    """Current reviews renamed to snake case, date cast, text trimmed of spaces."""
    current = latest_per_key(product_reviews, "ReviewID")
    return current.select(
        F.col("CustomerID").alias("customer_id"),
        F.col("ReviewID").alias("review_id"),
        parse_iso_date_prefix(F.col("Date")).alias("review_date"),
        F.col("Rating").alias("rating"),
        trim_blanks(F.col("ReviewText")).alias("review_text"),
        F.col("VehicleModel").alias("vehicle_model"),
    )


def main_rows(table: DataFrame, load_log: DataFrame, table_name: str,
              ref: str = "main") -> DataFrame:
    """Rows of ``table`` written by loads of ``ref`` (semi-join on the load log)."""
    loads = loads_of(load_log, table_name, ref).select(F.col("load_id").alias("_load_id"))
    return table.join(loads, "_load_id", "left_semi")


def silver_stations(stations: DataFrame, load_log: DataFrame) -> DataFrame:
    """Current stations on main (trial loads on other refs ignored)."""
    current = latest_per_key(main_rows(stations, load_log, "stations"), "id")
    return current.select(*STATION_COLUMNS)


def silver_charging_sessions(charging_sessions: DataFrame) -> DataFrame:
    """Current sessions, eight measured columns, no casts."""
    current = latest_per_key(charging_sessions, "id")
    return current.select(
        "id", "station_id", "session_duration",
        F.col("energy_consumed_kWh").alias("energy_consumed_kwh"),
        "charging_rate", "cost", "start_time", "end_time",
    )


def silver_vehicle_health_logs(vehicle_health: DataFrame) -> DataFrame:
    """Every fleet-health reading renamed to snake case; JSON kept as text."""
    return vehicle_health.select(
        F.col("VehicleID").alias("vehicle_id"),
        F.col("Model").alias("model"),
        F.col("ManufacturingYear").alias("manufacturing_year"),
        F.col("Alerts").alias("alerts"),
        F.col("MaintenanceHistory").alias("maintenance_history"),
    )


# Stored silver table name -> builder over the raw tables.
SILVER_MODELS = {
    "customers": (lambda b: silver_customers(b.customers)),
    "sales": (lambda b: silver_sales(b.vehicle_sales)),
    "vehicles": (lambda b: silver_vehicles(b.vehicles)),
    "product_reviews": (lambda b: silver_product_reviews(b.product_reviews)),
    "stations": (lambda b: silver_stations(b.stations, b.load_log)),
    "charging_sessions": (lambda b: silver_charging_sessions(b.charging_sessions)),
    "vehicle_health_logs": (lambda b: silver_vehicle_health_logs(b.vehicle_health)),
}


# Expected-result SQL (DuckDB dialect) of the silver models over the raw tables.
# Gold and report SQL build on these as common table expressions.
SILVER_CUSTOMERS_SQL = """
SELECT id, first_name, last_name, email, phone, address, city, state, country
FROM customers
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC, _load_id DESC) = 1
"""

SILVER_SALES_SQL = r"""
SELECT id, customer_id, vehicle_id,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date,
       CASE WHEN regexp_full_match(regexp_replace(sale_price, '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(regexp_replace(sale_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sale_price,
       payment_method
FROM vehicle_sales
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC, _load_id DESC) = 1
"""

SILVER_VEHICLES_SQL = """
SELECT id, model_name, model_type, color, year, "range", battery_capacity, charging_time
FROM vehicles
"""

SILVER_PRODUCT_REVIEWS_SQL = r"""
SELECT CustomerID AS customer_id, ReviewID AS review_id,
       CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
            THEN CAST(try_strptime(substr("Date", 1, 10), '%Y-%m-%d') AS DATE) END AS review_date,
       Rating AS rating,
       trim(ReviewText, ' ') AS review_text,
       VehicleModel AS vehicle_model
FROM product_reviews
QUALIFY row_number() OVER (PARTITION BY ReviewID ORDER BY _loaded_at DESC, _load_id DESC) = 1
"""

SILVER_STATIONS_SQL = """
SELECT id, address, city, state, country, station_type, number_of_chargers, operational_status
FROM stations
WHERE _load_id IN (SELECT load_id FROM load_log WHERE table_name = 'stations' AND ref = 'main')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC, _load_id DESC) = 1
"""

SILVER_CHARGING_SESSIONS_SQL = """
SELECT id, station_id, session_duration, "energy_consumed_kWh" AS energy_consumed_kwh,
       charging_rate, cost, start_time, end_time
FROM charging_sessions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC, _load_id DESC) = 1
"""

SILVER_VEHICLE_HEALTH_LOGS_SQL = """
SELECT VehicleID AS vehicle_id, Model AS model, ManufacturingYear AS manufacturing_year,
       Alerts AS alerts, MaintenanceHistory AS maintenance_history
FROM vehicle_health
"""

# All silver models as a WITH prefix; names carry an s_ prefix so they do not
# shadow the raw tables.
SILVER_CTES_SQL = f"""
WITH s_customers AS ({SILVER_CUSTOMERS_SQL}),
s_sales AS ({SILVER_SALES_SQL}),
s_vehicles AS ({SILVER_VEHICLES_SQL}),
s_product_reviews AS ({SILVER_PRODUCT_REVIEWS_SQL}),
s_stations AS ({SILVER_STATIONS_SQL}),
s_charging_sessions AS ({SILVER_CHARGING_SESSIONS_SQL}),
s_vehicle_health_logs AS ({SILVER_VEHICLE_HEALTH_LOGS_SQL})
"""
