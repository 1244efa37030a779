"""Gold business marts and views over the silver models.

Facts are aggregated to the grain of the mart *before* they are joined to
the dimension, so joins never fan out and a hot key (a fleet buyer, the hub
station) is reduced by map-side partial aggregation instead of being
shuffled row by row.  The vehicle catalogue is the only dimension that is
broadcast, and only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.operators.joins import broadcast_if, is_small
from lakecraft.plans.silver import SILVER_CTES_SQL

# Rows a vehicle catalogue may hold and still be shipped to every task.
CATALOGUE_BROADCAST_ROWS = 100_000


def customers_gold(customers: DataFrame) -> DataFrame:
    """Customers with an upper-cased country code and a 'city, state' location."""
    return customers.select(
        F.col("id").alias("customer_id"), "first_name", "email", "city", "state", "country",
        F.upper("country").alias("country_code"),
        F.concat(F.coalesce("city", F.lit("")), F.lit(", "),
                 F.coalesce("state", F.lit(""))).alias("location"),
    )


def _sales_per_customer(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id")
                 .agg(F.sum("sale_price").alias("total_spent"),
                      F.count(F.lit(1)).alias("total_transactions"),
                      F.avg("sale_price").alias("average_transaction_value")))


def customer_lifetime_value(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Per customer: total spent, number of purchases, mean purchase value."""
    per_customer = _sales_per_customer(sales)
    return (customers.select(F.col("id").alias("customer_id"), "first_name", "email")
            .join(per_customer, "customer_id", "left")
            .select("customer_id", "first_name", "email", "total_spent",
                    F.coalesce("total_transactions", F.lit(0)).alias("total_transactions"),
                    "average_transaction_value"))


def _catalogue_small(vehicles: DataFrame, known: bool | None) -> bool:
    return is_small(vehicles, CATALOGUE_BROADCAST_ROWS) if known is None else known


def customer_segmentation(customers: DataFrame, sales: DataFrame, vehicles: DataFrame,
                          catalogue_small: bool | None = None) -> DataFrame:
    """Per customer: location, purchase count, mean value and models bought.

    ``catalogue_small`` is the outcome of the catalogue's size check when the
    caller already made it; otherwise the check runs here.
    """
    catalogue = broadcast_if(vehicles.select(F.col("id").alias("vehicle_id"), "model_name"),
                             _catalogue_small(vehicles, catalogue_small))
    per_customer = (sales.where(F.col("customer_id").isNotNull())
                    .join(catalogue, "vehicle_id", "left")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("total_purchases"),
                         F.avg("sale_price").alias("average_purchase_value"),
                         F.sort_array(F.collect_set("model_name")).alias("models")))
    return (customers.select(F.col("id").alias("customer_id"), "first_name", "email",
                             "city", "state", "country")
            .join(per_customer, "customer_id", "left")
            .select("customer_id", "first_name", "email", "city", "state", "country",
                    F.coalesce("total_purchases", F.lit(0)).alias("total_purchases"),
                    "average_purchase_value",
                    F.when(F.size("models") > 0, F.array_join("models", ", "))
                     .alias("preferred_models")))


def enriched_sales(sales: DataFrame, customers: DataFrame, vehicles: DataFrame,
                   catalogue_small: bool | None = None) -> DataFrame:
    """One row per sale with the buyer's first name and the model name."""
    buyers = customers.select(F.col("id").alias("customer_id"), F.col("first_name").alias("customer_name"))
    catalogue = broadcast_if(vehicles.select(F.col("id").alias("vehicle_id"),
                                             F.col("model_name").alias("vehicle_model")),
                             _catalogue_small(vehicles, catalogue_small))
    return (sales.join(buyers, "customer_id", "left")
                 .join(catalogue, "vehicle_id", "left")
                 .select(F.col("id").alias("sale_id"), "sale_date", "sale_price",
                         "payment_method", "customer_name", "vehicle_model"))


def vehicle_usage(vehicles: DataFrame, sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per vehicle: sales figure and its model's mean rating.

    The figure reproduces a three-way join of vehicles, sales and reviews on
    model name: sales x max(1, reviews of the model).  It is computed from two
    aggregates instead of materialising that fan-out.
    """
    sold = sales.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n_sales"))
    rated = (reviews.where(F.col("vehicle_model").isNotNull())
                    .groupBy(F.col("vehicle_model").alias("model_name"))
                    .agg(F.count(F.lit(1)).alias("n_reviews"),
                         F.avg("rating").alias("average_rating")))
    base = vehicles.select(F.col("id").alias("vehicle_id"), "model_name", "model_type", "year")
    return (base.join(sold, "vehicle_id", "left")
                .join(rated, "model_name", "left")
                .select("vehicle_id", "model_name", "model_type", "year",
                        (F.coalesce("n_sales", F.lit(0))
                         * F.greatest(F.coalesce("n_reviews", F.lit(0)), F.lit(1)))
                        .cast("bigint").alias("total_sales"),
                        "average_rating"))


def charging_station_utilization(stations: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per station: sessions, mean duration and total energy (idle stations kept)."""
    per_station = (sessions.groupBy("station_id")
                   .agg(F.count(F.lit(1)).alias("total_sessions"),
                        F.avg("session_duration").alias("average_duration"),
                        F.sum("energy_consumed_kwh").alias("total_energy_consumed")))
    return (stations.select(F.col("id").alias("station_id"), "city", "country", "station_type")
            .join(per_station, "station_id", "left")
            .select("station_id", "city", "country", "station_type",
                    F.coalesce("total_sessions", F.lit(0)).alias("total_sessions"),
                    "average_duration", "total_energy_consumed"))


def health_status(alerts) -> F.Column:
    """'Needs Attention' when the alerts text is longer than 10 characters."""
    return F.when(F.length(alerts) > 10, F.lit("Needs Attention")).otherwise(F.lit("Healthy"))


def vehicle_health_analysis(logs: DataFrame) -> DataFrame:
    """Each fleet-health reading with its health status."""
    return logs.select("vehicle_id", "model", "manufacturing_year", "alerts",
                       "maintenance_history", health_status(F.col("alerts")).alias("health_status"))


def customer_vehicle_insights(clv: DataFrame, segmentation: DataFrame) -> DataFrame:
    """Customer spend beside state, country and preferred models."""
    return (clv.select("customer_id", "first_name", "total_spent", "total_transactions")
               .join(segmentation.select("customer_id", "state", "country", "preferred_models"),
                     "customer_id", "inner"))


def sales_with_ratings(enriched: DataFrame, usage: DataFrame, usage_is_small: bool = False) -> DataFrame:
    """Sales beside model rating and sales figure, joined on model name.

    A sale repeats once per vehicle of its model, as the dashboard view does.
    ``usage`` has one row per catalogue vehicle, so it is broadcast when the
    catalogue passed its size check.
    """
    ratings = usage.select(F.col("model_name").alias("vehicle_model"), "average_rating",
                           F.col("total_sales").alias("model_total_sales"))
    return (enriched.join(broadcast_if(ratings, usage_is_small), "vehicle_model", "left")
                    .select("sale_id", "sale_date", "sale_price", "vehicle_model",
                            "customer_name", "average_rating", "model_total_sales"))


def station_performance(utilization: DataFrame) -> DataFrame:
    """Stations with at least one session and their energy per session."""
    return (utilization.where(F.col("total_sessions") > 0)
            .select("station_id", "city", "country", "station_type", "total_sessions",
                    "total_energy_consumed", "average_duration",
                    F.round(F.col("total_energy_consumed") / F.col("total_sessions"), 2)
                     .alias("avg_energy_per_session")))


# Expected-result SQL (DuckDB dialect) of the marts, written as the literal joins
# of the business definitions (the sales figure uses the three-way join).
GOLD_MART_CTES_SQL = SILVER_CTES_SQL + """,
g_customers_gold AS (
  SELECT id AS customer_id, first_name, email, city, state, country, upper(country) AS country_code,
         coalesce(city, '') || ', ' || coalesce(state, '') AS location
  FROM s_customers),
g_customer_lifetime_value AS (
  SELECT c.id AS customer_id, c.first_name, c.email, sum(s.sale_price) AS total_spent,
         count(s.id) AS total_transactions, avg(s.sale_price) AS average_transaction_value
  FROM s_customers c LEFT JOIN s_sales s ON s.customer_id = c.id
  GROUP BY c.id, c.first_name, c.email),
g_customer_segmentation AS (
  SELECT c.id AS customer_id, c.first_name, c.email, c.city, c.state, c.country,
         count(s.id) AS total_purchases, avg(s.sale_price) AS average_purchase_value,
         string_agg(DISTINCT v.model_name, ', ' ORDER BY v.model_name) AS preferred_models
  FROM s_customers c LEFT JOIN s_sales s ON s.customer_id = c.id
       LEFT JOIN s_vehicles v ON s.vehicle_id = v.id
  GROUP BY c.id, c.first_name, c.email, c.city, c.state, c.country),
g_enriched_sales AS (
  SELECT s.id AS sale_id, s.sale_date, s.sale_price, s.payment_method,
         c.first_name AS customer_name, v.model_name AS vehicle_model
  FROM s_sales s LEFT JOIN s_customers c ON s.customer_id = c.id
       LEFT JOIN s_vehicles v ON s.vehicle_id = v.id),
g_vehicle_usage AS (
  SELECT v.id AS vehicle_id, v.model_name, v.model_type, v.year,
         count(s.id) AS total_sales, avg(r.rating) AS average_rating
  FROM s_vehicles v LEFT JOIN s_sales s ON s.vehicle_id = v.id
       LEFT JOIN s_product_reviews r ON r.vehicle_model = v.model_name
  GROUP BY v.id, v.model_name, v.model_type, v.year),
g_charging_station_utilization AS (
  SELECT st.id AS station_id, st.city, st.country, st.station_type,
         count(cs.id) AS total_sessions, avg(cs.session_duration) AS average_duration,
         sum(cs.energy_consumed_kwh) AS total_energy_consumed
  FROM s_stations st LEFT JOIN s_charging_sessions cs ON cs.station_id = st.id
  GROUP BY st.id, st.city, st.country, st.station_type),
g_vehicle_health_analysis AS (
  SELECT vehicle_id, model, manufacturing_year, alerts, maintenance_history,
         CASE WHEN length(alerts) > 10 THEN 'Needs Attention' ELSE 'Healthy' END AS health_status
  FROM s_vehicle_health_logs),
g_customer_vehicle_insights AS (
  SELECT l.customer_id, l.first_name, l.total_spent, l.total_transactions,
         s.state, s.country, s.preferred_models
  FROM g_customer_lifetime_value l JOIN g_customer_segmentation s ON l.customer_id = s.customer_id),
g_sales_with_ratings AS (
  SELECT e.sale_id, e.sale_date, e.sale_price, e.vehicle_model, e.customer_name,
         u.average_rating, u.total_sales AS model_total_sales
  FROM g_enriched_sales e LEFT JOIN g_vehicle_usage u ON e.vehicle_model = u.model_name),
g_station_performance AS (
  SELECT station_id, city, country, station_type, total_sessions, total_energy_consumed,
         average_duration,
         CAST(round(CAST(total_energy_consumed / total_sessions AS DECIMAL(38, 10)), 2) AS DOUBLE)
           AS avg_energy_per_session
  FROM g_charging_station_utilization WHERE total_sessions > 0)
"""

# Query text of each mart over the raw tables.
CUSTOMERS_GOLD_SQL = GOLD_MART_CTES_SQL + "SELECT * FROM g_customers_gold"
CUSTOMER_LIFETIME_VALUE_SQL = GOLD_MART_CTES_SQL + "SELECT * FROM g_customer_lifetime_value"
CUSTOMER_SEGMENTATION_SQL = GOLD_MART_CTES_SQL + "SELECT * FROM g_customer_segmentation"
ENRICHED_SALES_SQL = GOLD_MART_CTES_SQL + "SELECT * FROM g_enriched_sales"
VEHICLE_USAGE_SQL = GOLD_MART_CTES_SQL + "SELECT * FROM g_vehicle_usage"
CHARGING_STATION_UTILIZATION_SQL = GOLD_MART_CTES_SQL + "SELECT * FROM g_charging_station_utilization"
VEHICLE_HEALTH_ANALYSIS_SQL = GOLD_MART_CTES_SQL + "SELECT * FROM g_vehicle_health_analysis"
CUSTOMER_VEHICLE_INSIGHTS_SQL = GOLD_MART_CTES_SQL + "SELECT * FROM g_customer_vehicle_insights"
SALES_WITH_RATINGS_SQL = GOLD_MART_CTES_SQL + "SELECT * FROM g_sales_with_ratings"
STATION_PERFORMANCE_SQL = GOLD_MART_CTES_SQL + "SELECT * FROM g_station_performance"
