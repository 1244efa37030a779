"""Corrected forms of the three marts that shared names distort.

Joins on model name repeat a sale once per review or per vehicle of its model,
and recency by first name lets namesakes share their latest purchase.  The
marts here count every sale once and give every customer their own recency.
They are stored beside the usual marts, which stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.plans.rfm import GOLD_RFM_CTES_SQL


def unit_sales(vehicles: DataFrame, sales: DataFrame, usage: DataFrame) -> DataFrame:
    """``usage`` (one row per vehicle) with the vehicle's sales, each counted once."""
    sold = sales.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("sold"))
    return (vehicles.select(F.col("id").alias("vehicle_id")).join(sold, "vehicle_id", "left")
            .join(usage.drop("total_sales"), "vehicle_id")
            .select("vehicle_id", "model_name", "model_type", "year",
                    F.coalesce("sold", F.lit(0)).alias("total_sales"), "average_rating"))


def rated_sales(enriched: DataFrame, units: DataFrame) -> DataFrame:
    """One row per sale beside its model's mean rating and number of sales."""
    models = units.groupBy(F.col("model_name").alias("vehicle_model")).agg(
        F.max("average_rating").alias("average_rating"), F.sum("total_sales").alias("model_total_sales"))
    return (enriched.join(models, "vehicle_model", "left")
            .select("sale_id", "sale_date", "sale_price", "vehicle_model", "customer_name",
                    "average_rating", "model_total_sales"))


def own_recency(features: DataFrame, sales: DataFrame, analysis_date: Column) -> DataFrame:
    """``features`` with the days since the customer's own last paid purchase,
    NULL when none is dated."""
    last = sales.where("sale_price > 0").groupBy("customer_id").agg(F.max("sale_date").alias("last_purchase"))
    return (features.drop("recency").join(last, "customer_id", "left")
            .select("customer_id", "first_name", F.datediff(analysis_date, F.col("last_purchase")).alias("recency"),
                    "frequency", "monetary"))


def compare_figures(usage: DataFrame, units: DataFrame, rated: DataFrame, features: DataFrame,
                    own: DataFrame) -> DataFrame:
    """Each distorted figure beside the true one: sales per vehicle, revenue per
    model and recency per customer.

    The usual revenue of a model repeats every sale once per vehicle of that
    name, so it is the true revenue times their number.
    """
    def rows(df: DataFrame, mart: str, entity: str, reference: Column, true: Column) -> DataFrame:
        return df.select(F.lit(mart).alias("mart"), F.col(entity).cast("string").alias("entity"),
                         reference.cast("double").alias("reference_value"), true.cast("double").alias("true_value"))

    vehicles = usage.select("vehicle_id", F.col("total_sales").alias("usual")).join(
        units.select("vehicle_id", "total_sales"), "vehicle_id")
    namesakes = usage.groupBy(F.col("model_name").alias("vehicle_model")).agg(F.count(F.lit(1)).alias("vehicles"))
    revenue = rated.groupBy("vehicle_model").agg(F.sum("sale_price").alias("revenue")).join(
        namesakes, "vehicle_model", "left")
    customers = features.select("customer_id", F.col("recency").alias("usual")).join(
        own.select("customer_id", "recency"), "customer_id")
    return (rows(vehicles, "vehicle_usage", "vehicle_id", F.col("usual"), F.col("total_sales"))
            .unionByName(rows(revenue, "sales_with_ratings", "vehicle_model",
                              F.col("revenue") * F.coalesce("vehicles", F.lit(1)), F.col("revenue")))
            .unionByName(rows(customers, "rfm_features", "customer_id", F.col("usual"), F.col("recency"))))


# Expected result of ``compare_figures`` over the raw tables (DuckDB dialect), from the literal joins.
CORRECTED_MARTS_SQL = GOLD_RFM_CTES_SQL + """
SELECT 'vehicle_usage' AS mart, CAST(u.vehicle_id AS VARCHAR) AS entity,
       CAST(u.total_sales AS DOUBLE) AS reference_value, CAST(count(s.id) AS DOUBLE) AS true_value
FROM g_vehicle_usage u LEFT JOIN s_sales s ON s.vehicle_id = u.vehicle_id GROUP BY u.vehicle_id, u.total_sales
UNION ALL
SELECT 'sales_with_ratings', r.vehicle_model, r.total, e.total
FROM (SELECT vehicle_model, sum(sale_price) AS total FROM g_sales_with_ratings GROUP BY vehicle_model) r
JOIN (SELECT vehicle_model, sum(sale_price) AS total FROM g_enriched_sales GROUP BY vehicle_model) e
  ON r.vehicle_model IS NOT DISTINCT FROM e.vehicle_model
UNION ALL
SELECT 'rfm_features', CAST(f.customer_id AS VARCHAR), f.recency,
       date_diff('day', max(s.sale_date), (SELECT d FROM analysis))
FROM features f LEFT JOIN s_sales s ON s.customer_id = f.customer_id AND s.sale_price > 0
GROUP BY f.customer_id, f.recency"""
