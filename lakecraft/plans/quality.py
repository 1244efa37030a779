"""Data-quality suites over the silver and gold layers.

The suites are plain lists of checks, so a team can add or change checks
without touching the evaluation code.  ``run_checks`` measures each table in
one aggregation plus one group-by per duplicate key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.operators.checks import (EMAIL_PATTERN, Check, Metric, duplicate_count, duplicate_percent,
                                        failed_rows, freshness_hours, invalid_count, invalid_percent,
                                        missing_columns, missing_count, missing_percent, must,
                                        reference_count, row_count, run_checks, stat, when_value)
from lakecraft.plans.layers import Layer
from lakecraft.plans.silver import SILVER_CTES_SQL

# Operational statuses a station may report.
STATION_STATUSES = ("Active", "Inactive", "Maintenance", "Planned")
# Health statuses the fleet-health mart may assign.
HEALTH_STATUSES = ("Healthy", "Needs Attention")


def silver_checks() -> list[Check]:
    """The 23 checks run after every silver build."""
    return [
        Check("customers", "row_count > 0", row_count(), must(">", 0)),
        Check("customers", "duplicate_count(id) = 0", duplicate_count("id"), must("=", 0)),
        Check("customers", "missing_count(email) = 0", missing_count("email"), must("=", 0)),
        Check("customers", "invalid_count(email) = 0", invalid_count("email", pattern=EMAIL_PATTERN),
              must("=", 0)),
        Check("sales", "row_count > 0", row_count(), must(">", 0)),
        Check("sales", "missing_count(customer_id) = 0", missing_count("customer_id"), must("=", 0)),
        Check("sales", "missing_count(sale_price) = 0", missing_count("sale_price"), must("=", 0)),
        Check("sales", "min(sale_price) >= 0", stat("min", "sale_price"), must(">=", 0)),
        Check("vehicles", "row_count > 0", row_count(), must(">", 0)),
        Check("vehicles", "duplicate_count(id) = 0", duplicate_count("id"), must("=", 0)),
        Check("product_reviews", "row_count > 0", row_count(), must(">", 0)),
        Check("product_reviews", "duplicate_count(review_id) = 0", duplicate_count("review_id"), must("=", 0)),
        Check("product_reviews", "min(rating) >= 1", stat("min", "rating"), must(">=", 1)),
        Check("product_reviews", "max(rating) <= 5", stat("max", "rating"), must("<=", 5)),
        Check("charging_sessions", "row_count > 0", row_count(), must(">", 0)),
        Check("charging_sessions", "duplicate_count(id) = 0", duplicate_count("id"), must("=", 0)),
        Check("charging_sessions", "min(energy_consumed_kwh) >= 0", stat("min", "energy_consumed_kwh"),
              must(">=", 0)),
        Check("charging_sessions", "min(cost) >= 0", stat("min", "cost"), must(">=", 0)),
        Check("stations", "row_count > 0", row_count(), must(">", 0)),
        Check("stations", "duplicate_count(id) = 0", duplicate_count("id"), must("=", 0)),
        Check("stations", "missing_count(city) = 0", missing_count("city"), must("=", 0)),
        Check("vehicle_health_logs", "row_count > 0", row_count(), must(">", 0)),
        Check("vehicle_health_logs", "missing_count(vehicle_id) = 0", missing_count("vehicle_id"),
              must("=", 0)),
    ]


def gold_checks() -> list[Check]:
    """The 17 checks run after every gold build."""
    return [
        Check("customer_lifetime_value", "row_count > 0", row_count(), must(">", 0)),
        Check("customer_lifetime_value", "duplicate_count(customer_id) = 0", duplicate_count("customer_id"),
              must("=", 0)),
        Check("customer_lifetime_value", "avg(total_spent) > 0", stat("avg", "total_spent"), must(">", 0)),
        Check("customer_lifetime_value", "max(total_transactions) < 10000", stat("max", "total_transactions"),
              must("<", 10000)),
        Check("customer_segmentation", "row_count > 0", row_count(), must(">", 0)),
        Check("customer_segmentation", "duplicate_count(customer_id) = 0", duplicate_count("customer_id"),
              must("=", 0)),
        Check("enriched_sales", "row_count > 0", row_count(), must(">", 0)),
        Check("enriched_sales", "duplicate_count(sale_id) = 0", duplicate_count("sale_id"), must("=", 0)),
        Check("vehicle_usage", "row_count > 0", row_count(), must(">", 0)),
        Check("vehicle_usage", "duplicate_count(vehicle_id) = 0", duplicate_count("vehicle_id"), must("=", 0)),
        Check("vehicle_usage", "min(total_sales) >= 0", stat("min", "total_sales"), must(">=", 0)),
        Check("charging_station_utilization", "row_count > 0", row_count(), must(">", 0)),
        Check("charging_station_utilization", "duplicate_count(station_id) = 0",
              duplicate_count("station_id"), must("=", 0)),
        Check("charging_station_utilization", "min(total_sessions) >= 0", stat("min", "total_sessions"),
              must(">=", 0)),
        Check("charging_station_utilization", "min(total_energy_consumed) >= 0",
              stat("min", "total_energy_consumed"), must(">=", 0)),
        Check("vehicle_health_analysis", "row_count > 0", row_count(), must(">", 0)),
        Check("vehicle_health_analysis", "invalid_count(health_status) = 0",
              invalid_count("health_status", valid=HEALTH_STATUSES), must("=", 0)),
    ]


def failing_checks() -> list[Check]:
    """Six checks that real data must fail: proof that failures are caught."""
    return [
        Check("customers", "row_count > 1000000", row_count(), must(">", 1000000)),
        Check("customers", "row_count = 999999", row_count(), must("=", 999999)),
        Check("sales", "min(sale_price) > 100000", stat("min", "sale_price"), must(">", 100000)),
        Check("sales", "max(sale_price) < 100", stat("max", "sale_price"), must("<", 100)),
        Check("charging_sessions", "avg(energy_consumed_kwh) > 500", stat("avg", "energy_consumed_kwh"),
              must(">", 500)),
        Check("charging_sessions", "row_count = 0", row_count(), must("=", 0)),
    ]


def demo_checks(silver: Layer, sales_anomaly: DataFrame) -> list[Check]:
    """Eleven advanced checks with warn levels.

    The freshness check reads ``created_at``, which silver customers do not
    carry, so it reports an error rather than a guess.
    """
    latest_anomaly = (sales_anomaly.orderBy(F.col("loaded_at").desc(), F.col("load_id").desc())
                      .limit(1))
    anomaly_metric_value = latest_anomaly.select(F.col("row_count").cast("double").alias("value"),
                                                 F.col("outcome"))
    return [
        Check("customers", "freshness(created_at) < 1d", freshness_hours("created_at", F.current_timestamp),
              when_value(">", 24), when_value(">", 12), requires_column="created_at"),
        Check("customers", "schema",
              missing_columns(["id", "email", "first_name", "city", "state", "country"]), when_value(">", 0)),
        Check("sales", "anomaly detection for row_count", _anomaly_metric(anomaly_metric_value),
              lambda v: F.col("_anomaly_outcome") == "fail", lambda v: F.col("_anomaly_outcome") == "warn"),
        Check("sales", "values in (customer_id) must exist in customers (id)",
              reference_count("customer_id", lambda: silver.customers, "id"), when_value(">", 0)),
        Check("charging_sessions", "avg(energy_consumed_kwh) between 10 and 100",
              stat("avg", "energy_consumed_kwh"), must("between", 10, 100)),
        Check("charging_sessions", "stddev(energy_consumed_kwh) < 50", stat("stddev", "energy_consumed_kwh"),
              must("<", 50)),
        Check("product_reviews", "failed rows",
              failed_rows(lambda: (F.length("review_text") < 10) & (F.col("rating") == 5)), when_value(">", 0)),
        Check("stations", "missing_percent(city) < 5%", missing_percent("city"), when_value(">=", 5),
              when_value(">=", 2)),
        Check("stations", "invalid_percent(operational_status) < 1%",
              invalid_percent("operational_status", valid=STATION_STATUSES), must("<", 1)),
        Check("vehicle_health_logs", "row_count >= 1000", row_count(), must(">=", 1000)),
        Check("vehicle_health_logs", "duplicate_percent(vehicle_id, model) < 100%",
              duplicate_percent("vehicle_id", "model"), must("<", 100)),
    ]


VEHICLE_MODELS = ("Voltaro", "Nimbra S", "Arvo", "Arvo Max", "Quellis (AWD)", "Zephyx+")
VEHICLE_TYPES = ("Sedan", "SUV", "Hatchback", "Coupe", "Crossover")
# Keys of the models: required and unique.
SCHEMA_KEYS = {
    "silver": [("customers", "id"), ("sales", "id"), ("vehicles", "id"), ("product_reviews", "review_id"),
               ("charging_sessions", "id"), ("stations", "id")],
    "gold": [("customers_gold", "customer_id"), ("customer_lifetime_value", "customer_id"),
             ("customer_segmentation", "customer_id"), ("enriched_sales", "sale_id"), ("vehicle_usage", "vehicle_id"),
             ("charging_station_utilization", "station_id")],
}
# Further columns that every row must fill.
SCHEMA_REQUIRED = {
    "silver": [("customers", "email"), ("sales", "customer_id"), ("product_reviews", "customer_id"),
               ("vehicle_health_logs", "vehicle_id")],
    "gold": [("vehicle_health_analysis", "vehicle_id")],
}


def run_schema_tests(silver: Layer, gold: Layer) -> DataFrame:
    """Required values, unique keys, references and accepted values of both layers.

    ``failures`` counts the NULL rows, the repeated keys, or the rows whose
    value has no parent or is not on the list; NULL passes the last two.
    """
    def null_count(column: str) -> Metric:
        return Metric(scalar=lambda df: F.count_if(F.col(column).isNull()))

    def unlisted(column: str, values: tuple[str, ...]) -> Metric:
        return Metric(scalar=lambda df: F.count_if(~F.col(column).isin(*values)))

    tests = []
    for layer, keys in SCHEMA_KEYS.items():
        tests += [(layer, t, c, "not_null", null_count(c)) for t, c in keys + SCHEMA_REQUIRED[layer]]
        tests += [(layer, t, c, "unique", duplicate_count(c)) for t, c in keys]
    tests += [("silver", "sales", "customer_id", "relationships",
               reference_count("customer_id", lambda: silver.customers, "id")),
              ("silver", "vehicles", "model_name", "accepted_values", unlisted("model_name", VEHICLE_MODELS)),
              ("silver", "vehicles", "model_type", "accepted_values", unlisted("model_type", VEHICLE_TYPES))]
    layers = {"silver": silver, "gold": gold}
    tables = {f"{layer}.{table}": layers[layer].table(table) for layer, table, *_ in tests}
    results = run_checks(tables, [Check(f"{layer}.{table}", f"{column}.{test}", metric, must("=", 0))
                                  for layer, table, column, test, metric in tests])
    table, column = F.split("table_name", r"\."), F.split("check", r"\.")
    return results.select(table[0].alias("layer"), table[1].alias("table_name"), column[0].alias("column_name"),
                          column[1].alias("test"), F.col("value").cast("bigint").alias("failures"), "outcome")


def _anomaly_metric(latest: DataFrame):
    """Row count and outcome of the latest load; null without any load."""
    return Metric(grouped=lambda df: latest.agg(F.first("value").alias("value"), F.first("outcome").alias("_anomaly_outcome")))


def volume_anomaly(table: DataFrame, load_log: DataFrame, table_name: str, ref: str = "main",
                   warn_sd: float = 2.0, fail_sd: float = 3.0) -> DataFrame:
    """Grade each load's row count by deviations from all earlier loads.

    Rows are counted per load with one partial-aggregated group-by; the
    window then runs over the load log, one row per load.
    """
    counts = table.groupBy(F.col("_load_id").alias("load_id")).agg(F.count(F.lit(1)).alias("n"))
    loads = load_log.where((F.col("table_name") == table_name) & (F.col("ref") == ref)) \
                    .select("load_id", "loaded_at", "table_name")
    earlier = (Window.partitionBy("table_name").orderBy("loaded_at", "load_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    graded = (loads.join(counts, "load_id", "left")
              .withColumn("row_count", F.coalesce("n", F.lit(0)).cast("bigint"))
              .withColumn("n_before", F.count(F.lit(1)).over(earlier))
              .withColumn("mean_before", F.when(F.col("n_before") >= 2, F.avg("row_count").over(earlier)))
              .withColumn("stddev_before", F.when(F.col("n_before") >= 2,
                                                  F.stddev_samp("row_count").over(earlier))))
    dev = F.abs(F.col("row_count") - F.col("mean_before"))
    outcome = (F.when((F.col("n_before") < 2) | (F.col("stddev_before") == 0), F.lit("pass"))
               .when(dev > fail_sd * F.col("stddev_before"), F.lit("fail"))
               .when(dev > warn_sd * F.col("stddev_before"), F.lit("warn"))
               .otherwise(F.lit("pass")))
    return graded.select("load_id", "loaded_at", "row_count", "mean_before", "stddev_before",
                         outcome.alias("outcome"))


def silver_tables(silver: Layer) -> dict[str, DataFrame]:
    return {n: silver.table(n) for n in silver.names()}


def gold_tables(gold: Layer) -> dict[str, DataFrame]:
    return {n: gold.table(n) for n in gold.names()}


def run_silver_suite(silver: Layer) -> DataFrame:
    return run_checks(silver_tables(silver), silver_checks())


def run_gold_suite(gold: Layer) -> DataFrame:
    return run_checks(gold_tables(gold), gold_checks())


def run_failing_suite(silver: Layer) -> DataFrame:
    # A condition on a value that cannot be measured (no rows) does not hold.
    results = run_checks(silver_tables(silver), failing_checks()).replace("error", "fail", "outcome")
    return results.withColumn("failed_total", F.count_if(F.col("outcome") == "fail")
                              .over(Window.partitionBy()).cast("int"))


def short_five_star_reviews(reviews: DataFrame, min_chars: int = 10) -> DataFrame:
    """Five-star reviews whose text holds fewer than ``min_chars`` characters."""
    length = F.length("review_text")
    return (reviews.where((F.col("rating") == 5) & (length < min_chars))
                   .select("review_id", "rating", "review_text", length.alias("text_length")))


def orphan_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales whose non-NULL customer id matches no customer (anti join)."""
    keys = customers.select(F.col("id").alias("customer_id"))
    return (sales.where(F.col("customer_id").isNotNull())
                 .join(keys, "customer_id", "left_anti")
                 .select(F.col("id").alias("sale_id"), "customer_id", "sale_date", "sale_price"))


def _dup(table: str, col: str) -> str:
    return (f"(SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING count(*) > 1))")


def _missing(table: str, col: str, text: bool = True) -> str:
    cond = f"{col} IS NULL OR {col} = ''" if text else f"{col} IS NULL"
    return f"(SELECT count(*) FILTER (WHERE {cond}) FROM {table})"


_SILVER_VALUES = [
    ("customers", "row_count > 0", "(SELECT count(*) FROM s_customers)", "v > 0"),
    ("customers", "duplicate_count(id) = 0", _dup("s_customers", "id"), "v = 0"),
    ("customers", "missing_count(email) = 0", _missing("s_customers", "email"), "v = 0"),
    ("customers", "invalid_count(email) = 0",
     "(SELECT count(*) FILTER (WHERE email IS NOT NULL AND email <> '' AND NOT regexp_full_match(email, "
     "'[\\p{L}\\p{Nd}._%+-]+@([\\p{L}\\p{Nd}-]+\\.)+\\p{L}{2,}')) FROM s_customers)", "v = 0"),
    ("sales", "row_count > 0", "(SELECT count(*) FROM s_sales)", "v > 0"),
    ("sales", "missing_count(customer_id) = 0", _missing("s_sales", "customer_id", False), "v = 0"),
    ("sales", "missing_count(sale_price) = 0", _missing("s_sales", "sale_price", False), "v = 0"),
    ("sales", "min(sale_price) >= 0", "(SELECT min(sale_price) FROM s_sales)", "v >= 0"),
    ("vehicles", "row_count > 0", "(SELECT count(*) FROM s_vehicles)", "v > 0"),
    ("vehicles", "duplicate_count(id) = 0", _dup("s_vehicles", "id"), "v = 0"),
    ("product_reviews", "row_count > 0", "(SELECT count(*) FROM s_product_reviews)", "v > 0"),
    ("product_reviews", "duplicate_count(review_id) = 0", _dup("s_product_reviews", "review_id"), "v = 0"),
    ("product_reviews", "min(rating) >= 1", "(SELECT min(rating) FROM s_product_reviews)", "v >= 1"),
    ("product_reviews", "max(rating) <= 5", "(SELECT max(rating) FROM s_product_reviews)", "v <= 5"),
    ("charging_sessions", "row_count > 0", "(SELECT count(*) FROM s_charging_sessions)", "v > 0"),
    ("charging_sessions", "duplicate_count(id) = 0", _dup("s_charging_sessions", "id"), "v = 0"),
    ("charging_sessions", "min(energy_consumed_kwh) >= 0",
     "(SELECT min(energy_consumed_kwh) FROM s_charging_sessions)", "v >= 0"),
    ("charging_sessions", "min(cost) >= 0", "(SELECT min(cost) FROM s_charging_sessions)", "v >= 0"),
    ("stations", "row_count > 0", "(SELECT count(*) FROM s_stations)", "v > 0"),
    ("stations", "duplicate_count(id) = 0", _dup("s_stations", "id"), "v = 0"),
    ("stations", "missing_count(city) = 0", _missing("s_stations", "city"), "v = 0"),
    ("vehicle_health_logs", "row_count > 0", "(SELECT count(*) FROM s_vehicle_health_logs)", "v > 0"),
    ("vehicle_health_logs", "missing_count(vehicle_id) = 0", _missing("s_vehicle_health_logs", "vehicle_id"),
     "v = 0"),
]

# Expected-result SQL (DuckDB dialect) of the silver suite: measured values and outcomes.
SILVER_CHECK_SUITE_SQL = SILVER_CTES_SQL + ", measured AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS check, CAST({v} AS DOUBLE) AS v, '{cond}' AS cond"
    for t, c, v, cond in _SILVER_VALUES) + """)
SELECT table_name, "check", v AS value,
       CASE WHEN v IS NULL THEN 'error'
            WHEN (cond = 'v > 0' AND v > 0) OR (cond = 'v = 0' AND v = 0) OR (cond = 'v >= 0' AND v >= 0)
              OR (cond = 'v >= 1' AND v >= 1) OR (cond = 'v <= 5' AND v <= 5) THEN 'pass'
            ELSE 'fail' END AS outcome
FROM measured"""

SHORT_FIVE_STAR_REVIEWS_SQL = SILVER_CTES_SQL + """
SELECT review_id, rating, review_text, CAST(length(review_text) AS INTEGER) AS text_length
FROM s_product_reviews WHERE rating = 5 AND length(review_text) < 10"""

ORPHAN_SALES_SQL = SILVER_CTES_SQL + """
SELECT s.id AS sale_id, s.customer_id, s.sale_date, s.sale_price
FROM s_sales s WHERE s.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s_customers c WHERE c.id = s.customer_id)"""

SALES_VOLUME_ANOMALY_SQL = """
WITH loads AS (
  SELECT l.load_id, l.loaded_at, count(s._load_id) AS row_count
  FROM load_log l LEFT JOIN vehicle_sales s ON s._load_id = l.load_id
  WHERE l.table_name = 'vehicle_sales' AND l.ref = 'main'
  GROUP BY l.load_id, l.loaded_at),
stats AS (
  SELECT *, count(*) OVER w AS n_before, avg(row_count) OVER w AS m, stddev_samp(row_count) OVER w AS sd
  FROM loads WINDOW w AS (ORDER BY loaded_at, load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT load_id, loaded_at, row_count,
       CASE WHEN n_before >= 2 THEN m END AS mean_before, CASE WHEN n_before >= 2 THEN sd END AS stddev_before,
       CASE WHEN n_before < 2 OR sd = 0 THEN 'pass'
            WHEN abs(row_count - m) > 3 * sd THEN 'fail'
            WHEN abs(row_count - m) > 2 * sd THEN 'warn' ELSE 'pass' END AS outcome
FROM stats"""