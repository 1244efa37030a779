"""Dashboard and report queries over the gold marts.

Every report is an aggregate over a mart (map-side partial aggregation, one
shuffle on the small group key) or a top-k (per-task best k, no full sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.operators.ranking import top_k

TOP_K = 10


def top_customers(clv: DataFrame, k: int = TOP_K) -> DataFrame:
    """Customers with the highest lifetime spend (NULL spend last, then id)."""
    return top_k(clv, [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()], k,
                 ["customer_id", "first_name", "total_spent", "total_transactions"])


def top_vehicles(usage: DataFrame, k: int = TOP_K) -> DataFrame:
    """Vehicles (not models) with the highest sales figure."""
    return top_k(usage, [F.col("total_sales").desc_nulls_last(), F.col("vehicle_id").asc()], k,
                 ["vehicle_id", "model_name", "total_sales", "average_rating"])


def busiest_stations(utilization: DataFrame, k: int = TOP_K) -> DataFrame:
    """Stations with the most charging sessions."""
    return top_k(utilization, [F.col("total_sessions").desc_nulls_last(), F.col("station_id").asc()], k,
                 ["station_id", "city", "station_type", "total_sessions", "total_energy_consumed"])


def revenue_kpis(clv: DataFrame) -> DataFrame:
    """Total revenue, customer count, paying customers, mean transaction value."""
    return clv.agg(
        F.sum("total_spent").alias("total_revenue"),
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if(F.col("total_transactions") > 0).alias("paying_customers"),
        F.try_divide(F.sum("total_spent"), F.sum("total_transactions")).alias("avg_transaction_value"),
    )


def share_pct(count_col: str) -> F.Column:
    """100 x count / all rows, as a window over the (small) grouped result."""
    return F.lit(100.0) * F.col(count_col) / F.sum(count_col).over(Window.partitionBy())


def fleet_health_counts(analysis: DataFrame) -> DataFrame:
    """Readings per health status and their share."""
    counts = analysis.groupBy("health_status").agg(F.count(F.lit(1)).alias("readings"))
    return counts.select("health_status", "readings", share_pct("readings").alias("share_pct"))


def spend_by_first_name(clv: DataFrame, k: int = TOP_K) -> DataFrame:
    """First names (namesakes merged) with the highest summed spend."""
    by_name = (clv.where(F.col("first_name").isNotNull())
                  .groupBy("first_name")
                  .agg(F.sum("total_spent").alias("total_spent"),
                       F.count(F.lit(1)).alias("customers")))
    return top_k(by_name, [F.col("total_spent").desc_nulls_last(), F.col("first_name").asc()], k,
                 ["first_name", "total_spent", "customers"])


def sales_by_payment_method(enriched: DataFrame) -> DataFrame:
    """Sales, revenue and mean price per payment method as stored."""
    return enriched.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("sale_price").alias("revenue"),
        F.avg("sale_price").alias("avg_price"))


def sessions_by_city(utilization: DataFrame) -> DataFrame:
    """Stations and sessions per station city."""
    return utilization.groupBy("city").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("total_sessions").alias("total_sessions"))


def energy_by_station_type(utilization: DataFrame) -> DataFrame:
    """Stations, sessions and energy per station type."""
    return utilization.groupBy("station_type").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("total_sessions").alias("total_sessions"),
        F.sum("total_energy_consumed").alias("total_energy"))


def customers_by_region(segmentation: DataFrame) -> DataFrame:
    """Customers per state and per country, in one pass over the mart.

    Each row is expanded into its (level, region) pairs before a single
    aggregation, instead of scanning the mart once per level.
    """
    pairs = segmentation.select(F.explode(F.array(
        F.struct(F.lit("state").alias("level"), F.col("state").alias("region")),
        F.struct(F.lit("country").alias("level"), F.col("country").alias("region")),
    )).alias("p")).select("p.level", "p.region")
    return pairs.groupBy("level", "region").agg(F.count(F.lit(1)).alias("customers"))


def sales_by_model(enriched: DataFrame) -> DataFrame:
    """Sales and revenue per model name (NULL for unknown vehicles)."""
    return enriched.groupBy("vehicle_model").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("sale_price").alias("revenue"))


def vehicles_by_year(analysis: DataFrame) -> DataFrame:
    """Readings and distinct vehicles per manufacturing year."""
    return analysis.groupBy("manufacturing_year").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("vehicle_id").alias("vehicles"))


def vehicles_needing_attention(analysis: DataFrame) -> DataFrame:
    """Readings flagged 'Needs Attention'."""
    return (analysis.where(F.col("health_status") == "Needs Attention")
                    .select("vehicle_id", "model", "manufacturing_year", "alerts"))


def alert_codes(alerts: F.Column) -> F.Column:
    """Codes named by an alerts JSON array: an object's ``code`` or a bare string.

    NULL, cut-off or non-array text gives an empty array; other elements,
    missing fields and empty codes give nothing.
    """
    parsed = F.try_parse_json(alerts)
    is_array = F.schema_of_variant(parsed).startswith("ARRAY")
    elements = F.when(is_array, F.try_variant_get(parsed, "$", "array<variant>"))
    def code_of(e):
        as_object = F.try_variant_get(e, "$.code", "string")
        as_text = F.when(F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string"))
        return F.coalesce(as_object, as_text)
    codes = F.transform(F.coalesce(elements, F.array().cast("array<variant>")), code_of)
    return F.filter(codes, lambda c: c.isNotNull() & (c != ""))


def common_health_issues(logs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The most frequent alert codes, with the readings that hold each.

    Per reading the distinct codes and their multiplicity are derived inside
    the row, so the only shuffle is one partial-aggregated group by code.
    """
    codes = logs.select(alert_codes(F.col("alerts")).alias("codes"))
    per_reading = codes.select(
        F.explode(F.array_distinct("codes")).alias("code"), "codes"
    ).select("code", F.size(F.filter("codes", lambda c: c == F.col("code"))).alias("n"))
    totals = per_reading.groupBy("code").agg(F.sum("n").alias("occurrences"),
                                             F.count(F.lit(1)).alias("readings"))
    return top_k(totals, [F.col("occurrences").desc(), F.col("code").asc()], k,
                 ["code", "occurrences", "readings"])


def price_vs_rating(enriched: DataFrame, usage: DataFrame) -> DataFrame:
    """Mean price and mean rating per model, with their correlation across models.

    The figures are those of the sales-with-ratings view, where a sale repeats
    for each vehicle of its model; ``rows`` counts its rows.  Sales are reduced
    to models before the join, so nothing repeats here.  The correlation is a
    window over that small result.
    """
    sold = enriched.where(F.col("vehicle_model").isNotNull()).groupBy("vehicle_model").agg(
        F.avg("sale_price").alias("avg_price"), F.count(F.lit(1)).alias("sales"))
    rated = usage.groupBy(F.col("model_name").alias("vehicle_model")).agg(
        F.avg("average_rating").alias("avg_rating"), F.count(F.lit(1)).alias("vehicles"))
    per_model = sold.join(rated, "vehicle_model", "left").withColumn("rows", F.col("sales") * F.coalesce("vehicles", F.lit(1)))
    both = F.col("avg_price").isNotNull() & F.col("avg_rating").isNotNull()
    x = F.when(both, F.col("avg_price"))
    y = F.when(both, F.col("avg_rating"))
    w = Window.partitionBy()
    corr = F.try_divide(F.covar_samp(x, y).over(w),
                        F.stddev_samp(x).over(w) * F.stddev_samp(y).over(w))
    n = F.count(x).over(w)
    return per_model.select("vehicle_model", "avg_price", "avg_rating", "rows",
                            F.when((n >= 2) & corr.isNotNull(), corr).alias("price_rating_corr"))


# Truncation grains for time bucketing, finest first.
TIME_GRAINS = ("hour", "day", "week", "month", "quarter", "year")


def time_grain_rollup(df: DataFrame, ts: str, grains=TIME_GRAINS, energy: str = "energy_consumed_kwh",
                      duration: str = "session_duration") -> DataFrame:
    """Sessions, energy and mean duration per time bucket for several grains.

    The raw rows are aggregated once to the finest grain; the coarser grains
    roll up that (tiny) hourly table, because counts and sums compose.
    Weeks start on Monday; timestamps are wall-clock UTC.
    """
    finest = grains[0]
    base = (df.groupBy(F.date_trunc(finest, ts).cast("timestamp_ntz").alias("bucket"))
              .agg(F.count(F.lit(1)).alias("sessions"),
                   F.sum(energy).alias("energy_kwh"),
                   F.sum(duration).alias("duration_sum"),
                   F.count(duration).alias("duration_n")))
    parts = []
    for grain in grains:
        bucket = F.col("bucket") if grain == finest else F.date_trunc(grain, "bucket").cast("timestamp_ntz")
        parts.append(base.groupBy(F.lit(grain).alias("grain"), bucket.alias("bucket_start"))
                     .agg(F.sum("sessions").alias("sessions"), F.sum("energy_kwh").alias("energy_kwh"),
                          F.sum("duration_sum").alias("duration_sum"),
                          F.sum("duration_n").alias("duration_n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("grain", "bucket_start", F.col("sessions").cast("bigint").alias("sessions"),
                      "energy_kwh",
                      F.try_divide(F.col("duration_sum"), F.col("duration_n")).alias("avg_duration"))


# Expected-result SQL (DuckDB dialect) of the reports over the raw tables.
from lakecraft.plans.gold import GOLD_MART_CTES_SQL as _MARTS

TOP_CUSTOMERS_SQL = _MARTS + """
SELECT row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS rank,
       customer_id, first_name, total_spent, total_transactions
FROM g_customer_lifetime_value ORDER BY rank LIMIT 10"""

TOP_VEHICLES_SQL = _MARTS + """
SELECT row_number() OVER (ORDER BY total_sales DESC, vehicle_id) AS rank,
       vehicle_id, model_name, total_sales, average_rating
FROM g_vehicle_usage ORDER BY rank LIMIT 10"""

BUSIEST_STATIONS_SQL = _MARTS + """
SELECT row_number() OVER (ORDER BY total_sessions DESC, station_id) AS rank,
       station_id, city, station_type, total_sessions, total_energy_consumed
FROM g_charging_station_utilization ORDER BY rank LIMIT 10"""

REVENUE_KPIS_SQL = _MARTS + """
SELECT sum(total_spent) AS total_revenue, count(*) AS customer_count,
       count(*) FILTER (WHERE total_transactions > 0) AS paying_customers,
       sum(total_spent) / nullif(sum(total_transactions), 0) AS avg_transaction_value
FROM g_customer_lifetime_value"""

FLEET_HEALTH_COUNTS_SQL = _MARTS + """
SELECT health_status, count(*) AS readings,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM g_vehicle_health_analysis GROUP BY health_status"""

SPEND_BY_FIRST_NAME_SQL = _MARTS + """
SELECT row_number() OVER (ORDER BY sum(total_spent) DESC NULLS LAST, first_name) AS rank,
       first_name, sum(total_spent) AS total_spent, count(*) AS customers
FROM g_customer_lifetime_value WHERE first_name IS NOT NULL
GROUP BY first_name ORDER BY rank LIMIT 10"""

SALES_BY_PAYMENT_METHOD_SQL = _MARTS + """
SELECT payment_method, count(*) AS sales, sum(sale_price) AS revenue, avg(sale_price) AS avg_price
FROM g_enriched_sales GROUP BY payment_method"""

SESSIONS_BY_CITY_SQL = _MARTS + """
SELECT city, count(*) AS stations, sum(total_sessions) AS total_sessions
FROM g_charging_station_utilization GROUP BY city"""

ENERGY_BY_STATION_TYPE_SQL = _MARTS + """
SELECT station_type, count(*) AS stations, sum(total_sessions) AS total_sessions,
       sum(total_energy_consumed) AS total_energy
FROM g_charging_station_utilization GROUP BY station_type"""

CUSTOMERS_BY_REGION_SQL = _MARTS + """
SELECT 'state' AS level, state AS region, count(*) AS customers FROM g_customer_segmentation GROUP BY state
UNION ALL
SELECT 'country', country, count(*) FROM g_customer_segmentation GROUP BY country"""

SALES_BY_MODEL_SQL = _MARTS + """
SELECT vehicle_model, count(*) AS sales, sum(sale_price) AS revenue
FROM g_enriched_sales GROUP BY vehicle_model"""

VEHICLES_BY_YEAR_SQL = _MARTS + """
SELECT manufacturing_year, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles
FROM g_vehicle_health_analysis GROUP BY manufacturing_year"""

VEHICLES_NEEDING_ATTENTION_SQL = _MARTS + """
SELECT vehicle_id, model, manufacturing_year, alerts
FROM g_vehicle_health_analysis WHERE health_status = 'Needs Attention'"""

PRICE_VS_RATING_SQL = _MARTS + """,
per_model AS (
  SELECT vehicle_model, avg(sale_price) AS avg_price, avg(average_rating) AS avg_rating, count(*) AS rows
  FROM g_sales_with_ratings WHERE vehicle_model IS NOT NULL GROUP BY vehicle_model),
stats AS (
  SELECT count(*) AS n, covar_samp(avg_price, avg_rating) AS cv,
         stddev_samp(avg_price) AS sx, stddev_samp(avg_rating) AS sy
  FROM per_model WHERE avg_price IS NOT NULL AND avg_rating IS NOT NULL)
SELECT vehicle_model, avg_price, avg_rating, rows,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN cv / (sx * sy) END AS price_rating_corr
FROM per_model, stats"""

SESSION_TIME_ROLLUP_SQL = _MARTS + """,
grains(grain) AS (VALUES ('hour'), ('day'), ('week'), ('month'), ('quarter'), ('year'))
SELECT grain, CAST(date_trunc(grain, start_time) AS TIMESTAMP) AS bucket_start,
       count(*) AS sessions, sum(energy_consumed_kwh) AS energy_kwh,
       avg(session_duration) AS avg_duration
FROM s_charging_sessions, grains
GROUP BY grain, bucket_start"""


def row_count_census(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Rows and distinct keys per table, one small aggregate per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"),
                    F.count_distinct(keys[name]).alias("distinct_keys"))
             .select(F.lit(name).alias("table_name"), "row_count", "distinct_keys")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_filter(datasets: dict[str, DataFrame], column: str, values) -> DataFrame:
    """Apply one value filter to every dataset that has ``column``; rows before and after.

    Column names compare case-insensitively; values compare exactly and a
    NULL never passes.  Each dataset is measured by one aggregation.
    """
    parts = []
    for name, df in datasets.items():
        match = next((c for c in df.columns if c.lower() == column.lower()), None)
        after = (F.count_if(F.col(match).isin(list(values))) if match is not None
                 else F.count(F.lit(1)))
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_before"), after.alias("rows_after"))
                     .select(F.lit(name).alias("dataset"), F.lit(match is not None).alias("filtered"),
                             "rows_before", "rows_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Layout of one service record in a fleet reading's maintenance history.
SERVICE_RECORD = "array<struct<date:string,service:string,odometer_km:bigint,cost:double>>"


def maintenance_cost_by_service(logs: DataFrame) -> DataFrame:
    """Service events and their cost per vehicle model and service type.

    Each reading carries the vehicle's service history as JSON text, and a
    vehicle reports many times, so one service event (vehicle, date, service,
    odometer, cost) is counted once however many readings repeat it.  Cut-off
    or NULL histories contribute nothing.
    """
    records = (logs.select("vehicle_id", "model",
                           F.explode(F.from_json("maintenance_history", SERVICE_RECORD)).alias("r"))
               .select("vehicle_id", "model", "r.date", "r.service", "r.odometer_km", "r.cost")
               .where(F.col("service").isNotNull()))
    events = records.dropDuplicates(["vehicle_id", "model", "date", "service", "odometer_km", "cost"])
    return events.groupBy("model", "service").agg(
        F.count(F.lit(1)).alias("service_events"), F.count_distinct("vehicle_id").alias("vehicles"),
        F.sum("cost").alias("total_cost"), F.avg("cost").alias("avg_cost"))


MAINTENANCE_COST_BY_SERVICE_SQL = _MARTS + """,
records AS (
  SELECT vehicle_id, model, unnest(from_json(maintenance_history,
           '[{"date":"VARCHAR","service":"VARCHAR","odometer_km":"BIGINT","cost":"DOUBLE"}]'), recursive := true)
  FROM s_vehicle_health_logs WHERE json_valid(maintenance_history)),
events AS (SELECT DISTINCT vehicle_id, model, date, service, odometer_km, cost FROM records
           WHERE service IS NOT NULL)
SELECT model, service, count(*) AS service_events, count(DISTINCT vehicle_id) AS vehicles,
       sum(cost) AS total_cost, avg(cost) AS avg_cost
FROM events GROUP BY model, service"""


def station_weekday_hour_load(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Sessions and energy per station type, weekday (1 = Monday) and hour of start.

    Sessions are first reduced to (station, weekday, hour) counts, so the join
    with the stations only sees at most 168 rows per station; sessions of
    unknown stations fall under a NULL station type.
    """
    per_station = (sessions.groupBy("station_id",
                                    ((F.dayofweek("start_time") + 5) % 7 + 1).alias("weekday"),
                                    F.hour("start_time").alias("hour"))
                   .agg(F.count(F.lit(1)).alias("sessions"), F.sum("energy_consumed_kwh").alias("energy_kwh")))
    types = stations.select(F.col("id").alias("station_id"), "station_type")
    return (per_station.join(types, "station_id", "left")
            .groupBy("station_type", "weekday", "hour")
            .agg(F.sum("sessions").alias("sessions"), F.sum("energy_kwh").alias("energy_kwh")))


def session_data_anomalies(sessions: DataFrame) -> DataFrame:
    """Per station: open sessions, negative energy, end before start, missing cost."""
    return sessions.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("end_time").isNull()).alias("open_sessions"),
        F.count_if(F.col("energy_consumed_kwh") < 0).alias("negative_energy"),
        F.count_if(F.col("end_time") < F.col("start_time")).alias("end_before_start"),
        F.count_if(F.col("cost").isNull()).alias("missing_cost"))


STATION_WEEKDAY_HOUR_LOAD_SQL = _MARTS + """
SELECT st.station_type, CAST(isodow(cs.start_time) AS INTEGER) AS weekday,
       CAST(hour(cs.start_time) AS INTEGER) AS hour,
       count(*) AS sessions, sum(cs.energy_consumed_kwh) AS energy_kwh
FROM s_charging_sessions cs LEFT JOIN s_stations st ON st.id = cs.station_id
GROUP BY 1, 2, 3"""

SESSION_DATA_ANOMALIES_SQL = _MARTS + """
SELECT station_id, count(*) AS sessions,
       count(*) FILTER (WHERE end_time IS NULL) AS open_sessions,
       count(*) FILTER (WHERE energy_consumed_kwh < 0) AS negative_energy,
       count(*) FILTER (WHERE end_time < start_time) AS end_before_start,
       count(*) FILTER (WHERE cost IS NULL) AS missing_cost
FROM s_charging_sessions GROUP BY station_id"""


def repeat_purchase_interval(sales: DataFrame) -> DataFrame:
    """Mean days between consecutive purchase days per repeat customer.

    Consecutive gaps telescope, so their mean is (last - first) / (days - 1)
    over the customer's distinct purchase days: plain aggregates with
    map-side partial aggregation, and no per-customer sort even for a fleet
    buyer holding a large share of all sales.
    """
    dated = sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    per_customer = dated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("sale_date").alias("purchase_days"),
        F.min("sale_date").alias("first_purchase"), F.max("sale_date").alias("last_purchase"))
    return (per_customer.where(F.col("purchase_days") >= 2)
            .withColumn("mean_days_between", F.datediff("last_purchase", "first_purchase")
                        / (F.col("purchase_days") - 1)))


REPEAT_PURCHASE_INTERVAL_SQL = _MARTS + """
SELECT customer_id, count(*) AS purchases, count(DISTINCT sale_date) AS purchase_days,
       min(sale_date) AS first_purchase, max(sale_date) AS last_purchase,
       date_diff('day', min(sale_date), max(sale_date)) / (count(DISTINCT sale_date) - 1) AS mean_days_between
FROM s_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT sale_date) >= 2"""


def station_peak_load(stations: DataFrame, sessions: DataFrame) -> DataFrame:
    """Most sessions running at once per station, and minutes above its number of chargers.

    A session runs from its start up to its end, the end excluded.  Starts and
    ends are summed per instant; the running total is taken day by day on top
    of each day's opening balance, so a busy station is spread over many tasks.
    """
    valid = sessions.where("end_time > start_time AND station_id IS NOT NULL")
    changes = valid.select("station_id", F.explode(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")))).alias("e")).groupBy(
        "station_id", F.col("e.at").alias("at")).agg(F.sum("e.change").alias("change")).withColumn("day", F.to_date("at"))
    days = Window.partitionBy("station_id").orderBy("day")
    balances = changes.groupBy("station_id", "day").agg(F.sum("change").alias("net"), F.min("at").alias("first")).select(
        "station_id", "day", (F.sum("net").over(days) - F.col("net")).alias("opening"), F.lead("first").over(days).alias("next_day"))
    day = Window.partitionBy("station_id", "day").orderBy("at")
    until = F.coalesce(F.lead("at").over(day), F.col("next_day"))
    spans = changes.join(balances, ["station_id", "day"]).select(
        "station_id", "at", (F.col("opening") + F.sum("change").over(day)).alias("running"),
        F.timestamp_diff("MICROSECOND", F.col("at"), until).alias("micros"))
    # One row per station and number of running sessions.
    levels = spans.groupBy("station_id", "running").agg(F.min("at").alias("since"), F.sum("micros").alias("micros"))
    over = F.sum(F.when(F.col("running") > F.col("number_of_chargers"), F.col("micros")).otherwise(0)) / 6e7
    return (stations.select(F.col("id").alias("station_id"), "number_of_chargers").join(levels, "station_id", "left")
            .groupBy("station_id", "number_of_chargers")
            .agg(F.coalesce(F.max("running"), F.lit(0)).alias("peak_sessions"), F.max_by("since", "running").alias("peak_start"),
                 F.when(F.col("number_of_chargers").isNotNull(), F.coalesce(over, F.lit(0.0))).alias("minutes_over_capacity")))
