"""Version reads of the stations table and restoring an earlier state.

Restoring never rewrites history: the earlier state is appended as a new
main load, flagged in an appended load-log row as a full snapshot whose
parent is the previous main head.  The raw tables stay read-only; appended
loads live in an overlay folder that readers union with the base tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.operators.versions import VersionedTable, diff, history, rows_per_load
from lakecraft.sources.paths import exists
from lakecraft.sources.tables import Bronze

STATION_BUSINESS_COLUMNS = ("address", "city", "state", "country", "station_type", "number_of_chargers",
                            "operational_status")
# Tables whose rows carry the load that wrote them.
LOADED_TABLES = ("customers", "vehicle_sales", "stations", "charging_sessions", "product_reviews",
                 "vehicle_health")


def stations_versions(bronze: Bronze, overlay: str | None = None) -> VersionedTable:
    rows, log = bronze.stations, bronze.load_log
    if overlay is not None and exists(bronze.spark, os.path.join(overlay, "load_log")):
        spark = bronze.spark
        rows = rows.unionByName(spark.read.parquet(os.path.join(overlay, "stations")))
        log = log.unionByName(spark.read.parquet(os.path.join(overlay, "load_log")), allowMissingColumns=True)
    return VersionedTable(rows, log, "stations", "id")


def table_history(bronze: Bronze) -> DataFrame:
    written = rows_per_load({t: bronze.table(t) for t in LOADED_TABLES})
    return history(bronze.load_log, written)


def snapshot_diff(versions: VersionedTable, as_of: dt.datetime) -> DataFrame:
    return diff(versions.at_time(as_of), versions.current(), "id", STATION_BUSINESS_COLUMNS,
                "operational_status")


def restore(spark: SparkSession, bronze: Bronze, overlay: str, as_of: dt.datetime,
            author: str = "lakecraft-restore") -> DataFrame:
    """Append the main state as of ``as_of`` as a new full-snapshot load.

    Returns the current main state after the restore (business columns).
    """
    versions = stations_versions(bronze, overlay)
    restored = versions.at_time(as_of)
    head = (versions.loads(["main"]).orderBy(F.col("loaded_at").desc(), F.col("load_id").desc())
            .limit(1).collect())
    last = head[0] if head else None
    # The new load must come after every load of every table and ref.
    everything = bronze.load_log.select("load_id", "loaded_at")
    if overlay is not None and exists(spark, os.path.join(overlay, "load_log")):
        everything = everything.unionByName(
            spark.read.parquet(os.path.join(overlay, "load_log")).select("load_id", "loaded_at"))
    top = everything.agg(F.max("load_id").alias("id"), F.max("loaded_at").alias("at")).first()
    new_id = int(top["id"] or 0) + 1
    new_time = (top["at"] + dt.timedelta(seconds=1)) if top["at"] is not None else dt.datetime(1970, 1, 1)
    source = f"restore/stations/{new_id}"
    appended = restored.select(*[c for c in bronze.stations.columns if not c.startswith("_")],
                               F.lit(new_id).cast("bigint").alias("_load_id"),
                               F.lit(new_time).cast("timestamp_ntz").alias("_loaded_at"),
                               F.lit(source).alias("_source_file"))
    appended.write.mode("append").parquet(os.path.join(overlay, "stations"))
    log_row = spark.createDataFrame(
        [(new_id, "stations", "main", last["load_id"] if last else None, new_time, author,
          f"restore main to its state as of {as_of.isoformat(sep=' ')}", True)],
        "load_id long, table_name string, ref string, parent_load_id long, loaded_at timestamp_ntz, "
        "author string, message string, full_snapshot boolean")
    log_row.write.mode("append").parquet(os.path.join(overlay, "load_log"))
    after = stations_versions(bronze, overlay).current()
    return after.select("id", *STATION_BUSINESS_COLUMNS)


# Expected-result SQL (DuckDB dialect) of the version reads over the raw tables.
_MAIN_STATION_LOADS = ("SELECT load_id, loaded_at, row_number() OVER (ORDER BY loaded_at, load_id) AS ordinal "
                       "FROM load_log WHERE table_name = 'stations' AND ref = 'main'")


def _stations_from(loads_sql: str) -> str:
    return f"""
SELECT * FROM stations WHERE _load_id IN ({loads_sql})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC, _load_id DESC) = 1"""


TABLE_AT_LOAD_SQL = _stations_from(
    f"SELECT load_id FROM ({_MAIN_STATION_LOADS}) "
    f"WHERE ordinal <= (SELECT least(100, max(ordinal)) FROM ({_MAIN_STATION_LOADS}))")

TABLE_AT_TIME_SQL = _stations_from(
    "SELECT load_id FROM load_log WHERE table_name = 'stations' AND ref = 'main' "
    "AND loaded_at <= TIMESTAMP '2023-07-01 00:00:00'")

TABLE_AT_REF_SQL = _stations_from(
    "SELECT load_id FROM load_log WHERE table_name = 'stations' AND ref IN ('main', 'dev')")

TABLE_HISTORY_SQL = """
WITH written AS (
  SELECT 'customers' AS table_name, _load_id AS load_id, count(*) AS n FROM customers GROUP BY 2
  UNION ALL SELECT 'vehicle_sales', _load_id, count(*) FROM vehicle_sales GROUP BY 2
  UNION ALL SELECT 'stations', _load_id, count(*) FROM stations GROUP BY 2
  UNION ALL SELECT 'charging_sessions', _load_id, count(*) FROM charging_sessions GROUP BY 2
  UNION ALL SELECT 'product_reviews', _load_id, count(*) FROM product_reviews GROUP BY 2
  UNION ALL SELECT 'vehicle_health', _load_id, count(*) FROM vehicle_health GROUP BY 2)
SELECT l.load_id, l.table_name, l.ref, l.loaded_at, l.parent_load_id, l.author, l.message,
       coalesce(w.n, 0) AS rows_written,
       l.loaded_at = max(l.loaded_at) OVER (PARTITION BY l.table_name, l.ref) AS is_head
FROM load_log l LEFT JOIN written w ON w.table_name = l.table_name AND w.load_id = l.load_id"""

SNAPSHOT_DIFF_SQL = f"""
WITH old AS ({_stations_from(
    "SELECT load_id FROM load_log WHERE table_name = 'stations' AND ref = 'main' "
    "AND loaded_at <= TIMESTAMP '2023-01-01 00:00:00'")}),
new AS ({_stations_from("SELECT load_id FROM load_log WHERE table_name = 'stations' AND ref = 'main'")})
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.operational_status AS old_status, n.operational_status AS new_status
FROM old o FULL OUTER JOIN new n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.address IS DISTINCT FROM n.address OR o.city IS DISTINCT FROM n.city
   OR o.state IS DISTINCT FROM n.state OR o.country IS DISTINCT FROM n.country
   OR o.station_type IS DISTINCT FROM n.station_type
   OR o.number_of_chargers IS DISTINCT FROM n.number_of_chargers
   OR o.operational_status IS DISTINCT FROM n.operational_status"""

RESTORE_LOAD_SQL = f"""
SELECT id, address, city, state, country, station_type, number_of_chargers, operational_status
FROM ({TABLE_AT_TIME_SQL})"""
