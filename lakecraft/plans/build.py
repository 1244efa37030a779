"""Layer builds: store silver and gold tables and gate gold on silver checks.

A warehouse is a folder with one sub-folder per layer; a build replaces all
tables of a layer at once, so running it twice on the same input leaves the
same tables.  The gated build stores check
results with the run time and never touches gold when a silver check fails.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.plans.layers import Layer, gold_from_silver, silver_from_bronze, stored_layer
from lakecraft.plans.quality import run_gold_suite, run_silver_suite
from lakecraft.plans.silver import SILVER_MODELS
from lakecraft.sources.commits import Commits
from lakecraft.sources.tables import Bronze

GOLD_TABLES = ("customers_gold", "customer_lifetime_value", "customer_segmentation", "enriched_sales",
               "vehicle_usage", "charging_station_utilization", "vehicle_health_analysis")
GOLD_VIEWS = ("customer_vehicle_insights", "sales_with_ratings", "station_performance")


class Warehouse:
    """Stored layers: ``<root>/<layer>/version=<n>/<table>``.

    The newest version of a layer is the current one.  All tables of a version
    are written aside and one rename makes them current together, so a build
    that stops half-way leaves the layer as it was, and readers of an earlier
    version keep their files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self, layer: str) -> Commits:
        return Commits(self.spark, os.path.join(self.root, layer), "version")

    def path(self, layer: str, table: str) -> str:
        versions = self.versions(layer)
        return versions.path(versions.newest(), table)

    def write(self, layer: str, tables: dict[str, DataFrame], if_exists: str = "replace") -> None:
        """Store independent ``tables`` as the new version of ``layer``, or ``refuse``
        (raise) when the layer already exists."""
        versions = self.versions(layer)
        newest = versions.newest()
        if newest and if_exists == "refuse":
            raise FileExistsError(f"{layer} is already stored")
        versions.commit({name: df.write for name, df in tables.items()}, newest + 1)

    def layer(self, layer: str, names) -> Layer:
        return stored_layer(self.spark, self.path(layer, ""), list(names))

    def row_counts(self, layer: str, names) -> DataFrame:
        """Rows stored per table, one small aggregate per table, unioned."""
        parts = [self.spark.read.parquet(self.path(layer, n))
                 .agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n).alias("table_name"), "row_count") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def build_silver(bronze: Bronze, warehouse: Warehouse) -> DataFrame:
    """Store the seven silver models; returns rows stored per table."""
    silver = silver_from_bronze(bronze)
    warehouse.write("silver", {name: silver.table(name) for name in SILVER_MODELS})
    return warehouse.row_counts("silver", list(SILVER_MODELS))


def build_gold(warehouse: Warehouse) -> DataFrame:
    """Store the seven marts from stored silver and define the three views."""
    silver = warehouse.layer("silver", list(SILVER_MODELS))
    gold = gold_from_silver(silver)
    warehouse.write("gold", {name: gold.table(name) for name in GOLD_TABLES})
    stored = stored_gold(warehouse)
    for name in GOLD_VIEWS:
        stored.table(name).createOrReplaceTempView(name)
    spark = warehouse.spark
    tables = warehouse.row_counts("gold", GOLD_TABLES).select(
        F.col("table_name").alias("object_name"), F.lit("table").alias("kind"), "row_count")
    views = [spark.table(v).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(v).alias("object_name"), F.lit("view").alias("kind"), "row_count")
             for v in GOLD_VIEWS]
    out = tables
    for v in views:
        out = out.unionByName(v)
    return out


def stored_gold(warehouse: Warehouse) -> Layer:
    """Gold marts read back from the warehouse, with the views derived from them."""
    silver = warehouse.layer("silver", list(SILVER_MODELS))
    layer = gold_from_silver(silver)
    marts = warehouse.layer("gold", GOLD_TABLES)
    for name in GOLD_TABLES:
        layer.use(name, marts.table(name))
    return layer


# Steps (layer, action) of the runs that can be started beside the gated build.
RUN_TYPES = {
    "build_all": (("silver", "build"), ("gold", "build")),
    "build_silver": (("silver", "build"),),
    "build_gold": (("gold", "build"),),
    "silver_checked": (("silver", "build"), ("silver", "check")),
    "gold_checked": (("gold", "build"), ("gold", "check")),
    "checks_only": (("silver", "check"), ("gold", "check")),
}
STEP_SCHEMA = ("run_type string, step int, layer string, action string, items bigint, row_count bigint, "
               "failed bigint, run_status string")


def check_layer(warehouse: Warehouse, layer: str) -> DataFrame:
    """Outcomes of the layer's check suite on its stored tables, computed once."""
    found = (run_silver_suite(warehouse.layer("silver", list(SILVER_MODELS))) if layer == "silver"
             else run_gold_suite(stored_gold(warehouse)))
    found = found.select(F.lit(layer).alias("stage"), "table_name", "check", "value", "outcome")
    return warehouse.spark.createDataFrame(found.collect(), found.schema)


def store_results(warehouse: Warehouse, results: DataFrame, run_at: dt.datetime | None) -> None:
    """Append check results to ``<root>/checks/results`` with the run time (default: now, UTC)."""
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    (results.withColumn("run_at", F.lit(run_at).cast("timestamp_ntz"))
            .write.mode("append").parquet(os.path.join(warehouse.root, "checks", "results")))


def partial_run(bronze: Bronze, warehouse: Warehouse, run_type: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Do the steps of one of ``RUN_TYPES`` and report each.

    Layers that the run doesn't build are read as last stored and left
    untouched.  All steps run whatever an earlier one finds; ``run_status`` is
    'failed' on every row when any check failed.
    """
    steps = []
    for layer, action in RUN_TYPES[run_type]:
        if action == "build":
            counts = (build_silver(bronze, warehouse) if layer == "silver" else build_gold(warehouse)).collect()
            steps.append((layer, action, len(counts), sum(r["row_count"] for r in counts), 0))
        else:
            results = check_layer(warehouse, layer)
            store_results(warehouse, results, run_at)
            outcomes = [r["outcome"] for r in results.collect()]
            steps.append((layer, action, len(outcomes), None, sum(o in ("fail", "error") for o in outcomes)))
    status = "failed" if any(step[-1] for step in steps) else "succeeded"
    return warehouse.spark.createDataFrame(
        [(run_type, number, *step, status) for number, step in enumerate(steps, 1)], STEP_SCHEMA)


@dataclass
class GatedBuildResult:
    results: DataFrame
    failed: bool
    gold_built: bool


def gated_build(bronze: Bronze, warehouse: Warehouse, run_at: dt.datetime | None = None) -> GatedBuildResult:
    """Build silver, check it, and build and check gold only if silver passed.

    Check results are appended to ``<root>/checks/results`` with the run
    time.  Only the small results table is collected to decide the gate.
    """
    build_silver(bronze, warehouse).collect()
    results = check_layer(warehouse, "silver")
    blocked = not results.where("outcome IN ('fail', 'error')").isEmpty()
    gold_built = False
    if not blocked:
        build_gold(warehouse).collect()
        gold_built = True
        results = results.unionByName(check_layer(warehouse, "gold"))
    store_results(warehouse, results, run_at)
    failed = not results.where("outcome IN ('fail', 'error')").isEmpty()
    return GatedBuildResult(results, failed, gold_built)
