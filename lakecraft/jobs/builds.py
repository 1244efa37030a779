"""Build jobs: store the silver and gold layers, gated by the check suites.

Each job writes into a new folder under the session's shared folder, so
concurrent runs never overwrite each other; a scheduler that keeps one
warehouse passes its own root to the plan functions instead.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.jobs.context import lakehouse
from lakecraft.plans import build, corrected, rfm
from lakecraft.session import new_run_dir


def build_silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Store the seven silver models; rows stored per table."""
    lh = lakehouse(spark, folder)
    warehouse = build.Warehouse(spark, new_run_dir(spark, "warehouse"))
    return build.build_silver(lh.bronze, warehouse)


def build_gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Store silver, then the seven marts from stored silver and the three views."""
    lh = lakehouse(spark, folder)
    warehouse = build.Warehouse(spark, new_run_dir(spark, "warehouse"))
    build.build_silver(lh.bronze, warehouse).collect()
    return build.build_gold(warehouse)


def gated_build(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled run: silver, silver checks, then gold and gold checks if allowed."""
    lh = lakehouse(spark, folder)
    warehouse = build.Warehouse(spark, new_run_dir(spark, "warehouse"))
    return build.gated_build(lh.bronze, warehouse).results


def partial_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Every partial run in turn on one warehouse, the whole build first; one row per step."""
    lh = lakehouse(spark, folder)
    warehouse = build.Warehouse(spark, new_run_dir(spark, "warehouse"))
    runs = [build.partial_run(lh.bronze, warehouse, run_type) for run_type in build.RUN_TYPES]
    return reduce(DataFrame.unionByName, runs)


def corrected_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the marts that shared names distort in corrected form; each
    distorted figure beside the true one."""
    lh = lakehouse(spark, folder)
    warehouse = build.Warehouse(spark, new_run_dir(spark, "warehouse"))
    silver, gold = lh.silver, lh.gold
    recency = rfm.customer_recency(gold.enriched_sales)
    features = rfm.rfm_features(gold.customer_lifetime_value, recency)
    stored = {}

    def store(name: str, mart: DataFrame) -> None:
        """Later marts read earlier ones, so each is stored as a layer of its own."""
        warehouse.write(f"corrected_{name}", {name: mart})
        stored[name] = spark.read.parquet(warehouse.path(f"corrected_{name}", name))

    store("vehicle_usage", corrected.unit_sales(silver.vehicles, silver.sales, gold.vehicle_usage))
    store("sales_with_ratings", corrected.rated_sales(gold.enriched_sales, stored["vehicle_usage"]))
    store("rfm_features", corrected.own_recency(features, silver.sales, recency.agg(F.max("analysis_date")).scalar()))
    return corrected.compare_figures(gold.vehicle_usage, stored["vehicle_usage"], stored["sales_with_ratings"],
                                     features, stored["rfm_features"])


def main(argv: list[str] | None = None) -> int:
    """Scheduled entry point: ``python -m lakecraft.jobs.builds <raw folder>
    [<warehouse root>] [--run TYPE]``.

    Does the gated build, or the partial run named by ``--run``, prints its
    results and returns exit status 1 when any check failed, 0 otherwise.  A
    gated build then leaves gold as it was.
    """
    from lakecraft.session import build_session
    parser = argparse.ArgumentParser(prog="python -m lakecraft.jobs.builds")
    parser.add_argument("folder")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--run", choices=list(build.RUN_TYPES))
    args = parser.parse_args(argv)
    spark = build_session()
    lh = lakehouse(spark, args.folder)
    warehouse = build.Warehouse(spark, args.root or new_run_dir(spark, "warehouse"))
    if args.run:
        steps = build.partial_run(lh.bronze, warehouse, args.run)
        steps.show(truncate=False)
        return int(steps.first()["run_status"] == "failed")
    outcome = build.gated_build(lh.bronze, warehouse)
    outcome.results.show(100, truncate=False)
    return 1 if outcome.failed else 0


if __name__ == "__main__":
    raise SystemExit(main())
