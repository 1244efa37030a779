"""Named sets of tables (silver, gold) that models read from.

A layer either derives its tables lazily from the layer below (one Spark
plan end to end) or reads tables already stored by a build.  Each table is
created once per layer object, so a plan that uses it twice refers to the
same DataFrame and Spark can reuse its exchanges.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakecraft.operators.joins import is_small
from lakecraft.sources.tables import Bronze


class Layer:
    """Lazily built tables of one layer, addressed by attribute or name."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._builders[name]()
        return self._frames[name]

    def use(self, name: str, df: DataFrame) -> None:
        """Serve ``name`` from ``df`` (for example a stored copy) from now on."""
        self._frames[name] = df

    def names(self) -> list[str]:
        return list(self._builders)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self.table(name)
        except KeyError:
            raise AttributeError(name) from None


def silver_from_bronze(bronze: Bronze) -> Layer:
    """Silver models computed from the raw tables."""
    from lakecraft.plans.silver import SILVER_MODELS
    return Layer({name: (lambda f=f: f(bronze)) for name, f in SILVER_MODELS.items()})


def stored_layer(spark: SparkSession, folder: str, names: list[str]) -> Layer:
    """Tables stored as Parquet folders ``<folder>/<name>``."""
    return Layer({n: (lambda n=n: spark.read.parquet(os.path.join(folder, n))) for n in names})


def gold_from_silver(silver: Layer) -> Layer:
    """Gold marts and views computed from a silver layer."""
    from lakecraft.plans import gold
    marts: dict[str, Callable[[], DataFrame]] = {}
    layer = Layer(marts)
    checked: dict[str, bool] = {}

    def catalogue_small() -> bool:
        """The catalogue's size check, made once per layer."""
        if "small" not in checked:
            checked["small"] = is_small(silver.vehicles, gold.CATALOGUE_BROADCAST_ROWS)
        return checked["small"]

    marts.update({
        "customers_gold": lambda: gold.customers_gold(silver.customers),
        "customer_lifetime_value": lambda: gold.customer_lifetime_value(silver.customers, silver.sales),
        "customer_segmentation": lambda: gold.customer_segmentation(
            silver.customers, silver.sales, silver.vehicles, catalogue_small()),
        "enriched_sales": lambda: gold.enriched_sales(silver.sales, silver.customers, silver.vehicles,
                                                      catalogue_small()),
        "vehicle_usage": lambda: gold.vehicle_usage(silver.vehicles, silver.sales, silver.product_reviews),
        "charging_station_utilization": lambda: gold.charging_station_utilization(
            silver.stations, silver.charging_sessions),
        "vehicle_health_analysis": lambda: gold.vehicle_health_analysis(silver.vehicle_health_logs),
        "customer_vehicle_insights": lambda: gold.customer_vehicle_insights(
            layer.customer_lifetime_value, layer.customer_segmentation),
        "sales_with_ratings": lambda: gold.sales_with_ratings(
            layer.enriched_sales, layer.vehicle_usage, catalogue_small()),
        "station_performance": lambda: gold.station_performance(layer.charging_station_utilization),
    })
    return layer
