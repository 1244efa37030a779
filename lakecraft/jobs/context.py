"""Layer wiring shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from lakecraft.plans.layers import Layer, gold_from_silver, silver_from_bronze
from lakecraft.session import apply_conf
from lakecraft.sources.tables import Bronze


@dataclass
class Lakehouse:
    bronze: Bronze
    silver: Layer
    gold: Layer


def lakehouse(spark: SparkSession, folder: str) -> Lakehouse:
    """Bronze tables in ``folder`` with lazily derived silver and gold layers."""
    apply_conf(spark)
    bronze = Bronze(spark, folder)
    silver = silver_from_bronze(bronze)
    return Lakehouse(bronze, silver, gold_from_silver(silver))
