"""Follow-up reports on named customer segments.

``segments`` always holds one row per segmented customer with ``customer_id``
and ``cluster_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.plans.clustering import nearest_centre
from lakecraft.plans.rfm import FEATURES, Z_FEATURES


def purchase_intervals(segments: DataFrame, sales: DataFrame) -> DataFrame:
    """Median days between consecutive purchase days per segment.

    A customer's purchase days are distinct, so even a fleet buyer has at most
    one row per calendar day, and the median sees few distinct values.
    """
    days = sales.where("customer_id IS NOT NULL AND sale_date IS NOT NULL").select("customer_id", "sale_date").distinct()
    before = F.lag("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date"))
    gaps = days.select("customer_id", F.datediff("sale_date", before).alias("gap")).where("gap IS NOT NULL")
    # Equal gaps of a customer are joined as one row.
    gaps = gaps.groupBy("customer_id", "gap").agg(F.count(F.lit(1)).alias("times"))
    joined = segments.select("customer_id", "cluster_name").join(gaps, "customer_id", "left")
    return joined.groupBy("cluster_name").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(F.when(F.col("gap").isNotNull(), F.col("customer_id"))).alias("repeat_customers"),
        F.coalesce(F.sum("times"), F.lit(0)).alias("intervals"),
        F.percentile("gap", F.lit(0.5), F.coalesce("times", F.lit(1))).alias("median_days"))


def product_affinity(segments: DataFrame, sales: DataFrame, vehicles: DataFrame) -> DataFrame:
    """How much more or less often each segment buys a vehicle model than all
    segmented customers do (``affinity`` above 1: more often).

    Sales shrink to one row per customer and vehicle before the joins; the
    windows run over segments times models.
    """
    bought = sales.groupBy("customer_id", "vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    models = vehicles.select(F.col("id").alias("vehicle_id"), "model_name")
    counted = (bought.join(models, "vehicle_id").join(segments.select("customer_id", "cluster_name"), "customer_id")
               .groupBy("cluster_name", "model_name").agg(F.sum("n").alias("sales")))

    def total(*by: str):
        return F.sum("sales").over(Window.partitionBy(*by))

    return (counted.withColumn("segment_share", F.col("sales") / total("cluster_name"))
            .withColumn("overall_share", total("model_name") / total())
            .withColumn("affinity", F.col("segment_share") / F.col("overall_share")))


def earlier_segments(earlier: DataFrame, today: DataFrame, means: list, names: dict[int, str]) -> DataFrame:
    """Segment that customers with features ``earlier`` would have in today's segmentation.

    Features are scaled with the moments of ``today``'s features and matched to
    the nearest of the cluster ``means`` (rows in order of cluster; ties go to
    the lowest).
    """
    moments = today.agg(*[F.avg(f).alias(f"m_{f}") for f in FEATURES], *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES]).first()
    scaled = earlier.select("customer_id", *[
        ((F.col(f) - moments[f"m_{f}"]) / moments[f"s_{f}"] if moments[f"s_{f}"] else F.lit(0.0)).alias(z)
        for f, z in zip(FEATURES, Z_FEATURES)])
    if not means:
        return scaled.select("customer_id", F.lit(None).cast("string").alias("cluster_name")).limit(0)
    placed = nearest_centre(scaled, Z_FEATURES, [[row[z] for z in Z_FEATURES] for row in means], "place")
    labels = F.array(*[F.lit(names[row["cluster"]]) for row in means])
    return placed.select("customer_id", F.get(labels, F.col("place")).alias("cluster_name"))


def both_segments(before: DataFrame, now: DataFrame) -> DataFrame:
    """Earlier and present segment per customer, NULL where one had none."""
    return before.select("customer_id", F.col("cluster_name").alias("from_segment")).join(
        now.select("customer_id", F.col("cluster_name").alias("to_segment")), "customer_id", "full")


def movement(both: DataFrame) -> DataFrame:
    """Customers per pair of earlier and present segment."""
    return both.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
