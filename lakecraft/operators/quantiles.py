"""Exact quantiles with linear interpolation, without sorting a group in one task.

The value at position ``q * (n - 1)`` of each group's ascending order is
found by order-statistic selection:

1. equal values are counted first (map-side partial aggregation), so a value
   repeated millions of times is one row with a count;
2. the (group, value, count) rows are range-partitioned, so every task holds
   a contiguous slice of each group's order and a hot group spreads over many
   tasks;
3. per-slice row counts (one row per group and slice) give each slice's
   starting rank, which locates the two ranks around each position;
4. only the slices holding a wanted rank are scanned again, with a running
   count inside the slice.

The sliced counts are checkpointed (one job), which also cuts the lineage.

The result has one row per group and quantile.  Groups with no non-NULL
value give no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.session import shared_dir

MIN_SLICES = 64
# Up to this many distinct (group, value) pairs, all of them fit comfortably
# in one task, so Spark's exact ``percentile`` over the value counts is used.
SMALL_DISTINCT = 100_000


def default_slices(df: DataFrame) -> int:
    """Slices grow with the session's shuffle parallelism, so a slice stays a
    bounded share of the data as the cluster (and its data) grow."""
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(MIN_SLICES, 2 * shuffle)


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], groups: Sequence[str] = (),
                    slices: int | None = None, small_distinct: int = SMALL_DISTINCT) -> DataFrame:
    """Quantiles ``qs`` of ``value`` per ``groups`` -> (groups..., q, quantile).

    A size check on the distinct (group, value) pairs picks the path: small
    inputs use ``percentile`` with counts as frequencies, larger ones the
    range-sliced selection below.  Both give the same interpolated values.
    """
    slices = slices or default_slices(df)
    if not groups:
        whole = exact_quantiles(df.withColumn("_whole", F.lit(0)), value, qs, ["_whole"], slices,
                                small_distinct)
        return whole.drop("_whole")
    groups = list(groups)
    counted = (df.where(F.col(value).isNotNull())
                 .groupBy(*groups, F.col(value).cast("double").alias("v"))
                 .agg(F.count(F.lit(1)).alias("c")))
    if counted.limit(small_distinct + 1).count() <= small_distinct:
        return _percentile_of_counts(counted, groups, qs)
    # The slice of a row is the range partition it landed in; the sliced
    # counts are checkpointed so both later reads see the same assignment.
    shared_dir(df.sparkSession)
    sliced = (counted.repartitionByRange(slices, *groups, "v")
                     .withColumn("slice", F.spark_partition_id())
                     .checkpoint())
    per_slice = sliced.groupBy(*groups, "slice").agg(F.sum("c").alias("slice_n"))
    order = Window.partitionBy(*groups).orderBy("slice")
    starts = (per_slice
              .withColumn("start", F.sum("slice_n").over(order) - F.col("slice_n"))
              .withColumn("n", F.sum("slice_n").over(Window.partitionBy(*groups))))
    # One row per group with its slices packed in an array (at most `slices`
    # entries), so each wanted rank finds its slice inside the row.
    packed = starts.groupBy(*groups).agg(
        F.max("n").alias("n"), F.collect_list(F.struct("slice", "start", "slice_n")).alias("spans"))
    wanted = packed.select(*groups, "n", "spans",
                           F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    pos = F.col("q") * (F.col("n") - 1)
    ranks = wanted.select(*groups, "q", "spans", pos.alias("pos"),
                          F.explode(F.array_distinct(F.array(F.floor(pos), F.ceil(pos)))).alias("r"))
    span = F.element_at(F.filter("spans", lambda s: (F.col("r") >= s["start"])
                                 & (F.col("r") < s["start"] + s["slice_n"])), 1)
    located = ranks.select(*groups, "q", "pos", "r", span["slice"].alias("slice"),
                           span["start"].alias("start"))
    running = Window.partitionBy(*groups, "slice").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    in_slice = (sliced.join(located.select(*groups, "slice").distinct(), groups + ["slice"], "left_semi")
                      .withColumn("upto", F.sum("c").over(running)))
    hits = (located.join(in_slice, groups + ["slice"], "inner")
                   .where((F.col("r") - F.col("start") < F.col("upto"))
                          & (F.col("r") - F.col("start") >= F.col("upto") - F.col("c")))
                   .select(*groups, "q", "pos", "r", "v"))
    return (hits.groupBy(*groups, "q", "pos")
                .agg(F.min_by("v", "r").alias("lo"), F.max_by("v", "r").alias("hi"))
                .select(*groups, "q", (F.col("lo") + (F.col("hi") - F.col("lo"))
                                       * (F.col("pos") - F.floor("pos"))).alias("quantile")))


def _percentile_of_counts(counted: DataFrame, groups: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles from (groups, v, c) rows of a bounded size."""
    levels = F.array(*[F.lit(float(q)) for q in qs])
    per_group = counted.groupBy(*groups).agg(F.percentile("v", levels, F.col("c")).alias("values"))
    return per_group.select(*groups, F.posexplode("values").alias("i", "quantile")) \
        .select(*groups, F.element_at(levels, F.col("i") + 1).alias("q"), "quantile")
