"""Descriptive statistics over a few numeric columns: summaries, histograms,
correlations and standardisation.  Each is one aggregation over the data plus
work on a result with a handful of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.operators.quantiles import exact_quantiles


def _long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, feature): columns keep..., feature, value."""
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("f")).select(*keep, "f.feature", "f.value")


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact p25/p50/p75 (interpolated) and max per column."""
    long = _long(df, cols)
    moments = long.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["feature"])
    wide = qs.groupBy("feature").agg(*[
        F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(name)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))])
    return (moments.join(wide, "feature", "left")
            .select("feature", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width bins between min and max per column, empty bins included.

    Bin b covers [lo + (b-1)w, lo + bw); the maximum falls in the last bin.
    When min = max there is one bin holding every row.
    """
    long = _long(df, cols).where(F.col("value").isNotNull())
    bounds = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = (long.join(F.broadcast(bounds), "feature")
              .select("feature", F.when(F.col("hi") == F.col("lo"), F.lit(1))
                      .otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1,
                                         F.lit(bins))).alias("bin")))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = bounds.select("feature", "lo", "hi", F.explode(
        F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1)))
         .otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
    return (all_bins.join(counts, ["feature", "bin"], "left")
            .select("feature", "bin",
                    F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                     .otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    F.when(F.col("hi") == F.col("lo"), F.col("hi"))
                     .otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair; NULL for zero variance or < 2 rows."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_n")]
    for a in cols:
        aggs.append(F.stddev_samp(a).alias(f"sd_{a}"))
        for b in cols:
            aggs.append(F.covar_samp(a, b).alias(f"cv_{a}_{b}"))
    one = df.agg(*aggs)
    pairs = [F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                      F.when((F.col("_n") >= 2) & (F.col(f"sd_{a}") > 0) & (F.col(f"sd_{b}") > 0),
                             F.col(f"cv_{a}_{b}") / (F.col(f"sd_{a}") * F.col(f"sd_{b}"))).alias("corr"))
             for a in cols for b in cols]
    return one.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def standardize(df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Z-scores with the population deviation; 0 where a column is constant.

    Means and deviations are scalar subqueries of one aggregation, so no join
    or window over the data is needed.
    """
    moments = df.agg(F.struct(*[F.avg(c).alias(f"m_{c}") for c in cols],
                              *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).alias("m")).scalar()
    out = [F.col(k) for k in keep]
    for c in cols:
        mean = moments.getField(f"m_{c}")
        sd = moments.getField(f"s_{c}")
        out.append(F.when(sd > 0, (F.col(c) - mean) / sd).otherwise(F.lit(0.0)).alias(f"{c}_z"))
    return df.select(*out)
