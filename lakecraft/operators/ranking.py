"""Top-k reports and label cross-tabs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` numbered ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps
    its own k best rows and only those reach the final merge, so no full sort
    or shuffle of the input happens.  The rank is added over those k rows.
    """
    best = df.orderBy(*order).limit(k)
    window = Window.orderBy(*order)
    return best.select(F.row_number().over(window).alias("rank"), *columns)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group, numbered ``rank`` 1..k.

    ``row_number() <= k`` lets Spark run a partial window-group limit before
    the shuffle, so a group never ships more than k rows per task.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def label_counts(df: DataFrame, by: Sequence[str | Column], label: str,
                 labels: Sequence[str]) -> DataFrame:
    """Counts per group of each listed label, 0 when none (a zero-filled cross-tab).

    Conditional counts in one aggregation: no pivot discovery job, and the
    groupBy keeps map-side partial aggregation.
    """
    return df.groupBy(*by).agg(*[
        F.count_if(F.col(label) == F.lit(value)).alias(value) for value in labels
    ])
