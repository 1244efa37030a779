"""Latest version of each record from append-only loads.

A record is re-sent when it changes, so the current state of a key is the
row of its newest load.  ``row_number() = 1`` over the key lets Spark insert
a partial window-group limit before the shuffle, so repeated versions are
reduced map-side and only one candidate per key and task is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOAD_ORDER = ("_loaded_at", "_load_id")


def latest_per_key(df: DataFrame, keys: str | Sequence[str],
                   order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` columns.

    Rows tied on the key and the order columns are copies of one record, so
    whichever survives is the same state.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ranking: list[Column] = [F.col(c).desc_nulls_last() for c in order]
    window = Window.partitionBy(*keys).orderBy(*ranking)
    return (df.withColumn("_version_rank", F.row_number().over(window))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def record_history(df: DataFrame, key: str, columns: Sequence[str], order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Every version of each record with its period of validity.

    A load starts a new version of a key when any of ``columns`` differs from
    the key's load before (NULL equals NULL).  Returns ``key``, ``version``
    (from 1), ``columns``, ``valid_from``, ``valid_to`` (NULL for the current
    version) and ``is_current``; times are the first ``order`` column.
    """
    loads = Window.partitionBy(key).orderBy(*order)
    values = F.struct(*columns)
    starts = F.row_number().over(loads).eqNullSafe(1) | ~values.eqNullSafe(F.lag(values).over(loads))
    following = F.lead(order[0]).over(loads)
    return (df.withColumn("_starts", starts).where("_starts")
              .select(key, F.row_number().over(loads).alias("version"), *columns, F.col(order[0]).alias("valid_from"),
                      following.alias("valid_to"), following.isNull().alias("is_current")))


def loads_of(load_log: DataFrame, table: str, ref: str | None = "main") -> DataFrame:
    """Load ids of one table (and ref) from the load log."""
    log = load_log.where(F.col("table_name") == table)
    if ref is not None:
        log = log.where(F.col("ref") == ref)
    return log
