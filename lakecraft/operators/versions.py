"""Reads of earlier versions of an append-only table.

Every load of a table is a version: rows carry ``_load_id`` and the load
log lists each load with its ref (branch label), time and parent.  A
version is the set of loads visible to it; its state is the newest row per
key among those loads.  A load marked ``full_snapshot`` in the log (written
by a restore) replaces everything before it on its ref.

The load log has one row per load, so choosing the visible loads is cheap;
the table rows are filtered by a semi-join on ``_load_id`` and reduced with
the partial-limit window of ``latest_per_key``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.operators.current_state import latest_per_key

LOG_ORDER = ("loaded_at", "load_id")


def _snapshot_flag(log: DataFrame) -> Column:
    return (F.coalesce(F.col("full_snapshot"), F.lit(False)) if "full_snapshot" in log.columns
            else F.lit(False))


class VersionedTable:
    def __init__(self, rows: DataFrame, load_log: DataFrame, table_name: str, key: str | Sequence[str] = "id"):
        self.rows = rows
        self.log = load_log.where(F.col("table_name") == table_name)
        self.table_name = table_name
        self.key = key

    def loads(self, refs: Sequence[str] = ("main",)) -> DataFrame:
        """Loads of the given refs, numbered 1.. in (loaded_at, load_id) order."""
        log = self.log.where(F.col("ref").isin(list(refs)))
        return log.withColumn("ordinal", F.row_number().over(
            Window.partitionBy("table_name").orderBy(*LOG_ORDER)))

    def _state(self, visible: DataFrame) -> DataFrame:
        """Newest row per key among the rows of ``visible`` loads, after the
        latest full snapshot of their ref among them."""
        flagged = visible.withColumn("_snap", _snapshot_flag(visible))
        last_snap = F.max(F.when(F.col("_snap"), F.struct(*LOG_ORDER))).over(Window.partitionBy("table_name", "ref"))
        kept = (flagged.withColumn("_from", last_snap).withColumn("_at", F.struct(*LOG_ORDER))
                .where(F.col("_from").isNull() | (F.col("_at") >= F.col("_from")))
                .select(F.col("load_id").alias("_load_id")))
        rows = self.rows.join(kept, "_load_id", "left_semi").select(*self.rows.columns)
        return latest_per_key(rows, self.key)

    def current(self, ref: str = "main") -> DataFrame:
        return self._state(self.loads([ref]))

    def at_load_ordinal(self, n: int, ref: str = "main") -> DataFrame:
        """State right after the n-th load of ``ref`` (or the last, if fewer)."""
        loads = self.loads([ref])
        chosen = F.least(F.lit(n), F.max("ordinal").over(Window.partitionBy("table_name")))
        return self._state(loads.withColumn("_chosen", chosen).where(F.col("ordinal") <= F.col("_chosen"))
                           .drop("_chosen"))

    def at_load(self, load_id: int, ref: str = "main") -> DataFrame:
        """State right after the load ``load_id`` of ``ref``."""
        loads = self.loads([ref])
        chosen = loads.where(F.col("load_id") == load_id).select(F.col("ordinal").alias("_upto"))
        return self._state(loads.join(chosen, F.col("ordinal") <= F.col("_upto"), "left_semi"))

    def at_time(self, ts, ref: str = "main") -> DataFrame:
        """State of ``ref`` from the loads at or before ``ts``."""
        return self._state(self.loads([ref]).where(F.col("loaded_at") <= F.lit(ts).cast("timestamp_ntz")))

    def at_ref(self, ref: str, base: str = "main") -> DataFrame:
        """State seen by ``ref``: its own loads overlaid on the loads of ``base``."""
        return self._state(self.loads([base, ref]))


def history(load_log: DataFrame, written: DataFrame) -> DataFrame:
    """Every load with rows written and whether it heads its (table, ref).

    ``written`` holds (table_name, load_id, rows_written) counted per table.
    """
    head = F.col("loaded_at") == F.max("loaded_at").over(Window.partitionBy("table_name", "ref"))
    return (load_log.join(written, ["table_name", "load_id"], "left")
            .select("load_id", "table_name", "ref", "loaded_at", "parent_load_id", "author", "message",
                    F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
                    head.alias("is_head")))


def rows_per_load(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, load_id, rows_written) for several tables, one partial-aggregated group-by each."""
    parts = [df.groupBy(F.col("_load_id").alias("load_id")).agg(F.count(F.lit(1)).alias("rows_written"))
             .select(F.lit(name).alias("table_name"), "load_id", "rows_written") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows only in ``new`` ('added') or only in ``old`` ('removed'), counting
    repeats, for tables without a key."""
    added = new.exceptAll(old).withColumn("change", F.lit("added"))
    removed = old.exceptAll(new).withColumn("change", F.lit("removed"))
    return added.unionByName(removed)


def diff(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str], status: str) -> DataFrame:
    """Keys added, removed or changed between two states (NULL equals NULL)."""
    o = old.select(key, F.struct(*columns).alias("_old"))
    n = new.select(key, F.struct(*columns).alias("_new"))
    both = o.join(n, key, "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
               .when(F.col("_new").isNull(), F.lit("removed"))
               .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
                .select(key, "change", F.col(f"_old.{status}").alias("old_status"),
                        F.col(f"_new.{status}").alias("new_status")))
