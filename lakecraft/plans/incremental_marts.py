"""Marts kept current from the changes of new loads.

A new load of facts becomes additions and, for records sent before, retractions
of what they said.  Summed per key and load they give the figures after every
load, so only keys with a change are computed and written; rows of other keys
stay as they are.  Many waiting loads are replayed in one pass, with the same
figures as one load at a time.

A mart lies under its root as ``run=<n>`` folders.  Each holds the new rows of
the keys that changed (``rows``), every changed figure for other systems to
follow (``changes``) and all loads covered so far (``loads``).  One rename
commits the three, so a restart goes on after the last complete run.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.parsing import parse_decimal
from lakecraft.operators.current_state import LOAD_ORDER, latest_per_key
from lakecraft.plans.incremental import KeyedMerge
from lakecraft.session import shared_dir
from lakecraft.sources.commits import Commits

# Sums are kept as exact decimals, so that a retraction leaves no rounding behind.
EXACT = "decimal(38,10)"
SUMS = ("entries", "summed", "total", "averaged", "average_sum")


@dataclass(frozen=True)
class MartSpec:
    """A mart with one row per member, which counts its facts, sums one value and averages one."""

    name: str
    key: str
    attributes: tuple[str, ...]
    fact_key: str
    summed: Callable[[], Column]
    averaged: Callable[[], Column]
    entries_as: str
    total_as: str
    average_as: str


CUSTOMER_VALUE = MartSpec(
    "customer_lifetime_value", "customer_id", ("first_name", "email"), "customer_id",
    lambda: parse_decimal(F.col("sale_price")), lambda: parse_decimal(F.col("sale_price")),
    "total_transactions", "total_spent", "average_transaction_value")
STATION_USE = MartSpec(
    "charging_station_utilization", "station_id", ("city", "country", "station_type"), "station_id",
    lambda: F.col("energy_consumed_kWh"), lambda: F.col("session_duration"),
    "total_sessions", "total_energy_consumed", "average_duration")


class IncrementalMart:
    """One mart stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: MartSpec):
        self.spark = spark
        self.spec = spec
        self.runs = Commits(spark, root, "run")
        self.facts = KeyedMerge(spark, os.path.join(root, "facts"), "id")

    def loads(self) -> DataFrame | None:
        """Loads that the mart covers."""
        return self.runs.read_newest("loads")

    def changes(self) -> DataFrame | None:
        """``mart``, ``load_id``, ``entity_id`` and its new ``entries``, ``total`` and ``average``."""
        return self.runs.read("changes")

    def _rows(self) -> DataFrame | None:
        rows = self.runs.read("rows")
        return None if rows is None else latest_per_key(rows, "key", ["run"])

    def mart(self) -> DataFrame:
        """The mart as its full build would give it."""
        spec = self.spec
        return self._rows().where("present").select(
            F.col("key").alias(spec.key), *[F.col("attributes")[a].alias(a) for a in spec.attributes],
            F.col("entries").alias(spec.entries_as), _total().alias(spec.total_as), _average().alias(spec.average_as))

    def run(self, members: DataFrame, facts: DataFrame) -> bool:
        """Bring the mart up to date with all loads of its raw tables; False if it was.

        Loads arrive in order of time.  Facts without a key count for nobody,
        and those of an unknown key count once its member arrives.
        """
        covered, spec = self.loads(), self.spec
        narrow = facts.select("id", F.col(spec.fact_key).alias("key"), spec.summed().alias("a"), spec.averaged().alias("b"), *LOAD_ORDER)
        people = members.select(F.col("id").alias("key"), F.struct(*spec.attributes).alias("attributes"), *LOAD_ORDER)
        if covered is not None:
            merged = self.facts.merged_loads()
            behind = covered if merged is None else covered.join(merged, "_load_id", "left_anti")
            if not behind.isEmpty():  # the last run stopped after its commit
                self.facts.merge(narrow.join(behind, "_load_id", "left_semi").select(*narrow.columns))
            narrow, people = (df.join(covered, "_load_id", "left_anti").select(*df.columns) for df in (narrow, people))
        loads = narrow.select("_load_id").union(people.select("_load_id")).distinct()
        if loads.isEmpty():
            return False
        shared_dir(self.spark)
        steps = self._replay(self._deltas(narrow), people.dropDuplicates(["key", "_load_id"])).checkpoint()
        number = self.runs.newest() + 1
        changes = steps.where("affected").select(
            F.lit(spec.name).alias("mart"), F.col("at._load_id").alias("load_id"), F.col("key").alias("entity_id"),
            "entries", _total().alias("total"), _average().alias("average"))
        self.runs.commit({
            "rows": steps.where("last").select("key", "present", "attributes", *SUMS, F.lit(number).alias("run")).write,
            "changes": changes.write,
            "loads": (loads if covered is None else covered.unionByName(loads)).coalesce(1).write}, number)
        self.facts.merge(narrow)
        return True

    def _deltas(self, facts: DataFrame) -> DataFrame:
        """What each new load changes per key: facts and values that come, less those that go."""
        said = ["id", "key", "a", "b"]
        versions = facts.dropDuplicates(["id", "_load_id"]).select(*said, F.struct(*LOAD_ORDER).alias("at"))
        before = self.facts.rows_for(facts)
        if before is not None:
            versions = versions.unionByName(before.select(*said), allowMissingColumns=True)
        sent, now = Window.partitionBy("id").orderBy(F.col("at").asc_nulls_first()), F.struct("key", "a", "b")
        moves = versions.select("at", F.array(
            F.struct(now.alias("said"), F.lit(1).alias("n")), F.struct(F.lag(now).over(sent).alias("said"), F.lit(-1).alias("n"))).alias("moves"))
        net = moves.where("at IS NOT NULL").select("at", F.explode("moves").alias("move")).where("move.said.key IS NOT NULL").groupBy(
            "at", "move.said.key", "move.said.a", "move.said.b").agg(F.sum("move.n").alias("n")).where("n <> 0")
        n = F.col("n")

        def known(value: str) -> list[Column]:
            exact = F.col(value).try_cast(EXACT)
            return [F.sum(F.when(F.col(value).isNotNull(), n).otherwise(0)), F.coalesce(F.sum((exact * n).cast(EXACT)), F.lit(0)).cast(EXACT)]

        sums = [F.sum(n), *known("a"), *known("b")]
        return net.groupBy("key", "at").agg(*[column.alias(name) for column, name in zip(sums, SUMS)])

    def _replay(self, deltas: DataFrame, people: DataFrame) -> DataFrame:
        """The figures of every key after each load that touches it.

        ``affected`` marks changes of a member's figures and its first
        appearance, ``last`` the newest row of each key.
        """
        steps = deltas.withColumn("changed", F.lit(True)).unionByName(
            people.select("key", "attributes", F.struct(*LOAD_ORDER).alias("at"), F.lit(True).alias("present")), allowMissingColumns=True)
        stored = self._rows()
        if stored is not None:
            touched = steps.select("key").distinct()
            steps = steps.unionByName(stored.drop("run").join(touched, "key", "left_semi"), allowMissingColumns=True)
        order = Window.partitionBy("key").orderBy(F.col("at").asc_nulls_first())
        so_far, before = (order.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
        present, earlier = (F.coalesce(F.max("present").over(frame), F.lit(False)) for frame in (so_far, before))
        return steps.select(
            "key", "at", present.alias("present"), F.last("attributes", ignorenulls=True).over(so_far).alias("attributes"),
            *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(EXACT if name in ("total", "average_sum") else "long").alias(name) for name in SUMS],
            (F.col("at").isNotNull() & present & (F.coalesce("changed", F.lit(False)) | ~earlier)).alias("affected"),
            F.lead(F.lit(1)).over(order).isNull().alias("last"))


def _total() -> Column:
    return F.when(F.col("summed") > 0, F.col("total").cast("double"))


def _average() -> Column:
    return F.when(F.col("averaged") > 0, F.col("average_sum").cast("double") / F.col("averaged"))
