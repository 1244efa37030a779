"""Incremental loading: append load batches exactly once, and merge loads by key.

``LoadAppender`` copies a source that delivers one batch per load into an
append-only target, one load at a time in load order.  Each batch is written
to a private staging folder and then renamed into ``data/_load_id=<id>``;
the rename is the commit, so a batch is either fully visible or absent, and
the set of committed partitions *is* the progress.  A restart (or a re-run
with nothing new) skips committed loads; an interrupted batch is written
again from scratch.

``KeyedMerge`` keeps the current state of a keyed table in hash buckets.  A
merge rewrites only the buckets that hold keys of the new loads; the new files,
the list of merged loads and the list of current buckets become visible
together by one rename.  Because the newest row is chosen by load time, merging
loads one at a time gives the same state as merging them all at once, and
merging a load twice changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecraft.operators.current_state import LOAD_ORDER, latest_per_key
from lakecraft.sources.commits import Commits
from lakecraft.sources.paths import exists, list_dirs, rename


class LoadAppender:
    """Append-only copy of a load-batched source with persisted progress."""

    def __init__(self, spark: SparkSession, target: str, batch_col: str = "_load_id",
                 order: Sequence[str] = LOAD_ORDER):
        self.spark = spark
        self.target = target.rstrip("/")
        self.batch_col = batch_col
        self.order = list(order)

    @property
    def data_dir(self) -> str:
        return os.path.join(self.target, "data")

    def committed(self) -> set[int]:
        prefix = f"{self.batch_col}="
        return {int(d[len(prefix):]) for d in list_dirs(self.spark, self.data_dir) if d.startswith(prefix)}

    def pending(self, source: DataFrame) -> list[int]:
        """Loads of the source not yet committed, in load order (one row per load)."""
        loads = (source.groupBy(self.batch_col).agg(*[F.max(c).alias(c) for c in self.order
                                                      if c != self.batch_col])
                 .orderBy(*self.order).collect())
        done = self.committed()
        return [r[self.batch_col] for r in loads if r[self.batch_col] not in done]

    def run(self, source: DataFrame, max_batches: int | None = None,
            after_load: Callable[[], None] | None = None) -> int:
        """Append pending loads in order; stop after ``max_batches``. Returns loads committed.

        ``after_load`` is called after each commit, for jobs that follow the
        target load by load.

        The pending loads are written by one partitioned job into a private
        staging folder; each load is then committed on its own, in load
        order, by renaming its partition into the target.  A stop between
        two renames leaves a prefix of the loads committed and nothing
        partial.
        """
        loads = self.pending(source)
        if max_batches is not None:
            loads = loads[:max_batches]
        if not loads:
            return 0
        staging = os.path.join(self.target, "_staging", uuid.uuid4().hex)
        (source.where(F.col(self.batch_col).isin(loads))
               .write.partitionBy(self.batch_col).parquet(staging))
        for load in loads:
            self.commit(os.path.join(staging, f"{self.batch_col}={load}"), load)
            if after_load:
                after_load()
        return len(loads)

    def commit(self, staged: str, load: int) -> None:
        final = os.path.join(self.data_dir, f"{self.batch_col}={load}")
        if exists(self.spark, final):
            return
        if not rename(self.spark, staged, final) and not exists(self.spark, final):
            raise RuntimeError(f"could not commit load {load}")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """The committed target rows; ``schema`` restores the source column order and types."""
        df = self.spark.read.option("basePath", self.data_dir).parquet(self.data_dir)
        if schema is None:
            return df
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class KeyedMerge:
    """Current state by key, merged from loads.

    ``generation=<n>`` holds the buckets that merge ``n`` wrote (``rows``), all
    loads merged so far (``loads``) and, for every bucket, the generation with
    its current rows (``buckets``).  Older buckets stay, so readers of an
    earlier generation are never disturbed.  The number of ``buckets`` is fixed
    by the first merge; choose it so that one bucket suits one task.
    """

    def __init__(self, spark: SparkSession, root: str, key: str | Sequence[str],
                 order: Sequence[str] = LOAD_ORDER, buckets: int = 64):
        self.spark = spark
        self.merges = Commits(spark, root, "generation")
        self.keys = [key] if isinstance(key, str) else list(key)
        self.order = order
        self.buckets = buckets

    def current_buckets(self) -> dict[int, int]:
        """Generation with the current rows of each bucket, 0 for an empty bucket."""
        stored = self.merges.read_newest("buckets")
        if stored is None:
            return dict.fromkeys(range(self.buckets), 0)
        return {r["bucket"]: r["generation"] for r in stored.collect()}

    def _rows(self, current: dict[int, int]) -> DataFrame | None:
        paths = [self.merges.path(n, "rows", f"_bucket={bucket}") for bucket, n in current.items() if n]
        return self.spark.read.parquet(*paths) if paths else None

    def state(self) -> DataFrame | None:
        """The current row of every key; None before the first merge."""
        return self._rows(self.current_buckets())

    def merged_loads(self) -> DataFrame | None:
        return self.merges.read_newest("loads")

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def rows_for(self, changes: DataFrame) -> DataFrame | None:
        """The current rows of the keys in ``changes``, read from their buckets only."""
        current = self.current_buckets()
        touched = {r[0] for r in changes.select(self._bucket(len(current))).distinct().collect()}
        rows = self._rows({bucket: n for bucket, n in current.items() if bucket in touched})
        return rows if rows is None else rows.join(changes.select(*self.keys).distinct(), self.keys, "left_semi")

    def merge(self, changes: DataFrame) -> None:
        """Merge ``changes`` (one or more loads) into the state.

        Loads already recorded as merged are ignored, so a repeated merge
        writes nothing.
        """
        merged = self.merged_loads()
        fresh = changes if merged is None else changes.join(merged, "_load_id", "left_anti").select(*changes.columns)
        loads = fresh.select("_load_id").distinct()
        current = self.current_buckets()
        bucket = self._bucket(len(current))
        touched = sorted(r[0] for r in fresh.select(bucket).distinct().collect())
        if not touched:
            return
        before = self._rows({b: n for b, n in current.items() if b in touched})
        incoming = fresh if before is None else before.select(*changes.columns).unionByName(fresh)
        # One shuffle by bucket serves both the choice of the newest rows and the files.
        placed = incoming.withColumn("_bucket", bucket).repartition(len(touched), "_bucket")
        number = self.merges.newest() + 1
        now = self.spark.createDataFrame(sorted((current | dict.fromkeys(touched, number)).items()), "bucket int, generation int")
        self.merges.commit({
            "rows": latest_per_key(placed, ["_bucket", *self.keys], self.order).write.partitionBy("_bucket"),
            "loads": (loads if merged is None else merged.unionByName(loads)).coalesce(1).write,
            "buckets": now.coalesce(1).write}, number)
