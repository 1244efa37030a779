"""From waiting landing files to refreshed marts, each file exactly once.

The records of all files that wait are written aside together with their
quarantine, their loads and the list of files; one rename then makes the whole
batch part of bronze.  A file listed in any batch is never taken again, so a
stop at any point neither loses nor repeats a record.  Silver and gold are
rebuilt when a batch is newer than they are.

Folders under the root: ``landed/batch=<n>/`` with ``bronze/<table>``,
``quarantine``, ``load_log`` and ``files``; ``built/batch=<n>`` marks a batch
that silver and gold hold; the layers lie beside them (see ``Warehouse``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.operators.current_state import latest_per_key
from lakecraft.plans.build import Warehouse, build_gold, build_silver
from lakecraft.session import shared_dir
from lakecraft.sources import landing
from lakecraft.sources.commits import Commits
from lakecraft.sources.paths import exists, filesystem
from lakecraft.sources.tables import RAW_KEYS, Bronze

LANDED_TABLES = tuple(landing.DECLARED_SCHEMAS)
# Of records that share a key within a load, the last one in this order counts.
FILE_ORDER = ("_modified_at", "_source_file", "_unit")
LOAD_LOG = ("load_id long, table_name string, ref string, parent_load_id long, loaded_at timestamp_ntz, "
            "author string, message string")


class LandedBronze(Bronze):
    """Raw tables of a folder followed by what landing files added under ``root``."""

    def __init__(self, spark: SparkSession, folder: str, root: str):
        super().__init__(spark, folder)
        self.landed = Commits(spark, os.path.join(root, "landed"), "batch")

    def table(self, name: str) -> DataFrame:
        """The raw table with the landed rows; within a load, a key has its last record."""
        raw = super().table(name)
        added = None
        if name == "load_log" or name in LANDED_TABLES:
            added = self.landed.read("load_log" if name == "load_log" else os.path.join("bronze", name))
        if added is None:
            return raw
        if name in LANDED_TABLES and name != "vehicle_health":  # readings have no key of their own
            added = latest_per_key(added, [RAW_KEYS[name], "_load_id"], FILE_ORDER)
        return raw.unionByName(added.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in raw.schema]))


class LandingRefresh:
    """Takes landing files into the lakehouse stored under ``root``."""

    def __init__(self, spark: SparkSession, folder: str, root: str):
        self.spark = spark
        self.bronze = LandedBronze(spark, folder, root)
        self.warehouse = Warehouse(spark, root)
        self.root = root.rstrip("/")

    def run(self, raw_files: DataFrame, at: dt.datetime | None = None) -> bool:
        """Take all files that wait and refresh the marts; False when there was nothing to do."""
        taken = self.take(raw_files, at)
        return self.refresh() or taken

    def take(self, raw_files: DataFrame, at: dt.datetime | None = None) -> bool:
        """Append the records of files not taken yet to bronze as one load per table.

        A record without a readable key goes to quarantine like a unit that is
        no record.  ``at`` is the load time (default: now, UTC), moved behind
        every earlier load if needed.
        """
        known = self.bronze.landed.read("files")
        waiting = raw_files if known is None else raw_files.join(known.select("path"), "path", "left_anti")
        if waiting.isEmpty():
            return False
        shared_dir(self.spark)
        units = landing.parse_units(waiting).checkpoint()
        loads = self._loads(at)
        times = waiting.select(F.col("path").alias("_source_file"), F.col("modified_at").alias("_modified_at"))
        outputs = {"files": waiting.select("path", "format", "modified_at"), "quarantine": landing.quarantine_rows(units),
                   "load_log": self.spark.createDataFrame(list(loads.values()), LOAD_LOG)}
        for table in LANDED_TABLES:
            key = F.col(RAW_KEYS[table])
            rows = landing.typed_rows(units, table).withColumns({
                "_load_id": F.lit(loads[table]["load_id"]).cast("long"),
                "_loaded_at": F.lit(loads[table]["loaded_at"]).cast("timestamp_ntz")})
            outputs[os.path.join("bronze", table)] = rows.where(key.isNotNull()).join(times, "_source_file")
            keyless = units.join(rows.where(key.isNull()).select(F.col("_source_file").alias("path"), F.col("_unit").alias("unit")),
                                 ["path", "unit"], "left_semi")
            outputs["quarantine"] = outputs["quarantine"].unionByName(
                landing.quarantine_rows(keyless.withColumn("accepted", F.lit(False))))
        self.bronze.landed.commit({name: df.write for name, df in outputs.items()})
        return True

    def _loads(self, at: dt.datetime | None) -> dict[str, dict]:
        """A load log row for each table, later than every load so far."""
        log = self.bronze.load_log
        last = log.agg(F.max("load_id").alias("id"), F.max("loaded_at").alias("at")).first()
        heads = {r["table_name"]: r["id"] for r in log.where("ref = 'main'").groupBy("table_name").agg(
            F.max_by("load_id", F.struct("loaded_at", "load_id")).alias("id")).collect()}
        at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        if last["at"]:
            at = max(at, last["at"] + dt.timedelta(seconds=1))
        return {table: {"load_id": (last["id"] or 0) + number, "table_name": table, "ref": "main", "parent_load_id": heads.get(table),
                        "loaded_at": at, "author": "lakecraft", "message": "landing files"}
                for number, table in enumerate(LANDED_TABLES, 1)}

    def refresh(self) -> bool:
        """Rebuild silver and gold unless they hold every batch."""
        mark = os.path.join(self.root, "built", f"batch={self.bronze.landed.newest()}")
        if exists(self.spark, mark):
            return False
        build_silver(self.bronze, self.warehouse)
        build_gold(self.warehouse)
        fs, path = filesystem(self.spark, mark)
        fs.mkdirs(path)
        return True
