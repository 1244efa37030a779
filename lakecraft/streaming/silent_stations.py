"""One alert for each time that a charging station falls silent.

Sessions of a station that start less than 72 hours apart belong to one busy
spell.  A spell is closed, and raises its alert, once the watermark has passed
its last start by 72 hours; until then late sessions can still extend it.

A micro-batch may hold many loads.  Each load is judged by the watermark of the
loads before it, so the alerts are the same as if every load came alone.  Open
spells, the newest start and the alerts are written per batch beside the
stream's checkpoint; a batch that is run again after a stop replaces only its own
folders, so each alert is appended exactly once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.sources.paths import exists
from lakecraft.streaming.hourly_energy import SESSION_SCHEMA

LATENESS = dt.timedelta(hours=48)
SILENCE = dt.timedelta(hours=72)
ALERT_SCHEMA = "station_id bigint, last_start timestamp_ntz, alert_time timestamp_ntz"
SPELL_SCHEMA = "station_id bigint, first_start timestamp_ntz, last_start timestamp_ntz"


def in_time(sessions: DataFrame, newest: DataFrame) -> DataFrame:
    """Sessions that start no earlier than 48 hours before the newest start of all earlier loads.

    ``newest`` has one row: the newest start before these loads, or null.
    """
    loads = sessions.groupBy("_load_id").agg(F.max("_loaded_at").alias("_loaded_at"), F.max("start_time").alias("newest"))
    # One row per load, so one task can order them.
    earlier = Window.orderBy("_loaded_at", "_load_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max("newest").over(earlier), F.col("newest_before"))
    floors = loads.crossJoin(newest.select(F.col("newest").alias("newest_before"))).select("_load_id", (before - F.lit(LATENESS)).alias("floor"))
    return sessions.join(F.broadcast(floors), "_load_id").where(F.col("floor").isNull() | (F.col("start_time") >= F.col("floor")))


def busy_spells(starts: DataFrame) -> DataFrame:
    """Join spells (``first_start`` to ``last_start``) of a station that are less than 72 hours apart."""
    # Starts of one day are one spell, so a busy station has a row per day, not per session.
    days = starts.groupBy("station_id", F.to_date("first_start").alias("day")).agg(
        F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start"))
    order = Window.partitionBy("station_id").orderBy("day")
    last = F.max("last_start").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first_start") < last + F.lit(SILENCE), 0).otherwise(1)
    numbered = days.withColumn("opens", opens).withColumn("spell", F.sum("opens").over(order))
    return numbered.groupBy("station_id", "spell").agg(
        F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start")).drop("spell")


class SilentStationAlerts:
    """Alerts for the session table in ``source_dir``, with progress, state and alerts under ``work_dir``.

    Call ``run`` when loads have arrived.  The loads that have arrived since the last
    run are one micro-batch; a run that stopped half-way is simply repeated.
    """

    def __init__(self, spark: SparkSession, source_dir: str, work_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.work_dir = work_dir
        self.alerts_dir = os.path.join(work_dir, "alerts")
        self.checkpoint = os.path.join(work_dir, "checkpoint")

    def _path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.work_dir, name, f"batch={batch_id}")

    def _before(self, name: str, batch_id: int, schema: str) -> DataFrame:
        """What the batch before this one left."""
        if batch_id == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(name, batch_id - 1))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        newest = self._before("newest", batch_id, "newest timestamp_ntz").agg(F.max("newest").alias("newest"))
        starts = in_time(batch, newest).select("station_id", F.col("start_time").alias("first_start"), F.col("start_time").alias("last_start"))
        spells = busy_spells(starts.unionByName(self._before("open", batch_id, SPELL_SCHEMA)))
        now = batch.select(F.col("start_time").alias("newest")).unionByName(newest).agg(F.max("newest").alias("newest"))
        now.write.mode("overwrite").parquet(self._path("newest", batch_id))
        now = self.spark.read.schema("newest timestamp_ntz").parquet(self._path("newest", batch_id))
        judged = spells.crossJoin(F.broadcast(now)).withColumn("alert_time", F.col("last_start") + F.lit(SILENCE)).withColumn(
            "silent", F.col("alert_time") <= F.col("newest") - F.lit(LATENESS)).persist()
        try:
            judged.where(~F.col("silent")).select("station_id", "first_start", "last_start").write.mode("overwrite").parquet(self._path("open", batch_id))
            judged.where("silent").select("station_id", "last_start", "alert_time").write.mode("overwrite").parquet(self._path("alerts", batch_id))
        finally:
            judged.unpersist()

    def run(self) -> None:
        if not exists(self.spark, self.source_dir):
            return
        sessions = (self.spark.readStream.schema(SESSION_SCHEMA).option("basePath", self.source_dir).parquet(self.source_dir)
                    .select("_load_id", "_loaded_at", "station_id", "start_time"))
        query = (sessions.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def alerts(self) -> DataFrame:
        """All alerts so far."""
        if not exists(self.spark, self.alerts_dir):
            return self.spark.createDataFrame([], ALERT_SCHEMA)
        return self.spark.read.schema(ALERT_SCHEMA).parquet(self.alerts_dir).select("station_id", "last_start", "alert_time")
