"""Streaming sessions and energy per station and hour, with late sessions dropped.

The stream reads the append-only bronze session table written load by
load.  Each run takes all loads committed since the last one as a single
micro-batch, so the order in which their files were written does not matter;
the semantics are defined per load, in load order:

* the watermark of a load is the greatest session start time of all earlier
  loads minus the allowed lateness (no watermark for the first load);
* sessions of a load starting before its watermark are dropped and counted;
* each session id counts once, as its first arriving row.

``foreachBatch`` applies these rules with small state tables kept beside
the stream's checkpoint: per-load maxima, the ids already counted, hourly
partial aggregates and late counts, each written under ``batch=<id>``.  A
batch re-run after a failure overwrites only its own partitions and reads
only state of earlier batches, so the result is exactly-once.  Hours whose
end has fallen behind the watermark are appended to a finalised-hours table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecraft.session import shared_dir
from lakecraft.sources.paths import exists

SESSION_SCHEMA = ("id bigint, station_id bigint, session_duration double, energy_consumed_kWh double, "
                  "charging_rate double, cost double, start_time timestamp_ntz, end_time timestamp_ntz, "
                  "_loaded_at timestamp_ntz, _source_file string, _load_id bigint")
LATENESS = dt.timedelta(hours=48)


class HourlyEnergyStream:
    def __init__(self, spark: SparkSession, source_dir: str, work_dir: str, lateness: dt.timedelta = LATENESS):
        self.spark = spark
        self.source_dir = source_dir
        self.work_dir = work_dir.rstrip("/")
        self.lateness = lateness
        shared_dir(spark)

    def _path(self, name: str) -> str:
        return os.path.join(self.work_dir, name)

    def _before(self, name: str, batch_id: int) -> DataFrame | None:
        if not exists(self.spark, self._path(name)):
            return None
        return self.spark.read.parquet(self._path(name)).where(F.col("batch") < batch_id)

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self._path(name), f"batch={batch_id}"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lateness_us = int(self.lateness.total_seconds() * 1_000_000)
        loads_now = batch.groupBy("_load_id").agg(F.max("_loaded_at").alias("_loaded_at"),
                                                  F.max("start_time").alias("max_start"))
        earlier = self._before("loads", batch_id)
        known = loads_now if earlier is None else earlier.select("_load_id", "_loaded_at", "max_start") \
            .unionByName(loads_now)
        per_load = known.groupBy("_load_id").agg(F.max("_loaded_at").alias("_loaded_at"),
                                                 F.max("max_start").alias("max_start"))
        before = Window.orderBy("_loaded_at", "_load_id").rowsBetween(Window.unboundedPreceding, -1)
        marks = per_load.withColumn("watermark", F.timestamp_micros(
            F.unix_micros(F.max("max_start").over(before).cast("timestamp")) - F.lit(lateness_us))
            .cast("timestamp_ntz"))
        # One row per load of this batch: small, so it is broadcast to the rows.
        batch_marks = marks.join(loads_now.select("_load_id"), "_load_id", "left_semi") \
                           .select("_load_id", "watermark")
        rows = batch.join(F.broadcast(batch_marks), "_load_id")
        on_time = F.col("watermark").isNull() | (F.col("start_time") >= F.col("watermark"))
        late = rows.where(~on_time).groupBy("_load_id").agg(F.count(F.lit(1)).alias("dropped"))
        first = rows.where(on_time).withColumn("_n", F.row_number().over(
            Window.partitionBy("id").orderBy("_loaded_at", "_load_id"))).where(F.col("_n") == 1)
        seen = self._before("seen", batch_id)
        if seen is not None:
            # All ids are kept: a late correction may move a session to any later start time.
            first = first.join(seen.select("id"), "id", "left_anti")
        first = first.checkpoint()
        self._write(first.select("id"), "seen", batch_id)
        self._write(first.groupBy("station_id", F.date_trunc("hour", "start_time").cast("timestamp_ntz")
                                  .alias("hour_start"))
                    .agg(F.count(F.lit(1)).alias("sessions"), F.sum("energy_consumed_kWh").alias("energy_kwh"),
                         F.count("energy_consumed_kWh").alias("energy_n")), "hourly", batch_id)
        self._write(late, "late", batch_id)
        self._write(loads_now, "loads", batch_id)
        self._finalise(batch_id, per_load)

    def _finalise(self, batch_id: int, per_load: DataFrame) -> None:
        """Append the hours that became final in this batch (hour end <= watermark now)."""
        earlier = self._before("loads", batch_id)
        prev_max = earlier.agg(F.max("max_start")).first()[0] if earlier is not None else None
        new_max = per_load.agg(F.max("max_start")).first()[0]
        if new_max is None:
            return
        hi = new_max - self.lateness
        lo = prev_max - self.lateness if prev_max is not None else None
        hourly = self.spark.read.parquet(self._path("hourly")).where(F.col("batch") <= batch_id)
        end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
        ready = end <= F.lit(hi)
        if lo is not None:
            ready = ready & (end > F.lit(lo))
        final = (hourly.where(ready).groupBy("station_id", "hour_start")
                 .agg(F.sum("sessions").alias("sessions"),
                      F.when(F.sum("energy_n") > 0, F.sum("energy_kwh")).alias("energy_kwh")))
        self._write(final, "final_hours", batch_id)

    def start(self, checkpoint: str | None = None) -> StreamingQuery:
        stream = self.spark.readStream.schema(SESSION_SCHEMA).option("basePath", self.source_dir).parquet(self.source_dir)
        return (stream.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint or self._path("_checkpoint"))
                .trigger(availableNow=True).start())

    def result(self) -> DataFrame:
        """Sessions and energy per (station, hour) over every processed batch."""
        hourly = self.spark.read.parquet(self._path("hourly"))
        return (hourly.groupBy("station_id", "hour_start")
                .agg(F.sum("sessions").cast("bigint").alias("sessions"),
                     F.when(F.sum("energy_n") > 0, F.sum("energy_kwh")).alias("energy_kwh")))

    def dropped(self) -> DataFrame:
        """Late sessions dropped per load."""
        return self.spark.read.parquet(self._path("late"))
