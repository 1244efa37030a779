"""Which fleet vehicles will soon report a condition that needs attention.

The model learns from the past: it describes vehicles as they stood 90 days
before the cut-off and learns which of them needed attention up to the
cut-off.  Later readings only tell whether a prediction came true.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.plans.gold import health_status

HORIZON = dt.timedelta(days=90)
TRAITS = ("log_readings", "attention_share", "recent_readings", "idle_quarters")


def vehicles_at(readings: DataFrame, moment: dt.datetime) -> DataFrame:
    """Vehicles with a reading up to ``moment``: their traits and whether a later reading needs attention."""
    past = F.col("at") <= F.lit(moment)
    recent = F.col("at") > F.lit(moment - HORIZON)
    quarter = HORIZON.days * 86400
    return readings.groupBy("vehicle_id").agg(
        F.count_if(past).alias("readings"), F.count_if(past & F.col("attention")).alias("alerts"),
        F.count_if(past & recent).alias("recent_readings"), F.max(F.when(past, F.col("at"))).alias("last"),
        F.count_if(~past & F.col("attention")).alias("later")).where("readings > 0").select(
        "vehicle_id", "readings", (F.col("later") > 0).alias("needed_attention"), F.log("readings").alias("log_readings"),
        ((F.col("alerts") + 1) / (F.col("readings") + 2)).alias("attention_share"), "recent_readings",
        (F.timestamp_diff("SECOND", "last", F.lit(moment)) / quarter).alias("idle_quarters"))


def maintenance_prediction(vehicle_health: DataFrame) -> DataFrame:
    """Per vehicle: readings up to the cut-off, probability of needing attention in the 90 days after it, and the outcome.

    The cut-off lies 90 days before the latest reading; repeated readings count
    once.  When the time before it shows only one outcome, nothing can be
    learned, and the probability grows with the number of readings.
    """
    readings = vehicle_health.distinct().select(
        F.col("VehicleID").alias("vehicle_id"), F.col("_loaded_at").alias("at"),
        (health_status(F.col("Alerts")) == "Needs Attention").alias("attention"))
    latest = vehicle_health.agg(F.max("_loaded_at")).first()[0] or dt.datetime(1970, 1, 1)
    cut_off = latest - HORIZON
    vectors = VectorAssembler(inputCols=list(TRAITS), outputCol="traits")
    lessons = vectors.transform(vehicles_at(readings.where(F.col("at") <= F.lit(cut_off)), cut_off - HORIZON)).select(
        "traits", F.col("needed_attention").cast("double").alias("label"))
    vehicles = vehicles_at(readings, cut_off)
    if lessons.select("label").distinct().count() < 2:
        return vehicles.select("vehicle_id", "readings", (1 - 1 / (1 + F.col("readings"))).alias("attention_probability"), "needed_attention")
    model = LogisticRegression(featuresCol="traits", regParam=0.001).fit(lessons)
    return model.transform(vectors.transform(vehicles)).select(
        "vehicle_id", "readings", vector_to_array("probability")[1].alias("attention_probability"), "needed_attention")
