"""Which model buyers choose after those they already bought."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.operators.joins import broadcast_if, is_small

LEAST_PERCENT = 1
LONGEST = 3


def purchase_histories(customers: DataFrame, sales: DataFrame, vehicles: DataFrame) -> DataFrame:
    """``history`` per known customer: the models bought on each date, in order.

    Repeated sales of a model on one day count once, so a fleet buyer's history
    is no longer than its days times the models.
    """
    catalogue = broadcast_if(vehicles.select(F.col("id").alias("vehicle_id"), "model_name"), is_small(vehicles))
    bought = sales.where("sale_date IS NOT NULL").join(catalogue, "vehicle_id").join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    return bought.groupBy("customer_id", "sale_date").agg(F.sort_array(F.collect_set("model_name")).alias("models")).groupBy(
        "customer_id").agg(F.sort_array(F.collect_list(F.struct("sale_date", "models")))["models"].alias("history"))


def next_model_sequences(histories: DataFrame) -> DataFrame:
    """Sequences of two or three models that at least one percent of the histories hold, each model on a later day.

    ``confidence`` is the share of buyers of the first models who went on to ``next_model``.
    """
    histories = histories.persist()
    n = histories.count()
    if not n:
        return histories.sparkSession.createDataFrame(
            [], "first_model string, second_model string, next_model string, buyers long, support double, confidence double")
    # The miner rounds its threshold, so it gets a little less and the exact one follows.
    miner = PrefixSpan(minSupport=LEAST_PERCENT / 100 * (1 - 1e-9), maxPatternLength=LONGEST, sequenceCol="history")
    found = miner.findFrequentSequentialPatterns(histories).where(F.col("freq") * 100 >= n * LEAST_PERCENT).where(
        F.forall("sequence", lambda day: F.size(day) == 1)).select(F.flatten("sequence").alias("models"), F.col("freq").alias("buyers"))
    before = found.select(F.col("models").alias("before"), F.col("buyers").alias("buyers_before"))
    last = F.size("models") - 1
    return found.where(last > 0).withColumn("before", F.slice("models", F.lit(1), last)).join(before, "before").select(
        F.col("before")[0].alias("first_model"), F.get("before", F.lit(1)).alias("second_model"), F.element_at("models", -1).alias("next_model"),
        "buyers", (F.col("buyers") / n).alias("support"), (F.col("buyers") / F.col("buyers_before")).alias("confidence"))
