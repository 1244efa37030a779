"""Which buyers will not buy again within a year.

The model learns from the past: it describes customers as they stood one year
before the cut-off and learns who bought again up to the cut-off.  It then
scores every customer as of the cut-off.  Sales after the cut-off only tell
whether a prediction came true.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 365
TRAITS = ("log_days", "per_year", "idle_years")


def buyers_at(sales: DataFrame, day: dt.date) -> DataFrame:
    """Customers with a sale up to ``day``: their purchase days, traits and
    whether they bought nothing in the time after it (``churned``)."""
    past = F.col("sale_date") <= F.lit(day)
    known = sales.groupBy("customer_id").agg(
        F.count_distinct(F.when(past, F.col("sale_date"))).alias("purchase_days"),
        F.min("sale_date").alias("first"), F.max(F.when(past, F.col("sale_date"))).alias("last"),
        (~F.bool_or(~past)).alias("churned")).where("purchase_days > 0")
    years = F.datediff(F.lit(day), F.col("first")) / 365.0
    return known.select(
        "customer_id", "purchase_days", "churned", F.log("purchase_days").alias("log_days"),
        (F.col("purchase_days") / (years + 1)).alias("per_year"),
        (F.datediff(F.lit(day), F.col("last")) / 365.0).alias("idle_years"))


def churn_prediction(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer with a sale up to the cut-off: purchase days, probability of
    buying nothing in the year after it, and the outcome.

    The cut-off lies one year before the latest sale of a known customer.  When
    the year before the cut-off shows only one outcome, nothing can be learned,
    and the probability falls with the number of purchase days.
    """
    known = sales.where("sale_date IS NOT NULL").select("customer_id", "sale_date").join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    latest = known.agg(F.max("sale_date")).first()[0] or dt.date(1970, 1, 1)
    cut_off = latest - dt.timedelta(days=HORIZON_DAYS)
    vectors = VectorAssembler(inputCols=list(TRAITS), outputCol="traits")
    lessons = vectors.transform(buyers_at(known.where(F.col("sale_date") <= F.lit(cut_off)),
                                          cut_off - dt.timedelta(days=HORIZON_DAYS)))
    lessons = lessons.select("traits", F.col("churned").cast("double").alias("label"))
    buyers = buyers_at(known, cut_off)
    if lessons.select("label").distinct().count() < 2:
        probability = 1 / (1 + F.col("purchase_days"))
        return buyers.select("customer_id", "purchase_days", probability.alias("churn_probability"), "churned")
    model = LogisticRegression(featuresCol="traits", regParam=0.001).fit(lessons)
    return model.transform(vectors.transform(buyers)).select(
        "customer_id", "purchase_days", vector_to_array("probability")[1].alias("churn_probability"), "churned")
