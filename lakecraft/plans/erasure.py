"""Customers who asked to be erased, taken out of every stored table.

An erasure writes a whole new warehouse in which these people never existed:
the raw tables with all their loads, and silver and gold built from them.
Earlier states are read from the loads, so they hold nothing of them either.
Sales and ratings stay, without the person, so that their figures don't change.
Afterwards point readers to the new folder and delete the old one, with the
landing files; this library deletes nothing that it was given.

The new warehouse remembers who was erased by the hash of the customer number
and which reviews were theirs.  An erasure that starts from it applies both to
the loads that have arrived since, with or without new requests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.functions.parsing import parse_integer, strip_space
from lakecraft.plans.build import Warehouse, build_gold, build_silver
from lakecraft.sources.paths import exists
from lakecraft.sources.tables import Bronze

PERSONAL_TABLES = ("customers", "vehicle_sales", "product_reviews")
# What an erasure remembers, stored beside the raw tables.
ERASED_CUSTOMERS, ERASED_REVIEWS = "erased_customers", "erased_reviews"


def token(customer_id: Column) -> Column:
    """Hash that stands for a customer number."""
    return F.sha2(F.concat(F.lit("customer "), customer_id.cast("string")), 256)


def reviewer(text: Column) -> Column:
    """The customer number that a review names: '12', ' C-12' or '12.0' give 12, other text NULL."""
    return parse_integer(F.regexp_replace(F.regexp_replace(strip_space(text), "^C-", ""), r"\.0\z", ""))


class ErasedBronze(Bronze):
    """Raw tables of which the personal ones lie in ``folder`` and all others where ``source`` has them."""

    def __init__(self, source: Bronze, folder: str):
        super().__init__(source.spark, folder)
        self.source = source

    def table(self, name: str) -> DataFrame:
        return super().table(name) if name in PERSONAL_TABLES else self.source.table(name)


def _remembered(bronze: Bronze, name: str, column: str) -> DataFrame:
    """What earlier erasures of ``bronze`` remember, nothing for tables never erased from."""
    path = os.path.join(bronze.folder, name)
    if exists(bronze.spark, path):
        return bronze.spark.read.parquet(path)
    return bronze.spark.createDataFrame([], f"{column} string")


def _marked(rows: DataFrame, marks: DataFrame, column: str, mark: str) -> DataFrame:
    """``rows`` with ``mark``: whether their ``column`` is in ``marks``."""
    return rows.join(marks.select(column, F.lit(True).alias(mark)), column, "left").withColumn(mark, F.coalesce(mark, F.lit(False)))


def erase_customers(bronze: Bronze, root: str, requests: DataFrame | None = None) -> tuple[ErasedBronze, DataFrame]:
    """Store ``bronze``, silver and gold under the new folder ``root`` without the customers in ``requests(id)``.

    Returns the new raw tables, and per personal table the rows removed and the
    rows that lost their person.  Customers of earlier erasures of ``bronze``
    count as requested too.  A sale that names an erased customer loses the
    number; every version of a review of which any version names one loses
    number and text.
    """
    spark, warehouse = bronze.spark, Warehouse(bronze.spark, root)
    people = _remembered(bronze, ERASED_CUSTOMERS, "_token")
    if requests is not None:
        people = people.unionByName(requests.where("id IS NOT NULL").select(token(F.col("id")).alias("_token")))
    people = people.distinct()
    customers, sales, reviews = map(bronze.table, PERSONAL_TABLES)
    customers_marked = _marked(customers.withColumn("_token", token(F.col("id"))), people, "_token", "_gone")
    sales_marked = _marked(sales.withColumn("_token", token(F.col("customer_id"))), people, "_token", "_gone")
    known = _remembered(bronze, ERASED_REVIEWS, "ReviewID")
    named = reviews.select("ReviewID", token(reviewer(F.col("CustomerID"))).alias("_token")).join(people, "_token", "left_semi").select("ReviewID")
    # Versions that an earlier erasure emptied are not erased again.
    holds = F.col("CustomerID").isNotNull() | F.col("ReviewText").isNotNull()
    reviews_marked = _marked(_marked(reviews, named.distinct(), "ReviewID", "_named"), known, "ReviewID", "_known").withColumn(
        "_gone", F.col("_named") | (F.col("_known") & holds))
    emptied = F.col("_gone") | F.col("_known")

    def without(name: str, where: Column) -> Column:
        return F.when(~where, F.col(name)).alias(name)

    warehouse.write("bronze", {
        "customers": customers_marked.where("NOT _gone").select(customers.columns),
        "vehicle_sales": sales_marked.select([without(c, F.col("_gone")) if c == "customer_id" else c for c in sales.columns]),
        "product_reviews": reviews_marked.select(
            [without(c, emptied) if c in ("CustomerID", "ReviewText") else c for c in reviews.columns]),
        ERASED_CUSTOMERS: people, ERASED_REVIEWS: known.unionByName(named).distinct()}, if_exists="refuse")
    erased = ErasedBronze(bronze, warehouse.path("bronze", ""))
    build_silver(erased, warehouse)
    build_gold(warehouse)
    counts = [rows.agg(F.count_if("_gone").alias("n")).select(
        F.lit(name).alias("table_name"), F.when(F.lit(name == "customers"), F.col("n")).otherwise(0).alias("rows_removed"),
        F.when(F.lit(name != "customers"), F.col("n")).otherwise(0).alias("rows_anonymised"))
        for name, rows in zip(PERSONAL_TABLES, (customers_marked, sales_marked, reviews_marked))]
    return erased, counts[0].unionByName(counts[1]).unionByName(counts[2])
