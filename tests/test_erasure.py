"""Erasing customers from every stored table, and again from later loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakecraft.plans import reports
from lakecraft.plans.build import GOLD_TABLES, Warehouse, stored_gold
from lakecraft.plans.erasure import PERSONAL_TABLES, erase_customers, reviewer
from lakecraft.plans.layers import gold_from_silver, silver_from_bronze
from lakecraft.plans.silver import SILVER_MODELS
from lakecraft.sources.tables import Bronze


class Arrived(Bronze):
    """The raw tables of ``before`` with rows that arrived later."""

    def __init__(self, before: Bronze, added: dict):
        super().__init__(before.spark, before.folder)
        self.before, self.added = before, added

    def table(self, name):
        rows = self.before.table(name)
        return rows.unionByName(self.added[name]) if name in self.added else rows


def _counts(found) -> dict:
    return {r.table_name: (r.rows_removed, r.rows_anonymised) for r in found.collect()}


def _bag(df) -> list:
    return sorted(map(repr, df.collect()))


def test_reviewers_are_read_from_every_spelling(spark):
    texts = {"12": 12, "\t12 ": 12, "C-12": 12, " 12.0": 12, "C-12.0": 12, "12.5": None, "D-12": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", reviewer(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts


def test_nothing_of_erased_people_is_left(spark, folder_tiny, tmp_path):
    source = Bronze(spark, folder_tiny)
    gone = source.customers.where("id % 4 = 0").select("id").distinct()
    ids = {r.id for r in gone.collect()}
    erased, counts = erase_customers(source, str(tmp_path / "one"), gone)
    counts = _counts(counts)
    assert counts["customers"] == (source.customers.where("id % 4 = 0").count(), 0)
    assert counts["vehicle_sales"] == (0, sum(r.customer_id in ids for r in source.vehicle_sales.select("customer_id").collect()))
    theirs = {r.ReviewID for r in source.product_reviews.select("ReviewID", reviewer(F.col("CustomerID")).alias("n")).collect() if r.n in ids}
    assert theirs and counts["product_reviews"] == (0, source.product_reviews.where(F.col("ReviewID").isin(list(theirs))).count())
    # Every value of their records that nobody else shares is gone from all stored tables.
    personal = [c for c in ("email", "phone", "address")]
    values = {r[0] for c in personal for r in source.customers.join(gone, "id").select(c).collect() if r[0]}
    values -= {r[0] for c in personal for r in source.customers.join(gone, "id", "left_anti").select(c).collect()}
    warehouse = Warehouse(spark, str(tmp_path / "one"))
    stored = [erased.table(n) for n in PERSONAL_TABLES]
    for layer, names in (("silver", SILVER_MODELS), ("gold", GOLD_TABLES)):
        assert len(warehouse.versions(layer).numbers()) == 1
        stored += [spark.read.parquet(warehouse.path(layer, n)) for n in names]
    for table in stored:
        for row in table.collect():
            assert not values & {v for v in row if isinstance(v, str)}
            assert "customer_id" not in table.columns or str(row["customer_id"]) not in map(str, ids)
    assert erased.product_reviews.where(F.col("ReviewID").isin(list(theirs))).where("CustomerID IS NOT NULL OR ReviewText IS NOT NULL").isEmpty()
    # Figures about sales and ratings stay as they were.
    before, after = gold_from_silver(silver_from_bronze(source)), stored_gold(warehouse)
    assert _bag(before.vehicle_usage) == _bag(after.vehicle_usage)
    sales = [{r.vehicle_model: (r.sales, round(r.revenue or 0, 3)) for r in reports.sales_by_model(g.enriched_sales).collect()} for g in (before, after)]
    assert sales[0] == sales[1]

    # Later loads bring some of them back; nobody asks again.
    person = min(ids)
    review = source.product_reviews.where(F.col("ReviewID") == min(theirs)).limit(1).withColumn("CustomerID", F.lit(None).cast("string"))
    late = {"customers": source.customers.where(F.col("id") == person).limit(1),
            "vehicle_sales": source.vehicle_sales.limit(1).withColumn("customer_id", F.lit(person)),
            "product_reviews": review.withColumn("ReviewText", F.lit("made up for this test"))}
    again, counts = erase_customers(Arrived(erased, late), str(tmp_path / "two"))
    assert _counts(counts) == {"customers": (1, 0), "vehicle_sales": (0, 1), "product_reviews": (0, 1)}
    assert again.customers.where(F.col("id") == person).isEmpty() and again.vehicle_sales.where(F.col("customer_id") == person).isEmpty()
    last, counts = erase_customers(again, str(tmp_path / "three"), gone)
    assert set(_counts(counts).values()) == {(0, 0)}
    assert _bag(last.product_reviews) == _bag(again.product_reviews)
    with pytest.raises(FileExistsError):
        erase_customers(source, str(tmp_path / "one"), gone)
