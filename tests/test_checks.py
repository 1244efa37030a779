"""Data-quality checks on small made-up tables with planted faults."""

from __future__ import annotations

import pytest

from lakecraft.jobs import quality as jobs
from lakecraft.operators.checks import (Check, duplicate_count, duplicate_percent, freshness_hours,
                                        invalid_count, missing_columns, missing_count, missing_percent, must,
                                        row_count, run_checks, when_value, EMAIL_PATTERN)
from pyspark.sql import functions as F


@pytest.fixture
def dirty_customers(spark):
    # Made-up customers: one address without @, one empty e-mail, one empty
    # city, a repeated id and a trailing newline after an address.
    return spark.createDataFrame([
        (1, "Ann", "ann@example.com", "Oslo", "Viken", "Norway"),
        (2, "Bo", "bo.example.com", "Rome", "Lazio", "Italy"),
        (3, "Cy", "", "Paris", "IdF", "France"),
        (4, "Di", "di@example.com", "", "Bavaria", "Germany"),
        (1, "Ann", "ann@example.com", "Oslo", "Viken", "Norway"),
        (5, "Émile", "émile.dupré@exemple.fr\n", "Lyon", "Rhône", "France"),
        (6, "Zoë", "ZOË@Example.ORG", None, "Utrecht", "Netherlands"),
    ], "id long, first_name string, email string, city string, state string, country string")


def test_planted_faults_are_counted(spark, dirty_customers):
    checks = [
        Check("c", "row_count > 0", row_count(), must(">", 0)),
        Check("c", "invalid_count(email) = 0", invalid_count("email", pattern=EMAIL_PATTERN), must("=", 0)),
        Check("c", "missing_count(email) = 0", missing_count("email"), must("=", 0)),
        Check("c", "missing_count(city) = 0", missing_count("city"), must("=", 0)),
        Check("c", "missing_percent(city)", missing_percent("city"), when_value(">=", 50), when_value(">=", 20)),
        Check("c", "duplicate_count(id) = 0", duplicate_count("id"), must("=", 0)),
        Check("c", "duplicate_percent(id, city) < 100", duplicate_percent("id", "city"), must("<", 100)),
        Check("c", "schema", missing_columns(["id", "EMAIL", "phone"]), when_value(">", 0)),
        Check("c", "freshness(created_at) < 1d", freshness_hours("created_at", F.current_timestamp),
              when_value(">", 24), requires_column="created_at"),
    ]
    got = {r.check: (r.value, r.outcome) for r in run_checks({"c": dirty_customers}, checks).collect()}
    assert got["row_count > 0"] == (7.0, "pass")
    assert got["invalid_count(email) = 0"] == (2.0, "fail")
    assert got["missing_count(email) = 0"] == (1.0, "fail")
    assert got["missing_count(city) = 0"] == (2.0, "fail")
    assert got["missing_percent(city)"][0] == pytest.approx(200 / 7) and got["missing_percent(city)"][1] == "warn"
    assert got["duplicate_count(id) = 0"] == (1.0, "fail")
    assert got["duplicate_percent(id, city) < 100"][0] == pytest.approx(100 / 7)
    assert got["schema"] == (1.0, "fail")
    assert got["freshness(created_at) < 1d"] == (None, "error")


def test_failing_suite_fails_every_check(spark, folder_small):
    rows = jobs.failing_check_suite(spark, folder_small).collect()
    assert len(rows) == 6 and all(r.outcome == "fail" for r in rows)
    assert all(r.failed_total == 6 for r in rows) and all(r.value is not None for r in rows)


def test_gold_and_demo_suites(spark, folder_small):
    gold = jobs.gold_check_suite(spark, folder_small).collect()
    assert len(gold) == 17 and {r.outcome for r in gold} <= {"pass", "fail", "error"}
    demo = {(r.table_name, r.check): r for r in jobs.demo_check_suite(spark, folder_small).collect()}
    assert len(demo) == 11
    assert demo[("customers", "freshness(created_at) < 1d")].outcome == "error"
    assert demo[("customers", "schema")].value == 0.0
    orphans = jobs.orphan_sales(spark, folder_small).count()
    assert demo[("sales", "values in (customer_id) must exist in customers (id)")].value == orphans
    latest = jobs.sales_volume_anomaly(spark, folder_small).orderBy(F.col("loaded_at").desc()).first()
    assert demo[("sales", "anomaly detection for row_count")].outcome == latest.outcome
    short = jobs.short_five_star_reviews(spark, folder_small).count()
    assert demo[("product_reviews", "failed rows")].value == short
