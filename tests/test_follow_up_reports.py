"""Segment follow-ups, churn, partial builds and backfill on small made-up rows."""

from __future__ import annotations

import datetime as dt
import statistics

from lakecraft.operators.schema import backfill
from lakecraft.plans import build, churn, clustering, segment_reports
from lakecraft.sources.tables import Bronze

DAY = dt.date(2023, 1, 1)
SEGMENTS = [(1, "A"), (2, "A"), (3, "B"), (4, "B")]
# customer, vehicle, days after the first of January 2023
SALES = [(1, 10, 0), (1, 10, 0), (1, 11, 5), (1, 10, 20), (2, 10, 3), (3, 11, 1), (3, 11, 2), (3, 99, None), (None, 10, 4), (7, 10, 1)]


def _tables(spark):
    segments = spark.createDataFrame(SEGMENTS, "customer_id long, cluster_name string")
    sales = spark.createDataFrame(
        [(c, v, None if d is None else DAY + dt.timedelta(days=d)) for c, v, d in SALES],
        "customer_id long, vehicle_id long, sale_date date")
    return segments, sales


def test_purchase_intervals_pool_the_gaps_of_a_segment(spark):
    rows = {r.cluster_name: tuple(r)[1:] for r in segment_reports.purchase_intervals(*_tables(spark)).collect()}
    assert rows == {"A": (2, 1, 2, statistics.median([5, 15])), "B": (2, 1, 1, 1.0)}


def test_affinity_compares_a_segment_with_all_segments(spark):
    segments, sales = _tables(spark)
    vehicles = spark.createDataFrame([(10, "Eco"), (11, "Max")], "id long, model_name string")
    rows = {(r.cluster_name, r.model_name): r for r in segment_reports.product_affinity(segments, sales, vehicles).collect()}
    assert {k: r.sales for k, r in rows.items()} == {("A", "Eco"): 4, ("A", "Max"): 1, ("B", "Max"): 2}
    assert rows["A", "Eco"].segment_share == 4 / 5 and rows["A", "Eco"].overall_share == 4 / 7
    assert abs(rows["B", "Max"].affinity - 7 / 3) < 1e-12


def test_movement_keeps_customers_known_on_one_side_only(spark):
    before = spark.createDataFrame([(1, "A"), (9, "A")], "customer_id long, cluster_name string")
    both = segment_reports.both_segments(before, _tables(spark)[0])
    rows = {(r.from_segment, r.to_segment): r.customers for r in segment_reports.movement(both).collect()}
    assert rows == {("A", "A"): 1, ("A", None): 1, (None, "A"): 1, (None, "B"): 2}


def _purchases(spark, later: int):
    """Customers buy every ``id`` * 60 days over four years; every ``later``-th buys in the last year."""
    rows = [(c, DAY + dt.timedelta(days=d)) for c in range(1, 13) for d in range(0, 1000, c * 60)]
    rows += [(c, DAY + dt.timedelta(days=1200)) for c in range(1, 13, later)] + [(1, DAY + dt.timedelta(days=1400)), (5, None)]
    customers = spark.createDataFrame([(c,) for c in range(1, 12)], "id long")
    return spark.createDataFrame(rows, "customer_id long, sale_date date"), customers


def test_churn_probabilities_do_not_know_the_outcome(spark):
    found = [{r.customer_id: r for r in churn.churn_prediction(*_purchases(spark, later)).collect()} for later in (2, 3)]
    assert set(found[0]) == set(range(1, 12))
    assert {c for c, r in found[0].items() if not r.churned} == set(range(1, 12, 2))
    for c, r in found[0].items():
        assert 0 <= r.churn_probability <= 1 and abs(r.churn_probability - found[1][c].churn_probability) < 1e-9


def test_churn_without_sales_is_empty(spark):
    sales, customers = _purchases(spark, 2)
    assert churn.churn_prediction(sales.limit(0), customers).collect() == []


def test_backfill_fills_by_key_and_can_run_again(spark):
    stored = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (None, "n")], "id long, name string")
    source = spark.createDataFrame([(1, "a@b"), (3, "c@d")], "id long, email string")
    once = backfill(stored, source, "id", "email")
    expected = {(1, "x", "a@b"), (1, "y", "a@b"), (2, "z", None), (None, "n", None)}
    assert {(r.id, r.name, r.email) for r in once.collect()} == expected
    assert {(r.id, r.name, r.email) for r in backfill(once, source, "id", "email").collect()} == expected


def test_polishing_refills_an_empty_cluster(spark):
    points = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "x double")
    centres = clustering.polish(points, ["x"], [[0.5], [100.0]])
    assert sorted(c[0] for c in centres) == [0.5, 10.0]


def test_partial_runs_leave_other_layers_alone(spark, folder_tiny, tmp_path):
    warehouse, bronze = build.Warehouse(spark, str(tmp_path)), Bronze(spark, folder_tiny)
    steps = build.partial_run(bronze, warehouse, "silver_checked").collect()
    assert [(s.step, s.layer, s.action, s["items"]) for s in steps] == [(1, "silver", "build", 7), (2, "silver", "check", 23)]
    assert {s.run_status for s in steps} == {"failed" if steps[1].failed else "succeeded"}
    assert not (tmp_path / "gold").exists() and (tmp_path / "checks" / "results").exists()
    before = sorted(p.name for p in (tmp_path / "silver").rglob("*.parquet"))
    steps = build.partial_run(bronze, warehouse, "build_gold").collect()
    assert [(s.layer, s["items"], s.run_status) for s in steps] == [("gold", 10, "succeeded")]
    assert before == sorted(p.name for p in (tmp_path / "silver").rglob("*.parquet"))
