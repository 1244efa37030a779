"""Segment figures, the row census and the dashboard filter against plain values; all rows are made up."""

from __future__ import annotations

import numpy as np
import pytest

from lakecraft.plans import reports, rfm
from lakecraft.plans.clustering import fit_kmeans, label_by

FEATURES = ("recency", "frequency", "monetary")
SEGMENTS = {0: "Champions", 1: "At Risk", 2: "Lost Customers"}


@pytest.fixture(scope="module")
def customers():
    rng = np.random.default_rng(5)
    rows = [(i, int(i % 7 // 3), int(rng.integers(0, 300)), int(rng.integers(1, 9)), float(rng.integers(1, 99)) * 1000) for i in range(60)]
    return [*rows, (60, 1, 2, 90, 9e6)]  # one outlier


@pytest.fixture
def named(spark, customers):
    rows = [(*r, SEGMENTS[r[1]]) for r in customers]
    return spark.createDataFrame(rows, "customer_id long, cluster int, recency int, frequency long, monetary double, cluster_name string")


def values(customers, cluster, feature):
    return np.array([r[2 + FEATURES.index(feature)] for r in customers if r[1] == cluster], float)


def test_cluster_profile(named, customers):
    got = {r.cluster: r for r in rfm.cluster_profile(named).collect()}
    assert set(got) == set(SEGMENTS)
    for cluster, row in got.items():
        n = len(values(customers, cluster, "recency"))
        assert (row.customers, row.share_pct) == (n, pytest.approx(100 * n / len(customers), abs=0.051))
        for f in FEATURES:
            own = values(customers, cluster, f)
            assert row[f"{f}_mean"] == pytest.approx(own.mean(), abs=0.0051) and row[f"{f}_median"] == pytest.approx(np.median(own), abs=0.0051)


def test_segment_comparison_and_radar(named, customers):
    means = {r.cluster_name: r for r in rfm.segment_comparison(named).collect()}
    scores = {r.cluster_name: r for r in rfm.segment_radar(named).collect()}
    for cluster, name in SEGMENTS.items():
        assert means[name].customers == len(values(customers, cluster, "recency"))
        for k, f in enumerate(FEATURES):
            own, top = values(customers, cluster, f), max(r[2 + k] for r in customers)
            share = 100 * own.mean() / top
            assert means[name][f"{f}_mean"] == pytest.approx(own.mean())
            assert scores[name][f"{f}_score"] == pytest.approx(100 - share if f == "recency" else share)


def test_segment_box_stats(named, customers):
    got = {(r.cluster_name, r.feature): r for r in rfm.segment_box_stats(named).collect()}
    assert len(got) == 9 and got["At Risk", "monetary"].outliers >= 1
    for cluster, name in SEGMENTS.items():
        for f in FEATURES:
            own, row = values(customers, cluster, f), got[name, f]
            low, middle, high = np.quantile(own, [0.25, 0.5, 0.75])
            inside = own[(own >= low - 1.5 * (high - low)) & (own <= high + 1.5 * (high - low))]
            assert (row.q1, row.median, row.q3) == pytest.approx((low, middle, high))
            assert (row.lower_whisker, row.upper_whisker, row.outliers) == (inside.min(), inside.max(), len(own) - len(inside))


def test_row_census_and_dashboard_filter(spark):
    one = spark.createDataFrame([(1, "US"), (1, "us"), (2, None), (None, "CA")], "id long, Country string")
    two = spark.createDataFrame([(7,)], "code long")
    assert {tuple(r) for r in reports.row_count_census({"one": one, "two": two}, {"one": "id", "two": "code"}).collect()} == {("one", 4, 2), ("two", 1, 1)}
    found = reports.dashboard_filter({"one": one, "two": two}, "country", ["US", "CA"])
    assert {tuple(r) for r in found.collect()} == {("one", True, 4, 2), ("two", False, 1, 1)}


def test_no_customers_give_no_clusters(spark):
    points = spark.createDataFrame([], "customer_id long, a double, b double")
    assert label_by(points, ["a", "b"], fit_kmeans(points, ["a", "b"]), "b").collect() == []
