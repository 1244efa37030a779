"""Record history, station load and schema tests against hand-worked or plain-Python results."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from lakecraft.jobs import layers, quality, reports
from lakecraft.jobs.context import lakehouse
from lakecraft.operators.current_state import record_history


def test_record_history_versions(spark):
    # Made-up loads: an unchanged load, a change to NULL and back, and a repeated row.
    rows = [(1, "a", 1), (1, "a", 2), (1, None, 3), (1, None, 3), (1, "a", 4), (2, None, 1)]
    df = spark.createDataFrame([(i, v, dt.datetime(2024, 1, d), d) for i, v, d in rows],
                               "id int, city string, _loaded_at timestamp_ntz, _load_id int")
    got = {(r.id, r.version): (r.city, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current)
           for r in record_history(df, "id", ["city"]).collect()}
    assert got == {(1, 1): ("a", 1, 3, False), (1, 2): (None, 3, 4, False), (1, 3): ("a", 4, None, True),
                   (2, 1): (None, 1, None, True)}


@pytest.mark.parametrize("which", ["folder_small", "folder_odd"])
def test_current_versions_equal_current_customers(spark, request, which):
    folder = request.getfixturevalue(which)
    current = layers.silver_customers(spark, folder)
    history = layers.customer_history(spark, folder).where("is_current").select(*current.columns)
    assert collections.Counter(history.collect()) == collections.Counter(current.collect())


@pytest.mark.parametrize("which", ["folder_small", "folder_odd"])
def test_station_peak_load_matches_a_sweep(spark, request, which):
    folder = request.getfixturevalue(which)
    silver, events = lakehouse(spark, folder).silver, collections.defaultdict(lambda: collections.Counter())
    for s in silver.charging_sessions.where("end_time > start_time").collect():
        events[s.station_id][s.start_time] += 1
        events[s.station_id][s.end_time] -= 1
    got = {r.station_id: r for r in reports.station_peak_load(spark, folder).collect()}
    stations = silver.stations.collect()
    assert set(got) == {s.id for s in stations}
    for s in stations:
        running, peak, since, over = 0, 0, None, 0.0
        times = sorted(events[s.id])
        for at, until in zip(times, times[1:] + [None]):
            running += events[s.id][at]
            if running > peak:
                peak, since = running, at
            if s.number_of_chargers is not None and running > s.number_of_chargers:
                over += (until - at).total_seconds() / 60
        row = got[s.id]
        assert (row.peak_sessions, row.peak_start) == (peak, since)
        assert row.minutes_over_capacity is None if s.number_of_chargers is None else \
            abs(row.minutes_over_capacity - over) < 1e-6


def test_schema_tests_count_failures(spark, folder_small):
    rows = {(r.layer, r.table_name, r.column_name, r.test): r for r in quality.schema_test_suite(spark, folder_small).collect()}
    silver = lakehouse(spark, folder_small).silver
    assert len(rows) == 32
    assert all((r.failures == 0) == (r.outcome == "pass") for r in rows.values())
    assert rows["silver", "sales", "customer_id", "not_null"].failures == silver.sales.where("customer_id IS NULL").count()
    assert rows["silver", "sales", "customer_id", "relationships"].failures == quality.orphan_sales(spark, folder_small).count()
    assert rows["silver", "customers", "id", "unique"].failures == 0
