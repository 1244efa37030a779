"""Seasonal volumes, drift between loads, distinct counts and next models against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecraft.jobs import quality, reports
from lakecraft.jobs.context import lakehouse
from lakecraft.plans import arrivals, distinct_counts, next_models
from lakecraft.plans.reports import TIME_GRAINS

START = dt.date(2024, 1, 1)


def plain_levels(counts: dict[dt.date, int]) -> dict:
    first, found = min(counts), {}
    for day, n in counts.items():
        window = [d for k in range(1, 85) if (d := day - dt.timedelta(k)) >= first]
        if len(window) < 28:
            found[day] = (n, None, None, "pass")
            continue
        usual = {w: median(counts[d] for d in window if d.weekday() == w) for w in range(7)}
        expected, spread = usual[day.weekday()], max(1.0, 1.4826 * median(abs(counts[d] - usual[d.weekday()]) for d in window))
        off = abs(n - expected)
        found[day] = (n, expected, spread, "fail" if off > 3 * spread else "warn" if off > 2 * spread else "pass")
    return found


@pytest.mark.parametrize("which", ["folder_small", "folder_odd"])
def test_seasonal_levels(spark, request, which):
    folder = request.getfixturevalue(which)
    got, silver = defaultdict(dict), lakehouse(spark, folder).silver
    for r in quality.seasonal_volume_anomaly(spark, folder).collect():
        got[r.table_name][r.day] = (r.row_count, r.expected, r.spread, r.outcome)
    for name, days in (("sales", silver.sales.select("sale_date")), ("product_reviews", silver.product_reviews.select("review_date")),
                       ("charging_sessions", silver.charging_sessions.select(F.to_date("start_time")))):
        seen = Counter(r[0] for r in days.collect() if r[0])
        counts = {min(seen) + dt.timedelta(k): seen[min(seen) + dt.timedelta(k)] for k in range((max(seen) - min(seen)).days + 1)}
        expected = plain_levels(counts)
        assert set(got[name]) == set(expected)
        for day, (n, level, spread, outcome) in expected.items():
            row = got[name][day]
            assert row[0] == n and row[3] == outcome and row[1] == level and row[2] == pytest.approx(spread)


def test_lost_days_stand_out_and_weekends_pass(spark):
    # Made-up volumes: quiet weekends, slow growth, and one day that lost most of its rows.
    volume = lambda k: (20 if k % 7 > 4 else 100) + k // 10 + k % 3
    rows = [("sales", START + dt.timedelta(k), 15 if k == 150 else volume(k)) for k in range(200)]
    graded = arrivals.seasonal_volume(spark.createDataFrame(rows, "table_name string, day date, row_count long"))
    assert [r.day for r in graded.where("outcome = 'fail'").collect()] == [START + dt.timedelta(150)]
    assert arrivals.daily_counts(spark.createDataFrame([(None,)], "day date"), "sales").collect() == []


def test_drift_is_close_to_the_exact_distance(spark, folder_small):
    bronze, values = lakehouse(spark, folder_small).bronze, {}
    for name, columns in arrivals.measured_columns().items():
        for r in bronze.table(name).select("_loaded_at", "_load_id", *[c.alias(n) for n, c in columns.items()]).collect():
            for column in columns:
                if r[column] is not None:
                    values.setdefault((name, column), {}).setdefault((r._loaded_at, r._load_id), []).append(r[column])
    got = {(r.table_name, r.column_name, r.load_id): r for r in quality.load_distribution_drift(spark, folder_small).collect()}
    assert len(got) == sum(map(len, values.values()))
    for (name, column), loads in values.items():
        before = None
        for (_, load), now in sorted(loads.items()):
            row, now = got[name, column, load], np.sort(now)
            assert row.value_count == len(now) and (row.drift is None) == (before is None)
            if before is not None:
                at = np.union1d(now, before)
                exact = np.abs(np.searchsorted(now, at, "right") / len(now) - np.searchsorted(before, at, "right") / len(before)).max()
                assert abs(row.drift - exact) <= 0.02
            before = now


def test_loads_are_summarised_once(spark, folder_tiny, tmp_path):
    bronze = lakehouse(spark, folder_tiny).bronze
    tables = {name: bronze.table(name) for name in arrivals.measured_columns()}
    newest = tables["vehicle_sales"].agg(F.max("_load_id")).first()[0]
    summaries = arrivals.LoadSummaries(spark, str(tmp_path))
    before = summaries.update(tables | {"vehicle_sales": tables["vehicle_sales"].where(F.col("_load_id") < newest)}).count()
    assert summaries.update(tables).count() == before + 1 and summaries.update(tables).count() == before + 1
    assert summaries.stored.numbers() == [1, 2]


def test_distinct_counts(spark, folder_small, tmp_path):
    silver = lakehouse(spark, folder_small).silver
    exact = defaultdict(set)
    for measure, df in (("buyers", silver.sales.select("customer_id", F.col("sale_date").cast("timestamp_ntz"))),
                        ("stations", silver.charging_sessions.select("station_id", "start_time"))):
        for grain in TIME_GRAINS[measure == "buyers":]:
            for key, at in df.withColumn("at", F.date_trunc(grain, df.columns[1]).cast("timestamp_ntz")).select(df.columns[0], "at").collect():
                if key is not None and at is not None:
                    exact[measure, grain, at].add(key)
    got = {tuple(r)[:3]: r.distinct_count for r in reports.distinct_counts_by_period(spark, folder_small).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(ids)) <= max(1, 0.05 * len(ids)) for k, ids in exact.items())
    stored = distinct_counts.store_summaries(spark, str(tmp_path), silver.sales, silver.charging_sessions)
    span = {r.measure: r.distinct_count for r in distinct_counts.in_span(stored, "2024-03-05", "2024-04-02").collect()}
    for measure, grain in (("buyers", "day"), ("stations", "day")):
        ids = set().union(*[v for (m, g, at), v in exact.items() if (m, g) == (measure, grain) and dt.datetime(2024, 3, 5) <= at < dt.datetime(2024, 4, 3)])
        assert abs(span[measure] - len(ids)) <= max(1, 0.05 * len(ids))


def test_next_models(spark, folder_small):
    silver, found = lakehouse(spark, folder_small).silver, Counter()
    histories = [r.history for r in next_models.purchase_histories(silver.customers, silver.sales, silver.vehicles).collect()]
    models = {r.id: r.model_name for r in silver.vehicles.collect()}
    bought, known = defaultdict(lambda: defaultdict(set)), {r.id for r in silver.customers.collect()}
    for r in silver.sales.collect():
        if r.sale_date and r.customer_id in known and r.vehicle_id in models:
            bought[r.customer_id][r.sale_date].add(models[r.vehicle_id])
    plain = [[sorted(days[d]) for d in sorted(days)] for days in bought.values()]
    assert sorted(histories) == sorted(plain)
    for days in plain:
        ends = {(): 0}  # each sequence with the first place after its earliest occurrence
        for _ in range(3):
            longer = {}
            for sequence, at in ends.items():
                for place in range(at, len(days)):
                    for model in days[place]:
                        longer.setdefault((*sequence, model), place + 1)
            found.update(longer.keys())
            ends = longer
    expected = {(s[0], s[1] if len(s) == 3 else None, s[-1]): (n, n / len(plain), n / found[s[:-1]])
                for s, n in found.items() if len(s) > 1 and n * 100 >= len(plain)}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.next_model_sequences(spark, folder_small).collect()}
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(v) for k, v in expected.items()) and expected
    assert next_models.next_model_sequences(spark.createDataFrame([], "history array<array<string>>")).collect() == []
