"""Exactly-once loading, keyed merges and the hourly energy stream.

Each job is checked against a direct computation of its definition, and
restarts are simulated by stopping after a few batches and running again.
"""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from lakecraft.jobs.context import lakehouse
from lakecraft.plans.incremental import KeyedMerge, LoadAppender
from lakecraft.streaming.hourly_energy import HourlyEnergyStream


def _rows(df, cols=None):
    cols = cols or df.columns
    return collections.Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("which", ["folder_small", "folder_odd"])
def test_appender_resumes_without_loss_or_repeats(spark, request, which):
    source = lakehouse(spark, request.getfixturevalue(which)).bronze.charging_sessions
    target = tempfile.mkdtemp(prefix="append-", dir="/tmp")
    appender = LoadAppender(spark, target)
    assert appender.run(source, max_batches=3) == 3
    # a new appender on the same folder sees the committed progress and resumes
    resumed = LoadAppender(spark, target)
    rest = resumed.run(source)
    assert rest == len(source.select("_load_id").distinct().collect()) - 3
    assert resumed.run(source) == 0
    out = resumed.read(source.schema)
    assert out.schema == source.schema
    assert _rows(out) == _rows(source)


def test_keyed_merge_one_load_at_a_time_equals_all_at_once(spark, folder_small):
    sales = lakehouse(spark, folder_small).bronze.vehicle_sales
    loads = [r[0] for r in sales.select("_load_id", "_loaded_at").distinct().orderBy("_loaded_at", "_load_id")
             .collect()]
    step = KeyedMerge(spark, tempfile.mkdtemp(prefix="merge-", dir="/tmp"), "id")
    for load in loads:
        step.merge(sales.where(sales["_load_id"] == load))
    at_once = KeyedMerge(spark, tempfile.mkdtemp(prefix="merge-", dir="/tmp"), "id")
    at_once.merge(sales)
    before = at_once.merges.newest()
    at_once.merge(sales.where(sales["_load_id"] == loads[0]))
    assert at_once.merges.newest() == before
    assert _rows(step.state(), sales.columns) == _rows(at_once.state(), sales.columns)
    pdf = sales.toPandas().sort_values(["_loaded_at", "_load_id"]).drop_duplicates("id", keep="last")
    assert len(pdf) == at_once.state().count()
    expected = collections.Counter(tuple(None if pd.isna(v) else v for v in row)
                                   for row in pdf[sales.columns].itertuples(index=False))
    got = collections.Counter(tuple(None if v is None else (pd.Timestamp(v) if isinstance(v, dt.datetime) else v)
                                    for v in row) for row in at_once.state().select(*sales.columns).collect())
    assert got == expected


def test_small_load_rewrites_only_its_buckets(spark, tmp_path, monkeypatch):
    row = lambda i, load, value: (i, value, load, dt.datetime(2024, 1, load))
    frame = lambda rows: spark.createDataFrame(rows, "id long, value string, _load_id long, _loaded_at timestamp_ntz")
    first = frame([row(i, 1, "old") for i in range(200)])
    merge = KeyedMerge(spark, str(tmp_path), "id", buckets=16)
    merge.merge(first)
    later = first.unionByName(frame([row(7, 2, "new"), row(7, 2, "new"), row(900, 2, "new")]))
    with monkeypatch.context() as stopped:
        stopped.setattr("lakecraft.sources.commits.rename", lambda *_: False)
        with pytest.raises(RuntimeError):
            merge.merge(later)
    assert merge.state().where("value = 'new'").isEmpty()
    merge.merge(later)
    assert 1 <= sum(n == 2 for n in merge.current_buckets().values()) <= 2
    assert {r.id: r.value for r in merge.state().collect()} == {i: "new" if i in (7, 900) else "old" for i in [*range(200), 900]}
    assert {r.id for r in merge.rows_for(frame([row(7, 3, ""), row(-1, 3, "")])).collect()} == {7}


def brute_hourly(pdf: pd.DataFrame, lateness=pd.Timedelta(hours=48)) -> dict:
    """The stream's definition, load by load, in plain pandas."""
    seen, out, max_start = set(), collections.defaultdict(lambda: [0, 0.0, 0]), None
    loads = pdf[["_load_id", "_loaded_at"]].drop_duplicates().sort_values(["_loaded_at", "_load_id"])
    for load in loads["_load_id"]:
        rows = pdf[pdf["_load_id"] == load]
        wm = max_start - lateness if max_start is not None else None
        for r in rows.itertuples(index=False):
            if wm is not None and r.start_time < wm:
                continue
            if r.id in seen:
                continue
            seen.add(r.id)
            key = (r.station_id, r.start_time.floor("h"))
            out[key][0] += 1
            if not pd.isna(r.energy_consumed_kWh):
                out[key][1] += r.energy_consumed_kWh
                out[key][2] += 1
        m = rows["start_time"].max()
        max_start = m if max_start is None else max(max_start, m)
    return {k: (v[0], v[1] if v[2] else None) for k, v in out.items()}


@pytest.mark.parametrize("which", ["folder_small", "folder_odd"])
def test_stream_matches_definition_across_a_restart(spark, request, which):
    source = lakehouse(spark, request.getfixturevalue(which)).bronze.charging_sessions
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    appender = LoadAppender(spark, os.path.join(root, "bronze"))
    appender.run(source, max_batches=4)
    stream = HourlyEnergyStream(spark, appender.data_dir, os.path.join(root, "stream"))
    stream.start().awaitTermination()
    appender.run(source)
    # restart: same checkpoint and state folder, only the new loads are processed
    HourlyEnergyStream(spark, appender.data_dir, os.path.join(root, "stream")).start().awaitTermination()
    got = {(r.station_id, pd.Timestamp(r.hour_start)): (r.sessions, r.energy_kwh) for r in stream.result().collect()}
    expected = brute_hourly(source.toPandas())
    assert set(got) == set(expected)
    for k, (n, e) in expected.items():
        assert got[k][0] == n
        assert (got[k][1] is None and e is None) or abs(got[k][1] - e) < 1e-6
    # hours appended as final were already complete when they were appended
    final = spark.read.parquet(os.path.join(root, "stream", "final_hours")).collect()
    assert final and len({(r.station_id, r.hour_start) for r in final}) == len(final)
    for r in final:
        assert got[(r.station_id, pd.Timestamp(r.hour_start))][0] == r.sessions


def test_late_rows_use_the_watermark_of_earlier_loads(spark):
    # Made-up sessions: load 2 carries one row just before and one at the watermark.
    t = dt.datetime(2024, 1, 3, 10, 0, 0)
    rows = [(1, 7, t, 1.0, 1, dt.datetime(2024, 1, 4)),
            (2, 7, t - dt.timedelta(hours=48, seconds=1), 2.0, 2, dt.datetime(2024, 1, 5)),
            (3, 7, t - dt.timedelta(hours=48), 3.0, 2, dt.datetime(2024, 1, 5)),
            (1, 7, t, 9.0, 2, dt.datetime(2024, 1, 5))]
    df = spark.createDataFrame(rows, "id long, station_id long, start_time timestamp_ntz, "
                               "energy_consumed_kWh double, _load_id long, _loaded_at timestamp_ntz")
    df = df.selectExpr("id", "station_id", "cast(null as double) session_duration", "energy_consumed_kWh",
                       "cast(null as double) charging_rate", "cast(null as double) cost", "start_time",
                       "cast(null as timestamp_ntz) end_time", "_load_id", "_loaded_at",
                       "'made-up' as _source_file")
    root = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    appender = LoadAppender(spark, os.path.join(root, "bronze"))
    appender.run(df)
    stream = HourlyEnergyStream(spark, appender.data_dir, os.path.join(root, "stream"))
    stream.start().awaitTermination()
    got = {(r.hour_start, r.sessions, r.energy_kwh) for r in stream.result().collect()}
    assert got == {(dt.datetime(2024, 1, 3, 10), 1, 1.0), (dt.datetime(2024, 1, 1, 10), 1, 3.0)}
    assert stream.dropped().first().dropped == 1


def test_stream_counts_a_session_once_whatever_the_file_order(spark):
    # Made-up sessions: the file of load 2 is written first; load 3 moves session 1 far past its first start time.
    t = dt.datetime(2024, 1, 3, 10)
    rows = [(2, [(1, 9.0, t)]), (1, [(1, 1.0, t)]), (3, [(1, 5.0, t + dt.timedelta(days=30)), (2, 7.0, t + dt.timedelta(days=30))])]
    root = tempfile.mkdtemp(prefix="order-", dir="/tmp")
    source = os.path.join(root, "data")

    def write(load, sessions):
        spark.createDataFrame([(i, 7, e, start, dt.datetime(2024, 2, load)) for i, e, start in sessions],
                              "id long, station_id long, energy_consumed_kWh double, start_time timestamp_ntz, "
                              "_loaded_at timestamp_ntz").write.parquet(os.path.join(source, f"_load_id={load}"))

    for load, sessions in rows[:2]:
        write(load, sessions)
    HourlyEnergyStream(spark, source, os.path.join(root, "stream")).start().awaitTermination()
    write(*rows[2])
    stream = HourlyEnergyStream(spark, source, os.path.join(root, "stream"))
    stream.start().awaitTermination()
    got = {(r.hour_start, r.sessions, r.energy_kwh) for r in stream.result().collect()}
    assert got == {(t, 1, 1.0), (t + dt.timedelta(days=30), 1, 7.0)}
