"""Demand forecast and maintenance prediction on small made-up rows."""

from __future__ import annotations

import datetime as dt

from lakecraft.plans import demand, maintenance

START = dt.datetime(2024, 1, 1, 12)


def _sessions(spark, last_weeks: float = 20.0):
    """Station 1 charges 10 kWh a day and twice that on Sundays; station 2 began late; station 9 is unknown."""
    rows = [(1, START + dt.timedelta(days=d), (20.0 if (START + dt.timedelta(days=d)).weekday() == 6 else 10.0)
             if d < 112 else last_weeks) for d in range(140)]
    rows += [(2, START + dt.timedelta(days=138), None), (9, START + dt.timedelta(days=500), 5.0)]
    return (spark.createDataFrame(rows, "station_id long, start_time timestamp_ntz, energy_consumed_kwh double"),
            spark.createDataFrame([(1,), (2,), (3,)], "id long"))


def test_forecast_follows_the_weekdays_and_knows_nothing_later(spark):
    calm, wild = ([r.asDict() for r in demand.station_demand_forecast(*_sessions(spark, kwh)).collect()] for kwh in (20.0, 900.0))
    test = {r["day"]: r for r in calm if r["origin"] == dt.date(2024, 4, 21)}
    assert len(test) == 28 and len(calm) == 3 * 28
    for day, row in test.items():
        assert abs(row["forecast_kwh"] - (20 if day.weekday() == 6 else 10)) < 1e-6 and row["actual_kwh"] == 20
    assert test.keys() == {r["day"] for r in wild if r["origin"] == dt.date(2024, 4, 21)
                           and abs(r["forecast_kwh"] - test[r["day"]]["forecast_kwh"]) < 1e-9}
    ahead = [r for r in calm if r["origin"] == dt.date(2024, 5, 19)]
    assert {r["station_id"] for r in ahead} == {1, 2} and all(r["actual_kwh"] is None for r in ahead)
    assert all(r["forecast_kwh"] == 0 for r in ahead if r["station_id"] == 2)


def test_forecast_without_sessions_is_empty(spark):
    sessions, stations = _sessions(spark)
    assert demand.station_demand_forecast(sessions.limit(0), stations).collect() == []


ALERT = '[{"code": "TPMS_LOW"}]'


def _readings(spark, later: str | None):
    """Vehicle v reports every 10 * v days; even ones have alerts.  ``later`` is what all report after the cut-off."""
    rows = [(f"V{v}", ALERT if v % 2 == 0 else None, START + dt.timedelta(days=d)) for v in range(1, 13) for d in range(0, 400, v * 10)]
    rows += rows[:5] + [(f"V{v}", later, START + dt.timedelta(days=480)) for v in range(1, 13)]
    return spark.createDataFrame(rows, "VehicleID string, Alerts string, _loaded_at timestamp_ntz")


def test_maintenance_probabilities_do_not_know_the_outcome(spark):
    calm, bad = ({r.vehicle_id: r for r in maintenance.maintenance_prediction(_readings(spark, later)).collect()} for later in (None, ALERT))
    assert len(calm) == 12 and calm["V1"].readings == 40 and calm["V2"].readings == 20
    assert all(r.needed_attention for r in bad.values())
    for vehicle, row in calm.items():
        assert 0 <= row.attention_probability <= 1 and abs(row.attention_probability - bad[vehicle].attention_probability) < 1e-9
    assert calm["V2"].attention_probability > calm["V1"].attention_probability


def test_maintenance_without_anything_to_learn_ranks_by_readings(spark):
    readings = _readings(spark, None)
    healthy = maintenance.maintenance_prediction(readings.where("Alerts IS NULL")).collect()
    assert sorted(healthy, key=lambda r: r.readings) == sorted(healthy, key=lambda r: r.attention_probability)
    assert maintenance.maintenance_prediction(readings.limit(0)).collect() == []
