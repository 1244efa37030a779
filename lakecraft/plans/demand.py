"""Daily energy that each charging station will deliver.

A forecast is the station's usual daily energy times the weight of the weekday.
The usual energy lies between the mean since the station's first session and
the mean of the last eight weeks; how close to which is learned by forecasting
the four weeks before the origin.  Nothing after the origin is read for it.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28
RECENT_DAYS = 56


def daily_energy(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """``kwh`` per known station and day with a session; sessions without energy count as 0."""
    known = sessions.join(stations.select(F.col("id").alias("station_id")), "station_id", "left_semi")
    return known.groupBy("station_id", F.to_date("start_time").alias("day")).agg(
        F.coalesce(F.sum("energy_consumed_kwh"), F.lit(0.0)).alias("kwh"))


def weekday_weights(daily: DataFrame, origin: dt.date) -> list[float]:
    """Energy of all stations on a usual Monday, Tuesday, ... over that of a usual day."""
    found = daily.where(F.col("day") <= F.lit(origin)).groupBy(F.weekday("day").alias("weekday")).agg(
        F.sum("kwh").alias("kwh"), F.min("day").alias("first")).collect()
    total = sum(r.kwh for r in found)
    if total <= 0:
        return [1.0] * 7
    first = min(r.first for r in found)
    days = (origin - first).days + 1
    calendar = Counter((first + dt.timedelta(days=d)).weekday() for d in range(days))
    energy = {r.weekday: r.kwh for r in found}
    return [energy.get(w, 0.0) / calendar[w] / (total / days) if calendar[w] else 1.0 for w in range(7)]


def outlook(daily: DataFrame, origin: dt.date) -> DataFrame:
    """Both mean energies, weighted by weekday, for each station and day of the horizon."""
    at = F.lit(origin)
    age = F.datediff(at, F.min("day")) + 1
    recent = F.sum(F.when(F.datediff(at, "day") < RECENT_DAYS, F.col("kwh")).otherwise(0.0))
    weights = F.array(*map(F.lit, weekday_weights(daily, origin)))
    return daily.where(F.col("day") <= at).groupBy("station_id").agg(
        (F.sum("kwh") / age).alias("always"), (recent / F.least(age, F.lit(RECENT_DAYS))).alias("recent")).select(
        "station_id", "always", "recent", F.explode(F.sequence(F.date_add(at, 1), F.date_add(at, HORIZON_DAYS))).alias("day")).select(
        "station_id", "day", *[(F.col(c) * F.get(weights, F.weekday("day"))).alias(c) for c in ("always", "recent")])


def recent_share(daily: DataFrame, origin: dt.date) -> float:
    """Share of the recent mean (0 to 1) that would have forecast the last four weeks best."""
    past = daily.where(F.col("day") <= F.lit(origin))
    tried = outlook(past, origin - dt.timedelta(days=HORIZON_DAYS)).join(past, ["station_id", "day"], "left")
    step = F.col("recent") - F.col("always")
    fit = tried.agg(F.sum(step * (F.coalesce("kwh", F.lit(0.0)) - F.col("always"))).alias("xy"), F.sum(step * step).alias("xx")).first()
    return min(1.0, max(0.0, fit.xy / fit.xx)) if fit.xx else 0.0


def station_demand_forecast(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Forecast and actual energy per station and day of the four weeks after two origins.

    One origin is the day of the latest session.  The other lies four weeks
    earlier, so that its forecasts can be held against what happened.
    """
    daily = daily_energy(sessions, stations).persist()
    latest = daily.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    parts = []
    for origin in (latest - dt.timedelta(days=HORIZON_DAYS), latest):
        share = recent_share(daily, origin)
        forecast = F.greatest(F.lit(0.0), F.col("always") + share * (F.col("recent") - F.col("always")))
        parts.append(outlook(daily, origin).select(F.lit(origin).alias("origin"), "station_id", "day", forecast.alias("forecast_kwh")))
    tested = parts[0].join(daily, ["station_id", "day"], "left").select(
        *parts[0].columns, F.coalesce("kwh", F.lit(0.0)).alias("actual_kwh"))
    return tested.unionByName(parts[1].withColumn("actual_kwh", F.lit(None).cast("double")))
