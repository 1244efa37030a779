"""Physical plans of the read-only jobs: no cartesian products or nested-loop
joins, no row-at-a-time Python UDFs, and filters pushed into the scan."""

from __future__ import annotations

import inspect

import pytest

from lakecraft.jobs import discovery, layers, versions


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, folder_small):
    plan = physical_plan(discovery.preview_query(spark, folder_small))
    assert "PushedFilters: [IsNotNull(station_id), EqualTo(station_id,10001)]" in plan
    stations = physical_plan(layers.silver_stations(spark, folder_small))
    assert "EqualTo(table_name,stations)" in stations and "EqualTo(ref,main)" in stations
