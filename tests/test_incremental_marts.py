"""Marts kept current load by load, against figures counted anew after each load."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lakecraft.jobs.context import lakehouse
from lakecraft.plans.incremental_marts import CUSTOMER_VALUE, IncrementalMart
from tests.compare import assert_same_rows


def recounted(members, facts) -> dict:
    """(load, key) -> values of the key, for every key that a load affects; both arguments hold (at, load, id, ...)."""
    loads, known, current, held, found = sorted({r[:2] for r in members + facts}), set(), {}, {}, {}
    by_load = defaultdict(lambda: ([], []))
    for kind, rows in enumerate((members, facts)):
        for r in rows:
            by_load[r[:2]][kind].append(r[2:])
    for at in loads:
        new, changed = by_load[at]
        touched = {i for i, in new} - known
        known |= touched
        for i, key, *values in changed:
            touched |= {key, current.get(i, (None,))[0]}
            current[i] = (key, *values)
        figures = defaultdict(list)
        for key, *values in current.values():
            if key in touched and key in known:
                figures[key].append(tuple(values))
        for key in touched & known:
            now = sorted(figures[key], key=repr)
            if held.get(key) != now:
                held[key] = found[at[1], key] = now
    return found


def check(changes, expected):
    got = {(r.load_id, r.entity_id): r for r in changes.collect()}
    assert set(got) == set(expected)
    for key, values in expected.items():
        row, first, last = got[key], [v[0] for v in values if v[0] is not None], [v[-1] for v in values if v[-1] is not None]
        assert row.entries == len(values) and (row.total is None) == (not first) and (row.average is None) == (not last)
        assert row.total == pytest.approx(sum(first) if first else None)
        assert row.average == pytest.approx(sum(last) / len(last) if last else None)


def test_one_load_at_a_time(spark, folder_small, tmp_path, monkeypatch):
    bronze = lakehouse(spark, folder_small).bronze
    loads = sorted(r[0] for r in bronze.vehicle_sales.select("_load_id").distinct().collect())
    split = IncrementalMart(spark, str(tmp_path / "split"), CUSTOMER_VALUE)
    whole = IncrementalMart(spark, str(tmp_path / "whole"), CUSTOMER_VALUE)
    whole.run(bronze.customers, bronze.vehicle_sales)
    early = bronze.vehicle_sales.where(f"_load_id < {loads[-1]}")
    with monkeypatch.context() as stopped:  # stopped after the commit, before the facts are merged
        stopped.setattr("lakecraft.plans.incremental.KeyedMerge.merge", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            split.run(bronze.customers, early)
    assert not split.run(bronze.customers, early)
    assert split.run(bronze.customers, bronze.vehicle_sales) and not split.run(bronze.customers, bronze.vehicle_sales)
    assert_same_rows(split.mart(), whole.mart().toPandas())
    # Only keys of the last load were written again.
    written = {r.key for r in spark.read.parquet(str(tmp_path / "split" / "run=2" / "rows")).collect()}
    last = bronze.vehicle_sales.where(f"_load_id = {loads[-1]}")
    named = {r[0] for r in bronze.vehicle_sales.join(last.select("id"), "id", "left_semi").select("customer_id").distinct().collect()}
    assert written <= named and len(written) < whole.mart().count() / 2
