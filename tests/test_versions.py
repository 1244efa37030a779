"""Restoring an earlier state as a new load."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from lakecraft.jobs.context import lakehouse
from lakecraft.plans import versions


def test_restore_appends_a_snapshot_load_and_is_repeatable(spark, folder_small):
    bronze = lakehouse(spark, folder_small).bronze
    overlay = tempfile.mkdtemp(prefix="restore-", dir="/tmp")
    as_of = dt.datetime(2023, 7, 1)
    cols = ["id", *versions.STATION_BUSINESS_COLUMNS]
    expected = sorted(tuple(r) for r in versions.stations_versions(bronze).at_time(as_of).select(*cols).collect())
    after = sorted(tuple(r) for r in versions.restore(spark, bronze, overlay, as_of).collect())
    assert after == expected
    log = spark.read.parquet(os.path.join(overlay, "load_log")).first()
    main = bronze.load_log.where("table_name = 'stations' AND ref = 'main'").orderBy("loaded_at").collect()
    assert log.parent_load_id == main[-1].load_id
    assert log.loaded_at > bronze.load_log.agg({"loaded_at": "max"}).first()[0]
    # the base tables are untouched and a second restore to another time stacks on top
    assert bronze.stations.count() == spark.read.parquet(bronze.path("stations")).count()
    # restoring "as of now" keeps the restored state: the first restore is a full snapshot
    later = dt.datetime(2030, 1, 1)
    again = sorted(tuple(r) for r in versions.restore(spark, bronze, overlay, later).collect())
    assert again == expected
    logs = spark.read.parquet(os.path.join(overlay, "load_log")).orderBy("loaded_at").collect()
    assert len(logs) == 2 and logs[1].parent_load_id == logs[0].load_id


def test_state_after_a_given_load_and_keyless_diff(spark, folder_small):
    from lakecraft.operators.versions import diff_rows
    table = versions.stations_versions(lakehouse(spark, folder_small).bronze)
    loads = table.loads(["main"]).orderBy("ordinal").collect()
    third = loads[min(2, len(loads) - 1)]
    by_id = sorted(tuple(r) for r in table.at_load(third.load_id).collect())
    by_ordinal = sorted(tuple(r) for r in table.at_load_ordinal(third.ordinal).collect())
    assert by_id == by_ordinal
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (3, "c")], "k int, v string")
    assert sorted(tuple(r) for r in diff_rows(old, new).collect()) == [
        (1, "a", "removed"), (2, "b", "removed"), (3, "c", "added")]
