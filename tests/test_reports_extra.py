"""Reports without expected-result SQL, checked against plain-Python versions."""

from __future__ import annotations

import collections
import json
import math

import pyarrow.parquet as pq

from lakecraft.jobs import discovery, reports
from lakecraft.jobs.context import lakehouse
from lakecraft.sources.tables import RAW_TABLES


def _codes(text):
    if text is None:
        return []
    try:
        doc = json.loads(text)
    except ValueError:
        return []
    if not isinstance(doc, list):
        return []
    out = []
    for e in doc:
        code = e.get("code") if isinstance(e, dict) else e if isinstance(e, str) else None
        if isinstance(code, str) and code != "":
            out.append(code)
    return out


def test_common_health_issues_match_python(spark, folder_odd):
    rows = lakehouse(spark, folder_odd).silver.vehicle_health_logs.select("alerts").collect()
    occ, readings = collections.Counter(), collections.Counter()
    for r in rows:
        codes = _codes(r.alerts)
        occ.update(codes)
        readings.update(set(codes))
    expected = sorted(occ.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.code, r.occurrences, r.readings) for r in
           reports.common_health_issues(spark, folder_odd).orderBy("rank").collect()]
    assert got == [(i + 1, c, n, readings[c]) for i, (c, n) in enumerate(expected)]


def test_discover_schema_reads_footers(spark, folder_small):
    got = collections.defaultdict(list)
    for r in discovery.discover_schema(spark, folder_small).collect():
        got[r.table_name].append((r.position, r.column_name))
    for t in RAW_TABLES:
        names = pq.read_schema(f"{folder_small}/{t}.parquet").names
        assert sorted(got[t]) == [(i + 1, n) for i, n in enumerate(names)]


def test_preview_counts_all_matches_and_shows_twenty(spark, folder_small):
    rows = discovery.preview_query(spark, folder_small).collect()
    sessions = lakehouse(spark, folder_small).bronze.charging_sessions
    matching = sessions.where("station_id = 10001")
    assert len(rows) == min(20, matching.count())
    assert all(r.total_rows == matching.count() for r in rows)
    first = matching.orderBy("id", "_load_id", "_loaded_at").limit(20).select("id").collect()
    assert [r.id for r in rows] == [r.id for r in first]
