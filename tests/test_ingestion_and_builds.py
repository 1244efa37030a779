"""Landing-file parsing against Python's csv/json modules, and layer builds."""

from __future__ import annotations

import csv
import io
import json
import os
import tempfile

from lakecraft.jobs import builds
from lakecraft.jobs.context import lakehouse
from lakecraft.plans import build


def py_counts(path: str, fmt: str, content: str) -> tuple[int, int]:
    lines = content.replace("\r\n", "\n").split("\n")
    if fmt == "csv":
        if not content.strip():
            return 0, 0
        header = next(csv.reader([lines[0]]))
        ok = bad = 0
        for line in lines[1:]:
            if not line.strip():
                continue
            fields = next(csv.reader([line]), [])
            if len(fields) == len(header):
                ok += 1
            else:
                bad += 1
        return ok, bad
    if fmt == "jsonl":
        ok = bad = 0
        for line in lines:
            if not line.strip():
                continue
            try:
                v = json.loads(line)
                ok, bad = (ok + 1, bad) if isinstance(v, dict) else (ok, bad + 1)
            except ValueError:
                bad += 1
        return ok, bad
    if not content.strip():
        return 0, 0
    try:
        doc = json.loads(content)
    except ValueError:
        return 0, 1
    if not isinstance(doc, list):
        return 0, 1
    return sum(isinstance(e, dict) for e in doc), sum(not isinstance(e, dict) for e in doc)


def test_builds_are_idempotent_and_gate_gold(spark, folder_small):
    bronze = lakehouse(spark, folder_small).bronze
    warehouse = build.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    first = {r.table_name: r.row_count for r in build.build_silver(bronze, warehouse).collect()}
    again = {r.table_name: r.row_count for r in build.build_silver(bronze, warehouse).collect()}
    assert first == again and len(first) == 7
    gated = build.gated_build(bronze, warehouse)
    rows = gated.results.collect()
    assert gated.failed and not gated.gold_built
    assert {r.stage for r in rows} == {"silver"} and len(rows) == 23
    assert not os.path.exists(warehouse.path("gold", "customer_lifetime_value"))
    stored = spark.read.parquet(os.path.join(warehouse.root, "checks", "results"))
    assert stored.count() == 23 and "run_at" in stored.columns


def test_gold_build_reads_stored_silver(spark, folder_small):
    out = {r.object_name: (r.kind, r.row_count) for r in builds.build_gold_layer(spark, folder_small).collect()}
    assert len(out) == 10 and sum(1 for k, _ in out.values() if k == "view") == 3
    assert out["enriched_sales"][1] == lakehouse(spark, folder_small).silver.sales.count()


def test_gated_build_builds_and_checks_gold_when_silver_passes(spark, folder_small):
    """Raw tables filtered to rows that pass every silver check give a full run."""
    from pyspark.sql import functions as F

    from lakecraft.operators.checks import EMAIL_PATTERN
    from lakecraft.functions.parsing import parse_decimal
    from lakecraft.sources.tables import Bronze

    raw = Bronze(spark, folder_small)
    clean = tempfile.mkdtemp(prefix="clean-", dir="/tmp")
    keep = {
        "customers": F.col("email").rlike(EMAIL_PATTERN),
        "vehicle_sales": F.col("customer_id").isNotNull() & (parse_decimal(F.col("sale_price")) >= 0),
        "product_reviews": F.col("Rating").between(1, 5),
        "charging_sessions": (F.col("energy_consumed_kWh") >= 0) & (F.col("cost") >= 0),
        "stations": F.col("city").isNotNull() & (F.col("city") != ""),
    }
    for name in ("customers", "vehicle_sales", "vehicles", "product_reviews", "stations", "charging_sessions",
                 "vehicle_health", "load_log"):
        df = raw.table(name)
        if name in keep:
            df = df.where(keep[name])
        df.write.parquet(os.path.join(clean, f"{name}.parquet"))
    warehouse = build.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    gated = build.gated_build(Bronze(spark, clean), warehouse)
    rows = gated.results.collect()
    silver = [r for r in rows if r.stage == "silver"]
    gold = [r for r in rows if r.stage == "gold"]
    assert all(r.outcome == "pass" for r in silver), [r for r in silver if r.outcome != "pass"]
    assert gated.gold_built and len(gold) == 17
    assert os.path.exists(warehouse.path("gold", "customer_lifetime_value"))
    assert gated.failed == any(r.outcome == "fail" for r in gold)
