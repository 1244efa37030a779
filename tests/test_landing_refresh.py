"""Landing files into refreshed marts, against files read with Python's own parsers."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os

import pandas as pd
import pytest

from lakecraft.plans.gold import CUSTOMER_LIFETIME_VALUE_SQL
from lakecraft.plans.landing_refresh import LandingRefresh
from lakecraft.sources.tables import Bronze
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

FIGURES = ["customer_id", "total_spent", "total_transactions", "average_transaction_value"]


def records(file) -> list[dict]:
    if file.format == "csv":
        lines = [line for line in csv.reader(io.StringIO(file.content)) if any(map(str.strip, line))]
        return [dict(zip(map(str.lower, lines[0]), line)) for line in lines[1:] if len(line) == len(lines[0])]
    return []


def whole(text: str | None) -> int | None:
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def figures(refresh):
    return refresh.spark.read.parquet(refresh.warehouse.path("gold", "customer_lifetime_value")).select(*FIGURES)


@pytest.fixture
def refresh(spark, folder_small, tmp_path):
    return LandingRefresh(spark, folder_small, str(tmp_path))


def test_marts_equal_a_build_from_all_records(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.1")  # the smallest one with files of both entities
    refresh, raw, con = LandingRefresh(spark, folder, str(tmp_path)), Bronze(spark, folder).raw_files, duck_for(folder)
    assert refresh.run(raw)
    files = sorted(raw.collect(), key=lambda f: (f.modified_at, f.path))
    for entity, table in (("customers", "customers"), ("sales", "vehicle_sales")):
        columns = [c for c, *_ in con.execute(f"DESCRIBE {table}").fetchall() if not c.startswith("_")]
        rows = [[*(whole(r.get(c)) if c == "id" or c.endswith("_id") else r.get(c) for c in columns), 10**9 + number]
                for number, file in enumerate(files) if file.path.split("/")[1] == entity for r in records(file)]
        landed = pd.DataFrame(rows, columns=[*columns, "_load_id"]).dropna(subset="id").drop_duplicates(["id"], keep="last")
        for c in columns:
            landed[c] = landed[c].astype("Int64" if c == "id" or c.endswith("_id") else object)
        assert len(landed)
        con.register("landed", landed)
        con.execute(f"""CREATE TABLE {table}_all AS SELECT * FROM {table} UNION ALL BY NAME
            SELECT *, TIMESTAMP '2999-01-01' AS _loaded_at, '' AS _source_file FROM landed""")
        con.execute(f"DROP VIEW {table}")
        con.execute(f"ALTER TABLE {table}_all RENAME TO {table}")
        con.unregister("landed")
    expected = con.execute(f"SELECT {', '.join(FIGURES)} FROM ({CUSTOMER_LIFETIME_VALUE_SQL})").df()
    assert_same_rows(figures(refresh), expected)


def made_up(spark, *files):
    return spark.createDataFrame([(path, path.rsplit(".")[-1], text, dt.datetime(2025, 1, day)) for path, text, day in files],
                                 "path string, format string, content string, modified_at timestamp_ntz")


def test_later_records_replace_earlier_ones_once(spark, refresh):
    sale = "id,customer_id,vehicle_id,sale_date,sale_price,payment_method\n"
    files = made_up(spark, ("landing/sales/b.csv", sale + "900,7000001,1,1/2/2024,10,Cash\n900,7000001,1,1/2/2024, 20 ,Cash\nx,7000001,1,,5,\n", 1),
                    ("landing/customers/a.jsonl", '{"ID": " 7000001 ", "First_Name": "made up"}\nbroken', 2),
                    ("landing/sales/a.csv", sale + "901,7000001,1,1/2/2024,1,Cash\n", 2), ("landing/sales/0.csv", sale + "901,7000001,1,,4,\n", 3))
    assert refresh.run(files)
    mine = lambda: [tuple(r) for r in figures(refresh).where("customer_id = 7000001").collect()]
    assert mine() == [(7000001, 24.0, 2, 12.0)]
    rejected = refresh.bronze.landed.read("quarantine").collect()
    assert sorted((r.path, r.line_number) for r in rejected) == [("landing/customers/a.jsonl", 2), ("landing/sales/b.csv", 4)]
    version = refresh.warehouse.versions("gold").newest()
    assert not refresh.run(files) and refresh.warehouse.versions("gold").newest() == version

    more = files.unionByName(made_up(spark, ("landing/sales/0b.json", json.dumps([{"id": 901, "customer_id": 7000001, "sale_price": 6}]), 1)))
    assert refresh.take(more)  # stopped before the marts were rebuilt
    assert mine() == [(7000001, 24.0, 2, 12.0)]
    assert refresh.run(more) and mine() == [(7000001, 26.0, 2, 13.0)]
    assert refresh.bronze.load_log.where("author = 'lakecraft'").count() == 12
    assert refresh.bronze.load_log.groupBy("load_id").count().where("count > 1").isEmpty()


def test_stop_while_writing_leaves_nothing(spark, refresh, monkeypatch):
    files = made_up(spark, ("landing/customers/a.jsonl", '{"id": 7000001}', 1))
    with monkeypatch.context() as stopped:
        stopped.setattr("lakecraft.sources.commits.rename", lambda *_: False)
        with pytest.raises(RuntimeError):
            refresh.run(files)
    assert refresh.bronze.landed.numbers() == []
    assert refresh.run(files) and figures(refresh).where("customer_id = 7000001").count() == 1
