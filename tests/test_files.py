"""Direct landing-file readers on small made-up files."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from lakecraft.sources import files


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_jsonl_and_bronze_stamps(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    # Made-up landing files with a quoted comma, an empty field and a broken JSON line.
    _write(folder, "a.csv", 'id,first_name,city\r\n1,"Ann, Jr",Oslo\r\n2,Bo,\r\n')
    _write(folder, "b.jsonl", '{"id": 1, "Alerts": [{"code": "X"}]}\n{"id": 2, "Alerts": []\n')
    csv = files.read_csv(spark, os.path.join(folder, "*.csv"), "id long, first_name string, city string")
    rows = sorted((r.id, r.first_name, r.city) for r in csv.collect())
    assert rows == [(1, "Ann, Jr", "Oslo"), (2, "Bo", None)]
    jl = files.read_jsonl(spark, os.path.join(folder, "*.jsonl"), "id long, Alerts string")
    good = [(r.id, r.Alerts) for r in jl.collect() if r._corrupt_record is None]
    broken = [r._corrupt_record for r in jl.collect() if r._corrupt_record is not None]
    assert good == [(1, '[{"code": "X"}]')] and broken == ['{"id": 2, "Alerts": []']
    stamped = files.to_bronze(csv, dt.datetime(2024, 1, 1), 7).collect()
    assert len({r._row_id for r in stamped}) == 2
    assert all(r._load_id == 7 and r._source_file.endswith("a.csv") for r in stamped)


def test_json_array_to_jsonl(spark):
    folder = tempfile.mkdtemp(prefix="arrays-", dir="/tmp")
    # Made-up JSON files: an array with non-ASCII text, an object and a cut-off array.
    _write(folder, "ok.json", '[{"id": 1, "city": "Ørsta"}, {"id": 2, "n": null}]')
    _write(folder, "obj.json", '{"id": 3}')
    _write(folder, "cut.json", '[{"id": 4}, {"id"')
    out = tempfile.mkdtemp(prefix="jsonl-", dir="/tmp")
    skipped = sorted(os.path.basename(r.path) for r in files.json_array_to_jsonl(
        spark, os.path.join(folder, "*.json"), os.path.join(out, "lines")).collect())
    assert skipped == ["cut.json", "obj.json"]
    (source,) = [d for d in os.listdir(os.path.join(out, "lines")) if d.startswith("source=ok.json-")]
    part = os.path.join(out, "lines", source)
    text = "".join(open(os.path.join(part, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(part)) if f.startswith("part-"))
    assert [json.loads(line) for line in text.splitlines()] == [{"id": 1, "city": "Ørsta"}, {"id": 2, "n": None}]
    assert "Ørsta" in text


def test_raw_tables_may_be_plain_folders(spark):
    from lakecraft.sources.tables import Bronze
    folder = tempfile.mkdtemp(prefix="raw-", dir="/tmp")
    spark.createDataFrame([(1,)], "id long").write.parquet(os.path.join(folder, "vehicles"))
    spark.createDataFrame([(2,)], "id long").write.parquet(os.path.join(folder, "customers.parquet"))
    bronze = Bronze(spark, folder)
    assert bronze.vehicles.first().id == 1 and bronze.customers.first().id == 2
