"""Schema evolution on made-up batches."""

from __future__ import annotations

from lakecraft.operators.schema import evolve


def test_added_dropped_and_retyped_columns(spark):
    stored = spark.createDataFrame([(1, "a", 10)], "id long, name string, score int")
    incoming = spark.createDataFrame([(2, "12", "x"), (3, "oops", "y")], "ID long, score string, tier string")
    merged, report = evolve(stored, incoming)
    assert merged.columns == ["id", "name", "score", "tier"]
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a", 10, None), (2, None, 12, "x"),
                                                          (3, None, None, "y")]
    assert sorted(tuple(r) for r in report.collect()) == [
        ("name", "dropped", "string", None), ("score", "type_changed", "int", "string"),
        ("tier", "added", None, "string")]
