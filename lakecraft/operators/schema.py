"""Schema evolution between a stored table and an incoming batch.

New columns flow through (earlier rows read them as NULL), dropped columns
stay and are NULL for the new rows, and a column whose type changed keeps
the stored type, with incoming values cast where they parse.  Every
difference is reported, so type changes are never silent.  Only the two
schemas are compared on the driver; no data is scanned for the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHANGES_SCHEMA = "column_name string, change string, stored_type string, incoming_type string"


def schema_changes(stored: StructType, incoming: StructType) -> list[tuple]:
    """(column, 'added' | 'dropped' | 'type_changed', stored type, incoming type); names case-insensitive."""
    old = {f.name.lower(): f for f in stored.fields}
    new = {f.name.lower(): f for f in incoming.fields}
    out = []
    for key, f in new.items():
        if key not in old:
            out.append((f.name, "added", None, f.dataType.simpleString()))
        elif old[key].dataType != f.dataType:
            out.append((old[key].name, "type_changed", old[key].dataType.simpleString(),
                        f.dataType.simpleString()))
    for key, f in old.items():
        if key not in new:
            out.append((f.name, "dropped", f.dataType.simpleString(), None))
    return out


def backfill(stored: DataFrame, source: DataFrame, key: str, column: str) -> DataFrame:
    """``stored`` with ``column`` as ``source`` now holds it for each row's ``key``.

    ``source`` has one row per key.  Rows whose key it lacks, or that have no
    key, get NULL; filling again changes nothing.
    """
    return stored.drop(column).join(source.select(key, column), key, "left")


def evolve(stored: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Union ``stored`` and ``incoming`` under the union of their columns, and report changes."""
    old = {f.name.lower(): f for f in stored.schema.fields}
    aligned = incoming.select(*[
        (F.col(f.name).try_cast(old[f.name.lower()].dataType) if f.name.lower() in old
         and old[f.name.lower()].dataType != f.dataType else F.col(f.name))
        .alias(old[f.name.lower()].name if f.name.lower() in old else f.name)
        for f in incoming.schema.fields])
    merged = stored.unionByName(aligned, allowMissingColumns=True)
    spark: SparkSession = stored.sparkSession
    report = spark.createDataFrame(schema_changes(stored.schema, incoming.schema), CHANGES_SCHEMA)
    return merged, report
