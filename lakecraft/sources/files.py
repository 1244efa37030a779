"""Landing files read straight from storage (any Hadoop path or glob).

These are the entry points for deployments where extracts land as files on
shared storage rather than as rows of a ``raw_files`` table.  Spark's own
CSV and JSON readers do the parsing in parallel across files and splits;
``to_bronze`` stamps the ingestion metadata every bronze table carries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecraft.sources.landing import json_elements, output_name

CORRUPT = "_corrupt_record"


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Headed CSV files (double-quote quoting); types inferred when no schema is given.

    With a schema, malformed rows keep their text in ``_corrupt_record``.
    Empty fields read as NULL.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    schema = _with_corrupt(spark, schema)
    return reader.option("columnNameOfCorruptRecord", CORRUPT).schema(schema).csv(path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """One JSON object per line; field-name case is kept and a nested value
    declared as string keeps its JSON text.  Unparseable lines keep their
    text in ``_corrupt_record``."""
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    if schema is not None:
        reader = reader.schema(_with_corrupt(spark, schema))
    return reader.json(path)


def _with_corrupt(spark: SparkSession, schema: StructType | str) -> StructType:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema) if hasattr(StructType, "fromDDL") else \
            spark.createDataFrame([], schema).schema
    if CORRUPT not in schema.fieldNames():
        schema = schema.add(CORRUPT, "string")
    return schema


def json_array_to_jsonl(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Rewrite files holding one top-level JSON array as JSON-lines text.

    Each file is read whole (one task per file); files that are not arrays
    (objects, cut-off or empty text) are skipped and returned.  Output goes
    to ``dst/source=<file name>-<hash of path>/``, one element per line in array order,
    non-ASCII kept as is.
    """
    files = (spark.read.option("wholetext", True).text(src)
             .select(F.col("_metadata.file_path").alias("path"), json_elements(F.col("value")).alias("elements")))
    lines = (files.select("path", F.posexplode("elements").alias("position", "e"))
             .select(output_name(F.col("path")).alias("source"), "position",
                     F.to_json("e").alias("value")))
    (lines.repartition("source").sortWithinPartitions("source", "position")
          .select("source", "value").write.partitionBy("source").text(dst))
    return files.where("elements IS NULL").select("path")


def to_bronze(df: DataFrame, loaded_at: dt.datetime, load_id: int) -> DataFrame:
    """Add a unique row id, the load and its time, and the source file path;
    the data columns are left untouched."""
    return df.select("*",
                     F.expr("uuid()").alias("_row_id"),
                     F.lit(load_id).cast("bigint").alias("_load_id"),
                     F.lit(loaded_at).cast("timestamp_ntz").alias("_loaded_at"),
                     F.col("_metadata.file_path").alias("_source_file"))
