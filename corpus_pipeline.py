"""Preparing the documents of one folder for training, stage by stage.

Each stage takes the documents that its predecessor kept and returns those it
keeps; between stages they are written as Parquet and read again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.llm.decontaminate import benchmark_overlap
from lakecraft.llm.language_id import UNDETERMINED, train_language_model, with_language
from lakecraft.llm.mixing import mix_sources
from lakecraft.llm.near_duplicates import near_duplicate_groups
from lakecraft.llm.queries import TOXIC_SCORE, text_table
from lakecraft.llm.toxicity import train_toxicity_index, with_toxicity
from lakecraft.session import new_run_dir

# Texts whose language is less certain than this are rejected.
LANGUAGE_SCORE = 0.5
VERDICT = "_stage_verdict"
ROW = "_stage_row"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a recognised language; texts without a letter and
    texts whose language stays unclear go."""
    judged = with_language(docs, train_language_model(docs), into=VERDICT)
    clear = (F.col(VERDICT)["lang"] != UNDETERMINED) & (F.col(VERDICT)["score"] >= LANGUAGE_SCORE)
    return judged.where(clear).drop(VERDICT)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    index = train_toxicity_index(docs, text_table(spark, sf_dir, "labels"))
    return with_toxicity(docs, index, into=VERDICT).where(F.col(VERDICT)["score"] < TOXIC_SCORE).drop(VERDICT)


def _with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that only rows with equal id and text share; it sorts by id, rows without one last."""
    number = F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("~"))
    return docs.withColumn(ROW, F.concat_ws(":", number, F.hex(F.xxhash64("text"))))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the
    smallest id; one without an id only if none of the group has one.  Of rows that repeat
    id and text, one stays; different texts that share an id are documents of their own."""
    rows = _with_row(docs)
    kept = near_duplicate_groups(rows, key=ROW).where(F.col(ROW) == F.col("component_id")).select(ROW).distinct()
    return rows.join(kept, ROW, "left_semi").dropDuplicates([ROW]).drop(ROW)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    judged = benchmark_overlap(docs, text_table(spark, sf_dir, "benchmark"), into=VERDICT)
    return judged.where(F.col(VERDICT)["n_hit"] == 0).drop(VERDICT)


def target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: every document as often as its source's target asks,
    numbered by ``copy_no`` (a column of that name is replaced); documents that
    are not taken are left out.  Rows that repeat id and text share their copies."""
    rows = _with_row(docs.drop("copy_no"))
    taken = mix_sources(rows, key=ROW).groupBy(ROW).agg(F.sum("copies").alias("copies")).where("copies > 0")
    numbered = taken.select(ROW, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy_no"))
    return rows.dropDuplicates([ROW]).join(numbered, ROW).drop(ROW)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("benchmark", no_benchmark_text),
    ("mix", target_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is stored in a
    new folder under the shared checkpoint folder."""
    root, docs = new_run_dir(spark, "corpus"), text_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(root, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
