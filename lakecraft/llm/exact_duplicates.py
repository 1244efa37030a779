"""Documents that hold the same text, found by composable fingerprints.

A text is read as the digits of a polynomial, taken at two points modulo a
prime.  The fingerprint of ``a + b`` follows from those of ``a`` and ``b`` and
the length of ``b``, so long texts are cut into pieces that different tasks
hash at once.  Texts with equal fingerprints are then compared piece by piece:
the smallest and the largest piece at each place must be the same.  Every task
keeps only these two per place, so the copies of a text never meet in one task.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecraft.llm.storage import durable
from lakecraft.operators.joins import broadcast_if, is_small

PRIME = 2**31 - 1
POINTS = (48271, 1583458089)
PIECE_BYTES = 1 << 18
# Rows of one group are dealt to this many tasks by their key.
SALTS = 64
GROUP = ["fingerprint", "n_bytes", "variant"]


def one_spaced(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


@cache
def _powers(point: int) -> np.ndarray:
    """Powers of ``point`` for a whole piece, highest first."""
    powers, known = np.ones(PIECE_BYTES, np.uint64), 1
    while known < PIECE_BYTES:
        powers[known:2 * known] = powers[:known] * np.uint64(pow(point, known, PRIME)) % np.uint64(PRIME)
        known *= 2
    return powers[::-1].copy()


def piece_value(piece: bytes | pa.Buffer, after: int, point: int) -> int:
    """What a piece followed by ``after`` further bytes adds to a text's value at ``point``."""
    digits = np.frombuffer(piece, np.uint8).astype(np.uint64)
    return int(digits @ _powers(point)[PIECE_BYTES - len(digits):]) % PRIME * pow(point, after, PRIME) % PRIME


@F.arrow_udf(StructType().add("a", "long").add("b", "long"))
def piece_values(pieces: pa.Array, after: pa.Array) -> pa.Array:
    found = [[piece_value(piece.as_buffer(), behind, point) for piece, behind in zip(pieces, after.to_pylist())]
             for point in POINTS]
    return pa.StructArray.from_arrays([pa.array(values, pa.int64()) for values in found], ["a", "b"])


def _joined(a: Column, b: Column) -> Column:
    return (a % PRIME) * 2**31 + b % PRIME


def _pieces() -> Column:
    """Places and pieces of the binary column ``content``; an empty text is one empty piece."""
    places = F.sequence(F.lit(0), F.floor(F.greatest(F.col("n_bytes") - 1, F.lit(0)) / PIECE_BYTES).cast("int"))
    return F.explode(F.transform(places, lambda at: F.struct(
        at.alias("at"), F.substring("content", at * PIECE_BYTES + 1, F.lit(PIECE_BYTES)).alias("piece"))))


def with_fingerprint(texts: DataFrame) -> DataFrame:
    """``texts`` (binary ``content``, its ``n_bytes``, ``long`` and others) with ``fingerprint``.

    ``long`` texts are hashed piece by piece in tasks of their own; all others have one piece.
    """
    one = ~F.col("long")
    short = texts.where(one).withColumn("values", piece_values("content", F.lit(0)))
    # Long texts that share a checksum share a fingerprint; the comparison tells them apart if they differ.
    long = texts.where(~one).withColumn("checksum", F.xxhash64("content"))
    pieces = long.select("checksum", "n_bytes", _pieces().alias("p")).select("checksum", "n_bytes", "p.*").repartition("checksum", "at")
    after = F.greatest(F.col("n_bytes") - (F.col("at") + 1) * PIECE_BYTES, F.lit(0))
    hashed = pieces.withColumn("values", piece_values("piece", after)).groupBy("checksum", "n_bytes", "at").agg(
        F.max("values").alias("values")).groupBy("checksum", "n_bytes").agg(
        _joined(F.sum("values.a"), F.sum("values.b")).alias("fingerprint"))
    return short.withColumn("fingerprint", _joined(F.col("values.a"), F.col("values.b"))).drop("values", "long").unionByName(
        long.join(hashed, ["checksum", "n_bytes"]).drop("checksum", "long"))


def differing_groups(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Those of the ``repeated`` fingerprints that belong to more than one text."""
    same = texts.join(broadcast_if(repeated, is_small(repeated)), ["fingerprint", "n_bytes"], "left_semi")
    pieces = same.select("fingerprint", "n_bytes", _pieces().alias("p"))
    return pieces.groupBy("fingerprint", "n_bytes", "p.at").agg(
        F.min("p.piece").alias("first"), F.max("p.piece").alias("last")).where("first <> last").select(
        "fingerprint", "n_bytes").distinct()


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", fingerprinted=with_fingerprint,
                 **carried: Column) -> DataFrame:
    """Which rows of ``docs`` hold the same text, but for the amount of white space.

    Returns one row per row: ``key``, the ``carried`` columns, ``fingerprint``,
    ``n_bytes``, ``keep_id`` (smallest key with this text), ``group_size`` and
    ``kept``, true for exactly one row of each text.  Null and empty texts are
    equal.  Rows that repeat a key count as rows of their own, and one of them
    stays; rows without a key only stay if no row with one has their text.
    Texts of any length are compared whole; an empty table gives no rows.
    """
    # The length as stored bounds that of the content and is known without reading the text through.
    stored = F.coalesce(F.octet_length(text), F.lit(0))
    read = docs.select(F.col(key).alias("key"), (stored > PIECE_BYTES).alias("long"), one_spaced(F.col(text)).cast("binary").alias("content"),
                       F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in carried.items()]).alias("carried"))
    texts = fingerprinted(read.withColumn("n_bytes", F.octet_length("content").cast("long")))
    columns = ["key", "carried", "fingerprint", "n_bytes"]
    rows = durable(texts.select(*columns, F.lit(None).cast("binary").alias("variant")))
    repeated = durable(rows.groupBy("fingerprint", "n_bytes").count().where("count > 1").drop("count"))
    differing = durable(differing_groups(texts, repeated))
    if not differing.isEmpty():  # different texts that share a fingerprint are told apart by their content
        mixed = texts.join(differing.withColumn("mixed", F.lit(True)), ["fingerprint", "n_bytes"], "left")
        rows = durable(mixed.select(*columns, F.when(F.col("mixed"), F.col("content")).alias("variant")))

    rows = rows.withColumn("variant", F.coalesce("variant", F.lit(b""))).withColumn(
        "salt", F.pmod(F.xxhash64("key"), F.lit(SALTS)))
    parts = rows.groupBy(*GROUP, "salt").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = parts.groupBy(*GROUP).agg(F.min("first").alias("keep_id"), F.sum("n").alias("group_size"))
    labels = parts.select(*GROUP, "salt").join(whole, GROUP)
    # The rows of the smallest key share a salt; the first of them stays.
    turn = F.row_number().over(Window.partitionBy(*GROUP, "salt").orderBy(F.col("key").asc_nulls_last()))
    return rows.join(labels, [*GROUP, "salt"]).withColumn("turn", turn).select(
        F.col("key").alias(key), *[F.col("carried")[n].alias(n) for n in carried], "fingerprint", "n_bytes", "keep_id",
        "group_size", (F.col("key").eqNullSafe(F.col("keep_id")) & (F.col("turn") == 1)).alias("kept"))
