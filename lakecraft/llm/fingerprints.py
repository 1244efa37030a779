"""Order-sensitive document fingerprints (Order MinHash).

The k-mers of a text are its runs of three words.  A k-mer that occurs again
is told apart by its occurrence number.  For each entry of the fingerprint two
hash orders pick one smallest k-mer each; the pair is hashed in the order in
which its members stand in the text.  Two texts therefore agree in an entry
only if they share both k-mers in the same order, which follows edit distance
and not just shared vocabulary.

Everything is built from Spark's own functions: arrays number the
occurrences, then one aggregation takes all minima at once.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRIES = 32
_masks = random.Random(23)
# One hash order is the hash combined with a fixed mask by exclusive or.
MASKS = [_masks.getrandbits(63) for _ in range(2 * ENTRIES)]


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the ``fingerprint`` of each text, 32 numbers of eight hex digits.

    ``keys`` must identify the rows; if the rows are already partitioned by
    some of them, nothing is shuffled.  A null or blank text has the
    fingerprint of the empty text.
    """
    names, keys = keys, [f"key{i}" for i in range(len(keys))]
    texts = texts.select(*[F.col(name).alias(key) for name, key in zip(names, keys)], F.col(text).alias("text"))
    words = F.split(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")), " ")
    with_words = texts.select(*keys, words.alias("words"))
    w = F.col("words")
    kmers = F.sort_array(F.transform(w, lambda word, i: F.shiftleft(
        F.hash(word, F.get(w, i + 1), F.get(w, i + 2)).cast("long").bitwiseAND(F.lit(0xFFFFFFFF)), 31).bitwiseOR(i.cast("long"))))
    # Equal k-mers are neighbours in the sorted array: each is numbered from the start of its run.
    kmer, n, starts = F.col("kmers"), F.size("kmers"), F.col("starts")
    runs = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (
        F.shiftright(F.get(kmer, i), 31) != F.shiftright(F.get(kmer, i - 1), 31)))
    occurrence = F.when(F.size(starts) == n, F.array_repeat(F.lit(0), n)).otherwise(F.flatten(F.transform(
        starts, lambda start, k: F.sequence(F.lit(0), F.coalesce(F.get(starts, k + 1), n) - start - 1))))
    numbered = with_words.select(*keys, kmers.alias("kmers")).select(*keys, "kmers", runs.alias("starts")).select(
        *keys, F.inline(F.arrays_zip(kmer.alias("kmer"), occurrence.alias("occurrence")))).toDF(*keys, "kmer", "occurrence")
    hashed = numbered.select(*keys, F.xxhash64(F.shiftright("kmer", 31), "occurrence").alias("hash"),
                             F.col("kmer").bitwiseAND(F.lit(0x7FFFFFFF)).alias("place"))
    # The upper half of each hash orders the k-mers; the place rides along in the lower bits.
    smallest = hashed.groupBy(*keys).agg(*[
        F.min(F.shiftleft(F.shiftrightunsigned(F.col("hash").bitwiseXOR(F.lit(mask)), 32), 31).bitwiseOR(F.col("place"))).alias(f"m{j}")
        for j, mask in enumerate(MASKS)])

    def entry(a: Column, b: Column) -> Column:
        place = F.lit(0x7FFFFFFF)
        first = a.bitwiseAND(place) <= b.bitwiseAND(place)
        a, b = F.shiftright(a, 31), F.shiftright(b, 31)
        return F.when(first, F.hash(a, b, F.lit(0))).otherwise(F.hash(b, a, F.lit(1)))

    entries = [F.lpad(F.hex(entry(F.col(f"m{j}"), F.col(f"m{j + 1}")).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")
               for j in range(0, 2 * ENTRIES, 2)]
    return smallest.select(*[F.col(key).alias(name) for name, key in zip(names, keys)], F.concat(*entries).alias("fingerprint"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal entries of two fingerprints, 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = [(F.substring(a, 8 * j + 1, 8) == F.substring(b, 8 * j + 1, 8)).cast("int") for j in range(ENTRIES)]
    return sum(same[1:], same[0]) / ENTRIES
