"""Near-duplicate documents by an LSH forest, confirmed on full shingle sets.

Texts are compared by their sets of five-word shingles.  The steps:

1. One pass over the texts computes a MinHash signature of 64 values per
   document.  Documents with the same words collapse into one *class*, so
   thousands of copies cost no more than one.
2. The forest sorts the classes in 16 orders.  Order ``t`` reads the signature
   from value ``4 t`` on, so classes with a long common prefix lie next to
   each other.  A *region* is a stretch that agrees in the first four values; a
   crowded one is read in blocks of its sorted order, that is, at whatever
   greater depth keeps the closest neighbours together.  Signatures that
   agree well enough put their classes into one *family*.  A pair at
   85 percent is missed in all 16 orders about once in 135,000 cases, one at
   80 percent about once in 4,600.
3. Within a family, texts are linked by the exact similarity of their sets.
   Only sets that share one of their rarest shingles can be similar enough, so
   heavily edited copies find no candidates instead of meeting all others.  A
   family too large for one task is dealt out as pairs of blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lakecraft.llm.components import connected_components
from lakecraft.llm.storage import durable
from lakecraft.llm.words import spaced_words

SHINGLE_WORDS = 5
TREES, DEPTH = 16, 4
VALUES = TREES * DEPTH
# Classes of a region that are compared at once, and how many of them the next block sees again.
REGION_BLOCK, REGION_OVERLAP = 2048, 256
# Signature values that must agree: five standard deviations below what sets at the threshold show.
DEVIATIONS = 5
# Texts of a family that one task links.
FAMILY_BLOCK = 10_000

_SEEDS = np.random.default_rng(11)
_PLACES = _SEEDS.integers(1, 2 ** 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_ORDERS = _SEEDS.integers(1, 2 ** 32, VALUES, np.uint32) | np.uint32(1)
_REGION = _SEEDS.integers(1, 2 ** 63, DEPTH, np.uint64) | np.uint64(1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingle_set(words: list[bytes]) -> np.ndarray:
    """Distinct hashed shingles; a shorter text is one shingle as a whole."""
    if not words:
        return np.zeros(0, np.uint64)
    h = _mix(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
    width = max(1, len(h) - SHINGLE_WORDS + 1)
    total = np.zeros(width, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(h))):
        total += h[k:k + width] * _PLACES[k]
    return np.unique(_mix(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of the 64 hash orders."""
    h, lowest = (shingles >> np.uint64(32)).astype(np.uint32), np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(h), 4096):
        lowest = np.minimum(lowest, (h[start:start + 4096, None] * _ORDERS).min(axis=0))
    return lowest


def text_class(words: list[bytes]) -> bytes:
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


def sketch(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``key``, ``n_shingles``, ``class`` and ``signature`` of each document;
    the last two are null for texts without words."""
    def run(batches):
        for batch in batches:
            rows = []
            for name, content in zip(batch["key"], batch["content"]):
                words = spaced_words(content)
                found = shingle_set(words)
                rows.append((name, len(found), text_class(words), signature(found).tobytes()) if words
                            else (name, 0, None, None))
            yield pd.DataFrame(rows, columns=["key", "n_shingles", "class", "signature"]).astype({"key": batch["key"].dtype})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("content")).mapInPandas(
        run, f"key {kind}, n_shingles long, class binary, signature binary")


def _runs(batches: Iterator[pd.DataFrame], by: str, most: int | None = None, overlap: int = 0) -> Iterator[pd.DataFrame]:
    """Stretches of equal ``by`` in sorted batches; one longer than ``most`` comes in overlapping blocks."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = rows[by].to_numpy()
        starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, int)
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a > 1:
                yield rows.iloc[a:b]
        rest = rows.iloc[starts[-1]:] if len(starts) else None
        while most and rest is not None and len(rest) > most:
            yield rest.iloc[:most]
            rest = rest.iloc[most - overlap:]
    if rest is not None and len(rest) > 1:
        yield rest


def forest_links(classes: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join classes with similar signatures into families."""
    agree = math.floor(VALUES * threshold - DEVIATIONS * math.sqrt(VALUES * threshold * (1 - threshold)))

    def plant(batches):
        for batch in batches:
            if not len(batch):
                continue
            values = np.frombuffer(b"".join(batch["signature"]), np.uint32).reshape(-1, VALUES)
            low = values.astype(np.uint8)
            for tree in range(TREES):
                first = values[:, tree * DEPTH:(tree + 1) * DEPTH].astype(np.uint64)
                region = _mix((first * _REGION).sum(axis=1, dtype=np.uint64) + np.uint64(tree))
                turned = np.roll(low, -tree * DEPTH, axis=1)
                yield pd.DataFrame({"region": region.view(np.int64), "values": [row.tobytes() for row in turned],
                                    "class": batch["class"]})

    def neighbours(batches):
        for run in _runs(batches, "region", REGION_BLOCK, REGION_OVERLAP):
            values = np.frombuffer(b"".join(run["values"]), np.uint8).reshape(-1, VALUES)
            names, unseen, links = run["class"].to_numpy(), np.arange(len(run)), []
            while len(unseen) > 1:
                root, unseen = unseen[0], unseen[1:]
                reached = [root]
                while reached and len(unseen):
                    near = (values[unseen] == values[reached.pop()]).sum(axis=1) >= agree
                    links += [(names[root], names[i]) for i in unseen[near]]
                    reached += list(unseen[near])
                    unseen = unseen[~near]
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    rows = classes.select("class", "signature").mapInPandas(plant, "region long, values binary, class binary")
    return rows.repartition("region").sortWithinPartitions("region", "values", "class").mapInPandas(
        neighbours, "a binary, b binary")


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity is at least ``percent``,
    directly or through others, as (first of the component, member)."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(counts), np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    tokens = rarity[tokens]
    order = np.lexsort((tokens, owner))
    tokens, ends = tokens[order], np.cumsum(sizes)
    starts = ends - sizes
    # A similar set shares at least ceil(percent * size) shingles, hence one of the rarest that are left over.
    prefix = sizes - (sizes * percent + 99) // 100 + 1
    place = np.arange(len(tokens)) - np.repeat(starts, sizes)
    leading = place < np.repeat(prefix, sizes)
    by_token = np.lexsort((owner[leading], tokens[leading]))
    posted, posts = tokens[leading][by_token], owner[leading][by_token]

    unseen, marked, links = np.ones(len(sets), bool), np.zeros(len(counts), bool), []
    for root in range(len(sets)):
        if not unseen[root]:
            continue
        unseen[root] = False
        reached = [root]
        while reached:
            x = reached.pop()
            own = tokens[starts[x]:ends[x]]
            low = np.searchsorted(posted, own[:prefix[x]])
            high = np.searchsorted(posted, own[:prefix[x]], side="right")
            near = np.unique(np.concatenate([posts[a:b] for a, b in zip(low, high)]))
            marked[own] = True
            for y in near[unseen[near]]:
                shared = int(np.count_nonzero(marked[tokens[starts[y]:ends[y]]]))
                if 100 * shared >= percent * (sizes[x] + sizes[y] - shared):
                    links.append((root, int(y)))
                    reached.append(y)
                    unseen[y] = False
            marked[own] = False
    return links


def confirmed_links(docs: DataFrame, families: DataFrame, text: str, key: str, percent: int) -> DataFrame:
    """Links (a, b) between classes of one family whose shingle sets are similar.

    ``families`` has ``key``, one document of each class, and ``family``."""
    blocks = F.ceil(F.col("members") / FAMILY_BLOCK).cast("int")
    sized = families.join(families.groupBy("family").agg(F.count(F.lit(1)).alias("members")), "family")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    dealt = sized.withColumn("blocks", blocks).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))

    def link(batches):
        for run in _runs(batches, "unit"):
            texts = {text_class(words): words for words in map(spaced_words, run["content"]) if words}
            names = sorted(texts)
            if len(names) > 1:
                links = similar_sets([shingle_set(texts[n]) for n in names], percent)
                yield pd.DataFrame({"a": [names[a] for a, _ in links], "b": [names[b] for _, b in links]})

    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("content"))
    return texts.join(dealt, "key").select("unit", "content").repartition("unit").sortWithinPartitions("unit").mapInPandas(
        link, "a binary, b binary")


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 80) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``percent``.

    Returns one row per row of ``docs``: ``key``, ``n_shingles`` and
    ``component_id``, the smallest key that can be reached over links.  Texts
    that are null or have no words are linked with nothing, nor are documents
    without a key.  Rows that repeat a key are compared by their own texts.
    """
    sketches = durable(sketch(docs, text, key))
    classes = sketches.where("class IS NOT NULL AND key IS NOT NULL").groupBy("class").agg(
        F.min("key").alias("key"), F.first("signature").alias("signature"))
    classes = durable(classes)
    families = connected_components(forest_links(classes, percent / 100))
    members = classes.join(families, classes["class"] == families["id"]).select("key", F.col("component").alias("family"))
    groups = connected_components(confirmed_links(docs, members, text, key, percent))
    labels = classes.select("class", F.col("key").alias("first")).join(
        groups.withColumnRenamed("id", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = labels.join(smallest, "component").select("class", "component_id")
    return sketches.join(labels, "class", "left").select(
        F.col("key").alias(key), "n_shingles",
        F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id"))
