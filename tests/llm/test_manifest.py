"""Hash trees against a plain recursive version."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lakecraft.llm.manifest import hash_tree, path_digest, record_digest, recomputed_root


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of the tree and the (left, right) siblings on the way up from each node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[k:k + 8] for k in range(0, len(nodes), 8)]
    top, above = plain_tree([digest("".join(run)) for run in runs])
    return top, [[("".join(run[:k]), "".join(run[k + 1:])), *above[j]] for j, run in enumerate(runs) for k in range(len(run))]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1, "": 8}, {"en": 600, "de": 64, "é": 65, "z": 2, None: 3}])
def test_trees_match_a_recursive_version(spark, sizes):
    parts = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    rows = [(i, part) for part in sizes for i in range(sizes[part], 0, -1)]
    docs = spark.createDataFrame(rows, "path long, low string").repartition(5)  # names that the operator uses itself
    tree = hash_tree(docs.withColumn("digest", record_digest(F.col("path"), F.col("low"))).withColumnsRenamed(
        {"path": "doc_id", "low": "bucket"}), "bucket", "doc_id")
    got = {(r.doc_id, r.bucket): r for r in tree.withColumn("folded", recomputed_root(F.col("digest"), F.col("path"))).withColumn(
        "proof", path_digest(F.col("path"))).collect()}
    assert len(got) == len(rows)
    leaf = lambda i, part: digest(f"{len(str(i))}:{i}" + ("-" if part is None else f"{len(part.encode())}:{part}"))
    trees = {part: plain_tree([leaf(i, part) for i in range(1, sizes[part] + 1)]) for part in parts}
    root, upper = plain_tree([trees[part][0] for part in parts])
    for part, above in zip(parts, upper):
        for i, path in enumerate(trees[part][1], 1):
            row = got[i, part]
            assert (row.digest, row.subroot, row.root, row.folded) == (leaf(i, part), trees[part][0], root, root)
            assert row.proof == digest("".join(a + b for a, b in path + above))


def test_changed_records_and_repeated_or_missing_keys(spark):
    rows = [(1, "A"), (1, "A"), (None, "b"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("lang", F.lit(None).cast("string"))
    tree = hash_tree(docs.withColumn("digest", record_digest(F.col("id"), F.col("text"))), "lang", "id")
    other = record_digest(F.col("id"), F.lower("text"))
    found = tree.select("text", (recomputed_root(other, F.col("path")) == F.col("root")).alias("same")).collect()
    assert sorted((r.text or "", r.same) for r in found) == [("", True), ("", True), ("A", False), ("A", False), ("b", True)]
    assert hash_tree(tree.limit(0).select("id", "lang", "digest"), "lang", "id").collect() == []
