"""The corpus pipeline on small tables; all texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in "r st nd l m".split()]
TABLES = {"documents": "doc_id long, text string, lang string, source string, n_chars long, copy_no int",
          "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}


def made_up(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def store(spark, folder, **rows) -> str:
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_one_text_of_each_group_stays(spark):
    rows = [(1, made_up(1)), (1, made_up(1)), (1, made_up(2)), (12, made_up(1)), (7, made_up(2)), (None, made_up(3)), (None, made_up(3)),
            (None, made_up(1)), (30, None), (31, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert Counter(kept) == Counter([(1, made_up(1)), (1, made_up(2)), (None, made_up(3)), (30, None), (31, "")])


def test_mix_can_be_mixed_again(spark):
    rows = [(i, made_up(i), "ab"[i % 2]) for i in range(20)] + [(None, made_up(50), "a"), (3, made_up(3), "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.target_mix(spark, docs, "")
    words = Counter(r.source for r in mixed.collect())
    assert abs(words["a"] * 2 - words["b"]) <= 3 and abs(sum(words.values()) - len(rows)) <= 2
    again = corpus_pipeline.target_mix(spark, mixed, "")
    assert again.columns == mixed.columns and abs(again.count() - mixed.count()) <= 2


def test_stages_in_turn(spark, tmp_path):
    item, rows = made_up(900, 15), [(i, made_up(i), "en", "ab"[i % 2], None, 1) for i in range(40)]
    rows += [(40, made_up(0), "en", "a", None, 1), (41, made_up(41) + " " + item, "en", "b", None, 1), (42, None, None, None, None, None),
             (43, "12 34", "en", "a", None, 1), (44, made_up(44), None, None, None, None)]
    labels = [(i, 1, 0) for i in range(20)]
    folder = store(spark, tmp_path / "some", documents=rows, labels=labels, benchmark=[(1, item)])
    found = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert found <= {*range(40), 44} and len(found) >= 25


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, store(spark, tmp_path / "none")).count() == 0
