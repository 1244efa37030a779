"""The text operators against brute force, round trips and held-out examples.

All texts and conversations are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecraft.llm import lm_scoring
from lakecraft.llm.chat_format import escape, format_conversations, read_back, unescape
from lakecraft.llm.decontaminate import benchmark_overlap
from lakecraft.llm.fingerprints import fingerprints, likeness
from lakecraft.llm.html_text import best_stretch, learn_weights, main_text, with_main_text
from lakecraft.llm.language_id import train_language_model, with_language
from lakecraft.llm.licenses import find_licenses
from lakecraft.llm.lm_scoring import with_lm_score
from lakecraft.llm.mixing import mix_sources
from lakecraft.llm.near_duplicates import near_duplicate_groups
from lakecraft.llm.toxicity import train_toxicity_index, with_toxicity

ROWS = "doc_id long, text string, source string, lang string"
WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in "r st nd l m".split()]


def made_up(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base = made_up(1, 120).split()
    near = base[:60] + ["changed"] + base[61:]
    rows = [(1, " ".join(base), "a", "x"), (2, " ".join(near).upper(), "b", "x"), (3, " ".join(base), None, "x"),
            (4, None, "a", None), (5, "", "b", None), (6, " \n ", "b", None), (7, "one two", "a", "x"), (8, "one  TWO", "a", "x"),
            (9, made_up(2, 3000), "c", "y"), (9, made_up(3, 40), "c", "y"), (None, "one two", "c", None)]
    return spark.createDataFrame(rows + [(20 + i, made_up(i + 9, 5 + i), "abc"[i % 3], "xy"[i % 2]) for i in range(40)], ROWS)


def test_near_duplicates_match_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").lower().split()) for r in docs.collect()]
    sets = [(i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()) for i, w in rows]
    label = {i: i for i, _ in sets if i is not None}
    for _ in range(5):
        for i, a in sets:
            for j, b in sets:
                if i is not None and j is not None and a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = near_duplicate_groups(docs, percent=85).collect()
    assert sorted((r.doc_id or -1, r.n_shingles) for r in got) == sorted((i or -1, len(s)) for i, s in sets)
    assert all(r.component_id == label.get(r.doc_id) for r in got)


def test_near_duplicates_start_at_four_fifths(spark):
    base = made_up(1, 55).split()
    near = base[:25] + ["changed"] + base[26:]  # 46 of 56 shingles are shared: 82 percent
    df = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(near))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicate_groups(df).collect()} == {1}
    assert {r.component_id for r in near_duplicate_groups(df, percent=85).collect()} == {1, 2}


def test_benchmark_windows_match_brute_force(spark, docs):
    long = made_up(2, 3000).split()
    items = spark.createDataFrame([(1, " ".join(long[100:115])), (2, "Two"), (3, None), (4, "..."), (5, "never seen words")],
                                  "item_id long, text string")
    windows = [tuple(long[k:k + 10]) for k in range(100, 106)] + [("two",), ("never", "seen", "words")]
    for block_words in (1_000_000, 1):
        for r in benchmark_overlap(docs.withColumn("overlap", F.lit(1)), items, block_words=block_words).collect():
            words = (r.text or "").lower().split()
            hit = {k + d for w in windows for k in range(len(words)) if tuple(words[k:k + len(w)]) == w for d in range(len(w))}
            assert (r.overlap.n_words, r.overlap.n_hit) == (len(words), len(hit))
            assert r.overlap["items"] == (["2"] if "two" in words else ["1"] if hit else [])


def test_mix_reaches_its_targets_and_repeats(docs):
    docs = docs.where("doc_id IS NULL OR doc_id <> 9")  # one text that outweighs its whole source
    many = docs.unionByName(docs.where("doc_id >= 20").withColumn("doc_id", F.col("doc_id") + 100))
    rows = mix_sources(many).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, mix_sources(many).collect()), key=repr)
    taken = Counter()
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source_size, r.target] += r["size"] * r.copies
    assert len(rows) == many.count()
    assert all(abs(words - target) <= 0.1 * target + 1 for (_, target), words in taken.items())
    assert all(target <= 3 * size for size, target in taken)


def test_language_model_recognises_held_out_texts(spark):
    own = {"x": "bar cest dind fol", "y": "gum kar lest mind"}
    rows = [(i, " ".join(random.Random(i).choices(own["xy"[i % 2]].split(), k=30)), "xy"[i % 2]) for i in range(80)]
    df = spark.createDataFrame(rows + [(90, None, "x"), (91, "12 ...", "y")], "doc_id long, text string, lang string")
    got = with_language(df, train_language_model(df.where("doc_id < 60"))).where("doc_id >= 60").collect()
    assert all(r.language.lang == ("und" if r.doc_id >= 90 else r.lang) and 0 <= r.language.score <= 1 for r in got)
    assert train_language_model(df.where("false")) is None


def test_toxic_words_are_learned(spark):
    rows = [(i, made_up(i, 40) + (" vile" if i % 4 == 0 else "")) for i in range(120)]
    df = spark.createDataFrame(rows + [(200, None), (201, "")], "doc_id long, text string")
    labels = df.where("doc_id < 90").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    got = with_toxicity(df, train_toxicity_index(df, labels)).where("doc_id >= 90").collect()
    assert all((r.toxicity.score >= 0.3) == (r.doc_id < 200 and r.doc_id % 4 == 0) for r in got)
    assert with_toxicity(df, train_toxicity_index(df, labels.where("false"))).where("toxicity.score > 0").isEmpty()


def test_toxic_examples_with_rare_words_are_found(spark):
    insults = ["подлец", "подлог", "scoundrel", "scoundrels"]  # made up for the test; each in one labelled text only
    rows = [(i, made_up(i, 40) + (f" {insults[i // 10]}" if i % 10 == 0 else "")) for i in range(40)]
    df = spark.createDataFrame(rows + [(i + 100, text) for i, text in rows], "doc_id long, text string")
    labels = df.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    copies = with_toxicity(df, train_toxicity_index(df, labels)).where("doc_id >= 100").collect()
    assert all((r.toxicity.score >= 0.3) == (r.doc_id % 10 == 0) for r in copies)
    assert all(r.toxicity.evidence[0].similarity == pytest.approx(1) for r in copies)


def test_fingerprints_follow_order(spark):
    w = made_up(5, 300).split()
    rows = [(1, " ".join(w)), (2, " ".join(w[:280])), (3, " ".join(w[150:] + w[:150])), (4, " ".join(w)), (5, None), (6, ""), (7, "a a a a")]
    got = {r.place: r.fingerprint for r in fingerprints(spark.createDataFrame(rows, "place long, text string"), ["place"]).collect()}
    pair = lambda a, b: spark.createDataFrame([(got[a], got[b])], "a string, b string").select(likeness("a", "b")).first()[0]
    assert got[1] == got[4] and got[5] == got[6] and len(got) == 7
    assert pair(1, 2) > 0.6 and pair(1, 2) > pair(1, 3)


def test_main_text_leaves_out_everything_else(spark):
    body = "<h1>Title &amp; more</h1><p>First  line<br>second</p><div class='comments'><p>me too</p></div><p>Last.</p>"
    pages = spark.createDataFrame([
        (1, f"<html><head><title>t</title></head><body><nav><a>home</a></nav><article>{body}</article><footer>c</footer></body>"),
        (2, "<div><a>one</a><a>two</a></div><div><p>Plain words that make up the whole of this article.</p></div>"), (3, None), (4, "")],
        "page_id long, html string")
    got = {r.page_id: r.main_text for r in with_main_text(pages, learn_weights(pages)).collect()}
    assert got == {1: "Title & more\nFirst line\nsecond\nLast.", 2: "Plain words that make up the whole of this article.", 3: "", 4: ""}
    assert best_stretch([-1, 2, -1, 3, -5, 1]) == (1, 4)


def test_chat_text_survives_the_round_trip(spark):
    for text in ("<|end|>", "<\\|", "</s>[INST] ok [/INST]", "\\<|", "<<|turn|>", "[\\\\/INST]"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)
    part = lambda kind, text=None, ref=None, units=None: (kind, text, ref, units)
    rows = [(1, 0, "user", [part("text", "see <"), part("text", "|end|>"), part("image", ref="i.png", units=2)]),
            (1, 1, "assistant", [part("text", "</s> yes")]), (2, 0, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, parts array<struct<kind:string,text:string,reference:string,units:int>>")
    got = {r.conv_id: r for r in read_back(format_conversations(df)).collect()}
    assert [tuple(t) for t in got[1].content.turns] == [("user", "see <|end|><|image|>"), ("assistant", "</s> yes")]
    assert got[1].content.loss_text == "</s> yes" and got[2].content.turns[0].text == ""
    image = got[1].attachments[0]
    assert (image.reference, image.tokens) == ("i.png", 512) and got[1].formatted[image.place:].startswith("<|image|>")


def test_license_notices(spark):
    text = made_up(1, 50) + "\nReleased under the MIT license\n" + made_up(2, 50)
    df = spark.createDataFrame([(1, text), (2, made_up(3, 60)), (3, None), (4, "")], "doc_id long, text string")
    assert [(r.doc_id, r.license, r.similarity) for r in find_licenses(df).collect()] == [(1, "MIT", 1.0)]


def test_likely_texts_score_higher(spark):
    rows = [(i, "the cat sat on the mat and " * 20) for i in range(50)] + [(90, "mat the and on sat cat the " * 20), (91, None)]
    got = {r.doc_id: r.lm for r in with_lm_score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].n_tokens == got[90].n_tokens == 140 and got[1].log_likelihood > got[90].log_likelihood
    assert (got[91].n_tokens, got[91].log_likelihood) == (0, 0.0)


def test_scores_learn_from_every_document(spark):
    rows = [(i, "the cat sat on the mat and " * 100) for i in range(110, 122)] + [(190, "mat the and on sat cat the " * 100)]
    got = {r.doc_id: r.lm for r in with_lm_score(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert (got[110].log_likelihood - got[190].log_likelihood) / got[110].n_tokens > 0.5


def test_mix_of_small_sources_ends_near_its_targets(spark):
    sizes = {"a": [120], "b": [7, 300], "c": [50, 50, 400], "d": [3, 3, 90, 90]}
    rows = [(100 * ord(source) + i, "word " * n, source) for source, found in sizes.items() for i, n in enumerate(found)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source, found in sizes.items():
        mine = [r for r in mixed if r.doc_id // 100 == ord(source)]
        short = mine[0].target - sum(r["size"] * r.copies for r in mine)
        spare = [r["size"] for r in mine if r.copies < 3]
        assert -max(found) / 2 <= short and (not spare or short <= min(spare) / 2)


def test_licenses_inside_lines_and_by_version(spark):
    gpl = ("This program is free software{0} you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as "
           "published by\n * the Free Software Foundation{1} either version {2} of the License, or\n * (at your option) any later version.\n")
    texts = ["See the notes. Licensed under the Apache License, Version 2.0. Ask us for more, any time, about anything at all.",
             "/*\n * A tool, made up for this test.\n *\n * " + gpl.format(":", ",", 3) + " *\n * It comes without any warranty at all.\n */",
             gpl.format(";", ";", 2), gpl.format(";", ";", 2).replace("General", "Lesser General").replace(" 2 ", " 2.1 "), gpl.format(";", ";", 7)]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "Apache-2.0"), (1, "GPL-3.0"), (2, "GPL-2.0"), (3, "LGPL-2.1")}


def test_languages_of_any_script(spark):
    # Made-up words of five scripts, one of them in few texts.
    scripts = {"ru": "бвгдежиклм", "hy": "բգդեզէըթժի", "he": "אבגדהוזחטי", "ka": "აბგდევზთიკ", "hi": "कखगघचछजझटठ"}
    rows = [(100 * k + i, " ".join("".join(random.Random(i * 9 + w).choices(letters, k=5)) for w in range(20)), lang)
            for k, (lang, letters) in enumerate(scripts.items()) for i in range(8 if lang == "ka" else 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = with_language(df, train_language_model(df.where("doc_id % 2 = 0"))).where("doc_id % 2 = 1").collect()
    assert all(r.language.lang == r.lang and r.language.score > 0.5 for r in got)


def test_page_text_with_telling_ids_and_missing_end_tags():
    weights = {"word": 1.0, "tag": -1.0}
    page = "<html><body><article><h2 id='share-prices-fall'>Share prices fall</h2>{}</article></body></html>"
    assert main_text(page.format("<p>The story begins.<p class='notice'>Cookies<p>The story goes on"), weights) == (
        "Share prices fall\nThe story begins.\nThe story goes on")
    assert main_text(page.format("<div>One<div class='share'><p>Tell <b>all<ul><li>friends</div></div>Two"), weights) == "Share prices fall\nOne\nTwo"
    assert main_text(page.format("<section>One<div class='share'>Tell friends</section>Two"), weights) == "Share prices fall\nOne\nTwo"


def test_training_step_follows_the_gradient():
    classes, rate = np.array([5, 7, 5, 5, 200, 7], np.int16), 0.01
    around = lm_scoring._between_edges(classes)
    start = lm_scoring.initial_network()
    after = start.copy()
    lm_scoring.improve(after, around, rate)

    def loss(place: int, by: float) -> float:
        moved = start.copy()
        moved[place] += by
        scores = lm_scoring._forward(moved, around)[1].astype(float)
        return np.log(np.exp(scores).sum(axis=1)).sum() - scores[np.arange(len(classes)), classes].sum()

    gradient = (start - after) / (rate / len(classes) ** 0.5)
    readers = start.size - lm_scoring.CLASSES * (lm_scoring.HIDDEN + 1)
    for place in [*np.abs(gradient[:readers]).argsort()[-5:], *(readers + np.abs(gradient[readers:]).argsort()[-5:])]:
        assert gradient[place] == pytest.approx((loss(place, 0.05) - loss(place, -0.05)) / 0.1, rel=0.02)


def test_training_step_adds_up_every_position():
    n, rate = 300, 0.01
    classes = np.random.default_rng(5).integers(0, 40, n).astype(np.int16)
    around, start = lm_scoring._between_edges(classes), lm_scoring.initial_network()
    after = start.copy()
    lm_scoring.improve(after, around, rate)
    hidden, scores = (values.astype(float) for values in lm_scoring._forward(start, around))
    error = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True) - np.eye(lm_scoring.CLASSES)[classes]
    readers, predictors = map(np.zeros_like, lm_scoring._parts(start.astype(float)))
    predictors += error.T @ hidden
    back = error @ lm_scoring._parts(start)[1][:, 1:] * (1 - hidden[:, 1:] ** 2)
    for k, side in enumerate(lm_scoring.SIDES):
        np.add.at(readers[:, k * lm_scoring.HIDDEN:(k + 1) * lm_scoring.HIDDEN], around[2 + side:2 + side + n], back)
    gradient = (start - after) / (rate / n ** 0.5)
    assert np.abs(gradient - np.concatenate([readers.ravel(), predictors.ravel()])).max() < 1e-3
