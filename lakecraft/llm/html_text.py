"""Main text of web pages by the maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score positive and tags
negative, links most of all, so a menu sums to little and an article to much;
one linear scan finds the contiguous stretch with the highest sum.  The
weights are log odds learned from labelled pages: those whose ``article`` or
``main`` element says which part is content.

Elements that are never content (menus, forms, adverts, reader comments and
the like) are left out wherever they stand.  A stretch that lies in an
``article`` or ``main`` element grows to the whole of it, so that a short
heading or last line is not lost.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANDMARKS = {"article", "main"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr img".split())
NEVER_CONTENT = set("head title nav footer aside form script style noscript template iframe svg canvas object button select "
                    "textarea dialog menu".split())
# Words in a class, id or role that mark an element as something other than the article.
MARKS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
            "breadcrumb breadcrumbs footer sidebar comment comments disqus cookie cookies consent notice notices alert popup modal "
            "newsletter subscribe share sharing social related widget login contentinfo complementary search".split())
# Beside these the mark only describes the layout, as in "content with-sidebar".
WRAPPERS = set("content article main post entry body page wrapper container layout with has no".split())
LINK_WORD = "link word"
# Elements of running text: their ids name what they say, so only class and role can mark them.
TEXTUAL = set("h1 h2 h3 h4 h5 h6 p li dt dd blockquote pre figure figcaption td th tr table".split())
# Elements that may lack an end tag, with those whose start ends them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "option": {"option", "optgroup"}, "p": set(
                "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                "menu nav ol p pre section table ul".split())}


class PageReader(HTMLParser):
    """Collects ``tokens`` (kind, number of words), text blocks with their
    place among the tokens, and the stretches of landmark elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tokens: list[tuple[str, int]] = []
        self.blocks: list[tuple[int, list[str]]] = []
        self.landmarks: list[list[int]] = []
        self.open_landmarks: list[list[int]] = []
        self.links = 0
        # Open elements inside the one that is left out, itself first, and how many are open around it.
        self.left_out: list[str] = []
        self.open = Counter()
        self.fresh = True

    def _left_out(self, tag: str, attrs: list) -> bool:
        if tag in NEVER_CONTENT or tag == "header" and not self.open_landmarks:
            return True
        if tag in LANDMARKS or tag in ("html", "body"):
            return False
        values = dict(attrs)
        if "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in (values.get("style") or "").replace(" ", ""):
            return True
        marks = set(re.findall(r"[a-z]+", " ".join(
            values.get(k) or "" for k in ("class", "role", *["id"] * (tag not in TEXTUAL))).lower()))
        return bool(marks & MARKS or "header" in marks and not self.open_landmarks) and not marks & WRAPPERS

    def handle_starttag(self, tag, attrs):
        if len(self.left_out) == 1 and tag in ENDED_BY.get(self.left_out[0], ()) or tag in LANDMARKS:
            self.left_out = []
        if self.left_out:
            if tag not in VOID:
                self.left_out.append(tag)
            return
        if tag not in VOID and self._left_out(tag, attrs):
            self.left_out, self.fresh = [tag], True
            return
        self.tokens.append((tag, 0))
        self.open[tag] += tag not in VOID
        self.links += tag == "a"
        self.fresh |= tag not in INLINE
        if tag in LANDMARKS:
            self.landmarks.append([len(self.tokens), -1])
            self.open_landmarks.append(self.landmarks[-1])

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in self.left_out:
            while self.left_out.pop() != tag:
                pass
            return
        if self.left_out:
            if not self.open[tag] or tag in ENDED_BY or tag in INLINE:
                return
            self.left_out = []  # an element around it ends
        self.open[tag] -= self.open[tag] > 0
        self.tokens.append(("/" + tag, 0))
        self.links = max(0, self.links - (tag == "a"))
        self.fresh |= tag not in INLINE
        if tag in LANDMARKS and self.open_landmarks:
            self.open_landmarks.pop()[1] = len(self.tokens)

    def handle_data(self, data):
        if self.left_out or not data:
            return
        if self.fresh:
            self.blocks.append((len(self.tokens), []))
            self.fresh = False
        self.blocks[-1][1].append(data)
        words = len(data.split())
        if words:
            self.tokens.append((LINK_WORD if self.links else "word", words))


def read_page(html: str) -> PageReader:
    reader = PageReader()
    reader.feed(html)
    reader.close()
    for landmark in reader.open_landmarks:
        landmark[1] = len(reader.tokens)
    return reader


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum; (0, 0) if none is positive."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """Blocks of the main text, one per line; white space within a block is one space."""
    page = read_page(html or "")
    unknown = weights.get("tag", -1.0)
    start, end = best_stretch([weights.get(kind, unknown) * (words or 1) for kind, words in page.tokens])
    for a, b in page.landmarks:
        if a < end and start < b:
            start, end = min(start, a), max(end, b)
    blocks = (" ".join("".join(parts).split()) for place, parts in page.blocks if start <= place < end)
    return "\n".join(block for block in blocks if block)


def learn_weights(pages: DataFrame, html: str = "html", max_pages: int = 2000) -> dict[str, float]:
    """Weights of words and tags from about ``max_pages`` labelled pages.

    A weight is the log odds of meeting the token inside the labelled content,
    held above zero for words and below for tags and linked words.  Without
    labelled pages every word counts 1 and every tag -1.
    """
    labelled = pages.select(F.col(html).alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    share = max_pages / max(1, labelled.count())
    sample = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < F.lit(share * (1 << 30)))

    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch["html"]:
                page, at = read_page(text), 0
                for at, (kind, words) in enumerate(page.tokens):
                    counts[kind, any(a <= at < b for a, b in page.landmarks)] += words or 1
        yield pd.DataFrame([(k, inside, n) for (k, inside), n in counts.items()], columns=["kind", "inside", "n"])

    rows = sample.mapInPandas(count, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect()
    counts = {(r["kind"], r["inside"]): r["n"] for r in rows}
    weights = {"word": 1.0, LINK_WORD: -0.1, "tag": -1.0}
    for kind in {k for k, _ in counts}:
        odds = math.log((counts.get((kind, True), 0) + 1) / (counts.get((kind, False), 0) + 1))
        weights[kind] = min(3.0, max(0.5, odds)) if kind == "word" else max(-5.0, min(-0.1, odds - 1))
    return weights


def with_main_text(pages: DataFrame, weights: dict[str, float], html: str = "html", into: str = "main_text") -> DataFrame:
    """``pages`` with the main text in column ``into``; empty for a null or
    empty page and for one without content.  A column of that name is replaced."""
    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, weights) for t in texts], dtype=object)

    return pages.withColumn(into, extract(F.col(html)))
