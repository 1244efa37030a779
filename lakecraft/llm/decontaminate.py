"""Finding benchmark passages inside documents.

A benchmark item is cut into windows of ten consecutive words (a shorter item
is one window).  The job is a set join with a prefix filter: words are ordered
by how rare they are in the corpus, and a window can only occur where its
rarest word occurs, so that one word is all that has to be looked up.  Each
hit fixes where the window would start; it is dropped when the window would
reach over either end of the document, and otherwise compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.words import plain_words

WINDOW_WORDS = 10
# Benchmark words held by a task at a time; a larger benchmark is scanned block by block.
BLOCK_WORDS = 1_000_000

OVERLAP_TYPE = "n_words int, n_hit int, spans array<int>, items array<string>"


def item_blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items as (id, words), in blocks of about ``block_words`` words; items
    without words are left out."""
    block, size = [], 0
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text).cast("binary"))
    for name, content in rows.toLocalIterator():
        words = plain_words(bytes(content)) if content is not None else []
        if words:
            block.append((name, words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def corpus_counts(docs: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        counts, known = Counter(), shared.value
        for batch in batches:
            for content in batch["content"]:
                counts.update([w for w in plain_words(content) if w in known])
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    partial = docs.select(F.col(text).cast("binary").alias("content")).mapInPandas(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in partial.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def prefix_index(block: list[tuple[str, list[bytes]]], counts: dict[bytes, int], window: int) -> dict:
    """Windows by their rarest word: word -> [(its place in the window, window, item ids)]."""
    owners = defaultdict(set)
    for name, words in block:
        for start in range(max(1, len(words) - window + 1)):
            owners[tuple(words[start:start + window])].add(name)
    index = defaultdict(list)
    for words, names in owners.items():
        place = min(range(len(words)), key=lambda i: (counts.get(words[i], 0), words[i]))
        index[words[place]].append((place, list(words), sorted(names)))
    return dict(index)


def find_windows(words: list[bytes], index: dict) -> tuple[list[tuple[int, int]], set[str]]:
    """Places (start, end) of all windows of ``index`` in ``words``, and their items."""
    places, names, n = [], set(), len(words)
    for at in [i for i, word in enumerate(words) if word in index]:
        for place, window, owners in index[words[at]]:
            start = at - place
            end = start + len(window)
            if start >= 0 and end <= n and words[start:end] == window:
                places.append((start, end))
                names.update(owners)
    return places, names


def merge_spans(places: list[tuple[int, int]]) -> list[int]:
    """Union of the places as a flat list: start, end, start, end, ..."""
    flat: list[int] = []
    for start, end in sorted(places):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def benchmark_overlap(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", into: str = "overlap", window: int = WINDOW_WORDS,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with a column ``into`` that says which words of each document
    lie inside a benchmark window.

    ``into`` is a struct: ``n_words``; ``n_hit``, words inside any window;
    ``spans``, the hit word ranges as start, end, start, end; ``items``, the ids
    of the items found, each once, sorted as strings.  All other columns stay
    as they are (one named ``into`` is replaced).  A null or empty text has no
    words and no hits; so has every text if the benchmark holds no words.
    Items that share an id count as one; a null id is the empty string.
    """
    def scan(index) -> Column:
        def overlap(texts: pd.Series, found: pd.Series | pd.DataFrame | None) -> pd.DataFrame:
            rows, entries = [], index.value if index else {}
            for k, content in enumerate(texts):
                words = plain_words(content)
                places, names = find_windows(words, entries)
                if found is not None:
                    earlier = list(found["spans"].iloc[k])
                    places += zip(earlier[::2], earlier[1::2])
                    names.update(found["items"].iloc[k])
                spans = merge_spans(places)
                rows.append((len(words), sum(spans[1::2]) - sum(spans[::2]), spans, sorted(names)))
            return pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

        return overlap

    def first(index):
        overlap = scan(index)

        @F.pandas_udf(OVERLAP_TYPE)
        def first_block(texts: pd.Series) -> pd.DataFrame:
            return overlap(texts, None)
        return first_block

    def further(index):
        overlap = scan(index)

        @F.pandas_udf(OVERLAP_TYPE)
        def next_block(texts: pd.Series, found: pd.DataFrame) -> pd.DataFrame:
            return overlap(texts, found)
        return next_block

    content, out = F.col(text).cast("binary"), None
    for block in item_blocks(items, item_id, item_text, block_words):
        counts = corpus_counts(docs, text, {w for _, words in block for w in words})
        index = docs.sparkSession.sparkContext.broadcast(prefix_index(block, counts, window))
        out = docs.withColumn(into, first(index)(content)) if out is None else \
            out.withColumn(into, further(index)(content, F.col(into)))
    return docs.withColumn(into, first(None)(content)) if out is None else out
