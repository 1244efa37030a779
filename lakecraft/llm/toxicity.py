"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all whole words
that labelled examples use.  Words that toxic examples use more often than
others weigh more, the more certain the difference, so that a few abusive
words show in a long text; no word is left out.

Labelled examples lie in an inverted index.  Rare words have short lists of
examples, which are read whole.  For common words the examples are cut into
blocks, and a block keeps the largest weight among its examples, which bounds
the cosine any of them can reach; blocks are read from the highest bound down
until no unread block can improve the nearest neighbours, so the neighbours
are exact.  Their distance-weighted vote is calibrated on the examples
themselves, each left out of its own vote.

Learning uses at most about ``max_examples`` labelled texts; document
frequencies come from all documents and every text is scored whole.  The index
is built in a task; the driver only passes it on, packed.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.storage import durable
from lakecraft.llm.words import plain_words

BLOCK = 64
# A word is common if at least one in so many examples uses it.
COMMON = 16
NEIGHBOURS = 15
SCORE_TYPE = "score double, evidence array<struct<id:string,similarity:double,toxic:int>>"


def number_words(texts: list[bytes]) -> dict[bytes, int]:
    """All words of ``texts``, numbered from the most widely used down."""
    counts = Counter()
    for text in texts:
        counts.update(dict.fromkeys(plain_words(text)).keys())
    return {word: k for k, (word, _) in enumerate(counts.most_common())}


def known_words(text: bytes | None, numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words of a text that have one, and how often each occurs."""
    counts = Counter(plain_words(text))
    at = np.fromiter((numbers.get(w, -1) for w in counts), np.int64, len(counts))
    return at[at >= 0], np.fromiter(counts.values(), np.int64, len(counts))[at >= 0]


def toxic_weight(toxic_texts: np.ndarray, other_texts: np.ndarray, n_toxic: float, n_other: float) -> np.ndarray:
    """Factor of at least 1 by which a word counts more: one plus the square of
    the standard errors by which toxic texts use it more often than others."""
    a, b = toxic_texts + 0.5, other_texts + 0.5
    errors = np.log(a / (n_toxic + 1) * (n_other + 1) / b) / np.sqrt(1 / a + 1 / b)
    return 1 + np.maximum(errors, 0) ** 2


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors: the postings of word ``k`` are
    ``examples`` and ``values`` from ``starts[k]`` to ``starts[k + 1]``; the
    first words, the common ones, also lie in blocks with their maxima."""

    numbers: dict[bytes, int]
    weights: np.ndarray
    starts: np.ndarray
    examples: np.ndarray
    values: np.ndarray
    common: np.ndarray
    maxima: np.ndarray
    toxic: np.ndarray
    ids: list[str]
    base_rate: float
    calibration: tuple[float, float] = (1.0, 0.0)

    def nearest(self, text: bytes | None, skip: int = -1) -> list[tuple[float, int]]:
        """The most similar examples that share a word, as (cosine, example)."""
        at, counts = known_words(text, self.numbers)
        if not len(at):
            return []
        weights = self.weights[at] * (1 + np.log(counts))
        weights /= np.sqrt((weights ** 2).sum())
        rare = at >= len(self.common)
        first, n = self.starts[at[rare]], self.starts[at[rare] + 1] - self.starts[at[rare]]
        places = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        by_rare = np.bincount(self.examples[places], np.repeat(weights[rare], n) * self.values[places],
                              self.common.shape[1] * BLOCK).reshape(-1, BLOCK)
        at, weights = at[~rare], weights[~rare].astype(np.float32)
        bounds = by_rare.max(axis=1) + weights @ self.maxima[at]
        order = np.argsort(-bounds, kind="stable")
        cosines, examples, read, step = np.zeros(0), np.zeros(0, int), 0, 2
        while read < len(order):
            floor = cosines[-1] if len(cosines) == NEIGHBOURS else 1e-6
            blocks = order[read:read + step]
            # The margin covers rounding, since bound and cosine are summed in different orders.
            blocks = blocks[bounds[blocks] >= floor - 1e-5]
            if not len(blocks):
                break
            got = by_rare[blocks].ravel() + weights @ self.common[at[:, None], blocks].reshape(len(at), len(blocks) * BLOCK)
            which = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            near = (got >= floor) & (which != skip)
            cosines, examples = np.append(cosines, got[near]), np.append(examples, which[near])
            best = np.lexsort((examples, -cosines))[:NEIGHBOURS]
            cosines, examples = cosines[best], examples[best]
            read, step = read + step, step * 4
        return [(min(float(c), 1.0), int(i)) for c, i in zip(cosines, examples)]

    def vote(self, near: list[tuple[float, int]]) -> float:
        """Share of toxic neighbours, each weighted by its closeness, with one
        vote at the base rate so that a single distant neighbour decides little."""
        votes = np.array([1 / (1.05 - c) for c, _ in near])
        labels = np.array([self.toxic[i] for _, i in near], float)
        return float((votes @ labels + self.base_rate) / (votes.sum() + 1))

    def score(self, text: bytes | None) -> tuple[float, list]:
        near = self.nearest(text)
        slope, shift = self.calibration
        value = 1 / (1 + np.exp(-(slope * _logit(self.vote(near)) + shift)))
        return float(value), [(self.ids[i], c, int(self.toxic[i])) for c, i in near]


def _logit(p):
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _calibrate(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through (vote, label), lightly held near (1, 0)."""
    x = np.column_stack([_logit(votes), np.ones(len(votes))])
    prior = np.array([1.0, 0.0])
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (p - toxic) + (w - prior))
        w = w - np.clip(step, -1, 1)
    return float(w[0]), float(w[1])


def build_index(ids: list[str], texts: list[bytes], toxic: np.ndarray, numbers: dict[bytes, int],
                frequencies: np.ndarray, n_docs: int) -> ExampleIndex:
    """Index every word of every example; ``frequencies`` has the number of
    documents with each word."""
    found = [known_words(t, numbers) for t in texts]
    rows = np.repeat(np.arange(len(texts)), [len(at) for at, _ in found])
    words, counts = (np.concatenate(part) for part in zip(*found))
    uses = np.bincount(words, minlength=len(numbers))
    in_toxic = np.bincount(words, toxic[rows], len(numbers))
    weights = (np.log((1 + n_docs) / (1 + frequencies)) + 1) * toxic_weight(
        in_toxic, uses - in_toxic, toxic.sum(), len(toxic) - toxic.sum())
    values = weights[words] * (1 + np.log(counts))
    values /= np.sqrt(np.bincount(rows, values ** 2, len(texts)))[rows]

    # Examples with the same leading common word lie together, which keeps the bounds of a block low.
    n_common = int((uses * COMMON >= len(texts)).sum())
    common = np.zeros((n_common, -(-len(texts) // BLOCK) * BLOCK), np.float32)
    often = words < n_common
    common[words[often], rows[often]] = values[often]
    lead = common[:, :len(texts)].argmax(axis=0) if n_common else np.zeros(len(texts), int)
    order = np.lexsort((toxic, lead))
    common[:, :len(texts)] = common[:, order]
    common = common.reshape(n_common, -1, BLOCK)
    place = np.argsort(order)
    by_word = np.argsort(words, kind="stable")
    index = ExampleIndex(
        numbers, weights, np.append(0, np.cumsum(uses)), place[rows[by_word]], values[by_word].astype(np.float32),
        common, common.max(axis=2, initial=0), toxic[order], [ids[i] for i in order], float(toxic.mean()))
    votes, labels = [], []
    for i, text in enumerate(texts):
        near = index.nearest(text, skip=int(place[i]))
        if near:
            votes.append(index.vote(near))
            labels.append(toxic[i])
    if votes:
        index.calibration = _calibrate(np.array(votes), np.array(labels))
    return index


def train_toxicity_index(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                         label: str = "toxic", max_examples: int = 8000) -> bytes | None:
    """A packed ``ExampleIndex`` learned from about ``max_examples`` labelled documents, chosen by a hash of
    their key.  A key labelled more than once counts as toxic if any label says
    so, and copies of a text count once; null keys and labels are left out.  None if no labelled text is left."""
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max(F.col(label).cast("int")).alias("toxic"))
    share = max_examples / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("key", F.lit(29)), F.lit(1 << 30)) < F.lit(share * (1 << 30)))
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("content")).where(F.col("content").isNotNull())
    examples = durable(texts.join(F.broadcast(chosen), "key").groupBy("content").agg(
        F.min("key").cast("string").alias("key"), F.max("toxic").cast("double").alias("toxic")))
    numbers = _in_one_task(examples, lambda rows: number_words(rows["content"]))
    if numbers is None:
        return None
    frequencies, n_docs = document_frequencies(docs, text, numbers)
    shared = docs.sparkSession.sparkContext.broadcast((numbers, frequencies))
    return _in_one_task(examples, lambda rows: build_index(
        list(rows["key"]), list(rows["content"]), rows["toxic"].to_numpy(), _unpacked(shared.value[0]), shared.value[1], n_docs))


def _in_one_task(rows: DataFrame, work: Callable[[pd.DataFrame], object]) -> bytes | None:
    """What ``work`` makes of all ``rows``, a sample of bounded size, packed; None without rows."""
    def run(batches):
        found = [batch for batch in batches if len(batch)]
        if found:
            frame = pd.concat(found).sort_values(["key", "content"], ignore_index=True)
            yield pd.DataFrame({"made": [zlib.compress(pickle.dumps(work(frame)), 1)]})

    made = rows.repartition(1).mapInPandas(run, "made binary").collect()
    return bytes(made[0]["made"]) if made else None


@lru_cache(maxsize=2)
def _unpacked(packed: bytes):
    return pickle.loads(zlib.decompress(packed))


def document_frequencies(docs: DataFrame, text: str, packed_numbers: bytes) -> tuple[np.ndarray, int]:
    """In how many documents each numbered word occurs, from the most widely used
    example word down, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(packed_numbers)

    def count(batches):
        # Place 0 counts the documents, place k + 1 those with word k.
        numbers = _unpacked(shared.value)
        counts = np.zeros(len(numbers) + 1, np.int64)
        for batch in batches:
            counts[0] += len(batch)
            for content in batch["content"]:
                counts[known_words(content, numbers)[0] + 1] += 1
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"word": used, "n": counts[used]})

    partial = docs.select(F.col(text).cast("binary").alias("content")).mapInPandas(count, "word int, n long")
    got = partial.groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(got["word"].max() + 1, np.int64)
    totals[got["word"]] = got["n"]
    return totals[1:], int(totals[0])


def with_toxicity(docs: DataFrame, index: bytes | None, text: str = "text",
                  into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``into``: ``score``, the probability of a
    toxic label, and ``evidence``, the nearest labelled examples.

    Texts that share no word with any example, null and empty ones included,
    have no evidence and score as the examples do on average; without an index
    every text scores 0.  A
    column already named ``into`` is replaced.
    """
    if index is None:
        return docs.withColumn(into, F.from_json(F.lit('{"score": 0.0, "evidence": []}'), SCORE_TYPE))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf(SCORE_TYPE)
    def score(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for content in texts:
            value, near = _unpacked(shared.value).score(content)
            rows.append((value, [{"id": i, "similarity": c, "toxic": t} for i, c, t in near]))
        return pd.DataFrame(rows, columns=["score", "evidence"])

    return docs.withColumn(into, score(F.col(text).cast("binary")))
