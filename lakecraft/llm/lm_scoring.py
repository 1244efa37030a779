"""Document scores from a masked language model.

Every word is hidden in turn and predicted from the two words on either side;
the sum of the log-probabilities is the text's pseudo-likelihood.  The
prediction has two parts: a small network gives the probability of the word's
class, and the corpus counts give the word's share of its class.  Frequent
words are classes of their own.

Counts and training cover all documents.  The network is trained in rounds:
each task improves a copy on its part of the documents, and the copies are
averaged by Spark.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.storage import durable
from lakecraft.llm.words import plain_words

LEXICON = 50_000
OWN_CLASS, CLASSES = 200, 256
UNKNOWN, EDGE = CLASSES - 1, CLASSES
SIDES = (-2, -1, 1, 2)
HIDDEN = 32
BATCH, FLUSH = 512, 500_000
# Sums over more positions than this are slower as one matrix product than as several.
BLOCK = 112
# Sums of 256 exponentials up to this one fit into a 32-bit float.
SAFE_EXPONENT = 40
EDGES = np.full(2, EDGE, np.int16)
ONES = np.ones(CLASSES, np.float32)
# Powers of two are computed faster than those of e.
LOG_2 = float(np.log(2))
BITS = 1 / LOG_2
# Number of each pair of weights that a neighbour's class has on the first side, one row per class.
PAIRS = HIDDEN // 2
READER_PAIRS = np.arange(CLASSES + 1)[:, None] * len(SIDES) * PAIRS + np.arange(PAIRS)
SCORE_TYPE = "n_tokens long, log_likelihood double"


@dataclass(frozen=True)
class Lexicon:
    """Class and log share of its class for each frequent word."""

    numbers: dict[bytes, int]
    classes: np.ndarray
    shares: np.ndarray

    def read(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Class and log share of each word; the last number stands for all unknown words."""
        words = plain_words(text)
        found = np.fromiter(map(self.numbers.get, words, repeat(len(self.numbers))), np.int32, len(words))
        return self.classes[found], self.shares[found]


def build_lexicon(docs: DataFrame, text: str) -> Lexicon:
    """Count all words of all documents; the most frequent ones form the lexicon."""
    def count(batches):
        counts = Counter()

        def flush():
            rows = pd.DataFrame({"word": list(counts), "n": list(counts.values())})
            counts.clear()
            return rows

        for batch in batches:
            for content in batch["content"]:
                counts.update(plain_words(content))
                if len(counts) >= FLUSH:
                    yield flush()
        yield flush()

    partial = docs.select(F.col(text).cast("binary").alias("content")).mapInPandas(count, "word binary, n long")
    counts = durable(partial.groupBy("word").agg(F.sum("n").alias("n")))
    top = [(bytes(r["word"]), r["n"]) for r in counts.orderBy(F.col("n").desc(), "word").limit(LEXICON).collect()]
    distinct, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    classes = {w: k if k < OWN_CLASS else OWN_CLASS + crc32(w) % (UNKNOWN - OWN_CLASS) for k, (w, _) in enumerate(top)}
    mass = Counter()
    for word, n in top:
        mass[classes[word]] += n
    rare = max(1, distinct - len(top))
    shares = [np.log(n / mass[classes[w]]) for w, n in top] + [-np.log(rare)]
    return Lexicon({w: number for number, (w, _) in enumerate(top)}, np.array([*classes.values(), UNKNOWN], np.int16), np.array(shares))


def initial_network(seed: int = 3) -> np.ndarray:
    """All weights in one row; ``_parts`` tells what they are."""
    drawn = np.random.default_rng(seed).normal(0, 0.1, (len(SIDES) * (CLASSES + 1) + CLASSES, HIDDEN + 1)).astype(np.float32)
    drawn[-CLASSES:, 0] = 0
    readers = drawn[:-CLASSES, 1:].reshape(len(SIDES), CLASSES + 1, HIDDEN).swapaxes(0, 1)
    return np.concatenate([readers.ravel(), drawn[-CLASSES:].ravel()])


def _parts(network: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Views of the weights, one row per class: what a neighbour adds to the
    hidden values from each side, and the bias and weights of a prediction."""
    split = (CLASSES + 1) * len(SIDES) * HIDDEN
    return network[:split].reshape(CLASSES + 1, -1), network[split:].reshape(CLASSES, -1)


def _between_edges(classes: np.ndarray) -> np.ndarray:
    """``classes`` with the two neighbours that the first and last words lack."""
    return np.concatenate([EDGES, classes, EDGES])


def _forward(network: np.ndarray, around: np.ndarray, unit: float = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values after a leading 1, and scores of all classes times ``unit``, for
    all positions but the two at either end of ``around``."""
    readers, predictors = _parts(network)
    read, n = readers.take(around, axis=0), len(around) - 4
    hidden = np.ones((n, HIDDEN + 1), np.float32)
    first, second, *others = (read[2 + side:2 + side + n, k * HIDDEN:(k + 1) * HIDDEN] for k, side in enumerate(SIDES))
    inputs = first + second
    for other in others:
        inputs += other
    np.tanh(inputs, out=hidden[:, 1:])
    scores = hidden @ np.multiply(predictors.T, unit, order="C", dtype=np.float32)
    # Hidden values lie within -1 and 1, so only large weights can lead to an overflow.
    if (np.abs(predictors) @ ONES[:HIDDEN + 1]).max() > SAFE_EXPONENT:
        scores -= scores.max(axis=1, keepdims=True)
    return hidden, scores


def improve(network: np.ndarray, around: np.ndarray, rate: float) -> None:
    """One step of gradient descent on a batch of positions and their neighbours, in place."""
    readers, predictors = _parts(network)
    hidden, error = _forward(network, around, BITS)
    np.exp2(error, out=error)
    n, total = len(hidden), error @ ONES
    error.reshape(-1)[np.arange(0, error.size, CLASSES) + around[2:-2]] -= total
    step = (np.float32(rate / n ** 0.5) / total)[:, None]
    back = (error @ predictors[:, 1:]) * (1 - hidden[:, 1:] ** 2) * step
    hidden *= step
    for at in range(0, n, BLOCK):
        predictors -= error[at:at + BLOCK].T @ hidden[at:at + BLOCK]
    # Every position changes the weights of the classes it read. Two weights at a time
    # count as one complex number, which halves the number of subtractions.
    weights, steps = readers.reshape(-1).view(np.complex64), back.reshape(-1).view(np.complex64)
    places = READER_PAIRS.take(around, axis=0)
    for k, side in enumerate(SIDES):
        np.subtract.at(weights[k * PAIRS:], places[2 + side:2 + side + n].ravel(), steps)


def train_network(docs: DataFrame, text: str, lexicon, rounds: int = 2, rate: float = 0.02) -> np.ndarray:
    """Train on all documents, averaging the tasks' copies after each round."""
    context, network = docs.sparkSession.sparkContext, initial_network()

    def classes_only(batches):
        for batch in batches:
            yield pd.DataFrame({"around": [_between_edges(lexicon.value.read(t)[0]).tobytes() for t in batch["content"]]})

    # Words are looked up once for all rounds.
    sequences = durable(docs.select(F.col(text).cast("binary").alias("content")).mapInPandas(classes_only, "around binary"))
    for _ in range(rounds):
        start = context.broadcast(network)

        def run(batches, start=start):
            own, seen = start.value.copy(), 0
            for batch in batches:
                for sequence in batch["around"]:
                    around = np.frombuffer(sequence, np.int16)
                    for at in range(0, len(around) - 4, BATCH):
                        improve(own, around[at:at + BATCH + 4], rate)
                    seen += len(around) - 4
            if seen:
                yield pd.DataFrame({"weights": [own], "seen": float(seen)})

        copies = sequences.mapInPandas(run, "weights array<float>, seen double")
        values = copies.select("seen", F.posexplode("weights").alias("place", "value"))
        means = values.groupBy("place").agg((F.sum(F.col("value") * F.col("seen")) / F.sum("seen")).alias("value")).toPandas()
        network = network.copy()
        network[means["place"]] = means["value"]
    return network


def pseudo_likelihood(network: np.ndarray, lexicon: Lexicon, text: bytes | None) -> tuple[int, float]:
    """Number of words and the sum of their conditional log-probabilities."""
    classes, within = lexicon.read(text)
    around, total = _between_edges(classes), float(within.sum())
    for at in range(0, len(classes), BATCH):
        _, scores = _forward(network, around[at:at + BATCH + 4], BITS)
        own = scores.reshape(-1)[np.arange(0, scores.size, CLASSES) + classes[at:at + BATCH]]
        total += float((own - np.log2(np.exp2(scores, out=scores) @ ONES)).sum(dtype=np.float64)) * LOG_2
    return len(classes), total


def with_lm_score(docs: DataFrame, text: str = "text", into: str = "lm") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_tokens`` and ``log_likelihood``,
    the summed log-probability of all words.  Null and empty texts have no
    words and 0.  A column already named ``into`` is replaced."""
    context = docs.sparkSession.sparkContext
    lexicon = context.broadcast(build_lexicon(docs, text))
    network = context.broadcast(train_network(docs, text, lexicon))

    @F.pandas_udf(SCORE_TYPE)
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudo_likelihood(network.value, lexicon.value, t) for t in texts], columns=["n_tokens", "log_likelihood"])

    return docs.withColumn(into, score(F.col(text).cast("binary")))
