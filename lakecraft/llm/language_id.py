"""Language identification by multinomial logistic regression.

Features are character n-grams (one to three letters of any script; everything
between two words is one separator), hashed into a fixed number of places and
weighted by TF-IDF: the share of an n-gram among the text's n-grams times its
inverse document frequency.  Weights are learned by
follow-the-regularised-leader with an elastic-net penalty, which leaves
uninformative n-grams at exactly zero; a temperature fitted on examples kept
out of training then calibrates the probabilities.

Learning uses a bounded sample of labelled texts (``per_language``);
predictions read every text whole.
"""

from __future__ import annotations

import pickle
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
PREDICTION_TYPE = "lang string, score double"

# N-grams are hashed into this many places, so no alphabet is too large or too rare.
PLACES_LOG2 = 18
PLACES = 1 << PLACES_LOG2
_MIXERS = np.random.default_rng(3).integers(1, 2 ** 63, (3, 3), np.uint64) | np.uint64(1)
# Row k leaves out the characters that an n-gram of k + 1 doesn't have.
_LENGTHS = np.tri(3, dtype=np.uint64)
CHUNK = 1 << 20
# The features are shares far below one; this brings them to the scale the learner's steps expect.
SCALE = 100.0


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds the weight of each place, one column per language."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float


@cache
def letters() -> np.ndarray:
    """Which code points are letters or marks on letters."""
    return np.fromiter((unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """Places of the n-grams of one to three characters (rows) that begin at
    each letter or separator; the end is padded with separators."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    known = letters()[codes]
    keep = known.copy()
    keep[1:] |= known[:-1]
    c = np.append(np.where(known, codes, 0)[keep], [0, 0]).astype(np.uint64)
    first, second, third = c[:-2], c[1:-1], c[2:]
    mixed = np.stack([first * a + second * b + third * d for a, b, d in _MIXERS * _LENGTHS])
    return ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PLACES_LOG2)).astype(np.int64)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct places of the text's n-grams and their shares in the text."""
    g = ngrams(text)
    ids, counts = np.unique(g, return_counts=True)
    return ids, (counts / max(1, g.shape[1])).astype(np.float32)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], langs: list[str], epochs: int = 4, alpha: float = 0.5, beta: float = 1.0,
        l1: float = 0.02, l2: float = 0.02, seed: int = 7) -> LanguageModel:
    """Train on labelled texts; every fifth example only calibrates."""
    languages = sorted(set(langs))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    examples = [(*features(texts[i]), languages.index(langs[i])) for i in order]
    held, train = examples[::5], [e for k, e in enumerate(examples) if k % 5] or examples
    df = np.zeros(PLACES)
    for ids, _, _ in train:
        df[ids] += 1
    idf = (SCALE * (np.log((1 + len(train)) / (1 + df)) + 1)).astype(np.float32)

    z, n = np.zeros((PLACES, len(languages))), np.zeros((PLACES, len(languages)))
    bias = np.log(np.bincount([y for _, _, y in train], minlength=len(languages)) + 1.0)
    bias -= bias.mean()

    def weights(ids):
        zi = z[ids]
        return np.where(np.abs(zi) <= l1, 0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[ids])) / alpha + l2))

    for _ in range(epochs):
        for k in rng.permutation(len(train)):
            ids, share, y = train[k]
            x = share * idf[ids]
            w = weights(ids)
            error = _softmax(x @ w + bias)
            error[y] -= 1
            g = x[:, None] * error
            z[ids] += g - (np.sqrt(n[ids] + g * g) - np.sqrt(n[ids])) / alpha * w
            n[ids] += g * g

    w = weights(np.arange(PLACES)) * idf[:, None]
    logits = np.array([share @ w[ids] + bias for ids, share, _ in held])
    truth = np.array([y for _, _, y in held])
    grid = np.geomspace(0.1, 100, 90)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in grid]
    return LanguageModel(languages, w.astype(np.float32), bias, float(grid[int(np.argmin(loss))]))


def predict(model: LanguageModel, text: str) -> tuple[str, float]:
    """Most probable language of a text and its probability."""
    total, n = np.zeros(len(model.languages)), 0
    for start in range(0, len(text), CHUNK):
        g = ngrams(text[start:start + CHUNK])
        total += model.table[g.ravel()].sum(axis=0, dtype=np.float64)
        n += g.shape[1]
    p = _softmax((total / max(1, n) + model.bias) / model.temperature)
    best = int(np.argmax(p))
    return model.languages[best], float(p[best])


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                         per_language: int = 1500) -> LanguageModel | None:
    """Fit a model on about ``per_language`` texts of each language, chosen by
    a hash of ``key``.  Rows without text or language are left out; None if
    nothing is left."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"),
                           (F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 30)) / (1 << 30)).alias("draw"))
    rows = rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & (F.col("lang") != UNDETERMINED))
    share = rows.groupBy("lang").agg((F.lit(per_language) / F.count(F.lit(1))).alias("share"))
    sample = rows.join(F.broadcast(share), "lang").where(F.col("draw") < F.col("share")).select("text", "lang", "draw")

    def learn(batches):
        got = pd.concat([*batches, pd.DataFrame({"text": [], "lang": [], "draw": []})])
        got = got.sort_values(["draw", "lang", "text"])
        if len(got):
            yield pd.DataFrame({"model": [pickle.dumps(fit(got["text"].tolist(), got["lang"].tolist()))]})

    models = sample.repartition(1).mapInPandas(learn, "model binary").collect()
    return pickle.loads(bytes(models[0]["model"])) if models else None


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text",
                  into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into`` of ``lang`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there is no model.  A column already named ``into`` is replaced.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn(into, nothing)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION_TYPE)
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(shared.value, t or "") for t in texts], columns=["lang", "score"])

    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(into, F.when(readable, identify(F.col(text))).otherwise(nothing))
