"""A text quality classifier: logistic regression over hashed word n-grams.

Words are taken with the punctuation around them as words of their own, and each also
counts by its shape, so that markup-like or shouted text is known by its form. Pairs of
neighbours follow. The model is trained with follow-the-regularised-leader updates and
scores a text by one sparse dot product.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.columns import col

#: Values that the features' hash takes; the model has a weight for each, and the bias.
WEIGHTS = 1 << 18
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]+|_+")


class _Codes(dict):
    """Token to the hash of its word and, in the upper half, that of its shape."""

    def __missing__(self, token: str) -> int:
        if len(self) > 300_000:
            self.clear()
        if token.isupper():
            shape = "AA" if len(token) > 1 else "A"
        elif token.isalpha():
            shape = "Aa" if token[0].isupper() else "aa"
        else:
            shape = "00" if token[0].isalnum() else token[:4]
        word, form = (zlib.crc32(t.encode("utf-8", "surrogatepass")) for t in (token.lower(), "shape " + shape))
        code = word | form >> 1 << 32
        if len(token) <= 64:  # long ones are rare and would fill the memory
            self[token] = code
        return code


_codes = _Codes()


def features(text: str) -> tuple[np.ndarray, float]:
    """Places of a text's n-grams in the weights, repeated ones included, and the value of each."""
    tokens = _TOKEN.findall(text)
    both = np.fromiter(map(_codes.__getitem__, tokens), np.int64, len(tokens))
    word, shape = both & 0xFFFFFFFF, both >> 32
    again = np.ones(np.count_nonzero(word[1:] == word[:-1]), np.int64)  # one place for any word said twice in a row
    pairs = (word[:-1] * 31 + word[1:]) >> 3, (shape[:-1] * 31 + shape[1:]) >> 3
    return np.concatenate([word, shape, *pairs, again]) & (WEIGHTS - 1), 1 / max(len(tokens), 1)


def probability(weights: np.ndarray, text: str) -> float:
    """The model's probability that ``text`` is of good quality."""
    places, value = features(text)
    return _sigmoid(weights[WEIGHTS] + value * weights[places].sum())


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-min(max(x, -35), 35)))


def train(examples: list[tuple[str, int]], passes: int = 3, rate: float = 2.0, smooth: float = 1.0,
          l1: float = 0.001, l2: float = 0.001) -> np.ndarray:
    """Weights, the bias last, learned from (text, 0 or 1) by follow-the-regularised-leader updates.

    Both classes weigh the same in all. Without examples every weight is zero.
    """
    z, n, weights = (np.zeros(WEIGHTS + 1) for _ in range(3))
    ready = []
    for text, label in examples:
        places, value = features(text)
        places, counts = np.unique(places, return_counts=True)
        ready.append((np.append(places, WEIGHTS), np.append(counts * value, 1.0), label))
    share = [sum(label == k for _, label in examples) / max(len(examples), 1) for k in (0, 1)]
    for turn in range(passes):
        for at in np.random.default_rng(turn).permutation(len(ready)):
            places, values, label = ready[at]
            step = (_sigmoid(weights[places] @ values) - label) * values * min(0.5 / share[label], 10)
            before = n[places]
            after = before + step ** 2
            zp = z[places] + step - (np.sqrt(after) - np.sqrt(before)) / rate * weights[places]
            z[places], n[places] = zp, after
            weights[places] = np.where(np.abs(zp) <= l1, 0, (np.sign(zp) * l1 - zp)
                                       / ((smooth + np.sqrt(after)) / rate + l2))
    return weights


def held_out(key: Column) -> Column:
    """Whether a document is kept from training, decided by its key's text alone."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 12_000, key: str = "doc_id",
                text: str = "text") -> np.ndarray:
    """Weights learned from labelled documents outside the held-out third.

    At most about ``max_examples`` of them are used, chosen by a hash of the key; one task
    trains on them. ``labels`` holds ``key`` and ``quality``; null labels and null keys are
    left out, and a document with several labels counts once for each.
    """
    known = labels.select(col(key).alias("_label_key"), F.col("quality").cast("int").alias("label")).where(
        "quality in (0, 1)").where(~held_out(F.col("_label_key")))
    share = max_examples / max(known.count(), 1)
    if share < 1:
        known = known.where((F.xxhash64("_label_key") % 1_000_003 + 1_000_003) % 1_000_003 < int(share * 1_000_003))
    # The number of labels chosen is bounded, whatever the size of the corpus.
    examples = docs.select(col(key).alias("_doc_key"), F.coalesce(col(text), F.lit("")).alias("body")).join(
        F.broadcast(known), F.col("_doc_key") == F.col("_label_key")).select("body", "label")

    def learn(batches):
        rows = [pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns))]
        weights = train(sorted(rows))
        places = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(weights[places])], ["place", "weight"])

    learned = examples.repartition(1).mapInArrow(learn, "place long, weight double").toArrow()
    weights = np.zeros(WEIGHTS + 1)
    weights[learned["place"].to_numpy()] = learned["weight"].to_numpy()
    return weights


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Score from 0 to 1 of each text, higher for better quality; null counts as empty."""
    model = weights.astype(np.float32)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([probability(model, t or "") for t in texts.to_pylist()], pa.float64())

    return score(F.coalesce(text, F.lit("")))
