"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

A text counts by the runs of one to four characters within its words, word ends included.
Each run has a place in a table of embeddings; their average goes through a linear layer to
one probability per language. Both layers are trained together by stochastic gradient
descent. Labelled texts that were kept from training set how sharp the probabilities are
and below which one a prediction counts as unreliable.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.columns import col
from vitrina.llm.quality_classifier import held_out

#: Places in the table of embeddings that the hash of a subword takes.
PLACES = 1 << 16
#: Longest subword in characters, word ends included.
LONGEST = 4
#: Characters of a text that are read at once; a word cut there counts as two.
SLICE = 1 << 20
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages, what each subword adds to each one's logit, and the least reliable probability."""

    languages: tuple[str, ...]
    logits: np.ndarray
    cutoff: float


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subwords(text: str) -> np.ndarray:
    """Places of all subwords of ``text``, repeated ones included; none without a letter.

    Case does not count, and anything but a letter ends a word.
    """
    found = [np.zeros(0, np.uint32)]
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(f" {text[at:at + SLICE].lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
        inside = _letters()[codes]
        kept = inside.copy()
        kept[1:] |= inside[:-1]  # one space after each word
        kept[0] = True
        codes, inside = np.where(inside, codes, 32)[kept].astype(np.uint32), inside[kept]
        if not inside.any():
            continue
        found.append(_place(codes[inside]))
        run, whole = codes, np.ones(len(codes), bool)
        for size in range(2, LONGEST + 1):
            run = run[:-1] * np.uint32(0x01000193) + codes[size - 1:]
            # Only the first and the last character may be a space.
            whole = whole[:-1] & inside[size - 2:-1] if size > 2 else whole[:-1]
            found.append(_place(run[whole]))
    return np.concatenate(found)


def _place(hashes: np.ndarray) -> np.ndarray:
    return hashes * np.uint32(0x9E3779B1) >> np.uint32(32 - PLACES.bit_length() + 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def train(examples: Sequence[tuple[np.ndarray, np.ndarray, int]], languages: int, size: int = 8, passes: int = 2,
          rate: float = 0.5) -> np.ndarray:
    """What each subword adds to the logit of each language, from (places, shares, language) examples."""
    rng = np.random.default_rng(0)
    table = rng.uniform(-1 / size, 1 / size, (PLACES, size)).astype(np.float32)
    layer = np.zeros((size, languages), np.float32)
    steps, done = max(passes * len(examples), 1), 0
    for _ in range(passes):
        for at in rng.permutation(len(examples)):
            places, shares, language = examples[at]
            average = shares @ table[places]
            off = _softmax(average @ layer)
            off[language] -= 1
            step, done = rate * (1 - done / steps), done + 1
            back = layer @ off
            layer -= step * np.outer(average, off)
            # All subwords of a text share one gradient, and the most frequent one takes the whole step.
            table[places] -= step * np.outer(shares / shares.max(), back)
    return table @ layer


def calibrate(logits: np.ndarray, truth: np.ndarray, max_error: float) -> tuple[float, float]:
    """The factor of the logits with the least log loss, and the least probability from which
    at most ``max_error`` of the predictions are wrong. Without rows: 1 and 1."""
    if not len(truth):
        return 1.0, 1.0
    rows = np.arange(len(truth))
    loss = lambda factor: -np.log(_softmax(logits * factor)[rows, truth] + 1e-9).mean()
    factor = min(2.0 ** np.arange(-4, 5, 0.5), key=loss)
    chances = _softmax(logits * factor)
    best = chances.max(axis=1)
    order = np.argsort(-best, kind="stable")
    wrong = np.cumsum(chances.argmax(axis=1)[order] != truth[order])
    held = np.flatnonzero(wrong <= max_error * (rows + 1))
    return float(factor), float(best[order[held[-1]]]) if len(held) else 1.0


def fit_languages(docs: DataFrame, max_examples: int = 6_000, max_languages: int = 200, max_error: float = 0.01,
                  key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model of the languages that ``docs`` are labelled with.

    It learns from about ``max_examples`` documents outside the held-out third, as many of
    each language as there are, up to an equal share; a hash of the key chooses them, and one
    in five sets the cutoff instead of the weights. Of more than ``max_languages`` labels the
    most frequent count. Rows without a label or a letter are left out; null keys count as
    one key. Without any labelled row the model knows no language.
    """
    known = docs.select(col(key).cast("string").alias("name"), col(lang).alias("lang"), col(text).alias("body")).where(
        "lang is not null and body is not null").where(~held_out(F.col("name")))
    # One row per language, and of those the most frequent.
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    languages = tuple(sorted(row["lang"] for row in counts))
    if not languages:
        return LanguageModel((), np.zeros((PLACES, 0), np.float32), 1.0)
    share = docs.sparkSession.createDataFrame(
        [(row["lang"], languages.index(row["lang"]), max_examples / len(languages) / row["count"]) for row in counts],
        "lang string, number int, share double")
    place = F.pmod(F.xxhash64(F.coalesce("name", F.lit(""))), F.lit(1_000_003)) / 1_000_003
    chosen = known.join(F.broadcast(share), "lang").where(place < F.col("share")).select(
        "number", (F.pmod(F.xxhash64(F.lit("cutoff"), "name"), F.lit(5)) == 0).alias("spare"), "body")

    def count(batches):
        for batch in batches:
            number, spare, bodies = batch.columns
            pairs = [np.unique(subwords(b.as_py()), return_counts=True) for b in bodies]
            yield pa.RecordBatch.from_arrays(
                [number, spare, *(pa.array([p[k].astype(np.int32).tobytes() for p in pairs], pa.binary()) for k in (0, 1))],
                ["number", "spare", "places", "times"])

    def learn(batches):
        rows = sorted((r["places"], r["times"], r["number"], r["spare"]) for b in batches for r in b.to_pylist() if r["places"])
        ready = [[], []]
        for places, times, number, spare in rows:
            times = np.frombuffer(times, np.int32).astype(np.float32)
            ready[spare].append((np.frombuffer(places, np.int32), times / times.sum(), number))
        logits = train(ready[0], len(languages))
        seen = np.array([shares @ logits[places] for places, shares, _ in ready[1]]).reshape(-1, len(languages))
        factor, cutoff = calibrate(seen, np.array([r[2] for r in ready[1]], int), max_error)
        yield pa.RecordBatch.from_arrays([pa.array([(logits * factor).astype(np.float32).tobytes()]), pa.array([cutoff])],
                                         ["logits", "cutoff"])

    counted = chosen.mapInArrow(count, "number int, spare boolean, places binary, times binary")
    (model,) = counted.repartition(1).mapInArrow(learn, "logits binary, cutoff double").collect()
    return LanguageModel(languages, np.frombuffer(model["logits"], np.float32).reshape(PLACES, -1), model["cutoff"])


def identify_language(text: Column, model: LanguageModel) -> Column:
    """``lang``, its probability as ``score`` and whether that makes it ``reliable``.

    A null text or one without letters gets ``und`` with a score of 0, and so does every text
    when the model knows no language. Unreliable predictions keep their language.
    """
    languages, logits, cutoff = model

    @F.arrow_udf("struct<lang: string, score: double, reliable: boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for body in texts:
            places = subwords(body.as_py() or "") if languages else ()
            if not len(places):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            # Long texts are averaged over how often each subword occurs, short ones over all.
            if len(places) > PLACES:
                total = np.bincount(places, minlength=PLACES) @ logits.astype(np.float64)
            else:
                total = logits[places].sum(axis=0, dtype=np.float64)
            chances = _softmax(total / len(places))
            names.append(languages[chances.argmax()])
            scores.append(float(chances.max()))
        sure = [n != UNKNOWN and s >= cutoff for n, s in zip(names, scores)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())],
                                          ["lang", "score", "reliable"])

    return identify(text)
