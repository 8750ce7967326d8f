"""Ranked lexical search: the documents that share the most telling terms with each item.

A document is a sparse vector of how much each term counts in it, and an item's score is
the inner product with the weights of its terms. The documents of a task lie in ball trees:
a subtree's centroid and radius bound the score of every document below it, so an item
visits the most promising subtrees first and stops where no bound reaches its worst hit.
One radius over all terms says little about texts, which differ in hundreds of them;
balls therefore also have a radius along each term, and the lesser bound counts.
Bounds are rounded up and the documents that are left are scored in whole numbers, so the
result is exactly that of scoring every document.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.columns import col
from vitrina.session import cut_lineage

#: Digits, letters and all beyond ASCII stay, capital letters become small, the rest parts terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Documents and vector entries of one tree, and the most documents of a leaf.
TREE_ROWS, TREE_ENTRIES, LEAF_ROWS = 1 << 14, 1 << 21, 32
#: Text of the items that are searched for together, in bytes.
ITEM_BYTES = 1 << 20


def terms(text: str) -> list[bytes]:
    """The terms of ``text``, repeated ones included."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


class Corpus(NamedTuple):
    """Documents with a term, the terms of all documents, and the documents that hold each item term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(df) + 1))) for df in self.holding], np.int64)

    def impact(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term counts that occurs ``times`` in a document of ``length`` terms."""
        return 1_000_000_000 * times // (1000 * times + 20 * (50 + 50 * length * self.documents // max(self.terms, 1)))


class Items(NamedTuple):
    """The terms of each item, one item after the other, with their weights."""

    places: np.ndarray
    weights: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, places: Sequence[np.ndarray], weights: np.ndarray) -> Items:
        together = np.concatenate(places)
        return cls(together, weights[together], np.cumsum([0, *map(len, places[:-1])]))


class Rows(NamedTuple):
    """Sparse vectors, one after the other; none is empty."""

    number: np.ndarray
    places: np.ndarray
    impact: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def take(self, chosen: np.ndarray) -> Rows:
        sizes = self.sizes[chosen]
        at = np.repeat(self.starts[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return Rows(self.number[chosen], self.places[at], self.impact[at], sizes)


class Ball(NamedTuple):
    """A subtree: the most that each item can score in it, how far it reaches along each
    term, and its two halves or its documents."""

    bounds: np.ndarray
    reach: np.ndarray | None
    halves: tuple[Ball, Ball] | None
    rows: Rows | None


def grow_tree(rows: Rows, items: Items, roots: np.ndarray) -> Ball:
    """The ball tree over ``rows``. ``roots`` are the square roots of all terms' weights: each
    weight is shared evenly between the document's vector and the item's, which keeps balls small."""
    starts, values = rows.starts, rows.impact * roots[rows.places]
    dot = lambda dense: np.add.reduceat(values * dense[rows.places], starts)
    squares = np.add.reduceat(values * values, starts)
    centre = np.bincount(rows.places, values, len(roots)) / len(starts)
    apart = squares - 2 * dot(centre) + centre @ centre
    # Rounding errors are far below a billionth of the terms that are added up.
    radius = math.sqrt(max(apart.max(), 0) + 1e-9 * (squares.max() + centre @ centre))
    shares = roots[items.places]
    bounds = np.add.reduceat(centre[items.places] * shares, items.starts) + radius * np.sqrt(
        np.add.reduceat(shares * shares, items.starts))
    bounds = bounds * (1 + 1e-9) + 1

    def ball(reach: np.ndarray, halves: tuple[Ball, Ball] | None, own: Rows | None) -> Ball:
        along = np.add.reduceat(reach[items.places] * items.weights, items.starts)
        return Ball(np.minimum(bounds, along), reach, halves, own)

    if len(starts) <= LEAF_ROWS:
        reach = np.zeros(len(roots), np.int64)  # centroid and radius of a term together: its largest value
        np.maximum.at(reach, rows.places, rows.impact)
        return ball(reach, None, rows)

    def distance(row: int) -> np.ndarray:
        dense = np.zeros(len(roots))
        part = slice(starts[row], starts[row] + rows.sizes[row])
        dense[rows.places[part]] = values[part]
        return squares - 2 * dot(dense)

    first = distance(int(apart.argmax()))
    order = np.argsort(first - distance(int(first.argmax())), kind="stable")
    half = len(order) // 2
    near, far = (grow_tree(rows.take(np.sort(part)), items, roots) for part in (order[:half], order[half:]))
    # Only the bounds are needed from here on.
    return ball(np.maximum(near.reach, far.reach), (near._replace(reach=None), far._replace(reach=None)), None)


class Best:
    """The best hits of each item so far: highest score first, of equal ones the smallest key."""

    def __init__(self, items: Items, vocabulary: int, top: int):
        self.items, self.top = items, top
        self.hits: list[list[tuple]] = [[] for _ in items.starts]
        self.dense = np.zeros(vocabulary, np.int64)
        self.scored = 0

    def search(self, tree: Ball, keys: Sequence) -> None:
        """Take in the documents of ``tree``; ``keys`` has the key of each row number."""
        ends = [*self.items.starts[1:], len(self.items.places)]
        for item, (start, end) in enumerate(zip(self.items.starts, ends)):
            places = self.items.places[start:end]
            self.dense[places] = self.items.weights[start:end]
            hits = self.hits[item]
            waiting, pushed = [(-tree.bounds[item], 0, tree)], 0
            while waiting:
                bound, _, ball = heapq.heappop(waiting)
                least = hits[-1][0] if len(hits) == self.top else -1  # scores are kept as negative numbers
                if bound > least:
                    break
                if ball.halves:
                    for half in ball.halves:
                        pushed += 1
                        heapq.heappush(waiting, (max(bound, -half.bounds[item]), pushed, half))
                    continue
                rows = ball.rows
                scores = np.add.reduceat(rows.impact * self.dense[rows.places], rows.starts)
                self.scored += len(scores)
                good = np.flatnonzero(scores >= -least)
                if len(good):
                    found = ((-int(scores[r]), keys[rows.number[r]]) for r in good)
                    hits[:] = heapq.nsmallest(self.top, [*hits, *found], key=lambda h: (h[0], h[1] is not None, h[1]))
            self.dense[places] = 0


def _vectors(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Number of terms of each document, and how often it holds those of the vocabulary."""

    def count(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            lengths, places, times = [], [], []
            for body in batch.column(1):
                found = terms(body.as_py() or "")
                known = [(vocabulary[t], n) for t, n in Counter(found).items() if t in vocabulary]
                both = np.array(known, np.int32).reshape(-1, 2)
                lengths.append(len(found))
                places.append(both[:, 0].tobytes())
                times.append(both[:, 1].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(places, pa.binary()),
                                              pa.array(times, pa.binary())], ["key", "length", "places", "times"])

    kind = docs.select(col(key).alias("key")).schema["key"].dataType
    schema = T.StructType().add("key", kind).add("length", "long").add("places", "binary").add("times", "binary")
    return cut_lineage(docs.select(col(key).alias("key"), col(text).alias("body")).mapInArrow(count, schema))


def _corpus(vectors: DataFrame, size: int) -> Corpus:
    """Statistics over all documents for a vocabulary of that size."""

    def held(batches: Iterable[pa.RecordBatch]):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for places in batch.column(0):
                total[np.frombuffer(places.as_py(), np.int32)] += 1
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], ["place", "documents"])

    documents, all_terms = vectors.agg(F.count(F.when(F.col("length") > 0, 1)), F.sum("length")).first()
    # One row for each term of the vocabulary at most.
    found = vectors.select("places").mapInArrow(held, "place long, documents long").groupBy("place").agg(F.sum("documents").alias("n")).toArrow()
    holding = np.zeros(size, np.int64)
    holding[found["place"].to_numpy()] = found["n"].to_numpy()
    return Corpus(documents, all_terms or 0, holding)


def _hits(vectors: DataFrame, corpus: Corpus, items: Items, top: int) -> DataFrame:
    """The ``top`` best documents of each task for each item: ``item``, ``key`` and ``score``."""
    roots = np.sqrt(corpus.weights())

    def search(batches: Iterable[pa.RecordBatch]):
        best, keys, parts, entries, kind = Best(items, len(roots), top), [], [], 0, None

        def finish():
            sizes = np.array([len(p) for p, _ in parts])
            rows = Rows(np.arange(len(parts)), np.concatenate([p for p, _ in parts]), np.concatenate([i for _, i in parts]), sizes)
            best.search(grow_tree(rows, items, roots), keys)

        for batch in batches:
            kind = batch.schema.field(0).type
            for row_key, length, places, times in zip(*(c.to_pylist() for c in batch.columns)):
                if not places:
                    continue
                keys.append(row_key)
                parts.append((np.frombuffer(places, np.int32), corpus.impact(np.frombuffer(times, np.int32).astype(np.int64), length)))
                entries += len(parts[-1][0])
                if len(parts) >= TREE_ROWS or entries >= TREE_ENTRIES:
                    finish()
                    keys, parts, entries = [], [], 0
        if parts:
            finish()
        if kind is not None:
            rows = [(item, row_key, -score) for item, hits in enumerate(best.hits) for score, row_key in hits]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], kind), pa.array(columns[2], pa.int64())],
                                             ["item", "key", "score"])

    schema = T.StructType().add("item", "integer").add("key", vectors.schema["key"].dataType).add("score", "long")
    return vectors.mapInArrow(search, schema)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, key: str = "doc_id", item_key: str = "item_id",
                   text: str = "text") -> DataFrame:
    """The ``top`` documents of each item with a score above 0: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Equal scores rank by ascending key, nulls first; rows that repeat a key rank one by one.
    Items that share a key are one item with the terms of all. Null texts have no terms, and
    items or documents without terms are in no result. Items are searched for in blocks of
    about a megabyte of text; each block reads all documents.
    """
    spark = docs.sparkSession
    asked = items.select(col(item_key).alias("item_id"), F.coalesce(col(text), F.lit("")).alias("body"))
    blocks = -(-(asked.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // ITEM_BYTES)
    names = T.StructType().add("item", "integer").add("item_id", asked.schema["item_id"].dataType)
    found = spark.createDataFrame([], names).select("item_id", F.lit(None).cast(docs.select(col(key)).schema[0].dataType).alias("key"),
                                                    F.lit(0).cast("long").alias("score"))
    for block in range(blocks):
        words: dict = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            words.setdefault(row["item_id"], set()).update(terms(row["body"]))
        words = {item: sorted(own) for item, own in words.items() if own}
        if not words:
            continue
        vocabulary = {t: i for i, t in enumerate(sorted({t for own in words.values() for t in own}))}
        vectors = _vectors(docs, key, text, vocabulary)
        corpus = _corpus(vectors, len(vocabulary))
        hits = _hits(vectors, corpus, Items.of([np.array([vocabulary[t] for t in own]) for own in words.values()], corpus.weights()), top)
        # As many names as the block has items.
        found = found.unionByName(hits.join(F.broadcast(spark.createDataFrame(list(enumerate(words)), names)), "item").drop("item"))
    order = [F.desc("score"), F.asc_nulls_first("key")]
    part = F.pmod(F.xxhash64("key"), F.lit(64))  # an item's hits come from every task, so they are thinned out in parts first
    thin = found.withColumn("_part", part).withColumn("_place", F.row_number().over(Window.partitionBy("item_id", "_part").orderBy(*order)))
    return thin.where(F.col("_place") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(
        F.col("rank") <= top).select(F.col("item_id").alias(item_key), "rank", F.col("key").alias(key), "score")
