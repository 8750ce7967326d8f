"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints within ``max_distance`` bits are linked, and linked documents form a group.

The search follows the general pigeonhole principle. The 64 bits are cut into parts, with
bits that vary together in one part, and each part gets a threshold of its own; two
fingerprints within the distance must then agree up to the threshold in at least one
part. A dynamic programme picks the thresholds whose estimated probes and candidates are
fewest. Only fingerprints that meet another one in a part are looked at further.

Candidates are verified without comparing pairs, so a crowd of near copies costs no more
than its size: two fingerprints lie within a distance of d exactly when some 64-bit value
lies within the two halves of d from them. Each candidate is therefore listed under the
values around it, and those listed under one value are linked.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.columns import col
from vitrina.llm.components import connected_components
from vitrina.session import cut_lineage

BITS = 64
_SEED = 42
#: Shingles whose bits are counted at once; bounds the memory that a long text takes.
_BLOCK = 1 << 16


def fingerprint_of(text: str, words_per_shingle: int) -> int:
    """SimHash of one text as a signed 64-bit integer.

    Words are runs without ASCII white space, with A-Z in lower case; a bit is set when
    it is set in more than half of the shingles' hashes.
    """
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = (zip(*(words[i:] for i in range(words_per_shingle))) if len(words) >= words_per_shingle else [words])
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), itertools.repeat(_SEED))
    ones, total = np.zeros(BITS, np.int64), 0
    while len(block := np.fromiter(itertools.islice(hashes, _BLOCK), "<u8")):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words_per_shingle: int) -> Column:
    """SimHash of each text as a long; null and blank texts have fingerprint zero."""

    @F.arrow_udf(T.LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t or "", words_per_shingle) for t in texts.to_pylist()], pa.int64())

    return simhash(F.coalesce(text, F.lit("")))


# ------------------------------------------------------------------- parts and thresholds

@dataclass(frozen=True)
class Part:
    """Bits that are probed together, and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int


def bits_set_together(fingerprints: DataFrame) -> np.ndarray:
    """For every pair of bits, how many of the ``fp`` have both set (64 x 64 numbers)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
        i, j = np.indices((BITS, BITS))
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(together.ravel())],
                                         ["i", "j", "n"])

    sums = fingerprints.select("fp").mapInArrow(count, "i long, j long, n double").groupBy("i", "j").agg(F.sum("n"))
    together = np.zeros((BITS, BITS))
    for i, j, n in sums.collect():  # 4,096 rows for any input
        together[i, j] = n
    return together


def _grouped_bits(together: np.ndarray, total: int) -> list[int]:
    """All bits in an order in which each follows the one that it varies with most."""
    share = np.diag(together) / total
    spread = np.sqrt(share * (1 - share)) + 1e-9
    tie = np.abs(together / total - np.outer(share, share)) / np.outer(spread, spread)
    order = [int(np.argmax(tie.sum(axis=0)))]
    while len(order) < BITS:
        rest = [b for b in range(BITS) if b not in order]
        order.append(max(rest, key=lambda b: tie[b, order[-4:]].sum()))
    return order


def plan_parts(together: np.ndarray, total: int, max_distance: int, planned: int = 1 << 24) -> list[Part]:
    """The cheapest parts and thresholds that miss no pair within ``max_distance`` bits.

    The thresholds, each plus one, add up to ``max_distance`` + 1; a part with threshold
    -1 is not probed. A part costs its probes and the verification of the pairs expected
    to pass it, taken from how often its bits differ between two fingerprints. Costs are
    those of ``planned`` fingerprints at least, so that a growing corpus costs in
    proportion to its size and not to its chance meetings.
    """
    total = max(total, 1)
    share = np.diag(together) / total
    planned = max(planned, total)
    verified = 2 * sum(math.comb(BITS, k) for k in range((max_distance + 1) // 2 + 1))
    differ = 2 * share * (1 - share)
    order = _grouped_bits(together, total)
    best: tuple[float, list[Part]] = (math.inf, [])
    for n_parts in range(1, max_distance + 2):
        parts = [tuple(sorted(p.tolist())) for p in np.array_split(np.array(order), n_parts)]
        plans: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in parts:
            within = np.zeros(max_distance + 2)
            within[0] = 1
            for b in bits:
                within[1:] = within[1:] * (1 - differ[b]) + within[:-1] * differ[b]
                within[0] *= 1 - differ[b]
            following: dict[int, tuple[float, list[Part]]] = {}
            for used, (cost, chosen) in plans.items():
                for threshold in range(-1, max_distance + 1 - used):
                    probes = sum(math.comb(len(bits), k) for k in range(threshold + 1))
                    pairs = planned * planned / 2 * within[:threshold + 1].sum()
                    new = (cost + planned * probes + verified * pairs, [*chosen, Part(bits, threshold)])
                    if new[0] < following.get(used + threshold + 1, (math.inf,))[0]:
                        following[used + threshold + 1] = new
            plans = following
        best = min(best, plans[max_distance + 1], key=lambda p: p[0])
    return [p for p in best[1] if p.threshold >= 0]


# ------------------------------------------------------------------- probing and verifying

def _masks(bits: tuple[int, ...], radius: int) -> list[int]:
    """Signed 64-bit masks that flip up to ``radius`` of ``bits``, the one that flips none first."""
    flips = (sum(1 << b for b in some) for k in range(radius + 1) for some in itertools.combinations(bits, k))
    return [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in flips]


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def _with_company(fingerprints: DataFrame, parts: list[Part]) -> DataFrame:
    """The ``fp`` that agree with another one, up to the threshold, in at least one part."""
    probes = []
    for number, part in enumerate(parts):
        own = sum(1 << b for b in part.bits)
        own = own - (1 << BITS) if own >= 1 << (BITS - 1) else own
        probes.append(fingerprints.select(
            "fp", F.lit(number).alias("part"),
            F.posexplode(F.transform(_longs(_masks(part.bits, part.threshold)),
                                     lambda m: F.col("fp").bitwiseXOR(m).bitwiseAND(F.lit(own)))).alias("flip", "key")))
    probes = cut_lineage(functools.reduce(DataFrame.union, probes))
    met = (probes.groupBy("part", "key")
           .agg(F.count(F.lit(1)).alias("n"), F.max(F.col("flip") == 0).alias("is_own"))
           .where("n > 1 and is_own").select("part", "key"))
    return probes.join(met, ["part", "key"], "left_semi").select("fp")


def linked_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct ``fp`` that join all within ``max_distance`` bits.

    Every link spans at most that distance, and any two fingerprints within it are joined
    by such links; not every pair gets one of its own.
    """
    total = fingerprints.count()
    # Each fingerprint is listed many times from here on, so few of them make a full task.
    spread = lambda df: df.select("fp").repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")
    parts = plan_parts(bits_set_together(fingerprints), total, max_distance)
    near = len(_masks(tuple(range(BITS)), max_distance // 2))
    around = _masks(tuple(range(BITS)), (max_distance + 1) // 2)
    listed = spread(_with_company(spread(fingerprints), parts)).distinct().select(
        "fp", F.posexplode(F.transform(_longs(around), lambda m: F.col("fp").bitwiseXOR(m))).alias("flip", "middle"))
    # A middle has at most as many fingerprints around it as there are masks.
    groups = (listed.groupBy("middle")
              .agg(F.collect_list("fp").alias("fps"), F.min(F.when(F.col("flip") < near, F.col("fp"))).alias("a"))
              .where((F.size("fps") > 1) & F.col("a").isNotNull()))
    return groups.select("a", F.explode("fps").alias("b")).where("a <> b").distinct()


def _prints_and_roots(docs: DataFrame, words_per_shingle: int, max_distance: int, key: str,
                      text: str) -> tuple[DataFrame, DataFrame]:
    """``_key``, ``text_hash`` and ``fp`` of every document; smallest key and group (``root``) of every ``fp``."""
    prints = cut_lineage(docs.select(
        col(key).alias("_key"), F.xxhash64(F.coalesce(col(text), F.lit(""))).alias("text_hash"),
        fingerprint(col(text), words_per_shingle).alias("fp")))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("_key").alias("first")))
    roots = connected_components(linked_fingerprints(distinct, max_distance))
    return prints, cut_lineage(distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of every document, one output row per input row.

    Returns ``key``, ``text_hash`` (tells rows with the same key apart), ``fingerprint``
    (a long) and ``component_id``, the smallest key among the documents that links reach,
    the document itself included. Null and blank texts share fingerprint zero and are
    linked like any other. Repeated rows are kept; a null key never names a group unless
    all its keys are null. Other columns are ignored; an empty input gives an empty result.
    """
    prints, grouped = _prints_and_roots(docs, words_per_shingle, max_distance, key, text)
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    by_print = grouped.join(smallest, "root").select("fp", "component_id")
    return prints.join(by_print, "fp").select(
        F.col("_key").alias(key), "text_hash", F.col("fp").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the document of the smallest key from each near-duplicate group.

    All columns stay as they are. Rows repeated with the same key and text count as one
    document and stay together; of several texts with that key in a group, one stays. Groups
    are told apart by their texts alone, so keys may be null or repeated.
    """
    prints, grouped = _prints_and_roots(docs, words_per_shingle, max_distance, key, text)
    stays = F.min(F.struct(F.col("_key").isNull().alias("last"), F.col("_key").alias("k"), F.col("text_hash").alias("h")))
    kept = prints.join(grouped.select("fp", "root"), "fp").groupBy("root").agg(stays.alias("s")).select(
        F.col("s.k").alias("_kept_key"), F.col("s.h").alias("_kept_hash"))
    same = (col(key).eqNullSafe(F.col("_kept_key"))
            & (F.xxhash64(F.coalesce(col(text), F.lit(""))) == F.col("_kept_hash")))
    return docs.join(kept, same, "left_semi")
