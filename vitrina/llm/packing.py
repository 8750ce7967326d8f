"""Packing documents into training sequences of a fixed number of tokens.

Lengths are packed, not documents: how many pieces there are of each length decides which
lengths share a sequence (longest first, each into the sequences with the most room), and
the pieces of a length are then dealt to those places by their rank. The plan depends on
the capacity alone and never on the number of documents.
"""

from __future__ import annotations

import base64
import functools
import heapq
import re
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.columns import ROW, TEXT, packed, unpacked
from vitrina.operators.ordering import number_rows
from vitrina.session import cut_lineage

#: How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
END_OF_TEXT = "<|endoftext|>"
#: White space of a length on which matching the split pattern would run out of stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@functools.lru_cache(maxsize=2)
def _encoding(ranks_file: str):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, Path(ranks_file).read_bytes().splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def encode(encoding, text: str) -> np.ndarray:
    """The ids of ``text``. Very long white space is encoded apart, cut off where the split pattern cuts it:
    before its last character if a word follows, else at its end."""
    ids, done = [], 0
    for space in _LONG_SPACE.finditer(text):
        last = space.end() == len(text) or text.startswith(END_OF_TEXT, space.end())
        end = space.end() if last else space.end() - 1
        ids += [encoding.encode_to_numpy(text[done:space.start()], allowed_special="all"),
                encoding._encode_single_piece(text[space.start():end])]
        done = end
    rest = encoding.encode_to_numpy(text[done:], allowed_special="all")
    return np.concatenate([*ids, rest]) if ids else rest


def token_pieces(text: Column, ranks_file: str, capacity: int, end_id: int) -> Column:
    """Each text's ids followed by ``end_id``, cut into pieces of ``capacity`` ids and a last one.

    A piece has its ``ids`` as little-endian unsigned 32-bit integers, the ids before it as
    ``start`` and all ids of its document as ``doc_tokens``. The end-of-text string inside a
    text becomes its special id. Null counts as empty, which gives the end id alone.
    """

    @F.arrow_udf("array<struct<start: long, ids: binary, doc_tokens: long>>")
    def cut(texts: pa.Array) -> pa.Array:
        encoding, end = _encoding(ranks_file), np.array([end_id], "<u4").tobytes()
        # Arrow takes the ids of the whole batch as they lie here, without another copy.
        ids, ends, starts, totals, pieces = bytearray(), [0], [], [], [0]
        for t in texts:
            first = len(ids)
            ids += encode(encoding, t.as_py() or "").astype("<u4", copy=False).data
            ids += end
            total = (len(ids) - first) // 4
            for start in range(0, total, capacity):
                starts.append(start)
                totals.append(total)
                ends.append(first + 4 * min(start + capacity, total))
            pieces.append(len(starts))
        raw = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.array(ends, pa.int32()).buffers()[1], pa.py_buffer(ids)])
        rows = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), raw, pa.array(totals, pa.int64())],
                                          ["start", "ids", "doc_tokens"])
        return pa.ListArray.from_arrays(pa.array(pieces, pa.int32()), rows)

    return cut(F.coalesce(text, F.lit("")))


def tokenized_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 1,
                     carry: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per piece: the carried columns, ``start``, ``length``, ``ids`` and ``doc_tokens``.

    ``start`` counts the document's ids before the piece and ``doc_tokens`` all its ids,
    the end id included. Every document gives at least one piece. An empty input gives an
    empty result.
    """
    pieces = packed(docs, text, carry).select(
        ROW, F.inline(token_pieces(F.col(TEXT), ranks_file, capacity, end_id)))
    return unpacked(pieces.withColumn("length", (F.octet_length("ids") / 4).cast("long")), carry,
                    ["start", "length", "ids", "doc_tokens"])


class Place(NamedTuple):
    """Pieces of one length, by rank, in as many sequences that follow one another."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Place]:
    """Where the pieces of each length go, from how many there are of each length.

    Lengths are placed longest first into the sequences that are shortest so far. Where none
    has room, just enough new ones are opened for the pieces left of that length.
    """
    places, opened = [], 0
    packs: list[tuple[int, int, int]] = []  # tokens so far, first sequence, sequences
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if not packs or packs[0][0] + length > capacity:
                new = -(-left // (capacity // length))
                heapq.heappush(packs, (0, opened, new))
                opened += new
            filled, first, sequences = heapq.heappop(packs)
            count = min(sequences, left)
            places.append(Place(length, rank, count, first, filled))
            if count < sequences:
                heapq.heappush(packs, (filled, first + count, sequences - count))
            if filled + length < capacity:
                heapq.heappush(packs, (filled + length, first, count))
            rank, left = rank + count, left - count
    return places


def pack_sequences(pieces: DataFrame, order_by: Sequence[str], capacity: int = 2048,
                   length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies.

    Sequence ids have no gaps, nor have the offsets within a sequence. Lengths must lie
    between 1 and ``capacity``. Pieces of a length are ranked by ``order_by``; rows that tie
    there, repeated ones included, still get places of their own. ``sequence_id`` and
    ``offset`` of the input are replaced. An empty input gives an empty result.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset")
    ranked = cut_lineage(number_rows(rows, list(order_by), "_rank", group_by=[length], start=0))
    histogram = {n: count for n, count in ranked.groupBy(length).count().collect()}  # at most ``capacity`` rows
    if histogram and not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    places = spark.createDataFrame(
        plan_packs(histogram, capacity),
        "_length long, _first_rank long, _count long, _first_sequence long, offset long")
    # The plan has a few places for each length up to the capacity, for any number of rows.
    at = (F.col(length) == F.col("_length")) & F.col("_rank").between(
        F.col("_first_rank"), F.col("_first_rank") + F.col("_count") - 1)
    return ranked.join(F.broadcast(places), at).select(
        *rows.columns, (F.col("_first_sequence") + F.col("_rank") - F.col("_first_rank")).alias("sequence_id"), "offset")
