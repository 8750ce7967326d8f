"""Encoding texts to SentencePiece ids and decoding them, on whole texts.

In a vocabulary without pieces that continue past a white-space marker, every run of
markers with the word after it is segmented on its own. Each task keeps a table of the
distinct marked words it has met, has the library segment each of them once, and builds
a text's ids by joining the table's entries in the order of the words.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "▁"
_MARKED_WORD = re.compile(" +[^ ]*")
_ID = np.dtype("<i4")


class MarkedWords(dict):
    """Marked word to the bytes of its ids; a word not met yet is segmented on demand.

    ``limit`` bounds the table: it starts afresh between two texts once it has grown
    beyond that, and words over ``longest`` characters are never stored.
    """

    def __init__(self, model_file: str, limit: int = 200_000, longest: int = 48):
        super().__init__()
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.limit, self.longest = limit, longest
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces):
            raise ValueError("pieces of this model cross white-space markers")
        self.lone_marker = self.processor.piece_to_id(MARKER)

    def __missing__(self, marked: str) -> bytes:
        # The library puts one marker in front of what it encodes, but none before nothing.
        ids = [self.lone_marker] if marked == " " else self.processor.encode(marked[1:])
        packed = np.array(ids, _ID).tobytes()
        if len(marked) <= self.longest:
            self[marked] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if not text:
            return b""
        if len(self) > self.limit:
            self.clear()
        words = _MARKED_WORD.findall(" " + text.replace(MARKER, " "))
        return b"".join(map(self.__getitem__, words))


@functools.lru_cache(maxsize=1)
def _words(model_file: str) -> MarkedWords:
    """The table of this Python worker, which serves all its tasks."""
    return MarkedWords(model_file)


def encode_pieces(text: Column, model_file: str) -> Column:
    """Ids of each text as the library gives them, without begin or end ids; null counts as empty."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        words = _words(model_file)
        packed = [words.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(p) // _ID.itemsize for p in packed)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), _ID)))

    return encode(F.coalesce(text, F.lit("")))


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text that the library decodes from each array of ids; null counts as no ids."""

    @F.arrow_udf(T.StringType())
    def decode(arrays: pa.Array) -> pa.Array:
        decode_ids = _words(model_file).processor.decode
        values = arrays.values.to_numpy(zero_copy_only=False)
        ends = arrays.offsets.to_numpy()
        return pa.array([decode_ids(values[a:b].tolist()) if b > a else "" for a, b in zip(ends, ends[1:])],
                        pa.string())

    return decode(F.coalesce(ids, F.array().cast("array<int>")))
