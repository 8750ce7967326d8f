"""Tell rows whose key occurs again from rows that have theirs alone, without shuffling the rows.

The first pass counts the keys or their hashes, without the rows, and marks those that occur
more than once in a Bloom filter whose size follows their number. In the second pass a row
that the filter does not know has a key of its own; only the others need to be compared. At
any size about one unique key in a hundred is taken for a repeated one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from vitrina.session import cut_lineage

#: The filter consists of blocks of 2^16 places; each repeated hash marks two places of one block.
BLOCK_PLACES = 1 << 16
#: Places in the filter for each repeated hash.
PLACES_EACH = 16
#: Blocks that are sent to every executor, 128 MB in all. A larger filter is not made: the
#: rows then meet the repeated hashes in a shuffle.
MOST_BLOCKS = 1 << 14
_HASH = "_hash"


def _bit(place: Column) -> Column:
    """The place's bit in its 64-bit word."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))


def _places() -> list[Column]:
    """Two places in the hash's block, from its upper half; the lower half names the block."""
    return [F.shiftrightunsigned(F.col(_HASH), n).bitwiseAND(F.lit(BLOCK_PLACES - 1)) for n in (32, 48)]


def bloom_filter(hashes: DataFrame, blocks: int) -> DataFrame:
    """One row per ``block`` with its ``words`` of 64 places each, in which every hash has marked its two."""
    block = F.col(_HASH).bitwiseAND(F.lit(blocks - 1)).alias("block")
    marks = hashes.select(block, F.explode(F.array(*_places())).alias("place")).select(
        "block", F.shiftright("place", 6).alias("word"), _bit(F.col("place")).alias("bits"))
    words = BLOCK_PLACES // 64
    blank = hashes.sparkSession.range(blocks * words).select(
        F.floor(F.col("id") / words).alias("block"), (F.col("id") % words).alias("word"), F.lit(0).cast("long").alias("bits"))
    filled = marks.union(blank).groupBy("block", "word").agg(F.bit_or("bits").alias("bits"))
    return filled.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words")).select(
        "block", F.col("words.bits").alias("words"))


def possibly_repeated(rows: DataFrame, key: str, places_each: int = PLACES_EACH, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """``rows`` with ``again``: false only where no other row has the same ``key``. Nulls are equal."""
    hashed = rows.withColumn(_HASH, F.xxhash64(key))
    # Whole numbers are counted as they are: given in sequence, they are half as large in a shuffle as their hashes.
    counted = key if isinstance(rows.schema[key].dataType, IntegralType) else _HASH
    repeated = cut_lineage(hashed.groupBy(counted).count().where("count > 1").select(F.xxhash64(key).alias(_HASH) if counted == key else _HASH))
    blocks = 1 << (repeated.count() * places_each // BLOCK_PLACES).bit_length()
    if blocks > most_blocks:
        known = repeated.select(F.col(_HASH).alias("known")).distinct()
        return hashed.join(known, F.col(_HASH) == F.col("known"), "left").select(*rows.columns, F.col("known").isNotNull().alias("again"))
    marked = F.lit(True)
    for place in _places():
        marked = marked & (F.get("words", F.shiftright(place, 6).cast("int")).bitwiseAND(_bit(place)) != 0)
    # No more than ``most_blocks`` rows of 8 KB.
    return hashed.join(F.broadcast(bloom_filter(repeated, blocks)), F.col(_HASH).bitwiseAND(F.lit(blocks - 1)) == F.col("block")).select(
        *rows.columns, marked.alias("again"))
