"""Dealing documents to shards by jump consistent hashing.

A key walks an increasing sequence of shard numbers drawn from its own hashes; with
``n`` shards it lies in the last one below ``n``. No table of ring positions is kept, and
appending a shard moves only the rows that fall into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.columns import col
from vitrina.operators.ordering import number_rows

#: A key jumps about ln(n) times, so nearly all keys are done after this many draws.
_USUAL_JUMPS = 24
#: Bytes a stored row takes besides its text.
ROW_OVERHEAD = 16


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of each key. Null keys share one shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, draw: Column) -> Column:
        # The n-th hash of the key is its n-th random number in (0, 1], in steps of 2^-31.
        part = (F.shiftrightunsigned(F.xxhash64(key, draw), 33) + 1).cast("double") / 2.0 ** 31
        following = F.floor((state["next"] + 1).cast("double") / part)
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("shard"), following.alias("next")))

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    if shards <= _USUAL_JUMPS:
        return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["shard"]).cast("int")
    rest = F.sequence(F.lit(_USUAL_JUMPS + 1), F.lit(shards))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_USUAL_JUMPS)), start, jump,
        lambda s: F.when(s["next"] >= shards, s["shard"])
        .otherwise(F.aggregate(rest, s, jump, lambda t: t["shard"]))).cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and place of every row, one output row per input row.

    Returns ``key``, ``size`` (UTF-8 bytes of the text and a fixed overhead),
    ``text_crc32``, ``shard``, ``slot`` (numbers a shard's rows from 0 without gaps, by key)
    and ``grown_shard`` (the shard once one more is appended). The key and the number of
    shards alone decide the shard. Null texts count as empty, null keys as one key; rows
    repeated with the same key share its shard and get slots of their own. Other columns
    are ignored, and an empty input gives an empty result.
    """
    body = F.coalesce(col(text), F.lit(""))
    dealt = docs.select(
        col(key).alias("_key"),
        (F.octet_length(body) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        jump_shard(col(key), shards).alias("shard"),
        jump_shard(col(key), shards + 1).alias("grown_shard"))
    slots = number_rows(dealt, ["_key", "text_crc32", "size"], "slot", group_by=["shard"], start=0)
    return slots.select(F.col("_key").alias(key), "size", "text_crc32", "shard", "slot", "grown_shard")
