"""Exact duplicates, shuffling only the rows that a Bloom filter finds possibly repeated.

The first pass counts the hashes of the texts, without the texts, and marks those that
occur more than once in a filter whose size follows their number. In the second pass a row
that the filter does not know has a text of its own and goes straight through; only the
other rows are shuffled and compared in full. At any size about one unique text in a
hundred is taken for a repeated one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from vitrina.llm.columns import KEY, ROW, TEXT, col, packed, unpacked
from vitrina.operators import repeats
from vitrina.session import cut_lineage

#: Places in the filter for each repeated hash, and the most blocks it may have.
PLACES_EACH, MOST_BLOCKS = repeats.PLACES_EACH, repeats.MOST_BLOCKS


def possibly_repeated(rows: DataFrame) -> DataFrame:
    """``rows`` with ``again``: false only where no other row has the same text."""
    return repeats.possibly_repeated(rows, TEXT, PLACES_EACH, MOST_BLOCKS)


def mark_duplicates(docs: DataFrame, carry: Sequence[str] | None = None, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest key.

    Returns the carried columns (all by default) of every row, then ``keep_id`` (key of the
    row that stays), ``group_size``, ``kept`` and ``text_sha256``. Texts are equal when
    identical; null counts as empty. Of rows repeated with the same key and text one is
    kept. A null key stays only where a text has no other. A carried column named like a
    result gives way to it. An empty input gives an empty result.
    """
    carry = list(docs.columns if carry is None else carry)
    tested = possibly_repeated(packed(docs, text, carry, key))
    sha = F.sha2(F.encode(F.col(TEXT), "UTF-8"), 256).alias("text_sha256")
    alone = tested.where("not again").select(
        ROW, F.col(KEY).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), sha)
    again = tested.where("again").select(ROW, KEY, sha)
    # Written, so that the join can split the rows of a text with very many copies.
    groups = cut_lineage(again.groupBy("text_sha256").agg(F.max(KEY).alias("_last"), F.count(F.lit(1)).alias("_size"))
                         .where("_size > 1"))
    copy = F.row_number().over(Window.partitionBy("text_sha256", KEY).orderBy(F.lit(1)))
    compared = again.withColumn("_copy", copy).join(groups, "text_sha256", "left").select(
        ROW, F.when(F.col("_size") > 1, F.col("_last")).otherwise(F.col(KEY)).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).alias("group_size"), KEY, "_copy", "text_sha256").select(
        ROW, "keep_id", "group_size", (F.col(KEY).eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
        "text_sha256")
    return unpacked(alone.union(compared), carry, ["keep_id", "group_size", "kept", "text_sha256"])


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without all but one row of each text, the one with the largest key; columns unchanged."""
    whole = docs.select(F.struct(*[col(c).alias(c) for c in docs.columns]).alias("doc"))
    marked = mark_duplicates(whole.select("doc", F.col("doc").getField(key).alias("doc_key"),
                                          F.col("doc").getField(text).alias("doc_text")),
                             ["doc"], "doc_key", "doc_text")
    return marked.where("kept").select("doc.*")
