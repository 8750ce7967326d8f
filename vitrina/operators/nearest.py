"""Texts within a few edits of one another, found without comparing all pairs.

A text that is cut into one segment more than there may be edits keeps at least one segment
whole in every text that near, moved by no more places than there are edits. Segments are
therefore looked up by equality, and only texts that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def near_texts(left: DataFrame, right: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs (``a``, ``b``, ``edits``) of the texts in ``left.a`` and ``right.b`` that are near.

    An edit inserts, deletes or replaces one code point. Nulls are near nothing. A text
    should stand in each input once; copies give further pairs.
    """
    n = max_edits + 1

    def segment_start(number: F.Column) -> F.Column:
        return F.floor(F.col("size") * number / n).cast("int")

    def cut(df: DataFrame, sizes: F.Column) -> DataFrame:
        """One row for each size that the text on the right may have, and each of its segments."""
        return (df.withColumn("size", F.explode(sizes)).withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
                .withColumn("start", segment_start(F.col("segment")))
                .withColumn("width", segment_start(F.col("segment") + 1) - F.col("start")))

    keys = ["size", "segment", "part"]
    kept = cut(right.select("b"), F.array(F.length("b"))).select(
        "b", "size", "segment", F.substring("b", F.col("start") + 1, F.col("width")).alias("part"))
    sizes = F.sequence(F.greatest(F.length("a") - max_edits, F.lit(0)), F.length("a") + max_edits)
    probes = (cut(left.select("a"), sizes)
              .withColumn("moved", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))))
              .withColumn("at", F.col("start") + F.col("moved"))
              .where((F.col("at") >= 0) & (F.col("at") + F.col("width") <= F.length("a")))
              .select("a", "size", "segment", F.substring("a", F.col("at") + 1, F.col("width")).alias("part")).distinct())
    return (probes.join(kept, keys).select("a", "b").distinct()
            .withColumn("edits", F.levenshtein("a", "b")).where(F.col("edits") <= max_edits))
