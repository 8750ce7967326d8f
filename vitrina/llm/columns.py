"""Carrying a caller's columns through an operator without name clashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "_row"
TEXT = "_text"
KEY = "_key"


def col(name: str) -> Column:
    """The column of exactly that name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, text: str, carry: Iterable[str], key: str | None = None) -> DataFrame:
    """``df`` as a struct of the carried columns, the text (null as empty) and, if named, the key."""
    kept = F.struct(*[col(c).alias(c) for c in carry]).alias(ROW)
    keys = [col(key).alias(KEY)] if key else []
    return df.select(kept, F.coalesce(col(text), F.lit("")).alias(TEXT), *keys)


def unpacked(df: DataFrame, carry: Iterable[str], results: Iterable[str]) -> DataFrame:
    """The carried columns followed by ``results``; a carried column named like a result gives way."""
    results = list(results)
    taken = {r.lower() for r in results}
    return df.select(*[F.col(ROW).getField(c).alias(c) for c in carry if c.lower() not in taken],
                     *[F.col(r) for r in results])
