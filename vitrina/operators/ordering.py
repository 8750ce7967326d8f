"""Ordered numbering without a single-task window.

A window with an ``ORDER BY`` and no ``PARTITION BY`` runs in one task. Here rows are
range-partitioned on the ordering, each range bucket numbers its own rows, a tiny
table of per-bucket totals is prefix-summed, and every row adds its bucket's offset.
Every step is a shuffle or a partition-local window, so the work spreads over the
cluster; the only unpartitioned step runs over one row per bucket.

Range bounds come from sampling the input, and an aggregate's output has no fixed row
order, so two evaluations could bucket a row differently. The bucketed rows are
therefore checkpointed once (into the cluster's checkpoint folder) and both the
per-row numbering and the per-bucket totals read that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vitrina.session import cut_lineage

_UNBOUNDED = Window.unboundedPreceding


def _range(df: DataFrame, n: int | None, keys: list[Column]) -> DataFrame:
    """Range-partition on ``keys``.

    Without an explicit count the shuffle width applies and adaptive execution may merge
    neighbouring ranges of small data; merged partitions stay contiguous, so partition
    ids still follow the ordering.
    """
    return df.repartitionByRange(n, *keys) if n else df.repartitionByRange(*keys)


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_totals(df: DataFrame, order_by: Sequence[str | Column], group_by: Sequence[str] = (),
                   weight: str | None = None, buckets: int | None = None,
                   upto: str = "_upto", total: str = "_total") -> DataFrame:
    """Add the running sum of ``weight`` (1 per row by default) in ``order_by`` order.

    ``upto`` is the inclusive running sum within the row's ``group_by`` group and
    ``total`` the group's full sum. Decimal weights give exact decimal sums, others are added
    as whole numbers. Rows that tie on ``group_by`` + ``order_by`` land in the same range
    bucket; their relative order is then arbitrary.
    """
    n = buckets
    group_cols = list(group_by)
    order_cols = _as_cols(order_by)
    if weight is None:
        return _running_counts(df, order_cols, group_cols, n, upto, total)
    exact = isinstance(df.schema[weight].dataType, DecimalType)
    w = F.col(weight) if exact else F.col(weight).cast("long")

    ranged = cut_lineage(_range(df.withColumn("_w", w), n, [F.col(g) for g in group_cols] + order_cols)
                         .withColumn("_bucket", F.spark_partition_id()))
    local = (Window.partitionBy("_bucket", *group_cols).orderBy(*order_cols)
             .rowsBetween(_UNBOUNDED, Window.currentRow))
    ranged = ranged.withColumn("_local", F.sum("_w").over(local))

    # One row per (bucket, group): at most buckets + groups - 1 rows.
    per_bucket = ranged.groupBy("_bucket", *group_cols).agg(F.sum("_w").alias("_btotal"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(_UNBOUNDED, -1)
    per_bucket = (per_bucket
                  .withColumn("_offset", F.coalesce(F.sum("_btotal").over(before), F.lit(0)))
                  .withColumn(total, F.sum("_btotal").over(Window.partitionBy(*group_cols)))
                  .drop("_btotal"))
    if not group_cols:
        # Size is bounded by the bucket count, so the broadcast is safe at any scale.
        per_bucket = F.broadcast(per_bucket)
    out = ranged.join(per_bucket, ["_bucket", *group_cols])
    running = F.col("_offset") + F.col("_local")
    out = out.withColumn(upto, running if exact else running.cast("long"))
    return out.drop("_w", "_bucket", "_local", "_offset")


def carry_forward(df: DataFrame, order_by: Sequence[str | Column], group_by: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Fill the nulls of ``columns`` with the last value before them in the row's group.

    ``order_by`` must be unique within a group. A group may span many range buckets: each
    bucket carries its own values on, and one row per (bucket, group) hands over what earlier
    buckets ended with. Nulls before a group's first value stay.
    """
    keys = [F.col(g) for g in group_by] + _as_cols(order_by)
    ranged = cut_lineage(_range(df, None, keys).withColumn("_bucket", F.spark_partition_id()))
    here = Window.partitionBy("_bucket", *group_by).orderBy(*_as_cols(order_by)).rowsBetween(_UNBOUNDED, Window.currentRow)
    carried = ranged.withColumns({c: F.last(c, ignorenulls=True).over(here) for c in columns})

    place = F.row_number().over(Window.partitionBy("_bucket", *group_by).orderBy(*_as_cols(order_by)))
    ends = carried.withColumn("_place", place).groupBy("_bucket", *group_by).agg(
        *[F.max_by(c, "_place").alias(f"_end_{c}") for c in columns])
    before = Window.partitionBy(*group_by).orderBy("_bucket").rowsBetween(_UNBOUNDED, -1)
    ends = ends.select("_bucket", *group_by, *[F.last(f"_end_{c}", ignorenulls=True).over(before).alias(f"_before_{c}") for c in columns])
    return carried.join(ends, ["_bucket", *group_by]).withColumns(
        {c: F.coalesce(c, f"_before_{c}") for c in columns}).drop("_bucket", *[f"_before_{c}" for c in columns])


def number_rows(df: DataFrame, order_by: Sequence[str | Column], id_col: str,
                group_by: Sequence[str] = (), start: Column | int = 1,
                buckets: int | None = None) -> DataFrame:
    """Number rows ``start``, ``start + 1``, ... in ``order_by`` order (per group).

    ``order_by`` must be unique within a group for the numbers to be deterministic.
    """
    out = running_totals(df, order_by, group_by, buckets=buckets, upto="_upto", total="_n")
    first = start if isinstance(start, Column) else F.lit(start)
    return (out.withColumn(id_col, (F.col("_upto") - 1 + first).cast("long"))
            .drop("_upto", "_n"))


#: Values whose starts are sent to every task; with more of them the rows are shuffled once.
MOST_SENT = 500_000


def whole_number_places(df: DataFrame, outer: str, inner: str, place: str, most_sent: int = MOST_SENT) -> DataFrame:
    """Add ``place``, a whole number that orders the rows as ``(outer, inner)`` does.

    The first row of every key is then found in a hash table: with a text in the order, each
    task would sort all its rows for it. ``inner`` is a whole number and neither is null. Every
    ``outer`` value gets as many places as its ``inner`` values span. ``df`` is read twice.
    """
    spans = df.groupBy(F.col(outer).alias("_of")).agg(F.min(inner).alias("_low"), F.max(inner).alias("_high"))
    ends = running_totals(spans.withColumn("_span", F.col("_high") - F.col("_low") + 1), ["_of"], weight="_span")
    starts = cut_lineage(ends.select("_of", (F.col("_upto") - F.col("_high")).alias("_start")))
    few = starts.count() <= most_sent
    placed = df.join(F.broadcast(starts) if few else starts, F.col(outer) == F.col("_of")).select(
        *df.columns, (F.col("_start") + F.col(inner)).alias(place))
    return placed if few else cut_lineage(placed)


def first_seen_order(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` with the smallest ``order_by`` tuple it appears at.

    Partial aggregation collapses repeated keys on the map side, so a key that holds a
    large share of the rows does not overload one task.
    """
    if len(order_by) == 1:
        return df.groupBy(*keys).agg(F.min(order_by[0]).alias(order_by[0]))
    first = F.min(F.struct(*[F.col(c) for c in order_by])).alias("_first")
    return (df.groupBy(*keys).agg(first)
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order_by]))


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
               values: Sequence[str]) -> DataFrame:
    """For every distinct ``keys``, the ``values`` of its first row by ``order_by``.

    ``min_by`` aggregates partially on the map side, so hot keys stay cheap.
    """
    picked = F.min_by(F.struct(*[F.col(v) for v in values]),
                      F.struct(*[F.col(o) for o in order_by])).alias("_v")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def distinct_keep_first(df: DataFrame, columns: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Rows equal in ``columns`` (nulls equal) kept once: the copy first by ``order_by``.

    Returns ``columns`` plus the ``order_by`` columns of the kept copy.
    """
    return first_seen_order(df, columns, order_by)


def _running_counts(df: DataFrame, order_cols: list[Column], group_cols: list[str], n: int | None,
                    upto: str, total: str) -> DataFrame:
    """Unweighted running counts with no shuffle beyond the range exchange.

    After the range exchange each partition is sorted, and a row's position in its
    bucket is read from ``monotonically_increasing_id`` (partition index in the high
    bits, record number in the low 33 bits). The checkpoint fixes those positions, and
    a table with one row per (bucket, group) supplies each group's first position in
    the bucket and the offsets of earlier buckets.
    """
    keys = [F.col(g) for g in group_cols] + order_cols
    ranged = cut_lineage(_range(df, n, keys).sortWithinPartitions(*keys)
                         .withColumn("_bucket", F.spark_partition_id())
                         .withColumn("_pos", F.monotonically_increasing_id()
                                     - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    per_bucket = ranged.groupBy("_bucket", *group_cols).agg(F.min("_pos").alias("_start"),
                                                            F.count(F.lit(1)).alias("_btotal"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(_UNBOUNDED, -1)
    per_bucket = (per_bucket
                  .withColumn("_offset", F.coalesce(F.sum("_btotal").over(before), F.lit(0)))
                  .withColumn(total, F.sum("_btotal").over(Window.partitionBy(*group_cols)))
                  .drop("_btotal"))
    if not group_cols:
        # Size is bounded by the bucket count, so the broadcast is safe at any scale.
        per_bucket = F.broadcast(per_bucket)
    out = ranged.join(per_bucket, ["_bucket", *group_cols])
    out = out.withColumn(upto, (F.col("_offset") + F.col("_pos") - F.col("_start") + 1).cast("long"))
    return out.drop("_bucket", "_pos", "_start", "_offset")
