"""Folder tables written once per micro-batch.

Each stream keeps its outputs and its state as Parquet folders partitioned by the
micro-batch id (``lote``). A batch writes every table partition at most once: when a
restart replays a batch whose partition is already there, the write is skipped. A write
goes to a folder of its own beside the tables and is renamed into place when complete, so
readers never meet a part of one. This needs a file system with atomic renames. State for
batch ``b`` is whatever lies in partitions before ``b``, so a replayed batch sees
exactly what its first attempt saw.

History that later batches look up by a key is also partitioned by the key's span
(``tramo``), so a batch reads only the spans of its own keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "lote"
SPAN_COL = "tramo"
#: Spans a key can fall into, which bounds the folders of a batch.
SPANS = 512


def span_of(key: Column) -> Column:
    """The span of a whole-number key: runs of 65,536 neighbours share one, and null goes with 0.

    Ids are given in sequence, so the keys of one batch lie in few spans.
    """
    return F.shiftright(F.coalesce(key.cast("long"), F.lit(0).cast("long")), 16).bitwiseAND(F.lit(SPANS - 1)).cast("int")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) when missing, so a stream can start before any data."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def partition_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/{BATCH_COL}={batch_id}"


def write_once(df: DataFrame, root: str, table: str, batch_id: int, key: str | None = None) -> None:
    """Write ``df`` as the ``batch_id`` partition of ``table`` unless already committed.

    With ``key``, the rows are kept apart by the span of that column.
    """
    path = partition_path(root, table, batch_id)
    spark = df.sparkSession
    if exists(spark, path):
        return
    attempt = f"{root.rstrip('/')}/_attempts/{table}-{batch_id}-{uuid.uuid4().hex}"
    if key:
        # Rebalancing gives a small span one file and splits a large one.
        df.withColumn(SPAN_COL, span_of(F.col(key))).hint("rebalance", SPAN_COL).write.partitionBy(SPAN_COL).parquet(attempt)
    else:
        df.write.parquet(attempt)
    ensure_folder(spark, path.rsplit("/", 1)[0])
    fs, source = _fs_path(spark, attempt)
    if not fs.rename(source, _fs_path(spark, path)[1]):
        raise RuntimeError(f"could not move {attempt} to {path}")


def store_once(df: DataFrame, root: str, table: str, batch_id: int) -> DataFrame:
    """Write ``df`` as :func:`write_once` does and return a scan of what the batch has stored."""
    write_once(df, root, table, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(partition_path(root, table, batch_id))


def write_all_once(tables: Mapping[str, DataFrame], root: str, batch_id: int,
                   keys: Mapping[str, str] | None = None) -> None:
    """Write several tables of a batch side by side, each as :func:`write_once` does.

    ``keys`` names the key column of tables that are kept apart by one. If a write fails,
    the others end first and the error is raised.
    """
    keys = keys or {}
    with ThreadPoolExecutor(len(tables)) as pool:
        writes = [pool.submit(inheritable_thread_target(df.sparkSession)(write_once), df, root, name, batch_id, keys.get(name))
                  for name, df in tables.items()]
    for write in writes:
        write.result()


def read_table(spark: SparkSession, root: str, table: str, schema: str,
               before: int | None = None, spans: Sequence[int] | None = None) -> DataFrame | None:
    """All committed rows of ``table``, or those of batches before ``before``.

    ``spans`` reads only these spans of a table that was written with a key.
    """
    path = f"{root.rstrip('/')}/{table}"
    if not exists(spark, path):
        return None
    parts = f"{BATCH_COL} BIGINT" + (f", {SPAN_COL} INT" if spans is not None else "")
    df = spark.read.schema(f"{schema}, {parts}").option("basePath", path).parquet(path)
    if spans is not None:
        df = df.where(F.col(SPAN_COL).isin(list(spans)))
    if before is not None:
        df = df.where(F.col(BATCH_COL) < before)
    return df.drop(BATCH_COL, SPAN_COL)


def read_or_empty(spark: SparkSession, root: str, table: str, schema: str,
                  before: int | None = None) -> DataFrame:
    df = read_table(spark, root, table, schema, before)
    return df if df is not None else spark.createDataFrame([], schema)


def arriving_files(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """A stream over the Parquet files that arrive in ``folder``; None takes all that are there at once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
