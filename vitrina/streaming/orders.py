"""Load the star incrementally as order export files arrive.

The stream reads export files (Parquet, the store_orders layout) in arrival order,
one or more whole files per micro-batch. Exports must arrive in the order of their
``source_file`` names; one that comes late stops the stream before it writes anything. Each batch is cleaned, refused and loaded by
the warehouse rules, judged against everything loaded before: a row equal in the 12
business columns to an earlier one is dropped, an order id already loaded refuses the
row, and new dimension keys get ids after those already given. The final star equals a
one-shot load of all files.

Outputs (folder tables under ``state_root``, partitioned by batch): the five
dimensions, ``facts_ventas``, ``order_quarantine``, ``seen`` (rows without repeats as exported,
the de-duplication state), ``loaded_sales`` (order id, purchase date and total of every
loaded row, also the input of the monthly totals stream) and ``arrivals`` (the last file
name of each batch). Loaded and refused rows are partitioned by order id, so a batch finds
the ids that come again in the spans its own ids fall into. Only for those it looks into
``seen``, whose rows stay in the order they arrived in and are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina.plans import warehouse as wh
from vitrina.sources.tables import STORE_ORDERS_SCHEMA
from vitrina.streaming.batches import (SPAN_COL, arriving_files, ensure_folder, read_or_empty, read_table, span_of,
                                       store_once, write_all_once, write_once)

SEEN_SCHEMA = ("order_id BIGINT, purchase_date STRING, customer_id BIGINT, customer_gender STRING, "
               "customer_age INT, product_name STRING, product_category STRING, "
               "product_price DECIMAL(10,2), quantity INT, order_total DECIMAL(10,2), "
               "payment_method STRING, shipping_region STRING")
LOADED_SALES_SCHEMA = "order_id BIGINT, fecha DATE, total_orden DECIMAL(10,2)"
STORE_ORDERS_COLUMNS = [c.split()[0] for c in STORE_ORDERS_SCHEMA.split(", ")]
DIM_SCHEMAS = {name: ddl.replace("VARCHAR(10)", "STRING").replace("VARCHAR(20)", "STRING")
               .replace("VARCHAR(50)", "STRING").replace("VARCHAR(100)", "STRING")
               for name, ddl in wh.STAR_DDL.items()}


class LateExport(RuntimeError):
    """An export file arrived after one with a later name; nothing of its batch was written."""


def load_batch(batch: DataFrame, batch_id: int, state_root: str, any_order: bool = False) -> None:
    """Load one micro-batch of export rows on top of the batches before it."""
    spark = batch.sparkSession
    # One row; the set holds at most as many numbers as there are spans.
    spans, first_file, last_file = batch.agg(
        F.collect_set(span_of(F.col("order_id"))), F.min("source_file"), F.max("source_file")).first()
    latest = read_or_empty(spark, state_root, "arrivals", "last_file STRING", before=batch_id).agg(F.max("last_file")).first()[0]
    if not any_order and first_file and latest and first_file < latest:
        raise LateExport(f"{first_file} arrived after {latest}")
    loaded = read_table(spark, state_root, "loaded_sales", LOADED_SALES_SCHEMA, before=batch_id, spans=spans)
    refused = read_table(spark, state_root, "order_quarantine", wh.QUARANTINE_DDL, before=batch_id, spans=spans)
    prior = wh.StarState(
        seen=read_table(spark, state_root, "seen", SEEN_SCHEMA, before=batch_id),
        # Every row seen was either loaded or refused.
        seen_ids=None if loaded is None or refused is None else loaded.select("order_id").union(refused.select("order_id")),
        fact_ids=loaded,
        dims={d: read_table(spark, state_root, d, DIM_SCHEMAS[d], before=batch_id)
              for d in wh.DIMENSION_TABLES})
    inc = wh.plan_increment(batch.select(*STORE_ORDERS_COLUMNS), prior,
                            store=lambda rows: store_once(rows, state_root, "seen", batch_id))
    write_all_once({
        **inc.new_dims,
        "order_quarantine": inc.quarantine,
        "arrivals": spark.createDataFrame([(last_file,)], "last_file STRING"),
    }, state_root, batch_id, keys={"order_quarantine": "order_id"})
    dims = {d: read_or_empty(spark, state_root, d, DIM_SCHEMAS[d], before=batch_id + 1)
            for d in wh.DIMENSION_TABLES}
    write_all_once({
        wh.FACT_TABLE: wh.fact_rows(inc.loaded, dims),
        "loaded_sales": inc.loaded.select("order_id", "fecha", F.col("order_total").alias("total_orden")),
    }, state_root, batch_id, keys={"loaded_sales": "order_id"})


def start_order_stream(spark: SparkSession, export_dir: str, state_root: str, checkpoint: str,
                       files_per_batch: int | None = 1, available_now: bool = True,
                       any_order: bool = False) -> StreamingQuery:
    """Start loading export files from ``export_dir``; progress lives in ``checkpoint``.

    A micro-batch takes ``files_per_batch`` files, or with None all that have arrived.
    Restarting with the same checkpoint resumes after the last committed batch. A file that
    arrives after one with a later name raises ``LateExport``; with ``any_order`` it is
    loaded, and rows that arrived first win over it.
    """
    source = arriving_files(spark, export_dir, STORE_ORDERS_SCHEMA, files_per_batch)
    writer = (source.writeStream.foreachBatch(lambda df, b: load_batch(df, b, state_root, any_order))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_star(spark: SparkSession, state_root: str) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """The star loaded so far: (dimensions, fact, quarantine)."""
    dims = {d: read_or_empty(spark, state_root, d, DIM_SCHEMAS[d]) for d in wh.DIMENSION_TABLES}
    fact = read_or_empty(spark, state_root, wh.FACT_TABLE, DIM_SCHEMAS[wh.FACT_TABLE])
    quarantine = read_or_empty(spark, state_root, "order_quarantine", wh.QUARANTINE_DDL)
    return dims, fact, quarantine


def start_monthly_totals_stream(spark: SparkSession, state_root: str, output: str,
                                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-month sales totals of the loaded rows current as batches are loaded.

    A stateful streaming aggregation over ``loaded_sales``: each new batch of loaded
    rows adds to the totals of its own purchase months, however old. After every
    trigger the complete table of month totals is published as a new snapshot
    partition of ``output`` (see :func:`current_monthly_totals`). The running totals
    live in the streaming state store under ``checkpoint``.
    """
    loaded_dir = f"{state_root.rstrip('/')}/loaded_sales"
    ensure_folder(spark, loaded_dir)
    rows = (spark.readStream.schema(f"{LOADED_SALES_SCHEMA}, lote BIGINT, {SPAN_COL} INT")
            .option("basePath", loaded_dir).parquet(loaded_dir))
    totals = (rows.groupBy(F.trunc("fecha", "month").alias("mes"))
              .agg(F.sum("total_orden").cast("decimal(20,2)").alias("total")))

    def publish(df: DataFrame, batch_id: int) -> None:
        write_once(df, output, "monthly_totals", batch_id)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_monthly_totals(spark: SparkSession, output: str) -> DataFrame:
    """The latest published snapshot of month totals."""
    path = f"{output.rstrip('/')}/monthly_totals"
    snapshots = spark.read.schema("mes DATE, total DECIMAL(20,2), lote BIGINT").option("basePath", path).parquet(path)
    latest = snapshots.agg(F.max("lote").alias("lote"))
    return snapshots.join(latest, "lote", "left_semi").select("mes", "total")
