"""Import purchase feed lines continuously as they arrive.

Each micro-batch of feed lines gets the purchase import, judged against everything
imported before: vendors created by earlier batches are found, not created again, and
order numbers and new partner ids continue from the highest given so far. With lines
arriving in line order, the final documents equal a one-shot import of the whole feed.

Outputs (folder tables under ``state_root``, partitioned by batch): ``new_partners``,
``purchase_orders``, ``purchase_order_lines``, ``goods_receipts``, ``vendor_bills``,
``purchase_rejected_rows`` and ``purchase_import_status``. ``order_numbers`` keeps the
highest order number of each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina.plans import erp
from vitrina.sources.tables import PARTNERS_SCHEMA, PURCHASE_FEED_SCHEMA
from vitrina.streaming.batches import arriving_files, partition_path, read_or_empty, read_table, write_all_once, write_once

ORDERS_SCHEMA = ("order_id BIGINT, order_name STRING, line_no BIGINT, partner_id BIGINT, "
                 "date_order DATE, state STRING")
OUTPUT_SCHEMAS = {
    "new_partners": PARTNERS_SCHEMA,
    "purchase_orders": ORDERS_SCHEMA,
    "purchase_order_lines": ("order_id BIGINT, product_id BIGINT, product_qty DOUBLE, price_unit DOUBLE, "
                             "name STRING, product_uom INT"),
    "goods_receipts": "picking_id BIGINT, origin STRING, product_id BIGINT, qty_done DOUBLE, state STRING",
    "vendor_bills": ("bill_id BIGINT, invoice_origin STRING, partner_id BIGINT, invoice_date DATE, "
                     "invoice_date_due DATE, amount DECIMAL(18,2), state STRING"),
    "purchase_rejected_rows": "line_no BIGINT, vendor STRING, product STRING, reason STRING",
    "purchase_import_status": "line_no BIGINT, outcome STRING, order_name STRING",
}


def import_batch(batch: DataFrame, batch_id: int, partners: DataFrame, catalog: DataFrame,
                 state_root: str) -> None:
    """Import one micro-batch of feed lines on top of the batches before it."""
    spark = batch.sparkSession
    created = read_table(spark, state_root, "new_partners", PARTNERS_SCHEMA, before=batch_id)
    known = partners if created is None else partners.unionByName(created)
    numbers = read_table(spark, state_root, "order_numbers", "last BIGINT", before=batch_id)
    first_order = 1 if numbers is None else F.coalesce(numbers.select(F.max("last")).scalar(), F.lit(0)) + 1
    result = erp.import_rows(batch, known, catalog, erp.PURCHASES, first_order=first_order)
    new_partners = result.partners.join(known.select("partner_id"), "partner_id", "left_anti")
    outputs = {
        "new_partners": new_partners,
        "purchase_orders": result.orders,
        "purchase_order_lines": erp.purchase_order_lines(result),
        "goods_receipts": erp.goods_receipts(result),
        "vendor_bills": erp.vendor_bills(result),
        "purchase_rejected_rows": result.rejected,
        "purchase_import_status": result.status,
    }
    write_all_once(outputs, state_root, batch_id)
    written = spark.read.schema(ORDERS_SCHEMA).parquet(partition_path(state_root, "purchase_orders", batch_id))
    write_once(written.agg(F.max("order_id").alias("last")), state_root, "order_numbers", batch_id)


def start_purchase_stream(spark: SparkSession, feed_dir: str, partners: DataFrame, catalog: DataFrame,
                          state_root: str, checkpoint: str, files_per_batch: int | None = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Start importing feed files (Parquet, the purchase_feed layout) from ``feed_dir``.

    A micro-batch takes ``files_per_batch`` files, or with None all that have arrived.
    """
    source = arriving_files(spark, feed_dir, PURCHASE_FEED_SCHEMA, files_per_batch)
    writer = (source.writeStream
              .foreachBatch(lambda df, b: import_batch(df, b, partners, catalog, state_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_outputs(spark: SparkSession, state_root: str) -> dict[str, DataFrame]:
    """Everything imported so far, by table name."""
    return {name: read_or_empty(spark, state_root, name, schema) for name, schema in OUTPUT_SCHEMAS.items()}
