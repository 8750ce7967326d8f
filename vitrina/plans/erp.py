"""ERP import of flat purchase and sales rows, as set-based jobs.

A row-at-a-time importer makes one lookup per row for the partner and the product.
Here each lookup is a join of the whole feed against a name -> id table built once:

1. Readable rows: partner and product present, quantity and price decimal numbers,
   order date a real ``yyyy-MM-dd`` date. Unreadable rows create nothing.
2. Partners: partner names of readable rows that match no existing partner name
   exactly become new partners, numbered after the highest id in order of first line.
   This happens before the product check, so a rejected row can still add a partner.
3. Products: exact name match to the lowest catalog id with that name.
4. Every accepted row becomes its own order (numbered 1..n in line order) with one
   line; purchases also get a receipt for the full quantity and a posted bill.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.dates import parse_iso_date
from vitrina.functions.numbers import exact_amount, is_decimal_text, text_to_double
from vitrina.operators.ordering import number_rows


@dataclass(frozen=True)
class Flow:
    """What differs between the purchase and the sales import."""
    party: str            # feed column naming the partner
    prefix: str           # order name prefix
    state: str            # order state after the import
    customer_rank: int    # ranks given to a created partner
    supplier_rank: int
    accepted: str         # outcome of an accepted row


PURCHASES = Flow(party="vendor", prefix="P", state="purchase", customer_rank=0, supplier_rank=1,
                 accepted="billed")
SALES = Flow(party="customer", prefix="S", state="draft", customer_rank=1, supplier_rank=0,
             accepted="created")


def parse_feed(feed: DataFrame, flow: Flow) -> DataFrame:
    """Feed rows with ``readable`` and the parsed quantity, price and date."""
    readable = (F.col(flow.party).isNotNull() & F.col("product").isNotNull()
                & is_decimal_text(F.col("quantity")) & is_decimal_text(F.col("unit_price"))
                & parse_iso_date(F.col("order_date")).isNotNull())
    return with_values(feed.select(
        "line_no", flow.party, "product", "quantity", "unit_price", "order_date",
        F.coalesce(readable, F.lit(False)).alias("readable")))


def with_values(rows: DataFrame) -> DataFrame:
    """``rows`` with the numbers and the date that their texts stand for."""
    return rows.withColumns({
        "qty": text_to_double(F.col("quantity")), "price": text_to_double(F.col("unit_price")),
        "amount": exact_amount(F.col("quantity"), F.col("unit_price")), "date_order": parse_iso_date(F.col("order_date"))})


def upsert_partners(readable_rows: DataFrame, partners: DataFrame, flow: Flow) -> DataFrame:
    """Partners after the import: existing ones unchanged plus the missing names.

    New partners get ids after the highest existing id, in order of each name's first
    line, the name as written and the flow's ranks.
    """
    names = (readable_rows.groupBy(F.col(flow.party).alias("name"))
             .agg(F.min("line_no").alias("line_no"))
             .join(partners.select("name"), "name", "left_anti"))
    first_free = F.coalesce(partners.select(F.max("partner_id")).scalar(), F.lit(0)) + 1
    created = number_rows(names, ["line_no"], "partner_id", start=first_free)
    created = created.select("partner_id", "name",
                             F.lit(flow.customer_rank).cast("int").alias("customer_rank"),
                             F.lit(flow.supplier_rank).cast("int").alias("supplier_rank"))
    return partners.select("partner_id", "name", "customer_rank", "supplier_rank").unionByName(created)


def lowest_id_by_name(table: DataFrame, id_col: str) -> DataFrame:
    """name -> the lowest id carrying it (names compare exactly)."""
    return table.groupBy("name").agg(F.min(id_col).alias(id_col))


class ImportResult:
    """The outputs of one import; each is planned, and stored where needed, when first asked for."""

    def __init__(self, feed: DataFrame, partners: DataFrame, catalog: DataFrame, flow: Flow, first_order):
        self._feed, self._before, self._catalog, self.flow, self._first = feed, partners, catalog, flow, first_order

    @cached_property
    def rows(self) -> DataFrame:
        """Every feed row, parsed, with the ``product_id`` that its product names, if any."""
        ids = lowest_id_by_name(self._catalog, "product_id").withColumnRenamed("name", "product")
        return parse_feed(self._feed, self.flow).join(ids, "product", "left")

    @cached_property
    def partners(self) -> DataFrame:
        return upsert_partners(parse_feed(self._feed, self.flow).where("readable"), self._before, self.flow)

    @cached_property
    def taken(self) -> DataFrame:
        """The rows that become orders, not numbered yet."""
        return self.rows.where("readable and product_id is not null")

    @cached_property
    def resolved(self) -> DataFrame:
        """(line_no, product_id) of readable rows whose product names a catalog product."""
        return self.taken.select("line_no", "product_id")

    @cached_property
    def rejected(self) -> DataFrame:
        reason = F.when(~F.col("readable"), F.lit("bad_value")).when(F.col("product_id").isNull(), F.lit("product_not_found"))
        return (self.rows.select("line_no", self.flow.party, "product", reason.alias("reason"))
                .where("reason is not null"))

    @cached_property
    def accepted(self) -> DataFrame:
        """The rows that become orders, with their order's number and name.

        Numbering stores them as the texts they came as; readers work out the values they need.
        """
        texts = self.taken.select("line_no", self.flow.party, "product", "product_id", "quantity", "unit_price", "order_date")
        return with_values(number_rows(texts, ["line_no"], "order_id", start=self._first)).withColumn(
            "order_name", F.format_string(f"{self.flow.prefix}%05d", F.col("order_id")))

    def with_partner(self, rows: DataFrame) -> DataFrame:
        """``rows`` of this import with the ``partner_id`` of their vendor or customer."""
        ids = lowest_id_by_name(self.partners, "partner_id").withColumnRenamed("name", self.flow.party)
        return rows.join(ids, self.flow.party)

    @cached_property
    def orders(self) -> DataFrame:
        return self.with_partner(self.accepted).select(
            "order_id", "order_name", "line_no", "partner_id", "date_order", F.lit(self.flow.state).alias("state"))

    @cached_property
    def status(self) -> DataFrame:
        done = self.accepted.select("line_no", F.lit(self.flow.accepted).alias("outcome"), "order_name")
        return done.unionByName(self.rejected.select("line_no", F.col("reason").alias("outcome"),
                                                     F.lit(None).cast("string").alias("order_name")))


def import_rows(feed: DataFrame, partners: DataFrame, catalog: DataFrame, flow: Flow,
                first_order: int | F.Column = 1) -> ImportResult:
    """Plan the import of ``feed`` against ``partners`` and ``catalog``."""
    return ImportResult(feed, partners, catalog, flow, first_order)


def purchase_order_lines(result: ImportResult) -> DataFrame:
    return result.accepted.select("order_id", "product_id", F.col("qty").alias("product_qty"),
                                  F.col("price").alias("price_unit"), F.col("product").alias("name"),
                                  F.lit(1).cast("int").alias("product_uom"))


def sales_order_lines(result: ImportResult) -> DataFrame:
    return result.accepted.select("order_id", "product_id", F.col("qty").alias("product_uom_qty"),
                                  F.col("price").alias("price_unit"), F.col("product").alias("name"))


def goods_receipts(result: ImportResult) -> DataFrame:
    """One validated receipt per purchase order, receiving the full ordered quantity."""
    return result.accepted.select(F.col("order_id").alias("picking_id"), F.col("order_name").alias("origin"),
                                  "product_id", F.col("qty").alias("qty_done"), F.lit("done").alias("state"))


def vendor_bills(result: ImportResult) -> DataFrame:
    """One posted bill per purchase order, dated and due on the order date.

    The amount is quantity times unit price from the feed's decimal text, exact, then
    rounded half-up to cents; the feed's own total is not read.
    """
    return result.with_partner(result.accepted).select(
        F.col("order_id").alias("bill_id"), F.col("order_name").alias("invoice_origin"), "partner_id",
        F.col("date_order").alias("invoice_date"), F.col("date_order").alias("invoice_date_due"), "amount",
        F.lit("posted").alias("state"))


def vendor_spend(bills: DataFrame, partners_after: DataFrame) -> DataFrame:
    """Bill count and exact billed amount per partner with bills."""
    per = bills.groupBy("partner_id").agg(F.count(F.lit(1)).cast("long").alias("facturas"),
                                          F.sum("amount").cast("decimal(28,2)").alias("monto"))
    return per.join(partners_after.select("partner_id", "name"), "partner_id").select(
        "partner_id", "name", "facturas", "monto")


def received_units_by_product(receipts: DataFrame, catalog: DataFrame) -> DataFrame:
    per = receipts.groupBy("product_id").agg(F.count(F.lit(1)).cast("long").alias("recepciones"),
                                             F.sum("qty_done").alias("unidades"))
    return per.join(catalog.select("product_id", "name"), "product_id").select(
        "product_id", "name", "recepciones", "unidades")


def product_margin(purchase_lines: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Units bought and sold per product with average cost, average price and margin."""
    bought = purchase_lines.groupBy("product_id").agg(
        F.sum("product_qty").alias("comprado"),
        F.sum(F.col("product_qty") * F.col("price_unit")).alias("_costo"))
    sold = sales_lines.groupBy("product_id").agg(
        F.sum("product_uom_qty").alias("vendido"),
        F.sum(F.col("product_uom_qty") * F.col("price_unit")).alias("_venta"))
    both = bought.join(sold, "product_id", "full_outer")
    comprado = F.coalesce(F.col("comprado"), F.lit(0.0))
    vendido = F.coalesce(F.col("vendido"), F.lit(0.0))
    costo = F.try_divide(F.col("_costo"), F.when(comprado != 0, comprado))
    precio = F.try_divide(F.col("_venta"), F.when(vendido != 0, vendido))
    return (both.select("product_id", comprado.alias("comprado"), costo.alias("costo_medio"),
                        vendido.alias("vendido"), precio.alias("precio_medio"))
            .withColumn("margen", F.try_divide(F.col("precio_medio") - F.col("costo_medio"),
                                               F.when(F.col("costo_medio") != 0, F.col("costo_medio")))))


def vendor_reorder_frequency(result: ImportResult, catalog: DataFrame) -> DataFrame:
    """Purchase orders per vendor and product, and the median days from one to the next.

    Orders are first counted per date: those after the first on a date follow by 0 days, so
    only distinct dates are put in order, however often a pair is ordered.
    """
    pair = ["partner_id", "product_id"]
    dates = result.with_partner(result.taken).groupBy(*pair, "date_order").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.lag("date_order").over(Window.partitionBy(*pair).orderBy("date_order")))
    gaps = F.array(F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("times")),
                   F.struct(F.date_diff("date_order", "before").alias("days"), F.lit(1).cast("long").alias("times")))
    spread = dates.select(*pair, "n", F.posexplode(gaps).alias("kind", "gap")).select(
        *pair, F.when(F.col("kind") == 0, F.col("n")).otherwise(0).alias("n"),
        F.when((F.col("gap.times") > 0), F.col("gap.days")).alias("days"), F.greatest("gap.times", F.lit(1)).alias("times"))
    per = spread.groupBy(*pair).agg(F.sum("n").cast("long").alias("pedidos"),
                                    F.percentile("days", 0.5, F.col("times")).alias("mediana_dias"))
    return (per.join(result.partners.select("partner_id", F.col("name").alias("proveedor")), "partner_id")
            .join(catalog.select("product_id", F.col("name").alias("producto")), "product_id")
            .select(*pair, "proveedor", "producto", "pedidos", "mediana_dias"))


def basket_sizes(result: ImportResult) -> DataFrame:
    """How many products customers buy on one date, and how often the import splits such a basket.

    A basket is all rows of one customer and date, unreadable quantities or prices included;
    it is split when the import makes two or more orders of it.
    """
    orders = F.sum((F.col("readable") & F.col("product_id").isNotNull()).cast("long"))
    products = (result.rows.where("customer is not null and product is not null and date_order is not null")
                .groupBy("customer", "date_order", "product").agg(orders.alias("orders")))
    baskets = products.groupBy("customer", "date_order").agg(
        F.count(F.lit(1)).cast("long").alias("productos"), F.sum("orders").alias("orders"))
    return (baskets.groupBy("productos").agg(F.count(F.lit(1)).cast("long").alias("cestas"),
                                             F.count_if(F.col("orders") > 1).cast("long").alias("divididas"))
            .withColumn("parte_dividida", F.col("divididas") / F.col("cestas")))


# Tables written by a full import, by name.
def import_tables(result: ImportResult, flow: Flow) -> dict[str, DataFrame]:
    if flow is PURCHASES:
        return {
            "partners_after_purchase_import": result.partners,
            "purchase_orders": result.orders,
            "purchase_order_lines": purchase_order_lines(result),
            "goods_receipts": goods_receipts(result),
            "vendor_bills": vendor_bills(result),
            "purchase_rejected_rows": result.rejected,
            "purchase_import_status": result.status,
        }
    return {
        "partners_after_sales_import": result.partners,
        "sales_orders": result.orders,
        "sales_order_lines": sales_order_lines(result),
        "sales_rejected_rows": result.rejected,
        "sales_import_status": result.status,
    }


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str | None = None) -> None:
    """Store each table in ``database``, replacing what an earlier run left."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name, df in tables.items():
        df.write.mode("overwrite").saveAsTable(f"`{database}`.`{name}`")


def run_import(spark: SparkSession, feed: DataFrame, partners: DataFrame, catalog: DataFrame,
               flow: Flow, database: str, location: str | None = None) -> DataFrame:
    """Import ``feed`` and write partners, documents and rejects into ``database``.

    Every table is a deterministic function of the feed and the ERP snapshot it was
    given, and is written with overwrite, so running again after a stop creates no
    order twice. Returns the import status per feed line.
    """
    write_tables(spark, import_tables(import_rows(feed, partners, catalog, flow), flow), database, location)
    status_table = "purchase_import_status" if flow is PURCHASES else "sales_import_status"
    return spark.table(f"`{database}`.`{status_table}`")
