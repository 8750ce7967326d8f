"""Runnable jobs over a folder of input tables.

Each function takes a session and the folder holding the Parquet inputs
(``store_orders.parquet``, ``wine_samples.parquet``, ...) and returns a DataFrame.
Jobs that store results write into the session's catalog (a database named after the
input folder) or under the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.plans import erp, erp_reports, order_history, order_repair, sales, wine
from vitrina.session import cut_lineage, fresh_checkpoint_path
from vitrina.sources.csv import csv_records, csv_scan_delimited, csv_scan_text, read_csv_with_bom, write_csv_with_bom
from vitrina.sources.csv_file import csv_file_figures, write_csv_file
from vitrina.sources.tables import (ORDER_BUSINESS_COLUMNS, PURCHASE_FEED_SCHEMA, SALES_FEED_SCHEMA, STORE_ORDERS_SCHEMA, WINE_COLUMNS, WINE_FILE_HEADERS,
                                    WINE_SCHEMA, read_table, read_wine_samples)
from vitrina.plans import warehouse as wh
from vitrina.sources.tables import read_store_orders, source_fingerprint


# --------------------------------------------------------------------------- helpers

def _named_after(source_dir: str) -> str:
    """Part of a database name: the folder's last name, and a hash that tells equal last names apart."""
    path = source_dir.rstrip("/")
    tail = re.sub(r"[^0-9a-zA-Z]+", "_", path.rsplit("/", 1)[-1]).strip("_").lower()
    return f"{tail}_{hashlib.md5(path.encode()).hexdigest()[:8]}"


def warehouse_database(source_dir: str) -> str:
    """Name of the warehouse database filled from ``source_dir``."""
    return "tienda_" + _named_after(source_dir)


def warehouse_location(spark: SparkSession, database: str) -> str | None:
    """Where a new warehouse database is created.

    With a persistent catalog the default location is used. With the in-memory catalog
    the tables live as long as the session, so each session gets its own folder under
    the warehouse directory and never meets the files of an earlier session.
    """
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive":
        return None
    app = re.sub(r"[^0-9a-zA-Z]+", "_", spark.sparkContext.applicationId)
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}_{app}.db"


def _orders(spark, source_dir):
    return read_store_orders(spark, source_dir)


def _star_parts(spark, source_dir):
    return wh.build_star(_orders(spark, source_dir))


def ensure_warehouse(spark: SparkSession, source_dir: str) -> str:
    """Load the warehouse of ``source_dir`` unless it was loaded from just these files."""
    db = warehouse_database(source_dir)
    wh.create_warehouse(spark, db, warehouse_location(spark, db))
    if wh.source_of(spark, db) != _orders_fingerprint(spark, source_dir):
        wh.drop_warehouse(spark, db)
        wh.drop_quarantine(spark, db)
        warehouse_load(spark, source_dir)
    return db


def _orders_fingerprint(spark: SparkSession, source_dir: str) -> str:
    return source_fingerprint(spark, f"{source_dir.rstrip('/')}/store_orders.parquet")


# --------------------------------------------------------------------------- warehouse

def clean_store_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order export rows with repeats removed, nulls filled and the purchase date read day first."""
    return wh.clean_store_orders(_orders(spark, source_dir))


def order_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids carried by several clean rows (the fact's primary key would reject them)."""
    return wh.key_violations(wh.clean_store_orders(_orders(spark, source_dir)))


def order_domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean value breaking the star's NOT NULL date or its text length limits."""
    return wh.domain_violations(wh.clean_store_orders(_orders(spark, source_dir)))


def order_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows the warehouse load refuses, each with the first reason that applies."""
    _, quarantine = wh.classify(wh.clean_store_orders(_orders(spark, source_dir)))
    return quarantine.select("source_file", "line_no", "order_id", "purchase_date", "reason")


def _loaded(spark, source_dir):
    clean = wh.clean_store_orders(_orders(spark, source_dir))
    loaded, _ = wh.classify(clean)
    return loaded


def customer_profile_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose loaded orders disagree on gender or age, with the kept profile."""
    return wh.customer_profile_conflicts(_loaded(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension of the loaded orders, ids in order of first appearance."""
    return wh.dim_date_rows(_loaded(spark, source_dir))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: the gender and age of each customer's first loaded row."""
    return wh.dim_customer_rows(_loaded(spark, source_dir))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: one row per distinct name, category and unit price."""
    return wh.dim_product_rows(_loaded(spark, source_dir))


def dim_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment method dimension with dense ids in order of first appearance."""
    return wh.dim_payment_rows(_loaded(spark, source_dir))


def dim_shipping_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipping region dimension with dense ids in order of first appearance."""
    return wh.dim_region_rows(_loaded(spark, source_dir))


def product_price_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names the product dimension holds more than once."""
    return wh.product_price_variants(dim_product(spark, source_dir))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: one row per loaded order with its five dimension keys (not stored)."""
    _, fact, _, _ = _star_parts(spark, source_dir)
    return fact


def warehouse_load(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Load the order exports into the warehouse and return the fact rows of this load.

    Refused as a whole, with nothing written, when its order ids are already stored.
    """
    db = database or warehouse_database(source_dir)
    fingerprint = _orders_fingerprint(spark, source_dir)
    return wh.load_warehouse(spark, _orders(spark, source_dir), db, warehouse_location(spark, db), fingerprint)


def load_order_files(spark: SparkSession, csv_path: str, database: str, multi_line: bool = True) -> DataFrame:
    """Load order exports in CSV form into ``database`` and return the fact rows of this load.

    Files need the 12 business columns in their header, in any order. The first row by file
    name and line wins, so file names must differ and sort by arrival. A number that cannot
    be read stops the load before anything is written.
    """
    types = dict(part.split() for part in STORE_ORDERS_SCHEMA.split(", "))
    text = csv_records(spark, csv_path, {c: c for c in ORDER_BUSINESS_COLUMNS}, multi_line)
    orders = text.select(*[F.col(c).cast(types[c]).alias(c) for c in ORDER_BUSINESS_COLUMNS], *wh.ORD)
    return wh.load_warehouse(spark, orders, database, warehouse_location(spark, database))


def reload_quarantine(spark: SparkSession, source_dir: str, database: str) -> DataFrame:
    """Load the refused orders of ``database`` whose purchase date is real but written in another format."""
    return order_repair.reload_quarantine(spark, _orders(spark, source_dir), database)


def order_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders sent again with another quantity or total; the corrected fact goes to ``<warehouse>_corrected``."""
    # Orders sent only once have no later state, and whether an order is loaded depends on its own rows alone.
    sent_again = wh.repeated_orders(_orders(spark, source_dir))
    loaded, _ = wh.classify(wh.clean_store_orders(sent_again))
    corrections = cut_lineage(order_history.order_corrections(sent_again, loaded))
    _, fact = wh.read_star(spark, ensure_warehouse(spark, source_dir))
    db = warehouse_database(source_dir) + "_corrected"
    erp.write_tables(spark, {wh.FACT_TABLE: order_history.corrected_fact(fact, corrections)}, db, warehouse_location(spark, db))
    return corrections


def customer_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every gender and age a customer has had; ``<warehouse>_profiles`` holds them and the fact with each order's version."""
    dims, fact = wh.read_star(spark, ensure_warehouse(spark, source_dir))
    versions, dated = order_history.customer_profile_history(_loaded(spark, source_dir), dims, fact)
    db = warehouse_database(source_dir) + "_profiles"
    erp.write_tables(spark, {"dim_cliente_version": versions, wh.FACT_TABLE: dated}, db, warehouse_location(spark, db))
    return spark.table(f"`{db}`.`dim_cliente_version`")


def star_yearly_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One star for each year's end, each from all rows received until then, and what they hold."""
    db = f"{warehouse_database(source_dir)}_{_orders_fingerprint(spark, source_dir)[:8]}"
    return order_history.load_yearly_versions(spark, _orders(spark, source_dir), db, lambda name: warehouse_location(spark, name))


def warehouse_table_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the warehouse database and tables when absent; list expected and present tables."""
    db = warehouse_database(source_dir)
    wh.create_warehouse(spark, db, warehouse_location(spark, db))
    return wh.verify_tables(spark, db)


def warehouse_teardown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop the six star tables, fact first, keeping the database."""
    db = warehouse_database(source_dir)
    return wh.drop_warehouse(spark, db)


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star join read from the stored tables (loading them first when empty)."""
    db = ensure_warehouse(spark, source_dir)
    return wh.stored_star_join(spark, db)


def star_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star join computed straight from the export rows, without storing the star."""
    dims, fact, _, _ = _star_parts(spark, source_dir)
    return wh.star_join(fact, dims)


# --------------------------------------------------------------------------- sales analysis

def _star(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """The star's ``columns`` (all by default), joined from only the stored tables that hold them."""
    return wh.stored_star_join(spark, ensure_warehouse(spark, source_dir), columns or wh.STAR_JOIN_COLUMNS)


def basic_order_stats(spark, source_dir):
    """Mean, exact median and mode of age, unit price, quantity and order total."""
    return sales.basic_order_stats(_star(spark, source_dir, "edad", "precio_unitario", "cantidad", "total_orden"))


def sales_by_category(spark, source_dir):
    """Exact sales total per product category."""
    return sales.sales_by_category(_star(spark, source_dir, "categoria", "total_orden"))


def sales_by_region(spark, source_dir):
    """Exact sales total per shipping region."""
    return sales.sales_by_region(_star(spark, source_dir, "region", "total_orden"))


def sales_by_payment_method(spark, source_dir):
    """Orders and exact sales total per payment method."""
    return sales.sales_by_payment_method(_star(spark, source_dir, "metodo_pago", "total_orden"))


def monthly_sales(spark, source_dir):
    """Exact sales total per calendar month of purchase."""
    return sales.monthly_sales(_star(spark, source_dir, "fecha", "total_orden"))


def monthly_sales_by_category(spark, source_dir):
    """Exact sales total per month and category, for category trends."""
    return sales.monthly_sales_by_category(_star(spark, source_dir, "fecha", "categoria", "total_orden"))


def units_by_product(spark, source_dir):
    """Units sold per product name, price variants merged."""
    return sales.units_by_product(_star(spark, source_dir, "nombre_producto", "cantidad"))


def avg_order_by_gender(spark, source_dir):
    """Average order total per customer gender."""
    return sales.avg_order_by_gender(_star(spark, source_dir, "genero", "total_orden"))


def customer_cohort_retention(spark, source_dir):
    """Customers won in each month who buy again in later months, and for how much."""
    return sales.customer_cohort_retention(_star(spark, source_dir, "cliente_id", "fecha", "total_orden"))


def order_correlation(spark, source_dir):
    """Pearson correlation of age, unit price, quantity and order total, all 16 pairs."""
    return sales.order_correlation(_star(spark, source_dir, "edad", "precio_unitario", "cantidad", "total_orden"))


def age_total_scatter(spark, source_dir):
    """Scatter points of age against order total with their counts."""
    return sales.age_total_scatter(_star(spark, source_dir, "edad", "total_orden"))


def age_total_density(spark, source_dir):
    """The age against order total plot as a grid that is finer where orders are dense."""
    return sales.age_total_density(_star(spark, source_dir, "edad", "total_orden"))


def sales_cube(spark, source_dir):
    """Orders, units, sales and customers by year, category, region, gender and payment method, with all subtotals."""
    return sales.sales_cube(_star(spark, source_dir, *sales.CUBE_COLUMNS, "cliente_id", "cantidad", "total_orden"))


def customer_rfm_scores(spark, source_dir):
    """Customers scored by how recently, how often and for how much they buy."""
    return sales.customer_rfm_scores(_star(spark, source_dir, "cliente_id", "fecha", "total_orden"))


def sales_forecast(spark, source_dir):
    """Expected sales per category for the next twelve months."""
    return sales.sales_forecast(_star(spark, source_dir, "fecha", "categoria", "total_orden"))


def order_total_box_by_gender(spark, source_dir):
    """Box-plot statistics of order totals per gender."""
    return sales.order_total_box_by_gender(_star(spark, source_dir, "genero", "total_orden"))


def order_total_outliers_by_gender(spark, source_dir):
    """Orders beyond their gender's box-plot whiskers."""
    return sales.order_total_outliers_by_gender(_star(spark, source_dir, "order_id", "genero", "total_orden"))


def order_total_histogram(spark, source_dir):
    """20-bin equal-width histogram of order totals."""
    return sales.order_total_histogram(_star(spark, source_dir, "total_orden"))


def approx_order_total_quartiles(spark, source_dir):
    """Approximate quartiles of order totals per gender (mergeable sketch)."""
    return sales.approx_order_total_quartiles(_star(spark, source_dir, "genero", "total_orden"))


def top_products(spark, source_dir):
    """The ten product names with the most units."""
    return sales.top_products(_star(spark, source_dir, "nombre_producto", "cantidad"))


def top_category(spark, source_dir):
    """The category with the highest sales total."""
    return sales.top_category(_star(spark, source_dir, "categoria", "total_orden"))


def top_region(spark, source_dir):
    """The region with the highest sales total."""
    return sales.top_region(_star(spark, source_dir, "region", "total_orden"))


def top_gender_by_avg_order(spark, source_dir):
    """The gender with the highest average order total."""
    return sales.top_gender_by_avg_order(_star(spark, source_dir, "genero", "total_orden"))


def best_worst_month(spark, source_dir):
    """The best and worst month by sales total, labelled like 'October 2023'."""
    return sales.best_worst_month(_star(spark, source_dir, "fecha", "total_orden"))


def sales_insights(spark, source_dir):
    """The sales report's findings as (insight, label, value) rows."""
    db = ensure_warehouse(spark, source_dir)
    return sales.sales_insights(lambda *columns: wh.stored_star_join(spark, db, columns))


def sales_analysis_report(spark, source_dir):
    """Write the analysis tables into ``<warehouse>_report`` and return the findings."""
    db = warehouse_database(source_dir) + "_report"
    return sales.sales_analysis_report(_star(spark, source_dir, *sales.REPORT_COLUMNS), db, warehouse_location(spark, db))


# --------------------------------------------------------------------------- wine profiling

def _distinct_wine(spark, source_dir):
    return wine.distinct_samples(read_wine_samples(spark, source_dir))


def distinct_wine_samples(spark, source_dir):
    """Wine samples with exact repeats removed."""
    return _distinct_wine(spark, source_dir)


def wine_describe(spark, source_dir):
    """Count, mean, std, min, quartiles and max of every wine column."""
    return wine.describe(_distinct_wine(spark, source_dir))


def wine_correlation(spark, source_dir):
    """Pairwise Pearson correlation matrix of the wine columns."""
    return wine.correlation(_distinct_wine(spark, source_dir))


def wine_histograms(spark, source_dir):
    """Equal-width histograms of alcohol, quality and pH."""
    return wine.histograms(_distinct_wine(spark, source_dir))


def wine_density_curves(spark, source_dir):
    """Gaussian density curves over the alcohol, quality and pH histograms."""
    return wine.density_curves(_distinct_wine(spark, source_dir))


def wine_box_stats(spark, source_dir):
    """Box-plot statistics of volatile acidity and total sulfur dioxide."""
    return wine.box_stats(_distinct_wine(spark, source_dir))


def wine_box_outliers(spark, source_dir):
    """Distinct values beyond those box plots' whiskers, with their counts."""
    return wine.box_outliers(_distinct_wine(spark, source_dir))


def alcohol_quality_scatter(spark, source_dir):
    """Scatter points of alcohol against quality with their counts."""
    return wine.alcohol_quality_scatter(_distinct_wine(spark, source_dir))


def approx_wine_quartiles(spark, source_dir):
    """Approximate quartiles of every wine column (mergeable sketch)."""
    return wine.approx_quartiles(_distinct_wine(spark, source_dir))


def wine_quality_drivers(spark, source_dir):
    """How strongly each measurement moves the quality score when the others stay the same."""
    return wine.quality_drivers(_distinct_wine(spark, source_dir))


def profile_database(source_dir: str) -> str:
    return "perfil_" + _named_after(source_dir)


def wine_profile_from_file(spark: SparkSession, csv_path: str, database: str) -> DataFrame:
    """The profiling job over the lab's semicolon file (header names with spaces)."""
    # The fields are numbers, so no line break lies inside one.
    samples = csv_scan_delimited(spark, csv_path, WINE_FILE_HEADERS, WINE_COLUMNS, WINE_SCHEMA, multi_line=False)
    return wine.wine_profile(samples, database, warehouse_location(spark, database))


# --------------------------------------------------------------------------- ERP imports

def _import(spark, source_dir, flow):
    feed_name = "purchase_feed" if flow is erp.PURCHASES else "sales_feed"
    return erp.import_rows(read_table(spark, source_dir, feed_name), read_table(spark, source_dir, "partners"),
                           read_table(spark, source_dir, "product_catalog"), flow)


def vendor_upsert(spark, source_dir):
    """Partners after the purchase import: existing ones plus the vendors it creates."""
    return _import(spark, source_dir, erp.PURCHASES).partners


def customer_upsert(spark, source_dir):
    """Partners after the sales import: existing ones plus the customers it creates."""
    return _import(spark, source_dir, erp.SALES).partners


def resolve_purchase_products(spark, source_dir):
    """The catalog product id of each readable purchase row."""
    return _import(spark, source_dir, erp.PURCHASES).resolved


def rejected_purchase_rows(spark, source_dir):
    """Purchase rows the import skips, with the reason."""
    return _import(spark, source_dir, erp.PURCHASES).rejected


def rejected_sales_rows(spark, source_dir):
    """Sales rows the import skips, with the reason."""
    return _import(spark, source_dir, erp.SALES).rejected


def purchase_orders(spark, source_dir):
    """One confirmed purchase order per accepted purchase row."""
    return _import(spark, source_dir, erp.PURCHASES).orders


def sales_orders(spark, source_dir):
    """One draft sales order per accepted sales row."""
    return _import(spark, source_dir, erp.SALES).orders


def purchase_order_lines(spark, source_dir):
    """The single line of each purchase order."""
    return erp.purchase_order_lines(_import(spark, source_dir, erp.PURCHASES))


def sales_order_lines(spark, source_dir):
    """The single line of each sales order."""
    return erp.sales_order_lines(_import(spark, source_dir, erp.SALES))


def goods_receipts(spark, source_dir):
    """One validated receipt per purchase order, for the full quantity."""
    return erp.goods_receipts(_import(spark, source_dir, erp.PURCHASES))


def vendor_bills(spark, source_dir):
    """One posted bill per purchase order, dated and due on the order date."""
    return erp.vendor_bills(_import(spark, source_dir, erp.PURCHASES))


def purchase_import_status(spark, source_dir):
    """Outcome of every purchase feed row: billed, product not found or unreadable."""
    return _import(spark, source_dir, erp.PURCHASES).status


def sales_import_status(spark, source_dir):
    """Outcome of every sales feed row: created, product not found or unreadable."""
    return _import(spark, source_dir, erp.SALES).status


def vendor_spend(spark, source_dir):
    """Bill count and exact billed amount per vendor."""
    result = _import(spark, source_dir, erp.PURCHASES)
    return erp.vendor_spend(result.with_partner(result.taken), result.partners)  # each row becomes one bill


def received_units_by_product(spark, source_dir):
    """Receipts and units received per catalog product."""
    result = _import(spark, source_dir, erp.PURCHASES)
    received = result.taken.select("product_id", F.col("qty").alias("qty_done"))  # each row becomes one receipt
    return erp.received_units_by_product(received, read_table(spark, source_dir, "product_catalog"))


def product_margin(spark, source_dir):
    """Units bought and sold per product with average cost, average price and margin."""
    bought, sold = (_import(spark, source_dir, flow).taken for flow in (erp.PURCHASES, erp.SALES))
    return erp.product_margin(bought.select("product_id", F.col("qty").alias("product_qty"), F.col("price").alias("price_unit")),
                              sold.select("product_id", F.col("qty").alias("product_uom_qty"), F.col("price").alias("price_unit")))


def vendor_reorder_frequency(spark, source_dir):
    """Purchase orders per vendor and product, and the median days between them."""
    return erp.vendor_reorder_frequency(_import(spark, source_dir, erp.PURCHASES), read_table(spark, source_dir, "product_catalog"))


def customer_basket_sizes(spark, source_dir):
    """Baskets by their number of distinct products, and the share that the import splits."""
    return erp.basket_sizes(_import(spark, source_dir, erp.SALES))


def products_bought_together(spark, source_dir):
    """Pairs of products in one basket, and how much more often than by chance."""
    return erp_reports.products_bought_together(erp.parse_feed(read_table(spark, source_dir, "sales_feed"), erp.SALES))


def stock_projection(spark, source_dir):
    """Each product's stock after every day with a receipt or a sale."""
    return erp_reports.stock_projection(*[_import(spark, source_dir, flow).taken for flow in (erp.PURCHASES, erp.SALES)])


def fifo_cost_of_sales(spark, source_dir):
    """What every sales order's units cost, the units bought first being sold first."""
    return erp_reports.fifo_cost_of_sales(*[_import(spark, source_dir, flow) for flow in (erp.PURCHASES, erp.SALES)])


def slow_moving_stock(spark, source_dir):
    """What lies unsold per product, what it cost and how long it has lain there."""
    return erp_reports.slow_moving_stock(*[_import(spark, source_dir, flow) for flow in (erp.PURCHASES, erp.SALES)],
                                         read_table(spark, source_dir, "product_catalog"))


def repeated_feed_orders(spark, source_dir):
    """Orders that exist because a feed line was sent again, with the order they repeat."""
    again = [erp_reports.repeated_orders(_import(spark, source_dir, flow)).select(F.lit(feed).alias("feed"), "*")
             for feed, flow in (("compras", erp.PURCHASES), ("ventas", erp.SALES))]
    return again[0].union(again[1])


def unknown_product_suggestions(spark, source_dir):
    """The catalog name that each unknown product of the two feeds most likely misspells."""
    rejected = [_import(spark, source_dir, flow).rejected.select("product", "reason") for flow in (erp.PURCHASES, erp.SALES)]
    return erp_reports.product_suggestions(rejected[0].union(rejected[1]), read_table(spark, source_dir, "product_catalog"))


def partner_merge(spark, source_dir):
    """Merge partners held several times, store them with their orders and bills, and list who went where."""
    db = erp_database(source_dir) + "_merged"
    merged, tables = erp_reports.merge_partners(_import(spark, source_dir, erp.PURCHASES))
    erp.write_tables(spark, tables, db, warehouse_location(spark, db))
    return merged


def erp_database(source_dir: str) -> str:
    return "erp_" + _named_after(source_dir)


def import_feed_file(spark: SparkSession, feed_csv: str, source_dir: str, purchases: bool,
                     multi_line: bool = True) -> DataFrame:
    """Import a feed CSV (text with a header) against the ERP snapshot in ``source_dir``.

    ``multi_line`` may be false where no field holds a line break; a large file is then read in parallel.
    """
    flow = erp.PURCHASES if purchases else erp.SALES
    schema = PURCHASE_FEED_SCHEMA if purchases else SALES_FEED_SCHEMA
    columns = [c.split()[0] for c in schema.split(", ")]
    text = csv_scan_text(spark, feed_csv, columns, multi_line=multi_line)
    feed = text.withColumn("line_no", F.col("line_no").cast("long"))
    db = erp_database(source_dir)
    return erp.run_import(spark, feed, read_table(spark, source_dir, "partners"),
                          read_table(spark, source_dir, "product_catalog"), flow, db,
                          warehouse_location(spark, db))


#: Columns of the feed files that the ERP exports, by header; the partner's header comes first.
FEED_FILE_HEADERS = {"Producto": "product", "Cantidad": "quantity", "Precio Unitario": "unit_price",
                     "Precio Total": "total_price", "Fecha Orden": "order_date"}


def import_feed_files(spark: SparkSession, purchases_csv: str, sales_csv: str, source_dir: str,
                      multi_line: bool = True) -> DataFrame:
    """Import purchase and sales files without line numbers; one row per record with its outcome.

    Records are numbered as they stand in their feed, by file path where it has several files.
    Both imports start from the partners in ``source_dir`` and store their tables.
    """
    db = erp_database(source_dir) + "_files"
    outcomes = []
    for name, path, party, flow in (("compras", purchases_csv, "Proveedor", erp.PURCHASES),
                                    ("ventas", sales_csv, "Cliente", erp.SALES)):
        feed = csv_records(spark, path, {party: flow.party, **FEED_FILE_HEADERS}, multi_line).withColumn(
            "line_no", F.col("position"))
        status = erp.run_import(spark, feed, read_table(spark, source_dir, "partners"),
                                read_table(spark, source_dir, "product_catalog"), flow, db, warehouse_location(spark, db))
        outcomes.append(status.select(F.lit(name).alias("feed"), F.col("line_no").alias("linea"), "outcome", "order_name"))
    return outcomes[0].union(outcomes[1])


#: Columns of the product catalog's files, by header. Older files have no product type.
CATALOG_FILE_HEADERS = {"Nombre": "name", "Categoría": "category", "Precio": "list_price", "Disponible": "available",
                        "Descripción": "description", "Tipo": "kind"}


def import_catalog_files(spark: SparkSession, csv_path: str, database: str, multi_line: bool = True) -> DataFrame:
    """Make one product of every record of the catalog files, store them in ``database`` and return them.

    Products are numbered from 1 as they stand in the files, by file path. A price that is no
    number stops the import before anything is written.
    """
    records = csv_records(spark, csv_path, CATALOG_FILE_HEADERS, multi_line, optional=["Tipo"])
    products = records.select(F.col("position").alias("product_id"), *CATALOG_FILE_HEADERS.values()).withColumn(
        "list_price", F.col("list_price").cast("decimal(10,2)"))
    erp.write_tables(spark, {"products": products}, database, warehouse_location(spark, database))
    return spark.table(f"`{database}`.`products`")


def export_erp_files(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    """Write catalog, purchases and sales as one CSV file each into ``folder``; returns their manifest.

    The manifest has each file's records, bytes and CRC-32 as read back from the file.
    """
    by_column = {column: header for header, column in FEED_FILE_HEADERS.items()}
    exports = {"productos.csv": ("product_catalog", {column: header for header, column in CATALOG_FILE_HEADERS.items()}, "product_id"),
               "compras.csv": ("purchase_feed", {"vendor": "Proveedor", **by_column}, "line_no"),
               "ventas.csv": ("sales_feed", {"customer": "Cliente", **by_column}, "line_no")}
    manifest = []
    for file, (table, columns, order) in exports.items():
        path = f"{folder.rstrip('/')}/{file}"
        write_csv_file(read_table(spark, source_dir, table), path, columns, [order])
        manifest.append((file, *csv_file_figures(spark, path)))
    return spark.createDataFrame(manifest, "archivo string, filas long, bytes long, crc32 long")


def erp_csv_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exports in a fresh folder under the session's checkpoint folder."""
    return export_erp_files(spark, source_dir, fresh_checkpoint_path(spark, "erp_files"))


def purchase_feed_csv_roundtrip_at(spark: SparkSession, source_dir: str, csv_dir: str) -> DataFrame:
    """Write the purchase feed as a BOM-prefixed CSV under ``csv_dir`` and read it back."""
    feed = read_table(spark, source_dir, "purchase_feed")
    write_csv_with_bom(feed, csv_dir)
    return read_csv_with_bom(spark, csv_dir, PURCHASE_FEED_SCHEMA)


def purchase_feed_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round trip into a fresh folder under the session's checkpoint folder."""
    return purchase_feed_csv_roundtrip_at(spark, source_dir, fresh_checkpoint_path(spark, "purchase_feed_csv"))


def fact_foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored fact rows whose dimension key has no parent row (empty for a sound load)."""
    db = ensure_warehouse(spark, source_dir)
    dims, fact = wh.read_star(spark, db)
    return wh.foreign_key_violations(fact, dims)


def order_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month: loaded orders, how many arrived in a later month, the longest delay in days."""
    raw = _orders(spark, source_dir)
    loaded, _ = wh.classify(wh.clean_store_orders(raw))
    return wh.arrival_lag(raw, loaded)
