"""Fixed schemas of the raw inputs and readers that apply them.

Reading with a declared schema (instead of inferring one) keeps every job's types
stable whatever the file holds, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

# Online-store order export: the shop's 12 business columns, then where the row came from.
STORE_ORDERS_SCHEMA = (
    "order_id BIGINT, purchase_date STRING, customer_id BIGINT, customer_gender STRING, "
    "customer_age INT, product_name STRING, product_category STRING, "
    "product_price DECIMAL(10,2), quantity INT, order_total DECIMAL(10,2), "
    "payment_method STRING, shipping_region STRING, "
    "source_file STRING, line_no BIGINT, received_at TIMESTAMP"
)

ORDER_BUSINESS_COLUMNS = [
    "order_id", "purchase_date", "customer_id", "customer_gender", "customer_age",
    "product_name", "product_category", "product_price", "quantity", "order_total",
    "payment_method", "shipping_region",
]

# Wine lab samples; the names of the original semicolon file are in WINE_FILE_HEADERS.
WINE_SCHEMA = (
    "fixed_acidity DOUBLE, volatile_acidity DOUBLE, citric_acid DOUBLE, residual_sugar DOUBLE, "
    "chlorides DOUBLE, free_sulfur_dioxide DOUBLE, total_sulfur_dioxide DOUBLE, density DOUBLE, "
    "ph DOUBLE, sulphates DOUBLE, alcohol DOUBLE, quality INT"
)

WINE_COLUMNS = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
    "quality",
]

# Header names of the wine semicolon file, in column order (they hold spaces).
WINE_FILE_HEADERS = [
    "fixed acidity", "volatile acidity", "citric acid", "residual sugar", "chlorides",
    "free sulfur dioxide", "total sulfur dioxide", "density", "pH", "sulphates", "alcohol",
    "quality",
]

# Flat purchase rows of the ERP import; every field is text as read from the feed.
PURCHASE_FEED_SCHEMA = (
    "line_no BIGINT, vendor STRING, product STRING, quantity STRING, unit_price STRING, "
    "total_price STRING, order_date STRING"
)

SALES_FEED_SCHEMA = (
    "line_no BIGINT, customer STRING, product STRING, quantity STRING, unit_price STRING, "
    "total_price STRING, order_date STRING"
)

PRODUCT_CATALOG_SCHEMA = (
    "product_id BIGINT, name STRING, category STRING, list_price DECIMAL(10,2), "
    "available STRING, description STRING, kind STRING"
)

PARTNERS_SCHEMA = "partner_id BIGINT, name STRING, customer_rank INT, supplier_rank INT"

SCHEMAS = {
    "store_orders": STORE_ORDERS_SCHEMA,
    "wine_samples": WINE_SCHEMA,
    "purchase_feed": PURCHASE_FEED_SCHEMA,
    "sales_feed": SALES_FEED_SCHEMA,
    "product_catalog": PRODUCT_CATALOG_SCHEMA,
    "partners": PARTNERS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table of ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_store_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_orders")


def read_wine_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wine_samples")


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files under ``path``, as one hash."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(found)).encode()).hexdigest()


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """A query result from an external database.

    Without a partition column the result comes through one connection; give a numeric
    column and its bounds to read it in ``partitions`` parallel slices.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) AS q").option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", partitions))
    else:
        reader = reader.option("query", query)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to an existing table of an external database, columns matched by name."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})) \
        .mode("append").save()
