"""What changes about orders and customers over time: later states of an order, profiles, and yearly stars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.plans import warehouse as wh
from vitrina.session import cut_lineage


# --------------------------------------------------------------------------- orders sent again

def order_corrections(raw: DataFrame, loaded: DataFrame) -> DataFrame:
    """Orders that the shop sent again after their ``loaded`` row, before and after.

    Later rows of an order replace its quantity and total one after the other, so the last
    value that is there counts; nulls replace nothing. Order 0 stands for a missing number.
    """
    place = F.struct(*wh.ORD)
    first = loaded.where("order_id != 0").select("order_id", place.alias("loaded_at"), F.col("quantity").alias("cantidad_previa"),
                                                 F.col("order_total").alias("total_previo"))
    later = raw.select("order_id", place.alias("at"), "quantity", "order_total").join(first, "order_id").where("at > loaded_at")
    newest = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("at")))
    return later.groupBy("order_id").agg(
        F.count_distinct("at").alias("envios"), F.first("cantidad_previa").alias("cantidad_previa"), F.first("total_previo").alias("total_previo"),
        newest("quantity").alias("quantity"), newest("order_total").alias("order_total")).select(
        "order_id", "envios", "cantidad_previa", "total_previo", F.coalesce("quantity", "cantidad_previa").alias("cantidad"),
        F.coalesce("order_total", "total_previo").alias("total_orden"))


def corrected_fact(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """The sales fact with each corrected order's last quantity and total; rows and keys stay."""
    new = corrections.select("order_id", F.col("cantidad").alias("_units"), F.col("total_orden").alias("_total"))
    return fact.join(new, "order_id", "left").withColumns(
        {"cantidad": F.coalesce("_units", "cantidad"), "total_orden": F.coalesce("_total", "total_orden")}).select(*fact.columns)


# --------------------------------------------------------------------------- customer profiles

def _profile_days(loaded: DataFrame) -> DataFrame:
    """Each known customer's profile on every date they bought, with the number of its version.

    Orders are reduced to one row per customer and date before anything is put in order, so
    a customer with very many orders has no more rows than there are dates. Few customers buy
    twice on a date, so the orders are dealt out first and each task sorts only a small part.
    """
    last = F.max_by(F.struct("customer_gender", "customer_age"), F.struct(*wh.ORD)).alias("profile")
    known = loaded.where("customer_id != 0").select(F.col("customer_id").alias("cliente_id"), "fecha", "customer_gender", "customer_age", *wh.ORD)
    days = known.repartition("cliente_id", "fecha").groupBy("cliente_id", "fecha").agg(last)
    in_order = Window.partitionBy("cliente_id").orderBy("fecha")
    is_new = F.lag("profile").over(in_order).isNull() | (F.lag("profile").over(in_order) != F.col("profile"))
    return days.withColumn("is_new", is_new).withColumn("version", F.sum(F.col("is_new").cast("int")).over(in_order).cast("int"))


def customer_profile_history(loaded: DataFrame, dims: dict[str, DataFrame], fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The versions of every known customer's gender and age, and the fact with each order's ``version``.

    A version holds from the purchase date that brought it until the day before the next one.
    Orders of unknown customers have no version.
    """
    days = cut_lineage(_profile_days(loaded))
    next_one = F.lead("fecha").over(Window.partitionBy("cliente_id").orderBy("fecha"))
    versions = days.where("is_new").select(
        "cliente_id", "version", F.col("profile.customer_gender").alias("genero"), F.col("profile.customer_age").alias("edad"),
        F.col("fecha").alias("desde"), F.date_sub(next_one, 1).alias("hasta"))
    # The date is part of the join key, so a customer with very many orders spreads over its dates.
    dated = fact.join(dims["dim_fecha"].select("fecha_id", "fecha"), "fecha_id").join(
        days.select("cliente_id", "fecha", "version"), ["cliente_id", "fecha"], "left")
    return versions, dated.select(*fact.columns, "version")


# --------------------------------------------------------------------------- yearly versions of the star

def _year_received() -> Column:
    """Calendar year (UTC) in which a row's file arrived, whatever the session's time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")))


def yearly_database(database: str, year: int) -> str:
    return f"{database}_{year}"


def load_yearly_versions(spark: SparkSession, raw: DataFrame, database: str, location=lambda name: None) -> DataFrame:
    """Load one star per year, from all rows received up to its end, and report the finished ones.

    Each version has a database of its own, whose tables all show their rows in one step once
    the version is loaded. Finished versions are never touched again: after a stop, the next
    run goes on with the year that was interrupted.
    """
    years = sorted(row[0] for row in raw.select(_year_received().alias("year")).distinct().collect())
    for year in years:
        name = yearly_database(database, year)
        wh.create_warehouse(spark, name, location(name))
        if wh.source_of(spark, name) is None:
            wh.load_warehouse(spark, raw.where(_year_received() <= year), name, location(name), source=str(year))
    return yearly_versions(spark, database, years)


def yearly_versions(spark: SparkSession, database: str, years: list[int]) -> DataFrame:
    """Orders, sales, customers, products and refused rows of every finished version, oldest first."""
    schema = "version int, anio int, pedidos long, total decimal(20,2), clientes long, productos long, rechazadas long"
    report = spark.createDataFrame([], schema)
    finished = [year for year in years if spark.catalog.databaseExists(yearly_database(database, year) + wh.LOADS_SUFFIX)
                and wh.source_of(spark, yearly_database(database, year))]
    for version, year in enumerate(finished, 1):
        name = yearly_database(database, year)
        dims, fact = wh.read_star(spark, name)
        rows = lambda table: table.agg(F.count(F.lit(1))).scalar()
        total = F.coalesce(F.sum("total_orden"), F.lit(0)).cast("decimal(20,2)").alias("total")
        refused = spark.table(f"`{wh.quarantine_database(name)}`.`{wh.QUARANTINE_TABLE}`")
        report = report.union(fact.agg(F.count(F.lit(1)).alias("pedidos"), total).select(
            F.lit(version), F.lit(year), "pedidos", "total", rows(dims["dim_cliente"]), rows(dims["dim_producto"]), rows(refused)))
    return report
