"""The sales warehouse: clean raw order exports and load them as a star schema.

Flow: raw export rows -> clean rows (repeats removed, nulls filled, date parsed) ->
refusal rules (bad date, text too long, repeated order id) -> loaded rows -> five
dimensions with dense ids in order of first appearance -> the sales fact.

Row order is explicit: ``(source_file, line_no)`` identifies a raw row and orders the
export, so "first" never depends on partitioning. The same planning function serves
a one-shot load and incremental loads (streaming), given what is already stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.dates import date_parts, parse_day_first, weekday_name
from vitrina.operators.ordering import (distinct_keep_first, first_seen_order, keep_first, number_rows,
                                        running_totals, whole_number_places)
from vitrina.operators.repeats import possibly_repeated
from vitrina.session import cut_lineage
from vitrina.sources.tables import ORDER_BUSINESS_COLUMNS

ORD = ["source_file", "line_no"]
# The same order as a single whole number.
PLACE = "_place"

NUMERIC_BUSINESS = ["order_id", "customer_id", "customer_age", "product_price", "quantity", "order_total"]
TEXT_BUSINESS = ["purchase_date", "customer_gender", "product_name", "product_category",
                 "payment_method", "shipping_region"]

# Text limits of the star schema's VARCHAR columns, keyed by the source column.
TEXT_LIMITS = {
    "customer_gender": 20,
    "product_name": 100,
    "product_category": 50,
    "payment_method": 50,
    "shipping_region": 50,
}

# Domain rules of order_domain_violations, in report order: rule name and source column.
LENGTH_RULES = [
    ("gender_too_long", "customer_gender"),
    ("product_name_too_long", "product_name"),
    ("category_too_long", "product_category"),
    ("payment_too_long", "payment_method"),
    ("region_too_long", "shipping_region"),
]

# The star schema. Text limits are enforced by Spark on write.
STAR_DDL = {
    "dim_fecha": "fecha_id BIGINT, fecha DATE, dia INT, mes INT, anio INT, dia_semana VARCHAR(10)",
    "dim_cliente": "cliente_id BIGINT, genero VARCHAR(20), edad INT",
    "dim_producto": ("producto_id BIGINT, nombre_producto VARCHAR(100), categoria VARCHAR(50), "
                     "precio_unitario DECIMAL(10,2)"),
    "dim_metodo_pago": "metodo_pago_id BIGINT, metodo_pago VARCHAR(50)",
    "dim_region_envio": "region_envio_id BIGINT, region VARCHAR(50)",
    "facts_ventas": ("order_id BIGINT, fecha_id BIGINT, cliente_id BIGINT, producto_id BIGINT, "
                     "metodo_pago_id BIGINT, region_envio_id BIGINT, cantidad INT, "
                     "total_orden DECIMAL(10,2)"),
}
DIMENSION_TABLES = ["dim_fecha", "dim_cliente", "dim_producto", "dim_metodo_pago", "dim_region_envio"]
FACT_TABLE = "facts_ventas"
STAR_TABLES = DIMENSION_TABLES + [FACT_TABLE]
QUARANTINE_TABLE = "order_quarantine"
# Refused rows are kept apart from the star, in a sibling database with this suffix.
QUARANTINE_SUFFIX = "_quarantine"
# Each load writes its rows of all tables apart, in another sibling database. A load becomes
# visible everywhere at once when the list of loads kept there names it as finished.
LOADS_SUFFIX = "_cargas"
LOADS_TABLE = "cargas"
LOADS_DDL = "carga BIGINT, terminada BOOLEAN, cuarentena_desde BIGINT, origen STRING"
QUARANTINE_DDL = "source_file STRING, line_no BIGINT, order_id BIGINT, purchase_date STRING, reason STRING"

FACT_COLUMNS = ["order_id", "fecha_id", "cliente_id", "producto_id", "metodo_pago_id",
                "region_envio_id", "cantidad", "total_orden"]

STAR_JOIN_COLUMNS = ["order_id", "cantidad", "total_orden", "genero", "edad", "nombre_producto",
                     "categoria", "precio_unitario", "fecha", "mes", "anio", "metodo_pago", "region"]


class LoadRefused(RuntimeError):
    """A load that would break the fact's primary key; nothing was written."""


# --------------------------------------------------------------------------- cleaning

def fill_missing(df: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """Every null numeric value becomes 0 and every null text value the string '0'."""
    types = dict(df.dtypes)
    filled = {c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in numeric}
    filled.update({c: F.coalesce(F.col(c), F.lit("0")) for c in text})
    return df.withColumns(filled)


def clean_store_orders(raw: DataFrame) -> DataFrame:
    """Repeats removed, then nulls filled, then the purchase date read day first.

    Rows equal in the 12 business columns (nulls equal) are kept once, the copy with the
    smallest ``(source_file, line_no)``. Removing repeats before filling keeps a null and
    a 0 in the same place apart. Text is not trimmed or case-folded.
    """
    return fill_and_parse(distinct_orders(raw))


def distinct_orders(raw: DataFrame) -> DataFrame:
    """Export rows without repeats, as exported.

    Equal rows share their order id, so only rows whose id occurs again are compared.
    """
    columns = [*ORDER_BUSINESS_COLUMNS, *ORD]
    tested = possibly_repeated(raw.select(*columns), "order_id")
    # Few rows, stored because every later pass over the result reads them.
    compared = cut_lineage(distinct_keep_first(tested.where("again"), ORDER_BUSINESS_COLUMNS, ORD))
    return tested.where("not again").select(*columns).unionByName(compared)


def repeated_orders(raw: DataFrame) -> DataFrame:
    """All export rows of the order ids that several rows carry, and of few others, stored apart."""
    return cut_lineage(possibly_repeated(raw, "order_id").where("again").drop("again"))


def fill_and_parse(distinct: DataFrame) -> DataFrame:
    """Export rows without repeats, their nulls filled and the purchase date read day first."""
    filled = fill_missing(distinct, NUMERIC_BUSINESS, TEXT_BUSINESS)
    return filled.withColumn("fecha", parse_day_first(F.col("purchase_date"))).select(
        *ORDER_BUSINESS_COLUMNS, "fecha", *ORD)


def _too_long() -> F.Column:
    checks = [F.length(F.col(c)) > n for c, n in TEXT_LIMITS.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def domain_violations(clean: DataFrame) -> DataFrame:
    """One row per clean row and broken NOT NULL date or text length rule."""
    rules = [F.when(F.col("fecha").isNull(),
                    F.struct(F.lit("bad_date").alias("rule"), F.col("purchase_date").alias("value")))]
    for rule, col in LENGTH_RULES:
        rules.append(F.when(F.length(F.col(col)) > TEXT_LIMITS[col],
                            F.struct(F.lit(rule).alias("rule"), F.col(col).alias("value"))))
    broken = clean.select(*ORD, F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())).alias("_r"))
    return broken.select(*ORD, F.col("_r.rule").alias("rule"), F.col("_r.value").alias("value"))


def key_violations(clean: DataFrame) -> DataFrame:
    """Order ids held by more than one clean row, with the number of distinct variants.

    A first aggregation per (order_id, other 11 columns) collapses each variant, and a
    second one per order_id counts rows and variants; both aggregate partially.
    """
    others = [c for c in ORDER_BUSINESS_COLUMNS if c != "order_id"]
    variants = (clean.groupBy("order_id", *others).agg(F.count(F.lit(1)).alias("_rows")))
    return (variants.groupBy("order_id")
            .agg(F.sum("_rows").cast("long").alias("filas"), F.count(F.lit(1)).cast("long").alias("distintos"))
            .where(F.col("filas") > 1))


# --------------------------------------------------------------------------- refusal

@dataclass
class StarState:
    """What is already stored: loaded order ids, clean rows seen and the dimensions."""
    seen: DataFrame | None = None          # 12 business columns of every clean row seen
    seen_ids: DataFrame | None = None      # order_id of the same rows, if it is also kept apart; nulls may be 0 there
    fact_ids: DataFrame | None = None      # order_id of every loaded row
    dims: dict[str, DataFrame] = field(default_factory=dict)


@dataclass
class StarIncrement:
    distinct: DataFrame
    clean: DataFrame
    loaded: DataFrame
    quarantine: DataFrame
    new_dims: dict[str, DataFrame]


def judge(clean: DataFrame, loaded_ids: DataFrame | None = None) -> DataFrame:
    """Clean rows with the ``reason`` why the star refuses them, null for those it loads.

    Reasons, first that applies: bad_date, too_long, repeated_key (an earlier unrefused
    row, or an already loaded row, has the same order_id). Only rows whose order id occurs
    again are compared. The first of them is found by aggregation and matched back on
    (order_id, source_file, line_no), so a hot order id (such as filled nulls, all 0) never
    lands whole in one task.
    """
    reason = (F.when(F.col("fecha").isNull(), F.lit("bad_date"))
              .when(_too_long(), F.lit("too_long")))
    marked = clean.withColumn("reason", reason)
    if loaded_ids is not None:
        # Stored, so that its size is known: few orders come again in a later load.
        taken = cut_lineage(loaded_ids.select("order_id").join(marked.where("reason is null").select("order_id"), "order_id", "left_semi").distinct())
        marked = marked.join(taken.withColumn("_taken", F.lit(True)), "order_id", "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("_taken"), F.lit("repeated_key"))))
    columns = [*clean.columns, "reason"]
    tested = possibly_repeated(marked.select(*columns), "order_id")
    again = cut_lineage(tested.where("again").select(*columns))
    firsts = first_seen_order(again.where("reason is null"), ["order_id"], ORD).withColumn("_first", F.lit(True))
    compared = again.join(firsts, ["order_id", *ORD], "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_first").isNull(), F.lit("repeated_key"))))
    return tested.where("not again").select(*columns).unionByName(compared.select(*columns))


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The loaded rows, and the refused rows with their reason, of what :func:`judge` returns."""
    return (judged.where("reason is null").drop("reason"),
            judged.where("reason is not null").select(*ORD, "order_id", "purchase_date", "reason"))


def classify(clean: DataFrame, loaded_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split clean rows into loaded rows and refused rows with their reason (see :func:`judge`)."""
    return split_judged(judge(clean, loaded_ids))


# --------------------------------------------------------------------------- dimensions

def _next_id(dim: DataFrame | None, id_col: str) -> F.Column | int:
    """First free id after ``dim``: a scalar subquery, so no value travels to the Spark driver."""
    if dim is None:
        return 1
    return F.coalesce(dim.select(F.max(id_col)).scalar(), F.lit(0)) + 1


def _new_keys(firsts: DataFrame, prior: DataFrame | None, keys: list[str], prior_keys: list[str]) -> DataFrame:
    """Those of ``firsts``, one row per distinct key, that the stored dimension does not hold."""
    if prior is None:
        return firsts
    known = prior.select(*[F.col(p).alias(k) for p, k in zip(prior_keys, keys)])
    return firsts.join(known, keys, "left_anti")


def _placed(loaded: DataFrame) -> DataFrame:
    """``loaded`` with the place of every row in the exports, unless it has it already."""
    return loaded if PLACE in loaded.columns else whole_number_places(loaded, *ORD, PLACE)


def _numbered_dim(loaded, prior, keys, prior_keys, id_col):
    fresh = _new_keys(first_seen_order(_placed(loaded), keys, [PLACE]), prior, keys, prior_keys)
    numbered = number_rows(fresh, [PLACE], id_col, start=_next_id(prior, id_col))
    return numbered.select(id_col, *[F.col(k).alias(p) for k, p in zip(keys, prior_keys)])


def dim_date_rows(loaded: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    dates = _numbered_dim(loaded, prior, ["fecha"], ["fecha"], "fecha_id")
    dia, mes, anio = date_parts(F.col("fecha"))
    return dates.select("fecha_id", "fecha", dia.alias("dia"), mes.alias("mes"), anio.alias("anio"),
                        weekday_name(F.col("fecha")).alias("dia_semana"))


def dim_customer_rows(loaded: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    # Few customers have several profiles, so hardly more than one row for each is compared.
    profile = ["customer_gender", "customer_age"]
    first = keep_first(first_seen_order(_placed(loaded), ["customer_id", *profile], [PLACE]), ["customer_id"], [PLACE], profile)
    return _new_keys(first, prior, ["customer_id"], ["cliente_id"]).select(F.col("customer_id").alias("cliente_id"),
                        F.col("customer_gender").alias("genero"), F.col("customer_age").alias("edad"))


def dim_product_rows(loaded: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    return _numbered_dim(loaded, prior, ["product_name", "product_category", "product_price"],
                         ["nombre_producto", "categoria", "precio_unitario"], "producto_id")


def dim_payment_rows(loaded: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    return _numbered_dim(loaded, prior, ["payment_method"], ["metodo_pago"], "metodo_pago_id")


def dim_region_rows(loaded: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    return _numbered_dim(loaded, prior, ["shipping_region"], ["region"], "region_envio_id")


# Dimensions with dense ids: source key columns, dimension key columns, id column.
NUMBERED_DIMENSIONS = {
    "dim_fecha": (["fecha"], ["fecha"], "fecha_id"),
    "dim_producto": (["product_name", "product_category", "product_price"],
                     ["nombre_producto", "categoria", "precio_unitario"], "producto_id"),
    "dim_metodo_pago": (["payment_method"], ["metodo_pago"], "metodo_pago_id"),
    "dim_region_envio": (["shipping_region"], ["region"], "region_envio_id"),
}


def numbered_dimensions(loaded: DataFrame, prior: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The new rows of the four numbered dimensions, numbered in one pass.

    Each dimension's new keys with their first position are tagged with the dimension
    name and stacked, then numbered per tag by a single ordered-numbering pass; ids
    continue after the highest id already stored for that dimension.
    """
    prior = prior or {}
    loaded = _placed(loaded)
    types = dict(loaded.dtypes)
    columns = list(dict.fromkeys(k for keys, _, _ in NUMBERED_DIMENSIONS.values() for k in keys))
    parts = []
    for name, (keys, dim_keys, _) in NUMBERED_DIMENSIONS.items():
        fresh = _new_keys(first_seen_order(loaded, keys, [PLACE]), prior.get(name), keys, dim_keys)
        parts.append(fresh.select(F.lit(name).alias("_dim"),
                                   *[(F.col(c) if c in keys else F.lit(None).cast(types[c])).alias(c)
                                     for c in columns], PLACE))
    stacked = reduce(DataFrame.unionByName, parts)
    numbered = running_totals(stacked, [PLACE], ["_dim"], upto="_n", total="_count")
    out = {}
    for name, (keys, dim_keys, id_col) in NUMBERED_DIMENSIONS.items():
        start = _next_id(prior.get(name), id_col)
        first = start if isinstance(start, F.Column) else F.lit(start)
        out[name] = (numbered.where(F.col("_dim") == name)
                     .select((F.col("_n") - 1 + first).cast("long").alias(id_col),
                             *[F.col(k).alias(d) for k, d in zip(keys, dim_keys)]))
    dia, mes, anio = date_parts(F.col("fecha"))
    out["dim_fecha"] = out["dim_fecha"].select("fecha_id", "fecha", dia.alias("dia"), mes.alias("mes"),
                                               anio.alias("anio"), weekday_name(F.col("fecha")).alias("dia_semana"))
    return out


def all_dimensions(loaded: DataFrame, prior: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """New rows of all five dimensions, in table order."""
    prior = prior or {}
    loaded = _placed(loaded)
    dims = numbered_dimensions(loaded, prior)
    dims["dim_cliente"] = dim_customer_rows(loaded, prior.get("dim_cliente"))
    return {name: dims[name] for name in DIMENSION_TABLES}


def plan_increment(raw: DataFrame, state: StarState | None = None,
                   store: Callable[[DataFrame], DataFrame] | None = None) -> StarIncrement:
    """Everything a load of ``raw`` adds to a star that already holds ``state``.

    ``store`` writes the rows without repeats and returns a scan of them, for loads that keep
    them as the history of later ones.
    """
    state = state or StarState()
    distinct = distinct_orders(raw)
    # History only matters where it shares an order id with this load, so it is cut down to
    # those ids before it meets the new rows. Rows are compared as exported: a null and a 0
    # are no repeats of one another.
    if state.seen is not None:
        order_id = F.coalesce(F.col("order_id"), F.lit(0).cast("long"))
        ids = distinct.select(order_id.alias("_id")).distinct()
        # Both are stored, so that their sizes are known. Few ids come again in a later load: only
        # ids are shuffled to find them, and rows only if many are left.
        known = state.seen if state.seen_ids is None else state.seen_ids
        shared = cut_lineage(known.select(order_id.alias("_id")).join(ids, "_id", "left_semi").distinct())
        # Ids are given in sequence, so most stored files lie outside the range of the shared ones and are skipped.
        first, last = shared.agg(F.min("_id"), F.max("_id")).first()
        near = F.col("order_id").between(first, last)
        if first is not None and first <= 0 <= last:
            near = near | F.col("order_id").isNull()
        seen = cut_lineage(state.seen.select(*ORDER_BUSINESS_COLUMNS).where(near).join(shared, order_id == F.col("_id"), "left_semi"))
        cond = [distinct[c].eqNullSafe(seen[c]) for c in ORDER_BUSINESS_COLUMNS]
        distinct = distinct.join(seen, cond, "left_anti")
    # Loaded rows, the quarantine and the de-duplication state all read the clean rows.
    distinct = (store or cut_lineage)(distinct)
    clean = fill_and_parse(distinct)
    # Five dimensions, the fact and the quarantine all read the judged rows: materialise them once.
    loaded, quarantine = split_judged(cut_lineage(judge(clean, state.fact_ids)))
    new_dims = all_dimensions(loaded, state.dims)
    return StarIncrement(distinct=distinct, clean=clean, loaded=loaded, quarantine=quarantine, new_dims=new_dims)


def fact_rows(loaded: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per loaded row, its natural keys replaced by dimension ids.

    Small dimensions become broadcasts at run time through adaptive execution once their
    real size is known; the product dimension can grow with the data and stays a
    shuffle join, with skewed products split by the skew-join rule. It comes last, so that
    the shuffled rows hold ids in place of the other keys.
    """
    d, c, p, m, r = (dims[n] for n in DIMENSION_TABLES)
    return (loaded
            .join(d.select("fecha_id", "fecha"), "fecha")
            .join(m.select("metodo_pago_id", F.col("metodo_pago").alias("payment_method")), "payment_method")
            .join(r.select("region_envio_id", F.col("region").alias("shipping_region")), "shipping_region")
            .join(p.select("producto_id", F.col("nombre_producto").alias("product_name"),
                           F.col("categoria").alias("product_category"),
                           F.col("precio_unitario").alias("product_price")),
                  ["product_name", "product_category", "product_price"])
            .select("order_id", "fecha_id", F.col("customer_id").alias("cliente_id"), "producto_id",
                    "metodo_pago_id", "region_envio_id", F.col("quantity").alias("cantidad"),
                    F.col("order_total").alias("total_orden")))


def star_join(fact: DataFrame, dims: dict[str, DataFrame], columns: Sequence[str] = STAR_JOIN_COLUMNS) -> DataFrame:
    """The fact joined back to its dimensions: the wide table the analyses read.

    Only dimensions that hold one of ``columns`` are joined. A load writes the parent of
    every fact row, so leaving out a join changes no rows.
    """
    wide = fact
    for name, key in (("dim_cliente", "cliente_id"), ("dim_producto", "producto_id"), ("dim_fecha", "fecha_id"),
                      ("dim_metodo_pago", "metodo_pago_id"), ("dim_region_envio", "region_envio_id")):
        if set(columns) & set(dims[name].columns) - {key}:
            wide = wide.join(dims[name], key)
    return wide.select(*columns)


def build_star(raw: DataFrame) -> tuple[dict[str, DataFrame], DataFrame, DataFrame, DataFrame]:
    """The whole star of ``raw`` as lazy plans: (dims, fact, quarantine, clean)."""
    inc = plan_increment(raw)
    fact = fact_rows(inc.loaded, inc.new_dims)
    return inc.new_dims, fact, inc.quarantine, inc.clean


def customer_profile_conflicts(loaded: DataFrame) -> DataFrame:
    """Customers whose loaded rows show several (gender, age) pairs, with the kept pair."""
    pairs = (loaded.groupBy("customer_id", "customer_gender", "customer_age").agg(F.min(F.struct(*ORD)).alias("_k")))
    return (pairs.groupBy("customer_id")
            .agg(F.count(F.lit(1)).cast("long").alias("perfiles"),
                 F.min_by(F.struct("customer_gender", "customer_age"), F.col("_k")).alias("_p"))
            .where(F.col("perfiles") > 1)
            .select("customer_id", "perfiles", F.col("_p.customer_gender").alias("genero"),
                    F.col("_p.customer_age").alias("edad")))


def product_price_variants(dim_product: DataFrame) -> DataFrame:
    """Product names held by several product dimension rows."""
    return (dim_product.groupBy("nombre_producto")
            .agg(F.count(F.lit(1)).cast("long").alias("variantes"),
                 F.min("precio_unitario").alias("precio_min"),
                 F.max("precio_unitario").alias("precio_max"),
                 F.count_distinct("categoria").cast("long").alias("categorias"))
            .where(F.col("variantes") > 1))


def foreign_key_violations(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null dimension key has no parent row, one row per broken key."""
    keys = [("fecha_id", "dim_fecha"), ("cliente_id", "dim_cliente"), ("producto_id", "dim_producto"),
            ("metodo_pago_id", "dim_metodo_pago"), ("region_envio_id", "dim_region_envio")]
    # The fact is read once, with a mark for each parent found.
    marked = fact.select("order_id", *[key for key, _ in keys])
    for key, dim in keys:
        marked = marked.join(dims[dim].select(key).distinct().withColumn(f"{key}_found", F.lit(True)), key, "left")
    broken = F.array(*[F.when(F.col(key).isNotNull() & F.col(f"{key}_found").isNull(),
                              F.struct(F.lit(key).alias("key"), F.col(key).alias("value"))) for key, _ in keys])
    return marked.select("order_id", F.inline(F.array_compact(broken)))


# --------------------------------------------------------------------------- catalog storage

def _qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_warehouse(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and the six star tables (and the quarantine) when absent.

    The tables are views of the rows that finished loads have written.
    """
    loads = database + LOADS_SUFFIX
    for name, suffix in ((loads, LOADS_SUFFIX), (database, ""), (quarantine_database(database), QUARANTINE_SUFFIX)):
        where = f" LOCATION '{location.rstrip('/')}{suffix}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_qualified(loads, LOADS_TABLE)} "
              f"({LOADS_DDL}) USING parquet")
    finished = f"FROM {_qualified(loads, LOADS_TABLE)} WHERE terminada"
    for table, ddl in (STAR_DDL | {QUARANTINE_TABLE: QUARANTINE_DDL}).items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_qualified(loads, table)} ({ddl}, carga BIGINT) USING parquet PARTITIONED BY (carga)")
        shown = _qualified(quarantine_database(database) if table == QUARANTINE_TABLE else database, table)
        since = f" AND carga >= (SELECT max(cuarentena_desde) {finished})" if table == QUARANTINE_TABLE else ""
        spark.sql(f"CREATE VIEW IF NOT EXISTS {shown} AS SELECT * EXCEPT (carga) FROM {_qualified(loads, table)} "
                  f"WHERE carga IN (SELECT carga {finished}){since}")


def quarantine_database(database: str) -> str:
    return database + QUARANTINE_SUFFIX


def _present_tables(spark: SparkSession, database: str) -> DataFrame:
    if not spark.catalog.databaseExists(database):
        return spark.createDataFrame([], "table_name STRING")
    shown = spark.sql(f"SHOW TABLES IN `{database}`")
    return shown.where(~F.col("isTemporary")).select(F.lower("tableName").alias("table_name"))


def verify_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per expected or present table: table_name, expected, present."""
    expected = spark.createDataFrame([(t, True) for t in STAR_TABLES], "table_name STRING, expected BOOLEAN")
    present = _present_tables(spark, database).withColumn("present", F.lit(True))
    return (expected.join(present, "table_name", "full_outer")
            .select("table_name", F.coalesce("expected", F.lit(False)).alias("expected"),
                    F.coalesce("present", F.lit(False)).alias("present"))
            .orderBy("table_name"))


def drop_warehouse(spark: SparkSession, database: str) -> DataFrame:
    """Drop the fact, then the dimensions, each if present; keep the database.

    Returns table_name and whether it existed before the drop.
    """
    if spark.catalog.tableExists(f"{database}{LOADS_SUFFIX}.{LOADS_TABLE}"):
        finish_load(spark, database, begin_load(spark, database))  # from here on the star has no source
    existed = []
    for table in [FACT_TABLE] + DIMENSION_TABLES:
        present = spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"{database}.{table}")
        if present:
            spark.sql(f"DROP VIEW IF EXISTS {_qualified(database, table)}")
            spark.sql(f"DROP TABLE IF EXISTS {_qualified(database + LOADS_SUFFIX, table)}")
        existed.append((table, bool(present)))
    return spark.createDataFrame(existed, "table_name STRING, existed BOOLEAN")


def drop_quarantine(spark: SparkSession, database: str) -> None:
    """Drop the quarantine kept beside ``database``, when present."""
    side = quarantine_database(database)
    if spark.catalog.databaseExists(side):
        spark.sql(f"DROP VIEW IF EXISTS {_qualified(side, QUARANTINE_TABLE)}")
        spark.sql(f"DROP TABLE IF EXISTS {_qualified(database + LOADS_SUFFIX, QUARANTINE_TABLE)}")


# --------------------------------------------------------------------------- loads

def _loads(spark: SparkSession, database: str) -> list[Row]:
    """What is noted of every load, in order: a row when it began and one when it was finished."""
    return spark.table(_qualified(database + LOADS_SUFFIX, LOADS_TABLE)).orderBy("carga").collect()


def _note_load(spark: SparkSession, database: str, *values) -> None:
    # A single row in a single new file, so readers find all of it or nothing.
    spark.createDataFrame([values], LOADS_DDL).coalesce(1).write.insertInto(_qualified(database + LOADS_SUFFIX, LOADS_TABLE))


def begin_load(spark: SparkSession, database: str) -> int:
    """A number of its own for the load that begins. One load runs at a time."""
    load = max((row["carga"] for row in _loads(spark, database)), default=0) + 1
    _note_load(spark, database, load, False, None, None)
    return load


def finish_load(spark: SparkSession, database: str, load: int, source: str | None = None, new_quarantine: bool = False) -> None:
    """Show all rows of ``load`` to readers, in one step.

    ``source`` notes which input the star now holds. With ``new_quarantine`` the load's
    refused rows take the place of the earlier ones instead of being added to them.
    """
    _note_load(spark, database, load, True, load if new_quarantine else 0, source)


def read_star(spark: SparkSession, database: str, unfinished: int | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """The dimensions by name, and the fact, all as of the same finished load; an ``unfinished`` one can be included."""
    loads = [row["carga"] for row in _loads(spark, database) if row["terminada"] or row["carga"] == unfinished]
    tables = {t: spark.table(_qualified(database + LOADS_SUFFIX, t)).where(F.col("carga").isin(loads)).drop("carga") for t in STAR_TABLES}
    return {t: tables[t] for t in DIMENSION_TABLES}, tables[FACT_TABLE]


def stored_star_join(spark: SparkSession, database: str, columns: Sequence[str] = STAR_JOIN_COLUMNS) -> DataFrame:
    """The star join read from the stored tables that hold ``columns``."""
    dims, fact = read_star(spark, database)
    return star_join(fact, dims, columns)


def source_of(spark: SparkSession, database: str) -> str | None:
    """The input that the last load noted as its source."""
    finished = [row["origen"] for row in _loads(spark, database) if row["terminada"]]
    return finished[-1] if finished else None


def append_to_table(df: DataFrame, database: str, table: str, load: int) -> None:
    """Write ``df`` as rows that ``load`` adds to a table, columns matched by name and cast to its types."""
    parts = _qualified(database + LOADS_SUFFIX, table)
    df.withColumn("carga", F.lit(load)).select(
        *[F.col(f.name).cast(f.dataType) for f in df.sparkSession.table(parts).schema.fields]).write.insertInto(parts)


def load_warehouse(spark: SparkSession, raw: DataFrame, database: str, location: str | None = None,
                   source: str | None = None) -> DataFrame:
    """Clean ``raw``, refuse what the star cannot hold, and append the star tables.

    Every row is validated before the first write. A load whose order ids are already in
    the stored fact is refused as a whole (``LoadRefused``) and writes nothing. Refused
    rows go to the quarantine with their reason, then the five dimensions, then the fact.
    Readers see none of these rows until all are written; of a load that stops before, they
    never see any. Dimension keys already stored keep their ids; new keys continue after the
    highest id. Returns the stored fact rows of this load.
    """
    create_warehouse(spark, database, location)
    dims_before, fact_before = read_star(spark, database)
    # Stored once: the quarantine, the five dimensions and the fact all read the judged rows.
    loaded, quarantine = split_judged(cut_lineage(judge(clean_store_orders(raw)), "zstd"))
    clash = loaded.select("order_id").join(fact_before.select("order_id"), "order_id", "left_semi")
    if clash.limit(1).count() > 0:
        raise LoadRefused(f"order ids of this load are already stored in {database}.{FACT_TABLE}")
    # Rows that an earlier load of the same exports has refused are listed once.
    known = spark.table(_qualified(quarantine_database(database), QUARANTINE_TABLE)).select(*ORD)
    load = begin_load(spark, database)
    append_to_table(quarantine.join(known, ORD, "left_anti"), database, QUARANTINE_TABLE, load)
    append_star(loaded, database, load, dims_before)
    finish_load(spark, database, load, source)
    return spark.table(_qualified(database + LOADS_SUFFIX, FACT_TABLE)).where(F.col("carga") == load).drop("carga")


def append_star(loaded: DataFrame, database: str, load: int, dims_before: dict[str, DataFrame]) -> None:
    """Write the dimension rows that ``loaded`` orders add to ``dims_before``, then their fact rows, as part of ``load``."""
    # Ids come from a materialised numbering, so writing and re-reading them agree.
    for name, rows in all_dimensions(loaded, dims_before).items():
        append_to_table(rows, database, name, load)
    dims_after, _ = read_star(loaded.sparkSession, database, load)
    append_to_table(fact_rows(loaded, dims_after), database, FACT_TABLE, load)


def arrival_lag(raw: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per purchase month of the loaded rows: orders, orders received in a later month, and
    the longest delay in days between purchase and arrival of the export file.

    Arrival days are counted in UTC from the epoch, so the result does not depend on the
    session time zone. Shows how far back late rows keep changing monthly totals.
    """
    arrivals = (raw.groupBy(*ORD).agg(F.min("received_at").alias("received_at"))
                .select(*ORD, F.floor(F.unix_seconds("received_at") / 86400).cast("int").alias("_day")))
    epoch = F.lit("1970-01-01").cast("date")
    rows = (loaded.select(*ORD, "fecha").join(arrivals, ORD)
            .select(F.trunc("fecha", "month").alias("mes"),
                    (F.col("_day") - F.datediff("fecha", epoch)).alias("_lag"),
                    F.trunc(F.date_add(epoch, F.col("_day")), "month").alias("_arrival_month")))
    return (rows.groupBy("mes")
            .agg(F.count(F.lit(1)).cast("long").alias("pedidos"),
                 F.count(F.when(F.col("_arrival_month") > F.col("mes"), True)).cast("long").alias("tardios"),
                 F.max("_lag").cast("int").alias("dias_max")))
