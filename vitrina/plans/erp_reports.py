"""Reports over imported purchases and sales, and the clean-up of partners held several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.numbers import text_to_quantity
from vitrina.operators.nearest import near_texts
from vitrina.operators.ordering import carry_forward, running_totals
from vitrina.plans.erp import ImportResult, vendor_bills
from vitrina.session import cut_lineage


# --------------------------------------------------------------------------- partners

def partner_masters(partners: DataFrame) -> DataFrame:
    """``partners`` with ``maestro_id``, the lowest id among those with the same name.

    Names are the same when they differ only in case and white space; accents and
    punctuation count.
    """
    plain = F.lower(F.trim(F.regexp_replace("name", r"[ \t\r\n]+", " ")))
    named = partners.withColumn("_plain", plain)
    masters = named.groupBy("_plain").agg(F.min("partner_id").alias("maestro_id"))
    return named.join(masters, "_plain").drop("_plain")


def merged_partners(masters: DataFrame) -> DataFrame:
    """The surviving partners, each with the highest ranks among those merged into it."""
    ranks = masters.groupBy("maestro_id").agg(F.max("customer_rank").alias("customer_rank"),
                                              F.max("supplier_rank").alias("supplier_rank"))
    return masters.where("partner_id = maestro_id").select("partner_id", "name", "maestro_id").join(
        ranks, "maestro_id").select("partner_id", "name", "customer_rank", "supplier_rank")


def merge_partners(result: ImportResult) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Who each partner is merged into and its orders so far, and the tables after the merge."""
    masters = cut_lineage(partner_masters(result.partners))
    placed = result.orders.groupBy("partner_id").agg(F.count(F.lit(1)).alias("pedidos"))
    merged = masters.join(placed, "partner_id", "left").select(
        "partner_id", "name", "maestro_id", F.coalesce("pedidos", F.lit(0)).cast("long").alias("pedidos"))

    def moved(documents: DataFrame) -> DataFrame:
        return documents.join(masters.select("partner_id", "maestro_id"), "partner_id").withColumn(
            "partner_id", F.col("maestro_id")).select(*documents.columns)

    return merged, {"partners": merged_partners(masters), "purchase_orders": moved(result.orders),
                    "vendor_bills": moved(vendor_bills(result))}


# --------------------------------------------------------------------------- baskets and stock

def products_bought_together(rows: DataFrame) -> DataFrame:
    """Pairs of products that share a basket: how often, and how that compares with chance.

    ``rows`` are parsed sales; a basket is the set of products of one customer and date.
    """
    basket = ["customer", "date_order"]
    items = cut_lineage(rows.where("customer is not null and product is not null and date_order is not null")
                        .select(*basket, "product").distinct())
    holding = items.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    baskets = items.select(*basket).distinct().agg(F.count(F.lit(1))).scalar()
    pairs = (items.withColumnRenamed("product", "producto_a").join(items.withColumnRenamed("product", "producto_b"), basket)
             .where("producto_a < producto_b").groupBy("producto_a", "producto_b").agg(F.count(F.lit(1)).alias("cestas")))
    a, b = (holding.select(F.col("product").alias(f"producto_{x}"), F.col("n").alias(x)) for x in "ab")
    return pairs.join(a, "producto_a").join(b, "producto_b").select(
        "producto_a", "producto_b", "cestas", (F.col("cestas") / F.col("a")).alias("confianza_ab"),
        (F.col("cestas") / F.col("b")).alias("confianza_ba"),
        (F.col("cestas").cast("double") * baskets / (F.col("a").cast("double") * F.col("b"))).alias("lift"))


def stock_projection(bought: DataFrame, sold: DataFrame) -> DataFrame:
    """Each product's receipts, sales and balance on every date with a movement.

    Quantities are added as decimals, so that equal sides balance to exactly 0. Products
    with quantities beyond 23 digits are added as doubles.
    """
    moves = bought.select("product_id", F.col("date_order").alias("fecha"), F.col("qty").alias("entra"), F.lit(0.0).alias("sale")).union(
        sold.select("product_id", F.col("date_order").alias("fecha"), F.lit(0.0).alias("entra"), F.col("qty").alias("sale")))
    exact = lambda c: F.col(c).try_cast("decimal(38,15)")
    whole = lambda c: F.when(F.count(exact(c)) == F.count(F.lit(1)), F.try_sum(exact(c)))
    days = moves.groupBy("product_id", "fecha").agg(
        whole("entra").alias("exact_in"), whole("sale").alias("exact_out"), F.sum("entra").alias("in"), F.sum("sale").alias("out"))
    days = days.withColumns({"exact_net": F.col("exact_in") - F.col("exact_out"), "net": F.col("in") - F.col("out")})
    so_far = Window.partitionBy("product_id").orderBy("fecha").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.when(F.count("exact_net").over(so_far) == F.count(F.lit(1)).over(so_far), F.try_sum("exact_net").over(so_far))
    either = lambda decimal, double: F.coalesce(decimal.cast("double"), double)
    return days.select("product_id", "fecha", either(F.col("exact_in"), F.col("in")).alias("entradas"),
                       either(F.col("exact_out"), F.col("out")).alias("salidas"),
                       either(balance, F.sum("net").over(so_far)).alias("saldo"))


# --------------------------------------------------------------------------- what sold units cost

def _unit_spans(orders: DataFrame) -> DataFrame:
    """``orders`` with a positive quantity, each with its product's units ``first`` to ``last`` that it holds.

    A product's units are counted through its orders by date, then order number.
    """
    moved = orders.select("order_id", "product_id", "date_order", "price", text_to_quantity(F.col("quantity")).alias("units")).where("units > 0")
    spans = running_totals(moved, ["date_order", "order_id"], ["product_id"], weight="units", upto="last", total="all_units")
    return spans.withColumn("first", F.col("last") - F.col("units"))


def fifo_cost_of_sales(bought: ImportResult, sold: ImportResult) -> DataFrame:
    """Per sales order, what its units cost when the units bought first are sold first.

    Purchases and sales cut a product's row of units at their ends. Between two neighbouring
    cuts lie units of one purchase and one sale: those that end next. Walking the cuts from
    the last to the first carries both along, so no purchase is paired with each sale, and
    a product with very many orders spreads over many tasks.
    """
    sales = cut_lineage(_unit_spans(sold.accepted))
    nothing = lambda like: F.lit(None).cast(like)
    purchase, sale = "struct<first: decimal(38,6), price: double>", "struct<first: decimal(38,6), order_id: bigint>"
    cuts = _unit_spans(bought.accepted).select(
        "product_id", "last", F.struct("first", "price").cast(purchase).alias("purchase"), nothing(sale).alias("sale")).unionByName(
        sales.select("product_id", "last", nothing(purchase).alias("purchase"), F.struct("first", "order_id").cast(sale).alias("sale")))
    # A side ends only once at a place, so this joins the two sides' ends and nothing else.
    cuts = cuts.groupBy("product_id", "last").agg(F.max("purchase").alias("purchase"), F.max("sale").alias("sale"))
    between = carry_forward(cuts, [F.col("last").desc()], ["product_id"], ["purchase", "sale"])
    units = F.col("last") - F.greatest("purchase.first", "sale.first")
    covered = (between.where("purchase is not null and sale is not null")
               .select("sale.order_id", units.alias("units"), (units.cast("double") * F.col("purchase.price")).alias("cost"))
               .groupBy("order_id").agg(F.sum("units").cast("double").alias("units"), F.sum("cost").alias("cost")))
    none = F.lit(0.0)
    return sales.select("order_id", "product_id", F.col("units").cast("double").alias("cantidad"), "price").join(covered, "order_id", "left").select(
        "order_id", "product_id", "cantidad", F.coalesce("units", none).alias("cubierta"), F.coalesce("cost", none).alias("costo"),
        (F.coalesce("units", none) * F.col("price")).alias("ingreso"))


def slow_moving_stock(bought: ImportResult, sold: ImportResult, catalog: DataFrame) -> DataFrame:
    """Per product with stock: the units left, what they cost, their mean age in days, and the share sold.

    The units bought first are sold first, so those beyond the number of units sold are left.
    Ages run to the latest date of any order.
    """
    dates = bought.taken.select("date_order").union(sold.taken.select("date_order"))
    gone = sold.taken.select("product_id", text_to_quantity(F.col("quantity")).alias("units")).where("units > 0").groupBy(
        "product_id").agg(F.sum("units").alias("sold"))
    sold_units = F.coalesce("sold", F.lit(0).cast("decimal(38,6)"))
    left = F.col("last") - F.greatest("first", sold_units)
    stock = _unit_spans(bought.accepted).join(gone, "product_id", "left").where(F.col("last") > sold_units)
    age = F.date_diff(dates.agg(F.max("date_order")).scalar(), "date_order")
    per = stock.withColumns({"left": left, "weight": left.cast("double"), "age": age}).groupBy("product_id").agg(
        F.sum("left").cast("double").alias("existencia"), F.sum(F.col("weight") * F.col("price")).alias("valor"),
        (F.sum(F.col("weight") * F.col("age")) / F.sum("weight")).alias("dias"),
        F.max(sold_units.cast("double") / F.col("all_units").cast("double")).alias("rotacion"))
    return per.join(catalog.select("product_id", F.col("name").alias("producto")), "product_id").select(
        "product_id", "producto", "existencia", "valor", "dias", "rotacion")


def repeated_orders(result: ImportResult) -> DataFrame:
    """Orders whose feed row says the same as an earlier one, with the first order of that row.

    Rows are compared as written; the feed's own total is not read.
    """
    said = [result.flow.party, "product", "quantity", "unit_price", "order_date"]
    again = result.accepted.groupBy(*said).agg(
        F.min(F.struct("line_no", "order_name")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return result.accepted.join(again, said).where("line_no > first.line_no").select(
        "line_no", "order_name", F.col("first.order_name").alias("original"), F.col("amount").alias("importe"))


# --------------------------------------------------------------------------- unknown products

def _folded(name: Column) -> Column:
    return F.lower(F.trim(name))


def product_suggestions(rejected: DataFrame, catalog: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each ``product`` rejected as unknown, the catalog name that it most likely misspells.

    Case and surrounding spaces are no edits. Of equally near names, the one with the lowest
    product id is suggested; none is when all take more than ``max_edits``.
    """
    unknown = cut_lineage(rejected.where("reason = 'product_not_found'").groupBy(F.col("product").alias("producto"))
                          .agg(F.count(F.lit(1)).alias("filas")).withColumn("a", _folded(F.col("producto"))))
    known = catalog.where("name is not null").groupBy(_folded(F.col("name")).alias("b")).agg(
        F.min(F.struct("product_id", "name")).alias("first"))
    near = near_texts(unknown.select("a").distinct(), known, max_edits).join(known, "b")
    best = near.groupBy("a").agg(F.min(F.struct("edits", "first")).alias("best"))
    return unknown.join(best, "a", "left").select(
        "producto", "filas", F.col("best.first.name").alias("sugerencia"), F.col("best.edits").alias("distancia"))
