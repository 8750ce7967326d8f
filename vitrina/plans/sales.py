"""Sales analysis over the star join: breakdowns, statistics, distributions and findings.

Every function takes the star rows (one per loaded order, the columns of the star
join) and returns a small result table. Sums of money stay exact decimals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.dates import month_label, month_start
from vitrina.functions.numbers import money_text
from vitrina.operators import distributions as dist
from vitrina.operators.ordering import running_totals
from vitrina.operators.ranking import top_group, top_k
from vitrina.operators.stats import correlation_matrix, modes, row_quantiles, to_long, value_counts
from vitrina.session import cut_lineage

STAT_COLUMNS = ["edad", "precio_unitario", "cantidad", "total_orden"]


def _total(col: str = "total_orden") -> F.Column:
    return F.sum(col).cast("decimal(20,2)").alias("total")


def _mean(col: str = "total_orden") -> F.Column:
    """The mean as a double: the exact sum divided once."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def basic_order_stats(star: DataFrame) -> DataFrame:
    """Mean, exact median and mode (smallest on a tie) of age, price, quantity and total.

    Three rows (stat = mean, median, mode), one double column per measure.
    """
    # Stored, because all three statistics follow from them.
    values = cut_lineage(to_long(star, STAT_COLUMNS))
    counts = value_counts(values, ["column_name"])
    med = row_quantiles(values, ["column_name"], {"median": 0.5})
    mod = modes(counts, ["column_name"])
    means = counts.groupBy("column_name").agg((F.sum(F.col("value") * F.col("_c")) / F.sum("_c")).alias("mean"))
    per_col = means.join(med, "column_name").join(mod, "column_name")
    # A global aggregate always yields one row, so an empty star still gives three rows.
    wide = per_col.agg(*[F.max(F.when(F.col("column_name") == c, F.col(s))).cast("double").alias(f"{s}_{c}")
                         for s in ("mean", "median", "mode") for c in STAT_COLUMNS])
    rows = F.array(*[F.struct(F.lit(s).alias("stat"), *[F.col(f"{s}_{c}").alias(c) for c in STAT_COLUMNS])
                     for s in ("mean", "median", "mode")])
    return wide.select(F.inline(rows))


def sales_by_category(star: DataFrame) -> DataFrame:
    return star.groupBy("categoria").agg(_total())


def sales_by_region(star: DataFrame) -> DataFrame:
    return star.groupBy("region").agg(_total())


def sales_by_payment_method(star: DataFrame) -> DataFrame:
    return star.groupBy("metodo_pago").agg(F.count(F.lit(1)).cast("long").alias("ordenes"), _total())


def monthly_sales(star: DataFrame) -> DataFrame:
    """Total per calendar month of purchase; months without sales are absent."""
    return star.groupBy(month_start(F.col("fecha")).alias("mes")).agg(_total())


def monthly_sales_by_category(star: DataFrame) -> DataFrame:
    return star.groupBy(month_start(F.col("fecha")).alias("mes"), "categoria").agg(_total())


def units_by_product(star: DataFrame) -> DataFrame:
    """Units per product name, merging the name's price and category variants."""
    return star.groupBy("nombre_producto").agg(F.sum("cantidad").cast("long").alias("unidades"))


def avg_order_by_gender(star: DataFrame) -> DataFrame:
    return star.groupBy("genero").agg(_mean().alias("promedio"))


def order_correlation(star: DataFrame) -> DataFrame:
    return correlation_matrix(star, STAT_COLUMNS)


def age_total_scatter(star: DataFrame) -> DataFrame:
    return dist.scatter_points(star, "edad", "total_orden", "puntos")


def age_total_density(star: DataFrame) -> DataFrame:
    """The same plot as a grid that is finer where orders are dense."""
    return dist.density_grid(star, "edad", "total_orden").withColumnsRenamed(
        {"desde_x": "edad_desde", "desde_y": "total_desde"})


def order_total_box_by_gender(star: DataFrame) -> DataFrame:
    long_df = star.select("genero", F.col("total_orden").cast("double").alias("value"))
    return dist.box_stats(long_df, "genero")


def order_total_outliers_by_gender(star: DataFrame) -> DataFrame:
    whiskers = order_total_box_by_gender(star)
    rows = star.select("order_id", "genero", "total_orden")
    return dist.beyond_whiskers(rows, whiskers, "genero", "total_orden").select(
        "order_id", "genero", "total_orden", "lado")


def order_total_histogram(star: DataFrame, bins: int = 20) -> DataFrame:
    long_df = star.select(F.lit("total_orden").alias("column_name"),
                          F.col("total_orden").cast("double").alias("value"))
    return dist.histogram(long_df, "column_name", bins).drop("column_name")


def approx_order_total_quartiles(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    long_df = star.select("genero", F.col("total_orden").alias("value"))
    return dist.approx_quartiles(long_df, ["genero"], ["q1", "mediana", "q3"], accuracy)


def top_products(star: DataFrame, k: int = 10) -> DataFrame:
    """The k names with the most units; ties by name in code point order."""
    units = units_by_product(star)
    best = top_k(units, [F.col("unidades").desc(), F.col("nombre_producto").asc()], k, "rango")
    return best.select("rango", "nombre_producto", "unidades")


def top_category(star: DataFrame) -> DataFrame:
    return top_group(sales_by_category(star), "categoria", "total")


def top_region(star: DataFrame) -> DataFrame:
    return top_group(sales_by_region(star), "region", "total")


def _gender_means(star: DataFrame) -> DataFrame:
    """Per gender: the mean of order totals, to rank by, as a double, and rounded once to cents.

    The total in cents is divided as a whole number, so ranking and rounding see no cut decimals.
    """
    cents = (F.coalesce(F.sum("total_orden"), F.lit(0)) * 100).cast("decimal(18,0)").cast("long")
    n = F.count("total_orden")
    sums = star.groupBy("genero").agg(cents.alias("c"), n.alias("n"), _mean().alias("promedio")).where("n > 0")
    rest = F.pmod(F.col("c"), F.col("n"))
    whole = F.expr("(c - pmod(c, n)) div n")
    half_up = F.when(F.col("c") >= 0, F.expr("(2 * c + n) div (2 * n)")).otherwise(-F.expr("(2 * -c + n) div (2 * n)"))
    return sums.select("genero", "promedio", F.struct(whole.alias("cents"), (rest / F.col("n")).alias("part")).alias("exacto"),
                       (half_up.cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("redondeado"))


def top_gender_by_avg_order(star: DataFrame) -> DataFrame:
    """The gender with the highest mean order total, ranked on the exact mean."""
    return top_group(_gender_means(star), "genero", "exacto").select("genero", "promedio")


def best_worst_month(star: DataFrame) -> DataFrame:
    """Highest and lowest month by total, ties to the earliest, labelled 'October 2023'."""
    months = monthly_sales(star)
    best = top_group(months, "mes", "total", largest=True).withColumn("cual", F.lit("best"))
    worst = top_group(months, "mes", "total", largest=False).withColumn("cual", F.lit("worst"))
    return best.unionByName(worst).select("cual", "mes", month_label(F.col("mes")).alias("etiqueta"), "total")


def sales_insights(star: Callable[..., DataFrame]) -> DataFrame:
    """The report's findings as (insight, label, value) rows; none for an empty star.

    ``star`` gives the star rows with the columns it is called with, so each finding joins
    only the dimension that it needs. For rows at hand that is their ``select``.
    """
    cat = top_category(star("categoria", "total_orden")).select(F.lit("top_category").alias("insight"), F.col("categoria").alias("label"),
                                    money_text(F.col("total")).alias("value"))
    reg = top_region(star("region", "total_orden")).select(F.lit("top_region").alias("insight"), F.col("region").alias("label"),
                                  money_text(F.col("total")).alias("value"))
    months = best_worst_month(star("fecha", "total_orden")).select(
        F.concat(F.col("cual"), F.lit("_month")).alias("insight"), F.col("etiqueta").alias("label"),
        money_text(F.col("total")).alias("value"))
    prod = top_products(star("nombre_producto", "cantidad"), 1).select(F.lit("top_product").alias("insight"),
                                        F.col("nombre_producto").alias("label"),
                                        F.col("unidades").cast("string").alias("value"))
    # The gender average is ranked and formatted on its exact decimal mean.
    gen = top_group(_gender_means(star("genero", "total_orden")), "genero", "exacto").select(
        F.lit("top_gender_avg").alias("insight"), F.col("genero").alias("label"),
        money_text(F.col("redondeado")).alias("value"))
    return cat.unionByName(reg).unionByName(months).unionByName(prod).unionByName(gen)


#: Columns of the star that the report reads.
REPORT_COLUMNS = ["order_id", "cantidad", "total_orden", "genero", "edad", "nombre_producto", "categoria",
                  "precio_unitario", "fecha", "region"]

# Tables the full report writes, by name.
REPORT_TABLES = {
    "basic_order_stats": basic_order_stats,
    "sales_by_category": sales_by_category,
    "sales_by_region": sales_by_region,
    "monthly_sales": monthly_sales,
    "top_products": top_products,
    "age_total_scatter": age_total_scatter,
    "order_total_box_by_gender": order_total_box_by_gender,
    "order_correlation": order_correlation,
}


def sales_analysis_report(star: DataFrame, database: str, location: str | None = None) -> DataFrame:
    """Write every breakdown, statistic and distribution table, then return the findings.

    The star is materialised once in the checkpoint folder and every table reads that
    copy. Tables are replaced in ``database``.
    """
    spark = star.sparkSession
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    star = cut_lineage(star)
    for name, build in REPORT_TABLES.items():
        build(star).write.mode("overwrite").saveAsTable(f"`{database}`.`{name}`")
    sales_insights(star.select).write.mode("overwrite").saveAsTable(f"`{database}`.`sales_insights`")
    return spark.table(f"`{database}`.`sales_insights`")


def customer_cohort_retention(star: DataFrame) -> DataFrame:
    """Customers of each month's cohort who buy again in later months, and for how much.

    The rows are first summed per customer and month, so a customer with very many orders
    is as light as any other. Orders without a customer (id 0) are left out.
    """
    months = (star.where("cliente_id <> 0").groupBy("cliente_id", month_start(F.col("fecha")).alias("mes"))
              .agg(F.sum("total_orden").alias("total")))
    months = months.withColumn("cohorte", F.min("mes").over(Window.partitionBy("cliente_id")))
    since = (F.year("mes") - F.year("cohorte")) * 12 + F.month("mes") - F.month("cohorte")
    groups = months.groupBy("cohorte", since.cast("int").alias("meses")).agg(
        F.count(F.lit(1)).cast("long").alias("clientes"), F.sum("total").cast("decimal(20,2)").alias("total"))
    size = F.max(F.when(F.col("meses") == 0, F.col("clientes"))).over(Window.partitionBy("cohorte"))
    return groups.withColumn("retencion", F.col("clientes") / size)


# --------------------------------------------------------------------------- customers, subtotals and outlook

CUBE_COLUMNS = ["anio", "categoria", "region", "genero", "metodo_pago"]


def sales_cube(star: DataFrame) -> DataFrame:
    """Orders, units, sales and customers for every way to group by ``CUBE_COLUMNS``.

    A column that a row isn't grouped by is null. Customer 0 stands for a missing one and
    isn't counted.

    Only the totals by all five columns are repeated for the 32 groupings. Customers are
    counted one after the other: a list of the places in the finest grouping where a customer
    bought gives their distinct places in each coarser one, so no task holds 32 rows for
    every order.
    """
    bought = cut_lineage(star.groupBy(*CUBE_COLUMNS, "cliente_id").agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("cantidad").alias("unidades"), F.sum("total_orden").alias("total")))
    sums = [F.sum("pedidos").alias("pedidos"), F.sum("unidades").alias("unidades"), F.sum("total").cast("decimal(20,2)").alias("total")]
    every_way = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE_COLUMNS) - 1))).alias("grouping")
    grouped_by = lambda n: F.col("grouping").bitwiseAND(2 ** n) != 0

    # A value's length stands before it, so different values never make the same place.
    texts = [F.col(c).cast("string") for c in CUBE_COLUMNS]
    values = F.array(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
    place = lambda found: F.concat(F.col("grouping").cast("string"), *[F.when(grouped_by(n), found[n]).otherwise("") for n in range(len(CUBE_COLUMNS))])
    customers = bought.where("cliente_id != 0").select("cliente_id", values.alias("values")).repartition("cliente_id").groupBy(
        "cliente_id").agg(F.collect_list("values").alias("bought_at"))
    counted = customers.select("bought_at", every_way).select(
        F.explode(F.array_distinct(F.transform("bought_at", place))).alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("clientes"))

    finest = bought.groupBy(*CUBE_COLUMNS).agg(*sums).select("*", values.alias("values"), every_way)
    kept = finest.select("grouping", *[F.when(grouped_by(n), F.col(c)).alias(c) for n, c in enumerate(CUBE_COLUMNS)],
                         "pedidos", "unidades", "total", place(F.col("values")).alias("place"))
    return kept.groupBy("place", *CUBE_COLUMNS).agg(*sums).join(counted, "place", "left").select(
        *CUBE_COLUMNS, "pedidos", "unidades", "total", F.coalesce("clientes", F.lit(0)).alias("clientes"))


def customer_rfm_scores(star: DataFrame) -> DataFrame:
    """How recently, how often and for how much each known customer buys, scored from 1 to 5.

    A score is 1 plus the whole part of five times the share of customers with a worse value.
    The lowest value of each score is found from running counts over distinct values; these
    fifteen limits at most then score every customer without ranking them.
    """
    per = star.where("cliente_id != 0").groupBy("cliente_id").agg(
        F.max("fecha").alias("ultima"), F.count(F.lit(1)).alias("frecuencia"), F.sum("total_orden").cast("decimal(20,2)").alias("monto"))
    per = cut_lineage(per)
    customers = per.select("cliente_id", F.date_diff(per.agg(F.max("ultima")).scalar(), "ultima").alias("recencia"), "frecuencia", "monto")
    measures = {"r": -F.col("recencia"), "f": F.col("frecuencia"), "m": F.col("monto")}  # higher is better

    values = customers.select(F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("decimal(20,2)").alias("value"))
                                                 for name, value in measures.items()])))
    ranked = running_totals(values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")), ["value"], ["measure"], weight="n")
    limits = ranked.selectExpr("measure", "value", "cast(1 + 5 * (_upto - n) div _total as int) AS score").groupBy(
        "measure", "score").agg(F.min("value").alias("lowest"))
    limits = limits.agg(F.collect_list(F.struct("measure", "score", "lowest"))).scalar()

    def score(name: str) -> F.Column:
        reached = F.filter("limits", lambda at: (at["measure"] == name) & (at["lowest"] <= measures[name]))
        return F.array_max(F.transform(reached, lambda at: at["score"])).alias(name)

    return customers.withColumn("limits", limits).select(
        "cliente_id", "recencia", "frecuencia", "monto", *[score(name) for name in measures])


def sales_forecast(star: DataFrame, months: int = 12) -> DataFrame:
    """Expected sales per category for the ``months`` after the last one with sales.

    A month's sales are a constant for its calendar month plus a slope times its number,
    fitted by least squares. Taking each calendar month's means away leaves the slope alone,
    so plain sums solve the fit. Null with fewer than 13 months of sales to learn from.
    """
    sold = cut_lineage(monthly_sales_by_category(star))  # one row per category and month
    first, last = (sold.agg(end("mes")).scalar() for end in (F.min, F.max))
    every_month = sold.groupBy("categoria").agg(F.sequence(first, last, F.expr("interval 1 month")).alias("meses"))
    history = (every_month.select("categoria", F.posexplode("meses").alias("t", "mes")).join(sold, ["categoria", "mes"], "left")
               .select("categoria", F.month("mes").alias("mes_del_anio"), "t", F.coalesce(F.col("total").cast("double"), F.lit(0.0)).alias("y")))
    season = Window.partitionBy("categoria", "mes_del_anio")
    history = history.withColumns({"mean_t": F.avg("t").over(season), "mean_y": F.avg("y").over(season)})
    off = F.col("t") - F.col("mean_t")
    slopes = history.groupBy("categoria").agg(
        F.try_divide(F.sum(off * F.col("y")), F.when(F.sum(off * off) > 0, F.sum(off * off))).alias("slope"))
    seasons = history.groupBy("categoria", "mes_del_anio").agg(F.first("mean_t").alias("mean_t"), F.first("mean_y").alias("mean_y"))
    ahead = every_month.select("categoria", F.size("meses").alias("n"), F.element_at("meses", -1).alias("last"),
                               F.explode(F.sequence(F.lit(1), F.lit(months))).alias("k"))
    ahead = ahead.select("categoria", F.add_months("last", F.col("k")).alias("mes"), (F.col("n") + F.col("k") - 1).alias("t"))
    return (ahead.withColumn("mes_del_anio", F.month("mes")).join(seasons, ["categoria", "mes_del_anio"], "left").join(slopes, "categoria")
            .select("categoria", "mes", (F.col("mean_y") + F.col("slope") * (F.col("t") - F.col("mean_t"))).alias("pronostico")))
