"""Sales analysis on a star built here, including an empty one."""

import datetime as dt
from decimal import Decimal

from vitrina.plans import sales

STAR_SCHEMA = ("order_id bigint, cantidad int, total_orden decimal(10,2), genero string, edad int, "
               "nombre_producto string, categoria string, precio_unitario decimal(10,2), fecha date, mes int, "
               "anio int, metodo_pago string, region string")


def star(spark, rows):
    return spark.createDataFrame(rows, STAR_SCHEMA)


def row(i, total, genero="F", nombre="A", categoria="C1", fecha=dt.date(2023, 10, 5), cantidad=1, region="Sur"):
    return (i, cantidad, Decimal(total), genero, 30, nombre, categoria, Decimal(total), fecha, fecha.month,
            fecha.year, "Efectivo", region)


def test_findings(spark):
    s = star(spark, [row(1, "100.00", nombre="B", cantidad=5), row(2, "100.00", nombre="A", cantidad=5),
                     row(3, "50.00", genero="M", nombre="C", categoria="C2", fecha=dt.date(2023, 9, 1)),
                     row(4, "0.01", genero="M", nombre="D", categoria="C2", fecha=dt.date(2024, 1, 1),
                         region="Norte")])
    got = {r.insight: (r.label, r.value) for r in sales.sales_insights(s.select).collect()}
    assert got["top_category"] == ("C1", "Q200.00")
    assert got["top_region"] == ("Sur", "Q250.00")
    assert got["best_month"] == ("October 2023", "Q200.00")
    assert got["worst_month"] == ("January 2024", "Q0.01")
    assert got["top_product"] == ("A", "5")
    assert got["top_gender_avg"] == ("F", "Q100.00")
    top = sales.top_products(s, 10).collect()
    assert [(r.rango, r.nombre_producto) for r in top] == [(1, "A"), (2, "B"), (3, "C"), (4, "D")]


def test_empty_star_gives_empty_tables(spark):
    empty = star(spark, [])
    db = "vitrina_test_report"
    location = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + f"/{db}_{spark.sparkContext.applicationId}"
    findings = sales.sales_analysis_report(empty, db, location)
    assert findings.count() == 0
    stats = spark.table(f"{db}.basic_order_stats").collect()
    assert [r.stat for r in stats] == ["mean", "median", "mode"] and all(r.edad is None for r in stats)
    for name in ("sales_by_category", "monthly_sales", "top_products", "order_total_box_by_gender"):
        assert spark.table(f"{db}.{name}").count() == 0
    corr = spark.table(f"{db}.order_correlation").collect()
    assert len(corr) == 16 and all(r.pearson is None for r in corr)
    assert sales.order_total_histogram(empty).count() == 0
    assert sales.best_worst_month(empty).count() == 0


def test_gender_mean_is_rounded_once(spark):
    # 199 orders of 0.00 and one of 0.99 (made up): a mean of 0.00495, and 0.005 for the other.
    rows = [("A", Decimal("0.00"))] * 199 + [("A", Decimal("0.99"))] + [("B", Decimal("0.00")), ("B", Decimal("0.01"))]
    star = spark.createDataFrame(rows, "genero string, total_orden decimal(10,2)")
    got = {r.genero: (r.promedio, str(r.redondeado)) for r in sales._gender_means(star).collect()}
    assert got == {"A": (0.99 / 200, "0.00"), "B": (0.005, "0.01")}
    assert sales.top_gender_by_avg_order(star).first().genero == "B"
