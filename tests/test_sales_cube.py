"""Subtotals of sales, on rows built here."""

from pyspark.sql import functions as F

from tests.test_plans import plan_text
from vitrina.plans import sales


def test_subtotals_hold_no_row_per_order_and_grouping(spark):
    star = spark.createDataFrame(
        [(2023, "a:", "b", "F", "x", 1, 1, 2), (2023, "a", ":b", "F", "x", 1, 1, 3), (2024, "a", "b", "M", "x", 1, 2, 5),
         (2024, "a", "b", "M", "x", 2, 1, 7), (2024, "a", "b", "M", "x", 0, 1, 11)],
        "anio int, categoria string, region string, genero string, metodo_pago string, cliente_id long, cantidad int, total_orden int"
    ).withColumn("total_orden", F.col("total_orden").cast("decimal(10,2)"))
    cube = sales.sales_cube(star)
    aggregates = [line for line in plan_text(cube).splitlines() if line.startswith("Keys")]
    assert not any("cliente_id" in keys and "grouping" in keys for keys in aggregates)
    got = {tuple(r)[:5]: (r.pedidos, r.unidades, int(r.total), r.clientes) for r in cube.collect()}
    assert got[None, None, None, None, None] == (5, 6, 28, 2)
    assert got[None, None, None, "F", None] == (2, 2, 5, 1)
    assert got[2024, "a", "b", "M", "x"] == (3, 4, 23, 2)
    assert got[None, "a", None, None, None] == (4, 5, 26, 2)
    assert got[None, "a:", "b", None, None] == (1, 1, 2, 1)
