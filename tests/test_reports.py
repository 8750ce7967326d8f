"""Reports and imports on small inputs (names and values are made up for the tests)."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from tests.test_erp import catalog, feed, partners
from vitrina import jobs
from vitrina.operators.nearest import near_texts
from vitrina.plans import erp, erp_reports, order_repair, sales
from vitrina.plans import warehouse as wh
from vitrina.sources.tables import SALES_FEED_SCHEMA, STORE_ORDERS_SCHEMA


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2])
def test_near_texts_finds_every_pair(spark, most):
    draw = random.Random(most)
    texts = lambda: {"".join(draw.choice("abñ€😀") for _ in range(draw.randint(0, 7))) for _ in range(60)}
    left, right = texts() | {""}, texts() | {"a"}
    found = near_texts(spark.createDataFrame([(t,) for t in left] + [(None,)], "a string"),
                       spark.createDataFrame([(t,) for t in right] + [(None,)], "b string"), most).collect()
    want = {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= most}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_product_suggestions(spark):
    names = ["lomira cabel", " LOMIRA CABLE", "Lomira Cable XYZ", "lomira cabel"]
    rejected = spark.createDataFrame([(n, "product_not_found") for n in names] + [("Lomira Cablo", "bad_value")],
                                     "product string, reason string")
    rows = {r.producto: tuple(r)[1:] for r in erp_reports.product_suggestions(rejected, catalog(spark)).collect()}
    assert rows == {"lomira cabel": (2, "Lomira Cable", 2), " LOMIRA CABLE": (1, "Lomira Cable", 0),
                    "Lomira Cable XYZ": (1, None, None)}


def test_partner_merge_keeps_ranks_and_is_stable(spark):
    rows = [{0: " acme"}, {0: "ACME  "}, {0: "Zeta, S.A."}, {0: "Zeta,\tS.A."}, {0: "Zéta, S.A."}]
    result = erp.import_rows(feed(spark, rows), partners(spark), catalog(spark), erp.PURCHASES)
    merged, tables = erp_reports.merge_partners(result)
    assert sorted(tuple(r) for r in merged.select("partner_id", "maestro_id", "pedidos").collect()) == [
        (100, 100, 0), (101, 100, 0), (102, 102, 1), (103, 100, 1), (104, 100, 1), (105, 102, 1), (106, 106, 1)]
    left = sorted(tuple(r) for r in tables["partners"].collect())
    assert left == [(100, "Acme", 3, 2), (102, "Zeta, S.A.", 0, 1), (106, "Zéta, S.A.", 0, 1)]
    assert sorted(r.partner_id for r in tables["purchase_orders"].collect()) == [100, 100, 102, 102, 106]
    assert sorted(r.partner_id for r in tables["vendor_bills"].collect()) == [100, 100, 102, 102, 106]
    again = erp_reports.partner_masters(tables["partners"]).collect()
    assert all(r.partner_id == r.maestro_id for r in again)


def test_products_bought_together(spark):
    rows = [{1: "a"}, {1: "b"}, {1: "b"}, {1: "a", 5: "2023-01-06"}, {1: "a", 0: "Otro"}, {1: "B"}, {1: "c", 5: "x"}, {1: None}]
    sold = erp.parse_feed(feed(spark, rows, SALES_FEED_SCHEMA), erp.SALES)
    got = sorted(tuple(r) for r in erp_reports.products_bought_together(sold).collect())
    assert got == [("B", "a", 1, 1.0, pytest.approx(1 / 3), 1.0), ("B", "b", 1, 1.0, 1.0, 3.0),
                   ("a", "b", 1, pytest.approx(1 / 3), 1.0, 1.0)]


def test_stock_balances_to_zero(spark):
    day = [dt.date(2023, 1, n) for n in (1, 2, 3)]
    moves = lambda rows: spark.createDataFrame(rows, "product_id long, date_order date, qty double")
    got = erp_reports.stock_projection(moves([(1, day[0], 0.1), (1, day[0], 0.2), (2, day[1], 1e30)]),
                                       moves([(1, day[2], 0.3), (2, day[0], 5.0)]))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, day[0], 0.3, 0.0, 0.3), (1, day[2], 0.0, 0.3, 0.0), (2, day[0], 0.0, 5.0, -5.0), (2, day[1], 1e30, 0.0, 1e30)]


def test_cohorts(spark):
    d = dt.date
    rows = [(1, d(2022, 12, 31), 5), (1, d(2023, 2, 1), 7), (1, d(2023, 2, 9), -2), (2, d(2022, 12, 1), 1), (0, d(2022, 1, 1), 9)]
    star = spark.createDataFrame(rows, "cliente_id long, fecha date, total_orden int").withColumn(
        "total_orden", sales.F.col("total_orden").cast("decimal(10,2)"))
    got = sorted((r.cohorte, r.meses, r.clientes, int(r.total), r.retencion) for r in sales.customer_cohort_retention(star).collect())
    assert got == [(d(2022, 12, 1), 0, 2, 6, 1.0), (d(2022, 12, 1), 2, 1, 5, 0.5)]


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_other_date_formats(spark):
    texts = {"2023-02-05": "2023-02-05", "5/2/23": "2023-02-05", "05/12/2023 23:59": "2023-12-05", "31/02/23": None,
             "5/2/2023 24:00": None, "5/2/2023  10:00": None, " 5/2/23": None, "2023-2-5": None, "5/2/23\n": None, "0": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d and r.d.isoformat() for r in df.select("t", order_repair.parse_other_formats(df.t).alias("d")).collect()}
    assert got == texts


def test_reload_quarantine(spark, scratch):
    def order(line, number, date, gender="F", region="Norte"):
        return (number, date, 7, gender, 30, "Cable", "Redes", None, 1, None, "Efectivo", region, "a.csv", line, None)

    rows = [order(1, 1, "1/2/2023"), order(2, 2, "2023-02-03", region="Sur"), order(3, 2, "4/2/23"), order(4, 1, "5/2/23"),
            order(5, 5, "mañana"), order(6, 6, "6/2/2023 10:30", gender="F" * 21), order(7, 1, "7/2/2023")]
    raw = spark.createDataFrame(rows, STORE_ORDERS_SCHEMA)
    wh.load_warehouse(spark, raw, "reload_test", f"{scratch}/star")
    got = {r.line_no: (r.fecha and r.fecha.day, r.resultado) for r in order_repair.reload_quarantine(spark, raw, "reload_test").collect()}
    assert got == {2: (3, "loaded"), 3: (4, "repeated_key"), 4: (5, "repeated_key"), 5: (None, "bad_date"),
                   6: (6, "too_long"), 7: (7, "repeated_key")}
    star = wh.stored_star_join(spark, "reload_test", ["order_id", "fecha", "region"]).collect()
    assert sorted((r.order_id, r.fecha.day, r.region) for r in star) == [(1, 1, "Norte"), (2, 3, "Sur")]
    assert sorted(r.line_no for r in spark.table("reload_test_quarantine.order_quarantine").collect()) == [3, 4, 5, 6, 7]


def test_load_order_files(spark, scratch):
    header = ("order_total,order_id,purchase_date,customer_id,customer_gender,customer_age,product_name,product_category,"
              "product_price,quantity,payment_method,shipping_region\n")
    os.mkdir(f"{scratch}/in")
    write(f"{scratch}/in", "1.csv", header + "9.50,8,1/2/2023,7,F,30,\"Cable, 2 m\",Redes,9.50,1,Efectivo,Norte\n")
    write(f"{scratch}/in", "2.csv", header + "3.00,8,1/2/2023,7,F,30,Cable,Redes,3.00,1,Efectivo,Norte\n")
    loaded = jobs.load_order_files(spark, f"{scratch}/in", "order_files_test")
    assert [(r.order_id, str(r.total_orden)) for r in loaded.collect()] == [(8, "9.50")]
    refused = spark.table("order_files_test_quarantine.order_quarantine").collect()
    assert [(r.source_file, r.line_no, r.reason) for r in refused] == [("2.csv", 1, "repeated_key")]
