"""ERP import rules on feeds built here (names and values are made up for the tests)."""

from decimal import Decimal

from pyspark.sql import functions as F

from vitrina.functions.numbers import exact_amount
from vitrina.plans import erp
from vitrina.sources.tables import PARTNERS_SCHEMA, PRODUCT_CATALOG_SCHEMA, PURCHASE_FEED_SCHEMA, SALES_FEED_SCHEMA


def catalog(spark):
    rows = [(10, "Lomira Cable", "Cómputo", Decimal("5.00"), "1", None, None),
            (11, "Lomira Cable", "Cómputo", Decimal("6.00"), "0", None, None),
            (12, "Citi Portátil ", None, None, "1", None, "Servicio")]
    return spark.createDataFrame(rows, PRODUCT_CATALOG_SCHEMA)


def partners(spark):
    return spark.createDataFrame([(100, "Acme", 3, 0), (101, "Acme", 0, 2), (102, "Zeta, S.A.", 0, 1)],
                                 PARTNERS_SCHEMA)


def feed(spark, rows, schema=PURCHASE_FEED_SCHEMA):
    base = ("Acme", "Lomira Cable", "2", "3.50", "7.00", "2023-01-05")
    out = []
    for i, ch in enumerate(rows):
        r = list(base)
        for k, v in ch.items():
            r[k] = v
        out.append((i + 1, *r))
    return spark.createDataFrame(out, schema)


def test_readable_rule(spark):
    values = [("2", "3.50", True), (" 12 ", "1e2", True), ("12.0", "+3", True), ("diez", "3", False),
              ("12,5", "3", False), ("2", "1.234,50", False), ("2", "N/A", False), ("", "3", False),
              ("-", "3", False), ("2", ".5", False)]
    rows = [{2: q, 3: p} for q, p, _ in values]
    parsed = erp.parse_feed(feed(spark, rows), erp.PURCHASES).orderBy("line_no").collect()
    assert [r.readable for r in parsed] == [ok for _, _, ok in values]
    dates = [{5: d} for d in ["2023-02-29", "15/03/2023", "", "2024-02-29", " 2024-02-29"]]
    parsed = erp.parse_feed(feed(spark, dates), erp.PURCHASES).orderBy("line_no").collect()
    assert [r.readable for r in parsed] == [False, False, False, True, False]


def test_purchase_import_end_to_end(spark):
    rows = [{}, {}, {0: "Nuevo \"Uno\", Ltda.", 1: "Desconocido"}, {0: "acme"}, {1: "Citi Portátil"},
            {1: "Citi Portátil "}, {2: "diez", 0: "Nadie"}, {0: None}]
    result = erp.import_rows(feed(spark, rows), partners(spark), catalog(spark), erp.PURCHASES)
    status = {r.line_no: (r.outcome, r.order_name) for r in result.status.collect()}
    assert status == {1: ("billed", "P00001"), 2: ("billed", "P00002"), 3: ("product_not_found", None),
                      4: ("billed", "P00003"), 5: ("product_not_found", None), 6: ("billed", "P00004"),
                      7: ("bad_value", None), 8: ("bad_value", None)}
    new = sorted((r.partner_id, r.name, r.customer_rank, r.supplier_rank)
                 for r in result.partners.where("partner_id > 102").collect())
    # The unknown-product row still creates its vendor; 'acme' differs from 'Acme'.
    assert new == [(103, 'Nuevo "Uno", Ltda.', 0, 1), (104, "acme", 0, 1)]
    orders = {r.order_id: r.partner_id for r in result.orders.collect()}
    assert orders == {1: 100, 2: 100, 3: 104, 4: 100}
    lines = {r.order_id: r.product_id for r in erp.purchase_order_lines(result).collect()}
    assert lines == {1: 10, 2: 10, 3: 10, 4: 12}
    bills = erp.vendor_bills(result).collect()
    assert {str(b.amount) for b in bills} == {"7.00"} and all(b.invoice_date == b.invoice_date_due for b in bills)
    receipts = erp.goods_receipts(result).collect()
    assert sorted((r.origin, r.qty_done, r.state) for r in receipts)[0] == ("P00001", 2.0, "done")
    spend = {r.partner_id: (r.facturas, str(r.monto)) for r in
             erp.vendor_spend(erp.vendor_bills(result), result.partners).collect()}
    assert spend == {100: (3, "21.00"), 104: (1, "7.00")}


def test_bill_amount_is_exact_half_up(spark):
    result = erp.import_rows(feed(spark, [{2: "3", 3: "0.895"}, {2: "1e1", 3: "2.675"}]), partners(spark),
                             catalog(spark), erp.PURCHASES)
    amounts = sorted(str(b.amount) for b in erp.vendor_bills(result).collect())
    assert amounts == ["2.69", "26.75"]


def test_sales_import_and_margin(spark):
    sales = feed(spark, [{0: "Cliente Uno"}, {0: "Cliente Uno", 3: "5.00"}, {0: "Zeta, S.A.", 1: "Nada"}],
                 SALES_FEED_SCHEMA)
    result = erp.import_rows(sales, partners(spark), catalog(spark), erp.SALES)
    assert sorted((r.order_name, r.state) for r in result.orders.collect()) == [("S00001", "draft"), ("S00002", "draft")]
    new = [(r.partner_id, r.name, r.customer_rank, r.supplier_rank) for r in result.partners.where("partner_id > 102").collect()]
    assert new == [(103, "Cliente Uno", 1, 0)]
    buys = erp.import_rows(feed(spark, [{}]), partners(spark), catalog(spark), erp.PURCHASES)
    margin = erp.product_margin(erp.purchase_order_lines(buys), erp.sales_order_lines(result)).first()
    assert (margin.product_id, margin.comprado, margin.vendido) == (10, 2.0, 4.0)
    assert margin.costo_medio == 3.5 and margin.precio_medio == 4.25
    assert abs(margin.margen - (4.25 - 3.5) / 3.5) < 1e-12


def test_order_names_keep_growing_past_five_digits(spark):
    df = spark.range(1, 3).selectExpr("id + 99998 AS order_id")
    from pyspark.sql import functions as F
    got = [r[0] for r in df.select(F.format_string("P%05d", "order_id")).collect()]
    assert got == ["P99999", "P100000"]


def test_amounts_are_rounded_once(spark):
    cases = [("1.5", "0.1233333", "0.18"), ("1", "0.005", "0.01"), ("-1", "0.005", "-0.01"), ("1", "0.00499999999999", "0.00"),
             ("3", "1e2", "300.00"), ("1e-3", "5", "0.01"), ("9999999999999999", "1", "9999999999999999.00"),
             ("0.00", "7", "0.00"), ("12.0", "316.45", "3797.40"), ("1", "1e-60", "0.00"), ("1e20", "1", None),
             ("0.333333333333333333333", "3", "1.00"), (" 2 ", "+3.10", "6.20"), ("100000000", "0.000000001", "0.10")]
    rows = spark.createDataFrame([(q, p) for q, p, _ in cases], "q string, p string")
    got = [r[0] for r in rows.coalesce(1).select(exact_amount(F.col("q"), F.col("p"))).collect()]
    assert got == [None if want is None else Decimal(want) for _, _, want in cases]


def test_reorder_frequency(spark):
    rows = [{5: "2023-01-05"}, {5: "2023-01-15"}, {5: "2023-01-15"}, {5: "2023-01-16"},
            {0: "Zeta, S.A.", 5: "2023-03-01"}, {1: "Desconocido"}]
    result = erp.import_rows(feed(spark, rows), partners(spark), catalog(spark), erp.PURCHASES)
    got = sorted(tuple(r) for r in erp.vendor_reorder_frequency(result, catalog(spark)).collect())
    assert got == [(100, 10, "Acme", "Lomira Cable", 4, 1.0), (102, 10, "Zeta, S.A.", "Lomira Cable", 1, None)]


def test_basket_sizes(spark):
    rows = [{}, {}, {0: "B"}, {0: "B", 1: "Citi Portátil "}, {0: "C"}, {0: "C", 1: "Desconocido"},
            {0: "D", 2: "diez"}, {0: None}, {0: "E", 5: "15/03/2023"}]
    result = erp.import_rows(feed(spark, rows, SALES_FEED_SCHEMA), partners(spark), catalog(spark), erp.SALES)
    got = sorted(tuple(r) for r in erp.basket_sizes(result).collect())
    assert got == [(1, 2, 1, 0.5), (2, 2, 1, 0.5)]
