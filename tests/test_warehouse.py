"""Cleaning, refusal rules, dimensions and the load, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrina.plans import warehouse as wh
from vitrina.sources.tables import STORE_ORDERS_SCHEMA

BASE = dict(order_id=1, purchase_date="02/03/2023", customer_id=7, customer_gender="F", customer_age=30,
            product_name="Lomira Cable", product_category="Accesorios", product_price=Decimal("10.00"),
            quantity=1, order_total=Decimal("10.00"), payment_method="Efectivo", shipping_region="Centro",
            source_file="orders/2023/03/02/10-a.csv", line_no=1,
            received_at=dt.datetime(2023, 3, 2, 10, tzinfo=dt.timezone.utc))
COLS = [c.split()[0] for c in STORE_ORDERS_SCHEMA.split(", ")]


def orders(spark, *changes):
    rows = []
    for i, ch in enumerate(changes):
        r = dict(BASE, line_no=i + 1)
        r.update(ch)
        rows.append(tuple(r[c] for c in COLS))
    return spark.createDataFrame(rows, STORE_ORDERS_SCHEMA)


def test_repeats_removed_before_filling(spark):
    raw = orders(spark, {}, {}, {"product_category": None}, {"product_category": "0"},
                 {"quantity": None, "order_id": 2})
    clean = wh.clean_store_orders(raw)
    assert clean.count() == 4
    got = {(r.line_no, r.product_category, r.quantity) for r in clean.collect()}
    assert (1, "Accesorios", 1) in got and (3, "0", 1) in got and (4, "0", 1) in got and (5, "Accesorios", 0) in got


def test_day_first_dates(spark):
    cases = ["02/03/2023", "2/3/2023", "31/02/2023", "15/13/2023", "2023-03-02", "02/03/23",
             "02/03/2023 10:00", " 2/3/2023", "sin fecha", None]
    raw = orders(spark, *[{"purchase_date": d, "order_id": i} for i, d in enumerate(cases)])
    got = {r.order_id: r.fecha for r in wh.clean_store_orders(raw).collect()}
    assert got[0] == got[1] == dt.date(2023, 3, 2)
    assert all(got[i] is None for i in range(2, len(cases)))


def test_refusal_reasons_in_order(spark):
    raw = orders(spark,
                 {"order_id": 1},
                 {"order_id": 1, "quantity": 5},                       # repeated key
                 {"order_id": 2, "purchase_date": "31/02/2023"},       # bad date
                 {"order_id": 3, "product_name": "x" * 101},           # too long
                 {"order_id": 3, "quantity": 4},                       # first valid row of id 3
                 {"order_id": 4, "purchase_date": "bad", "customer_gender": "y" * 30})
    loaded, refused = wh.classify(wh.clean_store_orders(raw))
    assert sorted(r.line_no for r in loaded.collect()) == [1, 5]
    reasons = {r.line_no: r.reason for r in refused.collect()}
    assert reasons == {2: "repeated_key", 3: "bad_date", 4: "too_long", 6: "bad_date"}


def test_dimensions_and_fact(spark):
    raw = orders(spark,
                 {"order_id": 1, "customer_age": 30, "purchase_date": "05/05/2023"},
                 {"order_id": 2, "customer_age": 31, "product_price": Decimal("12.00"),
                  "purchase_date": "01/01/2022"},
                 {"order_id": 3, "customer_gender": " f", "customer_id": 8, "payment_method": "EFECTIVO"})
    dims, fact, quarantine, _ = wh.build_star(raw)
    assert quarantine.count() == 0
    cust = {r.cliente_id: (r.genero, r.edad) for r in dims["dim_cliente"].collect()}
    assert cust == {7: ("F", 30), 8: (" f", 30)}
    dates = {r.fecha: (r.fecha_id, r.dia_semana) for r in dims["dim_fecha"].collect()}
    assert dates[dt.date(2023, 5, 5)] == (1, "Friday") and dates[dt.date(2022, 1, 1)] == (2, "Saturday")
    products = sorted((r.producto_id, str(r.precio_unitario)) for r in dims["dim_producto"].collect())
    assert products == [(1, "10.00"), (2, "12.00")]
    pays = sorted((r.metodo_pago_id, r.metodo_pago) for r in dims["dim_metodo_pago"].collect())
    assert pays == [(1, "Efectivo"), (2, "EFECTIVO")]
    star = wh.star_join(fact, dims)
    assert star.count() == 3
    assert wh.foreign_key_violations(fact, dims).count() == 0
    variants = wh.product_price_variants(dims["dim_producto"]).collect()
    assert [(r.nombre_producto, r.variantes) for r in variants] == [("Lomira Cable", 2)]


def test_fact_rows_without_a_parent(spark):
    dims, fact, _, _ = wh.build_star(orders(spark, {"order_id": 1}, {"order_id": 2, "customer_id": 8}))
    broken = fact.union(fact.where("order_id = 1").selectExpr(
        "cast(3 as long)", "cast(9 as long)", "cliente_id", "cast(null as long)", "cast(0 as long)", "region_envio_id",
        "cantidad", "total_orden"))
    dims["dim_cliente"] = dims["dim_cliente"].where("cliente_id = 7").unionAll(dims["dim_cliente"].where("cliente_id = 7"))
    found = wh.foreign_key_violations(broken, dims)
    assert sorted(map(tuple, found.collect())) == [(2, "cliente_id", 8), (3, "fecha_id", 9), (3, "metodo_pago_id", 0)]


def test_domain_and_key_violations(spark):
    raw = orders(spark, {"order_id": 5}, {"order_id": 5, "quantity": 3},
                 {"order_id": 6, "purchase_date": "31/02/2023", "shipping_region": "r" * 51})
    clean = wh.clean_store_orders(raw)
    keys = wh.key_violations(clean).collect()
    assert [(r.order_id, r.filas, r.distintos) for r in keys] == [(5, 2, 2)]
    rules = sorted((r.line_no, r.rule) for r in wh.domain_violations(clean).collect())
    assert rules == [(3, "bad_date"), (3, "region_too_long")]


def test_load_is_refused_when_order_ids_are_stored(spark):
    db = "vitrina_test_refusal"
    location = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + f"/{db}_{spark.sparkContext.applicationId}"
    wh.create_warehouse(spark, db, location)
    wh.drop_warehouse(spark, db)
    raw = orders(spark, {"order_id": 1}, {"order_id": 2, "purchase_date": "bad"})
    wh.load_warehouse(spark, raw, db, location)
    assert spark.table(f"{db}.facts_ventas").count() == 1
    counts = {t: spark.table(f"{db}.{t}").count() for t in wh.STAR_TABLES}
    with pytest.raises(wh.LoadRefused):
        wh.load_warehouse(spark, raw, db, location)
    assert {t: spark.table(f"{db}.{t}").count() for t in wh.STAR_TABLES} == counts
    # A later load with new order ids keeps existing dimension ids and continues after them.
    wh.load_warehouse(spark, orders(spark, {"order_id": 9, "purchase_date": "06/06/2024"}), db, location)
    assert sorted(r.fecha_id for r in spark.table(f"{db}.dim_fecha").collect()) == [1, 2]
    check = {r.table_name: (r.expected, r.present) for r in wh.verify_tables(spark, db).collect()}
    assert all(check[t] == (True, True) for t in wh.STAR_TABLES)
    dropped = wh.drop_warehouse(spark, db).collect()
    assert [r.table_name for r in dropped][0] == "facts_ventas" and all(r.existed for r in dropped)
    assert not any(r.existed for r in wh.drop_warehouse(spark, db).collect())
    assert spark.catalog.databaseExists(db)
    wh.drop_quarantine(spark, db)


def test_customer_profile_conflicts(spark):
    raw = orders(spark, {"order_id": 1, "customer_age": 40}, {"order_id": 2, "customer_age": 41},
                 {"order_id": 3, "customer_id": 9})
    loaded, _ = wh.classify(wh.clean_store_orders(raw))
    got = wh.customer_profile_conflicts(loaded).collect()
    assert [(r.customer_id, r.perfiles, r.genero, r.edad) for r in got] == [(7, 2, "F", 40)]


def test_empty_input(spark):
    raw = spark.createDataFrame([], STORE_ORDERS_SCHEMA)
    dims, fact, quarantine, clean = wh.build_star(raw)
    assert fact.count() == 0 and quarantine.count() == 0
    assert all(d.count() == 0 for d in dims.values())
    assert wh.star_join(fact, dims).where(F.lit(True)).count() == 0


def test_impossible_dates_stay_null_under_a_lenient_parser(spark):
    from vitrina.functions.dates import parse_day_first, parse_iso_date

    df = spark.createDataFrame([("31/02/2023", "2023-02-31"), ("29/02/2024", "2024-02-29"), ("5/3/2023", "2023-3-05")],
                               "a string, b string")
    previous = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    try:
        for policy in ("CORRECTED", "LEGACY"):
            spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
            got = [(r.d, r.i) for r in df.select(parse_day_first(F.col("a")).alias("d"),
                                                  parse_iso_date(F.col("b")).alias("i")).collect()]
            assert got == [(None, None), (dt.date(2024, 2, 29), dt.date(2024, 2, 29)), (dt.date(2023, 3, 5), None)]
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", previous)


def test_readers_see_a_load_whole_or_not_at_all(spark, scratch, monkeypatch):
    db = "vitrina_test_whole_loads"
    wh.load_warehouse(spark, orders(spark, {"order_id": 1}), db, f"{scratch}/star")

    def seen():
        tables = [f"{db}.{t}" for t in wh.STAR_TABLES] + [f"{db}_quarantine.order_quarantine"]
        return {t: sorted(map(tuple, spark.table(t).collect())) for t in tables}

    before, writes = seen(), []

    def watched(df, database, table, load, write=wh.append_to_table):
        write(df, database, table, load)
        writes.append(table)
        assert seen() == before  # what a load that stops here leaves behind

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the last step")

    more = orders(spark, {"order_id": 2, "purchase_date": "07/07/2024", "shipping_region": "Sur"}, {"order_id": 3, "purchase_date": "bad"})
    with monkeypatch.context() as patched:
        patched.setattr(wh, "append_to_table", watched)
        patched.setattr(wh, "finish_load", stop)
        with pytest.raises(RuntimeError):
            wh.load_warehouse(spark, more, db)
    assert sorted(writes) == sorted([*wh.STAR_TABLES, wh.QUARANTINE_TABLE]) and seen() == before
    # The next load starts from what readers saw.
    wh.load_warehouse(spark, orders(spark, {"order_id": 4, "purchase_date": "08/08/2024"}), db)
    after = seen()
    assert [r[0] for r in after[f"{db}.facts_ventas"]] == [1, 4] and after[f"{db}_quarantine.order_quarantine"] == []
    assert len(after[f"{db}.dim_fecha"]) == 2 and len(after[f"{db}.dim_region_envio"]) == 1
