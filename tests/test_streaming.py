"""Streams over hand-built arriving files: late rows update past months, restarts resume."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.test_plans import plan_text
from tests.test_warehouse import BASE, COLS, orders
from vitrina.plans import warehouse as wh
from vitrina.sources.tables import STORE_ORDERS_SCHEMA
from vitrina.streaming import batches
from vitrina.streaming import orders as order_stream
from vitrina.streaming.batches import read_or_empty, read_table, span_of, write_once


def export(spark, folder, name, rows):
    """Write one export file; arriving files sit in key=value folders the file source reads."""
    out = []
    for i, ch in enumerate(rows):
        r = dict(BASE, line_no=i + 1, source_file=name)
        r.update(ch)
        out.append(tuple(r[c] for c in COLS))
    drop = len(os.listdir(folder))
    spark.createDataFrame(out, STORE_ORDERS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"drop={drop:05d}"))


def test_late_rows_update_past_months(spark, scratch):
    exports = os.path.join(scratch, "exports")
    os.makedirs(exports)
    state, progress = os.path.join(scratch, "star"), os.path.join(scratch, "progress")
    monthly, mprogress = os.path.join(scratch, "monthly"), os.path.join(scratch, "mprogress")
    export(spark, exports, "orders/2023/03/31/10-a.csv",
           [{"order_id": 1, "purchase_date": "30/03/2023", "order_total": Decimal("10.00")},
            {"order_id": 2, "purchase_date": "31/03/2023", "order_total": Decimal("5.00")}])
    order_stream.start_order_stream(spark, exports, state, progress).awaitTermination()
    order_stream.start_monthly_totals_stream(spark, state, monthly, mprogress).awaitTermination()
    first = {r.mes: r.total for r in order_stream.current_monthly_totals(spark, monthly).collect()}
    assert first == {dt.date(2023, 3, 1): Decimal("15.00")}
    # A file arriving in July holds a late March row, a repeat of order 1 and a July row.
    export(spark, exports, "orders/2023/07/02/09-b.csv",
           [{"order_id": 3, "purchase_date": "15/03/2023", "order_total": Decimal("7.50")},
            {"order_id": 1, "purchase_date": "30/03/2023", "order_total": Decimal("10.00")},
            {"order_id": 1, "purchase_date": "01/07/2023", "order_total": Decimal("99.00")},
            {"order_id": 4, "purchase_date": "01/07/2023", "order_total": Decimal("1.00")}])
    order_stream.start_order_stream(spark, exports, state, progress).awaitTermination()
    order_stream.start_monthly_totals_stream(spark, state, monthly, mprogress).awaitTermination()
    second = {r.mes: r.total for r in order_stream.current_monthly_totals(spark, monthly).collect()}
    assert second == {dt.date(2023, 3, 1): Decimal("22.50"), dt.date(2023, 7, 1): Decimal("1.00")}
    _, fact, quarantine = order_stream.stream_star(spark, state)
    assert sorted(r.order_id for r in fact.collect()) == [1, 2, 3, 4]
    assert [(r.order_id, r.reason) for r in quarantine.collect()] == [(1, "repeated_key")]
    dims, _, _ = order_stream.stream_star(spark, state)
    ids = sorted((r.fecha_id, r.fecha) for r in dims["dim_fecha"].collect())
    assert ids == [(1, dt.date(2023, 3, 30)), (2, dt.date(2023, 3, 31)), (3, dt.date(2023, 3, 15)),
                   (4, dt.date(2023, 7, 1))]


def test_a_null_in_a_later_file_is_no_repeat_of_a_zero(spark, scratch):
    exports = os.path.join(scratch, "exports")
    os.makedirs(exports)
    state, progress = os.path.join(scratch, "star"), os.path.join(scratch, "progress")
    export(spark, exports, "orders/a.csv", [{"order_id": 1, "quantity": 0}])
    export(spark, exports, "orders/b.csv", [{"order_id": 1, "quantity": None}, {"order_id": 1, "quantity": 0}])
    order_stream.start_order_stream(spark, exports, state, progress).awaitTermination()
    _, fact, quarantine = order_stream.stream_star(spark, state)
    assert fact.count() == 1
    assert [(r.source_file, r.line_no, r.reason) for r in quarantine.collect()] == [("orders/b.csv", 1, "repeated_key")]


def test_an_export_that_arrives_late_stops_the_stream(spark, scratch):
    exports = os.path.join(scratch, "exports")
    os.makedirs(exports)
    state, progress = os.path.join(scratch, "star"), os.path.join(scratch, "progress")
    export(spark, exports, "orders/b.csv", [{"order_id": 1, "quantity": 2}])
    order_stream.start_order_stream(spark, exports, state, progress).awaitTermination()
    export(spark, exports, "orders/a.csv", [{"order_id": 1, "quantity": 3}, {"order_id": 2}])
    with pytest.raises(Exception, match="orders/a.csv arrived after orders/b.csv"):
        order_stream.start_order_stream(spark, exports, state, progress).awaitTermination()
    assert [r.order_id for r in order_stream.stream_star(spark, state)[1].collect()] == [1]
    order_stream.start_order_stream(spark, exports, state, progress, any_order=True).awaitTermination()
    _, fact, quarantine = order_stream.stream_star(spark, state)
    assert sorted((r.order_id, r.cantidad) for r in fact.collect()) == [(1, 2), (2, BASE["quantity"])]
    assert [(r.source_file, r.order_id) for r in quarantine.collect()] == [("orders/a.csv", 1)]


def test_history_is_read_only_where_a_batch_has_keys(spark, scratch):
    keys = [None, 0, 5, 70_000, 10 ** 12, -1]
    rows = spark.createDataFrame([(k,) for k in keys], "id BIGINT")
    write_once(rows, scratch, "seen", 0, key="id")
    spans = {k: s for k, s in rows.select("id", span_of(F.col("id"))).collect()}
    assert spans[None] == spans[0] == spans[5] != spans[70_000]
    part = read_table(spark, scratch, "seen", "id BIGINT", spans=[spans[0]])
    assert sorted(part.collect(), key=str) == [(0,), (5,), (None,)]
    assert "PartitionFilters: [isnotnull(tramo" in part._jdf.queryExecution().toString()
    assert read_table(spark, scratch, "seen", "id BIGINT").count() == len(keys)


def test_a_write_that_stopped_half_way_leaves_no_rows(spark, scratch):
    rows = spark.range(6).selectExpr("id", "cast(if(id = 5, raise_error('stopped'), id) as long) as n")
    with pytest.raises(Exception, match="stopped"):
        write_once(rows.repartition(3), scratch, "things", 0)
    assert read_or_empty(spark, scratch, "things", "id BIGINT").count() == 0
    for _ in range(2):  # the batch is replayed, and replayed again after it was committed
        write_once(spark.range(6), scratch, "things", 0)
        assert read_or_empty(spark, scratch, "things", "id BIGINT").count() == 6


def test_whole_orders_are_kept_for_later_batches_without_shuffling_them(spark, scratch, monkeypatch):
    writes = {}

    def spy(df, root, table, batch_id, key=None):
        writes[table] = key, plan_text(df)
        write_once(df, root, table, batch_id, key)

    monkeypatch.setattr(batches, "write_once", spy)
    order_stream.load_batch(orders(spark, *[{"order_id": n} for n in range(1, 50)]), 0, scratch)
    key, plan = writes["seen"]
    assert key is None and "hashpartitioning(order_id" not in plan


def test_repeats_of_loaded_refused_and_unnumbered_orders_are_dropped_in_later_batches(spark, scratch):
    first = [{"order_id": 7}, {"order_id": 8, "purchase_date": "no date"}, {"order_id": None}, {"order_id": 90_000}]
    later = [*first, {"order_id": 0}, {"order_id": 8, "quantity": 3}, {"order_id": 70_000}]
    rows = [dict(r, source_file=name, line_no=n) for name, part in (("a", first), ("b", later)) for n, r in enumerate(part)]
    order_stream.load_batch(orders(spark, *rows[:len(first)]), 0, scratch)
    order_stream.load_batch(orders(spark, *rows[len(first):]), 1, scratch)
    _, fact, quarantine = order_stream.stream_star(spark, scratch)
    _, want_fact, want_quarantine, _ = wh.build_star(orders(spark, *rows))
    assert sorted(fact.collect()) == sorted(want_fact.select(*fact.columns).collect())
    refused = sorted((r.source_file, r.line_no, r.reason) for r in quarantine.collect())
    assert refused == sorted((r.source_file, r.line_no, r.reason) for r in want_quarantine.collect())
    assert refused == [("a", 1, "bad_date"), ("b", 4, "repeated_key")]
