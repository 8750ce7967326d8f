"""Only rows that share their key with others are compared; rows are built here."""

from pyspark.sql import functions as F

from tests.test_plans import plan_text
from tests.test_warehouse import orders
from vitrina.operators import repeats
from vitrina.operators.repeats import possibly_repeated
from vitrina.plans import warehouse as wh
from vitrina.session import cut_lineage


def test_repeated_keys_are_never_missed(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, F.floor(F.col("id") / 20)).otherwise(F.col("id") + 10**6).alias("k"))
    rows = rows.union(spark.sql("SELECT cast(null AS long) FROM range(2)"))
    for blocks in (1 << 14, 0):  # with the filter, and with a shuffle in its place
        got = {(r.twice, r.again): r["count"] for r in possibly_repeated(rows, "k", most_blocks=blocks).groupBy(
            (F.col("k").isNull() | (F.col("k") < 10**6)).alias("twice"), "again").count().collect()}
        assert (True, False) not in got and got[True, True] == 2002
        assert got.get((False, True), 0) < 0.05 * 18_000


def test_orders_sent_once_are_not_shuffled(spark):
    raw = orders(spark, *[{"order_id": n} for n in range(1, 50)], {"order_id": 1, "quantity": 3}, {"order_id": 2})
    clean = wh.clean_store_orders(raw)
    assert "hashpartitioning(order_id" not in plan_text(clean)
    judged = wh.judge(clean)
    assert judged.where("reason is null").count() == 49
    assert [tuple(r) for r in judged.where("reason is not null").select("line_no", "reason").collect()] == [(50, "repeated_key")]


def test_whole_numbers_are_counted_without_hashing_them(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(repeats, "cut_lineage", lambda df: plans.append(plan_text(df)) or cut_lineage(df))
    for key, counted in (("id", "id"), ("name", "_hash")):
        possibly_repeated(spark.range(9).repartition(3).selectExpr("id", "string(id) as name"), key)
        assert f"hashpartitioning({counted}#" in plans.pop()


def test_only_ids_of_earlier_orders_are_shuffled(spark, monkeypatch):
    seen = cut_lineage(orders(spark, *[{"order_id": n} for n in range(1, 400)], {"order_id": None}))
    raw = orders(spark, *[{"order_id": n, "line_no": n} for n in range(399, 800)], {"order_id": None}, {"order_id": 398, "quantity": 77})
    plans = []
    monkeypatch.setattr(wh, "cut_lineage", lambda df, *a: plans.append((df.columns, plan_text(df))) or cut_lineage(df, *a))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3k")
    try:
        found = wh.plan_increment(raw, wh.StarState(seen=seen))
        assert sorted(r.order_id for r in found.distinct.collect()) == [398, *range(400, 800)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    history = [text for columns, text in plans if columns == wh.ORDER_BUSINESS_COLUMNS]
    assert len(history) == 1 and "hashpartitioning" not in history[0]
