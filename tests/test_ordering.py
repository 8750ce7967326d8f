"""Ordered numbering must equal a plain sequential numbering, whatever the layout."""

import random

from pyspark.sql import functions as F

from tests.test_plans import plan_text
from vitrina.operators.ordering import (carry_forward, distinct_keep_first, first_seen_order, keep_first,
                                        number_rows, running_totals, whole_number_places)


def test_number_rows_matches_sequential_numbering(spark):
    rows = [(f"f{random.Random(i).randint(0, 50):03d}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "source_file string, line_no long").repartition(7)
    for buckets in (1, 3, 16, None):
        got = number_rows(df, ["source_file", "line_no"], "rid", buckets=buckets, start=10)
        got = {(r.source_file, r.line_no): r.rid for r in got.collect()}
        want = {key: 10 + i for i, key in enumerate(sorted(rows))}
        assert got == want


def test_running_totals_weighted_by_group(spark):
    rows = [("a", 1, 2), ("a", 2, 3), ("a", 5, 1), ("b", 1, 4), ("b", 3, 4)]
    df = spark.createDataFrame(rows, "g string, v int, w int")
    got = running_totals(df, ["v"], ["g"], weight="w", buckets=3)
    got = sorted((r.g, r.v, r._upto, r._total) for r in got.collect())
    assert got == [("a", 1, 2, 6), ("a", 2, 5, 6), ("a", 5, 6, 6), ("b", 1, 4, 8), ("b", 3, 8, 8)]


def test_dense_ids_follow_first_appearance_not_value_order(spark):
    rows = [("z", "f1", 1), ("a", "f1", 2), ("z", "f0", 9), ("m", "f2", 1), (None, "f3", 1)]
    df = spark.createDataFrame(rows, "k string, source_file string, line_no long")
    got = number_rows(first_seen_order(df, ["k"], ["source_file", "line_no"]), ["source_file", "line_no"], "id", buckets=2)
    assert sorted((r.id, r.k) for r in got.collect()) == [(1, "z"), (2, "a"), (3, "m"), (4, None)]


def test_keep_first_and_distinct_keep_first(spark):
    rows = [(1, "F", 30, "b", 1), (1, "M", 31, "a", 5), (2, None, 40, "c", 1), (2, "X", 41, "c", 2)]
    df = spark.createDataFrame(rows, "cid long, g string, age int, source_file string, line_no long")
    got = keep_first(df, ["cid"], ["source_file", "line_no"], ["g", "age"]).orderBy("cid").collect()
    assert [(r.cid, r.g, r.age) for r in got] == [(1, "M", 31), (2, None, 40)]
    dup = spark.createDataFrame([(None, "x", "f2", 1), (None, "x", "f1", 7), (0, "x", "f0", 1)],
                                "a int, b string, source_file string, line_no long")
    kept = distinct_keep_first(dup, ["a", "b"], ["source_file", "line_no"]).orderBy("source_file").collect()
    assert [(r.a, r.source_file, r.line_no) for r in kept] == [(0, "f0", 1), (None, "f1", 7)]


def test_numbering_is_independent_of_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("line_no"))
    a = number_rows(df.repartition(1), ["line_no"], "n", buckets=4).orderBy("line_no").collect()
    b = number_rows(df.repartition(13), ["line_no"], "n", buckets=9).orderBy("line_no").collect()
    assert [r.n for r in a] == [r.n for r in b] == list(range(1, 501))


def test_values_are_carried_across_tasks(spark):
    draw = random.Random(3)
    rows = [(draw.choice("aaaaab"), n, n if draw.random() < 0.01 else None) for n in range(3000)]  # long gaps in one large group
    df = spark.createDataFrame(rows, "g string, n int, v int").repartition(5)
    for order, walk in ((F.col("n").asc(), rows), (F.col("n").desc(), rows[::-1])):
        last, want = {}, {}
        for group, n, value in walk:
            last[group] = value if value is not None else last.get(group)
            want[n] = last[group]
        assert {r.n: r.v for r in carry_forward(df, [order], ["g"], ["v"]).collect()} == want


def test_places_order_rows_as_file_and_line_do(spark):
    rows = [(f, n) for f, lines in {"b": (7, 9, 1 << 40), "a": (-3, 0), "c": (1,), "ba": (5, 5)}.items() for n in lines]
    df = spark.createDataFrame(rows, "f string, n long").repartition(3)
    for most_sent in (10, 2):
        got = [(r.f, r.n) for r in sorted(whole_number_places(df, "f", "n", "place", most_sent).collect(), key=lambda r: r.place)]
        assert got == sorted(rows)


def test_first_rows_by_place_are_found_without_sorting(spark):
    rows = spark.createDataFrame([("x", "f", 1), ("y", "f", 2), ("x", "e", 3)], "k string, source_file string, line_no long")
    first = first_seen_order(whole_number_places(rows, "source_file", "line_no", "place"), ["k"], ["place"])
    assert "SortAggregate" not in plan_text(first)
    assert [r.k for r in first.orderBy("place").collect()] == ["x", "y"]
