"""Registered jobs without reference SQL, checked against brute force on the real tables."""

import math
import os
import shutil
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import tables_dir
from tests.support import duck_rows
from vitrina import jobs
from vitrina.plans.warehouse import STAR_TABLES, LoadRefused
from vitrina.plans.warehouse_sql import STAR_CHAIN
from vitrina.sources.tables import WINE_COLUMNS


def within_rank_error(values, p, q):
    n = len(values)
    lt = sum(1 for v in values if v < q)
    le = sum(1 for v in values if v <= q)
    return lt - 0.01 * n <= p * n <= le + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_order_total_quartiles(spark, scale):
    folder = tables_dir(scale)
    _, rows = duck_rows(STAR_CHAIN + "SELECT genero, total_orden FROM star", folder)
    by_gender = defaultdict(list)
    for g, t in rows:
        by_gender[g].append(t)
    got = {r.genero: r for r in jobs.approx_order_total_quartiles(spark, folder).collect()}
    assert set(got) == set(by_gender)
    for g, values in by_gender.items():
        r = got[g]
        assert r.n == len(values)
        for p, q in ((0.25, r.q1), (0.5, r.mediana), (0.75, r.q3)):
            assert q in values and within_rank_error(values, p, q)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_wine_quartiles(spark, scale):
    folder = tables_dir(scale)
    _, rows = duck_rows("SELECT DISTINCT * FROM wine_samples", folder)
    got = {r.column_name: r for r in jobs.approx_wine_quartiles(spark, folder).collect()}
    assert set(got) == set(WINE_COLUMNS)
    for i, c in enumerate(WINE_COLUMNS):
        values = [float(r[i]) for r in rows if r[i] is not None and not math.isnan(float(r[i]))]
        r = got[c]
        assert r.n == len(values)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in values and within_rank_error(values, p, q)


def test_table_check_and_teardown_jobs(spark):
    folder = tables_dir("sf0.001")
    check = jobs.warehouse_table_check(spark, folder).collect()
    assert [r.table_name for r in check] == sorted(r.table_name for r in check)
    assert all(r.expected and r.present for r in check) and len(check) == 6
    first = {r.table_name: r.existed for r in jobs.warehouse_teardown(spark, folder).collect()}
    second = {r.table_name: r.existed for r in jobs.warehouse_teardown(spark, folder).collect()}
    assert all(first.values()) and not any(second.values()) and len(second) == 6
    assert jobs.star_join(spark, folder).count() > 0  # reloads the star after the teardown


def test_arrival_lag_ignores_session_time_zone(spark):
    folder = tables_dir("sf0.001")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(jobs.order_arrival_lag(spark, folder).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Guatemala")
        local = sorted(jobs.order_arrival_lag(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == local and len(utc) > 0


def _folder_with_orders(path, n):
    os.makedirs(path)
    orders = pq.read_table(os.path.join(tables_dir("sf0.001"), "store_orders.parquet")).slice(0, n)
    pq.write_table(orders, os.path.join(path, "store_orders.parquet"))
    return path


def test_each_folder_has_its_own_warehouse_and_changes_are_noticed(spark, scratch):
    one, other = (_folder_with_orders(os.path.join(scratch, d, "same"), n) for d, n in (("a", 40), ("b", 90)))
    counts = [jobs.star_join(spark, f).count() for f in (one, other, one)]
    assert counts[0] == counts[2] < counts[1]
    shutil.copy(os.path.join(other, "store_orders.parquet"), os.path.join(one, "store_orders.parquet"))
    spark.catalog.clearCache()
    assert jobs.star_join(spark, one).count() == counts[1]
    with pytest.raises(LoadRefused):
        jobs.warehouse_load(spark, one)
    assert jobs.star_join(spark, one).count() == counts[1]


def test_breakdowns_read_only_the_tables_they_need(spark):
    df = jobs.sales_by_region(spark, tables_dir("sf0.001"))
    tables = [set(f.split("/")) & set(STAR_TABLES) for f in df.inputFiles()]
    assert set.union(*tables) == {"facts_ventas", "dim_region_envio"} and all(len(t) == 1 for t in tables)
