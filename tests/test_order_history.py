"""Orders and customers over time, checked against the stored tables."""

import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support import compare_rows, data_dir, duck_rows, spark_rows
from vitrina import jobs
from vitrina.plans import order_history
from vitrina.plans import warehouse as wh
from vitrina.plans.warehouse_sql import star_of_year_sql
from vitrina.sources.tables import read_store_orders


def test_corrected_fact_changes_only_corrected_orders(spark):
    folder = data_dir("odd")
    corrections = jobs.order_corrections(spark, folder)
    before = wh.read_star(spark, jobs.warehouse_database(folder))[1]
    after = spark.table(f"{jobs.warehouse_database(folder)}_corrected.{wh.FACT_TABLE}")
    assert after.count() == before.count() and corrections.where("envios > 1 or cantidad != cantidad_previa").count() > 0
    changed = {r.order_id: (r.cantidad, r.total_orden) for r in after.exceptAll(before).collect()}
    assert changed == {r.order_id: (r.cantidad, r.total_orden) for r in
                       corrections.where("cantidad != cantidad_previa or total_orden != total_previo").collect()}
    again = order_history.corrected_fact(after, corrections)
    assert again.exceptAll(after).count() == 0


def test_every_order_lies_in_its_version(spark):
    folder = data_dir("odd")
    versions = jobs.customer_profile_history(spark, folder)
    dims, _ = wh.read_star(spark, jobs.warehouse_database(folder))
    fact = spark.table(f"{jobs.warehouse_database(folder)}_profiles.{wh.FACT_TABLE}").join(dims["dim_fecha"].select("fecha_id", "fecha"), "fecha_id")
    inside = fact.join(versions, ["cliente_id", "version"]).where("fecha >= desde and (hasta is null or fecha <= hasta)")
    assert inside.count() == fact.where("cliente_id != 0").count() > 0
    assert fact.where("cliente_id = 0 and version is not null").count() == 0


def test_yearly_versions_survive_a_stop(spark, monkeypatch):
    folder = data_dir("sf0.001")
    orders, database = read_store_orders(spark, folder), f"yearly_{uuid.uuid4().hex}"
    years = [y for y, in duckdb.sql(f"SELECT DISTINCT year(received_at) FROM '{folder}/store_orders.parquet' ORDER BY 1").fetchall()]
    place = lambda name: jobs.warehouse_location(spark, name)
    append = wh.append_to_table

    def stops_before_the_fact(df, name, table, load):
        if name.endswith(str(years[1])) and table == wh.FACT_TABLE:
            raise InterruptedError
        append(df, name, table, load)

    with monkeypatch.context() as patched:
        patched.setattr(wh, "append_to_table", stops_before_the_fact)
        with pytest.raises(InterruptedError):
            order_history.load_yearly_versions(spark, orders, database, place)
    assert [r.anio for r in order_history.yearly_versions(spark, database, years).collect()] == years[:1]
    columns, rows = spark_rows(order_history.load_yearly_versions(spark, orders, database, place))
    assert [r[0] for r in rows] == list(range(1, len(years) + 1))
    want = [duck_rows(star_of_year_sql(year), folder) for year in years]
    assert not compare_rows(columns[1:], [r[1:] for r in rows], want[0][0], [found[0] for _, found in want])
