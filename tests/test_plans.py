"""Physical plans stay in the JVM and read only what they need."""

import contextlib
import io

import pytest

from tests.conftest import tables_dir
from vitrina import jobs


PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["clean_store_orders", "order_quarantine", "fact_sales", "basic_order_stats",
                                  "order_total_box_by_gender", "wine_describe", "wine_density_curves",
                                  "purchase_import_status", "product_margin",
                                  "approx_wine_quartiles"])
def test_no_python_in_plans(spark, name):
    text = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for marker in PYTHON:
        assert marker not in text


def test_correlations_leave_the_jvm_once_for_whole_batches(spark):
    """Matrix products take Arrow batches and hand on a row per pair of columns; no other step runs in Python."""
    text = plan_text(jobs.wine_correlation(spark, tables_dir("sf0.001")))
    assert not any(marker in text for marker in PYTHON if marker != "MapInArrow")
    assert text.split("== Initial Plan")[0].split("\n\n")[0].count("MapInArrow") == 1


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.clean_store_orders(spark, tables_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("received_at" not in s for s in schemas)
    scatter = plan_text(jobs.age_total_scatter(spark, tables_dir("sf0.001")))
    assert "PythonUDF" not in scatter


def test_breakdowns_join_only_the_dimension_they_need(spark):
    joins = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Join Inner")
    folder = tables_dir("sf0.001")
    assert joins(jobs.sales_by_region(spark, folder)) == 1
    # Five findings with one join each; the best and the worst month both read the months.
    assert joins(jobs.sales_insights(spark, folder)) == 6
