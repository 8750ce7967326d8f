"""Every job with reference SQL gives the same rows as the SQL, on real tables.

The SQL constants live beside each plan (``*_sql`` modules); a constant named
``NAME_SQL`` states what ``vitrina.jobs.name`` returns.
"""

import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest

from tests.conftest import tables_dir
from tests.support import compare_rows, duck_rows, spark_rows
from vitrina import jobs
from vitrina.plans import erp_sql, sales_sql, warehouse_sql, wine_sql

CASES = sorted({(attr[:-4].lower(), getattr(mod, attr))
                for mod in (warehouse_sql, sales_sql, wine_sql, erp_sql)
                for attr in dir(mod)
                if attr.endswith("_SQL") and hasattr(jobs, attr[:-4].lower())})


@pytest.fixture(scope="module")
def empty_tables():
    """Empty copies of the six tables, same schemas."""
    folder = tempfile.mkdtemp(prefix="vitrina-empty-")
    for t in ("store_orders", "wine_samples", "purchase_feed", "sales_feed", "product_catalog", "partners"):
        pq.write_table(pq.read_table(os.path.join(tables_dir("sf0.001"), f"{t}.parquet")).slice(0, 0),
                       os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "empty"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, sql, empty_tables):
    folder = empty_tables if scale == "empty" else tables_dir(scale)
    # A load refuses stored order ids, so it gets a warehouse of its own.
    own = [f"load_{uuid.uuid4().hex}"] if name == "warehouse_load" else []
    got_cols, got = spark_rows(getattr(jobs, name)(spark, folder, *own))
    want_cols, want = duck_rows(sql, folder)
    problems = compare_rows(got_cols, got, want_cols, want)
    assert not problems, "\n".join(problems)
