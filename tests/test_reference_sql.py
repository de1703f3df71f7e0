import math
import os

import duckdb
import pytest

from orderscope.plans import jobs
from orderscope.plans.reference_sql import REFERENCE_SQL

TABLES = ["customer_dim", "facility_dim", "product_dim", "contact_dim", "order_fact", "order_item_fact", "trace_log"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_equals_reference_sql(spark, data_dir, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    want = _rows(con.execute(REFERENCE_SQL[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, data_dir).collect())
    assert got == want
