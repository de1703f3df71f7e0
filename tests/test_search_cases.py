"""Hand-computed search cases on a four-order mart (made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from orderscope.operators import requests as rq
from orderscope.operators import search as srch
from orderscope.operators.marts import fct_orders
from orderscope.schemas import CUSTOMER_DIM, FACILITY_DIM, ORDER_FACT, SEARCH_REQUESTS

AS_OF = dt.datetime(2026, 3, 20)
T = dt.datetime


def _orders():
    base = dict(contact_id=None, requested_ship_date=None, promised_delivery_date=None, actual_ship_ts=None,
                actual_delivery_date=None, carrier=None, tracking_number=None, sales_region="West", currency="USD",
                created_at=T(2026, 3, 20))
    rows = [
        ("SO-2026-000001", "PO-1", "FAC-1", T(2026, 3, 1, 9), T(2026, 3, 2, 9), "SHIPPED", False, Decimal("100.00")),
        ("SO-2026-000002", "PO-1", "FAC-2", T(2026, 3, 15, 10), T(2026, 3, 16, 10), "DELIVERED", True, Decimal("300.00")),
        ("SO-2025-000003", "PO-2", "FAC-3", T(2025, 6, 1, 23, 30), T(2025, 6, 2, 0, 30), "ON_HOLD", False, Decimal("200.00")),
        ("SO-2025-000004", None, "FAC-4", T(2025, 7, 1, 8), T(2025, 7, 1, 12), "CANCELLED", None, None),
    ]
    return [dict(base, order_id=o, purchase_order_id=p, customer_account_id="ACC-1", facility_id=f, order_created_ts=c,
                 status_last_updated_ts=u, status=s, priority_flag=pr, total_amount_usd=a) for o, p, f, c, u, s, pr, a in rows]


@pytest.fixture(scope="module")
def fct(spark):
    orders = spark.createDataFrame([Row(**{k: r[k] for k in ORDER_FACT.names}) for r in _orders()], ORDER_FACT)
    cust = spark.createDataFrame([("ACC-1", "Ka Health", None, "IDN", None, None, T(2026, 1, 1))], CUSTOMER_DIM)
    names = {"FAC-1": "St. Mary Hospital", "FAC-2": "Saint Mary Medical Center", "FAC-3": "Smith Orthopedic Institute",
             "FAC-4": "Mayo Clinic - Reno"}
    fac = spark.createDataFrame([(f, "ACC-1", n, None, None, None, None, None, None, None, T(2026, 1, 1)) for f, n in names.items()],
                                FACILITY_DIM)
    return fct_orders(orders, cust, fac).cache()


def _req(spark, **fields):
    f = {k: None for k in ["order_id", "purchase_order_id", "customer_name", "facility_name", "date_start", "date_end",
                           "contact_name", "status"]}
    f.update(fields)
    return spark.createDataFrame([("rq-1", T(2026, 3, 20), "structured", None, 5, f)], SEARCH_REQUESTS)


def _scores(spark, fct, **fields):
    lk = rq.lookup_requests(_req(spark, **fields))
    rows = srch.all_candidates(lk, fct, srch.order_lists(fct, AS_OF)).collect()
    return {r.order_id: r.score for r in rows}


def test_facility_tokens_score(spark, fct):
    assert _scores(spark, fct, facility_name="St. Mary's Hosp") == {
        "SO-2026-000001": 85.0, "SO-2026-000002": 48.0, "SO-2025-000003": 20.0}


def test_end_date_is_midnight(spark, fct):
    got = _scores(spark, fct, facility_name="St. Mary's Hosp", date_end="2026-03-15")
    assert set(got) == {"SO-2026-000001", "SO-2025-000003"}


def test_po_path_ignores_status(spark, fct):
    assert _scores(spark, fct, purchase_order_id="PO-1", status="cancelled") == {
        "SO-2026-000001": 90.0, "SO-2026-000002": 90.0}


def test_partial_order_id_misses(spark, fct):
    assert _scores(spark, fct, order_id="000001") == {}


def test_status_only(spark, fct):
    assert _scores(spark, fct, status=" On_Hold ") == {"SO-2025-000003": 25.0}


def test_empty_request_ranks_everything(spark, fct):
    assert _scores(spark, fct) == {"SO-2026-000002": 8.0, "SO-2026-000001": 5.0, "SO-2025-000003": 0.0,
                                   "SO-2025-000004": 0.0}
