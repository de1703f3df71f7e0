import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderscope.functions.text import drop_stop_words
from orderscope.operators import search
from orderscope.session import stored_for_joins
from tests.test_fuzzy_search import AS_OF, slow_candidates

KINDS = ("hospital", "clinic", "health center")


def orders_of_many_places(spark):
    """240 orders of 48 made-up places; every tenth was created at midnight."""
    rows = []
    for i in range(240):
        place = i % 48
        created = dt.datetime(2025, 1, 1) + dt.timedelta(days=i * 7 % 150, hours=0 if i % 10 == 0 else 9)
        name = f"w{chr(97 + place // 24)}{chr(97 + place % 24)} {KINDS[place % 3]}"
        rows.append((f"SO-{i:04}", f"PO-{i % 90:03}", f"C{place % 5}", f"F{place}", f"buyer{place % 5} health", name, "SHIPPED" if i % 4 else "CREATED", created, AS_OF - dt.timedelta(days=i % 60), i % 7 == 0))
    names = "order_id string, purchase_order_id string, customer_account_id string, facility_id string, customer_name_norm string, facility_name_norm string, status string, order_created_ts timestamp_ntz, status_last_updated_ts timestamp_ntz, priority_flag boolean"
    df = spark.createDataFrame(rows, names)
    return df.withColumns({"customer_name": F.col("customer_name_norm"), "facility_name": F.col("facility_name_norm")} | {c: F.lit(None).cast("string") for c in ("facility_name_alt", "facility_city", "facility_state", "facility_zip")})


def requests_with_shared_words(spark):
    rows = []
    for i in range(48):
        name = [f"w{chr(97 + i // 24)}{chr(97 + i % 24)}", *KINDS[i % 3].split()]
        start = dt.date(2025, 1, 3) + dt.timedelta(days=i) if i % 4 in (1, 2) else None
        end = dt.date(2025, 1, 1) + dt.timedelta(days=2 * i + 40) if i % 4 in (1, 3) else None
        rows.append((f"a{i:02}", "fuzzy", name, ["health"] if i % 5 == 0 else [], ["at", name[0]], "shipped" if i % 6 == 0 else None, start, end))
        rows.append((f"b{i:02}", "fuzzy", [], [], ["the", *name, "po", "health", "health"], None, start if i % 8 < 4 else None, None))
    rows.append(("c", "fuzzy", [], [], ["the"], None, None, None))
    rows.append(("d", "fuzzy", [], [], [], None, dt.date(2025, 2, 1), dt.date(2025, 1, 1)))
    return spark.createDataFrame(rows, "request_id string, path string, facility_tokens array<string>, customer_tokens array<string>, free_text_tokens array<string>, status string, date_start date, date_end date")


@pytest.mark.parametrize("prune", (True, False))
def test_requests_are_not_paired_with_all_places_that_share_a_word(spark, monkeypatch, prune):
    written = {}

    def watched(df, name):
        written[name] = stored_for_joins(df, name)
        return written[name]

    monkeypatch.setattr(search, "stored", watched)
    monkeypatch.setattr(search, "SHARED_PLACES", 5, raising=False)
    fct, lookups = orders_of_many_places(spark).cache(), requests_with_shared_words(spark).cache()
    got = defaultdict(list)
    for r in sorted(search.retrieve_candidates(lookups, search.order_lists(fct, AS_OF, 12), prune).collect(), key=lambda r: (r.request_id, r.rank)):
        got[r.request_id].append((r.order_id, r.score))
    asked = lookups.withColumn("keywords", drop_stop_words(F.slice("free_text_tokens", 1, 8))).collect()
    blobs = search.search_index(fct).collect()
    assert got == slow_candidates(asked, blobs, 12)
    assert written["asked_places"].count() < 1000  # 98 requests share words with 16 to 48 places each
