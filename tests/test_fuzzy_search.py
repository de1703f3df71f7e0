import datetime as dt
import re
from collections import defaultdict

from pyspark.sql import functions as F

from orderscope.functions.text import drop_stop_words
from orderscope.operators import requests as rq
from orderscope.operators.marts import fct_orders, order_search_view
from orderscope.operators.search import order_lists, retrieve_candidates
from orderscope.plans.search import run_search
from orderscope.sources.raw import read_source, read_sources

AS_OF = dt.datetime(2026, 3, 21)


def holds(text, token):
    return text is not None and re.search(token.replace("_", "."), text, re.S) is not None


def slow_candidates(lookups, orders, k):
    found = {}
    for q in lookups:
        facility, customer, free = q.facility_tokens[:5], q.customer_tokens[:5], q.free_text_tokens[:8]
        scored = []
        for o in orders:
            if q.status and (o.status or "").lower() != q.status:
                continue
            created = o.order_created_ts
            if q.date_start and created < dt.datetime.combine(q.date_start, dt.time()) or q.date_end and created > dt.datetime.combine(q.date_end, dt.time()):
                continue
            f, c, t = (sum(holds(text, x) for x in tokens) for text, tokens in ((o.facility_name_norm, facility), (o.customer_name_norm, customer), (o.search_blob, free)))
            if (facility or customer) and not f + c or not (facility or customer) and q.keywords and not any(holds(o.search_blob, x) for x in q.keywords):
                continue
            recent = o.status_last_updated_ts is not None and (AS_OF.date() - o.status_last_updated_ts.date()).days <= 30
            scored.append((-(25 * bool(q.status) + 20 * f + 15 * c + 5 * t + 5 * recent + 3 * bool(o.priority_flag)), o.order_id))
        found[q.request_id] = [(o, float(-s)) for s, o in sorted(scored)[:k]]
    return {q: rows for q, rows in found.items() if rows}


def test_candidates_match_brute_force(spark, data_dir):
    raw = read_sources(spark, data_dir)
    fct = fct_orders(raw["order_fact"], raw["customer_dim"], raw["facility_dim"]).cache()
    lookups = rq.lookup_requests(rq.earliest_received(read_source(spark, data_dir, "search_requests"))).where("path = 'fuzzy'").cache()
    asked = lookups.withColumn("keywords", drop_stop_words(F.slice("free_text_tokens", 1, 8))).collect()
    orders = order_search_view(fct).collect()
    for k in (200, 7):
        lists = order_lists(fct, AS_OF, k)
        for prune in (True, False):
            got = defaultdict(list)
            for r in sorted(retrieve_candidates(lookups, lists, prune).collect(), key=lambda r: (r.request_id, r.rank)):
                got[r.request_id].append((r.order_id, r.score))
            assert got == slow_candidates(asked, orders, k)


def test_a_wildcard_matches_the_space_before_the_customer_name(spark, data_dir):
    raw = read_sources(spark, data_dir)
    fct = fct_orders(raw["order_fact"], raw["customer_dim"], raw["facility_dim"]).cache()
    orders = order_search_view(fct).collect()
    name = min(o.customer_name_norm for o in orders if o.customer_name_norm)
    token = "_" + name.split()[0]
    lookups = rq.lookup_requests(rq.earliest_received(read_source(spark, data_dir, "search_requests"))).where("path = 'fuzzy'").limit(1)
    none = F.array().cast("array<string>")
    lookups = lookups.withColumns({
        "facility_tokens": none, "customer_tokens": none, "free_text_tokens": F.array(F.lit(token)), "status": F.lit(None).cast("string"),
        "date_start": F.lit(None).cast("date"), "date_end": F.lit(None).cast("date"),
    }).cache()
    asked = lookups.withColumn("keywords", drop_stop_words("free_text_tokens")).collect()
    wanted = slow_candidates(asked, orders, 200)
    got = [(r.order_id, r.score) for r in sorted(retrieve_candidates(lookups, order_lists(fct, AS_OF)).collect(), key=lambda r: r.rank)]
    assert got and {asked[0].request_id: got} == wanted


def test_no_search_table_is_gathered_in_the_driver(spark, data_dir):
    raw = read_sources(spark, data_dir)
    fct = fct_orders(raw["order_fact"], raw["customer_dim"], raw["facility_dim"])
    lookups = rq.lookup_requests(rq.earliest_received(read_source(spark, data_dir, "search_requests")))
    found = retrieve_candidates(lookups, order_lists(fct, AS_OF))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_search_run_builds_the_orders_once(spark, data_dir):
    raw = read_sources(spark, data_dir)
    fct = fct_orders(raw["order_fact"], raw["customer_dim"], raw["facility_dim"])
    run = run_search(read_source(spark, data_dir, "search_requests").limit(3), fct, AS_OF)
    assert run.matches.inputFiles() and not any("order_fact" in f for f in run.matches.inputFiles())
