"""End-to-end order search over a table of requests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderscope.operators import requests as rq
from orderscope.operators import search as srch
from orderscope.operators.marts import order_search_view
from orderscope.session import stored, stored_for_joins

AS_OF = dt.datetime(2026, 3, 21, 0, 0)


@dataclass
class SearchRun:
    """Every intermediate of one search run; lookups and candidates are stored tables."""

    requests: DataFrame
    validated: DataFrame
    lookups: DataFrame
    candidates: DataFrame
    pool: DataFrame
    reranked: DataFrame
    chosen: DataFrame
    matches: DataFrame
    reasons: DataFrame


def run_search(
    search_requests: DataFrame,
    fct: DataFrame,
    as_of: dt.datetime = AS_OF,
    rerank: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    orders: srch.OrderLists | None = None,
) -> SearchRun:
    """Validate, route, retrieve, rerank, choose, fetch the payload and attach
    reasons for every request at once. `rerank` makes of the pools and the requests
    the ranked ids of each pool; by default score order stays. `orders` are lists
    made earlier of the same `fct`."""
    reqs = rq.earliest_received(search_requests)
    validated = rq.validate_requests(reqs)
    lookups = stored(rq.lookup_requests(reqs), "lookups")
    if orders is None:
        fct = stored(fct, "searched_orders")
        orders = srch.order_lists(fct, as_of)
    candidates = stored_for_joins(srch.all_candidates(lookups, fct, orders), "candidates")
    pool = srch.rerank_pool(lookups, candidates)
    rr = rerank(pool, reqs) if rerank else srch.default_rerank(pool)
    chosen = srch.choose_top_n(lookups, candidates, rr)
    matches = srch.final_matches(chosen, order_search_view(fct))
    reasons = srch.match_reasons(matches, lookups)
    return SearchRun(reqs, validated, lookups, candidates, pool, rr, chosen, matches, reasons)


def search_results(run: SearchRun) -> DataFrame:
    """One row per (request_id, rank): order id, score and reasons."""
    return run.reasons.select("request_id", "rank", "order_id", "match_score", "reasons")


def match_payload(run: SearchRun) -> DataFrame:
    """Final matches with the 16-field payload (without internal columns)."""
    return run.matches.drop("rationale_text", "path")
