"""Runnable jobs: each takes a session and the folder holding the raw tables
and returns its result as a DataFrame (writing its tables first where the
job's purpose is to maintain stored tables)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.functions.text import (
    expand_tokens,
    facility_alias as alias_expr,
    normalize_folded,
    normalize_text,
    tokenize,
)
from orderscope.operators import evaluation as ev
from orderscope.operators import free_text as ft
from orderscope.operators import language as lang
from orderscope.operators import metric_answers
from orderscope.operators import metrics as M
from orderscope.operators import model_output as mo
from orderscope.operators import quality as Q
from orderscope.operators import reports
from orderscope.operators import requests as rq
from orderscope.operators import search as srch
from orderscope.operators import staging as stg
from orderscope.operators import traces as tr
from orderscope.operators.completions import complete_once
from orderscope.operators.marts import cluster_keys_fct, materialize
from orderscope.operators.marts import fct_orders as build_fct
from orderscope.operators.marts import order_search_view as build_view
from orderscope.operators.marts import raw_search_view as build_raw_view
from orderscope.operators.marts import time_spine
from orderscope.operators.reuse import reuse_reranks as reuse_earlier
from orderscope.operators.snapshot import upsert_order_snapshot as merge_snapshots
from orderscope.plans import marts as mart_plan
from orderscope.plans import traces as trace_plan
from orderscope.plans.search import AS_OF, match_payload, run_search, search_results
from orderscope.schemas import STATUS_PAYLOAD
from orderscope.session import stored, work_path
from orderscope.sources.raw import SOURCE_TABLES, conform, defaults_filled, load_table, read_source, read_sources

TRACE_AS_OF = dt.datetime(2026, 1, 29, 0, 0)
FRESHNESS_AS_OF = dt.datetime(2026, 3, 21, 0, 0)
SPINE_AS_OF = dt.date(2026, 3, 21)


def _raw(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return read_sources(spark, d)


def _fct(spark: SparkSession, d: str) -> DataFrame:
    raw = _raw(spark, d)
    return build_fct(raw["order_fact"], raw["customer_dim"], raw["facility_dim"])


def _requests(spark: SparkSession, d: str) -> DataFrame:
    return rq.earliest_received(read_source(spark, d, "search_requests"))


def _frames(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {"orders": _fct(spark, d), "order_items": stg.stg_order_items(read_source(spark, d, "order_item_fact"))}


def _run(spark: SparkSession, d: str):
    return run_search(read_source(spark, d, "search_requests"), _fct(spark, d), AS_OF)


# ---------------------------------------------------------------- sources, staging, marts

def conform_sources(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Typed load of the six raw tables, appended to the conformed tables in
    ``target`` (a new folder if none is given), with counts."""
    target = target or work_path(spark, "conformed")
    load_ts = dt.datetime(2026, 3, 21, 0, 0)
    rows = []
    for name in SOURCE_TABLES:
        df = read_source(spark, d, name)
        load_table(conform(df, name, load_ts), os.path.join(target, name))
        stats = df.agg(F.count(F.lit(1)).alias("rows_loaded"), defaults_filled(df, name).alias("defaults_filled"))
        rows.append(stats.select(F.lit(name).alias("table_name"), "rows_loaded", "defaults_filled"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def stg_orders(spark, d):
    return stg.stg_orders(read_source(spark, d, "order_fact"))


def stg_customers(spark, d):
    return stg.stg_customers(read_source(spark, d, "customer_dim"))


def stg_facilities(spark, d):
    return stg.stg_facilities(read_source(spark, d, "facility_dim"))


def stg_contacts(spark, d):
    return stg.stg_contacts(read_source(spark, d, "contact_dim"))


def stg_products(spark, d):
    return stg.stg_products(read_source(spark, d, "product_dim"))


def stg_order_items(spark, d):
    return stg.stg_order_items(read_source(spark, d, "order_item_fact"))


def fct_orders(spark, d, target: str | None = None):
    """Write fct_orders clustered by creation day and status, and read it back."""
    target = target or work_path(spark, "fct_orders")
    materialize(_fct(spark, d), target, cluster_keys_fct())
    return spark.read.parquet(target)


def order_search_view(spark, d):
    return build_view(_fct(spark, d))


def raw_search_view(spark, d):
    raw = _raw(spark, d)
    return build_raw_view(raw["order_fact"], raw["customer_dim"], raw["facility_dim"])


def build_marts(spark, d):
    """Rebuild every mart table under the shared work folder and return fct_orders."""
    paths = mart_plan.build_marts(spark, d, work_path(spark, "marts"))
    return spark.read.parquet(paths["fct_orders"])


def upsert_order_snapshot(spark, d, table_dir: str | None = None):
    """Merge the order rows into the snapshot in ``table_dir``; a later call goes on from there."""
    return merge_snapshots(spark, read_source(spark, d, "order_fact"), table_dir or work_path(spark, "order_snapshot"))


def order_status_lookup(spark, d):
    reqs = _requests(spark, d).select("request_id", F.trim(rq.field("order_id")).alias("order_id"))
    reqs = reqs.where(F.col("order_id") != "")
    return reqs.join(_fct(spark, d).select(*STATUS_PAYLOAD), "order_id").select("request_id", *STATUS_PAYLOAD)


def line_totals(spark, d):
    items = read_source(spark, d, "order_item_fact").distinct()
    q = F.coalesce(F.col("quantity"), F.lit(1).cast("bigint"))
    computed = F.round(q.cast("decimal(20,0)") * F.col("unit_price_usd"), 2).cast("decimal(14,2)")
    stored = F.col("line_total_usd")
    return items.select(
        "order_item_id", q.alias("quantity"), "unit_price_usd", computed.alias("computed_total"),
        stored.alias("stored_total"), F.coalesce(computed.eqNullSafe(stored), F.lit(False)).alias("matches"),
    )


def facility_alias(spark, d):
    f = read_source(spark, d, "facility_dim")
    return f.select("facility_id", "facility_name", alias_expr("facility_name").alias("alias"),
                    F.col("facility_name_alt").alias("stored_alias"))


def normalize_names(spark, d):
    raw = _raw(spark, d)
    parts = [
        raw["customer_dim"].select(F.lit("customer").alias("source"), F.col("customer_account_id").alias("id"), F.col("customer_name").alias("name")),
        raw["facility_dim"].select(F.lit("facility").alias("source"), F.col("facility_id").alias("id"), F.col("facility_name").alias("name")),
        raw["contact_dim"].select(F.lit("contact").alias("source"), F.col("contact_id").alias("id"), F.col("contact_name").alias("name")),
    ]
    names = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("name").isNotNull())
    out = names.select("source", "id", "name", normalize_folded("name").alias("folded"), normalize_text("name").alias("plain"))
    return out.withColumn("agree", F.col("folded") == F.col("plain"))


def facility_name_tokens(spark, d):
    f = read_source(spark, d, "facility_dim")
    toks = tokenize("facility_name")
    return f.select("facility_id", toks.alias("tokens"), expand_tokens(toks).alias("expanded"))


def free_text_keywords(spark, d):
    return rq.free_text_keywords(_requests(spark, d))


# ---------------------------------------------------------------- metrics

def query_metrics(spark, d):
    """A representative governed query: all order metrics by region and month,
    largest revenue first."""
    return M.query_metrics(
        _frames(spark, d),
        ["order_count", "revenue", "fulfillment_rate", "priority_rate"],
        [M.GroupBy("sales_region"), M.GroupBy("order_created_ts", "time_dimension", "month")],
        order_by=[("revenue", True), ("sales_region", False), ("order_created_ts__month", False)],
    )


ORDER_METRICS = [
    "order_count", "revenue", "average_order_value", "fulfilled_order_count", "priority_order_count",
    "fulfillment_rate", "priority_rate", "avg_days_to_update",
]


def order_metrics_by_status(spark, d):
    return M.query_metrics(_frames(spark, d), ORDER_METRICS, [M.GroupBy("status")])


def monthly_revenue_by_region(spark, d):
    out = M.query_metrics(_frames(spark, d), ["order_count", "revenue"],
                          [M.GroupBy("order_created_ts", "time_dimension", "month"), M.GroupBy("sales_region")])
    return out.select(F.col("order_created_ts__month").alias("month"), "sales_region", "order_count", "revenue")


def fulfillment_rate_by_state(spark, d):
    return M.query_metrics(_frames(spark, d), ["order_count", "fulfilled_order_count", "fulfillment_rate"],
                           [M.GroupBy("facility_state")])


def item_metrics_by_product(spark, d):
    return M.query_metrics(_frames(spark, d), ["line_item_count", "units_ordered", "line_item_revenue", "avg_unit_price"],
                           [M.GroupBy("product_id")])


def item_metrics_by_order_status(spark, d):
    return M.query_metrics(_frames(spark, d), ["line_item_count", "units_ordered", "line_item_revenue"],
                           [M.GroupBy("status")])


def aligned_monthly_metrics(spark, d):
    frames = _frames(spark, d)
    orders = M.query_metrics(frames, ["order_count", "revenue"], [M.GroupBy("order_created_ts", "time_dimension", "month")])
    items = M.query_metrics(frames, ["line_item_count", "line_item_revenue"], [M.GroupBy("created_at", "time_dimension", "month")])
    o = orders.withColumnRenamed("order_created_ts__month", "month")
    i = items.withColumnRenamed("created_at__month", "month")
    return o.join(i, "month", "full").select("month", "order_count", "revenue", "line_item_count", "line_item_revenue")


def weekly_order_counts_filled(spark, d):
    spine = time_spine(spark, SPINE_AS_OF).withColumn("week", F.trunc("date_day", "week"))
    orders = _fct(spark, d).select(F.to_date("order_created_ts").alias("date_day"))
    per_day = orders.groupBy("date_day").agg(F.count(F.lit(1)).alias("n"))
    filled = spine.join(per_day, "date_day", "left")
    return filled.groupBy("week").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("order_count"))


def top_customers_by_revenue(spark, d):
    agg = M.query_metrics(_frames(spark, d), ["revenue"], [M.GroupBy("customer_name")])
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_name").asc_nulls_first())
    top = agg.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_name").asc_nulls_first()).limit(10)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_name", "revenue")


def delivered_revenue_by_quarter(spark, d):
    out = M.query_metrics(_frames(spark, d), ["order_count", "revenue"],
                          [M.GroupBy("order_created_ts", "time_dimension", "quarter")],
                          where=[M.Filter("status", "=", "DELIVERED")])
    return out.select(F.col("order_created_ts__quarter").alias("quarter"), "order_count", "revenue")


def priority_rate_by_account_type(spark, d):
    return M.query_metrics(_frames(spark, d), ["order_count", "priority_order_count", "priority_rate"],
                           [M.GroupBy("account_type")])


def answer_metric_requests(spark, d):
    parsed = mo.normalize_metric_requests(read_source(spark, d, "model_responses"))
    return metric_answers.answer_metric_requests(parsed, _frames(spark, d))


# ---------------------------------------------------------------- model answers

def _responses(spark, d):
    return read_source(spark, d, "model_responses")


def unwrap_completion(spark, d):
    return mo.unwrap_completion(_responses(spark, d)).select("response_id", "content", "enveloped")


def extract_json_block(spark, d):
    return mo.extract_json_block(mo.unwrap_completion(_responses(spark, d))).select("response_id", "block")


def repair_json(spark, d):
    return mo.repair_json(mo.unwrap_completion(_responses(spark, d))).select("response_id", "suffix", "repaired")


def parse_intent(spark, d):
    return mo.parse_intent(_responses(spark, d)).select(
        "response_id", "parsed", "intent", *mo.INTENT_FIELDS
    )


def validate_rerank(spark, d):
    return mo.validate_rerank(_responses(spark, d)).select("response_id", "parsed", "ranked_ids", "rationale")


def normalize_metric_requests(spark, d):
    return mo.normalize_metric_requests(_responses(spark, d)).drop("request_id")


def merge_fields(spark, d):
    reqs = _requests(spark, d)
    intents = mo.parse_intent(_responses(spark, d)).where(F.col("request_id").isNotNull())
    w = Window.partitionBy("request_id").orderBy(F.col("created_at").desc(), F.col("response_id").desc())
    latest = intents.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    p = latest.select("request_id", *[F.col(n).alias(f"p_{n}") for n in mo.INTENT_FIELDS])
    j = reqs.join(p, "request_id", "left")

    def pick(name):
        e = rq.field(name)
        return F.when(e.isNotNull() & (e != ""), e).otherwise(F.col(f"p_{name}")).alias(name)

    def pick_date(name):
        return F.coalesce(rq.iso_date(rq.field(name)), rq.iso_date(F.col(f"p_{name}"))).alias(name)

    return j.select(
        "request_id", pick("order_id"), pick("purchase_order_id"), pick("customer_name"), pick("facility_name"),
        pick("contact_name"), pick_date("date_start"), pick_date("date_end"), rq.field("status").alias("status"),
    )


# The jobs with a language model take it as an argument, with the folder of its
# earlier completions. Without one, stand-ins answer offline and the table is new.

def complete_prompts(spark, d, model_fn=lang.offline_parse_model, completions: str | None = None):
    """Parse prompts of every free-text request, completed by the model."""
    prompts = lang.parse_prompts(_requests(spark, d)).drop("received_at")
    return complete_once(prompts, "prompt", model_fn, completions or work_path(spark, "completions"), lang.PARSE_PROMPT_VERSION)


def extract_fields_model(spark, d, model_fn=lang.offline_parse_model, completions: str | None = None):
    """Fields of every free text as a language model reads them, with likely names in its prompt."""
    raw = _raw(spark, d)
    return lang.extract_fields(_requests(spark, d), raw["customer_dim"], raw["facility_dim"], model_fn, completions or work_path(spark, "completions"))


def _model_rerank(spark, fct, model_fn, completions):
    def rerank(pool, requests):
        query = rq.summarize_request(requests).select("request_id", "query_text")
        return lang.rerank_with_model(pool, build_view(fct), query, model_fn, completions)

    return rerank


def rerank_model(spark, d, model_fn=lang.offline_rerank_model, completions: str | None = None):
    fct = _fct(spark, d)
    rerank = _model_rerank(spark, fct, model_fn, completions or work_path(spark, "completions"))
    return run_search(read_source(spark, d, "search_requests"), fct, AS_OF, rerank).reranked


def extract_metric_requests_model(spark, d, model_fn=lang.offline_metric_model, completions: str | None = None):
    """Metric requests as a language model reads them from the questions."""
    routed = rq.route_requests(_requests(spark, d)).where("route = 'metric'").select("request_id")
    return lang.extract_metric_requests(_requests(spark, d).join(routed, "request_id"), model_fn, completions or work_path(spark, "completions"))


def reuse_reranks(spark, d):
    reqs = _requests(spark, d)
    q = rq.summarize_request(reqs).select("request_id", "query_text")
    rer = _responses(spark, d).where(F.col("call_type") == "rerank")
    return reuse_earlier(rer, q)


def free_text_fields(spark, d):
    raw = _raw(spark, d)
    return ft.free_text_fields(_requests_with_text(spark, d), raw["customer_dim"], raw["facility_dim"])


def _requests_with_text(spark, d):
    return rq.earliest_received(read_source(spark, d, "search_requests").where(rq.has_text(F.col("free_text"))))


def _filled_requests(spark, d):
    """Requests with fields read from their texts, stored once: a search reads them many times."""
    return stored(ft.fill_from_text(_requests(spark, d), free_text_fields(spark, d)), "filled_requests")


def search_free_text(spark, d):
    """Search results after ids, names and dates are read from the free texts."""
    return search_results(run_search(_filled_requests(spark, d), _fct(spark, d), AS_OF))


def metric_question_requests(spark, d):
    routed = rq.route_requests(_requests(spark, d)).where("route = 'metric'").select("request_id")
    return ft.metric_question_requests(_requests(spark, d).join(routed, "request_id"))


def metric_questions_answered(spark, d):
    """Figures for every metric question, for exactly the orders it asks about."""
    questions = stored(metric_question_requests(spark, d), "metric_questions")
    found = stored(free_text_fields(spark, d), "free_text_fields")
    texts = _requests(spark, d).select("request_id", normalize_folded(F.col("free_text")).alias("t"))
    return metric_answers.answer_metric_questions(questions, found, texts, _frames(spark, d))


def search_orders_with_model(spark, d, parse_fn=lang.offline_parse_model, rerank_fn=lang.offline_rerank_model, completions: str | None = None):
    """Full search: fields that the model reads from free text fill the request, and
    its order of the candidates decides."""
    completions, fct = completions or work_path(spark, "completions"), _fct(spark, d)
    read = extract_fields_model(spark, d, parse_fn, completions)
    requests = stored(ft.fill_from_text(_requests(spark, d), read), "model_filled_requests")
    return search_results(run_search(requests, fct, AS_OF, _model_rerank(spark, fct, rerank_fn, completions)))


def delivery_performance(spark, d):
    return reports.delivery_performance(_fct(spark, d), SPINE_AS_OF)


def model_answer_quality(spark, d):
    return reports.model_answer_quality(_responses(spark, d))


# ---------------------------------------------------------------- traces

def _traces(spark, d):
    return read_source(spark, d, "trace_log")


def trace_summary_hourly(spark, d):
    return tr.trace_summary_hourly(_traces(spark, d), TRACE_AS_OF)


def latency_profile(spark, d):
    return tr.latency_profile(_traces(spark, d))


def slow_requests(spark, d):
    return tr.slow_requests(_traces(spark, d))


def recent_requests(spark, d):
    return tr.recent_requests(_traces(spark, d))


def trace_latency_approx(spark, d):
    return tr.trace_latency_approx(_traces(spark, d))


def ingest_trace_log(spark, d, log_path: str | None = None):
    """Append the trace log day by day to ``log_path``, then replay it whole: the replay adds nothing."""
    log_path = log_path or work_path(spark, "trace_log")
    traces = _traces(spark, d)
    days = [r[0] for r in traces.select(F.to_date("created_at").alias("d")).distinct().orderBy("d").collect()]
    chunk = max(1, len(days) // 4)
    for i in range(0, len(days), chunk):
        part = days[i:i + chunk]
        tr.append_new_traces(spark, traces.where(F.to_date("created_at").isin(part)), log_path)
    tr.append_new_traces(spark, traces, log_path)
    return tr.rows_per_day(spark.read.parquet(log_path))


# ---------------------------------------------------------------- data quality

def check_unique(spark, d):
    return Q.check_unique(_raw(spark, d))


def check_not_null(spark, d):
    return Q.check_not_null(_raw(spark, d))


def check_accepted_values(spark, d):
    return Q.check_accepted_values(read_source(spark, d, "order_fact"))


def check_references(spark, d):
    return Q.check_references(_raw(spark, d))


def model_health(spark, d):
    raw = _raw(spark, d)
    tested = ("order_id", "order_item_id", "status", "customer_account_id", "facility_id", "contact_id", "product_id")
    marts = {n: stored(f.select(*(c for c in f.columns if c in tested)), n) for n, f in mart_plan.mart_frames(raw).items()}
    health = Q.model_health(mart_plan.health_specs(raw, marts)).cache()
    health.write.mode("overwrite").parquet(work_path(spark, "model_health"))
    return health


def source_freshness(spark, d):
    return Q.source_freshness(_raw(spark, d), FRESHNESS_AS_OF, 48.0, 168.0)


# ---------------------------------------------------------------- search

def search_orders(spark, d):
    """Answer every request; write rejects, payloads, traces and explain records."""
    run = _run(spark, d)
    base = work_path(spark, "search")
    run.validated.where(~F.col("valid")).write.mode("overwrite").parquet(os.path.join(base, "rejects"))
    match_payload(run).write.mode("overwrite").parquet(os.path.join(base, "matches"))
    tr.append_new_traces(spark, trace_plan.build_traces(run.requests, run).drop("request_id"), os.path.join(base, "trace_log"))
    trace_plan.explain_requests(run.requests, run).write.mode("overwrite").parquet(os.path.join(base, "explain"))
    return search_results(run)


def validate_requests(spark, d, quarantine: str | None = None):
    """Verdict per request; invalid ones are written to ``quarantine`` with their error."""
    checked = rq.validate_requests(_requests(spark, d))
    rejected = _requests(spark, d).join(checked.where(~F.col("valid")).select("request_id", "error"), "request_id")
    rejected.write.mode("append").parquet(quarantine or work_path(spark, "rejected_requests"))
    return checked


def route_requests(spark, d):
    return rq.route_requests(_requests(spark, d))


def normalize_requests(spark, d):
    return rq.normalize_requests(_requests(spark, d))


def match_order_id(spark, d):
    lk = rq.lookup_requests(_requests(spark, d))
    return srch.match_order_id(lk, _fct(spark, d))


def match_purchase_order(spark, d):
    lk = stored(rq.lookup_requests(_requests(spark, d)), "lookups")
    raw = _raw(spark, d)
    orders = srch.orders_of_purchase_orders(lk, raw["order_fact"])
    return srch.match_purchase_order(lk, build_fct(orders, raw["customer_dim"], raw["facility_dim"]))


def retrieve_candidates(spark, d):
    lk = rq.lookup_requests(_requests(spark, d))
    return srch.retrieve_candidates(lk, srch.order_lists(stored(_fct(spark, d), "searched_orders"), AS_OF), prune=False)


def fuzzy_candidates_pruned(spark, d):
    """The fuzzy path's candidates, with orders that cannot reach a result left out early."""
    return srch.retrieve_candidates(rq.lookup_requests(_requests(spark, d)), srch.order_lists(stored(_fct(spark, d), "searched_orders"), AS_OF))


def candidate_counts(spark, d):
    run = _run(spark, d)
    return srch.candidate_counts(run.lookups, run.candidates)


def rerank_pool(spark, d):
    return _run(spark, d).pool


def final_matches(spark, d):
    return match_payload(_run(spark, d))


def match_reasons(spark, d):
    return _run(spark, d).reasons.select("request_id", "rank", "order_id", "reasons")


def summarize_request(spark, d):
    return rq.summarize_request(_requests(spark, d))


def request_fingerprints(spark, d):
    return rq.request_fingerprints(_requests(spark, d))


def build_traces(spark, d, log_path: str | None = None):
    """One trace per request served, added to the log in ``log_path`` unless it is there already."""
    run = _run(spark, d)
    traces = trace_plan.build_traces(run.requests, run)
    log_path = log_path or work_path(spark, "trace_log")
    tr.append_new_traces(spark, traces, log_path)
    tr.append_new_traces(spark, traces, log_path)
    return traces.select(*trace_plan.TRACE_OUTPUT)


def explain_requests(spark, d):
    run = _run(spark, d)
    return trace_plan.explain_requests(run.requests, run)


# ---------------------------------------------------------------- evaluation

def attach_expectations(spark, d):
    return ev.attach_expectations(_requests(spark, d), read_source(spark, d, "search_expectations"))


def _eval(spark, d):
    run = _run(spark, d)
    checks = ev.exploded_checks(read_source(spark, d, "search_expectations"))
    results = ev.evaluate_checks(checks, run.matches)
    verdicts = ev.evaluate_requests(run.validated, results)
    return run, results, verdicts


def evaluate_checks(spark, d):
    return _eval(spark, d)[1]


def evaluate_requests(spark, d):
    return _eval(spark, d)[2]


def eval_summary(spark, d):
    return ev.eval_summary(_eval(spark, d)[2])


def failure_report(spark, d):
    run, results, verdicts = _eval(spark, d)
    return ev.failure_report(verdicts, results, run.validated)


def search_answers(spark, d):
    """Search results for every request, without writing any table."""
    return search_results(_run(spark, d))
