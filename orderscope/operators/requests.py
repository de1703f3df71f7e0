"""Search requests as a table: dedupe, validate, route, normalize, summarize."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.text import drop_stop_words, expand_tokens, tokenize

# Phrases counted to route free text (substring matches, each counted once).
METRIC_PHRASES = [
    "how many", "count", "total", "average", "avg ", "trend", "breakdown", "by status",
    "by region", "by month", "by year", "by quarter", "by week", "revenue", "fulfillment rate",
    "top ", "sum ", "percentage", "units ordered", "line items", "over time", "compare",
    "statistics", "aggregate",
]
ORDER_PHRASES = [
    "order for", "find order", "track", "where is", "status of", "shipping", "delivery for",
    "po-", "so-", "purchase order", "specific order",
]

VALID_MODES = ("structured", "free_text")
ORDER_ID_PATTERN = "^[A-Za-z0-9\\-]+$"
ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

FIELD_NAMES = [
    "order_id", "purchase_order_id", "customer_name", "facility_name", "date_start", "date_end",
    "contact_name", "status",
]


def earliest_received(search_requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest-received row stands for repeats."""
    w = Window.partitionBy("request_id").orderBy(F.col("received_at").asc())
    return (
        search_requests.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def field(name: str) -> Column:
    return F.col("fields").getField(name)


def iso_date(c: Column) -> Column:
    """A yyyy-MM-dd text as a date; anything else (null, empty, bad) gives null."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def has_text(c: Column) -> Column:
    """Non-null with at least one non-white-space character."""
    return F.coalesce(c.rlike("\\S"), F.lit(False))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Defaults (mode 'structured', top_n 5) and a validity verdict with an error text."""
    mode = F.coalesce(F.col("mode"), F.lit("structured"))
    top_n = F.coalesce(F.col("top_n"), F.lit(5))
    ds_raw, de_raw = field("date_start"), field("date_end")
    ds, de = iso_date(ds_raw), iso_date(de_raw)
    bad_mode = ~mode.isin(*VALID_MODES)
    bad_top = (top_n < 1) | (top_n > 20)
    bad_ds = ds_raw.isNotNull() & ds.isNull()
    bad_de = de_raw.isNotNull() & de.isNull()
    error = F.concat_ws(
        "; ",
        F.when(bad_mode, F.concat(F.lit("invalid mode: "), mode)),
        F.when(bad_top, F.concat(F.lit("top_n out of range 1..20: "), top_n.cast("string"))),
        F.when(bad_ds, F.concat(F.lit("invalid date_start: "), ds_raw)),
        F.when(bad_de, F.concat(F.lit("invalid date_end: "), de_raw)),
    )
    valid = ~(bad_mode | bad_top | bad_ds | bad_de)
    return requests.select(
        "request_id",
        mode.alias("mode"),
        top_n.cast("int").alias("top_n"),
        ds.alias("date_start"),
        de.alias("date_end"),
        valid.alias("valid"),
        F.when(~valid, error).alias("error"),
    )


def _phrase_hits(text: Column, phrases: list[str]) -> Column:
    arr = F.array(*[F.lit(p) for p in phrases])
    t = F.lower(text)
    return F.coalesce(F.size(F.filter(arr, lambda p: F.instr(t, p) > 0)), F.lit(0)).cast("int")


def route_column(mode: Column, free_text: Column) -> tuple[Column, Column, Column]:
    metric_hits = _phrase_hits(free_text, METRIC_PHRASES)
    order_hits = _phrase_hits(free_text, ORDER_PHRASES)
    route = F.when(
        (mode == "free_text") & has_text(free_text) & (metric_hits > order_hits), "metric"
    ).otherwise("lookup")
    return metric_hits, order_hits, route


def route_requests(requests: DataFrame) -> DataFrame:
    """Valid requests routed to 'metric' or 'lookup' by keyword phrase counts."""
    v = validate_requests(requests).where("valid").select("request_id", F.col("mode").alias("_mode"))
    r = requests.join(v, "request_id")
    metric_hits, order_hits, route = route_column(F.col("_mode"), F.col("free_text"))
    return r.select(
        "request_id",
        metric_hits.alias("metric_hits"),
        order_hits.alias("order_hits"),
        route.alias("route"),
    )


def _trim_or_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)


def normalized_columns() -> list[Column]:
    status = F.lower(F.trim(field("status")))
    return [
        _trim_or_null(field("order_id")).alias("order_id"),
        _trim_or_null(field("purchase_order_id")).alias("purchase_order_id"),
        expand_tokens(tokenize(field("customer_name"))).alias("customer_tokens"),
        expand_tokens(tokenize(field("facility_name"))).alias("facility_tokens"),
        tokenize(field("contact_name")).alias("contact_tokens"),
        tokenize(F.col("free_text")).alias("free_text_tokens"),
        F.when(status != "", status).alias("status"),
        iso_date(field("date_start")).alias("date_start"),
        iso_date(field("date_end")).alias("date_end"),
    ]


def normalize_requests(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", *normalized_columns())


def free_text_keywords(requests: DataFrame) -> DataFrame:
    toks = tokenize(F.col("free_text"))
    return requests.select(
        "request_id",
        toks.alias("tokens"),
        drop_stop_words(F.slice(toks, 1, 8)).alias("keywords"),
    )


def search_path(order_id: Column, purchase_order_id: Column) -> Column:
    """'exact' for a well-formed order id, else 'po' for a PO, else 'fuzzy'."""
    return (
        F.when(F.coalesce(order_id.rlike(ORDER_ID_PATTERN), F.lit(False)), "exact")
        .when(purchase_order_id.isNotNull(), "po")
        .otherwise("fuzzy")
    )


def lookup_requests(requests: DataFrame) -> DataFrame:
    """Valid lookup requests, normalized, with their validated top_n and search path.

    ``requests`` must already hold one row per request_id.
    """
    v = validate_requests(requests).select("request_id", "mode", "top_n", "valid")
    mh, oh, route = route_column(F.col("v_mode"), F.col("free_text"))
    joined = requests.join(
        v.select("request_id", F.col("mode").alias("v_mode"), F.col("top_n").alias("v_top_n"), "valid"),
        "request_id",
    ).where(F.col("valid") & (route == "lookup"))
    norm = joined.select(
        "request_id", F.col("v_mode").alias("mode"), F.col("v_top_n").alias("top_n"), *normalized_columns()
    )
    return norm.withColumn("path", search_path(F.col("order_id"), F.col("purchase_order_id")))


def summarize_columns() -> tuple[Column, Column]:
    ft = F.col("free_text")
    oid, fac, cust = field("order_id"), field("facility_name"), field("customer_name")
    ds, de = field("date_start"), field("date_end")
    any_date = nonempty(ds) | nonempty(de)
    parts = F.concat_ws(
        " ",
        F.when(nonempty(oid), F.concat(F.lit("order "), oid)),
        F.when(nonempty(fac), F.concat(F.lit("facility "), fac)),
        F.when(nonempty(cust), F.concat(F.lit("customer "), cust)),
        F.when(
            any_date,
            F.concat(
                F.lit("dates "),
                F.when(nonempty(ds), ds).otherwise(F.lit("None")),
                F.lit(" to "),
                F.when(nonempty(de), de).otherwise(F.lit("None")),
            ),
        ),
    )
    query_text = F.when(nonempty(ft), ft).when(parts != "", parts).otherwise(F.lit("order lookup"))
    mode = F.coalesce(F.col("mode"), F.lit("structured"))
    top_n = F.coalesce(F.col("top_n"), F.lit(5))
    summary = F.concat(
        F.lit("mode="),
        mode,
        F.lit(" top_n="),
        top_n.cast("string"),
        F.when(nonempty(fac), F.concat(F.lit(" facility="), F.substring(fac, 1, 20))).otherwise(F.lit("")),
    )
    return query_text, summary


def summarize_request(requests: DataFrame) -> DataFrame:
    q, s = summarize_columns()
    return requests.select("request_id", q.alias("query_text"), s.alias("trace_summary"))


def fingerprint_column() -> Column:
    """SHA-256 of the request content as JSON with explicit nulls (run-independent)."""
    content = F.struct(
        F.col("mode"),
        F.col("free_text"),
        F.col("top_n"),
        *[field(n).alias(n) for n in FIELD_NAMES],
    )
    return F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256)


def request_fingerprints(requests: DataFrame) -> DataFrame:
    fp = fingerprint_column()
    return requests.select(
        "request_id", fp.alias("fingerprint"), F.substring(fp, 1, 16).alias("short_fingerprint")
    )
