"""Declared schemas of the raw tables and request inputs.

Reads always pass these schemas so that a file with drifted types fails loudly
instead of being inferred differently.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_DIM = _struct(
    ("customer_account_id", S), ("customer_name", S), ("customer_name_norm", S),
    ("account_type", S), ("territory", S), ("sales_region", S), ("created_at", TS),
)

FACILITY_DIM = _struct(
    ("facility_id", S), ("customer_account_id", S), ("facility_name", S),
    ("facility_name_norm", S), ("facility_name_alt", S), ("address_line1", S),
    ("city", S), ("state", S), ("zip", S), ("country", S), ("created_at", TS),
)

PRODUCT_DIM = _struct(
    ("product_id", S), ("product_name", S), ("product_family", S), ("product_line", S),
    ("unit_cost_usd", T.DecimalType(12, 2)), ("created_at", TS),
)

CONTACT_DIM = _struct(
    ("contact_id", S), ("customer_account_id", S), ("facility_id", S), ("contact_name", S),
    ("contact_name_norm", S), ("contact_role", S), ("email", S), ("created_at", TS),
)

ORDER_FACT = _struct(
    ("order_id", S), ("purchase_order_id", S), ("customer_account_id", S), ("facility_id", S),
    ("contact_id", S), ("order_created_ts", TS), ("requested_ship_date", D),
    ("promised_delivery_date", D), ("actual_ship_ts", TS), ("actual_delivery_date", D),
    ("status", S), ("status_last_updated_ts", TS), ("priority_flag", T.BooleanType()),
    ("carrier", S), ("tracking_number", S), ("sales_region", S),
    ("total_amount_usd", T.DecimalType(14, 2)), ("currency", S), ("created_at", TS),
)

ORDER_ITEM_FACT = _struct(
    ("order_item_id", S), ("order_id", S), ("product_id", S), ("quantity", T.LongType()),
    ("unit_price_usd", T.DecimalType(12, 2)), ("line_total_usd", T.DecimalType(14, 2)),
    ("created_at", TS),
)

TRACE_LOG = _struct(
    ("trace_id", S), ("created_at", TS), ("mode", S), ("normalized_request_summary", S),
    ("parse_prompt_version", S), ("rerank_prompt_version", S), ("candidate_sql_hash", S),
    ("fetch_sql_hash", S), ("snowflake_qid_candidate", S), ("snowflake_qid_fetch", S),
    ("candidate_count", T.LongType()), ("chosen_order_ids", T.ArrayType(S)),
    ("sql_candidate_ms", T.DoubleType()), ("cortex_rerank_ms", T.DoubleType()),
    ("sql_fetch_top_ms", T.DoubleType()), ("total_ms", T.DoubleType()), ("error", S),
)

REQUEST_FIELDS = _struct(
    ("order_id", S), ("purchase_order_id", S), ("customer_name", S), ("facility_name", S),
    ("date_start", S), ("date_end", S), ("contact_name", S), ("status", S),
)

SEARCH_REQUESTS = _struct(
    ("request_id", S), ("received_at", TS), ("mode", S), ("free_text", S),
    ("top_n", T.IntegerType()), ("fields", REQUEST_FIELDS),
)

CHECK = _struct(
    ("type", S), ("in_top_n", T.IntegerType()), ("order_id", S), ("value", S),
    ("suffix", S), ("token", S), ("field", S), ("for_shipped_only", T.BooleanType()),
)

SEARCH_EXPECTATIONS = _struct(("request_id", S), ("checks", T.ArrayType(CHECK)))

MODEL_RESPONSES = _struct(
    ("response_id", S), ("request_id", S), ("call_type", S), ("prompt_version", S),
    ("response_text", S), ("pool_ids", T.ArrayType(S)), ("top_n", T.IntegerType()),
    ("created_at", TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customer_dim": CUSTOMER_DIM,
    "facility_dim": FACILITY_DIM,
    "product_dim": PRODUCT_DIM,
    "contact_dim": CONTACT_DIM,
    "order_fact": ORDER_FACT,
    "order_item_fact": ORDER_ITEM_FACT,
    "trace_log": TRACE_LOG,
    "search_requests": SEARCH_REQUESTS,
    "search_expectations": SEARCH_EXPECTATIONS,
    "model_responses": MODEL_RESPONSES,
}

# Primary keys of the six warehouse source tables.
SOURCE_KEYS = {
    "customer_dim": "customer_account_id",
    "facility_dim": "facility_id",
    "product_dim": "product_id",
    "contact_dim": "contact_id",
    "order_fact": "order_id",
    "order_item_fact": "order_item_id",
}

# The eight accepted order statuses.
ORDER_STATUSES = [
    "CREATED", "ALLOCATED", "PICKED", "SHIPPED", "DELIVERED", "BACKORDERED", "CANCELLED", "ON_HOLD",
]

# The 16 fields returned for one order.
STATUS_PAYLOAD = [
    "order_id", "purchase_order_id", "status", "status_last_updated_ts", "customer_name",
    "facility_name", "promised_delivery_date", "carrier", "tracking_number", "actual_ship_ts",
    "actual_delivery_date", "priority_flag", "requested_ship_date", "total_amount_usd",
    "currency", "sales_region",
]
