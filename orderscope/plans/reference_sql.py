"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can
state; tests compare the Spark jobs with these over the same tables."""

from __future__ import annotations

STAGED_PRODUCTS_SQL = """
select product_id, product_name, product_family, product_line,
       cast(unit_cost_usd as decimal(12,2)) as unit_cost_usd, created_at
from product_dim
"""

STAGED_ORDER_LINES_SQL = """
select distinct order_item_id, order_id, product_id, coalesce(quantity, 1) as quantity,
       unit_price_usd, line_total_usd, created_at
from order_item_fact
"""

ITEM_METRICS_BY_PRODUCT_SQL = """
with lines as (
  select distinct order_item_id, order_id, product_id, coalesce(quantity, 1) as quantity,
         unit_price_usd, line_total_usd, created_at
  from order_item_fact)
select product_id, count(order_item_id) as line_item_count, sum(quantity) as units_ordered,
       sum(line_total_usd) as line_item_revenue, cast(avg(unit_price_usd) as double) as avg_unit_price
from lines group by product_id
"""

UNACCEPTED_STATUSES_SQL = """
select status, count(*) as rows
from order_fact
where status is not null
  and status not in ('CREATED','ALLOCATED','PICKED','SHIPPED','DELIVERED','BACKORDERED','CANCELLED','ON_HOLD')
group by status
"""

SLOW_TRACES_SQL = """
select trace_id, created_at, mode, candidate_count, sql_candidate_ms, cortex_rerank_ms,
       sql_fetch_top_ms, total_ms, error
from trace_log where total_ms >= 5000
"""

LATEST_TRACES_SQL = """
select cast(row_number() over (order by created_at desc, trace_id) as integer) as rank, trace_id, created_at,
       mode, candidate_count, sql_candidate_ms, cortex_rerank_ms, sql_fetch_top_ms, total_ms, error
from trace_log order by created_at desc, trace_id limit 20
"""

REPEATED_KEYS_SQL = """
select 'customer_dim' as table_name, 'customer_account_id' as column_name, customer_account_id as value, count(*) as occurrences
from customer_dim where customer_account_id is not null group by 3 having count(*) > 1
union all
select 'facility_dim', 'facility_id', facility_id, count(*) from facility_dim where facility_id is not null group by 3 having count(*) > 1
union all
select 'product_dim', 'product_id', product_id, count(*) from product_dim where product_id is not null group by 3 having count(*) > 1
union all
select 'contact_dim', 'contact_id', contact_id, count(*) from contact_dim where contact_id is not null group by 3 having count(*) > 1
union all
select 'order_fact', 'order_id', order_id, count(*) from order_fact where order_id is not null group by 3 having count(*) > 1
union all
select 'order_item_fact', 'order_item_id', order_item_id, count(*) from order_item_fact where order_item_id is not null group by 3 having count(*) > 1
"""

REFERENCE_SQL: dict[str, str] = {
    "stg_products": STAGED_PRODUCTS_SQL,
    "stg_order_items": STAGED_ORDER_LINES_SQL,
    "item_metrics_by_product": ITEM_METRICS_BY_PRODUCT_SQL,
    "check_accepted_values": UNACCEPTED_STATUSES_SQL,
    "slow_requests": SLOW_TRACES_SQL,
    "recent_requests": LATEST_TRACES_SQL,
    "check_unique": REPEATED_KEYS_SQL,
}


def reference_sql_by_query() -> dict[str, str]:
    return dict(REFERENCE_SQL)
