"""Staging projections: one cleaned, typed view per raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.text import normalize_text

ORDER_COLUMNS = [
    "order_id", "purchase_order_id", "customer_account_id", "facility_id", "contact_id",
    "order_created_ts", "requested_ship_date", "promised_delivery_date", "actual_ship_ts",
    "actual_delivery_date", "status", "status_last_updated_ts", "priority_flag", "carrier",
    "tracking_number", "sales_region", "total_amount_usd", "currency", "created_at",
]


def latest_order_versions(order_fact: DataFrame) -> DataFrame:
    """One row per order_id: the version with the greatest status_last_updated_ts.

    Rows equal in (order_id, status_last_updated_ts) are identical copies, so the
    first row of each order in that order is the answer.  The rank-1 filter
    lets Spark keep only each partition's local best row per order before the
    shuffle (WindowGroupLimit), so late-loaded versions cost little.
    """
    w = Window.partitionBy("order_id").orderBy(F.col("status_last_updated_ts").desc())
    return (
        order_fact.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def is_fulfilled(status) -> F.Column:
    """SHIPPED or DELIVERED exactly (case and spaces matter); never null."""
    return F.coalesce(F.col(status).isin("SHIPPED", "DELIVERED"), F.lit(False))


def stg_orders(order_fact: DataFrame) -> DataFrame:
    """Latest version per order with defaults, fulfilment flag and days to last update."""
    latest = latest_order_versions(order_fact)
    cols = []
    for name in ORDER_COLUMNS:
        c = F.col(name)
        if name == "priority_flag":
            c = F.coalesce(c, F.lit(False))
        elif name == "currency":
            c = F.coalesce(c, F.lit("USD"))
        cols.append(c.alias(name))
    return latest.select(
        *cols,
        is_fulfilled("status").alias("is_fulfilled"),
        F.datediff(F.to_date("status_last_updated_ts"), F.to_date("order_created_ts"))
        .cast("int")
        .alias("days_to_last_update"),
    )


def stg_customers(customer_dim: DataFrame) -> DataFrame:
    return customer_dim.select(
        "customer_account_id",
        "customer_name",
        normalize_text("customer_name").alias("customer_name_norm"),
        "account_type",
        "territory",
        "sales_region",
        "created_at",
    )


def stg_facilities(facility_dim: DataFrame) -> DataFrame:
    return facility_dim.select(
        "facility_id",
        "customer_account_id",
        "facility_name",
        normalize_text("facility_name").alias("facility_name_norm"),
        "facility_name_alt",
        "address_line1",
        "city",
        "state",
        "zip",
        F.coalesce(F.col("country"), F.lit("US")).alias("country"),
        "created_at",
    )


def stg_contacts(contact_dim: DataFrame) -> DataFrame:
    return contact_dim.select(
        "contact_id",
        "customer_account_id",
        "facility_id",
        "contact_name",
        normalize_text("contact_name").alias("contact_name_norm"),
        "contact_role",
        "email",
        "created_at",
    )


def stg_products(product_dim: DataFrame) -> DataFrame:
    return product_dim.select(
        "product_id",
        "product_name",
        "product_family",
        "product_line",
        F.col("unit_cost_usd").cast("decimal(12,2)").alias("unit_cost_usd"),
        "created_at",
    )


def stg_order_items(order_item_fact: DataFrame) -> DataFrame:
    """One row per order line; repeated lines are identical, so a hash distinct
    (partially aggregated map-side) removes them."""
    return order_item_fact.distinct().select(
        "order_item_id",
        "order_id",
        "product_id",
        F.coalesce(F.col("quantity"), F.lit(1).cast("bigint")).alias("quantity"),
        "unit_price_usd",
        "line_total_usd",
        "created_at",
    )


STAGING_BUILDERS = {
    "stg_customers": ("customer_dim", stg_customers),
    "stg_facilities": ("facility_dim", stg_facilities),
    "stg_contacts": ("contact_dim", stg_contacts),
    "stg_products": ("product_dim", stg_products),
    "stg_orders": ("order_fact", stg_orders),
    "stg_order_items": ("order_item_fact", stg_order_items),
}

STAGING_KEYS = {
    "stg_customers": "customer_account_id",
    "stg_facilities": "facility_id",
    "stg_contacts": "contact_id",
    "stg_products": "product_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
}
