"""Order marts: the denormalized order fact, the search views and the time spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.functions.text import search_blob
from orderscope.operators.staging import (
    latest_order_versions,
    stg_customers,
    stg_facilities,
    stg_orders,
)

FCT_COLUMNS = [
    "order_id", "purchase_order_id", "customer_account_id", "facility_id", "contact_id",
    "customer_name", "customer_name_norm", "account_type", "facility_name", "facility_name_norm",
    "facility_name_alt", "facility_city", "facility_state", "facility_zip", "order_created_ts",
    "requested_ship_date", "promised_delivery_date", "actual_ship_ts", "actual_delivery_date",
    "status", "status_last_updated_ts", "is_fulfilled", "days_to_last_update", "priority_flag",
    "carrier", "tracking_number", "sales_region", "total_amount_usd", "currency",
]

SEARCH_VIEW_COLUMNS = [
    "order_id", "purchase_order_id", "status", "status_last_updated_ts", "customer_name",
    "customer_name_norm", "facility_name", "facility_name_norm", "facility_name_alt", "city",
    "state", "zip", "order_created_ts", "requested_ship_date", "promised_delivery_date",
    "actual_ship_ts", "actual_delivery_date", "carrier", "tracking_number", "priority_flag",
    "total_amount_usd", "currency", "sales_region", "search_blob",
]

BLOB_COLUMNS = [
    "order_id", "purchase_order_id", "customer_name_norm", "facility_name_norm",
    "facility_name_alt", "city", "state", "zip",
]


def star_join(orders: DataFrame, customers: DataFrame, facilities: DataFrame) -> DataFrame:
    """Inner star join of orders to customer and facility; orphans are dropped.

    The dimensions are snapshots much smaller than the orders; Spark broadcasts
    them when their measured size is under the broadcast threshold and adaptive
    execution re-plans (or splits the busy facility's partition) otherwise.
    """
    c = customers.select(
        "customer_account_id", "customer_name", "customer_name_norm", "account_type"
    )
    f = facilities.select(
        "facility_id",
        "facility_name",
        "facility_name_norm",
        "facility_name_alt",
        F.col("city").alias("facility_city"),
        F.col("state").alias("facility_state"),
        F.col("zip").alias("facility_zip"),
    )
    return orders.join(c, "customer_account_id", "inner").join(f, "facility_id", "inner")


def fct_orders(order_fact: DataFrame, customer_dim: DataFrame, facility_dim: DataFrame) -> DataFrame:
    """The 29-column order fact built from the staging views."""
    joined = star_join(stg_orders(order_fact), stg_customers(customer_dim), stg_facilities(facility_dim))
    return joined.select(*FCT_COLUMNS)


def order_search_view(fct: DataFrame) -> DataFrame:
    """Status payload, normalized names, place fields and the lower-cased search blob."""
    renamed = (
        fct.withColumnRenamed("facility_city", "city")
        .withColumnRenamed("facility_state", "state")
        .withColumnRenamed("facility_zip", "zip")
    )
    return renamed.withColumn("search_blob", search_blob(*BLOB_COLUMNS)).select(*SEARCH_VIEW_COLUMNS)


def raw_search_view(order_fact: DataFrame, customer_dim: DataFrame, facility_dim: DataFrame) -> DataFrame:
    """The search view straight from the raw tables: stored normalized names, no defaults."""
    joined = star_join(latest_order_versions(order_fact), customer_dim, facility_dim)
    renamed = (
        joined.withColumnRenamed("facility_city", "city")
        .withColumnRenamed("facility_state", "state")
        .withColumnRenamed("facility_zip", "zip")
    )
    return renamed.withColumn("search_blob", search_blob(*BLOB_COLUMNS)).select(*SEARCH_VIEW_COLUMNS)


def time_spine(
    spark: SparkSession,
    as_of: dt.date,
    start: dt.date = dt.date(2020, 1, 1),
    end: dt.date = dt.date(2031, 1, 1),
) -> DataFrame:
    """Daily spine over [start, end), kept where as_of - 5 years <= day < as_of + 30 days."""
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start), F.date_sub(F.lit(end), 1), F.expr("interval 1 day"))
        ).alias("date_day")
    )
    lo = F.add_months(F.lit(as_of), -60)
    hi = F.date_add(F.lit(as_of), 30)
    return days.where((F.col("date_day") >= lo) & (F.col("date_day") < hi))


def materialize(df: DataFrame, target: str, cluster_by: list[str], partitions: int | None = None) -> None:
    """Overwrite a mart clustered by the given columns: range-partitioned and
    sorted so Parquet min/max statistics let readers skip row groups."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, *cluster_by)
        .sortWithinPartitions(*cluster_by)
        .write.mode("overwrite")
        .parquet(target)
    )


def cluster_keys_fct() -> list:
    """Clustering of fct_orders: creation day, then status."""
    return [F.to_date("order_created_ts"), F.col("status")]
