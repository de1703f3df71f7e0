"""Rebuild the marts from the raw tables and run the declared data tests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderscope.operators import quality, staging
from orderscope.operators.marts import cluster_keys_fct, fct_orders, materialize, order_search_view
from orderscope.schemas import SOURCE_KEYS
from orderscope.sources.raw import read_sources


def mart_frames(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staging views, fct_orders and the search view as lazy DataFrames."""
    out = {name: fn(raw[src]) for name, (src, fn) in staging.STAGING_BUILDERS.items()}
    out["fct_orders"] = fct_orders(raw["order_fact"], raw["customer_dim"], raw["facility_dim"])
    out["order_search_view"] = order_search_view(out["fct_orders"])
    return out


def health_specs(raw: dict[str, DataFrame], marts: dict[str, DataFrame]) -> list:
    """The declared tests: unique and not_null keys of sources, staging and
    marts; accepted status values; not_null owner keys of fct_orders."""
    specs = []
    for table, key in SOURCE_KEYS.items():
        specs += [(table, "unique", key, raw[table]), (table, "not_null", key, raw[table])]
    for table, key in staging.STAGING_KEYS.items():
        specs += [(table, "unique", key, marts[table]), (table, "not_null", key, marts[table])]
    for table in ("fct_orders", "order_search_view"):
        specs += [(table, "unique", "order_id", marts[table]), (table, "not_null", "order_id", marts[table])]
    specs += [
        ("order_fact", "accepted_values", "status", raw["order_fact"]),
        ("stg_orders", "accepted_values", "status", marts["stg_orders"]),
        ("fct_orders", "accepted_values", "status", marts["fct_orders"]),
        ("fct_orders", "not_null", "customer_account_id", marts["fct_orders"]),
        ("fct_orders", "not_null", "facility_id", marts["fct_orders"]),
    ]
    return specs


def build_marts(spark: SparkSession, source_dir: str, target_dir: str) -> dict[str, str]:
    """Full rebuild: staging tables, fct_orders clustered by creation day and
    status, the stored search view, then the data-test results.

    Every table is overwritten, so a rerun after a stop starts clean and gives
    the same tables.  Returns the written paths.
    """
    raw = read_sources(spark, source_dir)
    marts = mart_frames(raw)
    paths = {}
    for name in staging.STAGING_BUILDERS:
        paths[name] = os.path.join(target_dir, name)
        marts[name].write.mode("overwrite").parquet(paths[name])
    paths["fct_orders"] = os.path.join(target_dir, "fct_orders")
    materialize(marts["fct_orders"], paths["fct_orders"], cluster_keys_fct())
    fct = spark.read.parquet(paths["fct_orders"])
    paths["order_search_view"] = os.path.join(target_dir, "order_search_view")
    materialize(order_search_view(fct), paths["order_search_view"], cluster_keys_fct())
    stored = {name: spark.read.parquet(p) for name, p in paths.items()}
    paths["model_health"] = os.path.join(target_dir, "model_health")
    quality.model_health(health_specs(raw, stored)).write.mode("overwrite").parquet(paths["model_health"])
    return paths
