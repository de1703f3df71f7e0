"""Typed scans of the raw tables, conformed appends and JSON-lines inputs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.schemas import RAW_SCHEMAS

SOURCE_TABLES = [
    "customer_dim", "facility_dim", "product_dim", "contact_dim", "order_fact", "order_item_fact",
]

# Declared column defaults of the source tables (null cells take these values).
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "facility_dim": {"country": "US"},
    "order_fact": {"priority_flag": False, "currency": "USD"},
    "order_item_fact": {"quantity": 1},
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (never inferred)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_sources(spark: SparkSession, base_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {n: read_source(spark, base_dir, n) for n in names}


def conform(df: DataFrame, table: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Cast to the declared types and fill declared defaults, the load time included."""
    schema = RAW_SCHEMAS[table]
    defaults = COLUMN_DEFAULTS.get(table, {})
    load_lit = F.lit(load_ts).cast("timestamp_ntz") if load_ts else F.localtimestamp()
    cols: list[Column] = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in defaults:
            c = F.coalesce(c, F.lit(defaults[field.name]).cast(field.dataType))
        elif field.name == "created_at":
            c = F.coalesce(c, load_lit)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def defaults_filled(df: DataFrame, table: str) -> Column:
    """Aggregate: number of null cells a conform() of this table replaces."""
    names = list(COLUMN_DEFAULTS.get(table, {})) + ["created_at"]
    return sum((F.count_if(F.col(n).isNull()) for n in names), F.lit(0)).cast("bigint")


def load_table(df: DataFrame, target: str, columns: list[str] | None = None, fmt: str = "parquet") -> None:
    """Append the named columns to a table folder (a load is never a merge)."""
    out = df.select(*columns) if columns else df
    out.write.mode("append").format(fmt).save(target)


def read_jsonl(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read line-delimited JSON with a declared schema; blank lines are skipped."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
