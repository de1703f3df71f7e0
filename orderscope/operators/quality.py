"""Declared data tests as aggregations: unique, not null, accepted values,
references, per-table health and source freshness."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.schemas import ORDER_STATUSES, SOURCE_KEYS

# Columns the sources declare NOT NULL.
NOT_NULL_COLUMNS = {
    "customer_dim": ["customer_account_id", "customer_name"],
    "facility_dim": ["facility_id", "customer_account_id", "facility_name"],
    "product_dim": ["product_id", "product_name"],
    "contact_dim": ["contact_id"],
    "order_fact": [
        "order_id", "customer_account_id", "facility_id", "order_created_ts", "status",
        "status_last_updated_ts",
    ],
    "order_item_fact": ["order_item_id", "order_id"],
}

# Declared foreign keys: (child table, child column, parent table, parent key).
REFERENCES = [
    ("facility_dim", "customer_account_id", "customer_dim", "customer_account_id"),
    ("contact_dim", "customer_account_id", "customer_dim", "customer_account_id"),
    ("order_fact", "customer_account_id", "customer_dim", "customer_account_id"),
    ("contact_dim", "facility_id", "facility_dim", "facility_id"),
    ("order_fact", "facility_id", "facility_dim", "facility_id"),
    ("order_fact", "contact_id", "contact_dim", "contact_id"),
    ("order_item_fact", "order_id", "order_fact", "order_id"),
    ("order_item_fact", "product_id", "product_dim", "product_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring in more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique(tables: dict[str, DataFrame], keys: dict[str, str] = SOURCE_KEYS) -> DataFrame:
    return _union(
        [
            duplicate_values(tables[t], c).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences"
            )
            for t, c in keys.items()
        ]
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column with its null row count, from a single pass over ``df``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select(F.expr(f"stack({len(columns)}, {stack}) as (column_name, null_rows)"))


def check_not_null(tables: dict[str, DataFrame], columns: dict[str, list[str]] = NOT_NULL_COLUMNS) -> DataFrame:
    return _union(
        [
            null_counts(tables[t], cols).select(
                F.lit(t).alias("table_name"),
                "column_name",
                F.col("null_rows").cast("bigint").alias("null_rows"),
                (F.col("null_rows") == 0).alias("passed"),
            )
            for t, cols in columns.items()
        ]
    )


def check_accepted_values(df: DataFrame, column: str = "status", values: list[str] = ORDER_STATUSES) -> DataFrame:
    """Non-null values outside the accepted list, compared exactly, with row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(F.col(column).alias(column))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null value matches no parent key (anti join on distinct keys)."""
    keys = parent.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    values = child.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull())
    return values.join(keys, values["_v"] == keys["_k"], "left_anti")


def check_references(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    frames = []
    for child, col, parent, key in references:
        o = orphans(tables[child], col, tables[parent], key)
        frames.append(
            o.agg(
                F.count(F.lit(1)).alias("orphan_rows"),
                F.count_distinct("_v").alias("orphan_values"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphan_rows",
                "orphan_values",
            )
        )
    return _union(frames)


def _suspects(table: str, tests: list[tuple[str, str]], df: DataFrame, accepted: list[str]) -> DataFrame:
    """The values that each test has to look at, from a single scan of the table."""
    found = []
    for test, column in tests:
        c = F.col(column)
        if test == "unique":
            suspect = c.isNotNull()
        elif test == "not_null":
            suspect = c.isNull()
        elif test == "accepted_values":
            suspect = c.isNotNull() & ~c.isin(accepted)
        else:
            raise ValueError(f"unknown test {test}")
        pair = F.struct(F.lit(test).alias("test_name"), F.lit(column).alias("column_name"), c.cast("string").alias("value"))
        found.append(F.when(suspect, pair))
    return df.select(F.explode(F.array_compact(F.array(*found))).alias("t")).select(F.lit(table).alias("table_name"), "t.*")


def model_health(test_specs: list[tuple[str, str, str, DataFrame]], accepted: list[str] = ORDER_STATUSES) -> DataFrame:
    """One pass/fail row per test and a status per table.

    ``test_specs`` holds ``(table_name, test_name, column, frame)`` with
    test_name one of unique, not_null, accepted_values; a table has one frame.
    Failures are repeated values, null rows and distinct values outside
    ``accepted``.

    Each table is scanned once for all its tests. The values of all tables and
    tests are counted in one shuffle, after counting within the tasks, so a
    value that many rows share is no hot spot.
    """
    frames = {table: frame for table, _, _, frame in test_specs}
    tests = {table: [(test, column) for of, test, column, _ in test_specs if of == table] for table in frames}
    key = ["table_name", "test_name", "column_name"]
    values = _union([_suspects(table, tests[table], frame, accepted) for table, frame in frames.items()])
    failures = (
        values.groupBy(*key, "value").agg(F.count("*").alias("n"))
        .groupBy(*key).agg(
            F.sum(F.when(F.col("test_name") == "not_null", F.col("n")).when((F.col("test_name") != "unique") | (F.col("n") > 1), 1).otherwise(0)).alias("failures")
        )
    )
    spark = values.sparkSession
    declared = spark.createDataFrame([spec[:3] for spec in test_specs], "table_name string, test_name string, column_name string")
    return (
        declared.join(failures, key, "left").withColumn("failures", F.coalesce("failures", F.lit(0)).cast("bigint"))
        .withColumn("passed", F.col("failures") == 0)
        .withColumn("table_status", F.when(F.bool_and("passed").over(Window.partitionBy("table_name")), "pass").otherwise("fail"))
    )


def source_freshness(
    tables: dict[str, DataFrame],
    as_of: dt.datetime,
    warn_after_hours: float,
    error_after_hours: float,
) -> DataFrame:
    """Latest load time per table, its age in hours at ``as_of`` and a status."""
    frames = [
        df.agg(F.max("created_at").alias("latest_load")).select(
            F.lit(name).alias("table_name"), "latest_load"
        )
        for name, df in tables.items()
    ]
    age = (
        F.unix_micros(F.lit(as_of).cast("timestamp_ntz").cast("timestamp"))
        - F.unix_micros(F.col("latest_load").cast("timestamp"))
    ) / F.lit(3600.0 * 1e6)
    return _union(frames).select(
        "table_name",
        "latest_load",
        age.cast("double").alias("age_hours"),
        F.when(F.col("latest_load").isNull(), "error")
        .when(age > error_after_hours, "error")
        .when(age > warn_after_hours, "warn")
        .otherwise("pass")
        .alias("status"),
    )
