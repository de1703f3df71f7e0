"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "orderscope") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. Only a local session without one gets a private folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    private = tempfile.mkdtemp(prefix="orderscope-ckpt-", dir="/tmp")
    sc.setCheckpointDir(private)
    return sc.getCheckpointDir() or private


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint location for a job's tables."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that is used several times to the shared folder and read it
    back: it is computed once, plans stay small, and lost executors cost nothing."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_for_joins(df: DataFrame, name: str) -> DataFrame:
    """A stored table whose joins shuffle both sides. Spark knows only the size of its
    compressed files, and would build hash tables of the far larger rows, or of all
    parts that their texts are split into, in the memory of the driver."""
    return stored(df, name).hint("merge")


def read_existing(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A stored table, or None before anything was written to it."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers (once per
    session): Arrow-batched helpers are pickled by reference to their module."""
    conf_key = "orderscope.package.shipped"
    if spark.conf.get(conf_key, "false") == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="orderscope-pkg-", dir="/tmp")
    archive = shutil.make_archive(os.path.join(out_dir, "orderscope"), "zip", os.path.dirname(package_dir), "orderscope")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(conf_key, "true")
