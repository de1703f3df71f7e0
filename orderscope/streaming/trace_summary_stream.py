"""Hourly trace summary maintained over the trace log read as a stream.

The exact percentiles need every row of an hour, and rows may arrive however
late, so an hour is complete only when the input is. Each micro-batch stores its
rows in a raw table (per batch id, so replays overwrite themselves). Once the
caller says that the input is complete and all of it has been read, every hour
is summarized and written, once. Until then a stopped stream goes on from its
checkpoint.

Where the input never ends, `live_trace_summary` gives each hour as soon as no
more of its rows are expected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderscope.operators.traces import hourly_summary
from orderscope.schemas import TRACE_LOG


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if any(x in str(exc) for x in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def trace_summary_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1, complete: bool = True
) -> DataFrame | None:
    """Read what has arrived since the last run; with ``complete``, also close all
    hours and return their summary. Hours that are written already stay as they
    are, so calling again after a stop neither repeats nor loses any."""
    raw_path, summary_path = os.path.join(out_dir, "raw"), os.path.join(out_dir, "summary")
    stream = spark.readStream.schema(TRACE_LOG).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: _write(batch, raw_path, batch_id))
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if not complete:
        return None
    if _read_or_none(spark, summary_path) is None:
        raw = _read_or_none(spark, raw_path)
        rows = spark.createDataFrame([], TRACE_LOG) if raw is None else raw.drop("batch_id")
        hourly_summary(rows).write.mode("append").parquet(summary_path)
    return spark.read.parquet(summary_path)


def live_trace_summary(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, wait: str = "2 hours", files_per_batch: int = 1000, every: str | None = "1 minute"
) -> StreamingQuery:
    """Start a stream that appends each hour's summary to ``out_dir`` once a trace
    has arrived that is ``wait`` younger than the hour's end.

    Only open hours are kept, each as counts of its distinct latencies, so the
    state does not grow with the length of the stream. Percentiles are exact over
    the rows in time; rows of an hour that is already out are left out, and so are
    rows without a time. A restart goes on from the checkpoint and repeats no hour.
    With ``every`` null the stream reads what there is and stops.
    """
    stream = spark.readStream.schema(TRACE_LOG).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    timed = stream.withColumn("at", F.col("created_at").cast("timestamp")).withWatermark("at", wait)
    hours = hourly_summary(timed, F.window("at", "1 hour"))
    summary = hours.withColumn("hour_bucket", F.col("hour_bucket.start").cast("timestamp_ntz"))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return summary.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).trigger(**trigger).format("parquet").start(out_dir)
