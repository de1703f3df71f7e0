"""Reports on deliveries and on the answers of language models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.jsontext import canonical_json, is_json_object, json_block
from orderscope.operators.model_output import repair_json, unwrap_completion


def delivery_performance(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """On-time, late, overdue and pending orders per promised month and carrier; cancelled orders are left out."""
    promised, actual = F.col("promised_delivery_date"), F.col("actual_delivery_date")
    late = actual > promised
    return (
        orders.where(promised.isNotNull() & ~F.col("status").eqNullSafe("CANCELLED"))
        .groupBy(F.trunc(promised, "month").alias("month"), "carrier")
        .agg(
            F.count(F.lit(1)).alias("orders"), F.count_if(actual <= promised).alias("on_time"), F.count_if(late).alias("late"),
            F.count_if(actual.isNull() & (promised < F.lit(as_of))).alias("overdue"), F.count_if(actual.isNull() & (promised >= F.lit(as_of))).alias("pending"),
            F.avg(F.when(late, F.datediff(actual, promised))).alias("avg_days_late"),
        )
        .select("month", "carrier", "orders", "on_time", "late", "overdue", "pending", F.try_divide("on_time", F.col("on_time") + F.col("late")).alias("on_time_rate"), "avg_days_late")
    )


def model_answer_quality(responses: DataFrame) -> DataFrame:
    """Answers per day, call type and prompt version: valid as they are, valid
    after a repair of their end, or failed; and how many reranked order ids were
    not among the candidates."""
    answers = repair_json(unwrap_completion(responses.where(F.col("call_type").isin("parse", "rerank", "metric"))))
    rerank = F.col("call_type") == "rerank"
    ids = F.coalesce(F.from_json("doc", "struct<ranked_ids:array<string>>")["ranked_ids"], F.expr("cast(array() as array<string>)"))
    pool = F.coalesce("pool_ids", F.expr("cast(array() as array<string>)"))
    judged = answers.withColumn("doc", canonical_json(json_block(F.col("content")))).withColumns({
        "direct": F.coalesce(is_json_object(F.col("doc")), F.lit(False)),
        "repaired": F.col("doc").isNull() & F.col("repaired").isNotNull() & ~rerank,
    }).withColumn("invented", F.when(rerank, F.when(F.col("direct"), F.size(F.filter(ids, lambda i: ~F.array_contains(pool, i)))).otherwise(0)))
    failed = F.count_if(~F.col("direct") & ~F.col("repaired"))
    return judged.groupBy(F.to_date("created_at").alias("day"), "call_type", "prompt_version").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if("direct").alias("direct"), F.count_if("repaired").alias("repaired"), failed.alias("failed"),
        (failed / F.count(F.lit(1))).alias("failure_rate"), F.sum("invented").alias("invented_ids"),
    )
