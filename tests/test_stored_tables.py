import datetime as dt

from orderscope.operators.reports import delivery_performance, model_answer_quality
from orderscope.streaming.trace_summary_stream import trace_summary_stream


def test_delivery_performance(spark):
    day = lambda d: d and dt.date(2025, 5, d)
    rows = [(day(p), day(a), s, c) for p, a, s, c in (
        (3, 3, "DELIVERED", "A"), (3, 7, "DELIVERED", "A"), (4, 6, "SHIPPED", "A"), (5, None, "SHIPPED", "A"), (25, None, "CREATED", "A"),
        (5, 5, "CANCELLED", "A"), (None, 5, "DELIVERED", "A"), (9, None, "CREATED", None),
    )]
    df = spark.createDataFrame(rows, "promised_delivery_date date, actual_delivery_date date, status string, carrier string")
    got = {r.carrier: tuple(r)[2:] for r in delivery_performance(df, dt.date(2025, 5, 20)).collect()}
    assert got == {"A": (5, 1, 2, 1, 1, 1 / 3, 3.0), None: (1, 0, 0, 1, 0, None, None)}


def test_model_answer_quality(spark):
    """The answers are made up for the test."""
    at = dt.datetime(2025, 5, 1)
    rows = [(at, kind, "v1", text, pool) for kind, text, pool in (
        ("rerank", '{"ranked_ids": ["a", "b", "b"]}', ["a"]), ("rerank", '{"ranked_ids": ["a"]}', None), ("rerank", '{"ranked_ids": ["a"', ["a"]),
        ("rerank", '{"ranked_ids": 3}', []), ("parse", '{"a": 1', None), ("parse", "no", None), ("parse", None, None), ("parse", '```json\n{"a": 1}\n```', None), ("other", "{}", None),
    )]
    df = spark.createDataFrame(rows, "created_at timestamp_ntz, call_type string, prompt_version string, response_text string, pool_ids array<string>")
    got = {r.call_type: tuple(r)[3:] for r in model_answer_quality(df).collect()}
    assert got == {"rerank": (4, 3, 0, 1, 0.25, 3), "parse": (4, 1, 1, 2, 0.5, None)}
