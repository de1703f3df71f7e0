import pytest

from orderscope.operators.quality import model_health


def test_health_counts_failures_per_test_and_marks_tables(spark):
    orders = spark.createDataFrame(
        [("a", "SHIPPED"), ("a", "LOST"), ("a", "LOST"), ("b", "shipped"), ("b", None), (None, "CREATED"), (None, "CREATED"), ("c", "CREATED")], "id string, status string"
    )
    items = spark.createDataFrame([(1, "x"), (2, "x")], "id long, `value` string")
    empty = items.limit(0)
    specs = [
        ("orders", "unique", "id", orders), ("orders", "not_null", "id", orders), ("orders", "accepted_values", "status", orders),
        ("items", "unique", "id", items), ("items", "not_null", "value", items), ("none", "unique", "id", empty), ("none", "not_null", "id", empty),
    ]
    health = model_health(specs)
    assert {tuple(r) for r in health.collect()} == {
        ("orders", "unique", "id", 2, False, "fail"), ("orders", "not_null", "id", 2, False, "fail"), ("orders", "accepted_values", "status", 2, False, "fail"),
        ("items", "unique", "id", 0, True, "pass"), ("items", "not_null", "value", 0, True, "pass"),
        ("none", "unique", "id", 0, True, "pass"), ("none", "not_null", "id", 0, True, "pass"),
    }
    with pytest.raises(ValueError):
        model_health([("orders", "sorted", "id", orders)])


def test_health_scans_each_table_once(spark, tmp_path):
    spark.range(9).selectExpr("id", "'CREATED' status").write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    health = model_health([("t", "unique", "id", table), ("t", "not_null", "id", table), ("t", "accepted_values", "status", table)])
    assert health._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
