from orderscope.operators.search import match_purchase_order, orders_of_purchase_orders


def test_only_orders_that_carried_an_asked_purchase_order_are_read(spark):
    lookups = spark.createDataFrame([("r1", "po", "PO-1"), ("r2", "fuzzy", "PO-3")], "request_id string, path string, purchase_order_id string")
    versions = [("A", "PO-1", 1), ("A", "PO-2", 2), ("B", "PO-2", 1), ("C", "PO-3", 1), ("D", None, 1), (None, "PO-1", 1)]
    orders = spark.createDataFrame(versions, "order_id string, purchase_order_id string, version int")
    found = {tuple(r) for r in orders_of_purchase_orders(lookups, orders).collect()}
    assert found == {("A", "PO-1", 1), ("A", "PO-2", 2), (None, "PO-1", 1)}


def test_each_request_gets_the_first_orders_of_its_purchase_order(spark):
    lookups = spark.createDataFrame([("r1", "po", "PO-1"), ("r2", "po", "PO-1"), ("r3", "po", "PO-9")], "request_id string, path string, purchase_order_id string")
    orders = spark.createDataFrame([("C", "PO-1"), ("A", "PO-1"), ("B", "PO-1"), ("D", "PO-2")], "order_id string, purchase_order_id string")
    got = sorted(tuple(r) for r in match_purchase_order(lookups, orders, k=2).collect())
    assert got == [(r, rank, o, 90.0) for r in ("r1", "r2") for rank, o in ((1, "A"), (2, "B"))]
