import math
import random

from pyspark.sql import functions as F
from orderscope.plans import jobs


def test_item_metrics_do_not_fan_out(spark, data_dir):
    out = jobs.item_metrics_by_order_status(spark, data_dir)
    lines = jobs.stg_order_items(spark, data_dir).count()
    assert out.agg(F.sum("line_item_count")).first()[0] == lines
