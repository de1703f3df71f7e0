import numpy as np
import pytest

from orderscope.llm.shard_table import document_shards, place_rows, slot_table


def test_slots_are_even_and_mostly_stay_when_a_shard_goes():
    names = [f"s{i}" for i in range(20)]
    before, after = slot_table(names, 5003), slot_table(names[:-1], 5003)
    counts = np.bincount(before)
    assert counts.sum() == 5003 and counts.max() - counts.min() <= 1
    stayed = before != 19
    assert (before[stayed] == after[stayed]).mean() > 0.85


def test_bad_tables_are_refused():
    for names, slots in ((["a", "a"], 7), ([], 7), (["a"], 8), (["a", "b", "c"], 2)):
        with pytest.raises(ValueError):
            slot_table(names, slots)


def test_rows_with_equal_keys_share_a_shard_and_null_keys_spread(spark):
    df = spark.createDataFrame([(i % 50, str(i), 0) for i in range(200)] + [(None, str(i), 0) for i in range(200)], "k long, text string, shard int")
    rows = place_rows(df, ["k"], 16, 251).collect()
    assert len(rows) == 400 and all(0 <= r.shard < 16 for r in rows)
    assert len({(r.k, r.shard) for r in rows if r.k is not None}) == 50
    assert len({r.shard for r in rows if r.k is None}) > 8
    assert place_rows(df.limit(0), ["k"]).collect() == []


def test_documents_keep_their_columns_and_spread_without_ids(spark, tmp_path):
    texts = [f"text {i}" for i in range(100)]
    spark.createDataFrame([(None, t) for t in texts], "doc_id string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_shards(spark, str(tmp_path)).collect()
    assert sorted(r.text for r in rows) == sorted(texts) and len({r.shard for r in rows}) > 50
