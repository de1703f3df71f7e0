import random

from corpus_pipeline import COLUMNS, STAGES, run


def test_stages_act_on_all_documents(spark, tmp_path):
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choice("aeiklmnorst") for _ in range(rng.randint(2, 8))) for _ in range(n)) + "."
    good = {i: "\n".join(text(25) for _ in range(4)) for i in range(100)}
    junk = {i: " ".join("$$$" + w for w in text(80).split()) for i in range(100, 140)}
    test_item = text(30)
    copies = {200: good[5], 202: good[7] + "\n" + test_item}
    docs = [(i, t, "en", f"s{i % 2}", len(t), "extra") for i, t in {**good, **junk, **copies}.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i in [*good, *junk]], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, test_item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    frame, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in STAGES[:3]:
        frame = stage(spark, frame, str(tmp_path))
        assert frame.columns == COLUMNS
        left[name] = {r.doc_id for r in frame.collect()}
    assert left["quality"] == {*good, *copies}
    assert set(good) <= left["near_copies"] and 200 not in left["near_copies"]
    assert left["benchmark"] == left["near_copies"] - {202}
    packed = run(spark, str(tmp_path)).collect()
    assert {d for r in packed for d in r.doc_ids} <= set(good)
    assert all(stage(spark, frame.limit(0), str(tmp_path)).collect() == [] for _, stage in STAGES)


def test_documents_without_an_id_or_with_a_repeated_one_are_told_apart(spark):
    docs = [(None, "one two three four"), (None, "five six seven eight"), (3, "nine ten eleven"), (3, "twelve thirteen"), (2, "one two three four"), (3, "nine ten eleven")]
    frame = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long")
    kept = dict(STAGES)["near_copies"](spark, frame, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, docs[1][1]), (2, docs[0][1]), (3, docs[2][1]), (3, docs[3][1])]
