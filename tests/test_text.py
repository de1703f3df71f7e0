from orderscope.functions import text as X


FOLDED = {
    "Clínica_A": "clinica_a", "St. Mary's Hosp": "st mary s hosp", "  Hôpital  Lunru ": "hopital lunru", "Zoé Ka": "zoe ka",
    "ﬁne ½ Ⅻ": "fine 12 xii", "𝐀bc\x1cdef": "abc def", "İstanbul": "istanbul", "a\xa0b": "a b", "": "", "ß straße": "strae",
    "Ǆ": "dz", "x\x0by": "x y", "ﬁ\nx": "fi x", "a ﬁ 𝐀b": "a fi ab", "ﬁ\r\n😀 z": "fi z",
}


def test_folded_names(spark):
    rows = spark.createDataFrame([(s,) for s in FOLDED], "s string").select("s", X.normalize_folded("s").alias("f")).collect()
    assert {r.s: r.f for r in rows} == FOLDED


def test_plain_and_folded_disagree_on_accents(spark):
    r = spark.createDataFrame([("Clínica_A",)], "s string").select(
        X.normalize_folded("s").alias("f"), X.normalize_text("s").alias("p")
    ).first()
    assert (r.f, r.p) == ("clinica_a", "cl nica a")


def test_tokens_and_expansion(spark):
    r = spark.createDataFrame([("St. Mary's Hosp",), ("St. Ka Med Ctr",), (None,)], "s string").select(
        X.tokenize("s").alias("t"), X.expand_tokens(X.tokenize("s")).alias("e")
    ).collect()
    assert r[0].e == ["st", "saint", "mary", "hosp", "hospital"]
    assert r[1].t == ["st", "ka", "med", "ctr"]
    assert r[1].e == ["st", "saint", "ka", "med", "medical", "medicine", "ctr", "center", "centre"]
    assert r[2].t == [] and r[2].e == []


def test_facility_alias_rules(spark):
    rows = spark.createDataFrame(
        [("St. Mary Hospital",), ("Mayo Clinic - Reno",), ("Ka Med Ctr",), ("St. Ka Hospital",)], "s string"
    ).select(X.facility_alias("s").alias("a")).collect()
    assert [r.a for r in rows] == ["Saint Mary Hosp", "Mayo Clinic - Reno Inc.", "Ka Med Ctr Inc.", "Saint Ka Hosp"]


def test_stop_words_keep_order_and_repeats(spark):
    r = spark.createDataFrame([(["find", "ka", "ka", "orders", "lunru"],)], "a array<string>").select(
        X.drop_stop_words("a").alias("k")
    ).first()
    assert r.k == ["ka", "ka", "lunru"]


def test_search_blob_keeps_seven_separators(spark):
    r = spark.createDataFrame([("SO-1", None, "ka health", "st ka hospital", "Saint Ka Hosp", "Velton", "NY", "01234")],
                              "a string, b string, c string, d string, e string, f string, g string, h string").select(
        X.search_blob("a", "b", "c", "d", "e", "f", "g", "h").alias("blob")).first()
    assert r.blob == "so-1  ka health st ka hospital saint ka hosp velton ny 01234"
