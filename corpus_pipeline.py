"""From raw documents to packed training rows.

Low-quality documents go, one document of each group of near copies stays,
documents with benchmark passages go, the sources are mixed to their target
weights, and the result is tokenized and packed. Each stage reads what the one
before it wrote to the cluster's shared folder.

Every stage but the last returns the columns of `documents`; other columns are
not carried along. Null and empty texts are judged like any other text, and an
empty table passes through as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm import decontaminate, quality_crf, simhash, source_mix, token_packs
from orderscope.llm.shared import stored, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model takes for good ones."""
    docs = docs.select(COLUMNS)
    model = quality_crf.fit_quality(docs, table(spark, sf_dir, "labels"))
    return quality_crf.score_quality(docs, model).filter(F.col("score") >= quality_crf.GOOD_FROM).select(COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id. Rows are
    told apart by a number of their own, so ids may be null or repeat."""
    rows = stored(docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id()), "corpus-rows")
    groups = simhash.near_duplicates(rows, key="row").withColumnRenamed("row", "of")
    first = (
        rows.select("row", "doc_id").join(groups, F.col("row") == F.col("of")).groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    )
    return rows.join(first, "row", "left_semi").select(COLUMNS)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontaminate.find_benchmark(docs.select(COLUMNS), table(spark, sf_dir, "benchmark"))
    return found.filter(F.size("hit_spans") == 0).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source gives its target share of words."""
    return source_mix.repeat_documents(docs.select(COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token rows of fixed length."""
    return token_packs.pack_tokens(docs, token_packs.default_ranks())


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_copies),
    ("mix", mix_sources),
    ("tokens", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
