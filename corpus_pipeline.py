"""Pipeline from raw documents to training tokens.

Stages run in the order of ``STAGES``; each gets what the stage before it kept and its result is
written and read again, so a lost executor costs one stage's work at most.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import byte_pairs, decontamination, line_dedup, near_duplicates, quality
from barlake.session import fresh_work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; null and empty texts are judged as empty ones."""
    scored = quality.score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), score_col="__score")
    return scored.where(F.col("__score") >= quality.KEEP_SCORE).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that came earlier in the corpus; ``n_chars``, if there, follows the text."""
    cut = line_dedup.drop_repeated_lines(docs.withColumnRenamed("gone", "__gone"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("gone").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))
    return cut.drop("gone").withColumnRenamed("__gone", "gone").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates.

    Documents without an id come last, and of rows that repeat an id and its text one stays.
    """
    work = fresh_work_dir(spark, "groups")
    near_duplicates.near_duplicates(docs).groupBy("group_key", "doc", "text_key").agg(F.count(F.lit(1)).alias("n")).write.parquet(work)
    rows = spark.read.parquet(work)
    place = F.struct(F.col("doc").isNull(), "doc", "text_key")
    first = rows.groupBy("group_key").agg(F.min(place).alias("first"))
    kept = _without(docs, rows.join(first, "group_key").where(~place.eqNullSafe(F.col("first"))))
    repeated = rows.where("n > 1")
    if repeated.isEmpty():
        return kept
    once = _matching(kept, repeated, "left_semi").withColumn("__text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "__text_key"])
    return _without(kept, repeated).unionByName(once.drop("__text_key"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return _without(docs, decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("n_hit > 0"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    ranks = byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode_documents(docs, ranks)
    return encoded.select(F.col("doc").alias("doc_id"), "n_tokens", F.array_remove(F.split("ids", ","), "").cast("array<int>").alias("ids"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose id and text are in ``rejected.doc`` and ``rejected.text_key``."""
    return _matching(docs, rejected, "left_anti")


def _matching(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``docs`` with ``rows`` on id, null included, and text."""
    work = fresh_work_dir(docs.sparkSession, "rows")
    rows.select(F.col("doc").alias("__doc"), F.col("text_key").alias("__text_key")).distinct().write.parquet(work)
    keys = docs.sparkSession.read.parquet(work)
    if keys.count() <= near_duplicates.BROADCAST_ROWS:
        keys = F.broadcast(keys)
    return docs.join(keys, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__text_key")), how)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        work = f"{fresh_work_dir(spark, 'pipeline')}/{i}"
        stage(spark, docs, sf_dir).write.parquet(work)
        docs = spark.read.parquet(work)
    return docs
