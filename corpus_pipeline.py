"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, and its result is written as
Parquet under the shared checkpoint folder before the next one reads it, so a
lost executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitline.llm import decontaminate, language, packing, quality, simhash
from orbitline.session import scratch_path

#: Rejected rows up to which their keys are sent to every task instead of shuffling the texts.
MAX_BROADCAST_ROWS = 1_000_000


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row``, written once so that every later read sees the same keys.

    A ``doc_id`` can be null or stand in several rows, and does not tell rows apart.
    """
    path = scratch_path(spark, "keyed")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """``keyed`` without the rows whose ``_row`` is in ``rejected``, and without that column."""
    rejected = rejected.select("_row").distinct().checkpoint()
    if rejected.count() <= MAX_BROADCAST_ROWS:
        rejected = F.broadcast(rejected)
    return keyed.join(rejected, "_row", "left_anti").drop("_row")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text, and reject documents that hold none."""
    model = language.train_languages(docs.where(~language.held_out()))
    return (docs.withColumn("_found", language.language_of(spark, model)(F.col("text")))
            .where(F.col("_found.lang") != language.NO_LANGUAGE)
            .withColumn("lang", F.col("_found.lang")).select(docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality classifier scores under its threshold."""
    weights = quality.learn_from(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (docs.withColumn("_score", quality.quality_score(spark, weights)("text"))
            .where(F.col("_score") >= quality.THRESHOLD).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest ``doc_id``."""
    keyed = with_row_keys(spark, docs)
    groups = (simhash.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
              .select(F.col("doc_id").alias("_row"), "component_id").join(keyed.select("_row", "doc_id"), "_row").checkpoint())
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first"))
    # Compared by row, which is unique: by group, all rows of a large one would meet in one task.
    return without(keyed, groups.join(first.select("_first._row"), "_row", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold passages of the benchmark."""
    keyed = with_row_keys(spark, docs)
    leaks = decontaminate.benchmark_overlaps(keyed.select(F.col("_row").alias("doc_id"), "text"),
                                             spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(keyed, leaks.select(F.col("doc_id").alias("_row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents left and pack them into training sequences, one row per piece."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("identify_language", identify_language),
    ("keep_good_quality", keep_good_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
