"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept. Its result is written as Parquet under
the shared checkpoint folder and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.llm import packing, pii, quality, repeats, simhash
from logscope.llm.grams import trusted_ids
from logscope.llm.texts import CARRIED, NO_ID, carry, uncarry
from logscope.session import scratch_path
from logscope.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    trusted = trusted_ids(spark.read.parquet(table_path(sf_dir, "labels")))
    return uncarry(quality.judge(carry(docs), trusted).where("kept"), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` come last. Rows that share one are told apart by their texts, and rows with
    equal texts as well are copies, of which any one stays.
    """
    key = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("place"), F.xxhash64("text").alias("mark"))
    found = simhash.near_duplicates(docs.select("doc_id", "text", key.alias(CARRIED)))
    first = found.groupBy("root").agg(F.min(CARRIED).alias("key")).select("key")
    rows = docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    alike = Window.partitionBy("key").orderBy(F.xxhash64("row"))
    return rows.join(first, "key", "left_semi").withColumn("copy", F.row_number().over(alike)).where("copy = 1").select("row.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds."""
    return uncarry(repeats.remove_repeats(carry(docs), join_all=False), docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return uncarry(pii.find_personal_data(carry(docs), pii.train_tagger(docs)), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("personal data", personal_data),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the packed pieces with their ids."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
