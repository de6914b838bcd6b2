"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns those that it
keeps, with the same columns; the last one returns the place of every piece in the
packed sequences. Every stage's result is written as Parquet under
``spark.checkpoint.dir`` and read again, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskmill.llm import decontaminate, exact_dedup, near_dedup, packing, quality, reports
from taskmill.session import fresh_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.deduplicate(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group linked by a similarity of 0.8 or more."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece in sequences of 2048 tokens."""
    return packing.pack(docs, reports.tokenizer_path(reports.BYTE_TOKENIZER), reports.BYTE_END, capacity=2048)


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_equal_texts),
    ("near copies", drop_similar_texts),
    ("benchmark passages", drop_benchmark_texts),
    ("packing", pack_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        target = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
