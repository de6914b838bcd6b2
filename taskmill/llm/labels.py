"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, whose labels are never used for fitting."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of the documents that are not held out."""
    return labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).distinct()


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text, label`` of at most ``per_class`` labelled documents of each class, chosen by a hash of the id.

    Held-out documents take no part. The chosen ids are few and bounded, so they
    are broadcast and the texts are read without a shuffle.
    """
    known = known_labels(labels, label)
    mixed = F.xxhash64(F.col("doc_id"), F.lit("sample"))
    chosen = reduce(DataFrame.union, [known.where(F.col("label") == k).orderBy(mixed, "doc_id").limit(per_class) for k in (0, 1)])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")
