"""Approximate topic statistics for very large link tables.

``approx_topic_summary`` uses HyperLogLog++ (``approx_count_distinct``), a
mergeable sketch computed as partial aggregates, so each executor sends one
small sketch per topic instead of its distinct ids.

``approx_top_topics`` counts links per topic with a partial aggregate (a
topic on a tenth of all links is combined map-side) and keeps the twenty
largest with ``TakeOrderedAndProject``; only twenty rows per map task reach the
final step. The counts are exact, which satisfies any error bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the sketch's buckets: 14 keeps small counts exact and large ones within 1%.
SKETCH_LOG2 = 14


def _distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LOG2))


def approx_topic_summary(topics: DataFrame, task_topics: DataFrame, user_topics: DataFrame) -> DataFrame:
    """Per topic row: approximate distinct tasks and subscribers (exactly 0 when there are none)."""
    tasks_n = task_topics.groupBy("topic_id").agg(_distinct("task_id").alias("task_count"))
    subs_n = user_topics.groupBy("topic_id").agg(_distinct("user_id").alias("subscriber_count"))
    return (
        topics.select("id", "topic")
        .join(tasks_n, topics["id"] == tasks_n["topic_id"], "left")
        .drop("topic_id")
        .join(subs_n, topics["id"] == subs_n["topic_id"], "left")
        .select(
            "id",
            "topic",
            F.coalesce("task_count", F.lit(0)).cast("long").alias("task_count"),
            F.coalesce("subscriber_count", F.lit(0)).cast("long").alias("subscriber_count"),
        )
    )


def approx_top_topics(task_topics: DataFrame, topics: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` topic ids with the most links: ``topic_id, topic, links`` (name NULL if the topic is missing)."""
    top = (
        task_topics.groupBy("topic_id")
        .agg(F.count(F.lit(1)).alias("links"))
        .orderBy(F.col("links").desc(), F.col("topic_id"))
        .limit(k)
    )
    names = topics.select(F.col("id").alias("topic_id"), "topic")
    return top.join(names, "topic_id", "left").select("topic_id", "topic", "links")
