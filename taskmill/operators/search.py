"""Full-text search over tasks, ranked by BM25."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskmill.operators.keys import shuffle_partitions
from taskmill.operators.similarity import words_of
from taskmill.session import saved

K1, B = 1.2, 0.75
SUMS_PER_TASK = 1_000_000


def parts_for(sums: int, tasks: DataFrame) -> int:
    """Partitions that leave each at most about ``SUMS_PER_TASK`` of the sums, and no fewer than other shuffles have."""
    return max(shuffle_partitions(tasks), math.ceil(sums / SUMS_PER_TASK))


def search_tasks(tasks: DataFrame, searches: DataFrame, best: int = 10) -> DataFrame:
    """``search, id, pos, score``: the ``best`` tasks for every distinct text in the column ``search``.

    A task's words are those of its title and content. Searches with the same words are answered
    once. Only words that are searched for are kept of each task, and every task that holds
    one is scored; all but a partition's best rows of a search are dropped before the last shuffle.
    Tasks are dealt out by id, so that a task's score for a search is summed where the task is, over as
    many partitions as the number of sums asks for.
    """
    asked = searches.where("search IS NOT NULL").select("search").distinct().select(
        "search", F.array_sort(F.array_distinct(words_of(F.col("search")))).alias("words")).checkpoint()
    # A number stands for the words of a search; saved, it stays the same.
    numbered = saved(asked.select("words").distinct().withColumn("number", F.monotonically_increasing_id()), "searches")
    wanted = saved(numbered.select("number", F.explode("words").alias("word")), "search-words")
    texts = F.concat(words_of(F.coalesce("title", F.lit(""))), words_of(F.coalesce("content", F.lit(""))))
    held = tasks.select("id", texts.alias("held")).select("id", "held", F.size("held").alias("length")).checkpoint()
    n_tasks, mean = held.agg(F.count(F.lit(1)), F.avg("length")).first()
    # Dealt out by id before they are taken apart, the words of a task are counted without another shuffle.
    whole = held.repartition(parts_for(int(n_tasks * (mean or 0)), tasks), "id")
    counts = whole.select("id", "length", F.explode("held").alias("word")).join(wanted.select("word").distinct(), "word", "left_semi").groupBy(
        "word", "id", "length").agg(F.count(F.lit(1)).alias("f")).checkpoint()
    held_by = saved(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    sums = held_by.join(wanted, "word").agg(F.sum("n")).first()[0] or 0
    rarity = held_by.select("word", F.log(1 + (n_tasks - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("idf"))
    weight = F.col("idf") * (K1 + 1) * F.col("f") / (F.col("f") + K1 * (1 - B + B * F.col("length") / (mean or 1.0)))
    weighed = counts.join(rarity, "word").select("word", "id", weight.alias("w"))
    dealt = weighed.repartition(parts_for(sums, tasks), "id")
    scores = dealt.join(wanted, "word").groupBy("number", "id").agg(F.round(F.sum("w"), 6).alias("score"))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    top = scores.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= best)
    return asked.join(top.join(numbered, "number"), "words").select("search", "id", "pos", "score")
