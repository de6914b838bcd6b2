"""Comparing two snapshots of the tasks, and finding topics that share tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskmill.operators.keys import rank_rows
from taskmill.schema import TASK_COLUMNS

COMPARED = [c for c in TASK_COLUMNS if c not in ("id", "updated_at")]
# A task with more topics than this is split into blocks of about this many.
BLOCK_TOPICS = 64


def task_changes(tasks: DataFrame, before: DataFrame) -> DataFrame:
    """``id, change, field, old_value, new_value``: tasks added, removed and, field by field, edited.

    Both snapshots meet in one join; ``updated_at`` is not compared.
    """
    old = before.select(*[F.col(c).alias(f"_old_{c}") for c in TASK_COLUMNS if c != "updated_at"])
    both = tasks.join(old, tasks["id"] == old["_old_id"], "full")

    def row(change: str, field: str, old_value: Column, new_value: Column) -> Column:
        return F.struct(F.coalesce("id", "_old_id").alias("id"), F.lit(change).alias("change"), F.lit(field).alias("field"),
                        old_value.cast("string").alias("old_value"), new_value.cast("string").alias("new_value"))

    none = F.lit(None)
    edited = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), row("edited", c, F.col(f"_old_{c}"), F.col(c))) for c in COMPARED]))
    rows = (F.when(F.col("_old_id").isNull(), F.array(row("added", "id", none, F.col("id"))))
            .when(F.col("id").isNull(), F.array(row("removed", "id", F.col("_old_id"), none))).otherwise(edited))
    return both.select(F.inline(rows))


def file_churn(tasks: DataFrame, before: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose number of tasks changed, ranked by how much; equal changes share a place.

    Both snapshots are counted in one aggregate. Ranks with shared places come from distinct
    ranks: the first rank of each size of change is the place of all files with that change.
    """
    marked = tasks.select("file_id", F.lit(1).alias("now")).unionByName(before.select("file_id", F.lit(0).alias("now")))
    counts = marked.where("file_id IS NOT NULL").groupBy("file_id").agg(
        F.count_if(F.col("now") == 0).alias("count_before"), F.count_if(F.col("now") == 1).alias("count_after"))
    changed = counts.withColumn("change", F.col("count_after") - F.col("count_before")).where("change <> 0").withColumn("_size", F.abs("change"))
    ranked = rank_rows(changed, [F.desc("_size"), "file_id"], "_rank")
    places = ranked.groupBy("_size").agg(F.min("_rank").alias("pos"))
    paths = files.select(F.col("id").alias("file_id"), "path")
    return ranked.join(places, "_size").join(paths, "file_id", "left").select(
        "file_id", "path", "count_before", "count_after", "change", "pos")


def topic_cooccurrence(task_topics: DataFrame, topics: DataFrame) -> DataFrame:
    """``topic_a, topic_b, name_a, name_b, shared_tasks`` of all topics that share a task.

    Topics are gathered by task, never by topic, so a topic on a third of all links is spread like any other.
    Pairs are counted before the shuffle. A task with very many topics is cut into blocks, and
    each pair of its blocks is one row that any task can take.
    """
    links = task_topics.distinct().join(topics.select(F.col("id").alias("topic_id")).distinct(), "topic_id", "left_semi")
    wide = links.groupBy("task_id").count().where(F.col("count") > BLOCK_TOPICS).select(
        "task_id", F.ceil(F.col("count") / BLOCK_TOPICS).cast("int").alias("blocks")).checkpoint()
    block = F.coalesce(F.pmod(F.xxhash64("topic_id"), F.col("blocks")), F.lit(0)).alias("block")
    sets = links.join(wide, "task_id", "left").groupBy("task_id", block).agg(F.sort_array(F.collect_list("topic_id")).alias("ids"))

    pair = lambda x, y: F.struct(F.least(x, y).alias("topic_a"), F.greatest(x, y).alias("topic_b"))
    inside = sets.select(F.explode(F.transform("ids", lambda x, i: F.struct(x.alias("x"), F.slice("ids", i + 2, F.size("ids")).alias("ys")))).alias("p"))
    inside = inside.select(F.explode(F.transform("p.ys", lambda y: pair(F.col("p.x"), y))).alias("pair"))
    split = sets.join(wide.select("task_id"), "task_id", "left_semi")
    other = split.select("task_id", F.col("block").alias("_block"), F.col("ids").alias("_ids"))
    across = split.join(other, "task_id").where("block < _block").select(F.explode("ids").alias("x"), "_ids")
    across = across.select(F.explode(F.transform("_ids", lambda y: pair(F.col("x"), y))).alias("pair"))
    counts = inside.unionByName(across).groupBy("pair").agg(F.count(F.lit(1)).alias("shared_tasks")).select("pair.*", "shared_tasks")
    name = lambda end: topics.select(F.col("id").alias(f"topic_{end}"), F.col("topic").alias(f"name_{end}"))
    return counts.join(name("a"), "topic_a").join(name("b"), "topic_b").select("topic_a", "topic_b", "name_a", "name_b", "shared_tasks")
