"""Giving unassigned open tasks to people who follow their topics, with an even load.

Every task starts with some follower of one of its topics. Then, round by round, tasks
move from busy people to less busy ones who also follow one of their topics, until no
task could go to anyone clearly less busy. A move is only made where the sum of all
squared loads falls, counting every other move of the round, so the rounds always end.
Only people and tasks out of balance take part in a round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskmill.functions.dates import ntz_literal
from taskmill.operators.keys import sent_if_few, shuffle_partitions, spread
from taskmill.operators.query import is_incomplete
from taskmill.operators.upkeep import Upkeep
from taskmill.schema import TASK_COLUMNS
from taskmill.session import RunSettings, checkpoint_root, saved
from taskmill.sources.tables import Workspace


def _place(rows: DataFrame, group: str, unique: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 1, in any order.

    Each group is numbered in blocks, so that a hot group is spread over many tasks.
    """
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit(name), unique), F.lit(shuffle_partitions(rows))))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(unique))
    return rows.withColumn("_k", within).join(blocks, [group, "_block"]).withColumn(
        name, F.col("_before") + F.col("_k")).drop("_block", "_k", "_before")


def _drawn(count: Column, turn: int) -> Column:
    """A place from 1 to ``count`` for each task, another one in each round."""
    return F.pmod(F.xxhash64("id", "topic_id", F.lit(turn)), count) + 1


def _seats(followers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered followers of each topic, and how many each topic has."""
    return _place(followers, "topic_id", "user_id", "place"), followers.groupBy("topic_id").agg(F.count(F.lit(1)).alias("n"))


def share_out(
    tasks: DataFrame, task_topics: DataFrame, user_topics: DataFrame, users: DataFrame, percent: int = 10, slack: int = 2
) -> DataFrame:
    """``id, user_id``: an owner for every open task without one that some user may get.

    A user may get a task if they follow one of its topics. Their load is the number of open
    tasks they own plus those given here. If u got a task that v may get as well, u's load is
    at most v's load plus ``percent`` per cent plus ``slack`` (at least 1). Equal input gives
    equal owners.
    """
    if slack < 1:
        raise ValueError("slack must be at least 1: loads are whole numbers")
    checkpoint_root(tasks.sparkSession)
    known = users.select(F.col("id").alias("user_id"))
    followers = user_topics.select("topic_id", "user_id").distinct().join(known, "user_id", "left_semi").checkpoint()
    open_tasks = tasks.where(is_incomplete()).select("id", "user_id").distinct()
    owned = open_tasks.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count(F.lit(1)).alias("owned"))
    people = followers.select("user_id").distinct().join(owned, "user_id", "left").fillna(0, "owned").checkpoint()
    options = (
        task_topics.select(F.col("task_id").alias("id"), "topic_id").distinct()
        .join(open_tasks.where("user_id IS NULL").select("id"), "id", "left_semi")
        .join(followers.select("topic_id").distinct(), "topic_id", "left_semi").checkpoint()
    )
    seats, sizes = _seats(followers)
    first = options.groupBy("id").agg(F.min_by("topic_id", F.xxhash64("id", "topic_id")).alias("topic_id"))
    shares = first.join(sizes, "topic_id").withColumn("place", _drawn(F.col("n"), 0)).join(
        seats, ["topic_id", "place"]).select("id", "user_id", F.col("topic_id").alias("_first"))
    # One row per task and topic with the task's owner of the round; one row of each task is marked to count it once.
    held = options.join(shares, "id").select("id", "topic_id", "user_id", (F.col("topic_id") == F.col("_first")).alias("once"))
    held = saved(spread(held, "id"), "share-round")

    turn = 0
    while True:
        turn += 1
        given = held.where("once").groupBy("user_id").agg(F.count(F.lit(1)).alias("given"))
        loads = sent_if_few(people.join(given, "user_id", "left").select(
            "user_id", (F.col("owned") + F.coalesce("given", F.lit(0))).alias("load")).checkpoint())
        room = followers.join(loads, "user_id")
        lowest = sent_if_few(room.groupBy("topic_id").agg(F.min("load").alias("low")).checkpoint())
        too_busy = F.col("load") * 100 > F.col("low") * (100 + percent) + 100 * slack
        unfair = (
            held.join(loads, "user_id").join(lowest, "topic_id").where(too_busy)
            .groupBy("id", "user_id", "load").agg(F.min(F.struct("low", F.xxhash64("id", "topic_id", F.lit(turn)), "topic_id")).alias("to"))
            .select("id", "user_id", "load", "to.topic_id", "to.low").checkpoint()
        )
        if unfair.isEmpty():
            return held.where("once").select("id", "user_id")
        # Whoever is at most half-way between a topic's least busy follower and its busy ones may be asked.
        limits = unfair.groupBy("topic_id").agg(((F.avg("load") + F.min("low")) / 2).alias("limit"))
        seats, sizes = _seats(room.join(limits, "topic_id").where("load <= limit").select(
            "topic_id", "user_id", F.col("load").alias("new_load")).checkpoint())
        asked = (
            unfair.join(sizes, "topic_id").withColumn("place", _drawn(F.col("n"), turn))
            .join(seats.withColumnRenamed("user_id", "new_user"), ["topic_id", "place"])
            .select("id", "user_id", "new_user", (F.col("load") - F.col("new_load")).alias("gap")).where("gap >= 2")
        )
        # Half of the gap may leave the one and half may reach the other, so neither overshoots.
        leaving = _place(asked.checkpoint(), "user_id", "id", "leaves").where("2 * leaves <= gap")
        moves = _place(leaving.checkpoint(), "new_user", "id", "arrives").where("2 * arrives <= gap").select("id", "new_user")
        moves = sent_if_few(moves.checkpoint())
        # With a checkpoint the guessed size of the joins would grow from round to round, until planning takes minutes.
        held = saved(held.join(moves, "id", "left").select(
            "id", "topic_id", F.coalesce("new_user", "user_id").alias("user_id"), "once"), "share-round")


def share_out_tasks(ws: Workspace, run: RunSettings) -> Upkeep:
    """The workspace with an owner for every open task that someone may get.

    ``shares`` lists the tasks given with their new owners, ``unclaimed`` the unassigned open
    tasks that nobody may get. Tasks that had an owner stay as they are, also if that owner
    no longer exists.
    """
    tasks = ws["tasks"]
    shares = share_out(tasks, ws["task_topics"], ws["user_topics"], ws["users"])
    owner = shares.select("id", F.col("user_id").alias("_owner"))
    # Only an open task without an owner can be given, so only those meet the shares; the others stay where they are.
    free = F.coalesce(is_incomplete(), F.lit(False)) & F.col("user_id").isNull()
    values = {"user_id": F.col("_owner"),
              "updated_at": F.when(F.col("_owner").isNotNull(), ntz_literal(run.as_of)).otherwise(F.col("updated_at"))}
    shared = tasks.where(free).join(owner, "id", "left").select(*[values.get(c, F.col(c)).alias(c) for c in TASK_COLUMNS])
    after = tasks.where(~free).select(*TASK_COLUMNS).unionByName(shared)
    unclaimed = tasks.where(free).join(shares, "id", "left_anti")
    return Upkeep(ws.replace(tasks=after), ["tasks"], {"shares": shares, "unclaimed": unclaimed.select("id", "title", "content")})
