"""Status histories rebuilt from the change log, and the reports that follow from them.

A task's status requests are its events. Late time stamps never turn time back: an event
happens at the largest time asked for so far. Events that leave the status as it is are skipped,
and the others start a new period.

One task may be named by a large part of all requests, so nothing here runs over a
task's events in a single Spark task: they are range-partitioned by (id, seq), each part is
evaluated by itself, and a small table with one row per part and id hands the largest time and
the last status on to the next part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskmill.functions.dates import task_day
from taskmill.functions.text import is_blank
from taskmill.operators import changes as ch
from taskmill.operators.keys import rank_within_groups, sorted_parts, spread
from taskmill.operators.query import is_incomplete


def status_events(tasks: DataFrame, change_requests: DataFrame) -> DataFrame:
    """``id, seq, at, status``: every accepted request for a status, for each task it matches."""
    single = ch.requests_for(change_requests, "status", "done").where((F.col("op") == "done") | ~is_blank("status"))
    single = single.where(F.col("task_id").isNotNull()).select(
        F.col("task_id").alias("id"), "seq", F.col("requested_at").alias("at"),
        F.when(F.col("op") == "done", F.lit("DONE")).otherwise(F.col("status")).alias("status"))
    updates = ch.requests_for(change_requests, "update").where(F.col("status").isNotNull())
    event = [F.col("_tid").alias("id"), "seq", F.col("requested_at").alias("at"), "status"]
    by_id = single.unionByName(ch.select_tasks(updates.where("task_id IS NOT NULL"), tasks).select(*event))
    # Only these may name a task that does not exist; a title is found in the tasks.
    known = spread(tasks.select("id"), "id").join(by_id.select("id").distinct(), "id")
    by_title = ch.select_tasks(updates.where("task_id IS NULL"), tasks.where("id IS NOT NULL")).select(*event)
    return by_id.join(known, "id", "left_semi").unionByName(by_title)


def status_history(tasks: DataFrame, change_requests: DataFrame) -> DataFrame:
    """``id, period, status, valid_from, valid_to``: each task's periods of unchanged status.

    Period 1 has the status stored in ``tasks`` and no start; the last period has no end.
    """
    events = status_events(tasks, change_requests).checkpoint()
    named = events.select("id").distinct().withColumn("named", F.lit(True))
    # A semi or anti join would be moved below the spread and undo it.
    stored = spread(tasks.select("id", "status"), "id").join(named, "id", "left")
    never = F.lit(None).cast("timestamp_ntz")
    quiet = stored.where("named IS NULL").select("id", F.lit(1).alias("period"), "status", never.alias("valid_from"),
                                                         never.alias("valid_to"))
    # The stored status comes before all events.
    first = stored.where("named").select("id", F.lit(None).cast("long").alias("seq"), never.alias("at"), "status")
    order = [F.asc_nulls_first("seq")]
    rows = spread(sorted_parts(first.unionByName(events), ["id", *order]), "_part", "id")

    inside = Window.partitionBy("_part", "id").orderBy("_mono")
    parts = rows.groupBy("_part", "id").agg(F.max("at").alias("latest"), F.max_by(F.struct("status"), "_mono").alias("last"))
    earlier = Window.partitionBy("id").orderBy("_part")
    parts = spread(parts, "id").select("_part", "id", F.max("latest").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("latest"),
                         F.lag("last").over(earlier).alias("last"))
    local = rows.select("*", F.max("at").over(inside).alias("so_far"), F.lag(F.struct("status")).over(inside).alias("before"))
    known = local.join(parts, ["_part", "id"]).select(
        "id", "seq", "status", F.greatest("so_far", "latest").alias("valid_from"), F.coalesce("before", "last").alias("before"))
    starts = known.where(F.col("before").isNull() | ~F.col("status").eqNullSafe(F.col("before.status")))
    periods = spread(rank_within_groups(starts.select("id", "seq", "status", "valid_from"), "id", order, "period").select(
        "id", F.col("period").cast("int").alias("period"), "status", "valid_from"), "id", "period")
    ends = periods.select("id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return quiet.unionByName(periods.join(ends, ["id", "period"], "left"))


def backlog_history(tasks: DataFrame, change_requests: DataFrame, history: DataFrame) -> DataFrame:
    """``day, created, finished, reopened, open`` for every day that the change log spans.

    ``history`` is the result of ``status_history``. Only tasks with a valid creation date count.
    """
    dated = tasks.select("id", task_day("created_at").alias("born")).where("born IS NOT NULL")
    began = F.to_date("valid_from").alias("began")
    periods = history.join(spread(dated, "id"), "id").select("status", "born", began, F.to_date("valid_to").alias("ended"))
    one, none = F.lit(1), F.lit(0)

    def moves(rows: DataFrame, day, **counts) -> DataFrame:
        return rows.select(day.alias("day"), *[counts.get(c, none).alias(c) for c in ("created", "finished", "reopened", "open")])

    # A period is a task's latest one from the day it begins to the day before the next begins.
    opened = F.greatest("born", "began")  # skips NULLs
    waiting = periods.where(is_incomplete()).where(F.col("ended").isNull() | (opened < F.col("ended")))
    done = periods.where("status = 'DONE'")
    changes = (
        moves(dated, F.col("born"), created=one)
        .unionByName(moves(done.where("began IS NOT NULL"), F.col("began"), finished=one))
        .unionByName(moves(done.where("ended IS NOT NULL"), F.col("ended"), reopened=one))
        .unionByName(moves(waiting, opened, open=one))
        .unionByName(moves(waiting.where("ended IS NOT NULL"), F.col("ended"), open=F.lit(-1)))
    )
    span = change_requests.agg(F.to_date(F.min("requested_at")).alias("a"), F.to_date(F.max("requested_at")).alias("b"))
    days = span.where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("day"))
    daily = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("created", "finished", "reopened", "open")])
    # From here on there is one row a day, so one task can keep the running sum.
    summed = daily.join(days.select("day", F.lit(True).alias("asked")), "day", "full").withColumn(
        "open", F.sum("open").over(Window.orderBy("day")))
    return summed.where("asked").select("day", *[F.coalesce(c, none).cast("long").alias(c) for c in ("created", "finished", "reopened", "open")])


def completion_times(tasks: DataFrame, task_topics: DataFrame, topics: DataFrame, history: DataFrame) -> DataFrame:
    """``topic_id, topic, finished, median_days, p90_days`` from creation until a task is first done."""
    dated = tasks.select("id", task_day("created_at").alias("born")).where("born IS NOT NULL")
    done = history.where("status = 'DONE' AND valid_from IS NOT NULL").groupBy("id").agg(F.to_date(F.min("valid_from")).alias("done"))
    days = dated.join(done, "id").select(F.col("id").alias("task_id"), F.datediff("done", "born").alias("days")).where("days >= 0")
    # The aggregate keeps a count per distinct number of days, so a hot topic is summed before the shuffle.
    share = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY days)").cast("int")
    per_topic = task_topics.distinct().join(days, "task_id").groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("finished"), share(0.5).alias("median_days"), share(0.9).alias("p90_days"))
    return topics.select(F.col("id").alias("topic_id"), "topic").join(per_topic, "topic_id")
