"""Counting operators: totals, status, priority, dates, topics, users, subscriptions.

Every count is a partial plus final hash aggregate, so hot keys (a topic on a
tenth of all links, one bot owning a tenth of all tasks) are combined map-side
before the shuffle. "Zero-filled" counts aggregate the fact table first and only
then left-join the (much smaller) aggregate to the dimension, instead of joining
first and multiplying rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskmill.functions.dates import ntz_literal, task_day
from taskmill.operators.query import is_done, is_incomplete


def total_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.agg(F.count(F.lit(1)).alias("n"))


def status_counts(tasks: DataFrame) -> DataFrame:
    """Count by exact status text; NULL is its own group."""
    return tasks.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def priority_counts(tasks: DataFrame) -> DataFrame:
    """Count by priority, labelled by its decimal text or ``None``, in numeric order."""
    return (
        tasks.groupBy("priority")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("priority").asc_nulls_first())
        .select(F.coalesce(F.col("priority").cast("string"), F.lit("None")).alias("priority_level"), "count")
    )


def _latest_days(tasks: DataFrame, column: str, keep: int) -> DataFrame:
    return (
        tasks.where(F.col(column).isNotNull())
        .groupBy(task_day(column).alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("date").desc_nulls_last())
        .limit(keep)
    )


def created_counts(tasks: DataFrame, keep: int = 10) -> DataFrame:
    """Counts per creation day for the ``keep`` latest days; invalid text is a NULL day, ranked last."""
    return _latest_days(tasks, "created_at", keep)


def completed_counts(tasks: DataFrame, keep: int = 10) -> DataFrame:
    """As ``created_counts`` on ``completed_at``, whatever the status."""
    return _latest_days(tasks, "completed_at", keep)


def due_counts(tasks: DataFrame) -> DataFrame:
    """Counts per raw due text, ascending as text."""
    return (
        tasks.where(F.col("due_date").isNotNull())
        .groupBy("due_date")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("due_date")
    )


def overdue_condition(today_text: str):
    return F.col("due_date").isNotNull() & is_incomplete() & (F.col("due_date") < F.lit(today_text))


def overdue_count(tasks: DataFrame, today_text: str) -> DataFrame:
    """Open tasks whose due text sorts before today's ``YYYY-MM-DD``."""
    return tasks.agg(F.count_if(overdue_condition(today_text)).alias("n"))


def _link_counts(task_topics: DataFrame) -> DataFrame:
    return task_topics.groupBy("topic_id").agg(F.count(F.lit(1)).alias("n"))


def topic_counts(topics: DataFrame, task_topics: DataFrame) -> DataFrame:
    """Links per topic name; names without links have 0; links to missing topics are not counted."""
    per_id = _link_counts(task_topics)
    return (
        topics.select("id", "topic")
        .join(per_id, topics["id"] == per_id["topic_id"], "left")
        .groupBy("topic")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("count"))
    )


def tasks_per_topic(topics: DataFrame, task_topics: DataFrame) -> DataFrame:
    """``topic_counts`` ranked: most links first, then name (NULL first)."""
    from taskmill.operators.keys import rank_rows

    counted = topic_counts(topics, task_topics).withColumnRenamed("count", "task_count")
    return rank_rows(counted, [F.col("task_count").desc(), F.col("topic").asc_nulls_first()], "pos")


def _per_name(users: DataFrame, facts: DataFrame, fact_key: str, out: str) -> DataFrame:
    per_id = facts.where(F.col(fact_key).isNotNull()).groupBy(fact_key).agg(F.count(F.lit(1)).alias("n"))
    return (
        users.select("id", "user")
        .join(per_id, users["id"] == per_id[fact_key], "left")
        .groupBy("user")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias(out))
    )


def user_task_counts(users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Tasks per user name (duplicate names pooled); users without tasks have 0."""
    return _per_name(users, tasks, "user_id", "count")


def subscription_counts(users: DataFrame, user_topics: DataFrame) -> DataFrame:
    """Subscriptions per user name; users without any have 0."""
    return _per_name(users, user_topics, "user_id", "subscription_count")


def topic_summary(topics: DataFrame, task_topics: DataFrame, user_topics: DataFrame) -> DataFrame:
    """Per topic row: distinct linked tasks and distinct subscribers, counted separately.

    Each bridge is aggregated on its own before the joins, so tasks are never
    multiplied by subscribers.
    """
    tasks_n = task_topics.groupBy("topic_id").agg(F.count_distinct("task_id").alias("task_count"))
    subs_n = user_topics.groupBy("topic_id").agg(F.count_distinct("user_id").alias("subscriber_count"))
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
        .orderBy("topic", "id")
    )


def user_summary(users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every users row with its task count, ranked by most tasks, oldest, then id."""
    from taskmill.operators.keys import rank_rows

    per_id = tasks.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    joined = users.join(per_id, users["id"] == per_id["user_id"], "left").select(
        "id", "user", F.coalesce("n", F.lit(0)).cast("long").alias("tasks"), "created_at", "created_by"
    )
    return rank_rows(joined, [F.col("tasks").desc(), F.col("created_at").asc_nulls_first(), F.col("id")], "pos")


def duplicate_users(users: DataFrame) -> DataFrame:
    """Names held by two or more users rows (exact comparison)."""
    return users.groupBy("user").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def owner_workload(tasks: DataFrame, users: DataFrame, today_text: str) -> DataFrame:
    """Per owner id (NULL = unassigned): open, done and overdue counts, with the owner's name if it exists."""
    per_owner = tasks.groupBy("user_id").agg(
        F.count_if(is_incomplete()).alias("open"),
        F.count_if(is_done()).alias("done"),
        F.count_if(overdue_condition(today_text)).alias("overdue"),
    )
    names = users.select("id", "user")
    return per_owner.join(names, per_owner["user_id"] == names["id"], "left").select(
        "user_id", "user", "open", "done", "overdue"
    )


def stale_open_tasks(tasks: DataFrame, users: DataFrame, cutoff) -> DataFrame:
    """Per owner id (NULL = unassigned): open tasks last updated before ``cutoff``.

    Returns ``user_id, user, stale, oldest_update`` for owners with at least
    one such task; the count is a partial aggregate, so a bot owning a large
    share of the tasks is combined map-side.
    """
    stale = tasks.where(is_incomplete() & (F.col("updated_at") < ntz_literal(cutoff)))
    per_owner = stale.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("stale"), F.min("updated_at").alias("oldest_update")
    )
    names = users.select("id", "user")
    return per_owner.join(names, per_owner["user_id"] == names["id"], "left").select(
        "user_id", "user", "stale", "oldest_update"
    )


def due_soon(tasks: DataFrame, today_text: str, horizon_text: str) -> DataFrame:
    """Open tasks whose due text falls in ``[today, horizon]`` (both ``YYYY-MM-DD``), by due day.

    The comparison is on the stored text cut to its day, so ``2026-06-20`` and
    ``2026-06-20 09:00:00`` are the same day; text that is not a date is left out.
    """
    day = task_day("due_date")
    window = is_incomplete() & day.isNotNull() & (day >= F.to_date(F.lit(today_text))) & (
        day <= F.to_date(F.lit(horizon_text))
    )
    return (
        tasks.where(window)
        .groupBy(day.alias("due_day"))
        .agg(F.count(F.lit(1)).alias("open_tasks"), F.count_distinct("user_id").alias("owners"))
        .orderBy("due_day")
    )


def topic_status_counts(tasks: DataFrame, task_topics: DataFrame, topics: DataFrame) -> DataFrame:
    """Distinct existing tasks per (topic name, exact status); dangling links ignored."""
    named = topics.select(F.col("id").alias("topic_id"), "topic")
    links = task_topics.join(named, "topic_id").select("task_id", "topic").distinct()
    return (
        links.join(tasks.select(F.col("id").alias("task_id"), "status"), "task_id")
        .groupBy("topic", "status")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def file_task_counts(tasks: DataFrame, files: DataFrame) -> DataFrame:
    """Files ranked by their task count, with open tasks alongside."""
    from taskmill.operators.keys import rank_rows

    per_file = (
        tasks.where(F.col("file_id").isNotNull())
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("tasks"), F.count_if(is_incomplete()).alias("open"))
    )
    joined = per_file.join(files.select(F.col("id").alias("file_id"), "path"), "file_id")
    return rank_rows(
        joined.select("file_id", "path", "tasks", "open"),
        [F.col("tasks").desc(), F.col("path").asc_nulls_first(), F.col("file_id")],
        "pos",
    )


def project_report(projects: DataFrame, project_tasks: DataFrame, tasks: DataFrame, today_text: str) -> DataFrame:
    """Per project id: its existing tasks, the open, done and overdue ones, their owners, and ids of missing tasks."""
    known = tasks.select(F.col("id").alias("task_id"), "status", "due_date", "user_id", F.lit(True).alias("_known"))
    exists = F.col("_known").isNotNull()
    per = project_tasks.select("project_id", "task_id").distinct().join(known, "task_id", "left").groupBy("project_id").agg(
        F.count_if(exists).alias("tasks"), F.count_if(is_incomplete()).alias("open"), F.count_if(is_done()).alias("done"),
        F.count_if(overdue_condition(today_text)).alias("overdue"),
        F.count_distinct(F.when(is_incomplete(), F.col("user_id"))).alias("owners"), F.count_if(~exists).alias("missing_tasks"))
    named = projects.select(F.col("id").alias("project_id"), "project").join(per, "project_id", "full")
    return named.select("project_id", "project", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in per.columns[1:]])


def subscription_digest(
    user_topics: DataFrame, users: DataFrame, topics: DataFrame, task_topics: DataFrame, tasks: DataFrame, as_of: _dt.datetime, days: int = 7
) -> DataFrame:
    """Per subscription: the topic's open, overdue and (in the last ``days``) changed tasks.

    Tasks are counted once per topic, before they meet its subscribers.
    """
    changed = (F.col("updated_at") > ntz_literal(as_of - _dt.timedelta(days=days))) & (F.col("updated_at") <= ntz_literal(as_of))
    flags = {"open": is_incomplete(), "overdue": overdue_condition(as_of.strftime("%Y-%m-%d")), "changed": changed}
    flagged = tasks.select(F.col("id").alias("task_id"), *[F.coalesce(v, F.lit(False)).alias(c) for c, v in flags.items()])
    per = task_topics.distinct().join(flagged, "task_id").groupBy("topic_id").agg(*[F.count_if(c).alias(c) for c in flags])
    named = topics.select(F.col("id").alias("topic_id"), "topic").join(per, "topic_id", "left")
    return user_topics.select("user_id", "topic_id").join(users.select(F.col("id").alias("user_id"), "user"), "user_id").join(
        named, "topic_id").select("user_id", "user", "topic_id", "topic", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in flags])
