"""List, filter and sort operators over the tasks table.

Every filter is a predicate or a semi join, so Catalyst pushes it into the
Parquet scan or plans it as a hash or broadcast join chosen at run time by
adaptive execution from the measured size of the small side. No filter needs a
``distinct``: semi joins return each task once however many links match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskmill.functions.text import first_chars

DONE = "DONE"
LIST_COLUMNS = ["id", "title", "status", "priority", "due_date", "created_at"]


class UnknownName(ValueError):
    """A filter named a user that does not exist."""


def is_incomplete(status: Column | None = None) -> Column:
    """Status present and not exactly ``DONE`` (case- and space-sensitive)."""
    s = F.col("status") if status is None else status
    return s.isNotNull() & (s != F.lit(DONE))


def is_done(status: Column | None = None) -> Column:
    s = F.col("status") if status is None else status
    return s == F.lit(DONE)


def filter_incomplete(tasks: DataFrame) -> DataFrame:
    """Tasks not done; a NULL status is neither done nor incomplete."""
    return tasks.filter(is_incomplete())


def filter_done(tasks: DataFrame) -> DataFrame:
    return tasks.filter(is_done())


def filter_late(tasks: DataFrame, now_text: str) -> DataFrame:
    """Tasks whose raw due text sorts before ``now_text`` (``YYYY-MM-DD HH:MM:SS``).

    Done tasks and tasks due earlier the same day are included; the comparison
    is on text, as stored.
    """
    return tasks.filter(F.col("due_date") < F.lit(now_text))


def filter_priority(tasks: DataFrame, priority: int) -> DataFrame:
    return tasks.filter(F.col("priority") == F.lit(priority))


def filter_ids(tasks: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Tasks with the given ids; an ``IN`` list is pushed to the Parquet scan."""
    return tasks.filter(F.col("id").isin([int(i) for i in ids]))


def topic_task_ids(task_topics: DataFrame, topics: DataFrame, topic: str) -> DataFrame:
    """Task ids linked to any topic row named exactly ``topic``."""
    wanted = topics.filter(F.col("topic") == F.lit(topic)).select(F.col("id").alias("topic_id"))
    return task_topics.join(wanted, "topic_id", "left_semi").select("task_id")


def filter_topic(tasks: DataFrame, task_topics: DataFrame, topics: DataFrame, topic: str) -> DataFrame:
    """Tasks carrying the named topic (case-sensitive); each task once."""
    ids = topic_task_ids(task_topics, topics, topic)
    return tasks.join(ids, tasks["id"] == ids["task_id"], "left_semi")


def user_ids(users: DataFrame, user: str) -> DataFrame:
    """Ids of every users row named exactly ``user``."""
    return users.filter(F.col("user") == F.lit(user)).select(F.col("id").alias("owner_id"))


def require_user(users: DataFrame, user: str) -> None:
    """Raise ``UnknownName`` if no users row has the name (a one-row lookup)."""
    if users.filter(F.col("user") == F.lit(user)).limit(1).count() == 0:
        raise UnknownName(f"unknown user: {user!r}")


def filter_user(tasks: DataFrame, users: DataFrame, user: str, check: bool = True) -> DataFrame:
    """Tasks owned by any users row named ``user``; unassigned tasks never match."""
    if check:
        require_user(users, user)
    ids = user_ids(users, user)
    return tasks.join(ids, tasks["user_id"] == ids["owner_id"], "left_semi")


def filter_file(tasks: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Tasks whose file has exactly this path (no normalisation)."""
    ids = files.filter(F.col("path") == F.lit(path)).select(F.col("id").alias("fid"))
    return tasks.join(ids, tasks["file_id"] == ids["fid"], "left_semi")


def display_title() -> Column:
    """The stored title, or the first 50 characters of content when it is NULL."""
    return F.coalesce(F.col("title"), first_chars("content", 50))


def list_tasks(tasks: DataFrame) -> DataFrame:
    """Project tasks to the list columns with display titles."""
    return tasks.select("id", display_title().alias("title"), "status", "priority", "due_date", "created_at")


def default_order() -> list[Column]:
    """Newest creation text first (NULL last), then id."""
    return [F.col("created_at").desc_nulls_last(), F.col("id").asc()]


def priority_order() -> list[Column]:
    """Most urgent first, tasks without a priority before priority 1, then id."""
    return [F.col("priority").asc_nulls_first(), F.col("id").asc()]


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in ``order``.

    The final column of ``order`` must make it total (an id). A window without a
    partition key would run in a single task, so the rank is computed from a
    range-partitioned sort instead: see ``taskmill.operators.keys.rank_rows``.
    """
    from taskmill.operators.keys import rank_rows

    return rank_rows(df, order, name)


def sort_tasks(tasks: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """List rows with their position in ``order`` (default: newest first).

    ``order`` may use any tasks column, including ones not shown; ``title`` means
    the shown title, and ``id`` breaks ties.
    """
    shown = ["id", "title", "status", "priority", "due_date", "created_at"]
    staged = tasks.withColumn("title", display_title())
    if order:
        order = [*order, F.col("id").asc()]
    else:
        # Only the shown columns reach the checkpointed sort.
        staged, order = staged.select(*shown), default_order()
    return with_position(staged, order).select(*shown, "pos")


def query_tasks(
    tasks: DataFrame,
    users: DataFrame | None = None,
    task_topics: DataFrame | None = None,
    topics: DataFrame | None = None,
    *,
    user: str | None = None,
    topic: str | None = None,
    incomplete: bool = False,
    done: bool = False,
    late_before: str | None = None,
    priority: int | None = None,
    path: str | None = None,
    files: DataFrame | None = None,
    ids: Sequence[int] | None = None,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Combine any of the filters (AND), then sort and project with positions.

    Asking for incomplete and done together gives no rows, as both apply.
    """
    out = tasks
    if user is not None:
        out = filter_user(out, users, user)
    if topic is not None:
        out = filter_topic(out, task_topics, topics, topic)
    if incomplete:
        out = filter_incomplete(out)
    if done:
        out = filter_done(out)
    if late_before is not None:
        out = filter_late(out, late_before)
    if priority is not None:
        out = filter_priority(out, priority)
    if path is not None:
        out = filter_file(out, files, path)
    if ids is not None:
        out = filter_ids(out, ids)
    return sort_tasks(out, order)


def user_subscriptions(users: DataFrame, user_topics: DataFrame, topics: DataFrame, user: str) -> DataFrame:
    """One user's subscriptions to existing topics: ``topic_id, topic, subscribed_at``."""
    ids = user_ids(users, user)
    subs = user_topics.join(ids, user_topics["user_id"] == ids["owner_id"], "left_semi")
    named = topics.select(F.col("id").alias("topic_id"), "topic")
    return subs.join(named, "topic_id").select("topic_id", "topic", "subscribed_at")


def task_topic_lists(task_topics: DataFrame, topics: DataFrame) -> DataFrame:
    """Each task's linked topic names, one per link, sorted by code point (a NULL name first).

    Links to missing topics are dropped by the inner join. The aggregation is
    keyed by task, so a hot topic does not concentrate work in one task; names
    are wrapped in a struct so that a NULL name still counts as an entry.
    """
    named = topics.select(F.col("id").alias("topic_id"), "topic")
    return (
        task_topics.join(named, "topic_id")
        .groupBy("task_id")
        .agg(F.sort_array(F.collect_list(F.struct("topic"))).alias("_t"))
        .select("task_id", F.col("_t.topic").alias("topics"))
    )


def idle_users(users: DataFrame, tasks: DataFrame, caller: str) -> DataFrame:
    """Users other than the caller whose id owns no task of any status."""
    owners = tasks.select(F.col("user_id").alias("owner_id")).where(F.col("owner_id").isNotNull()).distinct()
    return (
        users.filter(~F.col("user").eqNullSafe(F.lit(caller)))
        .join(owners, users["id"] == owners["owner_id"], "left_anti")
        .select("id", "user")
    )


def orphan_topics(topics: DataFrame, task_topics: DataFrame, user_topics: DataFrame) -> DataFrame:
    """Topics that no link names and no subscription names, dangling links included."""
    tt = task_topics.select(F.col("topic_id").alias("tid")).distinct()
    ut = user_topics.select(F.col("topic_id").alias("tid")).distinct()
    return (
        topics.join(tt, topics["id"] == tt["tid"], "left_anti")
        .join(ut, topics["id"] == ut["tid"], "left_anti")
        .select("id", "topic")
    )
