"""Row orders that outputs promise, and laws: idempotent registration, counts that add up."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from taskmill.operators import changes as ch
from taskmill.operators import keys, query
from taskmill.plans import loading, reports
from taskmill.session import DEFAULT_RUN
from taskmill.sources.tables import load_workspace

from .conftest import as_bag


def test_title_order_uses_the_shown_title_and_breaks_ties_by_id(spark):
    # Made-up tasks: 3 has no title and shows its content.
    tasks = spark.createDataFrame(
        [(2, "b", "x"), (1, "b", "y"), (3, None, "a"), (4, "c", "z")], "id long, title string, content string"
    )
    for name, kind in (("status", "string"), ("priority", "int"), ("due_date", "string"), ("created_at", "string")):
        tasks = tasks.withColumn(name, F.lit(None).cast(kind))
    rows = query.sort_tasks(tasks, [F.col("title").asc()]).orderBy("pos").collect()
    assert [(r.id, r.title) for r in rows] == [(3, "a"), (1, "b"), (2, "b"), (4, "c")]


def test_shown_orders(spark, data_dir):
    root = f"{data_dir}/odd"
    levels = [r.priority_level for r in reports.priority_counts(spark, root).collect()]
    assert levels[0] == "None" and [int(x) for x in levels[1:]] == sorted(int(x) for x in levels[1:])
    dues = [r.due_date for r in reports.due_counts(spark, root).collect()]
    assert dues == sorted(dues)
    names = [r.topic for r in reports.topic_summary(spark, root).collect() if r.topic is not None]
    assert names == sorted(names)


def test_counts_add_up(spark, data_dir):
    root = f"{data_dir}/odd"
    total = reports.total_tasks(spark, root).first().n
    assert sum(r["count"] for r in reports.status_counts(spark, root).collect()) == total
    assert sum(r["count"] for r in reports.priority_counts(spark, root).collect()) == total
    done = reports.filter_done(spark, root).count()
    open_ = reports.filter_incomplete(spark, root).count()
    ws = load_workspace(spark, root)
    assert done + open_ == ws["tasks"].where(F.col("status").isNotNull()).count()


def test_registration_and_subscription_are_idempotent(spark, data_dir):
    root = f"{data_dir}/odd"
    ws = load_workspace(spark, root)
    paths = ws["source_files"].select("path")
    once = keys.register_files(ws["files"], paths, DEFAULT_RUN.as_of, ws["tasks"])
    twice = keys.register_files(once, paths, DEFAULT_RUN.as_of, ws["tasks"])
    assert as_bag(once.collect()) == as_bag(twice.collect())

    topics_once = loading.register_topics(spark, root)
    names = ws["change_requests"].where(F.col("op").isin("tag", "subscribe")).select("topic")
    topics_twice = keys.register_topics(topics_once, names, DEFAULT_RUN.as_of, ws["task_topics"], ws["user_topics"])
    assert as_bag(topics_once.collect()) == as_bag(topics_twice.collect())

    users_once = loading.ensure_users(spark, root)
    wanted = loading.wanted_users(ws["change_requests"].where(F.col("op").isin("create", "reassign")))
    users_twice = keys.ensure_users(users_once, wanted, DEFAULT_RUN.as_of, ws["tasks"], ws["user_topics"])
    assert as_bag(users_once.collect()) == as_bag(users_twice.collect())

    first = ch.subscribe_users(ws, ws["change_requests"], DEFAULT_RUN).workspace
    second = ch.subscribe_users(first, ws["change_requests"], DEFAULT_RUN).workspace
    assert as_bag(first["user_topics"].collect()) == as_bag(second["user_topics"].collect())
