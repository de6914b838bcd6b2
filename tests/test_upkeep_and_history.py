"""Rescans, repair and clean-up against their laws; histories against a one-by-one replay; topic pairs against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from taskmill import schema
from taskmill.operators import history, review
from taskmill.session import DEFAULT_RUN
from taskmill.sources.tables import Workspace, load_workspace

from .conftest import as_bag

NOW = DEFAULT_RUN.as_of
BEFORE = dt.datetime(2026, 1, 2)


def rows_of(df) -> list:
    return as_bag(df.collect())


def workspace(spark, **rows) -> Workspace:
    tables = {name: spark.createDataFrame(rows.get(name, []), schema.ALL_TABLES[name]) for name in schema.ALL_TABLES}
    return Workspace(spark, tables=tables)


def task(id_, content="x", file_id=None, start=None, end=None, **more) -> tuple:
    row = dict.fromkeys(schema.TASK_COLUMNS) | {"id": id_, "content": content, "file_id": file_id, "line_start": start, "line_end": end,
                                                "status": "TODO", "updated_at": BEFORE} | more
    return tuple(row[c] for c in schema.TASK_COLUMNS)


def source(path: str, text: str) -> tuple:
    return path, BEFORE, len(text), text.encode()


def test_status_history_equals_a_replay(spark):
    """Random made-up logs with late stamps, equal neighbours, NULLs and one task that most requests name."""
    draw = random.Random(6)
    titles = {i: draw.choice(["a", "b", None]) for i in range(30)}
    tasks = [task(i, title=t, status=draw.choice(["TODO", "DONE", None, ""])) for i, t in titles.items()]
    log = []
    for seq in range(600):
        row = dict.fromkeys(schema.CHANGE_REQUESTS.names) | {
            "seq": seq, "requested_at": BEFORE + dt.timedelta(hours=draw.randint(0, 600)), "op": draw.choice(["status", "done", "update", "delete"]),
            "actor": "me", "task_id": draw.choice([1, 1, 1, draw.randint(0, 35), None]), "title_match": draw.choice([None, "a", "b", "c"]),
            "status": draw.choice(["TODO", "DONE", "BLOCKED", "", None])}
        log += [tuple(row.values())] * draw.choice([1, 1, 2])
    want = []
    for t in tasks:
        id_, status, time = t[0], t[schema.TASK_COLUMNS.index("status")], None
        periods = [[status, None, None]]
        for r in sorted(set(log), key=lambda r: r[0]):
            r = dict(zip(schema.CHANGE_REQUESTS.names, r))
            new = "DONE" if r["op"] == "done" else r["status"]
            mine = r["task_id"] == id_ or r["op"] == "update" and r["task_id"] is None and r["title_match"] == titles[id_] is not None
            if not mine or r["op"] == "delete" or new is None or new == "" and r["op"] == "status":
                continue
            time = max(time or r["requested_at"], r["requested_at"])
            if new != periods[-1][0]:
                periods[-1][2] = time
                periods.append([new, time, None])
        want += [(id_, k + 1, *p) for k, p in enumerate(periods)]
    ws = workspace(spark, tasks=tasks, change_requests=log)
    assert rows_of(history.status_history(ws["tasks"], ws["change_requests"])) == as_bag(want)
    assert history.status_history(ws["tasks"], ws["change_requests"].limit(0)).count() == len(tasks)
    assert history.status_history(ws["tasks"].limit(0), ws["change_requests"]).count() == 0


@pytest.mark.parametrize("block", [3, 64])
def test_topic_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(review, "BLOCK_TOPICS", block)
    draw = random.Random(8)
    links = {(draw.choice([1, draw.randint(1, 40)]), draw.choice([1, draw.randint(1, 25)])) for _ in range(500)}
    ws = workspace(spark, task_topics=[*links, *list(links)[:5]], topics=[(i, None if i == 3 else "same", BEFORE) for i in range(1, 21)])
    carried, want = defaultdict(set), Counter()
    for t, p in links:
        if p <= 20:
            carried[t].add(p)
    for topics in carried.values():
        want.update(combinations(sorted(topics), 2))
    got = review.topic_cooccurrence(ws["task_topics"], ws["topics"]).collect()
    assert {(r.topic_a, r.topic_b): r.shared_tasks for r in got} == want and len(got) == len(want)
    assert all(r.name_a == (None if r.topic_a == 3 else "same") for r in got)


def test_swapped_snapshots_swap_the_result(spark, data_dir):
    ws = load_workspace(spark, f"{data_dir}/sf0.01")
    there, back = review.task_changes(ws["tasks"], ws["tasks_before"]), review.task_changes(ws["tasks_before"], ws["tasks"])
    swap = {"added": "removed", "removed": "added", "edited": "edited"}
    assert rows_of(there) == as_bag((r.id, swap[r.change], r.field, r.new_value, r.old_value) for r in back.collect())
    churn = review.file_churn(ws["tasks"], ws["tasks_before"], ws["files"]).collect()
    swapped = review.file_churn(ws["tasks_before"], ws["tasks"], ws["files"])
    assert rows_of(swapped) == as_bag((r.file_id, r.path, r.count_after, r.count_before, -r.change, r.pos) for r in churn)
    assert len({r.pos for r in churn}) < len(churn)


def many_tasks(spark, count: int):
    """Tasks that differ only in their ids, so a shuffle packs them into very few bytes."""
    stored = spark.createDataFrame([task(0, created_at="2026-01-01")], schema.TASKS)
    return spark.range(count).withColumnRenamed("id", "_id").crossJoin(stored).withColumn("id", F.col("_id")).select(*schema.TASK_COLUMNS)


def one_request(spark):
    row = dict.fromkeys(schema.CHANGE_REQUESTS.names) | {"seq": 1, "requested_at": BEFORE, "op": "done", "task_id": 5}
    return spark.createDataFrame([tuple(row.values())], schema.CHANGE_REQUESTS)


def test_histories_of_quiet_tasks_stay_spread_over_tasks_of_spark(spark):
    periods = history.status_history(many_tasks(spark, 20_000), one_request(spark))
    assert periods.count() == 20_001
    largest = periods.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 20_000 / 4


def test_backlog_meets_the_history_spread_by_task(spark):
    tasks, log = many_tasks(spark, 100), one_request(spark)
    periods = history.status_history(tasks, log).checkpoint()
    days = history.backlog_history(tasks, log, periods)
    assert [tuple(r)[1:] for r in days.collect()] == [(0, 1, 0, 99)]
    # Partitions dealt out by number are not merged by their size in bytes.
    assert "REPARTITION_BY_NUM" in days._jdf.queryExecution().executedPlan().toString()
