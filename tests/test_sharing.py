"""Sharing out unassigned tasks: everyone gets only what they follow, and nobody is clearly busier than need be."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from taskmill import schema
from taskmill.operators.sharing import share_out, share_out_tasks
from taskmill.session import DEFAULT_RUN
from taskmill.sources.tables import Workspace


def _workspace(spark, tasks, task_topics, user_topics, users) -> Workspace:
    """A workspace of made-up rows; ``tasks`` are (id, user_id, status)."""
    full = [(i, u, None, None, None, None, f"task {i}", None, s, None, None, None, None) for i, u, s in tasks]
    return Workspace(spark, tables={
        "tasks": spark.createDataFrame(full, schema.TASKS),
        "task_topics": spark.createDataFrame(task_topics, schema.TASK_TOPICS),
        "user_topics": spark.createDataFrame([(u, t, None) for u, t in user_topics], schema.USER_TOPICS),
        "users": spark.createDataFrame([(u, "same name", None, None) for u in users], schema.USERS),
    })


def check_shares(ws: Workspace, shares: list) -> None:
    """Plain check of who got what against all who might have got it."""
    tasks = {(r.id, r.user_id) for r in ws["tasks"].collect() if r.status not in (None, "DONE")}
    users = {r.id for r in ws["users"].collect()}
    fans, topics = defaultdict(set), defaultdict(set)
    for r in ws["user_topics"].collect():
        if r.user_id in users:
            fans[r.topic_id].add(r.user_id)
    for r in ws["task_topics"].collect():
        topics[r.task_id].add(r.topic_id)
    may_get = {i: set().union(*(fans[t] for t in topics[i])) for i, owner in tasks if owner is None}
    got = {r.id: r.user_id for r in shares}
    assert len(got) == len(shares)
    assert set(got) == {i for i, people in may_get.items() if people}
    load = Counter(owner for _, owner in tasks if owner is not None) + Counter(got.values())
    for i, owner in got.items():
        assert owner in may_get[i]
        assert 10 * load[owner] <= 11 * min(load[v] for v in may_get[i]) + 20


def test_hot_topic_chain_and_busy_owner(spark):
    # Topic 1 holds most tasks; topics 2 to 5 pass work along a chain of people; user 9 owns much already.
    rng = random.Random(5)
    tasks = [(i, None, "TODO") for i in range(300)] + [(1000 + i, 9, "TODO") for i in range(40)]
    links = [(i, 1 if i < 200 else rng.randint(2, 5)) for i in range(300)] + [(i, rng.randint(1, 5)) for i in range(0, 300, 7)]
    follows = [(1, 1), (2, 1), (2, 2), (3, 2), (3, 3), (4, 3), (4, 4), (5, 4), (5, 5), (6, 5), (9, 1)]
    ws = _workspace(spark, tasks, sorted(set(links)), follows, [1, 2, 3, 4, 5, 6, 9])
    check_shares(ws, share_out(ws["tasks"], ws["task_topics"], ws["user_topics"], ws["users"]).collect())


def test_who_is_left_out_and_what_changes(spark):
    tasks = [(1, None, "TODO"), (2, None, "DONE"), (3, None, None), (4, 77, "TODO"), (5, None, "TODO"), (6, None, "TODO")]
    ws = _workspace(spark, tasks, [(1, 1), (2, 1), (3, 1), (4, 1), (5, 2)], [(1, 1), (1, 1), (8, 2)], [1, 2])
    done = share_out_tasks(ws, DEFAULT_RUN)
    after = {r.id: (r.user_id, r.updated_at) for r in done.workspace["tasks"].collect()}
    assert after == {1: (1, DEFAULT_RUN.as_of), 2: (None, None), 3: (None, None), 4: (77, None), 5: (None, None), 6: (None, None)}
    assert {r.id for r in done.lists["unclaimed"].collect()} == {5, 6}  # user 8 is not in users


def test_empty_tables_share_nothing(spark):
    ws = _workspace(spark, [], [], [], [])
    assert share_out(ws["tasks"], ws["task_topics"], ws["user_topics"], ws["users"]).collect() == []
    with pytest.raises(ValueError, match="slack"):
        share_out(ws["tasks"], ws["task_topics"], ws["user_topics"], ws["users"], slack=0)


def test_owned_and_done_tasks_are_not_shuffled(spark):
    """Only open tasks without an owner meet the shares; the texts of all others stay where they are."""
    tasks = [(1, None, "TODO"), (2, 5, "TODO"), (3, None, "DONE"), (4, None, None)]
    ws = _workspace(spark, tasks, [(1, 1)], [(1, 1)], [1])
    after = share_out_tasks(ws, DEFAULT_RUN).workspace["tasks"]
    plan = after._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union" and sorted("Join" in plan.children().apply(i).toString() for i in range(2)) == [False, True]
    assert {r.id: r.user_id for r in after.collect()} == {1: 1, 2: 5, 3: None, 4: None}
