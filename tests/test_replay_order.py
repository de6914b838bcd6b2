"""A replayed log ends in the same tables and rejections as applying its requests one by one."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from taskmill import schema
from taskmill.plans.replay import plan_replay, replay
from taskmill.session import RunSettings, checkpoint_root
from taskmill.sources.tables import Workspace

T0 = dt.datetime(2026, 1, 1)
RUN = RunSettings(actor="ann", as_of=dt.datetime(2026, 6, 15, 12, 0, 0))
FIELDS = [f.name for f in schema.CHANGE_REQUESTS.fields]

# The names, tasks and requests below are made up for the test.
USERS = {1: "ann", 2: "bob", 3: "cy"}
TASKS = {10: 1, 11: 2, 12: 2, 13: None, 14: 99}
TITLES = {10: "a", 11: "a", 12: "b", 13: None, 14: "b"}
TOPICS = {1: "work", 2: "home"}
SUBSCRIBED = {(1, 1), (2, 2)}
NAMES = ["ann", "bob", "cy", "dee", "eve", "fay", "gus"]


def _workspace(spark) -> Workspace:
    task = lambda i, owner: (i, owner, None, None, None, None, f"c{i}", TITLES[i], "TODO", "2026-01-01", None, None, T0)
    return Workspace(spark, None, {
        "users": spark.createDataFrame([(i, n, T0, None) for i, n in USERS.items()], schema.USERS),
        "tasks": spark.createDataFrame([task(i, o) for i, o in TASKS.items()], schema.TASKS),
        "topics": spark.createDataFrame([(i, n, T0) for i, n in TOPICS.items()], schema.TOPICS),
        "task_topics": spark.createDataFrame([], schema.TASK_TOPICS),
        "user_topics": spark.createDataFrame([(u, t, T0) for u, t in SUBSCRIBED], schema.USER_TOPICS),
        "project_tasks": spark.createDataFrame([], schema.PROJECT_TASKS),
        "files": spark.createDataFrame([], schema.FILES),
    })


def _log(spark, requests: list[dict]):
    rows = [tuple({"requested_at": T0, "actor": "ann", **r}.get(n) for n in FIELDS) for r in requests]
    return spark.createDataFrame(rows + rows[:3], schema.CHANGE_REQUESTS)  # a few repeated rows


def _one_by_one(requests: list[dict]):
    owners = {t: USERS.get(u, u) for t, u in TASKS.items()}
    titles, contents, links = dict(TITLES), {t: f"c{t}" for t in TASKS}, set()
    users, topics = set(USERS.values()), set(TOPICS.values())
    subscribed = {(USERS[u], TOPICS[t]): True for u, t in SUBSCRIBED}  # True: keeps its first time
    rejected, next_id = {}, max(TASKS) + 1
    for r in sorted(requests, key=lambda r: r["seq"]):
        op, seq, actor, user = r["op"], r["seq"], r.get("actor", "ann"), r.get("user")
        who = user or actor
        if op == "create":
            owners[next_id], titles[next_id], contents[next_id] = who, r.get("title"), r["content"]
            users.add(who)
            next_id += 1
        elif op in ("update", "delete"):
            chosen = [r["task_id"]] if r.get("task_id") else [t for t, title in titles.items() if title is not None and title == r["title_match"]]
            for t in chosen:
                if t in owners and op == "delete":
                    del owners[t], titles[t], contents[t]
                    links = {link for link in links if link[0] != t}
                elif t in owners:
                    titles[t] = r["title"] if r.get("title") is not None else titles[t]
                    contents[t] = r["content"] if r.get("content") is not None else contents[t]
        elif op == "tag":
            if r["task_id"] not in owners:
                rejected[seq] = "unknown task"
                continue
            topics.add(r["topic"])
            links.add((r["task_id"], r["topic"]))
        elif op in ("user_remove", "user_del"):
            if user not in users:
                rejected[seq] = "unknown user"
            elif op == "user_remove" and user in owners.values():
                rejected[seq] = "owns tasks"
            elif user == actor:
                rejected[seq] = "is caller"
            else:
                users.discard(user)
                # The tasks and subscriptions that stay behind belong to nobody by name.
                owners = {t: "nobody" if o == user else o for t, o in owners.items()}
                subscribed = {(("nobody", u, seq) if u == user else u, t): k for (u, t), k in subscribed.items()}
        elif op == "user_prune":
            for idle in users - set(owners.values()) - {RUN.actor}:
                users.discard(idle)
                subscribed = {(("nobody", u, seq) if u == idle else u, t): k for (u, t), k in subscribed.items()}
        elif op == "user_add":
            if user in users:
                rejected[seq] = "exists"
            users.add(user)
        elif op == "reassign":
            if r["task_id"] not in owners:
                rejected[seq] = "unknown task"
                continue
            owners[r["task_id"]] = None if r.get("unassign") else user
            if not r.get("unassign"):
                users.add(user)
        elif op == "reassign_all":
            if user not in users:
                rejected[seq] = "unknown user"
                continue
            moved = [t for t, o in owners.items() if o == user]
            for t in moved:
                owners[t] = None if r.get("unassign") else r["to_user"]
            if moved and not r.get("unassign"):
                users.add(r["to_user"])
        elif op == "subscribe":
            if who != actor and who not in users:
                rejected[seq] = "unknown user"
                continue
            users.add(actor)
            topics.add(r["topic"])
            subscribed.setdefault((who, r["topic"]), False)
        elif op == "unsubscribe":
            if who not in users or r["topic"] not in topics:
                rejected[seq] = "unknown user" if who not in users else "unknown topic"
                continue
            subscribed.pop((who, r["topic"]), None)
    return owners, users, topics, subscribed, rejected, titles, contents, links


OWNING = ["create", "user_add", "reassign", "reassign", "reassign_all", "reassign_all", "subscribe", "unsubscribe"]
ALL = [*OWNING, "update", "update", "delete", "tag", "user_remove", "user_remove", "user_del", "user_prune"]


def _random_log(seed: int, size: int, ops: list[str] = OWNING) -> list[dict]:
    rng = random.Random(seed)
    log = []
    for i in range(size):
        op = rng.choice(ops)
        # Gaps between numbers put requests into different search blocks.
        log.append({
            "seq": i * 9001 + 1, "op": op, "actor": rng.choice(NAMES), "content": "new", "task_id": rng.randint(10, 20),
            "user": rng.choice([*NAMES, None] if op in ("create", "subscribe", "unsubscribe") else NAMES),
            "to_user": rng.choice(NAMES), "unassign": rng.random() < 0.1, "topic": rng.choice(["work", "home", "garden", "sea"]),
        })
        if op in ("update", "delete", "create"):
            log[-1] |= {"title": rng.choice(["a", "b", "c", None]), "title_match": rng.choice("abc"), "content": f"text {i}",
                        "task_id": rng.choice([None, None, rng.randint(10, 25)])}
    return log


SHORT = [
    {"seq": 1, "op": "subscribe", "topic": "work", "user": "bob"},
    {"seq": 2, "op": "unsubscribe", "topic": "work", "user": "bob"},
    {"seq": 3, "op": "subscribe", "topic": "work", "user": "bob"},
    {"seq": 4, "op": "reassign", "task_id": 10, "user": "dee"},
    {"seq": 5, "op": "reassign_all", "user": "dee", "to_user": "eve"},
    {"seq": 6, "op": "reassign_all", "user": "dee", "to_user": "gus"},
]


def _check(final, rejected, requests):
    owners, users, topics, subscribed, reasons, titles, contents, links = _one_by_one(requests)
    names = {r.id: r.user for r in final["users"].collect()}
    assert sorted(names.values()) == sorted(users)
    tasks = final["tasks"].collect()
    by_name = lambda owner: owner if owner is None or owner in users or owner == 99 else "nobody"
    assert {r.id: by_name(names.get(r.user_id, r.user_id)) for r in tasks} == owners
    assert {r.id: r.title for r in tasks} == titles and {r.id: r.content for r in tasks} == contents
    topic_names = {r.id: r.topic for r in final["topics"].collect()}
    assert sorted(topic_names.values()) == sorted(topics)
    assert sorted((r.task_id, topic_names[r.topic_id]) for r in final["task_topics"].collect()) == sorted(links)
    found = [(names.get(r.user_id), topic_names[r.topic_id], r.subscribed_at == T0) for r in final["user_topics"].collect()]
    want = [(u if isinstance(u, str) else None, t, k) for (u, t), k in subscribed.items()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert {r.seq: r.reason for r in rejected.collect()} == reasons


@pytest.mark.parametrize(
    "requests", [SHORT, _random_log(1, 25), _random_log(2, 120), *[_random_log(seed, 30 * seed, ALL) for seed in (3, 5, 7)]])
def test_replay_equals_one_by_one(spark, requests):
    final, rejected = replay(_workspace(spark), _log(spark, requests), RUN)
    _check(final, rejected, requests)


def test_batches_end_anywhere(spark):
    """Applying a log in three batches gives what applying it at once gives."""
    requests, ws, rejected = _random_log(9, 90, [op for op in ALL if op != "create"]), _workspace(spark), None
    for part in (requests[:20], requests[20:55], requests[55:]):
        ws, bad = replay(ws, _log(spark, part), RUN)
        rejected = bad if rejected is None else rejected.unionByName(bad)
    _check(ws, rejected, requests)


def test_planned_replay_stores_no_task_texts(spark):
    """Only what many steps share is stored, not whole tables that the caller writes anyway."""
    stored = lambda: sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*") if f.is_file())
    ws, size = _workspace(spark), 4_000_000
    text = random.Random(4).randbytes(size // 2).hex()
    ws = ws.replace(tasks=ws["tasks"].withColumn("content", F.when(F.col("id") == 10, F.lit(text)).otherwise(F.col("content"))))
    before = stored()
    final, _ = plan_replay(ws, _log(spark, [{"seq": 1, "op": "done", "task_id": 10}]), RUN)
    assert stored() - before < size / 4
    assert {r.id: (r.status, r.n) for r in final["tasks"].select("id", "status", F.length("content").alias("n")).collect()}[10] == ("DONE", size)
