"""Bulk changes on a small workspace built here, including repeated and unknown requests."""

from __future__ import annotations

import datetime as dt

import pytest

from taskmill import schema
from taskmill.operators import changes as ch
from taskmill.session import RunSettings
from taskmill.sources.tables import Workspace

T0 = dt.datetime(2026, 1, 1)
RUN = RunSettings(actor="ops.lead", as_of=dt.datetime(2026, 6, 15, 12, 0, 0))


def _task(i, user_id, title, status="TODO", content=None):
    return (i, user_id, None, None, None, None, content or f"c{i}", title, status, "2026-01-01", None, None, T0)


@pytest.fixture
def ws(spark):
    # A small made-up workspace: user names, titles and ids are invented for the test.
    tables = {
        "users": spark.createDataFrame(
            [(1, "ops.lead", T0, "system"), (2, "buildbot", T0, None), (3, "alice", T0, None),
             (4, "alice", T0, None), (5, "idle", T0, None)], schema.USERS),
        "tasks": spark.createDataFrame(
            [_task(10, 2, "Fix x"), _task(11, 2, "fix x", "DONE"), _task(12, 3, "Fix x"), _task(13, None, None),
             _task(14, 99, None)], schema.TASKS),
        "topics": spark.createDataFrame([(1, "work", T0), (2, "Work", T0), (3, "lonely", T0)], schema.TOPICS),
        "task_topics": spark.createDataFrame([(10, 1), (11, 1), (12, 2)], schema.TASK_TOPICS),
        "user_topics": spark.createDataFrame([(2, 1, T0), (5, 3, T0)], schema.USER_TOPICS),
        "project_tasks": spark.createDataFrame([(1, 10), (2, 50)], schema.PROJECT_TASKS),
        "files": spark.createDataFrame([(7, "a.py", None, T0)], schema.FILES),
    }
    return Workspace(spark, None, tables)


def _req(spark, *rows):
    """Change requests from dicts; unspecified fields are NULL."""
    names = [f.name for f in schema.CHANGE_REQUESTS.fields]
    full = []
    for r in rows:
        r = {"requested_at": T0, "actor": "ops.lead", **r}
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, schema.CHANGE_REQUESTS)


def _rejected(outcome):
    return {r.seq: r.reason for r in outcome.rejected.collect()}


def _tasks(outcome):
    return {r.id: r for r in outcome.workspace["tasks"].collect()}


def test_update_tasks(spark, ws):
    req = _req(
        spark,
        {"seq": 1, "op": "update", "task_id": 10, "content": "A"},
        {"seq": 2, "op": "update", "title_match": "Fix x", "status": "DOING"},
        {"seq": 3, "op": "update", "task_id": 10, "content": "B"},
        {"seq": 3, "op": "update", "task_id": 10, "content": "B"},
        {"seq": 4, "op": "update", "content": "no selector"},
        {"seq": 5, "op": "update", "task_id": 10},
        {"seq": 6, "op": "update", "task_id": 999, "content": "nobody"},
        {"seq": 7, "op": "update", "task_id": 13, "title": ""},
    )
    out = ch.update_tasks(ws, req, RUN)
    t = _tasks(out)
    assert (t[10].content, t[10].status, t[10].updated_at) == ("B", "DOING", RUN.as_of)
    assert (t[12].status, t[11].status, t[11].updated_at) == ("DOING", "DONE", T0)
    assert t[13].title == ""
    assert _rejected(out) == {4: "no selector", 5: "no field"}


def test_requests_for_one_title_are_combined_before_they_meet_its_tasks(spark, ws, monkeypatch):
    met, select = [], ch.select_tasks
    monkeypatch.setattr(ch, "select_tasks", lambda accepted, tasks: met.append(accepted.count()) or select(accepted, tasks))
    rows = [{"seq": i, "op": "update", "title_match": "Fix x", "status": f"S{i}"} for i in range(1, 30)]
    t = _tasks(ch.update_tasks(ws, _req(spark, *rows, {"seq": 0, "op": "update", "task_id": 10, "status": "old", "priority": 4}), RUN))
    assert met == [2]
    assert (t[10].status, t[10].priority, t[12].status, t[12].priority, t[11].status) == ("S29", 4, "S29", None, "DONE")


def test_single_field_setters(spark, ws):
    req = _req(
        spark,
        {"seq": 1, "op": "done", "task_id": 10},
        {"seq": 2, "op": "status", "task_id": 10, "status": "BLOCKED"},
        {"seq": 3, "op": "status", "task_id": 11, "status": ""},
        {"seq": 4, "op": "priority", "task_id": 12, "priority": 999},
        {"seq": 5, "op": "priority", "task_id": 12},
        {"seq": 6, "op": "deadline", "task_id": 13, "due_date": "next week"},
        {"seq": 7, "op": "rename", "task_id": 14, "content": "renamed"},
        {"seq": 8, "op": "rename", "task_id": 14, "content": ""},
    )
    assert _tasks(ch.set_status(ws, req, RUN))[10].status == "BLOCKED"
    assert _rejected(ch.set_status(ws, req, RUN)) == {3: "empty status"}
    assert _tasks(ch.set_priority(ws, req, RUN))[12].priority == 999
    assert _tasks(ch.set_deadline(ws, req, RUN))[13].due_date == "next week"
    renamed = ch.rename_tasks(ws, req, RUN)
    assert (_tasks(renamed)[14].content, _tasks(renamed)[14].title) == ("renamed", None)
    assert _rejected(renamed) == {8: "empty content"}


def test_delete_tasks(spark, ws):
    req = _req(spark, {"seq": 1, "op": "delete", "title_match": "fix x"}, {"seq": 2, "op": "delete", "task_id": 10},
               {"seq": 3, "op": "delete"})
    out = ch.delete_tasks(ws, req, RUN)
    assert sorted(_tasks(out)) == [12, 13, 14]
    assert sorted(tuple(r) for r in out.workspace["task_topics"].collect()) == [(12, 2)]
    assert sorted(tuple(r) for r in out.workspace["project_tasks"].collect()) == [(2, 50)]
    assert _rejected(out) == {3: "no selector"}


def test_tag_tasks(spark, ws):
    req = _req(
        spark,
        {"seq": 1, "op": "tag", "task_id": 12, "topic": "new"},
        {"seq": 2, "op": "tag", "task_id": 12, "topic": "work"},
        {"seq": 3, "op": "tag", "task_id": 12, "topic": "work"},
        {"seq": 4, "op": "tag", "task_id": 10, "topic": "work"},
        {"seq": 5, "op": "tag", "task_id": 999, "topic": "work"},
        {"seq": 6, "op": "tag", "task_id": 12, "topic": ""},
        {"seq": 7, "op": "Tag", "task_id": 12, "topic": "ignored"},
    )
    out = ch.tag_tasks(ws, req, RUN)
    links = sorted(tuple(r) for r in out.workspace["task_topics"].collect())
    assert links == [(10, 1), (11, 1), (12, 1), (12, 2), (12, 4)]
    assert {r.topic: r.id for r in out.workspace["topics"].collect()}["new"] == 4
    assert _rejected(out) == {5: "unknown task", 6: "empty topic"}
    again = ch.tag_tasks(out.workspace, req, RUN)
    assert sorted(tuple(r) for r in again.workspace["task_topics"].collect()) == links


def test_reassign_tasks(spark, ws):
    req = _req(
        spark,
        {"seq": 1, "op": "reassign", "task_id": 13, "user": "bob"},
        {"seq": 2, "op": "reassign", "task_id": 12, "user": "alice", "unassign": True},
        {"seq": 3, "op": "reassign", "task_id": 999, "user": "alice"},
        {"seq": 4, "op": "reassign", "task_id": 10, "user": ""},
        {"seq": 5, "op": "reassign", "task_id": 14, "user": "alice"},
    )
    out = ch.reassign_tasks(ws, req, RUN)
    t = _tasks(out)
    bob = {r.user: r for r in out.workspace["users"].collect()}["bob"]
    assert (bob.id, bob.created_by) == (100, "ops.lead")
    assert (t[13].user_id, t[12].user_id, t[14].user_id, t[10].user_id) == (100, None, 3, 2)
    assert _rejected(out) == {3: "unknown task", 4: "no target"}


def test_reassign_all(spark, ws):
    req = _req(
        spark,
        {"seq": 1, "op": "reassign_all", "user": "buildbot", "to_user": "carol"},
        {"seq": 2, "op": "reassign_all", "user": "idle", "to_user": "dave"},
        {"seq": 3, "op": "reassign_all", "user": "ghost", "to_user": "x"},
        {"seq": 4, "op": "reassign_all", "user": "carol", "to_user": "alice"},
    )
    out = ch.reassign_all(ws, req, RUN)
    t = _tasks(out)
    names = {r.user: r.id for r in out.workspace["users"].collect()}
    assert names["carol"] == 100 and "dave" not in names
    assert (t[10].user_id, t[11].user_id, t[12].user_id) == (100, 100, 3)
    assert _rejected(out) == {3: "unknown user", 4: "unknown user"}


def test_subscriptions(spark, ws):
    req = _req(
        spark,
        {"seq": 1, "op": "subscribe", "actor": "newbie", "topic": "work"},
        {"seq": 2, "op": "subscribe", "user": "alice", "topic": "Work"},
        {"seq": 3, "op": "subscribe", "user": "buildbot", "topic": "work"},
        {"seq": 4, "op": "subscribe", "user": "zed", "topic": "work"},
        {"seq": 5, "op": "subscribe", "user": "alice", "topic": "fresh"},
    )
    out = ch.subscribe_users(ws, req, RUN)
    subs = {(r.user_id, r.topic_id): r.subscribed_at for r in out.workspace["user_topics"].collect()}
    newbie = {r.user: r.id for r in out.workspace["users"].collect()}["newbie"]
    fresh = {r.topic: r.id for r in out.workspace["topics"].collect()}["fresh"]
    assert subs[(2, 1)] == T0 and subs[(newbie, 1)] == RUN.as_of and subs[(3, 2)] == RUN.as_of
    assert (3, fresh) in subs and len(subs) == 5
    assert _rejected(out) == {4: "unknown user"}

    unsub = _req(
        spark,
        {"seq": 1, "op": "unsubscribe", "user": "buildbot", "topic": "work"},
        {"seq": 2, "op": "unsubscribe", "user": "idle", "topic": "lonely"},
        {"seq": 3, "op": "unsubscribe", "user": "zed", "topic": "work"},
        {"seq": 4, "op": "unsubscribe", "user": "alice", "topic": "nope"},
    )
    out = ch.unsubscribe_users(ws, unsub, RUN)
    assert out.workspace["user_topics"].count() == 0
    assert [r.topic for r in out.report.collect()] == ["lonely"]
    assert _rejected(out) == {3: "unknown user", 4: "unknown topic"}


def test_user_changes(spark, ws):
    req = _req(
        spark,
        {"seq": 1, "op": "user_add", "user": "alice"},
        {"seq": 2, "op": "user_add", "user": "eve"},
        {"seq": 3, "op": "user_add", "user": "eve"},
        {"seq": 4, "op": "user_add", "user": ""},
        {"seq": 5, "op": "user_remove", "user": "alice"},
        {"seq": 6, "op": "user_remove", "user": "idle"},
        {"seq": 7, "op": "user_remove", "user": "ops.lead"},
        {"seq": 8, "op": "user_remove", "user": "ghost"},
        {"seq": 9, "op": "user_del", "user": "buildbot"},
        {"seq": 10, "op": "user_del", "user": "ops.lead"},
    )
    added = ch.add_users(ws, req, RUN)
    assert {r.user: r.id for r in added.workspace["users"].collect()}["eve"] == 100
    assert _rejected(added) == {1: "exists", 3: "exists", 4: "empty name"}

    removed = ch.remove_users(ws, req, RUN)
    assert sorted(r.id for r in removed.workspace["users"].collect()) == [1, 2, 3, 4]
    assert _rejected(removed) == {5: "owns tasks", 7: "is caller", 8: "unknown user"}

    forced = ch.force_delete_users(ws, req, RUN)
    assert sorted(r.id for r in forced.workspace["users"].collect()) == [1, 3, 4, 5]
    assert [(r.user, r.orphaned_tasks) for r in forced.report.collect()] == [("buildbot", 2)]
    assert _rejected(forced) == {10: "is caller"}

    pruned = ch.prune_users(ws, RUN)
    assert sorted(r.id for r in pruned.workspace["users"].collect()) == [1, 2, 3]
    assert pruned.report.first().removed == 2


def test_create_tasks(spark, ws):
    req = _req(
        spark,
        {"seq": 1, "op": "create", "content": "mine", "title": "", "status": ""},
        {"seq": 2, "op": "create", "content": ""},
        {"seq": 3, "op": "create", "content": "for frank", "user": "frank", "path": "new/path.py", "priority": 2},
        {"seq": 4, "op": "create", "content": "same file", "path": "a.py", "due_date": ""},
    )
    out = ch.create_tasks(ws, req, RUN)
    t = _tasks(out)
    assert sorted(t) == [10, 11, 12, 13, 14, 51, 52, 53]
    assert (t[51].user_id, t[51].title, t[51].status, t[51].created_at) == (1, None, "TODO", "2026-06-15 12:00:00")
    files = {r.path: r.id for r in out.workspace["files"].collect()}
    assert (t[52].user_id, t[52].file_id, t[52].priority) == (100, files["new/path.py"], 2)
    assert files["new/path.py"] == 8 and (t[53].file_id, t[53].due_date) == (7, None)
    assert _rejected(out) == {2: "empty content"}


def test_validate(spark, ws):
    req = _req(
        spark,
        {"seq": 1, "op": "archive"},
        {"seq": 2, "op": "status"},
        {"seq": 3, "op": "status", "task_id": 1},
        {"seq": 4, "op": "reassign_all", "user": "a"},
        {"seq": 5, "op": "reassign_all", "to_user": "b"},
        {"seq": 6, "op": "tag", "task_id": 1, "topic": "t"},
    )
    verdicts, good, bad = ch.validate_change_requests(req)
    got = {r.seq: r.reason for r in verdicts.collect()}
    assert got == {1: "unknown op", 2: "no selector", 3: "empty status", 4: "no target", 5: "empty name", 6: None}
    assert [r.seq for r in good.collect()] == [6] and bad.count() == 5


def test_stamps_do_not_depend_on_the_session_time_zone(spark, ws):
    req = _req(spark, {"seq": 1, "op": "user_add", "user": "zoe"}, {"seq": 2, "op": "done", "task_id": 10})
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        zoe = {r.user: r for r in ch.add_users(ws, req, RUN).workspace["users"].collect()}["zoe"]
        done = _tasks(ch.set_status(ws, req, RUN))[10]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert zoe.created_at == RUN.as_of and done.updated_at == RUN.as_of


def test_validation_job_writes_quarantine_and_clean_log(spark, data_dir):
    import tempfile

    from taskmill.plans import edits

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/validated"
    verdicts = edits.validate_change_requests(spark, f"{data_dir}/odd", out)
    bad = verdicts.where("reason IS NOT NULL").count()
    assert spark.read.parquet(f"{out}/quarantine.parquet").count() == bad > 0
    assert spark.read.parquet(f"{out}/requests.parquet").count() == verdicts.count() - bad
