"""Workspace creation, report sections and reading a workspace with missing tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import AnalysisException

from taskmill.operators import audit
from taskmill.sources.tables import init_workspace, load_workspace

AS_OF = dt.datetime(2026, 6, 15, 12, 0, 0)


def test_init_creates_ten_tables_and_refuses_an_existing_target(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ws"
    ws = init_workspace(spark, target, "ops.lead", AS_OF)
    assert [tuple(r) for r in ws["users"].collect()] == [(1, "ops.lead", AS_OF, "system")]
    assert all(ws[name].count() == 0 for name in ("tasks", "files", "topics", "projects", "user_topics"))
    with pytest.raises(Exception):
        init_workspace(spark, target, "ops.lead", AS_OF)


def test_report_sections_can_be_chosen(spark, data_dir):
    ws = load_workspace(spark, f"{data_dir}/sf0.001")
    got = {r.section for r in audit.stats_report(ws, "2026-06-15", include=["status", "tasks_per_topic"]).collect()}
    assert got == {"total", "status", "tasks_per_topic"}
    everything = {r.section for r in audit.stats_report(ws, "2026-06-15").collect()}
    assert everything == {"total", "status", "priority", "created", "due", "completed", "overdue", "topics",
                          "users", "subscriptions", "tasks_per_topic"}


def test_missing_project_tables_read_as_empty(spark, data_dir):
    ws = load_workspace(spark, f"{data_dir}/sf0.001")
    assert ws["project_topics"].count() == 0 and ws["project_users"].columns == ["project_id", "user_id"]


def test_a_missing_tasks_table_is_an_error_and_missing_projects_are_not(spark, tmp_path):
    ws = load_workspace(spark, str(tmp_path))
    assert ws["projects"].count() == 0
    with pytest.raises(AnalysisException):
        ws["tasks"]


def test_report_of_an_empty_workspace_has_zero_totals(spark, tmp_path):

    ws = init_workspace(spark, str(tmp_path / "new"), "ann", dt.datetime(2026, 1, 1))
    got = {r.section: r["count"] for r in audit.stats_report(ws, "2026-01-01").where("key IS NULL").collect()}
    assert got["total"] == 0 and got["overdue"] == 0


def test_only_the_latest_request_of_a_source_moves_its_tasks(spark, tmp_path):
    from taskmill import schema
    from taskmill.operators.changes import reassign_all
    from taskmill.session import DEFAULT_RUN

    ws = init_workspace(spark, str(tmp_path / "new"), "ann", dt.datetime(2026, 1, 1))
    row = lambda fields, **values: tuple(values.get(f.name) for f in fields)
    ws["tasks"] = spark.createDataFrame([row(schema.TASKS, id=i, user_id=1, content="x") for i in (1, 2)], schema.TASKS)
    log = [row(schema.CHANGE_REQUESTS, seq=s, op="reassign_all", actor="ann", user="ann", to_user=f"u{s}") for s in range(1, 30)]
    out = reassign_all(ws, spark.createDataFrame(log, schema.CHANGE_REQUESTS), DEFAULT_RUN)
    last = out.workspace["users"].where("user = 'u29'").first().id
    assert {r.user_id for r in out.workspace["tasks"].collect()} == {last}
