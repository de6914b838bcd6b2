"""Streaming jobs end in the same state as their batch jobs, and a restart repeats nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from taskmill.operators import loading as ld
from taskmill.plans import loading, replay, reports
from taskmill.schema import TASK_COLUMNS
from taskmill.session import DEFAULT_RUN
from taskmill.sources.tables import load_workspace
from taskmill.streaming import jobs

from .conftest import as_bag

NO_ID = [c for c in TASK_COLUMNS if c not in ("id", "updated_at")]


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_counts_streams_equal_batch_and_survive_restart(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = _scratch()
    first = as_bag(jobs.status_counts_stream(spark, root, out).collect())
    again = as_bag(jobs.status_counts_stream(spark, root, out).collect())
    assert first == again == as_bag(reports.status_counts(spark, root).collect())
    topics = as_bag(jobs.topic_counts_stream(spark, root).collect())
    assert topics == as_bag(reports.topic_counts(spark, root).collect())


def test_build_stream_equals_batch_build(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = _scratch()
    streamed = jobs.build_tasks_stream(spark, root, out)
    batch = loading.build_tasks(spark, root)
    assert as_bag(streamed.select(*NO_ID).collect()) == as_bag(batch.select(*NO_ID).collect())
    ids = [r.id for r in streamed.collect()]
    assert len(ids) == len(set(ids))
    rerun = jobs.build_tasks_stream(spark, root, out)
    assert rerun.count() == streamed.count()


def test_import_stream_equals_batch_import(spark, data_dir):
    root = f"{data_dir}/odd"
    streamed = jobs.import_todotxt_stream(spark, root)
    batch = loading.import_todotxt(spark, root)
    assert as_bag(streamed.select(*NO_ID).collect()) == as_bag(batch.select(*NO_ID).collect())


def test_change_stream_rejects_like_replay(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    streamed = as_bag(jobs.change_requests_stream(spark, root).collect())
    assert streamed == as_bag(replay.replay_change_requests(spark, root).collect())


def _staged_root(spark, src: str, streamed: str, parts) -> str:
    """A copy of the workspace in a new folder whose ``streamed`` table arrives as several files."""
    root = _scratch()
    for name in ("tasks", "files", "topics", "users", "task_topics", "user_topics", "project_tasks"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    table = spark.read.parquet(f"{src}/{streamed}.parquet")
    for cond in parts:
        table.where(cond).coalesce(1).write.mode("append").parquet(f"{root}/{streamed}.parquet")
    return root


def _with_paths(tasks, files):
    """Task rows (without id and updated_at) with the file path in place of the file id."""
    names = files.select(F.col("id").alias("file_id"), "path")
    return tasks.join(names, "file_id", "left").select(*[c for c in NO_ID if c != "file_id"], "path")


def test_import_stream_over_several_batches(spark, data_dir):
    # Lines arrive in three files; the last repeats some lines of the first, as a late copy would.
    parts = [F.col("line_no") % 3 == 0, F.col("line_no") % 3 != 0, (F.col("line_no") % 3 == 0) & (F.col("line_no") < 20)]
    root = _staged_root(spark, f"{data_dir}/sf0.001", "todo_lines", parts)
    out = _scratch()
    streamed = jobs.import_todotxt_stream(spark, root, out, files_per_batch=1)
    stream_files = spark.read.parquet(f"{root}/files.parquet").unionByName(
        spark.read.parquet(f"{out}/files").drop("batch")
    )
    ws = load_workspace(spark, root)
    after = ld.import_todotxt(ws, ws["todo_lines"], DEFAULT_RUN)
    got = as_bag(_with_paths(streamed, stream_files).collect())
    assert got == as_bag(_with_paths(after["tasks"], after["files"]).collect())
    ids = [r.id for r in streamed.collect()]
    assert len(ids) == len(set(ids))


def test_build_stream_over_several_batches(spark, data_dir):
    parts = [F.col("path") < "m", F.col("path") >= "m"]
    root = _staged_root(spark, f"{data_dir}/sf0.001", "source_files", parts)
    streamed = jobs.build_tasks_stream(spark, root, files_per_batch=1)
    batch = loading.build_tasks(spark, root)
    keep = [c for c in NO_ID if c != "file_id"]
    assert as_bag(streamed.select(*keep).collect()) == as_bag(batch.select(*keep).collect())
    ids = [r.id for r in streamed.collect()]
    assert len(ids) == len(set(ids))


def test_change_stream_over_several_batches(spark, data_dir):
    # The log arrives in three files; each batch rewrites only the tables its ops change.
    parts = [F.col("seq") % 3 == 0, F.col("seq") % 3 == 1, F.col("seq") % 3 == 2]
    root = _staged_root(spark, f"{data_dir}/sf0.001", "change_requests", parts)
    out = _scratch()
    rejected = jobs.change_requests_stream(spark, root, out, files_per_batch=1)
    assert {r.reason for r in rejected.collect()} >= {"unknown op", "no field"}
    final = jobs.changed_workspace(spark, root, out)
    before = load_workspace(spark, root)
    assert final["tasks"].count() > before["tasks"].count()
    manifest = {(r.batch, r.table_name) for r in spark.read.parquet(f"{out}/manifest").collect()}
    assert {b for b, _ in manifest} == {0, 1, 2}
    ids = [r.id for r in final["tasks"].collect()]
    assert len(ids) == len(set(ids))


def test_change_stream_applies_late_copies_once(spark, data_dir):
    create = F.col("op") == "create"
    even = create & (F.col("seq") % 2 == 0)
    root = _staged_root(spark, f"{data_dir}/sf0.001", "change_requests", [even, create & ~even, even])
    out = _scratch()
    rejected = jobs.change_requests_stream(spark, root, out, files_per_batch=1).count()
    before = load_workspace(spark, root)
    asked = before["change_requests"].select("seq").distinct().count()
    added = jobs.changed_workspace(spark, root, out)["tasks"].count() - before["tasks"].count()
    assert added == asked - rejected > 0


def test_build_stream_shows_tasks_and_files_together(spark, data_dir, monkeypatch):
    root, out = f"{data_dir}/sf0.001", _scratch()
    write = jobs._commit_batch

    def stop_before_tasks(df, path, batch_id):
        if path.endswith("/tasks"):
            raise RuntimeError("stopped between two tables")
        write(df, path, batch_id)

    monkeypatch.setattr(jobs, "_commit_batch", stop_before_tasks)
    with pytest.raises(Exception, match="stopped between two tables"):
        jobs.build_tasks_stream(spark, root, out)
    before = load_workspace(spark, root)
    assert jobs.appended_workspace(spark, root, out)["files"].count() == before["files"].count()

    monkeypatch.setattr(jobs, "_commit_batch", write)
    jobs.build_tasks_stream(spark, root, out)
    after = jobs.appended_workspace(spark, root, out)
    assert after["files"].count() > before["files"].count()
    assert after["tasks"].count() > before["tasks"].count()
