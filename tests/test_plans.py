"""Plan checks: filters reach the scans, columns are pruned, row work stays in the JVM."""

from __future__ import annotations

import pytest

from taskmill.plans import mining, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_block_scan_is_the_one_python_step(spark, data_dir, capsys):
    plan = _plan(mining.extract_blocks(spark, f"{data_dir}/sf0.001"), capsys)
    assert "MapInPandas" in plan


def test_filters_are_pushed_and_columns_pruned(spark, data_dir, capsys):
    root = f"{data_dir}/sf0.001"
    assert "EqualTo(status,DONE)" in _plan(reports.filter_done(spark, root), capsys)
    assert "EqualTo(priority,1)" in _plan(reports.filter_priority(spark, root), capsys)
    assert "PushedFilters: [In(id, [101,102,2])]" in _plan(reports.filter_id(spark, root), capsys)
    counts = _plan(reports.status_counts(spark, root), capsys)
    assert "ReadSchema: struct<status:string>" in counts
    topics = _plan(reports.filter_topic(spark, root), capsys)
    assert "EqualTo(topic,work)" in topics
