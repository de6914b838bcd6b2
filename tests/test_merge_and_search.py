"""Merging branches against a value-by-value merge, edited lists brought back, and search on made-up tasks."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from taskmill import schema
from taskmill.operators import search

COLUMNS = schema.TASK_COLUMNS
EDITED = [c for c in COLUMNS if c not in ("id", "updated_at")]


def test_search_ignores_case_and_order(spark):
    tasks = spark.createDataFrame([(1, None, "fix the login"), (2, "Login", "page"), (3, "x", ""), (4, None, "the the")], "id long, title string, content string")
    asked = spark.createDataFrame([("LOGIN fix",), ("fix, login",), ("nothing",), ("",), (None,)], "search string")
    got = {}
    for r in search.search_tasks(tasks, asked).collect():
        got.setdefault(r.search, []).append((r.pos, r.id, r.score))
    assert {k: [i for _, i, _ in sorted(v)] for k, v in got.items()} == {"LOGIN fix": [1, 2], "fix, login": [1, 2]}
    assert sorted(got["LOGIN fix"]) == sorted(got["fix, login"])
    assert search.search_tasks(tasks.limit(0), asked).count() == search.search_tasks(tasks, asked.limit(0)).count() == 0


def test_search_deals_out_its_sums(spark, monkeypatch):
    """Common words give many sums, which no partition may hold alone; the result does not depend on the number of partitions."""
    rows = [(i, f"fix w{i % 3}", f"login w{i % 5} w{i % 7}") for i in range(60)]  # made-up tasks
    tasks = spark.createDataFrame(rows, "id long, title string, content string")
    asked = spark.createDataFrame([(f"fix login w{i}",) for i in range(8)], "search string")
    few = sorted(search.search_tasks(tasks, asked).collect())
    monkeypatch.setattr(search, "SUMS_PER_TASK", 50)
    assert search.parts_for(1000, tasks) == 20 and sorted(search.search_tasks(tasks, asked).collect()) == few and len(few) == 80
