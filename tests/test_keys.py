"""Id allocation: ranks equal a plain sort and do not depend on partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from taskmill.operators.keys import rank_rows, rank_within_groups
from taskmill.plans import loading


def test_rank_rows_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i long")
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    for parts in (1, 3, 17):
        ranked = rank_rows(df.repartition(parts), [F.col("k").asc_nulls_first(), "i"], "pos", base=100)
        got = sorted((r.pos, r.k, r.i) for r in ranked.collect())
        assert got == [(100 + n + 1, k, i) for n, (k, i) in enumerate(expected)]


def test_rank_within_groups_with_a_hot_group(spark):
    # One group holds most rows, as a bot owning a large share of the tasks would.
    rows = [(1 if i % 4 else (i % 7) + 2, i) for i in range(400)] + [(None, 1000), (None, 1001)]
    df = spark.createDataFrame(rows, "g long, i long")
    got = {(r.g, r.i): r.pos for r in rank_within_groups(df.repartition(5), "g", [F.col("i").desc()], "pos").collect()}
    by_group: dict = {}
    for g, i in rows:
        by_group.setdefault(g, []).append(i)
    for g, items in by_group.items():
        for n, i in enumerate(sorted(items, reverse=True)):
            assert got[(g, i)] == n + 1


def test_append_with_ids_is_consecutive_and_above_every_used_id(spark, data_dir):
    root = f"{data_dir}/odd"
    ids = sorted(r.id for r in loading.append_with_ids(spark, root).collect())
    assert ids == list(range(ids[0], ids[0] + len(ids)))
    from taskmill.sources.tables import load_workspace

    ws = load_workspace(spark, root)
    used = max(
        ws["tasks"].agg(F.max("id")).first()[0],
        ws["task_topics"].agg(F.max("task_id")).first()[0],
        ws["project_tasks"].agg(F.max("task_id")).first()[0],
    )
    assert ids[0] == used + 1


def test_ids_do_not_depend_on_the_shuffle_partition_count(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(tuple(r) for r in loading.append_with_ids(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
