"""Near-duplicates against brute force; sketches within their bounds; suggestions against held-out tags."""

from __future__ import annotations

import itertools
import random

import duckdb
import pytest
import regex

from taskmill import schema
from taskmill.operators.components import connected_components


def _brute_pairs(rows):
    sets = {i: frozenset(w.lower() for w in regex.findall(r"[\p{L}\p{N}]+", c or "")) for i, c in rows}
    sets = {i: s for i, s in sets.items() if s}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        union = len(sets[a] | sets[b])
        if 5 * inter >= 4 * union:
            out[(a, b)] = inter / union
    return out


def _components(ids, pairs):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(m), len(m)) for m in groups.values() if len(m) > 1 for i in m}


def _tasks(spark, contents):
    rows = [(i, None, None, None, None, None, c, None, "TODO", None, None, None, None) for i, c in contents]
    return spark.createDataFrame(rows, schema.TASKS)


def test_connected_components_on_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 200)]
    star = [(1000, 1000 + k) for k in range(1, 50)]
    edges = spark.createDataFrame(chain + star + [(5000, 5001)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges, "src", "dst").collect()}
    assert all(got[i] == 1 for i in range(1, 201))
    assert all(got[1000 + k] == 1000 for k in range(0, 50))
    assert got[5001] == 5000 and len(got) == 200 + 50 + 2
