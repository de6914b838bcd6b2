"""A build looks only for what it is asked for, and gives tasks to the caller on request."""

from __future__ import annotations

import pytest

from taskmill import schema
from taskmill.plans import loading
from taskmill.session import DEFAULT_RUN, RunSettings, fresh_dir
from taskmill.sources.tables import init_workspace

# A made-up source tree with one task of each kind.
TREE = {
    "plan.todo": "Review budget | Budget\n",
    "tool.py": "x = 1  # TODO: check the tool\n",
    "block.c": "FIXME {\n  free the buffer\n}\n",
    "plain.txt": "nothing to do here\n",
}


@pytest.fixture(scope="module")
def root(spark) -> str:
    folder = fresh_dir(spark, "choices")
    init_workspace(spark, folder, DEFAULT_RUN.actor, DEFAULT_RUN.as_of)
    rows = [(path, DEFAULT_RUN.as_of, len(text), text.encode()) for path, text in TREE.items()]
    spark.createDataFrame(rows, schema.SOURCE_FILES).write.parquet(f"{folder}/source_files.parquet")
    return folder


@pytest.mark.parametrize(("extractors", "found"), [
    (("todo_files",), {"Review budget"}),
    (("comments",), {"check the tool"}),
    (("blocks",), {"free the buffer"}),
    (("blocks", "todo_files"), {"Review budget", "free the buffer"}),
])
def test_chosen_extractors(spark, root, extractors, found):
    built = loading.build_tasks(spark, root, extractors=extractors).collect()
    assert {r.content for r in built} == found
    assert {r.user_id for r in built} == {None}


def test_every_extractor_for_the_caller(spark, root):
    built = loading.build_tasks(spark, root, assign_to_caller=True).collect()
    assert {(r.content, r.user_id) for r in built} == {("Review budget", 1), ("check the tool", 1), ("free the buffer", 1)}
    with pytest.raises(ValueError, match="no user"):
        loading.build_tasks(spark, root, RunSettings(actor="nobody"), assign_to_caller=True)


@pytest.mark.parametrize("extractors", [(), ("todo_files", "emails")])
def test_unknown_extractors(spark, root, extractors):
    with pytest.raises(ValueError, match="extractors"):
        loading.build_tasks(spark, root, extractors=extractors)
