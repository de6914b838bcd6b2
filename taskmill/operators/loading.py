"""Appending mined and imported tasks to a workspace.

``build_tasks`` mines a source tree; ``import_todotxt`` loads todo.txt lines.
Both register unseen files (and topics), then append tasks with consecutive new
ids in a fixed order, so a rerun on the same input gives the same ids whatever
the partitioning. Neither matches existing tasks: scanning or importing twice
duplicates them, as users of a rescan expect.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskmill.functions.dates import ntz_literal
from taskmill.operators import extract as ex
from taskmill.operators import todotxt as tt
from taskmill.operators.keys import append_with_ids, max_id, register_files, smallest_id_by_name
from taskmill.schema import TASK_COLUMNS
from taskmill.session import RunSettings
from taskmill.sources.corpus import filter_source_files
from taskmill.sources.tables import Workspace

# What a build can look for: lines of .todo files, marker comments, marker and brace blocks.
EXTRACTORS = ("todo_files", "comments", "blocks")


def build_order() -> list[Column]:
    """The order in which new tasks get their ids: extractor, path, lines."""
    kinds = F.array(*map(F.lit, ("todo", "comment", "marker", "brace")))
    return [F.array_position(kinds, F.col("kind")), F.col("path"), F.col("line_start"), F.col("line_end").asc_nulls_first()]


def _null(dtype: str):
    return F.lit(None).cast(dtype)


def max_task_id(ws: Workspace) -> int:
    """Largest task id still referenced anywhere (tasks, topic links, project memberships)."""
    return max_id((ws["tasks"], "id"), (ws["task_topics"], "task_id"), (ws["project_tasks"], "task_id"))


def mined_tasks(
    source_files: DataFrame, corpus: DataFrame | None = None, extractors: Sequence[str] = EXTRACTORS
) -> DataFrame:
    """Every task the chosen extractors find: ``kind, path, line_start, line_end, content, title``.

    ``.todo`` lines come from every ``.todo`` file; comments and cleaned blocks
    from the scannable files only (``corpus``, computed from ``source_files``
    when not given; pass a persisted one to read the tree once).
    """
    unknown = set(extractors) - set(EXTRACTORS)
    if unknown or not extractors:
        raise ValueError(f"extractors must be some of {', '.join(EXTRACTORS)}, not {sorted(unknown) or 'none'}")
    corpus = filter_source_files(source_files) if corpus is None else corpus
    no_end, no_title = _null("int").alias("line_end"), _null("string").alias("title")
    found = []
    if "todo_files" in extractors:
        found.append(ex.extract_todo_files(source_files).select(
            F.lit("todo").alias("kind"), "path", F.col("line_no").alias("line_start"), no_end, "content", "title"))
    if "comments" in extractors:
        found.append(ex.extract_comments(corpus).select(
            F.lit("comment").alias("kind"), "path", F.col("line_no").alias("line_start"), no_end, "content", no_title))
    if "blocks" in extractors:
        found.append(ex.clean_blocks(ex.extract_blocks(corpus)).select(
            "kind", "path", "line_start", "line_end", "content", no_title))
    return reduce(DataFrame.unionByName, found)


def scanned_paths(
    source_files: DataFrame, corpus: DataFrame | None = None, extractors: Sequence[str] = EXTRACTORS
) -> DataFrame:
    """Paths the chosen extractors read: every ``.todo`` file, every scannable file, or both."""
    todo = source_files.where(F.col("path").endswith(".todo")).select("path")
    if set(extractors) == {"todo_files"}:
        return todo.distinct()
    corpus = filter_source_files(source_files) if corpus is None else corpus
    scannable = corpus.select("path")
    return (todo.unionByName(scannable) if "todo_files" in extractors else scannable).distinct()


def new_tasks(numbered: DataFrame, run: RunSettings, owner_id: int | None = None) -> DataFrame:
    """Task rows of mined tasks that have their ``id`` and ``file_id``."""
    return numbered.select(
        "id",
        F.lit(owner_id).cast("long").alias("user_id"),
        "file_id",
        "line_start",
        "line_end",
        _null("int").alias("priority"),
        "content",
        "title",
        F.lit("TODO").alias("status"),
        F.lit(run.as_of_text).alias("created_at"),
        _null("string").alias("due_date"),
        _null("string").alias("completed_at"),
        ntz_literal(run.as_of).alias("updated_at"),
    )


def build_tasks(
    ws: Workspace, source_files: DataFrame, run: RunSettings, owner_id: int | None = None,
    corpus: DataFrame | None = None, extractors: Sequence[str] = EXTRACTORS,
) -> Workspace:
    """Mine ``source_files`` with the chosen extractors and append the tasks found; returns the new workspace.

    New tasks are ``TODO`` and owned by ``owner_id`` (unassigned by default),
    created at ``run.as_of``. Every scanned file is registered, with or without
    tasks; new file ids follow path order above the largest files id. Task ids
    follow (extractor, path, line_start, line_end) above every task id in use.
    """
    files = register_files(ws["files"], scanned_paths(source_files, corpus, extractors), run.as_of)
    found = mined_tasks(source_files, corpus, extractors)
    ids = smallest_id_by_name(files, "path", "file_id")
    numbered = append_with_ids(found.join(ids, "path", "left"), build_order(), max_task_id(ws))
    return ws.replace(tasks=ws["tasks"].unionByName(new_tasks(numbered, run, owner_id)), files=files)


def caller_id(users: DataFrame, actor: str) -> int | None:
    """Smallest id of the users rows named ``actor`` (a one-row lookup)."""
    row = smallest_id_by_name(users.where(F.col("user") == F.lit(actor)), "user", "uid").first()
    return None if row is None else int(row["uid"])


def import_todotxt(ws: Workspace, todo_lines: DataFrame, run: RunSettings) -> Workspace:
    """Parse todo.txt lines and append them as tasks owned by the caller.

    Exact repeated lines count once and zero-length lines are skipped. Unseen
    paths and topic names are registered; each task links once to each distinct
    topic of its line. Returns the workspace with ``tasks``, ``files``,
    ``topics`` and ``task_topics`` replaced.
    """
    owner = caller_id(ws["users"], run.actor)
    parsed = tt.parse_todotxt(todo_lines)
    files = register_files(ws["files"], parsed.select("path"), run.as_of)
    ids = smallest_id_by_name(files, "path", "file_id")
    numbered = append_with_ids(parsed.join(ids, "path", "left"), ["path", "line_no"], max_task_id(ws))
    imported = numbered.select(
        "id",
        F.lit(owner).cast("long").alias("user_id"),
        "file_id",
        F.col("line_no").alias("line_start"),
        _null("int").alias("line_end"),
        "priority",
        "content",
        _null("string").alias("title"),
        "status",
        F.coalesce("created_at", F.lit(run.as_of_text)).alias("created_at"),
        "due_date",
        "completed_at",
        ntz_literal(run.as_of).alias("updated_at"),
    )
    links, topics = tt.link_imported_topics(numbered.select("path", "line_no", "topics"), ws["topics"], run.as_of)
    new_links = links.join(numbered.select("path", "line_no", F.col("id").alias("task_id")), ["path", "line_no"])
    return ws.replace(
        tasks=ws["tasks"].unionByName(imported.select(*TASK_COLUMNS)),
        files=files,
        topics=topics,
        task_topics=ws["task_topics"].unionByName(new_links.select("task_id", "topic_id")),
    )
