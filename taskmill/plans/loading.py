"""Jobs that grow a workspace: id allocation, registration, build and import.

``build_tasks`` and ``import_todotxt`` write the changed tables to a new folder
under the shared checkpoint root and return the tasks table read back from it:
the input folder is never touched, so an interrupted run leaves the previous
tables readable and complete, and the result's lineage starts at the written
files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskmill.operators import keys
from taskmill.operators import loading as ld
from taskmill.operators import todotxt as tt
from taskmill.operators.extract import drop_plain_texts
from taskmill.session import DEFAULT_RUN, RunSettings, fresh_dir
from taskmill.sources.corpus import filter_source_files
from taskmill.sources.tables import load_workspace, read_table, save_tables


def _requests(ws, *ops: str) -> DataFrame:
    return ws["change_requests"].where(F.col("op").isin(*ops)).dropDuplicates(["seq"])


def append_with_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for the distinct non-empty todo.txt lines, above every task id in use, by path and line."""
    ws = load_workspace(spark, root)
    rows = tt.distinct_lines(ws["todo_lines"]).select("path", "line_no")
    return keys.append_with_ids(rows, ["path", "line_no"], ld.max_task_id(ws)).select("path", "line_no", "id")


APPEND_WITH_IDS_SQL = """
SELECT path, line_no,
  (SELECT max(m) FROM (SELECT max(id) AS m FROM tasks UNION ALL SELECT max(task_id) FROM task_topics
                       UNION ALL SELECT max(task_id) FROM project_tasks))
  + row_number() OVER (ORDER BY path, line_no) AS id
FROM (SELECT DISTINCT path, line_no FROM todo_lines WHERE length(line) > 0)
"""


def register_files(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """The files table after registering every path of the source tree."""
    ws = load_workspace(spark, root)
    return keys.register_files(ws["files"], ws["source_files"].select("path"), run.as_of, ws["tasks"])


REGISTER_FILES_SQL = """
SELECT * FROM files
UNION ALL
SELECT (SELECT greatest(coalesce((SELECT max(id) FROM files), 0), coalesce((SELECT max(file_id) FROM tasks), 0)))
       + row_number() OVER (ORDER BY path) AS id, path, NULL AS tags, TIMESTAMP '2026-06-15 12:00:00' AS updated_at
FROM (SELECT DISTINCT path FROM source_files WHERE path NOT IN (SELECT path FROM files WHERE path IS NOT NULL))
"""


def register_topics(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """The topics table after registering the topic names of tag and subscribe requests."""
    ws = load_workspace(spark, root)
    names = _requests(ws, "tag", "subscribe").select("topic")
    return keys.register_topics(ws["topics"], names, run.as_of, ws["task_topics"], ws["user_topics"])


REGISTER_TOPICS_SQL = """
SELECT * FROM topics
UNION ALL
SELECT (SELECT greatest(coalesce((SELECT max(id) FROM topics), 0), coalesce((SELECT max(topic_id) FROM task_topics), 0),
                        coalesce((SELECT max(topic_id) FROM user_topics), 0)))
       + row_number() OVER (ORDER BY topic) AS id, topic, TIMESTAMP '2026-06-15 12:00:00' AS updated_at
FROM (SELECT DISTINCT topic FROM change_requests
      WHERE op IN ('tag', 'subscribe') AND topic IS NOT NULL AND topic <> ''
        AND topic NOT IN (SELECT topic FROM topics WHERE topic IS NOT NULL))
"""


def wanted_users(requests: DataFrame) -> DataFrame:
    """``user, seq, actor`` named by create and reassign requests (the actor when a create names nobody)."""
    named = requests.where(F.col("user").isNotNull() & (F.col("user") != "")).select("user", "seq", "actor")
    self_ = requests.where(
        (F.col("op") == "create") & (F.col("user").isNull() | (F.col("user") == ""))
    ).select(F.col("actor").alias("user"), "seq", "actor")
    return named.unionByName(self_)


def ensure_users(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """The users table after adding every user named by create and reassign requests."""
    ws = load_workspace(spark, root)
    wanted = wanted_users(_requests(ws, "create", "reassign"))
    return keys.ensure_users(ws["users"], wanted, run.as_of, ws["tasks"], ws["user_topics"])


ENSURE_USERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM change_requests WHERE op IN ('create', 'reassign')),
w AS (SELECT "user" AS name, seq, actor FROM r WHERE "user" IS NOT NULL AND "user" <> ''
      UNION ALL SELECT actor, seq, actor FROM r WHERE op = 'create' AND ("user" IS NULL OR "user" = '')),
f AS (SELECT name, min(seq) AS seq, arg_min(actor, seq) AS actor FROM w
      WHERE name NOT IN (SELECT "user" FROM users) GROUP BY name)
SELECT * FROM users
UNION ALL
SELECT (SELECT greatest(coalesce((SELECT max(id) FROM users), 0), coalesce((SELECT max(user_id) FROM tasks), 0),
                        coalesce((SELECT max(user_id) FROM user_topics), 0)))
       + row_number() OVER (ORDER BY seq, name), name, TIMESTAMP '2026-06-15 12:00:00', actor
FROM f
"""


def link_imported_topics(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Topic ids for every (line, topic name) of the todo.txt lists, new names numbered in name order.

    The topics with the new names are written to a new folder.
    """
    ws = load_workspace(spark, root)
    links, topics = tt.link_imported_topics(tt.parse_todotxt(ws["todo_lines"]), ws["topics"], run.as_of)
    save_tables({"topics": topics}, fresh_dir(spark, "imported-topics"))
    return links


_MAX_TASK_ID_SQL = """greatest(coalesce((SELECT max(id) FROM tasks), 0), coalesce((SELECT max(task_id) FROM task_topics), 0),
                  coalesce((SELECT max(task_id) FROM project_tasks), 0))"""


def _link_sql() -> str:
    from taskmill.plans.reports import PARSE_TODOTXT_SQL

    return f"""
WITH p AS ({PARSE_TODOTXT_SQL}),
pairs AS (SELECT path, line_no, unnest(topics) AS topic FROM p),
known AS (SELECT topic, min(id) AS topic_id FROM topics WHERE topic IS NOT NULL GROUP BY topic),
fresh AS (SELECT topic, coalesce((SELECT max(id) FROM topics), 0) + row_number() OVER (ORDER BY topic) AS topic_id
          FROM (SELECT DISTINCT topic FROM pairs WHERE topic NOT IN (SELECT topic FROM known)))
SELECT pairs.path, pairs.line_no, pairs.topic, coalesce(known.topic_id, fresh.topic_id) AS topic_id,
       known.topic_id IS NULL AS is_new
FROM pairs LEFT JOIN known ON known.topic = pairs.topic LEFT JOIN fresh ON fresh.topic = pairs.topic
"""


LINK_IMPORTED_TOPICS_SQL = _link_sql()


def _import_sql() -> str:
    from taskmill.plans.reports import PARSE_TODOTXT_SQL

    return f"""
WITH p AS ({PARSE_TODOTXT_SQL}),
fresh AS (SELECT coalesce((SELECT max(id) FROM files), 0) + row_number() OVER (ORDER BY path) AS id, path
          FROM (SELECT DISTINCT path FROM p WHERE path NOT IN (SELECT path FROM files WHERE path IS NOT NULL))),
fid AS (SELECT path, min(id) AS id FROM (SELECT id, path FROM files UNION ALL SELECT id, path FROM fresh)
        WHERE path IS NOT NULL GROUP BY path)
SELECT * FROM tasks
UNION ALL
SELECT {_MAX_TASK_ID_SQL} + row_number() OVER (ORDER BY p.path, p.line_no) AS id,
       (SELECT min(id) FROM users WHERE "user" = 'ops.lead') AS user_id, fid.id AS file_id,
       p.line_no AS line_start, NULL AS line_end, p.priority, p.content, NULL AS title, p.status,
       coalesce(p.created_at, '2026-06-15 12:00:00') AS created_at, p.due_date, p.completed_at,
       TIMESTAMP '2026-06-15 12:00:00' AS updated_at
FROM p LEFT JOIN fid ON fid.path = p.path
"""


IMPORT_TODOTXT_SQL = _import_sql()


def _write_and_read(spark: SparkSession, ws, label: str, names: list[str]) -> DataFrame:
    out = fresh_dir(spark, label)
    save_tables(ws, out, names)
    return read_table(spark, out, "tasks")


def build_tasks(
    spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN, extractors: Sequence[str] = ld.EXTRACTORS,
    assign_to_caller: bool = False,
) -> DataFrame:
    """Mine the source tree with the chosen extractors and return the tasks table after the build.

    New tasks have no owner, or the caller, who must be a known user, with ``assign_to_caller``.
    """
    ws = load_workspace(spark, root)
    owner = ld.caller_id(ws["users"], run.actor) if assign_to_caller else None
    if assign_to_caller and owner is None:
        raise ValueError(f"no user is named {run.actor}")
    # The comment and block scanners and the file registration share one pass over the tree;
    # only texts that hold a marker are kept for them.
    corpus = drop_plain_texts(filter_source_files(ws["source_files"])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        after = ld.build_tasks(ws, ws["source_files"], run, owner, corpus, extractors)
        return _write_and_read(spark, after, "build", ["tasks", "files"])
    finally:
        corpus.unpersist()


def import_todotxt(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Import the todo.txt lists as the caller's tasks and return the tasks table after it."""
    ws = load_workspace(spark, root)
    after = ld.import_todotxt(ws, ws["todo_lines"], run)
    return _write_and_read(spark, after, "import", ["tasks", "files", "topics", "task_topics"])
