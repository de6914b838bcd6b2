"""Jobs that apply one kind of change request from the change log to a workspace.

Each job reads the workspace and its ``change_requests`` table, applies the
requests of one kind, writes every table it changed together with the rejected
requests (and a report where the operation has one) to a new folder under the
checkpoint root, and returns the main table read back from that folder. The
folder it read is never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskmill.operators import changes as ch
from taskmill.session import DEFAULT_RUN, RunSettings, fresh_dir
from taskmill.sources.tables import load_workspace, read_table, save_tables


def apply_and_save(outcome: ch.ChangeOutcome, out_dir: str, tables: list[str]) -> str:
    """Write the changed tables, ``rejected`` and (if any) ``report`` under a new folder."""
    save_tables(outcome.workspace, out_dir, tables)
    outcome.rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected.parquet")
    if outcome.report is not None:
        outcome.report.write.mode("errorifexists").parquet(f"{out_dir}/report.parquet")
    return out_dir


def _run(op, spark: SparkSession, root: str, table: str, run: RunSettings, changed: tuple[str, ...] = ()) -> DataFrame:
    """Apply one kind of request, write the changed tables, rejected requests and report to
    a new folder under the checkpoint root, and return ``table`` read back from it."""
    ws = load_workspace(spark, root)
    outcome = op(ws, ws["change_requests"], run)
    out = apply_and_save(outcome, fresh_dir(spark, op.__name__), [table, *changed])
    return read_table(spark, out, table)


def create_tasks(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Tasks after appending one task per accepted create request (new owners and files saved too)."""
    return _run(ch.create_tasks, spark, root, "tasks", run, ("users", "files"))


def update_tasks(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Tasks after patching fields from update requests."""
    return _run(ch.update_tasks, spark, root, "tasks", run)


def set_status(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Tasks after status and done requests."""
    return _run(ch.set_status, spark, root, "tasks", run)


def set_priority(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Tasks after priority requests."""
    return _run(ch.set_priority, spark, root, "tasks", run)


def set_deadline(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Tasks after deadline requests."""
    return _run(ch.set_deadline, spark, root, "tasks", run)


def rename_tasks(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Tasks after rename requests."""
    return _run(ch.rename_tasks, spark, root, "tasks", run)


def delete_tasks(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Tasks left after delete requests (their topic links and memberships are removed too)."""
    return _run(ch.delete_tasks, spark, root, "tasks", run, ("task_topics", "project_tasks"))


def tag_tasks(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Topic links after tag requests (new topics saved too)."""
    return _run(ch.tag_tasks, spark, root, "task_topics", run, ("topics",))


def reassign_tasks(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Tasks after reassign requests (new owners saved too)."""
    return _run(ch.reassign_tasks, spark, root, "tasks", run, ("users",))


def reassign_all(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Tasks after reassign-all requests (new target users saved too)."""
    return _run(ch.reassign_all, spark, root, "tasks", run, ("users",))


def subscribe_users(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Subscriptions after subscribe requests (new users and topics saved too)."""
    return _run(ch.subscribe_users, spark, root, "user_topics", run, ("users", "topics"))


def unsubscribe_users(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Subscriptions left after unsubscribe requests; the report lists topics left orphaned."""
    return _run(ch.unsubscribe_users, spark, root, "user_topics", run)


def add_users(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Users after add requests."""
    return _run(ch.add_users, spark, root, "users", run)


def remove_users(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Users left after safe remove requests."""
    return _run(ch.remove_users, spark, root, "users", run)


def force_delete_users(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Users left after forced delete requests; the report counts the tasks each leaves behind."""
    return _run(ch.force_delete_users, spark, root, "users", run)


def prune_users(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Users left after removing everyone (but the caller) who owns no task; the report counts them."""
    outcome = ch.prune_users(load_workspace(spark, root), run)
    out = apply_and_save(outcome, fresh_dir(spark, "prune_users"), ["users"])
    return read_table(spark, out, "users")


def validate_change_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each distinct request with the reason it is malformed (NULL when well-formed).

    The malformed requests are written to ``<out>/quarantine.parquet`` with their
    reason and the well-formed ones, unchanged, to ``<out>/requests.parquet``
    (``out`` defaults to a new folder under the checkpoint root), so the change
    jobs can read a clean log.
    """
    verdicts, good, quarantined = ch.validate_change_requests(load_workspace(spark, root)["change_requests"])
    out = out or fresh_dir(spark, "validated")
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine.parquet")
    good.write.mode("errorifexists").parquet(f"{out}/requests.parquet")
    return verdicts


# Requests of one op, each seq once.
_REQ = "(SELECT DISTINCT * FROM change_requests WHERE op IN ({ops}))"


def _single_field_sql(ops: str, field: str, value: str, reject: str) -> str:
    return f"""
WITH r AS {_REQ.format(ops=ops)},
w AS (SELECT task_id, arg_max({value}, seq) AS v FROM r WHERE NOT ({reject}) AND task_id IS NOT NULL GROUP BY task_id)
SELECT t.* REPLACE (CASE WHEN w.task_id IS NOT NULL THEN w.v ELSE t.{field} END AS {field},
                    CASE WHEN w.task_id IS NOT NULL THEN TIMESTAMP '2026-06-15 12:00:00' ELSE t.updated_at END
                      AS updated_at)
FROM tasks t LEFT JOIN w ON w.task_id = t.id
"""


SET_STATUS_SQL = _single_field_sql(
    "'status', 'done'", "status", "CASE WHEN op = 'done' THEN 'DONE' ELSE status END",
    "op = 'status' AND (status IS NULL OR status = '')",
)
SET_PRIORITY_SQL = _single_field_sql("'priority'", "priority", "priority", "priority IS NULL")
SET_DEADLINE_SQL = _single_field_sql("'deadline'", "due_date", "due_date", "due_date IS NULL OR due_date = ''")
RENAME_TASKS_SQL = _single_field_sql("'rename'", "content", "content", "content IS NULL OR content = ''")

DELETE_TASKS_SQL = f"""
WITH r AS {_REQ.format(ops="'delete'")}
SELECT * FROM tasks t
WHERE t.id NOT IN (SELECT task_id FROM r WHERE task_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.task_id IS NULL AND r.title_match = t.title)
"""

UPDATE_TASKS_SQL = f"""
WITH r AS (SELECT * FROM {_REQ.format(ops="'update'")}
           WHERE (task_id IS NOT NULL OR title_match IS NOT NULL)
             AND NOT (content IS NULL AND title IS NULL AND priority IS NULL AND status IS NULL AND due_date IS NULL)),
m AS (SELECT r.*, r.task_id AS tid FROM r WHERE r.task_id IS NOT NULL
      UNION ALL SELECT r.*, t.id FROM r JOIN tasks t ON t.title = r.title_match WHERE r.task_id IS NULL),
w AS (SELECT tid,
        arg_max(content, seq) FILTER (WHERE content IS NOT NULL) AS c,
        bool_or(content IS NOT NULL) AS sc,
        arg_max(title, seq) FILTER (WHERE title IS NOT NULL) AS ti,
        bool_or(title IS NOT NULL) AS st,
        arg_max(priority, seq) FILTER (WHERE priority IS NOT NULL) AS p,
        bool_or(priority IS NOT NULL) AS sp,
        arg_max(status, seq) FILTER (WHERE status IS NOT NULL) AS s,
        bool_or(status IS NOT NULL) AS ss,
        arg_max(due_date, seq) FILTER (WHERE due_date IS NOT NULL) AS d,
        bool_or(due_date IS NOT NULL) AS sd
      FROM m GROUP BY tid)
SELECT t.id, t.user_id, t.file_id, t.line_start, t.line_end,
  CASE WHEN sp THEN p ELSE t.priority END AS priority,
  CASE WHEN sc THEN c ELSE t.content END AS content,
  CASE WHEN st THEN ti ELSE t.title END AS title,
  CASE WHEN ss THEN s ELSE t.status END AS status,
  t.created_at,
  CASE WHEN sd THEN d ELSE t.due_date END AS due_date,
  t.completed_at,
  CASE WHEN w.tid IS NOT NULL THEN TIMESTAMP '2026-06-15 12:00:00' ELSE t.updated_at END AS updated_at
FROM tasks t LEFT JOIN w ON w.tid = t.id
"""

PRUNE_USERS_SQL = """
SELECT * FROM users u
WHERE "user" = 'ops.lead' OR EXISTS (SELECT 1 FROM tasks t WHERE t.user_id = u.id)
"""

REMOVE_USERS_SQL = f"""
WITH r AS {_REQ.format(ops="'user_remove'")},
ok AS (SELECT "user" FROM r
       WHERE "user" IN (SELECT "user" FROM users)
         AND "user" NOT IN (SELECT u."user" FROM users u JOIN tasks t ON t.user_id = u.id)
         AND "user" <> actor)
SELECT * FROM users WHERE "user" NOT IN (SELECT "user" FROM ok)
"""

FORCE_DELETE_USERS_SQL = f"""
WITH r AS {_REQ.format(ops="'user_del'")},
ok AS (SELECT "user" FROM r WHERE "user" IN (SELECT "user" FROM users) AND "user" <> actor)
SELECT * FROM users WHERE "user" NOT IN (SELECT "user" FROM ok)
"""

ADD_USERS_SQL = f"""
WITH r AS {_REQ.format(ops="'user_add'")},
ok AS (SELECT * FROM r
       WHERE "user" IS NOT NULL AND "user" <> '' AND "user" NOT IN (SELECT "user" FROM users)
         AND seq = (SELECT min(seq) FROM r r2 WHERE r2."user" = r."user"))
SELECT * FROM users
UNION ALL
SELECT (SELECT greatest(coalesce((SELECT max(id) FROM users), 0), coalesce((SELECT max(user_id) FROM tasks), 0),
                        coalesce((SELECT max(user_id) FROM user_topics), 0)))
       + row_number() OVER (ORDER BY seq), "user", TIMESTAMP '2026-06-15 12:00:00', actor
FROM ok
"""

TAG_TASKS_SQL = f"""
WITH r AS (SELECT * FROM {_REQ.format(ops="'tag'")}
           WHERE topic IS NOT NULL AND topic <> '' AND task_id IN (SELECT id FROM tasks)),
mp AS (SELECT greatest(coalesce((SELECT max(id) FROM topics), 0), coalesce((SELECT max(topic_id) FROM task_topics), 0),
                       coalesce((SELECT max(topic_id) FROM user_topics), 0)) AS m),
newt AS (SELECT (SELECT m FROM mp) + row_number() OVER (ORDER BY topic) AS id, topic
         FROM (SELECT DISTINCT topic FROM r WHERE topic NOT IN (SELECT topic FROM topics WHERE topic IS NOT NULL))),
allt AS (SELECT topic, min(id) AS id FROM (SELECT id, topic FROM topics UNION ALL SELECT id, topic FROM newt)
         WHERE topic IS NOT NULL GROUP BY topic)
SELECT * FROM task_topics
UNION ALL
SELECT * FROM (SELECT DISTINCT r.task_id, allt.id AS topic_id FROM r JOIN allt ON allt.topic = r.topic) n
WHERE NOT EXISTS (SELECT 1 FROM task_topics x WHERE x.task_id = n.task_id AND x.topic_id = n.topic_id)
"""

_MU = """greatest(coalesce((SELECT max(id) FROM users), 0), coalesce((SELECT max(user_id) FROM tasks), 0),
                  coalesce((SELECT max(user_id) FROM user_topics), 0))"""
_MT = """greatest(coalesce((SELECT max(id) FROM tasks), 0), coalesce((SELECT max(task_id) FROM task_topics), 0),
                  coalesce((SELECT max(task_id) FROM project_tasks), 0))"""
_AS_OF = "TIMESTAMP '2026-06-15 12:00:00'"


def _new_users_sql(wanted: str) -> str:
    """Users named in ``wanted`` (name, seq, actor) that do not exist, with their new ids; then all ids by name."""
    return f"""
nu AS (SELECT name, min(seq) AS s FROM {wanted} WHERE name IS NOT NULL AND name <> ''
         AND name NOT IN (SELECT "user" FROM users) GROUP BY name),
nuid AS (SELECT name, {_MU} + row_number() OVER (ORDER BY s, name) AS id FROM nu),
uid AS (SELECT "user" AS name, min(id) AS id FROM users GROUP BY "user" UNION ALL SELECT name, id FROM nuid)"""


CREATE_TASKS_SQL = f"""
WITH r AS {_REQ.format(ops="'create'")},
ok AS (SELECT *, CASE WHEN "user" IS NULL OR "user" = '' THEN actor ELSE "user" END AS name
       FROM r WHERE content IS NOT NULL AND content <> ''),
{_new_users_sql("ok")},
nf AS (SELECT path, coalesce((SELECT max(id) FROM files), 0) + row_number() OVER (ORDER BY path) AS id
       FROM (SELECT DISTINCT path FROM ok WHERE path IS NOT NULL
             AND path NOT IN (SELECT path FROM files WHERE path IS NOT NULL))),
fid AS (SELECT path, min(id) AS id FROM (SELECT path, id FROM files UNION ALL SELECT path, id FROM nf)
        WHERE path IS NOT NULL GROUP BY path)
SELECT * FROM tasks
UNION ALL
SELECT {_MT} + row_number() OVER (ORDER BY ok.seq), uid.id, fid.id, NULL, NULL, ok.priority, ok.content,
       nullif(ok.title, ''), CASE WHEN ok.status IS NULL OR ok.status = '' THEN 'TODO' ELSE ok.status END,
       '2026-06-15 12:00:00', nullif(ok.due_date, ''), NULL, {_AS_OF}
FROM ok LEFT JOIN uid ON uid.name = ok.name LEFT JOIN fid ON fid.path = ok.path
"""

REASSIGN_TASKS_SQL = f"""
WITH r AS {_REQ.format(ops="'reassign'")},
ok AS (SELECT *, coalesce(unassign, false) AS un, "user" AS name FROM r
       WHERE task_id IN (SELECT id FROM tasks) AND (coalesce(unassign, false) OR ("user" IS NOT NULL AND "user" <> ''))),
naming AS (SELECT * FROM ok WHERE NOT un),
{_new_users_sql("naming")},
last AS (SELECT task_id, max(seq) AS seq FROM ok GROUP BY task_id),
w AS (SELECT ok.task_id, CASE WHEN ok.un THEN NULL ELSE uid.id END AS v
      FROM ok JOIN last USING (task_id, seq) LEFT JOIN uid ON uid.name = ok.name)
SELECT t.* REPLACE (CASE WHEN w.task_id IS NOT NULL THEN w.v ELSE t.user_id END AS user_id,
                    CASE WHEN w.task_id IS NOT NULL THEN {_AS_OF} ELSE t.updated_at END AS updated_at)
FROM tasks t LEFT JOIN w ON w.task_id = t.id
"""

REASSIGN_ALL_SQL = f"""
WITH r AS {_REQ.format(ops="'reassign_all'")},
ok AS (SELECT *, coalesce(unassign, false) AS un FROM r
       WHERE "user" IN (SELECT "user" FROM users) AND (coalesce(unassign, false) OR (to_user IS NOT NULL AND to_user <> ''))),
hits AS (SELECT ok.*, t.id AS tid FROM ok JOIN users u ON u."user" = ok."user" JOIN tasks t ON t.user_id = u.id),
movers AS (SELECT DISTINCT seq, to_user AS name, actor FROM hits WHERE NOT un),
{_new_users_sql("movers")},
last AS (SELECT tid, max(seq) AS seq FROM hits GROUP BY tid),
w AS (SELECT hits.tid, CASE WHEN hits.un THEN NULL ELSE uid.id END AS v
      FROM hits JOIN last USING (tid, seq) LEFT JOIN uid ON uid.name = hits.to_user)
SELECT t.* REPLACE (CASE WHEN w.tid IS NOT NULL THEN w.v ELSE t.user_id END AS user_id,
                    CASE WHEN w.tid IS NOT NULL THEN {_AS_OF} ELSE t.updated_at END AS updated_at)
FROM tasks t LEFT JOIN w ON w.tid = t.id
"""

SUBSCRIBE_USERS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN "user" IS NULL OR "user" = '' THEN actor ELSE "user" END AS who
           FROM {_REQ.format(ops="'subscribe'")}),
ok AS (SELECT * FROM r WHERE topic IS NOT NULL AND topic <> ''
         AND (who = actor OR who IN (SELECT "user" FROM users))),
actors AS (SELECT actor AS name, seq FROM ok),
{_new_users_sql("actors")},
nt AS (SELECT topic, greatest(coalesce((SELECT max(id) FROM topics), 0), coalesce((SELECT max(topic_id) FROM task_topics), 0),
                              coalesce((SELECT max(topic_id) FROM user_topics), 0)) + row_number() OVER (ORDER BY topic) AS id
       FROM (SELECT DISTINCT topic FROM ok WHERE topic NOT IN (SELECT topic FROM topics WHERE topic IS NOT NULL))),
tid AS (SELECT topic, min(id) AS id FROM (SELECT topic, id FROM topics UNION ALL SELECT topic, id FROM nt)
        WHERE topic IS NOT NULL GROUP BY topic),
pairs AS (SELECT DISTINCT uid.id AS user_id, tid.id AS topic_id FROM ok JOIN uid ON uid.name = ok.who
          JOIN tid ON tid.topic = ok.topic)
SELECT * FROM user_topics
UNION ALL
SELECT user_id, topic_id, {_AS_OF} FROM pairs
WHERE NOT EXISTS (SELECT 1 FROM user_topics x WHERE x.user_id = pairs.user_id AND x.topic_id = pairs.topic_id)
"""

UNSUBSCRIBE_USERS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN "user" IS NULL OR "user" = '' THEN actor ELSE "user" END AS who
           FROM {_REQ.format(ops="'unsubscribe'")}),
ok AS (SELECT * FROM r WHERE who IN (SELECT "user" FROM users) AND topic IN (SELECT topic FROM topics WHERE topic IS NOT NULL)),
gone AS (SELECT DISTINCT u.id AS user_id, p.id AS topic_id FROM ok JOIN users u ON u."user" = ok.who
         JOIN topics p ON p.topic = ok.topic)
SELECT * FROM user_topics ut
WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.user_id = ut.user_id AND g.topic_id = ut.topic_id)
"""

VALIDATE_CHANGE_REQUESTS_SQL = """
SELECT DISTINCT seq, op,
  CASE
    WHEN op IS NULL OR op NOT IN ('create', 'update', 'status', 'done', 'priority', 'deadline', 'rename', 'delete',
      'tag', 'reassign', 'reassign_all', 'subscribe', 'unsubscribe', 'user_add', 'user_remove', 'user_prune',
      'user_del') THEN 'unknown op'
    WHEN (op IN ('update', 'delete') AND task_id IS NULL AND title_match IS NULL)
      OR (op IN ('status', 'done', 'priority', 'deadline', 'rename', 'tag', 'reassign') AND task_id IS NULL)
      THEN 'no selector'
    WHEN op IN ('create', 'rename') AND (content IS NULL OR content = '') THEN 'empty content'
    WHEN op = 'update' AND content IS NULL AND title IS NULL AND priority IS NULL AND status IS NULL
      AND due_date IS NULL THEN 'no field'
    WHEN op = 'status' AND (status IS NULL OR status = '') THEN 'empty status'
    WHEN op = 'priority' AND priority IS NULL THEN 'no priority'
    WHEN op = 'deadline' AND (due_date IS NULL OR due_date = '') THEN 'empty due date'
    WHEN op IN ('tag', 'subscribe', 'unsubscribe') AND (topic IS NULL OR topic = '') THEN 'empty topic'
    WHEN (op = 'reassign' AND NOT coalesce(unassign, false) AND ("user" IS NULL OR "user" = ''))
      OR (op = 'reassign_all' AND NOT coalesce(unassign, false) AND (to_user IS NULL OR to_user = ''))
      THEN 'no target'
    WHEN op IN ('user_add', 'user_remove', 'user_del', 'reassign_all') AND ("user" IS NULL OR "user" = '')
      THEN 'empty name'
  END AS reason
FROM change_requests
"""
