"""Jobs that review a workspace over time: snapshots compared, status histories, topics and projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskmill.operators import history as hi
from taskmill.operators import review as rv
from taskmill.operators import stats as st
from taskmill.plans.reports import DAY_SQL
from taskmill.schema import TASKS
from taskmill.session import DEFAULT_RUN, RunSettings
from taskmill.sources.tables import load_workspace


def task_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every task added, removed or edited since the earlier snapshot, field by field."""
    ws = load_workspace(spark, root)
    return rv.task_changes(ws["tasks"], ws["tasks_before"])


TASK_CHANGE_AUDIT_SQL = "\nUNION ALL\n".join([
    "SELECT id, 'added' AS change, 'id' AS field, NULL AS old_value, id::VARCHAR AS new_value FROM tasks ANTI JOIN tasks_before USING (id)",
    "SELECT id, 'removed', 'id', id::VARCHAR, NULL FROM tasks_before ANTI JOIN tasks USING (id)",
    *[f"SELECT a.id, 'edited', '{f.name}', b.{f.name}::VARCHAR, a.{f.name}::VARCHAR FROM tasks a JOIN tasks_before b ON a.id = b.id "
      f"WHERE a.{f.name} IS DISTINCT FROM b.{f.name}" for f in TASKS.fields if f.name in rv.COMPARED],
])


def file_churn(spark: SparkSession, root: str) -> DataFrame:
    """Files ranked by how much their number of tasks changed since the earlier snapshot."""
    ws = load_workspace(spark, root)
    return rv.file_churn(ws["tasks"], ws["tasks_before"], ws["files"])


FILE_CHURN_SQL = """
WITH a AS (SELECT file_id, count(*)::BIGINT AS n FROM tasks WHERE file_id IS NOT NULL GROUP BY 1),
b AS (SELECT file_id, count(*)::BIGINT AS n FROM tasks_before WHERE file_id IS NOT NULL GROUP BY 1),
c AS (SELECT file_id, coalesce(b.n, 0) AS count_before, coalesce(a.n, 0) AS count_after FROM a FULL JOIN b USING (file_id))
SELECT c.file_id, f.path, count_before, count_after, count_after - count_before AS change,
       rank() OVER (ORDER BY abs(count_after - count_before) DESC) AS pos
FROM c LEFT JOIN files f ON f.id = c.file_id WHERE count_after <> count_before
"""


def topic_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of topics that share tasks, with the number of tasks."""
    ws = load_workspace(spark, root)
    return rv.topic_cooccurrence(ws["task_topics"], ws["topics"])


TOPIC_COOCCURRENCE_SQL = """
SELECT a.topic_id AS topic_a, b.topic_id AS topic_b, any_value(x.topic) AS name_a, any_value(y.topic) AS name_b,
       count(DISTINCT a.task_id)::BIGINT AS shared_tasks
FROM task_topics a JOIN task_topics b ON a.task_id = b.task_id AND a.topic_id < b.topic_id
JOIN topics x ON x.id = a.topic_id JOIN topics y ON y.id = b.topic_id GROUP BY 1, 2
"""


def project_report(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Each project's open, done and overdue tasks and the people working on it."""
    ws = load_workspace(spark, root)
    return st.project_report(ws["projects"], ws["project_tasks"], ws["tasks"], run.today_text)


_OPEN_SQL = "status IS NOT NULL AND status <> 'DONE'"
_OVERDUE_SQL = f"{_OPEN_SQL} AND due_date IS NOT NULL AND due_date < '2026-06-15'"

PROJECT_REPORT_SQL = f"""
WITH p AS (SELECT pt.project_id, t.* FROM (SELECT DISTINCT project_id, task_id FROM project_tasks) pt LEFT JOIN tasks t ON t.id = pt.task_id),
c AS (SELECT project_id, count(id) AS tasks, count(*) FILTER ({_OPEN_SQL}) AS open, count(*) FILTER (status = 'DONE') AS done,
             count(*) FILTER ({_OVERDUE_SQL}) AS overdue, count(DISTINCT user_id) FILTER ({_OPEN_SQL}) AS owners,
             count(*) FILTER (id IS NULL) AS missing_tasks FROM p GROUP BY 1)
SELECT coalesce(j.id, c.project_id) AS project_id, j.project,
       {', '.join(f'coalesce({x}, 0)::BIGINT AS {x}' for x in ('tasks', 'open', 'done', 'overdue', 'owners', 'missing_tasks'))}
FROM projects j FULL JOIN c ON c.project_id = j.id
"""


def subscription_digest(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """What is open, overdue and changed in the last week in each topic that somebody follows."""
    ws = load_workspace(spark, root)
    return st.subscription_digest(ws["user_topics"], ws["users"], ws["topics"], ws["task_topics"], ws["tasks"], run.as_of)


SUBSCRIPTION_DIGEST_SQL = f"""
WITH c AS (SELECT tt.topic_id, count(*) FILTER ({_OPEN_SQL}) AS open, count(*) FILTER ({_OVERDUE_SQL}) AS overdue,
                  count(*) FILTER (updated_at > TIMESTAMP '2026-06-08 12:00:00' AND updated_at <= TIMESTAMP '2026-06-15 12:00:00') AS changed
           FROM (SELECT DISTINCT * FROM task_topics) tt JOIN tasks t ON t.id = tt.task_id GROUP BY 1)
SELECT ut.user_id, u."user", ut.topic_id, p.topic,
       {', '.join(f'coalesce({x}, 0)::BIGINT AS {x}' for x in ('open', 'overdue', 'changed'))}
FROM user_topics ut JOIN users u ON u.id = ut.user_id JOIN topics p ON p.id = ut.topic_id LEFT JOIN c ON c.topic_id = ut.topic_id
"""


def status_history(spark: SparkSession, root: str) -> DataFrame:
    """When each task entered and left each status."""
    ws = load_workspace(spark, root)
    return hi.status_history(ws["tasks"], ws["change_requests"])


STATUS_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM change_requests),
e AS (SELECT task_id AS id, seq, requested_at, CASE WHEN op = 'done' THEN 'DONE' ELSE status END AS status FROM r
      WHERE op = 'done' OR op = 'status' AND status <> ''
      UNION ALL SELECT coalesce(task_id, t.id), seq, requested_at, r.status
      FROM r LEFT JOIN (SELECT id, title FROM tasks WHERE title IS NOT NULL) t ON r.task_id IS NULL AND t.title = r.title_match
      WHERE op = 'update' AND r.status IS NOT NULL),
s AS (SELECT id, NULL AS seq, NULL AS time, status FROM tasks
      UNION ALL SELECT id, seq, max(requested_at) OVER (PARTITION BY id ORDER BY seq), status FROM e WHERE id IN (SELECT id FROM tasks)),
c AS (SELECT *, seq IS NULL OR status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS new FROM s)
SELECT id, (row_number() OVER w)::INT AS period, status, time AS valid_from, lead(time) OVER w AS valid_to
FROM c WHERE new WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)
"""


def backlog_history(spark: SparkSession, root: str) -> DataFrame:
    """Day by day: tasks created, finished and reopened, and how many stayed open."""
    ws = load_workspace(spark, root)
    history = hi.status_history(ws["tasks"], ws["change_requests"]).checkpoint()
    return hi.backlog_history(ws["tasks"], ws["change_requests"], history)


BACKLOG_HISTORY_SQL = f"""
WITH h AS ({STATUS_HISTORY_SQL}),
t AS (SELECT * FROM (SELECT id, {DAY_SQL.format(c='created_at')} AS born FROM tasks) WHERE born IS NOT NULL),
p AS (SELECT h.*, born, valid_from::DATE AS began, lag(h.status) OVER (PARTITION BY h.id ORDER BY period) AS before FROM h JOIN t ON t.id = h.id),
d AS (SELECT unnest(generate_series(min(requested_at)::DATE, max(requested_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM change_requests)
SELECT day, (SELECT count(*) FROM t WHERE born = day)::BIGINT AS created,
       (SELECT count(*) FROM p WHERE began = day AND status = 'DONE')::BIGINT AS finished,
       (SELECT count(*) FROM p WHERE began = day AND before = 'DONE')::BIGINT AS reopened,
       (SELECT count(*) FROM p WHERE born <= day AND (began IS NULL OR began <= day) AND (valid_to IS NULL OR valid_to::DATE > day)
                                 AND {_OPEN_SQL})::BIGINT AS open
FROM d
"""


def completion_times(spark: SparkSession, root: str) -> DataFrame:
    """How many days the tasks of each topic take until they are first done."""
    ws = load_workspace(spark, root)
    history = hi.status_history(ws["tasks"], ws["change_requests"])
    return hi.completion_times(ws["tasks"], ws["task_topics"], ws["topics"], history)


COMPLETION_TIMES_SQL = f"""
WITH h AS ({STATUS_HISTORY_SQL}),
f AS (SELECT id, min(valid_from)::DATE AS done FROM h WHERE status = 'DONE' AND valid_from IS NOT NULL GROUP BY id),
d AS (SELECT id, datediff('day', born, done) AS days
      FROM (SELECT t.id, {DAY_SQL.format(c='t.created_at')} AS born, done FROM tasks t JOIN f ON f.id = t.id) WHERE done >= born),
l AS (SELECT topic_id, days, cume_dist() OVER (PARTITION BY topic_id ORDER BY days) AS share
      FROM (SELECT DISTINCT * FROM task_topics) tt JOIN d ON d.id = tt.task_id)
SELECT p.id AS topic_id, p.topic, count(*)::BIGINT AS finished, (min(days) FILTER (share >= 0.5))::INT AS median_days,
       (min(days) FILTER (share >= 0.9))::INT AS p90_days
FROM l JOIN topics p ON p.id = l.topic_id GROUP BY p.id, p.topic
"""
