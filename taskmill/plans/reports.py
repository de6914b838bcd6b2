"""Report jobs: read a workspace folder and answer list, filter and count queries.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the
tables, and returns a DataFrame. Parameters that a user would pass on the
command line (owner, topic, clock) are keyword arguments with the values of the
standard report run. The ``*_SQL`` constants state the same results in plain
SQL over the same tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskmill.operators import query as q
from taskmill.operators import stats as st
from taskmill.operators import todotxt as tt
from taskmill.session import DEFAULT_RUN, RunSettings
from taskmill.sources.tables import load_workspace

REPORT_USER = "buildbot"
REPORT_TOPIC = "work"
REPORT_FILE_ID = 101
REPORT_IDS = (101, 102, 2)
REPORT_PRIORITY = 1


# --- listing and filters -------------------------------------------------------------


def list_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Every task with its display title (first 50 characters of content when untitled)."""
    return q.list_tasks(load_workspace(spark, root)["tasks"])


LIST_TASKS_SQL = """
SELECT id, coalesce(title, substring(content, 1, 50)) AS title, status, priority, due_date, created_at
FROM tasks
"""


def filter_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Tasks whose status is set and is not exactly DONE."""
    return q.filter_incomplete(load_workspace(spark, root)["tasks"])


FILTER_INCOMPLETE_SQL = "SELECT * FROM tasks WHERE status IS NOT NULL AND status <> 'DONE'"


def filter_done(spark: SparkSession, root: str) -> DataFrame:
    """Tasks whose status is exactly DONE."""
    return q.filter_done(load_workspace(spark, root)["tasks"])


FILTER_DONE_SQL = "SELECT * FROM tasks WHERE status = 'DONE'"


def filter_late(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Tasks due (as text) before the current time stamp text, done ones included."""
    return q.filter_late(load_workspace(spark, root)["tasks"], run.as_of_text)


FILTER_LATE_SQL = "SELECT * FROM tasks WHERE due_date < '2026-06-15 12:00:00'"


def filter_priority(spark: SparkSession, root: str, priority: int = REPORT_PRIORITY) -> DataFrame:
    """Tasks with exactly this priority."""
    return q.filter_priority(load_workspace(spark, root)["tasks"], priority)


FILTER_PRIORITY_SQL = "SELECT * FROM tasks WHERE priority = 1"


def filter_id(spark: SparkSession, root: str, ids=REPORT_IDS) -> DataFrame:
    """Tasks looked up by id."""
    return q.filter_ids(load_workspace(spark, root)["tasks"], ids)


FILTER_ID_SQL = "SELECT * FROM tasks WHERE id IN (101, 102, 2)"


def filter_topic(spark: SparkSession, root: str, topic: str = REPORT_TOPIC) -> DataFrame:
    """Tasks carrying the named topic."""
    ws = load_workspace(spark, root)
    return q.filter_topic(ws["tasks"], ws["task_topics"], ws["topics"], topic)


FILTER_TOPIC_SQL = """
SELECT * FROM tasks t WHERE EXISTS (
  SELECT 1 FROM task_topics tt JOIN topics p ON p.id = tt.topic_id
  WHERE tt.task_id = t.id AND p.topic = 'work')
"""


def filter_user(spark: SparkSession, root: str, user: str = REPORT_USER) -> DataFrame:
    """Tasks owned by the named user; an unknown name raises."""
    ws = load_workspace(spark, root)
    return q.filter_user(ws["tasks"], ws["users"], user)


FILTER_USER_SQL = "SELECT * FROM tasks WHERE user_id IN (SELECT id FROM users WHERE \"user\" = 'buildbot')"


def filter_file(spark: SparkSession, root: str, file_id: int = REPORT_FILE_ID) -> DataFrame:
    """Tasks from the exact path of one registered file (the path of file ``file_id``)."""
    ws = load_workspace(spark, root)
    path_row = ws["files"].where(F.col("id") == file_id).select("path").first()
    path = path_row[0] if path_row else None
    if path is None:
        return ws["tasks"].limit(0)
    return q.filter_file(ws["tasks"], ws["files"], path)


FILTER_FILE_SQL = """
SELECT * FROM tasks WHERE file_id IN (
  SELECT id FROM files WHERE path = (SELECT path FROM files WHERE id = 101))
"""


def sort_tasks(spark: SparkSession, root: str) -> DataFrame:
    """List rows with their position, newest creation first and id breaking ties."""
    return q.sort_tasks(load_workspace(spark, root)["tasks"])


SORT_TASKS_SQL = """
SELECT id, coalesce(title, substring(content, 1, 50)) AS title, status, priority, due_date, created_at,
       row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS pos
FROM tasks
"""


def query_tasks(
    spark: SparkSession, root: str, user: str = REPORT_USER, topic: str = REPORT_TOPIC
) -> DataFrame:
    """Open tasks of one owner carrying one topic, with display titles, newest first."""
    ws = load_workspace(spark, root)
    return q.query_tasks(ws["tasks"], ws["users"], ws["task_topics"], ws["topics"], user=user, topic=topic, incomplete=True)


QUERY_TASKS_SQL = """
SELECT id, coalesce(title, substring(content, 1, 50)) AS title, status, priority, due_date, created_at,
       row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS pos
FROM tasks t
WHERE user_id IN (SELECT id FROM users WHERE "user" = 'buildbot')
  AND status IS NOT NULL AND status <> 'DONE'
  AND EXISTS (SELECT 1 FROM task_topics tt JOIN topics p ON p.id = tt.topic_id
              WHERE tt.task_id = t.id AND p.topic = 'work')
"""


def user_subscriptions(spark: SparkSession, root: str, user: str = REPORT_USER) -> DataFrame:
    """One user's subscriptions to existing topics, by topic name."""
    ws = load_workspace(spark, root)
    return q.user_subscriptions(ws["users"], ws["user_topics"], ws["topics"], user).orderBy("topic", "topic_id")


USER_SUBSCRIPTIONS_SQL = """
SELECT ut.topic_id, p.topic, ut.subscribed_at
FROM user_topics ut JOIN topics p ON p.id = ut.topic_id
WHERE ut.user_id IN (SELECT id FROM users WHERE "user" = 'buildbot')
ORDER BY p.topic, ut.topic_id
"""


def task_topic_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each task's sorted topic names."""
    ws = load_workspace(spark, root)
    return q.task_topic_lists(ws["task_topics"], ws["topics"])


TASK_TOPIC_LISTS_SQL = """
SELECT tt.task_id, list_sort(list(p.topic), 'ASC', 'NULLS FIRST') AS topics
FROM task_topics tt JOIN topics p ON p.id = tt.topic_id
GROUP BY tt.task_id
"""


def idle_users(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Users other than the caller who own no task."""
    ws = load_workspace(spark, root)
    return q.idle_users(ws["users"], ws["tasks"], run.actor)


IDLE_USERS_SQL = """
SELECT id, "user" FROM users u
WHERE "user" IS DISTINCT FROM 'ops.lead'
  AND NOT EXISTS (SELECT 1 FROM tasks t WHERE t.user_id = u.id)
"""


def orphan_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topics with no links and no subscribers."""
    ws = load_workspace(spark, root)
    return q.orphan_topics(ws["topics"], ws["task_topics"], ws["user_topics"])


ORPHAN_TOPICS_SQL = """
SELECT id, topic FROM topics p
WHERE NOT EXISTS (SELECT 1 FROM task_topics tt WHERE tt.topic_id = p.id)
  AND NOT EXISTS (SELECT 1 FROM user_topics ut WHERE ut.topic_id = p.id)
"""


# --- counts ----------------------------------------------------------------------------


def total_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Number of task rows."""
    return st.total_tasks(load_workspace(spark, root)["tasks"])


TOTAL_TASKS_SQL = "SELECT count(*)::BIGINT AS n FROM tasks"


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tasks per exact status text."""
    return st.status_counts(load_workspace(spark, root)["tasks"])


STATUS_COUNTS_SQL = "SELECT status, count(*)::BIGINT AS count FROM tasks GROUP BY status"


def priority_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tasks per priority, NULL labelled None and shown first."""
    return st.priority_counts(load_workspace(spark, root)["tasks"])


PRIORITY_COUNTS_SQL = """
SELECT coalesce(CAST(priority AS VARCHAR), 'None') AS priority_level, count(*)::BIGINT AS count
FROM tasks GROUP BY priority ORDER BY priority NULLS FIRST
"""

# A task date names a day when it has the shape YYYY-MM-DD or YYYY-MM-DD HH:MM:SS and
# the calendar accepts it.
DAY_SQL = """CASE
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    THEN CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS DATE)
END"""


def created_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tasks per creation day, ten latest days, invalid dates as one NULL day ranked earliest."""
    return st.created_counts(load_workspace(spark, root)["tasks"])


CREATED_COUNTS_SQL = f"""
SELECT {DAY_SQL.format(c='created_at')} AS date, count(*)::BIGINT AS count
FROM tasks WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1 DESC NULLS LAST LIMIT 10
"""


def completed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tasks per completion day, ten latest days, whatever the status."""
    return st.completed_counts(load_workspace(spark, root)["tasks"])


COMPLETED_COUNTS_SQL = f"""
SELECT {DAY_SQL.format(c='completed_at')} AS date, count(*)::BIGINT AS count
FROM tasks WHERE completed_at IS NOT NULL GROUP BY 1 ORDER BY 1 DESC NULLS LAST LIMIT 10
"""


def due_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tasks per raw due text."""
    return st.due_counts(load_workspace(spark, root)["tasks"])


DUE_COUNTS_SQL = """
SELECT due_date, count(*)::BIGINT AS count FROM tasks WHERE due_date IS NOT NULL
GROUP BY due_date ORDER BY due_date
"""


def overdue_count(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Open tasks due (as text) before today."""
    return st.overdue_count(load_workspace(spark, root)["tasks"], run.today_text)


OVERDUE_COUNT_SQL = """
SELECT count(*)::BIGINT AS n FROM tasks
WHERE due_date IS NOT NULL AND status IS NOT NULL AND status <> 'DONE' AND due_date < '2026-06-15'
"""


def topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Links per topic name, zero for names without links."""
    ws = load_workspace(spark, root)
    return st.topic_counts(ws["topics"], ws["task_topics"])


TOPIC_COUNTS_SQL = """
SELECT p.topic, count(tt.topic_id)::BIGINT AS count
FROM topics p LEFT JOIN task_topics tt ON tt.topic_id = p.id
GROUP BY p.topic
"""


def tasks_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Topic names ranked by link count, then name."""
    ws = load_workspace(spark, root)
    return st.tasks_per_topic(ws["topics"], ws["task_topics"])


TASKS_PER_TOPIC_SQL = """
SELECT topic, task_count, row_number() OVER (ORDER BY task_count DESC, topic NULLS FIRST) AS pos
FROM (SELECT p.topic, count(tt.topic_id)::BIGINT AS task_count
      FROM topics p LEFT JOIN task_topics tt ON tt.topic_id = p.id GROUP BY p.topic)
"""


def user_task_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tasks per user name, zero for users without tasks."""
    ws = load_workspace(spark, root)
    return st.user_task_counts(ws["users"], ws["tasks"])


USER_TASK_COUNTS_SQL = """
SELECT u."user", count(t.id)::BIGINT AS count
FROM users u LEFT JOIN tasks t ON t.user_id = u.id GROUP BY u."user"
"""


def subscription_counts(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions per user name, zero for users without any."""
    ws = load_workspace(spark, root)
    return st.subscription_counts(ws["users"], ws["user_topics"])


SUBSCRIPTION_COUNTS_SQL = """
SELECT u."user", count(ut.user_id)::BIGINT AS subscription_count
FROM users u LEFT JOIN user_topics ut ON ut.user_id = u.id GROUP BY u."user"
"""


def topic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: distinct tasks and distinct subscribers."""
    ws = load_workspace(spark, root)
    return st.topic_summary(ws["topics"], ws["task_topics"], ws["user_topics"])


TOPIC_SUMMARY_SQL = """
SELECT p.id, p.topic,
  coalesce((SELECT count(DISTINCT task_id) FROM task_topics tt WHERE tt.topic_id = p.id), 0)::BIGINT AS task_count,
  coalesce((SELECT count(DISTINCT user_id) FROM user_topics ut WHERE ut.topic_id = p.id), 0)::BIGINT AS subscriber_count
FROM topics p ORDER BY p.topic, p.id
"""


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every user with their task count, most tasks first."""
    ws = load_workspace(spark, root)
    return st.user_summary(ws["users"], ws["tasks"])


USER_SUMMARY_SQL = """
SELECT id, "user", tasks, created_at, created_by,
       row_number() OVER (ORDER BY tasks DESC, created_at NULLS FIRST, id) AS pos
FROM (SELECT u.id, u."user", count(t.id)::BIGINT AS tasks, u.created_at, u.created_by
      FROM users u LEFT JOIN tasks t ON t.user_id = u.id
      GROUP BY u.id, u."user", u.created_at, u.created_by)
"""


def duplicate_users(spark: SparkSession, root: str) -> DataFrame:
    """User names held by more than one row."""
    return st.duplicate_users(load_workspace(spark, root)["users"])


DUPLICATE_USERS_SQL = 'SELECT "user", count(*)::BIGINT AS count FROM users GROUP BY "user" HAVING count(*) > 1'


def owner_workload(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Open, done and overdue tasks per owner id, unassigned and missing owners included."""
    ws = load_workspace(spark, root)
    return st.owner_workload(ws["tasks"], ws["users"], run.today_text)


OWNER_WORKLOAD_SQL = """
SELECT t.user_id, u."user",
  count(*) FILTER (WHERE status IS NOT NULL AND status <> 'DONE')::BIGINT AS open,
  count(*) FILTER (WHERE status = 'DONE')::BIGINT AS done,
  count(*) FILTER (WHERE due_date IS NOT NULL AND status IS NOT NULL AND status <> 'DONE'
                   AND due_date < '2026-06-15')::BIGINT AS overdue
FROM tasks t LEFT JOIN users u ON u.id = t.user_id
GROUP BY t.user_id, u."user"
"""


STALE_DAYS = 30
DUE_SOON_DAYS = 14


def stale_open_tasks(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN, days: int = STALE_DAYS) -> DataFrame:
    """Owners with open tasks nobody has touched for ``days`` days, to find abandoned work."""
    import datetime as dt

    ws = load_workspace(spark, root)
    return st.stale_open_tasks(ws["tasks"], ws["users"], run.as_of - dt.timedelta(days=days))


STALE_OPEN_TASKS_SQL = """
SELECT t.user_id, u."user", count(*)::BIGINT AS stale, min(t.updated_at) AS oldest_update
FROM tasks t LEFT JOIN users u ON u.id = t.user_id
WHERE t.status IS NOT NULL AND t.status <> 'DONE' AND t.updated_at < TIMESTAMP '2026-05-16 12:00:00'
GROUP BY t.user_id, u."user"
"""


def due_soon_tasks(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN, days: int = DUE_SOON_DAYS) -> DataFrame:
    """Open tasks due from today to ``days`` days ahead, counted per due day with their owners."""
    import datetime as dt

    horizon = (run.as_of + dt.timedelta(days=days)).strftime("%Y-%m-%d")
    return st.due_soon(load_workspace(spark, root)["tasks"], run.today_text, horizon)


DUE_SOON_TASKS_SQL = f"""
SELECT due_day, count(*)::BIGINT AS open_tasks, count(DISTINCT user_id)::BIGINT AS owners
FROM (SELECT *, {DAY_SQL.format(c='due_date')} AS due_day FROM tasks)
WHERE status IS NOT NULL AND status <> 'DONE' AND due_day BETWEEN DATE '2026-06-15' AND DATE '2026-06-29'
GROUP BY due_day ORDER BY due_day
"""


def topic_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Existing tasks per (topic name, status)."""
    ws = load_workspace(spark, root)
    return st.topic_status_counts(ws["tasks"], ws["task_topics"], ws["topics"])


TOPIC_STATUS_COUNTS_SQL = """
SELECT p.topic, t.status, count(DISTINCT t.id)::BIGINT AS count
FROM task_topics tt JOIN topics p ON p.id = tt.topic_id JOIN tasks t ON t.id = tt.task_id
GROUP BY p.topic, t.status
"""


def file_task_counts(spark: SparkSession, root: str) -> DataFrame:
    """Registered files ranked by how many tasks they hold."""
    ws = load_workspace(spark, root)
    return st.file_task_counts(ws["tasks"], ws["files"])


FILE_TASK_COUNTS_SQL = """
SELECT file_id, path, tasks, open, row_number() OVER (ORDER BY tasks DESC, path NULLS FIRST, file_id) AS pos
FROM (SELECT f.id AS file_id, f.path, count(*)::BIGINT AS tasks,
             count(*) FILTER (WHERE t.status IS NOT NULL AND t.status <> 'DONE')::BIGINT AS open
      FROM tasks t JOIN files f ON f.id = t.file_id GROUP BY f.id, f.path)
"""


# --- todo.txt lists --------------------------------------------------------------------


def parse_todotxt(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct non-empty todo.txt line split into its fields."""
    return tt.parse_todotxt(load_workspace(spark, root)["todo_lines"])


def open_tasks_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Which topics carry the most open lines of the todo.txt lists."""
    return tt.open_tasks_per_topic(tt.parse_todotxt(load_workspace(spark, root)["todo_lines"]))


# The todo.txt rules step by step, each step reading what the previous one left.
# {source} is a relation with the key columns and "line".
_PARSE_TEMPLATE = r"""
WITH l AS ({source}),
s1 AS (SELECT *, starts_with(line, 'x ') AS done,
              CASE WHEN starts_with(line, 'x ') THEN substr(line, 3) ELSE line END AS s FROM l),
s2 AS (SELECT * REPLACE (CASE WHEN done AND regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ')
                              THEN substr(s, 12) ELSE s END AS s),
              CASE WHEN done AND regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ')
                   THEN substr(s, 1, 10) END AS completed_at FROM s1),
s3 AS (SELECT * REPLACE (CASE WHEN regexp_matches(s, '^\([A-Z]\) ') THEN substr(s, 5) ELSE s END AS s),
              CASE WHEN regexp_matches(s, '^\([A-Z]\) ') THEN ascii(substr(s, 2, 1)) - 64 END AS p1 FROM s2),
s4 AS (SELECT * REPLACE (CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ')
                              THEN substr(s, 12) ELSE s END AS s),
              CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ')
                   THEN substr(s, 1, 10) END AS created_at FROM s3),
s5 AS (SELECT * REPLACE (regexp_replace(s, 'due:[0-9]{4}-[0-9]{2}-[0-9]{2}', '', 'g') AS s),
              nullif(regexp_extract(s, 'due:([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS due_date FROM s4),
s6 AS (SELECT * REPLACE (CASE WHEN p1 IS NULL THEN regexp_replace(s, 'pri:[A-Z]', '', 'g') ELSE s END AS s),
              CASE WHEN p1 IS NULL THEN ascii(nullif(regexp_extract(s, 'pri:([A-Z])', 1), '')) - 64 END AS p2
       FROM s5),
s7 AS (SELECT * REPLACE (CASE WHEN regexp_matches(s, 'note:"[^"]+"') THEN regexp_replace(s, 'note:"[^"]+"', '', 'g')
                              ELSE regexp_replace(s, 'note:\S+', '', 'g') END AS s),
              CASE WHEN regexp_matches(s, 'note:"[^"]+"') THEN regexp_extract(s, 'note:"([^"]+)"', 1)
                   ELSE nullif(regexp_extract(s, 'note:(\S+)', 1), '') END AS note FROM s6),
s8 AS (SELECT * REPLACE (regexp_replace(s, 'status:[A-Z][A-Z_]*', '', 'g') AS s),
              nullif(regexp_extract(s, 'status:([A-Z][A-Z_]*)', 1), '') AS tag_status FROM s7),
s9 AS (SELECT * REPLACE (regexp_replace(s, '[+@][a-zA-Z0-9_-]+', '', 'g') AS s),
              regexp_extract_all(s, '[+@]([a-zA-Z0-9_-]+)', 1) AS found FROM s8)
SELECT {keys},
       coalesce(tag_status, CASE WHEN done THEN 'DONE' ELSE 'TODO' END) AS status,
       completed_at, CAST(coalesce(p1, p2) AS INTEGER) AS priority, created_at, due_date, note,
       list_filter(found, lambda x, i: list_position(found, x) = i) AS topics,
       trim(s, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS content
FROM s9
"""


def parse_sql(source: str, keys: str) -> str:
    """The todo.txt parse of ``source`` (a relation with ``keys`` and ``line``) as SQL."""
    return _PARSE_TEMPLATE.replace("{source}", source).replace("{keys}", keys)


PARSE_TODOTXT_SQL = parse_sql(
    "SELECT DISTINCT path, line_no, line FROM todo_lines WHERE length(line) > 0", "path, line_no"
)

OPEN_TASKS_PER_TOPIC_SQL = f"""
WITH parsed AS ({PARSE_TODOTXT_SQL})
SELECT topic, count(*)::BIGINT AS open_tasks,
       row_number() OVER (ORDER BY count(*) DESC, topic) AS pos
FROM parsed, unnest(topics) AS u(topic)
WHERE status <> 'DONE'
GROUP BY topic
"""
