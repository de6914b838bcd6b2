"""Schemas of the workspace tables, the raw inputs and the change log.

Reading with an explicit schema skips inference and keeps column types stable
when a folder holds files written by different versions of a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TASKS = _s(
    ("id", LongType()),
    ("user_id", LongType()),
    ("file_id", LongType()),
    ("line_start", IntegerType()),
    ("line_end", IntegerType()),
    ("priority", IntegerType()),
    ("content", StringType()),
    ("title", StringType()),
    ("status", StringType()),
    ("created_at", StringType()),
    ("due_date", StringType()),
    ("completed_at", StringType()),
    ("updated_at", TimestampNTZType()),
)

FILES = _s(("id", LongType()), ("path", StringType()), ("tags", StringType()), ("updated_at", TimestampNTZType()))

TOPICS = _s(("id", LongType()), ("topic", StringType()), ("updated_at", TimestampNTZType()))

USERS = _s(
    ("id", LongType()),
    ("user", StringType()),
    ("created_at", TimestampNTZType()),
    ("created_by", StringType()),
)

TASK_TOPICS = _s(("task_id", LongType()), ("topic_id", LongType()))

USER_TOPICS = _s(("user_id", LongType()), ("topic_id", LongType()), ("subscribed_at", TimestampNTZType()))

PROJECTS = _s(("id", LongType()), ("project", StringType()), ("created_at", TimestampNTZType()))

PROJECT_TASKS = _s(("project_id", LongType()), ("task_id", LongType()))

PROJECT_USERS = _s(("project_id", LongType()), ("user_id", LongType()))

PROJECT_TOPICS = _s(("project_id", LongType()), ("topic_id", LongType()))

SOURCE_FILES = _s(
    ("path", StringType()),
    ("modified", TimestampNTZType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

TODO_LINES = _s(("path", StringType()), ("line_no", IntegerType()), ("line", StringType()))

CHANGE_REQUESTS = _s(
    ("seq", LongType()),
    ("requested_at", TimestampNTZType()),
    ("op", StringType()),
    ("actor", StringType()),
    ("task_id", LongType()),
    ("title_match", StringType()),
    ("user", StringType()),
    ("to_user", StringType()),
    ("unassign", BooleanType()),
    ("topic", StringType()),
    ("content", StringType()),
    ("title", StringType()),
    ("priority", IntegerType()),
    ("status", StringType()),
    ("due_date", StringType()),
    ("path", StringType()),
)

# The ten tables of a workspace, in the order a reset reports them.
WORKSPACE = {
    "tasks": TASKS,
    "files": FILES,
    "topics": TOPICS,
    "users": USERS,
    "projects": PROJECTS,
    "project_tasks": PROJECT_TASKS,
    "project_users": PROJECT_USERS,
    "project_topics": PROJECT_TOPICS,
    "task_topics": TASK_TOPICS,
    "user_topics": USER_TOPICS,
}

# Everything a job may read from a data folder.
ALL_TABLES = {
    **WORKSPACE,
    "users_before": USERS,
    "tasks_before": TASKS,
    "source_files": SOURCE_FILES,
    "todo_lines": TODO_LINES,
    "change_requests": CHANGE_REQUESTS,
}

TASK_COLUMNS = [f.name for f in TASKS.fields]
