"""Audits of a workspace: snapshot diffs, duplicates and unenforced foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskmill.operators import stats as st

USER_COLUMNS = ["id", "user", "created_at", "created_by"]

# The unenforced foreign keys of a workspace: (name, table, column, target table).
REFERENCES = [
    ("tasks.user_id", "tasks", "user_id", "users"),
    ("tasks.file_id", "tasks", "file_id", "files"),
    ("task_topics.task_id", "task_topics", "task_id", "tasks"),
    ("task_topics.topic_id", "task_topics", "topic_id", "topics"),
    ("user_topics.user_id", "user_topics", "user_id", "users"),
    ("user_topics.topic_id", "user_topics", "topic_id", "topics"),
    ("project_tasks.task_id", "project_tasks", "task_id", "tasks"),
]


def diff_users(users: DataFrame, before: DataFrame) -> DataFrame:
    """Rows added to and removed from ``users`` since ``before``, compared on all columns with multiplicity."""
    now = users.select(*USER_COLUMNS)
    then = before.select(*USER_COLUMNS)
    added = now.exceptAll(then).select(F.lit("added").alias("change"), *USER_COLUMNS)
    removed = then.exceptAll(now).select(F.lit("removed").alias("change"), *USER_COLUMNS)
    return added.unionByName(removed)


def dangling_references(ws) -> DataFrame:
    """One row per foreign key: rows whose non-NULL value names no target row, and how many distinct values."""
    parts = []
    for name, table, column, target in REFERENCES:
        ids = ws[target].select(F.col("id").alias("_target"))
        values = ws[table].where(F.col(column).isNotNull()).select(F.col(column).alias("_v"))
        missing = values.join(ids, values["_v"] == ids["_target"], "left_anti")
        parts.append(
            missing.agg(
                F.count(F.lit(1)).alias("rows"), F.count_distinct("_v").alias("distinct_ids")
            ).select(F.lit(name).alias("reference"), "rows", "distinct_ids")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_tasks(tasks: DataFrame) -> DataFrame:
    """Tasks that repeat another task's file, lines and content: ``id, keep_id, copies``.

    Groups are aggregated first (partial aggregates absorb a group holding many
    copies), then the groups of two or more are joined back to their members.
    A digest stands for the file, lines and content, so no texts are shuffled.
    """
    part = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("-"))
    content = F.coalesce(F.concat(F.lit("="), "content"), F.lit(""))
    digest = F.unhex(F.sha2(F.concat_ws(":", part("file_id"), part("line_start"), part("line_end"), content), 256))
    located = tasks.where(F.col("file_id").isNotNull()).select("id", digest.alias("_digest"))
    groups = (
        located.groupBy("_digest")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    return located.join(groups, "_digest").select("id", "keep_id", "copies")


_TASK_SETS = {
    "total": [],
    "status": ["status"],
    "priority": ["priority"],
    "created": ["_has_created", "_created_day"],
    "due": ["due_date"],
    "completed": ["_has_completed", "_completed_day"],
    "users": ["user_id"],
}


def task_sections(tasks: DataFrame, today_text: str) -> DataFrame:
    """The per-task counts of the report from one scan of ``tasks``.

    One aggregate over grouping sets (total, status, priority, creation day,
    due text, completion day, owner id) replaces seven scans; the expanded rows
    are combined by partial aggregation before the shuffle. ``_set`` names the
    grouping set of each output row.
    """
    from taskmill.functions.dates import task_day

    columns = ["status", "priority", "_has_created", "_created_day", "due_date", "_has_completed", "_completed_day", "user_id"]
    staged = tasks.select(
        "status",
        "priority",
        F.col("created_at").isNotNull().alias("_has_created"),
        task_day("created_at").alias("_created_day"),
        "due_date",
        F.col("completed_at").isNotNull().alias("_has_completed"),
        task_day("completed_at").alias("_completed_day"),
        "user_id",
        st.overdue_condition(today_text).alias("_overdue"),
    )
    grouped = staged.groupingSets([[F.col(c) for c in cols] for cols in _TASK_SETS.values()], *columns).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if("_overdue").alias("overdue"),
        *[F.grouping(c).alias(f"_g_{c}") for c in columns],
    )
    label = F.lit(None).cast("string")
    for name, cols in _TASK_SETS.items():
        cond = F.lit(True)
        for c in columns:
            cond = cond & (F.col(f"_g_{c}") == (0 if c in cols else 1))
        label = F.when(cond, F.lit(name)).otherwise(label)
    return grouped.withColumn("_set", label)


# Sections a report may ask for; "dates" covers created, due, completed and overdue.
REPORT_SECTIONS = ["status", "priority", "dates", "topics", "users", "subscriptions", "tasks_per_topic"]


def stats_report(ws, today_text: str, include=None) -> DataFrame:
    """Statistics sections as one ``(section, key, count)`` table.

    ``include`` lists the sections wanted (default: all of ``REPORT_SECTIONS``);
    the total is always included. The task sections come from one grouping-sets
    aggregate (one scan of the tasks table); links and subscriptions are each
    aggregated once by topic or user id before they meet the dimension tables.
    """
    from taskmill.session import checkpoint_root

    tasks, topics, links, users, subs = ws["tasks"], ws["topics"], ws["task_topics"], ws["users"], ws["user_topics"]
    checkpoint_root(tasks.sparkSession)
    # The aggregate is small (one row per group); materialising it once lets every
    # section read it without planning its own scan of the tasks table.
    sections = task_sections(tasks, today_text).checkpoint(eager=True)

    def part(name: str) -> DataFrame:
        return sections.where(F.col("_set") == name)

    def section(name: str, df: DataFrame, key, count: str) -> DataFrame:
        key_col = F.lit(None).cast("string") if key is None else key.cast("string")
        return df.select(F.lit(name).alias("section"), key_col.alias("key"), F.col(count).cast("long").alias("count"))

    def latest(name: str, flag: str, day: str) -> DataFrame:
        return part(name).where(F.col(flag)).orderBy(F.col(day).desc_nulls_last()).limit(10)

    per_owner = part("users").where(F.col("user_id").isNotNull()).select("user_id", F.col("count").alias("n"))
    owners = (
        users.select("id", "user")
        .join(per_owner, users["id"] == per_owner["user_id"], "left")
        .groupBy("user")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("count"))
    )
    # A global aggregate has a row even if there are no tasks.
    totals = part("total").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("count", "overdue")])
    wanted = set(REPORT_SECTIONS if include is None else include)
    # Both topic sections come from one aggregate: each row is emitted as often as asked.
    topic_names = [s for s in ("topics", "tasks_per_topic") if s in wanted]
    topic_counts = st.topic_counts(topics, links).select(
        F.explode(F.array(*[F.lit(s) for s in topic_names] or [F.lit("topics")])).alias("section"),
        F.col("topic").cast("string").alias("key"),
        F.col("count").cast("long").alias("count"),
    )
    builders = {
        "status": lambda: [section("status", part("status"), F.col("status"), "count")],
        "priority": lambda: [section(
            "priority", part("priority"), F.coalesce(F.col("priority").cast("string"), F.lit("None")), "count"
        )],
        "dates": lambda: [
            section("created", latest("created", "_has_created", "_created_day"),
                    F.date_format("_created_day", "yyyy-MM-dd"), "count"),
            section("due", part("due").where(F.col("due_date").isNotNull()), F.col("due_date"), "count"),
            section("completed", latest("completed", "_has_completed", "_completed_day"),
                    F.date_format("_completed_day", "yyyy-MM-dd"), "count"),
            section("overdue", totals, None, "overdue"),
        ],
        "users": lambda: [section("users", owners, F.col("user"), "count")],
        "subscriptions": lambda: [
            section("subscriptions", st.subscription_counts(users, subs), F.col("user"), "subscription_count")
        ],
    }
    parts = [section("total", totals, None, "count")]
    for name in REPORT_SECTIONS:
        if name in wanted and name in builders:
            parts.extend(builders[name]())
    if topic_names:
        parts.append(topic_counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
