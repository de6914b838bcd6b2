"""Bulk changes: apply a batch of change requests to a workspace.

Every operator maps ``(workspace, requests, run)`` to a ``ChangeOutcome``: the
new workspace, the rejected requests (each with a ``reason``) and, for some, a
small report. Requests are rows of the change log; exact repeated rows count
once. Selections are judged on the input tables, and where several requests
touch the same task the highest ``seq`` wins (per field for updates).

Nothing is updated in place. A patch is computed per task id with a partial
aggregate (so a task named by many requests is combined map-side), then joined
once to the tasks table. Name lookups resolve to the smallest id per name.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskmill.functions.dates import ntz_literal
from taskmill.functions.text import is_blank, null_if_empty
from taskmill.operators.keys import append_with_ids, ensure_users, max_id, register_files, register_topics
from taskmill.operators.query import idle_users
from taskmill.schema import CHANGE_REQUESTS, TASK_COLUMNS
from taskmill.session import RunSettings
from taskmill.sources.tables import Workspace

# Every operation the change log may request.
KNOWN_OPS = [
    "create", "update", "status", "done", "priority", "deadline", "rename", "delete", "tag",
    "reassign", "reassign_all", "subscribe", "unsubscribe", "user_add", "user_remove", "user_prune", "user_del",
]


@dataclass
class ChangeOutcome:
    workspace: Workspace
    rejected: DataFrame
    report: DataFrame | None = None
    extra: dict = field(default_factory=dict)


def requests_for(change_requests: DataFrame, *ops: str) -> DataFrame:
    """Requests of the given ops (exact, case-sensitive), each ``seq`` once."""
    return change_requests.where(F.col("op").isin(*ops)).dropDuplicates(["seq"])


def _reject(requests: DataFrame, rules: list[tuple[Column, str]]) -> DataFrame:
    """``requests`` with ``reason``: the first rule that holds, NULL if none."""
    reason = F.lit(None).cast("string")
    for cond, text in reversed(rules):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return requests.withColumn("reason", reason)


def _split(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    return flagged.where(F.col("reason").isNull()).drop("reason"), flagged.where(F.col("reason").isNotNull())


def _ts(run: RunSettings) -> Column:
    return ntz_literal(run.as_of)


def _task_exists(requests: DataFrame, tasks: DataFrame) -> DataFrame:
    """``requests`` with ``_task_known``: whether ``task_id`` names an existing task."""
    ids = tasks.select(F.col("id").alias("_known_id"))
    return requests.join(ids, requests["task_id"] == ids["_known_id"], "left").withColumn(
        "_task_known", F.col("_known_id").isNotNull()
    ).drop("_known_id")


def _name_ids(users: DataFrame, name_col: str = "user") -> DataFrame:
    return users.where(F.col(name_col).isNotNull()).groupBy(name_col).agg(F.min("id").alias("_id"))


def apply_patch(tasks: DataFrame, patch: DataFrame, fields: list[str], run: RunSettings) -> DataFrame:
    """Overlay per-task values and stamp ``updated_at`` on patched tasks.

    ``patch`` has one row per task id (``_pid``) with ``_v_<field>`` and
    ``_set_<field>``; a field is overwritten, NULL included, only where its flag
    is set, so clearing an owner is possible while unset fields stay.
    """
    joined = tasks.join(patch, tasks["id"] == patch["_pid"], "left")
    cols = []
    for c in TASK_COLUMNS:
        if c in fields:
            cols.append(F.when(F.col("_pid").isNotNull() & F.col(f"_set_{c}"), F.col(f"_v_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(F.col("_pid").isNotNull(), _ts(run)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def _latest(matches: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per ``key``, ``_w_<field>``: seq and value of the highest-seq request that sets the field.

    ``max`` over a struct led by ``seq`` is a partial aggregate, so a hot key is combined before the shuffle.
    """
    return matches.groupBy(key).agg(
        *[F.max(F.when(F.col(f"_s_{f}"), F.struct(F.col("seq"), F.col(f).alias("v")))).alias(f"_w_{f}") for f in fields])


def _as_patch(per: DataFrame, fields: list[str]) -> DataFrame:
    """The rows of ``_latest`` by ``_tid`` in the form that ``apply_patch`` takes."""
    return per.select(
        F.col("_tid").alias("_pid"),
        *[F.col(f"_w_{f}.v").alias(f"_v_{f}") for f in fields],
        *[F.col(f"_w_{f}").isNotNull().alias(f"_set_{f}") for f in fields],
    )


def latest_per_task(matches: DataFrame, fields: list[str]) -> DataFrame:
    """Per task id, each field's value from the highest-seq request that sets it.

    ``matches`` has ``_tid``, ``seq`` and ``_s_<field>`` (does it set the field)
    plus ``<field>`` values.
    """
    return _as_patch(_latest(matches, "_tid", fields), fields)


# --- field setters -------------------------------------------------------------------


def _set_field(
    ws: Workspace, requests: DataFrame, field_: str, value: Column, rules: list[tuple[Column, str]], run: RunSettings
) -> ChangeOutcome:
    accepted, rejected = _split(_reject(requests, rules))
    matches = accepted.where(F.col("task_id").isNotNull()).select(
        F.col("task_id").alias("_tid"), "seq", value.alias(field_), F.lit(True).alias(f"_s_{field_}")
    )
    patch = latest_per_task(matches, [field_])
    return ChangeOutcome(ws.replace(tasks=apply_patch(ws["tasks"], patch, [field_], run)), rejected)


def set_status(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """``done`` sets ``DONE``; ``status`` sets its value, rejecting an empty one. ``completed_at`` is untouched."""
    req = requests_for(change_requests, "status", "done")
    value = F.when(F.col("op") == "done", F.lit("DONE")).otherwise(F.col("status"))
    rules = [((F.col("op") == "status") & is_blank("status"), "empty status")]
    return _set_field(ws, req, "status", value, rules, run)


def set_priority(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """Sets any integer priority (no range check); a missing value is rejected."""
    req = requests_for(change_requests, "priority")
    return _set_field(ws, req, "priority", F.col("priority"), [(F.col("priority").isNull(), "no priority")], run)


def set_deadline(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """Sets the due text unchecked; an empty value is rejected."""
    req = requests_for(change_requests, "deadline")
    return _set_field(ws, req, "due_date", F.col("due_date"), [(is_blank("due_date"), "empty due date")], run)


def rename_tasks(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """Replaces the content (not the title); empty text is rejected."""
    req = requests_for(change_requests, "rename")
    return _set_field(ws, req, "content", F.col("content"), [(is_blank("content"), "empty content")], run)


UPDATE_FIELDS = ["content", "title", "priority", "status", "due_date"]


def select_tasks(accepted: DataFrame, tasks: DataFrame) -> DataFrame:
    """Resolve requests to ``_tid``: their ``task_id``, or else every task whose title equals ``title_match``.

    The title join is an equi-join on the title; adaptive execution broadcasts
    the request side when it is small and splits skewed titles otherwise.
    """
    by_id = accepted.where(F.col("task_id").isNotNull()).withColumn("_tid", F.col("task_id"))
    titled = tasks.where(F.col("title").isNotNull()).select(F.col("id").alias("_tid"), F.col("title").alias("_title"))
    by_title = accepted.where(F.col("task_id").isNull() & F.col("title_match").isNotNull()).join(
        titled, F.col("title_match") == F.col("_title")
    ).drop("_title")
    return by_id.unionByName(by_title)


def update_tasks(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """Patch any of five fields by id or exact title; per task and field the latest request wins.

    ``''`` is written as is; NULL leaves the field alone. A request matching no
    task is a no-op.
    """
    req = requests_for(change_requests, "update")
    rules = [
        (F.col("task_id").isNull() & F.col("title_match").isNull(), "no selector"),
        (F.col("content").isNull() & F.col("title").isNull() & F.col("priority").isNull()
         & F.col("status").isNull() & F.col("due_date").isNull(), "no field"),
    ]
    accepted, rejected = _split(_reject(req, rules))
    setters = accepted.select("task_id", "title_match", "seq", *UPDATE_FIELDS, *[F.col(f).isNotNull().alias(f"_s_{f}") for f in UPDATE_FIELDS])
    # Many requests may name a title that many tasks have: combined per title first, each task meets one row.
    by_id = _latest(setters.where(F.col("task_id").isNotNull()), "task_id", UPDATE_FIELDS)
    by_title = _latest(setters.where(F.col("task_id").isNull()), "title_match", UPDATE_FIELDS).withColumn("task_id", F.lit(None).cast("long"))
    winners = select_tasks(by_id.withColumn("title_match", F.lit(None).cast("string")).unionByName(by_title), ws["tasks"])
    patch = _as_patch(winners.groupBy("_tid").agg(*[F.max(f"_w_{f}").alias(f"_w_{f}") for f in UPDATE_FIELDS]), UPDATE_FIELDS)
    return ChangeOutcome(ws.replace(tasks=apply_patch(ws["tasks"], patch, UPDATE_FIELDS, run)), rejected)


# --- create and delete -----------------------------------------------------------------


def create_tasks(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """Append a task per accepted create request, ids in seq order above every task id in use.

    The owner is the named user or else the requester, created if unknown;
    the file is registered if its path is new. Empty optional fields become
    NULL and an empty status becomes ``TODO``.
    """
    req = requests_for(change_requests, "create")
    accepted, rejected = _split(_reject(req, [(is_blank("content"), "empty content")]))
    accepted = accepted.withColumn(
        "_owner", F.when(is_blank("user"), F.col("actor")).otherwise(F.col("user"))
    )
    users = ensure_users(
        ws["users"], accepted.select(F.col("_owner").alias("user"), "seq", "actor"), run.as_of,
        ws["tasks"], ws["user_topics"],
    )
    files = register_files(ws["files"], accepted.select("path"), run.as_of)
    owners = _name_ids(users).withColumnRenamed("user", "_owner")
    paths = files.where(F.col("path").isNotNull()).groupBy("path").agg(F.min("id").alias("_fid"))
    above = max_id((ws["tasks"], "id"), (ws["task_topics"], "task_id"), (ws["project_tasks"], "task_id"))
    rows = accepted.join(owners, "_owner", "left").join(paths, "path", "left")
    numbered = append_with_ids(rows, ["seq"], above)
    new_tasks = numbered.select(
        "id",
        F.col("_id").alias("user_id"),
        F.col("_fid").alias("file_id"),
        F.lit(None).cast("int").alias("line_start"),
        F.lit(None).cast("int").alias("line_end"),
        F.col("priority"),
        "content",
        null_if_empty("title").alias("title"),
        F.when(is_blank("status"), F.lit("TODO")).otherwise(F.col("status")).alias("status"),
        F.lit(run.as_of_text).alias("created_at"),
        null_if_empty("due_date").alias("due_date"),
        F.lit(None).cast("string").alias("completed_at"),
        _ts(run).alias("updated_at"),
    )
    out = ws.replace(tasks=ws["tasks"].unionByName(new_tasks), users=users, files=files)
    return ChangeOutcome(out, rejected, extra={"created": numbered.select("id", "seq"), "tasks": new_tasks})


def delete_tasks(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """Delete tasks chosen by id or exact title, with their topic links and project memberships."""
    req = requests_for(change_requests, "delete")
    accepted, rejected = _split(
        _reject(req, [(F.col("task_id").isNull() & F.col("title_match").isNull(), "no selector")])
    )
    tasks = ws["tasks"]
    chosen = select_tasks(accepted.select("task_id", "title_match").distinct(), tasks).select(F.col("_tid").alias("_del")).distinct()
    chosen = chosen.join(tasks.select(F.col("id").alias("_del")), "_del", "left_semi")
    keep_tasks = tasks.join(chosen, tasks["id"] == chosen["_del"], "left_anti")
    keep_links = ws["task_topics"].join(chosen, F.col("task_id") == F.col("_del"), "left_anti")
    keep_members = ws["project_tasks"].join(chosen, F.col("task_id") == F.col("_del"), "left_anti")
    out = ws.replace(tasks=keep_tasks, task_topics=keep_links, project_tasks=keep_members)
    return ChangeOutcome(out, rejected, extra={"deleted": chosen.withColumnRenamed("_del", "task_id")})


# --- topics and subscriptions --------------------------------------------------------------


def tag_tasks(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """Link tasks to named topics, creating missing topics; idempotent."""
    req = _task_exists(requests_for(change_requests, "tag"), ws["tasks"])
    accepted, rejected = _split(_reject(req, [(is_blank("topic"), "empty topic"), (~F.col("_task_known"), "unknown task")]))
    rejected = rejected.drop("_task_known")
    topics = register_topics(ws["topics"], accepted.select("topic"), run.as_of, ws["task_topics"], ws["user_topics"])
    topic_ids = _name_ids(topics, "topic")
    pairs = accepted.join(topic_ids, "topic").select("task_id", F.col("_id").alias("topic_id")).distinct()
    new_pairs = pairs.join(ws["task_topics"], ["task_id", "topic_id"], "left_anti")
    out = ws.replace(topics=topics, task_topics=ws["task_topics"].unionByName(new_pairs))
    return ChangeOutcome(out, rejected)


def _subscriber() -> Column:
    return F.when(is_blank("user"), F.col("actor")).otherwise(F.col("user"))


def subscribe_users(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """Subscribe users (the requester by default) to topics, creating missing topics and the requester.

    Existing subscriptions keep their first time; no pair repeats.
    """
    req = requests_for(change_requests, "subscribe").withColumn("_who", _subscriber())
    names = ws["users"].select(F.col("user").alias("_known")).distinct()
    req = req.join(names, F.col("_who") == F.col("_known"), "left")
    accepted, rejected = _split(
        _reject(
            req,
            [
                (is_blank("topic"), "empty topic"),
                ((F.col("_who") != F.col("actor")) & F.col("_known").isNull(), "unknown user"),
            ],
        )
    )
    rejected = rejected.drop("_known")
    users = ensure_users(
        ws["users"], accepted.select(F.col("actor").alias("user"), "seq", "actor"), run.as_of,
        ws["tasks"], ws["user_topics"],
    )
    topics = register_topics(ws["topics"], accepted.select("topic"), run.as_of, ws["task_topics"], ws["user_topics"])
    pairs = (
        accepted.join(_name_ids(users).select(F.col("user").alias("_who"), F.col("_id").alias("user_id")), "_who")
        .join(_name_ids(topics, "topic").select("topic", F.col("_id").alias("topic_id")), "topic")
        .select("user_id", "topic_id")
        .distinct()
    )
    new = pairs.join(ws["user_topics"], ["user_id", "topic_id"], "left_anti").withColumn("subscribed_at", _ts(run))
    out = ws.replace(users=users, topics=topics, user_topics=ws["user_topics"].unionByName(new))
    return ChangeOutcome(out, rejected)


def unsubscribe_users(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """Remove subscriptions by (subscriber name, topic name); report topics left orphaned."""
    req = requests_for(change_requests, "unsubscribe").withColumn("_who", _subscriber())
    user_names = ws["users"].select(F.col("user").alias("_uknown")).distinct()
    topic_names = ws["topics"].select(F.col("topic").alias("_tknown")).distinct()
    req = req.join(user_names, F.col("_who") == F.col("_uknown"), "left").join(
        topic_names, F.col("topic") == F.col("_tknown"), "left"
    )
    accepted, rejected = _split(
        _reject(req, [(F.col("_uknown").isNull(), "unknown user"), (F.col("_tknown").isNull(), "unknown topic")])
    )
    rejected = rejected.drop("_uknown", "_tknown")
    uids = ws["users"].select(F.col("user").alias("_who"), F.col("id").alias("user_id"))
    tids = ws["topics"].select("topic", F.col("id").alias("topic_id"))
    gone = accepted.join(uids, "_who").join(tids, "topic").select("user_id", "topic_id").distinct()
    user_topics = ws["user_topics"]
    remaining = user_topics.join(gone, ["user_id", "topic_id"], "left_anti")
    touched = user_topics.join(gone, ["user_id", "topic_id"], "left_semi").select("topic_id").distinct()
    orphaned = (
        ws["topics"].join(touched, ws["topics"]["id"] == touched["topic_id"], "left_semi")
        .join(remaining.select(F.col("topic_id").alias("_t")), F.col("id") == F.col("_t"), "left_anti")
        .join(ws["task_topics"].select(F.col("topic_id").alias("_l")), F.col("id") == F.col("_l"), "left_anti")
        .select("id", "topic")
    )
    return ChangeOutcome(ws.replace(user_topics=remaining), rejected, report=orphaned)


# --- ownership ---------------------------------------------------------------------------


def reassign_tasks(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """Set or clear task owners; unknown owners are created; unassign wins over a name."""
    req = _task_exists(requests_for(change_requests, "reassign"), ws["tasks"])
    unassign = F.coalesce(F.col("unassign"), F.lit(False))
    accepted, rejected = _split(
        _reject(req, [(~F.col("_task_known"), "unknown task"), (~unassign & is_blank("user"), "no target")])
    )
    rejected = rejected.drop("_task_known")
    naming = accepted.where(~unassign)
    users = ensure_users(ws["users"], naming.select("user", "seq", "actor"), run.as_of, ws["tasks"], ws["user_topics"])
    resolved = accepted.join(_name_ids(users), "user", "left").select(
        F.col("task_id").alias("_tid"),
        "seq",
        F.when(unassign, F.lit(None).cast("long")).otherwise(F.col("_id")).alias("user_id"),
        F.lit(True).alias("_s_user_id"),
    )
    patch = latest_per_task(resolved, ["user_id"])
    out = ws.replace(tasks=apply_patch(ws["tasks"], patch, ["user_id"], run), users=users)
    return ChangeOutcome(out, rejected)


def reassign_all(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """Move (or unassign) every task of a source user; one hop, judged on the input owners.

    A source that owns no task is a no-op and creates no target.
    """
    req = requests_for(change_requests, "reassign_all")
    names = ws["users"].select(F.col("user").alias("_known")).distinct()
    req = req.join(names, F.col("user") == F.col("_known"), "left")
    unassign = F.coalesce(F.col("unassign"), F.lit(False))
    accepted, rejected = _split(
        _reject(req, [(F.col("_known").isNull(), "unknown user"), (~unassign & is_blank("to_user"), "no target")])
    )
    rejected = rejected.drop("_known")
    sources = ws["users"].select(F.col("user").alias("_src"), F.col("id").alias("_src_id"))
    owned = ws["tasks"].where(F.col("user_id").isNotNull()).select(F.col("id").alias("_tid"), F.col("user_id").alias("_src_id"))
    busy = sources.join(owned.select("_src_id").distinct(), "_src_id").select("_src").distinct()
    movers = accepted.join(busy, F.col("user") == F.col("_src"), "left_semi")
    # Only a source's latest request takes effect, so each task is met once however many requests name its owner.
    latest = accepted.groupBy("user").agg(F.max_by(F.struct("seq", "to_user", "unassign"), "seq").alias("_last")).select("user", "_last.*")
    hits = latest.join(sources, F.col("user") == F.col("_src")).join(owned, "_src_id")
    users = ensure_users(
        ws["users"], movers.where(~unassign).select(F.col("to_user").alias("user"), "seq", "actor"), run.as_of,
        ws["tasks"], ws["user_topics"],
    )
    targets = _name_ids(users).select(F.col("user").alias("to_user"), F.col("_id").alias("_to_id"))
    resolved = hits.join(targets, "to_user", "left").select(
        "_tid",
        "seq",
        F.when(unassign, F.lit(None).cast("long")).otherwise(F.col("_to_id")).alias("user_id"),
        F.lit(True).alias("_s_user_id"),
    )
    patch = latest_per_task(resolved, ["user_id"])
    out = ws.replace(tasks=apply_patch(ws["tasks"], patch, ["user_id"], run), users=users)
    return ChangeOutcome(out, rejected)


# --- users -------------------------------------------------------------------------------


def add_users(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """Add users by name; empty names, existing names and names added earlier in the batch are rejected."""
    req = requests_for(change_requests, "user_add")
    names = ws["users"].select(F.col("user").alias("_known")).distinct()
    firsts = req.where(~is_blank("user")).groupBy("user").agg(F.min("seq").alias("_first"))
    req = req.join(names, F.col("user") == F.col("_known"), "left").join(firsts, "user", "left")
    accepted, rejected = _split(
        _reject(
            req,
            [
                (is_blank("user"), "empty name"),
                (F.col("_known").isNotNull(), "exists"),
                (F.col("seq") != F.col("_first"), "exists"),
            ],
        )
    )
    rejected = rejected.drop("_known", "_first")
    above = max_id((ws["users"], "id"), (ws["tasks"], "user_id"), (ws["user_topics"], "user_id"))
    added = append_with_ids(accepted.select("user", "seq", "actor"), ["seq"], above).select(
        "id", "user", _ts(run).alias("created_at"), F.col("actor").alias("created_by")
    )
    return ChangeOutcome(ws.replace(users=ws["users"].unionByName(added)), rejected)


def _owning_names(users: DataFrame, tasks: DataFrame) -> DataFrame:
    owners = tasks.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    return users.join(owners, "id", "left_semi").select(F.col("user").alias("_owns")).distinct()


def remove_users(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """Safe delete by name: refuse unknown names, owners of any task and the caller, in that order."""
    req = requests_for(change_requests, "user_remove")
    names = ws["users"].select(F.col("user").alias("_known")).distinct()
    req = req.join(names, F.col("user") == F.col("_known"), "left").join(
        _owning_names(ws["users"], ws["tasks"]), F.col("user") == F.col("_owns"), "left"
    )
    accepted, rejected = _split(
        _reject(
            req,
            [
                (F.col("_known").isNull(), "unknown user"),
                (F.col("_owns").isNotNull(), "owns tasks"),
                (F.col("user") == F.col("actor"), "is caller"),
            ],
        )
    )
    rejected = rejected.drop("_known", "_owns")
    gone = accepted.select(F.col("user").alias("_gone")).distinct()
    users = ws["users"].join(gone, F.col("user") == F.col("_gone"), "left_anti")
    return ChangeOutcome(ws.replace(users=users), rejected)


def prune_users(ws: Workspace, run: RunSettings) -> ChangeOutcome:
    """Delete every user other than the caller who owns no task; report how many went."""
    idle = idle_users(ws["users"], ws["tasks"], run.actor).select(F.col("id").alias("_idle"))
    users = ws["users"].join(idle, F.col("id") == F.col("_idle"), "left_anti")
    report = idle.agg(F.count(F.lit(1)).alias("removed"))
    empty = ws.spark.createDataFrame([], CHANGE_REQUESTS).withColumn("reason", F.lit(None).cast("string"))
    return ChangeOutcome(ws.replace(users=users), empty, report=report)


def force_delete_users(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> ChangeOutcome:
    """Delete users by name even if they own tasks (those keep the dangling id); never the caller.

    The report gives, per deleted users row, the number of tasks left with its id.
    """
    req = requests_for(change_requests, "user_del")
    names = ws["users"].select(F.col("user").alias("_known")).distinct()
    req = req.join(names, F.col("user") == F.col("_known"), "left")
    accepted, rejected = _split(
        _reject(req, [(F.col("_known").isNull(), "unknown user"), (F.col("user") == F.col("actor"), "is caller")])
    )
    rejected = rejected.drop("_known")
    gone = accepted.select(F.col("user").alias("_gone")).distinct()
    users = ws["users"].join(gone, F.col("user") == F.col("_gone"), "left_anti")
    removed = ws["users"].join(gone, F.col("user") == F.col("_gone"), "left_semi").select("id", "user")
    per_owner = ws["tasks"].where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    report = removed.join(per_owner, removed["id"] == per_owner["user_id"], "left").select(
        "id", "user", F.coalesce("n", F.lit(0)).cast("long").alias("orphaned_tasks")
    )
    return ChangeOutcome(ws.replace(users=users), rejected, report=report)


# --- validation --------------------------------------------------------------------------


def validation_reason() -> Column:
    """The first rule a request breaks, or NULL when it is well-formed."""
    op = F.col("op")
    unassign = F.coalesce(F.col("unassign"), F.lit(False))
    rules = [
        (~op.isin(*KNOWN_OPS) | op.isNull(), "unknown op"),
        ((op.isin("update", "delete") & F.col("task_id").isNull() & F.col("title_match").isNull())
         | (op.isin("status", "done", "priority", "deadline", "rename", "tag", "reassign") & F.col("task_id").isNull()),
         "no selector"),
        (op.isin("create", "rename") & is_blank("content"), "empty content"),
        ((op == "update") & F.col("content").isNull() & F.col("title").isNull() & F.col("priority").isNull()
         & F.col("status").isNull() & F.col("due_date").isNull(), "no field"),
        ((op == "status") & is_blank("status"), "empty status"),
        ((op == "priority") & F.col("priority").isNull(), "no priority"),
        ((op == "deadline") & is_blank("due_date"), "empty due date"),
        (op.isin("tag", "subscribe", "unsubscribe") & is_blank("topic"), "empty topic"),
        (((op == "reassign") & ~unassign & is_blank("user")) | ((op == "reassign_all") & ~unassign & is_blank("to_user")),
         "no target"),
        (op.isin("user_add", "user_remove", "user_del", "reassign_all") & is_blank("user"), "empty name"),
    ]
    reason = F.lit(None).cast("string")
    for cond, text in reversed(rules):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def judged_requests(change_requests: DataFrame) -> DataFrame:
    """Every distinct request with ``reason``: the rule it breaks, or NULL when it is well-formed."""
    return change_requests.dropDuplicates(["seq"]).withColumn("reason", validation_reason())


def validate_change_requests(change_requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the log into ``(verdicts, well_formed, quarantined)``.

    ``verdicts`` has ``seq, op, reason`` per distinct request; well-formed
    requests pass on unchanged and quarantined ones carry their reason.
    """
    flagged = judged_requests(change_requests)
    return flagged.select("seq", "op", "reason"), *_split(flagged)
