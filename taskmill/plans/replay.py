"""Replay a whole change log against a workspace.

The log is validated first: malformed requests and unknown ops are quarantined
with their reason. Well-formed requests are then applied exactly as if they came one by
one in ``seq`` order, so the result does not depend on how a log is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskmill.operators import changes as ch
from taskmill.operators.timeline import apply_log
from taskmill.schema import WORKSPACE
from taskmill.session import DEFAULT_RUN, RunSettings, fresh_dir, saved
from taskmill.sources.tables import Workspace, load_workspace, save_tables

REPLAYED_TABLES = ["tasks", "files", "topics", "users", "task_topics", "user_topics", "project_tasks"]

# The tables that each op may change.
CHANGED_BY = {
    "create": ["tasks", "users", "files"],
    **dict.fromkeys(("update", "rename", "status", "done", "priority", "deadline"), ["tasks"]),
    "user_add": ["users"],
    **dict.fromkeys(("reassign", "reassign_all"), ["tasks", "users"]),
    "subscribe": ["users", "topics", "user_topics"],
    "unsubscribe": ["user_topics"],
    "tag": ["topics", "task_topics"],
    "delete": ["tasks", "task_topics", "project_tasks"],
    **dict.fromkeys(("user_remove", "user_del", "user_prune"), ["users"]),
}


def ops_present(change_requests: DataFrame) -> set[str]:
    """The known ops that occur in a log (at most one row per op reaches the driver)."""
    known = change_requests.where(F.col("op").isin(*ch.KNOWN_OPS)).select("op").distinct()
    return {r.op for r in known.collect()}


def touched_tables(ops: set[str]) -> list[str]:
    """Tables that applying requests of ``ops`` may change."""
    return [t for t in REPLAYED_TABLES if any(t in CHANGED_BY[op] for op in ops)]


def plan_replay(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> tuple[Workspace, DataFrame]:
    """Apply the log; returns the final workspace and every rejected request with ``reason``.

    Tables that no op of the log can change stay as they are. The changed ones are computed when they are
    written, so that a job which writes them stores no whole table twice.
    """
    # Many steps look at a few columns of the log, which a saved table gives without reading the others.
    judged = saved(ch.judged_requests(change_requests), "log")
    good, quarantined = judged.where(F.col("reason").isNull()).drop("reason"), judged.where(F.col("reason").isNotNull())
    changed = touched_tables(ops_present(good))
    if not changed:
        return ws, quarantined
    outcome = apply_log(ws, good, run)
    final = ws.replace(**{name: outcome.workspace[name] for name in changed})
    return final, quarantined.unionByName(outcome.rejected.select(*quarantined.columns))


def replay(ws: Workspace, change_requests: DataFrame, run: RunSettings) -> tuple[Workspace, DataFrame]:
    """``plan_replay`` with the changed tables computed and stored, for a workspace that is read again and again."""
    final, rejected = plan_replay(ws, change_requests, run)
    return final.replace(**{n: final[n].checkpoint() for n in REPLAYED_TABLES if final[n] is not ws[n]}), rejected


def replay_change_requests(spark: SparkSession, root: str, run: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Replay the whole change log; write the final tables to a new folder and return the rejected requests."""
    ws = load_workspace(spark, root)
    final, rejected = plan_replay(ws, ws["change_requests"], run)
    out = fresh_dir(spark, "replay")
    save_tables(final, out, [n for n in REPLAYED_TABLES if n in WORKSPACE])
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected.parquet")
    return spark.read.parquet(f"{out}/rejected.parquet").select("seq", "op", "reason")
