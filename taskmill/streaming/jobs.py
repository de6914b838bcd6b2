"""Structured Streaming jobs: keep counts current and apply arriving inputs incrementally.

Every job reads its input table as a file stream, processes each micro-batch
with the same batch operators as the one-shot jobs, and commits results so
that a restart from the checkpoint neither loses nor repeats input:

* counts are streaming aggregates whose state lives in the checkpoint; each
  batch writes the whole (small) result as its own partition, and the latest counts;
* appends (mined tasks, imported lines, applied changes) write each batch's
  rows as partition ``batch=<id>`` with dynamic partition overwrite. A batch
  retried after a stop replaces its own partition, and new ids are computed
  only from the input tables and from batches with smaller ids, so a retry
  gives the same rows. A batch counts for readers once it is listed in
  ``committed``, written last, so its tables appear together.

``run_until_caught_up`` drives a query with ``availableNow`` and returns when
all input that exists has been processed, which is how these jobs run from a
scheduler; the same queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from taskmill import schema
from taskmill.functions.dates import ntz_literal
from taskmill.operators import loading as ld
from taskmill.operators import stats as st
from taskmill.operators.keys import max_id
from taskmill.plans.replay import ops_present, plan_replay, touched_tables
from taskmill.schema import TASK_COLUMNS
from taskmill.session import DEFAULT_RUN, RunSettings, fresh_dir, saved
from taskmill.sources.tables import Workspace, load_workspace, read_table


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` as a stream of arriving files with the table's schema.

    The table is normally a folder that new part files arrive in. When it is a
    single file, the stream watches ``root`` for files with exactly that name.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema.ALL_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.schema(schema.ALL_TABLES[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process all input available now through ``batch_fn``, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _try_read(spark: SparkSession, path: str, table: str | None = None) -> DataFrame | None:
    """Read a Parquet folder, or return None if nothing has been committed there yet."""
    if table is None:
        reader = spark.read
    else:
        fields = list(schema.ALL_TABLES[table].fields) + [StructField("batch", LongType())]
        reader = spark.read.schema(StructType(fields))
    try:
        df = reader.parquet(path)
        return df if df.schema else None
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _commit_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows as partition ``batch=<id>``, replacing only that partition.

    Dynamic partition overwrite commits the partition with the job, so a batch
    retried after a stop replaces its own rows and nothing else.
    """
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def _latest_result(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The rows that the latest batch wrote."""
    results = spark.read.schema(f"{columns}, batch long").parquet(path)
    latest = results.agg(F.max("batch")).first()[0]
    return results.where(F.col("batch") == F.lit(latest)).drop("batch")


# --- counts ------------------------------------------------------------------------------


def status_counts_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Task counts by exact status, kept current as task rows arrive."""
    out = out or fresh_dir(spark, "status-stream")
    counts = st.status_counts(stream_table(spark, root, "tasks"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        _commit_batch(batch, f"{out}/result", batch_id)

    run_until_caught_up(counts, commit, f"{out}/checkpoint", mode="complete")
    return _latest_result(spark, f"{out}/result", "status string, count long")


def topic_counts_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Link counts per topic name (zero included), kept current as links arrive; topics is static."""
    out = out or fresh_dir(spark, "topic-stream")
    topics = load_workspace(spark, root)["topics"]
    per_id = stream_table(spark, root, "task_topics").groupBy("topic_id").agg(F.count(F.lit(1)).alias("n"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        counts = (
            topics.select("id", "topic")
            .join(batch, topics["id"] == batch["topic_id"], "left")
            .groupBy("topic")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("count"))
        )
        _commit_batch(counts, f"{out}/result", batch_id)

    run_until_caught_up(per_id, commit, f"{out}/checkpoint", mode="complete")
    return _latest_result(spark, f"{out}/result", "topic string, count long")


# --- appends -----------------------------------------------------------------------------


def _with_batches(spark: SparkSession, ws: Workspace, out: str, below: int, names: list[str]) -> Workspace:
    """The input workspace plus the rows of complete batches with smaller ids."""
    complete = _try_read(spark, f"{out}/committed")
    if complete is None:
        return ws
    complete = complete.where(F.col("batch") < below).select(F.col("batch").cast("long"))
    tables = {}
    for name in names:
        extra = _try_read(spark, f"{out}/{name}", name)
        if extra is not None:
            tables[name] = ws[name].unionByName(extra.join(complete, "batch", "left_semi").drop("batch"))
    return ws.replace(**tables)


def _complete_batch(spark: SparkSession, out: str, batch_id: int) -> None:
    """Let readers see the batch: all of its tables are written."""
    _commit_batch(spark.range(1).select(F.current_timestamp().alias("committed_at")), f"{out}/committed", batch_id)


def appended_workspace(spark: SparkSession, root: str, out: str) -> Workspace:
    """The workspace in ``root`` with everything that a build or import stream has appended under ``out``."""
    return _with_batches(spark, load_workspace(spark, root), out, 1 << 62, ["tasks", "files", "topics", "task_topics"])


def _stamped(new_tasks: DataFrame) -> DataFrame:
    """New task rows with ``updated_at`` set to the time their batch is committed (UTC)."""
    now = _dt.datetime.now(_dt.UTC).replace(tzinfo=None)
    return new_tasks.withColumn("updated_at", ntz_literal(now)).select(*TASK_COLUMNS)


def build_tasks_stream(
    spark: SparkSession, root: str, out: str | None = None, run: RunSettings = DEFAULT_RUN,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Mine source files as they arrive; returns the tasks table once all arrived files are mined.

    Each batch commits its new tasks and file rows as its own partition of the
    output tables. A file arriving again with the same path is mined again.
    """
    out = out or fresh_dir(spark, "build-stream")
    base = load_workspace(spark, root)

    def commit(batch: DataFrame, batch_id: int) -> None:
        ws = _with_batches(spark, base, out, batch_id, ["tasks", "files"])
        task_top = max_id((ws["tasks"], "id"), (ws["task_topics"], "task_id"), (ws["project_tasks"], "task_id"))
        file_top = max_id((ws["files"], "id"))
        after = ld.build_tasks(ws, batch, run)
        _commit_batch(after["files"].where(F.col("id") > file_top), f"{out}/files", batch_id)
        new_tasks = _stamped(after["tasks"].where(F.col("id") > task_top))
        _commit_batch(new_tasks, f"{out}/tasks", batch_id)
        _complete_batch(spark, out, batch_id)

    run_until_caught_up(stream_table(spark, root, "source_files", files_per_batch), commit, f"{out}/checkpoint")
    return _with_batches(spark, base, out, 1 << 62, ["tasks"])["tasks"]


def import_todotxt_stream(
    spark: SparkSession, root: str, out: str | None = None, run: RunSettings = DEFAULT_RUN,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Import todo.txt lines as they arrive; returns the tasks table once all arrived lines are imported.

    Lines repeated exactly are imported once even when the copy arrives in a
    later batch: the stream keeps the seen ``(path, line_no)`` keys in its state.
    """
    out = out or fresh_dir(spark, "import-stream")
    base = load_workspace(spark, root)
    lines = stream_table(spark, root, "todo_lines", files_per_batch).where(F.length("line") > 0).dropDuplicates(["path", "line_no"])
    names = ["tasks", "files", "topics", "task_topics"]

    def commit(batch: DataFrame, batch_id: int) -> None:
        ws = _with_batches(spark, base, out, batch_id, names)
        tops = {
            "tasks": max_id((ws["tasks"], "id"), (ws["task_topics"], "task_id"), (ws["project_tasks"], "task_id")),
            "files": max_id((ws["files"], "id")),
            "topics": max_id((ws["topics"], "id")),
        }
        after = ld.import_todotxt(ws, batch, run)
        for name in ("files", "topics"):
            _commit_batch(after[name].where(F.col("id") > tops[name]), f"{out}/{name}", batch_id)
        _commit_batch(after["task_topics"].where(F.col("task_id") > tops["tasks"]), f"{out}/task_topics", batch_id)
        _commit_batch(_stamped(after["tasks"].where(F.col("id") > tops["tasks"])), f"{out}/tasks", batch_id)
        _complete_batch(spark, out, batch_id)

    run_until_caught_up(lines, commit, f"{out}/checkpoint")
    return _with_batches(spark, base, out, 1 << 62, ["tasks"])["tasks"]


def changed_workspace(spark: SparkSession, root: str, out: str, below: int = 1 << 62) -> Workspace:
    """The workspace as ``change_requests_stream`` left it, counting batches with ids below ``below``.

    Each table comes from the latest folder the manifest records for it (at
    most one row per table reaches the driver), or from ``root``.
    """
    ws = load_workspace(spark, root)
    manifest = _try_read(spark, f"{out}/manifest")
    if manifest is None:
        return ws
    latest = (
        manifest.where(F.col("batch") < below)
        .groupBy("table_name")
        .agg(F.max_by("folder", "batch").alias("folder"))
        .collect()
    )
    return ws.replace(**{r.table_name: read_table(spark, r.folder, r.table_name) for r in latest})


def change_requests_stream(
    spark: SparkSession, root: str, out: str | None = None, run: RunSettings = DEFAULT_RUN,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply change requests as they arrive; returns every request rejected so far with its reason.

    Each batch reads the current workspace, applies its requests with
    ``plan_replay`` and writes new versions of only the tables its ops can change
    (a batch of tag requests rewrites the topic tables, not the tasks). A
    manifest partition, written last, records for each rewritten table the
    folder of its new version; the current workspace takes every table from
    its latest recorded folder and the rest from ``root``. A request counts once:
    copies that arrive in later batches are known by their ``seq`` and skipped.
    """
    out = out or fresh_dir(spark, "changes-stream")

    def commit(batch: DataFrame, batch_id: int) -> None:
        applied = _try_read(spark, f"{out}/applied")
        if applied is not None:
            batch = batch.join(applied.where(F.col("batch") < batch_id).select("seq"), "seq", "left_anti").select(*batch.columns)
        batch = saved(batch, "change-batch")  # a batch has no columns to leave out, so each look at it would read all of them
        final, rejected = plan_replay(changed_workspace(spark, root, out, batch_id), batch, run)
        folder = f"{out}/versions/{batch_id}"
        changed = touched_tables(ops_present(batch))
        for name in changed:
            final[name].write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        _commit_batch(rejected, f"{out}/rejected", batch_id)
        _commit_batch(batch.select("seq").distinct(), f"{out}/applied", batch_id)
        entries = spark.createDataFrame([(name, folder) for name in changed], "table_name string, folder string")
        _commit_batch(entries, f"{out}/manifest", batch_id)

    run_until_caught_up(stream_table(spark, root, "change_requests", files_per_batch), commit, f"{out}/checkpoint")
    rejected = _try_read(spark, f"{out}/rejected")
    if rejected is None:
        return spark.createDataFrame([], "seq long, op string, reason string")
    return rejected.select("seq", "op", "reason")
