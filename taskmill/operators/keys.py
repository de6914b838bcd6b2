"""Id allocation and get-or-create registration of files, topics and users.

New ids are consecutive, start one above every id still in use and follow a
fixed order of the new rows, so the result never depends on how the data is
partitioned. ``row_number()`` over a window without a partition key would pull
every row into one task; instead the rows are range-partitioned on the order
key, sorted within each partition and written once to the shared checkpoint
folder. Per-partition row counts (one number per partition, a bounded list)
give each partition its offset, and a row's rank is its partition's offset plus
its index inside the partition.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskmill.functions.dates import ntz_literal
from taskmill.session import checkpoint_root


def shuffle_partitions(df: DataFrame) -> int:
    """Range partitions for a ranking sort: the session's shuffle partition count, which a
    deployment sizes for its data (asking the input for its split count would run its
    shuffles early under adaptive execution)."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over the session's shuffle partitions, which then stay apart.

    Rows of a few numbers and repeated words shrink to a few bytes in a shuffle. Adaptive execution
    merges partitions by that size, so one task would sort many millions of such rows.
    """
    return df.repartition(shuffle_partitions(df), *keys)


FEW_ROWS = 2_000_000


def sent_if_few(rows: DataFrame) -> DataFrame:
    """Stored narrow ``rows`` to join to a wide table: up to ``FEW_ROWS`` go to every task, so the table stays where it is.

    Adaptive execution learns that a side is small only after it has shuffled the other one.
    """
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def sorted_parts(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, with each row's part (``_part``) and place (``_mono``).

    The rows are checkpointed, so that everything computed from them sees the same parts even
    if an executor is lost and a task is retried.
    """
    checkpoint_root(df.sparkSession)
    return (
        df.repartitionByRange(shuffle_partitions(df), *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def rank_rows(df: DataFrame, order: Sequence[Column | str], name: str = "pos", base: int = 0) -> DataFrame:
    """Add ``name`` = ``base`` + the 1-based rank of each row in ``order``.

    ``order`` must be total (end with a unique key); ties would get arbitrary but
    distinct ranks. The counts and the indexes come from the same parts.
    """
    staged = sorted_parts(df, order)
    counts = {r["_part"]: r["count"] for r in staged.groupBy("_part").count().collect()}
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]), F.col("_part") + 1)
    index = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return staged.withColumn(name, F.lit(int(base)).cast("long") + offset + index + 1).drop("_part", "_mono")


def rank_within_groups(df: DataFrame, group: str, order: Sequence[Column | str], name: str = "pos") -> DataFrame:
    """Add ``name`` = the 1-based rank of each row in ``order`` within its ``group``.

    A window partitioned by the group would put a hot group (one owner with a
    third of all rows) into a single task. Instead rows are range-partitioned on
    ``(group, order)``, which splits a hot group over several partitions, and
    checkpointed. Per (partition, group) the first row index and the row count
    are aggregated (a table bounded by groups times partitions); a window over
    those small rows gives each partition's offset inside the group.
    """
    from pyspark.sql import Window

    staged = sorted_parts(df, [group, *order])
    pieces = staged.groupBy("_part", group).agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = staged.join(pieces.select("_part", group, "_first", "_before"), ["_part", group], "left")
    if df.schema[group].nullable:
        nulls = staged.where(F.col(group).isNull()).join(
            pieces.where(F.col(group).isNull()).select("_part", "_first", "_before"), "_part"
        )
        joined = joined.where(F.col(group).isNotNull()).unionByName(nulls)
    rank = F.col("_before") + (F.col("_mono") - F.col("_first")) + 1
    return joined.withColumn(name, rank.cast("long")).drop("_part", "_mono", "_first", "_before")


def max_id(*columns: tuple[DataFrame, str]) -> int:
    """Largest value over several id columns (0 if all are empty).

    Each column is reduced by a partial and final aggregate; only one number per
    column reaches the driver.
    """
    parts = [df.agg(F.max(F.col(col)).cast("long").alias("m")) for df, col in columns]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    value = union.agg(F.max("m")).first()[0]
    return 0 if value is None else int(value)


def append_with_ids(rows: DataFrame, order: Sequence[Column | str], above: int, name: str = "id") -> DataFrame:
    """Give ``rows`` consecutive ids ``above + 1 ...`` in ``order``."""
    return rank_rows(rows, order, name, base=above)


def _ts(as_of: _dt.datetime) -> Column:
    return ntz_literal(as_of)


def register_files(
    files: DataFrame, paths: DataFrame, as_of: _dt.datetime, tasks: DataFrame | None = None
) -> DataFrame:
    """``files`` plus one row per unseen path (exact match), ids in path order.

    New ids start above the largest id in ``files.id`` and ``tasks.file_id``.
    Running it again with the same paths adds nothing.
    """
    new = (
        paths.select("path")
        .where(F.col("path").isNotNull())
        .distinct()
        .join(files.select("path"), "path", "left_anti")
    )
    above = max_id((files, "id"), *([(tasks, "file_id")] if tasks is not None else []))
    added = append_with_ids(new, ["path"], above).select(
        "id", "path", F.lit(None).cast("string").alias("tags"), _ts(as_of).alias("updated_at")
    )
    return files.unionByName(added)


def register_topics(
    topics: DataFrame,
    names: DataFrame,
    as_of: _dt.datetime,
    task_topics: DataFrame | None = None,
    user_topics: DataFrame | None = None,
) -> DataFrame:
    """``topics`` plus one row per unseen name (exact, case- and space-sensitive).

    New ids start above every topic id in use, in ascending name order.
    """
    new = (
        names.select("topic")
        .where(F.col("topic").isNotNull() & (F.col("topic") != ""))
        .distinct()
        .join(topics.select("topic"), "topic", "left_anti")
    )
    used = [(topics, "id")]
    if task_topics is not None:
        used.append((task_topics, "topic_id"))
    if user_topics is not None:
        used.append((user_topics, "topic_id"))
    added = append_with_ids(new, ["topic"], max_id(*used)).select("id", "topic", _ts(as_of).alias("updated_at"))
    return topics.unionByName(added)


def ensure_users(
    users: DataFrame,
    wanted: DataFrame,
    as_of: _dt.datetime,
    tasks: DataFrame | None = None,
    user_topics: DataFrame | None = None,
) -> DataFrame:
    """``users`` plus one row per wanted name that no users row has.

    ``wanted`` has ``user, seq, actor``. A new user's id follows the order of the
    name's smallest ``seq`` and ``created_by`` is the actor of that request. New
    ids start above every user id in use. Idempotent.
    """
    first = (
        wanted.where(F.col("user").isNotNull() & (F.col("user") != ""))
        .groupBy("user")
        .agg(F.min(F.struct("seq", "actor")).alias("first"))
        .join(users.select("user"), "user", "left_anti")
        .select("user", F.col("first.seq").alias("seq"), F.col("first.actor").alias("created_by"))
    )
    used = [(users, "id")]
    if tasks is not None:
        used.append((tasks, "user_id"))
    if user_topics is not None:
        used.append((user_topics, "user_id"))
    added = append_with_ids(first, ["seq", "user"], max_id(*used)).select(
        "id", "user", _ts(as_of).alias("created_at"), "created_by"
    )
    return users.unionByName(added)


def smallest_id_by_name(table: DataFrame, name_col: str, key: str) -> DataFrame:
    """``(name, key)``: the smallest id of each name, for resolving names to ids."""
    return table.where(F.col(name_col).isNotNull()).groupBy(name_col).agg(F.min("id").alias(key))
