"""Session helpers: the shared scratch folder and the settings of one run.

Jobs that must cut lineage (id allocation, staged writes, streaming state) write
into the folder the cluster names in ``spark.checkpoint.dir``. That folder is on
shared storage on a real cluster, so a lost executor never loses the only copy of
an intermediate result. The helpers never pick a machine-local folder themselves.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RunSettings:
    """Who runs a job and at what time.

    ``actor`` is the calling user's name; ``as_of`` is the clock, passed in
    explicitly so that reruns give the same results.
    """

    actor: str = "ops.lead"
    as_of: _dt.datetime = field(default_factory=lambda: _dt.datetime(2026, 6, 15, 12, 0, 0))

    @property
    def as_of_text(self) -> str:
        """``as_of`` as the ``YYYY-MM-DD HH:MM:SS`` text stored in task date columns."""
        return self.as_of.strftime("%Y-%m-%d %H:%M:%S")

    @property
    def today_text(self) -> str:
        """The ``YYYY-MM-DD`` day of ``as_of``."""
        return self.as_of.strftime("%Y-%m-%d")


DEFAULT_RUN = RunSettings()

# Session settings the jobs are written for. Adaptive execution picks broadcast
# joins from measured sizes (never from guesses), splits skewed join partitions
# (a topic on a third of all links, one bot owning a third of all tasks) and
# merges small shuffle partitions. The file split size bounds the rows one task
# reads; the shuffle partition count is the floor for ranking sorts.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def with_scale_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``SCALE_SETTINGS`` to a session builder (explicit settings of the caller win if set later)."""
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Reads ``spark.checkpoint.dir`` (or the folder set with ``setCheckpointDir``).
    Raises if neither is set: writing lineage cuts to a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/taskmill/{label}-{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint root and read back.

    Unlike a checkpoint it is compressed, computed only once, and has a size that Spark knows
    instead of one guessed from the joins before it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
