"""File trees as DataFrames: read every file, keep the scannable ones, number their lines.

A tree arrives either as a table of ``(path, modified, length, content)`` rows
(what ``read_tree`` produces, or any existing table of that shape) or is read
from a folder with ``read_tree``. Spark's own file sources skip names that start
with ``.`` or ``_`` and empty files, while the scanners must see them, so
``read_tree`` lists the folders of each depth on the executors, then deals the
files out evenly to be read.
"""

from __future__ import annotations

import datetime as _dt
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskmill import schema
from taskmill.functions.text import decode_utf8_or_null
from taskmill.session import checkpoint_root

# Folders whose contents are never scanned for comments or blocks.
EXCLUDED_DIRS = [".git", ".svn", ".hg", "node_modules", "vendor"]


def scan_corpus(source_files: DataFrame) -> DataFrame:
    """``path, length, text`` for every file: text is the UTF-8 content, NULL if not valid UTF-8.

    Nothing is skipped for its name, size or bytes.
    """
    return source_files.select(
        "path",
        F.length("content").cast("long").alias("length"),
        decode_utf8_or_null("content").alias("text"),
    )


def _excluded_dir() -> Column:
    dirs = "|".join(d.replace(".", r"\.") for d in EXCLUDED_DIRS)
    return F.col("path").rlike(rf"(^|/)({dirs})/")


def _file_name() -> Column:
    return F.regexp_extract(F.col("path"), r"([^/]*)\z", 1)


def is_scannable() -> Column:
    """Files the comment and block scanners read.

    Not under a version-control or dependency folder, not a database
    (``*.db``, ``*.sqlite*``), not empty, no NUL byte and valid UTF-8.
    """
    name = _file_name()
    text = F.col("content").cast("string")
    return (
        ~_excluded_dir()
        & ~name.endswith(".db")
        & ~name.contains(".sqlite")
        & (F.length("content") > 0)
        & ~text.contains("\u0000")
        & F.is_valid_utf8(text)
    )


def filter_source_files(source_files: DataFrame) -> DataFrame:
    """``path, text`` of the scannable files. Path rules run before any decoding."""
    return source_files.where(is_scannable()).select("path", F.col("content").cast("string").alias("text"))


def explode_lines(corpus: DataFrame, text: str = "text") -> DataFrame:
    """``path, line_no, line``: text split on ``\\n``, numbered from 1, blank lines counted.

    The empty piece after a final newline is not a line; a ``\\r`` before the
    newline stays in the line. Each file is one row before the explode, so the
    work spreads over files without a shuffle.
    """
    pieces = corpus.select("path", F.split(F.col(text), "\n", -1).alias("_lines"))
    return (
        pieces.select("path", F.size("_lines").alias("_n"), F.posexplode("_lines").alias("_pos", "line"))
        .where(~((F.col("_pos") == F.col("_n") - 1) & (F.col("line") == "")))
        .select("path", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")
    )


# --- reading a folder --------------------------------------------------------------

ENTRY_SCHEMA = "path string, is_folder boolean, modified timestamp_ntz, length long"
READ_BYTES = 64 << 20  # file bytes that one batch holds before it is handed on


def _list_folders(base: str):
    """What lies in each folder, as rows; a folder that cannot be read is an error."""

    def run(batches):
        for batch in batches:
            for folder in batch["path"]:
                rows = []
                for entry in os.scandir(os.path.join(base, folder)):
                    if entry.is_symlink() or not (entry.is_dir() or entry.is_file()):
                        continue
                    st = entry.stat()
                    modified = _dt.datetime.fromtimestamp(st.st_mtime, _dt.UTC).replace(tzinfo=None)
                    path = f"{folder}/{entry.name}" if folder else entry.name
                    rows.append((path, entry.is_dir(), modified, st.st_size))
                yield pd.DataFrame(rows, columns=["path", "is_folder", "modified", "length"])

    return run


def _read_files(base: str):
    """The bytes of each listed file, handed on whenever ``READ_BYTES`` have come together."""

    def run(batches):
        columns = ["path", "modified", "length", "content"]
        for batch in batches:
            rows, held = [], 0
            for path, modified in zip(batch["path"], batch["modified"]):
                with open(os.path.join(base, path), "rb") as fh:
                    data = fh.read()
                rows.append((path, modified, len(data), data))
                held += len(data)
                if held >= READ_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return run


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """``path, modified, length`` of every regular file under ``root``, listed level by level.

    All folders of one depth are listed side by side, one job a level.
    """
    checkpoint_root(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    folders, found = spark.createDataFrame([("",)], "path string"), None
    while True:
        entries = folders.repartition(tasks).mapInPandas(_list_folders(root), ENTRY_SCHEMA).checkpoint()
        files = entries.where("NOT is_folder").select("path", "modified", "length")
        found = files if found is None else found.unionByName(files)
        folders = entries.where("is_folder").select("path")
        if folders.isEmpty():
            return found


def read_tree(spark: SparkSession, root: str, task_bytes: int = 128 << 20) -> DataFrame:
    """Every regular file under ``root`` as ``path, modified, length, content``.

    Paths are relative to ``root`` with ``/`` separators. Hidden and
    underscore-prefixed names and empty files are included; symbolic links are
    not followed. The files are dealt out evenly over tasks of about ``task_bytes``,
    whatever folder they lie in. Executors list and read the files themselves, so
    ``root`` must be a folder every executor can see (a shared mount); trees in object
    stores arrive as a ``source_files`` table instead.
    """
    files = list_tree(spark, root)
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), total // task_bytes + 1)
    return files.repartition(tasks).mapInPandas(_read_files(root), schema.SOURCE_FILES)
