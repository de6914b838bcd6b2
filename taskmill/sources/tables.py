"""Reading and writing workspace tables as Parquet.

A workspace is a folder holding one ``<table>.parquet`` per table. Tables are
immutable: a job that changes a workspace writes a new folder and never
overwrites the one it reads, so an interrupted job leaves the previous tables
readable and complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from taskmill import schema


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(schema.ALL_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the schema of table ``name``."""
    return spark.createDataFrame([], schema.ALL_TABLES[name])


OPTIONAL_TABLES = ("projects", "project_users", "project_topics")


class Workspace(dict):
    """A mapping of table name to DataFrame, loaded lazily from one folder.

    The project tables are optional and read as empty when they are missing; any
    other missing table is an error.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, tables: Mapping[str, DataFrame] | None = None):
        super().__init__(tables or {})
        self.spark = spark
        self.root = root

    def __missing__(self, name: str) -> DataFrame:
        if self.root is None:
            df = empty_table(self.spark, name)
        else:
            try:
                df = read_table(self.spark, self.root, name)
            except Exception as exc:
                if name in OPTIONAL_TABLES and "PATH_NOT_FOUND" in str(exc):
                    df = empty_table(self.spark, name)
                else:
                    raise
        self[name] = df
        return df

    def replace(self, **tables: DataFrame) -> "Workspace":
        """A new workspace with some tables replaced; the others are shared."""
        out = Workspace(self.spark, self.root, dict(self))
        out.update(tables)
        return out


def load_workspace(spark: SparkSession, root: str) -> Workspace:
    """Open the workspace stored in ``root``."""
    return Workspace(spark, root)


def init_workspace(spark: SparkSession, target: str, caller: str, as_of) -> Workspace:
    """Create the ten tables of a new workspace in ``target``, with ``caller`` as user 1.

    The first user is created by ``system``. Every table is written with
    ``errorifexists``, so an existing workspace is never overwritten.
    """
    tables = {name: empty_table(spark, name) for name in schema.WORKSPACE}
    tables["users"] = spark.createDataFrame([(1, caller, as_of, "system")], schema.USERS)
    save_tables(tables, target, list(schema.WORKSPACE))
    return load_workspace(spark, target)


def save_tables(tables: Mapping[str, DataFrame], out_dir: str, names: Iterable[str] | None = None) -> str:
    """Write tables as ``<out_dir>/<name>.parquet``.

    ``out_dir`` must be a new folder: writing with ``errorifexists`` means a job
    can never overwrite the tables it is reading.
    """
    for name in names or tables.keys():
        tables[name].write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")
    return out_dir
