"""Token-id shards with constant-time access by document key.

``write_shards`` encodes every text, appends an end id, and writes the documents
in ascending doc_id order. A shard is two files: ``NAME.ids`` with nothing but the
ids (little-endian, 16 bits if the vocabulary allows, else 32), and ``NAME.index``
with a minimal perfect hash from doc_id to its documents, their fingerprints and
offsets. A Parquet table ``manifest`` names the shards that count, with the range of
doc_ids and the number of ids before each, so a retried or repeated task leaves at
most a file that nothing names.

The folder must be shared by all executors; it may be a plain path or any URI that
pyarrow's file systems open.

Defined results: NULL and empty texts are documents of one id, the end; documents
without doc_id come first, under the smallest possible key; repeated doc_ids follow
one another; an empty table gives an empty manifest.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskmill.llm.encoding import make_encoder, read_tokenizer
from taskmill.llm.perfect_hash import build_index, look_up

SHARD_IDS = 1 << 26
NO_ID = -(1 << 63)
MANIFEST = "part int, shard int, name string, first_id long, last_id long, n_docs long, n_ids long, width int"


def _open(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def write_shards(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, shard_ids: int = SHARD_IDS) -> None:
    """Encode ``docs`` into shards of about ``shard_ids`` ids in the new folder ``folder``."""
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        encode = make_encoder(tokenizer.value)
        width = 2 if max(Tokenizer.from_str(tokenizer.value).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        part, shard = TaskContext.get().partitionId(), 0
        file, name, keys, sizes, held = None, "", [], [], 0

        def finish() -> pd.DataFrame:
            file.close()
            distinct, first, count = np.unique(np.array(keys, dtype=np.int64), return_index=True, return_counts=True)
            index = build_index(distinct)
            number = look_up(index, distinct)
            runs = np.zeros((len(distinct), 2), dtype=np.int64)
            runs[number, 0], runs[number, 1] = first, count
            data = io.BytesIO()
            np.savez(data, keys=distinct, runs=runs, offsets=np.r_[0, np.cumsum(sizes, dtype=np.int64)], **index)
            with system.open_output_stream(f"{root}/{name}.index") as out:
                out.write(data.getvalue())
            return pd.DataFrame([(part, shard, name, keys[0], keys[-1], len(keys), held, width)],
                                columns=["part", "shard", "name", "first_id", "last_id", "n_docs", "n_ids", "width"])

        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                if file is None:
                    name, keys, sizes, held = uuid.uuid4().hex, [], [], 0
                    file = system.open_output_stream(f"{root}/{name}.ids", buffer_size=1 << 20)
                ids = np.append(encode(text), np.uint32(end_id))
                file.write(ids.astype(f"<u{width}").tobytes())
                keys.append(key)
                sizes.append(len(ids))
                held += len(ids)
                if held >= shard_ids:
                    yield finish()
                    file, shard = None, shard + 1
        if file is not None:
            yield finish()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    shards = rows.repartitionByRange(parts, "key").sortWithinPartitions("key").mapInPandas(write, MANIFEST)
    shards.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The shards in order, with ``start``: the ids in all shards before each. One row a shard."""
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _load(system, path: str) -> dict[str, np.ndarray]:
    with system.open_input_file(path) as file, np.load(io.BytesIO(file.read()), allow_pickle=False) as data:
        return {name: data[name] for name in data.files}


def fetch(index: dict[str, np.ndarray], file, width: int, keys: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """The documents of ``keys`` in an open shard, as (key, ids before it in the shard, ids); unknown keys give none."""
    numbers = look_up(index, keys)
    known = numbers >= 0
    for key, (first, count) in zip(keys[known].tolist(), index["runs"][numbers[known]].tolist()):
        edges = index["offsets"][first : first + count + 1].tolist()
        for start, end in zip(edges, edges[1:]):
            file.seek(start * width)
            yield key, start, np.frombuffer(file.read((end - start) * width), dtype=f"<u{width}").astype("<u4")


def fetch_documents(spark: SparkSession, folder: str, doc_ids: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of the documents that ``doc_ids`` (one column) names; unknown ids give no row.

    The ranges of the shards, one row each, tell which shards may hold an id. Only those are
    opened, and only the ids of the documents asked for are read from them.
    """
    shards = [tuple(r) for r in read_manifest(spark, folder).select("first_id", "last_id", "name", "width", "start").collect()]
    firsts, lasts = (np.array([s[i] for s in shards], dtype=np.int64) for i in (0, 1))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["key"].to_numpy(np.int64)
            # A repeated doc_id may fill the end of one shard and the start of the next ones.
            lows, highs = np.searchsorted(lasts, keys, "left"), np.searchsorted(firsts, keys, "right")
            yield pd.DataFrame([(k, s) for k, a, b in zip(keys.tolist(), lows, highs) for s in range(a, b)], columns=["key", "shard"])

    def read(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, _, name, width, start = shards[group[0]]
        system, root = _open(folder)
        index = _load(system, f"{root}/{name}.index")
        with system.open_input_file(f"{root}/{name}.ids") as file:
            found = [(key, start + at, ids.tobytes()) for key, at, ids in fetch(index, file, width, rows["key"].to_numpy(np.int64))]
        return pd.DataFrame(found, columns=["doc_id", "start", "ids"])

    keys = doc_ids.select(F.coalesce(F.col(doc_ids.columns[0]).cast("long"), F.lit(NO_ID)).alias("key")).distinct()
    found = keys.mapInPandas(place, "key long, shard int").groupBy("shard").applyInPandas(read, "doc_id long, start long, ids binary")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document back from its shard: ``doc_id, start, ids`` (ids as little-endian unsigned 32-bit)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _open(folder)
        for batch in batches:
            for shard in batch.itertuples():
                index = _load(system, f"{root}/{shard.name}.index")
                with system.open_input_file(f"{root}/{shard.name}.ids") as file:
                    rows, held = [], 0
                    for key, start, ids in fetch(index, file, shard.width, index["keys"]):
                        rows.append((key, int(shard.start) + start, ids.tobytes()))
                        held += len(ids)
                        if held > 1 << 21:
                            yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])

    shards = read_manifest(spark, folder)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(tasks, "name").mapInPandas(read, "doc_id long, start long, ids binary").withColumn(
        "doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
