"""Importance resampling: draw the documents that look most like a target collection.

A text is described by its runs of one to three words, each hashed to one of a
fixed number of buckets with CRC-32. A bucket that is more frequent in the target
than in the corpus has a positive gain, in thousandths of a natural logarithm. A
document's weight is the sum of the gains of its features. Adding Gumbel noise that
depends on the document's id and the seed alone, and keeping the highest sums, draws
documents without replacement in proportion to the exponential of their weights.

The hashes of a batch are computed together: the distinct features are grouped by
their length in bytes, each group is a two-dimensional array with one feature a row,
and all its checksums advance column by column. The results are then scattered to
all places where the features occur. Lengths that fewer than ``FEW`` features have
are hashed one by one, which keeps texts of one enormous word fast.

The corpus is read twice: once to count buckets, once to weigh documents. Only one
number a bucket reaches Spark's driver.

Defined results: NULL, empty and word-less texts have no features and weight 0; an
empty corpus or target counts as one without features; documents with fewer than
``LEAST_WORDS`` words are weighed but never drawn; rows that repeat a doc_id get the
same noise and each has its own rank.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskmill.operators.keys import rank_rows

LONGEST_RUN = 3
BUCKETS = 10_000
LEAST_WORDS = 20
CHUNK_BYTES = 1 << 20
FEW = 16

# Bytes of words: digits, letters in lower case and everything beyond ASCII. All others separate words.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1).astype(np.uint32)
    return table


CRC_TABLE = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every slice ``data[start:end]``."""
    out, lengths = np.empty(len(starts), np.uint32), ends - starts
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order])) + 1
    for rows in np.split(order, edges):
        if len(rows) < FEW:
            out[rows] = [zlib.crc32(data[starts[r] : ends[r]]) for r in rows]
            continue
        matrix = data[np.arange(lengths[rows[0]])[:, None] + starts[rows]]  # one column a feature, so each step reads one row
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = CRC_TABLE[(crc ^ column) & 255] ^ (crc >> 8)
        out[rows] = ~crc
    return out


def _hashed(segments: list[tuple[int, list[bytes], int]], buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    words = [word for _, part, _ in segments for word in part]
    sizes = np.array([len(part) for _, part, _ in segments])
    if not words:
        return
    data = np.frombuffer(b" ".join(words), np.uint8)
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.r_[0, spaces + 1], np.r_[spaces, len(data)]
    segment = np.repeat(np.arange(len(segments)), sizes)
    fresh = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= np.array([k for _, _, k in segments])[segment]
    owner = np.array([i for i, _, _ in segments])[segment]
    seen: dict[bytes, int] = defaultdict(count().__next__)
    single = np.array(list(map(seen.__getitem__, words)))
    codes = single
    for n in range(1, min(LONGEST_RUN, len(words)) + 1):
        if n > 1:  # dense codes of shorter runs and words, so that no two runs share a number
            codes = pd.factorize(codes[:-1] * len(seen) + single[n - 1 :])[0]
        at = np.arange(len(codes))
        whole = (segment[: len(at)] == segment[n - 1 :]) & fresh[n - 1 :]
        first = np.empty(codes.max() + 1, np.int64)
        first[codes[::-1]] = at[::-1]
        bucket = checksums(data, starts[first], ends[first + n - 1]) % buckets
        yield n, owner[: len(at)][whole], bucket[codes[whole]]


def hashed_features(texts: Iterable[str | None], buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All features of ``texts`` in pieces ``(n, text indexes, buckets)``, n being the words of a run.

    A very long text is cut between words; the last words of a piece lead the next
    one, so no run is lost or counted twice.
    """
    segments, size = [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass").translate(PLAIN)
        at, tail = 0, []
        while at < len(data):
            end = data.find(b" ", at + CHUNK_BYTES)
            end = len(data) if end < 0 else end
            part = tail + data[at:end].split()
            segments.append((i, part, len(tail)))
            tail = part[-(LONGEST_RUN - 1) :]
            size, at = size + end - at, end
            if size >= CHUNK_BYTES:
                yield from _hashed(segments, buckets)
                segments, size = [], 0
    yield from _hashed(segments, buckets)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in hashed_features((t.as_py() for t in batch.column(0)), buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select(F.col(text).cast("string")).mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in rows.collect():  # at most one row a bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both frequencies, each bucket counted once more than found."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((float(t) + 1) * (all_corpus + n) / ((float(s) + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """``n_words, n_features, weight`` of every text."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        size = len(texts)
        out = np.zeros((3, size), np.int64)
        for n, owner, bucket in hashed_features(texts, len(gains)):
            found = np.bincount(owner, minlength=size)
            out[0] += found * (n == 1)
            out[1] += found
            out[2] += np.bincount(owner, gains[bucket], minlength=size).astype(np.int64)
        return pd.DataFrame({"n_words": out[0], "n_features": out[1], "weight": out[2]})

    return weighed(text.cast("string"))


def noisy(weight: Column, doc_id: Column, seed: int) -> Column:
    """``weight`` plus Gumbel noise in thousandths, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return weight + F.floor(-1000 * F.ln(-F.ln(uniform)))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_features, weight, score, rank``.

    ``percent`` of the documents with at least ``LEAST_WORDS`` words are drawn; their
    ranks run from 1, the highest score, ties going to the smaller doc_id. The rank of
    all others is NULL.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    rows = docs.select("doc_id", weigh(F.col("text"), gains).alias("w")).select(
        "doc_id", "w.*", noisy(F.col("w.weight"), F.col("doc_id"), seed).alias("score")).checkpoint()
    able = F.col("n_words") >= LEAST_WORDS
    drawn = rows.where(able).count() * percent // 100
    ranked = rank_rows(rows.where(able), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        rows.where(~able).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """The drawn documents, all columns as they were. Rows that repeat a doc_id are drawn together."""
    drawn = importance_ranks(docs, target, percent, seed).where("rank IS NOT NULL").select(F.col("doc_id").alias("id")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["id"]), "left_semi")
