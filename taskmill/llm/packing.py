"""Packing token sequences with the linear grouping scheme.

Every text becomes ids plus an end id. A document longer than a sequence is cut
into whole sequences, of which the first may be shorter. All pieces are then packed
into as few sequences as possible; a piece is never cut again.

The plan needs only the number of pieces of each length, a table of at most
``capacity`` rows, whatever the size of the corpus:

1. Large lengths are dealt into groups of equal numbers of pieces, and each length is
   rounded up to the largest of its group.
2. For these few sizes, configurations (sets of sizes that fill a sequence best)
   are found by dynamic programming and used as often as the groups allow.
3. The actual pieces take the places of their rounded sizes, which frees room.
4. Small pieces go into the smallest gaps that hold them, then into new sequences.

The plan is a list of runs: so many pieces of one length, counted from one rank, go
to consecutive sequences at one offset. Pieces find their place by their rank among
equal lengths; ranks are counted in buckets of bounded size, so that a length which
a third of all pieces share is no task of its own.

Defined results: NULL and empty texts are one end id; repeated rows are packed like
any others; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskmill.llm.encoding import make_encoder, read_tokenizer

GROUPS = 256
SMALL_SHARE = 4  # lengths up to capacity / 4 are small
BUCKET_ROWS = 1_000


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``, if asked for) of every piece."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = make_encoder(tokenizer.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                part = batch.iloc[at : at + 256]
                for key, text in zip(part["doc_id"], part["text"]):
                    ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                    edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                        data = ids[start:end].tobytes()
                        rows.append((key, piece, start, end - start, zlib.crc32(data), *([data] if keep_ids else [])))
                yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    schema = "doc_id string, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(cut, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def _best_configuration(sizes: list[int], counts: list[int], capacity: int) -> list[int]:
    """How many of each size fill one sequence best: a bounded knapsack over reachable totals."""
    reached = np.full(capacity + 1, -1, dtype=np.int64)  # the last size used to reach a total
    reached[0] = len(sizes)
    order = np.argsort(sizes)[::-1]
    used = {}
    for k in order.tolist():
        if not counts[k]:
            continue
        spent = np.zeros(capacity + 1, dtype=np.int64)
        for total in range(sizes[k], capacity + 1):
            before = total - sizes[k]
            if reached[total] < 0 <= reached[before] and spent[before] < counts[k]:
                reached[total], spent[total] = k, spent[before] + 1
        used[k] = spent
        if reached[capacity] >= 0:
            break
    total, config = int(np.flatnonzero(reached >= 0)[-1]), [0] * len(sizes)
    while total:
        k = int(reached[total])
        config[k] += 1
        total -= sizes[k]
    return config


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> tuple[pd.DataFrame, int]:
    """Place ``counts[length]`` pieces of each length.

    Returns the runs (``length, rank, sequence, offset``): from ``rank`` (from 0) on,
    pieces of ``length`` go to ``sequence`` and the following ones, at ``offset``; and
    the number of sequences.
    """
    small = capacity // SMALL_SHARE
    large = sorted((length for length, n in counts.items() if length > small and n), reverse=True)
    total = sum(counts[length] for length in large)
    # 1. Groups of (length, number) in falling order; a length can be shared by two groups.
    grouped: list[list[list[int]]] = []
    per_group, room = max(1, -(-total // groups)), 0
    for length in large:
        left = counts[length]
        while left:
            if not room:
                grouped.append([])
                room = per_group
            take = min(left, room)
            grouped[-1].append([length, take])
            left, room = left - take, room - take
    sizes, free = [g[0][0] for g in grouped], [sum(n for _, n in g) for g in grouped]
    # 2. and 3. Use a configuration as often as possible and fill it with actual pieces.
    kinds: list[tuple[int, list[int]]] = []  # (number of sequences, lengths in them)
    while any(free):
        config = _best_configuration(sizes, free, capacity)
        times = min(free[k] // n for k, n in enumerate(config) if n)
        places = [k for k, n in enumerate(config) for _ in range(n)]
        for k in places:
            free[k] -= times
        slots = []
        for k in places:
            slot, need = [], times
            while need:
                length, n = grouped[k][0]
                take = min(n, need)
                slot.append((length, take))
                grouped[k][0][1] -= take
                if not grouped[k][0][1]:
                    grouped[k].pop(0)
                need -= take
            slots.append(slot)
        edges = sorted({0, *(int(e) for slot in slots for e in np.cumsum([n for _, n in slot]))})
        ends = [np.cumsum([n for _, n in slot]) for slot in slots]
        for start, end in zip(edges, edges[1:]):
            kinds.append((end - start, [slot[int(np.searchsorted(e, start, side="right"))][0] for slot, e in zip(slots, ends)]))
    # 4. Small pieces, longest first, into the smallest gap that holds them.
    gaps: dict[int, list[tuple[int, list[int]]]] = {}
    for n, lengths in kinds:
        gaps.setdefault(capacity - sum(lengths), []).append((n, lengths))
    for length in sorted((x for x, n in counts.items() if x <= small and n), reverse=True):
        left = counts[length]
        while left:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                gaps.setdefault(capacity, []).append((-(-left // (capacity // length)), []))
                continue
            n, lengths = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
            fit = min(gap // length, max(1, left // n))
            take = min(n, left // fit)
            gaps.setdefault(gap - fit * length, []).append((take, lengths + [length] * fit))
            if n > take:
                gaps.setdefault(gap, []).append((n - take, lengths))
            left -= take * fit
    runs, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    for kept in gaps.values():
        for n, lengths in kept:
            if not lengths:
                continue
            offset = 0
            for length in lengths:
                runs.append((length, ranks[length], sequence, offset))
                ranks[length] += n
                offset += length
            sequence += n
    return pd.DataFrame(runs, columns=["length", "rank", "sequence", "offset"], dtype="int64"), sequence


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (of ``cut_pieces``) with ``sequence_id`` and ``offset``."""
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs, _ = plan_sequences(counts, capacity)
    runs = runs.sort_values(["length", "rank"])
    keys, to, at = ((runs["length"].to_numpy() << 44) + runs["rank"].to_numpy()), runs["sequence"].to_numpy(), runs["offset"].to_numpy()
    firsts = runs["rank"].to_numpy()

    buckets = max(counts.values(), default=0) // BUCKET_ROWS + 1
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "_bucket").count().select(
        "length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("_rank", F.row_number().over(within)).join(offsets, ["length", "_bucket"]).withColumn(
        "_rank", F.col("_before") + F.col("_rank") - 1).drop("_bucket", "_before")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch["_rank"].to_numpy()
            run = np.searchsorted(keys, (batch["length"].to_numpy() << 44) + rank, side="right") - 1
            yield batch.drop(columns="_rank").assign(sequence_id=to[run] + rank - firsts[run], offset=at[run])

    columns = [c for c in pieces.columns]
    schema = ", ".join(f"{c} {'string' if c == 'doc_id' else t}" for c, t in pieces.dtypes)
    return ranked.select(*[F.col(c).cast("string").alias(c) if c == "doc_id" else c for c in columns], "_rank").mapInPandas(
        place, f"{schema}, _rank long, sequence_id long, offset long".replace(", _rank long", "")).withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Where every piece of every document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    return place_pieces(cut_pieces(docs, tokenizer_path, end_id, capacity), capacity)


def packed_sequences(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """The sequences themselves: ``sequence_id, length, ids`` (little-endian unsigned 32-bit)."""
    placed = place_pieces(cut_pieces(docs, tokenizer_path, end_id, capacity, keep_ids=True), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.unhex(F.array_join(F.transform("parts", lambda p: p["ids"]), "")).alias("ids"))
