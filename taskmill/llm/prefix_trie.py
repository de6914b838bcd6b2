"""The trie of shared conversation beginnings, with totals over every subtree.

A node stands for one distinct sequence of first turns; the conversations that begin
with it are its members. The root is the empty sequence. Nodes with many members show
which prompts are worth computing once, and ``saved_tokens`` tells how many words
that would save.

1. Each conversation becomes the chain of its prefix hashes, 16 bytes a turn, so texts
   are read once and never shuffled.
2. The trie is cut into shards. A node whose subtree, copies included, has more rows than a
   shard may hold is above the cut; each largest subtree below it is a shard. A very
   common beginning is thus split among its continuations.
3. Totals move up by time-forward processing: a shard's nodes are sorted by depth,
   deepest first, and a node sends its totals to its parent through a priority queue
   in the same order. By the time a node is reached, all that its children sent is at the
   front of the queue. A queue that outgrows its memory keeps sorted runs in an unnamed
   scratch file, which belongs to the running task as Spark's own sort files do.
4. The roots of the shards send their totals to the few nodes above the cut, which
   are then processed in the same way.

Defined results: NULL roles and texts count as empty; a conversation without turns is a member
of the root alone; rows with a NULL conv_id take no part; rows that repeat a conv_id
are separate members; without conversations there is no node.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskmill.operators.keys import rank_within_groups

# A shard holds at most this many rows, or 1/SHARDS of all rows if that is more.
SHARD_ROWS = 1000
SHARDS = 2000
BROADCAST_ROWS = 500_000  # of 16 bytes
QUEUE_ITEMS = 200_000
PIECE = 1000
NODE = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
ROOT = bytes(16)


def turns_in_order() -> Column:
    """Aggregate the rows of a conversation to its array of (role, text) by turn, NULL turns first."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def prefix_paths(conversations: DataFrame) -> DataFrame:
    """``row, conv_id, nodes, words``: the node of every prefix, the root first, and the words of its last text.

    ``conversations`` has ``conv_id`` and ``turns``, an array of (role, text), such as
    ``turns.groupBy("conv_id").agg(turns_in_order().alias("turns"))`` makes.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, words = [], []
            for turns in batch.column(1):
                path, sizes = [ROOT], [0]
                for turn in turns.as_py() or ():
                    role, text = ((turn and turn[k] or "").encode("utf-8", "surrogatepass") for k in ("role", "text"))
                    start = path[-1] + len(role).to_bytes(8, "little") + role
                    path.append(hashlib.blake2b(start + text, digest_size=16).digest())
                    sizes.append(len(text.split()))
                paths.append(path)
                words.append(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(words, pa.list_(pa.int64()))], names=["conv_id", "nodes", "words"])

    plain = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    found = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), plain).mapInArrow(
        follow, "conv_id long, nodes array<binary>, words array<long>")
    return found.withColumn("row", F.monotonically_increasing_id()).checkpoint()


class SpillingQueue:
    """A priority queue with at most ``limit`` items in memory; the others lie in sorted runs on disk."""

    def __init__(self, limit: int = QUEUE_ITEMS) -> None:
        self.limit, self.items, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.limit:
            run = tempfile.TemporaryFile()
            for one in sorted(self.items):
                pickle.dump(one, run)
            run.seek(0)
            self._read_on(run)
            self.items = []

    def _read_on(self, run: IO[bytes]) -> None:
        """Put the run's next item among the first items of all runs."""
        try:
            heapq.heappush(self.runs, (pickle.load(run), id(run), run))
        except EOFError:
            run.close()

    def first(self) -> tuple | None:
        heads = [*self.items[:1], *(run[0] for run in self.runs[:1])]
        return min(heads) if heads else None

    def pop(self) -> tuple:
        if self.runs and (not self.items or self.runs[0][0] < self.items[0]):
            item, _, run = heapq.heappop(self.runs)
            self._read_on(run)
            return item
        return heapq.heappop(self.items)


def pass_totals_up(nodes: Iterable[tuple], limit: int = QUEUE_ITEMS) -> Iterator[tuple]:
    """Complete the totals of ``nodes``, which come deepest first and then by key.

    Each node is ``(node, parent, depth, conv_id, n_convs, n_children, n_leaves,
    saved_tokens)`` with what it has by itself. It is given back with its whole
    subtree's totals and its parent's conv_id, or None if the parent is not there.
    """
    queue = SpillingQueue(limit)

    def sent_before(place: tuple | None) -> Iterator[tuple]:
        """What was sent to places before ``place``, where no node turned up."""
        while (first := queue.first()) is not None and (place is None or first[:2] < place):
            yield queue.pop()[2:]

    for node, parent, depth, conv_id, n_convs, n_children, n_leaves, saved in nodes:
        place = (-depth, node)
        for child in sent_before(place):
            yield *child, None
        while (first := queue.first()) is not None and first[:2] == place:
            child = queue.pop()[2:]
            n_children, n_leaves, saved = n_children + 1, n_leaves + child[6], saved + child[7]
            yield *child, conv_id
        done = (node, parent, depth, conv_id, n_convs, n_children, n_leaves or 1, saved)
        if parent is None:
            yield *done, None
        else:
            queue.push((1 - depth, parent, *done))
    for child in sent_before(None):
        yield *child, None


def _totals(nodes: DataFrame) -> DataFrame:
    """Run ``pass_totals_up`` over every partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def write(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.binary(), pa.binary()] + [pa.int64()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                              names=[c.split()[0] for c in NODE.split(", ")] + ["parent_conv_id"])

        rows = []
        for row in pass_totals_up(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            rows.append(row)
            if len(rows) == 10_000:
                yield write(rows)
                rows = []
        if rows:
            yield write(rows)

    names = [c.split()[0] for c in NODE.split(", ")]
    return nodes.select(*names).sortWithinPartitions(F.desc("depth"), "node").mapInArrow(run, f"{NODE}, parent_conv_id long")


def trie_nodes(paths: DataFrame) -> DataFrame:
    """One row per node of the trie of ``prefix_paths``.

    ``node, parent, depth, conv_id`` (the smallest member), ``parent_conv_id, n_convs``
    (members), ``n_children, n_leaves`` (childless nodes of the subtree) and
    ``saved_tokens``: summed over the subtree, the words of a node's last text times
    its members but one. A subtree includes its top.
    """
    total = paths.agg(F.sum(F.size("nodes"))).first()[0] or 0
    most = max(SHARD_ROWS, total // SHARDS)
    below = F.transform("nodes", lambda node, i: F.struct(node.alias("node"), (F.size("nodes") - i).alias("rows")))
    large = paths.select(F.inline(below)).groupBy("node").agg(F.sum("rows").alias("rows")).where(
        F.col("rows") > most).select("node").checkpoint()
    near = F.broadcast(large) if large.count() <= BROADCAST_ROWS else large
    # Every prefix of a large node is large too, so their number in a path is the depth of its shard's root.
    cuts = paths.select("row", F.explode("nodes").alias("node")).join(near, "node", "left_semi").groupBy("row").agg(
        F.count(F.lit(1)).cast("int").alias("cut"))
    steps = F.transform("nodes", lambda node, i: F.struct(
        node.alias("node"), F.when(i > 0, F.get("nodes", i - 1)).alias("parent"), i.cast("long").alias("depth"),
        F.get("words", i).alias("words"), (i < F.col("cut")).alias("above")))
    members = (
        paths.join(cuts, "row", "left").withColumn("cut", F.coalesce("cut", F.lit(0)))
        .select("conv_id", F.get("nodes", F.col("cut")).alias("shard"), F.explode(steps).alias("s")).select("conv_id", "shard", "s.*")
    )
    same = [F.first(c).alias(c) for c in ("parent", "depth", "words")]
    own = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *same]
    saved = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")

    sharded = members.where("NOT above").repartition("shard").groupBy("shard", "node").agg(*own)
    low = _totals(sharded.select("*", F.lit(0).alias("n_children"), F.lit(0).alias("n_leaves"), saved)).checkpoint()
    roots = low.where("parent_conv_id IS NULL AND parent IS NOT NULL")
    sent = roots.groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("sent"))
    top = members.where("above").groupBy("node").agg(*own).join(sent, "node", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"), (saved + F.coalesce("sent", F.lit(0))).alias("saved_tokens"))
    high = _totals(top.repartition(1)).checkpoint()  # at most SHARDS nodes a level

    parents = high.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    parents = F.broadcast(parents) if large.count() <= BROADCAST_ROWS else parents
    joined = roots.join(parents, "parent", "left").withColumn("parent_conv_id", F.col("found")).drop("found")
    return low.where("parent_conv_id IS NOT NULL OR parent IS NULL").unionByName(joined).unionByName(high)


def path_ends(paths: DataFrame) -> DataFrame:
    """``conv_id, node``: where every conversation ends."""
    return paths.select("conv_id", F.element_at("nodes", -1).alias("node"))


def end_digests(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the SHA-256 of the ascending, comma-joined conv_ids that end at a node.

    The ids are ranked first and joined in pieces of ``PIECE``, so a node where very many
    conversations end is spread over tasks until only its digest is left to compute.
    """
    ranked = rank_within_groups(path_ends(paths), "node", ["conv_id"])
    pieces = ranked.groupBy("node", F.floor((F.col("pos") - 1) / PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    whole = F.transform(F.array_sort(F.collect_list(F.struct("piece", "ids"))), lambda p: p["ids"])
    return pieces.groupBy("node").agg(F.sha2(F.array_join(whole, ","), 256).alias("ends_sha256"))
