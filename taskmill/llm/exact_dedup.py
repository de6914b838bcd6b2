"""Exact deduplication with a two-pass Bloom filter.

Pass one hashes every text and marks a few places of a Bloom filter; a place that
two texts mark is "crowded". Pass two looks every text up: a text with one
uncrowded place is certainly unique and passes straight through without a
shuffle. Only texts whose places are all crowded (the repeats and a few false
alarms) are shuffled and grouped by SHA-256, so the result is always exact.

The filter is made of blocks of 32,768 bits; all places of a text lie in one
block, so a lookup reads one block. It has about ``PLACES_PER_TEXT`` bits a text up
to ``MAX_BLOCKS`` blocks (32 MB), the bound that allows the broadcast; beyond that it fills up
and more texts shuffle, but no result changes.

Texts are equal when they are identical after deleting white space
(space, tab, line feed, vertical tab, form feed, carriage return). Of equal texts
the longest original stays, then the smallest doc_id. Defined results: NULL counts
as empty, and empty texts equal each other; a NULL doc_id ranks after all others;
rows that repeat a doc_id and text are equal texts like any others, and
``deduplicate`` leaves one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32768  # the size of the bitmaps that bitmap_construct_agg makes
PLACES_PER_TEXT = 24
MAX_BLOCKS = 8192
LOOKUPS = 3


def bare_text(text: Column) -> Column:
    """``text`` without white space; NULL counts as empty."""
    bare = F.coalesce(text, F.lit(""))
    for space in " \t\n\x0b\x0c\r":
        bare = F.replace(bare, F.lit(space), F.lit(""))
    return bare


def _place(digest: Column, i: int) -> Column:
    """The i-th place (0 .. 32767) of a text in its block, from its SHA-256 in hexadecimal."""
    return F.conv(F.substring(digest, 17 + 4 * i, 4), 16, 10).cast("int") % BLOCK_BITS


def _block(digest: Column, blocks: int) -> Column:
    return (F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % blocks).cast("int")


def crowded_places(digests: DataFrame, column: str = "text_sha256") -> tuple[DataFrame, int]:
    """Pass one: the filter of places marked twice, as (block, bits) rows, and its number of blocks.

    Places are counted with partial sums before the shuffle, so a text repeated a
    million times sends one row a task.
    """
    n = digests.count()
    blocks = max(1, min(MAX_BLOCKS, n * PLACES_PER_TEXT // BLOCK_BITS + 1))
    digest = F.col(column)
    marks = digests.select(_block(digest, blocks).alias("block"),
                           F.explode(F.array_distinct(F.array(*[_place(digest, i) for i in range(LOOKUPS)]))).alias("place"))
    crowded = marks.groupBy("block", "place").count().where("count > 1")
    return crowded.groupBy("block").agg(F.bitmap_construct_agg("place").alias("bits")), blocks


def _with_suspicion(rows: DataFrame, filter_: DataFrame, blocks: int) -> DataFrame:
    """Pass two: add ``_maybe``, false only for texts that occur once."""
    digest = F.col("text_sha256")

    def marked(i: int) -> Column:
        place = _place(digest, i)
        byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return (byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << b) for b in range(8)]), place % 8 + 1))) != 0

    # At most MAX_BLOCKS rows of 4 KB.
    looked_up = rows.withColumn("block", _block(digest, blocks)).join(F.broadcast(filter_), "block", "left")
    maybe = F.col("bits").isNotNull()
    for i in range(LOOKUPS):
        maybe = maybe & marked(i)
    return looked_up.withColumn("_maybe", F.coalesce(maybe, F.lit(False))).drop("block", "bits")


def _groups(rows: DataFrame) -> DataFrame:
    """Per repeated text the document that stays and the number of copies."""
    rank = F.struct((-F.col("n_code_points")).alias("n"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"))
    return rows.groupBy("text_sha256").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("group_size")).select(
        "text_sha256", F.col("first.id").alias("keep_id"), "group_size")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    The short rows (id, digest, length) are written to the checkpoint folder
    once, so both passes read digests instead of texts.
    """
    rows = docs.select(
        "doc_id", F.sha2(bare_text(F.col("text")), 256).alias("text_sha256"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_code_points"),
    ).checkpoint()
    seen = _with_suspicion(rows, *crowded_places(rows))
    maybe = seen.where("_maybe")
    # Written first, so the groups are summed before their shuffle and a large group's rows can be split in the join.
    grouped = maybe.join(_groups(maybe).checkpoint(), "text_sha256")
    columns = ("doc_id", "keep_id", F.col("group_size").cast("long").alias("group_size"),
               F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    alone = seen.where("NOT _maybe").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1)})
    return alone.select(*columns).unionByName(grouped.select(*columns))


def deduplicate(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts; all columns as they were."""
    text = docs["text"]
    names = docs.columns
    packed = docs.select(F.struct(*[docs[c] for c in names]).alias("row"), docs["doc_id"].alias("doc_id"),
                         F.sha2(bare_text(text), 256).alias("text_sha256"),
                         F.coalesce(F.length(text), F.lit(0)).alias("n_code_points"))
    digests = packed.select("text_sha256").checkpoint()
    seen = _with_suspicion(packed, *crowded_places(digests))
    rank = F.struct((-F.col("n_code_points")), F.col("doc_id").isNull(), F.col("doc_id"))
    first = seen.where("_maybe").groupBy("text_sha256").agg(F.min_by("row", rank).alias("row"))
    return seen.where("NOT _maybe").select("row").unionByName(first.select("row")).select("row.*")
