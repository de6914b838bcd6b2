"""Benchmark decontamination by winnowed fingerprints.

A document is contaminated when enough of its words lie in passages that a
benchmark item also holds. A passage is a window of 13 consecutive item words (the
whole item if it is shorter).

Winnowing: of the hashes of all 5-word grams, keep the smallest of every 9
neighbours. Nine neighbouring grams span 13 words, so any shared window of 13
words selects the same gram on both sides: no shared passage is missed, while
only about a fifth of all grams take part in the join. Each matching fingerprint
fixes an alignment of document and item; the match is then extended word by word,
and only true windows count, so hash collisions have no effect.

Everything is built from DataFrame functions. The fingerprints of the benchmark
are broadcast only if their counted number is at most ``BROADCAST_ROWS``;
otherwise the join shuffles both sides.

Defined results: NULL and empty texts have no words and are clean; an item without
words occurs nowhere; an empty benchmark leaves every document clean; rows that
repeat a doc_id are judged one by one by their own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskmill.llm.columns import let

WINDOW = 13
GRAM = 5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_ROWS = 500_000
# A fingerprint is one long: 36 bits of hash above 28 bits of position, so the smallest
# value is the smallest hash and, among equals, the leftmost.
POSITION = (1 << 28) - 1


def words_of(text: Column) -> Column:
    """ASCII letters in lower case, digits and all non-ASCII characters make words."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(plain, SEPARATORS), "")


def _range(n: Column) -> Column:
    """0 .. n-1; empty if n < 1."""
    return F.when(n > 0, F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1)).otherwise(F.array().cast("array<int>"))


def grams(words: Column, k: int) -> Column:
    """Hash and position of every k-word gram."""
    high = F.lit(~POSITION).cast("long")
    return let(words, lambda ws: F.transform(
        _range(F.size(ws) - k + 1), lambda i: F.xxhash64(F.slice(ws, i + 1, k)).bitwiseAND(high) + i))


def winnow(values: Column, neighbours: int) -> Column:
    """The smallest value of every run of ``neighbours`` values, each once."""
    if neighbours == 1:
        return values
    return let(values, lambda vs: F.array_distinct(F.transform(
        _range(F.size(vs) - neighbours + 1), lambda i: F.array_min(F.slice(vs, i + 1, neighbours)))))


def _hash(value: Column) -> Column:
    return F.shiftright(value, 28)


def _position(value: Column) -> Column:
    return value.bitwiseAND(F.lit(POSITION).cast("long")).cast("int")


def _items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("item_words"))
    return items.where(F.size("item_words") > 0).distinct().withColumn(
        "item", F.xxhash64("item_id", "item_words")).withColumn("span", F.least(F.size("item_words"), F.lit(WINDOW)))


def _sized(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, item_ids, doc``.

    ``n_hit`` counts the words inside shared passages; ``item_ids`` are the items
    they come from, as sorted strings. ``doc`` (id and text hash) tells repeated
    doc_ids apart.
    """
    items = _items(benchmark).checkpoint()
    spans = sorted(r["span"] for r in items.select("span").distinct().collect())  # at most 13 numbers
    steps = {span: (min(GRAM, span), span - min(GRAM, span) + 1) for span in spans}

    prints = None
    for span, (k, neighbours) in steps.items():
        part = items.where(F.col("span") == span).select(
            "item", F.lit(span).alias("item_span"), F.explode(winnow(grams(F.col("item_words"), k), neighbours)).alias("v"))
        prints = part if prints is None else prints.unionByName(part)
    doc = _doc_key().alias("doc")
    if prints is None:
        return docs.select("doc_id", F.size(words_of(F.col("text"))).alias("n_words"), F.lit(0).alias("n_hit"),
                           F.array().cast("array<string>").alias("item_ids"), doc)
    prints = prints.select("item", "item_span", _hash(F.col("v")).alias("h"), _position(F.col("v")).alias("item_at")).checkpoint()

    # One pass over the texts: every document sends its fingerprints and one marker row with its word count.
    def tagged(span: int, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(span).alias("span"), v.alias("v")))

    def sent(words: Column) -> Column:
        count = tagged(0, F.array(F.size(words).cast("long")))
        return F.concat(count, *[tagged(span, winnow(grams(words, k), n)) for span, (k, n) in steps.items()])

    rows = docs.select(doc, F.explode(let(words_of(F.col("text")), sent)).alias("f")).select(
        "doc", F.col("f.span").alias("item_span"), _hash(F.col("f.v")).alias("h"),
        _position(F.col("f.v")).alias("at"))
    found = rows.join(_sized(prints, prints.count()), ["item_span", "h"], "left").where("item_span = 0 OR item IS NOT NULL")
    found = found.select("doc", "item", (F.col("at") - F.col("item_at")).alias("shift"),
                         F.when(F.col("item_span") == 0, F.col("at")).alias("n_words")).checkpoint()

    hits = found.where("item IS NOT NULL").groupBy("doc").agg(
        F.collect_set(F.struct("item", "shift")).alias("alignments"))
    passages = _extend(docs.select(doc, "text"), hits, items)
    covered = passages.select("doc", F.explode("covered").alias("p")).distinct().groupBy(
        "doc").agg(F.count(F.lit(1)).cast("int").alias("n_hit"))
    named = passages.groupBy("doc").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    counted = found.where("item IS NULL").select("doc", "n_words")
    hit = covered.join(named, "doc")
    return counted.join(hit, "doc", "left").select(
        "doc.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "doc")


def _doc_key() -> Column:
    return F.struct(F.col("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))


def _extend(docs: DataFrame, hits: DataFrame, items: DataFrame) -> DataFrame:
    """Compare document and item word by word at each alignment; keep the alignments with a whole window.

    Only documents with a matching fingerprint take part. ``covered`` holds the
    positions of the document's words that lie in a shared window.
    """
    both = docs.join(hits, "doc")
    sizes = items.select("item", "item_id", "item_words", "span")
    # A document's aligned words are cut out before the rows are multiplied; no item is longer than the longest.
    longest = items.agg(F.max(F.size("item_words"))).first()[0] or 0
    start = lambda a: F.greatest(a["shift"], F.lit(0))
    parts = let(words_of(F.col("text")), lambda words: F.transform("alignments", lambda a: F.struct(
        a["item"].alias("item"), a["shift"].alias("shift"), F.slice(words, start(a) + 1, longest).alias("part"))))
    cut = both.select("doc", F.explode(parts).alias("a")).select("doc", "a.*")
    met = cut.join(_sized(sizes, sizes.count()), "item")
    first = F.greatest(F.col("shift"), F.lit(0))
    own = F.slice("item_words", first - F.col("shift") + 1, F.size("item_words"))
    equal = F.array_join(F.zip_with("part", own, lambda a, b: F.when(a == b, "1").otherwise("0")), "")
    met = met.select("doc", "item_id", "span", first.alias("first"), equal.alias("equal"))
    starts = let(F.col("equal"), lambda e: F.filter(
        _range(F.length(e) - F.col("span") + 1),
        lambda i: F.substring(e, i + 1, F.col("span")) == F.repeat(F.lit("1"), F.col("span"))))
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(
        F.col("first") + i, F.col("first") + i + F.col("span") - 1))))
    return met.select("doc", "item_id", covered.alias("covered")).where(F.size("covered") > 0)


def is_contaminated(share: int = 20) -> Column:
    """At least one word in ``share`` lies in a shared passage."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; all columns as they were."""
    bad = contamination(docs, benchmark).where(is_contaminated()).select("doc").distinct()
    key = F.struct(docs["doc_id"], F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("text_key"))
    return docs.join(bad, key == bad["doc"], "left_anti")
