"""Near-duplicate detection with b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes its set of distinct 5-word shingles. Of up to 256 keyed
   permutations the smallest values are taken; bands of several minima give band
   keys, and the low 2 bits of every minimum are packed into a short signature.
   The threshold decides the shape of the bands (``band_shape``). Texts with the same set are one class from here on.
2. Classes that share a band key are joined to the first class of that band, not
   to each other, so a band with n classes gives n-1 rows. The connected groups
   hold every pair of similar texts: a pair exactly at the threshold shares no band
   at most once in 50,000 cases (0.8: 36 bands of 6 minima, once in 57,000; 0.85:
   28 bands of 7, once in 50,000), above the threshold more rarely still.
3. Inside a group, matching bits estimate the similarity of a pair, corrected for
   bits that agree by chance. Pairs with a fair chance of being similar are compared
   on their full sets, until everything linked is known to be connected.
   A group with many words is cut into blocks, and every pair of blocks is one task.
4. The confirmed links are joined up to components, which are named by their smallest doc_id.

Defined results: a text with fewer than five words is one shingle; NULL, empty and
blank texts have none and are linked with nothing; rows with a NULL doc_id are not
compared and stay; rows that repeat a doc_id are judged by their own texts, and are one
document only if their texts are equal as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskmill.operators.components import connected_components

SHINGLE_WORDS = 5
SIGNATURE_WORDS = 4  # 64-bit words for each of the two bit planes
# The share of pairs at the threshold that may have no band in common.
MISSED = 1 / 50_000
BLOCK_SHINGLES = 1 << 17
CHUNK_BYTES = 1 << 20
# Up to so many groups' texts (two longs each) are picked out before the shuffle by a broadcast.
BROADCAST_ROWS = 500_000
# Standard errors below the threshold at which an estimate rules a pair out.
MARGIN = 5.5


def band_shape(threshold: int) -> tuple[int, int]:
    """Bands and minima a band: the longest bands that miss at most ``MISSED`` of the pairs at the threshold."""
    most = 64 * SIGNATURE_WORDS
    for rows in range(most, 0, -1):
        for bands in range(1, most // rows + 1):
            if (1 - (threshold / 100) ** rows) ** bands <= MISSED:
                return bands, rows
    raise ValueError(f"a threshold of {threshold} hundredths is too low to find similar texts by bands")


class Shingler:
    """Shingle sets and MinHash signatures of texts, with keys drawn from a fixed seed."""

    def __init__(self, threshold: int) -> None:
        self.bands, self.band_rows = band_shape(threshold)
        self.n_minima = self.bands * self.band_rows
        random = np.random.default_rng(7)
        odd = lambda n, kind: random.integers(0, np.iinfo(kind).max, n, dtype=kind) | kind(1)
        self.letters = odd(256, np.uint64)
        self.space = np.zeros(256, dtype=bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self.letters[self.space] = 0
        self.base = odd(1, np.uint64)[0]
        self.inverse = np.uint64(pow(int(self.base), -1, 1 << 64))
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)
        self.factors, self.offsets = odd(self.n_minima, np.uint32), odd(self.n_minima, np.uint32)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            n = max(n, 1 << 16)
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, self.base)], dtype=np.uint64)
            self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, self.inverse)], dtype=np.uint64)

    @staticmethod
    def mix(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))

    def words(self, text: str) -> np.ndarray:
        """One 64-bit hash a word: white space splits, ASCII letters count in lower case."""
        data = text.encode("utf-8", "surrogatepass").lower()
        found, at = [], 0
        while at < len(data):
            end = min(at + CHUNK_BYTES, len(data))
            while end < len(data) and not self.space[data[end]]:
                end += 1
            found.append(self._words(np.frombuffer(data, np.uint8, end - at, at)))
            at = end
        return np.concatenate(found) if found else np.empty(0, np.uint64)

    def _words(self, codes: np.ndarray) -> np.ndarray:
        self._grow(len(codes) + 1)
        edge = np.diff(np.r_[True, self.space[codes], True].astype(np.int8))
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        sums = np.r_[np.uint64(0), np.cumsum(self.letters[codes] * self.powers[: len(codes)], dtype=np.uint64)]
        return self.mix((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))

    def shingles(self, text: str | None) -> np.ndarray:
        """The sorted distinct shingle hashes of ``text``."""
        words = self.words(text or "")
        if not len(words):
            return words
        k = min(SHINGLE_WORDS, len(words))
        n = len(words) - k + 1
        total = np.full(n, k, dtype=np.uint64)
        for i in range(k):
            total = total * self.base + words[i : i + n]
        return np.unique(self.mix(total))

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        x, low = (shingles >> np.uint64(32)).astype(np.uint32), np.full(self.n_minima, np.iinfo(np.uint32).max, np.uint32)
        for i in range(0, len(x), 2048):
            part = self.factors[:, None] * x[None, i : i + 2048] + self.offsets[:, None]
            low = np.minimum(low, part.min(axis=1))
        return low

    def signatures(self, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Band keys (rows x bands) and the two planes of low bits (rows x 8 64-bit words)."""
        wide = self.mix(minima.astype(np.uint64) * self.base + np.uint64(1))
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(wide), 1))
        for i in range(self.band_rows):
            keys = keys * self.base + wide.reshape(-1, self.bands, self.band_rows)[:, :, i]
        bits = np.zeros((len(wide), 2, 64 * SIGNATURE_WORDS), dtype=np.uint8)
        bits[:, 0, : self.n_minima], bits[:, 1, : self.n_minima] = wide & np.uint64(1), (wide >> np.uint64(1)) & np.uint64(1)
        return self.mix(keys).view(np.int64), np.packbits(bits, axis=2).reshape(len(wide), -1)


def similarity(one: np.ndarray, many: np.ndarray, n_minima: int) -> np.ndarray:
    """Estimated similarity of one signature to many; a quarter of unequal minima agree by chance."""
    differ = (one ^ many)
    differ = np.bitwise_count(differ[:, :SIGNATURE_WORDS] | differ[:, SIGNATURE_WORDS:]).sum(axis=1)
    return ((1 - differ / n_minima) - 0.25) / 0.75


def shingle_signatures(docs: DataFrame, threshold: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_key, bands, bits`` of every document, for links of at least ``threshold``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(threshold)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                sizes, keys, minima = [], [], []
                for text in part.column(2):
                    found = shingler.shingles(text.as_py())
                    sizes.append(len(found))
                    keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                    minima.append(shingler.minima(found))
                bands, bits = shingler.signatures(np.array(minima))
                lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, shingler.bands, dtype=np.int32), bands.ravel())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists,
                     pa.array([b.tobytes() for b in bits], pa.binary())],
                    names=["doc_id", "text_key", "n_shingles", "set_key", "bands", "bits"])

    return _keyed(docs).mapInArrow(
        sign, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>, bits binary")


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, text``: the hash tells the texts of a repeated doc_id apart."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def _links(threshold: int):
    """Compare the texts of one group; every text linked to others gets a row with the first of them."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        shingler = Shingler(threshold)
        nodes = group["node"].to_numpy(object)
        sets = [shingler.shingles(t) for t in group["text"]]
        sizes = np.array([len(s) for s in sets])
        _, places = np.unique(np.concatenate(sets), return_inverse=True)
        places = np.split(places, np.cumsum(sizes)[:-1])
        bits = np.array([np.frombuffer(b, np.uint64) for b in group["bits"]])
        limit = threshold / 100
        agree = limit + (1 - limit) / 4
        cut = limit - MARGIN * (agree * (1 - agree) / shingler.n_minima) ** 0.5 / 0.75
        inside = np.zeros(max(p.max() for p in places) + 1, dtype=np.int64)
        waiting, out = np.arange(len(nodes)), []
        while len(waiting):
            reached, todo, waiting = [waiting[0]], [waiting[0]], waiting[1:]
            while todo and len(waiting):
                one = todo.pop()
                likely = similarity(bits[one], bits[waiting], shingler.n_minima) >= cut
                likely &= np.minimum(sizes[waiting], sizes[one]) * 100 >= threshold * np.maximum(sizes[waiting], sizes[one])
                if not likely.any():
                    continue
                others = waiting[likely]
                inside[places[one]] = 1
                starts = np.r_[0, np.cumsum(sizes[others])[:-1]]
                shared = np.add.reduceat(inside[np.concatenate([places[o] for o in others])], starts)
                inside[places[one]] = 0
                linked = others[100 * shared >= threshold * (sizes[one] + sizes[others] - shared)]
                reached.extend(linked)
                todo.extend(linked)
                waiting = waiting[~np.isin(waiting, linked)]
            if len(reached) > 1:
                found = nodes[reached]
                out.append(pd.DataFrame({"a": found, "b": found.min()}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype=object)

    return compare


def _components(docs: DataFrame, threshold: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, first``: for every row the (doc_id, text_key) that its component is named by."""
    rows = shingle_signatures(docs, threshold).checkpoint()
    some = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = some.groupBy("set_key").agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "bands", "bits")).alias("c")).select(
        F.col("set_key").alias("node"), "c.*").checkpoint()

    bands = classes.select("node", F.explode("bands").alias("band"))
    firsts = bands.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = bands.join(firsts, "band").select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = connected_components(stars)

    sized = groups.join(classes.drop("bands"), "node").checkpoint()
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = sized.join(blocks, "component").select(
        "node", "doc_id", "text_key", "component", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    texts = _keyed(docs)
    if sized.count() <= BROADCAST_ROWS:  # texts without a possible partner are then never shuffled
        texts = texts.join(F.broadcast(sized.select("doc_id", "text_key")), ["doc_id", "text_key"], "left_semi")
    links = (
        placed.join(texts, ["doc_id", "text_key"])
        .groupBy("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .applyInPandas(_links(threshold), "a binary, b binary")
    )
    components = connected_components(links)

    found = classes.select("node", F.struct("doc_id", "text_key").alias("id")).join(components, "node", "left").select(
        F.col("node").alias("set_key"), "id", F.coalesce("component", "node").alias("component"))
    names = found.groupBy("component").agg(F.min("id").alias("first"))
    named = found.join(names, "component").select("set_key", "first")
    linked = some.join(named, "set_key").select("doc_id", "text_key", "n_shingles", "first")
    alone = rows.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "text_key", "n_shingles", F.struct("doc_id", "text_key").alias("first"))
    return linked.unionByName(alone)


def near_duplicates(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``threshold`` is the least similarity of a link, in hundredths. A document is kept if its component has its doc_id.
    """
    return _components(docs, threshold).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """``docs`` with one document of every group of near-duplicates; all columns as they were."""
    gone = _components(docs, threshold).where(
        ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | ~F.col("text_key").eqNullSafe(F.col("first.text_key"))).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    return docs.join(gone, (docs["doc_id"] == gone["_id"]) & (F.xxhash64(docs["text"].cast("string")) == gone["_key"]), "left_anti")
