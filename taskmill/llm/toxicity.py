"""Toxicity scores by compression distance.

Two zstandard dictionaries are built, one from the words that are typical of toxic
training texts and one from the words of ordinary ones. A text is read in windows
of ``WINDOW`` words, each window is compressed with both dictionaries, and the
difference of the two lengths says which kind of text the window resembles.
A threshold on these differences, calibrated on training texts, marks toxic
windows; the score follows from the strongest window.

Short words compress to nearly their own length, so each word is first replaced by a
12-byte code: a word that a dictionary holds then costs three bytes, any other 12.

The model is fitted on at most ``PER_CLASS`` labelled documents a class; every
document is scored over its whole text. Defined results: NULL and empty texts have no
window and get the lowest score; without documents of both classes every score is
0.5; repeated rows get equal scores.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskmill.llm.labels import training_sample

PER_CLASS = 2500
WINDOW = 32
CODE_BYTES = 12
MEMO_WORDS = 300_000


def _plain() -> bytes:
    """A byte table that lowers ASCII letters and turns other ASCII characters into spaces."""
    keep = lambda c: c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32
    return bytes(keep(c) for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_plain()).split()


def code(word: bytes) -> bytes:
    return hashlib.blake2b(word, digest_size=CODE_BYTES).digest()


def typical_words(one: list[list[bytes]], other: list[list[bytes]]) -> list[bytes]:
    """Words that are typical of the texts of ``one``, given as lists of words.

    A word counts once for each different word before it, so the words of a text that
    has many copies weigh no more than those of any other. A word is typical if it
    occurs over ten times as often a text as in ``other``, by more than four standard errors.
    """
    a, b = (Counter(word for _, word in {pair for t in texts for pair in zip([b"", *t], t)}) for texts in (one, other))

    def typical(word: bytes) -> bool:
        p, q = min(1.0, a[word] / len(one)), min(1.0, b[word] / len(other))
        mean = (p * len(one) + q * len(other)) / (len(one) + len(other))
        return p > 10 * q and p - q > 4 * math.sqrt(mean * (1 - mean) * (1 / len(one) + 1 / len(other)))

    return [word for word in sorted(a) if typical(word)]


def window_scorer(toxic: bytes, ordinary: bytes) -> Callable[[str], int]:
    """A function from a text to its largest saving, in bytes, of the toxic over the ordinary dictionary."""
    import zstandard

    packers = [
        zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                                 write_content_size=False, write_dict_id=False)
        for data in (toxic, ordinary)
    ]
    memo: dict[bytes, bytes] = {}
    table = _plain()

    def largest(text: str) -> int:
        words = text.encode("utf-8", "surrogatepass").translate(table).split()
        if len(memo) > MEMO_WORDS:
            memo.clear()
        for word in set(words):
            if word not in memo:
                memo[word] = code(word)
        data = b"".join(map(memo.__getitem__, words))
        step = WINDOW * CODE_BYTES
        windows = [data[i : i + step] for i in range(0, len(data), step)]
        return max((len(packers[1].compress(w)) - len(packers[0].compress(w)) for w in windows), default=-step)

    return largest


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> tuple[bytes, bytes, float] | None:
    """Dictionaries and threshold from the labels of documents that are not held out."""
    sample = [(r["label"], r["text"]) for r in training_sample(docs, labels, "toxic", per_class).toLocalIterator()]
    toxic, ordinary = ([words_of(t) for k, t in sample if k == want] for want in (1, 0))
    if not toxic or not ordinary:
        return None
    filler = b"".join(code(b"filler %d" % i) for i in range(8))
    books = [filler + b"".join(map(code, typical_words(a, b))) for a, b in ((toxic, ordinary), (ordinary, toxic))]
    largest = window_scorer(*books)
    savings = np.array([largest(t) for _, t in sample])
    is_toxic = np.array([k for k, _ in sample])
    # The threshold with the best balanced accuracy; between equals, the middle.
    values = np.unique(savings)
    cuts = (values[1:] + values[:-1]) / 2 if len(values) > 1 else values + 0.5
    right = [(savings[is_toxic == 1] > c).mean() + (savings[is_toxic == 0] <= c).mean() for c in cuts]
    best = cuts[np.isclose(right, max(right))]
    return books[0], books[1], float((best[0] + best[-1]) / 2)


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """``docs`` with ``toxicity_score`` between 0 and 1; texts over the threshold get more than 0.7."""
    model = fit(docs, labels, per_class)
    if model is None:
        return docs.withColumn("toxicity_score", F.lit(0.5))
    toxic, ordinary, threshold = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        largest = window_scorer(toxic, ordinary)
        savings = np.array([largest(t or "") for t in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(np.clip(threshold - savings, -30, 30) - math.log(0.7 / 0.3))))

    return docs.withColumn("toxicity_score", score(F.col("text")))
