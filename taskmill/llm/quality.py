"""Quality scores from pairwise preferences (Bradley-Terry model).

A document is described by a few shares: of symbols, capitals, digits, repeated
words and so on. A pair of one good and one bad training document says that
the first is preferred. The weights minimise the logistic loss on the pairs'
feature differences, which gives each document a latent score. The threshold lies
where as many training documents score less as are labelled bad, and the
reported score is 1 / (1 + exp(threshold - latent)).

The model is fitted on every labelled document that is not held out: each is in at least
``PARTNERS`` pairs. Only sums over the pairs reach the driver. Every document is scored
over its whole text.

Defined results: NULL and empty texts have all shares 0 and get a score like any
other text; without documents of both classes every score is 0.5; repeated rows
get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskmill.llm.labels import held_out, known_labels
from taskmill.operators.keys import rank_rows
from taskmill.session import saved

PARTNERS = 2


def features(text: str) -> list[float]:
    """Shares between 0 and 1 that describe how a text is written."""
    data = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    lines = data.split(b"\n")
    symbols = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    twice = sum(map(bytes.__eq__, words, words[1:]))
    far = sum(map(tuple.__eq__, zip(words, words[1:]), zip(words[20:], words[21:]))) if len(words) > 21 else 0
    distinct = len(set(zip(words, words[1:], words[2:]))) / max(1, len(words) - 2) if len(words) > 2 else 1.0
    return [
        (symbols - counts[44] - counts[46]) / size * 5,
        counts[65:91].sum() / size,
        counts[48:58].sum() / size,
        min(1.0, (counts[44] + counts[46]) / n),
        min(1.0, counts[124] / n),
        min(1.0, counts[33] / n),
        twice / n,
        far / n,
        1 - distinct,
        1 - len(set(lines)) / len(lines),
        float(len(words) > 0) * min(1.0, 5 / n),
    ]


def described(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``x, label``: the features and the label of every document to learn from.

    Texts are described where they are read, so that only features are shuffled.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": [features(t) for t in batch["text"]]})

    texts = docs.where(~held_out(F.col("doc_id"))).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInPandas(describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x array<double>")
    return saved(found.join(known_labels(labels, "quality").where("label IN (0, 1)"), "doc_id").select("x", "label"), "described")


def preference_pairs(known: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``d``: feature differences of good and bad documents, ``PARTNERS`` for each document of the larger class.

    Both classes are numbered in a mixed order, and the smaller one is gone through again and again.
    """
    small, large = sorted((0, 1), key=lambda k: counts[k])
    placed = lambda k: rank_rows(known.where(F.col("label") == k).select("x"), [F.xxhash64("x"), "x"], "place")
    step = counts[small] // PARTNERS + 1
    partner = F.explode(F.array(*[F.pmod(F.col("place") + i * step, F.lit(counts[small])) + 1 for i in range(PARTNERS)]))
    both = placed(large).select(F.col("x").alias("a"), partner.alias("place")).join(placed(small).withColumnRenamed("x", "b"), "place")
    up, down = ("a", "b") if large == 1 else ("b", "a")
    return saved(both.select(F.zip_with(up, down, lambda g, b: g - b).alias("d")), "preferences")


def fit_preferences(pairs: DataFrame, scale: np.ndarray) -> np.ndarray:
    """The weights that fit ``pairs`` best, by Newton steps on the logistic loss with a small ridge."""
    n, w = len(scale), np.zeros(len(scale))
    for _ in range(30):

        def sums(batches: Iterator[pd.DataFrame], w: np.ndarray = w) -> Iterator[pd.DataFrame]:
            total = np.zeros(1 + n + n * n)
            for batch in batches:
                d = np.array(batch["d"].tolist()).reshape(-1, n) / scale
                p = 1 / (1 + np.exp(np.clip(d @ w, -30, 30)))
                total += np.r_[len(d), d.T @ p, ((d * (p * (1 - p))[:, None]).T @ d).ravel()]
            yield pd.DataFrame({"total": [total]})

        total = np.sum([r["total"] for r in pairs.mapInPandas(sums, "total array<double>").collect()], axis=0)
        slope = total[1 : n + 1] / total[0] - 1e-3 * w
        curve = total[n + 1 :].reshape(n, n) / total[0] + 1e-3 * np.eye(n)
        step = np.linalg.solve(curve, slope)
        w = w + step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w / scale


def score_quantile(latent: np.ndarray, good: np.ndarray, bad_share: float) -> float:
    """The latent score below which ``bad_share`` of all documents lie, if the sample is weighted to the true class shares."""
    weights = np.where(good == 1, (1 - bad_share) / max(1, (good == 1).sum()), bad_share / max(1, (good == 0).sum()))
    order = np.argsort(latent, kind="stable")
    below = np.searchsorted(np.cumsum(weights[order]), bad_share - 1e-9)
    return float(latent[order[below : below + 2]].mean())


def threshold_of(known: DataFrame, weights: np.ndarray, n_bad: int) -> float:
    """The middle between the latent scores of ranks ``n_bad`` and ``n_bad`` + 1 of all rows of ``known``."""
    weighted = F.zip_with("x", F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w)
    # Copies of a text have equal scores; a random order among them spreads them over the parts.
    latent = known.select(F.aggregate(weighted, F.lit(0.0), lambda a, b: a + b).alias("latent"), F.rand(1).alias("tie"))
    middle = rank_rows(latent, ["latent", "tie"], "place").where(F.col("place").isin(n_bad, n_bad + 1))
    return float(middle.agg(F.avg("latent")).first()[0])


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and threshold from the labels of all documents that are not held out."""
    known, n = described(docs, labels), len(features(""))
    counts = {0: 0, 1: 0} | {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts[0] or not counts[1]:
        return np.zeros(n), 0.0
    scale = np.array(known.agg(*[F.stddev_pop(F.get("x", F.lit(i))) for i in range(n)]).first()) + 1e-3
    weights = fit_preferences(preference_pairs(known, counts), scale)
    return weights, threshold_of(known, weights, counts[0])


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The score of ``docs.text`` between 0 and 1; 0.5 is the threshold."""
    weights, threshold = fit(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([features(t or "") for t in texts]).reshape(len(texts), len(weights))
        return pd.Series(1 / (1 + np.exp(np.clip(threshold - x @ weights, -30, 30))))

    return score(docs["text"])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality_score`` (which replaces a column of that name)."""
    return docs.withColumn("quality_score", quality_score(docs, labels))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those below the threshold; all columns as they were."""
    return docs.where(quality_score(docs, labels) >= 0.5)
