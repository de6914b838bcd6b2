"""Secret scanning with a trigram inverted index.

A Boolean trigram query is derived from every rule's regular expression: of the
literal text that a match must hold, all trigrams have to occur; alternatives are
joined by OR. An inverted index of the needed trigrams is built over each batch of texts
(lists of the texts that hold a trigram), the lists are intersected, and only the
remaining texts are searched with the regular expression. Rules without a
mandatory trigram search every text.

Spans are in code points, end exclusive. Matches of a rule are leftmost and do not
overlap; those that are too short are dropped. Defined results: a NULL text counts
as empty and has no spans; rows and ids are never dropped or merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` counts if its ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0
    ignore_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, shortest=12, ignore_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=18),
    Rule("hex", r"[0-9a-f]+", shortest=16),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("bearer", r"[Bb]earer\x20+[A-Za-z0-9+/_.=-]{20,}"),
)
MOST_ALTERNATIVES = 64


def _letter(kind, value) -> str:
    """The one lower-case ASCII character that an element of a pattern stands for, or ''."""
    if kind is op.LITERAL:
        found = {chr(value).lower()}
    elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
        found = {chr(v).lower() for _, v in value}
    else:
        found = set()
    return found.pop() if len(found) == 1 and min(found).isascii() else ""


def _needed(elements: Iterable) -> list[set[str]]:
    """What a match of ``elements`` must hold: one of several sets of trigrams. An empty set asks for nothing."""
    options, run = [set()], ""
    for kind, value in [*elements, (None, None)]:
        letter = _letter(kind, value)
        if letter:
            run += letter
            continue
        options = [o | {run[i : i + 3] for i in range(len(run) - 2)} for o in options]
        run, inner = "", [set()]
        if kind is op.SUBPATTERN:
            inner = _needed(value[-1])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
            inner = _needed(value[2])
        elif kind is op.ATOMIC_GROUP:
            inner = _needed(value)
        elif kind is op.BRANCH:
            inner = [o for branch in value[1] for o in _needed(branch)]
        if all(inner) and len(options) * len(inner) <= MOST_ALTERNATIVES:  # what is left out only lets more texts through
            options = [a | b for a in options for b in inner]
    return options


def trigram_query(pattern: str, ignore_case: bool = False) -> list[set[int]]:
    """The pattern as an OR of ANDs over lower-case trigram codes; empty if nothing is mandatory."""
    options = _needed(parser.parse(pattern, re.IGNORECASE if ignore_case else 0))
    return [{int.from_bytes(t.encode(), "big") for t in o} for o in options] if all(options) else []


class TrigramIndex:
    """For each needed trigram, the texts of a batch that hold it."""

    def __init__(self, needed: set[int]) -> None:
        self.codes = np.array(sorted(needed), dtype=np.uint32)
        # Two small tables rule out most places before the exact search.
        self.first = np.zeros(256, dtype=bool)
        self.first[self.codes >> 16] = True
        self.pair = np.zeros(1 << 16, dtype=bool)
        self.pair[self.codes >> 8] = True
        self.postings: dict[int, np.ndarray] = {}

    def build(self, texts: list[bytes]) -> None:
        data = np.frombuffer(b"\n\n".join(texts), dtype=np.uint8)
        starts = np.r_[0, np.cumsum([len(t) + 2 for t in texts])]
        self.postings = {}
        if len(data) < 3 or not len(self.codes):
            return
        pairs = (data[:-2].astype(np.uint16) << 8) | data[1:-1]
        places = np.flatnonzero(self.pair[pairs])
        found = (pairs[places].astype(np.uint32) << 8) | data[places + 2]
        at = np.minimum(np.searchsorted(self.codes, found), len(self.codes) - 1)
        real = self.codes[at] == found
        where = np.searchsorted(starts, places[real], side="right") - 1
        both = np.unique(at[real].astype(np.int64) * len(texts) + where)
        for code, hits in zip(self.codes.tolist(), np.split(both, np.searchsorted(both, np.arange(1, len(self.codes)) * len(texts)))):
            self.postings[code] = hits % len(texts)

    def candidates(self, query: list[set[int]], n: int) -> np.ndarray:
        """The texts that satisfy an OR of ANDs."""
        keep = np.zeros(n, dtype=bool)
        for all_of in query:
            held = np.zeros(n, dtype=np.int64)
            for code in all_of:
                held[self.postings.get(code, np.empty(0, dtype=np.int64))] += 1
            keep |= held == len(all_of)
        return np.flatnonzero(keep)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for every document; a span is a struct (start, end, kind), ordered by start and rule."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = [trigram_query(rule.pattern, rule.ignore_case) for rule in rules]
        index = TrigramIndex(set().union(*[c for q in queries for c in q]))
        finders = []
        for rule in rules:
            # A run of one character class is as long as it gets: asking for its least length first skips short runs.
            pattern = re.sub(r"^(\[[^\]]+\])\+$", lambda m, n=rule.shortest: f"(?<!{m[1]}){m[1]}{{{max(1, n)},}}", rule.pattern)
            finders.append(re.compile(pattern, re.ASCII | (re.IGNORECASE if rule.ignore_case else 0)).finditer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                texts = part["text"].tolist()
                index.build([t.lower().encode("utf-8", "surrogatepass") for t in texts])
                spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for order, (rule, query, finder) in enumerate(zip(rules, queries, finders)):
                    for i in index.candidates(query, len(texts)) if query else range(len(texts)):
                        spans[i] += [(m.start(), order, m.end()) for m in finder(texts[i])
                                     if m.end(rule.group) - m.start(rule.group) >= rule.shortest]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "spans": [
                    [{"start": s, "end": e, "kind": rules[k].kind} for s, k, e in sorted(found)] for found in spans]})

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(search, "doc_id string, spans array<struct<start:long,end:long,kind:string>>").withColumn(
        "doc_id", F.col("doc_id").cast("long"))
