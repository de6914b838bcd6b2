"""Pseudonyms, chat examples, exact copies, benchmark passages and near copies against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from taskmill.llm import chat, decontaminate, exact_dedup, near_dedup, pseudonyms

SCHEMA = "doc_id long, text string, keep_id string, bits string"  # two columns whose names the operators use inside
WORDS = [f"w{i * i % 97}" for i in range(400)]
# Made-up texts: empty, blank, repeated, very long and slightly changed ones, and one without an id.
TEXTS = [
    (1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "one  two"), (6, "Onetwo"), (7, " ".join(WORDS)),
    (8, " ".join(WORDS[:200] + ["new"] + WORDS[201:])), (9, " ".join(WORDS).upper()), (9, " ".join(WORDS).upper()),
    (10, " ".join(WORDS * 300)), (None, "one two"), (11, "a b c d e f g"), (12, "É é 　 x"), (13, "the end of it"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "k", "b") for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_format_and_link_equal_values(spark, empty):
    # Made-up personal values.
    card, mail = "4737097684299439", "ann.19@mail5.example.com"
    text = f"{mail} {card} 4737-0976-8429-9439 2024-02-29 +1 (743) 555-3824 10.2.3.4 123-45-6789"
    rows = spark.createDataFrame([(1, text), (2, f"x {card}, {mail}"), (3, "4737097684299438 2023-02-30 300.1.1.1"), (4, None), (5, "")],
                                 "doc_id long, text string")
    out = {r.doc_id: r for r in pseudonyms.pseudonymise(rows, "key").collect()}
    new = out[1].text.split(" ")
    assert out[1].n_replaced == 7 and re.sub(r"\d+", "9", out[1].text.split(" ", 1)[1]) == re.sub(r"\d+", "9", text.split(" ", 1)[1])
    assert luhn(new[1]) and new[1] != card and new[2].replace("-", "") == new[1]
    assert new[0] != mail and new[0].endswith("@mail5.example.com")
    assert out[2].text == f"x {new[1]}, {new[0]}"
    assert out[3].n_replaced == 0 and out[3].text.startswith("4737097684299438")
    assert (out[4].text, out[4].n_replaced, out[5].text) == (None, 0, "")
    other = pseudonyms.pseudonymise(rows.where("doc_id = 2"), "other key").first().text
    assert other != out[2].text
    assert pseudonyms.pseudonymise(empty, "key").count() == 0


def test_equal_phone_numbers_and_dates_stay_equal_in_all_forms(spark):
    # Made-up numbers and dates.
    forms = ["+1 743 555 3824", "+17435553824", "+1 (743) 555-3824", "(743) 555-3824", "+44 20 7946 0958", "+442079460958",
             "2024-02-09", "02/09/2024", "2/9/2024", "09.02.2024", "2024-02-09T10:00"]
    rows = spark.createDataFrame(list(enumerate(forms)), "doc_id int, text string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise(rows, "key").collect()}
    assert "612345678" not in re.sub(r"\D", "", pseudonyms.pseudonymise(rows.limit(1).selectExpr("'+33 6 12 34 56 78' AS text"), "key").first().text)
    digits = [re.sub(r"\D", "", got[i]) for i in range(6)]
    assert digits[0] == digits[1] == digits[2] == "1" + digits[3] != "17435553824" and digits[4] == digits[5] != "442079460958"
    year, month, day = got[6].split("-")
    assert got[6] != forms[6] and got[7] == f"{month}/{day}/{year}" and got[8] == f"{int(month)}/{int(day)}/{year}"
    assert got[9] == f"{day}.{month}.{year}" and got[10] == got[6] + "T10:00"
    assert all(re.sub(r"\d", "9", got[i]) == re.sub(r"\d", "9", forms[i]) for i in (0, 1, 2, 3, 4, 5, 6, 7, 9, 10))


def test_very_long_texts_do_not_exhaust_the_stack(spark, empty):
    """Every pattern that runs in the JVM meets texts of 1 MB made of the parts it repeats."""
    parts = ["a@b" + ".c" * 500_000, "1 " * 500_000, "+1" + " 2" * 500_000, "a" * 1_000_000 + "@b.c", "1.1." * 250_000, "x@" * 500_000]
    rows = spark.createDataFrame(list(enumerate(parts)), "doc_id long, text string")
    assert [r.n for r in pseudonyms.pseudonymise(rows, "key").selectExpr("length(text) AS n").collect()] == [len(t) for t in parts]
    assert decontaminate.contamination(rows, rows.selectExpr("'i' AS item_id", "'no such text' AS text").limit(1)).where("n_hit > 0").count() == 0
    assert exact_dedup.duplicate_groups(rows).count() == len(parts)


def test_near_copies_of_different_texts_under_one_id(spark):
    """Document 5 has two texts, one like document 3 and one like document 9; no text is lost."""
    a, b = " ".join(WORDS[:90]), " ".join(f"v{i}" for i in range(90))
    rows = spark.createDataFrame([(3, a + " x"), (5, a), (5, b), (9, b + " y")], "doc_id long, text string")
    assert sorted(map(tuple, near_dedup.near_duplicates(rows).select("doc_id", "component_id").collect())) == [(3, 3), (5, 3), (5, 5), (9, 5)]
    assert sorted(map(tuple, near_dedup.drop_near_duplicates(rows).collect())) == [(3, a + " x"), (5, b)]


def test_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    pair = pseudonyms.feistel(F.floor(F.col("id") / 37), F.col("id") % 37, 23, 37, "key", "kind")
    out = spark.range(23 * 37).select(pair.alias("p")).collect()
    assert {(r.p.l, r.p.r) for r in out} == {(a, b) for a in range(23) for b in range(37)}


def test_chat_examples_hold_every_turn_and_train_each_reply_once(spark):
    # Made-up turns, some of them full of control strings.
    rows = [
        (1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "user", "a\\<|end|>"), (1, 3, "assistant", "<\\|end|> \\\\"),
        (1, 4, "user", "bye"), (2, 0, "user", None), (3, 0, None, "x"), (3, 0, None, "x"), (4, 1, "assistant", "b"), (4, 0, "<|text|>", "<|role|>"),
        (None, 0, "assistant", ""),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(turns)
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn, role or "", text or ""))
    assert len(got) == len(talks)
    for conv, talk in talks.items():
        told = "".join(f"{r}\n{t}\n" for _, r, t in sorted(talk))
        loss = "".join(t for _, r, t in sorted(talk) if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(talk), hashlib.sha256(told.encode()).hexdigest())
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert Counter(r.conv_id for r in examples.collect()) == {1: 3, 2: 1, 3: 1, 4: 1, None: 1}
    assert chat.conversation_digests(chat.reply_examples(turns.limit(0))).count() == 0


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for i, text in TEXTS:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), i is None, i or 0, i))
    want = Counter()
    for text, members in groups.items():
        for *_, i in members:
            keep = min(members)[3]
            want[i, keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == want
    kept = exact_dedup.deduplicate(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(min(m)[3] for m in groups.values())
    assert exact_dedup.duplicate_groups(empty).count() == exact_dedup.deduplicate(empty).count() == 0


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages(spark, docs, empty):
    items = [(1, " ".join(WORDS[50:90])), (2, "One two!"), (3, None), (4, ""), (5, "end of it"), (6, " ".join(WORDS[190:210])),
             (6, " ".join(WORDS[190:210])), (None, "no such words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        for i in range(len(words) - min(13, len(words)) + 1 if words else 0):
            windows[tuple(words[i : i + 13])].add(str(item))
    want = Counter()
    for i, text in TEXTS:
        words, hit, found = plain_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if tuple(words[at : at + n]) in windows:
                    hit.update(range(at, at + n))
                    found |= windows[tuple(words[at : at + n])]
        want[i, len(words), len(hit), tuple(sorted(found))] += 1
    got = decontaminate.contamination(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got) == want
    clean = decontaminate.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert Counter(r.doc_id for r in clean.collect()) == Counter({i: n for (i, words, hit, _), n in want.items() if not hit or 20 * hit < words})
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.contamination(empty, benchmark).count() == 0


def plain_components(texts: dict[int, str | None], threshold: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    name = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {i: new if n == old else n for i, n in name.items()}
    return name


@pytest.mark.parametrize("threshold", [80, 85])
def test_near_copies(docs, empty, threshold):
    want = plain_components({i: t for i, t in TEXTS if i is not None}, threshold)
    got = near_dedup.near_duplicates(docs, threshold).collect()
    assert len(got) == len(TEXTS)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    kept = near_dedup.drop_near_duplicates(docs, threshold)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *want.values()}
    assert near_dedup.near_duplicates(empty, threshold).count() == 0


@pytest.mark.parametrize("threshold", [80, 85])
def test_pairs_at_the_threshold_share_a_band(threshold):
    """Of 20,000 pairs exactly at the threshold, fewer than one is expected to be missed."""
    shingler, draw, minima = near_dedup.Shingler(threshold), np.random.default_rng(5), []
    for _ in range(20_000):
        shingles = draw.integers(0, 1 << 64, 40, dtype=np.uint64)
        minima += [shingler.minima(shingles), shingler.minima(shingles[: 40 * threshold // 100])]
    keys, _ = shingler.signatures(np.array(minima))
    assert (~(keys[::2] == keys[1::2]).any(axis=1)).sum() <= 4


def test_near_copies_in_one_large_group(spark, monkeypatch):
    """A chain of changed texts, compared in many small blocks, gives the same components."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 2000)
    texts = {i: " ".join(w if k % 60 != i % 60 or k < 6 * i else f"x{i}" for k, w in enumerate(WORDS)) for i in range(60)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(rows, 90).collect()}
    assert got == plain_components(texts, 90)
