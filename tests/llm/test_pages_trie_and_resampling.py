"""Page texts, the trie of conversations and resampling against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from taskmill.llm import page_text, prefix_trie, reports, resampling

WORDS = [f"w{i * i % 97}" for i in range(400)]


@pytest.mark.parametrize(("page", "text"), [
    # Made-up pages, many of them broken.
    (None, ""), ("", ""), ("a < b", "a < b"), ("<p>one<p>two &amp; three", "one two & three"), ("<p>fo<b>o</b>\n bar<br>baz</p>", "foo bar baz"),
    ("<nav>menu</nav><article><header><h1>T</h1></header><p>x</p><div class='comments'>hey</div></article><p>out", "T x"),
    ("<script>var t = '</p>';</script><style>p{}</style><!-- <p>a --><p>b", "b"), ("<!-- never closed <p>a", ""), ('<p class="x>abc', "abc"),
    ("<ul><li><a href=/>menu</a><li>a<li>b</ul>", "a b"), ("<main><form>f</form>m</main>n", "m"), ("<aside><article>a</article></aside>b", "b"),
    ("<span class=ad><span>x</span>y</span>z", "z"), ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after", "deep after"),
    ("<p>" + "long " * 300_000, " ".join(["long"] * 300_000)), ("<body class='has-sidebar'>text", "text"),
])
def test_main_text_of_one_page(page, text):
    assert page_text.main_text(page or "") == text


def test_fixed_texts_of_a_host_are_its_template(spark):
    """Nothing but repetition tells site name, last line and imprint from the content."""
    draw = random.Random(2)
    said = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    rows, want = [], {}
    for i in range(40):
        texts = [said(draw.randint(3, 9)) for _ in range(draw.randint(1, 12))]
        body = "".join(f"<p>{t}</p>" for t in texts)
        page = f"<div>My site</div><div>{body}<p>Thanks for reading</p></div><div>Made by us</div>"
        rows.append((i, "http://One.example/" + str(i), page, "kept"))
        want[i] = " ".join(texts)
    rows += [(50, "https://two.example", "<div>My site</div>", "kept"), (51, None, "<p>x", None), (52, "http://one.example", None, None)]
    want |= {50: "My site", 51: "x", 52: ""}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, template string").repartition(4)
    got = page_text.extract_text(pages)
    assert got.columns == [*pages.columns, "text"]
    assert {r.page_id: r.text for r in got.collect()} == want
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_spilling_queue_gives_items_in_order():
    draw, queue, plain, got, want = random.Random(1), prefix_trie.SpillingQueue(limit=7), [], [], []
    for i in range(2000):
        if plain and draw.random() < 0.45:
            assert queue.first() == min(plain)
            got.append(queue.pop())
            want.append(min(plain))
            plain.remove(want[-1])
        else:
            plain.append((draw.randint(0, 50), i))
            queue.push(plain[-1])
    assert got == want and sorted(plain) == [queue.pop() for _ in plain] and queue.first() is None


@pytest.mark.parametrize("shard_rows", [3, 40, 100_000])
def test_trie_of_conversations(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(prefix_trie, "SHARDS", 100_000)
    monkeypatch.setattr(prefix_trie, "PIECE", 4)
    draw = random.Random(3)
    # Made-up turns: few different ones, so that many beginnings are shared; one long conversation, copies and odd ones.
    said = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["a b", "", "a b c\td", "é"]))
    talks = {i: [said() for _ in range(draw.randint(0, 5))] for i in range(60)} | {i: [("user", "hi there")] * 3 for i in range(100, 130)}
    talks |= {200: [("user", "on and on")] * 300, -5: [("user\n", "x")], -6: [("user", "\nx")]}
    rows = [(c, [(r or None, t or None) for r, t in talk]) for c, talk in talks.items()] + [(None, [("user", "a b")])]
    schema = "conv_id long, turns array<struct<role:string,text:string>>"
    members, children = defaultdict(list), defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    leaves, saved, want = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        want[min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(ends.encode()).hexdigest()] += 1
    conversations = spark.createDataFrame(rows, schema).repartition(3)
    assert Counter(map(tuple, reports.conversation_trie(conversations).collect())) == want
    assert reports.conversation_trie(conversations.limit(0)).count() == 0


def plain_buckets(text: str | None) -> Counter:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1))


@pytest.mark.parametrize("chunk", [40, 1 << 20])
def test_resampling(spark, monkeypatch, chunk):
    monkeypatch.setattr(resampling, "CHUNK_BYTES", chunk)
    draw = random.Random(4)
    texts = {i: " ".join(draw.choice(WORDS) for _ in range(draw.randint(0, 60))) for i in range(200)}
    texts |= {300: None, 301: "", 302: " .,\n", 303: "É, ü-A1 b", 304: "x" * 100_000 + " y", 305: texts[7]}
    items = [" ".join(WORDS[:60]), None, "É ü"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, weight int").repartition(3)
    target = spark.createDataFrame([(t,) for t in items], "text string")
    found = {i: plain_buckets(t) for i, t in texts.items()}
    all_docs, all_items = sum(found.values(), Counter()), sum(map(plain_buckets, items), Counter())
    s, t = all_docs.total(), all_items.total()
    gain = lambda b: math.floor(1000 * math.log((all_items[b] + 1) * (s + 10000) / ((all_docs[b] + 1) * (t + 10000))))
    want = {}
    for i, buckets in found.items():
        weight = sum(n * gain(b) for b, n in buckets.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [buckets.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, w in want.items() if w[0] >= 57), key=lambda i: (-want[i][2], i))  # 20 words have 57 runs
    drawn = able[: len(able) * 5 // 100]
    for rank, i in enumerate(drawn):
        want[i][3] = rank + 1
    got = resampling.importance_ranks(docs, target).collect()
    assert len(got) == len(texts) and {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got} == want
    kept = resampling.resample(docs, target)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(drawn)
    assert resampling.importance_ranks(docs, target.limit(0)).count() == len(texts)
    assert resampling.importance_ranks(docs.limit(0), target).count() == 0
