"""Main text of web pages by wrapper induction.

Pages of one host come from the same few templates. Their element trees are aligned by
simple tree matching: two nodes match if their tags and class names do, and of all
orders of matching children the one with most matching nodes counts. The aligned trees of a
host merge into one wrapper. A slot that holds the same text on all pages that
have it, and that at least half of the host's pages have, belongs to the template; slots with
varying text are content.

Menus, adverts and footers often change from page to page as well. So of the varying slots,
those inside elements that name such a purpose (``nav``, ``footer``, ``form``, a class ``ad`` or
``comments`` and so on) are left out too. If a page has an ``article`` or else a ``main``
element with text, only that is its main text; otherwise blocks made mostly of links go.

Wrappers grow in the tasks that read the pages and are merged in two steps, first by host and
task group and then by host, so a host with most of all pages is no bottleneck. A wrapper keeps
no page text, only hashes. Pages are joined to the templates of their hosts, which are broadcast
up to ``BROADCAST_BYTES``.

Defined results: NULL, empty and text-less pages have the text ''; pages without a host in their
URL and hosts with fewer than ``LEAST_PAGES`` different pages have no template, so the elements
alone decide; cut-off pages, wrongly nested tags and stray ``<`` signs are read as browsers do
in most cases; elements nested deeper than ``DEPTH`` count as part of the one at that depth.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from html import unescape
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_PAGES = 5
DEPTH = 100
EDGE = 2  # elements kept apart at both ends of a run of equal siblings; those between share a slot
MOST_CHILDREN = 64
MOST_SLOTS = 5000
HOSTS_HELD = 2000
MOST_REMEMBERED = 20_000
TASK_GROUPS = 64
BROADCAST_BYTES = 32 << 20

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|title|iframe|noframes|noembed|xmp)\b.*?(?:</(?P=raw)\s*+>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*+)[^>]*+(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead "
    "tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the key ends open elements of the value, but none outside the nearest element named last.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr", "td", "th"}, {"table"})}
# Elements, ARIA roles and words in class names or ids that tell of something other than the main text.
OTHER_TAGS = frozenset("aside button canvas datalist dialog footer form menu nav noscript object search select svg template".split())
OTHER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
OTHER_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie "
    "cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promotion recommended related respond share sharing sidebar signup skip social sponsor sponsored submenu subscribe "
    "subscription toolbar widget widgets".split())


class Element:
    """An element with its label and, in page order, its texts and child elements."""

    __slots__ = ("tag", "label", "other", "items", "links", "fixed")

    def __init__(self, tag: str, label: str, other: bool) -> None:
        self.tag, self.label, self.other = tag, label, other
        self.items: list = []
        self.links = 0  # letters of its own text that lie in links
        self.fixed = False  # its own text belongs to the template


class Memo(dict):
    """Remembers the results of a function; it starts anew when it holds ``MOST_REMEMBERED`` of them."""

    def __init__(self, function: Callable) -> None:
        self.function = function

    def __missing__(self, key: tuple):
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        self[key] = self.function(*key)
        return self[key]


def describe(tag: str, attrs: str) -> tuple[str, bool]:
    """The label of an element, and whether it says that it holds something other than the main text."""
    found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attrs)}
    names = " ".join(found[k] for k in ("id", "class") if k in found)
    words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())
    # "has-sidebar" tells of a page's layout, and a whole page or article is not an advert.
    named = {w for before, w in zip(["", *words], words) if before not in ("has", "with", "no", "without")} & OTHER_WORDS
    if tag in ("html", "body", "main", "article"):
        named &= {"comment", "comments"} if tag == "article" else set()
    role = found.get("role", "").lower()
    return f"{tag} {' '.join(words)}".strip(), tag in OTHER_TAGS or role in OTHER_ROLES or bool(named)


def parse(page: str, described: Memo | None = None) -> Element:
    """The tree of block elements; texts of inline elements belong to the block around them.

    ``described`` keeps what ``describe`` found on earlier pages.
    """
    described = Memo(describe) if described is None else described
    root = Element("html", "html", False)
    stack, at, deeper, in_link = [root], 0, 0, False

    def add(text: str) -> None:
        top = stack[-1]
        if top.items and isinstance(top.items[-1], str):
            top.items[-1] += text
        else:
            top.items.append(text)
        if in_link:
            top.links += len(text)

    for token in TOKEN.finditer(page):
        if token.start() > at:
            text = page[at : token.start()]
            add(unescape(text) if "&" in text else text)
        at = token.end()
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if token["end"] or token["end2"]:
            if tag == "a":
                in_link = False
            if deeper and tag in BLOCKS:
                deeper -= 1
            elif any(e.tag == tag for e in stack[1:]):
                while stack.pop().tag != tag:
                    pass
            continue
        if tag == "br":
            add(" ")
            continue
        if tag == "a":
            in_link = True
        attrs = token["attrs"] or ""
        lower = attrs.lower()
        plain = "class" not in lower and "id" not in lower and "role" not in lower
        label, other = described[tag, "" if plain else attrs]
        if tag not in BLOCKS and not other and tag != stack[-1].tag:
            continue
        if tag in BLOCKS and stack[-1].tag == "p":
            stack.pop()
        ended, limits = ENDS.get(tag, ((), ()))
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in limits:
                break
            if stack[i].tag in ended:
                del stack[i:]
        if len(stack) >= DEPTH:
            deeper += tag in BLOCKS
            add(" ")
            continue
        element = Element(tag, label, other)
        stack[-1].items.append(element)
        if tag not in EMPTY:
            stack.append(element)
    if at < len(page):
        add(unescape(page[at:]))
    return root


# A slot is [label, pages, text hash, children]: hash 0 without text, None if pages differ.

def _hash(texts: list[str]) -> int:
    joined = "\n".join(t for t in (" ".join(x.split()) for x in texts) if t)
    return int.from_bytes(hashlib.blake2b(joined.encode("utf-8", "surrogatepass"), digest_size=6).digest(), "big") + 1 if joined else 0


def slots(elements: list[Element]) -> tuple[list, list]:
    """One page's slot of ``elements``, and the same tree with the elements of every slot."""
    texts = [i for e in elements for i in e.items if isinstance(i, str)]
    inner = [i for e in elements for i in e.items if not isinstance(i, str) and not i.other]
    groups: list[list[Element]] = []
    for _, run in groupby(inner, key=lambda e: e.label):
        run = list(run)
        if len(run) > 2 * EDGE:
            groups += [[e] for e in run[:EDGE]] + [run[EDGE:-EDGE]] + [[e] for e in run[-EDGE:]]
        else:
            groups += [[e] for e in run]
    if len(groups) > MOST_CHILDREN:
        half, middle = MOST_CHILDREN // 2, {}
        for group in groups[half:-half]:
            middle.setdefault(group[0].label, []).extend(group)
        groups = groups[:half] + list(middle.values()) + groups[-half:]
    both = [slots(g) for g in groups]
    return [elements[0].label, 1, _hash(texts), [s for s, _ in both]], [elements, [m for _, m in both]]


def align(xs: list[list], ys: list[list], memo: dict) -> list[tuple[int | None, int | None]]:
    """Pair the children of two slots in order, so that most nodes match; lone ones are paired with None."""
    if [x[0] for x in xs] == [y[0] for y in ys]:
        return [(i, i) for i in range(len(xs))]
    best = _table(xs, ys, memo)
    pairs, i, j = [], len(xs), len(ys)
    while i or j:
        if i and best[i][j] == best[i - 1][j]:
            i -= 1
            pairs.append((i, None))
        elif j and best[i][j] == best[i][j - 1]:
            j -= 1
            pairs.append((None, j))
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def _table(xs: list[list], ys: list[list], memo: dict) -> list[list[int]]:
    best = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
    for i, x in enumerate(xs):
        for j, y in enumerate(ys):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + matching(x, y, memo))
    return best


def matching(x: list, y: list, memo: dict) -> int:
    """How many nodes of two trees match in order; nodes with equal texts count twice."""
    if x[0] != y[0]:
        return 0
    key = id(x), id(y)
    if key not in memo:
        memo[key] = 1 + bool(x[2] and x[2] == y[2]) + (_table(x[3], y[3], memo)[-1][-1] if x[3] and y[3] else 0)
    return memo[key]


def merge(x: list, y: list, memo: dict | None = None) -> list:
    """The wrapper of both trees."""
    memo = {} if memo is None else memo
    children = [x[3][i] if j is None else y[3][j] if i is None else merge(x[3][i], y[3][j], memo) for i, j in align(x[3], y[3], memo)]
    return [x[0], x[1] + y[1], x[2] if x[2] == y[2] else None, children]


def _size(slot: list) -> int:
    return 1 + sum(map(_size, slot[3]))


def _prune(slot: list, least: float) -> list:
    """Without slots that fewer than ``least`` pages have."""
    return [*slot[:3], [_prune(c, least) for c in slot[3] if c[1] >= least]]


def merge_wrappers(one: tuple[list, set] | None, wrapper: list, pages: set[int]) -> tuple[list, set]:
    """Merge wrappers with the hashes of a few different pages that they come from."""
    if one is None:
        return wrapper, pages
    wrapper, pages = merge(one[0], wrapper), set(sorted(one[1] | pages)[:LEAST_PAGES])
    if _size(wrapper) > MOST_SLOTS:  # rare slots cannot reach half of the pages
        wrapper = _prune(wrapper, wrapper[1] / 100)
    return wrapper, pages


def template(wrapper: list, pages: set[int]) -> list | None:
    """The slots on at least half of all pages, if some have a fixed text."""
    if len(pages) < LEAST_PAGES:
        return None
    kept = _prune(wrapper, wrapper[1] / 2)
    fixed = lambda slot: bool(slot[2]) or any(map(fixed, slot[3]))
    return kept if fixed(kept) else None


def mark_fixed(found: list, slot: list, members: list, memo: dict) -> None:
    """Mark the elements whose own text is the template's."""
    if found[2] and found[2] == slot[2]:
        for element in members[0]:
            element.fixed = True
    for i, j in align(found[3], slot[3], memo):
        if i is not None and j is not None:
            mark_fixed(found[3][i], slot[3][j], members[1][j], memo)


def main_text(page: str, found: list | None = None, described: Memo | None = None) -> str:
    """The main text of ``page``, whose host has the template ``found``."""
    root = parse(page, described)
    if found:
        slot, members = slots([root])
        mark_fixed(found, slot, members, {})
    blocks: dict[str, list[str]] = {"article": [], "main": [], "": []}

    def collect(element: Element, region: str) -> None:
        if element.other or (element.tag == "header" or element.label == "div header") and not region:
            return
        region = element.tag if element.tag == "article" or element.tag == "main" and not region else region
        own = sum(len(i) for i in element.items if isinstance(i, str))
        for item in element.items:
            if not isinstance(item, str):
                collect(item, region)
            elif not element.fixed and (region or 2 * element.links <= own) and (text := " ".join(item.split())):
                blocks[region].append(text)

    collect(root, "")
    return " ".join(blocks["article"] or blocks["main"] or blocks[""])


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


WRAPPER = "host string, task int, pages array<long>, wrapper string"


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrappers of the hosts in one task."""
    held: dict[str, tuple[list, set]] = {}
    described = Memo(describe)

    def write() -> pa.RecordBatch:
        return _written([(host, task, *one) for host, one in held.items()])

    task = None
    for batch in batches:
        for host, part, page in zip(*(c.to_pylist() for c in batch.columns)):
            task = part % TASK_GROUPS
            slot, _ = slots([parse(page, described)])
            text = _hash([page])
            held[host] = merge_wrappers(held.get(host), slot, {text})
            if len(held) > HOSTS_HELD:
                yield write()
                held.clear()
    if held:
        yield write()


def _written(rows: list[tuple]) -> pa.RecordBatch:
    hosts, tasks, wrappers, pages = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(hosts, pa.string()), pa.array(tasks, pa.int32()), pa.array([sorted(p) for p in pages], pa.list_(pa.int64())),
         pa.array([json.dumps(w, ensure_ascii=False) for w in wrappers], pa.string())], names=["host", "task", "pages", "wrapper"])


def _joined(finish: bool):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, host, task = None, None, None
        for batch in batches:
            for host, task, pages, wrapper in zip(*(c.to_pylist() for c in batch.columns)):
                one = merge_wrappers(one, json.loads(wrapper), set(pages))
        if finish and one:
            one = template(*one), one[1]
        if one and one[0]:
            yield _written([(host, task, *one)])

    return join


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template`` of every host whose pages share fixed texts; ``pages`` has ``url`` and ``html``."""
    rows = pages.select(host_of(F.col("url")).alias("host"), F.spark_partition_id().alias("part"), F.col("html").cast("string").alias("html"))
    learned = rows.where("host <> '' AND html <> ''").mapInArrow(_learn, WRAPPER)
    grouped = learned.groupBy("host", "task").applyInArrow(_joined(False), WRAPPER)
    return grouped.groupBy("host").applyInArrow(_joined(True), WRAPPER).select("host", F.col("wrapper").alias("template"))


def extract_text(pages: DataFrame, text: str = "text") -> DataFrame:
    """``pages`` with the column ``text`` (which replaces one of that name): the main text of ``html``."""
    templates = host_templates(pages).checkpoint()
    size = templates.agg(F.sum(F.octet_length("template"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        templates = F.broadcast(templates)

    @F.pandas_udf("string")
    def extract(html: pd.Series, found: pd.Series) -> pd.Series:
        described, read = Memo(describe), Memo(json.loads)
        return pd.Series([main_text(h or "", read[t,] if t else None, described) for h, t in zip(html, found)], dtype=object)

    found, old = templates.select(F.col("host").alias("_host"), F.col("template").alias("_template")), pages.columns
    both = pages.select(F.struct(*[pages[c] for c in old]).alias("page"), host_of(pages["url"]).alias("_host")).join(found, "_host", "left")
    main = extract(F.col("page.html").cast("string"), "_template").alias(text)
    return both.select(*[F.col(f"page.`{c}`") for c in old if c != text], main)
