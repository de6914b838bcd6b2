"""Mining rules on a small tree built here: file filters, lines, .todo lists, comments and blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taskmill import schema
from taskmill.operators import extract as ex
from taskmill.sources import corpus as cp

T0 = dt.datetime(2026, 1, 1)


def _tree(spark, files: dict[str, bytes]):
    rows = [(p, T0, len(b), b) for p, b in files.items()]
    return spark.createDataFrame(rows, schema.SOURCE_FILES)


def test_filter_source_files_rules(spark):
    # A made-up tree; the NUL and invalid UTF-8 bytes are corrupted on purpose for the test.
    files = {
        "src/app.py": b"print(1)\n",
        ".hidden.py": b"x\n",
        "pkg/__init__.py": b"y\n",
        ".git/config": b"z\n",
        "a/node_modules/b.js": b"z\n",
        "vendor/lib.rb": b"z\n",
        "a/.svn/x": b"z\n",
        "my.git/keep.txt": b"kept\n",
        "vendor.py": b"kept\n",
        "data.db": b"z\n",
        "cache.sqlite3": b"z\n",
        "empty.txt": b"",
        "nul.bin": b"a\x00b",
        "bad.txt": b"\xc3\x28 invalid",
        "notes.todo": b"one\n",
    }
    kept = {r.path for r in cp.filter_source_files(_tree(spark, files)).collect()}
    assert kept == {"src/app.py", ".hidden.py", "pkg/__init__.py", "my.git/keep.txt", "vendor.py", "notes.todo"}
    scanned = {r.path: r for r in cp.scan_corpus(_tree(spark, files)).collect()}
    assert len(scanned) == len(files)
    assert scanned["bad.txt"].text is None and scanned["empty.txt"].length == 0


def test_explode_lines_law(spark):
    texts = {"a": "one\n\nthree\n", "b": "no final newline", "c": "crlf\r\nline\r\n", "d": "\n"}
    corpus = spark.createDataFrame(list(texts.items()), "path string, text string")
    lines = {}
    for r in cp.explode_lines(corpus).collect():
        lines.setdefault(r.path, []).append((r.line_no, r.line))
    for path, text in texts.items():
        got = sorted(lines.get(path, []))
        assert [n for n, _ in got] == list(range(1, len(got) + 1))
        expected = text[:-1] if text.endswith("\n") else text
        assert "\n".join(line for _, line in got) == expected
    assert sorted(lines["c"]) == [(1, "crlf\r"), (2, "line\r")]


def test_todo_file_lines(spark):
    text = "a | b\nsame|same\nc |\n   \n\nx | y | z\nlast\t| t"
    # Made-up lists; bad.todo starts with a byte that is not UTF-8, on purpose.
    files = {"vendor/list.todo": text.encode(), "other.txt": b"not | a todo\n", "bad.todo": b"\xff ok | fine\n"}
    got = {(r.path, r.line_no): (r.content, r.title) for r in ex.extract_todo_files(_tree(spark, files)).collect()}
    assert got == {
        ("vendor/list.todo", 1): ("a", "b"),
        ("vendor/list.todo", 2): ("same", None),
        ("vendor/list.todo", 3): ("c", None),
        ("vendor/list.todo", 4): ("", None),
        ("vendor/list.todo", 6): ("x", "y | z"),
        ("vendor/list.todo", 7): ("last", "t"),
        ("bad.todo", 1): ("� ok", "fine"),
    }


def test_comments(spark):
    text = "\n".join([
        "// TODO: fix this */",
        "FIXME: a TODO: b",
        "todo: lower case is not a marker",
        "# TODOS: plural",
        "NOTE:",
        "XTODO:glued",
        "HACK:   spaced\r",
        "XXX: x",
    ])
    corpus = spark.createDataFrame([("f.c", text)], "path string, text string")
    got = {r.line_no: (r.marker, r.content) for r in ex.extract_comments(corpus).collect()}
    assert got == {
        1: ("TODO", "fix this */"),
        2: ("TODO", "b"),
        4: ("TODOS", "plural"),
        5: ("NOTE", ""),
        6: ("TODO", "glued"),
        7: ("HACK", "spaced\r"),
        8: ("XXX", "x"),
    }
    counts = {(r.marker, r.extension): (r["count"], r.files) for r in ex.comment_marker_counts(
        ex.extract_comments(spark.createDataFrame([("a/f.c", text), ("a/.bashrc", "TODO: x"), ("Makefile", "NOTE: y")],
                                                  "path string, text string"))).collect()}
    assert counts[("TODO", "c")] == (3, 1)
    assert counts[("TODO", "")] == (1, 1)
    assert counts[("NOTE", "")] == (1, 1)


BLOCK_CASES = [
    # brace block at column 0
    ("# TODO: {\n# first item\n# second item\n# }\n",
     [("brace", 1, 4, "# first item\n# second item\n# ")], ["first item\nsecond item"]),
    # one-line brace block
    ("x = 1  # FIXME: { quick fix }\n", [("brace", 1, 1, "quick fix ")], ["quick fix"]),
    # nested braces
    ("// TODO: {\n//   outer {\n//   inner }\n// }\n",
     [("brace", 1, 4, "//   outer {\n//   inner }\n// ")], ["outer {\ninner }"]),
    # marker block; the leading empty line vanishes, bullets keep their dash
    ("# TODOS.START\n\n# - one\n# - two\n# TODOS.END\n", [("marker", 1, 5, "# - one\n# - two")], ["- one\n- two"]),
    # indented lines keep their '#'
    ("    # TODOS.START\n    # a\n    # TODOS.END", [("marker", 1, 3, "    # a")], ["# a"]),
    # unclosed span and stray end
    ("TODOS.END\nTODOS.START\nleft open\n", [], []),
    # a brace block inside a marker span takes over the shared start and buffer
    ("TODOS.START\na\nTODO: {\nb\n}\nc\nTODOS.END\n", [("brace", 3, 5, "b"), ("marker", 3, 7, "c")], ["b", "c"]),
    # CRLF lines
    ("// TODO: {\r\n// fix\r\n// }\r\n", [("brace", 1, 3, "// fix\r\n// ")], ["fix"]),
    # a second start restarts the span
    ("TODOS.START\nold\nTODOS.START\nnew\nTODOS.END\n", [("marker", 3, 5, "new")], ["new"]),
    # a closing "} */" leaves a "}" line
    ("/* TODO: { */\n/* } */\n", [("brace", 1, 2, "*/\n/* } */")], ["\n}"]),
    # a block left with no text after cleanup gives no task
    ("# TODO: {\n#\n# }\n", [("brace", 1, 3, "#\n# ")], []),
    # unclosed brace block at end of file
    ("TODO: {\nnever closed\n", [], []),
]


def test_scan_blocks_rules():
    for text, blocks, _ in BLOCK_CASES:
        assert list(ex.scan_blocks(text)) == blocks, text


def test_blocks_and_cleanup(spark):
    corpus = spark.createDataFrame([(f"f{i}.py", c[0]) for i, c in enumerate(BLOCK_CASES)], "path string, text string")
    raw = ex.extract_blocks(corpus)
    got = {}
    for r in raw.collect():
        got.setdefault(r.path, []).append((r.kind, r.line_start, r.line_end, r.text))
    cleaned = {}
    for r in ex.clean_blocks(raw).collect():
        cleaned.setdefault(r.path, []).append((r.line_start, r.content))
    for i, (_, blocks, contents) in enumerate(BLOCK_CASES):
        path = f"f{i}.py"
        assert sorted(got.get(path, [])) == sorted(blocks)
        assert [c for _, c in sorted(cleaned.get(path, []))] == contents
    assert {r.path for r in ex.extract_marker_blocks(raw).collect()} >= {"f3.py", "f6.py"}
    assert all(r.line_start <= r.line_end for r in ex.extract_brace_blocks(raw).collect())


def test_read_tree_includes_hidden_and_empty_files(spark, tmp_path):
    (tmp_path / ".github").mkdir()
    (tmp_path / ".github" / "ci.yml").write_text("NOTE: hidden\n")
    (tmp_path / "pkg").mkdir()
    (tmp_path / "pkg" / "__init__.py").write_text("")
    (tmp_path / "top.todo").write_text("a | b\n")
    rows = {r.path: r.length for r in cp.read_tree(spark, str(tmp_path)).collect()}
    assert rows == {".github/ci.yml": 13, "pkg/__init__.py": 0, "top.todo": 6}


def test_read_tree_spreads_one_large_folder(spark, tmp_path):
    deep = tmp_path / "only" / "folder"
    deep.mkdir(parents=True)
    for i in range(60):
        (deep / f"{i}.txt").write_text("x" * i)
    (deep / "link.txt").symlink_to(deep / "1.txt")
    tree = cp.read_tree(spark, str(tmp_path))
    rows = tree.select("path", "length", F.spark_partition_id().alias("task")).collect()
    assert {r.path: r.length for r in rows} == {f"only/folder/{i}.txt": i for i in range(60)}
    assert len({r.task for r in rows}) > 4


def test_read_tree_of_an_empty_folder(spark, tmp_path):
    assert cp.read_tree(spark, str(tmp_path)).collect() == []
