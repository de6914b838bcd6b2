"""Task extraction from source trees: .todo lists, marker comments and blocks.

Line-level rules (.todo lines, comments, block cleanup) are Catalyst
expressions over exploded lines. Files are prefiltered on their whole text
before they are split, so lines of files without any marker are never
materialised.

Blocks need a sequential scan with state shared by both block kinds (a brace
block opened inside a marker span resets the span's start and buffer), which a
running sum cannot express. That scan runs per file in ``mapInPandas``: Spark
partitions the files, the JVM prefilter passes only files that can hold a
block, and the Python helper walks one file's lines in linear time.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from taskmill.functions.text import ascii_ltrim, ascii_trim, decode_utf8_lossy, file_extension
from taskmill.sources.corpus import explode_lines

# Marker words a comment task starts with; the colon follows directly.
COMMENT_MARKERS = ["TODO", "TODOS", "FIXME", "XXX", "HACK", "NOTE"]
# Marker words that open a brace block ("TODO: {", "FIXME {").
BRACE_MARKERS = ["TODO", "FIXME", "XXX", "HACK", "NOTE"]
# Lines that open and close a marker block.
BLOCK_START = "TODOS.START"
BLOCK_END = "TODOS.END"

_WS = r"[ \t\n\x0B\f\r]"
COMMENT_PATTERN = "(" + "|".join(COMMENT_MARKERS) + "):"
BRACE_OPEN_PATTERN = "(" + "|".join(BRACE_MARKERS) + rf"):?{_WS}*\{{"

BLOCK_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("kind", StringType()),
        StructField("line_start", IntegerType()),
        StructField("line_end", IntegerType()),
        StructField("text", StringType()),
    ]
)


def drop_plain_texts(corpus: DataFrame) -> DataFrame:
    """``path, text`` with NULL for texts that no comment or block scanner finds anything in.

    Keeps every path, so a build can hold on to what it still needs of a large tree.
    """
    text = F.col("text")
    marked = text.rlike(COMMENT_PATTERN) | text.contains(BLOCK_START) | text.rlike(BRACE_OPEN_PATTERN)
    return corpus.select("path", F.when(marked, text).alias("text"))


# --- .todo lists ---------------------------------------------------------------------


def extract_todo_files(source_files: DataFrame) -> DataFrame:
    """One row per non-empty line of every ``*.todo`` file: ``path, line_no, content, title``.

    Every ``.todo`` file is read, excluded folders included; undecodable bytes
    become U+FFFD. Content is the trimmed text before the first ``|``; title is
    the trimmed rest, NULL when there is no pipe, when it is empty or when it
    equals the content.
    """
    todo = source_files.where(F.col("path").endswith(".todo")).select(
        "path", decode_utf8_lossy("content").alias("text")
    )
    lines = explode_lines(todo).where(F.length("line") > 0)
    has_pipe = F.col("line").contains("|")
    content = ascii_trim(F.substring_index(F.col("line"), "|", 1))
    rest = ascii_trim(F.regexp_extract(F.col("line"), r"(?s)^[^|]*\|(.*)\z", 1))
    return lines.select(
        "path",
        "line_no",
        content.alias("content"),
        F.when(has_pipe & (rest != "") & (rest != content), rest).alias("title"),
    )


# --- marker comments -------------------------------------------------------------------


def extract_comments(corpus: DataFrame) -> DataFrame:
    """One row per line holding a marker comment: ``path, line_no, marker, content``.

    ``corpus`` is the scannable files as ``path, text``. A marker counts
    anywhere in a line (no word boundary, no comment syntax check); the last one
    on the line wins, and the content is what follows its colon, left-trimmed,
    trailing text such as ``*/`` kept.
    """
    candidates = corpus.where(F.col("text").rlike(COMMENT_PATTERN))
    last = rf"(?s)^.*{COMMENT_PATTERN}(.*)\z"
    return (
        explode_lines(candidates)
        .where(F.col("line").rlike(COMMENT_PATTERN))
        .select(
            "path",
            "line_no",
            F.regexp_extract("line", last, 1).alias("marker"),
            ascii_ltrim(F.regexp_extract("line", last, 2)).alias("content"),
        )
    )


def comment_marker_counts(comments: DataFrame) -> DataFrame:
    """Marker comments per (marker, file extension), with the number of files."""
    return comments.groupBy("marker", file_extension("path").alias("extension")).agg(
        F.count(F.lit(1)).alias("count"), F.count_distinct("path").alias("files")
    )


# --- blocks ----------------------------------------------------------------------------

_PY_WS = " \t\n\x0b\f\r"
_PY_BRACE_OPEN = re.compile("(" + "|".join(BRACE_MARKERS) + r"):?[ \t\n\x0b\f\r]*\{")
_PY_CLOSE_TAIL = re.compile(r"\}[ \t\n\x0b\f\r]*\Z")


def scan_blocks(text: str):
    """Yield ``(kind, line_start, line_end, text)`` for the closed blocks of one file.

    State is ``in_marker``, ``in_brace``, ``depth`` and one ``start`` and buffer
    shared by both kinds. For each line the first matching rule applies:

    1. it contains the block start marker: open a marker span here, empty the buffer;
    2. it contains the block end marker: if a span is open, emit it and close it;
    3. not in a brace block and it matches a brace opener: open a brace block
       here, the buffer being the left-trimmed text after the line's last ``{``;
       if the line also has a ``}``, close it at once as a one-line block;
    4. in a brace block: add ``{`` and subtract ``}``; at depth 0 or less, drop a
       final ``}`` and white space from the line, append what is left, emit;
    5. in a marker span: append the line.

    Appending adds a newline first unless the buffer is empty, so leading empty
    lines vanish. Blocks still open at the end of the file are dropped.
    """
    lines = text.split("\n")
    if text.endswith("\n"):
        lines.pop()
    in_marker = in_brace = False
    depth = start = 0
    parts: list[str] = []

    def append(piece: str) -> None:
        if parts or piece:
            parts.append(piece)

    for n, line in enumerate(lines, start=1):
        if BLOCK_START in line:
            in_marker, start, parts = True, n, []
            continue
        if BLOCK_END in line:
            if in_marker:
                yield "marker", start, n, "\n".join(parts)
                in_marker, parts = False, []
            continue
        if not in_brace and _PY_BRACE_OPEN.search(line):
            in_brace, start, depth = True, n, 1
            rest = line[line.rindex("{") + 1 :].lstrip(_PY_WS)
            parts = [rest] if rest else []
            if "}" in line:
                yield "brace", n, n, _PY_CLOSE_TAIL.sub("", "\n".join(parts), count=1)
                in_brace, depth, parts = False, 0, []
            continue
        if in_brace:
            depth += line.count("{") - line.count("}")
            if depth <= 0:
                last = _PY_CLOSE_TAIL.sub("", line, count=1)
                if last:
                    append(last)
                yield "brace", start, n, "\n".join(parts)
                in_brace, depth, parts = False, 0, []
            else:
                append(line)
            continue
        if in_marker:
            append(line)


def _scan_batches(batches):
    for batch in batches:
        rows = []
        for path, text in zip(batch["path"], batch["text"]):
            for kind, line_start, line_end, block in scan_blocks(text):
                rows.append((path, kind, line_start, line_end, block))
        yield pd.DataFrame(rows, columns=["path", "kind", "line_start", "line_end", "text"])


def extract_blocks(corpus: DataFrame) -> DataFrame:
    """Closed marker and brace blocks of the scannable files: ``path, kind, line_start, line_end, text``.

    Only files whose text holds a block start marker or a brace opener reach the
    per-file scan.
    """
    candidates = corpus.where(
        F.col("text").contains(BLOCK_START) | F.col("text").rlike(BRACE_OPEN_PATTERN)
    ).select("path", "text")
    return candidates.mapInPandas(_scan_batches, BLOCK_SCHEMA)


def extract_marker_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.where(F.col("kind") == "marker").select("path", "line_start", "line_end", "text")


def extract_brace_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.where(F.col("kind") == "brace").select("path", "line_start", "line_end", "text")


def clean_block_text(text: str = "text"):
    """Block text with comment punctuation stripped from each line and trailing empty lines dropped."""

    def clean(line):
        line = F.regexp_replace(line, rf"^[#/*\\-]+{_WS}*", "")
        line = F.regexp_replace(line, rf"{_WS}*[*/\\]*\z", "")
        return ascii_trim(line)

    joined = F.array_join(F.transform(F.split(F.col(text), "\n", -1), clean), "\n")
    return F.regexp_replace(joined, r"\n+\z", "")


def clean_blocks(blocks: DataFrame) -> DataFrame:
    """``path, kind, line_start, line_end, content`` of blocks left non-empty after cleanup."""
    return (
        blocks.select("path", "kind", "line_start", "line_end", clean_block_text().alias("content"))
        .where(F.col("content") != "")
    )
