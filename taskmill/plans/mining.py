"""Mining jobs over a source tree table (``source_files``): corpus, lines, extractors.

The scannable corpus feeds three extractors (comments, marker blocks, brace
blocks); ``.todo`` lists are read from every file of the tree. None of the
extractors shuffles: each file is processed where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskmill.operators import extract as ex
from taskmill.sources import corpus as cp
from taskmill.sources.tables import load_workspace


def _source(spark: SparkSession, root: str) -> DataFrame:
    return load_workspace(spark, root)["source_files"]


def scan_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every file of the tree as path, byte length and text (NULL when not UTF-8)."""
    return cp.scan_corpus(_source(spark, root))


SCAN_CORPUS_SQL = """
SELECT path, octet_length(content)::BIGINT AS length,
       try(decode(content)) AS text
FROM source_files
"""


def filter_source_files(spark: SparkSession, root: str) -> DataFrame:
    """The files the comment and block scanners read, decoded."""
    return cp.filter_source_files(_source(spark, root))


def explode_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines of the scannable files."""
    return cp.explode_lines(cp.filter_source_files(_source(spark, root)))


def extract_todo_files(spark: SparkSession, root: str) -> DataFrame:
    """Content and title of each non-empty line of every .todo file."""
    return ex.extract_todo_files(_source(spark, root))


def extract_comments(spark: SparkSession, root: str) -> DataFrame:
    """Marker comments of the scannable files."""
    return ex.extract_comments(cp.filter_source_files(_source(spark, root)))


def comment_marker_counts(spark: SparkSession, root: str) -> DataFrame:
    """Marker comments counted by marker word and file extension."""
    return ex.comment_marker_counts(ex.extract_comments(cp.filter_source_files(_source(spark, root))))


def extract_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Closed marker and brace blocks of the scannable files, raw text."""
    return ex.extract_blocks(cp.filter_source_files(_source(spark, root)))


def extract_marker_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Closed marker spans of the scannable files."""
    return ex.extract_marker_blocks(extract_blocks(spark, root))


def extract_brace_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Closed brace blocks of the scannable files."""
    return ex.extract_brace_blocks(extract_blocks(spark, root))


def clean_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks with comment punctuation removed, empty ones dropped."""
    return ex.clean_blocks(extract_blocks(spark, root))


# Files the comment and block scanners read, by path and content rules.
FILTER_SOURCE_FILES_SQL = r"""
SELECT path, try(decode(content)) AS text FROM source_files
WHERE NOT regexp_matches(path, '(^|/)(\.git|\.svn|\.hg|node_modules|vendor)/')
  AND NOT ends_with(regexp_extract(path, '([^/]*)$', 1), '.db')
  AND NOT contains(regexp_extract(path, '([^/]*)$', 1), '.sqlite')
  AND octet_length(content) > 0
  AND try(decode(content)) IS NOT NULL
  AND NOT contains(try(decode(content)), chr(0))
"""

EXPLODE_LINES_SQL = f"""
WITH f AS ({FILTER_SOURCE_FILES_SQL}),
s AS (SELECT path, string_split(text, chr(10)) AS parts, ends_with(text, chr(10)) AS nl FROM f),
n AS (SELECT path, parts, nl, unnest(generate_series(1, len(parts))) AS i FROM s)
SELECT path, CAST(i AS INTEGER) AS line_no, parts[i] AS line FROM n WHERE NOT (nl AND i = len(parts))
"""

_MARKERS = "TODOS|TODO|FIXME|XXX|HACK|NOTE"

EXTRACT_COMMENTS_SQL = f"""
WITH l AS ({EXPLODE_LINES_SQL})
SELECT path, line_no,
       regexp_extract(line, '^.*({_MARKERS}):', 1) AS marker,
       ltrim(regexp_extract(line, '^.*(?:{_MARKERS}):(.*)$', 1),
             ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS content
FROM l WHERE regexp_matches(line, '({_MARKERS}):')
"""

COMMENT_MARKER_COUNTS_SQL = f"""
WITH c AS ({EXTRACT_COMMENTS_SQL}),
n AS (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM c)
SELECT marker,
       CASE WHEN contains(substr(name, 2), '.') THEN regexp_extract(name, '\\.([^.]*)$', 1) ELSE '' END AS extension,
       count(*)::BIGINT AS count, count(DISTINCT path)::BIGINT AS files
FROM n GROUP BY ALL
"""
