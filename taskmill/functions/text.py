"""Column expressions for text handling.

All helpers build Catalyst expressions, so they run inside whole-stage codegen on
the executors; none of them calls Python per row.

Java regular expressions are used throughout. ``.`` does not match ``\\r`` and
``$`` matches before a final line break, so patterns use ``(?s)`` and ``\\z``
where a value may hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WS = r"[ \t\n\x0B\f\r]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_trim(c: Column | str) -> Column:
    """Remove ASCII white space at both ends (Spark's ``trim`` strips only spaces)."""
    return F.regexp_replace(col_(c), rf"^{ASCII_WS}+|{ASCII_WS}+\z", "")


def ascii_ltrim(c: Column | str) -> Column:
    """Remove ASCII white space at the start."""
    return F.regexp_replace(col_(c), rf"^{ASCII_WS}+", "")


def null_if_empty(c: Column | str) -> Column:
    """NULL for ``''``, the value otherwise."""
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def is_blank(c: Column | str) -> Column:
    """True for NULL or ``''``."""
    c = col_(c)
    return c.isNull() | (c == "")


def priority_letter(p: Column | str) -> Column:
    """Priority 1..26 as ``A``..``Z``; NULL for anything else."""
    p = col_(p)
    return F.when(p.between(1, 26), F.chr(p + F.lit(64)))


def letter_priority(letter: Column | str) -> Column:
    """``A``..``Z`` as 1..26."""
    return F.ascii(col_(letter)) - F.lit(64)


def date_part(c: Column | str) -> Column:
    """Stored date text cut at the first space."""
    return F.substring_index(col_(c), " ", 1)


def first_chars(c: Column | str, n: int) -> Column:
    """The first ``n`` characters (code points)."""
    return F.substring(col_(c), 1, n)


def file_extension(path: Column | str) -> Column:
    """Text after the last ``.`` of the file name; ``''`` if the name has none.

    A name whose only dot is its first character (``.bashrc``) has no extension.
    """
    name = F.regexp_extract(col_(path), r"([^/]*)\z", 1)
    stem = F.substring(name, 2, 1 << 30)
    return F.when(stem.contains("."), F.substring_index(stem, ".", -1)).otherwise(F.lit(""))


def decode_utf8_or_null(b: Column | str) -> Column:
    """Binary as a string when it is valid UTF-8, else NULL."""
    s = col_(b).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def decode_utf8_lossy(b: Column | str) -> Column:
    """Binary as a string, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(col_(b).cast("string"))
