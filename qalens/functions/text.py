"""Text cleaning and extraction helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by trim_ws: space, tab, newline, carriage return,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Trim surrounding white space, tabs and line breaks included."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def rtrim_ws(c) -> Column:
    return F.rtrim(_col(c), F.lit(WHITESPACE))


def norm(c) -> Column:
    """Trimmed and lower-cased."""
    return F.lower(trim_ws(c))


def extract(c, pattern: str, group: int = 1) -> Column:
    """First regex match group, NULL when there is no match."""
    return F.nullif(F.regexp_extract(_col(c), pattern, group), F.lit(""))


def strip_four_byte(c) -> Column:
    """Remove code points above U+FFFF, for stores limited to three-byte UTF-8."""
    return F.regexp_replace(_col(c), r"[\x{10000}-\x{10FFFF}]", "")


def cut(c, n: int) -> Column:
    """The first n characters."""
    return F.substring(_col(c), 1, n)


def join_nonblank(arr, sep: str) -> Column:
    """Join an array of strings, dropping NULL and empty items; empty gives NULL."""
    kept = F.filter(_col(arr), lambda x: x.isNotNull() & (x != ""))
    return F.when(F.size(kept) > 0, F.array_join(kept, sep))


def suite_key(c) -> Column:
    """Short key for a suite name.

    '&' becomes ' and ', parentheses become spaces, words are joined by '_'
    and lower-cased; the key is cut before the first '_test(s)(_)suite(s)'.
    """
    s = F.regexp_replace(_col(c), "&", " and ")
    s = F.regexp_replace(s, r"[()]", " ")
    s = F.lower(F.regexp_replace(trim_ws(s), r"\s+", "_"))
    return F.regexp_replace(s, r"(?s)_tests?_?suites?.*$", "")
