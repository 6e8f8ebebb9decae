"""String column expressions shared by the cleaning, search and profiling operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that a CSV loader reads as "missing". A string value equal to one of
# these (exactly, before any trimming, case-sensitive) becomes NULL.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND",
    "-1.#QNAN",
)

# Unicode white space removed by trimming: ASCII controls \t \n \v \f \r,
# the information separators U+001C..U+001F, space, U+0085 (next line),
# U+00A0 (no-break space), U+1680, U+2000..U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: str | Column) -> Column:
    """NULL when the value equals a missing-value token, else the value."""
    c = _col(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or a missing-value token."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def strip_parenthesised(c: str | Column) -> Column:
    """Remove every ``(...)`` span (to the nearest ``)``), then trim white space.

    ``[^)]*`` also crosses line breaks, unlike ``.*?``.
    """
    return trim_ws(F.regexp_replace(_col(c), r"\([^)]*\)", ""))


def email_domain(c: str | Column) -> Column:
    """Text after the last ``@``, or the whole value when there is none."""
    return F.substring_index(_col(c), "@", -1)


def _like_escape(pattern: str) -> str:
    # Backslash is the escape character of LIKE; a lone backslash in user
    # input would make the pattern invalid, so it is matched literally.
    return pattern.replace("\\", "\\\\")


def like_anywhere(c: str | Column, pattern: str) -> Column:
    """Wildcard search: some substring of the lower-cased value matches.

    ``_`` stands for one character and ``%`` for any run; other characters
    match themselves.
    """
    pat = "%" + _like_escape(pattern.lower()) + "%"
    return F.lower(_col(c)).like(pat)
