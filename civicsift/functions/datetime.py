"""Lenient parsing of contact creation times into UTC timestamps.

Accepted layouts (month and weekday names are English and case-sensitive):

* ``Www Mmm DD YYYY HH:MM:SS GMT+HHMM`` - local wall time with its offset,
  usually followed by a parenthesised zone name that is removed first; the
  weekday is not checked.
* ``YYYY-MM-DD HH:MM:SS`` - UTC.
* ``YYYY-MM-DD`` - midnight UTC.

Anything else, including impossible dates, yields NULL and never an error.
The result does not depend on the session time zone: every layout is parsed
with an explicit offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicsift.functions.text import is_missing, strip_parenthesised

# English month abbreviations, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_JS_LAYOUT = (
    r"^[A-Z][a-z]{2} ((?:" + "|".join(MONTHS) + r") [0-9]{2} [0-9]{4} "
    r"[0-9]{2}:[0-9]{2}:[0-9]{2} GMT[+-][0-9]{4})$"
)
_DATETIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_created_at(c: str | Column) -> Column:
    """Parse a raw creation-time string into a UTC timestamp, NULL if unreadable."""
    raw = F.col(c) if isinstance(c, str) else c
    text = strip_parenthesised(raw)
    js_body = F.regexp_extract(text, _JS_LAYOUT, 1)
    parsed = (
        F.when(is_missing(raw), F.lit(None).cast("timestamp"))
        .when(
            text.rlike(_JS_LAYOUT),
            F.try_to_timestamp(js_body, F.lit("MMM dd yyyy HH:mm:ss 'GMT'Z")),
        )
        .when(
            text.rlike(_DATETIME_LAYOUT),
            F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")),
        )
        .when(
            text.rlike(_DATE_LAYOUT),
            F.try_to_timestamp(F.concat(text, F.lit(" 00:00:00 +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")),
        )
    )
    return parsed
