"""Tokenizing search text into lexeme candidates, as column expressions.

Tokens are taken left to right from lower-cased text. At each position the
first alternative that matches wins, each taken as far as it reaches:

1. an email address,
2. a host name (dotted, ending in two or more letters),
3. a dotted number,
4. a run of Unicode letters and digits.

Any other character separates tokens.  Stop words are removed; tokens made
only of letters are later replaced by their Porter2 stem through a stemming
vocabulary (``civicsift.operators.fulltext``), and all other tokens (emails,
hosts, tokens with digits) are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# No repetition gives back what it took, and an address or host name that fails at
# the start of a run of its characters is not tried again inside it, so the time
# is proportional to the text.  It is tried again after an address, and after
# letters outside ASCII, where an earlier token may have taken the run's start.
_AFTER_OTHER_LETTER = r"(?<=[^\x00-\x7F][a-z0-9]{0,255}\.?)"
_LOCAL_START = r"(?:(?<![a-z0-9._-])|\G(?<=@[a-z0-9.-]{1,255})|\G" + _AFTER_OTHER_LETTER + ")"
_HOST_START = r"(?:(?<![a-z0-9-])(?<![a-z0-9-]\.)|" + _AFTER_OTHER_LETTER + ")"
_LABEL = r"[a-z0-9-]++"
_OTHER_LABELS = r"(?:\.(?![a-z]{2})[a-z0-9-]++)*+"  # those that can't end a host name

# Nearly every word of a text is followed by a character that no address, host name or
# dotted number goes on with, so it is taken at once and the careful rules aren't tried.
_PLAIN_WORD = r"[\p{L}\p{N}]++(?:(?![._@-])|(?=\.(?![a-z0-9._@-])))"

TOKEN_PATTERN = (
    _PLAIN_WORD
    + r"|(?=[a-z0-9._-])(?:" + _LOCAL_START + r"[a-z0-9._-]++@[a-z0-9-]++(?:\.[a-z0-9-]++)++"
    + "|" + _HOST_START + _LABEL
    + r"(?:" + _OTHER_LABELS + r"\.(?=[a-z]{2})" + _LABEL + r"(?=" + _OTHER_LABELS + r"\.[a-z]{2}))*+"
    + _OTHER_LABELS + r"\.[a-z]{2,}+)"
    + r"|(?<![0-9])[0-9]++(?:\.[0-9]++)++"
    + r"|[\p{L}\p{N}]++"
)

# A token that is only letters; such tokens are stemmed.
ALPHA_PATTERN = r"^\p{L}+$"

# The classic 127-word English stop list, in its usual order.
STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some",
    "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """All tokens of the lower-cased text, in order; NULL text gives []."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(TOKEN_PATTERN), 0)


def content_tokens(text: str | Column) -> Column:
    """Distinct tokens minus stop words (a set, in first-seen order)."""
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.array_except(tokens(text), stop)


def is_alpha(token: Column) -> Column:
    """True for a token made only of letters (the tokens that get stemmed)."""
    return token.rlike(ALPHA_PATTERN)
