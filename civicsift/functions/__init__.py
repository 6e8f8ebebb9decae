"""Column expressions: trimming, missing tokens, date parsing, tokenizing, stemming."""

from civicsift.functions.datetime import parse_created_at
from civicsift.functions.porter2 import stem
from civicsift.functions.text import (
    MISSING_TOKENS,
    WHITESPACE,
    email_domain,
    is_missing,
    like_anywhere,
    null_if_missing,
    strip_parenthesised,
    trim_ws,
)
from civicsift.functions.tokenize import STOP_WORDS, TOKEN_PATTERN, content_tokens, tokens

__all__ = [
    "MISSING_TOKENS", "WHITESPACE", "STOP_WORDS", "TOKEN_PATTERN",
    "content_tokens", "email_domain", "is_missing",
    "like_anywhere", "null_if_missing", "parse_created_at", "stem",
    "strip_parenthesised", "tokens", "trim_ws",
]
