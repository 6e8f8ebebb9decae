"""Personal data in text, also when it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they
stand.  Disguised ones are found in a normalised copy: transducers turn
look-alike letters, spelled digits and "at"/"dot" disguises into plain
characters and remember which source characters each one came from.  A match in
the copy is thus reported at its place in the source.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from civicsift.llm.tokens import slices

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]  # kind, first character, character after the last

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, kind by kind; those of one kind don't overlap."""
    spans: list[Span] = []
    if "@" in text:
        end = 0
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                end = m.end()
                spans.append(("email", start, end))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        if "+" in text:
            spans.extend(("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)
    return spans


# Look-alikes of Latin letters in Cyrillic and Greek, each with the letter it looks like.
_LOOK_ALIKES = dict(zip(
    "аеорсухіјѕԁһкмтвнАЕОРСХІЈЅКМТВНαοειυνρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdhkmtbhAEOPCXIJSKMTBHaoeiuvpABEZHIKMNOPTYX",
    strict=True,
))
# Full-width ASCII forms stand 0xFEE0 above the plain ones.
_SAME_LENGTH = str.maketrans(_LOOK_ALIKES | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)})
_HAS_LOOK_ALIKE = re.compile("[" + "".join(_LOOK_ALIKES) + "！-～]")

_SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
            "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_NUMBER = "(?:" + "|".join(_SPELLED) + ")"
# Endings after which "name at host dot com" is read as an address.
_ENDINGS = "com|org|net|edu|gov|info|io|co|de|fr|es|uk|eu|us|example|test|invalid"
_WORD = r"[A-Za-z0-9-]+"
_SPELLED_RUN = re.compile(rf"\b{_NUMBER}(?:[ ,.-]{{1,2}}{_NUMBER}){{2,}}\b", re.I)
_SPOKEN_HOST = re.compile(rf"(?<![ ])[ ]++at[ ]+(?={_WORD}(?:(?:[ ]+dot[ ]+|\.){_WORD})*[ ]+dot[ ]+(?:{_ENDINGS})\b)", re.I)
_BLANKS = r"(?:(?<![ ])[ ]++)?"  # not tried again inside a run of blanks, which would take quadratic time
_BRACKET_AT = re.compile(_BLANKS + r"[\[({<][ ]*+(?:at|@)[ ]*+[\])}>][ ]*+", re.I)
_BRACKET_DOT = re.compile(_BLANKS + r"[\[({<][ ]*+(?:dot|\.)[ ]*+[\])}>][ ]*+", re.I)
_SPOKEN_DOT = re.compile(rf"(?<=[A-Za-z0-9])[ ]+dot[ ]+(?={_WORD})", re.I)
_SPACED_AT = re.compile(r"(?<=[A-Za-z0-9])[ ]+@[ ]*(?=[A-Za-z0-9])|(?<=[A-Za-z0-9])@[ ]+(?=[A-Za-z0-9])")
_NUMBER_WORD = re.compile(_NUMBER, re.I)


class Rewritten:
    """A text with replaced parts, and the source characters of each of its own."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        parts, self.at, self.source, self.until, here = [], [], [], [], 0
        length = 0
        for start, end, new in [*edits, (len(text), len(text), "")]:
            for piece, a, b in ((text[here:start], here, None), (new, start, end)):
                if piece:
                    self.at.append(length)
                    self.source.append(a)
                    self.until.append(b)
                    parts.append(piece)
                    length += len(piece)
            here = end
        self.text = "".join(parts)

    def span(self, start: int, end: int) -> tuple[int, int, bool]:
        """Source characters of a span of the new text, and whether any was replaced."""
        i, j = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        first = self.source[i] + (start - self.at[i] if self.until[i] is None else 0)
        last = self.source[j] + end - self.at[j] if self.until[j] is None else self.until[j]
        return first, last, any(u is not None for u in self.until[i : j + 1])


def _edits(text: str) -> list[tuple[int, int, str]]:
    """Parts of a text that disguise a character, with the plain one; they don't overlap."""
    found = []
    if " dot " in text.lower():
        found += [(*m.span(), "@") for m in _SPOKEN_HOST.finditer(text)]
        found += [(*m.span(), ".") for m in _SPOKEN_DOT.finditer(text)]
    if any(c in text for c in "[({<"):
        found += [(*m.span(), "@") for m in _BRACKET_AT.finditer(text)]
        found += [(*m.span(), ".") for m in _BRACKET_DOT.finditer(text)]
    if "@" in text:
        found += [(*m.span(), "@") for m in _SPACED_AT.finditer(text)]
    for run in _SPELLED_RUN.finditer(text):
        words = list(_NUMBER_WORD.finditer(text, *run.span()))
        ends = [w.start() for w in words[1:]] + [run.end()]
        found += [(w.start(), end, _SPELLED[w[0].lower()]) for w, end in zip(words, ends, strict=True)]
    kept, here = [], 0
    for start, end, new in sorted(found):
        if start >= here:
            kept.append((start, end, new))
            here = end
    return kept


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that only show once disguises are undone, at their place in ``text``."""
    plain = text.translate(_SAME_LENGTH) if _HAS_LOOK_ALIKE.search(text) else text
    edits = _edits(plain)
    if plain is text and not edits:
        return []
    copy = Rewritten(plain, edits)
    out = []
    for kind, a, b in plain_spans(copy.text):
        start, end, changed = copy.span(a, b)
        if changed or text[start:end] != plain[start:end]:
            out.append((kind, start, end))
    return out


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans; both by start, then kind.

    A disguised span that overlaps a plain one of its kind is left out.
    """
    if not text:
        return [], []
    plain = plain_spans(text)
    known = {kind: sorted(s[1:] for s in plain if s[0] == kind) for kind in KINDS}  # those of a kind don't overlap

    def is_known(kind: str, start: int, end: int) -> bool:
        i = bisect_left(known[kind], (end,)) - 1
        return i >= 0 and known[kind][i][1] > start

    more = [s for s in disguised_spans(text) if not is_known(*s)]
    order = lambda s: (s[1], KINDS.index(s[0]))
    return sorted(plain, key=order), sorted(plain + more, key=order)


SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id``, ``plain`` (identifiers as they stand)
    and ``spans`` (these and disguised ones), arrays of kind, start and end in
    characters, end exclusive.  A NULL or empty text has none.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [find_spans(text) for text in batch.column("text").to_pylist()]
            as_rows = lambda i: pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in f[i]] for f in found], _SPANS)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "plain": as_rows(0), "spans": as_rows(1)})

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(
        find, f"doc_id bigint, plain {SPANS}, spans {SPANS}"
    )
