"""Token ids of whole texts, encoded word by word with a cache."""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 1_000_000  # about 200 MB; bounds a task's memory, as a full cache starts anew

# White space to Python but not to the tokenizer, and the start of a special token's name.
_UNUSUAL = ("\x1c", "\x1d", "\x1e", "\x1f", "<|")
_WORD_END = "</w>"
_SAMPLE = "The QUICK (brown) fox's 12,5 jumps... \"Über\"\tnaïve-café's\n\nÀ_b c++; x1Y2 e-mail: A.B@c.example!? don't --"


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space and never joins words across it.

    Such a tokenizer treats each word alone, so a word's ids are looked up after its
    first use.  If it also lower-cases and splits marks off letters, new words are taken
    apart first, and all new plain words of a batch are encoded in one go.  The result
    equals encoding each whole text without special tokens; for a tokenizer whose ids for
    a sample text don't, every text is encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer, by_word: bool = True):
        self.tokenizer, self.by_word = tokenizer, by_word
        self.known: dict[str, bytes] = {}
        tokens = tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in tokens.items() if token.endswith(_WORD_END)]] = True

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode plain words, letters only, as one text, which is cut again where words end."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        cuts = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(cuts) == len(words):
            data, begin = ids.tobytes(), 0
            for word, end in zip(words, cuts.tolist(), strict=True):
                self.known[word] = data[begin:end]
                begin = end
        else:
            self.known.update((word, self._encode(word)) for word in words)

    def _parts(self, word: str) -> tuple[str, ...]:
        """Words that a word has the ids of, one after the other."""
        stem = word.rstrip(string.punctuation)
        marks = word[len(stem) :]
        if marks and not stem[-1:].isalnum():
            stem, marks = word, ""
        if stem.isascii() or max(stem) <= "\xff":
            stem = stem.lower()
        return (stem, marks) if marks else (stem,)  # marks after a letter or digit are a word of their own

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; NULL has none."""
        texts = [text or "" for text in texts]
        if not self.by_word:
            return [self._encode(text) if text else b"" for text in texts]
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        split = [None if any(mark in text for mark in _UNUSUAL) else text.split() for text in texts]
        new = set().union(*filter(None, split)).difference(self.known)
        parts = {word: self._parts(word) for word in new if not word.islower() or not word.isalpha()}
        single = new.difference(parts)
        single.update(part for part in chain.from_iterable(parts.values()) if part not in self.known)
        plain = [word for word in single if word.isalpha()]
        if plain:
            self._learn(plain)
        self.known.update([(word, self._encode(word)) for word in single if word not in self.known])
        self.known.update((word, b"".join(map(self.known.__getitem__, found))) for word, found in parts.items())
        look_up = self.known.__getitem__
        return [self._encode(text) if found is None else b"".join(map(look_up, found)) for text, found in zip(texts, split, strict=True)]


@lru_cache
def _from_file(path: str) -> tuple[Tokenizer, bool]:
    """A file's tokenizer, and whether it can be used word by word."""
    tokenizer = Tokenizer.from_file(path)
    whole, by_word = (WordTokenizer(tokenizer, way).encode_all([_SAMPLE, _SAMPLE.lower()]) for way in (False, True))
    return tokenizer, whole == by_word


def load(path: str) -> WordTokenizer:
    """The tokenizer of a file with an empty cache, which is freed with the task that fills it."""
    return WordTokenizer(*_from_file(path))
