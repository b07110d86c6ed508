"""Token ids of whole texts, with the ids of frequent words kept between texts."""

from __future__ import annotations

import os
import re
from string import punctuation
from unicodedata import is_normalized

import numpy as np

# White space other than blank and line feed. Texts holding any are encoded in
# one piece; between the others' words a tokenizer never joins anything.
_ODD_SPACE = re.compile(r"[^\S \n]")
_WORD_WITH_SPACE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_LONGEST_KEPT = 64
_WORDS_KEPT = 500_000

_encoders: dict[tuple[str, bool], "TextEncoder"] = {}


class _Letters(dict):
    """For ``str.translate``: what a tokenizer's model sees of a character within a word, or a blank if it parts words."""

    def __init__(self, tokenizer):
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        before = self.splitter.pre_tokenize_str(" a")
        self[ord(" ")] = before[0][0][:-1] if len(before) == 1 else " "  # a blank may belong to the word after it

    def __missing__(self, code: int) -> str:
        inside = f"a{chr(code)}a"
        pieces = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(inside) if self.normalizer else inside)
        self[code] = pieces[0][0][1:-1] if len(pieces) == 1 else " "
        return self[code]


class _Words(dict):
    """Ids by word, found when a word is first asked for."""

    def __init__(self, find):
        self.find = find

    def __missing__(self, word: str) -> bytes | None:
        ids = self.find(word)
        if len(word) <= _LONGEST_KEPT:
            if len(self) >= _WORDS_KEPT:
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts as little-endian 32-bit ids, word by word.

    Splitting a text where white space follows a word gives the same ids as
    encoding it whole, for tokenizers that cut there before merging (all that
    split words first do). ``drops_space`` says that the tokenizer ignores
    white space, so a word has the same ids wherever it stands. Punctuation after
    letters is taken to be a word of its own.
    """

    def __init__(self, path: str, drops_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.split = str.split if drops_space else _WORD_WITH_SPACE.findall
        self.model, self.letters = self.tokenizer.model, _Letters(self.tokenizer)
        self.stems = _Words(self._encode_letters)
        self.words = _Words(self._encode_word)

    def _encode(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _encode_letters(self, word: str) -> bytes | None:
        """Ids of a word of letters from the model alone; None if a letter turns into several characters or joins others."""
        seen = word.translate(self.letters)
        if " " in seen or not is_normalized("NFC", word):
            return None
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(seen)])

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word; those of its letters and of the punctuation after them are kept apart."""
        stem = word.rstrip(punctuation)
        ids = self.stems[stem] if stem.removeprefix(" ").isalpha() else None
        if ids is None:
            return self._encode(word)
        return ids + self.words[word[len(stem) :]] if len(stem) < len(word) else ids

    def encode(self, text: str) -> bytes:
        if _ODD_SPACE.search(text):
            return self._encode(text)
        return b"".join(map(self.words.__getitem__, self.split(text)))


def encoder(path: str, drops_space: bool = False) -> TextEncoder:
    """The encoder of this Python process for a tokenizer file."""
    key = (path, drops_space)
    if key not in _encoders:
        _encoders[key] = TextEncoder(path, drops_space)
    return _encoders[key]
