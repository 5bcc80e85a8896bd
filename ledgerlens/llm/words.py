"""Tokenizing whole texts through a memory of already encoded words.

Byte-pair merges never cross the places where a tokenizer first cuts a text.
Cutting at white space the way those tokenizers do, and encoding every distinct
chunk once, therefore gives the ids of the whole text at a fraction of the work.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache
from itertools import islice
from pathlib import Path
from string import ascii_letters

# Unicode's White_Space characters, which tokenizers' patterns call \s.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LETTER, _SIGN = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~"  # no apostrophe: it binds, as in I'll
_CHUNK = re.compile(
    rf" ?[{_LETTER}]+(?![^{_SPACE}{_SIGN}])"  # letters, up to a sign or white space
    rf"| ?[{_SIGN}]+(?![^{_SPACE}A-Za-z])"  # signs, up to a letter or white space
    rf"| ?[^{_SPACE}]+"  # any other word, whole
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")  # white space up to its last character; that character
_MEMORY_BYTES = 200_000_000
_CHUNKS_AT_ONCE = 200_000


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids; special tokens' text is ordinary text."""

    def __init__(self, spec: str):
        self._words = _Words(spec)

    def encode(self, text: str) -> bytes:
        if len(text) < _CHUNKS_AT_ONCE:
            return self._ids(_CHUNK.findall(text))
        chunks, out = (m[0] for m in _CHUNK.finditer(text)), []
        while part := list(islice(chunks, _CHUNKS_AT_ONCE)):
            out.append(self._ids(part))
        return b"".join(out)

    def _ids(self, chunks: list[str]) -> bytes:
        ids = b"".join(map(self._words.__getitem__, chunks))
        if self._words.size > _MEMORY_BYTES:
            self._words.forget()
        return ids


class _Words(dict):
    """The ids of each chunk seen so far; looking up a new one encodes it.

    The tokenizer's first steps treat a word of ASCII letters letter by letter and leave
    it whole. What they make of each letter, and of a space before it, is asked once;
    such words then go straight to the tokenizer's model, which takes a third of the time.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.encode_special_tokens = True
        self.size = 0
        self._letters = str.maketrans({c: self._piece(c) for c in ascii_letters})
        self._space = self._piece(" a")[:-1]

    def _piece(self, text: str) -> str:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.removeprefix(" ")
        if word.isascii() and word.isalpha():
            piece = (self._space if word != chunk else "") + word.translate(self._letters)
            found = [token.id for token in self._tokenizer.model.tokenize(piece)]
        else:
            found = self._tokenizer.encode(chunk, add_special_tokens=False).ids
        self[chunk] = ids = struct.pack(f"<{len(found)}I", *found)
        self.size += 200 + 2 * len(chunk) + len(ids)
        return ids

    def forget(self) -> None:
        self.clear()
        self.size = 0


def read_spec(path: str) -> str:
    """A tokenizer's JSON file as text; it travels to the executors with the task."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def word_tokenizer(spec: str) -> WordTokenizer:
    """One tokenizer for each worker process, which keeps its memory from task to task."""
    return WordTokenizer(spec)
