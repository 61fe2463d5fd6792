"""Token ids of whole texts, computed once for each distinct word.

Byte-level BPE cuts a text into words before merging, and never joins a
character to white space that follows it. Encoding the pieces between those
places therefore gives the same ids as encoding the whole text, and most
pieces repeat, so a worker keeps the ids of those it has seen.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

KEPT_PIECES = 1_000_000

_SPACE = "\t-\r \x85\xa0  -     　"
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Byte-level BPE writes each byte as a character: printable ones as themselves, the rest from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _Bare(dict):
    """Ids of pieces as they stand."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype) -> None:
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        self.kind = "H" if dtype.itemsize == 2 else "I"

    def encode(self, piece: str) -> bytes:
        return array(self.kind, [t.id for word, _ in self.split(piece) for t in self.merge(word)]).tobytes()

    def merged(self, word: str) -> bytes:
        """Ids of one word of letters, with or without a space before it."""
        word = word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return array(self.kind, [t.id for t in self.merge(word)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT_PIECES:
            self.clear()
        ids = self[piece] = self.encode(piece)
        return ids


class _Spaced(dict):
    """Ids of pieces with one space before them."""

    def __init__(self, bare: _Bare) -> None:
        self.bare = bare

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise ValueError("the space belongs to a longer run of white space")
        if len(self) >= KEPT_PIECES:
            self.clear()
        first, *rest = _PIECES.findall(piece)
        if rest:
            return self[first] + b"".join(map(self.bare.__getitem__, rest))
        if piece.isalpha():
            ids = self.bare.merged(" " + piece)
        elif piece[-1] in ".," and piece[-2:-1].isalpha():
            ids = self[piece[:-1]] + self.bare[piece[-1]]
        else:
            ids = self.bare.encode(" " + piece)
        self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts with a byte-level BPE file, without special tokens."""

    def __init__(self, tokenizer_path: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.bare = _Bare(tokenizer, self.dtype)
        self.spaced = _Spaced(self.bare)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one text; none for a null text."""
        if not text:
            return np.empty(0, self.dtype)
        first, *rest = text.split(" ")
        try:
            ids = b"".join(map(self.spaced.__getitem__, rest))
            start = b"".join(map(self.bare.__getitem__, _PIECES.findall(first)))
        except ValueError:
            start, ids = b"", b"".join(map(self.bare.__getitem__, _PIECES.findall(text)))
        return np.frombuffer(start + ids, self.dtype)


_encoders: dict[str, TextEncoder] = {}


def text_encoder(tokenizer_path: str) -> TextEncoder:
    """The encoder of a file, kept for as long as the worker process lives."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = TextEncoder(tokenizer_path)
    return _encoders[tokenizer_path]
