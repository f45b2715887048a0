"""Token ids of whole texts, with each distinct word encoded once per task.

A byte-level or word-level BPE never joins what stands on the two sides of a
single space between visible characters, or of the edge between a letter and
a punctuation mark, so a text can be cut there and the ids of its pieces put
in a row. Words repeat, so nearly every piece is found in a table instead of
being encoded again.
"""

from __future__ import annotations

import os
import re
import string

import numpy as np

#: Single spaces between two visible characters.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
#: Edges inside a piece: a letter before a mark, a lone line end before a letter.
INNER_EDGE = re.compile(r"(?<=[A-Za-z])(?=[.,;:!?\n])|(?<=\S\n)(?=[A-Za-z])")

#: Every ASCII letter beside letters of either case.
LETTERS = string.ascii_letters + "aBcDEfGH" + string.ascii_letters[::-1]

#: Longest piece and most pieces that a table holds. What comes later is
#: encoded anew each time, which changes the time and not the ids.
LONGEST_KEPT, MOST_KEPT = 48, 500_000


class _Unclean(Exception):
    """A piece with white space at an edge: the text needs a careful cut."""


class _Pieces(dict):
    """Piece of text -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer, before: str, inner: _Pieces | None) -> None:
        super().__init__()
        self.tokenizer, self.before = tokenizer, before
        self.inner = self if inner is None else inner
        self.packed = [i.to_bytes(4, "little")
                       for i in range(max(tokenizer.get_vocab().values()) + 1)]
        self.model, self.prefix, self.lower = tokenizer.model, None, False
        self._learn_letters()

    def _learn_letters(self) -> None:
        """Find out what the file makes of a word of ASCII letters before its model
        sees it: if only a prefix and lower case, such words go straight to the model."""
        normalizer, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        added = self.tokenizer.get_added_tokens_decoder().values()
        if cut is None or any(token.content.strip().isalpha() for token in added):
            return
        text = self.before + LETTERS
        pieces = cut.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)
        for word in (LETTERS, LETTERS.lower()):
            if len(pieces) == 1 and pieces[0][0].endswith(word):
                self.prefix, self.lower = pieces[0][0].removesuffix(word), word != LETTERS

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _Unclean
        ids = self.find(piece)
        if len(piece) <= LONGEST_KEPT and len(self) < MOST_KEPT:
            self[piece] = ids
        return ids

    def find(self, piece: str) -> bytes:
        """Ids of any piece, also one with white space at an edge."""
        if piece.isalpha():
            return self.whole(piece)
        head, *rest = INNER_EDGE.split(piece)
        return self.whole(head) + b"".join(map(self.inner.whole, rest))

    def whole(self, piece: str) -> bytes:
        """Ids of a piece without inner edges."""
        ids = self.get(piece)
        if ids is None:
            if self.prefix is not None and piece.isascii() and piece.isalpha():
                found = [token.id for token in self.model.tokenize(
                    self.prefix + (piece.lower() if self.lower else piece))]
            else:
                found = self.tokenizer.encode(self.before + piece,
                                              add_special_tokens=False).ids
            ids = b"".join([self.packed[i] for i in found])
            if len(piece) <= LONGEST_KEPT and len(self) < MOST_KEPT \
                    and not piece[:1].isspace():
                self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    The file's pre-tokenizer must cut at single spaces and between letters
    and marks (byte-level BPE, or BPE over words). Strings of special tokens
    in a text are ordinary text.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self.first = _Pieces(tokenizer, "", None)
        self.later = _Pieces(tokenizer, " ", self.first)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        head, *rest = text.split(" ")
        try:
            return self.first[head] + b"".join(
                map(self.later.__getitem__, rest))
        except _Unclean:
            head, *rest = WORD_GAP.split(text)
            return self.first.find(head) + b"".join(
                map(self.later.find, rest))


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker process's encoder for ``path``, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
