"""Splitting text into the pieces that a byte-level BPE tokenizer encodes one by one."""

from __future__ import annotations

import functools
import itertools
import re

import regex
from tokenizers import Tokenizer

# The split pattern of byte-level BPE: contractions, words, numbers, symbols, white space.
_PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


# The same for texts of ASCII characters alone, with the faster standard module.
_ASCII_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)


def _pieces(text: str) -> list[str]:
    return (_ASCII_PIECE if text.isascii() else _PIECE).findall(text)


class PieceEncoder(dict):
    """The token ids of each piece, as little-endian 32-bit integers; a piece is encoded once.

    ``split`` cuts a text so that encoding its pieces one by one gives the ids of the text.
    Special strings in a text are pieces of their own, as the tokenizer has it by default.
    """

    def __init__(self, path: str, limit: int = 500_000) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._limit = limit
        special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        special.sort(key=len, reverse=True)
        self._special = regex.compile(f"({'|'.join(map(regex.escape, special))})") if special else None

    def split(self, text: str) -> list[str]:
        if self._special is None or not self._special.search(text):
            return _pieces(text)
        parts = self._special.split(text)
        return list(
            itertools.chain.from_iterable([p] if i % 2 else _pieces(p) for i, p in enumerate(parts))
        )

    def __missing__(self, piece: str) -> bytes:
        ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        coded = b"".join(i.to_bytes(4, "little") for i in ids)
        if len(self) >= self._limit:
            self.clear()
        self[piece] = coded
        return coded


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per tokenizer file and worker process, so that tasks share what it learned."""
    return PieceEncoder(path)
