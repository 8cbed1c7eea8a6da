"""Encoding with a SentencePiece BPE model by vectorised merge rounds, and decoding.

All new words of a batch are encoded together.  Their symbols lie in one flat array; each
round finds the best pair of every word, merges its leftmost occurrence in all words at once
and closes the gaps, until no word has a pair left.  Words are encoded once per worker.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from caseloom.llm import textarrays

SPACE = "▁"
_NONE = np.iinfo(np.int32).max
#: A merge and what follows from it at once stay within a piece; this many symbols lie beyond the reach of two.
_GAP = 128


class PieceModel:
    """The vocabulary of a model file with identity normalization, a leading space and byte fallback."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.end_id = model.eos_id()
        self._size = len(ids)
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self._pieces = {model.id_to_piece(i): i for i in ids if i not in special}
        self._byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        if len(self._byte) != 256 or model.normalize(" a  ﬁ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ{SPACE}":
            raise ValueError(f"{path} normalizes texts or has no pieces for bytes")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self._pieces) or max(map(len, self._pieces)) > _GAP // 4:
            raise ValueError(f"{path} has pieces that reach over the start of a word, or very long ones")

        # Characters without a piece are symbols above the vocabulary and merge with nothing.
        self._letter = np.arange(0x110000, dtype=np.int64) + self._size
        for piece, i in self._pieces.items():
            if len(piece) == 1:
                self._letter[ord(piece)] = i
        scores = {i: model.get_score(i) for i in self._pieces.values()}
        place = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self._rank = np.full(self._size, _NONE, np.int64)
        self._rank[list(scores)] = [place[s] for s in scores.values()]
        keys, merged = [], []
        for piece, i in self._pieces.items():
            for cut in range(1, len(piece)):
                left, right = self._pieces.get(piece[:cut]), self._pieces.get(piece[cut:])
                if left is not None and right is not None:
                    keys.append(left * self._size + right)
                    merged.append(i)
        order = np.argsort(keys)
        self._keys, self._merged = np.array(keys)[order], np.array(merged)[order]
        # A rank is steady if merging to it never opens a pair that would come before the next one of that rank.
        self._steady = np.ones(len(place) + 1, bool)
        for part in (self._keys // self._size, self._keys % self._size):
            early = self._rank[self._merged] <= self._rank[part]
            self._steady[self._rank[part[early]]] = False

        # Long runs of spaces come out as the longest piece of spaces over and over, so they are cut there.
        longest = max((len(p) for p in self._pieces if not p.strip(SPACE)), default=1)
        whole = self.encode_words([SPACE * longest * 8])[0] == [self._pieces.get(SPACE * longest)] * 8
        block = f"{SPACE}{{{longest}}}(?={SPACE})|" if whole else ""
        self._words = re.compile(f"{block}{SPACE}+[^{SPACE}]*|[^{SPACE}]+")

    def split(self, text: str) -> list[str]:
        """The words of a text, each encoded on its own: spaces and what follows them."""
        return self._words.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges into, or -1."""
        key = np.where((left < self._size) & (right < self._size), left * self._size + right, -1)
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._merged[at], -1)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        lengths = np.array([*map(len, words)], np.int64)
        symbol = self._letter[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), lengths)
        pair = np.full(len(symbol), -1)
        inner = np.flatnonzero(word[:-1] == word[1:])
        pair[inner] = self._look_up(symbol[inner], symbol[inner + 1])
        done = []
        while len(symbol):
            rank = np.where(pair >= 0, self._rank[pair], _NONE)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            count = np.diff(first, append=len(word))
            best = np.repeat(np.minimum.reduceat(rank, first), count)
            if (over := best == _NONE).any():  # these words have no pair left
                done.append((word[over], symbol[over]))
                symbol, word, pair, rank, best = (x[~over] for x in (symbol, word, pair, rank, best))
            at = np.flatnonzero(rank == best)
            if not len(at):
                continue
            # Of each word the leftmost occurrence merges, and with it those that it can't affect.
            step = np.diff(at, prepend=-_GAP)
            step[1:][word[at[1:]] != word[at[:-1]]] = _GAP
            run = np.maximum.accumulate(np.where(step > 1, np.arange(len(at)), 0))
            alternate = (np.arange(len(at)) - run) % 2 == 0
            at = at[np.where(self._steady[rank[at]], alternate, step >= _GAP)]
            symbol[at] = pair[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            changed = np.cumsum(keep)[at] - 1
            symbol, word, pair = symbol[keep], word[keep], pair[keep]
            changed = np.unique(np.r_[changed, changed[changed > 0] - 1])
            last = np.r_[word[1:] != word[:-1], True][changed]
            pair[changed[last]] = -1
            inner = changed[~last]
            pair[inner] = np.where(word[inner] == word[inner + 1], self._look_up(symbol[inner], symbol[inner + 1]), -1)
        if not done:
            return [[] for _ in words]
        word, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        ends = np.searchsorted(word[order], np.arange(1, len(words)))
        return [self._with_bytes(x.tolist()) for x in np.split(symbol[order], ends)]

    def _with_bytes(self, symbols: list[int]) -> list[int]:
        """Symbols with each unknown character as the ids of its bytes."""
        if all(s < self._size for s in symbols):
            return symbols
        spelled = [[s] if s < self._size else [self._byte[b] for b in chr(s - self._size).encode()] for s in symbols]
        return [i for part in spelled for i in part]

    @functools.cached_property
    def _bytes(self) -> dict[int, bytes]:
        found = {i: p.replace(SPACE, " ").encode() for p, i in self._pieces.items()}
        return found | {i: bytes([b]) for b, i in self._byte.items()}

    def spell(self, ids: list[int]) -> str:
        """The text of ids that are not the first of a document; control ids have none."""
        return b"".join(self._bytes.get(i, b"") for i in ids).decode(errors="replace")

    def decode(self, ids: list[int]) -> str:
        """The text that encoding turned into ``ids``, without the space put before it."""
        return self.spell(ids).removeprefix(" ")


class WordCache(dict):
    """Per word: its ids as decimal text, their number and the text they decode to."""

    def __init__(self, model: PieceModel, limit: int = 6_000_000) -> None:
        super().__init__()
        self.model = model
        self._limit = self._room = limit  # characters

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet."""
        if self._room < 0:
            self.clear()
            self._room = self._limit
        new = [w for w in words if w not in self]
        self._room -= sum(map(len, new))
        for word, ids in zip(new, self.model.encode_words(new)):
            self[word] = " ".join(map(str, ids)), len(ids), self.model.spell(ids)


@functools.lru_cache(maxsize=2)
def word_cache(path: str) -> WordCache:
    """One cache per model file and worker process."""
    return WordCache(PieceModel(path))


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """Digests of every document's ids under a model file, and of the text they decode to.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by a space, the end id last) and
    decoded_sha256.  A null text counts as empty and has the end id alone; repeated rows are
    encoded each; other columns are ignored; an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(model)
        end = str(cache.model.end_id)
        for batch in batches:
            _, offsets = textarrays.utf8(batch["text"])
            for a, b in textarrays.row_slices(offsets, 4 << 20):
                texts = [cache.model.split(t or "") for t in batch["text"][a:b].to_pylist()]
                cache.learn(set().union(*texts))
                counts, ids, decoded = [], [], []
                for words in texts:
                    found = [cache[w] for w in words]
                    counts.append(sum(n for _, n, _ in found) + 1)
                    ids.append(hashlib.sha256(" ".join([x for x, _, _ in found] + [end]).encode()).hexdigest())
                    text = "".join([x for _, _, x in found]).removeprefix(" ")
                    decoded.append(hashlib.sha256(text.encode()).hexdigest())
                yield pa.record_batch(
                    [batch["doc_id"][a:b], pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, schema)
