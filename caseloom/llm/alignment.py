"""Which tokens of two tokenizers stand for the same bytes of a text.

A token covers some bytes, so a tokenization is a sparse matrix of tokens by bytes.  The
product of one such matrix with the transpose of the other links tokens that overlap.  Where
no token reaches over a byte offset, a group of bytes ends; the product of the two matrices of
tokens by groups links all tokens of a group.  Both tokenizers start anew at a single space
before a word, so a text is cut there and each distinct part is aligned once per worker.
"""

from __future__ import annotations

import functools
import hashlib
import re
import secrets
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseloom.llm import textarrays
from caseloom.llm.storage import stage

# Parts start at a space between two characters that aren't white space.
_PART = re.compile(r"(?: \S+|\s+\S*)(?:(?! \S)\s+\S*)*")
# The split pattern of byte-level BPE: contractions, words, numbers, symbols, white space.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_BATCH_SQL = (
    "batch long, pairs array<struct<pair: long, docs: long>>, doc_id array<long>, "
    + "".join(f"{c} array<long>, " for c in _COUNTS)
    + "groups_sha256 array<string>, distinct array<int>, slot binary, times binary"
)


class Incidence(NamedTuple):
    """A sparse matrix of zeros and ones by rows: where each row starts, and the columns of its ones."""

    starts: np.ndarray
    columns: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def multiply(self, other: Incidence) -> tuple[Incidence, np.ndarray]:
        """The product by rows, as the places that aren't zero and their values.

        Each one at (i, k) adds row k of ``other`` to row i; equal columns of a row add up.
        """
        counts = np.diff(other.starts)[self.columns]
        ends = np.cumsum(counts)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(other.starts[self.columns] - ends + counts, counts)
        width = int(other.columns.max(initial=0)) + 1
        cell, values = np.unique(np.repeat(self.rows(), counts) * width + other.columns[source], return_counts=True)
        return Incidence(np.searchsorted(cell, np.arange(len(self.starts)) * width), cell % width), values


class Alignment(NamedTuple):
    """How two ways to cut the same bytes into tokens fit together."""

    overlaps: Incidence  # tokens by tokens that share bytes
    group_a: np.ndarray
    group_b: np.ndarray
    links: Incidence  # tokens by tokens of the same group


def align(starts_a: np.ndarray, starts_b: np.ndarray) -> Alignment:
    """Align tokens given by their byte offsets, with the end of the last one."""
    size = int(starts_a[-1])
    tokens_a = Incidence(starts_a, np.arange(size))
    bytes_b = Incidence(np.arange(size + 1), np.repeat(np.arange(len(starts_b) - 1), np.diff(starts_b)))
    overlaps, _ = tokens_a.multiply(bytes_b)
    # A group starts where a token overlaps with nothing that the token before it overlaps with.
    first, last = overlaps.columns[overlaps.starts[:-1]], overlaps.columns[overlaps.starts[1:] - 1]
    group_a = np.cumsum(np.r_[True, first[1:] > last[:-1]][: len(first)]) - 1
    group_b = np.zeros(len(starts_b) - 1, np.int64)
    group_b[overlaps.columns] = group_a[overlaps.rows()]
    groups = np.arange(group_a.max(initial=-1) + 2)
    of_group = Incidence(np.searchsorted(group_b, groups), np.arange(len(group_b)))
    links, _ = Incidence(np.arange(len(group_a) + 1), group_a).multiply(of_group)
    return Alignment(overlaps, group_a, group_b, links)


class AlignedParts(dict):
    """Numbers of the parts of texts, each aligned once.

    Of every part: whether its tokens spell its bytes (they don't where a tokenizer rewrites
    characters), ``counts`` of tokens, groups and links, its groups as text, and the id pairs linked.
    """

    def __init__(self, byte_level: str, pieces: str, limit: int = 3_000_000) -> None:
        super().__init__()
        self._limit = limit  # characters
        # Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(others)}
        vocabulary = Tokenizer.from_file(byte_level).get_vocab(with_added_tokens=False)
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in vocabulary.items() if all(c in byte for c in t)}
        self._a = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.width = self._b.get_piece_size()
        self._bytes_a = [b""] * (max(ranks.values()) + 1)
        for spelled, i in ranks.items():
            self._bytes_a[i] = spelled
        self._bytes_b = [
            bytes([int(self._b.id_to_piece(i)[1:-1], 16)]) if self._b.is_byte(i)
            else self._b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.width)
        ]
        # Each id as text, followed by a comma or by what ends its side of a group.
        self._text = [f"{i}{end}" for side, end_ in ((self._bytes_a, "|"), (self._bytes_b, ";"))
                      for i in range(len(side)) for end in (",", end_)]
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self._room = self._limit
        self.sound = np.zeros(0, bool)
        self.counts = np.zeros((0, len(_COUNTS)), np.int64)
        self.groups: list[str] = []
        self.pairs = Incidence(np.zeros(1, np.int64), np.zeros(0, np.int64))

    def learn(self, parts: set[str]) -> None:
        """Tokenize and align the parts that are not known yet."""
        if self._room < 0:
            self._reset()
        new = [p for p in parts if p not in self]
        if not new:
            return
        self._room -= sum(map(len, new))
        ids_a = [*map(self._a.encode_ordinary, new)]
        ids_b = self._b.encode([p[1:] for p in new], num_threads=1)  # which puts the space back
        whole = "".join(new).encode()
        sound = [True] * len(new)
        if any(b"".join([spell[i] for x in ids for i in x]) != whole
               for spell, ids in ((self._bytes_a, ids_a), (self._bytes_b, ids_b))):
            sound = [
                b"".join([self._bytes_a[i] for i in a]) == b"".join([self._bytes_b[i] for i in b]) == p.encode()
                for p, a, b in zip(new, ids_a, ids_b)
            ]
            ids_a, ids_b = ([x if ok else [] for x, ok in zip(ids, sound)] for ids in (ids_a, ids_b))
        ends_a, ends_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
        a, b = (np.array([i for x in ids for i in x], np.int64) for ids in (ids_a, ids_b))
        starts_a, starts_b = (
            np.r_[0, np.cumsum(np.array([*map(len, spell)])[ids])] for spell, ids in ((self._bytes_a, a), (self._bytes_b, b))
        )
        _, group_a, group_b, links = align(starts_a, starts_b)

        # Groups as text: the tokens of both sides of a group, then those of the next one.
        groups = np.arange(group_a.max(initial=-1) + 2)
        first_a, first_b = np.searchsorted(group_a, groups), np.searchsorted(group_b, groups)
        code = np.empty(len(a) + len(b), np.int64)
        code[np.arange(len(a)) + first_b[group_a]] = 2 * a + (np.diff(group_a, append=len(groups)) > 0)
        code[np.arange(len(b)) + first_a[group_b + 1]] = 2 * (len(self._bytes_a) + b) + (np.diff(group_b, append=len(groups)) > 0)
        text = [*map(self._text.__getitem__, code.tolist())]
        ends = (ends_a + ends_b).tolist()

        self.update(zip(new, range(len(self), len(self) + len(new))))
        self.groups += ["".join(text[i:j]) for i, j in zip(ends, ends[1:])]
        self.sound = np.r_[self.sound, sound]
        ends_group = np.r_[group_a, len(groups) - 1][ends_a]
        own = [np.diff(x) for x in (ends_a, ends_b, ends_group, links.starts[ends_a])]
        self.counts = np.r_[self.counts, np.stack(own, 1)]
        pairs = a[links.rows()] * self.width + b[links.columns]
        self.pairs = Incidence(
            np.r_[self.pairs.starts, len(self.pairs.columns) + links.starts[ends_a[1:]]], np.r_[self.pairs.columns, pairs]
        )


@functools.lru_cache(maxsize=2)
def aligned_parts(byte_level: str, pieces: str) -> AlignedParts:
    """One table per pair of files and worker process."""
    return AlignedParts(byte_level, pieces)


def _align_batches(byte_level: str, pieces: str):
    """Per batch: how many of its documents link each id pair, and the pairs of every document."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligned_parts(byte_level, pieces)
        for batch in batches:
            _, offsets = textarrays.utf8(batch["text"])
            for start, end in textarrays.row_slices(offsets, 2 << 20):
                texts = [_PART.findall(" " + t) if t else [] for t in batch["text"][start:end].to_pylist()]
                known.learn(set().union(*texts))
                numbers = [[*map(known.__getitem__, parts)] for parts in texts]
                numbers = [own if known.sound[own].all() else [] for own in numbers]
                parts = Incidence(np.cumsum([0, *map(len, numbers)]), np.array([n for own in numbers for n in own], np.int64))
                total = np.r_[np.zeros((1, len(_COUNTS)), np.int64), np.cumsum(known.counts[parts.columns], axis=0)]
                counts = np.diff(total[parts.starts], axis=0)
                groups = ["".join([known.groups[n] for n in own])[:-1] for own in numbers]
                linked, times = parts.multiply(known.pairs)
                pair = np.unique(linked.columns)
                slot = np.searchsorted(pair, linked.columns)
                listed = pa.StructArray.from_arrays([pa.array(pair), pa.array(np.bincount(slot, minlength=len(pair)))], ["pair", "docs"])
                yield pa.record_batch(
                    {
                        "batch": [secrets.randbits(62)],
                        "pairs": pa.ListArray.from_arrays(pa.array([0, len(pair)], pa.int32()), listed),
                        "doc_id": pa.array([batch["doc_id"][start:end].to_pylist()], pa.list_(pa.int64())),
                        **{c: pa.array([counts[:, n]], pa.list_(pa.int64())) for n, c in enumerate(_COUNTS)},
                        "groups_sha256": pa.array(
                            [[hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]], pa.list_(pa.string())
                        ),
                        "distinct": pa.array([np.diff(linked.starts).astype(np.int32)], pa.list_(pa.int32())),
                        "slot": [slot.astype(np.int32).tobytes()],
                        "times": [times.astype(np.int32).tobytes()],
                    }
                )

    return aligned


def _add_up(batch: pa.Table, weights: pa.Table) -> pa.Table:
    """Sum what the corpus says about each pair over the links of every document."""
    weights = weights.sort_by("pair")
    slot, times = (np.frombuffer(batch[x][0].as_py(), np.int32) for x in ("slot", "times"))
    ends = np.cumsum(batch["distinct"][0].values.to_numpy(), dtype=np.int64)
    columns = {c: batch[c][0].values for c in ("doc_id", *_COUNTS)}
    for name, weight in (("n_best", "best"), ("count_sum", "docs")):
        total = np.r_[0, np.cumsum(weights[weight].to_numpy()[slot] * times.astype(np.int64))]
        columns[name] = total[ends] - total[np.r_[0, ends[:-1]]]
    return pa.table(columns | {"groups_sha256": batch["groups_sha256"][0].values})


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of a byte-level BPE file and of a SentencePiece file align in every document.

    Both encode a space and the text, with special strings as plain text.  Byte offsets where
    tokens of both end cut them into groups, and all tokens of a group are linked.  Returns
    doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose id pair is linked in
    as many documents as any pair with that byte-level id), count_sum (those documents summed
    over all links) and groups_sha256.

    A text that is null, empty, or not spelled exactly by both tokenizers has no tokens: zeros
    and ''.  A repeated row counts as another document; other columns are ignored.
    """
    width = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    batches = stage(rows.mapInArrow(_align_batches(byte_level, pieces), _BATCH_SQL), "aligned")
    asked = batches.select("batch", F.inline("pairs"))
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", F.expr(f"pair div {width}"))
    counts = stage(counts, "pair-counts")
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    weights = counts.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best"))
    answers = asked.select("batch", "pair").join(weights, "pair")
    result = "doc_id long, " + "".join(f"{c} long, " for c in (*_COUNTS, "n_best", "count_sum")) + "groups_sha256 string"
    aligned = batches.drop("pairs").withColumnRenamed("batch", "of")
    return aligned.groupBy("of").cogroup(answers.groupBy("batch")).applyInArrow(_add_up, result)
