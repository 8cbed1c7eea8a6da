"""Language identification by hyperdimensional letter profiles.

Every letter has a random vector of signs.  Three letters in a row are bound into one vector
by shifting each letter's vector by its place and multiplying them; a text is the bundle
(sum) of its letter runs, and a language the bundle of its texts.  A text has the language
whose bundle is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm import textarrays

_SLOTS = 64


def _letter_slots() -> np.ndarray:
    """A slot for every code point: 0 for what is no letter, 1 to 26 for a-z, others above."""
    slots = np.zeros(0x110000, np.uint8)
    for code in range(0x30000):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            slots[code] = low - 96 if low < 128 else 27 + low * 2654435761 % 2**32 % (_SLOTS - 27)
    return slots


class LetterProfiles:
    """Turns texts into unit vectors of ``width`` numbers."""

    def __init__(self, width: int = 1024, seed: int = 7) -> None:
        signs = np.random.default_rng(seed).integers(0, 2, (_SLOTS, width)) * 2 - 1
        self._places = [np.roll(signs, shift, axis=1).astype(np.float32) for shift in (2, 1, 0)]
        self._slots = _letter_slots()

    def __call__(self, texts: pa.Array, rows: int = 512) -> np.ndarray:
        """One vector per text; zeros for a text without letters."""
        data, offsets = textarrays.utf8(texts)
        parts = [self._profile(data, offsets[a : b + 1]) for a, b in textarrays.row_slices(offsets, 2 << 20, rows)]
        return np.concatenate(parts) if parts else np.zeros((0, self._places[0].shape[1]), np.float32)

    def _profile(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        n = len(offsets) - 1
        row = np.repeat(np.arange(n), np.diff(offsets))[(data & 0xC0) != 0x80]
        slots = self._slots[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
        keep = np.ones(len(slots), bool)  # what is between words counts once
        keep[1:] = (slots[1:] > 0) | (slots[:-1] > 0) | (row[1:] != row[:-1])
        slots, row = slots[keep].astype(np.int64), row[keep]
        run = (slots[:-2] * _SLOTS + slots[1:-1]) * _SLOTS + slots[2:]
        whole = (row[:-2] == row[2:]) & (slots[1:-1] > 0)
        short = np.setdiff1d(row[slots > 0], row[:-2][whole])  # too few letters for a run
        lone = np.isin(row, short) & (slots > 0)
        run, row = np.r_[run[whole], slots[lone] * _SLOTS], np.r_[row[:-2][whole], row[lone]]
        cell, times = np.unique(row * _SLOTS**3 + run, return_counts=True)
        runs, column = np.unique(cell % _SLOTS**3, return_inverse=True)
        counts = np.zeros((n, len(runs)), np.float32)
        counts[cell // _SLOTS**3, column] = np.sqrt(times)  # a line repeated often counts less
        a, b, c = (place[x] for place, x in zip(self._places, (runs // _SLOTS**2, runs // _SLOTS % _SLOTS, runs % _SLOTS)))
        vectors = counts @ (a * b * c)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_languages(docs: DataFrame, most: int = 20_000, width: int = 1024) -> tuple[list[str], np.ndarray]:
    """Languages and their unit vectors, from ``text`` and ``lang`` of at most about ``most`` rows.

    The rows are chosen by a hash of their text.  Rows without text or language teach nothing.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    count = known.count()
    if count > most:  # hashes spread evenly over all 64-bit integers
        known = known.where(F.xxhash64("text") < int(most / count * 2.0**64) - 2**63)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = LetterProfiles(width)
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            vectors = np.round(profiles(batch["text"]) * 2.0**32).astype(np.int64)  # exact in any order
            for lang in sorted(set(langs)):
                total = vectors[langs == lang].sum(0)
                yield pa.record_batch(
                    [pa.array([lang] * width, pa.string()), pa.array(np.arange(width)), pa.array(total)], ["lang", "slot", "total"]
                )

    parts = known.mapInArrow(bundle, "lang string, slot long, total long")
    sums = parts.groupBy("lang", "slot").agg(F.sum(F.col("total").cast("double")).alias("total")).collect()
    totals: dict[str, np.ndarray] = {}
    for row in sums:
        totals.setdefault(row.lang, np.zeros(width))[row.slot] = row.total
    names = sorted(x for x in totals if np.linalg.norm(totals[x]) > 0)
    matrix = np.array([totals[x] / np.linalg.norm(totals[x]) for x in names]).reshape(len(names), width)
    return names, matrix.astype(np.float32)


def identify_languages(docs: DataFrame, learn_from: Column, most: int = 20_000, width: int = 1024) -> DataFrame:
    """The columns of ``docs`` with ``lang_pred`` and ``lang_score``, its cosine from 0 to 1.

    Languages are learned from the rows where ``learn_from`` holds; a prediction uses the text
    alone.  A text that is null or has no letter is ``und`` with score 0, as is every text if
    there is nothing to learn from.
    """
    names, prototypes = learn_languages(docs.where(learn_from), most, width)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = LetterProfiles(width)
        for batch in batches:
            vectors = profiles(batch["text"])
            cosines = vectors @ prototypes.T if names else np.zeros((len(vectors), 1))
            best = cosines.argmax(1)
            known = vectors.any(axis=1) & bool(names)
            score = np.where(known, np.clip(cosines.max(1), 0, 1), 0).astype(np.float64)
            lang = [names[b] if k else "und" for b, k in zip(best, known)]
            columns = [*batch.columns, pa.array(lang, pa.string()), pa.array(score)]
            yield pa.record_batch(columns, [*batch.schema.names, "lang_pred", "lang_score"])

    docs = docs.drop("lang_pred", "lang_score")
    schema = docs.limit(0).withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    return docs.mapInArrow(predict, schema)
