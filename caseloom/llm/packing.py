"""Packing tokenized documents into sequences of fixed capacity.

Shortest-pack-first over the histogram of lengths: only the counts per length reach the
driver, where packing patterns are worked out, longest lengths first.  Pieces then find
their place by their rank among pieces of equal length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseloom.llm.pretokens import piece_encoder
from caseloom.llm.storage import stage

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenize documents, add ``end_id`` to each, and cut them at multiples of ``capacity``.

    One row per piece: its document, place, length, the CRC-32 of its ids (little-endian,
    32 bits) and, with ``with_ids``, the ids themselves.  A null text is empty: its end alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows: dict[str, list] = {x.split()[0]: [] for x in schema.split(", ")}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = b"".join(map(encoder.__getitem__, encoder.split(text or ""))) + end
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start : start + 4 * capacity]
                    rows["doc_id"].append(doc_id)
                    rows["start"].append(start // 4)
                    rows["length"].append(len(piece) // 4)
                    rows["ids_crc32"].append(zlib.crc32(piece))
                    rows["doc_tokens"].append(len(ids) // 4)
                    if with_ids:
                        rows["ids"].append(piece)
            types = {name: pa.binary() if name == "ids" else pa.int64() for name in rows}
            yield pa.record_batch([pa.array(v, types[k]) for k, v in rows.items()], names=list(rows))

    schema = _PIECES + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences to fill with which lengths: ``(count, lengths)``.

    Lengths are placed longest first, each into the emptiest open pattern if it fits there;
    otherwise new sequences are opened.  Equal sequences are handled as one, so the work
    depends on the number of lengths, not of pieces.
    """
    open_: list[tuple[int, int, int, tuple[int, ...]]] = []  # (-free, number, count, lengths)
    number = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if open_ and -open_[0][0] >= length:
                free, _, count, lengths = heapq.heappop(open_)
                fits = min(-free // length, left // count) or 1
                used = min(count, left)
                if used < count:
                    heapq.heappush(open_, (free, number, count - used, lengths))
                    number += 1
            else:
                free, lengths = -capacity, ()
                fits = min(capacity // length, left)
                used = left // fits
            left -= used * fits
            heapq.heappush(open_, (free + length * fits, number, used, lengths + (length,) * fits))
            number += 1
    return [(count, lengths) for _, _, count, lengths in open_]


def pack(pieces: DataFrame, capacity: int, rows_per_part: int = 50_000) -> DataFrame:
    """Give every piece a sequence and an offset in it.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``capacity``); its other columns
    stay.  Sequences are numbered from 0 and filled without gaps from offset 0.
    """
    spark = pieces.sparkSession
    parts = max(1, -(-pieces.count() // rows_per_part))
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    counts = stage(pieces.groupBy("length", "_part").agg(F.count("*").alias("_n")), "lengths")
    histogram = Counter({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("_n")).collect()})

    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken: Counter[int] = Counter()
    sequence = 0
    for count, lengths in packing_patterns(histogram, capacity):
        offset = 0
        for length in lengths:
            slots.setdefault(length, []).append((taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    table = spark.sparkContext.broadcast({k: np.array(v, np.int64).T for k, v in slots.items()})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), np.int64)
        for value, at in length.groupby(length).indices.items():
            first, start, offset = table.value[value]
            own = rank.to_numpy()[at]
            slot = np.searchsorted(first, own, "right") - 1
            out[:, at] = start[slot] + own - first[slot], offset[slot]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "start")
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(base, ["length", "_part"])
    placed = ranked.withColumn("_at", place("length", F.col("_rank") + F.col("_before")))
    keep = [c for c in pieces.columns if c != "_part"]
    return placed.select(*keep, "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack whole documents; see ``cut_documents`` and ``pack``."""
    return pack(stage(cut_documents(docs, tokenizer, capacity, with_ids=with_ids), "token-pieces"), capacity)
