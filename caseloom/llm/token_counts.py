"""Token counts of documents without encoding any document.

Most pieces that a tokenizer sees occur again and again.  Each batch of documents lists its
distinct pieces and how often every document holds them; the pieces are gathered by hash
range, encoded once each, and their token counts are joined back to the frequencies.
"""

from __future__ import annotations

import secrets
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm import textarrays
from caseloom.llm.pretokens import PieceEncoder
from caseloom.llm.storage import in_chunks, stage

_BATCH = pa.schema(
    [
        ("batch", pa.int64()),
        ("pieces", pa.list_(pa.struct([("text", pa.string()), ("lengths", pa.binary())]))),
        ("doc_id", pa.list_(pa.int64())),
        ("n_bytes", pa.list_(pa.int64())),
        ("n_distinct", pa.list_(pa.int32())),
        ("piece", pa.binary()),
        ("times", pa.binary()),
    ]
)
_BATCH_SQL = (
    "batch long, pieces array<struct<text: string, lengths: binary>>, doc_id array<long>, n_bytes array<long>, "
    "n_distinct array<int>, piece binary, times binary"
)


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their bytes grouped by rank, which compresses small ones well."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _profile(tokenizer: str, ranges: int):
    """List the distinct pieces of each batch by hash range, and each document's frequencies.

    The pieces of a range are one text and the length of each; they are numbered through.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer)
        for batch in batches:
            _, offsets = textarrays.utf8(batch["text"])
            for a, b in textarrays.row_slices(offsets, 8 << 20):
                number: dict[str, int] = {}
                pieces, times, distinct = [], [], []
                for text in batch["text"][a:b].to_pylist():
                    own = [number.setdefault(p, len(number)) for p in encoder.split(text or "")]
                    own, n = np.unique(np.array(own, np.int32), return_counts=True)
                    pieces.append(own)
                    times.append(n.astype(np.int32))
                    distinct.append(len(own))
                place = np.array([zlib.crc32(p.encode()) % ranges for p in number], np.int64)
                order = np.argsort(place, kind="stable")
                renumbered = np.empty(len(order), np.int32)
                renumbered[order] = np.arange(len(order))
                listed = list(number)
                by_range = [
                    [listed[i] for i in own] for own in np.split(order, np.searchsorted(place[order], range(1, ranges)))
                ]
                piece = renumbered[np.concatenate(pieces)]
                order = np.lexsort((piece, np.repeat(np.arange(b - a), distinct)))
                yield pa.RecordBatch.from_pydict(
                    {
                        "batch": [secrets.randbits(63)],
                        "pieces": [
                            [{"text": "".join(x), "lengths": np.array([*map(len, x)], np.int32).tobytes()} for x in by_range]
                        ],
                        "doc_id": [batch["doc_id"][a:b].to_pylist()],
                        "n_bytes": [np.diff(offsets[a : b + 1])],
                        "n_distinct": [distinct],
                        "piece": [_pack(np.diff(piece[order], prepend=0))],
                        "times": [_pack(np.concatenate(times)[order])],
                    },
                    schema=_BATCH,
                )

    return profile


def _encode(tokenizer: str):
    """Token counts of the pieces in one hash range, each encoded once, for every batch."""

    def encode(table: pa.Table) -> pa.Table:
        encoder = PieceEncoder(tokenizer, limit=1 << 62)
        counts = []
        for text, lengths in zip(table["text"].to_pylist(), table["lengths"].to_pylist()):
            ends = np.cumsum(np.frombuffer(lengths, np.int32)).tolist()
            sizes = [len(encoder[text[a:b]]) // 4 for a, b in zip([0, *ends], ends)]
            counts.append(np.array(sizes, np.int32).tobytes())
        return pa.table({"batch": table["batch"], "range": table["range"], "n": pa.array(counts, pa.binary())})

    return encode


def _add_up(batch: pa.Table, answers: pa.Table) -> pa.Table:
    size = np.frombuffer(b"".join(answers.sort_by("range")["n"].to_pylist()), np.int32).astype(np.int64)
    row = {name: batch[name][0].values for name in ("doc_id", "n_bytes", "n_distinct")}
    piece = np.cumsum(_unpack(batch["piece"][0].as_py()), dtype=np.int64)
    spent = size[piece] * _unpack(batch["times"][0].as_py())
    ends = np.cumsum(row["n_distinct"].to_numpy(), dtype=np.int64)
    total = np.r_[0, np.cumsum(spent)]
    return pa.table(
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_tokens": total[ends] - total[np.r_[0, ends[:-1]]],
        }
    )


def count_tokens(docs: DataFrame, tokenizer: str, ranges: int | None = None) -> DataFrame:
    """Bytes and tokens of every document under a byte-level BPE tokenizer file.

    Counts are those of encoding the whole text without added tokens.  A null text counts as
    empty and has none; repeated rows are counted each; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    ranges = ranges or in_chunks(docs)[1]
    batches = stage(docs.mapInArrow(_profile(tokenizer, ranges), _BATCH_SQL), "pieces")
    asked = batches.select("batch", F.posexplode("pieces").alias("range", "piece")).where("piece.text <> ''")
    answers = (
        asked.select("batch", "range", "piece.*")
        .groupBy("range")
        .applyInArrow(_encode(tokenizer), "batch long, range int, n binary")
    )
    return (
        batches.drop("pieces")
        .groupBy("batch")
        .cogroup(answers.groupBy("batch"))
        .applyInArrow(_add_up, "doc_id long, n_bytes long, n_tokens long")
    )
