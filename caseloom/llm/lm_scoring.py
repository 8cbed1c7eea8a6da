"""Log-probability of documents under a byte-level PPM model and a word unigram model.

Two models are learned from the training documents: word counts, and the context trie of
prediction by partial matching.  Both grow with the corpus, so they stay distributed: each
chunk of documents asks for the words and byte runs it holds, these are counted by hash
range, and the answers return to the chunk.

A byte run is coded in its longest known context, which may be a shorter one.  So distinct
runs are dealt by the last bytes of their context, which brings together all that longer
contexts need.  Only the counts of shorter runs are broadcast; the alphabet bounds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm import ppm, textarrays
from caseloom.llm.storage import in_chunks, stage

_END_WORD = np.uint64(0)
_END_BYTE = 10
#: Larger chunks repeat fewer words and runs that others ask for too, but take more memory.
_CHUNK_BYTES = 16 << 20
_SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def _document_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end mark after each row, and the row of each."""
    hashes, bounds = textarrays.words(data, offsets)
    rows = np.arange(len(offsets) - 1)
    return np.r_[hashes, np.full(len(rows), _END_WORD)], np.r_[np.repeat(rows, np.diff(bounds)), rows]


def _document_runs(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte runs of the lower-cased words, one space between words and an end byte last.

    Rows are set apart by ``order`` end bytes, so no context reaches into another row.
    """
    rows = np.arange(len(offsets) - 1)
    text, row = textarrays.single_spaced(data, offsets)
    at = np.arange(len(text)) + order * (row + 1)
    joined = np.full(len(text) + order * (len(rows) + 1), _END_BYTE, np.uint8)
    joined[at] = text
    ends = np.searchsorted(row, rows, "right") + order * (rows + 1)
    runs = ppm.grams(joined, order) if len(rows) else np.zeros(0, np.uint64)
    ends = ends[ends - order < len(runs)]
    return np.r_[runs[at - order], runs[ends - order]], np.r_[row, rows]


def _count_chunk(order: int, ranges: int):
    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        data, offsets = textarrays.utf8(table["text"].combine_chunks())
        learn = table["learn"].to_numpy().astype(bool)
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {"word": [], "run": []}
        for a, b in textarrays.row_slices(offsets):
            part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            keys, row = _document_words(part, bounds)
            found["word"].append(textarrays.total_by_key(keys, learn[a:b][row].astype(np.int64)))
            keys, row = _document_runs(part, bounds, order)
            taught = learn[a:b][row]
            asked = np.unique(keys[~taught])
            found["run"] += [np.unique(keys[taught], return_counts=True), (asked, np.zeros(len(asked), np.int64))]
        out: dict[str, list] = {"kind": [], "range": [], "chunk": [], "keys": [], "counts": []}
        for kind, parts in found.items():
            keys, counts = textarrays.total_by_key(*(np.concatenate(x) for x in zip(*parts)))
            place = textarrays.hash_range(textarrays.mix(keys) if kind == "run" else keys, ranges)
            by_range = np.argsort(place, kind="stable")
            cuts = np.flatnonzero(np.diff(place[by_range])) + 1
            for own in np.split(by_range, cuts) if len(keys) else []:
                for name, value in (
                    ("kind", kind), ("range", int(place[own[0]])), ("chunk", key[0].as_py()),
                    ("keys", keys[own].tobytes()), ("counts", counts[own].astype(np.int64).tobytes()),
                ):
                    out[name].append(value)
        return pa.table(out, schema=_COUNTED)

    return count


_COUNTED = pa.schema(
    [("kind", pa.string()), ("range", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]
)


def _merge(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    asked = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
    counts = [np.frombuffer(x, np.int64) for x in table["counts"].to_pylist()]
    return asked, *textarrays.total_by_key(np.concatenate(asked), np.concatenate(counts))


def _answer_words(table: pa.Table) -> pa.Table:
    """Corpus counts of the words that each chunk asked for, in the order it asked."""
    asked, keys, counts = _merge(table)
    known, total = int((counts > 0).sum()), int(counts.sum())
    n = len(asked)
    return pa.table(
        {
            "chunk": table["chunk"],
            "keys": table["keys"],
            "counts": pa.array([counts[np.searchsorted(keys, x)].tobytes() for x in asked], pa.binary()),
            "distinct": pa.array([known] + [0] * (n - 1), pa.int64()),
            "total": pa.array([total] + [0] * (n - 1), pa.int64()),
        }
    )


def _sum_runs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    _, keys, counts = _merge(table)
    return pa.table({"range": np.full(len(keys), key[0].as_py(), np.int32), "run": keys.view(np.int64), "seen": counts})


def _answer_runs(asked: pa.Table, coded: pa.Table) -> pa.Table:
    """log10 probabilities of the runs that each chunk asked for, in the order it asked."""
    runs, length = coded["run"].to_numpy().view(np.uint64), coded["length"].to_numpy()
    order = np.argsort(runs)
    runs, length = runs[order], length[order]
    found = [length[np.searchsorted(runs, np.frombuffer(x, np.uint64))].tobytes() for x in asked["keys"].to_pylist()]
    return pa.table(
        {"chunk": asked["chunk"], "kind": asked["kind"], "keys": asked["keys"], "found": pa.array(found, pa.binary())}
    )


def code_runs(runs: DataFrame, order: int, groups: int) -> DataFrame:
    """Add ``length``, the log10 probability of each distinct run, to range, run and seen."""
    short = F.col("run").bitwiseAND(F.lit((1 << 8 * (ppm.SHORT + 1)) - 1))
    table = runs.where("seen > 0").groupBy(short.alias("run")).agg(F.sum("seen").alias("seen")).toArrow()
    shorter = runs.sparkSession.sparkContext.broadcast(
        (table["run"].to_numpy().view(np.uint64), table["seen"].to_numpy())
    )

    def code(part: pa.Table) -> pa.Table:
        keys, seen = part["run"].to_numpy().view(np.uint64), part["seen"].to_numpy()
        trie = ppm.ContextTrie(keys[seen > 0], seen[seen > 0], order, shorter.value)
        return pa.table({"range": part["range"], "run": part["run"], "length": trie.log10(keys)})

    context = F.shiftrightunsigned("run", 8).bitwiseAND(F.lit((1 << 8 * (ppm.SHORT + 1)) - 1))
    dealt = runs.withColumn("group", F.pmod(F.xxhash64(context), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(code, "range int, run long, length double")


def score_documents(docs: DataFrame, held_out: Column, order: int = 5) -> DataFrame:
    """Score every document by models learned from those that are not ``held_out``.

    A document is its lower-cased (A-Z) words, split at white space, and an end mark.
    ``score`` is the PPM model's log10 probability of the words with one space between
    them and the end; ``base_score`` that of the smoothed unigram model.  ``n_known``
    counts tokens that training documents hold.  A null text counts as empty, and an empty
    text is its end mark alone; repeated rows are scored each; other columns are ignored.

    ``order`` is the longest context in bytes (5 at most).
    """
    rows = docs.select("doc_id", "text", (~held_out).alias("learn"))
    chunked, ranges = in_chunks(rows, _CHUNK_BYTES)
    counted = stage(
        chunked.groupBy("chunk").applyInArrow(
            _count_chunk(order, ranges), "kind string, range int, chunk int, keys binary, counts binary"
        ),
        "counts",
    )
    answers = stage(
        counted.where("kind = 'word'").groupBy("range").applyInArrow(
            _answer_words, "chunk int, keys binary, counts binary, distinct long, total long"
        ),
        "answers",
    )
    distinct, total = (x or 0 for x in answers.agg(F.sum("distinct"), F.sum("total")).first())
    asked = counted.where("kind = 'run'")
    runs = stage(asked.groupBy("range").applyInArrow(_sum_runs, "range int, run long, seen long"), "runs")
    lengths = (
        asked.select("range", "chunk", "kind", "keys").groupBy("range")
        .cogroup(code_runs(runs, order, ranges).groupBy("range"))
        .applyInArrow(_answer_runs, "chunk int, kind string, keys binary, found binary")
    )
    known = answers.select("chunk", F.lit("word").alias("kind"), "keys", F.col("counts").alias("found")).union(lengths)

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(_score_chunk(table, known, order, distinct, total)))

    return chunked.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(score, _SCORES)


def _known(table: pa.Table, kind: str, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Keys of one kind in order, and what was found for each."""
    own = table.filter(pc.equal(table["kind"], kind))
    keys = np.concatenate([np.frombuffer(x, np.uint64) for x in own["keys"].to_pylist()])
    found = np.concatenate([np.frombuffer(x, dtype) for x in own["found"].to_pylist()])
    order = np.argsort(keys)
    return keys[order], found[order]


def _score_chunk(
    table: pa.Table, known: pa.Table, order: int, distinct: int, total: int
) -> Iterator[pa.RecordBatch]:
    words, counts = _known(known, "word", np.int64)
    known_runs, lengths = _known(known, "run", np.float64)
    logs = np.log10((counts + 0.5) / (total + 0.5 * (distinct + 1)))
    data, offsets = textarrays.utf8(table["text"].combine_chunks())
    learn, ids = table["learn"].combine_chunks(), table["doc_id"].combine_chunks()
    for a, b in textarrays.row_slices(offsets):
        part, bounds, n = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], b - a
        keys, row = _document_words(part, bounds)
        at = np.searchsorted(words, keys)
        runs, of = _document_runs(part, bounds, order)
        # Sorting runs with their row in the low bits groups equal runs, so each is looked up once.
        runs, times = np.unique(runs << np.uint64(16) | of.astype(np.uint64), return_counts=True)
        run = runs >> np.uint64(16)
        first = np.r_[True, run[1:] != run[:-1]]
        length = lengths[np.searchsorted(known_runs, run[first])][np.cumsum(first) - 1] * times
        yield pa.record_batch(
            {
                "doc_id": ids[a:b].cast(pa.int64()),
                "held_out": pa.array(~learn[a:b].to_numpy(zero_copy_only=False).astype(bool)),
                "n_tokens": np.bincount(row, minlength=n).astype(np.int64),
                "n_known": np.bincount(row, counts[at] > 0, n).astype(np.int64),
                "train_tokens": np.full(n, total, np.int64),
                "base_score": np.bincount(row, logs[at], n),
                "score": np.bincount((runs & np.uint64(0xFFFF)).astype(np.int64), length, n),
            }
        )
