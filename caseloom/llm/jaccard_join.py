"""Exact Jaccard join of documents on word shingles, with a token-group matrix.

Two documents link when their sets of shingles overlap by at least the threshold.  In any
common order of shingles, linked documents share one among the first few of each (its
prefix).  Ordering by document frequency makes those the rare ones, which other documents
seldom hold.  What is left to compare:

1. In a few rounds, each prefix shingle names one of its documents, and every document is
   compared with the one that most of its shingles name.  That joins most copies of a text,
   however many there are.  Shingles that only one group holds are done with.
2. Similar documents now form groups, cut into tiles of bounded size.  The matrix lists the
   tiles that hold each prefix shingle.  A document asks for the tiles of larger groups that
   share one with it, early enough in both for the rest of the sets to overlap sufficiently;
   a tile is opened only if the union of its shingles can hold enough of the document's.

No pair within a group is ever listed, and no link between groups is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm import textarrays
from caseloom.llm.components import connected_components
from caseloom.llm.storage import in_chunks, stage

_SET = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("prefix", pa.list_(pa.int64())), ("shared", pa.binary())]
)


def _sets(table: pa.Table, copies: np.ndarray, size: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ids and sorted distinct shingles of the documents in a chunk, without the given copies."""
    ids = table["doc_id"].to_numpy()
    _, first = np.unique(ids, return_index=True)
    keep = np.sort(first[~np.isin(ids[first], copies)])
    data, offsets = textarrays.utf8(table["text"].combine_chunks().take(pa.array(keep)))
    found = []
    for a, b in textarrays.row_slices(offsets):
        words = textarrays.words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        hashes, row = textarrays.shingles(*words, size)
        for own in np.split(hashes, np.searchsorted(row, np.arange(1, b - a))):
            own = np.sort(own)
            found.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own)
    return ids[keep], found


def _list_shingles(size: int, ranges: int):
    """All shingles of a chunk's documents, dealt by hash range."""

    def listed(key: tuple[pa.Scalar, ...], docs: pa.Table, copies: pa.Table) -> pa.Table:
        _, sets = _sets(docs, copies["copy"].to_numpy(), size) if len(docs) else (None, [])
        keys = np.sort(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
        place = textarrays.hash_range(keys, ranges)
        cuts = np.r_[0, np.flatnonzero(np.diff(place)) + 1, len(keys)] if len(keys) else [0]
        return pa.table(
            {
                "range": pa.array([place[a] for a in cuts[:-1]], pa.int32()),
                "chunk": pa.array([key[0].as_py()] * (len(cuts) - 1), pa.int32()),
                "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            }
        )

    return listed


def _find_shared(table: pa.Table) -> pa.Table:
    """For each chunk, those of its shingles that several documents hold, and how many do."""
    asked = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
    keys = np.sort(np.concatenate(asked))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    count = np.diff(first, append=len(keys))
    shared, held_by = keys[first[count > 1]], count[count > 1]
    out = []
    for own in asked:
        own = own[np.r_[True, own[1:] != own[:-1]]]
        at = np.minimum(np.searchsorted(shared, own), max(len(shared) - 1, 0))
        at = at[shared[at] == own] if len(shared) else at[:0]
        out.append((shared[at].tobytes(), held_by[at].astype(np.int64).tobytes()))
    keys, counts = zip(*out)
    return pa.table(
        {"chunk": table["chunk"], "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())}
    )


def _find_prefixes(size: int, percent: int):
    """Set size of each document, its prefix shingles that others hold, and all that others hold."""

    def prefixes(docs: pa.Table, notes: pa.Table) -> pa.Table:
        if not len(docs):
            return _SET.empty_table()
        answers = notes.filter(notes["keys"].is_valid())
        keys = np.frombuffer(b"".join(answers["keys"].to_pylist()), np.uint64)
        order = np.argsort(keys)
        keys = np.r_[keys[order], np.uint64(2**64 - 1)]
        counts = np.r_[np.frombuffer(b"".join(answers["counts"].to_pylist()), np.int64)[order], 0]
        ids, sets = _sets(docs, notes["copy"].drop_null().to_numpy(), size)
        rows = []
        for doc_id, own in zip(ids, sets):
            at = np.searchsorted(keys, own)
            held = keys[at] == own
            n = len(own)
            rare = n - int((counts[at] * held > 0).sum())
            short = n - -(-percent * n // 100) + 1 - rare  # prefix shingles that others hold
            if n and short > 0:
                shared, count = own[held], counts[at][held]
                prefix = shared[np.lexsort((shared, count))[:short]]
                rows.append((doc_id, n, prefix.view(np.int64), shared.tobytes()))
            else:
                rows.append((doc_id, n, None, None))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), _SET.types)], schema=_SET) if rows else _SET.empty_table()

    return prefixes


def _open_group(percent: int):
    """Links between a group's members and the documents that ask for it, one for each."""

    def opened(members: pa.Table, queries: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in members["shared"].to_pylist()]
        size, ids = members["n_shingles"].to_numpy(), members["doc_id"].to_numpy()
        links = []
        if sets:
            keys, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            order = np.argsort(keys, kind="stable")
            keys, owner = keys[order], owner[order]
            union = keys[np.r_[True, keys[1:] != keys[:-1]]]
            asked = zip(*(queries[x].to_pylist() for x in ("doc_id", "n_shingles", "shared")))
            for doc_id, n, own in asked:
                own = np.frombuffer(own, np.uint64)
                own = own[union[np.minimum(np.searchsorted(union, own), len(union) - 1)] == own]
                if 100 * len(own) < percent * n:
                    continue
                a, b = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
                at = np.repeat(a - np.r_[0, np.cumsum(b - a)[:-1]], b - a) + np.arange((b - a).sum())
                common = np.bincount(owner[at], minlength=len(sets))
                near = np.flatnonzero(100 * common >= percent * (n + size - common))
                if len(near):
                    links.append((doc_id, ids[near[0]]))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return opened


def _compare(members: DataFrame, queries: DataFrame, sets: DataFrame, percent: int, most: int) -> DataFrame:
    """Open each ``gid`` of ``members`` for the documents that ``queries`` lists for it.

    A group that many ask for is opened in several tasks, each with at most ``most`` or so
    of them.
    """
    asked = stage(queries.groupBy("gid").agg(F.ceil(F.count("*") / most).alias("parts")), "asked")
    queries = queries.join(asked, "gid").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    members = members.join(asked, "gid").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    sides = [x.select("gid", "part", "doc_id").join(sets, "doc_id") for x in (members, queries)]
    members, queries = (x.toDF(*x.columns).groupBy("gid", "part") for x in sides)  # columns told apart
    return members.cogroup(queries).applyInArrow(_open_group(percent), "a long, b long")


def _grouped(able: DataFrame, links: DataFrame) -> DataFrame:
    """The component (``group``) of every document that can have links."""
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    grouped = able.select("doc_id").join(found, "doc_id", "left")
    return stage(grouped.select("doc_id", F.coalesce("component_id", "doc_id").alias("group")), "groups")


def similar_documents(
    docs: DataFrame, percent: int = 75, size: int = 5, tile: int = 256, rounds: int = 3
) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles and component_id, the smallest id reachable by links.  Words
    are split at ASCII white space, with A-Z lower-cased.  A document of fewer than ``size``
    words is one shingle; one without words (or with a null text) has none and links with
    nothing, not even its like.  Rows without an id are left out; a repeated row counts once.
    """
    rows = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chunked, ranges = in_chunks(rows)
    keyed = chunked.select("doc_id", "chunk", F.md5("text").alias("key")).distinct()
    first = stage(keyed.groupBy("key").agg(F.min("doc_id").alias("first_id")), "first")
    copies = stage(keyed.join(first, "key").where("doc_id <> first_id").drop("key"), "copies")
    skipped = copies.select("chunk", F.col("doc_id").alias("copy"))

    listed = (
        chunked.groupBy("chunk")
        .cogroup(skipped.groupBy("chunk"))
        .applyInArrow(_list_shingles(size, ranges), "range int, chunk int, keys binary")
    )
    shared = stage(listed.groupBy("range").applyInArrow(_find_shared, "chunk int, keys binary, counts binary"), "shared")
    notes = shared.unionByName(skipped, allowMissingColumns=True)
    sets = stage(
        chunked.groupBy("chunk")
        .cogroup(notes.groupBy("chunk"))
        .applyInArrow(_find_prefixes(size, percent), "doc_id long, n_shingles long, prefix array<long>, shared binary"),
        "sets",
    )
    able = sets.where("prefix is not null").select("doc_id", "n_shingles", "shared")
    # Documents whose first common shingle has so many others before it in either that the rest
    # cannot overlap enough are no pair: ``need`` of each may not exceed ``reach`` of the other.
    alone = F.col("n_shingles") - F.octet_length("shared") / 8  # shingles that no other holds come first
    placed = sets.select("doc_id", "n_shingles", alone.cast("long").alias("alone"), F.posexplode("prefix").alias("at", "shingle"))
    reach = 100 * F.col("n_shingles") - (100 + percent) * (F.col("alone") + F.col("at"))
    postings = placed.select("doc_id", "shingle", (percent * F.col("n_shingles")).alias("need"), reach.alias("reach"))
    postings = stage(postings, "postings")

    postings, links = postings.withColumn("group", F.col("doc_id")), None
    for turn in range(rounds):
        # Any document at first, then the one that differs least from those around it.
        rank = F.xxhash64("doc_id") if turn == 0 else -F.col("reach")
        first = F.min(F.struct(rank.alias("rank"), F.col("doc_id").alias("gid"), F.col("group").alias("of")))
        leaders = stage(postings.groupBy("shingle").agg(first.alias("leader")).select("shingle", "leader.*"), "leaders")
        met = postings.join(leaders, "shingle").where("group <> of").groupBy("doc_id", "gid").count()
        closest = met.groupBy("doc_id").agg(F.max(F.struct("count", "gid")).alias("closest"))
        asked = stage(closest.select("closest.gid", "doc_id"), "asked")
        alone = asked.select("gid").distinct().withColumn("doc_id", F.col("gid"))
        near = stage(_compare(alone, asked, able, percent, most=tile), "links")
        links = near if links is None else links.unionByName(near)
        groups = _grouped(able, links)
        postings = postings.drop("group").join(groups, "doc_id")
        spread = postings.groupBy("shingle").agg(F.min("group").alias("lo"), F.max("group").alias("hi"))
        postings = stage(postings.join(spread.where("lo <> hi").select("shingle"), "shingle"), "postings")

    sizes = groups.groupBy("group").agg(F.count("*").alias("members"))
    tile_no = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / tile))
    tiled = stage(groups.join(sizes, "group").withColumn("gid", F.xxhash64("group", tile_no)), "tiles")
    mixed = postings.drop("group").join(tiled, "doc_id")
    matrix = mixed.groupBy("shingle", "gid", F.struct("members", "group").alias("rank")).agg(
        F.min("need").alias("least_need"), F.max("reach").alias("most_reach")
    )
    asking = mixed.select("shingle", "doc_id", "need", "reach", F.struct("members", "group").alias("own"))
    able_to_link = "own < rank and least_need <= reach and need <= most_reach"
    asked = stage(asking.join(matrix, "shingle").where(able_to_link).select("gid", "doc_id").distinct(), "asked")
    across = _compare(tiled.select("gid", "doc_id"), asked, able, percent, most=tile)

    found = connected_components(links.unionByName(across)).withColumnRenamed("node", "doc_id")
    result = sets.select("doc_id", "n_shingles").join(found, "doc_id", "left")
    result = stage(result.withColumn("component_id", F.coalesce("component_id", "doc_id")), "components")
    of_copies = copies.select("doc_id", "first_id").join(result.withColumnRenamed("doc_id", "first_id"), "first_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.unionByName(of_copies.drop("first_id")).withColumn("component_id", own)
