"""Document quality from the text and from the sites it comes from.

A logistic model over words and word shapes rates each text.  Sites add what a single text
cannot show: the mean rating of a host, and of each section of it, is shrunk toward the level
above by a weight that the spread between hosts suggests, so a section with few documents
counts as its host does and a new host as the whole corpus does.  A document's odds are those
of its text, moved by those of its site.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm import textarrays
from caseloom.llm.storage import stage

_BITS = 20

# Word shapes: lower-case letters and bytes above 127 become a, capitals b, digits c.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = _SHAPE[128:] = ord("a")
_SHAPE[65:91] = ord("b")
_SHAPE[48:58] = ord("c")


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashed features: each word of a text, and each word shape with its share of words.

    A shape is a word's kinds of characters without repetition.  Shares are taken in powers
    of two; a word that repeats the one before it counts as a shape of its own.
    """
    data, offsets = textarrays.utf8(texts)
    found = []
    for a, b in textarrays.row_slices(offsets):
        part, bounds, n = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], b - a
        words, edges = textarrays.words(part, bounds)
        row = np.repeat(np.arange(n), np.diff(edges))
        kinds = _SHAPE[part]
        starts = np.zeros(len(part) + 1, bool)
        starts[bounds] = True
        keep = starts[:-1].copy()
        keep[1:] |= kinds[1:] != kinds[:-1]
        shapes, edges = textarrays.words(kinds[keep], np.r_[0, np.cumsum(keep)][bounds])
        shape_row = np.repeat(np.arange(n), np.diff(edges))
        again = np.flatnonzero((words[1:] == words[:-1]) & (row[1:] == row[:-1]))
        shapes, shape_row = np.r_[shapes, np.ones(len(again), np.uint64)], np.r_[shape_row, row[again]]
        key = (shapes >> np.uint64(32)).astype(np.int64) | shape_row << 32
        key, times = np.unique(key, return_counts=True)
        of, shape = key >> 32, (key & 0xFFFFFFFF).astype(np.uint64)
        share = np.floor(np.log2(times / np.bincount(row, minlength=n)[of])).astype(np.int64) + 64
        level = textarrays.mix(shape * np.uint64(128) + share.astype(np.uint64)) >> np.uint64(64 - _BITS)
        word = np.unique(row << _BITS | (words >> np.uint64(64 - _BITS)).astype(np.int64))
        found.append((np.r_[word >> _BITS, of] + a, np.r_[word & (1 << _BITS) - 1, level.astype(np.int64)]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, features = (np.concatenate(x) for x in zip(*found))
    return rows, features


def draw_examples(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` labelled rows with text, good and weight (how many rows each stands for).

    Half are drawn from all labelled rows alike and half evenly from each language (column
    ``lang``, if there is one) and label, so rare languages are learned too.  A hash of the id
    decides; only the texts of ids that are drawn are fetched.
    """
    lang = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    labels = labels.where("doc_id is not null and good is not null").select("doc_id", "good")
    rows = docs.select("doc_id", lang.alias("part")).join(labels, "doc_id").distinct()
    sizes = stage(rows.groupBy("part", "good").agg(F.count("*").alias("n")), "label-counts")
    total, parts = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    even = most / 2 / max(total, 1) + most / 2 / max(parts, 1) / F.col("n")
    share = F.lit(1.0) if total <= most else F.least(F.lit(1.0), even)
    drawn = rows.join(F.broadcast(sizes.withColumn("share", share)), ["part", "good"])
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5  # from 0 to 1
    drawn = stage(drawn.where(place <= F.col("share")).select("doc_id", "good", (1 / F.col("share")).alias("weight")), "drawn")
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").drop("doc_id")


def fit_text_model(docs: DataFrame, labels: DataFrame, most: int = 20_000, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights per feature and intercept, from the texts of at most about ``most`` labelled documents.

    Without examples of both kinds, every text is rated alike.
    """
    sample = draw_examples(docs, labels, most)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, features = text_features(batch["text"])
            order = np.argsort(rows, kind="stable")
            parts = np.split(features[order].astype(np.int32), np.searchsorted(rows[order], np.arange(1, len(batch))))
            yield pa.record_batch(
                [pa.array([x.tobytes() for x in parts], pa.binary()), batch["good"], batch["weight"]], ["features", "good", "weight"]
            )

    table = sample.mapInArrow(featurize, "features binary, good boolean, weight double").toArrow()
    parts = [np.frombuffer(x, np.int32) for x in table["features"].to_pylist()]
    return learn_weights(parts, table["good"].to_numpy().astype(float), table["weight"].to_numpy(), steps)


def learn_weights(parts: list[np.ndarray], good: np.ndarray, stands_for: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """Weights per feature and intercept, from each text's features, label and weight."""
    weights = np.zeros(1 << _BITS)
    if not 0 < good.sum() < len(good):
        return weights, 4.0 if good.sum() or not len(good) else -4.0
    rows, features = np.repeat(np.arange(len(parts)), [len(x) for x in parts]), np.concatenate(parts)
    names, column = np.unique(features, return_inverse=True)

    # Features weigh by how well their presence alone tells the kinds apart, so the many
    # words that say nothing cannot drown the few that do.  They fade in above what
    # chance gives most words, so those of languages with few examples count too.
    n, total = np.bincount(column), len(good)
    expected = n * good.mean()
    signal = (np.bincount(column, good[rows]) - expected) / np.sqrt(expected * (1 - good.mean()) + 1)
    scale = np.clip(np.abs(signal) - 2, 0, 4)
    value = scale[column]
    rows, column, value = rows[value > 0], column[value > 0], value[value > 0]
    share = stands_for / stands_for.sum()
    w, bias = np.zeros(len(names)), np.log(share @ good / (1 - share @ good))
    square, square_bias = np.full(len(names), 1e-8), 1e-8
    for _ in range(steps):
        margin = np.bincount(rows, w[column] * value, total) + bias
        error = share * (0.5 + 0.5 * np.tanh(margin / 2) - good)  # logistic function, safe for any margin
        slope = np.bincount(column, error[rows] * value, len(names)) + 1e-4 * w
        square, square_bias = square + slope**2, square_bias + error.sum() ** 2
        w -= 0.3 * slope / np.sqrt(square)
        bias -= 0.3 * error.sum() / np.sqrt(square_bias)
    weights[names] = w * scale
    return weights, float(bias)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def classify_quality(
    docs: DataFrame, labels: DataFrame, host: Column, section: Column, least: float = 0.5, most: int = 20_000
) -> DataFrame:
    """The columns of ``docs`` with text_score, site_score, quality_score and accepted.

    ``labels`` has ``doc_id`` and boolean ``good``; at most about ``most`` of the documents it
    names are learned from.  ``host`` and ``section`` are expressions over ``docs``; a null one is a site of its
    own.  Scores are probabilities of being good: of the text, of the shrunk site, and of both
    together, which is accepted from ``least`` on.  A null text counts as empty; repeated rows
    are rated each.  Texts are rated twice, for the sites and for the result, so that they need
    not be written in between.
    """
    weights, bias = fit_text_model(docs, labels, most)
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    docs = docs.drop("text_score", "site_score", "quality_score", "accepted")
    sited = docs.withColumns(
        {"_host": F.coalesce(host.cast("string"), F.lit("")), "_section": F.coalesce(section.cast("string"), F.lit(""))}
    )

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, features = text_features(batch["text"])
            margin = np.bincount(rows, model.value[features], len(batch)) + bias
            score = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            yield pa.record_batch([*batch.columns, pa.array(score)], [*batch.schema.names, "text_score"])

    def rated(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(rate, rows.limit(0).withColumn("text_score", F.lit(0.0)).schema)

    sites = stage(
        rated(sited.select("_host", "_section", "text")).groupBy("_host", "_section").agg(F.count("*").alias("n"), F.sum("text_score").alias("good")), "sites"
    )
    hosts = sites.groupBy("_host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    rows, good, squares, count = hosts.agg(
        F.sum("host_n"), F.sum("host_good"), F.sum(F.col("host_good") ** 2 / F.col("host_n")), F.count("*")
    ).first()
    mean = min(max((good or 0) / (rows or 1), 1e-3), 1 - 1e-3)
    # Rows that a site's own mean must outweigh: the variance within sites over that between.
    within = mean * (1 - mean)
    between = max((squares or 0) - mean * (good or 0) - (count - 1) * within, 0) / (rows or 1)
    prior = min(max(within / between if between else 1e4, 10), 1e4)

    def shrunk(good: str, n: str, toward: Column) -> Column:
        return (F.col(good) + prior * toward) / (F.col(n) + prior)

    levels = sites.join(hosts, "_host").select(
        "_host", "_section", shrunk("good", "n", shrunk("host_good", "host_n", F.lit(mean))).alias("site_score")
    )
    joined = rated(sited).join(stage(levels, "levels"), ["_host", "_section"])
    inner = F.least(F.greatest("text_score", F.lit(1e-12)), F.lit(1 - 1e-12))
    odds = _logit(inner) + _logit(F.col("site_score")) - _logit(F.lit(mean))
    scored = joined.withColumn("quality_score", 1 / (1 + F.exp(-odds)))
    return scored.select(*docs.columns, "text_score", "site_score", "quality_score").withColumn(
        "accepted", F.col("quality_score") >= least
    )
