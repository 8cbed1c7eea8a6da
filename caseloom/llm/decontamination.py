"""Documents that hold benchmark items, by the word shingles of item-sized windows.

A window of a document has as many shingles as an item, or all that a shorter document has.
Its similarity to the item is what both share over what either holds, each shingle as often
as it occurs.  Every window of every document counts, but none is built: each shared shingle
adds one to the windows that reach over it, so a running sum over where windows start gives
the shared shingles of all windows at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.llm.storage import stage


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[ \\t-\\r]+"), "")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; fewer words are one run."""
    last = F.greatest(F.size(words) - size, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, size)))


def _item_shingles(items: DataFrame, similarity: float, size: int) -> DataFrame:
    """Each item's distinct shingles, how often it holds them (``times``), and which are telling.

    A similar window lacks at most a share of ``1 - similarity`` of the item's shingles.  So it
    holds one of any larger share; the telling ones are such a share, of those in the fewest items.
    """
    texts = items.where("text is not null").select("item_id", _words(F.col("text")).alias("words")).distinct()
    texts = texts.where(F.size("words") > 0).select(
        F.struct("item_id", F.xxhash64("words").alias("text")).alias("item"),
        F.size("words").alias("item_words"), _shingles(F.col("words"), size).alias("shingles"))
    held = texts.select("item", "item_words", F.size("shingles").alias("item_size"), F.explode("shingles").alias("shingle"))
    held = held.groupBy(held.columns).agg(F.count("*").alias("times"))
    rarest_first = Window.partitionBy("item").orderBy("holders", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    rarer = F.coalesce(F.sum("times").over(rarest_first), F.lit(0))
    return (
        held.withColumn("holders", F.count("*").over(Window.partitionBy("shingle")))
        .withColumn("telling", rarer <= F.floor((1 - similarity) * F.col("item_size") + 1e-9))
        .drop("holders")
    )


def _most_shared(hits: DataFrame) -> DataFrame:
    """The first of the windows that share most with the item, for each document and item.

    A shingle at ``pos`` counts in the windows that start at most ``length - 1`` before it, but
    not in those that already hold it as often as the item does.
    """
    pair = ["doc", "item", "doc_words", "item_words", "item_size", "length", "last_start"]
    places = hits.groupBy(*pair, "shingle", "times").agg(F.sort_array(F.collect_set("pos")).alias("at"))

    def starts(pos: Column, nth: Column) -> Column:
        enough = F.get("at", nth - F.col("times").cast("int"))
        first = F.greatest(F.lit(0), pos - F.col("length") + 1, enough + 1)
        return F.struct(first.alias("first"), F.least(pos, "last_start").alias("last"))

    spans = places.select(*pair, F.inline(F.transform("at", starts))).where("first <= last")
    changes = spans.select(*pair, F.inline(F.array(
        F.struct(F.col("first").alias("start"), F.lit(1).alias("change")),
        F.struct((F.col("last") + 1).alias("start"), F.lit(-1).alias("change")))))
    shared = F.sum("change").over(Window.partitionBy(pair).orderBy("start"))
    best = F.max(F.struct("shared", -F.col("start"))).alias("best")
    return changes.withColumn("shared", shared).groupBy(pair).agg(best).select(
        *pair, "best.shared", (-F.col("best.col2")).alias("start"))


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    similarity: float = 0.75,
    size: int = 5,
    most_broadcast: int = 2_000_000,
) -> DataFrame:
    """Windows of documents (doc_id, text) that repeat a benchmark item (item_id, text).

    Returns doc_id, item_id, start (words before the window), n_words and similarity of the
    best window for each document and item, the first of equals, where that is ``similarity``
    or more.  Words are split at ASCII white space and lower-cased; an item of fewer than
    ``size`` words is one shingle and is found only where it is a document's whole text.  Null
    or empty texts match nothing.  A repeated document or item counts once; of several texts
    under one id, the best window stands.

    Shingles of items are broadcast up to ``most_broadcast`` of them, else joined by shuffle.
    """
    known = stage(_item_shingles(items, similarity, size), "benchmark-shingles")
    few = known.count() <= most_broadcast

    def looked_up(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if few else table

    # As parts of a struct, missing ids are equal in joins.
    split = docs.where("text is not null").select(
        F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc"), _words(F.col("text")).alias("words"))
    placed = split.select("doc", F.size("words").alias("doc_words"),
                          F.posexplode(_shingles(F.col("words"), size)).alias("pos", "shingle"))
    hits = stage(placed.join(looked_up(known.select("shingle").distinct()), "shingle", "left_semi"), "benchmark-hits")

    # A phrase that many items share leads to none of them by itself.
    likely = hits.join(looked_up(known.where("telling").select("item", "shingle")), "shingle").select("doc", "item").distinct()
    doc_size = F.greatest(F.col("doc_words") - size + 1, F.lit(1))
    both = hits.join(likely, "doc").join(looked_up(known.drop("telling")), ["item", "shingle"])
    both = both.withColumn("length", F.least(doc_size, "item_size")).withColumn("last_start", doc_size - F.col("length"))
    found = _most_shared(both).withColumn(
        "similarity", F.col("shared") / (F.col("length") + F.col("item_size") - F.col("shared")))
    best = F.max(F.struct("similarity", -F.col("start"), F.least("doc_words", "item_words").alias("n_words"))).alias("best")
    return (
        found.where(F.col("similarity") >= similarity)
        .groupBy(F.col("doc.doc_id").alias("doc_id"), F.col("item.item_id").alias("item_id")).agg(best)
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.n_words", "best.similarity")
    )
