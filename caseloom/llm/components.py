"""Connected components of a link table that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.storage import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id (``component_id``) of every id (``node``) in ``links``.

    ``links`` has the integer columns ``a`` and ``b``.  Large-star and small-star steps
    alternate: each hangs a node's neighbours on the smallest of them, until every component
    is one star.  No step gathers the neighbours of a node.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stage(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = stage(small.where("a <> b").distinct(), "links")
