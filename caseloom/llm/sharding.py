"""Contiguous shards of near-equal byte size, from prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseloom.llm.storage import stage


def shard_by_bytes(docs: DataFrame, shards: int, overhead: int = 8) -> DataFrame:
    """Cut the documents, in order of text checksum and id, into shards of near-equal size.

    A document's size is its UTF-8 length plus ``overhead``; a null text has length 0 and
    checksum 0.  The order puts equal texts side by side and is otherwise unrelated to
    content, so shards are alike and copies mostly share one; a large group of copies is cut
    where the sizes demand it.  Sizes differ by less than the largest document.

    Only totals per partition are summed across partitions, so neither a shard nor a group of
    copies is ever gathered in one task.  Returns doc_id, size, text_crc32, shard and slot
    (the place in the shard, from 0); a repeated row has a slot for each time it occurs.
    """
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + overhead).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
    )
    order = ["text_crc32", "doc_id"]
    # The written table fixes which row is in which partition.
    rows = stage(sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "sizes")
    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "part",
        *(F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"{x}_before") for x in ("bytes", "rows")),
    )
    total = rows.agg(F.sum("size")).first()[0] or 1
    within = Window.partitionBy("part").orderBy(*order, "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(stage(totals, "totals"), "part").select(
        "doc_id",
        "size",
        "text_crc32",
        (F.col("bytes_before") + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("start"),
        (F.col("rows_before") + F.coalesce(F.count("*").over(within), F.lit(0))).alias("rank"),
    )
    placed = stage(placed.withColumn("shard", F.floor((F.col("start") + F.col("size") / 2) * shards / total).cast("int")), "placed")
    first = stage(placed.groupBy("shard").agg(F.min("rank").alias("first")), "first")
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot")
    )
