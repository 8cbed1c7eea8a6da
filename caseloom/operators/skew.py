"""Joins of many rows per key to facts about the key, when a few keys hold much of the data.

One referral may own a large share of all visit reports.  Joined on the referral alone, its
rows meet in one task, which more machines do not shorten.  Such keys are counted first; their
rows are dealt over several slots, and the facts about them are repeated once per slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HotKeys = list[tuple[object, int]]


def hot_keys(rows: DataFrame, key: str, parts: int | None = None, least: int = 1000) -> HotKeys:
    """Keys that hold more than an even share of the rows, and over how many slots to deal each.

    ``parts`` is the number of even shares, by default the session's shuffle partitions; fewer
    keys than that can exceed one, so the list stays small however many rows there are.  Keys
    with at most ``least`` rows are never hot.
    """
    parts = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = rows.count()
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    hot = counts.where((F.col("n") * parts > total) & (F.col("n") > least)).collect()
    return sorted((r[key], -(-r["n"] * parts // total)) for r in hot)


def split_join(rows: DataFrame, facts: DataFrame, key: str, how: str, hot: HotKeys, spread: str) -> DataFrame:
    """``rows.join(facts, key, how)`` with the hot keys of ``rows`` dealt over several tasks.

    ``how`` is inner, left, left_semi or left_anti.  ``spread`` names a column of ``rows`` that
    differs between rows of one key; it decides the slot, so a repeated task deals alike.
    """
    if not hot:
        return rows.join(facts, key, how)
    slots = F.broadcast(rows.sparkSession.createDataFrame(
        hot, T.StructType([rows.schema[key], T.StructField("_slots", T.LongType())])))
    slot = F.coalesce(F.pmod(F.xxhash64(spread), F.col("_slots")), F.lit(0))
    dealt = rows.join(slots, key, "left").withColumn("_slot", slot).drop("_slots")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("_slots"), F.lit(1)) - 1))
    repeated = facts.join(slots, key, "left").withColumn("_slot", every).drop("_slots")
    return dealt.join(repeated, [key, "_slot"], how).drop("_slot")
