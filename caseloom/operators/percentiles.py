"""Exact percentiles of groups of any size.

Spark's own exact percentile keeps all distinct values of a group in one task's memory.  Here
values are counted in buckets first, and only the buckets that the wanted ranks fall into are
put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: list[str], value: str, shares: dict[str, float], width: int) -> DataFrame:
    """Per group of ``keys``, a column for each of ``shares`` (name to share from 0 to 1).

    Values between two ranks are interpolated linearly.  ``value`` is a whole number, of which
    NULL does not count; ``width`` is how many numbers a bucket spans.
    """
    group = F.struct(*keys).alias("group")  # missing keys are equal in a struct
    counts = df.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("value")).agg(F.count("*").alias("n"))
    counts = counts.withColumn("bucket", F.floor(F.col("value") / width))

    in_order = Window.partitionBy("group").orderBy("bucket")
    buckets = counts.groupBy("group", "bucket").agg(F.sum("n").alias("held")).select(
        "group", "bucket", "held", (F.sum("held").over(in_order) - F.col("held")).alias("before"),
        F.sum("held").over(Window.partitionBy("group")).alias("total"))
    ranks = {name: (F.col("total") - 1) * share for name, share in shares.items()}

    def holds(rank, first, n):
        return (first <= rank) & (rank < first + n)

    wanted = F.lit(False)
    for rank in ranks.values():
        for near in (F.floor(rank), F.ceil(rank)):
            wanted = wanted | holds(near, F.col("before"), F.col("held"))
    ordered = counts.join(buckets.where(wanted).drop("held"), ["group", "bucket"])
    so_far = F.sum("n").over(Window.partitionBy("group", "bucket").orderBy("value"))
    ordered = ordered.withColumn("first", F.col("before") + so_far - F.col("n"))

    def at(rank):
        return F.max(F.when(holds(rank, F.col("first"), F.col("n")), F.col("value")))

    found = ordered.groupBy("group", "total").agg(
        *[at(near(rank)).alias(f"{name}_{end}") for name, rank in ranks.items()
          for end, near in (("low", F.floor), ("high", F.ceil))])
    return found.select("group.*", *[
        (F.col(f"{name}_low") + (F.col(f"{name}_high") - F.col(f"{name}_low")) * (rank - F.floor(rank))).alias(name)
        for name, rank in ranks.items()])
