"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; a local session without one gets its own."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="caseloom-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


@contextlib.contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark drops the shuffle files of each query when it ends, not whenever the driver collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table and read it back.

    This cuts the lineage, so a lost executor costs a re-read rather than a re-run; several
    readers share one computation; and Spark knows the table's size when it plans joins.
    Shuffle files behind the table are of no more use and go at once.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_chunks(docs: DataFrame, size: int = 8 << 20) -> tuple[DataFrame, int]:
    """Deal documents into chunks of about ``size`` text bytes (column ``chunk``).

    The chunk follows from the row's values, so a repeated task deals alike.  Returns the
    number of chunks too.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-total // size))
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(count)).cast("int")), count
