"""Incremental current-state table of referrals, fed by a stream of version rows.

A Structured Streaming aggregation keeps, per referral id, the version with
the highest ``versionId`` seen so far (``max_by`` is idempotent, so replayed
rows change nothing).  The aggregation's state and the source progress live
in the query's checkpoint, so a restart resumes where the last committed
micro-batch ended.  The state table is cut into buckets by a hash of the id.
Each micro-batch rewrites only the buckets that its ids fall into: a new bucket
keeps, per id, the highest version among the old bucket and the changed rows.
A commit record per bucket, written after the data, says where its rows now
lie.  Merging is idempotent and order-independent, so replays, restarts and
even a fresh checkpoint over the same state table give the same rows.  A fresh checkpoint is taken when a source file has been
replaced under its name, since the file source knows files by path alone.  One writer per state table is assumed.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from caseloom.sources import schemas

STATE_COLUMNS = ("id", "version_id", "organization_id", "routing_organization_id", "form_version",
                 "referral_state", "start_date", "end_date", "updated_at", "is_current_version",
                 "deleted_at")

OUTPUT_COLUMNS = STATE_COLUMNS[:-2]

_COMMITS = "seq long, bucket int, buckets int, path string, batch long"
_KNOWN_FILES = "path string, modificationTime timestamp, length long, turn int"


def latest_versions(stream: DataFrame) -> DataFrame:
    """Per referral id, the columns of its highest-versionId version (streaming aggregate)."""
    payload = F.struct(
        F.col("versionId").alias("version_id"), F.col("organizationId").alias("organization_id"),
        F.col("routingOrganizationId").alias("routing_organization_id"),
        F.col("formVersion").alias("form_version"), F.col("referralState").alias("referral_state"),
        F.col("startDate").alias("start_date"), F.col("endDate").alias("end_date"),
        F.col("updatedAt").alias("updated_at"), F.col("isCurrentVersion").alias("is_current_version"),
        F.col("deletedAt").alias("deleted_at"))
    return (stream.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.max_by(payload, F.col("versionId")).alias("_latest"))
            .select("id", "_latest.*"))


def _state_schema() -> T.StructType:
    names = dict(zip(STATE_COLUMNS, (T.LongType(), T.LongType(), T.LongType(), T.LongType(), T.StringType(),
                                     T.StringType(), T.DateType(), T.DateType(), T.TimestampType(),
                                     T.BooleanType(), T.TimestampType())))
    return T.StructType([T.StructField(n, t) for n, t in names.items()])


class StateTable(NamedTuple):
    """Where the rows of each bucket lie, as of the last commit ``seq``."""

    seq: int
    buckets: int
    paths: dict[int, str]


def committed_state(spark: SparkSession, state_root: str, buckets: int = 64) -> StateTable:
    """The committed state; an empty one of ``buckets`` buckets when there is none yet."""
    commits = spark.read.schema(_COMMITS)
    try:
        latest = (commits.parquet(f"{state_root}/_commits").groupBy("bucket")
                  .agg(F.max("seq").alias("seq"), F.max("buckets").alias("buckets"), F.max_by("path", "seq").alias("path"))
                  .collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # unreadable commits must not start a new table
            raise
        latest = []
    if not latest:
        return StateTable(0, buckets, {})
    return StateTable(max(r.seq for r in latest), latest[0].buckets, {r.bucket: r.path for r in latest})


def _merge_batch(state_root: str, buckets: int):
    def merge(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        state = committed_state(spark, state_root, buckets)
        bucket = F.pmod(F.xxhash64("id"), F.lit(state.buckets)).cast("int")
        rows = changed.withColumn("_read", F.lit(1)).persist()
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]
        if not touched:
            rows.unpersist()
            return
        known = [state.paths[b] for b in touched if b in state.paths]
        merged = rows
        if known:
            before = spark.read.schema(_state_schema()).parquet(*known)
            merged = before.withColumn("_read", F.lit(0)).unionByName(rows)
        # Keep, per id, the row with the highest version: replaying a batch, or
        # merging onto a state that already holds newer versions, changes nothing.
        # A version that a replaced file corrects counts as just read.
        payload = F.struct(*[F.col(c) for c in STATE_COLUMNS[1:]])
        merged = (merged.groupBy("id").agg(F.max_by(payload, F.struct("version_id", "_read")).alias("_row"))
                  .select("id", "_row.*").withColumn("bucket", bucket))
        folder = f"{state_root}/data/{state.seq + 1:012d}-{uuid.uuid4().hex}"
        merged.repartition("bucket").write.partitionBy("bucket").parquet(folder)
        # The commit records are one file, written only after the data is complete.
        records = [(state.seq + 1, b, state.buckets, f"{folder}/bucket={b}", batch_id) for b in touched]
        spark.createDataFrame(records, _COMMITS).coalesce(1).write.mode("append").parquet(f"{state_root}/_commits")
        rows.unpersist()
    return merge


def checkpoint_for(spark: SparkSession, source_glob: str, root: str) -> str:
    """The checkpoint under ``root`` to resume from: a fresh one if a known file was replaced."""
    files = spark.read.format("binaryFile").load(source_glob).select("path", "modificationTime", "length")
    try:
        known = spark.read.schema(_KNOWN_FILES).parquet(f"{root}/files")
        turn = known.agg(F.max("turn")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known, turn = spark.createDataFrame([], _KNOWN_FILES), 0
    known = known.where(F.col("turn") == turn).drop("turn")
    unseen = files.join(known, files.columns, "left_anti")
    if not unseen.isEmpty():
        if not unseen.join(known, "path", "left_semi").isEmpty():
            turn, unseen = turn + 1, files
        # Noted before they are read: a file replaced meanwhile is read again next time.
        unseen.withColumn("turn", F.lit(turn)).write.mode("append").parquet(f"{root}/files")
    return f"{root}/checkpoint-{turn}"


def run_current_state(spark: SparkSession, source_glob: str, state_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, buckets: int = 64) -> None:
    """Process every available version file into the state table, then stop.

    ``buckets`` holds for a new table; an existing one keeps its own number.
    """
    reader = spark.readStream.schema(schemas.SERVICE_REFERRALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_glob)
    query = (latest_versions(stream).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_merge_batch(state_root, buckets))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_state(spark: SparkSession, state_root: str) -> DataFrame:
    """Referrals whose highest version is current and not deleted, from the latest committed buckets."""
    paths = committed_state(spark, state_root).paths
    if not paths:
        return spark.createDataFrame([], _state_schema()).select(*OUTPUT_COLUMNS)
    state = spark.read.schema(_state_schema()).parquet(*paths.values())
    return state.where(F.col("is_current_version") & F.col("deleted_at").isNull()).select(*OUTPUT_COLUMNS)
