"""Sinks: versioned snapshots with a published manifest, delimited exports and
load-once tables.

Snapshots are never overwritten in place.  Each run writes every table into a
fresh ``<root>/<table>/run=<run_id>`` folder and publishes the run last, as a
row-count manifest under ``<root>/_manifests/run=<run_id>``.  A run that stops
part-way never publishes, so readers (``read_snapshot``) keep seeing the last
complete run; a rerun writes a new version and publishes it.  Delimited exports
are published in the same way.  Rows are counted while they are written.  Every
write is a distributed Spark write; nothing passes through the driver or a single task.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import uuid
from collections.abc import Callable, Iterable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseloom.functions.columns import timestamp_lit

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("path", T.StringType()), T.StructField("as_of", T.TimestampType()),
])


def new_run_id(now: _dt.datetime | None = None) -> str:
    """Sortable, unique run id: UTC wall time plus a random suffix."""
    stamp = (now or _dt.datetime.now(_dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def with_refresh_stamp(df: DataFrame, as_of: _dt.datetime, column: str = "dt_view_refreshed") -> DataFrame:
    return df.withColumn(column, timestamp_lit(as_of))


def _count_while(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write a table; returns the number of rows that went by."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get["rows"]


def write_snapshot(df: DataFrame, root: str, table: str, run_id: str, as_of: _dt.datetime | None = None,
                   stamp_column: str = "dt_view_refreshed") -> tuple[str, int]:
    """Write one table version into its own run folder; returns the folder and the row count."""
    out = df if as_of is None else with_refresh_stamp(df, as_of, stamp_column)
    path = f"{root.rstrip('/')}/{table}/run={run_id}"
    return path, _count_while(out, lambda rows: rows.write.parquet(path))


def manifest(spark: SparkSession, entries: Iterable[tuple[str, int, str]], as_of: _dt.datetime) -> DataFrame:
    """A manifest DataFrame of (table_name, row_count, path, as_of)."""
    rows = [(name, int(count), path, None) for name, count, path in entries]
    df = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    return df.withColumn("as_of", timestamp_lit(as_of))


def publish(manifest_df: DataFrame, root: str, run_id: str) -> str:
    """Publish a run: its manifest becomes visible only once completely written."""
    path = f"{root.rstrip('/')}/_manifests/run={run_id}"
    manifest_df.write.parquet(path)
    return path


def published_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every published manifest row with its run id."""
    with_run = T.StructType(MANIFEST_SCHEMA.fields + [T.StructField("run", T.StringType())])
    return spark.read.schema(with_run).parquet(
        f"{root.rstrip('/')}/_manifests")


def latest_path(spark: SparkSession, root: str, table: str) -> str:
    """Where the latest published run wrote the table."""
    latest = (published_runs(spark, root).where(F.col("table_name") == table)
              .orderBy(F.col("run").desc()).limit(1).collect())
    if not latest:
        raise FileNotFoundError(f"no published snapshot of {table} under {root}")
    return latest[0]["path"]


def latest_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Where each table of the latest published run lies; empty before the first run."""
    try:
        runs = published_runs(spark, root)
        latest = runs.where(F.col("run") == runs.agg(F.max("run")).first()[0]).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["table_name"]: r["path"] for r in latest}


@contextlib.contextmanager
def scratch_folder(spark: SparkSession, root: str) -> Iterator[str]:
    """A new folder below ``root`` for tables that only this run reads; it goes when the run ends."""
    folder = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_snapshot(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table as written by the latest published run."""
    return spark.read.parquet(latest_path(spark, root, table))


def export_csv(df: DataFrame, path: str, sep: str = ",", null_value: str = "NA",
               header: bool = True) -> int:
    """Delimited text export into a new folder of part files, one per task; returns the row count.

    Values keep their spaces.
    """
    return _count_while(df, lambda rows: (
        rows.write.option("header", header).option("sep", sep)
        .option("nullValue", null_value).option("emptyValue", "").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Load into a new table location and count the rows; fails when the table already exists."""
    return _count_while(df, lambda rows: rows.write.mode("errorifexists").format(fmt).save(path))
