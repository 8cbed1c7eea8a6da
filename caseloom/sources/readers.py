"""Readers for the raw relational extracts and the document collections.

``RawTables`` binds a source folder to the declared schemas and hands out one
lazily-read DataFrame per table; nothing is read until an action runs, and
every scan only reads the columns and row groups the final plan needs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caseloom.sources import schemas


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read one raw table ``<root>/<name>.<fmt>`` with its declared schema."""
    declared = schema if schema is not None else schemas.RAW_TABLES[name]
    return spark.read.schema(declared).format(fmt).load(f"{root.rstrip('/')}/{name}.{fmt}")


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read an allow-list of raw tables; an unknown name is an error."""
    unknown = [n for n in names if n not in schemas.RAW_TABLES]
    if unknown:
        raise KeyError(f"not a declared raw table: {unknown}")
    return {n: read_table(spark, root, n) for n in names}


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 64,
              properties: dict | None = None) -> DataFrame:
    """Read a relational table over JDBC, split into parallel range reads.

    With ``partition_column`` the read is cut into ``partitions`` id ranges so
    every executor pulls its own slice instead of one connection pulling all.
    Only the declared columns are selected.
    """
    cols = ", ".join(f'"{f.name}"' for f in schema.fields)
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"(SELECT {cols} FROM {table}) AS src"))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_collection(spark: SparkSession, path: str, schema: T.StructType,
                    fmt: str = "json") -> DataFrame:
    """Read a whole document collection with its nested schema intact.

    Exported documents are JSON lines by default; parquet exports of the same
    collection read the same way with ``fmt='parquet'``.
    """
    return spark.read.schema(schema).format(fmt).load(path)


class RawTables:
    """Lazily read raw tables of one source folder, with declared schemas."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name, fmt=self.fmt)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "RawTables":
        """A view of the same folder with one table replaced (for staged tables)."""
        other = RawTables(self.spark, self.root, self.fmt)
        other._frames = dict(self._frames)
        other._frames[name] = df
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
