"""Operators over versioned entities: one row per version, a business key,
a current flag and a soft-delete timestamp.

Windows here are partitioned by the business key (referral or report id);
per-key groups are small (a handful of versions) even when one referral owns a
large share of the child rows, because those child rows are never windowed by
the referral key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def live(df: DataFrame, current: str = "isCurrentVersion", deleted: str = "deletedAt") -> DataFrame:
    """Current, non-deleted versions."""
    return df.where(F.col(current) & F.col(deleted).isNull())


def ingested(df: DataFrame, form_version: str = "formVersion") -> DataFrame:
    return df.where(F.col(form_version) == "Ingested")


def live_ingested(df: DataFrame) -> DataFrame:
    return ingested(live(df))


def one_per_entity(df: DataFrame, *columns: str, key: str = "id", version: str = "versionId") -> DataFrame:
    """``columns`` of the highest version of each entity, for entities with several live ones."""
    latest = df.groupBy(key).agg(F.max_by(F.struct(*columns), version).alias("_latest"))
    return latest.select(key, "_latest.*")


def ever_deleted_ids(df: DataFrame, key: str = "id", deleted: str = "deletedAt") -> DataFrame:
    """Keys with at least one soft-deleted version, by a partial aggregation."""
    return (df.where(F.col(deleted).isNotNull()).select(key).distinct())


def never_deleted(df: DataFrame, key: str = "id", deleted: str = "deletedAt") -> DataFrame:
    """Rows of entities none of whose rows in ``df`` is deleted.

    A window over the entity's versions (a handful of rows per key), so the
    versions are shuffled once and not joined back to themselves.
    """
    mark = F.max(F.col(deleted).isNotNull()).over(Window.partitionBy(key))
    return df.withColumn("_ever_deleted", mark).where(~F.col("_ever_deleted")).drop("_ever_deleted")


def at_group_maximum(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows at their group's maximum of ``value`` (ties kept), for small groups such as one
    referral's versions; a window, so the rows are not joined back to themselves."""
    top = F.max(value).over(Window.partitionBy(*keys))
    return df.withColumn("_top", top).where(F.col(value) == F.col("_top")).drop("_top")


def version_rank(df: DataFrame, key: str = "id", order: str = "versionId",
                 name: str = "version_rank") -> DataFrame:
    """1, 2, ... by ascending ``order`` within each key."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(F.col(order).asc())))


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first by ``order`` (give a full tie-break)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_version(df: DataFrame, key: str = "id", version: str = "versionId") -> DataFrame:
    """The whole row of each entity's highest version; of copies, one."""
    return first_per_group(df, [key], [F.col(version).desc()])
