"""Tenant scoping: cut one contract owner's rows out of a multi-tenant extract.

An organization belongs to the tenant when some contract row names it with the
tenant's owner id.  A referral is *excluded* when none of its versions is owned
by a tenant organization; child rows (stages, reports, incidents) go only when
their referral is excluded, so orphans of unknown referrals stay.

The organization set is bounded by the fixed organization dimension and is
joined wherever Spark's size check allows a broadcast; the referral-level
exclusion set grows with the data and is joined by shuffle on the referral id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom import config
from caseloom.operators.skew import HotKeys, split_join


def tenant_organization_ids(contracts: DataFrame,
                            owner_id: int = config.TENANT_OWNER_ID) -> DataFrame:
    """Distinct organization ids holding a contract of ``owner_id`` (column ``id``)."""
    return (contracts
            .where((F.col("contractOwnerId") == owner_id) & F.col("contractedOrganizationId").isNotNull())
            .select(F.col("contractedOrganizationId").alias("id"))
            .distinct())


def tenant_organizations(organizations: DataFrame, contracts: DataFrame,
                         owner_id: int = config.TENANT_OWNER_ID) -> DataFrame:
    """Organization rows of the tenant, soft-deleted ones included."""
    return organizations.join(tenant_organization_ids(contracts, owner_id), "id", "left_semi")


def tenant_versions(versions: DataFrame, tenant_ids: DataFrame,
                    owner_col: str = "organizationId") -> DataFrame:
    """Versions whose owner is a tenant organization."""
    return versions.join(tenant_ids.select(F.col("id").alias(owner_col)), owner_col, "left_semi")


def excluded_ids(versions: DataFrame, tenant_ids: DataFrame, key: str = "id",
                 owner_col: str = "organizationId") -> DataFrame:
    """Keys none of whose versions is owned by a tenant organization.

    One aggregation on the key: each version is marked by a (broadcastable)
    membership join, and partial aggregation combines the marks map-side.
    """
    marked = versions.select(key, owner_col).join(
        tenant_ids.select(F.col("id").alias(owner_col), F.lit(True).alias("_tenant")),
        owner_col, "left")
    return (marked.groupBy(key)
            .agg(F.max(F.coalesce("_tenant", F.lit(False))).alias("_any_tenant"))
            .where(~F.col("_any_tenant"))
            .select(key))


def not_in(rows: DataFrame, key: str, excluded: DataFrame, excluded_key: str = "id",
           nullable: bool = True, hot: HotKeys | None = None, spread: str = "versionId") -> DataFrame:
    """``rows WHERE key NOT IN (excluded)`` with SQL's NULL rules, without a broadcast.

    A non-NULL key is kept when it is absent from ``excluded`` (a shuffled
    anti-join).  When the key column may hold NULL, a NULL key is kept only
    when ``excluded`` is empty, evaluated once as an uncorrelated EXISTS
    subquery; pass ``nullable=False`` for keys the extract promises are filled.
    Rows of the keys in ``hot`` are dealt over several tasks by the column ``spread``.
    """
    ex = excluded.select(F.col(excluded_key).alias(key)).where(F.col(key).isNotNull())
    guarded = rows.where(F.col(key).isNotNull() | ~ex.exists()) if nullable else rows
    return split_join(guarded, ex, key, "left_anti", hot or [], spread)

