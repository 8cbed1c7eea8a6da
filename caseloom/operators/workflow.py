"""Workflow operators over referral versions and timeline stages.

Routers pass referrals on to providers; the version history records each
change of owner, and the stage log records receipt, decisions and scheduling
per (referral, organization).  All per-pair results here are single
aggregations keyed by (referral, organization), planned with partial
aggregation, so a referral with many stages is combined map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseloom import config
from caseloom.functions import columns as C


def router_ids(organizations: DataFrame, exclude: DataFrame | None = None) -> DataFrame:
    """Undeleted organizations flagged as routers (NULL flag is not a router), column ``id``.

    ``exclude`` (column ``id``) removes organizations that must not count as routers.
    """
    ids = organizations.where(F.col("deletedAt").isNull() & F.col("routingOrg")).select("id")
    if exclude is not None:
        ids = ids.join(exclude.select("id").where(F.col("id").isNotNull()), "id", "left_anti")
    return ids


def owner_changes(versions: DataFrame, key: str = "id", owner: str = "organizationId",
                  order: str = "versionId", at: str = "updatedAt") -> DataFrame:
    """Each version with its previous owner and the previous version's update time."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return versions.select(
        key, order, owner,
        F.lag(owner).over(w).alias("previous_owner"),
        F.lag(at).over(w).alias("previous_at"))


def handoff_events(versions: DataFrame, routers: DataFrame, key: str = "id",
                   owner: str = "organizationId") -> DataFrame:
    """Versions at which ownership moved from a router to a non-router.

    Returns (key, owner, previous_owner, previous_at): the handoff time is the
    previous version's ``updatedAt``.  A first version is never a handoff.
    """
    changes = owner_changes(versions, key, owner)
    flags = routers.select(F.col("id").alias("_rid"), F.lit(True).alias("_is_router"))
    new_owner = flags.select(F.col("_rid").alias(owner), F.col("_is_router").alias("_new_router"))
    old_owner = flags.select(F.col("_rid").alias("previous_owner"),
                             F.col("_is_router").alias("_old_router"))
    marked = changes.join(new_owner, owner, "left").join(old_owner, "previous_owner", "left")
    return (marked
            .where((F.col(owner) != F.col("previous_owner"))
                   & F.col("_old_router") & F.col("_new_router").isNull())
            .select(key, owner, "previous_owner", "previous_at"))


def handoffs(versions: DataFrame, routers: DataFrame, key: str = "id",
             owner: str = "organizationId") -> DataFrame:
    """First handoff time per (referral, receiving organization) and how many there were."""
    return (handoff_events(versions, routers, key, owner)
            .groupBy(key, owner)
            .agg(F.min("previous_at").alias("dt_provider_received"),
                 F.count(F.lit(1)).alias("handoffs")))


def milestones(stages: DataFrame, referral: str = "ServiceReferralId",
               organization: str = "OrganizationId") -> DataFrame:
    """Milestone times per (referral, organization) in one conditional aggregate."""
    t, d, s = F.col("timestamp"), F.col("date"), F.col("StageTypeId")

    def when_stage(stage: int, value):
        return F.when(s == stage, value)

    return stages.groupBy(referral, organization).agg(
        F.max(when_stage(config.STAGE_ACCEPTED, t)).alias("dt_provider_accepted"),
        F.max(when_stage(config.STAGE_REJECTED, t)).alias("dt_provider_rejected"),
        F.min(when_stage(config.STAGE_SCHEDULING_CONFIRMED, d)).alias("dt_first_scheduling_confirmation"),
        F.max(when_stage(config.STAGE_SCHEDULING_CONFIRMED, d)).alias("dt_latest_scheduling_confirmation"),
        F.min(when_stage(config.STAGE_SCHEDULED, t)).alias("dt_first_visit_scheduled"),
        F.min(when_stage(config.STAGE_RESOLVED, t)).alias("dt_provider_resolved"),
        F.nullif(F.count(when_stage(config.STAGE_SCHEDULED, F.lit(1))), F.lit(0)).alias(
            "schedule_attempt_count"))


def latest_decision(df: DataFrame, accepted: str = "dt_provider_accepted",
                    rejected: str = "dt_provider_rejected") -> DataFrame:
    """Adds cd_provider_decision, provider_decision and dt_provider_decision.

    The later (or only) one of accept and reject wins: 1 Accepted, 2 Rejected.
    A tie, or neither, gives NULL.
    """
    a, r = F.col(accepted), F.col(rejected)
    code = (F.when((a.isNull() & r.isNotNull()) | (r > a), F.lit(2))
            .when((a.isNotNull() & r.isNull()) | (a > r), F.lit(1)))
    return (df.withColumn("cd_provider_decision", code)
            .withColumn("provider_decision",
                        F.when(F.col("cd_provider_decision") == 1, F.lit("Accepted"))
                        .when(F.col("cd_provider_decision") == 2, F.lit("Rejected")))
            .withColumn("dt_provider_decision",
                        F.when(F.col("cd_provider_decision") == 1, a)
                        .when(F.col("cd_provider_decision") == 2, r)))


def latest_actor(stages: DataFrame, users: DataFrame, stage: int = config.STAGE_RECEIVED,
                 referral: str = "ServiceReferralId", organization: str = "OrganizationId") -> DataFrame:
    """Users on the latest-created stage of a type per (referral, organization); ties kept.

    Returns (referral, organization, user id, 'last, first').  The latest time
    is a window over the pair's stages of that type (a few rows per pair).
    """
    typed = stages.where(F.col("StageTypeId") == stage).select(
        referral, organization, "UserId", "createdAt")
    latest = F.max("createdAt").over(Window.partitionBy(referral, organization))
    on_latest = typed.withColumn("_latest", latest).where(F.col("createdAt") == F.col("_latest"))
    named = on_latest.join(
        users.select(F.col("id").alias("UserId"), "firstName", "lastName"), "UserId", "inner")
    return named.select(
        referral, organization, F.col("UserId"),
        C.last_comma_first("lastName", "firstName").alias("user_name")).distinct()


def ownership_intervals(versions: DataFrame, as_of: _dt.datetime, key: str = "id",
                        owner: str = "organizationId") -> DataFrame:
    """Intervals during which each organization owned each referral.

    Start is the pair's earliest ``versionCreatedAt``; the end is the next
    pair's start less one millisecond, or ``as_of`` for the last one.  An owner
    that returns (A, B, A) keeps its first start, so B's interval may stay open.
    """
    starts = versions.groupBy(key, owner).agg(F.min("versionCreatedAt").alias("dt_start"))
    w = Window.partitionBy(key).orderBy(F.col("dt_start").asc(), F.col(owner).asc())
    nxt = F.lead("dt_start").over(w)
    return starts.select(
        key, owner, "dt_start",
        F.coalesce(nxt - F.expr("INTERVAL 1 MILLISECOND"), C.timestamp_lit(as_of)).alias("dt_end"))
