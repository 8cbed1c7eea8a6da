"""Referral workflow tables: handoffs, milestones, decisions, coordinators,
ownership intervals and the referral-provider mart.

Inputs are raw DataFrames; stages delivered twice are dropped on their id
(the extract promises such rows are identical copies).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions import columns as C
from caseloom.operators import tenant, versions, workflow
from caseloom.plans.base import dedupe_copies


def _stages(stages: DataFrame) -> DataFrame:
    return dedupe_copies(stages.where(F.col("ServiceReferralId").isNotNull()), "id")


def ever_deleted_referrals(referrals: DataFrame) -> DataFrame:
    """Referral ids with some soft-deleted version, and how many."""
    return (referrals.groupBy("id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count("deletedAt").alias("deleted_versions"),
                 F.min("deletedAt").alias("dt_first_deleted"))
            .where(F.col("deleted_versions") > 0))


def provider_handoffs(referrals: DataFrame, organizations: DataFrame) -> DataFrame:
    """First time each referral was handed from a router to each receiving provider."""
    handed = workflow.handoffs(versions.ingested(referrals), workflow.router_ids(organizations))
    return handed.select(F.col("id"), F.col("organizationId").alias("id_organization"),
                         "dt_provider_received", "handoffs")


def referral_stage_milestones(stages: DataFrame) -> DataFrame:
    """Milestone times per (referral, organization), deleted and edited stages included."""
    m = workflow.milestones(_stages(stages))
    return m.select(
        F.col("ServiceReferralId").alias("id_visitation_referral"),
        F.col("OrganizationId").alias("id_organization"),
        "dt_provider_accepted", "dt_provider_rejected", "dt_first_scheduling_confirmation",
        "dt_latest_scheduling_confirmation", "dt_first_visit_scheduled", "dt_provider_resolved",
        "schedule_attempt_count")


def provider_decisions(stages: DataFrame) -> DataFrame:
    """Final accept or reject of each organization on each referral."""
    decided = (_stages(stages).where(F.col("StageTypeId").isin(8, 12))
               .groupBy("ServiceReferralId", "OrganizationId")
               .agg(F.max(F.when(F.col("StageTypeId") == 8, F.col("timestamp"))).alias("dt_provider_accepted"),
                    F.max(F.when(F.col("StageTypeId") == 12, F.col("timestamp"))).alias("dt_provider_rejected")))
    return workflow.latest_decision(decided).select(
        F.col("ServiceReferralId").alias("id_visitation_referral"),
        F.col("OrganizationId").alias("id_organization"),
        "cd_provider_decision", "provider_decision", "dt_provider_decision")


def referral_coordinators(stages: DataFrame, users: DataFrame) -> DataFrame:
    """User on the most recently created Received stage per (referral, organization)."""
    actors = workflow.latest_actor(_stages(stages), users)
    return actors.select(
        F.col("ServiceReferralId").alias("id_visitation_referral"),
        F.col("OrganizationId").alias("id_organization"),
        F.col("UserId").alias("id_visit_coordinator"),
        F.col("user_name").alias("visit_coordinator_name"))


def provider_ownership_intervals(referrals: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Ownership intervals over non-deleted ingested versions."""
    kept = versions.ingested(referrals).where(F.col("deletedAt").isNull())
    return workflow.ownership_intervals(kept, as_of).select(
        "id", F.col("organizationId").alias("organization_id"), "dt_start", "dt_end")


def famlink_part(famlink: str, part: int):
    """Digits of one part of an 'agency/finance' external id as an integer; none gives NULL."""
    return C.digits_to_int(F.split_part(F.col(famlink), F.lit("/"), F.lit(part)))


def visitation_referral_provider(referrals: DataFrame, stages: DataFrame, organizations: DataFrame,
                                 contracts: DataFrame, users: DataFrame,
                                 excluded: DataFrame | None = None) -> DataFrame:
    """Which provider received each referral, when, and whether it accepted it.

    One row per (referral, holding organization) from that pair's last-updated
    ingested versions (ties kept), for referrals the tenant owns and that were
    never deleted among their ingested versions.
    """
    if excluded is None:
        excluded = tenant.excluded_ids(referrals, tenant.tenant_organization_ids(contracts))
    ing = versions.never_deleted(versions.ingested(referrals))
    ing = tenant.not_in(ing, "id", excluded, nullable=False)
    last = versions.at_group_maximum(ing, ["id", "organizationId"], "updatedAt")

    orgs = organizations.select("id", "name", "famlinkId")
    routers = orgs.select(F.col("id").alias("routingOrganizationId"),
                          F.col("name").alias("routing_organization_name"))
    providers = orgs.select(F.col("id").alias("organizationId"), F.col("name").alias("provider_name"),
                            "famlinkId")

    st = _stages(stages)
    decided = (workflow.milestones(st)
               .select(F.col("ServiceReferralId").alias("id"),
                       F.col("OrganizationId").alias("organizationId"),
                       "dt_provider_accepted", "dt_provider_rejected"))
    coordinators = workflow.latest_actor(st, users).select(
        F.col("ServiceReferralId").alias("id"), F.col("OrganizationId").alias("routingOrganizationId"),
        F.col("UserId").alias("id_visit_coordinator"), F.col("user_name").alias("visit_coordinator_name"))
    received = workflow.handoffs(versions.ingested(referrals), workflow.router_ids(organizations)).select(
        "id", "organizationId", "dt_provider_received")

    joined = (last.join(routers, "routingOrganizationId", "inner")
              .join(providers, "organizationId", "inner")
              .join(decided, ["id", "organizationId"], "left")
              .join(coordinators, ["id", "routingOrganizationId"], "left")
              .join(received, ["id", "organizationId"], "left"))
    decided_rows = workflow.latest_decision(joined)
    return decided_rows.select(
        F.concat_ws("_", F.col("id").cast("string"), F.col("organizationId").cast("string"))
        .alias("id_visitation_referral_provider"),
        F.col("id").alias("id_visitation_referral"),
        F.col("visitPlanId").try_cast("int").alias("id_visit_plan"),
        F.col("id_visit_coordinator"),
        F.col("routingOrganizationId").alias("id_routing_organization"),
        F.col("routing_organization_name"),
        F.col("visit_coordinator_name"),
        F.col("organizationId").alias("id_provider"),
        F.col("provider_name"),
        famlink_part("famlinkId", 1).alias("id_provider_org_agency"),
        famlink_part("famlinkId", 2).alias("id_provider_org_fin"),
        F.col("createdAt").alias("dt_referral_received"),
        F.col("startDate").alias("dt_start"),
        F.col("endDate").alias("dt_end"),
        F.col("dt_provider_received"),
        F.col("dt_provider_decision"),
        F.col("cd_provider_decision"),
        F.col("provider_decision"))
