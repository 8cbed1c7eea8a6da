"""Tenant base layer: the raw extracts cut down to the tenant's rows.

Each function takes raw DataFrames and returns one base table.  Soft-deleted
rows are kept everywhere; the marts decide what "live" means.  The exclusion
set (referrals none of whose versions the tenant owns) is computed once and
shared by the stage, report and incident tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseloom.operators import tenant
from caseloom.operators.skew import hot_keys


UNIQUE_KEY_METADATA = "caseloom.uniqueKey"


def dedupe_copies(df: DataFrame, key: str) -> DataFrame:
    """Drop rows delivered twice.

    The extracts promise that rows sharing ``key`` are identical copies, so
    deduplicating on the key alone equals a whole-row DISTINCT, while the
    columns a plan does not use are still pruned from the scan.  Callers apply
    their row filters first, so the filters reach the scan and fewer rows are
    shuffled.  A table already staged without copies (see ``mark_unique``)
    is passed through without a shuffle.
    """
    if df.schema[key].metadata.get(UNIQUE_KEY_METADATA):
        return df
    return df.dropDuplicates([key])


def mark_unique(df: DataFrame, key: str) -> DataFrame:
    """Copies dropped, with the key column marked so later steps skip the work.

    The mark is column metadata, which parquet keeps when the table is
    written and read back.
    """
    return df.dropDuplicates([key]).withMetadata(key, {UNIQUE_KEY_METADATA: True})


def tenant_organizations(organizations: DataFrame, contracts: DataFrame) -> DataFrame:
    """Organizations holding a contract of the tenant owner, deleted ones included."""
    return tenant.tenant_organizations(organizations, contracts).select(
        F.col("id"), F.col("name"), F.col("routingOrg").alias("routing_org"),
        F.col("famlinkId").alias("famlink_id"), F.col("regionId").alias("region_id"),
        F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"),
        F.col("deletedAt").alias("deleted_at"))


def tenant_organization_locations(organizations: DataFrame, contracts: DataFrame,
                                  locations: DataFrame) -> DataFrame:
    """Locations (id, organizationId, name, address, primaryLocation, audit) of tenant organizations."""
    orgs = tenant.tenant_organizations(organizations, contracts)
    return locations.join(orgs.select(F.col("id").alias("organizationId")), "organizationId",
                          "left_semi").select(
        F.col("id"), F.col("organizationId").alias("organization_id"), F.col("name"),
        F.col("streetAddress").alias("street_address"), F.col("city"), F.col("state"),
        F.col("postalCode").alias("postal_code"), F.col("primaryLocation").alias("primary_location"),
        F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"),
        F.col("deletedAt").alias("deleted_at"))


SERVICE_TYPE_FLAGS = (
    ("is_sibling_visit", "Sibling"),
    ("is_parent_child_visit", "Parent / Child"),
    ("is_transportation_only_visit", "Transportation Only"),
    ("is_parent_child_visit_with_transport", "Parent / Child with Transportation"),
    ("is_sibling_visit_with_transport", "Sibling with Transportation"),
)


def tenant_service_referral_versions(referrals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Raw referral versions owned by tenant organizations, all raw columns kept."""
    return tenant.tenant_versions(referrals, tenant.tenant_organization_ids(contracts))


def tenant_service_referrals(referrals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Tenant-owned referral versions with type flags and a rank taken after the filter."""
    kept = tenant_service_referral_versions(referrals, contracts)
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.col("versionId").asc()))
    return kept.select(
        F.col("versionId").alias("version_id"), F.col("id"),
        F.col("organizationId").alias("organization_id"),
        F.col("isCurrentVersion").alias("is_current_version"),
        F.col("deletedAt").alias("deleted_at"),
        (F.col("formVersion") == "Ingested").alias("is_ingested"),
        *[(F.col("serviceType") == label).alias(name) for name, label in SERVICE_TYPE_FLAGS],
        rank.cast("int").alias("version_rank"))


def excluded_referral_ids(referrals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Referral ids none of whose versions is owned by a tenant organization."""
    return tenant.excluded_ids(referrals, tenant.tenant_organization_ids(contracts)).select(
        F.col("id").cast("long").alias("id"))


def tenant_timeline_stages(stages: DataFrame, excluded: DataFrame) -> DataFrame:
    """Distinct stages whose referral is not excluded; orphans of unknown referrals stay."""
    kept = tenant.not_in(dedupe_copies(stages, "id"), "ServiceReferralId", excluded)
    return kept.select(
        F.col("id"), F.col("ServiceReferralId").alias("service_referral_id"),
        F.col("OrganizationId").alias("organization_id"), F.col("UserId").alias("user_id"),
        F.col("StageTypeId").alias("stage_type_id"), F.col("date"), F.col("timestamp"),
        F.col("isEdit").alias("is_edit"), F.col("createdAt").alias("created_at"),
        F.col("deletedAt").alias("deleted_at"))


def tenant_visit_report_versions(reports: DataFrame, excluded: DataFrame) -> DataFrame:
    """Distinct raw report versions whose referral is not excluded, raw columns kept."""
    hot = hot_keys(reports, "serviceReferralId")
    return tenant.not_in(dedupe_copies(reports, "versionId"), "serviceReferralId", excluded, nullable=False, hot=hot)


def tenant_visit_reports(reports: DataFrame, excluded: DataFrame) -> DataFrame:
    """Report versions of non-excluded referrals, every version kept."""
    return tenant_visit_report_versions(reports, excluded).select(
        F.col("versionId").alias("version_id"), F.col("id"),
        F.col("serviceReferralId").alias("service_referral_id"),
        F.col("isCurrentVersion").alias("is_current_version"),
        F.col("formVersion").alias("form_version"), F.col("state"),
        F.col("reportType").alias("report_type"), F.col("date"),
        F.col("deletedAt").alias("deleted_at"))


def tenant_incident_report_rows(incidents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Raw incident rows of non-excluded referrals."""
    return tenant.not_in(incidents, "serviceReferralId", excluded)


def tenant_incident_reports(incidents: DataFrame, excluded: DataFrame) -> DataFrame:
    return tenant_incident_report_rows(incidents, excluded).select(
        F.col("id"), F.col("serviceReferralId").alias("service_referral_id"), F.col("date"),
        F.col("approvedAt").alias("approved_at"), F.col("approvedById").alias("approved_by_id"),
        F.col("submittedById").alias("submitted_by_id"), F.col("deletedAt").alias("deleted_at"))


def tenant_incident_party_rows(parties: DataFrame, incident_rows: DataFrame) -> DataFrame:
    """Raw party rows of the tenant incidents."""
    ids = incident_rows.select(F.col("id").alias("unusualIncidentReportId"))
    return parties.join(ids, "unusualIncidentReportId", "left_semi")


def tenant_incident_parties(parties: DataFrame, incident_rows: DataFrame) -> DataFrame:
    return tenant_incident_party_rows(parties, incident_rows).select(
        F.col("id"), F.col("unusualIncidentReportId").alias("incident_report_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        F.col("birthDate").alias("birth_date"), F.col("involvedPartyTypeId").alias("party_type_id"),
        F.col("otherInvolvedPartyType").alias("other_party_type"),
        F.col("deletedAt").alias("deleted_at"))


def stage_types_copy(stage_types: DataFrame) -> DataFrame:
    return stage_types.select(
        F.col("id"), F.col("name"), F.col("label"), F.col("defaultOrder").alias("default_order"),
        F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"),
        F.col("deletedAt").alias("deleted_at"))


def dimension_copy(types: DataFrame) -> DataFrame:
    """Copy of an id/name/defaultOrder dimension with its audit columns."""
    return types.select(
        F.col("id").cast("int").alias("id"), F.col("name"),
        F.col("defaultOrder").cast("int").alias("default_order"),
        F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"),
        F.col("deletedAt").alias("deleted_at"))

