"""Provider directory and its bridge tables (county, office, region).

The directory is one row per tenant organization; the bridges come from the
current ingested referral versions the tenant organizations own, so they grow
with the referral history and are de-duplicated by one shuffle each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom import config
from caseloom.functions import columns as C
from caseloom.operators import tenant
from caseloom.plans.base import tenant_service_referral_versions

DIRECTORY_COLUMNS = (
    "id_provider", "provider_name", "provider_contact_name", "provider_contact_phone",
    "provider_contact_email", "billing_address_line1", "billing_address_city",
    "billing_address_state", "billing_address_postal_code", "id_external_provider",
    "fl_visitation_on_saturday", "fl_visitation_on_sunday", "cd_bilingual_support_type",
    "bilingual_support_type", "languages_supported", "cd_holiday_availability_type",
    "holiday_availability_type", "holiday_closed", "fl_searchable", "fl_routing_organization",
    "fl_has_social_workers", "dt_create", "dt_update", "dt_deleted")


def external_provider_id(famlink: str = "famlinkId"):
    """Digits of the agency part (before the first '/') of the external id, as an integer."""
    return C.digits_to_int(F.split_part(F.col(famlink), F.lit("/"), F.lit(1)))


def provider_directory(organizations: DataFrame, contracts: DataFrame) -> DataFrame:
    """Tenant organizations with 1/0/NULL flags, decoded labels and a numeric external id."""
    orgs = tenant.tenant_organizations(organizations, contracts)
    return orgs.select(
        F.col("id").alias("id_provider"), F.col("name").alias("provider_name"),
        F.col("contactName").alias("provider_contact_name"), F.col("phone").alias("provider_contact_phone"),
        F.col("email").alias("provider_contact_email"), F.col("billingAddress").alias("billing_address_line1"),
        F.col("city").alias("billing_address_city"), F.col("state").alias("billing_address_state"),
        F.col("postalCode").alias("billing_address_postal_code"),
        external_provider_id().alias("id_external_provider"),
        C.flag_10null("visitationOnSaturday").alias("fl_visitation_on_saturday"),
        C.flag_10null("visitationOnSunday").alias("fl_visitation_on_sunday"),
        F.col("bilingualSupportTypeId").alias("cd_bilingual_support_type"),
        C.decode("bilingualSupportTypeId", config.BILINGUAL_SUPPORT_LABELS).alias("bilingual_support_type"),
        F.col("languagesSupported").alias("languages_supported"),
        F.col("holidayAvailabilityTypeId").alias("cd_holiday_availability_type"),
        C.decode("holidayAvailabilityTypeId", config.HOLIDAY_AVAILABILITY_LABELS).alias(
            "holiday_availability_type"),
        F.col("holidaysClosed").alias("holiday_closed"),
        C.flag_10null("searchable").alias("fl_searchable"),
        C.flag_10null("routingOrg").alias("fl_routing_organization"),
        C.flag_10null("hasSocialWorkers").alias("fl_has_social_workers"),
        F.col("createdAt").alias("dt_create"), F.col("updatedAt").alias("dt_update"),
        F.col("deletedAt").alias("dt_deleted"))


def _current_ingested_tenant_versions(referrals: DataFrame, contracts: DataFrame) -> DataFrame:
    kept = tenant_service_referral_versions(referrals, contracts)
    return kept.where(F.col("isCurrentVersion") & (F.col("formVersion") == "Ingested"))


def office_code(office: str = "dshsOffice"):
    """Digits in parentheses of an office label such as 'Lakeview (712)', as an integer."""
    inner = F.regexp_extract(F.col(office), r"\(([0-9].*)\)", 1)
    return F.nullif(inner, F.lit("")).try_cast("int")


def provider_office_lookup(referrals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Distinct (provider, office) on current ingested tenant versions, deleted versions included."""
    pairs = _current_ingested_tenant_versions(referrals, contracts).select(
        "organizationId", "dshsOffice").distinct()
    return pairs.select(F.col("organizationId").alias("id_provider"), office_code().alias("cd_office"),
                        F.col("dshsOffice").alias("office"))


def provider_region_lookup(referrals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Distinct (provider, region) on current ingested tenant versions, without region 7 or NULL."""
    pairs = (_current_ingested_tenant_versions(referrals, contracts)
             .where(F.col("regionId").isNotNull() & (F.col("regionId") != config.SKIPPED_REGION_ID))
             .select("organizationId", "regionId").distinct())
    return pairs.select(F.col("organizationId").alias("id_provider"), F.col("regionId").alias("cd_region"),
                        F.concat(F.lit("Region "), F.col("regionId").cast("string")).alias("region"))


def provider_county_lookup(organizations: DataFrame, contracts: DataFrame,
                           organization_counties: DataFrame, counties: DataFrame) -> DataFrame:
    """Bridge from tenant organizations to the counties they serve.

    ``organization_counties`` holds (organizationId, countyId) and ``counties``
    (id, name).
    """
    orgs = tenant.tenant_organizations(organizations, contracts).select(F.col("id").alias("organizationId"))
    named = organization_counties.join(counties.select(F.col("id").alias("countyId"), "name"), "countyId")
    return named.join(orgs, "organizationId", "inner").select(
        F.col("organizationId").alias("id_provider"), F.col("countyId").alias("cd_county"),
        F.col("name").alias("county"))
