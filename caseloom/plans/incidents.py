"""Incident marts: reports, involved parties and actions taken.

Incidents are kept when their referral is not excluded; the report mart then
requires a live ingested tenant version of the referral, a provider directory
row and both the approving and submitting user (inner joins, as the incident
reports have always been published).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom import config
from caseloom.functions import columns as C
from caseloom.operators import versions
from caseloom.operators.roster import roster
from caseloom.plans import base
from caseloom.plans.providers import external_provider_id, provider_directory

REPORT_COLUMNS = (
    "id_incident_report", "id_visitation_referral", "incident_narrative", "dt_reported",
    "dt_incident", "office", "id_provider", "provider_name", "provider_contact_name",
    "provider_contact_phone", "id_external_provider", "name_worker", "id_case", "case_name",
    "name_staff_reported_to", "phone_staff_reported_to", "email_staff_reported_to",
    "contact_method", "submitted_by_name", "approved_by_name", "dt_approved")


def _tenant_incidents(incidents: DataFrame, referrals: DataFrame, contracts: DataFrame,
                      excluded: DataFrame | None = None) -> DataFrame:
    if excluded is None:
        excluded = base.excluded_referral_ids(referrals, contracts)
    return base.tenant_incident_report_rows(incidents, excluded)


def incident_report(incidents: DataFrame, referrals: DataFrame, organizations: DataFrame,
                    contracts: DataFrame, users: DataFrame, draft: bool = False,
                    excluded: DataFrame | None = None) -> DataFrame:
    """Incidents on live ingested tenant referrals with provider, case, staff and user names.

    ``draft=True`` gives the unfinished variant: any form version of the
    referral's live versions, owned by any organization, with the provider
    taken from the whole organization table.
    """
    rows = _tenant_incidents(incidents, referrals, contracts, excluded)
    if draft:
        current = versions.live(referrals)
        directory_source = organizations
    else:
        current = versions.ingested(versions.live(base.tenant_service_referral_versions(referrals, contracts)))
        directory_source = None
    current = current.select(
        F.col("id").alias("serviceReferralId"), F.col("dshsOffice").alias("office"),
        F.col("organizationId").alias("id_provider"),
        C.first_space_last("socialWorkerFirstName", "socialWorkerLastName").alias("name_worker"),
        F.col("caseNumber").alias("id_case"),
        C.first_space_last("caseDetailsFirstName", "caseDetailsLastName").alias("case_name"))
    if directory_source is None:
        directory = provider_directory(organizations, contracts)
    else:
        directory = directory_source.select(
            F.col("id").alias("id_provider"), F.col("name").alias("provider_name"),
            F.col("contactName").alias("provider_contact_name"), F.col("phone").alias("provider_contact_phone"),
            external_provider_id().alias("id_external_provider"))
    directory = directory.select("id_provider", "provider_name", "provider_contact_name",
                                 "provider_contact_phone", "id_external_provider")
    names = users.select("id", C.first_space_last("firstName", "lastName").alias("_name"))
    approvers = names.select(F.col("id").alias("approvedById"), F.col("_name").alias("approved_by_name"))
    submitters = names.select(F.col("id").alias("submittedById"), F.col("_name").alias("submitted_by_name"))
    joined = (rows.join(current, "serviceReferralId", "inner")
              .join(directory, "id_provider", "inner")
              .join(approvers, "approvedById", "inner")
              .join(submitters, "submittedById", "inner"))
    return joined.select(
        F.col("id").alias("id_incident_report"), F.col("serviceReferralId").alias("id_visitation_referral"),
        F.col("incidentNarrative").alias("incident_narrative"), F.col("createdAt").alias("dt_reported"),
        F.col("date").alias("dt_incident"), "office", "id_provider", "provider_name",
        "provider_contact_name", "provider_contact_phone", "id_external_provider", "name_worker",
        "id_case", "case_name",
        C.first_space_last("staffNotifiedFirstName", "staffNotifiedLastName").alias("name_staff_reported_to"),
        F.col("staffNotifiedPhone").alias("phone_staff_reported_to"),
        F.col("staffNotifiedEmail").alias("email_staff_reported_to"),
        F.col("staffNotifiedByMeans").alias("contact_method"),
        "submitted_by_name", "approved_by_name",
        C.utc_date("approvedAt").alias("dt_approved"))


def child_persons(referrals: DataFrame, contracts: DataFrame | None = None) -> DataFrame:
    """Distinct (referral, person id, lower-cased names) of children on live ingested versions
    (tenant-owned versions when ``contracts`` is given)."""
    source = referrals if contracts is None else base.tenant_service_referral_versions(referrals, contracts)
    kids = roster(versions.live_ingested(source)).where(
        (F.col("role") == config.ROLE_CHILD[0]) & F.col("id_person").isNotNull())
    return kids.select(
        F.col("id_visitation_referral").alias("_ref"), F.col("id_person").alias("_person"),
        F.lower("first_name").alias("_first"), F.lower("last_name").alias("_last")).distinct()


def incident_report_participant(parties: DataFrame, incident_mart: DataFrame, referrals: DataFrame,
                                party_types: DataFrame | None = None,
                                drop_deleted_parties: bool = False,
                                role_from_text: bool = False,
                                contracts: DataFrame | None = None) -> DataFrame:
    """Parties of dated incidents with age at the incident, role label and child person id.

    A party of type 1 (child) is linked by lower-cased first and last name to
    the children of the incident's referral; namesakes fan out.  The role label
    comes from the non-deleted party types when given.
    """
    dated = (incident_mart.where(F.col("dt_incident").isNotNull())
             .select(F.col("id_incident_report").alias("unusualIncidentReportId"),
                     F.col("id_visitation_referral").alias("_incident_ref"), "dt_incident")
             .distinct())
    rows = parties
    if drop_deleted_parties:
        rows = rows.where(F.col("deletedAt").isNull())
    joined = rows.join(dated, "unusualIncidentReportId", "inner")
    kids = child_persons(referrals, contracts)
    link = ((joined["_incident_ref"] == kids["_ref"]) & (F.lower(joined["lastName"]) == kids["_last"])
            & (F.lower(joined["firstName"]) == kids["_first"])
            & (joined["involvedPartyTypeId"] == config.CHILD_PARTY_TYPE_ID))
    linked = joined.join(kids, link, "left")
    if role_from_text:
        linked = linked.withColumn("role", F.col("otherInvolvedPartyType"))
    elif party_types is not None:
        labels = party_types.where(F.col("deletedAt").isNull()).select(
            F.col("id").cast("int").alias("involvedPartyTypeId"), F.col("name").alias("role"))
        linked = linked.join(labels, "involvedPartyTypeId", "left")
    else:
        linked = linked.withColumn("role", F.lit(None).cast("string"))
    return linked.select(
        F.col("id").alias("id_incident_report_participant"),
        F.col("unusualIncidentReportId").alias("id_incident_report"),
        F.col("_person").try_cast("long").alias("id_person"),
        F.concat(F.col("lastName"), F.lit(", "), F.col("firstName")).alias("name"),
        F.col("involvedPartyTypeId").alias("cd_role"), "role",
        F.col("birthDate").alias("birthdate"),
        C.whole_years_between("dt_incident", "birthDate").alias("age"))


def incident_report_action(actions: DataFrame, action_types: DataFrame,
                           incident_mart: DataFrame | None = None,
                           require_type: bool = False) -> DataFrame:
    """Non-deleted actions with their label and free text.

    With ``incident_mart`` only actions of those incidents are kept; without it
    every non-deleted action is reported.  ``require_type`` drops actions whose
    type is unknown (the draft variant's inner join).
    """
    live = actions.where(F.col("deletedAt").isNull())
    if incident_mart is not None:
        ids = incident_mart.select(F.col("id_incident_report").alias("unusualIncidentReportId")).distinct()
        live = live.join(ids, "unusualIncidentReportId", "inner")
    labels = action_types.select(F.col("id").cast("int").alias("actionTakenId"), F.col("name").alias("action_taken"))
    labeled = live.join(labels, "actionTakenId", "inner" if require_type else "left")
    return labeled.select(
        F.col("id").alias("id_incident_report_action"),
        F.col("unusualIncidentReportId").alias("id_incident_report"),
        F.col("actionTakenId").alias("cd_action_taken"), "action_taken",
        F.col("otherActionTaken").alias("other_action_taken"))
