"""One entry point per table: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` is a folder holding the raw extracts as ``<table>.parquet``.
Each job reads the raw tables it needs with their declared schemas and returns
the lazy result; writing is left to the refresh jobs in ``caseloom.plans.refresh``
or to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.plans import (assessments, audits, base, billing, caseload, episodes, identities, incidents, marts, metrics,
                            providers, referrals, refresh, staffing, transitions, visits)
from caseloom.streaming import current_state
from caseloom.session import as_of, job_folder, run_folder
from caseloom.sources.readers import RawTables


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


# ------------------------------------------------------------------ base layer

def tenant_organizations(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return base.tenant_organizations(r.organizations, r.organization_contracts)


def tenant_service_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return base.tenant_service_referrals(r.service_referrals, r.organization_contracts)


def excluded_referral_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return base.excluded_referral_ids(r.service_referrals, r.organization_contracts)


def tenant_timeline_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    excluded = base.excluded_referral_ids(r.service_referrals, r.organization_contracts)
    return base.tenant_timeline_stages(r.timeline_stages, excluded)


def tenant_visit_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    excluded = base.excluded_referral_ids(r.service_referrals, r.organization_contracts)
    return base.tenant_visit_reports(r.visit_reports, excluded)


def tenant_incident_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    excluded = base.excluded_referral_ids(r.service_referrals, r.organization_contracts)
    return base.tenant_incident_reports(r.incident_reports, excluded)


def tenant_incident_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    excluded = base.excluded_referral_ids(r.service_referrals, r.organization_contracts)
    incidents = base.tenant_incident_report_rows(r.incident_reports, excluded)
    return base.tenant_incident_parties(r.incident_parties, incidents)


def stage_types_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    return base.stage_types_copy(_raw(spark, source_dir).stage_types)


# ------------------------------------------------------------------ referral workflow

def ever_deleted_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    return referrals.ever_deleted_referrals(_raw(spark, source_dir).service_referrals)


def provider_handoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return referrals.provider_handoffs(r.service_referrals, r.organizations)


def referral_stage_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    return referrals.referral_stage_milestones(_raw(spark, source_dir).timeline_stages)


def provider_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return referrals.provider_decisions(_raw(spark, source_dir).timeline_stages)


def referral_coordinators(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return referrals.referral_coordinators(r.timeline_stages, r.staff_users)


def provider_ownership_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return referrals.provider_ownership_intervals(_raw(spark, source_dir).service_referrals,
                                                  as_of(spark))


def visitation_referral_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return referrals.visitation_referral_provider(
        r.service_referrals, r.timeline_stages, r.organizations, r.organization_contracts,
        r.staff_users)


# ------------------------------------------------------------------ rosters and visit reports

def referral_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.referral_roster(_raw(spark, source_dir).service_referrals)


def reconciled_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.reconciled_roster(_raw(spark, source_dir).service_referrals)


def referral_safety_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.referral_safety_profile(_raw(spark, source_dir).service_referrals)


def visit_checklist(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.visit_checklist(_raw(spark, source_dir).visit_reports)


def visit_absence_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return visits.visit_absence_flags(r.visit_reports, r.service_referrals)


def visit_travel_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.visit_travel_totals(_raw(spark, source_dir).visit_reports)


def transport_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return visits.transport_detail(r.visit_reports, r.service_referrals, r.organization_contracts,
                                   r.staff_users)


def report_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.report_version_history(_raw(spark, source_dir).visit_reports)


# ------------------------------------------------------------------ providers and incidents

def provider_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return providers.provider_directory(r.organizations, r.organization_contracts)


def provider_office_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return providers.provider_office_lookup(r.service_referrals, r.organization_contracts)


def provider_region_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return providers.provider_region_lookup(r.service_referrals, r.organization_contracts)


def incident_report(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return incidents.incident_report(r.incident_reports, r.service_referrals, r.organizations,
                                     r.organization_contracts, r.staff_users)


def _plain(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def _incident_types(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    return _plain(spark, source_dir, "incident_types").where(F.col("kind") == kind)


def incident_party_types_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The types that label involved parties, deleted ones included."""
    types = _incident_types(spark, source_dir, "party")
    return base.dimension_copy(types).withColumn("id", F.col("id").cast("long"))


def incident_action_types_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The types that label actions taken, deleted ones included."""
    types = _incident_types(spark, source_dir, "action")
    return base.dimension_copy(types).withColumn("id", F.col("id").cast("long"))


def incident_report_participant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Involved parties of dated tenant incidents."""
    r = _raw(spark, source_dir)
    return incidents.incident_report_participant(
        r.incident_parties, incident_report(spark, source_dir), r.service_referrals,
        _incident_types(spark, source_dir, "party"), contracts=r.organization_contracts)


def incident_report_action(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actions taken on the tenant's incidents."""
    return incidents.incident_report_action(
        _plain(spark, source_dir, "incident_actions"), _incident_types(spark, source_dir, "action"),
        incident_report(spark, source_dir))


def incident_report_action_unscoped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actions taken on any incident."""
    return incidents.incident_report_action(
        _plain(spark, source_dir, "incident_actions"), _incident_types(spark, source_dir, "action"))


def incident_report_draft(spark: SparkSession, source_dir: str) -> DataFrame:
    """The draft incident mart: any form version, any owner, all organizations."""
    r = _raw(spark, source_dir)
    return incidents.incident_report(r.incident_reports, r.service_referrals, r.organizations,
                                     r.organization_contracts, r.staff_users, draft=True)


def incident_report_participant_draft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undeleted parties of the draft mart's incidents, with the role as it was typed in."""
    r = _raw(spark, source_dir)
    return incidents.incident_report_participant(
        r.incident_parties, incident_report_draft(spark, source_dir), r.service_referrals,
        drop_deleted_parties=True, role_from_text=True)


def incident_report_action_draft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actions of a known type taken on the draft mart's incidents."""
    return incidents.incident_report_action(
        _plain(spark, source_dir, "incident_actions"), _incident_types(spark, source_dir, "action"),
        incident_report_draft(spark, source_dir), require_type=True)


def tenant_organization_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations of the tenant's organizations."""
    r = _raw(spark, source_dir)
    return base.tenant_organization_locations(
        r.organizations, r.organization_contracts, _plain(spark, source_dir, "organization_locations"))


def provider_county_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counties that each tenant provider serves from any of its locations."""
    r = _raw(spark, source_dir)
    served = _plain(spark, source_dir, "organization_locations").where("deletedAt is null").select(
        "organizationId", F.explode("countiesServed").alias("county")).where("county.id is not null")
    bridge = served.select("organizationId", F.col("county.id").alias("countyId")).distinct()
    counties = served.groupBy(F.col("county.id").alias("id")).agg(F.min("county.name").alias("name"))
    return providers.provider_county_lookup(r.organizations, r.organization_contracts, bridge, counties)


# ------------------------------------------------------------------ checks

def key_uniqueness_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return audits.key_uniqueness_audit(r.organizations, r.service_referrals, r.timeline_stages,
                                       r.visit_reports, r.incident_reports, r.incident_parties,
                                       r.organization_contracts)


def raw_json_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per JSON column; the unparseable rows are written to a quarantine table first."""
    r = _raw(spark, source_dir)
    checks = audits.json_checks(r.service_referrals, r.visit_reports)
    quarantine = run_folder(spark, "json_quarantine", source_dir)
    audits.json_quarantine(checks).write.parquet(quarantine)
    return audits.json_validation_counts(checks)


# ------------------------------------------------------------------ removal episodes

def referral_end_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return episodes.referral_end_dates(r.service_referrals, r.timeline_stages, r.stage_types)


def child_opd_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return episodes.child_opd_backfill(r.service_referrals, r.organization_contracts)


def removal_episode_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return episodes.removal_episode_imputation(r.service_referrals, r.organization_contracts,
                                               r.referral_routes)


def _child_referral_episode(r: RawTables, spark: SparkSession) -> DataFrame:
    return episodes.child_referral_episode(r.service_referrals, r.organization_contracts,
                                           r.referral_routes, r.timeline_stages, r.stage_types,
                                           r.visit_reports, as_of(spark))


def child_referral_episode(spark: SparkSession, source_dir: str) -> DataFrame:
    return _child_referral_episode(_raw(spark, source_dir), spark)


def child_first_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    rows = episodes.removal_episode_imputation(r.service_referrals, r.organization_contracts,
                                               r.referral_routes)
    return episodes.child_first_contact(rows, r.visit_reports)


def child_removal_episode(spark: SparkSession, source_dir: str) -> DataFrame:
    return episodes.child_removal_episode(_child_referral_episode(_raw(spark, source_dir), spark))


def child_removal_supervision_level(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return episodes.child_removal_supervision_level(_child_referral_episode(r, spark),
                                                    r.service_referrals, r.visit_reports)


def supervision_level_deviations(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return episodes.supervision_level_deviations(_child_referral_episode(r, spark),
                                                 r.service_referrals, r.visit_reports)


# ------------------------------------------------------------------ assessments

def active_assessment_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessments.active_assessment_cases(_raw(spark, source_dir).assessment_cases)


def family_functioning_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return assessments.family_functioning_ratings(r.cansforms, r.assessment_cases)


def caregiver_advocacy_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return assessments.caregiver_advocacy_ratings(r.cansforms, r.assessment_cases)


def child_functioning_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return assessments.child_functioning_ratings(r.cansforms, r.assessment_cases)


def caregiver_functioning_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return assessments.caregiver_functioning_ratings(r.cansforms, r.assessment_cases)


def assessment_rating_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return assessments.assessment_rating_counts(r.cansforms, r.assessment_cases)


def assessment_case_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessments.assessment_case_assignments(_raw(spark, source_dir).cansforms)


def assessment_common(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return assessments.assessment_common(r.cansforms, r.assessment_cases)


def assessment_ratings_wide_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return assessments.assessment_ratings_wide_legacy(r.cansforms, r.assessment_cases)


# ------------------------------------------------------------------ referral and visit marts

def _visitation_referral(r: RawTables) -> DataFrame:
    return marts.visitation_referral(r.service_referrals, r.timeline_stages, r.organizations,
                                     r.organization_contracts, r.staff_users, r.visit_reports)


def visitation_referral(spark: SparkSession, source_dir: str) -> DataFrame:
    return _visitation_referral(_raw(spark, source_dir))


def _visitation_referral_participant(r: RawTables) -> DataFrame:
    return marts.visitation_referral_participant(r.service_referrals, r.organization_contracts)


def visitation_referral_participant(spark: SparkSession, source_dir: str) -> DataFrame:
    return _visitation_referral_participant(_raw(spark, source_dir))


def _action_log(r: RawTables) -> DataFrame:
    return marts.visitation_referral_action_log(r.service_referrals, r.timeline_stages, r.organizations,
                                                r.organization_contracts, r.referral_routes, r.stage_types)


def visitation_referral_action_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return _action_log(_raw(spark, source_dir))


def visit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per live report, with the provider and supervisor of its time."""
    r = _raw(spark, source_dir)
    return marts.visit_report(
        r.service_referrals, r.visit_reports, r.organization_contracts, r.staff_users,
        _visitation_referral(r), _action_log(r), _child_referral_episode(r, spark),
        _plain(spark, source_dir, "user_assignments"))


def visit_report_participant(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return marts.visit_report_participant(r.service_referrals, r.visit_reports, r.organization_contracts,
                                          _visitation_referral_participant(r))


def attendee_roster_links(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return marts.attendee_roster_links(r.service_referrals, r.visit_reports)


def guarded_visit_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per live report version: the owning provider's milestones that are not after the visit."""
    r = _raw(spark, source_dir)
    return marts.guarded_visit_milestones(r.service_referrals, r.visit_reports, r.organization_contracts, _action_log(r))


def assessment_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return assessments.assessment_providers(
        r.assessment_cases, assessments.provider_directory_from_organizations(r.organizations))


# ------------------------------------------------------------------ refresh and delivery
# These jobs write under the session's shared output folder (caseloom.outputDir,
# else spark.checkpoint.dir) and return their manifest.  A job has one folder per
# source: a rerun publishes a new run there, and the stream resumes.  Only the
# legacy load, which never replaces a table, takes a fresh folder each time.

def base_layer_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.base_layer_refresh(spark, _raw(spark, source_dir), job_folder(spark, "base", source_dir), as_of(spark))


def mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all marts as one published run."""
    return refresh.mart_refresh(
        spark, _raw(spark, source_dir), job_folder(spark, "marts", source_dir), as_of(spark),
        assignments=_plain(spark, source_dir, "user_assignments"),
        party_types=_incident_types(spark, source_dir, "party"),
        extra={
            "provider_county_lookup": lambda _: provider_county_lookup(spark, source_dir),
            "incident_report_action": lambda incident_mart: incidents.incident_report_action(
                _plain(spark, source_dir, "incident_actions"), _incident_types(spark, source_dir, "action"),
                incident_mart),
        })


def mart_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the marts, then export the published run as dated CSV folders."""
    marts_root = job_folder(spark, "marts", source_dir)
    stamp = as_of(spark)
    mart_refresh(spark, source_dir)
    return refresh.mart_csv_export(spark, marts_root, job_folder(spark, "csv_export", source_dir), stamp.date(), stamp)


def assessment_ratings_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.assessment_ratings_export(spark, _raw(spark, source_dir),
                                             job_folder(spark, "assessment_ratings", source_dir), as_of(spark))


def assessment_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    directory = assessments.provider_directory_from_organizations(r.organizations)
    return refresh.assessment_extract(spark, r, directory, job_folder(spark, "assessment_extract", source_dir),
                                      as_of(spark))


def assessment_tables_legacy_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.assessment_tables_legacy_load(spark, _raw(spark, source_dir),
                                                 run_folder(spark, "assessment_legacy", source_dir))


def referral_current_state_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the referral version files into the current-state table, then read it."""
    folder = job_folder(spark, "referral_current_state", source_dir)
    source = f"{source_dir.rstrip('/')}/[s]ervice_referrals.parquet"
    checkpoint = current_state.checkpoint_for(spark, source, folder)
    current_state.run_current_state(spark, source, f"{folder}/state", checkpoint)
    return current_state.current_state(spark, f"{folder}/state")


# ------------------------------------------------------------------ operational measures

def provider_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.provider_response_times(visitation_referral_provider(spark, source_dir))


def visit_attendance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.visit_attendance_summary(_raw(spark, source_dir).visit_reports)


def episode_visit_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.episode_visit_timeliness(child_removal_episode(spark, source_dir))


def daily_open_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return caseload.daily_open_referrals(r.service_referrals, r.timeline_stages, r.stage_types, r.organizations,
                                         r.organization_contracts)


def missing_child_id_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return identities.missing_child_id_resolution(_raw(spark, source_dir).service_referrals)


def assessment_item_change(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return assessments.assessment_item_change(r.cansforms, r.assessment_cases)


def monthly_visit_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.monthly_visit_billing(visit_report(spark, source_dir), _raw(spark, source_dir).visit_reports)


def provider_billing_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export each provider's monthly visits, intakes and incidents, and return all figures."""
    r = _raw(spark, source_dir)
    return billing.deliver_billing(
        spark, monthly_visit_billing(spark, source_dir),
        billing.monthly_intake_billing(r.service_referrals, r.organizations, r.organization_contracts),
        billing.monthly_incident_billing(incident_report(spark, source_dir)),
        job_folder(spark, "billing", source_dir), as_of(spark))


def double_booked_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    return staffing.double_booked_staff(
        visit_report(spark, source_dir), _raw(spark, source_dir).visit_reports, transport_detail(spark, source_dir))


def workflow_transition_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return transitions.workflow_transition_times(visitation_referral_action_log(spark, source_dir))
