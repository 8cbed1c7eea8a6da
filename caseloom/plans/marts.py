"""Referral and visit marts: the referral mart, the referral roster mart, the
referral action log, the visit report mart and its attendee table.

Each mart is a set of per-key aggregates (per referral, per (referral,
organization), per report version) joined onto its driving rows.  What is known
of a referral is gathered in one row first, so the reports meet it in a single
join, in which a referral that owns a large share of them is dealt over several
tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom import config
from caseloom.functions import columns as C
from caseloom.functions import json as J
from caseloom.operators import roster as R
from caseloom.operators import tenant, versions, visits, workflow
from caseloom.operators.skew import hot_keys, split_join
from caseloom.plans import base
from caseloom.plans.base import dedupe_copies
from caseloom.plans.referrals import famlink_part
from caseloom.sources import schemas


# ---------------------------------------------------------------- shared inputs

def tenant_live_versions(referrals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Current, undeleted versions owned by tenant organizations (any form version)."""
    return versions.live(base.tenant_service_referral_versions(referrals, contracts))


def report_counts(reports: DataFrame) -> DataFrame:
    """Per referral: approved live report count, attended count and first attended visit date."""
    approved = (dedupe_copies(versions.live(reports), "versionId")
                .where(F.col("state") == "approved"))
    attended = F.col("reportType").isin("Parent", "Sibling")
    return approved.groupBy(F.col("serviceReferralId").alias("id")).agg(
        F.count(F.lit(1)).alias("visit_report_count"),
        F.nullif(F.count(F.when(attended, 1)), F.lit(0)).alias("visit_report_attended_count"),
        F.min(F.when(attended, F.col("date"))).alias("dt_first_visit_occurred"))


# ---------------------------------------------------------------- referral mart

def reported_referrals(referrals: DataFrame, organizations: DataFrame, excluded: DataFrame) -> DataFrame:
    """The latest live ingested version of each referral that reports cover, with its router and owner.

    Referrals that had a deleted version, are excluded, or lack a known router or owner are out.
    """
    live = versions.latest_version(versions.live_ingested(versions.never_deleted(referrals)))
    orgs = organizations.select("id", "name", "famlinkId")
    routers = orgs.select(F.col("id").alias("routingOrganizationId"), F.col("name").alias("routing_organization_name"))
    providers = orgs.select(F.col("id").alias("organizationId"), F.col("name").alias("provider_name"), "famlinkId")
    return (tenant.not_in(live, "id", excluded, nullable=False)
            .join(routers, "routingOrganizationId", "inner").join(providers, "organizationId", "inner"))


def visitation_referral(referrals: DataFrame, stages: DataFrame, organizations: DataFrame,
                        contracts: DataFrame, users: DataFrame, reports: DataFrame,
                        excluded: DataFrame | None = None) -> DataFrame:
    """One row per live ingested tenant referral (coordinator ties repeat it)."""
    if excluded is None:
        excluded = tenant.excluded_ids(referrals, tenant.tenant_organization_ids(contracts))
    profiled = R.array_profile(reported_referrals(referrals, organizations, excluded))
    st = dedupe_copies(stages.where(F.col("ServiceReferralId").isNotNull()), "id")
    marks = (workflow.milestones(st)
             .withColumnRenamed("ServiceReferralId", "id").withColumnRenamed("OrganizationId", "organizationId"))
    coordinators = workflow.latest_actor(st, users).select(
        F.col("ServiceReferralId").alias("id"), F.col("OrganizationId").alias("routingOrganizationId"),
        F.col("UserId").alias("id_visit_coordinator"), F.col("user_name").alias("visit_coordinator_name"))
    received = workflow.handoffs(versions.ingested(referrals), workflow.router_ids(organizations)).select(
        "id", "organizationId", "dt_provider_received")

    joined = (profiled
              .join(marks, ["id", "organizationId"], "left")
              .join(coordinators, ["id", "routingOrganizationId"], "left")
              .join(received, ["id", "organizationId"], "left")
              .join(report_counts(reports), "id", "left"))
    d = workflow.latest_decision(joined)
    resolved_day = C.utc_date("dt_provider_resolved")
    supervision = C.encode("levelOfSupervision", config.REFERRAL_SUPERVISION_CODES)
    return d.select(
        F.col("id").alias("id_visitation_referral"),
        F.col("visitPlanId").try_cast("int").alias("id_visit_plan"),
        F.col("caseNumber").try_cast("int").alias("id_case"),
        F.col("regionId").alias("cd_region"),
        F.when(F.col("regionId").isNotNull(), F.concat(F.lit("Region "), F.col("regionId").cast("string")))
        .alias("region"),
        C.digits_to_int("dshsOffice").alias("cd_office"), F.col("dshsOffice").alias("office"),
        F.col("socialWorkerId").alias("id_worker"),
        C.last_comma_first("socialWorkerLastName", "socialWorkerFirstName").alias("worker_name"),
        "id_visit_coordinator", F.col("routingOrganizationId").alias("id_routing_organization"),
        "routing_organization_name", "visit_coordinator_name",
        F.col("organizationId").alias("id_provider"), "provider_name",
        famlink_part("famlinkId", 1).alias("id_provider_org_agency"),
        famlink_part("famlinkId", 2).alias("id_provider_org_fin"),
        C.encode("referralReason", config.REFERRAL_REASON_RULES).alias("cd_referral_reason"),
        C.flag_10(F.col("routingOrganizationId").isin(*config.EMERGENT_ROUTER_IDS)).alias("fl_referral_72_hour"),
        F.col("referralReason").alias("referral_reason"),
        F.col("createdAt").alias("dt_referral_received"), F.col("startDate").alias("dt_start"),
        F.col("endDate").alias("dt_end"), "dt_provider_received", "dt_provider_decision",
        "cd_provider_decision", "provider_decision",
        F.col("intakeDateCompleted").alias("dt_intake"),
        F.col("intakeTotalTime").try_cast("double").alias("intake_time"),
        "schedule_attempt_count",
        F.col("dt_latest_scheduling_confirmation").alias("dt_latest_visit_scheduling_confirmation"),
        F.col("dt_first_scheduling_confirmation").alias("dt_first_visit_scheduling_confirmation"),
        C.utc_date("dt_first_visit_scheduled").alias("dt_first_visit_scheduled"),
        "dt_first_visit_occurred",
        resolved_day.alias("dt_referral_provider_resolved"),
        F.least(resolved_day, F.col("endDate")).alias("dt_referral_closed"),
        "parent_count", "child_count",
        C.flag_10(F.col("cd_provider_decision") == 1).alias("fl_accepted"),
        C.flag_10(F.col("visitTransportationType").isin("Transportation Only", "With Transportation"))
        .alias("fl_transport_required"),
        *[F.col(name) for name, _ in R.SAFETY_FLAG_COLUMNS],
        supervision.alias("cd_supervision_level"), F.col("levelOfSupervision").alias("supervision_level"),
        F.col("visitFrequency").try_cast("int").alias("visit_frequency"),
        F.col("hoursPerVisit").try_cast("double").alias("visit_duration_hours"),
        C.encode("serviceType", config.REFERRAL_TYPE_CODES).alias("cd_visitation_referral_type"),
        F.col("serviceType").alias("visitation_referral_type"),
        C.encode("visitTransportationType", config.TRANSPORTATION_CODES).alias("cd_transportation_type"),
        F.col("visitTransportationType").alias("transportation_type"),
        "visit_report_count", "visit_report_attended_count")


# ---------------------------------------------------------------- referral roster mart

SAFETY_OUTPUT = (
    ("fl_safety_issue_anger_outburst", "angerOutbursts"),
    ("fl_safety_issue_inappropriate_touch", "inappropriateTouching"),
    ("fl_safety_issue_inappropriate_conversation", "inappropriateConversation"),
    ("fl_safety_issue_substance_abuse", "substanceAbuse"),
    ("fl_safety_issue_try_to_leave", "leaveWithChild"),
    ("fl_safety_issue_threatening_behavior", "threateningBehavior"),
    ("fl_safety_issue_medically_complex", "medicallyComplex"),
    ("fl_safety_issue_no_contact_order", "restrainingOrder"),
    ("fl_safety_issue_dv", "domesticViolence"),
    ("fl_safety_issue_other", "other"),
)


def safety_issue_per_person(live: DataFrame) -> DataFrame:
    """The first safety issue listed for each (referral, exhibitor id, role)."""
    issues = live.select(
        "id", "versionId", "safetyIssuesExplanation",
        F.posexplode(J.elements("safetyIssues", schemas.SAFETY_ISSUES)).alias("_pos", "_issue"))
    issues = issues.where(F.col("_issue.issueExhibitorId").isNotNull())
    first = Window.partitionBy("id", "_issue.issueExhibitorId", "_issue.issueExhibitorRole").orderBy(
        F.col("versionId").asc(), F.col("_pos").asc())
    picked = issues.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
    return picked.select(
        F.col("id").alias("id_visitation_referral"), F.col("_issue.issueExhibitorId").alias("id_person"),
        F.col("_issue.issueExhibitorRole").alias("role"),
        *[J.is_true_text(F.col("_issue")[key]).alias(f"_{name}") for name, key in SAFETY_OUTPUT],
        F.col("safetyIssuesExplanation").alias("safety_issue_explanation"))


def visitation_referral_participant(referrals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Roster of live ingested tenant referrals with one reconciled role and ten safety flags."""
    tenant_live = versions.ingested(tenant_live_versions(referrals, contracts))
    # A name written in two ways gives two rows of one person; the first by date and name stays.
    people = versions.first_per_group(
        R.reconcile_roles(R.roster(tenant_live)), ["id_visitation_referral", "id_person", "cd_role"],
        [F.col(c).asc_nulls_last() for c in ("dt_opd", "last_name", "first_name")])
    issues = safety_issue_per_person(versions.live_ingested(referrals))
    joined = people.join(issues, ["id_visitation_referral", "id_person", "role"], "left")
    return joined.select(
        F.concat_ws("_", "id_person", F.col("id_visitation_referral").cast("string"),
                    F.col("cd_role").cast("string")).alias("id_visitation_referral_participant"),
        "id_visitation_referral", F.col("id_person").try_cast("long").alias("id_person"),
        C.first_space_last("first_name", "last_name").alias("participant_name"),
        "cd_role", "role", "dt_opd",
        *[C.flag_10(F.coalesce(F.col(f"_{name}"), F.lit(False))).alias(name) for name, _ in SAFETY_OUTPUT],
        "safety_issue_explanation")


# ---------------------------------------------------------------- action log

def emergent_destinations(routes: DataFrame, all_regions: bool) -> DataFrame:
    """Organizations receiving 'Emergent…' routes; without ``all_regions`` regions 1 and 2 are left out."""
    text = F.col("routing_field_value")
    cond = text.like("Emergent%") & F.col("destination_org_id").isNotNull()
    if not all_regions:
        cond = cond & ~text.like("%(Region 1)") & ~text.like("%(Region 2)")
    return routes.where(cond).select(F.col("destination_org_id").alias("id")).distinct()


def visitation_referral_action_log(referrals: DataFrame, stages: DataFrame, organizations: DataFrame,
                                   contracts: DataFrame, routes: DataFrame, stage_types: DataFrame,
                                   scope_handoffs: bool = False, excluded: DataFrame | None = None) -> DataFrame:
    """Recorded stages plus derived handoff (queued) events, recoded and ranked in workflow order.

    Handoffs come from every tenant's ingested versions unless ``scope_handoffs``
    keeps only referrals the tenant owned; 72-hour intake organizations do not
    count as routers here, and their Received stage is reported as queued.
    """
    if excluded is None:
        excluded = base.excluded_referral_ids(referrals, contracts)
    kept = tenant.not_in(dedupe_copies(stages, "id"), "ServiceReferralId", excluded)
    recorded = kept.select(
        F.col("ServiceReferralId").alias("id_visitation_referral"),
        F.col("OrganizationId").alias("id_organization"), F.col("date").alias("dt_event"),
        F.when(F.col("StageTypeId") == config.STAGE_RECEIVED, F.col("createdAt"))
        .otherwise(F.col("timestamp")).alias("_ts"),
        F.col("updatedAt").alias("_updated"), F.col("StageTypeId").alias("_event"))

    intake = emergent_destinations(routes, all_regions=False)
    routers = workflow.router_ids(organizations, exclude=intake)
    source = versions.ingested(referrals)
    if scope_handoffs:
        source = tenant.not_in(source, "id", excluded, nullable=False)
    derived = workflow.handoff_events(source, routers).select(
        F.col("id").alias("id_visitation_referral"), F.col("organizationId").alias("id_organization"),
        C.utc_date("previous_at").alias("dt_event"), F.col("previous_at").alias("_ts"),
        F.lit(None).cast("timestamp").alias("_updated"), F.lit(config.STAGE_QUEUED).alias("_event"))
    log = recorded.unionByName(derived).distinct()

    tenant_orgs = tenant.tenant_organizations(organizations, contracts).select(
        F.col("id").alias("id_organization"), F.col("name").alias("organization_name"),
        F.col("routingOrg").alias("_router"))
    any_emergent = emergent_destinations(routes, all_regions=True).select(
        F.col("id").alias("id_organization"), F.lit(True).alias("_emergent"))
    queued_intake = intake.select(F.col("id").alias("id_organization"), F.lit(True).alias("_intake"))
    labels = stage_types.select(F.col("id").alias("_event"),
                                F.concat(F.col("name"), F.lit(" - "), F.col("label")).alias("_label"))
    out = (log.join(tenant_orgs, "id_organization", "left")
           .join(any_emergent, "id_organization", "left")
           .join(queued_intake, "id_organization", "left")
           .join(labels, "_event", "left"))
    emergent, router = F.coalesce(F.col("_emergent"), F.lit(False)), F.coalesce(F.col("_router"), F.lit(False))
    queued = (F.col("_event") == config.STAGE_QUEUED) | (
        F.coalesce(F.col("_intake"), F.lit(False)) & (F.col("_event") == config.STAGE_RECEIVED))
    event = F.when(queued, F.lit(config.STAGE_QUEUED)).otherwise(F.col("_event"))
    order = C.encode(event, [(code, i + 1) for i, code in enumerate(config.EVENT_ORDER)])
    return out.select(
        "id_visitation_referral",
        F.when(emergent, F.lit(config.ORG_TYPE_EMERGENT[0])).when(router, F.lit(config.ORG_TYPE_ROUTER[0]))
        .otherwise(F.lit(config.ORG_TYPE_PROVIDER[0])).alias("cd_organization_type"),
        F.when(emergent, F.lit(config.ORG_TYPE_EMERGENT[1])).when(router, F.lit(config.ORG_TYPE_ROUTER[1]))
        .otherwise(F.lit(config.ORG_TYPE_PROVIDER[1])).alias("organization_type"),
        "organization_name", "id_organization", "dt_event",
        F.coalesce(F.col("_ts"), F.col("_updated")).alias("dt_action"),
        event.cast("int").alias("cd_event"),
        F.when(queued, F.lit(config.QUEUED_EVENT_TEXT)).otherwise(F.col("_label")).alias("tx_event"),
        order.alias("order_event"))


# ---------------------------------------------------------------- visit report mart

def provider_history(tenant_versions: DataFrame, log: DataFrame) -> DataFrame:
    """Per referral (serviceReferralId), the organizations that came to own it (array ``owners``).

    Each has the time of its first version and its latest queued, accepted and scheduled
    times in the action log.  A referral has a handful of owners.
    """
    starts = (versions.ingested(tenant_versions).where(F.col("deletedAt").isNull())
              .groupBy(F.col("id").alias("serviceReferralId"), F.col("organizationId").alias("id_provider"))
              .agg(F.min("versionCreatedAt").alias("since")))
    latest = (log.where(F.col("cd_event").isin(config.STAGE_QUEUED, config.STAGE_ACCEPTED, config.STAGE_SCHEDULED))
              .groupBy(F.col("id_visitation_referral").alias("serviceReferralId"),
                       F.col("id_organization").alias("id_provider"))
              .agg(*[F.max(F.when(F.col("cd_event") == e, c)).alias(n) for e, c, n in (
                  (config.STAGE_QUEUED, F.col("dt_action"), "received"),
                  (config.STAGE_ACCEPTED, F.col("dt_action"), "accepted"),
                  # a scheduled stage carries no event date of its own; its action day stands in
                  (config.STAGE_SCHEDULED, F.coalesce(F.col("dt_event"), C.utc_date("dt_action")), "scheduled"))]))
    return starts.join(latest, ["serviceReferralId", "id_provider"], "left").groupBy("serviceReferralId").agg(
        F.collect_list(F.struct("since", "id_provider", "received", "accepted", "scheduled")).alias("owners"))


def owner_at_report_time(reports: DataFrame) -> DataFrame:
    """The organization that owned each report's referral when it was created, and its milestones.

    ``reports`` carries the referral's ``owners``; the latest one that is not after the report
    counts, of several at one instant the highest id.  Its latest queued, accepted and scheduled
    times are each kept only when not after the visit day's midnight, so an earlier milestone
    that would pass the test is not used.
    """
    owner = F.array_max(F.filter("owners", lambda o: o["since"] <= F.col("createdAt")))
    midnight = F.to_timestamp(F.concat(F.col("date").cast("string"), F.lit("T00:00:00Z")))
    received, accepted, scheduled = (F.col(f"_owner.{x}") for x in ("received", "accepted", "scheduled"))
    return reports.withColumn("_owner", owner).withColumns({
        "id_provider": F.col("_owner.id_provider"),
        "dt_provider_received": F.when(midnight >= received, received),
        "dt_provider_accepted": F.when(midnight >= accepted, accepted),
        "dt_first_visit_scheduled": F.when(F.col("date") >= scheduled, scheduled),
    }).drop("_owner", "owners")


def guarded_visit_milestones(referrals: DataFrame, reports: DataFrame, contracts: DataFrame,
                             log: DataFrame) -> DataFrame:
    """Per live report version: the owning provider's milestones that are not after the visit."""
    history = provider_history(base.tenant_service_referral_versions(referrals, contracts), log)
    live = dedupe_copies(versions.live(reports), "versionId")
    hot = hot_keys(reports, "serviceReferralId")
    return owner_at_report_time(split_join(live, history, "serviceReferralId", "left", hot, "versionId")).select(
        F.col("id").alias("id_visit_report"), F.col("versionId").alias("version_id"),
        F.col("serviceReferralId").alias("id_visitation_referral"), "id_provider",
        F.col("date").alias("dt_visit"), "dt_provider_received", "dt_provider_accepted",
        "dt_first_visit_scheduled")


def outcome_per_referral(cre: DataFrame) -> DataFrame:
    """The lowest coded 72-hour outcome among a referral's children."""
    coded = cre.select("id_visitation_referral", "outcome_72_hour_visit").distinct().withColumn(
        "_cd", C.encode("outcome_72_hour_visit",
                        [(label, i + 1) for i, label in enumerate(config.OUTCOME_72_HOUR_LABELS)]))
    return (coded.where(F.col("_cd").isNotNull())
            .groupBy("id_visitation_referral")
            .agg(F.min("_cd").alias("cd_outcome_72_hour_visit"),
                 F.min_by("outcome_72_hour_visit", "_cd").alias("outcome_72_hour_visit")))


def supervisors(assignments: DataFrame, users: DataFrame) -> DataFrame:
    """The lowest-id user assigned to each report version, with 'first last'."""
    named = assignments.join(users.select(F.col("id").alias("userId"), "firstName", "lastName"), "userId", "left")
    return named.groupBy(F.col("assignmentId").alias("versionId")).agg(
        F.min("userId").alias("id_visit_supervisor"),
        F.min_by(C.first_space_last("firstName", "lastName"), F.col("userId")).alias("visit_supervisor_name"))


def _clock_timestamp(day: str, clock: str) -> Column:
    text = F.concat(F.col(day).cast("string"), F.lit(" "), F.col(clock), F.lit("Z"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssX"))


def visit_report(referrals: DataFrame, reports: DataFrame, contracts: DataFrame, users: DataFrame,
                 referral_mart: DataFrame, action_log: DataFrame, cre: DataFrame,
                 assignments: DataFrame | None = None) -> DataFrame:
    """One row per report, by its latest live version, of the live ingested tenant referrals.

    Adds the provider owning the referral at report time and that provider's
    guarded milestones, the supervisor (from ``assignments`` of users to
    report versions, when given), absence flags, the checklist, travel totals,
    labels and the referral's lowest 72-hour outcome code.
    """
    tenant_versions = base.tenant_service_referral_versions(referrals, contracts)
    current = versions.one_per_entity(versions.live_ingested(tenant_versions), "serviceType").withColumnRenamed(
        "id", "serviceReferralId")
    members = R.roster_by_referral(R.roster(versions.live_ingested(referrals))).withColumnRenamed(
        "id_visitation_referral", "serviceReferralId")
    referral_cols = referral_mart.select(
        F.col("id_visitation_referral").alias("serviceReferralId"), "cd_region", "region", "cd_office", "office",
        "id_worker", "worker_name", "parent_count", "child_count").distinct()
    outcome = outcome_per_referral(cre).withColumnRenamed("id_visitation_referral", "serviceReferralId")
    facts = current
    for part in (members, provider_history(tenant_versions, action_log), referral_cols, outcome):
        facts = facts.join(part, "serviceReferralId", "left")

    live = versions.latest_version(versions.live(reports))
    hot = hot_keys(reports, "serviceReferralId")
    rows = split_join(live, facts, "serviceReferralId", "inner", hot, "versionId")
    rows = visits.decode_checklist(rows).withColumn("_travel", visits.leg_summary())
    rows = owner_at_report_time(R.mark_absences(rows))
    if assignments is not None:
        rows = rows.join(supervisors(assignments, users), "versionId", "left")
    else:
        rows = rows.withColumn("id_visit_supervisor", F.lit(None).cast("long")) \
            .withColumn("visit_supervisor_name", F.lit(None).cast("string"))

    missed = F.col("reportType") == "Missed-no-show"
    virtual = F.coalesce(F.col("virtual"), F.lit(False))
    modality = (F.when(virtual & ~missed, F.lit(1)).when(~virtual & ~missed, F.lit(2))
                .when(missed, F.lit(3)))
    labels = dict((code, label) for label, code in config.VISIT_MODALITY_CODES)
    return rows.select(
        F.col("id").alias("id_visit_report"), F.col("serviceReferralId").alias("id_visitation_referral"),
        F.col("caseNumber").alias("id_case"), "id_provider", "cd_region", "region", "cd_office", "office",
        "id_worker", "worker_name", "id_visit_supervisor", "visit_supervisor_name",
        "dt_provider_received", "dt_provider_accepted", "dt_first_visit_scheduled",
        _clock_timestamp("date", "time").alias("dt_visit_start"),
        _clock_timestamp("date", "endTime").alias("dt_visit_stop"),
        modality.alias("cd_visit_modality"), C.decode(modality, sorted(labels.items())).alias("visit_modality"),
        C.flag_10(virtual).alias("fl_virtual"), C.flag_10(~virtual).alias("fl_in_person"),
        "fl_any_parent_missed", "fl_any_missed", *visits.checklist_columns(),
        F.col("_travel.travel_distance").alias("travel_distance_child_to_visit"),
        F.col("_travel.travel_duration").cast("long").alias("travel_duration_child_to_visit"),
        "parent_count", "child_count",
        C.encode("state", config.REPORT_STATE_CODES).alias("cd_status"), F.col("state").alias("status"),
        C.flag_10(F.col("state") == "approved").alias("fl_approved"),
        C.encode("visitLocationType", config.LOCATION_TYPE_CODES).alias("cd_location_type"),
        F.col("visitLocationType").alias("location_type"),
        C.encode("levelOfSupervision", config.VISIT_SUPERVISION_CODES).alias("cd_supervision_type"),
        F.col("levelOfSupervision").alias("supervision_type"),
        C.encode("serviceType", config.VISIT_SERVICE_TYPE_CODES).alias("cd_visit_type"),
        F.col("serviceType").alias("visit_type"),
        "cd_outcome_72_hour_visit", "outcome_72_hour_visit")


# ---------------------------------------------------------------- attendees

def attendees(reports: DataFrame) -> DataFrame:
    """Distinct attendees of each live report version."""
    return dedupe_copies(versions.live(reports), "versionId").select(
        "id", "versionId", "serviceReferralId", "reportType", "cancellationType", "causedBy",
        F.inline(J.elements("visitAttendees", schemas.VISIT_ATTENDEES))).select(
        "id", "versionId", "serviceReferralId", "reportType", "cancellationType", "causedBy",
        F.col("attendeeFirstName").alias("first_name"), F.col("attendeeLastName").alias("last_name"),
        F.col("attendeeRelationship").alias("relationship")).distinct()


def link_by_name(people: DataFrame, roster_rows: DataFrame, match_role: bool = True,
                 fold_case: bool = False) -> DataFrame:
    """Attach roster person ids to attendees by referral and first and last name.

    ``match_role`` also requires the relationship to equal the roster role;
    ``fold_case`` compares lower-cased names.  Namesakes fan out.
    """
    def norm(c):
        return F.lower(c) if fold_case else c

    r = roster_rows.select(F.col("id_visitation_referral").alias("_ref"), F.col("id_person").alias("_person"),
                           F.col("first_name").alias("_first"), F.col("last_name").alias("_last"),
                           F.col("role").alias("_role")).distinct()
    cond = ((people["serviceReferralId"] == r["_ref"]) & (norm(people["first_name"]) == norm(r["_first"]))
            & (norm(people["last_name"]) == norm(r["_last"])))
    if match_role:
        cond = cond & (people["relationship"] == r["_role"])
    return people.join(r, cond, "left")


def attendee_roster_links(referrals: DataFrame, reports: DataFrame) -> DataFrame:
    """Attendees of live reports with the roster person matched by name, and whether the role agrees."""
    linked = link_by_name(attendees(reports), R.roster(versions.live(referrals)), match_role=False)
    return linked.select(
        F.col("id").alias("id_visit_report"), F.col("versionId").alias("version_id"),
        F.col("serviceReferralId").alias("id_visitation_referral"), "first_name", "last_name", "relationship",
        F.col("_person").alias("id_person"), F.col("_role").alias("roster_role"),
        F.coalesce(F.col("_role") == F.col("relationship"), F.lit(False)).alias("same_role")).distinct()


def visit_report_participant(referrals: DataFrame, reports: DataFrame, contracts: DataFrame,
                             participant_mart: DataFrame) -> DataFrame:
    """Distinct attendees of live reports on live ingested tenant referrals, linked to the roster."""
    tenant_current = tenant_live_versions(referrals, contracts)
    kinds = versions.ingested(tenant_current).select(F.col("id").alias("serviceReferralId"), "serviceType").distinct()
    people = split_join(attendees(reports), kinds, "serviceReferralId", "inner",
                        hot_keys(reports, "serviceReferralId"), "versionId")
    linked = link_by_name(people, R.roster(tenant_current), match_role=True)
    mart = participant_mart.select(
        F.col("id_visitation_referral").alias("_m_ref"), F.col("id_person").alias("_m_person"),
        F.col("role").alias("_m_role"), "id_visitation_referral_participant")
    joined = linked.join(
        mart, (linked["serviceReferralId"] == mart["_m_ref"])
        & (linked["_person"].try_cast("long") == mart["_m_person"]) & (linked["relationship"] == mart["_m_role"]),
        "left")
    role = F.when((F.col("serviceType") == "Sibling") & (F.col("relationship") == "Child"), F.lit("Sibling")) \
        .otherwise(F.col("relationship"))
    code = F.when(role.isNull(), F.lit(config.ATTENDEE_ROLE_NULL_CODE)).otherwise(
        C.encode(role, config.ATTENDEE_ROLE_CODES, default=config.ATTENDEE_ROLE_UNKNOWN_CODE))
    person = F.col("_person").try_cast("long")
    out = joined.select(
        F.col("id").alias("id_visit_report"), "id_visitation_referral_participant",
        F.col("serviceReferralId").alias("id_visitation_referral"),
        C.flag_10((F.col("cancellationType") == "No-show") & (F.col("causedBy") == F.col("relationship")))
        .alias("fl_no_show"),
        person.alias("id_person"),
        F.concat(F.col("_last"), F.lit(", "), F.col("_first")).alias("participant_name"),
        code.alias("cd_role"), role.alias("role"),
        F.col("first_name").alias("_a_first"), F.col("last_name").alias("_a_last"))
    unmatched_rank = F.dense_rank().over(
        Window.partitionBy("id_visit_report", F.col("id_person").isNull())
        .orderBy(F.col("_a_last").asc_nulls_first(), F.col("_a_first").asc_nulls_first(), F.col("cd_role")))
    key = F.when(F.col("id_person").isNull(),
                 F.concat_ws("_", F.concat(F.lit("R"), unmatched_rank.cast("string")),
                             F.col("id_visit_report").cast("string"), F.col("cd_role").cast("string"))) \
        .otherwise(F.concat_ws("_", F.col("id_person").cast("string"), F.col("id_visit_report").cast("string"),
                               F.col("cd_role").cast("string")))
    return out.select(key.alias("id_visit_report_participant"), "id_visit_report",
                      "id_visitation_referral_participant", "id_visitation_referral", "fl_no_show", "id_person",
                      "participant_name", "cd_role", "role").distinct()
