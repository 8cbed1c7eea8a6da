"""Child removal episodes: resolution dates, OPD backfill and imputation,
first visits, the child-referral mart and its episode and supervision roll-ups.

The unit of work is a child on a referral.  Referral versions are exploded to
(version, child) rows once; everything after is keyed by (child, referral),
by child (episode imputation windows) or by episode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom import config
from caseloom.functions import columns as C
from caseloom.functions import json as J
from caseloom.operators import episodes as E
from caseloom.operators import tenant, versions
from caseloom.plans.base import dedupe_copies
from caseloom.sources import schemas


# ---------------------------------------------------------------- resolution dates

def referral_end_dates(referrals: DataFrame, stages: DataFrame, stage_types: DataFrame,
                       days: int = config.RESOLUTION_DAYS) -> DataFrame:
    """Earliest of the valid Resolved stage, the end date, and start (or creation) plus ``days``.

    The last start stage is the highest stage id whose type has default order
    1 and that is not an edit; a Resolved stage counts from that id on, and
    not at all when the referral is Reopened.
    """
    live = versions.live_ingested(referrals).select(
        "id", "startDate", "endDate", "createdAt", "referralState")
    types = stage_types.select(F.col("id").alias("StageTypeId"), F.col("defaultOrder"),
                               F.col("name").alias("_type_name"))
    typed = (dedupe_copies(stages.where(F.col("deletedAt").isNull()), "id")
             .select(F.col("id").alias("_stage_id"), F.col("ServiceReferralId").alias("id"), "StageTypeId",
                     "isEdit", "timestamp")
             .join(types, "StageTypeId", "inner"))
    starts = (typed.where((F.col("defaultOrder") == 1) & ~F.col("isEdit"))
              .groupBy("id").agg(F.max("_stage_id").alias("_start_id")))
    resolved = (typed.where(F.col("_type_name") == "Resolved")
                .join(starts, "id", "left")
                .where(F.col("_start_id").isNull() | (F.col("_stage_id") >= F.col("_start_id")))
                .groupBy("id").agg(F.min("timestamp").alias("_resolved_at")))
    joined = live.join(resolved, "id", "left")
    stage_date = F.when(F.coalesce(F.col("referralState") != "Reopened", F.lit(True)),
                        C.utc_date("_resolved_at"))
    automatic = F.date_add(F.coalesce(F.col("startDate"), C.utc_date("createdAt")), days)
    return joined.select(
        F.col("id").alias("id_visitation_referral"),
        stage_date.alias("dt_resolved_stage"),
        F.col("endDate").alias("dt_end"),
        F.least(stage_date, F.col("endDate"), automatic).alias("dt_referral_resolved"))


# ---------------------------------------------------------------- children on referrals

def emergent_router_ids(routes: DataFrame) -> DataFrame:
    """Organizations receiving 72-hour initial visit routes (column ``id``)."""
    return (routes.where(F.col("routing_field_value").contains(config.EMERGENT_ROUTE_PHRASE)
                         & F.col("destination_org_id").isNotNull())
            .select(F.col("destination_org_id").alias("id")).distinct())


def child_versions(referrals: DataFrame, contracts: DataFrame) -> DataFrame:
    """(version, child) rows of ingested tenant versions, with two per-referral marks.

    ``_ever_deleted`` is set when some ingested tenant version of the referral
    that lists children is deleted; rows whose child id is missing or blank are dropped.  The
    marks are windows over the referral id, so the exploded rows are built
    once and shuffled once.
    """
    ing = versions.ingested(tenant.tenant_versions(referrals, tenant.tenant_organization_ids(contracts)))
    kids = ing.select(
        "id", "versionId", "isCurrentVersion", "updatedAt", "startDate", "routingOrganizationId",
        "deletedAt", F.inline(J.elements("childDetails", schemas.CHILD_DETAILS)))
    deleted = F.max(F.col("deletedAt").isNotNull()).over(Window.partitionBy("id"))
    return kids.withColumn("_ever_deleted", deleted).where(
        ~F.col("_ever_deleted") & (F.trim("childFamlinkPersonID") != "")).select(
        "id", "versionId", "isCurrentVersion", "updatedAt", "startDate", "routingOrganizationId",
        F.col("childFamlinkPersonID").alias("id_child"), F.col("childFirstName").alias("first_name"),
        F.col("childLastName").alias("last_name"), C.safe_date("childOpd").alias("dt_opd"),
        F.col("initialVisitOutcome").alias("initial_visit_outcome"))


def child_opd_backfill(referrals: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per (child, referral) on current versions with the OPD backfilled from history.

    When the current version lacks the child's OPD, the OPD of the most
    recently updated version that has one is used (the earliest date on a tie).
    If a referral lists a child twice, the row with the earliest OPD is kept.
    Both steps are windows over (referral, child), which the referral-id
    partitioning of :func:`child_versions` already satisfies.
    """
    rows = child_versions(referrals, contracts)
    pair = Window.partitionBy("id", "id_child")
    has_opd = F.col("dt_opd").isNotNull()
    latest = F.max(F.when(has_opd, F.col("updatedAt"))).over(pair)
    filled = rows.withColumn("_latest", latest).withColumn(
        "_fill", F.min(F.when(has_opd & (F.col("updatedAt") == F.col("_latest")), F.col("dt_opd"))).over(pair))
    current = filled.where(F.col("isCurrentVersion")).withColumn(
        "dt_opd_backfilled", F.coalesce(F.col("dt_opd"), F.col("_fill")))
    pick = pair.orderBy(
        F.col("dt_opd_backfilled").asc_nulls_last(), F.col("dt_opd").asc_nulls_last(),
        F.col("first_name").asc_nulls_last(), F.col("last_name").asc_nulls_last(),
        F.col("versionId").asc())
    one = current.withColumn("_rn", F.row_number().over(pick)).where(F.col("_rn") == 1)
    return one.select(
        F.col("id").alias("id_visitation_referral"), "id_child", "first_name", "last_name",
        F.col("startDate").alias("dt_start"), "routingOrganizationId", "initial_visit_outcome",
        "dt_opd", "dt_opd_backfilled")


def with_emergent_flag(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """fl_emergent: routed by a 72-hour router with an outcome other than 'not a 72 hour referral'."""
    emergent = emergent_router_ids(routes).select(F.col("id").alias("routingOrganizationId"),
                                                  F.lit(True).alias("_emergent_router"))
    flagged = rows.join(emergent, "routingOrganizationId", "left")
    test = F.coalesce(F.col("_emergent_router"), F.lit(False)) & F.coalesce(
        F.col("initial_visit_outcome") != config.NOT_A_72_HOUR_REFERRAL, F.lit(False))
    return flagged.withColumn("fl_emergent", C.flag_10(test)).drop("_emergent_router")


def removal_episode_imputation(referrals: DataFrame, contracts: DataFrame, routes: DataFrame) -> DataFrame:
    """Each child's referrals with the imputed removal date and the episode key."""
    base = with_emergent_flag(child_opd_backfill(referrals, contracts), routes)
    imputed = E.impute_episodes(base, entity="id_child", seq="id_visitation_referral",
                                date="dt_opd_backfilled", emergent="fl_emergent", fallback="dt_start")
    return imputed.select(
        "id_visitation_referral", "id_child", "first_name", "last_name", "dt_start", "routingOrganizationId",
        "initial_visit_outcome", "dt_opd", "dt_opd_backfilled", "fl_emergent", "dt_opd_coalesced",
        F.concat_ws("_", F.col("id_child"), C.date_key("dt_opd_coalesced").cast("string"))
        .alias("id_child_removal_episode"))


def first_accepted(stages: DataFrame) -> DataFrame:
    """Earliest creation time of an Accepted stage per referral, deleted stages included."""
    return (stages.where(F.col("StageTypeId") == config.STAGE_ACCEPTED)
            .groupBy(F.col("ServiceReferralId").alias("id_visitation_referral"))
            .agg(F.min("createdAt").alias("dt_first_accepted_at")))


def child_first_contact(children: DataFrame, reports: DataFrame) -> DataFrame:
    """Per (referral, child): first approved live report and first attended one, by report id.

    Attendees are matched to the referral's children by exact first and last
    name; 'Parent' and 'Sibling' reports count as attended.
    """
    live = (dedupe_copies(versions.live(reports), "versionId")
            .where(F.col("state") == "approved")
            .select(F.col("serviceReferralId").alias("id_visitation_referral"), F.col("id").alias("id_visit"),
                    F.col("date").alias("dt_visit"), "virtual", "reportType",
                    F.inline(J.elements("visitAttendees", schemas.VISIT_ATTENDEES))))
    names = children.select("id_visitation_referral", "id_child", F.col("first_name").alias("attendeeFirstName"),
                            F.col("last_name").alias("attendeeLastName")).distinct()
    matched = live.join(names, ["id_visitation_referral", "attendeeFirstName", "attendeeLastName"], "inner")
    attended = F.col("reportType").isin("Parent", "Sibling")
    status = F.when(attended, F.lit("Attended")).otherwise(F.col("reportType"))
    report = F.struct(F.col("dt_visit"), status.alias("status"))
    visit = F.struct(F.col("dt_visit"), F.col("virtual"))
    per_pair = matched.groupBy("id_visitation_referral", "id_child").agg(
        F.min("id_visit").alias("id_first_report"),
        F.min_by(report, F.col("id_visit")).alias("_first_report"),
        F.min(F.when(attended, F.col("id_visit"))).alias("id_first_attended_visit"),
        F.min_by(visit, F.when(attended, F.col("id_visit"))).alias("_first_visit"))
    virtual = F.coalesce(F.col("_first_visit.virtual"), F.lit(False))
    has_visit = F.col("id_first_attended_visit").isNotNull()
    return per_pair.select(
        "id_visitation_referral", "id_child", "id_first_report",
        F.col("_first_report.dt_visit").alias("dt_first_report"),
        F.col("_first_report.status").alias("first_report_status"),
        "id_first_attended_visit",
        F.col("_first_visit.dt_visit").alias("dt_first_attended_visit"),
        F.when(has_visit, C.flag_10(virtual)).cast("int").alias("cd_first_visit_modality"),
        F.when(has_visit, F.when(virtual, F.lit("Virtual")).otherwise(F.lit("In Person")))
        .alias("first_visit_modality"))


CHILD_REFERRAL_EPISODE_COLUMNS = (
    "id_child_referral", "id_child_removal_episode", "id_visitation_referral", "id_person", "dt_opd",
    "dt_opd_imputed", "fl_imputed", "dt_start", "dt_opd_coalesced", "dt_referral_resolved",
    "dt_first_accepted", "id_first_report", "dt_first_report", "first_report_status",
    "id_first_attended_visit", "dt_first_attended_visit", "cd_first_visit_modality",
    "first_visit_modality", "fl_visitation_ended", "fl_referral_72_hour", "outcome_72_hour_visit")


def has_ended(day: str, as_of: _dt.datetime) -> Column:
    """1 once the midnight (UTC) of a resolution day is not after ``as_of``, else 0."""
    return C.flag_10(F.coalesce(F.col(day) <= C.utc_date(C.timestamp_lit(as_of)), F.lit(False)))


def child_referral_episode(referrals: DataFrame, contracts: DataFrame, routes: DataFrame,
                           stages: DataFrame, stage_types: DataFrame, reports: DataFrame,
                           as_of: _dt.datetime) -> DataFrame:
    """One row per child and referral with imputed OPD, episode, resolution and first visits."""
    rows = removal_episode_imputation(referrals, contracts, routes)
    contact = child_first_contact(rows, reports)
    latest = versions.latest_version(versions.live_ingested(referrals))
    resolved = referral_end_dates(latest, stages, stage_types).select(
        "id_visitation_referral", "dt_referral_resolved")
    accepted = first_accepted(stages)
    joined = (rows.join(contact, ["id_visitation_referral", "id_child"], "left")
              .join(resolved, "id_visitation_referral", "left")
              .join(accepted, "id_visitation_referral", "left"))
    own_missing = F.col("dt_opd").isNull() & F.col("dt_opd_coalesced").isNotNull()
    return joined.select(
        F.concat_ws("_", "id_child", F.col("id_visitation_referral").cast("string")).alias("id_child_referral"),
        "id_child_removal_episode", "id_visitation_referral",
        F.col("id_child").try_cast("long").alias("id_person"),
        "dt_opd",
        F.when(own_missing, F.col("dt_opd_coalesced")).alias("dt_opd_imputed"),
        C.flag_10(own_missing).alias("fl_imputed"),
        "dt_start", "dt_opd_coalesced", "dt_referral_resolved",
        C.utc_date("dt_first_accepted_at").alias("dt_first_accepted"),
        "id_first_report", "dt_first_report", "first_report_status",
        "id_first_attended_visit", "dt_first_attended_visit", "cd_first_visit_modality",
        "first_visit_modality",
        has_ended("dt_referral_resolved", as_of).alias("fl_visitation_ended"),
        F.col("fl_emergent").alias("fl_referral_72_hour"),
        F.col("initial_visit_outcome").alias("outcome_72_hour_visit"))


# ---------------------------------------------------------------- episode roll-ups

def child_removal_episode(cre: DataFrame) -> DataFrame:
    """One row per removal episode, from its lowest, highest, first-attended and first emergent referrals."""
    low = F.struct("id_person", "dt_opd", "dt_opd_imputed", "fl_imputed", "dt_start", "dt_opd_coalesced",
                   "dt_first_attended_visit", "fl_referral_72_hour")
    high = F.struct("dt_referral_resolved", "fl_visitation_ended")
    first_visit = F.struct(F.col("id_visitation_referral"), F.col("cd_first_visit_modality"),
                           F.col("dt_first_attended_visit"))
    emergent_order = F.when(F.col("fl_referral_72_hour") == 1, F.col("id_visitation_referral"))
    episodes = cre.groupBy("id_child_removal_episode").agg(
        F.min_by(low, F.col("id_visitation_referral")).alias("_low"),
        F.max_by(high, F.col("id_visitation_referral")).alias("_high"),
        F.min("id_first_attended_visit").alias("id_first_attended_visit"),
        F.min_by(first_visit, F.col("id_first_attended_visit")).alias("_visit"),
        F.min_by(F.col("dt_first_report"), F.col("id_first_report")).alias("_first_reported"),
        F.min_by(F.col("outcome_72_hour_visit"), emergent_order).alias("outcome_72_hour_visit"))
    totals = cre.groupBy(F.col("id_person").alias("_p"), F.col("dt_opd_coalesced").alias("_d")).agg(
        F.count(F.lit(1)).alias("total_referrals"))
    joined = episodes.join(
        totals, episodes["_low.id_person"].eqNullSafe(totals["_p"])
        & episodes["_low.dt_opd_coalesced"].eqNullSafe(totals["_d"]), "left")
    attempt = F.when(F.col("_first_reported") < F.col("_low.dt_first_attended_visit"), F.col("_first_reported"))
    modality = F.col("_visit.cd_first_visit_modality")
    return joined.select(
        "id_child_removal_episode",
        F.col("_visit.id_visitation_referral").alias("id_first_referral"),
        "id_first_attended_visit",
        F.col("_low.id_person").alias("id_person"), F.col("_low.dt_opd").alias("dt_opd"),
        F.col("_low.dt_opd_imputed").alias("dt_opd_imputed"), F.col("_low.fl_imputed").alias("fl_imputed"),
        F.col("_low.dt_start").alias("dt_start"), F.col("_low.dt_opd_coalesced").alias("dt_opd_coalesced"),
        F.col("_high.dt_referral_resolved").alias("dt_last_referral_resolved"),
        F.col("_visit.dt_first_attended_visit").alias("dt_first_attended_visit"),
        attempt.alias("dt_first_visit_attempt"),
        modality.alias("cd_first_visit_modality"),
        F.when(modality == 1, F.lit("Virtual")).otherwise(F.lit("In Person")).alias("first_visit_modality"),
        F.col("total_referrals").cast("int").alias("total_referrals"),
        F.col("_high.fl_visitation_ended").alias("fl_visitation_ended"),
        F.col("_low.fl_referral_72_hour").alias("fl_first_referral_72_hour"),
        C.encode("outcome_72_hour_visit", [(label, i + 1) for i, label in enumerate(config.OUTCOME_72_HOUR_LABELS)])
        .alias("cd_outcome_72_hour_visit"),
        "outcome_72_hour_visit")


def _equivalent(a: str, b: str):
    same = config.EQUIVALENT_SUPERVISION_LABELS
    return F.col(a).isin(*same) & F.col(b).isin(*same)


def planned_levels(referrals: DataFrame) -> DataFrame:
    """The planned supervision level of each referral, from its latest live version of any form."""
    return versions.one_per_entity(versions.live(referrals), "levelOfSupervision").select(
        F.col("id").alias("id_visitation_referral"), F.col("levelOfSupervision").alias("supervision_level_referral"))


def supervision_level_deviations(cre: DataFrame, referrals: DataFrame, reports: DataFrame) -> DataFrame:
    """Per referral, the first report of each supervision level that departs from the planned one.

    The latest live version of a report counts.  Labels treated as equivalent do not depart, nor
    does any from a referral without a planned level.
    """
    latest = versions.live(reports).groupBy("id").agg(
        F.max_by(F.struct("serviceReferralId", "levelOfSupervision", "date"), "versionId").alias("_v"))
    firsts = (latest.where(F.col("_v.levelOfSupervision").isNotNull())
              .groupBy(F.col("_v.serviceReferralId").alias("id_visitation_referral"),
                       F.col("_v.levelOfSupervision").alias("supervision_level_report"))
              .agg(F.min("id").alias("id_visit_source"),
                   F.min_by("_v.date", "id").alias("dt_supervision_level_report")))
    covered = planned_levels(referrals).join(
        cre.select("id_visitation_referral").distinct(), "id_visitation_referral", "left_semi")
    return (firsts.join(covered, "id_visitation_referral", "inner")
            .where((F.col("supervision_level_referral") != F.col("supervision_level_report"))
                   & ~_equivalent("supervision_level_referral", "supervision_level_report"))
            .select("id_visitation_referral", "id_visit_source", "dt_supervision_level_report",
                    "supervision_level_referral", "supervision_level_report"))


def child_removal_supervision_level(cre: DataFrame, referrals: DataFrame, reports: DataFrame) -> DataFrame:
    """Per episode and planned level: every deviating report, and its first referral even without one."""
    group = ["id_child_removal_episode", "supervision_level_referral"]
    episodes = cre.select("id_child_removal_episode", "id_visitation_referral", "dt_start", "dt_referral_resolved").join(
        planned_levels(referrals), "id_visitation_referral", "left")
    span = Window.partitionBy(*group)  # the few referrals of one removal
    episodes = episodes.select(
        "id_child_removal_episode", "id_visitation_referral", "supervision_level_referral",
        F.min("dt_start").over(span).alias("dt_supervision_level_start_referral"),
        F.max("dt_referral_resolved").over(span).alias("dt_supervision_level_end_referral"),
        (F.col("id_visitation_referral") == F.min("id_visitation_referral").over(span)).alias("_first"))
    changes = supervision_level_deviations(cre, referrals, reports).drop("supervision_level_referral")
    kept = episodes.join(changes, "id_visitation_referral", "left").where(
        F.col("_first") | F.col("id_visit_source").isNotNull())
    source = F.coalesce("id_visit_source", "id_visitation_referral").cast("string")
    return kept.select(
        F.concat_ws("_", "id_child_removal_episode", source).alias("id_child_removal_supervision_level"),
        "id_child_removal_episode", "dt_supervision_level_start_referral", "dt_supervision_level_end_referral",
        F.col("id_visitation_referral").alias("id_referral_source"), "supervision_level_referral",
        "dt_supervision_level_report", "id_visit_source", "supervision_level_report")
